"""Idempotent ``foreachBatch`` sinks for streaming jobs.

Every micro-batch writes into its own folder named by its batch id, replacing
that folder: a batch replayed after a failure rewrites the same folder with
the same rows, so each batch lands exactly once.  Only committed output is
visible, because Spark's output committer publishes a folder's files when
its write job commits.

* ``batch_writer`` appends a batch's rows as ``batch=<id>``.
* ``totals_writer`` keeps a small running table (site-days, site-windows):
  version ``v=<id>`` is the newest earlier version merged with this batch's
  delta, so a batch's cost is its own rows plus the bounded totals, never
  the stream's history.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

VERSION = "v"


BATCH = "batch"


def batch_writer(dest: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """``foreachBatch`` function writing each batch's rows as ``batch=<id>`` under ``dest``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(os.path.join(dest, f"{BATCH}={batch_id}"))

    return write


def read_batches(spark: SparkSession, dest: str) -> DataFrame:
    """All rows written by ``batch_writer`` under ``dest``."""
    return spark.read.parquet(dest).drop(BATCH)


def _versions(spark: SparkSession, dest: str) -> DataFrame | None:
    try:
        return spark.read.parquet(dest)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise  # a damaged folder must not restart the totals from zero
        return None


def latest_before(spark: SparkSession, dest: str, batch_id: int | None = None) -> DataFrame | None:
    """The newest version under ``dest`` older than ``batch_id`` (any when None)."""
    if batch_id == 0:
        return None  # a first batch that failed midway may have left a folder without data
    snaps = _versions(spark, dest)
    if snaps is None:
        return None
    if batch_id is not None:
        snaps = snaps.where(F.col(VERSION) < batch_id)
    latest = snaps.agg(F.max(VERSION)).first()[0]
    if latest is None:
        return None
    return snaps.where(F.col(VERSION) == latest).drop(VERSION)


def totals_writer(dest: str, delta: Callable[[DataFrame], DataFrame], keys: Sequence[str],
                  merge: Callable[[], list[Column]],
                  finish: tuple[str, Callable[[DataFrame], DataFrame]] | None = None):
    """``foreachBatch`` function maintaining running totals under ``dest/totals``.

    ``delta`` turns a batch into per-key partial totals; ``merge`` gives the
    aggregates that combine partial totals (sums, maxima).  With ``finish =
    (name, f)`` the finished table ``f(totals)`` is also written as
    ``dest/<name>/v=<id>``.
    """
    totals_dir = os.path.join(dest, "totals")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = delta(batch)
        prev = latest_before(spark, totals_dir, batch_id)
        rows = part if prev is None else prev.unionByName(part)
        out = os.path.join(totals_dir, f"{VERSION}={batch_id}")
        rows.groupBy(*keys).agg(*merge()).write.mode("overwrite").parquet(out)
        if finish:
            name, f = finish
            f(spark.read.parquet(out)).write.mode("overwrite") \
                .parquet(os.path.join(dest, name, f"{VERSION}={batch_id}"))

    return write


def read_latest(spark: SparkSession, dest: str) -> DataFrame | None:
    """The newest version under ``dest``."""
    return latest_before(spark, dest)


def checkpoint_path(dest: str, name: str) -> str:
    """Checkpoint folder of stream ``name`` writing under ``dest``."""
    return os.path.join(dest, "_checkpoints", name)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for queries started with an available-now trigger to finish."""
    for q in queries:
        q.awaitTermination()
