"""Per-key stream state kept in Spark's own aggregation state store.

Both operators are streaming aggregations run in update output mode, so
their state lives in Spark's state store: partitioned by key across
executors, versioned per micro-batch and restored from the checkpoint after a
failure or restart.  No Python runs per key.

Each row is stamped with ``current_timestamp()``, which inside a micro-batch
is that batch's fixed timestamp (recorded in the offset log, so a replayed
batch sees the same value).  Comparing a key's stored stamps with the current
one tells the rows of this batch from those of earlier batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEEN = "_seen"


def _stamped(stream: DataFrame) -> DataFrame:
    return stream.withColumn(SEEN, F.current_timestamp())


def version_struct(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    """All non-key columns packed so that struct order is version order.

    ``order`` comes first and the remaining columns (schema order) break ties,
    exactly as ``latest_per_key`` ranks versions in batch jobs.
    """
    rest = [c for c in df.columns if c not in keys and c not in order and c != SEEN]
    return F.struct(*[F.col(c) for c in (*order, *rest)])


def first_per_key(stream: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Each key's first row, emitted once, in the micro-batch where the key first appears.

    Within that batch the smallest row by ``order`` (then the other columns)
    wins.  The state per key is that row and the batch stamp it arrived in;
    later copies update nothing that is emitted.  Use update output mode.
    """
    cols = stream.columns
    packed = version_struct(stream, [key], order)
    agg = _stamped(stream).groupBy(key).agg(F.min(packed).alias("_v"), F.min(SEEN).alias("_first"))
    return agg.where(F.col("_first") == F.current_timestamp()) \
        .select(key, *[F.col("_v")[c].alias(c) for c in cols if c != key]).select(*cols)


def version_changes(stream: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Retract-and-insert rows whenever a key gets a newer version.

    Output columns: ``sign`` and ``row`` (a struct of the version's non-key
    columns).  When a micro-batch brings a version ranked above the key's
    stored newest one, the stored version is emitted with ``sign = -1`` (if
    there was one) and the new one with ``sign = +1``; an exact copy or an
    older version emits nothing.  Summing ``sign * f(row)`` therefore always
    equals the sum of ``f`` over each key's newest version.

    The state per key is the set of its distinct versions, each with the
    stamp of the batch it arrived in: a ledger's handful of corrections and
    copies per visit.  Use update output mode.
    """
    ver = version_struct(stream, [key], order)
    agg = _stamped(stream).groupBy(key).agg(
        F.collect_set(F.struct(ver.alias("ver"), F.col(SEEN).alias("seen"))).alias("_vs"))
    now = F.current_timestamp()
    newest = F.array_max(F.transform("_vs", lambda x: x["ver"]))
    before = F.array_max(F.transform(F.filter("_vs", lambda x: x["seen"] < now), lambda x: x["ver"]))
    out = F.when(before.isNull(), F.array(F.struct(F.lit(1).alias("sign"), newest.alias("row")))) \
        .when(newest > before, F.array(F.struct(F.lit(-1).alias("sign"), before.alias("row")),
                                       F.struct(F.lit(1).alias("sign"), newest.alias("row"))))
    return agg.select(key, F.inline(out))
