"""Session helpers: where jobs write their tables and checkpoints.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``.
A local session without that setting (a laptop or a test) gets a fresh folder of
its own under the system temporary directory; on a cluster, where executors
couldn't share that folder, the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set for this session if unset."""
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that all executors share; the master is {master}")
        path = tempfile.mkdtemp(prefix="wardspark-")
        spark.conf.set(CHECKPOINT_KEY, path)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` inside the shared folder.

    Each run gets its own folder, so a job never overwrites or removes output
    that another run made.
    """
    path = os.path.join(shared_dir(spark), "wardspark-runs", f"{job}-{uuid.uuid4().hex[:12]}")
    return path


def local_session(app: str = "wardspark", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for small derived frames (site-days, fitted scores) that a job reads
    several times: later passes read the checkpoint instead of re-running the
    ledger curation, and a lost executor recomputes nothing upstream.
    """
    shared_dir(spark)
    return df.checkpoint(eager=True)


def keep_columns(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once and keep it as a Parquet table in a folder of this run.

    For frames as long as the ledger: a checkpoint holds whole rows uncompressed, while this takes a fraction of
    the space and later passes read only the columns that they need.
    """
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
