"""Ordered per-key prefix statistics that stay parallel under key skew.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to
one task.  The ledger's placeholder patient alone carries a large share of
all visits, so these operators split each key's timeline into fixed time
buckets: a window inside each (key, bucket) ranks the rows, and a window over
the much smaller per-bucket summary supplies the running offsets.  No task
ever holds more than one bucket of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bucket width in microseconds (one minute).  Rows of one key in one minute
# are the largest unit any single task sorts.
DEFAULT_BUCKET_MICROS = 60 * 1_000_000


def prior_stats(df: DataFrame, key: str, ts: str, tiebreak: str, flag: str | None = None,
                bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Add ``_prior_n``, ``_prior_flag`` and ``_prev_ts`` to every row.

    Rows of a key are ordered by (``ts``, ``tiebreak``).  ``_prior_n`` counts
    strictly earlier rows, ``_prior_flag`` counts earlier rows where ``flag``
    is true, and ``_prev_ts`` is the previous row's ``ts`` (null for the first).
    """
    flag_expr = F.coalesce(F.col(flag), F.lit(False)).cast("long") if flag else F.lit(0).cast("long")
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                              F.col(ts))
    base = df.withColumn("_bucket", F.floor(micros / F.lit(bucket_micros))) \
        .withColumn("_flag", flag_expr)

    # Summary per (key, bucket): a small table even for the hottest key.
    summary = base.groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_bn"), F.sum("_flag").alias("_bf"), F.max(ts).alias("_bmax"))
    wk = Window.partitionBy(key).orderBy("_bucket")
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        key, "_bucket",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_bf").over(before), F.lit(0)).alias("_off_f"),
        F.lag("_bmax").over(wk).alias("_prev_bucket_ts"),
    )

    wb = Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak)
    inside = base.select(
        "*",
        (F.row_number().over(wb) - 1).alias("_in_n"),
        F.coalesce(F.sum("_flag").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_in_f"),
        F.lag(ts).over(wb).alias("_in_prev"),
    )
    out = inside.join(offsets, [key, "_bucket"], "left")
    return out.select(
        *df.columns,
        (F.col("_off_n") + F.col("_in_n")).cast("long").alias("_prior_n"),
        (F.col("_off_f") + F.col("_in_f")).cast("long").alias("_prior_flag"),
        F.coalesce(F.col("_in_prev"), F.col("_prev_bucket_ts")).alias("_prev_ts"),
    )
