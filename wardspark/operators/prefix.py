"""Running totals over a globally ordered column without a single-task window.

``Window.orderBy(x)`` with no partition moves every row into one task.  Here
the rows are range-partitioned on the order column, each range computes its
own totals, the (few) range totals are turned into offsets, and every row adds
its range's offset to a running sum inside its range.  The largest unit any
task holds is one range, whose size the range partitioner keeps even.  The ranged
rows are written once and read twice, so both steps see the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardspark.session import materialize


def running_totals(df: DataFrame, order: str, values: Sequence[str], descending: bool = True,
                   ranges: int | None = None, suffix: str = "_cum") -> DataFrame:
    """Add ``<value><suffix>``: the sum of ``value`` over rows at or before each row.

    ``order`` must be unique per row (aggregate to distinct keys first).
    """
    key = F.col(order).desc() if descending else F.col(order).asc()
    n = ranges or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = materialize(df.sparkSession, df.repartitionByRange(n, key).withColumn("_range", F.spark_partition_id()))
    totals = ranged.groupBy("_range").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0))
                                        .alias(f"_o_{v}") for v in values])
    inside = Window.partitionBy("_range").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(offsets), "_range").select(
        *df.columns, *[(F.col(f"_o_{v}") + F.sum(v).over(inside)).alias(f"{v}{suffix}")
                       for v in values])
    return out
