"""Keep one version per key.

``latest_per_key`` is the ledger's upsert rule: the greatest row by an ordered
list of columns wins, and the remaining columns break any leftover tie, so the
result is deterministic and exact copies count once.  Rows are shuffled on the
key first and only then sorted: Spark compares whole rows after a sort, and
sorting before the shuffle, too, would hold or spill every input file as a whole.
No group ever has to fit in memory: each key keeps a single running maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` values.

    Comparison is lexicographic over ``order`` and then over every other
    column in schema order; a null sorts below any value and NaN above.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in [*order, *rest]]).alias("_v")
    best = df.repartition(*keys).groupBy(*keys).agg(F.max(packed).alias("_v"))
    return best.select(*keys, *[F.col("_v")[c].alias(c) for c in df.columns if c not in keys]) \
        .select(*df.columns)


def version_order_sql(order: Sequence[str], columns: Sequence[str]) -> str:
    """The SQL ``ORDER BY`` list that ranks versions the way ``latest_per_key`` does."""
    rest = [c for c in columns if c not in order]
    return ", ".join(f"{c} DESC NULLS LAST" for c in [*order, *rest])
