"""Running totals, over sorted rows and over the batches of a stream."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from wardspark.operators.prefix import running_totals
from wardspark.streaming.sinks import latest_before


def test_running_totals_do_not_rest_on_a_reused_shuffle(spark):
    n = 100_000
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(n).select(F.col("id").alias("k"), F.lit(1).alias("one")).repartition(7)
        got = running_totals(rows, "k", ["one"], descending=False, ranges=8)
        assert got.count() == n
        assert got.where("one_cum <> k + 1").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_damaged_totals_raise_and_missing_ones_start_anew(spark, tmp_path):
    assert latest_before(spark, str(tmp_path / "none"), 3) is None
    (tmp_path / "totals" / "v=0").mkdir(parents=True)
    assert latest_before(spark, str(tmp_path / "totals"), 0) is None
    with pytest.raises(AnalysisException):
        latest_before(spark, str(tmp_path / "totals"), 1)
