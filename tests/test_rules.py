"""Hand-written cases for rules whose nulls, ties and empty inputs are easy to get wrong."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardspark.functions.core import acuity_weight
from wardspark.plans import slices
from wardspark.plans.curation import curate_visits
from wardspark.plans.features import balanced_weights
from wardspark.session import CHECKPOINT_KEY, shared_dir
from wardspark.sources import files
from wardspark.sources.tables import ENCOUNTERS, PATIENTS


def test_unknown_acuity_has_no_weight(spark):
    rows = spark.createDataFrame([(None, "ambulance", 80.0), (1, "walk_in", 98.0), (3, "ambulance", 98.0)],
                                 "esi int, arrival string, spo2 double")
    got = [r[0] for r in rows.select(acuity_weight()).collect()]
    assert got == [None, 1.0, pytest.approx(0.7)]


def test_one_class_alone_gets_half_weight(spark):
    rows = spark.createDataFrame([(1, 1), (2, 1), (3, None)], "encounter_id int, admit_int int")
    assert [r.weight for r in balanced_weights(rows).collect()] == [0.5, 0.5]


def test_profile_of_an_empty_ledger(spark):
    got = slices.profile(spark.createDataFrame([], "a int, b double")).collect()
    assert [(r.column_name, r.rows, r.null_share) for r in got] == [("a", 0, None), ("b", 0, None)]


def test_csv_keeps_outer_blanks(spark, tmp_path):
    row = spark.createDataFrame([(" P0001 ",)], "patient_id string").select(
        *[F.col("patient_id") if f.name == "patient_id" else F.lit(None).cast(f.dataType).alias(f.name) for f in PATIENTS])
    files.write_csv(row, str(tmp_path / "p"))
    assert files.read_csv(spark, str(tmp_path / "p"), PATIENTS).first().patient_id == " P0001 "


def test_only_needed_columns_are_read(spark, tmp_path):
    path = str(tmp_path / "e")
    spark.createDataFrame([], ENCOUNTERS).write.parquet(path)
    plan = curate_visits(spark.read.schema(ENCOUNTERS).parquet(path), ("ts", "arrival")).groupBy("arrival").count()
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "note" not in text and "lactate" not in text and "arrival" in text


def test_a_cluster_needs_a_shared_folder():
    class Cluster:
        class sparkContext:
            master = "spark://host:7077"

        class conf:
            @staticmethod
            def get(key, default):
                return default

    with pytest.raises(RuntimeError, match=CHECKPOINT_KEY):
        shared_dir(Cluster())
