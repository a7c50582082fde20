"""Jobs that need current visits in several passes find them once and then read what they kept."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from wardspark.plans import evaluation, features, slices
from wardspark.presets import ASSAYS
from wardspark.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def clinic(spark, tmp_path_factory) -> str:
    """A small clinic whose visits and patients are made up."""
    root, draw, start = str(tmp_path_factory.mktemp("clinic")), random.Random(5), dt.datetime(2026, 5, 4, 8)
    visits = []
    for k in range(200):
        at = start + dt.timedelta(hours=5 * k)
        labs = [None if draw.random() < 0.1 else draw.uniform(1, 99) for _ in ASSAYS]
        visits.append((k, at, at, draw.choice("AB"), f"P{k % 7}", draw.choice([None, 30, 80]), draw.choice("12345x"), "walk_in", "cough|fever",
                       5.0, "Flu", draw.choice([True, False, None]), 2.0, *labs, None))
    rows = {
        "encounters": visits,
        "patients": [(f"P{k}", 40, "f", "A", None, k % 2 == 0, False, True, False, start) for k in range(5)],
        "conditions": [("Flu", 1, 0.5, 0.2, 3.0, True, ["cough"])],
        "day_seasons": [(start.date() + dt.timedelta(days=k), "spring" if k < 20 else "summer") for k in range(50)],
    }
    for name, content in rows.items():
        spark.createDataFrame(content, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [features.scale_impute_train, features.one_hot_encode, evaluation.calibration_and_sweep])
def test_results_are_read_from_kept_visits(spark, clinic, capsys, job):
    result = job(spark, clinic)
    result.explain()
    assert "encounters.parquet" not in capsys.readouterr().out
    assert result.count()


def test_distinct_values_are_counted_column_by_column(spark, clinic, capsys):
    counts = slices.cardinality(spark.read.parquet(f"{clinic}/encounters.parquet").withColumn("site", F.nullif("site", F.lit("B"))))
    counts.explain()
    assert "Expand" not in capsys.readouterr().out
    got = {r.column_name: (r.distinct, r.nulls) for r in counts.collect()}
    assert got["encounter_id"] == (200, 0) and got["patient_id"] == (7, 0) and got["site"][0] == 1 and got["site"][1] > 0
