"""File round trips keep every row, null and awkward character."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from compare import diff_rows, rows_of_spark
from wardspark.sources import files
from wardspark.sources.tables import PATIENTS, Tables


def test_csv_keeps_nulls_empties_and_quoting(spark, tmp_path):
    t = dt.datetime(2020, 1, 2, 3, 4, 5, 678901)
    # Made-up register rows with text that needs quoting.
    rows = [
        ("P0001", 40, "F", "North, gate", "self_pay", True, False, None, True, t),
        ("P0002", None, "M", 'say "hi"', None, False, False, False, False, t),
        ("P0003", 7, "U", "two\nlines", "", None, None, None, None, t),
    ]
    df = spark.createDataFrame(rows, PATIENTS)
    path = str(tmp_path / "patients")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, PATIENTS)
    # Empty fields read back as missing, so an empty text becomes null.
    expected = df.withColumn("payer", F.when(F.col("payer") != "", F.col("payer")))
    assert diff_rows(rows_of_spark(back), rows_of_spark(expected)) is None
    with open(next(p for p in (os.path.join(path, f) for f in os.listdir(path))
                   if p.endswith(".csv") and os.path.getsize(p) > 0)) as fh:
        assert fh.readline().strip() == ",".join(PATIENTS.fieldNames())


def test_json_records_keep_dates_and_nulls(spark, tmp_path):
    rows = [(dt.date(2026, 5, 4), "typical", 3), (dt.date(2026, 5, 5), None, 0)]
    df = spark.createDataFrame(rows, files.DAY_VISITS_SCHEMA)
    path = str(tmp_path / "records")
    files.write_json_records(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"day":"2026-05-04"' in text and '"season":null' in text
    back = files.read_json_records(spark, path, files.DAY_VISITS_SCHEMA)
    assert diff_rows(rows_of_spark(back), rows_of_spark(df)) is None


def test_bundle_is_repeatable_and_tolerates_a_missing_table(spark, tmp_path, sf001):
    t = Tables(spark, sf001)
    tables = {name: getattr(t, name) for name in ("encounters", "sites", "day_seasons")}
    dest = str(tmp_path / "bundle")
    files.write_bundle(spark, tables, dest)
    first = rows_of_spark(files.bundle_report(spark, tables, dest))
    files.write_bundle(spark, tables, dest)
    second = rows_of_spark(files.bundle_report(spark, tables, dest))
    assert first == second
    assert all(r[1] == r[2] and r[3] for r in first)
    manifest = files.read_manifest(spark, dest).where("table_name = 'encounters'").first()
    lo, hi = t.encounters.selectExpr("min(to_date(ts))", "max(to_date(ts))").first()
    assert (manifest.first_date, manifest.last_date) == (lo, hi)
    shutil.rmtree(os.path.join(dest, "encounters"))
    assert files.load_bundle(spark, dest) == {}


def test_same_rows_counts_multiplicity(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(1,), (2,), (2,)], "x int")
    assert files.same_rows(a, a) and not files.same_rows(a, b)


def test_rows_are_compared_by_name_but_lists_and_gaps_count(spark):
    a = spark.createDataFrame([(1, None, "t", ["x", None])], "a int, b int, text string, items array<string>")
    assert files.row_differences(a, a).columns == ["_h1", "_h2", "items", "surplus"]
    assert files.same_rows(a, a)
    assert not files.same_rows(a, a.selectExpr("b AS a", "a AS b", "text", "items"))
    assert not files.same_rows(a, a.selectExpr("a", "b", "text", "reverse(items) AS items"))
