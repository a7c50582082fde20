"""Finding the newest version of each key."""

from __future__ import annotations

from wardspark.operators.dedupe import latest_per_key


def test_rows_are_sorted_only_after_the_shuffle(spark, capsys):
    rows = [(1, 2, "a", None), (1, 3, "b", 1.0), (1, 3, "b", None), (2, 1, None, 2.0), (2, 1, None, 2.0), (None, 5, "c", 1.0)]
    latest = latest_per_key(spark.createDataFrame(rows, "id long, at int, text string, value double"), ["id"], ["at"])
    latest.explain()
    plan = capsys.readouterr().out
    assert sorted(map(tuple, latest.collect()), key=str) == [(1, 3, "b", 1.0), (2, 1, None, 2.0), (None, 5, "c", 1.0)]
    assert plan.count("Exchange") == 1
    assert "Sort" in plan.split("Exchange")[0] and "Sort" not in plan.split("Exchange")[1]
