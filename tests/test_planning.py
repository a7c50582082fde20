"""The week plan on a hand-written week; its rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardspark.plans import planning
from wardspark.plans.census import census_frame, model_days
from wardspark.session import materialize

DAY = dt.date(2026, 7, 27)


def test_stock_runs_down_day_by_day(spark):
    forecasts = spark.createDataFrame([(DAY + dt.timedelta(days=k), site, "heat", 10.0 * (k + 1)) for k in range(3) for site in ("North", "New")],
                                      "date date, site string, season string, forecast double")
    sites = spark.createDataFrame([("North", 8)], "site string, beds int")
    conditions = spark.createDataFrame([("flu", 3.0, 0.2), ("burn", 1.0, 0.6)], "condition string, popularity double, admit_base double")
    weights = spark.createDataFrame([("flu", "wbc", 1.0), ("burn", "crp", 0.4), ("flu", "crp", 0.2)], "condition string, assay string, weight double")
    stock = spark.createDataFrame([("North", "wbc", 22.5), ("North", "crp", 7.0), ("North", "other", 0.0)], "site string, assay string, on_hand double")
    got = {(r.site, (r.date - DAY).days): (round(r.expected_admits, 9), r.over_beds, r.assays_short)
           for r in planning.week_plan(forecasts, sites, conditions, weights, stock).collect()}
    # 0.3 admissions, 0.75 wbc and 0.25 crp a visit; 10, 30 and 60 visits so far.
    assert got == {("North", 0): (3.0, False, []), ("North", 1): (6.0, False, ["crp"]), ("North", 2): (9.0, True, ["crp", "wbc"]),
                   ("New", 0): (3.0, None, []), ("New", 1): (6.0, None, []), ("New", 2): (9.0, None, [])}


def test_coming_days_follow_the_last_visit(spark):
    rows = [(DAY - dt.timedelta(days=2 * k), "North", 10 * k) for k in range(9)] + [(DAY - dt.timedelta(days=k), "South", 1) for k in range(6)]
    days = planning.coming_days(spark.createDataFrame(rows, "date date, site string, encounters long"), "flu_wave").orderBy("date").collect()
    assert [((r.date - DAY).days, r.site, r.enc_lag7, r.enc_roll7, r.flu_wave, r.is_heat) for r in days] == \
        [(k, "North", 10.0 * (7 - k), 30.0, 1, 0) for k in range(1, 8)]


def test_plan_of_the_observed_clinic(spark, sf001):
    plan = planning.week_ahead_plan(spark, sf001).toPandas()
    census = materialize(spark, census_frame(spark, sf001))
    low, high = model_days(census).agg(F.min("encounters"), F.max("encounters")).first()
    assert len(plan) == census.select("site").distinct().count() * 21 and not plan.duplicated(["date", "site", "season"]).any()
    assert plan.forecast.between(low, high).all()
