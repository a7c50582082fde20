"""Site-day and patient rollups of current visits, and the windows over them.

The site-day table has one row per observed (date, site).  Its size is fixed
by the number of sites and days, not by visit volume, so windows over it are
cheap at any scale; everything that touches visits is a partial-then-final
hash aggregate.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardspark import presets as P
from wardspark.functions.core import dow_of, hour_of, is_true, late_triage, whole_days_between
from wardspark.operators.sequence import prior_stats
from wardspark.plans.curation import (
    CURRENT_PATIENTS_SQL, CURRENT_VISITS_SQL, curate_register, curate_visits,
)
from wardspark.session import run_dir
from wardspark.sources.tables import Tables

SITE_DAY_COLUMNS = (
    "date", "site", "encounters", "admits", "admit_rate", "avg_wait", "late_triage_rate",
    "avg_los", "ambulance_share", "avg_esi", "season", "dow", "is_weekend", "flu_wave",
)


#: What the site-day rollup reads of each visit.
SITE_DAY_INPUTS = ("date", "site", "arrival", "esi", "wait_min", "admit", "los_h")


def site_days(visits: DataFrame, seasons: DataFrame) -> DataFrame:
    """One row per observed (date, site) with volume, outcomes and calendar context."""
    admit = F.col("admit")
    agg = visits.groupBy("date", "site").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_if(is_true(admit)).alias("admits"),
        F.try_divide(F.count_if(is_true(admit)), F.count(admit)).alias("admit_rate"),
        F.avg("wait_min").alias("avg_wait"),
        F.avg(late_triage().cast("int")).alias("late_triage_rate"),
        F.avg("los_h").alias("avg_los"),
        F.avg(is_true(F.col("arrival") == "ambulance").cast("int")).alias("ambulance_share"),
        F.avg("esi").alias("avg_esi"),
    )
    days = F.broadcast(seasons.select(F.col("day").alias("date"), "season"))
    out = agg.join(days, "date", "left")
    dow = dow_of("date")
    return out.select(
        "date", "site", "encounters", "admits",
        F.col("admit_rate").cast("double").alias("admit_rate"), "avg_wait",
        "late_triage_rate", "avg_los", "ambulance_share", "avg_esi", "season",
        dow.alias("dow"), (dow >= 5).alias("is_weekend"),
        F.when(F.col("season") == "flu_wave", 1).otherwise(0).alias("flu_wave"),
    )


def census_frame(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return site_days(curate_visits(t.encounters, SITE_DAY_INPUTS), t.day_seasons)


def daily_census(spark: SparkSession, root: str) -> DataFrame:
    """Job: write the site-day table and read it back."""
    dest = os.path.join(run_dir(spark, "daily_census"), "site_days")
    census_frame(spark, root).write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest).select(*SITE_DAY_COLUMNS)


def patient_history_rollup(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Visit history per current patient; patients without visits get defaults.

    Counts are partial aggregates, so a patient with a huge share of visits
    is combined map-side and never concentrated in one task.
    """
    latest = visits.select(F.max("ts")).scalar()
    per = visits.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(is_true("admit")).alias("admits"),
        F.max("ts").alias("last_visit"),
        F.avg("esi").alias("avg_esi"),
    )
    out = patients.select("patient_id").join(per, "patient_id", "left")
    return out.select(
        "patient_id",
        F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
        F.coalesce("admits", F.lit(0)).cast("long").alias("admits"),
        "last_visit", "avg_esi",
        F.coalesce(whole_days_between("last_visit", latest), F.lit(999)).cast("int")
        .alias("recency_days"),
    )


def patient_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return patient_history_rollup(curate_visits(t.encounters, ("ts", "patient_id", "esi", "admit")), curate_register(t.patients))


def site_day_network(census: DataFrame) -> DataFrame:
    """Daily network totals, and per-site means of daily volume and admit rate."""
    network = census.groupBy("date").agg(F.sum("encounters").cast("double").alias("total")) \
        .select(F.lit("network").alias("scope"), "date", F.lit(None).cast("string").alias("site"),
                "total", F.lit(None).cast("double").alias("mean_admit_rate"))
    per_site = census.groupBy("site").agg(
        F.avg("encounters").alias("total"), F.avg("admit_rate").alias("mean_admit_rate")) \
        .select(F.lit("site").alias("scope"), F.lit(None).cast("date").alias("date"), "site",
                "total", "mean_admit_rate")
    return network.unionByName(per_site)


def network_census(spark: SparkSession, root: str) -> DataFrame:
    return site_day_network(census_frame(spark, root))


def lag_features(census: DataFrame, lag: int = 7, window: int = 7, min_periods: int = 3) -> DataFrame:
    """Row-based lag and rolling means per site, ordered by date.

    Lags count observed rows, not days.  The window is per site over the
    site-day table, whose size does not grow with visit volume.
    """
    w = Window.partitionBy("site").orderBy("date")
    past = w.rowsBetween(-window, -1)
    incl = w.rowsBetween(-(window - 1), 0)
    enc = F.col("encounters")
    return census.select(
        "date", "site", "encounters",
        F.lag(enc, lag).over(w).alias("lag7"),
        F.when(F.count(enc).over(past) >= min_periods, F.avg(enc).over(past)).alias("roll7_past"),
        F.when(F.count(enc).over(incl) >= min_periods, F.avg(enc).over(incl)).alias("roll7_incl"),
    )


def visit_lag_features(spark: SparkSession, root: str) -> DataFrame:
    return lag_features(census_frame(spark, root))


DAILY_FEATURE_COLUMNS = ("date", "site", "encounters", "dow", "is_weekend", "flu_wave", "is_heat",
                         "season", "enc_lag7", "enc_roll7", "admit_rate")


def model_days(census: DataFrame) -> DataFrame:
    """The site-day modelling frame: census, lag and past mean, heat flag."""
    lags = lag_features(census).select("date", "site", F.col("lag7").alias("enc_lag7"),
                                       F.col("roll7_past").alias("enc_roll7"))
    out = census.join(lags, ["date", "site"]).where(F.col("enc_lag7").isNotNull())
    return out.select(
        "date", "site", "encounters", "dow", "is_weekend", "flu_wave",
        F.when(F.col("season") == "heat", 1).otherwise(0).alias("is_heat"),
        "season", "enc_lag7", "enc_roll7", "admit_rate",
    )


def daily_features(spark: SparkSession, root: str) -> DataFrame:
    return model_days(census_frame(spark, root))


def hour_load(visits: DataFrame, sites: DataFrame) -> DataFrame:
    """Mean and peak hourly visits per site over every date of the span.

    The dense grid is sites x 24 hours x span days, a size fixed by the
    calendar; visit counts are aggregated first and joined onto it.
    """
    first = visits.select(F.min("date")).scalar()
    last = visits.select(F.max("date")).scalar()
    counts = visits.groupBy("site", "date", hour_of("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = (sites.select("site", "beds", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
            .select("*", F.explode_outer(F.sequence(first, last)).alias("date")))
    dense = grid.join(counts, ["site", "date", "hour"], "left") \
        .withColumn("n", F.coalesce("n", F.lit(0)))
    out = dense.groupBy("site", "hour", "beds").agg(
        F.avg("n").alias("mean_visits"), F.max("n").cast("long").alias("peak_visits"))
    # A site with no span at all (no visits anywhere) still gets zeros.
    return out.select("site", "hour", F.coalesce("mean_visits", F.lit(0.0)).alias("mean_visits"),
                      F.coalesce("peak_visits", F.lit(0)).cast("long").alias("peak_visits"),
                      F.try_divide(F.coalesce("mean_visits", F.lit(0.0)), F.col("beds"))
                      .alias("per_bed"))


def site_hour_load(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return hour_load(curate_visits(t.encounters, ("ts", "date", "site")), t.sites)


def approx_cardinality(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per (date, site) with HyperLogLog++."""
    v = curate_visits(Tables(spark, root).encounters, ("date", "site", "patient_id"))
    return v.groupBy("date", "site").agg(
        F.approx_count_distinct("patient_id", rsd).cast("long").alias("patients"))


def wait_percentiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of wait per (date, site)."""
    v = curate_visits(Tables(spark, root).encounters, ("date", "site", "wait_min")).where(F.col("wait_min").isNotNull())
    q = F.percentile_approx("wait_min", [0.5, 0.9], accuracy)
    return v.groupBy("date", "site").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "date", "site", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def wait_percentiles_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile of wait per (date, site), interpolated.

    Beside the approximate dashboard figures, these bound their error.  The
    exact percentile keeps one counter per distinct wait in a group; waits
    are stored to one decimal, so a group's state stays small at any volume.
    """
    v = curate_visits(Tables(spark, root).encounters, ("date", "site", "wait_min")).where(F.col("wait_min").isNotNull())
    q = F.percentile("wait_min", F.array(F.lit(0.5), F.lit(0.9)))
    return v.groupBy("date", "site").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "date", "site", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def revisit_rollup(visits: DataFrame, patients: DataFrame, days: int = 7,
                   placeholder: str = P.PLACEHOLDER_PATIENT) -> DataFrame:
    """Per site-week: visits and revisits within ``days`` of the same patient's previous visit."""
    known = visits.where(F.col("patient_id") != placeholder) \
        .join(patients.select("patient_id").distinct(), "patient_id", "left_semi") \
        .select("encounter_id", "patient_id", "site", "ts", "date")
    seq = prior_stats(known, "patient_id", "ts", "encounter_id")
    gap = F.timestamp_diff("MICROSECOND", F.col("_prev_ts"), F.col("ts"))
    revisit = is_true(gap <= F.lit(days * 86_400_000_000))
    week = F.date_sub(F.col("date"), dow_of("date"))
    return seq.groupBy("site", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(revisit).alias("revisits"),
    ).withColumn("revisit_rate", F.col("revisits") / F.col("visits"))


def readmission_window(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revisit_rollup(curate_visits(t.encounters, ("encounter_id", "ts", "date", "site", "patient_id")), t.patients)


# --- DuckDB reference SQL -------------------------------------------------

SITE_DAYS_SQL = """
site_days AS (
  SELECT c.date, c.site, encounters, admits, admit_rate, avg_wait, late_triage_rate, avg_los,
         ambulance_share, avg_esi, s.season,
         CAST(isodow(c.date) - 1 AS INTEGER) AS dow, isodow(c.date) >= 6 AS is_weekend,
         CAST(CASE WHEN s.season = 'flu_wave' THEN 1 ELSE 0 END AS INTEGER) AS flu_wave
  FROM (
    SELECT date, site, count(*) AS encounters,
           count(*) FILTER (WHERE admit) AS admits,
           CAST(count(*) FILTER (WHERE admit) AS DOUBLE) / nullif(count(admit), 0) AS admit_rate,
           avg(wait_min) AS avg_wait,
           avg(CASE WHEN coalesce(esi <= 2 AND wait_min > 20, false) THEN 1 ELSE 0 END) AS late_triage_rate,
           avg(los_h) AS avg_los,
           avg(CASE WHEN arrival = 'ambulance' THEN 1 ELSE 0 END) AS ambulance_share,
           avg(esi) AS avg_esi
    FROM current_visits GROUP BY date, site) c
  LEFT JOIN day_seasons s ON s.day = c.date)
"""

LAGS_SQL = """
lags AS (
  SELECT date, site, encounters,
         lag(encounters, 7) OVER w AS lag7,
         CASE WHEN count(encounters) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) >= 3
              THEN avg(encounters) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS roll7_past,
         CASE WHEN count(encounters) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) >= 3
              THEN avg(encounters) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS roll7_incl
  FROM site_days WINDOW w AS (PARTITION BY site ORDER BY date))
"""

DAILY_FEATURES_CTE_SQL = """
daily_features AS (
  SELECT d.date, d.site, d.encounters, d.dow, d.is_weekend, d.flu_wave,
         CAST(CASE WHEN d.season = 'heat' THEN 1 ELSE 0 END AS INTEGER) AS is_heat, d.season,
         l.lag7 AS enc_lag7, l.roll7_past AS enc_roll7, d.admit_rate
  FROM site_days d JOIN lags l USING (date, site)
  WHERE l.lag7 IS NOT NULL)
"""

DAILY_CENSUS_SQL = f"WITH {CURRENT_VISITS_SQL}, {SITE_DAYS_SQL} SELECT * FROM site_days"

VISIT_LAG_FEATURES_SQL = f"WITH {CURRENT_VISITS_SQL}, {SITE_DAYS_SQL}, {LAGS_SQL} SELECT * FROM lags"

DAILY_FEATURES_SQL = (f"WITH {CURRENT_VISITS_SQL}, {SITE_DAYS_SQL}, {LAGS_SQL}, "
                      f"{DAILY_FEATURES_CTE_SQL} SELECT * FROM daily_features")

NETWORK_CENSUS_SQL = f"""
WITH {CURRENT_VISITS_SQL}, {SITE_DAYS_SQL}
SELECT 'network' AS scope, date, CAST(NULL AS VARCHAR) AS site,
       CAST(sum(encounters) AS DOUBLE) AS total, CAST(NULL AS DOUBLE) AS mean_admit_rate
FROM site_days GROUP BY date
UNION ALL
SELECT 'site', CAST(NULL AS DATE), site, avg(encounters), avg(admit_rate)
FROM site_days GROUP BY site
"""

PATIENT_ROLLUP_SQL = f"""
WITH {CURRENT_VISITS_SQL}, {CURRENT_PATIENTS_SQL},
m AS (SELECT max(ts) AS latest FROM current_visits),
per AS (SELECT patient_id, count(*) AS visits, count(*) FILTER (WHERE admit) AS admits,
               max(ts) AS last_visit, avg(esi) AS avg_esi
        FROM current_visits GROUP BY patient_id)
SELECT p.patient_id, coalesce(per.visits, 0) AS visits, coalesce(per.admits, 0) AS admits,
       per.last_visit, per.avg_esi,
       CAST(coalesce(floor((epoch_us(m.latest) - epoch_us(per.last_visit)) / 86400000000.0), 999) AS INTEGER)
         AS recency_days
FROM current_patients p LEFT JOIN per USING (patient_id) CROSS JOIN m
"""

SITE_HOUR_LOAD_SQL = f"""
WITH {CURRENT_VISITS_SQL},
span AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
         FROM current_visits),
hours AS (SELECT CAST(h AS INTEGER) AS hour FROM range(24) t(h)),
counts AS (SELECT site, date, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n
           FROM current_visits GROUP BY ALL),
dense AS (SELECT s.site, s.beds, h.hour, d.date, coalesce(c.n, 0) AS n
          FROM sites s CROSS JOIN hours h CROSS JOIN span d
          LEFT JOIN counts c ON c.site = s.site AND c.date = d.date AND c.hour = h.hour)
SELECT s.site, h.hour, coalesce(avg(d.n), 0.0) AS mean_visits, coalesce(max(d.n), 0) AS peak_visits,
       coalesce(avg(d.n), 0.0) / s.beds AS per_bed
FROM sites s CROSS JOIN hours h LEFT JOIN dense d ON d.site = s.site AND d.hour = h.hour
GROUP BY s.site, h.hour, s.beds
"""

READMISSION_WINDOW_SQL = f"""
WITH {CURRENT_VISITS_SQL},
k AS (SELECT encounter_id, patient_id, site, ts, date FROM current_visits
      WHERE patient_id <> 'P0000' AND patient_id IN (SELECT patient_id FROM patients)),
s AS (SELECT *, lag(ts) OVER (PARTITION BY patient_id ORDER BY ts, encounter_id) AS prev_ts FROM k)
SELECT site, CAST(date - (isodow(date) - 1) * INTERVAL 1 DAY AS DATE) AS week_start,
       count(*) AS visits,
       count(*) FILTER (WHERE epoch_us(ts) - epoch_us(prev_ts) <= 7 * 86400000000) AS revisits,
       CAST(count(*) FILTER (WHERE epoch_us(ts) - epoch_us(prev_ts) <= 7 * 86400000000) AS DOUBLE)
         / count(*) AS revisit_rate
FROM s GROUP BY ALL
"""

WAIT_PERCENTILES_EXACT_SQL = f"""WITH {CURRENT_VISITS_SQL}
SELECT date, site, count(*) AS n, quantile_cont(wait_min, 0.5) AS p50,
       quantile_cont(wait_min, 0.9) AS p90
FROM current_visits WHERE wait_min IS NOT NULL GROUP BY date, site
"""
