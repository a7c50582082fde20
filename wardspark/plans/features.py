"""Modelling frames, leakage-safe splits and fitted preparation steps.

Fitted statistics (medians, means, spreads, category levels) are bounded
summaries: an aggregate runs on the cluster and only a handful of numbers
come back.  They are applied as column expressions, and ``prep_stages``
packs them into Spark ML ``SQLTransformer`` stages so a fitted pipeline
saves and reloads as one ``PipelineModel``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardspark import presets as P
from wardspark.functions.core import flag_int, hour_of, is_true, late_triage, rush_flag
from wardspark.plans.census import (
    DAILY_FEATURES_CTE_SQL, LAGS_SQL, SITE_DAYS_SQL, census_frame, model_days,
    patient_history_rollup,
)
from wardspark.plans.curation import CURRENT_PATIENTS_SQL, CURRENT_VISITS_SQL, curate_register, curate_visits
from wardspark.session import keep_columns
from wardspark.sources.tables import Tables

ENCOUNTER_FEATURE_COLUMNS = (
    "encounter_id", "ts", "site", "arrival", "season", "age", "esi_n", "hour", "rush", "spo2",
    "hr", "temp_c", "sbp", "wbc", "lactate_f", "troponin_f", "admit_int", "late_int",
)


def with_season(visits: DataFrame, seasons: DataFrame) -> DataFrame:
    """Visits with the season of their day (a one-row-per-day dimension, broadcast)."""
    days = F.broadcast(seasons.select(F.col("day").alias("date"), "season"))
    return visits.join(days, "date", "left")


def model_inputs() -> dict[str, Column]:
    """Derived admission-model inputs over a visit row (no outcome columns)."""
    h = hour_of("ts")
    return {"esi_n": F.col("esi"), "hour": h, "rush": rush_flag(h),
            "lactate_f": F.col("lactate"), "troponin_f": F.col("troponin")}


def visit_features(visits: DataFrame, seasons: DataFrame) -> DataFrame:
    """Visit-level modelling frame (outcome kept as ``admit_int``)."""
    v = with_season(visits, seasons).withColumns(model_inputs()).withColumns({
        "admit_int": F.col("admit").cast("int"), "late_int": flag_int(late_triage())})
    return v.select(*ENCOUNTER_FEATURE_COLUMNS, "date")


def encounter_frame(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    visits = curate_visits(t.encounters, (
        "encounter_id", "ts", "date", "site", "age", "esi", "arrival", "wait_min", "admit", *P.ASSAYS))
    return visit_features(visits, t.day_seasons)


def encounter_features(spark: SparkSession, root: str) -> DataFrame:
    return encounter_frame(spark, root).select(*ENCOUNTER_FEATURE_COLUMNS)


def patient_frame(visits: DataFrame, patients: DataFrame,
                  placeholder: str = P.PLACEHOLDER_PATIENT) -> DataFrame:
    roll = patient_history_rollup(visits, patients)
    j = roll.where((F.col("visits") >= 1) & (F.col("patient_id") != placeholder)) \
        .join(patients.select("patient_id", "age", *P.COMORBIDITIES), "patient_id")
    comorbid = sum(flag_int(is_true(c)) for c in P.COMORBIDITIES)
    return j.select("patient_id", "age", F.log1p("visits").alias("log_visits"), "admits",
                    "avg_esi", comorbid.cast("int").alias("comorbid"), "recency_days")


def patient_features_frame(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return patient_frame(curate_visits(t.encounters, ("ts", "patient_id", "esi", "admit")), curate_register(t.patients))


def patient_features(spark: SparkSession, root: str) -> DataFrame:
    return patient_features_frame(spark, root)


# --- splits -----------------------------------------------------------------

def cutoff_date(frame: DataFrame, date_col: str = "date", q: float = P.TRAIN_FRACTION) -> Column:
    """The q quantile of the rows' dates (interpolated on day numbers), floored.

    Exact percentile keeps one counter per distinct day, so its state is
    bounded by the calendar, not by the number of rows.
    """
    p = frame.select(F.percentile(F.unix_date(F.col(date_col)), F.lit(q))).scalar()
    return F.date_from_unix_date(F.floor(p).cast("int"))


def with_time_split(frame: DataFrame, date_col: str = "date", q: float = P.TRAIN_FRACTION):
    cut = cutoff_date(frame, date_col, q)
    return frame.withColumn("cutoff", cut).withColumn(
        "split", F.when(F.col(date_col) <= F.col("cutoff"), "train").otherwise("test"))


def time_split(spark: SparkSession, root: str) -> DataFrame:
    enc = split_outcomes(spark, root)
    days = with_time_split(model_days(census_frame(spark, root)))
    a = enc.select(F.lit("encounters").alias("frame"),
                   F.col("encounter_id").cast("string").alias("row_key"), "split", "cutoff")
    b = days.select(F.lit("daily").alias("frame"),
                    F.concat_ws("/", F.date_format("date", "yyyy-MM-dd"), "site").alias("row_key"),
                    "split", "cutoff")
    return a.unionByName(b)


def with_random_split(frame: DataFrame, keys=("date", "site"), seed: int = 0,
                      train_share: float = P.TRAIN_FRACTION) -> DataFrame:
    """Seeded split from a hash of the row's key: repeatable, partition-independent."""
    h = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(seed)), F.lit(10_000))
    return frame.withColumn("split", F.when(h < int(train_share * 10_000), "train").otherwise("test"))


def random_split(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    days = with_random_split(model_days(census_frame(spark, root)), seed=seed)
    return days.select("date", "site", "split")


def split_outcomes(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """encounter_id, date, admit_int and split of every current visit, with ``columns`` of it; far less to read than all features."""
    visits = curate_visits(Tables(spark, root).encounters, ("encounter_id", "date", "admit", *columns))
    return with_time_split(visits.withColumn("admit_int", F.col("admit").cast("int")).drop("admit"))


def split_days(spark: SparkSession, root: str) -> DataFrame:
    return with_time_split(model_days(census_frame(spark, root)))


# --- fitted preparation -----------------------------------------------------

@dataclass
class PrepStats:
    """Train-only statistics: medians, means, population spreads and levels."""

    numerics: tuple[str, ...]
    medians: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float | None] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    levels: dict[str, list[str]] = field(default_factory=dict)


def fit_prep(train: DataFrame, numerics=P.ADMIT_NUMERICS, categoricals=P.ADMIT_CATEGORICALS):
    """Fit imputation medians, scaling and one-hot levels on training rows only."""
    medians: dict[str, float | None] = {}
    means: dict[str, float | None] = {}
    stds: dict[str, float] = {}
    if numerics:
        med = train.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in numerics]).first()
        medians = {c: med[c] for c in numerics}
        filled = [F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) if medians[c] is not None
                  else F.col(c).cast("double") for c in numerics]
        mom = train.agg(*[F.avg(x).alias(f"m_{c}") for x, c in zip(filled, numerics)],
                        *[F.stddev_pop(x).alias(f"s_{c}") for x, c in zip(filled, numerics)]).first()
        stds = {c: (mom[f"s_{c}"] if mom[f"s_{c}"] else 1.0) for c in numerics}
        means = {c: mom[f"m_{c}"] for c in numerics}
    levels = {}
    if categoricals:
        # One pass for every categorical; each set is bounded by its declared levels.
        row = train.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in categoricals]).first()
        levels = {c: list(row[c]) for c in categoricals}
    return PrepStats(tuple(numerics), medians, means, stds, levels)


def _sql_num(x) -> str:
    return "NULL" if x is None else repr(float(x))


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def prep_sql(stats: PrepStats) -> tuple[str, list[str]]:
    """One SELECT that imputes, scales and one-hot encodes; and the feature names."""
    exprs, names = [], []
    for c in stats.numerics:
        x = f"CAST({c} AS DOUBLE)"
        if stats.medians[c] is not None:
            x = f"coalesce({x}, {_sql_num(stats.medians[c])})"
        mean = stats.means[c] if stats.means[c] is not None else 0.0
        exprs.append(f"({x} - {_sql_num(mean)}) / {_sql_num(stats.stds[c])} AS z_{c}")
        names.append(c)
    for c, lv in stats.levels.items():
        for i, level in enumerate(lv):
            exprs.append(f"CASE WHEN {c} = {_sql_str(level)} THEN 1.0 ELSE 0.0 END AS oh_{c}_{i}")
            names.append(f"{c}={level}")
    return "SELECT *, " + ", ".join(exprs) + " FROM __THIS__", names


def feature_columns(stats: PrepStats) -> list[str]:
    cols = [f"z_{c}" for c in stats.numerics]
    for c, lv in stats.levels.items():
        cols += [f"oh_{c}_{i}" for i in range(len(lv))]
    return cols


def prep_stage(stats: PrepStats) -> SQLTransformer:
    sql, _ = prep_sql(stats)
    return SQLTransformer(statement=sql)


def scaled_visits(spark: SparkSession, root: str) -> DataFrame:
    visits = encounter_frame(spark, root).select("encounter_id", "date", *P.ADMIT_NUMERICS)
    frame = with_time_split(keep_columns(spark, visits, "scaled-visits"))
    stats = fit_prep(frame.where(F.col("split") == "train"), categoricals=())
    out = prep_stage(stats).transform(frame)
    return out.select("encounter_id", "split", *[F.col(f"z_{c}").alias(c) for c in stats.numerics])


def scale_impute_train(spark: SparkSession, root: str) -> DataFrame:
    return scaled_visits(spark, root)


def one_hot_long(frame: DataFrame, stats: PrepStats) -> DataFrame:
    pairs = []
    for c, lv in stats.levels.items():
        for level in lv:
            pairs.append(F.struct(F.lit(f"{c}={level}").alias("feature"),
                                  F.when(F.col(c) == level, 1.0).otherwise(0.0).alias("value")))
    return frame.select("encounter_id", F.inline(F.array(*pairs)))


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    visits = with_season(curate_visits(t.encounters, ("encounter_id", "date", "site", "arrival")), t.day_seasons)
    frame = with_time_split(keep_columns(spark, visits, "category-levels"))
    stats = fit_prep(frame.where(F.col("split") == "train"), numerics=())
    return one_hot_long(frame, stats)


# --- target encodings and weights ---------------------------------------------

def full_target_mean(visits: DataFrame, key: str = "condition") -> DataFrame:
    """Full-table mean admission per level on every row: a deliberate leak."""
    means = visits.groupBy(key).agg(F.avg(F.col("admit").cast("int")).alias("te"))
    return visits.select("encounter_id", key).join(F.broadcast(means), key, "left") \
        .select("encounter_id", key, "te")


def target_mean_leak(spark: SparkSession, root: str) -> DataFrame:
    return full_target_mean(curate_visits(Tables(spark, root).encounters, ("encounter_id", "condition", "admit")))


def out_of_fold_encoding(frame: DataFrame, key: str = "arrival", label: str = "admit_int",
                         folds: int = 5) -> DataFrame:
    """Target encoding from the other training folds; test rows use all of train.

    Per-(level, fold) sums are subtracted from the level totals, so no row's
    own label reaches its encoding and nothing is joined row-to-row.
    """
    fold = F.pmod(F.col("encounter_id"), F.lit(folds))
    train = frame.where(F.col("split") == "train")
    labelled = train.where(F.col(label).isNotNull())
    overall = labelled.select(F.avg(label)).scalar()
    lvl = labelled.groupBy(key).agg(F.sum(label).alias("_s"), F.count(label).alias("_n"))
    lf = labelled.groupBy(key, fold.alias("_fold")).agg(F.sum(label).alias("_sf"),
                                                         F.count(label).alias("_nf"))
    tr = train.select("encounter_id", "split", key, fold.alias("_fold")) \
        .join(F.broadcast(lvl), key, "left").join(F.broadcast(lf), [key, "_fold"], "left")
    oof = F.try_divide(F.col("_s") - F.coalesce("_sf", F.lit(0)),
                       (F.col("_n") - F.coalesce("_nf", F.lit(0))).cast("double"))
    tr = tr.select("encounter_id", "split", F.coalesce(oof, overall).alias("te"))
    te = frame.where(F.col("split") != "train").select("encounter_id", "split", key) \
        .join(F.broadcast(lvl), key, "left") \
        .select("encounter_id", "split",
                F.coalesce(F.try_divide(F.col("_s"), F.col("_n").cast("double")), overall).alias("te"))
    return tr.unionByName(te)


def target_encode_oof(spark: SparkSession, root: str) -> DataFrame:
    return out_of_fold_encoding(split_outcomes(spark, root, "arrival"))


def balanced_weights(train: DataFrame, label: str = "admit_int") -> DataFrame:
    """Row weight n / (2 x class count) from the labelled training rows."""
    lab = train.where(F.col(label).isNotNull())
    counts = lab.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    n = lab.select(F.count(F.lit(1))).scalar()
    return lab.join(F.broadcast(counts), label).withColumn(
        "weight", n / (2 * F.col("_c"))).drop("_c")


def balanced_class_weights(spark: SparkSession, root: str) -> DataFrame:
    frame = split_outcomes(spark, root).where(F.col("split") == "train")
    return balanced_weights(frame).select("encounter_id", "admit_int", "weight")


def spread(frame: DataFrame, columns=P.SEGMENT_FEATURES) -> DataFrame:
    wide = frame.agg(*[F.when(F.count(F.lit(1)) >= 2, F.stddev_samp(F.coalesce(
        F.col(c).cast("double"), F.lit(0.0)))).alias(c) for c in columns])
    args = ", ".join(f"'{c}', {c}" for c in columns)
    return wide.select(F.expr(f"stack({len(columns)}, {args}) AS (feature, std)"))


def column_spread(spark: SparkSession, root: str) -> DataFrame:
    return spread(patient_features_frame(spark, root))


def split_balance(frame: DataFrame, label: str = "admit_int") -> DataFrame:
    return frame.where(F.col(label).isNotNull()).groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg(label).alias("positive_rate")
    ).withColumn("baseline_accuracy", 1 - F.col("positive_rate"))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return split_balance(split_outcomes(spark, root))


# --- DuckDB reference SQL -------------------------------------------------

ENCOUNTER_FEATURES_CTE_SQL = """
encounter_features AS (
  SELECT v.encounter_id, v.ts, v.site, v.arrival, s.season, v.age, v.esi AS esi_n,
         CAST(hour(v.ts) AS INTEGER) AS hour,
         CAST(CASE WHEN hour(v.ts) IN (10, 11, 17, 18, 19) THEN 1 ELSE 0 END AS INTEGER) AS rush,
         v.spo2, v.hr, v.temp_c, v.sbp, v.wbc, v.lactate AS lactate_f, v.troponin AS troponin_f,
         CAST(v.admit AS INTEGER) AS admit_int,
         CAST(CASE WHEN coalesce(v.esi <= 2 AND v.wait_min > 20, false) THEN 1 ELSE 0 END AS INTEGER) AS late_int,
         v.date
  FROM current_visits v LEFT JOIN day_seasons s ON s.day = v.date)
"""

ENC_SPLIT_SQL = """
enc_split AS (
  SELECT *, CASE WHEN date <= cutoff THEN 'train' ELSE 'test' END AS split
  FROM encounter_features, (SELECT CAST(to_days(CAST(floor(quantile_cont(date - DATE '1970-01-01', 0.75))
                                     AS INTEGER)) + DATE '1970-01-01' AS DATE) AS cutoff
                            FROM encounter_features))
"""

DAY_SPLIT_SQL = """
day_split AS (
  SELECT *, CASE WHEN date <= cutoff THEN 'train' ELSE 'test' END AS split
  FROM daily_features, (SELECT CAST(to_days(CAST(floor(quantile_cont(date - DATE '1970-01-01', 0.75))
                                     AS INTEGER)) + DATE '1970-01-01' AS DATE) AS cutoff
                        FROM daily_features))
"""

_ENC = f"WITH {CURRENT_VISITS_SQL}, {ENCOUNTER_FEATURES_CTE_SQL}"
_DAYS = f"{CURRENT_VISITS_SQL}, {SITE_DAYS_SQL}, {LAGS_SQL}, {DAILY_FEATURES_CTE_SQL}"

ENCOUNTER_FEATURES_SQL = f"""{_ENC}
SELECT {", ".join(ENCOUNTER_FEATURE_COLUMNS)} FROM encounter_features
"""

PATIENT_FEATURES_CTE_SQL = """
patient_features AS (
  SELECT p.patient_id, p.age, ln(1 + r.visits) AS log_visits, r.admits, r.avg_esi,
         CAST((CASE WHEN p.htn THEN 1 ELSE 0 END) + (CASE WHEN p.dm THEN 1 ELSE 0 END)
              + (CASE WHEN p.copd THEN 1 ELSE 0 END) + (CASE WHEN p.cad THEN 1 ELSE 0 END) AS INTEGER) AS comorbid,
         r.recency_days
  FROM current_patients p JOIN rollup r USING (patient_id)
  WHERE r.visits >= 1 AND p.patient_id <> 'P0000')
"""

ROLLUP_CTE_SQL = """
rollup AS (
  SELECT p.patient_id, coalesce(per.visits, 0) AS visits, coalesce(per.admits, 0) AS admits,
         per.avg_esi,
         CAST(coalesce(floor((epoch_us((SELECT max(ts) FROM current_visits)) - epoch_us(per.last_visit))
                             / 86400000000.0), 999) AS INTEGER) AS recency_days
  FROM current_patients p LEFT JOIN (
    SELECT patient_id, count(*) AS visits, count(*) FILTER (WHERE admit) AS admits, max(ts) AS last_visit,
           avg(esi) AS avg_esi FROM current_visits GROUP BY patient_id) per USING (patient_id))
"""

PATIENT_FEATURES_SQL = f"""WITH {CURRENT_VISITS_SQL}, {CURRENT_PATIENTS_SQL}, {ROLLUP_CTE_SQL},
{PATIENT_FEATURES_CTE_SQL}
SELECT * FROM patient_features
"""

TIME_SPLIT_SQL = f"""WITH {_DAYS}, {ENCOUNTER_FEATURES_CTE_SQL}, {ENC_SPLIT_SQL}, {DAY_SPLIT_SQL}
SELECT 'encounters' AS frame, CAST(encounter_id AS VARCHAR) AS row_key, split, cutoff FROM enc_split
UNION ALL
SELECT 'daily', strftime(date, '%Y-%m-%d') || '/' || site, split, cutoff FROM day_split
"""

_SCALE_COLS = P.ADMIT_NUMERICS

SCALE_IMPUTE_TRAIN_SQL = f"""{_ENC}, {ENC_SPLIT_SQL},
med AS (SELECT {", ".join(f"median(CAST({c} AS DOUBLE)) AS {c}" for c in _SCALE_COLS)}
        FROM enc_split WHERE split = 'train'),
filled AS (SELECT e.encounter_id, e.split,
                  {", ".join(f"coalesce(CAST(e.{c} AS DOUBLE), med.{c}) AS {c}" for c in _SCALE_COLS)}
           FROM enc_split e CROSS JOIN med),
mom AS (SELECT {", ".join(f"avg({c}) AS m_{c}, coalesce(nullif(stddev_pop({c}), 0), 1) AS s_{c}" for c in _SCALE_COLS)}
        FROM filled WHERE split = 'train')
SELECT encounter_id, split, {", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in _SCALE_COLS)}
FROM filled CROSS JOIN mom
"""

ONE_HOT_ENCODE_SQL = f"""{_ENC}, {ENC_SPLIT_SQL},
lv AS (SELECT DISTINCT 'site' AS col, site AS level FROM enc_split WHERE split = 'train' AND site IS NOT NULL
       UNION SELECT DISTINCT 'arrival', arrival FROM enc_split WHERE split = 'train' AND arrival IS NOT NULL
       UNION SELECT DISTINCT 'season', season FROM enc_split WHERE split = 'train' AND season IS NOT NULL)
SELECT e.encounter_id, lv.col || '=' || lv.level AS feature,
       CAST(CASE WHEN (lv.col = 'site' AND e.site = lv.level) OR (lv.col = 'arrival' AND e.arrival = lv.level)
                 OR (lv.col = 'season' AND e.season = lv.level) THEN 1 ELSE 0 END AS DOUBLE) AS value
FROM enc_split e CROSS JOIN lv
"""

TARGET_MEAN_LEAK_SQL = f"""WITH {CURRENT_VISITS_SQL}
SELECT encounter_id, condition, avg(CAST(admit AS INTEGER)) OVER (PARTITION BY condition) AS te
FROM current_visits
"""

TARGET_ENCODE_OOF_SQL = f"""{_ENC}, {ENC_SPLIT_SQL},
tr AS (SELECT *, encounter_id % 5 AS fold FROM enc_split WHERE split = 'train'),
lab AS (SELECT * FROM tr WHERE admit_int IS NOT NULL),
overall AS (SELECT avg(admit_int) AS m FROM lab),
lvl AS (SELECT arrival, sum(admit_int) AS s, count(*) AS n FROM lab GROUP BY arrival),
lf AS (SELECT arrival, fold, sum(admit_int) AS sf, count(*) AS nf FROM lab GROUP BY arrival, fold)
SELECT t.encounter_id, t.split,
       coalesce(CASE WHEN lvl.n - coalesce(lf.nf, 0) > 0
                     THEN (lvl.s - coalesce(lf.sf, 0)) / (lvl.n - coalesce(lf.nf, 0)) END, overall.m) AS te
FROM tr t LEFT JOIN lvl USING (arrival) LEFT JOIN lf ON lf.arrival = t.arrival AND lf.fold = t.fold
CROSS JOIN overall
UNION ALL
SELECT e.encounter_id, e.split, coalesce(lvl.s / lvl.n, overall.m)
FROM enc_split e LEFT JOIN lvl USING (arrival) CROSS JOIN overall WHERE e.split <> 'train'
"""

BALANCED_CLASS_WEIGHTS_SQL = f"""{_ENC}, {ENC_SPLIT_SQL},
lab AS (SELECT * FROM enc_split WHERE split = 'train' AND admit_int IS NOT NULL)
SELECT encounter_id, admit_int,
       (SELECT count(*) FROM lab) / (2
         * count(*) OVER (PARTITION BY admit_int)) AS weight
FROM lab
"""

COLUMN_SPREAD_SQL = f"""WITH {CURRENT_VISITS_SQL}, {CURRENT_PATIENTS_SQL}, {ROLLUP_CTE_SQL},
{PATIENT_FEATURES_CTE_SQL}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CASE WHEN count(*) >= 2 THEN stddev_samp(coalesce(CAST({c} AS DOUBLE), 0)) END AS std "
    f"FROM patient_features" for c in P.SEGMENT_FEATURES)

CLASS_BALANCE_SQL = f"""{_ENC}, {ENC_SPLIT_SQL}
SELECT split, count(*) AS n, avg(admit_int) AS positive_rate, 1 - avg(admit_int) AS baseline_accuracy
FROM enc_split WHERE admit_int IS NOT NULL GROUP BY split
"""
