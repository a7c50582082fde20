"""Slices, groupings, pivots, joins and profiles of current visits.

Conventions that keep these jobs cheap at scale:

* Aggregate before joining.  Visit-level facts are reduced per patient (or
  per site-day) with partial aggregates first, so a join touches one row per
  key and the placeholder patient never concentrates in one task.
* Only tables of fixed size (sites, conditions, assays, calendar days, and
  aggregates keyed by them) are broadcast.
* Ranking windows run over aggregated results, or use a row-number limit
  that Spark evaluates partially before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardspark import presets as P
from wardspark.functions.core import hour_of, is_true, symptom_items, whole_days_between
from wardspark.operators.sequence import prior_stats
from wardspark.plans.census import SITE_DAY_INPUTS, SITE_DAYS_SQL, site_days
from wardspark.plans.curation import (
    CURRENT_PATIENTS_SQL, CURRENT_VISITS_SQL, curate_register, curate_visits,
)
from wardspark.sources.tables import Tables


def _admit_int_col() -> Column:
    return F.col("admit").cast("int")


def _visits(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return curate_visits(Tables(spark, root).encounters, columns)


def _stack(pairs: list[tuple[str, Column]], label: str, value: str) -> Column:
    """A ``stack`` generator turning named columns into (label, value) rows."""
    args = ", ".join(f"'{n}', {e}" for n, e in pairs)
    return F.expr(f"stack({len(pairs)}, {args}) AS ({label}, {value})")


# --- grouping -------------------------------------------------------------

def condition_summary(visits: DataFrame) -> DataFrame:
    """Count, admission rate and mean wait per site and condition, ranked by size."""
    g = visits.groupBy("site", "condition").agg(
        F.count(F.lit(1)).alias("n"), F.avg(_admit_int_col()).alias("admit_rate"),
        F.avg("wait_min").alias("avg_wait"))
    # The ranking window runs over the grouped result (one row per pair).
    w = Window.orderBy(F.desc("n"), "site", "condition")
    return g.withColumn("pos", F.row_number().over(w).cast("int"))


def site_condition_summary(spark: SparkSession, root: str) -> DataFrame:
    return condition_summary(_visits(spark, root, "site", "wait_min", "condition", "admit"))


def frequency_table(visits: DataFrame, columns=("arrival", "condition", "esi_raw")) -> DataFrame:
    """Frequency of each value of each column, ranked within the column."""
    parts = [visits.groupBy(F.col(c).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("n")).select(F.lit(c).alias("column_name"), "value", "n")
        for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.col("value").asc_nulls_last())
    return out.withColumn("pos", F.row_number().over(w).cast("int"))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return frequency_table(_visits(spark, root, "esi_raw", "arrival", "condition"))


def modal_values(visits: DataFrame, group: str = "site", value: str = "condition",
                 order: str = "encounter_id") -> DataFrame:
    """Most frequent value per group; a tie goes to the value seen first."""
    counts = visits.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"),
                                              F.min(order).alias("_first"))
    w = Window.partitionBy(group).orderBy(F.desc("n"), "_first")
    totals = Window.partitionBy(group)
    ranked = counts.select("*", F.row_number().over(w).alias("_r"),
                           F.sum("n").over(totals).alias("_total"))
    return ranked.where("_r = 1").select(group, value, "n",
                                         (F.col("n") / F.col("_total")).alias("share"))


def modal_condition(spark: SparkSession, root: str) -> DataFrame:
    return modal_values(_visits(spark, root, "encounter_id", "site", "condition"))


def hourly_mix(spark: SparkSession, root: str) -> DataFrame:
    v = curate_visits(Tables(spark, root).encounters, ("ts", "arrival"))
    return v.groupBy(hour_of("ts").alias("hour"), "arrival").agg(F.count(F.lit(1)).alias("n"))


def _condition_names(conditions: DataFrame) -> list[str]:
    """Declared condition names in order: a fixed-size dimension, read once."""
    return [r.condition for r in conditions.orderBy("ord").select("condition").collect()]


def crosstab(visits: DataFrame, names: list[str], row: str = "site",
             col: str = "condition") -> DataFrame:
    """Wide counts, one column per level (lower-case name), zero for empty cells."""
    return visits.groupBy(row).agg(*[
        F.count_if(F.col(col) == n).alias(n.lower()) for n in names])


def crosstab_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return crosstab(curate_visits(t.encounters, ("site", "condition")), _condition_names(t.conditions))


def pivot_rate(visits: DataFrame, hours: range = range(24)) -> DataFrame:
    """Wide admission rate per site and hour; an empty cell stays missing."""
    h = hour_of("ts")
    return visits.groupBy("site").agg(*[
        F.avg(F.when(h == i, _admit_int_col())).alias(f"h{i}") for i in hours])


def pivot_admit_rate(spark: SparkSession, root: str) -> DataFrame:
    return pivot_rate(_visits(spark, root, "ts", "site", "admit"))


def dense_grid(visits: DataFrame, sites: DataFrame, conditions: DataFrame,
               esi_levels=(1, 2, 3, 4, 5)) -> DataFrame:
    """Counts for every site x condition x ESI combination, zero where none.

    The grid is generated from the fixed-size dimensions (no join between
    them); observed counts are aggregated first and joined onto it.
    """
    names = conditions.select(F.collect_list("condition")).scalar()
    grid = sites.select("site", F.explode(names).alias("condition")) \
        .select("*", F.explode(F.array(*[F.lit(e) for e in esi_levels])).alias("esi"))
    counts = visits.where(F.col("esi").isNotNull()).groupBy("site", "condition", "esi") \
        .agg(F.count(F.lit(1)).alias("n"))
    return F.broadcast(grid).join(counts, ["site", "condition", "esi"], "left").select(
        "site", "condition", F.col("esi").cast("int"), F.coalesce("n", F.lit(0)).alias("n"))


def dense_site_condition_grid(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dense_grid(curate_visits(t.encounters, ("site", "condition", "esi")), t.sites, t.conditions)


def share_above_group_mean(visits: DataFrame, group: str = "site", value: str = "wait_min"):
    """Per group: mean, count and share of rows strictly above the group mean.

    The group mean is an aggregate joined back (a broadcast of one row per
    group) rather than a window, which would put each group in one task.
    """
    v = visits.where(F.col(value).isNotNull())
    means = v.groupBy(group).agg(F.avg(value).alias("site_mean"))
    ratio = F.try_divide(F.col(value), F.col("site_mean"))
    return v.join(F.broadcast(means), group).groupBy(group, "site_mean").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(is_true(ratio > 1).cast("int")).alias("share_slower"),
    ).select(group, "site_mean", "n", "share_slower")


def share_above_site_mean(spark: SparkSession, root: str) -> DataFrame:
    return share_above_group_mean(_visits(spark, root, "site", "wait_min"))


CARDINALITY_COLUMNS = ("encounter_id", "patient_id", "site", "arrival", "condition", "esi",
                       "symptoms")


def cardinality(raw: DataFrame, columns=CARDINALITY_COLUMNS) -> DataFrame:
    """Exact distinct non-null values and nulls per column.

    Each column is read and counted by itself; counting all at once would keep a row as wide as all of them for each value.
    """
    counts = [raw.agg(F.count_distinct(c).alias("distinct"), F.count_if(F.col(c).isNull()).alias("nulls"))
              .select(F.lit(c).alias("column_name"), "distinct", "nulls") for c in columns]
    return reduce(DataFrame.unionByName, counts)


def distinct_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return cardinality(Tables(spark, root).encounters)


def profile(raw: DataFrame) -> DataFrame:
    """Per column of the raw table: type, nulls (NaN counts for doubles) and share."""
    fields = raw.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        miss = F.col(f.name).isNull()
        if f.dataType.simpleString() == "double":
            miss = miss | F.isnan(f.name)
        aggs.append(F.count_if(miss).alias(f"n_{f.name}"))
    wide = raw.agg(*aggs)
    args = ", ".join(f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', n_{f.name}"
                     for i, f in enumerate(fields))
    long = wide.select("_rows", F.expr(
        f"stack({len(fields)}, {args}) AS (pos, column_name, type, nulls)"))
    return long.select(F.col("pos").cast("int"), "column_name", "type",
                       F.col("_rows").alias("rows"), "nulls",
                       F.try_divide("nulls", "_rows").alias("null_share"))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile(Tables(spark, root).encounters)


def box_stats(visits: DataFrame, seasons: DataFrame) -> DataFrame:
    """Five-number summary of wait per ESI and season (exact, interpolated).

    Waits are stored at one decimal, so the exact percentile's state (one
    counter per distinct value) is small whatever the volume.
    """
    v = visits.where(F.col("esi").isNotNull() & F.col("wait_min").isNotNull()) \
        .join(F.broadcast(seasons.select(F.col("day").alias("date"), "season")), "date", "left")
    q = F.percentile("wait_min", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return v.groupBy("esi", "season").agg(
        F.count(F.lit(1)).alias("n"), F.min("wait_min").alias("min"), q.alias("_q"),
        F.max("wait_min").alias("max"),
    ).select("esi", "season", "n", "min", F.col("_q")[0].alias("q1"),
             F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max")


def wait_box_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return box_stats(curate_visits(t.encounters, ("date", "esi", "wait_min")), t.day_seasons)


CORR_COLUMNS = ("encounters", "admit_rate", "avg_wait", "late_triage_rate", "avg_los",
                "ambulance_share", "avg_esi", "flu_wave")


def _pearson(x: str, y: str) -> tuple[Column, Column]:
    """Pearson r over rows where both are present; null when undefined."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    n = F.regr_count(ys, xs)
    r = F.when(n >= 2, F.try_divide(F.regr_sxy(ys, xs),
                                    F.sqrt(F.regr_sxx(ys, xs) * F.regr_syy(ys, xs))))
    return n, r


def correlation_matrix(frame: DataFrame, columns=CORR_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, pairwise complete."""
    aggs, names = [], []
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            n, r = _pearson(x, y)
            aggs += [n.alias(f"n_{i}_{j}"), r.alias(f"r_{i}_{j}")]
            names.append((x, y, i, j))
    wide = frame.agg(*aggs)
    args = ", ".join(f"'{x}', '{y}', n_{i}_{j}, r_{i}_{j}" for x, y, i, j in names)
    return wide.select(F.expr(f"stack({len(names)}, {args}) AS (x, y, n, r)"))


def corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return correlation_matrix(site_days(curate_visits(t.encounters, SITE_DAY_INPUTS), t.day_seasons))


def correlation_by_group(frame: DataFrame, x: str = "encounters", y: str = "avg_wait",
                         group: str = "site") -> DataFrame:
    """Per-group and pooled Pearson correlation, to expose sign reversals."""
    rows = frame.where(F.col(y).isNotNull() & F.col(x).isNotNull())
    n, r = _pearson(x, y)
    per = rows.groupBy(group).agg(n.alias("n"), r.alias("r"))
    pooled = rows.agg(n.alias("n"), r.alias("r")).select(
        F.lit(None).cast("string").alias(group), "n", "r")
    return per.unionByName(pooled).select(group, F.col("n").cast("long"), "r")


def corr_by_site(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return correlation_by_group(site_days(curate_visits(t.encounters, SITE_DAY_INPUTS), t.day_seasons))


def column_cohorts(visits: DataFrame, cohorts: dict[str, Column]) -> DataFrame:
    """Size, admission rate and mean wait of several named cohorts in one scan."""
    aggs = []
    for i, (name, pred) in enumerate(cohorts.items()):
        hit = is_true(pred)
        aggs += [F.count_if(hit).alias(f"n{i}"),
                 F.avg(F.when(hit, _admit_int_col())).alias(f"a{i}"),
                 F.avg(F.when(hit, F.col("wait_min"))).alias(f"w{i}")]
    wide = visits.agg(*aggs)
    args = ", ".join(f"'{name}', n{i}, a{i}, w{i}" for i, name in enumerate(cohorts))
    return wide.select(F.expr(
        f"stack({len(cohorts)}, {args}) AS (cohort, n, admit_rate, avg_wait)"))


def default_cohorts(site: str = "Northgate", sites=("Northgate", "Riverside"),
                    arrivals=("walk_in", "ambulance"), esis=(1, 2, 3)) -> dict[str, Column]:
    e, s, a = F.col("esi"), F.col("site"), F.col("arrival")
    empty: tuple[str, ...] = ()
    return {
        "hypoxic": F.col("spo2") < P.HYPOXIA_SPO2,
        "high_acuity_site": (s == site) & e.isin(1, 2),
        "selected": s.isin(*sites) & a.isin(*arrivals) & e.isin(*esis),
        "empty": s.isin(*empty) if empty else F.lit(False),
    }


def cohort_filters(spark: SparkSession, root: str) -> DataFrame:
    return column_cohorts(_visits(spark, root, "site", "esi", "arrival", "wait_min", "admit", "spo2"), default_cohorts())


def boundary_days(spark: SparkSession, root: str) -> DataFrame:
    """Visits of the first and the last ledger day (scalar subqueries as bounds)."""
    v = _visits(spark, root, "encounter_id", "date", "site")
    first = v.select(F.min("date")).scalar()
    last = v.select(F.max("date")).scalar()
    cols = ["encounter_id", "date", "site"]
    return v.where(F.col("date") == first).select(F.lit("first").alias("which"), *cols) \
        .unionByName(v.where(F.col("date") == last).select(F.lit("last").alias("which"), *cols))


# --- joins ----------------------------------------------------------------

def _per_patient(visits: DataFrame) -> DataFrame:
    """Visit outcomes pre-aggregated per patient before any join."""
    return visits.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(is_true("admit")).alias("_admits"),
        F.count("admit").alias("_known"))


def payer_rates(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Admission rate per payer of the visit's current patient row."""
    per = _per_patient(visits)
    dim = patients.select("patient_id", "payer", "copd")
    j = per.join(dim, "patient_id", "left")
    return j.groupBy("payer").agg(
        F.sum("_n").alias("n"), F.sum("_admits").alias("admits"),
        F.try_divide(F.sum("_admits"), F.sum("_known")).cast("double").alias("admit_rate"),
        (F.sum(F.when(is_true("copd"), F.col("_n")).otherwise(0)) / F.sum("_n")).alias("copd_share"),
    )


def admit_rate_by_payer(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return payer_rates(curate_visits(t.encounters, ("patient_id", "admit")), curate_register(t.patients))


def baseline_gap(visits: DataFrame, conditions: DataFrame) -> DataFrame:
    g = visits.groupBy("condition").agg(F.count(F.lit(1)).alias("n"),
                                        F.avg(_admit_int_col()).alias("admit_rate"))
    return g.join(F.broadcast(conditions.select("condition", "admit_base")), "condition") \
        .select("condition", "n", "admit_rate", "admit_base",
                (F.col("admit_rate") - F.col("admit_base")).alias("gap"))


def condition_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return baseline_gap(curate_visits(t.encounters, ("condition", "admit")), t.conditions)


def join_counts(visits: DataFrame, register: DataFrame) -> DataFrame:
    """How a left join of visits to the raw register behaves, from per-key counts."""
    left = visits.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_v"))
    right = register.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_k"))
    j = left.join(right, "patient_id", "left")
    fan = right.where(F.col("_k") > 1).select(F.count(F.lit(1))).scalar()
    return j.agg(
        F.sum("_v").alias("left_rows"),
        F.sum(F.col("_v") * F.coalesce("_k", F.lit(1))).alias("left_join_rows"),
        F.sum(F.when(F.col("_k").isNotNull(), F.col("_v")).otherwise(0)).alias("matched"),
    ).select(F.coalesce("left_rows", F.lit(0)).cast("long").alias("left_rows"),
             F.coalesce("left_join_rows", F.lit(0)).cast("long").alias("left_join_rows"),
             F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
             fan.cast("long").alias("fanout_keys"))


def join_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return join_counts(curate_visits(t.encounters, ("patient_id",)), t.patients)


def unmatched(visits: DataFrame, patients: DataFrame) -> DataFrame:
    per = visits.groupBy("patient_id").agg(F.count(F.lit(1)).alias("visits"))
    ids = patients.select("patient_id").distinct()
    visit_only = per.join(ids, "patient_id", "left_anti").select(
        F.lit("visit_only").alias("side"), "patient_id", "visits")
    patient_only = ids.join(per, "patient_id", "left_anti").select(
        F.lit("patient_only").alias("side"), "patient_id", F.lit(0).cast("long").alias("visits"))
    return visit_only.unionByName(patient_only)


def unmatched_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unmatched(curate_visits(t.encounters, ("patient_id",)), t.patients)


# --- imputation and windows ----------------------------------------------

def median_fill_report(visits: DataFrame, value: str = "lactate", keys=("site", "esi")):
    """Group medians and what filling missing values with them changes.

    Everything comes from one grouped pass: the mean after filling is
    (sum + filled x median) / (present + filled).
    """
    x = F.col(value)
    g = visits.groupBy(*keys).agg(
        F.median(value).alias("median"), F.count_if(x.isNull()).alias("missing"),
        F.sum(value).alias("_sum"), F.count(value).alias("_present"),
        F.avg(value).alias("mean_before"))
    filled = F.when(F.col("median").isNotNull(), F.col("missing")).otherwise(F.lit(0))
    after = F.try_divide(F.col("_sum") + filled * F.coalesce("median", F.lit(0.0)),
                         F.col("_present") + filled)
    return g.select(*keys, "median", "missing", filled.cast("long").alias("filled"),
                    "mean_before", after.alias("mean_after"))


def impute_lactate_median(spark: SparkSession, root: str) -> DataFrame:
    return median_fill_report(_visits(spark, root, "site", "esi", "lactate"))


def share_of_group_total(visits: DataFrame, value: str = "wait_min", keys=("site", "date")):
    """Each row's value as a share of its group's total.

    Group totals are keyed by site and day, a calendar-bounded table, so they
    are broadcast back instead of windowing every group in one task.
    """
    totals = visits.groupBy(*keys).agg(F.sum(value).alias("total_wait"))
    j = visits.select("encounter_id", *keys, value).join(F.broadcast(totals), list(keys), "left")
    return j.select("encounter_id", *keys, F.coalesce("total_wait", F.lit(None).cast("double"))
                    .alias("total_wait"),
                    F.try_divide(F.col(value), F.col("total_wait")).alias("share"))


def share_of_site_day_wait(spark: SparkSession, root: str) -> DataFrame:
    return share_of_group_total(_visits(spark, root, "encounter_id", "date", "site", "wait_min"))


def patient_priors(visits: DataFrame) -> DataFrame:
    """Earlier visits and admissions of the same patient, from the past only."""
    seq = prior_stats(visits.select("encounter_id", "patient_id", "ts", "admit"),
                      "patient_id", "ts", "encounter_id", flag="admit")
    return seq.select("encounter_id", "patient_id", F.col("_prior_n").alias("prior_visits"),
                      F.col("_prior_flag").alias("prior_admits"),
                      whole_days_between("_prev_ts", "ts").alias("days_since_prev"))


def prior_visits(spark: SparkSession, root: str) -> DataFrame:
    return patient_priors(_visits(spark, root, "encounter_id", "ts", "patient_id", "admit"))


# --- ordering, limits and sampling ----------------------------------------

def top_groups(visits: DataFrame, assays: DataFrame, k_groups: int = 12, k_assays: int = 8):
    g = visits.groupBy("site", "condition").agg(F.count(F.lit(1)).alias("n"))
    wg = Window.orderBy(F.desc("n"), "site", "condition")
    groups = g.select(F.lit("group").alias("part"), F.row_number().over(wg).cast("int").alias("pos"),
                      F.concat_ws("/", "site", "condition").alias("name"),
                      F.col("n").cast("double").alias("value")).where(F.col("pos") <= k_groups)
    wa = Window.orderBy(F.desc("unit_cost"), "assay")
    top = assays.select(F.lit("assay").alias("part"), F.row_number().over(wa).cast("int").alias("pos"),
                        F.col("assay").alias("name"), F.col("unit_cost").alias("value")) \
        .where(F.col("pos") <= k_assays)
    return groups.unionByName(top)


def top_k_groups(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_groups(curate_visits(t.encounters, ("site", "condition")), t.assays)


def first_and_last(visits: DataFrame, n_first: int = 8, n_last: int = 5) -> DataFrame:
    """First visits per site in ledger order and the most recent per site.

    A ``row_number`` filter lets Spark keep only the top rows of each site in
    every partition before shuffling (a partial window group limit).
    """
    cols = ["site", "encounter_id", "ts"]
    w1 = Window.partitionBy("site").orderBy("encounter_id")
    first = visits.select(*cols, F.row_number().over(w1).alias("pos")).where(F.col("pos") <= n_first)
    w2 = Window.partitionBy("site").orderBy(F.desc("ts"), F.desc("encounter_id"))
    last = visits.select(*cols, F.row_number().over(w2).alias("pos")).where(F.col("pos") <= n_last)
    return first.select(F.lit("first").alias("which"), "site", F.col("pos").cast("int"),
                        "encounter_id", "ts").unionByName(
        last.select(F.lit("last").alias("which"), "site", F.col("pos").cast("int"),
                    "encounter_id", "ts"))


def recent_and_first_visits(spark: SparkSession, root: str) -> DataFrame:
    return first_and_last(_visits(spark, root, "encounter_id", "ts", "site"))


def seeded_sample(df: DataFrame, n: int, key: str, seed: int = 1) -> DataFrame:
    """A repeatable sample of ``n`` rows without replacement.

    Rows are ranked by a seeded hash of their key; the top-``n`` is taken
    with a bounded per-partition heap, so every row can be drawn and the
    result does not depend on partitioning.
    """
    return df.orderBy(F.xxhash64(F.col(key), F.lit(seed)), key).limit(n)


def sample_visits(spark: SparkSession, root: str, n: int = 2500, seed: int = 1) -> DataFrame:
    v = _visits(spark, root, "encounter_id", "site", "wait_min").select("encounter_id", "site", "wait_min")
    return seeded_sample(v, n, "encounter_id", seed)


# --- set operations --------------------------------------------------------

def condition_sets(visits: DataFrame, conditions: DataFrame, site: str = "Westport"):
    a = visits.where(F.col("site") == site).select("condition").distinct()
    b = conditions.where(is_true("respiratory")).select("condition").distinct()
    ops = {
        "a": a, "b": b, "a_and_b": a.intersect(b), "a_minus_b": a.subtract(b),
        "b_minus_a": b.subtract(a), "a_or_b": a.union(b).distinct(),
    }
    out = None
    for name, df in ops.items():
        part = df.select(F.lit(name).alias("op"), "condition")
        out = part if out is None else out.unionByName(part)
    return out


def condition_set_ops(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return condition_sets(curate_visits(t.encounters, ("site", "condition")), t.conditions)


# --- lookups and codes -----------------------------------------------------

def lookup(visits: DataFrame, requested: DataFrame) -> DataFrame:
    """Requested ids left-joined to visits; a missing id gives an error row."""
    v = visits.select(F.col("encounter_id").alias("_id"), "site", "patient_id", "ts")
    j = requested.join(v, requested.requested_id == v._id, "left")
    found = F.col("_id").isNotNull()
    return j.select("requested_id", found.alias("found"), "site", "patient_id", "ts",
                    F.when(~found, F.lit("not found")).alias("error"))


def lookup_visits(spark: SparkSession, root: str) -> DataFrame:
    """Look up the smallest and largest visit id and an id that cannot exist."""
    v = _visits(spark, root, "encounter_id", "ts", "site", "patient_id")
    lo = v.select(F.min("encounter_id")).scalar()
    hi = v.select(F.max("encounter_id")).scalar()
    req = spark.range(1).select(F.explode(F.array(lo, hi, F.lit(-1).cast("long")))
                                .alias("requested_id"))
    return lookup(v, F.broadcast(req))


def complete_case(visits: DataFrame, sites: DataFrame, arrivals=P.ARRIVALS,
                  max_wait: float = 120.0) -> DataFrame:
    levels = sites.select(F.sort_array(F.collect_list("site"))).scalar()
    site_code = F.nullif(F.array_position(levels, F.col("site")), F.lit(0)) - 1
    arr = F.array(*[F.lit(a) for a in arrivals])
    arrival_code = F.nullif(F.array_position(arr, F.col("arrival")), F.lit(0)) - 1
    w = F.col("wait_min")
    return visits.na.drop(subset=["lactate", "troponin"]).select(
        "encounter_id", site_code.cast("int").alias("site_code"),
        arrival_code.cast("int").alias("arrival_code"),
        F.when((w <= max_wait) & (w >= 0), w).alias("wait_fix"),
        F.floor(w / 60).cast("long").alias("wait_hours"),
        F.pmod(w, F.lit(60.0)).alias("wait_mod"))


def complete_case_codes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return complete_case(curate_visits(t.encounters, ("encounter_id", "site", "arrival", "wait_min", "lactate", "troponin")), t.sites)


def cooccurrence(visits: DataFrame) -> DataFrame:
    """Pairs of distinct symptoms reported together, with lift, per condition.

    Pairs are generated inside each visit's own short symptom list and then
    aggregated with partial counts.
    """
    items = F.sort_array(F.array_distinct(symptom_items("symptoms")))
    v = visits.select("condition", items.alias("items")).where(F.col("items").isNotNull())
    n = F.size("items")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 2, F.lit(-1))),
        lambda i: F.transform(F.sequence(i + 1, n - 1),
                              lambda j: F.struct(F.col("items")[i].alias("a"),
                                                 F.col("items")[j].alias("b")))))
    pair_rows = v.where(n >= 2).select("condition", F.inline(pairs)).groupBy("condition", "a", "b") \
        .agg(F.count(F.lit(1)).alias("visits"))
    singles = v.select("condition", F.explode("items").alias("item")).groupBy("condition", "item") \
        .agg(F.count(F.lit(1)).alias("c"))
    totals = visits.groupBy("condition").agg(F.count(F.lit(1)).alias("N"))
    sa = singles.select("condition", F.col("item").alias("a"), F.col("c").alias("ca"))
    sb = singles.select("condition", F.col("item").alias("b"), F.col("c").alias("cb"))
    j = pair_rows.join(sa, ["condition", "a"]).join(sb, ["condition", "b"]).join(totals, "condition")
    return j.select("condition", "a", "b", "visits",
                    (F.col("visits") * F.col("N") / (F.col("ca") * F.col("cb"))).alias("lift"))


def symptom_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return cooccurrence(_visits(spark, root, "symptoms", "condition"))


# --- DuckDB reference SQL -------------------------------------------------

_CV = f"WITH {CURRENT_VISITS_SQL}"

SITE_CONDITION_SUMMARY_SQL = f"""{_CV}
SELECT site, condition, count(*) AS n, avg(CAST(admit AS INTEGER)) AS admit_rate,
       avg(wait_min) AS avg_wait,
       CAST(row_number() OVER (ORDER BY count(*) DESC, site, condition) AS INTEGER) AS pos
FROM current_visits GROUP BY site, condition
"""

VALUE_COUNTS_SQL = f"""{_CV},
u AS (
  SELECT 'arrival' AS column_name, arrival AS value, count(*) AS n FROM current_visits GROUP BY 2
  UNION ALL SELECT 'condition', condition, count(*) FROM current_visits GROUP BY 2
  UNION ALL SELECT 'esi_raw', esi_raw, count(*) FROM current_visits GROUP BY 2)
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS pos
FROM u
"""

MODAL_CONDITION_SQL = f"""{_CV},
c AS (SELECT site, condition, count(*) AS n, min(encounter_id) AS first_id
      FROM current_visits GROUP BY site, condition),
r AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY n DESC, first_id) AS rn,
             sum(n) OVER (PARTITION BY site) AS total FROM c)
SELECT site, condition, n, n / total AS share FROM r WHERE rn = 1
"""

HOURLY_MIX_SQL = f"""{_CV}
SELECT CAST(hour(ts) AS INTEGER) AS hour, arrival, count(*) AS n FROM current_visits GROUP BY ALL
"""

CROSSTAB_COUNTS_SQL = f"""{_CV}
SELECT site,
  count(*) FILTER (WHERE condition = 'URI') AS uri,
  count(*) FILTER (WHERE condition = 'Influenza') AS influenza,
  count(*) FILTER (WHERE condition = 'Pneumonia') AS pneumonia,
  count(*) FILTER (WHERE condition = 'UTI') AS uti,
  count(*) FILTER (WHERE condition = 'Gastroenteritis') AS gastroenteritis,
  count(*) FILTER (WHERE condition = 'Migraine') AS migraine,
  count(*) FILTER (WHERE condition = 'Cellulitis') AS cellulitis,
  count(*) FILTER (WHERE condition = 'Chest_pain_workup') AS chest_pain_workup
FROM current_visits GROUP BY site
"""

PIVOT_ADMIT_RATE_SQL = f"""{_CV}
SELECT site, {", ".join(f"avg(CASE WHEN hour(ts) = {h} THEN CAST(admit AS INTEGER) END) AS h{h}" for h in range(24))}
FROM current_visits GROUP BY site
"""

DENSE_SITE_CONDITION_GRID_SQL = f"""{_CV},
c AS (SELECT site, condition, esi, count(*) AS n FROM current_visits WHERE esi IS NOT NULL GROUP BY ALL)
SELECT s.site, k.condition, CAST(e.esi AS INTEGER) AS esi, coalesce(c.n, 0) AS n
FROM sites s CROSS JOIN conditions k CROSS JOIN (SELECT unnest([1,2,3,4,5]) AS esi) e
LEFT JOIN c ON c.site = s.site AND c.condition = k.condition AND c.esi = e.esi
"""

SHARE_ABOVE_SITE_MEAN_SQL = f"""{_CV},
v AS (SELECT * FROM current_visits WHERE wait_min IS NOT NULL),
m AS (SELECT site, avg(wait_min) AS site_mean FROM v GROUP BY site)
SELECT v.site, m.site_mean, count(*) AS n,
       avg(CASE WHEN m.site_mean <> 0 AND v.wait_min / m.site_mean > 1 THEN 1 ELSE 0 END) AS share_slower
FROM v JOIN m USING (site) GROUP BY v.site, m.site_mean
"""

DISTINCT_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS \"distinct\", "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM encounters" for c in CARDINALITY_COLUMNS)

_RAW_TYPES = [("encounter_id", "bigint"), ("ts", "timestamp_ntz"), ("recorded_at", "timestamp_ntz"),
              ("site", "string"), ("patient_id", "string"), ("age", "int"), ("esi", "string"),
              ("arrival", "string"), ("symptoms", "string"), ("wait_min", "double"),
              ("condition", "string"), ("admit", "boolean"), ("los_h", "double"),
              *[(a, "double") for a in P.ASSAYS], ("note", "string")]

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS pos, '{c}' AS column_name, '{t}' AS type, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if t == 'double' else ''}) AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if t == 'double' else ''}) / count(*) "
    f"AS null_share FROM encounters"
    for i, (c, t) in enumerate(_RAW_TYPES))

WAIT_BOX_STATS_SQL = f"""{_CV}
SELECT v.esi, s.season, count(*) AS n, min(wait_min) AS min,
       quantile_cont(wait_min, 0.25) AS q1, quantile_cont(wait_min, 0.5) AS median,
       quantile_cont(wait_min, 0.75) AS q3, max(wait_min) AS max
FROM current_visits v LEFT JOIN day_seasons s ON s.day = v.date
WHERE v.esi IS NOT NULL AND v.wait_min IS NOT NULL
GROUP BY v.esi, s.season
"""


def _duck_pearson(x: str, y: str) -> str:
    xs, ys = f"CAST({x} AS DOUBLE)", f"CAST({y} AS DOUBLE)"
    return (f"CASE WHEN regr_count({ys}, {xs}) >= 2 AND regr_sxx({ys}, {xs}) * regr_syy({ys}, {xs}) > 0 "
            f"THEN regr_sxy({ys}, {xs}) / sqrt(regr_sxx({ys}, {xs}) * regr_syy({ys}, {xs})) END")


CORR_MATRIX_SQL = f"WITH {CURRENT_VISITS_SQL}, {SITE_DAYS_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x, '{y}' AS y, regr_count(CAST({y} AS DOUBLE), CAST({x} AS DOUBLE)) AS n, "
    f"{_duck_pearson(x, y)} AS r FROM site_days"
    for x in CORR_COLUMNS for y in CORR_COLUMNS)

CORR_BY_SITE_SQL = f"""WITH {CURRENT_VISITS_SQL}, {SITE_DAYS_SQL},
r AS (SELECT * FROM site_days WHERE avg_wait IS NOT NULL)
SELECT site, count(*) AS n, {_duck_pearson('encounters', 'avg_wait')} AS r FROM r GROUP BY site
UNION ALL
SELECT NULL, count(*), {_duck_pearson('encounters', 'avg_wait')} FROM r
"""

COHORT_FILTERS_SQL = f"""{_CV},
c AS (
  SELECT 'hypoxic' AS cohort, * FROM current_visits WHERE spo2 < 92
  UNION ALL SELECT 'high_acuity_site', * FROM current_visits WHERE site = 'Northgate' AND esi IN (1, 2)
  UNION ALL SELECT 'selected', * FROM current_visits
    WHERE site IN ('Northgate', 'Riverside') AND arrival IN ('walk_in', 'ambulance') AND esi IN (1, 2, 3)),
names AS (SELECT unnest(['hypoxic', 'high_acuity_site', 'selected', 'empty']) AS cohort)
SELECT names.cohort, count(c.cohort) AS n, avg(CAST(c.admit AS INTEGER)) AS admit_rate,
       avg(c.wait_min) AS avg_wait
FROM names LEFT JOIN c USING (cohort) GROUP BY names.cohort
"""

BOUNDARY_DAYS_SQL = f"""{_CV}
SELECT 'first' AS which, encounter_id, date, site FROM current_visits
WHERE date = (SELECT min(date) FROM current_visits)
UNION ALL
SELECT 'last', encounter_id, date, site FROM current_visits
WHERE date = (SELECT max(date) FROM current_visits)
"""

ADMIT_RATE_BY_PAYER_SQL = f"""WITH {CURRENT_VISITS_SQL}, {CURRENT_PATIENTS_SQL}
SELECT p.payer, count(*) AS n, count(*) FILTER (WHERE v.admit) AS admits,
       CAST(count(*) FILTER (WHERE v.admit) AS DOUBLE) / nullif(count(v.admit), 0) AS admit_rate,
       avg(CASE WHEN p.copd THEN 1 ELSE 0 END) AS copd_share
FROM current_visits v LEFT JOIN current_patients p USING (patient_id)
GROUP BY p.payer
"""

CONDITION_VS_BASELINE_SQL = f"""{_CV}
SELECT v.condition, count(*) AS n, avg(CAST(v.admit AS INTEGER)) AS admit_rate, c.admit_base,
       avg(CAST(v.admit AS INTEGER)) - c.admit_base AS gap
FROM current_visits v JOIN conditions c USING (condition)
GROUP BY v.condition, c.admit_base
"""

JOIN_AUDIT_SQL = f"""{_CV},
k AS (SELECT patient_id, count(*) AS k FROM patients GROUP BY patient_id)
SELECT count(*) AS left_rows, CAST(sum(coalesce(k.k, 1)) AS BIGINT) AS left_join_rows,
       count(k.k) AS matched, (SELECT count(*) FROM k WHERE k > 1) AS fanout_keys
FROM current_visits v LEFT JOIN k USING (patient_id)
"""

UNMATCHED_KEYS_SQL = f"""{_CV}
SELECT 'visit_only' AS side, patient_id, count(*) AS visits FROM current_visits
WHERE patient_id NOT IN (SELECT patient_id FROM patients) GROUP BY patient_id
UNION ALL
SELECT DISTINCT 'patient_only', patient_id, CAST(0 AS BIGINT) FROM patients
WHERE patient_id NOT IN (SELECT patient_id FROM current_visits)
"""

IMPUTE_LACTATE_MEDIAN_SQL = f"""{_CV},
g AS (SELECT site, esi, median(lactate) AS median, count(*) FILTER (WHERE lactate IS NULL) AS missing,
             avg(lactate) AS mean_before
      FROM current_visits GROUP BY site, esi)
SELECT g.site, g.esi, g.median, g.missing,
       CASE WHEN g.median IS NULL THEN 0 ELSE g.missing END AS filled, g.mean_before,
       avg(coalesce(v.lactate, g.median)) AS mean_after
FROM g JOIN current_visits v ON v.site = g.site AND v.esi IS NOT DISTINCT FROM g.esi
GROUP BY ALL
"""

SHARE_OF_SITE_DAY_WAIT_SQL = f"""{_CV},
t AS (SELECT site, date, sum(wait_min) AS total_wait FROM current_visits GROUP BY site, date)
SELECT v.encounter_id, v.site, v.date, t.total_wait,
       CASE WHEN t.total_wait <> 0 THEN v.wait_min / t.total_wait END AS share
FROM current_visits v LEFT JOIN t USING (site, date)
"""

PRIOR_VISITS_SQL = f"""{_CV},
s AS (SELECT encounter_id, patient_id, ts,
             count(*) OVER (PARTITION BY patient_id ORDER BY ts, encounter_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_visits,
             coalesce(sum(CASE WHEN admit THEN 1 ELSE 0 END) OVER (PARTITION BY patient_id ORDER BY ts, encounter_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior_admits,
             lag(ts) OVER (PARTITION BY patient_id ORDER BY ts, encounter_id) AS prev_ts
      FROM current_visits)
SELECT encounter_id, patient_id, prior_visits, CAST(prior_admits AS BIGINT) AS prior_admits,
       CAST(floor((epoch_us(ts) - epoch_us(prev_ts)) / 86400000000.0) AS INTEGER) AS days_since_prev
FROM s
"""

TOP_K_GROUPS_SQL = f"""{_CV},
g AS (SELECT site, condition, count(*) AS n FROM current_visits GROUP BY site, condition),
rg AS (SELECT 'group' AS part, CAST(row_number() OVER (ORDER BY n DESC, site, condition) AS INTEGER) AS pos,
              site || '/' || condition AS name, CAST(n AS DOUBLE) AS value FROM g),
ra AS (SELECT 'assay' AS part, CAST(row_number() OVER (ORDER BY unit_cost DESC, assay) AS INTEGER) AS pos,
              assay AS name, unit_cost AS value FROM assays)
SELECT * FROM rg WHERE pos <= 12 UNION ALL SELECT * FROM ra WHERE pos <= 8
"""

RECENT_AND_FIRST_VISITS_SQL = f"""{_CV},
f AS (SELECT 'first' AS which, site, CAST(row_number() OVER (PARTITION BY site ORDER BY encounter_id) AS INTEGER) AS pos,
             encounter_id, ts FROM current_visits),
l AS (SELECT 'last' AS which, site,
             CAST(row_number() OVER (PARTITION BY site ORDER BY ts DESC, encounter_id DESC) AS INTEGER) AS pos,
             encounter_id, ts FROM current_visits)
SELECT * FROM f WHERE pos <= 8 UNION ALL SELECT * FROM l WHERE pos <= 5
"""

CONDITION_SET_OPS_SQL = f"""{_CV},
a AS (SELECT DISTINCT condition FROM current_visits WHERE site = 'Westport'),
b AS (SELECT DISTINCT condition FROM conditions WHERE respiratory)
SELECT 'a' AS op, condition FROM a
UNION ALL SELECT 'b', condition FROM b
UNION ALL SELECT 'a_and_b', condition FROM (SELECT condition FROM a INTERSECT SELECT condition FROM b)
UNION ALL SELECT 'a_minus_b', condition FROM (SELECT condition FROM a EXCEPT SELECT condition FROM b)
UNION ALL SELECT 'b_minus_a', condition FROM (SELECT condition FROM b EXCEPT SELECT condition FROM a)
UNION ALL SELECT 'a_or_b', condition FROM (SELECT condition FROM a UNION SELECT condition FROM b)
"""

LOOKUP_VISITS_SQL = f"""{_CV},
r AS (SELECT unnest([(SELECT min(encounter_id) FROM current_visits),
                     (SELECT max(encounter_id) FROM current_visits), -1]) AS requested_id)
SELECT r.requested_id, v.encounter_id IS NOT NULL AS found, v.site, v.patient_id, v.ts,
       CASE WHEN v.encounter_id IS NULL THEN 'not found' END AS error
FROM r LEFT JOIN current_visits v ON v.encounter_id = r.requested_id
"""

COMPLETE_CASE_CODES_SQL = f"""{_CV},
s AS (SELECT site, CAST(row_number() OVER (ORDER BY site) - 1 AS INTEGER) AS code FROM sites)
SELECT v.encounter_id, s.code AS site_code,
       CAST(CASE v.arrival WHEN 'walk_in' THEN 0 WHEN 'ambulance' THEN 1 WHEN 'referral' THEN 2 END AS INTEGER)
         AS arrival_code,
       CASE WHEN v.wait_min <= 120 AND v.wait_min >= 0 THEN v.wait_min END AS wait_fix,
       CAST(floor(v.wait_min / 60) AS BIGINT) AS wait_hours,
       v.wait_min - 60 * floor(v.wait_min / 60) AS wait_mod
FROM current_visits v LEFT JOIN s USING (site)
WHERE v.lactate IS NOT NULL AND v.troponin IS NOT NULL
"""

SYMPTOM_COOCCURRENCE_SQL = f"""{_CV},
raw AS (SELECT condition,
               list_filter(list_transform(string_split(symptoms, '|'), lambda x: lower(trim(x))), lambda x: x <> '') AS l
        FROM current_visits WHERE symptoms IS NOT NULL),
v AS (SELECT condition, list_sort(list_distinct(l)) AS items FROM raw),
idx AS (SELECT condition, items, unnest(range(1, len(items) + 1)) AS i FROM v),
pairs AS (SELECT condition, items[i] AS a, items[j] AS b
          FROM (SELECT condition, items, i, unnest(range(i + 1, len(items) + 1)) AS j FROM idx)),
pc AS (SELECT condition, a, b, count(*) AS visits FROM pairs GROUP BY ALL),
sc AS (SELECT condition, item, count(*) AS c FROM (SELECT condition, unnest(items) AS item FROM v) GROUP BY ALL),
tot AS (SELECT condition, count(*) AS N FROM current_visits GROUP BY condition)
SELECT pc.condition, pc.a, pc.b, pc.visits, pc.visits * tot.N / (sa.c * sb.c) AS lift
FROM pc JOIN sc sa ON sa.condition = pc.condition AND sa.item = pc.a
        JOIN sc sb ON sb.condition = pc.condition AND sb.item = pc.b
        JOIN tot ON tot.condition = pc.condition
"""
