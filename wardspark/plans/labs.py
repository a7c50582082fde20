"""Measurements against reference bands, lab prototypes, protocols and stock.

The assay, condition and prototype tables are small fixed-size dimensions.
Per-visit lab work (flags, band positions, nearest prototype) is written as
expressions over each visit's own 14 columns with the dimension values as
literals, so it needs no join and no shuffle of the visits.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardspark import presets as P
from wardspark.functions.core import nan_to_null, round_even
from wardspark.plans.census import SITE_DAY_INPUTS, SITE_DAYS_SQL, site_days
from wardspark.plans.curation import CURRENT_VISITS_SQL, curate_visits
from wardspark.sources.tables import Tables


def assay_ranges(assays: DataFrame) -> list[tuple[str, int, float, float]]:
    """(assay, ord, low, high) in declared order; a fixed-size dimension read once."""
    rows = assays.orderBy("ord").select("assay", "ord", "ref_low", "ref_high").collect()
    return [(r.assay, r.ord, r.ref_low, r.ref_high) for r in rows]


def _value(a: str) -> Column:
    return F.col(a) if a in P.ASSAYS else F.lit(None).cast("double")


# --- long form and bands ---------------------------------------------------

def labs_long(visits: DataFrame, assays: DataFrame) -> DataFrame:
    """One row per visit and assay, in assay order, missing values kept."""
    ranges = assay_ranges(assays)
    pairs = F.array(*[F.struct(F.lit(o).alias("ord"), F.lit(a).alias("assay"),
                               _value(a).alias("value")) for a, o, _, _ in ranges])
    return visits.select("encounter_id", F.inline(pairs))


def lab_long(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return labs_long(curate_visits(t.encounters, ("encounter_id", *P.ASSAYS)), t.assays)


def _position(x: Column, lo: float, hi: float) -> Column:
    return F.try_divide(x - F.lit(lo), F.lit(hi - lo))


def _flag(x: Column, lo: float, hi: float) -> Column:
    return (F.when(x.isNull(), "missing").when(x < lo, "low").when(x > hi, "high")
            .otherwise("normal"))


def band_positions(visits: DataFrame, assays: DataFrame) -> DataFrame:
    ranges = assay_ranges(assays)
    rows = F.array(*[F.struct(F.lit(a).alias("assay"),
                              _position(_value(a), lo, hi).alias("position"),
                              _flag(_value(a), lo, hi).alias("flag")) for a, _, lo, hi in ranges])
    return visits.select("encounter_id", F.inline(rows))


def lab_band_position(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return band_positions(curate_visits(t.encounters, ("encounter_id", *P.ASSAYS)), t.assays)


FLAG_TYPE = "array<struct<assay:string,value:double,flag:string>>"


def lab_flag_columns(ranges, max_flags: int = P.MAX_LAB_FLAGS,
                     red_assays=P.RED_FLAG_ASSAYS) -> dict[str, Column]:
    """Flag summary and red flags as columns over a visit's measurements."""
    recs = F.array(*[F.struct(F.lit(a).alias("assay"), _value(a).alias("value"),
                              _flag(_value(a), lo, hi).alias("flag")) for a, _, lo, hi in ranges])
    flagged = F.filter(recs, lambda r: r["flag"] != "normal")
    abs_pos = [F.abs(_position(_value(a), lo, hi)) for a, _, lo, hi in ranges]
    red = []
    by_name = {a: (lo, hi) for a, _, lo, hi in ranges}
    for a in red_assays:
        if a in by_name:
            f = _flag(_value(a), *by_name[a])
            red.append(F.when(f.isin("low", "high"), F.concat(F.lit(a + " "), f)))
    red_arr = F.filter(F.array(*red), lambda x: x.isNotNull()) if red else F.array().cast("array<string>")
    return {
        "flags": F.slice(flagged, 1, max_flags).cast(FLAG_TYPE),
        "n_abnormal": F.size(F.filter(recs, lambda r: r["flag"].isin("low", "high"))).cast("int"),
        "n_missing": F.size(F.filter(recs, lambda r: r["flag"] == "missing")).cast("int"),
        # greatest skips nulls, so it is the largest over present values.
        "max_abs_z": F.greatest(*abs_pos) if len(abs_pos) > 1 else abs_pos[0],
        "red_flags": red_arr.cast("array<string>"),
    }


def flag_summary(visits: DataFrame, assays: DataFrame) -> DataFrame:
    c = lab_flag_columns(assay_ranges(assays))
    return visits.select("encounter_id", c["flags"].alias("flags"), c["n_abnormal"].alias("n_abnormal"),
                         c["n_missing"].alias("n_missing"), c["max_abs_z"].alias("max_abs_z"), "spo2")


def flag_labs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return flag_summary(curate_visits(t.encounters, ("encounter_id", *P.ASSAYS)), t.assays)


def red_flag_lists(visits: DataFrame, assays: DataFrame) -> DataFrame:
    c = lab_flag_columns(assay_ranges(assays))
    return visits.select("encounter_id", c["red_flags"].alias("red_flags"))


def red_flags(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return red_flag_lists(curate_visits(t.encounters, ("encounter_id", *P.ASSAYS)), t.assays)


# --- prototypes --------------------------------------------------------------

def prototype_table(prototypes: DataFrame, conditions: DataFrame) -> tuple[list, dict]:
    """Conditions in declared order with their typical vectors, and assay means.

    Both tables are fixed-size dimensions (conditions x assays).
    """
    conds = [(r.condition, r.ord) for r in conditions.orderBy("ord").select("condition", "ord").collect()]
    vals = {(r.condition, r.assay): r.typical_value
            for r in prototypes.select("condition", "assay", "typical_value").collect()}
    means = {}
    for a in P.ASSAYS:
        xs = [vals[(c, a)] for c, _ in conds if (c, a) in vals and vals[(c, a)] is not None]
        means[a] = sum(xs) / len(xs) if xs else None
    protos = [(c, o, {a: vals.get((c, a)) for a in P.ASSAYS}) for c, o in conds]
    return protos, means


def prototype_columns(protos: list, means: dict) -> Column:
    """Array of (distance, ord, condition) to every prototype, nearest first."""
    filled = {a: (F.coalesce(F.col(a), F.lit(means[a])) if means[a] is not None else F.col(a))
              for a in P.ASSAYS}
    entries = []
    for cond, o, vec in protos:
        terms = [F.pow(filled[a] - F.lit(vec[a]), 2) for a in P.ASSAYS if vec[a] is not None]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        entries.append(F.struct(F.sqrt(total).alias("distance"), F.lit(o).alias("ord"),
                                F.lit(cond).alias("condition")))
    return F.array_sort(F.array(*entries))


def nearest(visits: DataFrame, prototypes: DataFrame, conditions: DataFrame) -> DataFrame:
    """Nearest lab prototype per visit by unscaled Euclidean distance."""
    protos, means = prototype_table(prototypes, conditions)
    ranked = prototype_columns(protos, means)
    return visits.select("encounter_id", ranked.alias("_r")).select(
        "encounter_id", F.col("_r")[0]["condition"].alias("guess"),
        F.col("_r")[0]["distance"].alias("distance"),
        F.try_element_at("_r", F.lit(2))["condition"].alias("second"))


def nearest_prototype(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return nearest(curate_visits(t.encounters, ("encounter_id", *P.ASSAYS)), t.lab_prototypes, t.conditions)


# --- protocols and costs ----------------------------------------------------

def panel_costs(weights: DataFrame, assays: DataFrame, conditions: DataFrame) -> DataFrame:
    w = weights.join(F.broadcast(assays.select("assay", "unit_cost")), "assay")
    per = w.groupBy("condition").agg(F.sum(F.col("weight") * F.col("unit_cost")).alias("_c"))
    return conditions.select("condition").join(per, "condition", "left").select(
        "condition", round_even(F.coalesce("_c", F.lit(0.0)), 2).alias("panel_cost"))


def panel_cost(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return panel_costs(t.protocol_weights, t.assays, t.conditions)


def mix_times_matrix(visits: DataFrame, matrix: DataFrame, value: str,
                     out: str = "units") -> DataFrame:
    """Case mix times a condition-by-assay matrix, per site and assay.

    Visits are counted per (site, condition) first, so only that small table
    meets the (broadcast, fixed-size) matrix: the result equals summing each
    visit's matrix row, without touching a visit twice.
    """
    mix = visits.groupBy("site", "condition").agg(F.count(F.lit(1)).alias("_n"))
    m = F.broadcast(matrix.select("condition", "assay", F.col(value).alias("_w")))
    return mix.join(m, "condition").groupBy("site", "assay") \
        .agg(F.sum(F.col("_n") * F.col("_w")).alias(out))


def demand_by_mix(visits: DataFrame, weights: DataFrame, assays: DataFrame) -> DataFrame:
    """Assay units implied by the case mix, per site and for the network.

    Visits are counted per (site, condition) first; only that small table is
    multiplied by the protocol weights.
    """
    units = mix_times_matrix(visits, weights, "weight")
    total = units.groupBy("assay").agg(F.sum("units").alias("units")) \
        .select(F.lit(None).cast("string").alias("site"), "assay", "units")
    both = units.unionByName(total).where(F.col("units") > 0)
    return both.join(F.broadcast(assays.select("assay", "unit_cost")), "assay", "left").select(
        "site", "assay", "units", (F.col("units") * F.col("unit_cost")).alias("cost"))


def prototype_totals(visits: DataFrame, prototypes: DataFrame, assays: DataFrame) -> DataFrame:
    """Per site and assay, the sum over visits of their condition's typical value.

    The visit-by-visit gather of each visit's prototype row, computed as
    condition counts times the prototype matrix.  Listed in assay order.
    """
    totals = mix_times_matrix(visits, prototypes, "typical_value", "total")
    return totals.join(F.broadcast(assays.select("assay", "ord")), "assay", "left") \
        .select("site", "assay", "ord", "total")


def assay_demand(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return demand_by_mix(curate_visits(t.encounters, ("site", "condition")), t.protocol_weights, t.assays)


def case_mix_lab_totals(spark: SparkSession, root: str) -> DataFrame:
    """Job: lab value totals the observed case mix implies, per site and assay."""
    t = Tables(spark, root)
    return prototype_totals(curate_visits(t.encounters, ("site", "condition")), t.lab_prototypes, t.assays)


def dense_protocol(conditions: DataFrame, assays: DataFrame, weights: DataFrame,
                   prototypes: DataFrame) -> DataFrame:
    """Every condition x assay cell with its weight (0 when absent) and typical value."""
    alist = assays.select(F.collect_list(F.struct("assay", "ord"))).scalar()
    grid = conditions.select("condition", F.col("ord").alias("c_ord"), F.explode(alist).alias("_a")) \
        .select("condition", "c_ord", F.col("_a.assay").alias("assay"), F.col("_a.ord").alias("a_ord"))
    w = weights.groupBy("condition", "assay").agg(F.sum("weight").alias("weight"))
    p = prototypes.groupBy("condition", "assay").agg(F.first("typical_value").alias("typical_value"))
    return grid.join(w, ["condition", "assay"], "left").join(p, ["condition", "assay"], "left") \
        .select("condition", "c_ord", "assay", "a_ord",
                F.coalesce("weight", F.lit(0.0)).alias("weight"), "typical_value")


def protocol_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dense_protocol(t.conditions, t.assays, t.protocol_weights, t.lab_prototypes)


def warning_map() -> Column:
    keys, vals = [], []
    for c, extra in P.CONDITION_WARNINGS.items():
        keys.append(F.lit(c))
        vals.append(F.array(*[F.lit(x) for x in extra]))
    return F.map_from_arrays(F.array(*keys), F.array(*vals))


def protocols(conditions: DataFrame, weights: DataFrame,
              min_weight: float = P.NEXT_TEST_WEIGHT, admit_base: float = P.ADMIT_HINT_BASE):
    nxt = weights.where(F.col("weight") >= min_weight).groupBy("condition").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "assay"))), lambda s: s["assay"])
        .alias("next_tests"))
    common = F.array(*[F.lit(x) for x in P.COMMON_WARNINGS])
    specific = F.coalesce(F.element_at(warning_map(), F.col("condition")),
                          F.array().cast("array<string>"))
    return conditions.join(nxt, "condition", "left").select(
        "condition", "symptoms",
        F.coalesce("next_tests", F.array().cast("array<string>")).alias("next_tests"),
        F.concat(common, specific).alias("red_flags"),
        F.when(F.col("admit_base") >= admit_base, "consider_admit").otherwise("likely_discharge")
        .alias("hint"))


def protocol_table(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return protocols(t.conditions, t.protocol_weights)


# --- stock ----------------------------------------------------------------

def latest_counts(counts: DataFrame) -> DataFrame:
    """Latest non-null count per (site, assay); equal times take the larger count."""
    c = counts.select("site", "assay", "counted_at", nan_to_null("on_hand").alias("on_hand")) \
        .where(F.col("on_hand").isNotNull())
    best = c.groupBy("site", "assay").agg(F.max(F.struct("counted_at", "on_hand")).alias("_b"))
    return best.select("site", "assay", F.col("_b.on_hand").alias("on_hand"),
                       F.col("_b.counted_at").alias("counted_at"))


def latest_stock(spark: SparkSession, root: str) -> DataFrame:
    return latest_counts(Tables(spark, root).stock_counts)


def stock_axes(stock: DataFrame, anchor_site: str = "Northgate", share: float = 0.45) -> DataFrame:
    per_assay = stock.groupBy("assay").agg(F.avg("on_hand").alias("value")) \
        .select(F.lit("assay").alias("axis"), F.col("assay").alias("name"), "value")
    per_site = stock.groupBy("site").agg(F.sum("on_hand").alias("value")) \
        .select(F.lit("site").alias("axis"), F.col("site").alias("name"), "value")
    anchor = stock.where(F.col("site") == anchor_site).select(F.avg("on_hand")).scalar()
    reorder = stock.where(F.col("on_hand") < F.lit(share) * anchor).select(
        F.lit("reorder").alias("axis"), F.concat_ws("/", "site", "assay").alias("name"),
        F.col("on_hand").alias("value"))
    return per_assay.unionByName(per_site).unionByName(reorder)


def stock_reductions(spark: SparkSession, root: str) -> DataFrame:
    return stock_axes(latest_counts(Tables(spark, root).stock_counts))


def cover(census: DataFrame, stock: DataFrame, conditions: DataFrame, weights: DataFrame,
          days: int = 7) -> DataFrame:
    """Nights of stock cover against next-week demand per site and assay."""
    w = Window.partitionBy("site").orderBy(F.desc("date"))
    recent = census.select("site", "encounters", F.row_number().over(w).alias("_r")) \
        .where(F.col("_r") <= days)
    forecast = recent.groupBy("site").agg(F.avg("encounters").alias("_fc"))
    total_pop = conditions.select(F.sum("popularity")).scalar()
    usage = weights.join(F.broadcast(conditions.select("condition", "popularity")), "condition") \
        .groupBy("assay").agg(F.sum(F.col("popularity") / total_pop * F.col("weight")).alias("_per"))
    j = stock.join(F.broadcast(forecast), "site", "left").join(F.broadcast(usage), "assay", "left")
    demand = F.col("_fc") * F.coalesce("_per", F.lit(0.0))
    cov = F.when(demand != 0, round_even(F.col("on_hand") / demand, 2))
    return j.select("site", "assay", demand.alias("demand"), "on_hand", cov.alias("cover"),
                    (cov < 1).alias("short"))


def stock_cover(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    census = site_days(curate_visits(t.encounters, SITE_DAY_INPUTS), t.day_seasons)
    return cover(census, latest_counts(t.stock_counts), t.conditions, t.protocol_weights)


# --- DuckDB reference SQL -------------------------------------------------

_CV = f"WITH {CURRENT_VISITS_SQL}"

_LONG_SQL = f"""
long AS (
  SELECT v.encounter_id, a.ord, a.assay, a.ref_low, a.ref_high, u.value
  FROM current_visits v
  CROSS JOIN LATERAL (SELECT unnest([{", ".join(f"'{x}'" for x in P.ASSAYS)}]) AS assay,
                             unnest([{", ".join(f"v.{x}" for x in P.ASSAYS)}]) AS value) u
  JOIN assays a ON a.assay = u.assay)
"""

LAB_LONG_SQL = f"{_CV}, {_LONG_SQL} SELECT encounter_id, ord, assay, value FROM long"

LAB_BAND_POSITION_SQL = f"""{_CV}, {_LONG_SQL}
SELECT encounter_id, assay,
       CASE WHEN ref_high <> ref_low THEN (value - ref_low) / (ref_high - ref_low) END AS position,
       CASE WHEN value IS NULL THEN 'missing' WHEN value < ref_low THEN 'low'
            WHEN value > ref_high THEN 'high' ELSE 'normal' END AS flag
FROM long
"""

_FLAGGED_SQL = f"""{_CV}, {_LONG_SQL},
f AS (SELECT *, CASE WHEN value IS NULL THEN 'missing' WHEN value < ref_low THEN 'low'
                     WHEN value > ref_high THEN 'high' ELSE 'normal' END AS flag,
             abs((value - ref_low) / (ref_high - ref_low)) AS az
      FROM long)
"""

FLAG_LABS_SQL = f"""{_FLAGGED_SQL}
SELECT f.encounter_id,
       coalesce(list({{'assay': assay, 'value': value, 'flag': flag}} ORDER BY ord)
         FILTER (WHERE flag <> 'normal'), [])[1:12] AS flags,
       CAST(count(*) FILTER (WHERE flag IN ('low', 'high')) AS INTEGER) AS n_abnormal,
       CAST(count(*) FILTER (WHERE flag = 'missing') AS INTEGER) AS n_missing,
       max(az) AS max_abs_z, any_value(v.spo2) AS spo2
FROM f JOIN current_visits v USING (encounter_id)
GROUP BY f.encounter_id
"""

RED_FLAGS_SQL = f"""{_FLAGGED_SQL}
SELECT encounter_id,
       coalesce(list(assay || ' ' || flag ORDER BY CASE assay WHEN 'lactate' THEN 0 WHEN 'spo2' THEN 1
                                                 WHEN 'sbp' THEN 2 ELSE 3 END)
         FILTER (WHERE flag IN ('low', 'high') AND assay IN ('lactate', 'spo2', 'sbp', 'troponin')), [])
         AS red_flags
FROM f GROUP BY encounter_id
"""

NEAREST_PROTOTYPE_SQL = f"""{_CV}, {_LONG_SQL},
m AS (SELECT assay, avg(typical_value) AS mean_value FROM lab_prototypes GROUP BY assay),
d AS (SELECT l.encounter_id, c.condition, c.ord,
             sqrt(sum(pow(coalesce(l.value, m.mean_value) - p.typical_value, 2))) AS distance
      FROM long l JOIN m USING (assay) JOIN lab_prototypes p ON p.assay = l.assay
      JOIN conditions c ON c.condition = p.condition
      GROUP BY l.encounter_id, c.condition, c.ord),
r AS (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY distance, ord, condition) AS rn FROM d)
SELECT a.encounter_id, a.condition AS guess, a.distance, b.condition AS second
FROM r a LEFT JOIN r b ON b.encounter_id = a.encounter_id AND b.rn = 2
WHERE a.rn = 1
"""

PANEL_COST_SQL = """
SELECT c.condition,
       round_even(coalesce((SELECT sum(w.weight * a.unit_cost) FROM protocol_weights w
                            JOIN assays a USING (assay) WHERE w.condition = c.condition), 0) * 100, 0) / 100
         AS panel_cost
FROM conditions c
"""

ASSAY_DEMAND_SQL = f"""{_CV},
mix AS (SELECT site, condition, count(*) AS n FROM current_visits GROUP BY site, condition),
u AS (SELECT m.site, w.assay, sum(m.n * w.weight) AS units
      FROM mix m JOIN protocol_weights w USING (condition) GROUP BY m.site, w.assay),
b AS (SELECT site, assay, units FROM u UNION ALL SELECT NULL, assay, sum(units) FROM u GROUP BY assay)
SELECT b.site, b.assay, b.units, b.units * a.unit_cost AS cost
FROM b LEFT JOIN assays a USING (assay) WHERE b.units > 0
"""

CASE_MIX_LAB_TOTALS_SQL = f"""{_CV}
SELECT v.site, p.assay, a.ord, sum(p.typical_value) AS total
FROM current_visits v JOIN lab_prototypes p USING (condition) LEFT JOIN assays a USING (assay)
GROUP BY v.site, p.assay, a.ord
"""

PROTOCOL_MATRIX_SQL = """
SELECT c.condition, c.ord AS c_ord, a.assay, a.ord AS a_ord,
       coalesce((SELECT sum(weight) FROM protocol_weights w WHERE w.condition = c.condition
                 AND w.assay = a.assay), 0.0) AS weight,
       (SELECT any_value(typical_value) FROM lab_prototypes p WHERE p.condition = c.condition
        AND p.assay = a.assay) AS typical_value
FROM conditions c CROSS JOIN assays a
"""

PROTOCOL_TABLE_SQL = """
SELECT c.condition, c.symptoms,
       coalesce((SELECT list(assay ORDER BY pos, assay) FROM protocol_weights w
                 WHERE w.condition = c.condition AND w.weight >= 0.7), []) AS next_tests,
       ['spo2 < 92', 'sbp < 90', 'lactate > 2.0'] ||
         CASE c.condition WHEN 'Influenza' THEN ['copd + hypoxia']
                          WHEN 'Pneumonia' THEN ['cxr_infiltrate high + hypoxia']
                          WHEN 'UTI' THEN ['age >= 75 + fever']
                          WHEN 'Chest_pain_workup' THEN ['troponin above URL', 'ongoing chest pain']
                          ELSE []::VARCHAR[] END AS red_flags,
       CASE WHEN c.admit_base >= 0.25 THEN 'consider_admit' ELSE 'likely_discharge' END AS hint
FROM conditions c
"""

_LATEST_STOCK_SQL = """
latest AS (
  SELECT site, assay, on_hand, counted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site, assay ORDER BY counted_at DESC, on_hand DESC) AS rn
    FROM (SELECT site, assay, counted_at, CASE WHEN isnan(on_hand) THEN NULL ELSE on_hand END AS on_hand
          FROM stock_counts)
    WHERE on_hand IS NOT NULL)
  WHERE rn = 1)
"""

LATEST_STOCK_SQL = f"WITH {_LATEST_STOCK_SQL} SELECT * FROM latest"

STOCK_REDUCTIONS_SQL = f"""WITH {_LATEST_STOCK_SQL}
SELECT 'assay' AS axis, assay AS name, avg(on_hand) AS value FROM latest GROUP BY assay
UNION ALL SELECT 'site', site, sum(on_hand) FROM latest GROUP BY site
UNION ALL SELECT 'reorder', site || '/' || assay, on_hand FROM latest
  WHERE on_hand < 0.45 * (SELECT avg(on_hand) FROM latest WHERE site = 'Northgate')
"""

STOCK_COVER_SQL = f"""WITH {CURRENT_VISITS_SQL}, {SITE_DAYS_SQL}, {_LATEST_STOCK_SQL},
r AS (SELECT site, encounters, row_number() OVER (PARTITION BY site ORDER BY date DESC) AS rn FROM site_days),
fc AS (SELECT site, avg(encounters) AS fc FROM r WHERE rn <= 7 GROUP BY site),
usage AS (SELECT w.assay, sum(c.popularity / (SELECT sum(popularity) FROM conditions) * w.weight) AS per
          FROM protocol_weights w JOIN conditions c USING (condition) GROUP BY w.assay),
j AS (SELECT l.site, l.assay, fc.fc * coalesce(u.per, 0) AS demand, l.on_hand
      FROM latest l LEFT JOIN fc USING (site) LEFT JOIN usage u USING (assay))
SELECT site, assay, demand, on_hand,
       CASE WHEN demand <> 0 THEN round_even(on_hand / demand * 100, 0) / 100 END AS cover,
       CASE WHEN demand <> 0 THEN round_even(on_hand / demand * 100, 0) / 100 END < 1 AS short
FROM j
"""
