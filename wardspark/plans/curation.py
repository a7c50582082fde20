"""Curation of the raw ledger and register into current tables.

The raw visit ledger repeats visits (resent copies, later corrections) and
carries typed-in junk; the register repeats patients.  These jobs reduce both
to one current row per key, quarantine bad values, and keep a versioned
history of the register.  Every other job reads the current tables.
"""

from __future__ import annotations

from collections.abc import Sequence

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardspark import presets as P
from wardspark.functions.core import elapsed_minutes, nan_to_null, ntz_lit, parse_esi
from wardspark.operators.dedupe import latest_per_key, version_order_sql
from wardspark.operators.joins import hot_keys
from wardspark.session import materialize, run_dir
from wardspark.sources.stored import StoredTable, same_rows
from wardspark.sources.tables import PATIENTS, Tables, read_table

# Version order of a visit: latest write wins, then the longer stay and wait.
VISIT_VERSION_ORDER = ("recorded_at", "los_h", "wait_min")
# Versions that still tie are told apart by these columns in turn, in every job alike.
VISIT_TIE_ORDER = ("ts", "site", "esi", "admit", "arrival", "condition", "patient_id", "age", "symptoms", *P.ASSAYS, "note")
VISIT_COLUMNS = ("encounter_id", *VISIT_VERSION_ORDER, *VISIT_TIE_ORDER)
# Version order of a registration: latest wins, then payer and home site.
PATIENT_VERSION_ORDER = ("registered_at", "payer", "home_site")

# Parts of a stored register history, and tasks that share the visits of a patient with very many.
HISTORY_PARTS, HOT_SLICES = 64, 32

CURRENT_VISIT_COLUMNS = (
    "encounter_id", "ts", "recorded_at", "date", "site", "patient_id", "age", "esi",
    "esi_raw", "arrival", "symptoms", "wait_min", "condition", "admit", "los_h",
    *P.ASSAYS, "note",
)


def visit_versions(raw: DataFrame, columns: Sequence[str] = VISIT_COLUMNS) -> DataFrame:
    """Ledger rows with ``columns`` in the order in which versions are compared; NaN measurements count as missing."""
    return raw.select(*[nan_to_null(c).alias(c) if c in P.ASSAYS else F.col(c) for c in columns])


def curate_visits(raw: DataFrame, columns: Sequence[str] = CURRENT_VISIT_COLUMNS) -> DataFrame:
    """Current visits: the newest version of each visit, typed and cleaned.

    The winner never depends on ``columns``: versions are compared column by column in a fixed order.  Columns
    behind the last one asked for can't change the others' values, so they are neither read nor shuffled.
    """
    asked = {{"date": "ts", "esi_raw": "esi"}.get(c, c) for c in columns}
    read = max(VISIT_COLUMNS.index(c) for c in asked | {VISIT_VERSION_ORDER[-1]}) + 1
    latest = latest_per_key(visit_versions(raw, VISIT_COLUMNS[:read]), ["encounter_id"], VISIT_VERSION_ORDER)
    typed = {
        "date": F.to_date("ts").alias("date"), "esi": parse_esi("esi").alias("esi"), "esi_raw": F.col("esi").alias("esi_raw"),
    }
    return latest.select(*[typed.get(c, F.col(c)) for c in CURRENT_VISIT_COLUMNS if c in columns])


def current_visits(spark: SparkSession, root: str) -> DataFrame:
    """Current visits of the ledger under ``root``."""
    return curate_visits(read_table(spark, root, "encounters"))


def curate_register(raw: DataFrame) -> DataFrame:
    """Current patients: the latest registration of each exact patient_id."""
    return latest_per_key(raw, ["patient_id"], PATIENT_VERSION_ORDER)


def current_patients(spark: SparkSession, root: str) -> DataFrame:
    return curate_register(read_table(spark, root, "patients"))


def esi_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows whose ESI text is not exactly a valid level, with the reason."""
    esi = F.col("esi")
    trimmed = F.trim(esi)
    as_int = F.expr("try_cast(trim(esi) AS BIGINT)")
    reason = (
        F.when(esi.isNull(), "missing")
        .when(trimmed == "", "empty")
        .when(~trimmed.rlike(r"^[+-]?[0-9]+$"), "not_integer")
        .when(as_int.isNull() | (as_int < 1) | (as_int > 5), "out_of_range")
        .otherwise("bad_format")
    )
    return raw.where(esi.isNull() | ~esi.isin(*P.ESI_LEVELS)).select(
        "encounter_id", "recorded_at", esi.alias("esi_raw"), reason.alias("reason"))


def write_by_date(visits: DataFrame, path: str) -> None:
    """Write visits as a table partitioned by date, replacing ``path``.

    The rebalance hint shuffles on date before the write, so each date folder
    gets a few files instead of one per upstream task, and AQE splits a date
    that holds an outsized share of the rows across several writers.
    """
    visits.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(path)


def curated_table(path: str) -> StoredTable:
    """The table of current visits stored at ``path``, one part for each date."""
    return StoredTable(path, "date")


def merge_visits(spark: SparkSession, table: StoredTable, batch: DataFrame) -> bool:
    """Upsert raw ledger rows into the stored current visits; whether anything had to be written.

    A row replaces the stored version only if it ranks higher.  Only dates that gain, lose or change a visit are
    written anew, so a repeated batch writes nothing.  The new state counts once its commit record is written: a run
    that stops earlier leaves the table as it was, and its rerun does the same work again.
    """
    incoming = curate_visits(batch)
    stored = table.read(spark)
    if stored is None:
        table.commit(spark, incoming)
        return True
    stored = stored.select(*CURRENT_VISIT_COLUMNS)
    rank = F.struct(*[F.col({"esi": "esi_raw"}.get(c, c)) for c in (*VISIT_VERSION_ORDER, *VISIT_TIE_ORDER)])
    old = stored.select("encounter_id", F.col("date").alias("_old_date"), rank.alias("_old"))
    newer = materialize(spark, incoming.withColumn("_new", rank).join(old, "encounter_id", "left")
                        .where("_old IS NULL OR _new > _old").drop("_old", "_new"))
    # One row for each date of the calendar at most.
    dates = [r[0] for r in newer.select(F.explode(F.array_distinct(F.array("date", "_old_date")))).distinct().collect() if r[0]]
    if not dates:
        return False
    kept = stored.where(F.col("date").isin(dates)).join(newer.select("encounter_id"), "encounter_id", "left_anti")
    table.commit(spark, kept.unionByName(newer.drop("_old_date")), dates)
    return True


def curate_into(spark: SparkSession, raw: DataFrame, dest: str) -> StoredTable:
    """Bring the curated visits and the quarantine under ``dest`` up to date with the ledger ``raw``.

    Works on an empty folder, after new rows, and after a stopped run alike; a table that is up to date is not written.
    """
    table = curated_table(os.path.join(dest, "encounters"))
    merge_visits(spark, table, raw)
    quarantine = StoredTable(os.path.join(dest, "esi_quarantine"), "reason")
    bad = esi_quarantine(raw)
    before = quarantine.read(spark)
    if before is None or not same_rows(bad, before.select(*bad.columns)):
        quarantine.commit(spark, bad, replace=True)
    return table


def curate_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Job: curate the ledger into a table stored by date, with its quarantine, and read it back."""
    table = curate_into(spark, read_table(spark, root, "encounters"), run_dir(spark, "curate_encounters"))
    return table.read(spark).select(*CURRENT_VISIT_COLUMNS)


def validate_esi(spark: SparkSession, root: str) -> DataFrame:
    """Job: the ESI quarantine of the raw ledger, copies included."""
    return esi_quarantine(read_table(spark, root, "encounters"))


MERGE_COLUMNS = ("encounter_id", "recorded_at", "site", "patient_id", "esi", "admit",
                 "los_h", "wait_min")


def merge_encounter_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Job: load the earlier half of the ledger, then merge the later half twice; the second time changes nothing.

    The split point is the midpoint of recorded_at.
    """
    raw = read_table(spark, root, "encounters")
    # One-row summary: the split instant, used as a literal so it prunes the scan.
    lo, hi = raw.agg(F.min("recorded_at"), F.max("recorded_at")).first()
    table = curated_table(os.path.join(run_dir(spark, "merge_encounter_corrections"), "encounters"))
    if lo is None:
        merge_visits(spark, table, raw)
        return table.read(spark).select(*MERGE_COLUMNS)
    mid = ntz_lit(lo + (hi - lo) / 2)
    merge_visits(spark, table, raw.where(F.col("recorded_at") <= mid))
    batch = raw.where(F.col("recorded_at") > mid)
    merge_visits(spark, table, batch)
    if merge_visits(spark, table, batch):
        raise RuntimeError("merging a batch again changed the table")
    return table.read(spark).select(*MERGE_COLUMNS)


def curate_patients(spark: SparkSession, root: str) -> DataFrame:
    """Job: write the current patient table and read it back."""
    dest = os.path.join(run_dir(spark, "curate_patients"), "patients")
    current_patients(spark, root).write.mode("overwrite").parquet(dest)
    return spark.read.schema(PATIENTS).parquet(dest)


def register_history(raw: DataFrame, keep: Sequence[str] = ("patient_id", "payer", "home_site")) -> DataFrame:
    """Each distinct registration of a patient with the period it was current, and the columns ``keep``."""
    rows = raw.distinct()
    rest = [c for c in rows.columns if c not in ("patient_id", *PATIENT_VERSION_ORDER)]
    order = [F.col(c).asc_nulls_first() for c in [*PATIENT_VERSION_ORDER, *rest]]
    w = Window.partitionBy("patient_id").orderBy(*order)
    last = Window.partitionBy("patient_id")
    return rows.select(
        *keep,
        F.row_number().over(w).cast("int").alias("version"),
        F.col("registered_at").alias("valid_from"),
        F.lead("registered_at").over(w).alias("valid_to"),
        (F.row_number().over(w) == F.count(F.lit(1)).over(last)).alias("is_current"),
    )


HISTORY_COLUMNS = ("patient_id", "version", "valid_from", "valid_to", "is_current", "payer", "home_site")


def merge_registrations(spark: SparkSession, table: StoredTable, register: DataFrame) -> bool:
    """Add the registrations that the stored history lacks; whether there were any.

    A new registration closes the open period of its patient's last version, or splits an earlier one.  Only parts
    with such patients are written anew.
    """
    columns = PATIENTS.fieldNames()
    part = F.pmod(F.xxhash64("patient_id"), F.lit(HISTORY_PARTS)).cast("int").alias("part")

    def history(rows: DataFrame) -> DataFrame:
        return register_history(rows, keep=columns).withColumn("part", part)

    stored = table.read(spark)
    if stored is None:
        table.commit(spark, history(register))
        return True
    known = stored.select("part", *columns)
    new = materialize(spark, register.select(*columns).subtract(known.select(*columns)))
    parts = [r[0] for r in new.select(part).distinct().collect()]  # HISTORY_PARTS at most
    if not parts:
        return False
    table.commit(spark, history(known.where(F.col("part").isin(parts)).select(*columns).unionByName(new)), parts)
    return True


def patient_history(spark: SparkSession, root: str) -> DataFrame:
    """Job: store the versioned register; merging the register again adds no versions."""
    register = read_table(spark, root, "patients")
    table = StoredTable(os.path.join(run_dir(spark, "patient_history"), "history"), "part")
    merge_registrations(spark, table, register)
    if merge_registrations(spark, table, register):
        raise RuntimeError("merging the register again changed its history")
    return table.read(spark).select(*HISTORY_COLUMNS)


def payer_at_visit(visits: DataFrame, history: DataFrame, hot: Sequence[str] = (), slices: int = HOT_SLICES) -> DataFrame:
    """Each visit with the register version valid at its time, or nulls.

    The visits of ``hot`` patients are dealt out over ``slices`` tasks, each of which gets all versions of the patient.
    """
    is_hot = F.col("patient_id").isin(list(hot)) if hot else F.lit(False)
    v = visits.select("encounter_id", "patient_id", "ts",
                      F.when(is_hot, F.pmod(F.xxhash64("encounter_id"), F.lit(slices))).otherwise(0).cast("int").alias("_slice"))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(slices - 1))).otherwise(F.array(F.lit(0)))
    h = history.select(F.explode(copies).alias("_s"), F.col("patient_id").alias("_pid"), "valid_from", "valid_to",
                       "payer", "home_site", "version")
    cond = ((v.patient_id == h._pid) & (v._slice == h._s) & (h.valid_from <= v.ts)
            & (h.valid_to.isNull() | (v.ts < h.valid_to)))
    return v.join(h, cond, "left").select("encounter_id", "patient_id", "payer",
                                          "home_site", "version")


def visits_with_payer_at_time(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return payer_at_visit(curate_visits(t.encounters, ("encounter_id", "ts", "patient_id")), register_history(t.patients), hot_keys(t.encounters, "patient_id"))


def late_records(raw: DataFrame) -> DataFrame:
    """Per site and visit date: rows, late rows, largest lag and corrections.

    A correction is a row recorded after the first version of its visit.
    The per-visit minimum is a window over the visit id (a handful of rows
    each), so the ledger is shuffled once by id and once by site-day.
    """
    first = F.min("recorded_at").over(Window.partitionBy("encounter_id"))
    rows = raw.select("encounter_id", "site", "ts", "recorded_at",
                      elapsed_minutes("ts", "recorded_at").alias("lag_min"),
                      (F.col("recorded_at") > first).alias("_corr"))
    return rows.groupBy("site", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_min") > 24 * 60).alias("late_rows"),
        F.max("lag_min").alias("max_lag_min"),
        F.count_if("_corr").alias("corrections"),
    )


def late_record_report(spark: SparkSession, root: str) -> DataFrame:
    return late_records(read_table(spark, root, "encounters"))


# --- DuckDB reference SQL -------------------------------------------------

_LAB_SQL = ", ".join(f"CASE WHEN isnan({a}) THEN NULL ELSE {a} END AS {a}" for a in P.ASSAYS)

CURRENT_VISITS_SQL = f"""
current_visits AS (
  SELECT encounter_id, ts, recorded_at, CAST(ts AS DATE) AS date, site, patient_id, age,
         CASE WHEN esi IN ('1','2','3','4','5') THEN CAST(esi AS INTEGER) END AS esi,
         esi AS esi_raw, arrival, symptoms, wait_min, condition, admit, los_h,
         {', '.join(P.ASSAYS)}, note
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY encounter_id
      ORDER BY {version_order_sql(VISIT_VERSION_ORDER, VISIT_TIE_ORDER)}
    ) AS _rn
    FROM (SELECT * REPLACE ({_LAB_SQL}) FROM encounters))
  WHERE _rn = 1)
"""

CURRENT_PATIENTS_SQL = f"""
current_patients AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY patient_id
      ORDER BY {version_order_sql(PATIENT_VERSION_ORDER, [c for c in PATIENTS.fieldNames() if c != 'patient_id'])}
    ) AS _rn
    FROM patients)
  WHERE _rn = 1)
"""

CURATE_ENCOUNTERS_SQL = f"WITH {CURRENT_VISITS_SQL} SELECT * FROM current_visits"

CURATE_PATIENTS_SQL = f"WITH {CURRENT_PATIENTS_SQL} SELECT * FROM current_patients"

VALIDATE_ESI_SQL = """
SELECT encounter_id, recorded_at, esi AS esi_raw,
  CASE WHEN esi IS NULL THEN 'missing'
       WHEN trim(esi) = '' THEN 'empty'
       WHEN NOT regexp_full_match(trim(esi), '[+-]?[0-9]+') THEN 'not_integer'
       WHEN try_cast(trim(esi) AS BIGINT) IS NULL
            OR try_cast(trim(esi) AS BIGINT) NOT BETWEEN 1 AND 5 THEN 'out_of_range'
       ELSE 'bad_format' END AS reason
FROM encounters
WHERE esi IS NULL OR esi NOT IN ('1','2','3','4','5')
"""

MERGE_ENCOUNTER_CORRECTIONS_SQL = f"""
WITH {CURRENT_VISITS_SQL}
SELECT encounter_id, recorded_at, site, patient_id, esi, admit, los_h, wait_min
FROM current_visits
"""

PATIENT_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM patients),
v AS (
  SELECT *, row_number() OVER w AS version, lead(registered_at) OVER w AS valid_to,
         count(*) OVER (PARTITION BY patient_id) AS _n
  FROM d
  WINDOW w AS (PARTITION BY patient_id ORDER BY registered_at ASC NULLS FIRST,
               payer ASC NULLS FIRST, home_site ASC NULLS FIRST, age ASC NULLS FIRST,
               sex ASC NULLS FIRST, htn ASC NULLS FIRST, dm ASC NULLS FIRST,
               copd ASC NULLS FIRST, cad ASC NULLS FIRST))
SELECT patient_id, CAST(version AS INTEGER) AS version, registered_at AS valid_from, valid_to,
       version = _n AS is_current, payer, home_site
FROM v
"""

VISITS_WITH_PAYER_AT_TIME_SQL = f"""
WITH {CURRENT_VISITS_SQL},
d AS (SELECT DISTINCT * FROM patients),
h AS (
  SELECT patient_id, registered_at AS valid_from, payer, home_site,
         row_number() OVER w AS version, lead(registered_at) OVER w AS valid_to
  FROM d
  WINDOW w AS (PARTITION BY patient_id ORDER BY registered_at ASC NULLS FIRST,
               payer ASC NULLS FIRST, home_site ASC NULLS FIRST, age ASC NULLS FIRST,
               sex ASC NULLS FIRST, htn ASC NULLS FIRST, dm ASC NULLS FIRST,
               copd ASC NULLS FIRST, cad ASC NULLS FIRST))
SELECT v.encounter_id, v.patient_id, h.payer, h.home_site, CAST(h.version AS INTEGER) AS version
FROM current_visits v LEFT JOIN h
  ON v.patient_id = h.patient_id AND h.valid_from <= v.ts AND (h.valid_to IS NULL OR v.ts < h.valid_to)
"""

LATE_RECORD_REPORT_SQL = """
WITH r AS (
  SELECT *, CAST(floor((epoch_us(recorded_at) - epoch_us(ts)) / 60000000.0) AS BIGINT) AS lag_min
  FROM encounters),
f AS (SELECT encounter_id, min(recorded_at) AS first_at FROM encounters GROUP BY encounter_id),
c AS (SELECT DISTINCT r.encounter_id, r.recorded_at FROM r JOIN f USING (encounter_id)
      WHERE r.recorded_at > f.first_at)
SELECT site, CAST(ts AS DATE) AS date, count(*) AS rows,
       count(*) FILTER (WHERE lag_min > 1440) AS late_rows,
       max(lag_min) AS max_lag_min,
       count(*) FILTER (WHERE c.encounter_id IS NOT NULL) AS corrections
FROM r LEFT JOIN c USING (encounter_id, recorded_at)
GROUP BY site, CAST(ts AS DATE)
"""
