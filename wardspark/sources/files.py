"""Saving and loading clinic tables as files: a parquet bundle, JSON records, CSV.

Each writer replaces its destination, so writing twice gives the same files.
Each reader applies the declared schema instead of inferring one, so a
drifted file fails loudly rather than silently changing a column's type.
Round-trip checks compare written and read rows as multisets with
one signed aggregation over whole rows (no collection to the driver).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardspark.plans.curation import CURRENT_PATIENTS_SQL, CURRENT_VISITS_SQL, curate_register, curate_visits
from wardspark.session import run_dir
from wardspark.sources.tables import PATIENTS, SCHEMAS, Tables, read_table

# The tables a bundle holds, in the order its manifest lists them.
BUNDLE_TABLES = ("encounters", "patients", "sites", "conditions", "assays", "protocol_weights",
                 "lab_prototypes", "stock_counts", "day_seasons")

MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("first_date", T.DateType()), T.StructField("last_date", T.DateType()),
])

# --- parquet bundle ---------------------------------------------------------


def write_bundle(spark: SparkSession, tables: dict[str, DataFrame], dest: str) -> DataFrame:
    """Write each table to ``dest/<name>`` (replacing it) and a manifest beside them.

    The manifest holds each table's name and row count, and the first and
    last date of encounter arrivals.  Both are read from the written files:
    the count needs no column, and the date range reads only ``ts``.
    Returns the manifest rows.
    """
    rows = []
    first = last = None
    for name, df in tables.items():
        path = os.path.join(dest, name)
        df.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        rows.append((name, written.count()))
        if name == "encounters":
            first, last = written.agg(F.min(F.to_date("ts")), F.max(F.to_date("ts"))).first()
    manifest = spark.createDataFrame([(n, c, first, last) for n, c in rows], MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").json(os.path.join(dest, MANIFEST))
    return manifest


def read_manifest(spark: SparkSession, dest: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).json(os.path.join(dest, MANIFEST))


def load_bundle(spark: SparkSession, dest: str, names=BUNDLE_TABLES) -> dict[str, DataFrame]:
    """Read every table of a bundle with its declared schema; missing tables are skipped.

    Without its encounters a bundle is no bundle, and nothing is loaded.
    """
    out = {}
    for name in names:
        try:
            out[name] = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(dest, name))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            if name == "encounters":
                return {}
    return out


def row_differences(a: DataFrame, b: DataFrame) -> DataFrame:
    """The distinct rows that ``a`` and ``b`` don't hold equally often, with the surplus in ``a``.

    One aggregation over both sides: each distinct row sums +1 per copy in
    ``a`` and -1 per copy in ``b``; any non-zero sum is a difference.  Rows are
    named by 128 bits of hash, so their texts and numbers aren't shuffled;
    lists, whose hash skips missing items, are compared as they are.
    """
    lists = [f.name for f in a.schema if isinstance(f.dataType, T.ArrayType)]
    nulls = [F.col(c).isNull() for c in a.columns]  # a hash skips missing values, too
    names = [F.xxhash64(F.lit(k), *a.columns, *nulls).alias(f"_h{k}") for k in (1, 2)]
    signed = a.select(*names, *lists, F.lit(1).alias("_sign")).unionByName(b.select(*names, *lists, F.lit(-1).alias("_sign")))
    return signed.groupBy("_h1", "_h2", *lists).agg(F.sum("_sign").alias("surplus")).where(F.col("surplus") != 0)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold the same rows with the same multiplicities."""
    return row_differences(a, b).isEmpty()


def bundle_report(spark: SparkSession, written: dict[str, DataFrame], dest: str) -> DataFrame:
    """Per loaded table: rows written (manifest), rows read back, and multiset equality."""
    counts = {r.table_name: r.rows for r in read_manifest(spark, dest).collect()}
    loaded = load_bundle(spark, dest, list(written))
    rows = [(name, counts.get(name), df.count(), same_rows(written[name], df))
            for name, df in loaded.items()]
    return spark.createDataFrame(
        rows, "table_name string, rows_written bigint, rows_read bigint, same_rows boolean")


def write_read_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Job: save every clinic table as a bundle, load it back and check it."""
    t = Tables(spark, root)
    tables = {name: getattr(t, name) for name in BUNDLE_TABLES}
    dest = run_dir(spark, "bundle")
    write_bundle(spark, tables, dest)
    return bundle_report(spark, tables, dest)


# --- JSON records -----------------------------------------------------------

DAY_VISITS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("season", T.StringType()),
    T.StructField("visits", T.LongType()),
])
ISO_DATE = "yyyy-MM-dd"
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_json_records(df: DataFrame, path: str) -> None:
    """One JSON object per line, dates and timestamps as ISO-8601 text, nulls kept."""
    df.write.mode("overwrite").option("dateFormat", ISO_DATE) \
        .option("timestampNTZFormat", ISO_TIMESTAMP).option("ignoreNullFields", "false").json(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("dateFormat", ISO_DATE) \
        .option("timestampNTZFormat", ISO_TIMESTAMP).option("mode", "FAILFAST").json(path)


def visits_per_day(visits: DataFrame, seasons: DataFrame) -> DataFrame:
    """Every calendar day with its season and its number of current visits (0 if none)."""
    per = visits.groupBy(F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("visits"))
    return seasons.join(per, "day", "left").select(
        "day", "season", F.coalesce("visits", F.lit(0)).cast("long").alias("visits"))


def json_records_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Job: export visits per day as JSON records and import them again."""
    t = Tables(spark, root)
    path = os.path.join(run_dir(spark, "json_records"), "visits_per_day")
    write_json_records(visits_per_day(curate_visits(t.encounters, ("date",)), t.day_seasons), path)
    return read_json_records(spark, path, DAY_VISITS_SCHEMA)


# --- CSV --------------------------------------------------------------------

def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV: nulls as empty fields, text with commas, quotes or line breaks quoted.

    Readers take an empty field as missing, so an empty text reads back as null.
    """
    df.write.mode("overwrite").option("header", "true").option("nullValue", "") \
        .option("quote", '"').option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false") \
        .option("timestampNTZFormat", ISO_TIMESTAMP).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", "true").option("nullValue", "") \
        .option("quote", '"').option("escape", '"').option("multiLine", "true") \
        .option("timestampNTZFormat", ISO_TIMESTAMP).option("mode", "FAILFAST").csv(path)


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Job: export current patients as CSV and read the files back."""
    path = os.path.join(run_dir(spark, "csv_export"), "patients")
    write_csv(curate_register(read_table(spark, root, "patients")), path)
    return read_csv(spark, path, PATIENTS)


# --- reference SQL (DuckDB) -------------------------------------------------

WRITE_READ_BUNDLE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_written, count(*) AS rows_read, true AS same_rows "
    f"FROM {n}" for n in BUNDLE_TABLES)

JSON_RECORDS_ROUNDTRIP_SQL = f"""WITH {CURRENT_VISITS_SQL}
SELECT s.day, s.season, CAST(coalesce(count(v.encounter_id), 0) AS BIGINT) AS visits
FROM day_seasons s LEFT JOIN current_visits v ON v.date = s.day
GROUP BY s.day, s.season
"""

CSV_EXPORT_SQL = f"WITH {CURRENT_PATIENTS_SQL} SELECT * FROM current_patients"
