"""The site-day census maintained from the visit ledger read as a stream.

The ledger repeats visits: exact copies, and corrections written later with a
newer ``recorded_at``.  ``version_changes`` keeps each visit's versions in
Spark's state store and emits a retraction of a visit's previous newest
version and an insertion of its new one whenever the visit changes, ranking
versions exactly as the batch curation does.  Each micro-batch folds its
signed contributions into running sums per (date, site), a table bounded by
sites x days, and writes the finished census beside them.  Sums of measured
values are exact decimals, so a retraction cancels its insertion exactly.
Late records land in their visit's date however late they arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardspark.functions.core import dow_of, is_true, late_triage, parse_esi
from wardspark.operators.state import version_changes
from wardspark.plans.census import SITE_DAY_COLUMNS
from wardspark.plans.curation import VISIT_VERSION_ORDER, visit_versions
from wardspark.session import run_dir
from wardspark.sources.tables import read_stream, read_table
from wardspark.streaming.sinks import await_all, checkpoint_path, read_latest, totals_writer

EXACT = "decimal(24,6)"
SUM_KEYS = ("date_n", "site")
SUMS = ("n", "admits", "admit_known", "wait_known", "wait_sum", "late", "los_known", "los_sum",
        "amb", "esi_known", "esi_sum")


def _known(x: Column) -> Column:
    return (x.isNotNull() & ~F.isnan(x)).cast("long")


def _exact(x: Column) -> Column:
    return F.when(x.isNotNull() & ~F.isnan(x), x.cast(EXACT)).otherwise(F.lit(0).cast(EXACT))


def contributions(changes: DataFrame) -> DataFrame:
    """Signed contribution of each emitted version to its site-day's sums."""
    r, s = F.col("row"), F.col("sign")
    esi = parse_esi(r["esi"])
    wait, los = r["wait_min"], r["los_h"]
    return changes.select(
        F.unix_date(F.to_date(r["ts"])).alias("date_n"), r["site"].alias("site"),
        s.cast("long").alias("n"),
        (s * is_true(r["admit"]).cast("long")).alias("admits"),
        (s * r["admit"].isNotNull().cast("long")).alias("admit_known"),
        (s * _known(wait)).alias("wait_known"), (s * _exact(wait)).alias("wait_sum"),
        (s * late_triage(esi, wait).cast("long")).alias("late"),
        (s * _known(los)).alias("los_known"), (s * _exact(los)).alias("los_sum"),
        (s * is_true(r["arrival"] == "ambulance").cast("long")).alias("amb"),
        (s * esi.isNotNull().cast("long")).alias("esi_known"),
        (s * F.coalesce(esi, F.lit(0)).cast("long")).alias("esi_sum"),
    )


def census_sums(parts: DataFrame) -> DataFrame:
    """Sums per (date, site) of signed contributions or of earlier partial sums."""
    return parts.groupBy(*SUM_KEYS).agg(*sum_columns())


def sum_columns() -> list[Column]:
    return [F.sum(c).alias(c) for c in SUMS]


def census_from_sums(sums: DataFrame, seasons: DataFrame) -> DataFrame:
    """The site-day census from signed sums; site-days with no visit left drop out."""

    def ratio(num: str, den: str) -> Column:
        return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den))

    days = F.broadcast(seasons.select(F.col("day").alias("date"), "season"))
    out = sums.where(F.col("n") > 0).withColumn("date", F.date_from_unix_date("date_n")) \
        .join(days, "date", "left")
    dow = dow_of("date")
    return out.select(
        "date", "site", F.col("n").alias("encounters"), F.col("admits").cast("long").alias("admits"),
        ratio("admits", "admit_known").alias("admit_rate"),
        ratio("wait_sum", "wait_known").alias("avg_wait"),
        ratio("late", "n").alias("late_triage_rate"),
        ratio("los_sum", "los_known").alias("avg_los"),
        ratio("amb", "n").alias("ambulance_share"),
        ratio("esi_sum", "esi_known").alias("avg_esi"),
        "season", dow.alias("dow"), (dow >= 5).alias("is_weekend"),
        F.when(F.col("season") == "flu_wave", 1).otherwise(0).alias("flu_wave"),
    ).select(*SITE_DAY_COLUMNS)


def start_census(spark: SparkSession, source: str, dest: str,
                 max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Maintain the census table under ``dest`` from ``source``'s ledger stream."""
    raw = read_stream(spark, source, "encounters", max_files_per_trigger)
    seasons = read_table(spark, source, "day_seasons")
    changes = version_changes(visit_versions(raw), "encounter_id", VISIT_VERSION_ORDER)
    sink = totals_writer(dest, lambda b: census_sums(contributions(b)), SUM_KEYS, sum_columns,
                         finish=("census", lambda t: census_from_sums(t, seasons)))
    w = changes.writeStream.outputMode("update").foreachBatch(sink) \
        .option("checkpointLocation", checkpoint_path(dest, "census"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_census(spark: SparkSession, dest: str) -> DataFrame:
    return read_latest(spark, os.path.join(dest, "census")).select(*SITE_DAY_COLUMNS)


def stream_daily_census(spark: SparkSession, root: str) -> DataFrame:
    """Job: stream the ledger into the site-day census and return the final table."""
    dest = run_dir(spark, "stream_daily_census")
    await_all(start_census(spark, root, dest))
    return read_census(spark, dest)
