"""Intake tickets read as a stream: parse, quarantine, dedupe, score, count.

Every stream here runs the same column expressions as the batch jobs in
``wardspark.plans.intake``, so its final result equals a batch run over the
same tickets.  Each query has its own checkpoint under its destination:

* valid tickets go through ``first_per_key`` (each ticket's first copy kept
  in Spark's state store), and each micro-batch's new tickets are written
  once, as a folder per batch;
* invalid bodies go, with their raw text and a reason, to a quarantine file
  sink, which commits every micro-batch exactly once;
* scores are the saved admission model applied to each batch of new tickets
  (the model is fitted and saved before the stream starts);
* fifteen-minute volumes fold each batch's new tickets into running counts
  per site and window (a table bounded by sites x windows).  No watermark
  drops late tickets: they count in their send window however late they
  arrive.

Starting a job again with the same destination resumes from its checkpoints:
files already processed are not read again and nothing is lost.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardspark.operators.state import first_per_key
from wardspark.plans.intake import (
    TICKET_COPY_ORDER, VALID_TICKET_COLUMNS, admission_forest, parse_tickets, quarantine_rows,
    score_ticket_rows, ticket_windows,
)
from wardspark.session import run_dir
from wardspark.sources.tables import read_stream, read_table
from wardspark.streaming.sinks import (
    await_all, batch_writer, checkpoint_path, read_batches, read_latest, totals_writer,
)


def _trigger(w, available_now: bool):
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")


def _file_sink(df: DataFrame, dest: str, name: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode("append") \
        .option("path", os.path.join(dest, name)) \
        .option("checkpointLocation", checkpoint_path(dest, name))
    return _trigger(w, available_now).start()


def _batch_sink(df: DataFrame, dest: str, name: str, handler, available_now: bool) -> StreamingQuery:
    w = df.writeStream.outputMode("update").foreachBatch(handler) \
        .option("checkpointLocation", checkpoint_path(dest, name))
    return _trigger(w, available_now).start()


def first_valid_tickets(raw: DataFrame) -> DataFrame:
    """The stream of valid tickets, each ticket_id once from its first copy."""
    parsed = parse_tickets(raw)
    valid = parsed.where(F.col("reason").isNull()).select(*VALID_TICKET_COLUMNS, "body")
    return first_per_key(valid, "ticket_id", TICKET_COPY_ORDER).select(*VALID_TICKET_COLUMNS)


def start_intake(spark: SparkSession, source: str, dest: str, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the valid-ticket and quarantine streams over ``source``'s tickets."""
    raw = read_stream(spark, source, "tickets", max_files_per_trigger)
    valid = _batch_sink(first_valid_tickets(raw), dest, "valid",
                        batch_writer(os.path.join(dest, "valid")), available_now)
    bad = _file_sink(quarantine_rows(parse_tickets(raw)), dest, "quarantine", available_now)
    return valid, bad


def read_valid(spark: SparkSession, dest: str) -> DataFrame:
    return read_batches(spark, os.path.join(dest, "valid")).select(*VALID_TICKET_COLUMNS)


def read_quarantine(spark: SparkSession, dest: str) -> DataFrame:
    return spark.read.parquet(os.path.join(dest, "quarantine"))


def parse_ticket_stream(spark: SparkSession, root: str) -> DataFrame:
    """Job: stream the tickets table through intake and return the valid tickets."""
    dest = run_dir(spark, "parse_ticket_stream")
    await_all(*start_intake(spark, root, dest))
    return read_valid(spark, dest)


# --- scoring ----------------------------------------------------------------

def save_model(model: PipelineModel, dest: str) -> str:
    path = os.path.join(dest, "model")
    model.write().overwrite().save(path)
    return path


def start_scoring(spark: SparkSession, source: str, dest: str, model_path: str,
                  max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Score each new valid ticket with the saved admission model."""
    model = PipelineModel.load(model_path)
    raw = read_stream(spark, source, "tickets", max_files_per_trigger)
    seasons = read_table(spark, source, "day_seasons")
    sink = batch_writer(os.path.join(dest, "scores"),
                        lambda batch: score_ticket_rows(model, batch, seasons))
    return _batch_sink(first_valid_tickets(raw), dest, "scores", sink, available_now)


def stream_score_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Job: fit and save the admission forest, then score the ticket stream."""
    dest = run_dir(spark, "stream_score_tickets")
    model_path = save_model(admission_forest(spark, root), dest)
    await_all(start_scoring(spark, root, dest, model_path))
    return read_batches(spark, os.path.join(dest, "scores")).select("ticket_id", "p_admit", "band")


# --- fifteen-minute volume --------------------------------------------------

WINDOW_COLUMNS = ("site", "window_start", "tickets", "ambulance", "max_delay_s")


def start_windows(spark: SparkSession, source: str, dest: str,
                  max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Maintain ticket counts per site and fifteen-minute send window."""
    raw = read_stream(spark, source, "tickets", max_files_per_trigger)
    sink = totals_writer(dest, ticket_windows, ("site", "window_start"), window_merge)
    return _batch_sink(first_valid_tickets(raw), dest, "windows", sink, available_now)


def window_merge() -> list:
    """Aggregates combining partial window counts."""
    return [F.sum("tickets").alias("tickets"), F.sum("ambulance").alias("ambulance"),
            F.max("max_delay_s").alias("max_delay_s")]


def read_windows(spark: SparkSession, dest: str) -> DataFrame:
    return read_latest(spark, os.path.join(dest, "totals")).select(*WINDOW_COLUMNS)


def ticket_volume_windows(spark: SparkSession, root: str) -> DataFrame:
    """Job: stream the tickets table into fifteen-minute volumes per site."""
    dest = run_dir(spark, "ticket_volume_windows")
    await_all(start_windows(spark, root, dest))
    return read_windows(spark, dest)
