"""Streams survive a restart and end equal to the batch jobs over the same rows.

Each test splits an odd table into part files in arrival order, adds a few
made-up rows that exercise copies and corrections across micro-batches,
streams the first files, stops, adds the remaining files and starts again
from the same checkpoint.  The final tables must equal the batch result
over all files: nothing lost, nothing counted twice.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import diff_rows, rows_of_spark
from wardspark.plans.census import site_days
from wardspark.plans.curation import curate_visits
from wardspark.plans.intake import (
    admission_forest, quarantine_rows, parse_tickets, score_ticket_rows, ticket_windows, valid_tickets,
)
from wardspark.sources.tables import read_table
from wardspark.streaming import census as census_stream
from wardspark.streaming import tickets as ticket_stream

PARTS = 6


def _write_parts(table: pa.Table, folder: str, order: str, first: int, last: int) -> None:
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    table = table.sort_by(order)
    bounds = [round(i * n / PARTS) for i in range(PARTS + 1)]
    for i in range(first, last):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path, coerce_timestamps="us")
        os.utime(path, (1_000_000_000 + i, 1_000_000_000 + i))


def _copy_table(data_dir: str, name: str, dest: str) -> None:
    pq.write_table(pq.read_table(os.path.join(data_dir, "odd", f"{name}.parquet")),
                   os.path.join(dest, f"{name}.parquet"), coerce_timestamps="us")


@pytest.fixture(scope="module")
def ticket_table(data_dir) -> pa.Table:
    base = pq.read_table(os.path.join(data_dir, "odd", "tickets.parquet"))
    t0 = pc.min(base["received_at"]).as_py()
    t1 = pc.max(base["received_at"]).as_py()
    body = ('{"sent_at":"%s","site":"Eastfield","arrival":"ambulance","age":70,"esi":"2",'
            '"spo2":90.5,"hr":120,"temp_c":38.4,"wbc":14.2}')
    early = (t0 + dt.timedelta(minutes=1)).replace(microsecond=0)
    # Made up for the test: one ticket resent at the very end from another
    # channel, and one ticket whose two copies share a file.
    extra = pa.table({
        "ticket_id": pa.array([1, 1, 2, 2, 3], pa.int64()),
        "received_at": pa.array([early, t1 + dt.timedelta(minutes=5), early + dt.timedelta(seconds=30),
                                 early + dt.timedelta(seconds=31), t1], pa.timestamp("us")),
        "channel": ["phone", "kiosk", "kiosk", "phone", "kiosk"],
        "body": [body % early.isoformat(), body % early.isoformat(), body % early.isoformat(),
                 body % early.isoformat(), '{"sent_at":"2026-05-05T10:00:00","site":"Eas'],
    }).cast(base.schema)
    return pa.concat_tables([base, extra])


def _ticket_source(tmp_path, data_dir, table, first, last) -> str:
    src = str(tmp_path / "src")
    os.makedirs(src, exist_ok=True)
    _write_parts(table, os.path.join(src, "tickets.parquet"), "received_at", first, last)
    if not os.path.exists(os.path.join(src, "day_seasons.parquet")):
        _copy_table(data_dir, "day_seasons", src)
    return src


def test_ticket_intake_restarts_and_equals_batch(spark, tmp_path, data_dir, ticket_table):
    dest = str(tmp_path / "out")
    src = _ticket_source(tmp_path, data_dir, ticket_table, 0, 3)
    for q in ticket_stream.start_intake(spark, src, dest, max_files_per_trigger=1):
        q.awaitTermination()
    src = _ticket_source(tmp_path, data_dir, ticket_table, 3, PARTS)
    for q in ticket_stream.start_intake(spark, src, dest, max_files_per_trigger=1):
        q.awaitTermination()
    raw = read_table(spark, src, "tickets")
    got = ticket_stream.read_valid(spark, dest)
    assert got.count() == got.select("ticket_id").distinct().count()
    assert diff_rows(rows_of_spark(got), rows_of_spark(valid_tickets(raw))) is None
    first = got.where("ticket_id = 1").first()
    assert first.channel == "phone"
    assert got.where("ticket_id = 2").first().channel == "kiosk"
    bad = ticket_stream.read_quarantine(spark, dest)
    assert diff_rows(rows_of_spark(bad), rows_of_spark(quarantine_rows(parse_tickets(raw)))) is None
    assert bad.where("ticket_id = 3").count() == 1


def test_ticket_windows_restart(spark, tmp_path, data_dir, ticket_table):
    dest = str(tmp_path / "out")
    src = _ticket_source(tmp_path, data_dir, ticket_table, 0, 2)
    ticket_stream.start_windows(spark, src, dest, max_files_per_trigger=1).awaitTermination()
    src = _ticket_source(tmp_path, data_dir, ticket_table, 2, PARTS)
    ticket_stream.start_windows(spark, src, dest, max_files_per_trigger=2).awaitTermination()
    # A restart with nothing new changes nothing.
    ticket_stream.start_windows(spark, src, dest).awaitTermination()
    expected = ticket_windows(valid_tickets(read_table(spark, src, "tickets")))
    got = ticket_stream.read_windows(spark, dest)
    assert diff_rows(rows_of_spark(got), rows_of_spark(expected.select(*got.columns))) is None


def test_streamed_scores_equal_batch_scores(spark, tmp_path, data_dir, ticket_table, sf001):
    model = admission_forest(spark, sf001)
    dest = str(tmp_path / "out")
    path = ticket_stream.save_model(model, dest)
    src = _ticket_source(tmp_path, data_dir, ticket_table, 0, 4)
    ticket_stream.start_scoring(spark, src, dest, path, max_files_per_trigger=2).awaitTermination()
    src = _ticket_source(tmp_path, data_dir, ticket_table, 4, PARTS)
    ticket_stream.start_scoring(spark, src, dest, path).awaitTermination()
    got = ticket_stream.read_batches(spark, os.path.join(dest, "scores"))
    expected = score_ticket_rows(model, valid_tickets(read_table(spark, src, "tickets")),
                                 read_table(spark, src, "day_seasons"))
    assert diff_rows(rows_of_spark(got.select("ticket_id", "p_admit", "band")),
                     rows_of_spark(expected)) is None


@pytest.fixture(scope="module")
def ledger_tables(data_dir) -> tuple[pa.Table, pa.Table]:
    """The odd ledger with one made-up visit, and a made-up tail file for the end of the feed."""
    base = pq.read_table(os.path.join(data_dir, "odd", "encounters.parquet"))
    first = base.slice(0, 1).to_pylist()[0]
    last_recorded = pc.max(base["recorded_at"]).as_py()
    # Made up for the test: a pending visit, its correction at the end of the
    # feed, an exact copy of the pending version resent after the correction,
    # and a record written long after its visit.
    original = dict(first, encounter_id=999_000_001, admit=None, los_h=None)
    corrected = dict(original, recorded_at=last_recorded + dt.timedelta(hours=1), admit=True,
                     los_h=7.5)
    late = dict(first, encounter_id=999_000_002, recorded_at=last_recorded + dt.timedelta(days=9))
    body = pa.concat_tables([base, pa.Table.from_pylist([original], schema=base.schema)])
    tail = pa.Table.from_pylist([corrected, original, late], schema=base.schema)
    return body, tail


def test_census_stream_restarts_and_equals_batch(spark, tmp_path, data_dir, ledger_tables):
    body, tail = ledger_tables
    src = str(tmp_path / "src")
    dest = str(tmp_path / "out")
    os.makedirs(src)
    _copy_table(data_dir, "day_seasons", src)
    folder = os.path.join(src, "encounters.parquet")
    _write_parts(body, folder, "recorded_at", 0, 3)
    census_stream.start_census(spark, src, dest, max_files_per_trigger=1).awaitTermination()
    _write_parts(body, folder, "recorded_at", 3, PARTS)
    census_stream.start_census(spark, src, dest, max_files_per_trigger=2).awaitTermination()
    tail_path = os.path.join(folder, f"part-{PARTS:03d}.parquet")
    pq.write_table(tail, tail_path, coerce_timestamps="us")
    os.utime(tail_path, (1_000_000_000 + PARTS, 1_000_000_000 + PARTS))
    census_stream.start_census(spark, src, dest).awaitTermination()
    expected = site_days(curate_visits(read_table(spark, src, "encounters")),
                         read_table(spark, src, "day_seasons"))
    got = census_stream.read_census(spark, dest)
    assert got.columns == expected.columns
    assert diff_rows(rows_of_spark(got), rows_of_spark(expected)) is None
