"""Ticket parsing checks each field's JSON type exactly, and keeps each ticket once."""

from __future__ import annotations

import datetime as dt

import pytest

from wardspark.plans.intake import first_copies, parse_tickets, valid_tickets
from wardspark.sources.tables import TICKETS

GOOD = ('{"sent_at":"2026-05-04T08:44:54","site":"Eastfield","arrival":"walk_in","age":57,'
        '"esi":"4","spo2":97.2,"hr":89,"temp_c":36.9,"wbc":6.8%s}')

# Bodies made up for the test, each with the reason it must be rejected for
# (None when valid).
CASES = [
    (GOOD % "", None),
    (GOOD % ',"sbp":129,"lactate":null', None),
    (GOOD % ',"troponin":0.02', None),
    (GOOD.replace('"age":57', '"age":57.0') % "", "bad_age"),
    (GOOD.replace('"age":57', '"age":"57"') % "", "bad_age"),
    (GOOD.replace('"age":57,', '') % "", "missing_age"),
    (GOOD.replace('"esi":"4"', '"esi":4') % "", "bad_esi"),
    (GOOD.replace('"esi":"4"', '"esi":"urgent"') % "", "bad_esi"),
    (GOOD.replace('"esi":"4"', '"esi":" 4"') % "", "bad_esi"),
    (GOOD.replace('"spo2":97.2', '"spo2":null') % "", "missing_spo2"),
    (GOOD.replace('"hr":89', '"hr":"89"') % "", "bad_hr"),
    (GOOD.replace('2026-05-04T08:44:54', 'yesterday') % "", "bad_sent_at"),
    *[(GOOD.replace('2026-05-04T08:44:54', text) % "", "bad_sent_at") for text in (
        "2026", "2026-5-4 8:4:5", " 2026-05-04 ", "2026-05-04", "2026-05-04T08:44:54+05:00", "2026-13-04T08:44:54", "2026-05-04T25:00")],
    (GOOD.replace('2026-05-04T08:44:54', '2026-05-04 08:44') % "", None),
    (GOOD % ',"sbp":"high"', "bad_sbp"),
    ('{"sent_at":"2026-05-04T08:44:54","site":"Eas', "invalid_json"),
    ('[1, 2, 3]', "not_an_object"),
    ('', "invalid_json"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    t = dt.datetime(2026, 5, 4, 9, 0)
    rows = [(i, t + dt.timedelta(seconds=i), "kiosk", body) for i, (body, _) in enumerate(CASES)]
    return parse_tickets(spark.createDataFrame(rows, TICKETS)).orderBy("ticket_id").collect()


def test_reasons(parsed):
    assert [r.reason for r in parsed] == [reason for _, reason in CASES]


def test_values_keep_json_types(parsed):
    r = parsed[1]
    assert (r.age, r.esi, r.spo2, r.hr, r.sbp, r.lactate, r.troponin) == (57, 4, 97.2, 89.0, 129.0, None, None)
    assert r.sent_at == dt.datetime(2026, 5, 4, 8, 44, 54)
    assert parsed[2].troponin == 0.02


def test_earliest_copy_wins(spark):
    t = dt.datetime(2026, 5, 4, 9, 0)
    body = GOOD % ""
    # Made-up resends: ticket 7 arrives by phone, then again by kiosk.
    rows = [(7, t + dt.timedelta(minutes=5), "kiosk", body), (7, t, "phone", body),
            (7, t + dt.timedelta(minutes=9), "ems_radio", body), (8, t, "kiosk", body),
            (9, t, "kiosk", "{bad")]
    got = valid_tickets(spark.createDataFrame(rows, TICKETS)).orderBy("ticket_id").collect()
    assert [(r.ticket_id, r.channel, r.received_at) for r in got] == [(7, "phone", t), (8, "kiosk", t)]


def test_first_copies_breaks_ties_by_channel(spark):
    t = dt.datetime(2026, 5, 4, 9, 0)
    rows = [(1, t, "phone", "x"), (1, t, "kiosk", "x")]
    got = first_copies(spark.createDataFrame(rows, TICKETS)).collect()
    assert [(r.ticket_id, r.channel) for r in got] == [(1, "kiosk")]


def test_quarantine_is_every_rejected_row(spark, data_dir):
    import os

    from compare import diff_rows, duck_connection, rows_of_duck, rows_of_spark
    from wardspark.plans.intake import TICKET_QUARANTINE_IDS_SQL, ticket_quarantine

    root = os.path.join(data_dir, "odd")
    got = ticket_quarantine(spark, root)
    assert got.where("reason IS NULL").count() == 0
    _, expected = rows_of_duck(duck_connection(root), TICKET_QUARANTINE_IDS_SQL)
    assert diff_rows(rows_of_spark(got.drop("reason")), expected) is None


def test_serving_report_flags_unseen_levels_and_shifts(spark):
    from wardspark.plans.intake import serving_report

    # Made-up training visits and tickets: one site the model never saw.
    train = spark.createDataFrame(
        [("Northgate", "walk_in", 97.0, None, 0.01), ("Eastfield", "ambulance", None, 1.2, None)],
        "site string, arrival string, spo2 double, lactate_f double, troponin_f double")
    tickets = spark.createDataFrame(
        [("Harbor", "walk_in", 96.0, None, None, None), ("Harbor", "walk_in", 95.0, 120.0, 1.1, None),
         ("Northgate", "drone", 99.0, None, None, 0.02)],
        "site string, arrival string, spo2 double, sbp double, lactate double, troponin double")
    got = {(r.kind, r.name): r.value for r in serving_report(tickets, train).collect()}
    assert got[("unseen_level", "site=Harbor")] == 2.0
    assert got[("unseen_level", "arrival=drone")] == 1.0
    assert ("unseen_level", "site=Northgate") not in got
    assert got[("missing_field", "sbp")] == 2 / 3
    assert got[("null_shift", "spo2")] == -0.5
    assert abs(got[("null_shift", "lactate")] - (2 / 3 - 0.5)) < 1e-12
