"""Tables merged in place: repeated batches, stopped runs, ties and closed periods.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from compare import diff_rows, rows_of_spark
from wardspark.plans import curation
from wardspark.sources.stored import StoredTable
from wardspark.sources.tables import ENCOUNTERS, PATIENTS, read_table

DAY = dt.datetime(2026, 5, 4, 9)


def visits(spark, *rows):
    """Ledger rows from dicts; whatever is missing gets a plain value."""
    plain = {"ts": DAY, "recorded_at": DAY, "site": "North", "patient_id": "P0001", "arrival": "walk_in", "wait_min": 5.0, "condition": "flu"}
    return spark.createDataFrame([tuple((plain | r).get(c) for c in ENCOUNTERS.fieldNames()) for r in rows], ENCOUNTERS)


def test_tied_copies_have_one_winner_for_any_columns(spark):
    raw = visits(spark, {"encounter_id": 1, "symptoms": "a", "admit": True, "lactate": 1.0},
                 {"encounter_id": 1, "symptoms": "b", "admit": False, "lactate": 9.0},
                 {"encounter_id": 2, "esi": "2", "lactate": float("nan")}, {"encounter_id": 2, "esi": "2", "lactate": 3.0})
    whole = {r.encounter_id: r for r in curation.curate_visits(raw).collect()}
    for columns in (["admit"], ["symptoms"], ["lactate"], ["esi", "site"], ["note", "admit"]):
        for r in curation.curate_visits(raw, ["encounter_id", *columns]).collect():
            assert all(r[c] == whole[r.encounter_id][c] for c in columns)
    assert whole[2].lactate == 3.0


@pytest.mark.parametrize("share", [0.0, 0.3, 0.9])
def test_merge_equals_curation_of_all_rows(spark, data_dir, tmp_path, share):
    raw = read_table(spark, f"{data_dir}/odd", "encounters").where("encounter_id % 40 = 0")
    times = sorted(r[0] for r in raw.select("recorded_at").collect())
    split = curation.ntz_lit(times[int(share * len(times))])
    table = curation.curated_table(str(tmp_path / "visits"))
    curation.merge_visits(spark, table, raw.where(raw.recorded_at <= split))
    batch = raw.where(raw.recorded_at > split)
    curation.merge_visits(spark, table, batch)
    version = table.version(spark)
    assert not curation.merge_visits(spark, table, batch) and not curation.merge_visits(spark, table, raw)
    assert table.version(spark) == version
    expected = curation.curate_visits(raw)
    assert diff_rows(rows_of_spark(table.read(spark).select(*expected.columns)), rows_of_spark(expected)) is None


def test_merge_writes_only_changed_dates_and_moves_visits(spark, tmp_path):
    table = curation.curated_table(str(tmp_path / "visits"))
    days = [DAY + dt.timedelta(days=k) for k in range(4)]
    curation.merge_visits(spark, table, visits(spark, *[{"encounter_id": k, "ts": d} for k, d in enumerate(days)]))
    late = {"encounter_id": 1, "ts": days[2], "recorded_at": days[3]}
    assert curation.merge_visits(spark, table, visits(spark, late))
    folders = {p.name[8:] for p in sorted((tmp_path / "visits" / "data").iterdir())[1].glob("_folder=*")}
    assert folders == {str(days[2].date())}
    assert {r.encounter_id: r.date for r in table.read(spark).collect()} == {k: days[2 if k == 1 else k].date() for k in range(4)}


def test_stopped_run_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    raw = visits(spark, {"encounter_id": 1, "esi": "9"}, {"encounter_id": 2, "esi": "3"})
    more = raw.union(visits(spark, {"encounter_id": 3, "esi": "stat"}))
    dest = str(tmp_path)
    curation.curate_into(spark, raw, dest)
    commit = StoredTable.commit

    def stops(self, spark, rows, *rest, **more):
        rows.write.parquet(f"{self.path}/data/half-written")
        raise KeyboardInterrupt

    monkeypatch.setattr(StoredTable, "commit", stops)
    with pytest.raises(KeyboardInterrupt):
        curation.curate_into(spark, more, dest)
    assert curation.curated_table(f"{dest}/encounters").read(spark).count() == 2
    monkeypatch.setattr(StoredTable, "commit", commit)
    table = curation.curate_into(spark, more, dest)
    quarantine = StoredTable(f"{dest}/esi_quarantine", "reason")
    assert (table.read(spark).count(), quarantine.read(spark).count()) == (3, 2)
    versions = table.version(spark), quarantine.version(spark)
    curation.curate_into(spark, more, dest)
    assert (table.version(spark), quarantine.version(spark)) == versions


def test_empty_ledger(spark, tmp_path):
    table = curation.curate_into(spark, visits(spark, {"encounter_id": 1}).where("false"), str(tmp_path))
    assert table.read(spark).count() == 0


def test_new_registration_closes_the_open_period(spark, tmp_path):
    def register(*rows):
        return spark.createDataFrame([(p, 40, "F", "North", payer, False, False, False, False, DAY + dt.timedelta(days=d)) for p, payer, d in rows], PATIENTS)

    table = StoredTable(str(tmp_path / "history"), "part")
    first = register(("P1", "medicare", 0), ("P2", None, 0))
    assert curation.merge_registrations(spark, table, first)
    assert not curation.merge_registrations(spark, table, first.union(first))
    later = register(("P1", "self_pay", 9), ("P1", "medicaid", 5), ("P2", None, 0))
    assert curation.merge_registrations(spark, table, later) and not curation.merge_registrations(spark, table, later)
    assert table.version(spark) == 2
    got = [(r.patient_id, r.version, r.payer, r.valid_to and (r.valid_to - DAY).days, r.is_current)
           for r in table.read(spark).orderBy("patient_id", "version").collect()]
    assert got == [("P1", 1, "medicare", 5, False), ("P1", 2, "medicaid", 9, False), ("P1", 3, "self_pay", None, True), ("P2", 1, None, None, True)]


def test_one_patient_with_most_visits_is_split(spark):
    stays = visits(spark, *[{"encounter_id": k, "ts": DAY + dt.timedelta(hours=k), "patient_id": "P0000" if k % 10 else "P1"} for k in range(200)])
    history = spark.createDataFrame(
        [("P0000", v, DAY + dt.timedelta(hours=50 * v), DAY + dt.timedelta(hours=50 * v + 50) if v < 3 else None, f"pay{v}", None) for v in range(1, 4)],
        "patient_id string, version int, valid_from timestamp_ntz, valid_to timestamp_ntz, payer string, home_site string")
    split = curation.payer_at_visit(stays, history, ["P0000"], slices=8)
    assert diff_rows(rows_of_spark(split), rows_of_spark(curation.payer_at_visit(stays, history))) is None
    assert {r.encounter_id: r.version for r in split.collect()} == {k: None if k < 50 or k % 10 == 0 else min(k // 50, 3) for k in range(200)}
