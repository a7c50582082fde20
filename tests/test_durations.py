"""Waiting times and the shortlist of measurements.  Hand-written rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from wardspark import presets as P
from wardspark.plans import durations


def test_waits_beat_the_site_mean(spark, sf01):
    rows = durations.wait_model(spark, sf01).toPandas()
    from wardspark.plans.curation import curate_visits
    from wardspark.sources.tables import read_table
    site = curate_visits(read_table(spark, sf01, "encounters"), ["encounter_id", "site"]).toPandas()
    rows = rows.merge(site, on="encounter_id", validate="one_to_one")
    assert len(rows) == len(site) and np.isfinite(rows.predicted).all()
    train, test = rows[rows.split == "train"], rows[(rows.split == "test") & rows.wait_min.notna()]
    plain = test.site.map(train.groupby("site").wait_min.mean())
    assert (test.wait_min - test.predicted).abs().mean() <= 0.8 * (test.wait_min - plain).abs().mean()


def test_waits_with_missing_and_unseen_levels(spark):
    rows = [(1, "train", 10.0, 9, 2, 0, 0, "North", "walk_in", "typical"), (2, "train", float("nan"), 9, 2, 0, 0, "North", "walk_in", "typical"),
            (3, "test", 99.0, 3, None, 1, 0, "New", "boat", None)]
    schema = "encounter_id long, split string, wait_min double, hour int, esi int, is_weekend int, rush int, site string, arrival string, season string"
    visits = spark.createDataFrame(rows, schema)
    assert [r.predicted for r in durations.predicted_waits(visits).collect()] == [10.0] * 3
    assert [r.predicted for r in durations.predicted_waits(visits.where("split = 'test'")).collect()] == [0.0]


def test_shortlist_is_optimal(spark):
    draw = random.Random(14)
    rows = []
    for _ in range(300):
        x = [draw.gauss(k, 1 + k) for k in range(len(P.ASSAYS))]
        x[1] = x[0] + draw.gauss(0, 0.1)
        x[5] = 3.0
        rows.append((x[0] - 0.4 * x[2] + draw.gauss(0, 1), *[None if draw.random() < 0.1 else v for v in x]))
    schema = ", ".join(f"{c} double" for c in ("los_h", *P.ASSAYS))
    got = {r.assay: r for r in durations.shortlist(spark.createDataFrame(rows, schema)).collect()}
    data = np.array(rows, dtype=float)
    data = np.where(np.isnan(data), np.nanmedian(data, axis=0), data)
    spread = data.std(axis=0)
    z = (data - data.mean(axis=0)) / np.where(spread > 0, spread, 1)
    x, y, w = z[:, 1:], z[:, 0], np.array([got[a].weight for a in P.ASSAYS])
    slope = x.T @ (x @ w - y) / len(y) + 0.05 * w
    assert np.all(np.where(w != 0, np.abs(slope + 0.05 * np.sign(w)), np.maximum(np.abs(slope) - 0.05, 0)) < 1e-6)
    kept = sorted((r.pos, -abs(r.weight)) for r in got.values() if r.kept)
    assert [p for p, _ in kept] == list(range(1, len(kept) + 1)) and kept == sorted(kept, key=lambda k: k[1]) and len(kept) >= 3
    assert not got[P.ASSAYS[5]].kept and got[P.ASSAYS[5]].pos is None
