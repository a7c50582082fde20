"""Segments obey the nearest-mean law; components match a NumPy eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from wardspark.plans import segments as S
from wardspark.plans.features import patient_features_frame


@pytest.fixture(scope="module")
def matrix(spark, sf001):
    feat = S.filled(patient_features_frame(spark, sf001)).toPandas().set_index("patient_id")
    x = feat[list(S.FEATURES)].to_numpy()
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    return feat.index, (x - x.mean(axis=0)) / sd


def test_standardized_matches_numpy(spark, sf001, matrix):
    ids, z = matrix
    got = S.scaled_patients(spark, sf001).toPandas().set_index("patient_id").loc[ids]
    assert np.allclose(got[list(S.FEATURES)].to_numpy(), z, atol=1e-9)


def test_kmeans_nearest_mean_law(spark, sf001, matrix):
    ids, z = matrix
    km = S.kmeans_segments(spark, sf001).toPandas().set_index("patient_id").loc[ids]
    seg = km["segment"].to_numpy()
    assert sorted(set(seg)) == [0, 1, 2, 3]
    means = np.array([z[seg == i].mean(axis=0) for i in range(4)])
    dist = ((z[:, None, :] - means[None]) ** 2).sum(-1)
    assert (dist.argmin(axis=1) == seg).all()
    assert np.isclose(km["wss"].iloc[0], ((z - means[seg]) ** 2).sum())


def test_pca_matches_numpy(spark, sf001, matrix):
    ids, z = matrix
    got = S.pca_projection(spark, sf001).toPandas().set_index("patient_id").loc[ids]
    c = z - z.mean(axis=0)
    w, v = np.linalg.eigh(np.cov(c, rowvar=False, bias=True))
    order = np.argsort(w)[::-1]
    for k in range(2):
        axis = v[:, order[k]]
        axis = axis if axis[np.abs(axis).argmax()] > 0 else -axis
        assert np.allclose(got[f"pc{k + 1}"].to_numpy(), c @ axis, atol=1e-9)
        assert np.isclose(got[f"var_share{k + 1}"].iloc[0], w[order[k]] / w.sum())


def test_profile_tags_against_median(spark):
    raw = spark.createDataFrame(
        [(f"P{i}", float(a), float(np.log1p(v)), 0.0, 0.0, float(c), 1.0)
         for i, (a, v, c) in enumerate([(80, 1, 3), (20, 9, 0), (50, 4, 1), (30, 2, 2)])],
        "patient_id string, age double, log_visits double, admits double, avg_esi double, "
        "comorbid double, recency_days double")
    segs = spark.createDataFrame([(f"P{i}", i) for i in range(4)], "patient_id string, segment int")
    got = {r.segment: (r.age, r.visits, list(r.tags)) for r in S.profiles(raw, segs).collect()}
    assert got[0] == (80.0, 1.0, ["older", "low-util", "multi-morbid"])
    assert got[1] == (20.0, 9.0, ["younger", "high-util", "few-comorbid"])
    assert got[2][2] == ["older", "high-util", "few-comorbid"]
