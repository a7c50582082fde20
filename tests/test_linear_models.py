"""Least squares, ridge and lasso fits against direct NumPy solutions, on rows made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from wardspark.models.linear import fit_ridge, moments, solve_lasso_standardised

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def data():
    draw = np.random.default_rng(4)
    x = draw.normal(5, [1, 3, 0.5], (200, 3))
    return x, x @ [2.0, -1.0, 0.0] + 7 + draw.normal(0, 0.3, 200)


@pytest.fixture(scope="module")
def frame(spark, data):
    rows = [(*map(float, r), float(t)) for r, t in zip(*data)]
    # Rows with a missing value take no part in a fit.
    rows += [(None, 1.0, 1.0, 900.0), (1.0, 1.0, 1.0, None)]
    return spark.createDataFrame(rows, "a double, b double, c double, y double").cache()


@pytest.mark.parametrize("alpha", [0.0, 10.0])
def test_ridge_solves_the_penalised_normal_equations(frame, data, alpha):
    x, y = data
    centred = x - x.mean(axis=0)
    coef = np.linalg.solve(centred.T @ centred + alpha * np.eye(3), centred.T @ (y - y.mean()))
    fit = fit_ridge(frame, FEATURES, "y", alpha)
    assert np.allclose(fit.coef, coef, atol=1e-9)
    assert np.isclose(fit.intercept, y.mean() - x.mean(axis=0) @ coef)


def test_lasso_meets_its_optimality_conditions(frame, data):
    x, y = data
    lam = 0.2
    fit = solve_lasso_standardised(moments(frame, FEATURES, "y"), lam)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    slope = z.T @ (y - fit.intercept - x @ fit.coef) / len(y)
    used = fit.coef != 0
    assert used.tolist() == [True, True, False]
    assert np.allclose(slope[used], lam * np.sign(fit.coef[used]), atol=1e-8)
    assert (np.abs(slope[~used]) <= lam + 1e-8).all()
