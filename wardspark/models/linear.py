"""Least-squares, ridge and lasso fits from distributed sufficient statistics.

The data never leaves the cluster: two aggregate passes (means, then the
centred cross-product matrix X'X and vector X'y) reduce any number of rows to
a p x p matrix, where p is the number of features.  Only that matrix reaches
the driver, where the p x p system is solved.  Predictions are plain column
expressions, so scoring stays inside whole-stage codegen.

Centring before the cross products keeps the sums well conditioned even when
volumes are large, and makes the intercept unpenalised by construction.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Centred second moments of a design: n, means, X'X, X'y and y'y."""

    features: tuple[str, ...]
    n: int
    x_mean: np.ndarray
    y_mean: float
    xx: np.ndarray
    xy: np.ndarray
    yy: float


@dataclass
class LinearFit:
    features: tuple[str, ...]
    intercept: float
    coef: np.ndarray

    def predict(self) -> Column:
        """The fitted value as a column expression over the feature columns."""
        out = F.lit(float(self.intercept))
        for c, w in zip(self.features, self.coef):
            out = out + F.col(c).cast("double") * F.lit(float(w))
        return out


def complete_rows(frame: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Rows with every feature and the target present."""
    cond = F.col(target).isNotNull()
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return frame.where(cond)


def moments(frame: DataFrame, features: Sequence[str], target: str) -> Moments:
    """Two aggregate passes: means, then centred cross products."""
    feats = tuple(features)
    rows = complete_rows(frame, feats, target)
    x = [F.col(c).cast("double") for c in feats]
    y = F.col(target).cast("double")
    first = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("y"),
                     *[F.avg(v).alias(f"m{i}") for i, v in enumerate(x)]).first()
    n = int(first["n"])
    p = len(feats)
    if n == 0:
        z = np.zeros(p)
        return Moments(feats, 0, z, 0.0, np.zeros((p, p)), z.copy(), 0.0)
    xm = np.array([first[f"m{i}"] for i in range(p)], dtype=float)
    ym = float(first["y"])
    cx = [v - F.lit(float(m)) for v, m in zip(x, xm)]
    cy = y - F.lit(ym)
    sums = [F.sum(cx[i] * cx[j]).alias(f"xx{i}_{j}") for i in range(p) for j in range(i, p)]
    sums += [F.sum(cx[i] * cy).alias(f"xy{i}") for i in range(p)]
    sums.append(F.sum(cy * cy).alias("yy"))
    second = rows.agg(*sums).first()
    xx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xx[i, j] = xx[j, i] = second[f"xx{i}_{j}"]
    xy = np.array([second[f"xy{i}"] for i in range(p)], dtype=float)
    return Moments(feats, n, xm, ym, xx, xy, float(second["yy"]))


def solve_ridge(m: Moments, alpha: float = 0.0) -> LinearFit:
    """Minimise SSE + alpha * |w|^2 (intercept free).

    With alpha 0 and a singular design this is the minimum-norm solution.
    """
    a = m.xx + alpha * np.eye(len(m.features))
    w, *_ = np.linalg.lstsq(a, m.xy, rcond=None)
    return LinearFit(m.features, float(m.y_mean - m.x_mean @ w), w)


def fit_ridge(frame: DataFrame, features: Sequence[str], target: str,
              alpha: float = 0.0) -> LinearFit:
    return solve_ridge(moments(frame, features, target), alpha)


def soft_threshold(z: float, g: float) -> float:
    return float(np.sign(z) * max(abs(z) - g, 0.0))


def _spread(sum_of_squares, n: int):
    """Population standard deviation from a centred sum of squares; 1 where nothing varies."""
    sd = np.sqrt(np.maximum(sum_of_squares / max(n, 1), 0.0))
    return np.where(sd > 0, sd, 1.0)


def _descend(c: np.ndarray, r: np.ndarray, l1: float, l2: float, tol: float, max_sweeps: int) -> np.ndarray:
    """Minimise w'cw / 2 - r'w + l1 * sum|w| + l2 * sum w^2, one weight at a time."""
    w = np.zeros(len(r))
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(len(r)):
            if c[j, j] <= 0:
                continue
            partial = r[j] - c[j] @ w + c[j, j] * w[j]
            new = soft_threshold(partial, l1) / (c[j, j] + 2 * l2)
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest < tol:
            break
    return w


def elastic_net_weights(m: Moments, l1: float, l2: float, tol: float = 1e-13, max_sweeps: int = 100_000) -> np.ndarray:
    """Weights of an elastic net between inputs and a target that are all scaled to mean 0 and deviation 1.

    Minimises (1/2n) SSE + l1 * sum|w| + l2 * sum w^2.  Inputs that go together share their weight.
    """
    sd, sy, n = _spread(np.diag(m.xx), m.n), float(_spread(m.yy, m.n)), max(m.n, 1)
    return _descend(m.xx / np.outer(sd, sd) / n, m.xy / sd / sy / n, l1, l2, tol, max_sweeps)


def solve_lasso_standardised(m: Moments, lam: float, tol: float = 1e-13,
                             max_sweeps: int = 100_000) -> LinearFit:
    """Lasso on features standardised by the train mean and population std.

    Minimises (1/2n) SSE + lam * sum|w| by cyclic coordinate descent on the
    covariance matrix (the data is never revisited).  Returns the fit on the
    original feature scale.
    """
    sd = _spread(np.diag(m.xx), m.n)
    coef = _descend(m.xx / np.outer(sd, sd) / max(m.n, 1), m.xy / sd / max(m.n, 1), lam, 0.0, tol, max_sweeps) / sd
    return LinearFit(m.features, float(m.y_mean - m.x_mean @ coef), coef)


def lasso_objective(m: Moments, fit: LinearFit, lam: float) -> float:
    """(1/2n) SSE + lam * sum|w_std| of ``fit`` on the data behind ``m``."""
    sd = np.sqrt(np.maximum(np.diag(m.xx) / max(m.n, 1), 0.0))
    sd = np.where(sd > 0, sd, 1.0)
    w = fit.coef
    sse = m.yy - 2 * w @ m.xy + w @ m.xx @ w
    return float(sse / (2 * max(m.n, 1)) + lam * np.abs(w * sd).sum())
