"""Ridge logistic regressions of many periods, fitted together from shared passes over the rows.

The model of a period learns from all earlier periods, so most rows belong to many models.  Each pass reads the rows
once and adds up, for every model, the loss with its gradient and curvature; Newton's method needs a handful of
passes.  Preparation (median fill and scaling of each model's own rows) is linear in the inputs of ``design``, so all
models share those inputs, and only sums of the size of a model reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-9
MOST_PASSES = 100


def earlier_stats(frame: DataFrame, period: str, numerics: Sequence[str], periods: int) -> dict[int, dict[str, tuple[float, float, float]]]:
    """For each period from 1: median, filled mean and filled deviation of each column over the earlier periods.

    Periods are numbered from 0.  Rows are counted per period and value first, and all periods use these counts.  A
    column without any earlier value is left out; one that never varies gets deviation 1.
    """
    pairs = [F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("x")) for c in numerics]
    counts = frame.select(period, F.inline(F.array(*pairs))).groupBy(period, "name", "x").agg(F.count(F.lit(1)).alias("n"))
    later = F.explode(F.sequence(F.col(period) + 1, F.lit(periods))).alias("model")
    known = F.when(F.col("x").isNotNull(), F.col("n"))
    rows = counts.select(later, "name", "x", "n").groupBy("model", "name").agg(
        F.percentile("x", F.lit(0.5), F.col("n")).alias("median"), F.sum("n").alias("n"), F.sum(known).alias("known"),
        F.sum(F.col("x") * known).alias("total"), F.sum(F.col("x") * F.col("x") * known).alias("squares"),
        (F.min("x") < F.max("x")).alias("varies")).where("known > 0")
    out: dict[int, dict[str, tuple[float, float, float]]] = {m: {} for m in range(1, periods)}
    for r in rows.where(F.col("model") < periods).collect():  # one for each period and column
        missing = r.n - r.known
        mean = (r.total + missing * r.median) / r.n
        spread = max((r.squares + missing * r.median**2) / r.n - mean**2, 0.0) ** 0.5 if r.varies else 0.0
        out[r.model][r.name] = (r.median, mean, spread or 1.0)
    return out


def design(pdf: pd.DataFrame, numerics: Sequence[str], centre: np.ndarray, levels: Sequence[int], codes: Sequence[str]) -> np.ndarray:
    """Inputs that all models share: values less ``centre`` (0 if missing), what is missing, one column per level, and 1."""
    x = pdf[list(numerics)].to_numpy(dtype=float)
    missing = np.isnan(x)
    hot = [pdf[c].to_numpy()[:, None] == np.arange(1, n + 1) for c, n in zip(codes, levels)]
    return np.hstack([np.where(missing, 0.0, x - centre), missing, *hot, np.ones((len(x), 1))])


def preparation(stats: dict[str, tuple[float, float, float]], numerics: Sequence[str], centre: np.ndarray, hot: int) -> np.ndarray:
    """The matrix that turns ``design`` into a model's filled and scaled inputs, one-hot levels and intercept."""
    k = len(numerics)
    out = np.zeros((2 * k + hot + 1, k + hot + 1))
    for i, name in enumerate(numerics):
        if name in stats:
            median, mean, spread = stats[name]
            out[i, i] = 1 / spread
            out[k + i, i] = (median - centre[i]) / spread
            out[-1, i] = (centre[i] - mean) / spread
    out[2 * k :, k:] = np.eye(hot + 1)
    return out


def probability(eta: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(eta / 2))


def _sums(frame: DataFrame, period: str, label: str, inputs: Callable[[pd.DataFrame], np.ndarray],
          weights: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """For each model in ``weights``: loss, gradient and curvature over the rows of earlier periods, one after the other."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {m: np.zeros(1 + len(w) + len(w) ** 2) for m, w in weights.items()}
        for pdf in batches:
            pdf = pdf.sort_values(period)
            u, y, at = inputs(pdf), pdf[label].to_numpy(dtype=float), pdf[period].to_numpy()
            for m, w in weights.items():
                end = np.searchsorted(at, m)
                x = u[:end]
                eta = x @ w
                p = probability(eta)
                sums[m] += np.concatenate([[np.sum(np.logaddexp(0, eta) - y[:end] * eta)], x.T @ (p - y[:end]),
                                           (x.T @ (x * (p * (1 - p))[:, None])).ravel()])
        yield pd.DataFrame({"model": list(sums), "sums": list(sums.values())})

    parts = frame.mapInPandas(partial, "model int, sums array<double>").select("model", F.posexplode("sums"))
    out = {m: np.zeros(1 + len(w) + len(w) ** 2) for m, w in weights.items()}
    for model, pos, total in parts.groupBy("model", "pos").agg(F.sum("col")).collect():
        out[model][pos] = total
    return out


def fit_periods(frame: DataFrame, period: str, label: str, inputs: Callable[[pd.DataFrame], np.ndarray],
                prepare: dict[int, np.ndarray], c: float) -> dict[int, np.ndarray]:
    """Weights on ``design`` of each model in ``prepare``, fitted to the labelled rows of earlier periods.

    Minimises summed log-loss + |w|^2 / (2c) over the prepared inputs; the intercept, the last of them, is free.
    """
    done: dict[int, np.ndarray] = {}
    best = {m: (np.inf, np.zeros(t.shape[1])) for m, t in prepare.items()}
    now = {m: w for m, (_, w) in best.items()}
    for _ in range(MOST_PASSES):
        if not now:
            return done
        sums = _sums(frame, period, label, inputs, {m: prepare[m] @ w for m, w in now.items()})
        for m, w in list(now.items()):
            t, k = prepare[m], len(prepare[m])
            ridge = np.append(np.full(len(w) - 1, 1 / c), 0.0)
            loss = sums[m][0] + ridge @ w**2 / 2
            if loss > best[m][0] * (1 + 1e-12):  # too long a step: take half of it
                now[m] = (w + best[m][1]) / 2
                continue
            slope = t.T @ sums[m][1 : k + 1] + ridge * w
            step = np.linalg.solve(t.T @ sums[m][k + 1 :].reshape(k, k) @ t + np.diag(ridge), slope)
            best[m], now[m] = (loss, w), w - step
            if slope @ step < TOLERANCE * max(loss, 1.0):
                done[m] = t @ now.pop(m)
    raise RuntimeError(f"no optimum after {MOST_PASSES} passes for periods {sorted(now)}")
