"""Daily site-volume forecasts, their errors and their validation.

Every model here learns from the site-day frame (one row per observed site
and date), whose size is set by the calendar and the number of sites, not by
visit volume.  The frame is computed from the ledger once per job and
checkpointed; linear models are fitted from two aggregate passes over it
(see ``wardspark.models.linear``) and forests with Spark ML.  Predictions are
column expressions or Spark ML transforms, never driver-side loops.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardspark import presets as P
from wardspark.models.linear import (
    LinearFit, complete_rows, fit_ridge, lasso_objective, moments, solve_lasso_standardised,
    solve_ridge,
)
from wardspark.plans.features import split_days, with_random_split
from wardspark.plans.census import census_frame, model_days
from wardspark.session import materialize

FEATURES = P.CENSUS_NUMERICS
TARGET = "encounters"
RIDGE_ALPHA = 1.0
LASSO_LAMBDA = 0.1
RIDGE_GRID = (0.3, 1.0, 3.0, 10.0)
FOLDS = 3


def day_frame(spark: SparkSession, root: str) -> DataFrame:
    """Time-split site-day frame with numeric flags, checkpointed once."""
    days = split_days(spark, root).withColumn("is_weekend", F.col("is_weekend").cast("int"))
    return materialize(spark, days)


def _train(days: DataFrame) -> DataFrame:
    return days.where(F.col("split") == "train")


def _test(days: DataFrame) -> DataFrame:
    return days.where(F.col("split") == "test")


def _scored(rows: DataFrame, prediction: Column) -> DataFrame:
    return rows.select("date", "site", F.col(TARGET).alias("actual"),
                       prediction.cast("double").alias("prediction"))


# --- baselines and linear models ---------------------------------------------

def naive_predictions(days: DataFrame) -> DataFrame:
    """Same weekday last week: the value seven observed rows earlier."""
    return _scored(_test(days), F.col("enc_lag7"))


def linear_predictions(days: DataFrame, fit: LinearFit) -> DataFrame:
    return _scored(complete_rows(_test(days), fit.features, TARGET), fit.predict())


def naive_forecast(spark: SparkSession, root: str) -> DataFrame:
    return naive_predictions(day_frame(spark, root))


def linear_forecast(spark: SparkSession, root: str) -> DataFrame:
    days = day_frame(spark, root)
    return linear_predictions(days, fit_ridge(_train(days), FEATURES, TARGET, 0.0))


def ridge_forecast(spark: SparkSession, root: str, alpha: float = RIDGE_ALPHA) -> DataFrame:
    days = day_frame(spark, root)
    return linear_predictions(days, fit_ridge(_train(days), FEATURES, TARGET, alpha))


def lasso_fit(days: DataFrame, lam: float = LASSO_LAMBDA) -> tuple[LinearFit, float]:
    m = moments(_train(days), FEATURES, TARGET)
    fit = solve_lasso_standardised(m, lam)
    return fit, lasso_objective(m, fit, lam)


def lasso_forecast(spark: SparkSession, root: str, lam: float = LASSO_LAMBDA) -> DataFrame:
    days = day_frame(spark, root)
    fit, _ = lasso_fit(days, lam)
    return linear_predictions(days, fit)


def ridge_coefficients(spark: SparkSession, root: str, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """The alpha-1 ridge weights by name, ranked ascending; the intercept unranked."""
    fit = fit_ridge(_train(day_frame(spark, root)), FEATURES, TARGET, alpha)
    ranked = sorted(zip(fit.coef.tolist(), fit.features))
    rows = [(name, float(c), i + 1) for i, (c, name) in enumerate(ranked)]
    rows.append(("intercept", float(fit.intercept), None))
    return spark.createDataFrame(rows, "feature string, coef double, pos int")


# --- forests -------------------------------------------------------------------

def _levels(train: DataFrame, col: str) -> list[str]:
    """Category levels seen in training rows (bounded: sites, seasons)."""
    return [r[0] for r in train.where(F.col(col).isNotNull()).select(col).distinct()
            .orderBy(col).collect()]


def forest_design(train: DataFrame) -> tuple[list[Column], list[str]]:
    """Census numerics plus one-hot site and season over the training levels."""
    exprs = [F.col(c).cast("double").alias(c) for c in FEATURES]
    names = list(FEATURES)
    for col in ("site", "season"):
        for i, level in enumerate(_levels(train, col)):
            name = f"oh_{col}_{i}"
            exprs.append(F.when(F.col(col) == level, 1.0).otherwise(0.0).alias(name))
            names.append(name)
    return exprs, names


def _with_design(rows: DataFrame, exprs: list[Column]) -> DataFrame:
    return rows.select(F.col("date").alias("_date"), F.col("site").alias("_site"),
                       F.col(TARGET).cast("double").alias("label"), F.col(TARGET).alias("_actual"),
                       *exprs)


def fit_forest(days: DataFrame, trees: int, min_leaf: int = 3, seed: int = 0):
    """Random forest on train rows; returns the model and the design expressions."""
    train = complete_rows(_train(days), FEATURES, TARGET)
    exprs, names = forest_design(train)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        RandomForestRegressor(numTrees=trees, minInstancesPerNode=min_leaf, seed=seed,
                              featureSubsetStrategy="all", maxDepth=20, maxBins=64,
                              subsamplingRate=1.0, bootstrap=True),
    ])
    model = pipe.fit(_with_design(train, exprs))
    return model, exprs


def forest_scores(model: PipelineModel, exprs: list[Column], rows: DataFrame) -> DataFrame:
    scored = model.transform(_with_design(complete_rows(rows, FEATURES, TARGET), exprs))
    return scored.select(F.col("_date").alias("date"), F.col("_site").alias("site"),
                         F.col("_actual").alias("actual"),
                         F.col("prediction").cast("double").alias("prediction"))


def forest_forecast(spark: SparkSession, root: str) -> DataFrame:
    days = day_frame(spark, root)
    model, exprs = fit_forest(days, trees=180)
    return forest_scores(model, exprs, _test(days))


def census_board(spark: SparkSession, root: str, trees: int = 200) -> DataFrame:
    """Test-window board: actual, rounded forest forecast, last week, day error."""
    days = day_frame(spark, root)
    model, exprs = fit_forest(days, trees=trees)
    scored = forest_scores(model, exprs, _test(days)) \
        .join(_test(days).select("date", "site", "enc_lag7"), ["date", "site"])
    fc = F.bround("prediction", 1)
    err = F.abs(F.col("actual") - fc)
    return scored.select(
        "date", "site", "actual", fc.alias("forecast"), F.col("enc_lag7").alias("lag7"),
        F.avg(err).over(Window.partitionBy("date")).alias("day_mae"),
    )


def what_if_season(spark: SparkSession, root: str, trees: int = 200) -> DataFrame:
    """The board's model re-run with every test day set to a flu wave."""
    days = day_frame(spark, root)
    model, exprs = fit_forest(days, trees=trees)
    test = _test(days)
    flu = test.withColumn("season", F.lit("flu_wave")).withColumn("flu_wave", F.lit(1)) \
        .withColumn("is_heat", F.lit(0))
    base = forest_scores(model, exprs, test).select("date", "site", F.col("prediction").alias("baseline"))
    alt = forest_scores(model, exprs, flu).select("date", "site", F.col("prediction").alias("scenario"))
    return base.join(alt, ["date", "site"]).select(
        "date", "site", "baseline", "scenario", (F.col("scenario") - F.col("baseline")).alias("delta"))


# --- errors ---------------------------------------------------------------------

def fit_errors(name: str, scored: DataFrame) -> DataFrame:
    """n, MAE, RMSE and R-squared over rows with both actual and prediction."""
    ok = scored.where(F.col("actual").isNotNull() & F.col("prediction").isNotNull()).select(
        (F.col("actual").cast("double") - F.col("prediction")).alias("e"),
        F.col("actual").cast("double").alias("y"))
    ybar = ok.select(F.avg("y")).scalar()
    stats = ok.agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("e")).alias("mae"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
        F.sum(F.col("e") * F.col("e")).alias("sse"),
        F.sum((F.col("y") - ybar) * (F.col("y") - ybar)).alias("sst"))
    return stats.select(F.lit(name).alias("model"), "n", "mae", "rmse",
                        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"))


def regression_table(models: dict[str, DataFrame]) -> DataFrame:
    parts = [fit_errors(name, scored) for name, scored in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    days = day_frame(spark, root)
    train = _train(days)
    table = regression_table({
        "naive": naive_predictions(days),
        "linear": linear_predictions(days, fit_ridge(train, FEATURES, TARGET, 0.0)),
        "ridge": linear_predictions(days, fit_ridge(train, FEATURES, TARGET, RIDGE_ALPHA)),
    })
    naive_mae = table.where(F.col("model") == "naive").select("mae").scalar()
    return table.select("model", "n", "mae", "rmse", "r2",
                        ((F.col("model") != "naive") & (F.col("mae") < naive_mae)).alias("beats_naive"))


def forecast_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Linear-forecast residuals with their mean, population spread and largest size."""
    days = day_frame(spark, root)
    scored = linear_predictions(days, fit_ridge(_train(days), FEATURES, TARGET, 0.0))
    res = scored.select("date", "site", (F.col("actual") - F.col("prediction")).alias("residual"))
    summary = res.agg(F.avg("residual").alias("m"), F.stddev_pop("residual").alias("s"),
                      F.max(F.abs("residual")).alias("x"))
    return res.select("date", "site", "residual",
                      summary.select("m").scalar().alias("mean_res"),
                      summary.select("s").scalar().alias("std_res"),
                      summary.select("x").scalar().alias("max_abs"))


def site_errors(name: str, scored: DataFrame) -> DataFrame:
    ok = scored.where(F.col("prediction").isNotNull() & F.col("actual").isNotNull())
    e = F.col("prediction") - F.col("actual")
    return ok.groupBy("site").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("bias"),
        F.try_divide(F.sum(F.abs(e)), F.sum(F.col("actual").cast("double"))).alias("rel_error"),
    ).select(F.lit(name).alias("model"), "site", "n", "mae", "bias", "rel_error")


def error_by_site(spark: SparkSession, root: str) -> DataFrame:
    days = day_frame(spark, root)
    ridge = linear_predictions(days, fit_ridge(_train(days), FEATURES, TARGET, RIDGE_ALPHA))
    return site_errors("naive", naive_predictions(days)).unionByName(site_errors("ridge", ridge))


def walk_forward_folds(days: DataFrame, folds: int = FOLDS):
    """(fit rows, validation rows) per fold over the sorted distinct train dates.

    Dates are calendar-bounded, so the sorted list is collected; the folds
    themselves are date-range filters on the frame.
    """
    dates = [r[0] for r in _train(days).select("date").distinct().orderBy("date").collect()]
    b = len(dates) // (folds + 1)
    train = _train(days)
    out = []
    for k in range(1, folds + 1):
        if b == 0:
            break
        lo, hi = dates[k * b], dates[(k + 1) * b - 1]
        out.append((train.where(F.col("date") < F.lit(lo)),
                    train.where(F.col("date").between(F.lit(lo), F.lit(hi)))))
    return out


def _mae(scored: DataFrame) -> float | None:
    ok = scored.where(F.col("actual").isNotNull() & F.col("prediction").isNotNull())
    return ok.select(F.avg(F.abs(F.col("actual") - F.col("prediction")))).first()[0]


def walk_forward_ridge_search(spark: SparkSession, root: str, alphas=RIDGE_GRID) -> DataFrame:
    """Walk-forward validation of the ridge penalty, then a refit on all train days.

    Each fold's moments are computed once and reused for every penalty.
    """
    days = day_frame(spark, root)
    fold_moments = [(moments(fit_rows, FEATURES, TARGET), val)
                    for fit_rows, val in walk_forward_folds(days)]
    full = moments(_train(days), FEATURES, TARGET)
    rows = []
    for a in alphas:
        maes = []
        for m, val in fold_moments:
            fit = solve_ridge(m, a)
            maes.append(_mae(_scored(complete_rows(val, FEATURES, TARGET), fit.predict())))
        cv = float(np.mean(maes)) if maes and None not in maes else None
        test = _mae(linear_predictions(days, solve_ridge(full, a)))
        rows.append((float(a), cv, test))
    finite = [r for r in rows if r[1] is not None]
    best = min(finite, key=lambda r: (r[1], r[0]))[0] if finite else None
    return spark.createDataFrame([(a, cv, a == best, t) for a, cv, t in rows],
                                 "alpha double, cv_mae double, best boolean, test_mae double")


def leakage_audit(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Test R-squared under a time split, a time split with a leak, and a random split."""
    days = day_frame(spark, root)
    train, test = _train(days), _test(days)
    timed = fit_ridge(train, FEATURES, TARGET, 0.0)
    leak_feats = (*FEATURES, "admit_rate")
    leaked = fit_ridge(train, leak_feats, TARGET, 0.0)
    rand = materialize(spark, with_random_split(
        model_days(census_frame(spark, root)).withColumn("is_weekend", F.col("is_weekend").cast("int")),
        seed=seed))
    rfit = fit_ridge(rand.where(F.col("split") == "train"), FEATURES, TARGET, 0.0)
    scen = {
        "time": _scored(complete_rows(test, FEATURES, TARGET), timed.predict()),
        "time_leak": _scored(complete_rows(test, leak_feats, TARGET), leaked.predict()),
        "random": _scored(complete_rows(rand.where(F.col("split") == "test"), FEATURES, TARGET),
                          rfit.predict()),
    }
    return regression_table(scen).select(F.col("model").alias("scenario"), "n", "r2")
