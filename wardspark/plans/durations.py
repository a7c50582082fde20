"""Models of how long things take: waiting times, and what explains the length of a stay."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardspark import presets as P
from wardspark.functions.core import dow_of, flag_int, hour_of, rush_flag
from wardspark.models.linear import elastic_net_weights, moments
from wardspark.plans.curation import curate_visits
from wardspark.plans.features import feature_columns, fit_prep, prep_stage, with_season, with_time_split
from wardspark.session import materialize
from wardspark.sources.tables import Tables

#: What is known on arrival.
WAIT_NUMBERS, WAIT_LEVELS = ("hour", "esi", "is_weekend", "rush"), ("site", "arrival", "season")
#: Penalties on the absolute and the squared weights of the shortlist, and the weight that still counts as zero.
SHORTLIST_L1, SHORTLIST_L2, NO_WEIGHT = 0.05, 0.025, 1e-6


def predicted_waits(visits: DataFrame) -> DataFrame:
    """``encounter_id``, ``split``, ``wait_min`` and ``predicted`` of every visit.

    ``visits`` has the seven inputs, ``split`` and ``wait_min``.  Training visits with equal inputs are averaged first,
    which leaves a table whose size depends on the inputs' levels alone, and a forest learns from those averages.
    A missing level of acuity counts as the usual one, an unseen site, arrival or season as none.  With nothing
    to learn from, every prediction is 0.
    """
    inputs = (*WAIT_NUMBERS, *WAIT_LEVELS)
    train = visits.where("split = 'train' AND wait_min IS NOT NULL AND NOT isnan(wait_min)")
    cells = materialize(visits.sparkSession, train.groupBy(*inputs).agg(F.avg("wait_min").alias("label"), F.count("*").cast("double").alias("weight")))
    columns = ("encounter_id", "split", "wait_min")
    if cells.isEmpty():
        return visits.select(*columns, F.lit(0.0).alias("predicted"))
    prep = fit_prep(cells, WAIT_NUMBERS, WAIT_LEVELS)
    forest = RandomForestRegressor(weightCol="weight", predictionCol="predicted", numTrees=60, maxDepth=10, seed=0, featureSubsetStrategy="0.6",
                                   bootstrap=False)
    stages = [prep_stage(prep), VectorAssembler(inputCols=feature_columns(prep), outputCol="features", handleInvalid="keep"), forest]
    return Pipeline(stages=stages).fit(cells).transform(visits).select(*columns, "predicted")


def wait_model(spark: SparkSession, root: str) -> DataFrame:
    """Job: each visit's expected waiting time, learned from past visits."""
    t = Tables(spark, root)
    visits = with_season(curate_visits(t.encounters, ("encounter_id", "ts", "date", "site", "esi", "arrival", "wait_min")), t.day_seasons)
    hour = hour_of("ts")
    framed = visits.withColumns({"hour": hour, "rush": rush_flag(hour), "is_weekend": flag_int(dow_of("date") >= 5)})
    return predicted_waits(with_time_split(materialize(spark, framed)))


def shortlist(stays: DataFrame, l1: float = SHORTLIST_L1, l2: float = SHORTLIST_L2) -> DataFrame:
    """Each measurement's weight in an elastic net for ``los_h``, whether it is kept, and its position among the kept.

    Two passes over ``stays`` give all sums that the fit needs.  A missing measurement takes the median, 0 if there is none.
    """
    medians = stays.agg(*[F.median(a).alias(a) for a in P.ASSAYS]).first()
    filled = stays.select("los_h", *[F.coalesce(F.col(a), F.lit(float(medians[a] or 0.0))).alias(a) for a in P.ASSAYS])
    weights = elastic_net_weights(moments(filled, P.ASSAYS, "los_h"), l1, l2)
    found = {a: float(w) if abs(w) >= NO_WEIGHT else 0.0 for a, w in zip(P.ASSAYS, weights)}
    order = sorted((a for a in found if found[a]), key=lambda a: (-abs(found[a]), a))
    rows = [(a, w, w != 0, order.index(a) + 1 if w else None) for a, w in found.items()]
    return stays.sparkSession.createDataFrame(rows, "assay string, weight double, kept boolean, pos int")


def assay_shortlist(spark: SparkSession, root: str) -> DataFrame:
    """Job: the measurements that best explain the length of stay of past visits."""
    visits = materialize(spark, curate_visits(Tables(spark, root).encounters, ("date", "los_h", *P.ASSAYS)))
    return shortlist(with_time_split(visits).where("split = 'train' AND los_h IS NOT NULL AND NOT isnan(los_h) AND abs(los_h) < double('infinity')"))
