"""The coming week: visits, admissions against beds, and assays that run out, under each season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardspark.functions.core import dow_of
from wardspark.plans.census import census_frame, model_days
from wardspark.plans.forecast import FEATURES, TARGET, fit_forest, forest_scores
from wardspark.plans.labs import latest_counts
from wardspark.session import materialize
from wardspark.sources.tables import Tables

SEASONS = ("typical", "flu_wave", "heat")
WEEK, TREES = 7, 200


def coming_days(census: DataFrame, season: str) -> DataFrame:
    """The forecast model's inputs for the seven dates after the last visit, at every site with seven observed days.

    The last seven observed counts of a site stand in, in turn, for the count of a week before.
    """
    last = Window.partitionBy("site").orderBy(F.desc("date"))
    end = F.lit(census.agg(F.max("date")).first()[0])
    recent = census.withColumn("_back", F.row_number().over(last)).where(F.col("_back") <= WEEK)
    days = recent.select(
        "site", F.date_add(end, WEEK + 1 - F.col("_back")).alias("date"), F.col(TARGET).cast("double").alias("enc_lag7"),
        F.avg(TARGET).over(Window.partitionBy("site")).alias("enc_roll7"), F.count("*").over(Window.partitionBy("site")).alias("_days"))
    dow = dow_of("date")
    return days.where(F.col("_days") == WEEK).drop("_days").withColumns({
        "season": F.lit(season), "flu_wave": F.lit(int(season == "flu_wave")), "is_heat": F.lit(int(season == "heat")),
        "dow": dow, "is_weekend": (dow >= 5).cast("int"), TARGET: F.lit(0)})


def forecast_week(census: DataFrame) -> DataFrame:
    """``date``, ``site``, ``season`` and ``forecast``, by a forest fitted on all observed days.

    Without any day to fit on, the mean of the last seven counts is the forecast.
    """
    past = materialize(census.sparkSession, model_days(census).withColumns({"is_weekend": F.col("is_weekend").cast("int"), "split": F.lit("train")}))
    fitted = None if past.dropna(subset=[*FEATURES, TARGET]).isEmpty() else fit_forest(past, trees=TREES)
    weeks = []
    for season in SEASONS:
        days = coming_days(census, season)
        days = forest_scores(*fitted, days).withColumnRenamed("prediction", "forecast") if fitted else days.withColumn("forecast", F.col("enc_roll7"))
        weeks.append(days.select("date", "site", F.lit(season).alias("season"), "forecast"))
    return weeks[0].unionByName(weeks[1]).unionByName(weeks[2])


def week_plan(forecasts: DataFrame, sites: DataFrame, conditions: DataFrame, weights: DataFrame, stock: DataFrame) -> DataFrame:
    """What ``forecasts`` mean for beds and stock if conditions keep their usual shares.

    ``over_beds`` is null for a site without a bed count.  An assay is short from the date on which the
    demand since the first date exceeds what is on hand; assays that were never counted at a site are left out.
    """
    mix = conditions.select("condition", "admit_base", (F.col("popularity") / F.lit(conditions.agg(F.sum("popularity")).first()[0])).alias("mix"))
    admitted = F.lit(mix.agg(F.sum(F.col("mix") * F.col("admit_base"))).first()[0])
    a_visit = weights.dropDuplicates(["condition", "assay"]).join(F.broadcast(mix), "condition") \
        .groupBy("assay").agg(F.sum(F.col("mix") * F.col("weight")).alias("uses"))
    on_hand = stock.join(F.broadcast(a_visit), "assay").groupBy("site") \
        .agg(F.sort_array(F.collect_list(F.struct("assay", "on_hand", "uses"))).alias("stock"))
    so_far = Window.partitionBy("site", "season").orderBy("date")
    return forecasts.withColumn("_seen", F.sum("forecast").over(so_far)) \
        .join(F.broadcast(sites.select("site", "beds")), "site", "left").join(F.broadcast(on_hand), "site", "left").select(
            "date", "site", "season", "forecast", (F.col("forecast") * admitted).alias("expected_admits"),
            (F.col("forecast") * admitted > F.col("beds")).alias("over_beds"),
            F.coalesce(F.expr("transform(filter(stock, s -> _seen * s.uses > s.on_hand), s -> s.assay)"), F.array().cast("array<string>")).alias("assays_short"))


def week_ahead_plan(spark: SparkSession, root: str) -> DataFrame:
    """Job: the plan for the week after the last visit, per site and season."""
    t = Tables(spark, root)
    forecasts = materialize(spark, forecast_week(materialize(spark, census_frame(spark, root))))
    return week_plan(forecasts, t.sites, t.conditions, t.protocol_weights, latest_counts(t.stock_counts))
