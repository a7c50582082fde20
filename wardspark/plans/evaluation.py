"""How well the rule scorecard separates admitted from discharged test visits.

Every curve is built from per-score counts: the visits are reduced to one row
per distinct score with its positive and negative counts (a map-side combined
aggregate), and running totals over the descending scores come from the
range-partitioned prefix operator, so no step ever orders all visits in one
task.  Exact areas follow from those totals, with tied scores counted half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardspark.operators.prefix import running_totals
from wardspark.plans.curation import (
    CURRENT_PATIENTS_SQL, CURRENT_VISITS_SQL, curate_register, curate_visits,
)
from wardspark.plans.features import (
    ENC_SPLIT_SQL, ENCOUNTER_FEATURES_CTE_SQL, with_time_split,
)
from wardspark.plans.rules import SCORECARD_SQL, scorecard
from wardspark.session import keep_columns
from wardspark.sources.tables import Tables

CUT = 0.35
MISS_COST = 5.0
ALARM_COST = 1.0
BUDGET_SHARE = 0.2
BINS = 10


def test_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard score and outcome (1/0) of test visits with a known outcome."""
    t = Tables(spark, root)
    visits = keep_columns(spark, curate_visits(t.encounters, (
        "encounter_id", "date", "patient_id", "age", "esi", "arrival", "condition", "admit", "lactate", "spo2", "troponin")), "scored-visits")
    known = with_time_split(visits).where((F.col("split") == "test") & F.col("admit").isNotNull() & F.col("encounter_id").isNotNull())
    scores = scorecard(known, curate_register(t.patients), t.conditions, keep=("admit",))
    return keep_columns(spark, scores.select("encounter_id", "score", F.col("admit").cast("int").alias("y")), "test-scores")


def score_counts(scores: DataFrame) -> DataFrame:
    """Per distinct score: positives, negatives and their running totals from the top."""
    per = scores.groupBy("score").agg(F.sum("y").cast("long").alias("pos"),
                                      F.sum(1 - F.col("y")).cast("long").alias("neg"))
    return running_totals(per, "score", ["pos", "neg"], descending=True)


def _totals(counts: DataFrame):
    return counts.select(F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def threshold_table(scores: DataFrame, cut: float = CUT) -> DataFrame:
    """Per-class confusion counts, precision, recall and F1 at an inclusive cut."""
    pred = (F.col("score") >= cut).cast("int")
    y = F.col("y")
    c = scores.agg(
        F.count_if((pred == 1) & (y == 1)).alias("a"), F.count_if((pred == 1) & (y == 0)).alias("b"),
        F.count_if((pred == 0) & (y == 1)).alias("c"), F.count_if((pred == 0) & (y == 0)).alias("d"),
    )

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    def klass(label, tp, fp, fn, tn):
        p = ratio(tp, tp + fp)
        r = ratio(tp, tp + fn)
        f1 = ratio(2 * p * r, p + r)
        return F.struct(F.lit(label).alias("label"), tp.alias("tp"), fp.alias("fp"), fn.alias("fn"),
                        tn.alias("tn"), p.alias("precision"), r.alias("recall"), f1.alias("f1"),
                        (tp + fn).alias("support"))

    a, b, cc, d = F.col("a"), F.col("b"), F.col("c"), F.col("d")
    classes = c.select(F.inline(F.array(klass("0", d, cc, b, a), klass("1", a, b, cc, d))))
    n = F.sum("support")
    means = classes.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.try_divide(F.sum(F.col("precision") * F.col("support")), n).alias("wp"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), n).alias("wr"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), n).alias("wf"),
        n.alias("n"), F.sum(F.when(F.col("label") == "1", F.col("tp") + F.col("tn"))).alias("hit"),
    )
    nul = F.lit(None).cast("long")
    dnul = F.lit(None).cast("double")

    def summary(label, p, r, f1):
        return F.struct(F.lit(label).alias("label"), nul.alias("tp"), nul.alias("fp"),
                        nul.alias("fn"), nul.alias("tn"), p.alias("precision"), r.alias("recall"),
                        f1.alias("f1"), F.col("n").alias("support"))

    extra = means.select(F.inline(F.array(
        summary("macro", F.col("mp"), F.col("mr"), F.col("mf")),
        summary("weighted", F.col("wp"), F.col("wr"), F.col("wf")),
        summary("accuracy", dnul, dnul, F.try_divide(F.col("hit").cast("double"), F.col("n"))),
    )))
    return classes.unionByName(extra)


def threshold_report(spark: SparkSession, root: str) -> DataFrame:
    return threshold_table(test_scores(spark, root))


def roc_table(counts: DataFrame) -> DataFrame:
    """ROC points at every distinct score plus the origin; exact AUC with half ties."""
    tot = _totals(counts)
    P = tot.select("P").scalar()
    N = tot.select("N").scalar()
    # Positives outranking negatives: P*N minus, per score, its positives times
    # the negatives scored at or above it (ties counted half).
    beaten = F.sum(F.col("pos") * (F.col("neg_cum") - 0.5 * F.col("neg")))
    auc = counts.select(F.try_divide(P * N - beaten, (P * N).cast("double"))).scalar()
    pts = counts.select(F.col("score").alias("threshold"),
                        F.try_divide(F.col("neg_cum").cast("double"), N).alias("fpr"),
                        F.try_divide(F.col("pos_cum").cast("double"), P).alias("tpr"))
    origin = counts.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(pts).withColumn("auc", auc)


def roc_curve_auc(spark: SparkSession, root: str) -> DataFrame:
    return roc_table(score_counts(test_scores(spark, root)))


def pr_table(counts: DataFrame) -> DataFrame:
    """Precision and recall at every distinct score, the end point, and AP."""
    P = _totals(counts).select("P").scalar()
    prec = F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum")).cast("double")
    rec = F.try_divide(F.col("pos_cum").cast("double"), P)
    pts = counts.select(F.col("score").alias("threshold"), prec.alias("precision"),
                        rec.alias("recall"), F.col("pos"))
    ap = pts.select(F.try_divide(F.sum(F.col("pos") * F.col("precision")), P.cast("double"))).scalar()
    end = counts.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"))
    return pts.drop("pos").unionByName(end).withColumn("ap", ap)


def pr_curve_ap(spark: SparkSession, root: str) -> DataFrame:
    return pr_table(score_counts(test_scores(spark, root)))


def calibration_table(scores: DataFrame, counts: DataFrame, bins: int = BINS,
                      miss_cost: float = MISS_COST, alarm_cost: float = ALARM_COST,
                      budget: float = BUDGET_SHARE) -> DataFrame:
    """Calibration bins, the cost-minimising cut and the workload-budget cut."""
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    binned = scores.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("value"), F.avg("y").alias("rate")) \
        .select(F.lit("bin").alias("kind"), F.col("bin").cast("string").alias("name"), "n",
                "value", F.col("rate").cast("double").alias("rate"))
    tot = _totals(counts)
    P = tot.select("P").scalar()
    total = tot.select((F.col("P") + F.col("N")).alias("T")).scalar()
    flagged = F.col("pos_cum") + F.col("neg_cum")
    cost = miss_cost * (P - F.col("pos_cum")) + alarm_cost * F.col("neg_cum")
    cuts = counts.select("score", flagged.alias("flagged"), cost.alias("cost"),
                         F.try_divide(flagged.cast("double"), total).alias("share"))
    by_cost = cuts.orderBy("cost", "score").limit(1).select(
        F.lit("cost").alias("kind"), F.lit("cost").alias("name"), F.col("flagged").alias("n"),
        F.col("score").alias("value"), F.col("share").alias("rate"))
    by_budget = cuts.where(F.col("share") <= budget).orderBy("score").limit(1).select(
        F.lit("budget").alias("kind"), F.lit("budget").alias("name"), F.col("flagged").alias("n"),
        F.col("score").alias("value"), F.col("share").alias("rate"))
    return binned.unionByName(by_cost).unionByName(by_budget)


def calibration_and_sweep(spark: SparkSession, root: str) -> DataFrame:
    scores = test_scores(spark, root)
    return calibration_table(scores, score_counts(scores))


# --- DuckDB reference SQL -------------------------------------------------------

_TEST_SQL = f"""WITH {CURRENT_VISITS_SQL}, {CURRENT_PATIENTS_SQL}, {SCORECARD_SQL},
{ENCOUNTER_FEATURES_CTE_SQL}, {ENC_SPLIT_SQL},
test AS (SELECT s.score, e.admit_int AS y FROM scored s JOIN enc_split e USING (encounter_id)
         WHERE e.split = 'test' AND e.admit_int IS NOT NULL),
per AS (SELECT score, sum(y) AS pos, sum(1 - y) AS neg FROM test GROUP BY score),
cum AS (SELECT score, pos, neg, sum(pos) OVER (ORDER BY score DESC) AS pc,
               sum(neg) OVER (ORDER BY score DESC) AS nc FROM per),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM per)"""

THRESHOLD_REPORT_SQL = f"""{_TEST_SQL},
c AS (SELECT count(*) FILTER (WHERE score >= 0.35 AND y = 1) AS a,
             count(*) FILTER (WHERE score >= 0.35 AND y = 0) AS b,
             count(*) FILTER (WHERE score < 0.35 AND y = 1) AS c,
             count(*) FILTER (WHERE score < 0.35 AND y = 0) AS d FROM test),
cls AS (SELECT '0' AS label, d AS tp, c AS fp, b AS fn, a AS tn FROM c
        UNION ALL SELECT '1', a, b, c, d FROM c),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0)::DOUBLE AS precision,
             coalesce(tp / nullif(tp + fn, 0), 0)::DOUBLE AS recall, tp + fn AS support FROM cls),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m)
SELECT label, tp, fp, fn, tn, precision, recall, f1, support FROM f
UNION ALL SELECT 'macro', NULL, NULL, NULL, NULL, avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted', NULL, NULL, NULL, NULL, sum(precision * support) / sum(support),
                 sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, NULL, NULL, NULL, NULL, (a + d) / (a + b + c + d), a + b + c + d FROM c
"""

# AUC by brute force over every (positive score, negative score) pair.
ROC_CURVE_AUC_SQL = f"""{_TEST_SQL},
auc AS (SELECT sum(p.pos * q.neg * CASE WHEN p.score > q.score THEN 1.0
                                         WHEN p.score = q.score THEN 0.5 ELSE 0.0 END)
               / (SELECT P * N FROM tot) AS auc FROM per p, per q)
SELECT NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr, auc FROM auc
UNION ALL
SELECT score, nc / N, pc / P, auc FROM cum, tot, auc
"""

PR_CURVE_AP_SQL = f"""{_TEST_SQL},
pts AS (SELECT score, pc / (pc + nc) AS precision, pc / P AS recall, pos, P FROM cum, tot),
ap AS (SELECT sum(pos / P * precision) AS ap FROM pts)
SELECT score AS threshold, precision, recall, ap FROM pts, ap
UNION ALL SELECT NULL::DOUBLE, 1.0, 0.0, ap FROM ap
"""

CALIBRATION_AND_SWEEP_SQL = f"""{_TEST_SQL},
cuts AS (SELECT score, pc + nc AS flagged, 5 * (P - pc) + nc AS cost, (pc + nc) / (P + N) AS share
         FROM cum, tot)
SELECT 'bin' AS kind, CAST(least(floor(score * 10), 9) AS INTEGER)::VARCHAR AS name, count(*) AS n,
       avg(score) AS value, avg(y)::DOUBLE AS rate
FROM test GROUP BY 2
UNION ALL (SELECT 'cost', 'cost', flagged, score, share FROM cuts ORDER BY cost, score LIMIT 1)
UNION ALL (SELECT 'budget', 'budget', flagged, score, share FROM cuts WHERE share <= 0.2
           ORDER BY score LIMIT 1)
"""
