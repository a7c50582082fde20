"""Patient segmentation: scaled features, k-means segments, principal components.

The patient frame is scaled with one aggregate pass (means and population
spreads of six columns).  Segments come from Spark ML's distributed k-means,
best of several seeded starts by within-segment sum of squares, then Lloyd
steps run as DataFrame aggregates until every patient sits in the segment
whose mean is nearest.  Principal components come from the 6 x 6 covariance
matrix, one aggregate of sums of products; only that matrix and the k means
(bounded by the feature count and k) ever reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardspark import presets as P
from wardspark.functions.core import round_even
from wardspark.plans.features import patient_features_frame
from wardspark.session import materialize

FEATURES = P.SEGMENT_FEATURES
K = 4
STARTS = 10
MAX_LLOYD_STEPS = 1000


def filled(frame: DataFrame, cols=FEATURES) -> DataFrame:
    """Patient features with missing values taken as zero."""
    return frame.select("patient_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                        for c in cols])


def standardized(frame: DataFrame, cols=FEATURES) -> DataFrame:
    """Each column to mean 0 and population spread 1; a constant column is divided by 1."""
    stats = frame.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    scaled = []
    for c in cols:
        s = stats[f"s_{c}"]
        scaled.append(((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(s if s else 1.0)).alias(c))
    return frame.select("patient_id", *scaled)


def scaled_patients(spark: SparkSession, root: str) -> DataFrame:
    """The scaled patient matrix, checkpointed once for the job."""
    return materialize(spark, standardized(filled(patient_features_frame(spark, root))))


def _sq_dist(center: list[float], cols=FEATURES) -> Column:
    terms = [F.pow(F.col(c) - F.lit(v), 2) for c, v in zip(cols, center)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_segment(centers: list[list[float]], cols=FEATURES) -> Column:
    """Index of the nearest center (the lowest index wins a tie)."""
    ranked = F.array(*[F.struct(_sq_dist(c, cols).alias("d"), F.lit(i).alias("i"))
                       for i, c in enumerate(centers)])
    return F.array_min(ranked)["i"]


def segment_means(assigned: DataFrame, cols=FEATURES) -> dict[int, list[float]]:
    rows = assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in cols]).collect()
    return {r.segment: [r[c] for c in cols] for r in rows}


def seeded_kmeans(scaled: DataFrame, k: int = K, starts: int = STARTS, cols=FEATURES):
    """Centers of the best of ``starts`` seeded k-means runs by training cost."""
    vectors = VectorAssembler(inputCols=list(cols), outputCol="features").transform(scaled)
    best = None
    for seed in range(starts):
        model = KMeans(k=k, seed=seed, maxIter=300, tol=1e-12, featuresCol="features").fit(vectors)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, [list(map(float, c)) for c in model.clusterCenters()])
    return best[1]


def lloyd(scaled: DataFrame, centers: list[list[float]], cols=FEATURES,
          max_steps: int = MAX_LLOYD_STEPS) -> tuple[DataFrame, list[list[float]]]:
    """Assign to nearest centers and move centers to means until nothing moves.

    A segment that loses all its patients starts again at the patient farthest
    from its own segment's center.  Raises an error if the segments don't settle.
    """
    for _ in range(max_steps):
        assigned = scaled.withColumn("segment", nearest_segment(centers, cols))
        means = segment_means(assigned, cols)
        lost = [i for i in range(len(centers)) if i not in means]
        if lost:
            own = F.coalesce(*[F.when(F.col("segment") == i, _sq_dist(c, cols)) for i, c in enumerate(centers)])
            far = assigned.select(*cols, own.alias("_far")).where("_far > 0").distinct().orderBy(F.desc("_far"), *cols)
            means |= {i: [r[c] for c in cols] for i, r in zip(lost, far.limit(len(lost)).collect())}
            means |= {i: centers[i] for i in lost if i not in means}  # fewer different patients than segments
        new = [means[i] for i in range(len(centers))]
        if all(math.isclose(a, b, rel_tol=0, abs_tol=1e-12) for c, m in zip(centers, new)
               for a, b in zip(c, m)):
            return assigned, new
        centers = new
    raise RuntimeError(f"the segments didn't settle in {max_steps} steps")


def within_ss(assigned: DataFrame, centers: list[list[float]], cols=FEATURES) -> float:
    """Sum over patients of the squared distance to their segment's mean."""
    d = F.lit(None).cast("double")
    for i, c in enumerate(centers):
        d = F.when(F.col("segment") == i, _sq_dist(c, cols)).otherwise(d)
    return float(assigned.agg(F.sum(d)).first()[0] or 0.0)


def segment_patients(scaled: DataFrame, k: int = K, starts: int = STARTS):
    """Segments per patient, the segment means and the within-segment sum of squares."""
    assigned, centers = lloyd(scaled, seeded_kmeans(scaled, k, starts))
    return assigned, centers, within_ss(assigned, centers)


def kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    """Job: four patient segments by scaled age, use, acuity, comorbidity and recency."""
    assigned, _, wss = segment_patients(scaled_patients(spark, root))
    return assigned.select("patient_id", F.col("segment").cast("int").alias("segment"),
                           F.lit(wss).alias("wss"))


# --- principal components ---------------------------------------------------

def principal_axes(scaled: DataFrame, cols=FEATURES, n: int = 2):
    """Means, the top ``n`` unit eigenvectors of the covariance and their variance shares.

    Each eigenvector is signed so that its largest-magnitude loading is positive.
    """
    d = len(cols)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    row = scaled.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                     *[F.avg(F.col(cols[i]) * F.col(cols[j])).alias(f"p{i}_{j}") for i, j in pairs]).first()
    mean = np.array([row[f"m{i}"] for i in range(d)])
    cov = np.zeros((d, d))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = row[f"p{i}_{j}"] - mean[i] * mean[j]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:n]
    total = float(np.trace(cov))
    axes, shares = [], []
    for k in order:
        v = vecs[:, k]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        axes.append([float(x) for x in v])
        shares.append(float(vals[k]) / total if total > 0 else None)
    return [float(m) for m in mean], axes, shares


def projection(axis: list[float], mean: list[float], cols=FEATURES) -> Column:
    total = None
    for c, w, m in zip(cols, axis, mean):
        t = (F.col(c) - F.lit(m)) * F.lit(w)
        total = t if total is None else total + t
    return total


def pca_projection(spark: SparkSession, root: str) -> DataFrame:
    """Job: two principal-component scores per patient and each component's variance share."""
    scaled = scaled_patients(spark, root)
    mean, axes, shares = principal_axes(scaled)
    return scaled.select("patient_id", projection(axes[0], mean).alias("pc1"),
                         projection(axes[1], mean).alias("pc2"),
                         F.lit(shares[0]).alias("var_share1"), F.lit(shares[1]).alias("var_share2"))


# --- profiles ---------------------------------------------------------------

# Plain-word tags: (profile column, word when above the segments' median, word otherwise).
TAG_RULES = (("age", "older", "younger"), ("visits", "high-util", "low-util"),
             ("comorbid", "multi-morbid", "few-comorbid"))


def profiles(raw: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment: size, rounded means and tags against the median segment."""
    j = raw.join(segments.select("patient_id", "segment"), "patient_id")
    per = j.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"),
        *[round_even(F.avg(e), 1).alias(name) for name, e in (
            ("age", F.col("age")), ("visits", F.exp("log_visits") - 1), ("admits", F.col("admits")),
            ("comorbid", F.col("comorbid")), ("recency_days", F.col("recency_days")))])
    # One row per segment (k rows), so a window over all of them is k rows in one task.
    everyone = Window.partitionBy(F.lit(0))
    tags = [F.when(F.col(c) > F.percentile(F.col(c), 0.5).over(everyone), F.lit(hi)).otherwise(F.lit(lo))
            for c, hi, lo in TAG_RULES]
    return per.select("segment", "n", "age", "visits", "admits", "comorbid", "recency_days",
                      F.array(*tags).alias("tags"))


def segment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Job: size and mean characteristics of each patient segment, with tags."""
    raw = materialize(spark, filled(patient_features_frame(spark, root)))
    assigned, _, _ = segment_patients(standardized(raw))
    return profiles(raw, assigned).withColumn("segment", F.col("segment").cast("int"))
