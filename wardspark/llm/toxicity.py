"""Toxicity classifier on averaged subword embeddings.

A document is the mean of the vectors of its words' character n-grams, and a
linear softmax on that mean gives the probability.  Vectors and softmax are
trained together in NumPy on a bounded sample of labelled documents.  A
misspelling never seen before still shares most n-grams with the word it hides.
As the softmax is linear, each word adds a fixed amount to the score, so
scoring looks each distinct word up once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardspark.llm.common import corpus_table, text_slices
from wardspark.llm.spans import LOWER, WordMemory, gathered, hashes, text_bytes, words

#: Labelled documents of each class that the model learns from, chosen by a hash of doc_id.
SAMPLE_TOXIC, SAMPLE_CLEAN = 1500, 3000
BUCKETS, DIMENSIONS, GRAM_BYTES = 1 << 18, 4, (3, 4, 5, 6)
#: N-grams in a smaller share of the sample's documents are left out (they would only name single documents); of the
#: others, those whose share differs most between the two classes are kept.
LEAST_SHARE, MOST_GRAMS = 0.01, 6000
STEPS, RATE, DECAY = 300, 0.05, 1e-2
TOXIC_FROM = 0.3

#: Words end at any ASCII character that is no letter or digit.
_GAP = np.ones(256, bool)
_GAP[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def grams(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of each word (with ``<`` and ``>`` around it) and of the word itself; the word's number."""
    data = np.frombuffer(b"".join(b"<%b>" % w for w in found), np.uint8)
    size = np.fromiter(map(len, found), np.int64, len(found)) + 2
    end = np.cumsum(size)
    owner = np.repeat(np.arange(len(found)), size)
    parts, owners = [hashes(data, end - size, end)], [np.arange(len(found))]
    for n in GRAM_BYTES:
        at = np.flatnonzero(np.arange(len(data)) + n <= end[owner])
        at = at[size[owner[at]] > n]
        parts.append(hashes(data, at, at + n))
        owners.append(owner[at])
    return (np.concatenate(parts) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


@dataclass
class Model:
    """What one n-gram of each bucket adds to the toxic logit, which buckets are known, and the logit of an empty text."""

    weights: np.ndarray
    known: np.ndarray
    bias: float

    def of_words(self, found: list[bytes]) -> np.ndarray:
        """Summed weight and number of known n-grams of each word."""
        bucket, owner = grams(found)
        return np.stack([np.bincount(owner, self.weights[bucket], len(found)),
                         np.bincount(owner, self.known[bucket], len(found))], axis=1)


def document_grams(texts: list[str], at_once: int = 64) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of each text, repeated as often as they occur; only ``at_once`` texts are held."""
    for k in range(0, len(texts), at_once):
        data, at = text_bytes(pa.array(texts[k : k + at_once]))
        data = LOWER[data]
        begin, end, first = words(data, at, _GAP)
        _, where, word = np.unique(hashes(data, begin, end), return_index=True, return_inverse=True)
        raw = data.tobytes()
        bucket, owner = grams([raw[a:b] for a, b in zip(begin[where].tolist(), end[where].tolist())])
        bucket, size = bucket[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(where))
        start = np.cumsum(size) - size
        for a, b in zip(first, first[1:]):
            yield gathered(bucket, start[word[a:b]], size[word[a:b]])[0]


def train(texts: list[str], toxic: np.ndarray) -> Model:
    """Fit embeddings and softmax to whole texts with labels 0 and 1, by full-batch Adam steps."""
    if not len(texts):
        return Model(np.zeros(BUCKETS), np.zeros(BUCKETS, bool), -10.0)
    found_in = np.zeros((2, BUCKETS))
    for label, own in zip(toxic.astype(int), document_grams(texts)):
        found_in[label, np.unique(own)] += 1
    both = found_in.sum(axis=0)
    share = found_in / np.maximum(np.bincount(toxic.astype(int), minlength=2), 1)[:, None]
    telling = np.abs(share[1] - share[0]) / np.sqrt(np.maximum(both, 1))
    telling[both < max(2, LEAST_SHARE * len(texts))] = -1
    names = np.argsort(-telling, kind="stable")[:MOST_GRAMS]
    names = names[telling[names] >= 0]
    column = np.full(BUCKETS, -1)
    column[names] = np.arange(len(names))
    mean = np.zeros((len(texts), len(names)), np.float32)
    for row, own in zip(mean, document_grams(texts)):
        own = column[own]
        own = own[own >= 0]
        row[:] = np.bincount(own, minlength=len(names)) / max(1, len(own))

    draw = np.random.default_rng(8)
    p = {"vectors": draw.normal(0, 0.1, (len(names), DIMENSIONS)), "softmax": draw.normal(0, 1, (DIMENSIONS, 2)),
         "bias": np.zeros(2)}
    p = {k: v.astype(np.float32) for k, v in p.items()}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
    label = np.eye(2, dtype=np.float32)[toxic.astype(int)]
    for step in range(1, STEPS + 1):
        text = mean @ p["vectors"]
        logit = text @ p["softmax"] + p["bias"]
        odds = np.exp(logit - logit.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - label) / len(texts)
        slope = {"vectors": mean.T @ (error @ p["softmax"].T) + DECAY / len(names) * p["vectors"],
                 "softmax": text.T @ error + DECAY * p["softmax"], "bias": error.sum(axis=0)}
        for k, g in slope.items():
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p[k] -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    known = np.zeros(BUCKETS, bool)
    known[names] = True
    toward = p["softmax"][:, 1] - p["softmax"][:, 0]
    weights = np.zeros(BUCKETS)
    weights[names] = p["vectors"] @ toward
    return Model(weights, known, float(p["bias"][1] - p["bias"][0]))


def train_on(docs: DataFrame, labels: DataFrame) -> Model:
    """Model from at most ``SAMPLE_TOXIC`` toxic and ``SAMPLE_CLEAN`` other documents among ``labels`` (doc_id, toxic).

    Labels that are null and texts that are null teach nothing.  Without any
    label every text scores close to 0.
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id", F.lit("toxicity"))
    ids = [known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(n) for k, n in ((1, SAMPLE_TOXIC), (0, SAMPLE_CLEAN))]
    chosen = F.broadcast(ids[0].union(ids[1]))  # bounded by the two limits
    rows = docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").toPandas()
    rows = rows.sort_values(["text", "toxic"])
    model = train(rows["text"].tolist(), rows["toxic"].to_numpy())
    # The sample holds more toxic documents than the labels do; the bias puts that right.
    everywhere = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    sampled = rows["toxic"].value_counts()
    if len(everywhere) == 2 and len(sampled) == 2:
        model.bias += float(np.log(everywhere[1] / everywhere[0] * sampled[0] / sampled[1]))
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``: the probability that the whole text is toxic.

    One pass, no shuffle.  A null text, or one without known n-grams, gets the
    score of an empty text.  A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("score")

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        memory = WordMemory(lambda found: [v.view("f8,f8") for v in model.of_words(found)], "f8,f8")
        for rows in text_slices(batches):
            data, at = text_bytes(rows.column("text"))
            data = LOWER[data]
            begin, end, first = words(data, at, _GAP)
            found, _ = memory.lookup(data, begin, end)
            total = [np.concatenate([[0], np.cumsum(found[f])])[first] for f in found.dtype.names]
            weight, count = (np.diff(t) for t in total)
            logit = np.clip(weight / np.maximum(count, 1) + model.bias, -500, 500)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(1 / (1 + np.exp(-logit)))], [*rows.schema.names, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(scored, f"{schema}, score double")


def corpus_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the labels of the held-out quarter."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_on(docs, corpus_table(spark, root, "labels").where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
