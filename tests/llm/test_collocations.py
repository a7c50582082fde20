"""Phrases against counting every one of them.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from wardspark.llm import collocations


def plain_collocations(rows: list, least: int, listed: int) -> list[tuple]:
    out = []
    for lang in {r.lang or "und" for r in rows}:
        f: Counter = Counter()
        for r in rows:
            if (r.lang or "und") == lang:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
                    w = re.findall(r"[^\x20\x09]+", piece)
                    f.update(tuple(w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        found = []
        for p, a in often.items():
            if any(len(q) > len(p) and c >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, c in often.items()):
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:listed])]
    return sorted(out)


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(8)
    vocabulary = ["the", "The", "of", "état", "Été", "new", "york", "x", "日本"]
    texts = [None, "", " .\t", "one", "new york new york new york", "new york\nnew\x0byork. New\tYork"]
    for _ in range(120):
        w = [draw.choice(vocabulary) for _ in range(draw.randrange(40))]
        if draw.random() < 0.4:
            w += "once upon a time there was".split()
        texts.append("".join(x + draw.choice([" ", " ", " ", "  ", ", ", "\n", "."]) for x in w))
    rows = [(t, draw.choice(["en", "fr", None]), k, "x") for k, t in enumerate(texts + texts[:20])]
    return spark.createDataFrame(rows, "text string, lang string, id long, word string").cache()


@pytest.mark.parametrize("least, listed, most_sent", [(5, 2000, 1000), (5, 7, 0), (2, 30, 1000)])
def test_phrases_match_counts_of_all(docs, least, listed, most_sent):
    got = collocations.collocations(docs, least=least, listed=listed, most_sent=most_sent)
    assert sorted(map(tuple, got.collect())) == plain_collocations(docs.collect(), least, listed)


def test_keys_are_lossless():
    draw = np.random.default_rng(9)
    for size in range(2, 6):
        ids = [draw.integers(0, 2**32, 1000, np.uint64) for _ in range(size)]
        assert all((a == b).all() for a, b in zip(ids, collocations.from_key(collocations.to_key(ids), size)))


def test_counts_past_64_bits(spark):
    phrases = spark.createDataFrame([([1, 2], 9 * 10**12, 0)], "ids array<long>, f long, place long")
    vocabulary = spark.createDataFrame([("en", "a", 10**13, 1), ("en", "b", 10**13 + 7, 2)], "lang string, word string, f long, id long")
    totals = spark.createDataFrame([("en", 10**16 + 1)], "lang string, n long")
    assert collocations.scored(phrases, vocabulary, totals).first().score == 1000 * 9 * 10**12 * (10**16 + 1) // (10**13 * (10**13 + 7))


def test_empty_table(docs):
    assert collocations.collocations(docs.where("false")).collect() == []
