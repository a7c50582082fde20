"""Removed passages against a table of every passage.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from wardspark.llm import repeated_passages


def plain_rest(texts: list[str | None]) -> list[tuple[int, int, int, bytes]]:
    raw = [(t or "").encode() for t in texts]
    times = Counter(r[i : i + 200] for r in raw for i in range(len(r) - 199))
    out = []
    for r in raw:
        gone = bytearray(len(r))
        for i in range(len(r) - 199):
            if times[r[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(r)))
        out.append((len(r), sum(gone), spans, bytes(c for c, g in zip(r, gone) if not g)))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(10)
    def prose(n):
        return "".join(draw.choice("abcdefé \n") for _ in range(n))
    shared = [prose(n) for n in (150, 190, 199, 200, 230, 400, 900)]
    texts = [None, "", "short", "x" * 5000, "x" * 199, "ab" * 300, prose(199), prose(3000)]
    for _ in range(80):
        parts = [prose(draw.randrange(300)), draw.choice(shared), prose(draw.randrange(300)), draw.choice(shared), prose(draw.randrange(60))]
        texts.append("".join(parts))
    near = texts[20] + texts[21]
    texts += [near, near[:300] + "#" + near[301:], near[:650] + near[655:], *texts[:12]]
    rows = [(k, t, 1, "x") for k, t in enumerate(texts)] + [(7, texts[7], 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n int, bytes string").cache()


@pytest.mark.parametrize("most_stretches", [2000, 3, 0])
def test_rest_matches_table_of_all_passages(docs, most_stretches):
    rows = docs.collect()
    expected = sorted((r.doc_id, *x) for r, x in zip(rows, plain_rest([r.text for r in rows])))
    got = repeated_passages.without_repeats(docs, most_stretches).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == expected


def test_long_text_in_parts(monkeypatch):
    draw = np.random.default_rng(11)
    data, at = draw.integers(97, 101, 9000).astype(np.uint8), np.array([0, 3000, 3100, 9000])
    whole = repeated_passages.stretches(data, at)
    monkeypatch.setattr(repeated_passages, "_PLACE_BITS", 10)
    parts = repeated_passages.stretches(data, at)
    places = [{(s, e) for a, b, e in zip(x[0], x[1], x[3]) for s in range(a, b)} for x in (whole, parts)]
    assert places[0] == places[1] and len(places[0]) == 2801 + 5701


def test_empty_table(docs):
    assert repeated_passages.without_repeats(docs.where("false")).collect() == []
