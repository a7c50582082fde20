"""Runs of words against a search over every period.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from wardspark.llm import periodic_runs


def plain_runs(w: list, least_words: int, least_exponent: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch, for each period in turn, that has no smaller period."""
    n, found = len(w), []
    for q in range(1, n // least_exponent + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and w[j] == w[j + q]:
                j += 1
            size = j - i + q
            smaller = any(all(w[i + k] == w[i + k + p] for k in range(size - p)) for p in range(1, q))
            if j > i and size >= max(least_words, least_exponent * q) and not smaller:
                found.append((i, size, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_lengths_by_definition():
    draw = random.Random(5)
    for _ in range(500):
        w = [draw.randrange(3) for _ in range(draw.randrange(12))]
        longest = [max(j - i for j in range(i + 1, len(w) + 1) if all(w[i:j] < w[k:j] for k in range(i + 1, j)))
                   for i in range(len(w))]
        assert periodic_runs.lyndon_lengths(w) == longest


@pytest.mark.parametrize("least_words, least_exponent", [(2, 2), (6, 4), (1, 3)])
def test_runs_match_search_over_periods(least_words, least_exponent):
    draw = random.Random(6)
    for _ in range(500):
        w = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randrange(40))]
        assert periodic_runs.runs_of(w, least_words, least_exponent) == plain_runs(w, least_words, least_exponent)


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(7)
    texts = [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "b " * 20_000, "é ü é ü é ü é ü\x0bé", "x x x x " * 4]
    for _ in range(150):
        w = [draw.choice("abcdefghijklmnop") for _ in range(draw.randrange(60))]
        for _ in range(draw.randrange(3)):
            at, q = draw.randrange(len(w) + 1), draw.randrange(1, 5)
            w[at:at] = (w[at : at + q] or ["z"]) * draw.randrange(3, 8)
        texts.append(draw.choice([" ", "  ", "\n"]).join(w))
    rows = [(k, t, 1, "x") for k, t in enumerate(texts + texts[:12])] + [(4, "a a a a a", 1, "x")] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, n_runs int, runs string")


def test_report_matches_search_over_periods(docs):
    got = periodic_runs.run_report(docs).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(got) == docs.count()
    for r in got:
        w = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        runs = plain_runs(w, 6, 4) if len(w) < 10_000 else [(0, len(w), 1)]
        dropped = {i for start, size, q in runs for i in range(start + q, start + size)}
        top = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *top)
        assert r.exponent_milli == (1000 * top[1] // top[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
        rest = " ".join(x for i, x in enumerate(w) if i not in dropped)
        assert r.collapsed_sha256 == hashlib.sha256(rest.encode()).hexdigest()


def test_empty_table(docs):
    assert periodic_runs.run_report(docs.where("false")).collect() == []
