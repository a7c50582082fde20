"""Stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period q that can't be
extended on either side: scraped menus, stuck templates and looping model output
all show up as runs of high exponent (length / q).  Every run holds a Lyndon word of
length q as its root, under the order of words or the reversed one.  The first phase
of a suffix sorter that refines groups from the greatest down leaves exactly the
longest Lyndon word at each place; common extensions then stretch a root to its run.

Only stretches where a run can lie are sorted: each word of a run of exponent e and
length n stands again at most n / e words away, which rules out most prose at once.
A text is one row, so no run crosses texts and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardspark.llm.common import text_slices
from wardspark.llm.spans import byte_ranges, gathered, text_bytes, words

#: A run is reported from this many words and this many repetitions of its period.
LEAST_WORDS, LEAST_EXPONENT = 6, 4

RUN_TYPE = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word that begins at each place of ``ranks``.

    Suffixes are grouped by their first rank.  From the greatest group down, each
    suffix of a group adds its word to the nearest suffix on its left that is in a
    lower group; those that gained more copies move to a group further up.
    """
    n = len(ranks)
    order = sorted(range(n), key=ranks.__getitem__)
    place, group, last = [0] * n, [0] * n, [0] * (n + 1)
    for k, s in enumerate(order):
        place[s] = k
        group[s] = group[order[k - 1]] if k and ranks[order[k - 1]] == ranks[s] else k
        last[group[s]] = k
    length, lower = [1] * n, [-1] * n
    top = n - 1
    while top >= 0:
        begin = group[order[top]]
        gained: dict[int, int] = {}
        for s in sorted(order[begin : top + 1]):
            left = s - 1
            while left >= 0 and group[left] >= begin:
                left = lower[left]
            lower[s] = left
            if left >= 0:
                gained[left] = gained.get(left, 0) + 1
        size = length[order[top]]
        by_copies: dict[int, list[int]] = {}
        for s, copies in gained.items():
            by_copies.setdefault(copies, []).append(s)
        for copies in sorted(by_copies, reverse=True):
            moved: dict[int, list[int]] = {}
            for s in by_copies[copies]:
                length[s] += copies * size
                moved.setdefault(group[s], []).append(s)
            for old, members in moved.items():
                end = stop = last[old]
                for s in members:  # to the end of the old group, which the new one then follows
                    other = order[end]
                    order[place[s]], place[other] = other, place[s]
                    order[end], place[s] = s, end
                    end -= 1
                if end >= old:
                    last[old] = end
                last[end + 1] = stop
                for s in members:
                    group[s] = end + 1
        top = begin - 1
    return length


def _common(a: list[int], i: int, j: int) -> int:
    """How many items ``a`` has in common from ``i`` and from ``j`` > ``i`` on."""
    found, step, n = 0, 4, len(a)
    while j + found + step <= n and a[i + found : i + found + step] == a[j + found : j + found + step]:
        found += step
        step *= 2
    while step := step // 2:
        if j + found + step <= n and a[i + found : i + found + step] == a[j + found : j + found + step]:
            found += step
    return found


def runs_of(ranks: list[int], least_words: int = LEAST_WORDS, least_exponent: int = LEAST_EXPONENT) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``ranks`` that is long enough, by start and period.

    ``least_exponent`` is 2 at least: below that, repetition isn't a run.
    """
    n, found = len(ranks), set()
    back = ranks[::-1]
    for side in (ranks, [-r for r in ranks]):
        latest: dict[int, tuple[int, int]] = {}
        for i, q in enumerate(lyndon_lengths(side)):
            if q * least_exponent > n:
                continue
            start, end = latest.get(q, (0, 0))
            if start <= i and i + q <= end:
                continue  # another root of the run found last
            end = i + q + _common(ranks, i, i + q) if i + q < n else n
            start = i - _common(back, n - i - q, n - i) if i else 0
            latest[q] = start, end
            if end - start >= max(least_words, least_exponent * q):
                found.add((start, end - start, q))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _nearest_again(text: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Distance from each word to the nearest equal one in its text; a huge number if there is none."""
    far = np.iinfo(np.int64).max // 4
    order = np.argsort(text * (int(word.max(initial=0)) + 1) + word, kind="stable")
    again = (np.diff(text[order]) == 0) & (np.diff(word[order]) == 0)
    gap = np.where(again, np.diff(order), far)
    out = np.empty(len(word), np.int64)
    out[order] = np.minimum(np.append(gap, far), np.insert(gap, 0, far))
    return out


def _stretches(text: np.ndarray, word: np.ndarray, least_words: int, least_exponent: int) -> Iterator[tuple[int, int]]:
    """Begin and end of the stretches outside of which no run can reach."""
    again = _nearest_again(text, word)
    at = np.arange(len(word))
    while len(at):
        breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(text[at]) != 0)) + 1
        bounds = np.concatenate([[0], breaks, [len(at)]])
        size = np.repeat(np.diff(bounds), np.diff(bounds))
        kept = (size >= least_words) & (again[at] * least_exponent <= size)
        if kept.all():
            yield from zip(at[bounds[:-1]].tolist(), (at[bounds[1:] - 1] + 1).tolist())
            return
        at = at[kept]


def _runs_and_rest(texts: pa.Array, least_words: int, least_exponent: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs, and the words outside of repetitions, of each text."""
    data, at = text_bytes(texts)
    begin, end, first = words(data, at)
    word = byte_ranges(data, begin, end).dictionary_encode().indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    found: list[list] = [[] for _ in range(len(texts))]
    kept = np.ones(len(word), bool)
    for a, b in _stretches(text, word, least_words, least_exponent):
        owner = int(text[a])
        for start, length, period in runs_of(word[a:b].tolist(), least_words, least_exponent):
            found[owner].append({"start": a + start - int(first[owner]), "length": length, "period": period})
            kept[a + start + period : a + start + length] = False
    rest, bounds = gathered(np.append(data, np.uint8(32)), begin[kept], (end - begin)[kept] + 1)
    rest[bounds[1:] - 1] = 32
    count = np.zeros(len(word) + 1, np.int64)
    np.cumsum(kept, out=count[1:])
    cuts = bounds[count[first]]
    rest = byte_ranges(rest, cuts[:-1], np.maximum(cuts[1:] - 1, cuts[:-1]))
    return pa.array(np.diff(first)), pa.array(found, RUN_TYPE), rest.cast(pa.large_string()).cast(pa.string())


def with_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_exponent: int = LEAST_EXPONENT) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every row of ``docs`` (doc_id, text).

    ``runs`` lists start (word number from 0), length and period, by start and
    period.  ``collapsed`` joins by one blank the words that stand in no run
    behind that run's first period.  A null or empty text has no words, no runs and
    an empty rest; repeated rows are judged each on their own; other columns are ignored.
    """
    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            found = _runs_and_rest(rows.column("text"), least_words, least_exponent)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *found], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        judged, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the run of greatest exponent, and digests of all runs and of the collapsed text.

    Exponents are compared exactly; ties go to the smaller start, then period.
    Without a run, the four columns of the greatest one are null.
    """
    greatest = F.expr("""array_sort(runs, (a, b) -> CASE
        WHEN a.length * b.period <> b.length * a.period THEN IF(a.length * b.period > b.length * a.period, -1, 1)
        WHEN a.start <> b.start THEN IF(a.start < b.start, -1, 1)
        WHEN a.period <> b.period THEN IF(a.period < b.period, -1, 1) ELSE 0 END)[0]""")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return with_runs(docs).withColumn("_top", F.when(F.size("runs") > 0, greatest)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_top.start", "_top.length", "_top.period",
        F.expr("1000 * _top.length div _top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
