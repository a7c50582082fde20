"""Pack documents into training sequences of a fixed length with as little padding as possible.

Documents are grouped at random into bounded groups and each group is packed by
bin completion on its histogram of lengths: take the longest document left,
list undominated fillings for the room beside it, and go on with the least
wasteful one; go back to the next one where the waste so far rules out a better
packing than the best known.  The best-fit packing is the first such
incumbent, and the search ends once no packing can use fewer sequences.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardspark.llm.common import corpus_table, stored, text_slices, tokenizer_file
from wardspark.llm.token_files import WORD_TOKENIZER
from wardspark.llm.token_ids import WordEncoder

SEQUENCE_TOKENS = 2048
#: Pieces that one task packs together; the groups only cost a fraction of a sequence each.
GROUP_PIECES = 50_000
#: Fillings compared at each step, and steps after which the best packing found so far is kept.
FILLINGS, STEPS = 12, 40_000

Packing = list[tuple[tuple[int, ...], int]]


def best_fit(counts: Mapping[int, int], room: int) -> Packing:
    """Lengths in descending order, each into the fullest sequence that still holds it.

    Returns (lengths in a sequence, number of such sequences).
    """
    open_: dict[int, list[list]] = {}  # by room left: [lengths, sequences]
    left: list[int] = []

    def put(space: int, lengths: tuple[int, ...], n: int) -> None:
        if space not in open_:
            open_[space] = []
            insort(left, space)
        open_[space].append([lengths, n])

    for length in sorted(counts, reverse=True):
        todo = counts[length]
        while todo:
            k = bisect_left(left, length)
            if k == len(left):
                space, lengths, n = room, (), todo
            else:
                space = left[k]
                lengths, n = open_[space].pop()
                if not open_[space]:
                    del open_[space]
                    left.pop(k)
            each = min(space // length, todo)
            used = min(n, todo // each)
            put(space - each * length, lengths + (length,) * each, used)
            if lengths and n > used:
                put(space, lengths, n - used)
            todo -= used * each
    return [(tuple(lengths), n) for group in open_.values() for lengths, n in group]


def fillings(counts: Mapping[int, int], lengths: list[int], room: int, most: int) -> list[tuple[int, ...]]:
    """Up to ``most`` undominated ways to fill ``room``, the least wasteful first.

    ``lengths`` are the available ones in ascending order.  One filling
    dominates another whose documents fit in the places of its own: then a
    longer document could replace one or several shorter ones without harm.
    """
    found: list[tuple[int, ...]] = []

    def extend(chosen: tuple[int, ...], space: int, largest: int) -> bool:
        k = bisect_right(lengths, min(space, largest)) - 1
        fits = False
        while k >= 0:
            length = lengths[k]
            if chosen.count(length) < counts[length]:
                fits = True
                if extend((*chosen, length), space - length, length):
                    return True
            k -= 1
        if not fits and not any(x <= space and chosen.count(x) < counts[x] for x in lengths[: bisect_right(lengths, space)]):
            if not dominated(chosen, space):
                found.append(chosen)
        return len(found) >= most or (bool(found) and sum(found[-1]) == room)

    def dominated(chosen: tuple[int, ...], space: int) -> bool:
        sums = {0: 0}
        for x in chosen[:8]:
            sums |= {s + x: n + 1 for s, n in sums.items() if s + x not in sums}
        for s, n in sums.items():
            if s:
                k = bisect_left(lengths, s + (n == 1))
                while k < len(lengths) and lengths[k] <= s + space:
                    if chosen.count(lengths[k]) < counts[lengths[k]]:
                        return True
                    k += 1
        return False

    extend((), room, room)
    return sorted(found, key=lambda f: (-sum(f), len(f), tuple(-x for x in f)))


def complete_bins(counts: Mapping[int, int], room: int, most: int = FILLINGS, steps: int = STEPS) -> Packing:
    """The fewest sequences found for the given number of documents of each length (all at most ``room``)."""
    best = best_fit(counts, room)
    fewest = sum(n for _, n in best)
    total = sum(length * n for length, n in counts.items())
    least = max(-(-total // room), sum(n for length, n in counts.items() if 2 * length > room))
    left = Counter({k: n for k, n in counts.items() if n})
    lengths = sorted(left)
    path: list[tuple[tuple[int, ...], int, list]] = []  # sequence, how many of it, fillings not yet tried
    waste = used = 0

    def take(lengths_in: tuple[int, ...], n: int) -> None:
        for length, each in Counter(lengths_in).items():
            before = left[length]
            left[length] = before - n * each
            if not left[length]:
                lengths.pop(bisect_left(lengths, length))
            elif not before:
                insort(lengths, length)

    options: list | None = None
    while fewest > least and steps > 0:
        steps -= 1
        if options is None:
            if not lengths:
                if used < fewest:
                    fewest, best = used, [(s, n) for s, n, _ in path]
                options = []
            else:
                longest = lengths[-1]
                take((longest,), 1)
                options = [(longest, *f) for f in fillings(left, lengths, room - longest, most)]
                take((longest,), -1)
        # A better packing uses fewest - 1 sequences at most, so its waste is bounded.
        while options and waste + room - sum(options[0]) > (fewest - 1) * room - total:
            options = options[1:]
        if options:
            sequence, *options = options
            n = min(left[length] // each for length, each in Counter(sequence).items())
            spare = (fewest - 1) * room - total - waste
            if room > sum(sequence):
                n = min(n, max(1, spare // (room - sum(sequence))))
            take(sequence, n)
            path.append((sequence, n, options))
            waste, used, options = waste + n * (room - sum(sequence)), used + n, None
        elif path:
            sequence, n, options = path.pop()
            take(sequence, -n)
            waste, used = waste - n * (room - sum(sequence)), used - n
        else:
            break
    return best


def document_pieces(docs: DataFrame, spec: str, end_id: int, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length and the checksum of the ids.

    A document is its ids and ``end_id``; only one longer than ``most`` is cut,
    into pieces of ``most`` ids and a last one that may be shorter.  A null text
    counts as empty and gives one piece with the end id.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(spec)
        for rows in text_slices(batches):
            ids, at = encoder.encode(rows.column("text"))
            out = []
            for doc, a, b in zip(rows.column("doc_id").to_pylist(), at.tolist(), at[1:].tolist()):
                data = ids[a:b].tobytes() + end
                for k, start in enumerate(range(0, b - a + 1, most)):
                    out.append((doc, k, start, min(most, b - a + 1 - start), zlib.crc32(data[4 * start : 4 * (start + most)])))
            yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in zip(*out)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        pieces, "doc_id long, piece long, start long, length long, ids_crc32 long") \
        .withColumn("piece", F.col("piece").cast("int"))


def pack_pieces(pieces: DataFrame, room: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the sequence each is in and its place there; sequences have no gaps.

    ``pieces`` needs a column ``length``; every row is placed, also repeated ones.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    columns = pieces.columns

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "start", "ids_crc32"], kind="stable").reset_index(drop=True)
        lengths = rows["length"].to_numpy()
        kinds, first, counts = np.unique(lengths, return_index=True, return_counts=True)
        next_ = dict(zip(kinds.tolist(), first.tolist()))
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        number = int(key[0]) << 32
        for members, n in complete_bins(dict(zip(kinds.tolist(), counts.tolist())), room):
            for _ in range(n):
                at = 0
                for length in members:
                    k = next_[length]
                    next_[length] = k + 1
                    sequence[k], offset[k] = number, at
                    at += length
                number += 1
        return rows[columns].assign(sequence_id=sequence, offset=offset)

    spread = F.pmod(F.xxhash64(*columns), F.lit(groups)).alias("_group")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.select("*", spread).groupBy("_group").applyInPandas(packed, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, spec: str) -> DataFrame:
    """Every piece of ``docs`` with its sequence and its place there, for the given tokenizer."""
    return pack_pieces(stored(docs.sparkSession, document_pieces(docs, spec, end_id=0), "pieces"))


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The corpus packed into sequences of ``SEQUENCE_TOKENS``."""
    return pack_documents(corpus_table(spark, root, "documents"), tokenizer_file(WORD_TOKENIZER))
