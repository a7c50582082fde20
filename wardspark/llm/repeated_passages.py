"""Remove every passage of 200 bytes or more that stands somewhere else too.

Each place where 200 bytes begin is filed under the rarest-looking 48 bytes among
them (those of least hash), so equal passages are filed alike and a whole stretch of
neighbouring places shares one entry.  Entries met only once can't repeat.  The
others send their stretch of text, once for equal stretches, and the suffixes filed
together are sorted: prefix hashes and a binary search find how far two suffixes
agree, so a comparison costs a few steps, and merging sorted runs does the rest.
Neighbours that agree for 200 bytes repeat.  The finished order is checked byte by
byte; a hash collision that spoiled it leads to a new sort with other hashes.

An entry met in a great many different stretches (the end of a notice that half of
all texts carry) is split: each place is then filed under its own 200 bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardspark.llm.common import corpus_table, stored, text_slices
from wardspark.llm.spans import mixed, text_bytes

#: Passages of this many bytes are removed; each is filed under one of its parts of so many bytes.
PASSAGE, PART = 200, 48
_CHOICES = PASSAGE - PART + 1
#: An entry with more different stretches than this is split.
MOST_STRETCHES = 2000
#: Bits of each map of entries, 8 MB for any corpus, built in blocks; a fuller map only lets more stretches through.
MAP_BITS, MAP_BLOCK = 1 << 26, 1 << 19
#: Stretches that are sorted together, on average.
SORTED_TOGETHER = 20_000
#: Places are numbered in this many bits while entries are chosen; longer texts are taken in overlapping parts.
_PLACE_BITS = 24

_powers: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}


def _sums(data: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of ``data``, and the factors that make a difference of two of them a hash of the bytes between."""
    if seed not in _powers or len(_powers[seed][0]) <= len(data):
        draw = np.random.default_rng(1000 + seed)
        letters = draw.integers(0, 2**64, 256, np.uint64)
        base = int(draw.integers(0, 2**61)) * 8 + 5
        up, down = (np.full(max(2 * len(data), 1 << 21), b, np.uint64) for b in (base, pow(base, -1, 2**64)))
        up[0] = down[0] = 1
        _powers[seed] = np.multiply.accumulate(up), np.multiply.accumulate(down), letters
    up, down, letters = _powers[seed]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * up[: len(data)], out=total[1:])
    return total, down


def stretches(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places where passages begin, in stretches with one entry: begin, end, entry, its place, and a hash of the text they span.

    ``data`` holds texts end to end that begin at ``at``; no passage crosses texts.
    """
    found: list[tuple] = []
    step = (1 << _PLACE_BITS) - PASSAGE
    for base in range(0, max(len(data) - PASSAGE + 1, 0), step):
        part = data[base : base + step + PASSAGE - 1]
        total, down = _sums(part)
        h = mixed((total[PART:] - total[:-PART]) * down[: len(part) - PART + 1])
        place = np.uint64((1 << _PLACE_BITS) - 1)
        least, width = h & ~place | np.arange(len(h), dtype=np.uint64), 1
        while 2 * width <= _CHOICES:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        n = len(part) - PASSAGE + 1
        least = np.minimum(least[:n], least[_CHOICES - width :][:n])
        chosen = (least & place).astype(np.int64)
        inside = at[(at > base) & (at < base + n)] - base
        last = at[1:] - PASSAGE + 1 - base
        cuts = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(chosen)) + 1, inside, last[(last > 0) & (last < n)]]))
        begin, end = cuts, np.append(cuts[1:], n)
        owner = np.searchsorted(at, begin + base, side="right") - 1
        whole = begin + base + PASSAGE <= at[owner + 1]
        begin, end = begin[whole], end[whole]
        span = mixed((total[end + PASSAGE - 1] - total[begin]) * down[begin] + (end - begin).astype(np.uint64))
        found.append((begin + base, end + base, h[chosen[begin]], chosen[begin] + base, span))
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), none, none.view(np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _maps_of(entries: DataFrame, most_stretches: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bitmaps of hashed entries: all of them, those with stretches of several kinds, and those with more than ``most_stretches`` kinds."""
    def packed(key: tuple, rows: pa.Table) -> pa.Table:
        entry, kinds = rows["entry"].to_numpy(), rows["kinds"].to_numpy()
        out = []
        for more_than in (0, 1, most_stretches):
            bits = np.zeros(MAP_BLOCK, bool)
            bits[entry[kinds > more_than] & (MAP_BLOCK - 1)] = True
            out.append(pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary()))
        return pa.table([pa.array([key[0].as_py()], pa.int64()), *out], ["block", "met", "several", "many"])

    blocks = entries.groupBy(F.expr(f"(entry & {MAP_BITS - 1}) div {MAP_BLOCK}").alias("block")) \
        .applyInArrow(packed, "block long, met binary, several binary, many binary")
    maps = np.zeros((3, MAP_BITS // MAP_BLOCK, MAP_BLOCK // 8), np.uint8)
    for block, *found in blocks.toLocalIterator():
        for k, bits in enumerate(found):
            maps[k, block] = np.frombuffer(bits, np.uint8)
    return tuple(maps.reshape(3, -1))


def _on(table: np.ndarray, entry: np.ndarray) -> np.ndarray:
    place = entry & np.uint64(MAP_BITS - 1)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def entry_maps(docs: DataFrame, most_stretches: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bitmaps of the entries met more than once: see ``_maps_of``."""
    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            _, _, entry, _, span = stretches(*text_bytes(rows.column("text")))
            order = np.lexsort((span, entry))
            entry, span = entry[order], span[order]
            new = np.ones(len(entry), bool)
            new[1:] = (entry[1:] != entry[:-1]) | (span[1:] != span[:-1])
            first = np.flatnonzero(new)
            yield pa.RecordBatch.from_arrays([pa.array(entry[first].view(np.int64)), pa.array(span[first].view(np.int64)),
                                              pa.array(np.diff(np.append(first, len(entry))))], ["entry", "span", "n"])

    met = docs.select("text").mapInArrow(entries, "entry long, span long, n long") \
        .groupBy("entry", "span").agg(F.sum("n").alias("n")).groupBy("entry").agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
    return _maps_of(met.where("n > 1").select("entry", "kinds"), most_stretches)


def filed(docs: DataFrame, maps: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """The stretches that may repeat, stored: where they are, and ``name``, a digest of the text.

    ``n`` is the number of equal stretches in a slice of texts on the first row, and 0 on the others.  That first row
    has the text too if other stretches with the same entry differ from it.
    """
    sent = docs.sparkSession.sparkContext.broadcast(maps)

    def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            data, at = text_bytes(rows.column("text"))
            begin, end, entry, place, _ = stretches(data, at)
            kept = _on(sent.value[0], entry)
            begin, end, entry, place = begin[kept], end[kept], entry[kept], place[kept]
            several, alone = _on(sent.value[1], entry), _on(sent.value[2], entry)
            size = np.where(alone, end - begin, 1)
            which = np.repeat(np.arange(len(begin)), size)
            begin = begin[which] + np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size)
            several, alone = (several & ~alone)[which], alone[which]
            end, entry, place = np.where(alone, begin + 1, end[which]), entry[which], place[which]
            raw = data.tobytes()
            names = [blake2b(raw[a : b + PASSAGE - 1], digest_size=16).digest() for a, b in zip(begin.tolist(), end.tolist())]
            first: dict[bytes, int] = {}
            n = [0] * len(names)
            for k, name in enumerate(names):
                n[first.setdefault(name, k)] += 1
            text = [raw[a : b + PASSAGE - 1] if c and s else None for a, b, c, s in zip(begin.tolist(), end.tolist(), n, several.tolist())]
            owner = np.searchsorted(at, begin, side="right") - 1
            # A place on its own is filed under its own bytes.
            own = np.frombuffer(b"".join(names), np.int64)[::2]
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id").take(pa.array(owner)), rows.column("text_hash").take(pa.array(owner)), pa.array(begin - at[owner]), pa.array(end - begin),
                pa.array(names, pa.binary()), pa.array(np.where(alone, own, entry.view(np.int64))), pa.array(place - begin),
                pa.array(n, pa.int64()), pa.array(text, pa.binary())], ["doc_id", "text_hash", "begin", "size", "name", "entry", "lead", "n", "bytes"])

    found = docs.mapInArrow(rows_of, "doc_id long, text_hash long, begin long, size long, name binary, entry long, lead long, n long, bytes binary")
    found = stored(docs.sparkSession, found, "stretches")
    sent.destroy()
    return found


class _Compared:
    """Order of the passages that begin at places of ``data``, by prefix hashes."""

    def __init__(self, data: np.ndarray, seed: int):
        self._data = data
        self._total, self._down = _sums(data, seed)

    def _hash(self, at: np.ndarray, size: int) -> np.ndarray:
        return (self._total[at + size] - self._total[at]) * self._down[at]

    def less(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the passage at ``a`` sorts before that at ``b``: the byte behind their common beginning decides."""
        same = np.zeros(len(a), np.int64)
        for step in (128, 64, 32, 16, 8, 4, 2, 1):
            fits = np.flatnonzero(same + step <= PASSAGE)
            at = same[fits]
            same[fits] += step * (self._hash(a[fits] + at, step) == self._hash(b[fits] + at, step))
        behind = np.minimum(same, PASSAGE - 1)
        return (same < PASSAGE) & (self._data[a + behind] < self._data[b + behind])


def _merge_sorted(compared: _Compared, start: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Numbers of ``start`` in sorted order within each group, which spans ``first`` to ``stop``; all groups are merged at once."""
    order, width = np.arange(len(start)), 1
    place = order - first
    while width < (stop - first).max(initial=0):
        block = place // width
        other = np.minimum(first + (block ^ 1) * width, stop)
        low, high = other.copy(), np.minimum(other + width, stop)
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            mine, its = start[order[open_]], start[order[middle]]
            left = block[open_] % 2 == 0
            ahead = compared.less(np.where(left, its, mine), np.where(left, mine, its)) == left
            low[open_] = np.where(ahead, middle + 1, low[open_])
            high[open_] = np.where(ahead, high[open_], middle)
        moved = np.empty_like(order)
        moved[first + block // 2 * 2 * width + place % width + low - other] = order
        order = moved
        width *= 2
    return order


def repeated(data: np.ndarray, start: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether the passage at each ``start`` equals another one of its ``group``."""
    by_group = np.argsort(group, kind="stable")
    start, group = start[by_group], group[by_group]
    first, stop = np.searchsorted(group, group), np.searchsorted(group, group, side="right")
    passages = np.lib.stride_tricks.sliding_window_view(data, PASSAGE) if len(start) else None
    for seed in range(1, 100):
        order = _merge_sorted(_Compared(data, seed), start, first, stop)
        equal = np.zeros(len(start) + 1, bool)
        right = True
        for a in range(0, len(start) - 1, 20_000):
            b = min(a + 20_000, len(start) - 1)
            one, next_ = passages[start[order[a:b]]], passages[start[order[a + 1 : b + 1]]]
            unlike = one != next_
            where = unlike.argmax(axis=1)
            row = np.arange(b - a)
            together = group[a:b] == group[a + 1 : b + 1]
            equal[a + 1 : b + 1] = together & ~unlike[row, where]
            right &= not (together & (one[row, where] > next_[row, where])).any()
        if right:
            out = np.zeros(len(start), bool)
            out[by_group[order]] = equal[:-1] | equal[1:]
            return out
    raise RuntimeError("no hash keeps these texts apart")


def _marks(rows: pa.Table) -> pa.Table:
    """Of each stretch that repeats in part, the places (from its begin) where repeated passages begin, as ranges."""
    texts = rows["bytes"].to_pylist()
    size, n, entry, lead = (rows[c].to_numpy() for c in ("size", "n", "entry", "lead"))
    _, which, kinds = np.unique(entry, return_inverse=True, return_counts=True)
    # Only stretches whose entry has several kinds of text, some of them met once, need sorting.
    sort = np.flatnonzero((kinds[which] > 1) & (np.bincount(which, n == 1)[which] > 0) & ~np.asarray(rows["bytes"].is_null()))
    data = np.frombuffer(b"".join([texts[k] for k in sort]), np.uint8)
    count = size[sort]
    at = np.cumsum(count + PASSAGE - 1) - (count + PASSAGE - 1)
    owner = np.repeat(np.arange(len(sort)), count)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    # Equal passages have their entry at the same distance, so only those are compared.
    group = which[sort][owner] * (2 * PASSAGE) + lead[sort][owner] - inside
    found = repeated(data, at[owner] + inside, group)
    edge = np.flatnonzero(np.diff(np.concatenate([[0], found.astype(np.int8), [0]])) | np.append(inside == 0, True))
    ranges: list[list] = [[{"a": 0, "b": s}] if c > 1 else [] for s, c in zip(size.tolist(), n.tolist())]
    for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()):
        k = sort[owner[a]]
        if found[a] and n[k] == 1:
            ranges[k].append({"a": int(inside[a]), "b": int(inside[a]) + b - a})
    table = pa.table({"name": rows["name"], "marks": pa.array(ranges, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))})
    return table.filter(pa.array([bool(r) for r in ranges], pa.bool_()))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches):
        data, at = text_bytes(rows.column("text"))
        kept = np.ones(len(data), bool)
        spans = []
        for k, marks in enumerate(rows.column("marks").to_pylist()):
            n, reach = 0, -1
            for a, b in sorted((m["a"], m["b"]) for m in marks or ()):
                kept[at[k] + a : at[k] + b] = False
                n += a > reach
                reach = max(reach, b)
            spans.append(n)
        left = np.concatenate([[0], np.cumsum(kept)])[at]
        rest = data[kept].tobytes()
        yield pa.RecordBatch.from_arrays([
            rows.column("doc_id"), pa.array(np.diff(at)), pa.array(np.diff(at) - np.diff(left)), pa.array(spans, pa.int64()),
            pa.array([rest[a:b] for a, b in zip(left.tolist(), left[1:].tolist())], pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining UTF-8 bytes) of every row of ``docs``.

    A byte is removed if 200 bytes that cover it stand at another place too, in the same text or another;
    ``n_spans`` counts the removed ranges.  All places are judged on the texts as they come, so every copy of a
    passage goes.  Null counts as empty, texts under 200 bytes stay whole, a repeated row counts as another text
    (and is removed whole if it is long enough), and an empty table gives none.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
        .withColumn("text_hash", F.xxhash64("text"))
    found = filed(docs, entry_maps(docs, most_stretches))
    kinds = stored(spark, found.where("n > 0").groupBy("entry", "name").agg(
        F.sum("n").alias("n"), F.max("size").alias("size"), F.max("lead").alias("lead"), F.max("bytes").alias("bytes")), "different-stretches")
    groups = max(1, kinds.count() // SORTED_TOGETHER)
    marks = kinds.groupBy(F.pmod(F.xxhash64("entry"), F.lit(groups)).alias("_group")) \
        .applyInArrow(_marks, "name binary, marks array<struct<a: long, b: long>>")
    ranges = found.select("doc_id", "text_hash", "begin", "name").join(marks, "name").select(
        "doc_id", "text_hash", F.expr(f"transform(marks, m -> struct(begin + m.a AS a, begin + m.b + {PASSAGE - 1} AS b))").alias("marks")) \
        .groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_set("marks")).alias("marks"))
    return docs.join(ranges, ["doc_id", "text_hash"], "left").select("doc_id", "text", "marks") \
        .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def corpus_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Job: what repeated passages leave of every document under ``root``, with a digest of the rest."""
    return without_repeats(corpus_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
