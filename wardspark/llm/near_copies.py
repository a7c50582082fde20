"""Similarity join of documents on five-word shingles, with a light and a heavy way by size.

Two documents link when their shingle sets have a Jaccard similarity of at least
``SIMILAR`` percent.

* Sets whose content occurs nowhere else are put aside first: similar sets share
  at least ``SIMILAR`` percent of each, so one with more unique shingles has no links.
* Light: two small sets of given sizes are similar exactly if they share a subset
  of a fixed size.  Each small set lists its subsets of that size, and those
  that list the same one, by a 128-bit key, are linked.
* Heavy: larger sets are entered in inverted lists under their rarest shingles, as
  many as similar sets must share one of.  Lists join sets to clusters, and within a cluster similarities are computed exactly.
  In a large cluster all sets face a few of its own first; those found connected need no comparison with each other.

The boundary is where listing subsets becomes dearer than scanning lists, by the
sizes and list lengths found in the corpus.  Sets of equal documents are compared once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardspark.llm.common import corpus_table, stored, text_slices
from wardspark.llm.components import components
from wardspark.llm.spans import LOWER, hashes, mixed, text_bytes, words

SHINGLE_WORDS, SIMILAR = 5, 80
#: Sets up to this size may go the light way.
MOST_LIGHT = 24
#: Members of a cluster compared in one task with as many others.
BLOCK = 1000
#: About this many sets of a large cluster are compared with all of it first.
PIVOTS = 32
#: 64-bit words of the bitmap that picks documents out before a join: 8 MB at most, whatever the corpus.
BITMAP_WORDS = 1 << 20
_COEFFICIENTS = np.random.default_rng(5).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HALF = np.uint64(2**63)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text; a text of one to four words is one shingle."""
    data, at = text_bytes(texts)
    data = LOWER[data]
    begin, end, first = words(data, at)
    h = np.concatenate([hashes(data, begin, end), np.zeros(SHINGLE_WORDS, np.uint64)])
    n = len(begin)
    total = np.zeros(n, np.uint64)
    for k, c in enumerate(_COEFFICIENTS):
        total += h[k : n + k] * c
    total = mixed(total)
    out = []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(total[a : b - SHINGLE_WORDS + 1]))
        elif b > a:
            out.append(mixed((h[a:b] * _COEFFICIENTS[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(total[:0])
    return out


def set_id(s: np.ndarray) -> int:
    """A 64-bit name of a set of hashes (0 for the empty set)."""
    return int((mixed(mixed(s ^ _HALF).sum(keepdims=True)) ^ np.uint64(len(s))).view(np.int64)[0]) if len(s) else 0


def _batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def set_names(docs: DataFrame) -> DataFrame:
    """doc_id, n (set size), low (its hashes in the lower half of all hashes) and sid (the set's name) of each document."""
    def named(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            sets = shingle_sets(rows.column("text"))
            yield _batch({"doc_id": rows.column("doc_id"), "n": pa.array([len(s) for s in sets], pa.int64()),
                          "low": pa.array([int(np.searchsorted(s, _HALF)) for s in sets], pa.int64()),
                          "sid": pa.array([set_id(s) for s in sets], pa.int64())})

    return docs.mapInArrow(named, "doc_id long, n long, low long, sid long")


def shared_shingles(docs: DataFrame, slots: int) -> DataFrame:
    """sid and ``shared``: how many of its lower-half hashes other sets have too.

    Each slice of documents is indexed on the spot and sends one packed entry per
    shingle to the slot for its range of hashes, however many documents hold it.
    Slots answer each slice with the counts of its sets.
    """
    width = -(-(2**63) // slots)

    def posted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            sets = {set_id(s): s[: np.searchsorted(s, _HALF)] for s in shingle_sets(rows.column("text")) if len(s)}
            if not sets:
                continue
            sids = np.fromiter(sets, np.int64, len(sets))
            name = set_id(mixed(sids.view(np.uint64) + np.arange(len(sids), dtype=np.uint64)))  # by content and order
            owner = np.repeat(np.arange(len(sets), dtype=np.int16), [len(s) for s in sets.values()])
            h, first, which, times = np.unique(np.concatenate(list(sets.values())), return_index=True,
                                               return_inverse=True, return_counts=True)
            here = np.bincount(owner[times[which] > 1], minlength=len(sets))
            one = np.where(times == 1, owner[first], -1).astype(np.int16)
            tag = sids[one]
            cuts = np.searchsorted(h, np.arange(slots, dtype=np.uint64) * np.uint64(width)).tolist() + [len(h)]
            parts = [(k, h[a:b], one[a:b], tag[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            parts.append((slots + name % slots, sids, here, here[:0]))
            yield _batch({"slot": pa.array([p[0] for p in parts], pa.int64()), "slice": pa.array([name] * len(parts), pa.int64()),
                          **{c: pa.array([p[k].tobytes() for p in parts], pa.binary()) for k, c in ((1, "a"), (2, "b"), (3, "c"))}})

    def counted(key: tuple, rows: pa.Table) -> pa.Table:
        if key[0].as_py() >= slots:
            return rows.select(["slice", "a", "b"]).append_column("own", pa.array([True] * len(rows)))
        h, owner, tag = (np.concatenate([np.frombuffer(b, t) for b in rows[c].to_pylist()])
                         for c, t in (("a", np.uint64), ("b", np.int16), ("c", np.int64)))
        number = np.repeat(np.arange(len(rows)), [len(b) // 8 for b in rows["a"].to_pylist()])
        order = np.argsort(h, kind="stable")
        runs = np.flatnonzero(np.concatenate([[True], np.diff(h[order]) > 0]))
        # Copies of one set in several slices don't make a hash shared; an entry without owner stands for several sets.
        shared = (np.minimum.reduceat(tag[order], runs) != np.maximum.reduceat(tag[order], runs)) \
            | (np.minimum.reduceat(owner[order], runs) < 0)
        found = order[np.repeat(shared, np.diff(np.append(runs, len(h))))]
        found = np.sort(found[owner[found] >= 0])
        cuts = np.searchsorted(number[found], np.arange(len(rows) + 1))
        back = [np.unique(owner[found[a:b]], return_counts=True) for a, b in zip(cuts, cuts[1:])]
        return pa.table({"slice": rows["slice"], "a": pa.array([o.tobytes() for o, _ in back], pa.binary()),
                         "b": pa.array([n.tobytes() for _, n in back], pa.binary()), "own": pa.array([False] * len(rows))})

    def summed(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        own = next(r for r in rows if r["own"])
        total = np.frombuffer(own["b"], np.int64).copy()
        for r in rows:
            if not r["own"]:
                np.add.at(total, np.frombuffer(r["a"], np.int16), np.frombuffer(r["b"], np.int64))
        return pa.table({"sid": np.frombuffer(own["a"], np.int64), "shared": total})

    rows = docs.select("text").mapInArrow(posted, "slot long, slice long, a binary, b binary, c binary")
    answers = rows.groupBy("slot").applyInArrow(counted, "slice long, a binary, b binary, own boolean")
    return answers.groupBy("slice").applyInArrow(summed, "sid long, shared long").groupBy("sid").agg(F.max("shared").alias("shared"))


def whole_sets(docs: DataFrame) -> DataFrame:
    """sid, n and the set itself (sorted uint64 hashes) of each document."""
    def given(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            sets = shingle_sets(rows.column("text"))
            yield _batch({"sid": pa.array([set_id(s) for s in sets], pa.int64()), "n": pa.array([len(s) for s in sets], pa.int64()),
                          "hashes": pa.array([s.tobytes() for s in sets], pa.binary())})

    return docs.select("text").mapInArrow(given, "sid long, n long, hashes binary")


def chosen_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, without a shuffle of most other texts.

    A bitmap of hashed ids goes to every task and lets few others through; the
    join then decides.  It has a fixed largest size; a fuller one only lets more through.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(64 * BITMAP_WORDS))
    bits = ids.select(place.alias("place")).groupBy(F.expr("place div 64").alias("_word")) \
        .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("_bits"))
    likely = docs.withColumn("_place", place).withColumn("_word", F.expr("_place div 64")) \
        .join(F.broadcast(bits), "_word").where(F.getbit("_bits", F.expr("int(_place % 64)")) == 1)
    return likely.select(*docs.columns).join(ids.select("doc_id").distinct(), "doc_id")


def partner_sizes(n: int) -> list[tuple[int, int]]:
    """Sizes a similar set can have, and how many shingles both must then share."""
    return [(m, c) for m in range(-(-SIMILAR * n // 100), 100 * n // SIMILAR + 1)
            if (c := -(-SIMILAR * (n + m) // (100 + SIMILAR))) <= min(n, m)]


def subset_count(n: int) -> int:
    """Subsets that a set of ``n`` shingles lists on the light way."""
    return sum(comb(n, c) for _, c in partner_sizes(n))


def light_links(sets: DataFrame, most: int) -> DataFrame:
    """Edges (a, b) that connect all similar sets of at most ``most`` shingles, by the subsets they share."""
    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sid, n, raw in zip(*(c.to_pylist() for c in batch.columns)):
                s = np.frombuffer(raw, np.uint64)
                for m, c in partner_sizes(n):
                    low, high = min(n, m), max(n, m)
                    chosen = np.array(list(combinations(range(n), c)))
                    sizes = np.uint64(low << 32 | high)
                    key, more = (mixed(mixed(s[chosen] ^ x).sum(axis=1) + sizes).view(np.int64) for x in (np.uint64(0), _HALF))
                    k = len(key)
                    yield _batch({"key": pa.array(key), "more": pa.array(more), "low": pa.array([low] * k, pa.int64()),
                                  "sid": pa.array([sid] * k, pa.int64()), "n": pa.array([n] * k, pa.int64())})

    rows = sets.where(F.col("n").between(1, most)).select("sid", "n", "hashes").mapInArrow(
        listed, "key long, more long, low long, sid long, n long")
    # Any set of the smaller size is similar to all others in the group.
    first = rows.groupBy("key", "more", "low").agg(F.min(F.struct("n", "sid")).alias("first"), F.count("*").alias("members"))
    first = first.where("members > 1 and first.n = low").select("key", "more", "low", F.col("first.sid").alias("a"))
    return rows.join(first, ["key", "more", "low"]).where("sid <> a").select("a", F.col("sid").alias("b")).distinct()


def list_entries(sets: DataFrame) -> DataFrame:
    """Entries (h, sid, n, length) of the inverted lists that hold more than one set.

    Each set is entered under its rarest shingles only, as many as similar sets
    must have one of in common; a passage that many documents share thus makes
    no list unless it is most of them.  ``length`` is the number of sets with the shingle.
    """
    def entered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sid, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            h = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int64)
            yield _batch({"h": pa.array(h), "sid": pa.array(np.repeat(sid, n)), "n": pa.array(np.repeat(n, n))})

    every = sets.select("sid", "n", "hashes").mapInArrow(entered, "h long, sid long, n long")
    shared = every.join(every.groupBy("h").agg(F.count("*").alias("length")).where("length > 1"), "h")
    # Shingles of this set alone come first in its order, so they take places without making lists.
    own = Window.partitionBy("sid")
    alone = F.col("n") - F.count("*").over(own)
    places = F.col("n") - F.ceil(F.col("n") * SIMILAR / 100) + 1
    return shared.withColumn("place", F.row_number().over(own.orderBy("length", "h")) + alone) \
        .where(F.col("place") <= places).drop("place")


def boundary(sizes: dict[int, tuple[int, int]]) -> int:
    """Largest size for the light way at the least total cost; ``sizes`` has the sets of each size and the list entries they scan."""
    def cost(most: int) -> float:
        light = sum(sets * subset_count(n) for n, (sets, _) in sizes.items() if n <= most)
        return light + sum(scanned for n, (_, scanned) in sizes.items() if 100 * n > SIMILAR * most)

    return min(range(MOST_LIGHT + 1), key=lambda most: (cost(most), -most))


def _links(left: list[np.ndarray], right: list[np.ndarray] | None) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all similar pairs between two lists of sets, or within one."""
    sets = left + (right or [])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1
    kept = times[which] > 1
    owner, which = owner[kept], column[which[kept]]
    order = np.argsort(which, kind="stable")
    owner, which = owner[order], which[order]
    split, n = len(left), np.array([len(s) for s in sets])
    both = np.zeros((split, len(sets) - split if right else split), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(which, [at, at + 4096])
        x = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - at)), np.float32)
        x[owner[a:b], which[a:b] - at] = 1
        both += x[:split] @ (x[split:] if right else x).T
    union = n[:split, None] + (n[split:] if right else n)[None] - both
    i, j = np.nonzero(100 * both >= SIMILAR * union)
    j = j + split if right else j
    return i[i < j], j[i < j]


def _joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first position of each position's component."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def compared_blocks(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Edges (a, b) that connect the similar sets of each task's rows in ``placed`` (sid, root, block, unit, i, j).

    A task is a ``unit``, ``i`` and ``j``.  It compares the sets of a root's first block with those of the
    others, or with each other if there is one block, and returns no more edges than it has sets.
    """
    def compared(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("root", "ascending"), ("block", "ascending"), ("sid", "ascending")])
        root, block, sid = (rows[c].to_numpy() for c in ("root", "block", "sid"))
        raw = rows["hashes"].to_pylist()
        edges = []
        cuts = np.flatnonzero(np.diff(root)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(root)]):
            own = [np.frombuffer(x, np.uint64) for x in raw[a:b]]
            split = int(np.searchsorted(block[a:b], block[a], side="right"))
            i, j = _links(own[:split], own[split:] or None)
            label = _joined(b - a, i, j)
            moved = np.flatnonzero(label != np.arange(b - a))
            edges.append((sid[a + label[moved]], sid[a + moved]))
        return pa.table({"a": np.concatenate([e[0] for e in edges]), "b": np.concatenate([e[1] for e in edges])})

    rows = placed.select("sid", "root", "block", "unit", "i", "j").join(sets.select("sid", "hashes"), "sid")
    return rows.groupBy("unit", "i", "j").applyInArrow(compared, "a long, b long")


def pivot_links(large: DataFrame, sets: DataFrame) -> DataFrame:
    """Edges (a, b) between about ``PIVOTS`` sets of each cluster in ``large`` (sid, root, members) and all similar to them."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    pivots = large.where(F.pmod(F.xxhash64("sid", F.lit(PIVOTS)), F.ceil(F.col("members") / PIVOTS)) == 0) \
        .withColumn("i", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumn("block", F.lit(-1))
    others = large.withColumn("i", F.pmod(F.xxhash64("sid"), blocks).cast("int")).withColumn("block", F.col("i"))
    dealt = pivots.unionByName(others).withColumns({"unit": F.col("root"), "j": F.col("i")})
    return compared_blocks(dealt, sets).where("a <> b")


def heavy_links(sets: DataFrame, entries: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all similar sets among those in ``entries``.

    Sets that meet in a list form clusters; small clusters share tasks.  In a large
    one, comparing with pivots connects most sets of a big family of copies.  Only
    the sets outside the largest family so found are then compared with all others,
    in blocks of about ``BLOCK``, each pair of blocks in one task.
    """
    spark = sets.sparkSession
    first = entries.groupBy("h").agg(F.min("sid").alias("a"), F.max("sid").alias("z")).where("a <> z").select("h", "a")
    cluster = components(entries.join(first, "h").select("a", F.col("sid").alias("b")))
    size = cluster.groupBy("root").agg(F.count("*").alias("members"))
    cluster = stored(spark, cluster.join(size, "root").select(F.col("node").alias("sid"), "root", "members"), "clusters")
    small = cluster.where(F.col("members") <= BLOCK)
    tasks = max(1, small.count() // BLOCK)
    zero = F.lit(0)
    links = compared_blocks(small.withColumns({
        "block": zero, "unit": F.pmod(F.xxhash64("root"), F.lit(tasks)), "i": zero, "j": zero}), sets)
    large = cluster.where(F.col("members") > BLOCK)
    if large.isEmpty():
        return links

    near = stored(spark, pivot_links(large, sets), "pivot-links")
    family = components(near).select(F.col("node").alias("sid"), F.col("root").alias("family"))
    largest = large.join(family, "sid").groupBy("root", "family").agg(F.count("*").alias("n")) \
        .groupBy("root").agg(F.max(F.struct("n", "family")).alias("top")).select("root", F.col("top.n").alias("n"), "top.family")
    known = family.join(largest.select("family"), "family", "left_semi").select("sid", F.lit(True).alias("known"))
    placed = large.join(largest.select("root", "n"), "root", "left").join(known, "sid", "left").withColumns({
        "known": F.coalesce("known", F.lit(False)), "n": F.coalesce("n", zero)})
    # Blocks of the family come first, then those of the rest; pairs of family blocks are left out.
    placed = placed.withColumns({"_own": F.ceil(F.col("n") / BLOCK).cast("int"),
                                 "_rest": F.ceil((F.col("members") - F.col("n")) / BLOCK).cast("int")})
    h, own, rest = F.xxhash64("sid"), F.col("_own"), F.col("_rest")
    block = F.when(F.col("known"), F.pmod(h, F.greatest(own, F.lit(1)))).otherwise(own + F.pmod(h, F.greatest(rest, F.lit(1))))
    others = F.when(rest > 0, F.sequence(F.when(F.col("known"), own).otherwise(0), own + F.greatest(rest, F.lit(1)) - 1))
    placed = placed.withColumn("block", block.cast("int")).withColumn("_other", F.explode(others)).withColumns({
        "unit": F.col("root"), "i": F.least("block", "_other"), "j": F.greatest("block", "_other")})
    return links.union(near).union(compared_blocks(placed, sets))


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id that links lead to, its own included.

    One row per row of ``docs``.  Documents without words, or with a null text,
    have no shingles and no links, and neither have rows without a doc_id (their
    component_id is null).  Equal texts always link.  Rows that share a doc_id are compared each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = stored(spark, set_names(docs), "set-names")
    distinct = named.where("n > 0 and doc_id is not null").groupBy("sid").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("low").alias("low"))
    shingles = named.agg(F.sum("low")).first()[0] or 0
    slots = max(1, -(-shingles // 2_000_000))
    spare = F.floor(F.col("n") * (100 - SIMILAR) / 100)
    candidates = distinct.join(shared_shingles(docs, slots), "sid", "left") \
        .where(F.coalesce("shared", F.lit(0)) >= F.col("low") - spare).select("doc_id", "sid")
    candidates = stored(spark, candidates, "candidates")
    sets = whole_sets(chosen_documents(docs, candidates)) \
        .join(candidates.select("sid"), "sid", "left_semi").dropDuplicates(["sid"])
    sets = stored(spark, sets, "sets")

    entries = stored(spark, list_entries(sets), "lists")
    small = entries.where(F.col("n") <= 2 * MOST_LIGHT).groupBy("n").agg(
        F.count_distinct("sid").alias("sets"), F.sum("length").alias("scanned"))
    light = boundary({r.n: (r.sets, r.scanned) for r in small.collect()})  # one row for each small size
    links = light_links(sets, light).union(heavy_links(sets, entries.where(100 * F.col("n") > SIMILAR * light)))

    group = components(links).withColumnRenamed("node", "sid")
    least = group.join(distinct, "sid").groupBy("root").agg(F.min("doc_id").alias("component"))
    by_set = distinct.select("sid", F.col("doc_id").alias("own")).join(
        group.join(least, "root").select("sid", "component"), "sid", "left")
    linked = named.where("n > 0 and doc_id is not null").join(by_set, "sid").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "own").alias("component_id"))
    alone = named.where("n = 0 or doc_id is null").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return linked.union(alone)


def corpus_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy group of every document of the corpus."""
    return near_copy_groups(corpus_table(spark, root, "documents"))
