"""Phrases whose words stand together far more often than chance would have it.

Words that occur often enough get numbers, and every text becomes an array of
them.  Then phrases of two, three, four and five words are counted in turn.  Each
task packs a phrase's word numbers into 64-bit columns and permutes the first by a
one-to-one mapping of all.  Its top bits, the quotient, name a block; the rest is kept
in full, so counters never mix phrases and every phrase can be read back.  A task
sends its sorted, counted blocks, and blocks of one quotient are merged.

A phrase can be frequent only if both phrases that lack one of its end words are.  A
bitmap of fixed size tells tasks which ones may be; a full bitmap only lets more through.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardspark.llm.common import corpus_table, stored, text_slices
from wardspark.llm.spans import LOWER, byte_ranges, mixed, text_bytes, unmixed, words

#: Phrases have 2 to this many words, occur this often at least, and this many are listed for each language.
MOST_WORDS, LEAST_COUNT, LISTED = 5, 100, 2000
#: So many numbered words at most are sent to every task (about 150 MB); a larger vocabulary is joined.
MOST_SENT = 1_000_000
#: Bits of the map of frequent phrases, 8 MB for any corpus.
MAP_BITS = 1 << 26
#: Counters that a task holds before it sends them, and those of one quotient on average at most.
HELD, PER_BLOCK = 4_000_000, 1_000_000

_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?\n\x0b\x0c\r"]] = True
_BLANK = _ENDS.copy()
_BLANK[[9, 32]] = True


def _pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lower-cased words of all texts, and the numbers of the words that begin a piece."""
    data, at = text_bytes(texts)
    data = LOWER[data]
    begin, end, first = words(data, at, _BLANK)
    ends = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_ENDS[data], out=ends[1:])
    parted = np.ones(len(begin), bool)
    parted[1:] = ends[begin[1:]] > ends[end[:-1]]
    parted[first[:-1][first[:-1] < len(begin)]] = True
    return byte_ranges(data, begin, end).dictionary_encode(), np.flatnonzero(parted)


def _by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    for rows in text_slices(batches):
        for lang in rows.column("lang").unique().to_pylist():
            yield lang, rows.filter(pc.equal(rows.column("lang"), lang)).column("text")


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``f``: occurrences of every word."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            found, _ = _pieces(texts)
            n = np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary))
            word = found.dictionary.cast(pa.large_string()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), word, pa.array(n)], ["lang", "word", "f"])

    return docs.mapInArrow(counted, "lang string, word string, f long").groupBy("lang", "word").agg(F.sum("f").alias("f"))


def numbered(spark: SparkSession, frequent: DataFrame) -> DataFrame:
    """``frequent`` with ``id``: different numbers from 1, without gaps."""
    low = (1 << 33) - 1  # Spark's own ids count within a partition in these bits
    rows = stored(spark, frequent.withColumn("_row", F.monotonically_increasing_id()), "words")
    part = F.shiftright("_row", 33)
    before = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).selectExpr(
        "_part", "sum(_n) OVER (ORDER BY _part) - _n AS _before")  # one row for each partition
    return rows.withColumn("_part", part).join(F.broadcast(before), "_part") \
        .select(*frequent.columns, (F.col("_before") + F.col("_row").bitwiseAND(low) + 1).alias("id"))


def ids_by_lookup(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``ids``: the word numbers of many texts end to end, as packed uint32; 0 parts pieces and stands for rare words."""
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(vocabulary.select("lang", "word", "id").toPandas())
    known: dict[str, dict[bytes, int]] = {}

    def looked_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not known:
            for lang, rows in sent.value.groupby("lang"):
                known[lang] = dict(zip((w.encode() for w in rows["word"]), rows["id"]))
        for lang, texts in _by_language(batches):
            found, breaks = _pieces(texts)
            number = known.get(lang, {})
            each = np.fromiter((number.get(w, 0) for w in found.dictionary.to_pylist()), np.uint32, len(found.dictionary))
            ids = np.insert(each[found.indices.to_numpy()], breaks, 0)
            yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()], pa.binary())], ["ids"])

    return docs.mapInArrow(looked_up, "ids binary")


def ids_by_join(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The same for a vocabulary of any size: words meet their numbers in a shuffle, text by text."""
    rows = stored(docs.sparkSession, docs.withColumn("_row", F.monotonically_increasing_id()), "texts")
    ascii_lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # A blank word, which has no number, stands where pieces part.
    parts = F.split(F.regexp_replace(ascii_lower, r"[.,;:!?\n\x0B\f\r]", " \n "), "[ \t]+")
    found = rows.select("_row", "lang", F.posexplode(parts).alias("_at", "word")).where("word <> ''") \
        .join(vocabulary.select("lang", "word", "id"), ["lang", "word"], "left")
    ids = found.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("_at", F.coalesce("id", F.lit(0)).alias("id")))).alias("ids")) \
        .select(F.col("ids.id").alias("ids"))

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.append(x.values.to_numpy(), 0).astype(np.uint32).tobytes() for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    return ids.mapInArrow(packed, "ids binary")


def _place(ids: list[np.ndarray]) -> np.ndarray:
    """The bit of a phrase in the map of frequent phrases."""
    h = np.zeros(len(ids[0]), np.uint64)
    for x in ids:
        h = (h ^ x) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h & np.uint64(MAP_BITS - 1)


def _others(key: list[np.ndarray]) -> np.ndarray:
    out = np.zeros(len(key[0]), np.uint64)
    for x in key[1:]:
        out = mixed(out ^ x)
    return out


def to_key(ids: list[np.ndarray]) -> list[np.ndarray]:
    """Word numbers (below 2**32) two to a column, the first column permuted by a mapping that all take part in."""
    ids = ids + [np.zeros_like(ids[0])] * (len(ids) % 2)
    key = [a << np.uint64(32) | b for a, b in zip(ids[::2], ids[1::2])]
    return [mixed(key[0] ^ _others(key)), *key[1:]]


def from_key(key: list[np.ndarray], size: int) -> list[np.ndarray]:
    """The ``size`` word numbers that ``to_key`` packed."""
    key = [unmixed(key[0]) ^ _others(key), *key[1:]]
    return [x for pair in key for x in (pair >> np.uint64(32), pair & np.uint64(2**32 - 1))][:size]


def merged(key: list[np.ndarray], count: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sorted different keys with the sums of their counts."""
    order = np.argsort(key[0], kind="stable") if len(key) == 1 else np.lexsort(key[::-1])
    key = [x[order] for x in key]
    new = np.zeros(len(order), bool)
    new[:1] = True
    for x in key:
        new[1:] |= x[1:] != x[:-1]
    first = np.flatnonzero(new)
    return [x[first] for x in key], np.add.reduceat(count[order], first) if len(first) else count[:0]


def phrase_counts(texts: DataFrame, size: int, least: int, n_words: int, shorter: DataFrame | None) -> DataFrame:
    """``ids``, ``f`` and ``place`` of all phrases of ``size`` words that occur ``least`` times or more.

    ``texts`` holds packed word numbers; ``shorter`` has the frequent phrases of one word less.
    """
    spark = texts.sparkSession
    columns = -(-size // 2)
    bits = max(9, int(n_words // PER_BLOCK).bit_length())
    allowed = None
    if shorter is not None:
        rows = shorter.groupBy(F.expr("place div 64").alias("word")) \
            .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits")).toPandas()
        table = np.zeros(MAP_BITS // 64, np.int64)
        table[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
        allowed = spark.sparkContext.broadcast(table.view(np.uint8))

    def phrases(packed: bytes) -> list[np.ndarray]:
        ids = np.frombuffer(packed, np.uint32).astype(np.uint64)
        n = len(ids) - size + 1
        if n <= 0:
            return [ids[:0]] * columns
        if allowed is None:
            at = np.flatnonzero(np.logical_and.reduce([ids[k : k + n] != 0 for k in range(size)]))
        else:
            place = _place([ids[k : k + n + 1] for k in range(size - 1)])
            known = (allowed.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            known &= np.logical_and.reduce([ids[k : k + n + 1] != 0 for k in range(size - 1)])
            at = np.flatnonzero(known[:-1] & known[1:])
        return to_key([ids[at + k] for k in range(size)])

    def blocks(key: list[np.ndarray], count: np.ndarray) -> pa.RecordBatch:
        quotient = key[0] >> np.uint64(64 - bits)
        cuts = [*np.flatnonzero(np.append(True, quotient[1:] != quotient[:-1])).tolist(), len(count)] if len(count) else [0]
        spans = list(zip(cuts, cuts[1:]))
        return pa.RecordBatch.from_arrays([
            pa.array([int(quotient[a]) for a, _ in spans], pa.int64()),
            pa.array([np.concatenate([x[a:b] for x in key]).tobytes() for a, b in spans], pa.binary()),
            pa.array([count[a:b].astype(np.uint32).tobytes() for a, b in spans], pa.binary())], ["quotient", "keys", "counts"])

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = ([np.zeros(0, np.uint64)] * columns, np.zeros(0, np.int64))
        fresh: list[list[np.ndarray]] = []
        n_fresh = 0

        def folded() -> tuple[list[np.ndarray], np.ndarray]:
            return merged([np.concatenate([held[0][c], *[x[c] for x in fresh]]) for c in range(columns)],
                          np.concatenate([held[1], np.ones(n_fresh, np.int64)]))

        for batch in batches:
            for packed in batch.column("ids").to_pylist():
                fresh.append(phrases(packed))
                n_fresh += len(fresh[-1][0])
                if n_fresh >= HELD // 2:
                    held, fresh, n_fresh = folded(), [], 0
                    if len(held[1]) >= HELD // 2:
                        yield blocks(*held)
                        held = ([x[:0] for x in held[0]], held[1][:0])
        yield blocks(*folded())

    def summed(rows: pa.Table) -> pa.Table:
        counts = [np.frombuffer(b, np.uint32) for b in rows["counts"].to_pylist()]
        keys = [np.frombuffer(b, np.uint64).reshape(columns, -1) for b in rows["keys"].to_pylist()]
        key, count = merged([np.concatenate([x[c] for x in keys]) for c in range(columns)], np.concatenate(counts).astype(np.int64))
        kept = count >= least
        ids = from_key([x[kept] for x in key], size)
        flat = np.stack(ids, axis=1).astype(np.int64).reshape(-1)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, size, dtype=np.int32)), pa.array(flat))
        return pa.table({"ids": lists, "f": count[kept], "place": _place(ids).astype(np.int64)})

    return texts.mapInArrow(counted, "quotient long, keys binary, counts binary").groupBy("quotient") \
        .applyInArrow(summed, "ids array<long>, f long, place long")


def scored(phrases: DataFrame, vocabulary: DataFrame, totals: DataFrame) -> DataFrame:
    """``ids``, ``lang``, ``a``, ``l``, ``r``, ``n`` and ``score`` of the phrases that no longer one makes redundant.

    A longer phrase that occurs as often makes every phrase inside it redundant; then one of the phrases of a
    single word more that lie between them does too, so only those are compared.
    """
    whole = F.size("ids")
    inner = phrases.where(whole > 2).select("f", F.explode(F.array(F.expr("slice(ids, 1, size(ids) - 1)"), F.expr("slice(ids, 2, size(ids) - 1)"))).alias("ids"))
    kept = phrases.select("ids", F.col("f").alias("a")).join(inner.groupBy("ids").agg(F.max("f").alias("_longer")), "ids", "left") \
        .where("_longer IS NULL OR _longer < a").drop("_longer")
    first = vocabulary.join(totals, "lang").select(F.col("id").alias("_first"), "lang", "n")
    parts = phrases.select("ids", "f").union(vocabulary.select(F.array("id"), "f"))
    left, right = (parts.select(F.col("ids").alias(f"_{c}"), F.col("f").alias(c)) for c in "lr")
    cuts = kept.join(first, kept["ids"][0] == first["_first"]).drop("_first") \
        .withColumn("k", F.explode(F.expr("sequence(1, size(ids) - 1)"))) \
        .withColumns({"_l": F.expr("slice(ids, 1, k)"), "_r": F.expr("slice(ids, k + 1, size(ids) - k)")}) \
        .join(left, "_l").join(right, "_r")
    wide = "CAST({} AS DECIMAL(19, 0))".format
    score = F.expr(f"CAST(1000 * {wide('a')} * {wide('n')} AS DECIMAL(38, 0)) div CAST({wide('l')} * {wide('r')} AS DECIMAL(38, 0))")
    return cuts.groupBy("ids", "lang", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("_cut")) \
        .select("ids", "lang", "a", "_cut.l", "_cut.r", "n", "_cut.score")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, listed: int = LISTED, most_words: int = MOST_WORDS,
                 most_sent: int = MOST_SENT) -> DataFrame:
    """The ``listed`` strongest phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Words are lower-cased (A-Z) and parted by blanks; no phrase reaches across
    ``. , ; : ! ?`` or a line end.  ``a`` is the number of a phrase's occurrences and
    ``n`` that of all words of the language.  A phrase is cut in two where
    ``1000 * a * n / (l * r)`` is least, ``l`` and ``r`` being the counts of both parts.
    Phrases inside a longer one that occurs as often are left out.  Null and empty texts have no words, a null
    language counts as ``und``, repeated rows count each time, and an empty table has no phrases.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = stored(spark, word_counts(docs), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("f").alias("n"))
    vocabulary = stored(spark, numbered(spark, counts.where(F.col("f") >= least)), "vocabulary")
    n_words = counts.agg(F.sum("f")).first()[0] or 0
    few = vocabulary.count() <= most_sent
    texts = stored(spark, (ids_by_lookup if few else ids_by_join)(docs, vocabulary), "word-ids")
    phrases, shorter = [], None
    for size in range(2, most_words + 1):
        shorter = stored(spark, phrase_counts(texts, size, least, n_words, shorter), f"phrases-{size}")
        phrases.append(shorter)
    every = phrases[0]
    for more in phrases[1:]:
        every = every.union(more)
    best = stored(spark, scored(every, vocabulary, totals), "scored")
    # Ties at the end of a list are settled by the words, which only the phrases still in question need.
    near = best.selectExpr("*", "rank() OVER (PARTITION BY lang ORDER BY score DESC, a DESC) AS _rank").where(F.col("_rank") <= listed).drop("_rank")
    spelled = near.select("ids", F.posexplode("ids").alias("_at", "id")).join(vocabulary.select("id", "word"), "id") \
        .groupBy("ids").agg(F.array_join(F.expr("transform(sort_array(collect_list(struct(_at, word))), x -> x.word)"), " ").alias("phrase"))
    return near.join(spelled, "ids").selectExpr(
        "lang", "row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank", "phrase", "a", "l", "r", "n", "score") \
        .where(F.col("rank") <= listed).withColumn("rank", F.col("rank").cast("long"))


def corpus_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Job: the strongest phrases of each language in the documents under ``root``."""
    return collocations(corpus_table(spark, root, "documents"))
