"""Token-id files: every document compressed on its own, with one shared zstandard dictionary.

Short id arrays compress badly alone, so a dictionary is trained on serialized
id arrays of some documents and shared by all.  A store is a folder with

* ``dictionary``: the dictionary's bytes and their hash;
* ``blocks``: rows of up to ``BLOCK_DOCS`` documents in ascending ``doc_id``
  order, with their compressed arrays end to end, the end of each (the offset
  index), the token counts, and the hash of the dictionary that reads them.

Both are Parquet, so Spark commits them whole, any shared storage holds them,
and one short document is read by skipping to its block and to its bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardspark.llm.common import corpus_table, text_slices, tokenizer_file
from wardspark.llm.token_ids import WordEncoder
from wardspark.session import run_dir

WORD_TOKENIZER = "word_bpe_49k.json"
#: The dictionary learns from the first ids of this many documents, chosen by a hash of doc_id.
SAMPLE_DOCS, SAMPLE_IDS, DICTIONARY_BYTES = 2000, 2048, 112_640
BLOCK_DOCS, BLOCK_BYTES = 1024, 4 << 20
LEVEL = 3

_BLOCK = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
    ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
    ("ends", pa.list_(pa.int64())), ("dictionary", pa.string()), ("data", pa.binary())])


def train_dictionary(docs: DataFrame, spec: str) -> bytes:
    """Dictionary bytes from a fixed sample of documents; empty when they are too few or too alike to train on."""
    # Ids are chosen first, so no task gathers the texts of many documents.
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    chosen = docs.join(F.broadcast(ids), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    def arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(spec)
        for rows in text_slices(batches):
            ids, at = encoder.encode(rows.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[a : min(b, a + SAMPLE_IDS)].tobytes() for a, b in zip(at, at[1:])], pa.binary())], ["ids"])

    samples = [bytes(r.ids) for r in chosen.select("text").mapInArrow(arrays, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [s for s in samples if s]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _named(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def range_of(df: DataFrame, column: str, n: int) -> tuple[DataFrame, int]:
    """``df`` with ``part``: the number, in ascending order, of one of at most ``n`` even ranges of ``column``.

    Equal values share a range; null and the least value are in the first.
    """
    cuts = df.approxQuantile(column, [k / n for k in range(1, n)], 0.2 / n) if n > 1 else []
    splits = [-float("inf"), *sorted({float(c) for c in cuts}), float("inf")]
    if len(splits) == 2:
        return df.withColumn("part", F.lit(0)), 1
    at = df.withColumn("_at", F.coalesce(F.col(column).cast("double"), F.lit(-1e300)))
    put = Bucketizer(splits=splits, inputCol="_at", outputCol="_part").transform(at)
    return put.withColumn("part", F.col("_part").cast("int")).drop("_at", "_part"), len(splits) - 1


def write_token_files(docs: DataFrame, path: str, spec: str, end_id: int) -> None:
    """Encode ``text`` of every document, append ``end_id`` and write the store at ``path``.

    Null texts count as empty, null doc_ids come first, rows that share a doc_id
    are all kept.  Documents are compressed before the only shuffle, which
    sends each range of doc_ids to a task of its own.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dictionary = train_dictionary(docs, spec)
    name = _named(dictionary)
    spark.createDataFrame([(name, dictionary)], "hash string, bytes binary").write.parquet(f"{path}/dictionary")

    def compressed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(spec)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        end = np.array([end_id], "<u4").tobytes()
        for rows in text_slices(batches):
            ids, at = encoder.encode(rows.column("text"))
            frames = [packer.compress(ids[a:b].tobytes() + end) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows.column("part"), rows.column("doc_id"), pa.array(np.diff(at) + 1), pa.array(frames, pa.binary())],
                ["part", "doc_id", "size", "frame"])

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, rows, held = None, 0, [], 0

        def block() -> pa.RecordBatch:
            ids, sizes, frames = zip(*rows)
            known = [i for i in ids if i is not None]
            row = {"part": part, "start": start, "first_doc": min(known, default=None), "last_doc": max(known, default=None),
                   "n_tokens": sum(sizes), "doc_ids": ids, "sizes": sizes,
                   "ends": np.cumsum([len(f) for f in frames]).tolist(), "dictionary": name, "data": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], _BLOCK)

        for batch in batches:
            for p, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and (p != part or len(rows) == BLOCK_DOCS or held + len(row[2]) > BLOCK_BYTES):
                    yield block()
                    start = start + sum(r[1] for r in rows) if p == part else 0
                    rows, held = [], 0
                part = p
                rows.append(row)
                held += len(row[2])
        if rows:
            yield block()

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged, n = range_of(docs, "doc_id", n)
    (ranged.select("part", "doc_id", "text")
     .mapInArrow(compressed, "part int, doc_id long, size long, frame binary")
     .repartitionById(n, "part").sortWithinPartitions("part", "doc_id", "size", "frame")
     .mapInArrow(blocks, "part int, start long, first_doc long, last_doc long, n_tokens long, doc_ids array<long>, "
                         "sizes array<long>, ends array<long>, dictionary string, data binary")
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of the store at ``path``: doc_id, start (tokens of all documents before it) and ids (binary, uint32).

    With ``doc_ids`` only the blocks that can hold them are read and only their
    own bytes are decompressed.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    name, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    # One total for each written range, of which there are no more than tasks that wrote the store.
    totals = blocks.groupBy("part").agg(F.sum("n_tokens")).orderBy("part").collect()
    before = dict(zip([r[0] for r in totals], np.cumsum([0, *[r[1] for r in totals]]).tolist()))
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        fits = [(F.col("first_doc") <= d) & (F.col("last_doc") >= d) for d in sorted(wanted)]
        blocks = blocks.where(F.array_contains(F.array(*fits), True)) if len(fits) > 1 else blocks.where(
            fits[0] if fits else F.lit(False))

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(dictionary)))
        for batch in batches:
            for row in (r for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
                if row["dictionary"] != name:
                    raise ValueError(f"a block needs dictionary {row['dictionary']}; the store has {name}")
                begins = [0, *row["ends"]]
                starts = before[row["part"]] + row["start"] + np.cumsum([0, *row["sizes"]])
                take = [k for k, d in enumerate(row["doc_ids"]) if wanted is None or d in wanted]
                for at in range(0, len(take), 128):
                    some = take[at : at + 128]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["doc_ids"][k] for k in some], pa.int64()), pa.array(starts[some], pa.int64()),
                         pa.array([reader.decompress(row["data"][begins[k] : begins[k + 1]]) for k in some], pa.binary())],
                        ["doc_id", "start", "ids"])

    return blocks.select("part", "start", "doc_ids", "sizes", "ends", "dictionary", "data") \
        .mapInArrow(documents, "doc_id long, start long, ids binary")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files and list what they hold: each document's place, token count and checksum."""
    path = run_dir(spark, "token-files")
    write_token_files(corpus_table(spark, root, "documents"), path, tokenizer_file(WORD_TOKENIZER), end_id=1)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
