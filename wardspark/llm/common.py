"""Helpers shared by the corpus operators: reading tables and storing intermediate results."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardspark.session import run_dir

#: Text is hashed and tokenized in slices of about this many bytes, so memory follows the slice and not the batch.
SLICE_BYTES, SLICE_ROWS = 1 << 21, 20_000


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(spark: SparkSession, df: DataFrame, step: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later passes read the files: a lost executor repeats none of the earlier work.
    """
    path = run_dir(spark, step)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose ``column`` holds about ``SLICE_BYTES``, one row at least."""
    for batch in batches:
        at, n = 0, batch.num_rows
        sizes = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        ends = memoryview(sizes.buffers()[1]).cast("q")[sizes.offset : sizes.offset + n + 1] if n else []
        while at < n:
            stop = at + 1
            while stop < min(n, at + SLICE_ROWS) and ends[stop + 1] - ends[at] <= SLICE_BYTES:
                stop += 1
            yield batch.slice(at, stop - at)
            at = stop


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of the tokenizer file ``name`` in ``folder`` (default: the folder that TOKENIZER_DIR names).

    The driver reads it and sends the text along with the job, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
