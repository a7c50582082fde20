"""Words and word windows of a text column, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space other than the blank; words are runs without any of the six characters.
OTHER_SPACE = "\t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """Array of the words of ``text``; empty for null."""
    blanks = F.translate(text, OTHER_SPACE, " " * len(OTHER_SPACE))
    return F.coalesce(F.array_remove(F.split(blanks, " "), ""), F.array().cast("array<string>"))


def with_window_hashes(df: DataFrame, words_column: str, size: int, name: str, shorter: bool = False) -> DataFrame:
    """``df`` with ``name``: a 64-bit hash of every window of ``size`` words, in text order.

    A text with fewer words has no window or, if ``shorter``, one of all its
    words.  Helper columns are separate projections, so no array is computed twice.
    """
    h = F.col("_word_hashes")
    count = F.size(h)
    windows = F.transform(F.slice(h, 1, F.greatest(count - (size - 1), F.lit(0))),
                          lambda x, i: F.xxhash64(x, *[h[i + k] for k in range(1, size)]))
    if shorter:
        whole = F.when(count == 0, F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64(h)))
        windows = F.when(count < size, whole).otherwise(windows)
    return df.withColumn("_word_hashes", F.transform(words_column, lambda w: F.xxhash64(w))) \
        .withColumn(name, windows).drop("_word_hashes")
