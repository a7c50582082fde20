"""Document fingerprints that keep a fixed share of all shingle hashes.

A fingerprint holds every five-word shingle hash below a fixed threshold, so its
size follows the document's.  Fingerprints of parts merge by union, and the share
of one that is found in another estimates containment even between documents of
very unequal length.  All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardspark.llm.common import corpus_table
from wardspark.llm.token_files import range_of
from wardspark.llm.word_columns import with_window_hashes, words

SHINGLE_WORDS = 5
#: One hash in this many is kept.
ONE_IN = 4
_THRESHOLD = -(2**63) + 2**64 // ONE_IN


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sorted array of kept shingle hashes of the column ``text``.

    Case is ignored.  A text with fewer than five words is one shingle.  When no
    hash is below the threshold the smallest is kept, so only a text without
    words (or a null one) has an empty fingerprint.
    """
    df = df.withColumn("_words", words(F.lower(text)))
    df = with_window_hashes(df, "_words", SHINGLE_WORDS, "_all", shorter=True).drop("_words")
    df = df.withColumn("_kept", F.sort_array(F.array_distinct(F.filter("_all", lambda h: h < _THRESHOLD))))
    least = F.when(F.size("_all") > 0, F.array(F.array_min("_all"))).otherwise(F.array().cast("array<bigint>"))
    return df.withColumn(name, F.when(F.size("_kept") > 0, F.col("_kept")).otherwise(least)).drop("_all", "_kept")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints; 1 when both are empty."""
    shared = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - shared
    return F.when(union == 0, 1.0).otherwise(shared / F.greatest(union, F.lit(1)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too; 1 when ``a`` is empty."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.lit(1)))


def merged(a: Column, b: Column) -> Column:
    """Fingerprint of the union of two documents' shingles.

    A hash above the threshold, which stands in where a text has none below, stays only if both texts have none.
    """
    union = F.sort_array(F.array_union(a, b))
    kept = F.filter(union, lambda h: h < _THRESHOLD)
    return F.when(F.size(kept) > 0, kept).otherwise(F.slice(union, 1, 1))


def as_text(fingerprint: Column) -> Column:
    """The hashes in hexadecimal, 16 digits each."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with ``next_<c>`` for each of ``columns``: its value in the row of the next smaller doc_id.

    After the smallest comes the largest.  Rows that share a doc_id follow each
    other in text order; null doc_ids come last.  Each even range of doc_ids is
    one window; a copy of the first row of each range also goes to the range before it.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df, n = range_of(df, "doc_id", n)
    # One row for each range: its largest doc_id, and the range whose last row comes before it.
    tops = df.groupBy("part").agg(F.max("doc_id").alias("top")).orderBy("part").collect()
    before = [(p, top, tops[(k + 1) % len(tops)]["part"]) for k, (p, top) in enumerate(tops)]
    edge = df.sparkSession.createDataFrame(before, "_part int, _top long, _to int")
    guests = (df["part"] == edge["_part"]) & df["doc_id"].eqNullSafe(edge["_top"])
    own = F.struct(F.col("part"), F.lit(False).alias("guest"))
    copy = F.struct(F.col("_to").alias("part"), F.lit(True).alias("guest"))
    placed = df.join(F.broadcast(edge), guests, "left") \
        .withColumn("_at", F.explode(F.when(F.col("_to").isNull(), F.array(own)).otherwise(F.array(own, copy)))) \
        .withColumn("part", F.col("_at.part")).withColumn("guest", F.col("_at.guest")).drop("_at", "_part", "_top", "_to")
    order = Window.partitionBy("part").orderBy("guest", F.col("doc_id").desc_nulls_last(), "text")
    return placed.repartitionById(n, "part") \
        .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where(~F.col("guest")).drop("part", "guest")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last half is the beginning of the next document.

    Returns doc_id, n_chars, edited_sha256, both fingerprints as text, and the
    likeness of the document's to the edited copy's and to the next document's.
    A null text counts as empty.  Only doc_id and text are read.
    """
    df = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    df = with_next(with_fingerprint(df, "text", "marks"), ["text", "marks"])
    df = df.withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    df = df.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                                          F.substring("next_text", F.lit(1), half)))
    df = with_fingerprint(df.drop("text", "next_text"), "edited", "edited_marks")
    marks, edited = F.col("marks"), F.col("edited_marks")
    return df.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(marks).alias("fingerprint"),
                     as_text(edited).alias("edited_fingerprint"), likeness(marks, edited).alias("near_edited"),
                     likeness(marks, F.col("next_marks")).alias("near_next"))


def corpus_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document of the corpus and of its edited copy."""
    return fingerprint_edits(corpus_table(spark, root, "documents"))
