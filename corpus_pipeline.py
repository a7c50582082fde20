"""From raw documents to packed training sequences, in stages.

Each stage gets the documents that its predecessor kept and returns documents
with the same columns; the last returns packed token pieces.  Between stages the
documents are written to shared storage, so a lost executor or a stopped run
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardspark.llm import near_copies, packing, personal_data, quality, toxicity
from wardspark.llm.common import corpus_table, stored, tokenizer_file
from wardspark.llm.token_files import WORD_TOKENIZER

#: Documents are removed only if they are more likely toxic than not: a clean one that is removed is lost for good,
#: while a report (``toxicity.TOXIC_FROM``) can name doubtful ones too.
REMOVE_TOXIC_FROM = 0.5


def _with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``text`` taken from another column, and its length where the documents carry one."""
    docs = docs.withColumn("text", F.col(text))
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def clean_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove failing lines, and documents that fail the quality rules, as those with a null or empty text do."""
    return _with_text(quality.judge_quality(docs).where("kept"), "clean_text", docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that the classifier, trained on the labelled ones, finds toxic.

    Null and empty texts get a score like any other; repeated rows share theirs.
    """
    model = toxicity.train_on(docs, corpus_table(spark, root, "labels"))
    return toxicity.score(docs, model).where(F.col("score") < REMOVE_TOXIC_FROM).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies, once if it is repeated as a whole.

    Documents without words or without a doc_id have no copies and stay.
    """
    groups = stored(spark, near_copies.near_copy_groups(docs), "near-copies")
    others = groups.where("component_id <> doc_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(once)


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by surrogates, drawn with the session's secret key; a null text stays null or becomes empty."""
    return _with_text(personal_data.replace_personal_data(docs, personal_data.surrogate_key(spark)), "text", docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences; null texts count as empty, repeated rows are all packed."""
    return packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("quality", clean_lines),
    ("toxicity", drop_toxic),
    ("near_copies", drop_copies),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` under ``root``."""
    docs = corpus_table(spark, root, "documents")
    for k, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, root)
        if k < len(STAGES) - 1:
            docs = stored(spark, docs, f"stage-{name}")
    return docs
