"""Line-first quality rules: clean documents line by line, then reject those that lose too much.

Each line faces three rules: punctuation (too many of its characters are
symbols), navigation (items between separators) and boilerplate (a short line
with a stock phrase of web pages, or mostly made of prompts such as "sign in").
Code and tables are full of symbols and separators by nature, so a line beside
another of the same kind is spared by the first two rules.  Failing lines are
removed; a document that loses more than ``MOST_LOST`` of its characters is rejected, as is one that is
short or repeats itself.  Everything is a column expression over one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardspark.llm.common import corpus_table
from wardspark.llm.word_columns import OTHER_SPACE, with_window_hashes, words

SYMBOLS = "#*$%&|<>"
#: The punctuation rule counts these; more than one in ten characters of a line fails it.
LINE_SYMBOLS = SYMBOLS + "{}[]!=~^_\\"
SEPARATORS = "|•·»›"
#: Phrases that hardly occur outside boilerplate.
BOILERPLATE = (
    r"\b(?:lorem ipsum|enable javascript|cookie (?:policy|settings)|accept (?:all )?cookies|uses? cookies"
    r"|all rights reserved|click here"
    r"|alle rechte vorbehalten|cookie-einstellungen|alle cookies akzeptieren|hier klicken"
    r"|tous droits réservés|paramètres des cookies|accepter (?:tous )?les cookies|cliquez ici"
    r"|todos los derechos reservados|configuración de cookies|aceptar (?:todas )?las cookies|haga clic aquí)\b"
)
#: Phrases that prose uses too: with the words that go with them on web pages, they must make up most of a line.
PROMPTS = r"\b(?:privacy policy|terms of (?:use|service)|newsletter|share (?:this )?on|sign (?:in|up)|log ?in|read more)\b"
WITH_PROMPTS = (
    r"\b(?:please|subscribe|register|our|your|account|now|today|free|click here"
    r"|facebook|twitter|linkedin|whatsapp|pinterest|reddit|instagram)\b"
)
BOILERPLATE_CHARS = 200
#: A line of code: it ends as statements and blocks do, or begins with a keyword or comment sign and has a bracket or ``=``.
CODE = (
    r"^\s*[\])}]+[;,]?\s*$|[\w)\]\"'+-]\s*;\s*$|[\w)=>]\s*[{(\[]\s*$"
    r"|^\s*(?:def|class|if|elif|else|for|while|return|import|from|var|let|const|function|public|private|static|#include|#define)\b.*[(=:<{]"
    r"|^\s*[\w.\[\]]+\s*(?:[-+*/|&]?=|\+\+|--)\s*\S"
)
MOST_LOST = 0.5
LEAST_WORDS, REPEAT_WINDOW, MOST_REPEATED = 20, 8, 30


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def in_block(lines: Column, line: Column, at: Column) -> Column:
    """True for a line of code next to another, and for one of three table rows in a row with as many bars each."""
    def near(step: int) -> Column:
        return F.get(lines, at + step)

    def as_many(step: int) -> Column:
        return F.coalesce(bars(near(step)) == bars(line), F.lit(False))

    def bars(row: Column) -> Column:
        return F.length(row) - F.length(_without(row, "|"))

    code = line.rlike(CODE) & (F.coalesce(near(-1).rlike(CODE), F.lit(False)) | F.coalesce(near(1).rlike(CODE), F.lit(False)))
    table = (bars(line) > 0) & ((as_many(-1) & (as_many(1) | as_many(-2))) | (as_many(1) & as_many(2)))
    return code | table


def line_fails(lines: Column, line: Column, at: Column) -> Column:
    """True for a line, number ``at`` of ``lines``, that breaks the punctuation, navigation or boilerplate rule."""
    solid = F.length(_without(line, OTHER_SPACE + " "))
    symbols = F.length(line) - F.length(_without(line, LINE_SYMBOLS))
    separators = F.length(line) - F.length(_without(line, SEPARATORS))
    lower = F.lower(line)
    prose = F.length(_without(F.regexp_replace(lower, f"{PROMPTS}|{WITH_PROMPTS}", ""), OTHER_SPACE + " "))
    stock = (F.length(line) <= BOILERPLATE_CHARS) & (lower.rlike(BOILERPLATE) | (lower.rlike(PROMPTS) & (2 * prose < solid)))
    return (((10 * symbols > solid) | (separators >= 3)) & ~in_block(lines, line, at)) | stock


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with the quality measures, ``clean_text``, ``base_failed`` and ``kept``.

    Added: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (words in
    windows of ``REPEAT_WINDOW`` words that the text has twice or more),
    clean_text, base_failed, kept.  A null text counts as empty: it has no words,
    so it fails.  Columns of ``docs`` with one of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    filled = F.filter("_lines", lambda x: F.length(_without(x, OTHER_SPACE + " ")) > 0)
    df = docs.withColumn("_words", words(text)).withColumn("_lines", F.split(text, "\n"))
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(_without(text, OTHER_SPACE + " ")).cast("long"),
        "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"),
        "_filled": filled, "_good": F.filter("_lines", lambda x, i: ~line_fails(F.col("_lines"), x, i))})
    df = df.withColumns({
        "n_dup_lines": (F.size("_filled") - F.size(F.array_distinct("_filled"))).cast("long"),
        "clean_text": F.array_join("_good", "\n")}).drop("_filled", "_good", "_lines")
    df = with_repeated_words(df)
    kept_chars = F.length(_without(F.col("clean_text"), OTHER_SPACE + " "))
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    # Always true, but Spark can't move a filter on ``kept`` below it, where it would compute the windows again for each word.
    here = F.monotonically_increasing_id() >= 0
    return df.withColumn("base_failed", base).withColumn(
        "kept", here & ~F.col("base_failed") & (kept_chars >= (1 - MOST_LOST) * F.col("word_chars"))).drop("_words")


def with_repeated_words(df: DataFrame) -> DataFrame:
    """``df`` with n_repeat_words, from its column ``_words``.

    Window hashes are sorted with their positions, so copies lie side by side;
    each repeated window then covers the words up to the next one's start.
    Texts whose windows all differ skip the sort.
    """
    df = with_window_hashes(df, "_words", REPEAT_WINDOW, "_windows")
    pairs = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    df = df.withColumn("_sorted", F.when(repeats, F.sort_array(pairs))).drop("_windows")
    s = F.col("_sorted")
    same = F.filter(s, lambda x, k: ((k > 0) & (s[F.greatest(k - 1, F.lit(0))]["h"] == x["h"]))
                    | ((k < F.size(s) - 1) & (s[F.least(k + 1, F.size(s) - 1)]["h"] == x["h"])))
    df = df.withColumn("_at", F.sort_array(F.transform(same, lambda x: x["i"]))).drop("_sorted")
    at = F.col("_at")
    new = F.transform(at, lambda x, k: F.when(k == F.size(at) - 1, REPEAT_WINDOW).otherwise(
        F.least(F.lit(REPEAT_WINDOW), at[F.least(k + 1, F.size(at) - 1)] - x)))
    total = F.aggregate(new, F.lit(0).cast("long"), lambda a, x: a + x)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("_at")


def corpus_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    return judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "base_failed", "kept")
