"""Word counts over the text collection (``documents``: doc_id, text, ...)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import ascii_words, split_keep, tuple_text, whitespace_tokens
from rillet.operators.ordered import PLACE, arrival_bucket, by_bucket, prefix_count
from rillet.session import ensure_utc
from rillet.sources.tables import read_table

# Documents per order bucket of the occurrence numbering. A bucket's words are numbered in one task.
DOC_BUCKET = 1_000


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base_dir, "documents")


def word_counts(texts: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences of each lower-cased ASCII word."""
    words = texts.select(F.explode(ascii_words(col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def batch_word_count_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased word counts over all documents."""
    return word_counts(_docs(spark, base_dir))


def word_count_lines(counts: DataFrame) -> DataFrame:
    """``(word,count)`` text lines of a word count."""
    return counts.select(tuple_text("word", "count").alias("value"))


def comma_word_counts(texts: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences of each comma-separated piece, kept exactly as written."""
    words = texts.select(F.explode(split_keep(col, ",")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def checkpointed_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of comma-separated words; the recoverable streaming form is
    ``rillet.streaming.word_count.run_checkpointed_word_count``, whose totals equal these."""
    return comma_word_counts(_docs(spark, base_dir))


def word_occurrence_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each white-space token with its position and its running occurrence number in text order.

    Text order is doc_id, then position; numbering runs per word over document buckets, so a word
    as common as "the" still spreads over many tasks. Documents are brought together by bucket before
    they are split, as their text is much smaller than a row per word.
    """
    bucket = arrival_bucket("doc_id", DOC_BUCKET)
    toks = by_bucket(_docs(spark, base_dir), bucket).select(
        PLACE, "doc_id", F.posexplode(whitespace_tokens("text")).alias("pos0", "word"))
    toks = toks.select(PLACE, "doc_id", (F.col("pos0") + 1).cast("int").alias("position"), "word")
    out = prefix_count(toks, ["word"], ["doc_id", "position"], "occurrence", bucket)
    return out.select("doc_id", "position", "word", F.col("occurrence").cast("bigint").alias("occurrence"))


BATCH_WORD_COUNT_FILE_SQL = """
WITH w AS (SELECT unnest(regexp_split_to_array(lower(text), '[^a-z0-9_]+')) AS word FROM documents WHERE text IS NOT NULL)
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY 1
"""

CHECKPOINTED_WORD_COUNT_SQL = """
WITH w AS (SELECT unnest(string_split(text, ',')) AS word FROM documents WHERE text IS NOT NULL)
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY 1
"""

WORD_OCCURRENCE_NUMBERS_SQL = """
WITH t AS (SELECT doc_id, list_filter(regexp_split_to_array(text, '\\s+'), lambda x: x <> '') AS ws
           FROM documents WHERE text IS NOT NULL),
     p AS (SELECT doc_id, CAST(generate_subscripts(ws, 1) AS INTEGER) AS position, unnest(ws) AS word FROM t)
SELECT doc_id, position, word,
       count(*) OVER (PARTITION BY word ORDER BY doc_id, position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS occurrence
FROM p
"""
