"""Remove long phrases that occur more than once.

Every text looks up the fingerprints of all its 35-word phrases in an index of the whole corpus. Words are removed that
lie in a phrase found elsewhere; neighbouring and overlapping phrases make one run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrays import slices, split_words, text_bytes, whole_windows, windows
from rillet.llm.exchange import answers, ask_elsewhere, spread, texts_of, with_columns

PHRASE_WORDS = 35


def _phrases(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all phrases of the texts, in order, none across two texts."""
    found = [np.zeros(0, np.uint64)]
    for first, end in slices(offsets):
        _, _, words, texts = split_words(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
        found.append(windows(words, size)[np.flatnonzero(whole_windows(texts, size))])
    return np.concatenate(found)


def phrase_cover(starts: np.ndarray, n_words: int, size: int) -> np.ndarray:
    """Which words lie in repeated phrases, given the words at which an indexed phrase begins."""
    change = np.zeros(n_words + 1, np.int32)
    if len(starts):
        cut = np.flatnonzero(np.diff(starts) > size)
        change[starts[np.concatenate([[0], cut + 1])]] += 1
        change[starts[np.concatenate([cut, [len(starts) - 1]])] + size] -= 1
    return np.cumsum(change[:-1]) > 0


def _kept_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray, kept: np.ndarray) -> list[bytes]:
    """Each text's kept words, joined by one space."""
    size = (ends - starts + 1)[kept]
    cuts = np.concatenate([[0], np.cumsum(size)])
    joined = np.append(data, np.uint8(0x20))[np.repeat(starts[kept] - cuts[:-1], size) + np.arange(cuts[-1])]
    joined[cuts[1:] - 1] = 0x20
    raw, bounds = joined.tobytes(), cuts[np.concatenate([[0], np.cumsum(kept)])[texts]]
    return [raw[a : max(a, b - 1)] for a, b in zip(bounds[:-1], bounds[1:])]


def remove_repeated_phrases(docs: DataFrame, text: str = "text", size: int = PHRASE_WORDS) -> DataFrame:
    """Remove every word covered by a phrase of `size` words that also starts anywhere else, in the same text or
    another; what counts is the input, not what is left of it.

    The text becomes its kept words, joined by one space; ``n_words`` and ``n_removed`` are added, replacing columns
    of these names. Words are runs of anything but ASCII white space. Null and empty texts become empty. Repeated rows
    are repeated texts and lose their phrases too.
    """
    rows = docs.drop("n_words", "n_removed")
    buckets, parts = spread(rows, text)

    def describe(bucket: pa.Table) -> np.ndarray:
        return np.unique(_phrases(*texts_of(bucket, text), size))

    def parse(bucket: pa.Table, replies: pa.Table) -> pa.Table:
        data, offsets = texts_of(bucket, text)
        phrases = _phrases(data, offsets, size)
        prints, which, counts = np.unique(phrases, return_inverse=True, return_counts=True)
        repeated = (answers(replies, "phrase", prints, parts) | (counts > 1))[which]
        kept, n_words, n_removed, at = [], [], [], 0
        for first, end in slices(offsets):
            part = data[offsets[first] : offsets[end]]
            starts, ends, _, texts = split_words(part, offsets[first : end + 1] - offsets[first])
            begins = np.flatnonzero(whole_windows(texts, size))
            covered = phrase_cover(begins[repeated[at : at + len(begins)]], len(starts), size)
            at += len(begins)
            kept += _kept_texts(part, starts, ends, texts, ~covered)
            n_words.append(np.diff(texts))
            n_removed.append(np.diff(np.concatenate([[0], np.cumsum(covered)])[texts]))
        return with_columns(bucket, **{text: pa.array(kept, pa.binary()).cast(pa.string()), "n_words": pa.array(np.concatenate(n_words)), "n_removed": pa.array(np.concatenate(n_removed))})

    replies = ask_elsewhere(buckets, describe, parts, "phrase")
    schema = rows.withColumn(text, F.lit("").alias(text)).select("*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    return buckets.groupBy("bucket").cogroup(replies.groupBy("bucket")).applyInArrow(parse, schema)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the long phrases that the corpus repeats."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_repeated_phrases(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
