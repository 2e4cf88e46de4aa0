"""Compare the sources of a corpus by their words, language by language.

A source's smoothed share of every word of its language is a column over the vocabulary. The vocabulary is cut into
parts; in each, words with equal counts in all sources come to lie together, so that columns become short lists of runs.
The distance of two sources is summed over the runs that both have between two boundaries, times their length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.arrays import mix
from rillet.llm.components import saved

#: A word belongs to the vocabulary of a language from this number of its texts on.
LEAST_TEXTS = 30
#: Ranks of the words that a source overuses. Pairs of sources are all kept.
TOP_WORDS = 50
#: Counts of words by source that one task compares, and counts that a task gathers before it passes them on.
PART_CELLS, GATHERED = 1_000_000, 400_000

#: Letters and all bytes of non-ASCII characters belong to words; A-Z count as a-z.
_WORD_BYTES = bytes(b + 32 if 65 <= b < 91 else b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
#: The share of a word in billionths, from 1: its count plus 5, by all counts plus 5 per word of the vocabulary.
_SHARE = "1 + (CAST({count} + 5 AS DECIMAL(20)) * 1000000000) div CAST(n_all + 5 * n_words AS DECIMAL(20))"


def _gathered(words: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (count, texts) in words.items():
        keys = pa.array([b"", *count], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array([source] * len(keys)), keys, pa.array([0, *count.values()], pa.int64()),
                                          pa.array([0, *(texts[w] for w in count)], pa.int64())], names=["lang", "source", "word", "count", "texts"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and texts of each word by language and source, added up within the task; '' stands for the source itself."""
    words: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns[:2]), batch.column(2)):
            count, texts = words.setdefault((lang, source), (Counter(), Counter()))
            found = Counter((text.as_py() or b"").translate(_WORD_BYTES).split())
            held -= len(count)
            count.update(found)
            texts.update(found.keys())
            held += len(count)
            if held > GATHERED:
                yield from _gathered(words)
                words, held = {}, 0
    yield from _gathered(words)


def _runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of equal values begin, and their values."""
    starts = np.concatenate([[0], np.flatnonzero(np.diff(column)) + 1])
    return starts, column[starts]


def run_distance(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], size: int) -> int:
    """The sum of absolute differences of two run-length encoded columns of a given size."""
    cuts = np.union1d(a[0], b[0])
    values = [runs[1][np.searchsorted(runs[0], cuts, "right") - 1] for runs in (a, b)]
    return int((np.abs(values[0] - values[1]) * np.diff(cuts, append=size)).sum())


def cluster_equal(words: np.ndarray, sources: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each word's new place, with the words that have the same counts in all sources side by side."""
    total, pattern = np.zeros(words.max(initial=-1) + 1, np.int64), np.zeros(words.max(initial=-1) + 1, np.uint64)
    np.add.at(total, words, counts)
    np.add.at(pattern, words, mix(sources.astype(np.uint64) + np.uint64(1)) * counts.astype(np.uint64))
    place = np.empty(len(total), np.int64)
    place[np.lexsort((pattern, total))] = np.arange(len(total))
    return place


def _compare_part(table: pa.Table) -> pa.Table:
    """Distances of all pairs of a language's sources over one part of its vocabulary.

    Rows give a source's share of a word it uses, and one row without a word its share of all others.
    """
    sources = table["source"].combine_chunks().dictionary_encode()
    owner, names = sources.indices.to_numpy(), sources.dictionary
    share, count = table["share"].to_numpy(), table["count"].to_numpy()
    used = count > 0
    words = table["word"].combine_chunks().filter(pa.array(used)).dictionary_encode().indices.to_numpy()
    size = words.max(initial=-1) + 1
    place = cluster_equal(words, owner[used], count[used])[words]
    order = np.argsort(owner[used], kind="stable")
    ends = np.searchsorted(owner[used][order], np.arange(len(names) + 1))
    unused = np.zeros(len(names), np.int64)
    unused[owner[~used]] = share[~used]
    columns = []
    for i in range(len(names)):
        column = np.full(size, unused[i])
        mine = order[ends[i] : ends[i + 1]]
        column[place[mine]] = share[used][mine]
        columns.append(_runs(column) if size else (np.zeros(1, np.int64), np.zeros(1, np.int64)))
    pairs = [(i, j, run_distance(columns[i], columns[j], size) if size else 0) for i in range(len(names)) for j in range(i + 1, len(names))]
    a, b, value = (np.array(x, np.int64) for x in zip(*pairs)) if pairs else [np.zeros(0, np.int64)] * 3
    lang = pa.array([table["lang"][0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "value": value})


def _ranked(rows: DataFrame, part: str, item: str, value: Column) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return rows.select("lang", "source", F.lit(part).alias("part"), F.col(item).alias("item"), value.cast("long").alias("value")).withColumn("rank", rank)


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank): how far sources lie apart, and which words set each apart from its language.

    Part ``pair`` has every other source of the language by descending distance, in billionths summed over the
    vocabulary. Part ``term`` has the 50 words whose share exceeds that in the language most. Equal values rank by item.
    Words are runs of letters and non-ASCII characters without regard to the case of A-Z, in at least 30 texts of the
    language. Null texts, languages and sources count as ''. Sources without words are compared as well; where a
    language has no vocabulary all distances are 0. Repeated rows count each.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c2) for c, c2 in ((lang, "lang"), (source, "source"))), F.col(text).cast("binary").alias("text"))
    cells = rows.mapInArrow(_count_words, "lang string, source string, word string, count long, texts long")
    cells = saved(cells.groupBy("lang", "source", "word").agg(F.sum("count").alias("count"), F.sum("texts").alias("texts")))
    words = cells.where("word <> ''").groupBy("lang", "word").agg(F.sum("count").alias("in_lang"), F.sum("texts").alias("texts")).where(F.col("texts") >= LEAST_TEXTS).drop("texts")
    words = saved(words)
    langs = words.groupBy("lang").agg(F.count("*").alias("n_words"), F.sum("in_lang").alias("n_lang"))
    used = cells.drop("texts").join(words, ["lang", "word"])
    sizes = cells.where("word = ''").select("lang", "source").join(used.groupBy("lang", "source").agg(F.sum("count").alias("n_all"), F.count("*").alias("n_cells")), ["lang", "source"], "left")
    sizes = saved(sizes.join(langs, "lang", "left").na.fill(0))
    used = used.join(sizes, ["lang", "source"]).withColumn("share", F.expr(_SHARE.format(count="count")))

    in_lang = F.expr(_SHARE.format(count="in_lang").replace("n_all", "n_lang"))
    over = used.withColumn("over", F.col("share") - in_lang).where("over > 0")
    terms = _ranked(over, "term", "word", F.col("over")).where(F.col("rank") <= TOP_WORDS)

    parts = sizes.groupBy("lang").agg(F.ceil((F.sum("n_cells") + 1) / PART_CELLS).cast("int").alias("parts"))
    columns = ["lang", "part", "source", "word", "count", "share"]
    unused = sizes.join(parts, "lang").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    unused = unused.withColumn("count", F.lit(0).cast("long")).withColumn("word", F.lit("")).withColumn("share", F.when(F.col("n_words") > 0, F.expr(_SHARE.format(count="0"))).otherwise(0))
    cut = used.join(parts, "lang").withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    apart = cut.select(columns).union(unused.select(columns)).groupBy("lang", "part").applyInArrow(_compare_part, "lang string, a string, b string, value long")
    apart = apart.groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("value").alias("value"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("other")), F.struct(F.col("b").alias("source"), F.col("a").alias("other"))))
    return _ranked(apart.select("lang", "value", sides.alias("side")).select("lang", "value", "side.*"), "pair", "other", F.col("value")).union(terms)


def document_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How the sources of the documents differ in their words."""
    return audit_sources(spark.read.parquet(f"{tables}/documents.parquet"))
