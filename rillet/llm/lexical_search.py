"""Rank all texts of a corpus for each of a set of queries, by pruned inner products of impact vectors.

A text is a vector with one impact per term: how much a term counts there, given its occurrences and the text's length.
A query's score is the sum of weight times impact over its terms. Every task orders its texts by the length of their
vectors and searches them in buckets. Once a query has its full number of results, the Cauchy-Schwarz inequality rules
out whole buckets; in the others, the exact part of the heaviest terms and a bound for the rest rule out most texts.
What is left is scored exactly, in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.components import saved

#: Results per query.
TOP = 50
#: Bytes of query texts that are held in memory at once; larger sets take several passes over the texts.
QUERY_BYTES = 4 << 20
#: Texts of a bucket, and the heaviest terms of a query whose part in the score is exact before the rest is bounded.
BUCKET, FOCUS = 1024, 6
#: Texts without an id rank after those of equal score that have one.
NO_KEY = 2**63 - 1

#: Letters, digits and all bytes of non-ASCII characters belong to terms; A-Z count as a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b < 91 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def term_counts(text: bytes | None) -> Counter:
    """How often each term occurs in a UTF-8 text."""
    return Counter((text or b"").translate(_TERM_BYTES).split())


class Queries:
    """A block of queries: their ids, their distinct terms as numbers, and the numbers of all terms."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids = ids
        self.numbers: dict[bytes, int] = {}
        self.terms = [np.array([self.numbers.setdefault(t, len(self.numbers)) for t in term_counts((text or "").encode())], np.int64) for text in texts]


def query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """The (id, text) rows in blocks of bounded size, one block in memory at a time."""
    ids, texts, size = [], [], 0
    for key, text in queries.toLocalIterator():
        if texts and size + len(text or "") > QUERY_BYTES:
            yield Queries(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(key)
        texts.append(text)
        size += len(text or "")
    if texts:
        yield Queries(ids, texts)


def _count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(key, n, terms, counts) of every text with terms: all its terms, and those that queries have with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, terms, counts, ends = [], [], [], [], [0]
            for row, text in enumerate(batch.column(1)):
                found = term_counts(text.as_py())
                if found:
                    known = found.keys() & numbers.keys()
                    rows.append(row)
                    sizes.append(found.total())
                    terms += [numbers[t] for t in known]
                    counts += [found[t] for t in known]
                    ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                                              pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], names=["key", "n", "terms", "counts"])

    return docs.mapInArrow(run, "key long, n long, terms array<int>, counts array<long>")


class Bucket:
    """Impact vectors of a few texts, longest first, by text and by term.

    Both sides of the inner product are scaled by the root of the term's weight, which makes common terms short.
    """

    def __init__(self, keys: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, roots: np.ndarray):
        self.keys, self.terms, self.impacts = keys, terms, impacts
        self.ends = np.concatenate([[0], np.cumsum(sizes)])
        texts = np.repeat(np.arange(len(keys)), sizes)
        scaled = impacts * roots[terms]
        self.squares = np.bincount(texts, scaled * scaled, len(keys))
        self.longest = math.sqrt(self.squares.max(initial=0))
        order = np.argsort(terms, kind="stable")
        self.by_term, self.texts, self.scaled = terms[order], texts[order], scaled[order]

    def candidates(self, terms: np.ndarray, roots: np.ndarray, least: int) -> np.ndarray:
        """Texts that may reach the least score, for a query's terms by descending weight and the roots of these."""
        if not least:
            return np.arange(len(self.keys))
        exact, rest = np.zeros(len(self.keys)), self.squares.copy()
        first, last = (np.searchsorted(self.by_term, terms[:FOCUS], side) for side in ("left", "right"))
        for root, low, high in zip(roots, first, last):
            exact[self.texts[low:high]] += root * self.scaled[low:high]
            rest[self.texts[low:high]] -= self.scaled[low:high] ** 2
        bound = exact + math.sqrt((roots[FOCUS:] ** 2).sum()) * np.sqrt(np.maximum(rest, 1e-9 * self.squares))
        return np.flatnonzero(bound * (1 + 1e-6) >= least)

    def scores(self, texts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The exact scores of some texts, given each term's weight in the query."""
        sizes = self.ends[texts + 1] - self.ends[texts]
        ends = np.cumsum(sizes)
        at = np.arange(sizes.sum()) + np.repeat(self.ends[texts] - ends + sizes, sizes)
        sums = np.concatenate([[0], np.cumsum(weights[self.terms[at]] * self.impacts[at])])
        return sums[ends] - sums[ends - sizes]


def search_buckets(buckets: Iterator[Bucket], queries: list[np.ndarray], weights: np.ndarray, top: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each query's best (keys, scores) over buckets that come in the order of their longest vectors."""
    roots = np.sqrt(weights)
    queries = [terms[np.argsort(-weights[terms], kind="stable")] for terms in queries]
    lengths = [math.sqrt(weights[terms].sum()) for terms in queries]
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
    mine = np.zeros(len(weights), np.int64)
    for bucket in buckets:
        for i, terms in enumerate(queries):
            keys, scores = best[i]
            least = int(scores[-1]) if len(scores) == top else 0
            if lengths[i] * bucket.longest * (1 + 1e-6) < max(least, 1):
                continue
            texts = bucket.candidates(terms, roots[terms], least)
            mine[terms] = weights[terms]
            found = bucket.scores(texts, mine)
            mine[terms] = 0
            good = found >= max(least, 1)
            if good.any():
                keys, scores = np.concatenate([keys, bucket.keys[texts[good]]]), np.concatenate([scores, found[good]])
                order = np.lexsort((keys, -scores))[:top]
                best[i] = keys[order], scores[order]
    return best


def _search(vectors: DataFrame, queries: Queries, weights: np.ndarray, n_texts: int, n_terms: int, top: int, kind: str) -> DataFrame:
    """(place, item, key, score): each query's best texts of every task, with the query's place in the block."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            length = 50 + 50 * batch.column(1).to_numpy() * n_texts // n_terms
            counts = batch.column(3).flatten().to_numpy()
            impacts = 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(length, sizes))
            squares = np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights[batch.column(2).flatten().to_numpy()] * impacts.astype(float) ** 2, len(sizes))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(squares), batch.column(2), pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(impacts))],
                                             names=["key", "square", "terms", "impacts"])

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Bucket]:
        for batch in batches:
            for at in range(0, len(batch), BUCKET):
                part = batch.slice(at, BUCKET)
                yield Bucket(part.column(0).to_numpy(), np.diff(part.column(2).offsets.to_numpy()), part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy(), np.sqrt(weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, (keys, scores) in enumerate(search_buckets(buckets(batches), queries.terms, weights, top)):
            if len(keys):
                same = np.zeros(len(keys), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(same + place), ids.take(pa.array(same + place)), pa.array(keys), pa.array(scores)], names=["place", "item", "key", "score"])

    ids = pa.array(queries.ids)
    ordered = vectors.mapInArrow(measure, "key long, square double, terms array<int>, impacts array<long>").where("square > 0").sortWithinPartitions(F.desc("square"), "key")
    return ordered.mapInArrow(run, f"place long, item {kind}, key long, score long")


def search_texts(docs: DataFrame, queries: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id", item_text: str = "text", top: int = TOP) -> DataFrame:
    """(item, ``rank`` from 1, key, ``score``): each query's best texts with a score above 0, equal scores by ascending key.

    Terms are runs of letters, digits and non-ASCII characters, without regard to the case of A-Z. Keys are whole numbers.
    Null and empty texts have no terms, are found by nothing and count in no statistics; queries without terms find
    nothing. Repeated rows of texts are ranked each, repeated rows of queries once. A missing key ranks last of its score.
    """
    asked = queries.select(F.col(item).alias("item"), F.col(item_text).alias("text")).distinct()
    kind = asked.schema["item"].dataType.simpleString()
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text).cast("binary").alias("text"))
    result = docs.sparkSession.createDataFrame([], f"item {kind}, rank int, key long, score long")
    for block in query_blocks(asked):
        vectors = saved(_count_terms(rows, block.numbers))
        n_texts, n_terms = vectors.agg(F.count("*"), F.sum("n")).first()
        if not n_texts:
            break
        holding = np.zeros(len(block.numbers), np.int64)
        held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        holding[held["term"].to_numpy()] = held["count"].to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * int(df) + 1))) if df else 0 for df in holding], np.int64)
        found = _search(vectors, block, weights, n_texts, n_terms, top, kind)
        rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), "key"))
        result = result.union(found.withColumn("rank", rank).where(F.col("rank") <= top).select("item", "rank", "key", "score"))
    return result.select(F.col("item").alias(item), "rank", F.when(F.col("key") != NO_KEY, F.col("key")).alias(key), "score")


def benchmark_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """For every benchmark item the 50 documents closest to it by their words."""
    return search_texts(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
