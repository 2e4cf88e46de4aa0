"""Find passages of evaluation items in a corpus by SimHash fingerprints of item-sized windows.

Windows as long as an item are laid over every text; a text shorter than the item is one window. Their SimHash fingerprints meet the items' through a
multi-index of Hamming blocks, which yields every item within the radius; each such pair is then compared by
exact weighted similarity: shared shingles over all shingles, each weighted by how often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrays import slices, split_words, text_bytes, windows

#: Words of a shingle, and the least similarity of a passage and an item.
SHINGLE, SIMILARITY = 5, 0.8
#: Fingerprints are 64 bits in blocks of 8. Within 23 bits some block differs by at most 2.
BLOCKS, RADIUS = 8, 23
#: Evaluation items that are held in memory at once; larger sets take several passes over the texts.
ITEMS_PER_PASS = 20_000
FOUND = "item_id long, first_word long, last_word long, similarity double"


def _shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the shingles of one text; a text of fewer words is one shingle."""
    return windows(words, min(SHINGLE, len(words))) if len(words) else words


def _fingerprints(shingles: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingle hashes: every shingle votes on every bit."""
    out = np.zeros(len(shingles), np.uint64)
    for bit in range(64):
        ones = ((shingles >> np.uint64(bit)) & np.uint64(1)).sum(1)
        out |= (2 * ones > shingles.shape[1]).astype(np.uint64) << np.uint64(bit)
    return out


class ItemIndex:
    """Fingerprints of evaluation items by length, each length with its multi-index of Hamming blocks."""

    def __init__(self, ids: np.ndarray, texts: pa.Array):
        data, offsets = text_bytes(texts)
        _, _, words, cuts = split_words(data, offsets, lower=True)
        items: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, first, end in zip(ids, cuts[:-1], cuts[1:]):
            if end > first:
                items.setdefault(end - first, []).append((int(item), np.sort(_shingles(words[first:end]))))
        self.lengths = {}
        near = np.array([[(a ^ b).bit_count() <= RADIUS // BLOCKS for b in range(256)] for a in range(256)])
        for length, group in items.items():
            shingles = np.stack([s for _, s in group])
            prints = _fingerprints(shingles)
            blocks = prints.view(np.uint8).reshape(-1, BLOCKS)
            self.lengths[length] = (np.array([i for i, _ in group]), shingles, prints, [near[:, blocks[:, b]] for b in range(BLOCKS)])
        #: Shingles of any item by size; a window without enough of them can't be similar to an item.
        self.known = {size: np.unique(np.concatenate([s.ravel() for n, (_, s, _, _) in self.lengths.items() if min(n, SHINGLE) == size]))
                      for size in {min(n, SHINGLE) for n in self.lengths}}

    def find(self, words: np.ndarray, texts: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """(text, item, first word, last word, similarity) of the texts' windows that are similar to an item.

        `texts` are the texts' len + 1 offsets in the array of word hashes.
        """
        sums, hashes, n_words = {}, {}, np.diff(texts)
        for size, known in self.known.items():
            hashes[size] = windows(words, size)
            at = np.searchsorted(known, hashes[size])
            at[at == len(known)] = 0
            sums[size] = np.concatenate([[0], np.cumsum(known[at] == hashes[size])])
        for length, (ids, items, prints, near) in self.lengths.items():
            size = min(length, SHINGLE)
            n = length - size + 1
            starts = np.flatnonzero(sums[size][n:] - sums[size][:-n] >= SIMILARITY * n)
            text = np.searchsorted(texts, starts, "right") - 1
            inside = starts + length <= texts[text + 1]
            laid = [(length, starts[inside], text[inside])]
            short = np.flatnonzero((n_words < length) & (n_words - size + 1 >= SIMILARITY * n))
            short = short[sums[size][texts[short + 1] - size + 1] - sums[size][texts[short]] >= SIMILARITY * n]
            laid += [(int(whole), texts[same], same) for whole in np.unique(n_words[short]) for same in [short[n_words[short] == whole]]]
            for width, begin, owner in ((w, s[at : at + 4096], t[at : at + 4096]) for w, s, t in laid for at in range(0, len(s), 4096)):
                shingles = hashes[size][begin[:, None] + np.arange(width - size + 1)]
                marks = _fingerprints(shingles)
                blocks = marks.view(np.uint8).reshape(-1, BLOCKS)
                close = np.zeros((len(begin), len(ids)), bool)
                for b in range(BLOCKS):
                    close |= near[b][blocks[:, b]]
                for window, item in zip(*np.nonzero(close)):
                    if int(marks[window] ^ prints[item]).bit_count() <= RADIUS:
                        similarity = _similarity(np.sort(shingles[window]), items[item])
                        if similarity >= SIMILARITY:
                            yield int(owner[window]), int(ids[item]), int(begin[window] - texts[owner[window]]), int(begin[window] - texts[owner[window]]) + width - 1, similarity


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted similarity of two sorted lists of shingles: the sum of lesser counts over the sum of greater ones."""
    values = np.union1d(a, b)
    count = [np.searchsorted(x, values, "right") - np.searchsorted(x, values, "left") for x in (a, b)]
    return float(np.minimum(*count).sum() / np.maximum(*count).sum())


def find_contamination(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The passages of texts that are similar to an evaluation item: one row per text and item with the most similar
    window, the first of equals, by its ``first_word`` and ``last_word`` (from 0) and ``similarity``.

    A text shorter than the item is compared as a whole. Words are compared without regard to the case of A-Z. Items of fewer than five words match as a whole; null or
    empty texts and items match nothing, and items without an id are left out. Repeated rows of texts give one result.
    """
    known = items.where(F.col(item).isNotNull() & F.col(item_text).isNotNull()).select(F.col(item).cast("long").alias("item"), F.col(item_text).alias("text"))
    passes = -(-known.count() // ITEMS_PER_PASS)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"key {kind}, {FOUND}")
    for i in range(passes):
        part = known.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i).toArrow()
        found = found.union(_scan(rows, part["item"].to_numpy(), part["text"].combine_chunks(), kind))
    best = found.groupBy("key", "item_id").agg(F.max_by(F.struct("first_word", "last_word", "similarity"), F.struct("similarity", -F.col("first_word"))).alias("best"))
    return best.select(F.col("key").alias(key), "item_id", "best.*")


def _scan(rows: DataFrame, ids: np.ndarray, texts: pa.Array, kind: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(ids, texts)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, end in slices(offsets):
                _, _, words, cuts = split_words(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first], lower=True)
                found = list(index.find(words, cuts))
                if found:
                    text, *columns = zip(*found)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.array(text) + first)), *map(pa.array, columns)], names=["key", "item_id", "first_word", "last_word", "similarity"])

    return rows.mapInArrow(run, f"key {kind}, {FOUND}")


def _shares_shingle(a: str, b: str) -> bool:
    """Whether two texts have five words in a row in common."""
    data = [np.frombuffer(text.encode(), np.uint8) for text in (a, b)]
    shingles = [_shingles(split_words(d, np.array([0, len(d)]), lower=True)[2]) for d in data]
    return bool(np.isin(*shingles).any())


def find_remains(docs: DataFrame, found: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The (key, item) rows of ``found`` of which the texts, cut since then, still hold five words in a row."""
    @F.pandas_udf("boolean")
    def shares(texts: pd.Series, passages: pd.Series) -> pd.Series:
        return pd.Series([_shares_shingle(a or "", b or "") for a, b in zip(texts, passages)], dtype=bool)

    texts = docs.select(key, F.col(text).alias("_text")).join(found.select(key, item), key)
    pairs = texts.join(items.select(F.col(item), F.col(item_text).alias("_item_text")), item)
    return pairs.where(shares("_text", "_item_text")).select(key, item).distinct()


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items and places, so that they can be left out."""
    return find_contamination(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
