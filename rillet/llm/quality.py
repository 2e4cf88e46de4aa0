"""Text quality by a factorisation machine over hashed words, structure statistics and text length.

The score of a text is w0 + sum(w_i x_i) + sum over pairs <v_i, v_j> x_i x_j through a sigmoid. The pair sum takes
linear time: half of |sum(v_i x_i)|^2 - sum(|v_i x_i|^2).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrays import slices, split_words, text_bytes

#: Hash buckets for words, and the rank of the pairwise interactions.
WORD_BUCKETS, RANK = 1 << 16, 8
#: Labelled texts the model learns from at most; the ones whose ids hash lowest.
TRAINING_TEXTS = 8_000
#: Score from which a text counts as good.
GOOD = 0.3

#: Byte classes whose share of a text is a feature.
_CLASSES = {"upper": (65, 91), "lower": (97, 123), "digit": (48, 58), "wide": (128, 256), "space": (32, 33), "line": (10, 11)}
_MARKS = {"stop": b".,", "clause": b";:?'\"()-", "shout": b"!", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~"}
_SHARES = np.zeros((256, len(_CLASSES) + len(_MARKS)), np.float32)
for _i, (_low, _high) in enumerate(_CLASSES.values()):
    _SHARES[_low:_high, _i] = 1
for _i, _bytes in enumerate(_MARKS.values()):
    _SHARES[list(_bytes), len(_CLASSES) + _i] = 1
#: The shares, then: text length, word length, share of distinct words, of words equal to the one before, of one-letter words.
STATISTICS = _SHARES.shape[1] + 5


class Features(NamedTuple):
    """Sparse features of texts: text t has buckets[cuts[t]:cuts[t + 1]] with as many values, and a row of statistics."""

    cuts: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    statistics: np.ndarray


class Machine(NamedTuple):
    """Weights; the statistics come after the word buckets, each scaled to mean 0 and deviation 1."""

    bias: float
    linear: np.ndarray
    pairs: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray


def features(data: np.ndarray, offsets: np.ndarray) -> Features:
    """Features of texts given as bytes and len + 1 offsets; words have Euclidean length 1 in each text."""
    starts, ends, words, texts = split_words(data, offsets)
    n, n_words, n_bytes = len(offsets) - 1, np.diff(texts), np.diff(offsets)
    owner = np.repeat(np.arange(n), n_words)
    key, counts = np.unique(owner * WORD_BUCKETS + (words >> np.uint64(48)).astype(np.int64), return_counts=True)
    cuts = np.searchsorted(key, np.arange(n + 1) * WORD_BUCKETS)
    values = np.log1p(counts).astype(np.float32)
    length = np.sqrt(np.bincount(key // WORD_BUCKETS, values**2, n))
    values /= length[key // WORD_BUCKETS]

    statistics = np.zeros((n, STATISTICS), np.float32)
    histogram = np.bincount(np.repeat(np.arange(n), n_bytes) * 256 + data, minlength=n * 256).reshape(n, 256)
    some = np.maximum(n_words, 1)
    statistics[:, :-5] = np.sqrt(histogram @ _SHARES / np.maximum(n_bytes, 1)[:, None])
    repeats = np.zeros(len(words), bool)
    repeats[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    letters = n_bytes - histogram[:, [9, 10, 11, 12, 13, 32]].sum(1)
    singles = np.bincount(owner, ends - starts == 1, n)
    for i, column in enumerate((np.log1p(n_bytes), letters / some, np.diff(cuts) / np.sqrt(some), np.sqrt(np.bincount(owner, repeats, n) / some), np.sqrt(singles / some))):
        statistics[:, i - 5] = column
    return Features(cuts, key % WORD_BUCKETS, values, statistics)


def _sums(rows: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows; texts may have none."""
    out = np.zeros((len(cuts) - 1, *rows.shape[1:]), np.float32)
    full = np.diff(cuts) > 0
    if full.any():
        out[full] = np.add.reduceat(rows, cuts[:-1][full], axis=0)
    return out


def _raw_scores(model: Machine, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores before the sigmoid, sum(v_i x_i) of each text, and the scaled statistics."""
    scaled = np.clip((x.statistics - model.mean) / model.deviation, -6, 6)
    weighted = model.pairs[x.buckets] * x.values[:, None]
    tail, own = model.pairs[WORD_BUCKETS:], model.linear[WORD_BUCKETS:]
    total = _sums(weighted, x.cuts) + scaled @ tail
    squares = _sums((weighted**2).sum(1), x.cuts) + scaled**2 @ (tail**2).sum(1)
    linear = _sums(model.linear[x.buckets] * x.values, x.cuts) + scaled @ own
    return model.bias + linear + ((total**2).sum(1) - squares) / 2, total, scaled


def score(model: Machine, x: Features) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_raw_scores(model, x)[0].astype(float), -30, 30)))


def _take(x: Features, rows: np.ndarray) -> Features:
    size = np.diff(x.cuts)[rows]
    cuts = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(x.cuts[rows] - cuts[:-1], size) + np.arange(cuts[-1])
    return Features(cuts, x.buckets[at], x.values[at], x.statistics[rows])


def fit(x: Features, good: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.05, decay: float = 1e-4) -> Machine:
    """Learn by AdaGrad on the logistic loss; without both labels every score is the share of good texts."""
    random = np.random.default_rng(7)
    size = WORD_BUCKETS + STATISTICS
    share = (good.sum() + 0.5) / (len(good) + 1)
    mean = x.statistics.mean(0) if len(good) else np.zeros(STATISTICS)
    deviation = x.statistics.std(0) + 1e-3 if len(good) else np.ones(STATISTICS)
    linear, pairs = np.zeros(size, np.float32), np.zeros((size, RANK), np.float32)
    bias, seen = float(np.log(share / (1 - share))), 1e-6
    if 0 < good.sum() < len(good):
        pairs = random.normal(0, 0.02, (size, RANK)).astype(np.float32)
        linear_seen, pairs_seen = np.full(size, 1e-6, np.float32), np.full((size, RANK), 1e-6, np.float32)
        for _ in range(epochs):
            order = random.permutation(len(good))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                part = _take(x, rows)
                raw, total, scaled = _raw_scores(Machine(bias, linear, pairs, mean, deviation), part)
                error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - good[rows]) / len(rows)).astype(np.float32)
                owner = np.repeat(np.arange(len(rows)), np.diff(part.cuts))
                buckets, which = np.unique(part.buckets, return_inverse=True)
                slope = error[owner] * part.values
                own = pairs[part.buckets]
                steps = np.concatenate([np.bincount(which, slope, len(buckets)), error @ scaled])
                pull = slope[:, None] * (total[owner] - own * part.values[:, None])
                pair_steps = np.concatenate([
                    np.stack([np.bincount(which, pull[:, f], len(buckets)) for f in range(RANK)], 1),
                    (error[:, None] * scaled).T @ total - (error @ scaled**2)[:, None] * pairs[WORD_BUCKETS:]])
                touched = np.concatenate([buckets, np.arange(WORD_BUCKETS, size)])
                steps, pair_steps = steps + decay * linear[touched], pair_steps + decay * pairs[touched]
                linear_seen[touched] += steps**2
                pairs_seen[touched] += pair_steps**2
                linear[touched] -= rate * steps / np.sqrt(linear_seen[touched])
                pairs[touched] -= rate / 4 * pair_steps / np.sqrt(pairs_seen[touched])
                seen += error.sum() ** 2
                bias -= rate * error.sum() / seen**0.5
    return Machine(float(bias), linear, pairs, mean.astype(np.float32), deviation.astype(np.float32))


def train_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality") -> Machine:
    """Fit the machine to labelled texts, at most TRAINING_TEXTS of them.

    Null ids, labels and texts take no part; an id labelled more than once counts by its highest label.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("label"))
    chosen = known.orderBy(F.xxhash64(key), key).limit(TRAINING_TEXTS)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, end in slices(offsets):
                x = features(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.ListArray.from_arrays(x.cuts.astype(np.int32), x.buckets.astype(np.int32)),
                     pa.ListArray.from_arrays(x.cuts.astype(np.int32), x.values), pa.array(list(x.statistics))],
                    names=["label", "buckets", "values", "statistics"])

    texts = docs.where(F.col(text).isNotNull()).select(key, text)
    rows = texts.join(F.broadcast(chosen), key).select(F.col("label").cast("int"), text)
    found = rows.mapInArrow(describe, "label int, buckets array<int>, values array<float>, statistics array<float>").toArrow().combine_chunks()
    flat = {c: found[c].combine_chunks() for c in found.column_names}
    cuts = np.concatenate([[0], np.cumsum(flat["buckets"].value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    x = Features(cuts, flat["buckets"].flatten().to_numpy(), flat["values"].flatten().to_numpy(), flat["statistics"].flatten().to_numpy().reshape(-1, STATISTICS))
    return fit(x, flat["label"].to_numpy(zero_copy_only=False) > 0)


def score_quality(docs: DataFrame, model: Machine, text: str = "text", score_column: str = "score") -> DataFrame:
    """Add the probability that a text is good; null and empty texts are scored by their statistics alone.

    All columns and repeated rows stay; a column already named like the score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by WORD_BUCKETS and RANK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(text))
            parts = [score(shared.value, features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])) for a, b in slices(offsets)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *parts]))], names=[*batch.schema.names, score_column])

    rows = docs.drop(score_column)
    return rows.mapInArrow(run, rows.select("*", F.lit(0.0).alias(score_column)).schema)


def is_held_out(key: str = "doc_id"):
    """A fixed fifth of the ids, never learnt from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~is_held_out())
    scored = score_quality(docs, train_quality(docs, labels))
    return scored.select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
