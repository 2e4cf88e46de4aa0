"""Group near-duplicate texts: MinHash bands propose, odd sketches estimate, full shingle sets decide.

Texts with equal shingle sets are one from the start. Texts that share a band of MinHash values are candidates;
linked through their bands they form clusters, and only within a cluster are texts compared. An odd sketch folds a
text's MinHash values into a bitmap of parities: the bits in which two sketches differ tell how many values do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrays import mix, powers, slices, split_words, text_bytes, whole_windows, windows
from rillet.llm.components import connected_components, saved

SHINGLE_WORDS = 5
#: MinHash values of a text, and the greatest chance that two texts to be linked share no band of them.
VALUES, MISSED = 150, 7.5e-6
SKETCH_BITS = 512
#: Shingles compared in one task. A larger cluster is cut into blocks that meet in pairs.
BLOCK_SHINGLES = 1_500_000

_MULTIPLIERS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
SIGNED = "key {kind}, n_shingles long, set_print binary, bands array<long>, sketch binary"


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted, and the texts' len + 1 offsets; shorter texts are one shingle."""
    _, _, words, texts = split_words(data, offsets, lower=True)
    n_words = np.diff(texts)
    starts = np.flatnonzero(whole_windows(texts, SHINGLE_WORDS))
    shingles, owner = [windows(words, SHINGLE_WORDS)[starts]], [np.searchsorted(texts, starts, "right") - 1]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(n_words == size)
        shingles.append(windows(words, size)[texts[short]] if len(short) else np.zeros(0, np.uint64))
        owner.append(short)
    shingles, owner = np.concatenate(shingles), np.concatenate(owner)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(texts)))


def band_rows(percent: int) -> int:
    """The most values a band can have so that texts with this percentage of common shingles share one."""
    rows = [n for n in range(1, VALUES + 1) if (1 - (percent / 100) ** n) ** (VALUES // n) <= MISSED]
    if not rows or percent > 100:
        raise ValueError(f"texts can't be linked from {percent} percent of common shingles: 8 to 100 are possible")
    return max(rows)


def least_estimate(percent: int) -> float:
    """Pairs of a lower estimate aren't compared. It lies five standard deviations below the least link."""
    share = percent / 100
    return share - 5 * (share * (1 - share) / VALUES) ** 0.5 - 0.02


def _sign(shingles: np.ndarray, cuts: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, hashes of bands of `rows` values and odd sketch of each set; the sets aren't empty."""
    starts = cuts[:-1]
    prints = np.stack([np.add.reduceat(shingles, starts), np.add.reduceat(mix(shingles ^ _MULTIPLIERS[0]), starts)], 1)
    values = np.empty((len(starts), VALUES), np.uint64)
    for i, m in enumerate(_MULTIPLIERS):
        values[:, i] = np.minimum.reduceat(shingles * m, starts)
    number = np.arange(VALUES // rows, dtype=np.uint64)
    banded = values[:, : len(number) * rows].reshape(-1, len(number), rows)
    bands = mix((mix(banded) * powers("base", rows + 1)[1:]).sum(2, dtype=np.uint64) + number)
    bit = (mix(values + _MULTIPLIERS) % np.uint64(SKETCH_BITS)).astype(np.int64)
    parity = np.bincount((np.arange(len(starts))[:, None] * SKETCH_BITS + bit).ravel(), minlength=len(starts) * SKETCH_BITS) % 2
    return prints, bands, np.packbits(parity.astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)


def _signatures(rows: DataFrame, band: int) -> DataFrame:
    """Signature of every (key, text) row, with bands of `band` values; without words the set is empty and the rest null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, end in slices(offsets):
                shingles, cuts = shingle_sets(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
                size = np.diff(cuts)
                full = np.flatnonzero(size)
                columns = [pa.nulls(end - first, pa.binary()), pa.nulls(end - first, pa.list_(pa.int64())), pa.nulls(end - first, pa.binary())]
                if len(full):
                    prints, bands, sketches = _sign(shingles, cuts[np.append(full, len(size))], band)
                    at = np.zeros(len(size), np.int64)
                    at[full] = np.arange(len(full))
                    at = pa.array(at, mask=size == 0)
                    columns = [pa.array([x.tobytes() for x in prints], pa.binary()).take(at), pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())).take(at), pa.array([x.tobytes() for x in sketches], pa.binary()).take(at)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(size), *columns], names=["key", "n_shingles", "set_print", "bands", "sketch"])

    return rows.mapInArrow(run, SIGNED.format(kind=rows.schema["key"].dataType.simpleString()))


def estimate(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one sketch to others, from the number of differing bits."""
    differ = np.bitwise_count(sketch ^ others).sum(1, dtype=np.int64)
    return 1 + SKETCH_BITS / (4 * VALUES) * np.log(np.maximum(1 - 2 * differ / SKETCH_BITS, 1e-9))


def link_texts(shingles: np.ndarray, cuts: np.ndarray, sketches: np.ndarray, block: np.ndarray, across: bool, percent: int) -> list[tuple[int, int]]:
    """Links from `percent` of common shingles that connect the texts just as all such links do; with `across`, only links between two blocks."""
    _, shingles = np.unique(shingles, return_inverse=True)
    size = np.diff(cuts)
    group, links, least = np.arange(len(size)), [], least_estimate(percent)
    marked = np.zeros(len(shingles) + 1, bool)
    for i in range(len(size) - 1):
        likely = (group[i + 1 :] != group[i]) & (100 * np.minimum(size[i + 1 :], size[i]) >= percent * np.maximum(size[i + 1 :], size[i]))
        if across:
            likely &= block[i + 1 :] != block[i]
        others = i + 1 + np.flatnonzero(likely)
        others = others[estimate(sketches[i], sketches[others]) >= least]
        if not len(others):
            continue
        marked[shingles[cuts[i] : cuts[i + 1]]] = True
        ends = np.cumsum(size[others])
        at = np.repeat(cuts[others] - ends + size[others], size[others]) + np.arange(ends[-1])
        common = np.add.reduceat(marked[shingles[at]], ends - size[others], dtype=np.int64)
        marked[shingles[cuts[i] : cuts[i + 1]]] = False
        for j in others[100 * common >= percent * (size[i] + size[others] - common)]:
            if group[i] != group[j]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _link_cluster_texts(members: DataFrame, kind: str, percent: int) -> DataFrame:
    """Links (a, b) between the texts of each cluster; a task gets some small clusters or a pair of blocks."""
    def run(task: pa.Table) -> pa.Table:
        task = task.sort_by([("cluster", "ascending"), ("key", "ascending")]).combine_chunks()
        data, offsets = text_bytes(task["text"].combine_chunks())
        parts = [shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in slices(offsets)]
        shingles = np.concatenate([s for s, _ in parts])
        cuts = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(c) for _, c in parts]))])
        sketches = np.frombuffer(b"".join(task["sketch"].to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)
        cluster, block = task["cluster"].combine_chunks().dictionary_encode().indices.to_numpy(), task["block"].to_numpy()
        across = task["across"][0].as_py()
        ends = np.append(np.flatnonzero(np.diff(cluster, prepend=-1)), len(cluster))
        links = [(a + i, a + j) for a, b in zip(ends[:-1], ends[1:])
                 for i, j in link_texts(shingles[cuts[a] : cuts[b]], cuts[a : b + 1] - cuts[a], sketches[a:b], block[a:b], across, percent)]
        first, second = (pa.array([x[i] for x in links], pa.int64()) for i in (0, 1))
        return pa.table({"a": task["key"].take(first), "b": task["key"].take(second)})

    return members.groupBy("task").applyInArrow(run, f"a {kind}, b {kind}")


def group_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = 85) -> DataFrame:
    """One row per text: the key, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked if they share at least `percent` percent of the distinct shingles of both: runs of five words,
    or the whole text if it has fewer; the case of A-Z doesn't matter. The component is the smallest key that links
    reach, and the text with that key is kept. A null text or one without words is linked with nothing. Repeated
    rows stay, each in the same component; rows with equal keys are taken for copies. A row with a null key is kept only where its component has no key.
    Other columns are dropped.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    signed = saved(_signatures(rows, band_rows(percent)))
    distinct = saved(signed.where("set_print IS NOT NULL").groupBy("set_print").agg(F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")).where("key IS NOT NULL"))

    banded = distinct.select("key", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("key").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    clusters = connected_components(banded.join(leaders, "band").select(F.col("key").alias("a"), F.col("leader").alias("b")))
    clusters = clusters.union(clusters.select("component", "component").distinct()).toDF("key", "cluster")

    members = saved(distinct.join(clusters, "key").select("key", "cluster", "n_shingles", "sketch"))
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    bins = max(1, total // BLOCK_SHINGLES * 4)
    sizes = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = members.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    alone = F.col("blocks") == 1
    task = F.when(alone, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")))
    placed = placed.select("key", "cluster", "sketch", "block", task.alias("task"), (F.col("block") != F.col("other")).alias("across"))
    links = _link_cluster_texts(placed.join(rows, "key"), kind, percent)

    found = connected_components(links)
    sets = distinct.select("set_print", "key").join(found, distinct["key"] == found["id"], "left").select("set_print", F.coalesce("component", "key").alias("component"))
    grouped = signed.select("key", "n_shingles", "set_print").join(sets, "set_print", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("key")).otherwise(F.col("component"))
    return grouped.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document, and which document stands for it."""
    return group_near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), percent=85)
