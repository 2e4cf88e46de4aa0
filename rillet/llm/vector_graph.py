"""Approximate nearest neighbours by pruned directed graphs, one per shard of the vectors.

A greedy search proposes neighbours for each vector. Of these, robust pruning keeps the nearest and drops every one
that lies much nearer to a kept one than to the vector, so the edges stay diverse. Queries run a beam search on every
shard's graph, and the shards' findings are merged by exact distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Distinct vectors of a graph, and queries that a task runs on it. Sizes vary a little around these.
SHARD_VECTORS, BLOCK_QUERIES = 8_000, 20_000
#: Edges of a vector, beam width of building and of querying, and the factor by which pruning is relaxed.
DEGREE, BUILD_BEAM, QUERY_BEAM, RELAXED = 32, 32, 160, 1.2
#: Vectors expanded in one step of a search, entry points, and vectors inserted together.
STEP, ENTRIES, BATCH = 4, 16, 512
#: Proposals that pruning looks at.
PROPOSALS = 64


def _distances(vectors: np.ndarray, squares: np.ndarray, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distances of each point to the vectors in its row of ids; negative ids are infinitely far."""
    near = squares[ids] - 2 * np.matmul(vectors[ids], points[:, :, None])[:, :, 0] + (points**2).sum(1)[:, None]
    return np.where(ids < 0, np.float32(np.inf), near)


def _nearest(ids: np.ndarray, distances: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's n nearest distinct ids, nearest first, padded by -1."""
    order = np.argsort(ids, 1, kind="stable")
    ids, distances = np.take_along_axis(ids, order, 1), np.take_along_axis(distances, order, 1)
    distances[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf
    order = np.argsort(distances, 1, kind="stable")[:, :n]
    ids, distances = np.take_along_axis(ids, order, 1), np.take_along_axis(distances, order, 1)
    return np.where(np.isinf(distances), -1, ids), distances


class Graph:
    """A graph over vectors of one length, each with DEGREE edges or as many as there are others."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None):
        self.vectors, self.squares = vectors, (vectors**2).sum(1)
        centre = ((vectors - vectors.mean(0)) ** 2).sum(1).argmin() if len(vectors) else 0
        random = np.random.default_rng(5)
        self.entries = np.unique(np.append(random.integers(0, len(vectors), ENTRIES), centre))
        self.edges = edges
        if edges is None:
            self.edges = random.integers(0, len(vectors), (len(vectors), DEGREE))
            order = random.permutation(len(vectors))
            for at in range(0, len(order), BATCH):
                self._insert(order[at : at + BATCH])

    def search(self, points: np.ndarray, width: int) -> np.ndarray:
        """Ids of the `width` vectors nearest to each point that a greedy beam search finds, nearest first."""
        ids = np.broadcast_to(self.entries, (len(points), len(self.entries)))
        ids, distances = _nearest(ids, _distances(self.vectors, self.squares, points, ids), width)
        expanded = np.zeros(ids.shape, bool)
        result = np.full((len(points), width), -1, np.int64)
        active = np.arange(len(points))
        while len(active):
            open_ = np.where(expanded | (ids < 0), np.float32(np.inf), distances)
            chosen = np.argsort(open_, 1, kind="stable")[:, :STEP]
            some = ~np.isinf(np.take_along_axis(open_, chosen, 1))
            done = ~some.any(1)
            if done.any():
                result[active[done], : ids.shape[1]] = ids[done]
                active, ids, distances, expanded, chosen, some = (x[~done] for x in (active, ids, distances, expanded, chosen, some))
                if not len(active):
                    break
            np.put_along_axis(expanded, chosen, np.take_along_axis(expanded, chosen, 1) | some, 1)
            fresh = np.where(some[:, :, None], self.edges[np.take_along_axis(ids, chosen, 1)], -1).reshape(len(active), -1)
            # An id and whether it was expanded travel as one number; the expanded one of two equals comes first.
            tagged = np.concatenate([np.where(ids < 0, -1, 2 * ids + ~expanded), np.where(fresh < 0, -1, 2 * fresh + 1)], 1)
            distances = np.concatenate([distances, _distances(self.vectors, self.squares, points[active], fresh)], 1)
            order = np.argsort(tagged, 1)
            tagged, distances = np.take_along_axis(tagged, order, 1), np.take_along_axis(distances, order, 1)
            distances[:, 1:][tagged[:, 1:] >> 1 == tagged[:, :-1] >> 1] = np.inf
            order = np.argsort(distances, 1)[:, :width]
            tagged, distances = np.take_along_axis(tagged, order, 1), np.take_along_axis(distances, order, 1)
            ids, expanded = np.where(np.isinf(distances), -1, tagged >> 1), tagged & 1 == 0
        return result

    def _prune(self, nodes: np.ndarray, proposals: np.ndarray) -> None:
        """Set the nodes' edges: the nearest proposal that no kept one shields, again and again, then the nearest others."""
        proposals = np.where(proposals == nodes[:, None], -1, proposals)
        ids, distances = _nearest(proposals, _distances(self.vectors, self.squares, self.vectors[nodes], proposals), PROPOSALS)
        rows = self.vectors[ids]
        between = self.squares[ids][:, :, None] + self.squares[ids][:, None] - 2 * np.matmul(rows, rows.transpose(0, 2, 1))
        free, kept, count = ids >= 0, np.zeros(ids.shape, bool), np.zeros(len(nodes), int)
        for i in range(ids.shape[1]):
            take = free[:, i] & (count < DEGREE)
            kept[:, i] = take
            count += take
            free &= ~(take[:, None] & (RELAXED**2 * between[:, i] <= distances))
        order = np.argsort(np.where(kept, 0, np.where(ids >= 0, 1, 2)), 1, kind="stable")[:, :DEGREE]
        edges = np.take_along_axis(ids, order, 1)
        self.edges[nodes] = -1
        self.edges[nodes, : edges.shape[1]] = edges

    def _insert(self, nodes: np.ndarray) -> None:
        """Choose the nodes' edges among what a search finds, then offer each chosen vector an edge back."""
        self._prune(nodes, np.concatenate([self.search(self.vectors[nodes], BUILD_BEAM), self.edges[nodes]], 1))
        source, target = np.repeat(nodes, DEGREE), self.edges[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        offered, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        back = np.full((len(offered), PROPOSALS), -1)
        inside = place < PROPOSALS
        back[np.repeat(np.arange(len(offered)), count)[inside], place[inside]] = source[inside]
        for at in range(0, len(offered), BATCH):
            some = offered[at : at + BATCH]
            self._prune(some, np.concatenate([back[at : at + BATCH], self.edges[some]], 1))


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(real & F.exists(vector, lambda x: x != 0), F.lit(False))


def _shard(number: Column) -> Column:
    """A shard of the vectors of one length, as one number."""
    return F.size("vector").cast("long") * (1 << 32) + number


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(kind)
    return flat.reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k nearest other vectors found for each row that ``is_query`` selects: ``query_id``, ``rank`` from 1, the
    neighbour's key and ``score``, its Euclidean distance in double precision.

    Ties go to the smaller key; with fewer than k others all are returned. Rows without a key and vectors that are
    null, empty, zero or hold null or non-finite components take no part, and vectors of unequal length don't meet.
    Equal vectors are one point of the graph with its k + 1 smallest keys, as no query can need more of them. Repeated
    query rows give one result; other columns are dropped.
    """
    rows = vectors.where(F.col(key).isNotNull() & _usable(F.col(vector)))
    rows = rows.select(F.col(key).cast("long").alias("id"), F.transform(vector, lambda x: x.cast("double")).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).distinct()
    equal = Window.partitionBy("vector").orderBy("id")
    points = rows.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1).groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    n_points, n_queries = rows.agg(F.approx_count_distinct("vector"), F.count_if("asks")).first()
    shards, blocks = max(1, round(n_points / SHARD_VECTORS)), max(1, -(-n_queries // BLOCK_QUERIES))
    shard = _shard(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))

    def build(part: pa.Table) -> pa.Table:
        edges = Graph(_matrix(part["vector"], np.float32)).edges
        return pa.table({"shard": part["shard"], "ids": part["ids"].cast(pa.list_(pa.int64())), "vector": part["vector"].cast(pa.list_(pa.float64())),
                         "node": pa.array(np.arange(len(edges), dtype=np.int32)), "edges": pa.array(list(edges.astype(np.int32)))})

    def search(nodes: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(nodes) and len(queries):
            nodes = nodes.sort_by("node")
            exact, ids = _matrix(nodes["vector"], float), nodes["ids"].to_pylist()
            graph = Graph(exact.astype(np.float32), _matrix(nodes["edges"], np.int64))
            asked, points = queries["id"].to_numpy(), _matrix(queries["vector"], float)
            for at in range(0, len(asked), BATCH):
                beams = graph.search(points[at : at + BATCH].astype(np.float32), QUERY_BEAM)
                for query, point, beam in zip(asked[at : at + BATCH], points[at : at + BATCH], beams):
                    beam = beam[beam >= 0]
                    scores = np.sqrt(((exact[beam] - point) ** 2).sum(1))
                    near = np.argsort(scores, kind="stable")
                    near = near[scores[near] <= scores[near[min(k, len(near) - 1)]]]
                    others = sorted((float(scores[i]), other) for i in near for other in ids[beam[i]] if other != query)
                    found += [(int(query), other, score) for score, other in others[:k]]
        query, other, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), key: pa.array(other, pa.int64()), "score": pa.array(score, pa.float64())})

    graphs = points.select(shard.alias("shard"), "ids", "vector").groupBy("shard").applyInArrow(build, "shard long, ids array<long>, vector array<double>, node int, edges array<int>")
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = rows.where("asks").select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("number"))
    queries = queries.select(_shard(F.col("number")).alias("shard"), "block", "id", "vector")
    found = graphs.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(search, f"query_id long, `{key}` long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", key)
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", key, "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, to review what an embedding model takes for similar."""
    return nearest_neighbours(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
