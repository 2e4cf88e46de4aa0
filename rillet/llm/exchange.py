"""Ask across all texts where else a fingerprint occurs, without moving texts or listing a common one's places.

Texts are spread over buckets of bounded size. A bucket sends each distinct fingerprint once, sorted and cut into
ranges; whoever holds a range answers with one bit per fingerprint. A fingerprint that every text has therefore
costs one entry per bucket, however often it occurs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.arrays import text_bytes

#: Text bytes of a bucket. A bucket fits in memory many times over.
BUCKET_BYTES = 4 << 20
#: Buckets whose fingerprints one range would hold on average. Every bucket sends a row to every range, so fewer ranges
#: mean fewer and longer rows; a range has to fit in a task's memory.
RANGE_BUCKETS = 8
ASKED = "bucket int, part int, prints binary"
ANSWERED = "kind string, bucket int, part int, answer binary"


def spread(docs: DataFrame, text: str, range_buckets: int = RANGE_BUCKETS) -> tuple[DataFrame, int]:
    """The rows with a `bucket` column, and the number of fingerprint ranges, a power of two.

    Repeated ids, or a null id, don't crowd a bucket: all columns decide on it.
    """
    size = docs.agg(F.sum(F.octet_length(f"`{text}`"))).first()[0] or 0
    buckets = max(1, math.ceil(size / BUCKET_BYTES))
    number = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns)), F.lit(buckets)).cast("int")
    return docs.select(number.alias("bucket"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")), 1 << math.ceil(math.log2(math.ceil(buckets / range_buckets)))


def texts_of(bucket: pa.Table, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a bucket's texts and their len + 1 offsets."""
    return text_bytes(bucket["row"].combine_chunks().field(text))


def with_columns(bucket: pa.Table, **columns: pa.Array) -> pa.Table:
    """The bucket's rows with these columns set, in the order of the rows' fields and then of the new ones."""
    rows = bucket["row"].combine_chunks()
    return pa.table({f.name: rows.field(f.name) for f in rows.type} | columns)


def packed(values: np.ndarray) -> bytes:
    """The bytes of 64-bit values, the highest bytes of all first; sorted or small values then compress well."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def ranges(prints: np.ndarray, parts: int) -> np.ndarray:
    """Where each of `parts` equal ranges of 64-bit values begins in the sorted fingerprints, with their number last."""
    if parts == 1:
        return np.array([0, len(prints)])
    return np.concatenate([np.searchsorted(prints, np.arange(parts, dtype=np.uint64) << np.uint64(65 - parts.bit_length())), [len(prints)]])


def ask_elsewhere(buckets: DataFrame, describe: Callable[[pa.Table], np.ndarray], parts: int, kind: str) -> DataFrame:
    """For each bucket and range, one bit per fingerprint: whether another bucket has it too.

    ``describe`` returns a bucket's distinct fingerprints, sorted.
    """
    def send(bucket: pa.Table) -> pa.Table:
        prints = describe(bucket)
        cuts = ranges(prints, parts)
        full = np.flatnonzero(np.diff(cuts))
        return pa.table({"bucket": pa.array(np.full(len(full), bucket["bucket"][0].as_py(), np.int32)), "part": pa.array(full.astype(np.int32)),
                         "prints": pa.array([packed(prints[cuts[p] : cuts[p + 1]]) for p in full], pa.binary())})

    def answer(part: pa.Table) -> pa.Table:
        runs = [unpacked(x.as_buffer()) for x in part["prints"]]
        merged = np.concatenate(runs)
        order = np.argsort(merged, kind="stable")
        same = merged[order[1:]] == merged[order[:-1]]
        shared = np.zeros(len(merged), bool)
        shared[order[1:]] |= same
        shared[order[:-1]] |= same
        cuts = np.cumsum([0, *map(len, runs)])
        return pa.table({"kind": pa.array([kind] * len(runs)), "bucket": part["bucket"], "part": part["part"],
                         "answer": pa.array([np.packbits(shared[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

    return buckets.groupBy("bucket").applyInArrow(send, ASKED).groupBy("part").applyInArrow(answer, ANSWERED)


def answers(replies: pa.Table, kind: str, prints: np.ndarray, parts: int) -> np.ndarray:
    """The bits that came back for a bucket's sorted fingerprints."""
    found = np.zeros(len(prints), bool)
    cuts = ranges(prints, parts)
    for reply in replies.to_pylist():
        if reply["kind"] == kind:
            first, end = cuts[reply["part"]], cuts[reply["part"] + 1]
            found[first:end] = np.unpackbits(np.frombuffer(reply["answer"], np.uint8), count=end - first)
    return found
