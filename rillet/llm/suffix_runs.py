"""Remove long strings that an earlier document has, by a distributed merge sort of suffixes.

Every 50-byte string holds an anchor, its 24-byte part of lowest hash, so equal strings have equal anchors. Only
anchors that occur more than once can lie in a repeated string. Buckets of documents sort the suffixes that begin
at such anchors, each with the bytes before the anchor that matter, and exchange them as front-coded runs. A loser
tree combines the runs and never compares a prefix again that it knows to be shared. Suffixes with a common anchor
then stand together, and the strings around it can be compared.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrays import SLICE_BYTES, mix, powers, whole_windows, windows
from rillet.llm.exchange import ANSWERED, answers, ask_elsewhere, packed, spread, texts_of, unpacked, with_columns

#: Bytes of a string that counts as repeated, of an anchor, and the most bytes of such a string before its anchor.
STRING, ANCHOR = 50, 24
BEFORE = STRING - ANCHOR
#: A suffix entry: the bytes from the anchor on, the bytes before it, and how many there are of each.
ENTRY = STRING + BEFORE + 2
RUNS = "bucket int, part int, shared binary, tails binary, owners binary"
_POSITION = np.uint64((1 << 24) - 1)


class Stretches(NamedTuple):
    """Runs of strings with a common anchor: first and last start, the anchor's place and its fingerprint."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    prints: np.ndarray


def stretches(data: np.ndarray, offsets: np.ndarray) -> Stretches:
    """All strings of the texts, by anchor; of equal anchors in a string the leftmost counts."""
    whole, found = whole_windows(offsets, STRING), []
    for low in range(0, max(1, len(data) - STRING + 1), SLICE_BYTES):
        part = data[low : low + SLICE_BYTES + STRING - 1]
        if len(part) < STRING:
            break
        prints = windows(part.astype(np.uint64) + np.uint64(1), ANCHOR)
        least, length = prints & ~_POSITION | np.arange(len(prints), dtype=np.uint64), 1
        while 2 * length <= BEFORE + 1:
            least, length = np.minimum(least[:-length], least[length:]), 2 * length
        if rest := BEFORE + 1 - length:
            least = np.minimum(least[:-rest], least[rest:])
        anchor = np.where(whole[low : low + len(least)], (least & _POSITION).astype(np.int64), -1)
        first = np.flatnonzero(np.diff(anchor, prepend=-2))
        last = np.append(first[1:], len(anchor)) - 1
        real = anchor[first] >= 0
        first, last = first[real], last[real]
        found.append((first + low, last + low, anchor[first] + low, mix(prints[anchor[first]])))  # lowest hashes are small: spread them again
    if not found:
        return Stretches(*[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64))
    first, last, anchor, prints = (np.concatenate(x) for x in zip(*found))
    # A stretch cut by a slice is one again: the same texts in another order must give the same stretches.
    begins = np.flatnonzero(np.diff(anchor, prepend=-1))
    return Stretches(first[begins], last[np.append(begins[1:], len(anchor)) - 1] if len(begins) else last, anchor[begins], prints[begins])


def _entries(data: np.ndarray, s: Stretches) -> np.ndarray:
    """The suffix entry of each stretch as a row of bytes; equal stretches have equal rows."""
    padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(STRING, np.uint8)])
    around = np.lib.stride_tricks.sliding_window_view(padded, BEFORE + STRING)[s.anchor]
    after, before = s.last + STRING - s.anchor, s.anchor - s.first
    rows = np.empty((len(around), ENTRY), np.uint8)
    rows[:, :STRING] = around[:, BEFORE:] * (np.arange(STRING) < after[:, None])
    rows[:, STRING:-2] = around[:, :BEFORE] * (np.arange(BEFORE) >= BEFORE - before[:, None])
    rows[:, -2], rows[:, -1] = after, before + 1
    return rows


def _entry_prints(rows: np.ndarray) -> np.ndarray:
    words = np.zeros((len(rows), -(-ENTRY // 8) * 8), np.uint8)
    words[:, :ENTRY] = rows
    return mix((mix(words.view(np.uint64) + powers("base", words.shape[1] // 8)) * powers("base", words.shape[1] // 8)).sum(1, dtype=np.uint64))


def _owners(bucket: pa.Table, key: str, offsets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The id of the text at each byte, as unsigned numbers in the order of ids; a null id comes after all others."""
    ids = bucket["row"].combine_chunks().field(key).cast(pa.int64())
    order = ids.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64) ^ np.uint64(1 << 63)
    order = np.where(ids.is_null().to_numpy(zero_copy_only=False), np.uint64(2**64 - 1), order)
    return order[np.searchsorted(offsets, at, "right") - 1]


def _shared(s: Stretches, replies: pa.Table, parts: int) -> Stretches:
    """The stretches whose anchor occurs more than once."""
    prints, which, counts = np.unique(s.prints, return_inverse=True, return_counts=True)
    keep = (answers(replies, "anchor", prints, parts) | (counts > 1))[which]
    return Stretches(*(x[keep] for x in s))


def front_coded(rows: np.ndarray) -> tuple[np.ndarray, bytes]:
    """How many bytes each sorted row shares with the one before, and all other bytes."""
    shared = np.zeros(len(rows), np.uint8)
    if len(rows) > 1:
        differ = rows[1:] != rows[:-1]
        shared[1:] = np.where(differ.any(1), differ.argmax(1), ENTRY)
    return shared, rows[np.arange(ENTRY) >= shared[:, None]].tobytes()


def plain_rows(shared: np.ndarray, tails: bytes) -> np.ndarray:
    """The rows of a front-coded run."""
    rows = np.zeros((len(shared), ENTRY), np.uint8)
    rows[np.arange(ENTRY) >= shared[:, None]] = np.frombuffer(tails, np.uint8)
    number = np.arange(len(shared))
    for column in range(ENTRY):
        rows[:, column] = rows[np.maximum.accumulate(np.where(shared <= column, number, 0)), column]
    return rows


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of equally long strings by a loser tree.

    A run is its strings and the length each shares with the one before. Returns the places of the strings in the
    joined runs in sorted order, and the length each shares with the one before it there. Every candidate carries
    the length it shares with the last winner: the longer one is the smaller string, and only equal ones are compared,
    from that length on.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    starts = np.cumsum([0, *(len(strings) for strings, _ in runs)]).tolist()
    total = starts[-1]
    place, prefix = np.empty(total, np.int64), np.empty(total, np.int16)
    size = len(runs[0][0][0]) if total else 0
    heads: list[bytes | None] = [strings[0] if strings else None for strings, _ in runs] + [None] * (leaves - len(runs))
    known, at = [0] * leaves, [0] * leaves
    losers = [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        x, y = heads[a], heads[b]
        if y is None:
            return a, b
        if x is None:
            return b, a
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        low = known[a]
        differ = int.from_bytes(x[low:]) ^ int.from_bytes(y[low:])
        alike = size - (differ.bit_length() + 7) // 8
        if x <= y:
            known[b] = alike
            return a, b
        known[a] = alike
        return b, a

    winners = [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1]
    for i in range(total):
        row = at[winner]
        place[i], prefix[i] = starts[winner] + row, known[winner]
        strings, shared = runs[winner]
        row += 1
        at[winner] = row
        if row < len(strings):
            heads[winner], known[winner] = strings[row], shared[row]
        else:
            heads[winner] = None
        node = (winner + leaves) >> 1
        while node:
            winner, losers[node] = play(winner, losers[node])
            node >>= 1
    return place, prefix


def _string_prints(entries: np.ndarray) -> np.ndarray:
    """Fingerprints of the BEFORE + 1 strings around each entry's anchor; those the entry lacks are arbitrary."""
    prints = np.empty((len(entries), BEFORE + 1), np.uint64)
    for low in range(0, len(entries), 4096):
        part = entries[low : low + 4096]
        around = np.concatenate([part[:, STRING:-2], part[:, :STRING]], 1)
        every = np.append(windows(around.ravel().astype(np.uint64) + np.uint64(1), STRING), np.zeros(STRING - 1, np.uint64))
        prints[low : low + 4096] = every.reshape(around.shape)[:, : BEFORE + 1]
    return prints


def earlier_strings(rows: np.ndarray, owners: np.ndarray, prefix: np.ndarray) -> np.ndarray:
    """For sorted entries, a bit for each string around the anchor that a smaller owner has as well.

    Bit c stands for the string that starts BEFORE - c bytes before the anchor.
    """
    new = prefix < ENTRY
    kind, first = np.cumsum(new) - 1, np.flatnonzero(new)
    owner = np.minimum.reduceat(owners, first)
    group = np.cumsum(prefix[first] < ANCHOR) - 1
    several = np.flatnonzero(np.bincount(group)[group] > 1)
    entries = rows[first]
    start = BEFORE - (entries[:, -1].astype(int) - 1)
    inside = (np.arange(BEFORE + 1) >= start[:, None]) & (np.arange(BEFORE + 1) <= entries[:, -2].astype(int)[:, None] - ANCHOR)
    earlier = np.zeros(inside.shape, bool)
    if len(several):
        prints = _string_prints(entries[several])
        entry, column = np.nonzero(inside[several])
        values, who = prints[entry, column], owner[several][entry]
        order = np.lexsort((who, values))
        begins = np.flatnonzero(np.diff(values[order], prepend=values[order[:1]] + np.uint64(1)))
        least = np.repeat(who[order][begins], np.diff(np.append(begins, len(order))))
        found = np.zeros(len(order), bool)
        found[order] = least < who[order]
        earlier[several[entry[found]], column[found]] = True
    everywhere = (owners > owner[kind])[:, None]
    return np.where(everywhere, inside[kind], earlier[kind]) @ (1 << np.arange(BEFORE + 1))


def remove_earlier_strings(docs: DataFrame, text: str = "text", key: str = "doc_id", as_text: bool = True) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a smaller id.

    Strings never cross documents, overlaps count, and what counts is the input, not what is left of it. The text
    becomes its remaining bytes: as a string without characters cut in half, or with ``as_text=False`` as exact
    binary. ``n_bytes``, ``n_removed`` and ``n_spans``, the number of removed runs, are added and replace columns of
    these names. Null and empty texts become empty. Of documents with equal ids none is earlier; a null id is later
    than all others.
    """
    rows = docs.drop("n_bytes", "n_removed", "n_spans")
    buckets, parts = spread(rows, text, 1)  # suffix runs take far more memory than fingerprints
    bits = parts.bit_length() - 1

    def send(bucket: pa.Table, replies: pa.Table) -> pa.Table:
        data, offsets = texts_of(bucket, text)
        found = _shared(stretches(data, offsets), replies, parts)
        entries, owners = _entries(data, found), _owners(bucket, key, offsets, found.first)
        part = (found.prints >> np.uint64(64 - bits)).astype(np.int32) if bits else np.zeros(len(owners), np.int32)
        order = np.argsort(owners, kind="stable")
        order = order[np.argsort(entries[order].view(f"S{ENTRY}").ravel(), kind="stable")]
        order = order[np.argsort(part[order], kind="stable")]
        entries, owners, part = entries[order], owners[order], part[order]
        new = np.ones(len(part), bool)
        new[1:] = (entries[1:] != entries[:-1]).any(1)
        entries, owners, part = entries[new], owners[new], part[new]
        cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        runs = [(*front_coded(entries[a:b]), packed(owners[a:b])) for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table({"bucket": pa.array([bucket["bucket"][0].as_py()] * len(runs) if runs else [], pa.int32()), "part": pa.array(part[cuts[:-1]]),
                         "shared": pa.array([s.tobytes() for s, _, _ in runs], pa.binary()), "tails": pa.array([t for _, t, _ in runs], pa.binary()), "owners": pa.array([o for _, _, o in runs], pa.binary())})

    def combine(part: pa.Table) -> pa.Table:
        shared = [np.frombuffer(x.as_buffer(), np.uint8) for x in part["shared"]]
        rows = [plain_rows(s, t.as_buffer()) for s, t in zip(shared, part["tails"])]
        place, prefix = merge_runs([(r.view(f"V{ENTRY}").ravel().tolist(), s.tolist()) for r, s in zip(rows, shared)])
        merged, owners = np.concatenate(rows), np.concatenate([unpacked(x.as_buffer()) for x in part["owners"]])
        marks = np.empty(len(merged), np.uint32)
        marks[place] = earlier_strings(merged[place], owners[place], prefix)
        prints, cuts = _entry_prints(merged), np.cumsum([0, *map(len, rows)])
        replies = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            some = a + np.flatnonzero(marks[a:b])
            some = some[np.argsort(prints[some])]
            replies.append(packed(prints[some]) + marks[some].tobytes())
        return pa.table({"kind": ["suffix"] * len(replies), "bucket": part["bucket"], "part": part["part"], "answer": pa.array(replies, pa.binary())})

    def cut(bucket: pa.Table, replies: pa.Table) -> pa.Table:
        data, offsets = texts_of(bucket, text)
        found = _shared(stretches(data, offsets), replies, parts)
        covered = _covered(data, found, _owners(bucket, key, offsets, found.first), [r["answer"] for r in replies.to_pylist() if r["kind"] == "suffix"])
        removed = np.concatenate([[0], np.cumsum(covered)])[offsets]
        begins = covered.copy()
        begins[1:] &= ~covered[:-1]
        firsts = offsets[:-1][np.diff(offsets) > 0]
        begins[firsts] = covered[firsts]
        spans = np.concatenate([[0], np.cumsum(begins)])[offsets]
        left, bounds = data[~covered].tobytes(), offsets - removed
        texts = [left[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        column = pa.array([t.decode("utf-8", "ignore") for t in texts], pa.string()) if as_text else pa.array(texts, pa.binary())
        return with_columns(bucket, **{text: column, "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(np.diff(removed)), "n_spans": pa.array(np.diff(spans))})

    anchors = ask_elsewhere(buckets, lambda bucket: np.unique(stretches(*texts_of(bucket, text)).prints), parts, "anchor")
    by_bucket = buckets.groupBy("bucket")
    runs = by_bucket.cogroup(anchors.groupBy("bucket")).applyInArrow(send, RUNS)
    replies = anchors.union(runs.groupBy("part").applyInArrow(combine, ANSWERED))
    counts = (F.lit(0).cast("long").alias(c) for c in ("n_bytes", "n_removed", "n_spans"))
    schema = rows.withColumn(text, F.lit("" if as_text else b"")).select("*", *counts).schema
    return by_bucket.cogroup(replies.groupBy("bucket")).applyInArrow(cut, schema)


def _covered(data: np.ndarray, s: Stretches, owners: np.ndarray, replies: list[bytes]) -> np.ndarray:
    """Which bytes lie in a string of an earlier document, in this bucket or another."""
    change = np.zeros(len(data) + 1, np.int32)
    if len(owners):
        prints, which = np.unique(_entry_prints(_entries(data, s)), return_inverse=True)
        least = np.full(len(prints), 2**64 - 1, np.uint64)
        np.minimum.at(least, which, owners)
        marks = np.zeros(len(prints), np.uint32)
        for reply in replies:
            n = len(reply) // 12
            marks[np.searchsorted(prints, unpacked(reply[: 8 * n]))] = np.frombuffer(reply[8 * n :], np.uint32)
        local = owners > least[which]
        np.add.at(change, s.first[local], 1)
        np.add.at(change, s.last[local] + STRING, -1)
        rest = np.flatnonzero(~local & (marks[which] > 0))
        stretch, bit = np.nonzero(marks[which[rest], None] >> np.arange(BEFORE + 1, dtype=np.uint32) & 1)
        starts = s.anchor[rest[stretch]] - BEFORE + bit
        np.add.at(change, starts, 1)
        np.add.at(change, starts + STRING, -1)
    return np.cumsum(change[:-1]) > 0


def documents_without_earlier_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the long strings that earlier documents have."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_earlier_strings(docs, as_text=False).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
