"""Byte-level byte-pair encoding and decoding by recursive SQL inside each task.

Every distinct word that the split pattern finds becomes rows of (word, position, token). A recursive query
joins neighbours to the table of merges and contracts each word's leftmost pair of lowest rank until none is
left. Decoding joins ids to their bytes and aggregates them in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrays import slices, text_bytes
from rillet.llm.pieces import PieceTable

#: Words of letters, of digits and of other signs, each with the space before it, and runs of white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text bytes whose distinct pieces are looked up together, bytes of words in one recursive query, ids decoded in one query.
BATCH_BYTES, QUERY_BYTES, QUERY_IDS = 4 << 20, 1 << 19, 1 << 18
#: Beyond this many bytes a word contracts all pairs of its lowest rank at once.
LONG_WORD = 256

ENCODE_SQL = """
WITH RECURSIVE state AS (
    SELECT word, i, token, false AS done FROM bytes
  UNION ALL (
    WITH live AS (SELECT * FROM state WHERE NOT done),
    chosen AS (
        SELECT a.word, min((m.merged::BIGINT << 32) | a.i) AS pair
        FROM live a JOIN live b ON b.word = a.word AND b.i = a.i + 1
        JOIN merges m ON m.first = a.token AND m.second = b.token
        GROUP BY a.word
    )
    SELECT s.word, CASE WHEN s.i > (pair & 4294967295) THEN s.i - 1 ELSE s.i END,
           CASE WHEN s.i = (pair & 4294967295) THEN (pair >> 32)::INT ELSE s.token END, pair IS NULL
    FROM live s LEFT JOIN chosen USING (word)
    WHERE pair IS NULL OR s.i <> (pair & 4294967295) + 1
  )
)
SELECT word, token FROM state WHERE done ORDER BY word, i
"""

_PAIRS = """
SELECT s.word, s.i, s.token, m.merged, min(m.merged) OVER (PARTITION BY s.word) AS lowest
FROM (SELECT word, row_number() OVER w AS i, token, lead(token) OVER w AS next FROM {rows}
      WINDOW w AS (PARTITION BY word ORDER BY i)) s
LEFT JOIN merges m ON m.first = s.token AND m.second = s.next
"""

#: Of pairs that overlap, every other one merges, from the left; hits is the number of such pairs just before.
ENCODE_LONG_SQL = f"""
WITH RECURSIVE state AS (
  {_PAIRS.format(rows="bytes")}
  UNION ALL
  {_PAIRS.format(rows='''(
    SELECT word, i, CASE WHEN merged = lowest THEN merged ELSE token END AS token
    FROM (SELECT *, i - 1 - coalesce(max(CASE WHEN merged IS DISTINCT FROM lowest THEN i END) OVER (
                 PARTITION BY word ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS hits
          FROM state WHERE lowest IS NOT NULL)
    WHERE hits % 2 = 0)''')}
)
SELECT word, token FROM state WHERE lowest IS NULL ORDER BY word, i
"""

DECODE_SQL = """
SELECT i.text, list(v.piece ORDER BY i.pos) AS pieces
FROM ids i JOIN vocabulary v USING (token) GROUP BY i.text ORDER BY i.text
"""


class BytePairs:
    """The merges and the vocabulary of a rank file as tables of an in-memory database."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        merges = np.array([(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks], np.int32)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        self._table("merges", first=merges[:, 0], second=merges[:, 1], merged=merges[:, 2])
        self._table("vocabulary", token=np.array(list(ranks.values()), np.int32), piece=pa.array(list(ranks), pa.binary()))
        self.pieces = PieceTable(self.encode_pieces)

    def _table(self, name: str, **columns) -> None:
        rows = pa.table(columns)
        self.db.register("given", rows)
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _encode_words(self, words: list[bytes], sql: str) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the words, one word after the other, and the number of each word's tokens."""
        sizes = np.array([len(w) for w in words])
        tokens, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for first, end in slices(np.concatenate([[0], np.cumsum(sizes)]), QUERY_BYTES):
            size = sizes[first:end]
            starts = np.cumsum(size) - size
            self._table("bytes", word=np.repeat(np.arange(end - first, dtype=np.int32), size), i=np.arange(size.sum(), dtype=np.int32) - np.repeat(starts, size).astype(np.int32), token=self.of_byte[np.frombuffer(b"".join(words[first:end]), np.uint8)])
            found = self.db.sql(sql).to_arrow_table()
            tokens.append(found["token"].to_numpy())
            counts.append(np.bincount(found["word"].to_numpy(), minlength=end - first))
        return np.concatenate(tokens), np.concatenate(counts)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the pieces in one array, and the pieces' len + 1 offsets in it."""
        number: dict[str, int] = {}
        words, sizes = [], []
        for piece in pieces:
            found = self.pattern.findall(piece.decode("utf-8", "replace"))
            sizes.append(len(found))
            words += [number.setdefault(w, len(number)) for w in found]
        distinct = [w.encode() for w in number]
        is_long = np.array([len(w) > LONG_WORD for w in distinct], bool)
        order = np.argsort(is_long, kind="stable")
        short, long = ([distinct[i] for i in order if is_long[i] == kind] for kind in (False, True))
        parts = [self._encode_words(short, ENCODE_SQL), self._encode_words(long, ENCODE_LONG_SQL)]
        tokens, counts = (np.concatenate(x) for x in zip(*parts))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        rows = place[np.array(words, np.int64)]
        starts, size = (np.cumsum(counts) - counts)[rows], counts[rows]
        ends = np.concatenate([[0], np.cumsum(size)])
        flat = tokens[np.repeat(starts - ends[:-1], size) + np.arange(ends[-1])]
        return flat.astype(np.int32), ends[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the texts in one array, and the texts' len + 1 offsets in it."""
        rows, texts = self.pieces.rows(data, offsets)
        tokens, cuts = self.pieces.lists(rows)
        return tokens.astype("<u4"), cuts[texts]

    def decode(self, tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The bytes of each list of tokens."""
        size = np.diff(offsets)
        self._table("ids", text=np.repeat(np.arange(len(size), dtype=np.int32), size), pos=np.arange(len(tokens), dtype=np.int32), token=tokens.astype(np.int32))
        found = self.db.sql(DECODE_SQL).to_arrow_table()
        texts = [b""] * len(size)
        for text, pieces in zip(found["text"].to_pylist(), found["pieces"]):
            data, _ = text_bytes(pieces.values)
            texts[text] = data.tobytes()
        return pa.array(texts, pa.binary())


@lru_cache(maxsize=2)
def _tables(path: str) -> BytePairs:
    """One set of tables for all tasks of a Python worker."""
    return BytePairs(path)


def _packed(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * 4).astype(np.int64).tobytes()), pa.py_buffer(tokens.tobytes())]).cast(pa.binary())


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the text column by the ids of its tokens, packed as little-endian unsigned 32-bit integers.

    Each match of the split pattern is encoded separately; special strings are ordinary text. A null or empty
    text has no ids (an empty value). All other columns and repeated rows stay; a column already named like
    ``ids`` is replaced.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _tables(ranks_path)
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for first, end in slices(offsets, BATCH_BYTES):
                packed = _packed(*tables.encode(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]))
                rest = batch.slice(first, end - first).columns[1:]
                yield pa.RecordBatch.from_arrays([packed, *rest], names=[ids, *batch.schema.names[1:]])

    rows = docs.select(F.col(f"`{text}`").cast("string").alias(ids), *others)
    schema = rows.schema
    schema[ids].dataType = docs.sparkSession.range(0).select(F.lit(b"").alias("x")).schema["x"].dataType
    return rows.mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null or empty ids give an empty value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _tables(ranks_path)
        for batch in batches:
            data, offsets = text_bytes(batch.column(ids))
            for first, end in slices(offsets, 4 * QUERY_IDS):
                part = tables.decode(np.frombuffer(data[offsets[first] : offsets[end]].tobytes(), "<u4"), (offsets[first : end + 1] - offsets[first]) // 4)
                yield pa.RecordBatch.from_arrays([*batch.slice(first, end - first).columns, part], names=[*batch.schema.names, decoded])

    rows = encoded.drop(decoded)
    return rows.mapInArrow(run, rows.select("*", F.lit(b"").alias(decoded)).schema)


def document_round_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode every document, with digests of its ids and of the decoded bytes to compare runs by."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
