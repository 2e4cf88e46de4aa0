"""Token counts of whole texts under a tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrays import slices, text_bytes
from rillet.llm.pieces import PieceTable

#: Text bytes whose pieces are looked up together.
BATCH_BYTES = 8 << 20
#: Bytes that go to the tokenizer in one call; its results take far more memory than the text.
CALL_BYTES = 1 << 18
CONTEXT_TOKENS = 1024


@lru_cache(maxsize=2)
def _counter(path: str):
    """A function from a list of UTF-8 pieces to their token counts."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _balanced(count, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the pieces, tokenized in calls of about equally many bytes."""
    cuts = np.concatenate([[0], np.cumsum([len(x) for x in pieces])])
    counts: list[int] = []
    for first, end in slices(cuts, CALL_BYTES):
        counts += count([x.decode("utf-8", "replace") for x in pieces[first:end]])
    return np.array(counts, np.int64), np.arange(len(pieces) + 1)


@lru_cache(maxsize=2)
def _remembered(path: str) -> PieceTable:
    """One table of piece counts for all tasks of a Python worker."""
    return PieceTable(lambda pieces: _balanced(_counter(path), pieces))


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id", limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Count the tokens of every text: the key, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    The tokenizer runs in Arrow functions and only counts leave them. For byte-level files, texts are split
    where no token can reach across and each distinct piece of a batch is tokenized once. SentencePiece files
    get whole texts. Special strings inside texts count as the library counts them by default; none are added.
    A null or empty text has 0 bytes and 0 tokens. Repeated rows give repeated rows. Other columns are dropped.
    """
    whole = tokenizer_path.endswith(".model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            tokens = []
            for first, end in slices(offsets, BATCH_BYTES):
                part, cuts = data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
                if whole:
                    raw = part.tobytes()
                    tokens.append(_balanced(_counter(tokenizer_path), [raw[a:b] for a, b in zip(cuts[:-1], cuts[1:])])[0])
                else:
                    table = _remembered(tokenizer_path)
                    rows, texts = table.rows(part, cuts)
                    sums = np.concatenate([[0], np.cumsum(table.values[table.at[rows]])])
                    tokens.append(sums[texts[1:]] - sums[texts[:-1]])
            tokens = np.concatenate(tokens) if tokens else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(offsets)), pa.array(tokens)], names=[key, "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key), F.col(text).cast("string").alias(text))
    kind = rows.schema[key].dataType.simpleString()
    counts = rows.mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of every document under the byte-level vocabulary, to plan context lengths and budgets."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
