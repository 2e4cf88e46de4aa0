"""Prepare a training corpus from raw documents: keep good texts, once each, and encode them.

Every stage takes the documents the one before kept, written as Parquet and read again, and all but the last
return the columns of documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.byte_pairs import encode
from rillet.llm.components import saved, shared_folder
from rillet.llm.contamination import find_contamination, find_remains
from rillet.llm.near_duplicates import group_near_duplicates
from rillet.llm.quality import GOOD, score_quality, train_quality
from rillet.llm.suffix_runs import remove_earlier_strings

#: Documents with this percentage of common shingles are copies of each other.
COPY_PERCENT = 80


def _with_keys(docs: DataFrame) -> DataFrame:
    """Add ``_key``: the id, or for a document without one a number of its own, from 2 ** 62, made from its columns."""
    own = F.xxhash64(*docs.columns).bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    return docs.withColumn("_key", F.coalesce("doc_id", own))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model, score_column="_score").where(F.col("_score") >= GOOD).drop("_score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest id, and of rows with one id the longest text."""
    keyed = _with_keys(docs)
    kept = group_near_duplicates(keyed, key="_key", percent=COPY_PERCENT).where("kept")
    kept = saved(kept.groupBy("_key").agg((F.count("*") > 1).alias("_repeated")))
    single = keyed.join(kept.where("NOT _repeated"), "_key", "left_semi").select(docs.columns)
    repeated = keyed.join(kept.where("_repeated"), "_key", "left_semi")
    longest = F.max(F.struct(F.length("text").alias("_length"), F.struct(*docs.columns).alias("row"))).alias("longest")
    return single.union(repeated.groupBy("_key").agg(longest).select("longest.row.*"))


def cut_earlier_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long strings that an earlier document has; documents of which nothing is left go."""
    cut = remove_earlier_strings(_with_keys(docs), key="_key")
    left = cut.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark, or what an earlier stage has left of one.

    A document from which a whole passage was cut stays. Documents without an id are judged by what they hold now.
    """
    keyed, items = _with_keys(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = find_contamination(keyed, items, key="_key").select("_key")
    before = find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"), items).withColumnRenamed("doc_id", "_key")
    remains = find_remains(keyed, before, items, key="_key").select("_key")
    return keyed.join(found.union(remains).distinct(), "_key", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the texts by their token ids, packed as little-endian unsigned 32-bit integers."""
    encoded = encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("repeated strings", cut_earlier_strings),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; what each keeps is written to a new folder in the shared one."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
