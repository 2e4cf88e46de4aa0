"""Stored tables as replayable streams.

A folder of Parquet files is a replayable streaming source: the checkpoint records which files
each micro-batch read, so a restarted query resumes after the last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rillet.session import checkpoint_root, fresh_subdir


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet file(s) of table ``name`` in ``base_dir`` (schema from the batch table)."""
    path = os.path.join(base_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(hadoop_path).isDirectory():
        return r.parquet(path)
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def folder_stream(spark: SparkSession, folder: str, like: DataFrame,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file of ``folder`` with the schema of ``like``."""
    r = spark.readStream.schema(like.schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A new folder under the session's checkpoint root for one run's state and output."""
    return fresh_subdir(checkpoint_root(spark, default_checkpoint_root(spark)), prefix)


def default_checkpoint_root(spark: SparkSession) -> str:
    """Where checkpoints go when the session names no ``spark.checkpoint.dir``: under the
    warehouse folder, which a cluster keeps on shared storage."""
    wh = spark.conf.get("spark.sql.warehouse.dir")
    return wh.rstrip("/") + "/_checkpoints"


def run_available(query: StreamingQuery, timeout_s: float = 600.0) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input, then stop it."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query
