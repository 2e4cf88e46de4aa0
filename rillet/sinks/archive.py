"""Archives that take in each row once, however often it is loaded."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))


def append_new(rows: DataFrame, folder: str, keys: Sequence[str], partition: str | None = None) -> None:
    """Append the rows whose ``keys`` (nulls equal to nulls) the archive doesn't hold yet; rows must differ in them.

    Only the partitions that the new rows fall into are read. A load that failed on the way is completed by its
    repetition. A partition of many rows is written by several tasks, one of few rows by one.
    """
    spark = rows.sparkSession
    if _exists(spark, folder):
        there = spark.read.schema(rows.schema).parquet(folder)
        if partition:
            there = there.where(F.col(partition).isin([value for value, in rows.select(partition).distinct().collect()]))
        there = there.select(*(F.col(k).alias(f"_{k}") for k in keys)).withColumn("_hash", F.xxhash64(*(f"_{k}" for k in keys)))
        same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
        new = rows.withColumn("_key", F.xxhash64(*keys))
        rows = new.join(there, (F.col("_key") == F.col("_hash")) & same, "left_anti").drop("_key")
    if partition:
        rows.hint("rebalance", F.col(partition)).write.mode("append").partitionBy(partition).parquet(folder)
    else:
        rows.write.mode("append").parquet(folder)
