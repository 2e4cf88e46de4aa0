"""File sinks: text lines, versioned replacements, and hour-bucketed folders.

Writers never delete. A "replacing" write goes to a new numbered version folder under the
target, and readers take the highest version, so a later write supersedes an earlier one
without removing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm.org.apache.hadoop.fs.Path


def _versions(spark: SparkSession, root: str) -> list[int]:
    fs, Path = _fs(spark, root)
    if not fs.exists(Path(root)):
        return []
    out = []
    for st in fs.listStatus(Path(root)):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def replace_text_lines(lines: DataFrame, root: str, col: str = "value") -> str:
    """Write ``col`` as UTF-8 text lines into a new version folder under ``root``; returns it."""
    spark = lines.sparkSession
    versions = _versions(spark, root)
    folder = f"{root.rstrip('/')}/version={(versions[-1] + 1) if versions else 0}"
    lines.select(F.col(col).cast("string").alias("value")).write.mode("errorifexists").text(folder)
    return folder


def read_current_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of the highest version under ``root``."""
    versions = _versions(spark, root)
    if not versions:
        raise ValueError(f"nothing written under {root}")
    return spark.read.text(f"{root.rstrip('/')}/version={versions[-1]}")


def write_bucketed_lines(rows: DataFrame, root: str, max_lines_per_file: int = 1_000_000) -> None:
    """Write ``bucket, line`` rows as text files, one folder ``bucket=<b>`` per bucket.

    Part files roll at ``max_lines_per_file`` lines. Rows are clustered by bucket first, so each
    task writes few folders; adaptive execution splits a large bucket over several tasks.
    """
    (rows.hint("rebalance", F.col("bucket")).write.mode("errorifexists").partitionBy("bucket")
     .option("maxRecordsPerFile", str(max_lines_per_file)).text(root))


def stream_bucketed_lines(rows: DataFrame, root: str, checkpoint: str, roll_interval: str = "2 minutes",
                          max_lines_per_file: int = 1_000_000, available_now: bool = False) -> StreamingQuery:
    """Stream ``bucket, line`` rows into ``bucket=<b>`` folders.

    Every micro-batch (one per ``roll_interval``) starts new part files, and files roll at
    ``max_lines_per_file`` lines. The file sink's commit log makes each batch's files visible
    exactly once, so a restarted query neither loses nor repeats lines.
    """
    w = (rows.writeStream.format("text").partitionBy("bucket").option("path", root)
         .option("checkpointLocation", checkpoint).option("maxRecordsPerFile", str(max_lines_per_file)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=roll_interval)
    return w.start()


def read_bucketed_lines(spark: SparkSession, root: str) -> DataFrame:
    """``bucket, line`` rows of all folders; only line feeds end a line."""
    lines = spark.read.schema("value string, bucket string").option("lineSep", "\n").text(root)
    return lines.select("bucket", F.col("value").alias("line"))
