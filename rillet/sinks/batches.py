"""Micro-batches written once each, as Parquet folders named by their batch id.

A batch's rows and its id are committed together, by Spark's own writer. A batch that is replayed after its commit
is skipped. One that failed on the way is written again beside what the failed attempt may have left: rows are keyed,
so a reader that takes each key's latest batch sees every row once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: The name of the batch folders, and of the column that tells a row's batch.
BATCH = "batch"


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder}/{BATCH}={batch_id}"


def is_written(spark: SparkSession, folder: str, batch_id: int) -> bool:
    """Whether a batch is committed: Spark's writer marks a finished folder."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{batch_folder(folder, batch_id)}/_SUCCESS")
    return bool(mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark))


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> bool:
    """Write one batch; False if it was committed before.

    A skipped batch is still evaluated, so that stateful steps before it advance as on the first attempt.
    """
    if is_written(rows.sparkSession, folder, batch_id):
        rows.write.format("noop").mode("overwrite").save()
        return False
    rows.write.mode("append").parquet(batch_folder(folder, batch_id))
    return True


def latest_rows(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """Each key's row of the latest batch that has one: the content of the keyed table."""
    rows = spark.read.parquet(folder)
    others = [c for c in rows.columns if c not in keys and c != BATCH]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*others), BATCH).alias("_row")).select(*keys, "_row.*")


def start_batches(stream: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append",
                  every: str | None = None) -> StreamingQuery:
    """Hand every micro-batch and its id to ``each``: once over what there is now, or ``every`` so often."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def upsert_stream(updates: DataFrame, folder: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Keep the latest version of every row that a streaming aggregate updates."""
    return start_batches(updates, lambda batch, i: write_batch(batch, folder, i), checkpoint, "update", every)
