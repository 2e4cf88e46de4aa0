"""Late data on streams: classify every micro-batch against a recorded high-water mark.

Spark's own watermark drops late rows without showing them. Here each micro-batch of readings
(arriving in ``seq`` order) is classified with the rules of ``rillet.operators.late``: the
watermark seen by a row is the largest event time among all earlier arrivals, earlier batches
included, minus the delay. The largest event time seen up to each batch is recorded under the
batch id, and a batch reads only the record of the one before, so a replayed batch is
classified exactly as the first time. Accepted rows and the too-late side output go to their
own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.late import classify_lateness
from rillet.operators.ordered import arrival_width
from rillet.plans.cars import LATE_DELAY_MS, LATE_GRACE_MS, LATE_WINDOW_MS, typed_readings
from rillet.session import ensure_utc
from rillet.sinks.batches import batch_folder, latest_rows, start_batches, write_batch
from rillet.streaming.replay import run_available, scratch_dir, table_stream


def mark_before(spark: SparkSession, marks: str, batch_id: int) -> int | None:
    """The largest event time (ms) up to the end of the batch before; null if there was none."""
    return spark.read.parquet(batch_folder(marks, batch_id - 1)).agg(F.max("max_ms")).first()[0] if batch_id else None


def classify_batch(batch: DataFrame, prior_max_ms, arrival: str, event_ts: str) -> DataFrame:
    """Classify one batch, carrying in the largest event time of earlier batches.

    The carry-in is a marker row that arrives before every row of the batch; it is dropped
    after classification.
    """
    d = batch.withColumn("_marker", F.lit(1))
    if prior_max_ms is not None:
        marker = batch.sparkSession.createDataFrame([(-(1 << 62), prior_max_ms)], f"{arrival} long, ms long").select(
            arrival, F.timestamp_millis("ms").alias(event_ts), F.lit(0).alias("_marker"))
        d = d.unionByName(marker, allowMissingColumns=True)
    c = classify_lateness(d, arrival, event_ts, LATE_WINDOW_MS, LATE_DELAY_MS, LATE_GRACE_MS,
                          arrival_width(batch, arrival))
    return c.where(F.col("_marker") == 1).drop("_marker")


def split_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Classify one batch and write its ``accepted`` and ``too_late`` rows and its mark below ``folder``."""
    spark = batch.sparkSession
    rows = typed_readings(batch).select("seq", "car_id", "event_ts", "speed").persist()
    prior = mark_before(spark, f"{folder}/marks", batch_id)
    classified = classify_batch(rows, prior, "seq", "event_ts").persist()
    try:
        write_batch(classified.where("lateness <> 'too_late'"), f"{folder}/accepted", batch_id)
        write_batch(classified.where("lateness = 'too_late'").select("seq", "car_id", "event_ts", "wm"), f"{folder}/too_late", batch_id)
        mark = rows.agg(F.greatest(F.max(F.unix_millis("event_ts")), F.lit(prior).cast("long")).alias("max_ms"))
        write_batch(mark, f"{folder}/marks", batch_id)
    finally:
        classified.unpersist()
        rows.unpersist()


def run_late_split(readings: DataFrame, folder: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    return start_batches(readings, lambda batch, i: split_batch(batch, i, folder), checkpoint, every=every)


def too_late_readings_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The side output after replaying the readings as a stream."""
    ensure_utc(spark)
    run = scratch_dir(spark, "late-split")
    run_available(run_late_split(table_stream(spark, base_dir, "car_readings", max_files_per_trigger), run, f"{run}/checkpoint"))
    return latest_rows(spark, f"{run}/too_late", ["seq"])
