"""Joins of two streams that Spark's own join state carries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stream_interval_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                         lower_ms: int, upper_ms: int, delay: str = "10 seconds") -> DataFrame:
    """Pairs of two streams' rows with the same ``key`` and ``left_time + lower <= right_time <= left_time + upper``.

    Times are epoch milliseconds; rows without one never pair. Either side may come first and up to ``delay`` out of
    order. The watermarks and the interval tell Spark when a row can't pair any more; it then leaves the join state.
    """
    a = left.where(F.col(left_time).isNotNull()).withColumn("_left_at", F.timestamp_millis(left_time)).withWatermark("_left_at", delay)
    b = right.where(F.col(right_time).isNotNull()).withColumn("_right_at", F.timestamp_millis(right_time)).withWatermark("_right_at", delay).withColumnRenamed(key, "_key")
    within = F.expr(f"{key} = _key AND _right_at >= _left_at + INTERVAL '{lower_ms / 1000}' SECOND AND _right_at <= _left_at + INTERVAL '{upper_ms / 1000}' SECOND")
    return a.join(b, within).drop("_left_at", "_right_at", "_key")
