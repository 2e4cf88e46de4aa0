"""Late data: bounded-delay watermarks over arrival order, allowed lateness and side outputs.

The watermark seen by a row is the largest event time among rows that arrived before it, minus
the delay. A row falls in the tumbling window ``[start, start + size)``; ``last`` is the window's
end minus 1 ms. A row is *on time* when ``wm < last`` (or it is the very first row), *accepted
late* when ``last <= wm < last + grace``, and *too late* otherwise. Those rows go to a side output
instead of being dropped silently.

The running maximum over arrival order is a whole-table scan; ``running_max_before`` runs it as
one task per arrival bucket plus a small table of bucket maxima, so no task holds the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import arrival_bucket, arrival_width, running_max_before


def classify_lateness(df: DataFrame, arrival: str, event_ts: str, size_ms: int, delay_ms: int,
                      grace_ms: int, bucket_width: int | None = None) -> DataFrame:
    """Add ``wm`` (timestamp), ``window_start``, ``window_end`` and ``lateness``
    (``on_time``, ``late`` or ``too_late``) to every row.

    ``arrival`` is a unique arrival number over the whole input. Without ``bucket_width`` the
    arrival buckets are sized from the data (``arrival_width``).
    """
    if bucket_width is None:
        bucket_width = arrival_width(df, arrival)
    d = df.withColumn("_ems", F.unix_millis(F.col(event_ts)))
    d = running_max_before(d, [arrival], "_ems", "_max_before", arrival_bucket(arrival, bucket_width))
    start = F.col("_ems") - F.pmod(F.col("_ems"), F.lit(size_ms))
    d = d.withColumn("_start", start)
    last = F.col("_start") + F.lit(size_ms - 1)
    wm = F.col("_max_before") - F.lit(delay_ms)
    lateness = (F.when(F.col("_max_before").isNull() | (wm < last), "on_time")
                .when(wm < last + F.lit(grace_ms), "late")
                .otherwise("too_late"))
    return (d.withColumn("lateness", lateness)
            .withColumn("wm", F.timestamp_millis(wm))
            .withColumn("window_start", F.timestamp_millis("_start"))
            .withColumn("window_end", F.timestamp_millis(F.col("_start") + F.lit(size_ms)))
            .drop("_ems", "_max_before", "_start"))


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("lateness") != "too_late")


def too_late(classified: DataFrame) -> DataFrame:
    """The side output: rows too late even for the grace period."""
    return classified.where(F.col("lateness") == "too_late")
