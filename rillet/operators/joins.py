"""Joins: dimension enrichment, interval and window joins, co-groups and as-of rule lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import previous_row


def latest_per_key(df: DataFrame, key: str, version: str, cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: the columns of the row with the largest ``version`` (later wins).

    A partial-then-final aggregation, so each key's rows are combined before the shuffle.
    """
    latest = F.max_by(F.struct(F.col(version).alias(version), *[F.col(c) for c in cols]), F.col(version))
    return df.groupBy(key).agg(latest.alias("_l")).select(key, *[F.col(f"_l.{c}").alias(c) for c in [version, *cols]])


def enrich(facts: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Left join ``facts`` to a one-row-per-key dimension on ``on``.

    Spark broadcasts the dimension if its size in bytes allows, else both sides shuffle on the key.
    """
    return facts.join(dim, on, "left")


def lookup_join(facts: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join each fact (batch or stream) to the current row of a looked-up table (for
    example a JDBC read), null on a miss. On a stream the table side is re-read per micro-batch
    by Spark's stream-static join, so lookups see the table as it is then."""
    return facts.join(table, key, "left")


def interval_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                  lower: int, upper: int) -> DataFrame:
    """Inner join on ``key`` where ``left_time + lower <= right_time <= left_time + upper``.

    Both bounds are included. Null times never join. The equality on ``key`` makes this a hash
    join with the time range as a residual condition.
    """
    cond = ((left[key] == right[key])
            & (right[right_time] >= left[left_time] + F.lit(lower))
            & (right[right_time] <= left[left_time] + F.lit(upper)))
    return left.join(right, cond, "inner")


def window_start(c, size: int) -> Column:
    """Start of the tumbling window ``[k * size, (k + 1) * size)`` holding integer time ``c``."""
    x = F.col(c) if isinstance(c, str) else c
    return x - F.pmod(x, F.lit(size))


def validity_ranges(rules: DataFrame, effective: str, tiebreak: str, bucket_s: int = 86_400) -> DataFrame:
    """Give each rule the time range in which it is in force: ``[valid_from, valid_to)``.

    A rule is in force from its ``effective`` time until the next rule's; of rules with the same
    time the one with the larger ``tiebreak`` wins, so the others get an empty range. The next
    rule comes from a bucketed scan along descending time, so even a large rule history never
    meets in one task.
    """
    r = rules.withColumn("_neg_t", -F.unix_micros(F.col(effective))).withColumn("_neg_k", -F.col(tiebreak))
    bucket = F.floor(F.col("_neg_t") / F.lit(bucket_s * 1_000_000)).cast("long")
    r = previous_row(r, [], ["_neg_t", "_neg_k"], [effective], bucket, prefix="_next_")
    return (r.withColumn("valid_from", F.col(effective))
            .withColumn("valid_to", F.col(f"_next_{effective}"))
            .drop("_neg_t", "_neg_k", f"_next_{effective}"))


def asof_range_join(events: DataFrame, ranges: DataFrame, event_time: str, key: str | None = None, bucket_s: int = 86_400) -> DataFrame:
    """Left join each event to the range ``[valid_from, valid_to)`` holding its time, of its own ``key`` if there is one.

    A null bound leaves a range open. Ranges are spread over the time buckets they cover and joined on the bucket, so an
    event meets only the ranges of its bucket; events before the first or after the last change share those buckets.
    Events without a time find nothing and are spread by their content.
    """
    first, last = ranges.agg(F.min(F.coalesce("valid_from", "valid_to")), F.max(F.coalesce("valid_from", "valid_to"))).first()

    def bucket(time):
        return F.floor(F.unix_seconds(time) / F.lit(bucket_s)).cast("long")

    low, high = (F.coalesce(bucket(F.lit(t).cast("timestamp")), F.lit(0)) for t in (first, last))
    start = F.coalesce(bucket(F.col("valid_from")), low)
    spread = ranges.withColumn("_b", F.explode(F.sequence(start, F.greatest(start, F.least(high, F.coalesce(bucket(F.col("valid_to")), high))))))
    apart = F.lit(-(1 << 40)) - F.pmod(F.xxhash64(*events.columns), F.lit(1 << 20))
    ev = events.withColumn("_b", F.when(F.col(event_time).isNull(), apart).otherwise(F.greatest(low, F.least(high, bucket(F.col(event_time))))))
    cond = ((ev["_b"] == spread["_b"]) & (spread["valid_from"].isNull() | (ev[event_time] >= spread["valid_from"]))
            & (spread["valid_to"].isNull() | (ev[event_time] < spread["valid_to"])))
    if key:
        cond = (ev[key] == spread[key]) & cond
    joined = ev.join(spread, cond, "left").drop(ev["_b"]).drop(spread["_b"])
    return joined.drop(spread[key]) if key else joined
