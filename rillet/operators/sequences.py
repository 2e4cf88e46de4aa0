"""Ordered logic per key: jump alerts, block averages, sentinel segments, paths, pair matches.

All of them follow one order per key (an arrival number or an event time with a tie-breaker)
and use the bucketed scans of ``rillet.operators.ordered`` where a running value crosses rows,
so a key with a third of the data still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.ordered import prefix_count, prefix_sum, previous_row


def jump_alerts(df: DataFrame, key: str, order: Sequence[str], value: str, delta: int,
                bucket: Column) -> DataFrame:
    """Add ``prev_<value>`` (0 for the key's first row) and ``alert``: value rose by more than
    ``delta`` over a previous value that is not 0."""
    d = previous_row(df, [key], order, [value], bucket)
    prev = F.coalesce(F.col(f"prev_{value}"), F.lit(0))
    return d.withColumn(f"prev_{value}", prev).withColumn(
        "alert", (prev != 0) & ((F.col(value) - prev) > F.lit(delta)))


def block_averages(df: DataFrame, key: str, order: Sequence[str], value: str, n: int,
                   bucket: Column, skip_first: bool = False) -> DataFrame:
    """Integer average of each full block of ``n`` consecutive values per key.

    Returns ``key, block_no, avg``; an unfinished last block gives nothing. With
    ``skip_first`` the first value of every cycle is discarded, so each block spans ``n + 1`` rows.
    """
    span = n + 1 if skip_first else n
    d = prefix_count(df, [key], order, "_pos", bucket)
    d = d.withColumn("block_no", F.floor((F.col("_pos") - 1) / span).cast("long") + 1)
    if skip_first:
        d = d.where(F.pmod(F.col("_pos") - 1, F.lit(span)) != 0)
    agg = d.groupBy(key, "block_no").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    return agg.where(F.col("_n") == n).select(
        key, "block_no", F.floor(F.col("_s") / F.lit(n)).cast("long").alias("avg"))


def sentinel_segments(df: DataFrame, key: str, order: str, value: str, sentinel,
                      bucket: Column, sep: str = " ") -> DataFrame:
    """Per key, the values between consecutive sentinels, emitted at the closing sentinel.

    Returns ``key, end_<order>, n_values, values_text``. Empty segments and the open segment after
    the last sentinel give nothing. A segment's values are joined in order.
    """
    is_s = (F.col(value) == F.lit(sentinel)).cast("long")
    d = prefix_sum(df.withColumn("_is_s", is_s), [key], [order], "_is_s", "_seg", bucket)
    vals = d.where(F.col("_is_s") == 0).groupBy(key, "_seg").agg(
        F.array_sort(F.collect_list(F.struct(F.col(order), F.col(value)))).alias("_vals"))
    closers = d.where(F.col("_is_s") == 1).select(
        key, (F.col("_seg") - 1).alias("_seg"), F.col(order).alias(f"end_{order}"))
    j = vals.join(closers, [key, "_seg"], "inner")
    return j.select(key, f"end_{order}", F.size("_vals").cast("long").alias("n_values"),
                    F.array_join(F.transform("_vals", lambda x: x[value].cast("string")), sep).alias("values_text"))


def ordered_path(df: DataFrame, key: str, sort: Sequence[str], point: str, sep: str = "\t") -> DataFrame:
    """Per key: ``path`` (points sorted by ``sort``), ``path_text`` joined by ``sep``, ``points``.

    The output row of a key holds its whole path, so the key's points meet in one task by
    definition; they are gathered after a map-side partial collect.
    """
    items = F.array_sort(F.collect_list(F.struct(*[F.col(s) for s in sort], F.col(point).alias("_p"))))
    agg = df.groupBy(key).agg(items.alias("_items"))
    path = F.transform("_items", lambda x: x["_p"])
    return agg.select(key, path.alias("path"), F.array_join(path, sep).alias("path_text"),
                      F.size("_items").cast("long").alias("points"))


def path_prefixes(df: DataFrame, key: str, arrival: str, sort: Sequence[str], point: str,
                  sep: str = "\t") -> DataFrame:
    """For each row, the key's path over rows arrived so far, sorted by ``sort``.

    Returns ``arrival, key, path_text, points``. The output is quadratic in a key's rows.
    """
    w = Window.partitionBy(key).orderBy(arrival).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    items = F.array_sort(F.collect_list(F.struct(*[F.col(s) for s in sort], F.col(point).alias("_p"))).over(w))
    d = df.withColumn("_items", items)
    return d.select(arrival, key,
                    F.array_join(F.transform("_items", lambda x: x["_p"]), sep).alias("path_text"),
                    F.size("_items").cast("long").alias("points"))


def adjacent_pairs(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str],
                   bucket: Column) -> DataFrame:
    """Each row with the key's previous row (``prev_<c>`` columns; null for the first row)."""
    return previous_row(df, [key], order, cols, bucket)
