"""Event-time windows and per-group rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order`` (which must break all ties).

    ``row_number() <= n`` is planned as a window group limit: each task keeps only its local top
    ``n`` per group before the shuffle, so a group with millions of candidates ships ``n`` rows per
    task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def slot_counts(df: DataFrame, key: str, ts_seconds: str, slide_s: int, together: Column | None = None) -> DataFrame:
    """``key, slot, rows``: rows per ``key`` and slot of ``slide_s`` seconds.

    All slots with the same value of ``together`` are in one partition; by default, all slots of a key.
    Rows are counted before the slots meet, so a very common key brings one row per slot.
    """
    t = F.col(ts_seconds)
    slots = df.select(F.col(key), (t - F.pmod(t, F.lit(slide_s))).cast("bigint").alias("slot"))
    return slots.groupBy(key, "slot").agg(F.count(F.lit(1)).alias("rows")).repartition(F.col(key) if together is None else together)


def window_counts(slots: DataFrame, key: str, size_s: int, slide_s: int, count_col: str = "views") -> DataFrame:
    """Sliding-window counts (see ``sliding_counts``) from the ``slot_counts`` of ``slide_s`` seconds.

    A slot enters the count with the first window that reaches it and leaves with the first that
    starts after it, so a running sum over these two changes gives the count of every window: two rows
    per slot are sorted, however many windows overlap, and the windows are neither shuffled nor held.
    """
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    enters = F.struct((F.col("slot") - F.lit(size_s - slide_s)).alias("_from"), F.col("rows").alias("_change"))
    leaves = F.struct((F.col("slot") + F.lit(slide_s)).alias("_from"), (-F.col("rows")).alias("_change"))
    changes = slots.select(key, F.inline(F.array(enters, leaves)))
    by_time = Window.partitionBy(key).orderBy("_from")
    # Of two changes at the same time, which share their running sum, only the last has windows before the next change.
    steps = changes.select(key, "_from", F.sum("_change").over(by_time).alias(count_col), F.lead("_from").over(by_time).alias("_to"))
    steps = steps.where((F.col(count_col) > 0) & (F.col("_to") > F.col("_from")))
    starts = F.sequence(F.col("_from"), F.col("_to") - F.lit(slide_s), F.lit(slide_s).cast("bigint"))
    return steps.select(key, count_col, F.explode(starts).alias("_start")).select(
        key,
        F.timestamp_seconds("_start").alias("window_start"),
        F.timestamp_seconds(F.col("_start") + F.lit(size_s)).alias("window_end"),
        F.col(count_col))


def sliding_counts(df: DataFrame, key: str, ts_seconds: str, size_s: int, slide_s: int,
                   count_col: str = "views") -> DataFrame:
    """Rows per ``key`` and sliding window ``[start, start + size)``, start a multiple of ``slide``.

    Returns ``key, window_start, window_end, count_col`` with epoch-second bounds as timestamps.
    """
    return window_counts(slot_counts(df, key, ts_seconds, slide_s), key, size_s, slide_s, count_col)


def top_window_counts(df: DataFrame, key: str, ts_seconds: str, size_s: int, slide_s: int, n: int,
                      count_col: str = "views") -> DataFrame:
    """The rows of ``sliding_counts`` that can be among the ``n`` highest counts of their window, ties included.

    Every window holds a whole block of about half its length, and a key counts at least as much in the
    window as in the block. So the block's ``n``-th highest count is a floor for the window's.

    A window touches three blocks at most, so a key that reaches the floor has a third of it in one of
    them. Only slots near such a block are sorted and counted by window; the many keys seen now and then
    are dropped before that. Where floors are too low to tell, all slots stay.
    """
    block_slots = (size_s // slide_s + 1) // 2
    block_s = block_slots * slide_s
    block = F.col("slot") - F.pmod("slot", F.lit(block_s))
    slots = slot_counts(df, key, ts_seconds, slide_s, F.xxhash64(key, block))
    # Slots with a single row are put together and left out: without them a floor is a little lower, and a block's
    # count by one per slot at most. Most slots are such, so few groups are left to count.
    busy = F.col("rows") > 1
    blocks = slots.groupBy(busy.alias("_busy"), F.when(busy, F.col(key)).alias(key), block.alias("_block")).agg(
        F.sum("rows").alias("_floor"), F.max("rows").alias("_most")).where("_most > 1")
    # How many keys have each count gives the n-th highest one without sorting keys.
    levels = blocks.groupBy("_block", "_floor").agg(F.count(F.lit(1)).alias("_keys"))
    reached = F.sum("_keys").over(Window.partitionBy("_block").orderBy(F.col("_floor").desc()))
    floors = (levels.select("_block", "_floor", reached.alias("_reached")).where(F.col("_reached") >= n)
              .groupBy("_block").agg(F.max("_floor").alias("_floor")))

    def around(blocks_away: int) -> Column:
        return F.explode(F.array(*(F.col("_block") + F.lit(k * block_s) for k in range(-blocks_away, blocks_away + 1)))).alias("_near")

    # Windows that touch a block have their floor from it or from a block next to it.
    lowest = floors.select(around(1), "_floor").groupBy("_near").agg(F.min("_floor").alias("_lowest"), F.count(F.lit(1)).alias("_floors"))
    lowest = F.broadcast(lowest.where((F.col("_floors") == 3) & (F.col("_lowest") > 3 * block_slots)).select("_near", "_lowest"))
    # Null-safe comparisons leave no filter on the slots' side, so that all parts read the same shuffled slots.
    strong = blocks.join(lowest, F.col("_block").eqNullSafe(F.col("_near"))).where((F.col("_floor") + block_slots) * 3 >= F.col("_lowest"))
    # Keys and blocks that share a hash only keep more slots.
    places = strong.select(key, around(2).alias("_beside")).select(F.xxhash64(key, "_beside").alias("_place")).distinct()
    rankable = (slots.join(lowest, block.eqNullSafe(F.col("_near")), "left")
                .join(places, F.xxhash64(slots[key], block) == F.col("_place"), "left")
                .where(F.col("_lowest").isNull() | F.col("_place").isNotNull()).select(slots[key], "slot", "rows"))
    counts = window_counts(rankable.repartition(key), key, size_s, slide_s, count_col)
    start = F.unix_seconds("window_start")
    first_block = start + F.pmod(-start, F.lit(block_s))
    near = counts.join(F.broadcast(floors), first_block.eqNullSafe(F.col("_block")), "left")
    return near.where(F.col(count_col) >= F.coalesce("_floor", F.lit(1))).select(*counts.columns)
