"""Changelogs of grouped aggregates, computed over ordered input.

A continuously updated aggregate emits a new version of its group's row whenever an input row
changes it. In upsert form only the new row is emitted; in retract form each change is a
retraction of the old row followed by the new one. Here the versions are computed in batch:
per group and along the processing order, running counts give the state after every row, and a
comparison with the previous state keeps only real changes. The running counts use the
skew-safe ordered scans of ``rillet.operators.ordered``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.ordered import prefix_sums


def with_first_flags(df: DataFrame, group: Sequence[str], values: Sequence[str],
                     order: Sequence[str]) -> DataFrame:
    """Add ``_new_<v>`` = 1 on the first row (along ``order``) of each ``(group, v)`` with a
    non-null ``v``, else 0.

    The first rows are found by an aggregation (combined map-side, so a hot ``(group, v)`` pair
    shrinks before the shuffle) and joined back on ``group + order``, which is unique per row, so
    the join has no hot key either. Group columns must not be null; ``order`` must be unique
    within a group.
    """
    out = df
    for v in values:
        firsts = (df.where(F.col(v).isNotNull()).groupBy(*group, v)
                  .agg(F.min(F.struct(*[F.col(o) for o in order])).alias("_o"))
                  .select(*group, *[F.col(f"_o.{o}").alias(o) for o in order],
                          F.lit(1).alias(f"_new_{v}")))
        out = out.join(firsts, on=[*group, *order], how="left").fillna(0, [f"_new_{v}"])
    return out


def running_distinct_versions(df: DataFrame, group: Sequence[str], order: Sequence[str],
                              bucket: Column, count_rows: str | None = None,
                              distinct: Sequence[str] = ()) -> DataFrame:
    """State after every row: ``count_rows`` (rows so far) and ``<v>`` distinct counts so far."""
    d = with_first_flags(df, group, distinct, order)
    sums = {count_rows: F.lit(1).cast("long")} if count_rows else {}
    sums.update({f"_run_{v}": f"_new_{v}" for v in distinct})
    d = prefix_sums(d, group, order, sums, bucket)
    return d.drop(*[f"_new_{v}" for v in distinct])


def latest_version(versions: DataFrame, group: Sequence[str], order: Sequence[str],
                   cols: Sequence[str]) -> DataFrame:
    """The last version of each group: the final state of the upsert changelog."""
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(o) for o in order]))
    return versions.groupBy(*group).agg(last.alias("_v")).select(
        *group, *[F.col(f"_v.{c}").alias(c) for c in cols])


def retract_changelog(versions: DataFrame, group: Sequence[str], order: Sequence[str],
                      cols: Sequence[str]) -> DataFrame:
    """The retract form of a changelog of versions (one row per change, ``order`` unique per
    group): each version after the first emits ``is_add = false`` with the previous values, then
    ``is_add = true`` with the new ones; ``step`` orders the rows within a group."""
    w = Window.partitionBy(*group).orderBy(*[F.col(o) for o in order])
    d = versions.withColumn("_n", F.row_number().over(w))
    d = d.withColumn("_prev", F.lag(F.struct(*[F.col(c) for c in cols]), 1).over(w))
    pairs = F.array(
        F.struct(F.lit(False).alias("is_add"), F.col("_prev").alias("v"), (F.col("_n") * 2 - 1).alias("step")),
        F.struct(F.lit(True).alias("is_add"), F.struct(*[F.col(c) for c in cols]).alias("v"),
                 (F.col("_n") * 2).alias("step")))
    e = d.select(*group, F.explode(pairs).alias("_e")).where(F.col("_e.v").isNotNull())
    return e.select(*group, F.col("_e.step").cast("long").alias("step"), F.col("_e.is_add").alias("is_add"),
                    *[F.col(f"_e.v.{c}").alias(c) for c in cols])
