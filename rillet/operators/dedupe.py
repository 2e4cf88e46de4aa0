"""Collapsing repeated deliveries of the same record.

``one_row_per_key`` keeps one row per key as an aggregation: it combines map-side, so a key
delivered many times shrinks before the shuffle, and it picks the smallest row of a key, so the
choice is the same on every run even if copies were to differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for each distinct ``keys``, columns in their original order."""
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in others])).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])
