"""Explicit data distribution: random, round-robin, by key hash, or into one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def redistribute(df: DataFrame, mode: str, n: int | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Spread rows over ``n`` partitions.

    ``random`` assigns each row a random partition, ``round_robin`` deals rows out in turn,
    ``hash`` places equal ``keys`` together, and ``single`` gathers everything in one partition
    (only for small results: one task then holds all rows).
    """
    if mode == "random":
        return df.repartition(n, F.rand())
    if mode == "round_robin":
        return df.repartition(n)
    if mode == "hash":
        return df.repartition(n, *keys) if n else df.repartition(*keys)
    if mode == "single":
        return df.coalesce(1)
    raise ValueError(f"unknown distribution mode {mode!r}")
