"""Routing rows to outputs chosen by the caller."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_by_partition_number(df: DataFrame, root: str, partition_col: str, partitions: int,
                              fmt: str = "parquet") -> None:
    """Place every row in the output partition its ``partition_col`` names (0..partitions-1) and
    write each partition's rows to its own files: the number is used as the partition id
    directly, not hashed."""
    placed = df.repartitionById(partitions, F.col(partition_col))
    placed.write.mode("errorifexists").format(fmt).save(root)


def write_by_tag(df: DataFrame, root: str, tag_col: str, tags: Sequence[str] | None = None,
                 fmt: str = "parquet") -> list[str]:
    """Deliver each tag's rows to its own output folder ``<root>/<tag>``; with ``tags``, only
    those (several tags delivered together go to one folder named after them)."""
    if tags:
        name = "+".join(tags)
        df.where(F.col(tag_col).isin(*tags)).write.mode("errorifexists").format(fmt).save(f"{root}/{name}")
        return [f"{root}/{name}"]
    df.write.mode("errorifexists").partitionBy(tag_col).format(fmt).save(root)
    return [root]
