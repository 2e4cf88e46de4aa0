"""Connected components of links, and tables that later steps read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import checkpoint_root


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder; where ``spark.checkpoint.dir`` is unset, one in the warehouse, which executors share too."""
    return checkpoint_root(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")


def saved(rows: DataFrame) -> DataFrame:
    """The rows, computed once and read from the shared checkpoint folder from then on."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every linked id other than its component's smallest; `links` has columns a and b.

    Each round hangs every id's larger neighbours, then its smaller ones, under its smallest; the number of rounds
    grows with the logarithm of the number of ids. Links to itself or to null count for nothing.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(small.union(least).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
