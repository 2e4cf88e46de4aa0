"""Fastest routes over the roads that cars were seen to take (``car_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans.cars import checkpoint_travel_times
from rillet.session import checkpoint_root
from rillet.streaming.replay import default_checkpoint_root

# Parts of a second in which times are added up. Whole numbers add up to the same sum in any order.
TICKS = 1 << 28


def fastest_routes(roads: DataFrame) -> DataFrame:
    """``from_point, to_point, total_s, next_point`` of the fastest route between any two connected points.

    ``roads`` has one row per ``from_point`` and other ``to_point`` with its ``seconds``, 0 or more. Each round joins the
    routes that the last one found or improved with all routes, which doubles the number of roads in a route; the
    rounds grow with the logarithm of the longest route's roads. Every road takes at least one tick, so no route
    goes in circles. Of equally fast routes, the one with the smallest next point is told.
    """
    ticks = F.greatest(F.floor(F.col("seconds") * TICKS), F.lit(1)).cast("long")
    roads = roads.select("from_point", "to_point", ticks.alias("ticks")).checkpoint()
    routes = improved = roads
    while not improved.isEmpty():
        onward = routes.select(F.col("from_point").alias("over"), F.col("to_point"), F.col("ticks").alias("rest"))
        longer = (improved.withColumnRenamed("to_point", "over").join(onward, "over").where("from_point <> to_point")
                  .groupBy("from_point", "to_point").agg(F.min(F.col("ticks") + F.col("rest")).alias("found")))
        merged = routes.join(longer, ["from_point", "to_point"], "full").select(
            "from_point", "to_point", F.least("ticks", "found").alias("ticks"),
            F.coalesce(F.col("found") < F.col("ticks"), F.col("ticks").isNull()).alias("better")).checkpoint()
        routes, improved = merged.drop("better"), merged.where("better").drop("better")
    # The first road of a fastest route and the rest of the route take exactly its time.
    rest = routes.select(F.col("from_point").alias("next_point"), "to_point", F.col("ticks").alias("rest"))
    first = roads.withColumnsRenamed({"to_point": "next_point", "ticks": "first"})
    through = first.join(rest, "next_point").select("from_point", "to_point", (F.col("first") + F.col("rest")).alias("ticks"), "next_point")
    direct = roads.withColumn("next_point", F.col("to_point"))
    told = through.unionByName(direct).join(routes, ["from_point", "to_point", "ticks"], "left_semi")
    return told.groupBy("from_point", "to_point", "ticks").agg(F.min("next_point").alias("next_point")).select(
        "from_point", "to_point", (F.col("ticks") / TICKS).alias("total_s"), "next_point")


def checkpoint_fastest_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fastest route between any two road checkpoints, by the mean times of observed trips."""
    checkpoint_root(spark, default_checkpoint_root(spark))
    trips = checkpoint_travel_times(spark, base_dir).where("from_point <> to_point")
    return fastest_routes(trips.select("from_point", "to_point", F.col("avg_s").alias("seconds")))
