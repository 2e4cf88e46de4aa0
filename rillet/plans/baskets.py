"""What shoppers buy together (``behavior_log``).

Counting pairs takes the square of a basket's size. That is little for ordinary baskets, but a reseller's basket of
a hundred thousand items would give billions of pairs. Items of large baskets are therefore first put into classes
that lie in exactly the same large baskets, and the classes are paired instead: a few large baskets give few classes,
however many items they hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.windows import top_n
from rillet.session import checkpoint_root, ensure_utc
from rillet.sources.tables import read_table
from rillet.streaming.replay import default_checkpoint_root

# Items named along with each item.
COMPANIONS = 3
# Items from which a basket is a large one.
LARGE_BASKET = 1000


def _pairs(rows: DataFrame, member: str) -> DataFrame:
    """``one, other, n``: how many baskets hold both members, each with itself too."""
    return (rows.withColumnRenamed(member, "one").join(rows.withColumnRenamed(member, "other"), "basket")
            .groupBy("one", "other").agg(F.count(F.lit(1)).alias("n")))


def companions(baskets: DataFrame, n: int = COMPANIONS, large: int = LARGE_BASKET) -> DataFrame:
    """``item, rank, other, baskets``: the ``n`` items that most baskets hold along with an item, ties by item.

    ``baskets`` has a row per ``basket`` and ``item``, each once. ``large`` decides how pairs are counted, not which.
    """
    sizes = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= large)
    held = baskets.join(sizes, "basket", "left_semi")
    counted = _pairs(baskets.join(sizes, "basket", "left_anti"), "item").where("one <> other")

    # A class is named by two hashes over its large baskets, 128 bits in all.
    classes = held.groupBy("item").agg(F.struct(F.bit_xor(F.xxhash64("basket")), F.bit_xor(F.xxhash64("basket", F.lit(1)))).alias("class"))
    shared = _pairs(held.join(classes, "item").select("basket", "class").distinct(), "class")
    # Items of one class share their best companions. An item may be among them itself, so there is one to spare.
    first = top_n(classes, ["class"], [F.col("item").asc()], n + 1).select(F.col("class").alias("other"), F.col("item").alias("companion"))
    best = top_n(shared.join(first, "other"), ["one"], [F.col("n").desc(), F.col("companion").asc()], n + 1)
    by_class = classes.join(best.select(F.col("one").alias("class"), "companion", "n"), "class").where("item <> companion")

    both = (counted.join(classes.select(F.col("item").alias("one"), F.col("class").alias("class_one")), "one", "left")
            .join(classes.select(F.col("item").alias("other"), F.col("class").alias("class_other")), "other", "left")
            .join(shared.select(F.col("one").alias("class_one"), F.col("other").alias("class_other"), F.col("n").alias("more")),
                  ["class_one", "class_other"], "left"))
    found = (both.select(F.col("one").alias("item"), "other", (F.col("n") + F.coalesce("more", F.lit(0))).alias("n"))
             .unionByName(by_class.select("item", F.col("companion").alias("other"), "n")))
    # A pair found both ways has its whole count in the first.
    pairs = found.groupBy("item", "other").agg(F.max("n").alias("baskets"))
    return top_n(pairs, ["item"], [F.col("baskets").desc(), F.col("other").asc()], n).select("item", "rank", "other", "baskets")


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every item, the three items most often bought by the same user on the same UTC day.

    ``share`` is the part of the item's baskets that hold the other one too.
    """
    ensure_utc(spark)
    checkpoint_root(spark, default_checkpoint_root(spark))
    bought = read_table(spark, base_dir, "behavior_log").where("behavior = 'buy' AND item_id IS NOT NULL AND ts IS NOT NULL")
    day = F.floor(F.col("ts") / F.lit(86_400)).cast("int")
    baskets = bought.select(F.struct("user_id", day.alias("day")).alias("basket"), F.col("item_id").alias("item")).distinct().checkpoint()
    holders = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("held"))
    return companions(baskets).join(holders, "item").select(
        F.col("item").alias("item_id"), F.col("rank").cast("int").alias("rank"), F.col("other").alias("other_item_id"), "baskets",
        (F.col("baskets") / F.col("held")).alias("share"))


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, item_id FROM behavior_log
           WHERE behavior = 'buy' AND item_id IS NOT NULL AND ts IS NOT NULL),
     h AS (SELECT item_id, count(*) AS held FROM b GROUP BY 1),
     p AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS baskets
           FROM b x JOIN b y ON x.user_id = y.user_id AND x.day = y.day AND x.item_id <> y.item_id GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY baskets DESC, other_item_id) AS rank FROM p)
SELECT item_id, CAST(rank AS INTEGER) AS rank, other_item_id, baskets, baskets / held AS share
FROM r JOIN h USING (item_id) WHERE rank <= 3
"""
