"""Tables that a stream keeps current by adding rows and withdrawing those that no longer hold."""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rillet.streaming.replay import run_available, scratch_dir, table_stream
from rillet.streaming.stateful import ship_by_value, use_rocksdb_state


class CountChanges(StatefulProcessor):
    """Per key: the last count sent out, which the next one withdraws."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.sent = handle.getValueState("sent", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        (before,) = self.sent.get() or (0,)
        now = before + sum(1 for _ in rows)
        self.sent.update((now,))
        if before:
            yield Row(user_id=key[0], purchases=before, change=-1)
        yield Row(user_id=key[0], purchases=now, change=1)

    def close(self) -> None:
        pass


def purchase_count_changes(behavior: DataFrame) -> DataFrame:
    """``user_id, purchases, change``: a shopper's old number of purchases withdrawn (-1) and the new one added (1).

    Rows equal in all columns are one purchase, also if they arrive far apart.
    """
    use_rocksdb_state(behavior.sparkSession)
    ship_by_value(sys.modules[__name__])
    bought = behavior.where("behavior = 'buy'").dropDuplicates().select("user_id")
    return bought.groupBy("user_id").transformWithState(
        statefulProcessor=CountChanges(), outputStructType="user_id long, purchases long, change long", outputMode="Append", timeMode="None")


def shoppers_by_purchases(changes: DataFrame) -> DataFrame:
    """The table that the changes add up to: how many shoppers have bought how often."""
    return changes.groupBy("purchases").agg(F.sum("change").alias("shoppers")).where("shoppers > 0")


def purchase_count_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many shoppers have bought once, twice and so on, from the changes that a stream of purchases has sent out."""
    run = scratch_dir(spark, "purchase-counts")
    changes = purchase_count_changes(table_stream(spark, base_dir, "behavior_log"))
    run_available(changes.writeStream.format("parquet").option("path", f"{run}/changes").option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    return shoppers_by_purchases(spark.read.parquet(f"{run}/changes"))


PURCHASE_COUNT_DISTRIBUTION_SQL = """
SELECT purchases, count(*) AS shoppers
FROM (SELECT user_id, count(*) AS purchases FROM (SELECT DISTINCT * FROM behavior_log WHERE behavior = 'buy') b GROUP BY user_id) u
GROUP BY purchases
"""
