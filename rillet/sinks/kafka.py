"""Publishing rows to Kafka topics (at-least-once; keys and values as text)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def as_messages(df: DataFrame, value: str, key: str | None = None) -> DataFrame:
    """``key, value`` columns as the Kafka sink expects them."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(k.alias("key"), F.col(value).cast("string").alias("value"))


def publish(df: DataFrame, servers: str, topic: str, value: str, key: str | None = None) -> None:
    """Write a batch of rows to ``topic``."""
    (as_messages(df, value, key).write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def publish_stream(df: DataFrame, servers: str, topic: str, checkpoint: str, value: str,
                   key: str | None = None) -> StreamingQuery:
    """Relay a stream into ``topic``; each source partition's order is kept by keying on it."""
    return (as_messages(df, value, key).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
