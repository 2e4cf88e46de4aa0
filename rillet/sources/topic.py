"""Message topics: broker reads, JSON decoding under a declared schema, replay and relay.

A topic table has the columns a broker delivers: ``topic, part_no, msg_offset, msg_key,
msg_time, value``. The same decoding runs on a batch DataFrame of stored messages and on a
streaming DataFrame from ``kafka_source``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.json import is_object, parse_object
from rillet.functions.time import iso_ts, second_utc_ts
from rillet.operators.dedupe import one_row_per_key

MESSAGE_ID = ["topic", "part_no", "msg_offset"]
# Declared schema of the behaviour messages: every field is read as text.
USER_LOG_DDL = "user_id string, item_id string, category_id string, behavior string, ts string"
BEHAVIOR_TOPIC = "user_behavior"
RETRY_TOPIC = "user_behavior_retry"
EVENT_FIELDS = ["user_id", "item_id", "category_id", "behavior", "ts"]


def kafka_source(spark: SparkSession, servers: str, topics: str | None = None,
                 pattern: str | None = None, starting: str = "earliest",
                 starting_timestamp: int | None = None, max_per_trigger: int | None = None,
                 streaming: bool = True) -> DataFrame:
    """Read a Kafka topic (or every topic matching ``pattern``) as broker-shaped rows.

    ``starting`` is ``earliest``, ``latest`` or a JSON offsets map; ``starting_timestamp`` (epoch
    ms) starts every partition at that time instead; ``max_per_trigger`` caps rows per micro-batch
    (pacing only, never the rows). New partitions and matching topics are picked up as they
    appear. Source positions live in the query checkpoint, not in consumer-group offsets.
    """
    reader = spark.readStream if streaming else spark.read
    r = reader.format("kafka").option("kafka.bootstrap.servers", servers)
    if pattern:
        r = r.option("subscribePattern", pattern)
    else:
        r = r.option("subscribe", topics)
    if starting_timestamp is not None:
        r = r.option("startingTimestamp", str(starting_timestamp))
    else:
        r = r.option("startingOffsets", starting)
    if max_per_trigger and streaming:
        r = r.option("maxOffsetsPerTrigger", str(max_per_trigger))
    raw = r.load()
    return raw.select(
        "topic", F.col("partition").alias("part_no"), F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("timestamp").alias("msg_time"),
        F.col("value").cast("string").alias("value"))


def unique_messages(messages: DataFrame) -> DataFrame:
    """Each ``(topic, part_no, msg_offset)`` once: redelivered copies collapse."""
    return one_row_per_key(messages, MESSAGE_ID)


def decode_user_log(messages: DataFrame) -> DataFrame:
    """Add ``_j`` (the parsed value) and ``_ok`` (value is a complete JSON object)."""
    j = parse_object(F.col("value"), USER_LOG_DDL)
    return messages.withColumn("_j", j).withColumn("_ok", F.coalesce(is_object(F.col("_j")), F.lit(False)))


def typed_user_log(messages: DataFrame) -> DataFrame:
    """Accepted behaviour messages as typed rows.

    Only topic ``user_behavior``; null or malformed values are rejected; fields are text (a bare
    number gives its digits); ``ts`` is an ISO-8601 time, null when unreadable.
    """
    d = decode_user_log(unique_messages(messages.where(F.col("topic") == BEHAVIOR_TOPIC)))
    j = F.col("_j")
    return d.where("_ok").select(
        "part_no", "msg_offset",
        j["user_id"].alias("user_id"), j["item_id"].alias("item_id"),
        j["category_id"].alias("category_id"), j["behavior"].alias("behavior"),
        iso_ts(j["ts"]).alias("ts"))


def rejected_user_log(messages: DataFrame, need_ts: bool = False) -> DataFrame:
    """Behaviour messages that are not complete JSON objects (or, with ``need_ts``, lack a
    readable ``ts``), with their offsets: the quarantine."""
    d = decode_user_log(unique_messages(messages.where(F.col("topic") == BEHAVIOR_TOPIC)))
    bad = ~F.col("_ok")
    if need_ts:
        bad = bad | iso_ts(F.col("_j")["ts"]).isNull()
    return d.where(bad).select("topic", "part_no", "msg_offset", "msg_key", "value")


def _archive_rows(messages: DataFrame) -> DataFrame:
    """Messages of the behaviour topics, retries included, with their typed fields and whether these are ``complete``."""
    d = decode_user_log(messages.where(F.col("topic").isin(BEHAVIOR_TOPIC, RETRY_TOPIC)))
    j = F.col("_j")
    d = d.select("topic", "part_no", "msg_offset", "msg_key", "value", *(j[c].alias(c) for c in EVENT_FIELDS[:-1]), second_utc_ts(j["ts"]).alias("ts"))
    return d.withColumn("complete", F.expr("user_id IS NOT NULL AND item_id IS NOT NULL AND behavior IS NOT NULL AND ts IS NOT NULL"))


def archive_events(messages: DataFrame) -> DataFrame:
    """Each event of the behaviour topics once, whatever messages carried it, with the UTC ``day`` it happened."""
    events = _archive_rows(messages).where("complete").select(*EVENT_FIELDS).distinct()
    return events.select(F.to_date("ts").alias("day"), *EVENT_FIELDS)


def archive_rejects(messages: DataFrame) -> DataFrame:
    """Messages of the behaviour topics that tell no complete event, each once, with their offsets."""
    rejected = _archive_rows(messages).where("NOT complete").select(*MESSAGE_ID, "msg_key", "value")
    return one_row_per_key(rejected, MESSAGE_ID)


def replay_from(messages: DataFrame, start_ts, topic: str = BEHAVIOR_TOPIC) -> DataFrame:
    """Messages of ``topic`` appended at or after ``start_ts``, each once."""
    m = messages.where((F.col("topic") == topic) & (F.col("msg_time") >= F.lit(start_ts)))
    return unique_messages(m).select("part_no", "msg_offset", "msg_time", "msg_key", "value")


def relay_matching(messages: DataFrame, pattern: str) -> DataFrame:
    """Messages of every topic whose whole name matches ``pattern``, each once, key and value kept."""
    m = messages.where(F.col("topic").rlike(f"^(?:{pattern})$"))
    return unique_messages(m).select(
        F.col("topic").alias("src_topic"), F.col("part_no").alias("src_part"),
        F.col("msg_offset").alias("src_offset"), "msg_key", "value")
