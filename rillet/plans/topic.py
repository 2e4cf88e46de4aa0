"""Jobs over the JSON behaviour topic (``user_log_topic``, stored broker messages).

Every job first collapses redelivered copies by ``(topic, part_no, msg_offset)`` and decodes
values under a declared schema; rejected messages go to a quarantine with their offsets.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.time import hour_label
from rillet.operators.changelog import latest_version, running_distinct_versions
from rillet.plans.shop import hot_items
from rillet.session import ensure_utc
from rillet.sinks.archive import append_new
from rillet.sources.tables import read_table
from rillet.sources.topic import (EVENT_FIELDS, MESSAGE_ID, archive_events, archive_rejects, rejected_user_log,
                                  relay_matching, replay_from, typed_user_log)
from rillet.streaming.replay import scratch_dir

# Default start of the replay: 2026-03-05 00:00:00 UTC.
REPLAY_START = _dt.datetime(2026, 3, 5, 0, 0, 0, tzinfo=_dt.timezone.utc)
# Default relay subscription: every topic whose name starts with user_behavior.
RELAY_PATTERN = "user_behavior.*"
# Order buckets of the changelog scan: offsets per bucket, and bucket stride per partition.
OFFSET_BUCKET = 1_000_000
PARTITION_STRIDE = 1 << 32


def _topic(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base_dir, "user_log_topic")


def typed_user_log_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted behaviour messages, typed under the declared schema."""
    return typed_user_log(_topic(spark, base_dir))


def user_log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of the page-view counts: malformed values, or no readable ts."""
    return rejected_user_log(_topic(spark, base_dir), need_ts=True)


def malformed_user_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that the declared schema doesn't accept, with their offsets."""
    return rejected_user_log(_topic(spark, base_dir))


def accepted_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages counted by the hourly page views: typed rows with a readable ts."""
    return typed_user_log_rows(spark, base_dir).where(F.col("ts").isNotNull())


def hourly_pv_uv_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ``yyyy-MM-dd HH:00`` (UTC): messages and distinct non-null user ids."""
    rows = accepted_views(spark, base_dir)
    return rows.groupBy(hour_label("ts").alias("dt")).agg(
        F.count(F.lit(1)).alias("pv"), F.countDistinct("user_id").alias("uv"))


def hourly_pv_uv_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The upsert changelog: ``(dt, part_no, msg_offset, pv, uv)`` after every accepted message,
    processing partitions one after another, each in offset order."""
    rows = accepted_views(spark, base_dir).select(
        hour_label("ts").alias("dt"), "part_no", "msg_offset", "user_id")
    bucket = (F.col("part_no").cast("long") * F.lit(PARTITION_STRIDE)
              + F.floor(F.col("msg_offset") / F.lit(OFFSET_BUCKET)).cast("long"))
    v = running_distinct_versions(rows, ["dt"], ["part_no", "msg_offset"], bucket,
                                  count_rows="pv", distinct=["user_id"])
    return v.select("dt", "part_no", "msg_offset", F.col("pv").cast("bigint").alias("pv"),
                    F.col("_run_user_id").cast("bigint").alias("uv"))


def hourly_pv_uv_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final state of the hourly upsert changelog: the last version of each hour."""
    versions = hourly_pv_uv_versions(spark, base_dir)
    return latest_version(versions, ["dt"], ["part_no", "msg_offset"], ["pv", "uv"])


def pv_uv_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views and distinct users per (day, hour), per day, and in total."""
    rows = accepted_views(spark, base_dir).select(
        F.to_date("ts").alias("day"), F.hour("ts").cast("int").alias("hour"), "user_id")
    return rows.rollup("day", "hour").agg(
        F.count(F.lit(1)).alias("pv"), F.countDistinct("user_id").alias("uv"))


def hot_items_from_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hot-item leaderboard on the topic: top three text item ids per sliding hour window."""
    rows = typed_user_log_rows(spark, base_dir).where(
        (F.col("behavior") == "pv") & F.col("item_id").isNotNull() & F.col("ts").isNotNull())
    views = rows.select("item_id", F.unix_seconds("ts").alias("ts"))
    return hot_items(views)


def load_archive(messages: DataFrame, archive: str, quarantine: str) -> None:
    """Load messages into the daily archive; loading the same or overlapping messages again adds nothing twice."""
    append_new(archive_events(messages), archive, EVENT_FIELDS, partition="day")
    append_new(archive_rejects(messages), quarantine, MESSAGE_ID)


def behavior_archive_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """All behaviour topics loaded into a clean archive with one partition per event day; returns the archive."""
    run = scratch_dir(spark, "behavior-archive")
    messages = _topic(spark, base_dir)
    load_archive(messages, f"{run}/events", f"{run}/rejected")
    return spark.read.schema(archive_events(messages).schema).parquet(f"{run}/events").select("day", *EVENT_FIELDS)


def topic_relay_keyed(spark: SparkSession, base_dir: str, pattern: str = RELAY_PATTERN) -> DataFrame:
    """Messages of topics matching ``pattern`` (whole name), each once, ready to relay."""
    return relay_matching(_topic(spark, base_dir), pattern)


def topic_replay_from_time(spark: SparkSession, base_dir: str, start=REPLAY_START) -> DataFrame:
    """Behaviour-topic messages appended at or after ``start``."""
    return replay_from(_topic(spark, base_dir), start)


# DuckDB form of the accepted, typed behaviour messages.
TYPED_USER_LOG_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, part_no, msg_offset) * FROM user_log_topic WHERE topic = 'user_behavior')
SELECT part_no, msg_offset, value->>'user_id' AS user_id, value->>'item_id' AS item_id,
       value->>'category_id' AS category_id, value->>'behavior' AS behavior,
       timezone('UTC', try_cast(value->>'ts' AS TIMESTAMPTZ)) AS ts
FROM m WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
"""

BEHAVIOR_ARCHIVE_DAILY_SQL = """
SELECT DISTINCT CAST(ts AS DATE) AS day, user_id, item_id, category_id, behavior, ts
FROM (SELECT value->>'user_id' AS user_id, value->>'item_id' AS item_id, value->>'category_id' AS category_id, value->>'behavior' AS behavior,
             CASE WHEN regexp_full_match(value->>'ts', '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z') THEN timezone('UTC', try_cast(value->>'ts' AS TIMESTAMPTZ)) END AS ts
      FROM user_log_topic
      WHERE topic IN ('user_behavior', 'user_behavior_retry') AND json_valid(value) AND json_type(value) = 'OBJECT') e
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND behavior IS NOT NULL AND ts IS NOT NULL
"""

HOURLY_PV_UV_UPSERT_SQL = f"""
SELECT strftime(ts, '%Y-%m-%d %H:00') AS dt, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM ({TYPED_USER_LOG_SQL}) t WHERE ts IS NOT NULL GROUP BY 1
"""

HOURLY_PV_UV_CHANGELOG_SQL = HOURLY_PV_UV_UPSERT_SQL

USER_LOG_REJECTS_SQL = f"""
SELECT DISTINCT ON (topic, part_no, msg_offset) topic, part_no, msg_offset, msg_key, value
FROM user_log_topic
WHERE topic = 'user_behavior'
  AND (part_no, msg_offset) NOT IN (SELECT (part_no, msg_offset) FROM ({TYPED_USER_LOG_SQL}) t WHERE ts IS NOT NULL)
"""

HOURLY_PV_UV_VERSIONS_SQL = f"""
SELECT strftime(ts, '%Y-%m-%d %H:00') AS dt, part_no, msg_offset,
       count(*) OVER w AS pv, count(DISTINCT user_id) OVER w AS uv
FROM ({TYPED_USER_LOG_SQL}) t WHERE ts IS NOT NULL
WINDOW w AS (PARTITION BY strftime(ts, '%Y-%m-%d %H:00') ORDER BY part_no, msg_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PV_UV_ROLLUP_SQL = f"""
SELECT CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM ({TYPED_USER_LOG_SQL}) t WHERE ts IS NOT NULL
GROUP BY ROLLUP (CAST(ts AS DATE), CAST(hour(ts) AS INTEGER))
"""

HOT_ITEMS_FROM_TOPIC_SQL = f"""
WITH v AS (SELECT item_id, epoch(ts)::BIGINT AS ts FROM ({TYPED_USER_LOG_SQL}) t
           WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL),
     w AS (SELECT item_id, ts - ts % 300 - 300 * k AS start FROM v, range(12) r(k)),
     c AS (SELECT item_id, start, count(*) AS views FROM w GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY start ORDER BY views DESC, item_id) AS rank FROM c)
SELECT make_timestamp(start * 1000000) AS window_start, make_timestamp((start + 3600) * 1000000) AS window_end,
       CAST(rank AS INTEGER) AS rank, item_id, views
FROM r WHERE rank <= 3
"""

TOPIC_RELAY_KEYED_SQL = """
SELECT DISTINCT ON (topic, part_no, msg_offset) topic AS src_topic, part_no AS src_part,
       msg_offset AS src_offset, msg_key, value
FROM user_log_topic WHERE regexp_full_match(topic, 'user_behavior.*')
"""

TOPIC_REPLAY_FROM_TIME_SQL = """
SELECT DISTINCT ON (topic, part_no, msg_offset) part_no, msg_offset, timezone('UTC', msg_time) AS msg_time, msg_key, value
FROM user_log_topic WHERE topic = 'user_behavior' AND msg_time >= TIMESTAMPTZ '2026-03-05 00:00:00+00'
"""
