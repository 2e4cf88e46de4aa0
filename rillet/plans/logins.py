"""Login alerts over ``login_log`` (log_id, user_id, ip, event_type, event_time seconds).

A match is two adjacent events of a user (ordered by event time, then log_id) that are both
``fail`` and less than 2 s apart. The previous event of each user comes from a bucketed ordered
scan, so a user with a burst of millions of attempts still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.dedupe import one_row_per_key
from rillet.operators.sequences import adjacent_pairs
from rillet.session import ensure_utc
from rillet.sources.tables import read_table

# Strict upper bound, in seconds, on the gap between two matching failures.
MATCH_WITHIN_S = 2
FAIL = "fail"
# Seconds of event time per order bucket of the per-user scan.
TIME_BUCKET_S = 3_600


def login_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login events, each ``log_id`` once (repeated rows are copies of one event)."""
    ensure_utc(spark)
    return one_row_per_key(read_table(spark, base_dir, "login_log"), ["log_id"])


def consecutive_fail_matches(events: DataFrame, within_s: int = MATCH_WITHIN_S) -> DataFrame:
    """Pairs of adjacent ``fail`` events of a user less than ``within_s`` seconds apart.

    Returns ``user_id, first_log_id, second_log_id, first_time, second_time, first_ip, second_ip``.
    """
    bucket = F.floor(F.col("event_time") / F.lit(TIME_BUCKET_S)).cast("long")
    d = adjacent_pairs(events.select("log_id", "user_id", "ip", "event_type", "event_time"),
                       "user_id", ["event_time", "log_id"], ["log_id", "event_type", "event_time", "ip"], bucket)
    m = d.where((F.col("prev_event_type") == FAIL) & (F.col("event_type") == FAIL)
                & ((F.col("event_time") - F.col("prev_event_time")) < F.lit(within_s)))
    return m.select("user_id", F.col("prev_log_id").alias("first_log_id"), F.col("log_id").alias("second_log_id"),
                    F.col("prev_event_time").alias("first_time"), F.col("event_time").alias("second_time"),
                    F.col("prev_ip").alias("first_ip"), F.col("ip").alias("second_ip"))


def login_fail_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users failing to log in twice in a row within two seconds, one row per match."""
    return consecutive_fail_matches(login_events(spark, base_dir)).drop("first_ip", "second_ip")


def login_alert_users_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and UTC day of the first failure: matches and distinct addresses involved."""
    m = consecutive_fail_matches(login_events(spark, base_dir))
    day = F.to_date(F.timestamp_seconds("first_time")).alias("day")
    ips = m.select("user_id", day, F.explode(F.array("first_ip", "second_ip")).alias("ip"))
    alerts = m.groupBy("user_id", day).agg(F.count(F.lit(1)).alias("alerts"))
    addrs = ips.groupBy("user_id", "day").agg(F.countDistinct("ip").alias("ips"))
    return alerts.join(addrs, ["user_id", "day"], "inner")


LOGIN_FAIL_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT ON (log_id) * FROM login_log),
     p AS (SELECT *, lag(log_id) OVER w AS p_id, lag(event_type) OVER w AS p_type, lag(event_time) OVER w AS p_time
           FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time, log_id))
SELECT user_id, p_id AS first_log_id, log_id AS second_log_id, p_time AS first_time, event_time AS second_time
FROM p WHERE p_type = 'fail' AND event_type = 'fail' AND event_time - p_time < 2
"""

LOGIN_ALERT_USERS_DAILY_SQL = """
WITH e AS (SELECT DISTINCT ON (log_id) * FROM login_log),
     p AS (SELECT *, lag(log_id) OVER w AS p_id, lag(event_type) OVER w AS p_type, lag(event_time) OVER w AS p_time,
                  lag(ip) OVER w AS p_ip
           FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time, log_id)),
     m AS (SELECT user_id, CAST(make_timestamp(p_time * 1000000) AS DATE) AS day, p_ip, ip
           FROM p WHERE p_type = 'fail' AND event_type = 'fail' AND event_time - p_time < 2)
SELECT a.user_id, a.day, a.alerts, b.ips
FROM (SELECT user_id, day, count(*) AS alerts FROM m GROUP BY 1, 2) a
JOIN (SELECT user_id, day, count(DISTINCT x) AS ips
      FROM (SELECT user_id, day, p_ip AS x FROM m UNION ALL SELECT user_id, day, ip FROM m) GROUP BY 1, 2) b
USING (user_id, day)
"""
