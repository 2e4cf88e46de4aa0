"""Order and payment streams (``order_events``, ``pay_events``; times in epoch ms).

Joins are equi-joins on ``order_id`` (plus the window for window joins) with the time range as a
residual condition, so they hash-partition on the order and never form cross products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.joins import interval_join, window_start
from rillet.session import ensure_utc
from rillet.sources.tables import read_table

# Interval join bounds, ms relative to the order's time (both included).
PAY_LOWER_MS = -2000
PAY_UPPER_MS = 2000
# Tumbling window of the window join and co-group.
TRADE_WINDOW_MS = 5000
# Largest gap, either way, between an order and its payment for them to match.
RECONCILE_TIMEOUT_MS = 5000


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base_dir, "order_events")


def _pays(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base_dir, "pay_events")


def order_pay_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order row with each payment of the same order within 2 s either way."""
    o = _orders(spark, base_dir).where(F.col("event_time").isNotNull()).select(
        "order_id", F.col("event_time").alias("order_time"))
    p = _pays(spark, base_dir).where(F.col("event_time").isNotNull()).select(
        "order_id", F.col("event_time").alias("pay_time"), "channel")
    j = interval_join(o, p, "order_id", "order_time", "pay_time", PAY_LOWER_MS, PAY_UPPER_MS)
    return j.select(o["order_id"], "order_time", "pay_time", "channel")


def _windowed(df: DataFrame, time_col: str) -> DataFrame:
    return df.where(F.col(time_col).isNotNull()).withColumn(
        "window_start", window_start(time_col, TRADE_WINDOW_MS))


def order_pay_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order and payment rows of the same order in the same 5 s tumbling window."""
    o = _windowed(_orders(spark, base_dir).select("order_id", F.col("event_time").alias("order_time")), "order_time")
    p = _windowed(_pays(spark, base_dir).select("order_id", F.col("event_time").alias("pay_time"), "channel"),
                  "pay_time")
    j = o.join(p, ["order_id", "window_start"], "inner")
    return j.select("order_id", "window_start", "order_time", "pay_time", "channel")


def order_pay_window_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order and 5 s window, both sides' times; a side without rows gives an empty array."""
    o = _windowed(_orders(spark, base_dir).select("order_id", "event_time"), "event_time") \
        .select("order_id", "window_start", F.col("event_time").alias("t"), F.lit(True).alias("is_order"))
    p = _windowed(_pays(spark, base_dir).select("order_id", "event_time"), "event_time") \
        .select("order_id", "window_start", F.col("event_time").alias("t"), F.lit(False).alias("is_order"))
    g = o.unionByName(p).groupBy("order_id", "window_start").agg(
        F.array_sort(F.collect_list(F.when(F.col("is_order"), F.col("t")))).alias("order_times"),
        F.array_sort(F.collect_list(F.when(~F.col("is_order"), F.col("t")))).alias("pay_times"))
    return g


def reconcile(orders: DataFrame, pays: DataFrame, timeout_ms: int = RECONCILE_TIMEOUT_MS) -> DataFrame:
    """Pair each order with its payment, whichever came first; report unmatched sides.

    Per order: the earliest order time and the earliest payment (ties by channel). Both sides are
    reduced per ``order_id`` before a full outer join on it, so the join reuses their partitioning.
    """
    o = orders.where(F.col("event_time").isNotNull()).groupBy("order_id") \
        .agg(F.min("event_time").alias("order_time"))
    first_pay = F.min(F.struct(F.col("event_time").alias("t"), F.col("channel").alias("c")))
    p = pays.where(F.col("event_time").isNotNull()).groupBy("order_id").agg(first_pay.alias("_p")) \
        .select("order_id", F.col("_p.t").alias("pay_time"), F.col("_p.c").alias("channel"))
    j = o.join(p, "order_id", "full_outer")
    both = F.col("order_time").isNotNull() & F.col("pay_time").isNotNull()
    ok = both & (F.abs(F.col("order_time") - F.col("pay_time")) <= F.lit(timeout_ms))
    matched = j.where(ok).select("order_id", F.lit("matched").alias("status"), "order_time", "pay_time", "channel")
    rest = j.where(~ok)
    lone_orders = rest.where(F.col("order_time").isNotNull()).select(
        "order_id", F.lit("order_unmatched").alias("status"), "order_time",
        F.lit(None).cast("bigint").alias("pay_time"), F.lit(None).cast("string").alias("channel"))
    lone_pays = rest.where(F.col("pay_time").isNotNull()).select(
        "order_id", F.lit("pay_unmatched").alias("status"), F.lit(None).cast("bigint").alias("order_time"),
        "pay_time", "channel")
    return matched.unionByName(lone_orders).unionByName(lone_pays)


def order_pay_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order matched with its payment within 5 s, or its sides reported unmatched."""
    return reconcile(_orders(spark, base_dir), _pays(spark, base_dir))


def reconcile_hourly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconciliation rows per UTC hour, status and channel (``none`` for no channel)."""
    r = order_pay_reconcile(spark, base_dir)
    t = F.coalesce("order_time", "pay_time")
    return r.groupBy(F.date_trunc("hour", F.timestamp_millis(t)).alias("hour"), "status",
                     F.coalesce("channel", F.lit("none")).alias("channel")) \
        .agg(F.count(F.lit(1)).alias("n"))


def trade_stream_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and payments as one stream of ``order_id, kind, detail, event_time``."""
    o = _orders(spark, base_dir).select("order_id", F.lit("order").alias("kind"),
                                        F.col("event_type").alias("detail"), "event_time")
    p = _pays(spark, base_dir).select("order_id", F.lit("pay").alias("kind"),
                                      F.col("channel").alias("detail"), "event_time")
    return o.unionByName(p)


def trade_co_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and payments, each mapped in its own way, as one stream of ``order_id, label, at``."""
    o = _orders(spark, base_dir).select(
        "order_id", F.concat(F.lit("order:"), F.col("event_type")).alias("label"),
        F.timestamp_millis("event_time").alias("at"))
    p = _pays(spark, base_dir).select(
        "order_id", F.concat(F.lit("paid via "), F.upper("channel")).alias("label"),
        F.timestamp_millis("event_time").alias("at"))
    return o.unionByName(p)


ORDER_PAY_INTERVAL_JOIN_SQL = """
SELECT o.order_id, o.event_time AS order_time, p.event_time AS pay_time, p.channel
FROM order_events o JOIN pay_events p
  ON o.order_id = p.order_id AND p.event_time BETWEEN o.event_time - 2000 AND o.event_time + 2000
"""

ORDER_PAY_WINDOW_JOIN_SQL = """
SELECT o.order_id, o.event_time - o.event_time % 5000 AS window_start, o.event_time AS order_time,
       p.event_time AS pay_time, p.channel
FROM order_events o JOIN pay_events p
  ON o.order_id = p.order_id AND o.event_time - o.event_time % 5000 = p.event_time - p.event_time % 5000
"""

ORDER_PAY_WINDOW_COGROUP_SQL = """
WITH u AS (SELECT order_id, event_time - event_time % 5000 AS ws, event_time AS t, true AS is_order
           FROM order_events WHERE event_time IS NOT NULL
           UNION ALL
           SELECT order_id, event_time - event_time % 5000, event_time, false FROM pay_events WHERE event_time IS NOT NULL)
SELECT order_id, ws AS window_start,
       coalesce(list_sort(list(t) FILTER (WHERE is_order)), []) AS order_times,
       coalesce(list_sort(list(t) FILTER (WHERE NOT is_order)), []) AS pay_times
FROM u GROUP BY 1, 2
"""

ORDER_PAY_RECONCILE_SQL = """
WITH o AS (SELECT order_id, min(event_time) AS order_time FROM order_events WHERE event_time IS NOT NULL GROUP BY 1),
     p AS (SELECT order_id, min({'t': event_time, 'c': channel}) AS fp FROM pay_events WHERE event_time IS NOT NULL GROUP BY 1),
     j AS (SELECT coalesce(o.order_id, p.order_id) AS order_id, o.order_time, p.fp.t AS pay_time, p.fp.c AS channel,
                  o.order_time IS NOT NULL AND p.fp IS NOT NULL AND abs(o.order_time - p.fp.t) <= 5000 AS ok
           FROM o FULL OUTER JOIN p ON o.order_id = p.order_id)
SELECT order_id, 'matched' AS status, order_time, pay_time, channel FROM j WHERE ok
UNION ALL SELECT order_id, 'order_unmatched', order_time, NULL, NULL FROM j WHERE NOT ok AND order_time IS NOT NULL
UNION ALL SELECT order_id, 'pay_unmatched', NULL, pay_time, channel FROM j WHERE NOT ok AND pay_time IS NOT NULL
"""

RECONCILE_HOURLY_SUMMARY_SQL = f"""
SELECT date_trunc('hour', make_timestamp(coalesce(order_time, pay_time) * 1000)) AS hour, status,
       coalesce(channel, 'none') AS channel, count(*) AS n
FROM ({ORDER_PAY_RECONCILE_SQL}) r GROUP BY 1, 2, 3
"""

TRADE_STREAM_UNION_SQL = """
SELECT order_id, 'order' AS kind, event_type AS detail, event_time FROM order_events
UNION ALL SELECT order_id, 'pay', channel, event_time FROM pay_events
"""

TRADE_CO_MAP_SQL = """
SELECT order_id, 'order:' || event_type AS label, make_timestamp(event_time * 1000) AS at FROM order_events
UNION ALL SELECT order_id, 'paid via ' || upper(channel), make_timestamp(event_time * 1000) FROM pay_events
"""
