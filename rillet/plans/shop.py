"""Jobs over the shop behaviour log (``behavior_log``: user, item, category, behavior, ts seconds).

The behaviour log is the largest table, with one item holding about a tenth of the rows and a
crawler user everywhere. Every aggregation here combines map-side before its shuffle, distinct
counts shuffle on ``(group, user)`` rather than on the group alone, and sliding windows are
fanned out only after collapsing rows into per-slot counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.json import encode_row
from rillet.functions.time import hour_label
from rillet.operators.ordered import running_max_before
from rillet.operators.windows import sliding_counts, top_n, top_window_counts
from rillet.session import ensure_utc
from rillet.sources.tables import read_table

# Sliding window of the hot-item ranking: one hour, every five minutes, top three.
HOT_WINDOW_S = 3600
HOT_SLIDE_S = 300
HOT_TOP_N = 3
# Logarithms of the numbers of registers of an hour's sketch and of an item's daily one. The relative standard
# deviation is about 0.8 by the root of the number of registers: 0.3% and 0.7%.
HOURLY_SKETCH_BITS = 16
ITEM_DAILY_SKETCH_BITS = 14
# Name under which the processed-row counter is published.
ROWS_METRIC = "rows_processed"
# Age at which an item left in a cart counts as abandoned.
ABANDONED_AFTER_S = 86_400
BEHAVIOR_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts"]


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base_dir, "behavior_log")


def _views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page-view rows with an item and a time."""
    return _log(spark, base_dir).where(
        (F.col("behavior") == "pv") & F.col("item_id").isNotNull() & F.col("ts").isNotNull())


def item_sliding_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per item in one-hour windows sliding by five minutes."""
    counts = sliding_counts(_views(spark, base_dir), "item_id", "ts", HOT_WINDOW_S, HOT_SLIDE_S)
    return counts.select("item_id", "window_end", "views")


def hot_items(views: DataFrame, item: str = "item_id", ts: str = "ts", size_s: int = HOT_WINDOW_S,
              slide_s: int = HOT_SLIDE_S, n: int = HOT_TOP_N) -> DataFrame:
    """Top ``n`` items per sliding window by views, ties by item ascending."""
    counts = top_window_counts(views, item, ts, size_s, slide_s, n)
    ranked = top_n(counts, ["window_start"], [F.col("views").desc(), F.col(item).asc()], n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int").alias("rank"),
                         item, "views")


def hot_items_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most viewed items of every one-hour window sliding by five minutes."""
    return hot_items(_views(spark, base_dir))


def leaderboard_text(top: DataFrame, item: str = "item_id") -> DataFrame:
    """One text report per window: ``No<rank>: item=<item> views=<views>`` lines in rank order."""
    line = F.format_string("No%d: item=%s views=%d", F.col("rank"), F.col(item).cast("string"), F.col("views"))
    lines = F.array_sort(F.collect_list(F.struct(F.col("rank"), line.alias("line"))))
    return top.groupBy("window_end").agg(
        F.array_join(F.transform(lines, lambda x: x["line"]), "\n").alias("report"))


def hot_items_leaderboard_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """One text leaderboard per sliding window, its top three items in rank order."""
    return leaderboard_text(hot_items_report(spark, base_dir))


def hourly_uv_bloom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct viewing users per tumbling UTC hour.

    One mergeable sketch per hour: partial sketches are built in every task and merged after the shuffle, so no
    single task sees all users of an hour. Sketches of quiet hours stay small.
    """
    views = _log(spark, base_dir).where(
        (F.col("behavior") == "pv") & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    start = F.col("ts") - F.pmod(F.col("ts"), F.lit(3600))
    agg = views.groupBy(start.alias("_s")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(HOURLY_SKETCH_BITS))).alias("_uv"))
    return agg.select(F.timestamp_seconds("_s").alias("window_start"),
                      F.timestamp_seconds(F.col("_s") + 3600).alias("window_end"),
                      F.col("_uv").cast("double").alias("uv_estimate"))


def item_daily_uv_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct viewers per item and UTC day.

    One mergeable sketch per group; sketches of small groups stay small, so the long tail costs little.
    """
    views = _log(spark, base_dir).where(
        (F.col("behavior") == "pv") & F.col("item_id").isNotNull() & F.col("user_id").isNotNull()
        & F.col("ts").isNotNull())
    day = F.to_date(F.timestamp_seconds("ts")).alias("day")
    return views.groupBy("item_id", day).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(ITEM_DAILY_SKETCH_BITS))).cast("double").alias("uv_estimate"))


def item_behavior_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item and UTC day: views, carts, favourites, purchases, and distinct viewing/buying users."""
    rows = _log(spark, base_dir).where(F.col("item_id").isNotNull() & F.col("ts").isNotNull())
    kinds = {"pv": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}
    # Counting each user first leaves one row per user for the distinct counts.
    per_user = rows.groupBy("item_id", F.to_date(F.timestamp_seconds("ts")).alias("day"), "user_id").agg(
        *(F.count(F.when(F.col("behavior") == kind, F.lit(1))).alias(name) for name, kind in kinds.items()))
    return per_user.groupBy("item_id", "day").agg(
        *(F.sum(name).alias(name) for name in kinds),
        F.count(F.when(F.col("pv") > 0, F.col("user_id"))).alias("pv_users"),
        F.count(F.when(F.col("buys") > 0, F.col("user_id"))).alias("buy_users"))


def category_hourly_pv_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly views and distinct viewers per category (null category is its own group)."""
    rows = _log(spark, base_dir).where((F.col("behavior") == "pv") & F.col("ts").isNotNull())
    return rows.groupBy("category_id", hour_label(F.timestamp_seconds("ts")).alias("dt")).agg(
        F.count(F.lit(1)).alias("pv"), F.countDistinct("user_id").alias("uv"))


def category_item_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: non-null item values and rows."""
    return _log(spark, base_dir).groupBy("category_id").agg(
        F.count("item_id").alias("items"), F.count(F.lit(1)).alias("row_count"))


def behavior_dedup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct behaviour rows (nulls equal) with their number of copies."""
    return _log(spark, base_dir).groupBy(*BEHAVIOR_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def behavior_lines(rows: DataFrame) -> DataFrame:
    """``bucket, line``: each row with a time as a comma line in its ``yyyy-MM-dd--HH`` bucket."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in BEHAVIOR_COLUMNS]
    return rows.where(F.col("ts").isNotNull()).select(
        F.date_format(F.timestamp_seconds("ts"), "yyyy-MM-dd--HH").alias("bucket"),
        F.concat_ws(",", *fields).alias("line"))


def behavior_hourly_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour rows as text lines with their hour bucket (the content of the hourly folders)."""
    return behavior_lines(_log(spark, base_dir))


def behavior_json_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row as a topic message: key = user id text, value = compact JSON without null fields."""
    rows = _log(spark, base_dir)
    return rows.select(F.col("user_id").cast("string").alias("msg_key"),
                       encode_row(*BEHAVIOR_COLUMNS).alias("value"))


def count_rows_observed(df: DataFrame, name: str = ROWS_METRIC) -> tuple[DataFrame, Observation]:
    """Attach a named row counter to ``df``; the Observation holds it once an action has run."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias(name)), obs


def processed_row_metric(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row with the number of rows read; the same count is published as ``rows_processed``."""
    observed, _ = count_rows_observed(_log(spark, base_dir))
    return observed.agg(F.count(F.lit(1)).alias(ROWS_METRIC))


def user_retention_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users first seen on each UTC day, how many are active on each later day, and their share.

    Rows are first reduced to a user's active days, so the later steps hold at most one row per user and day.
    """
    day = F.floor(F.col("ts") / F.lit(86_400)).cast("int")
    active = _log(spark, base_dir).where(F.col("ts").isNotNull()).select("user_id", day.alias("_day")).distinct()
    first = F.min("_day").over(Window.partitionBy("user_id"))
    later = active.withColumn("_first", first).groupBy("_first", (F.col("_day") - F.col("_first")).alias("days_after")).agg(
        F.count(F.lit(1)).alias("users"))
    everyone = F.max("users").over(Window.partitionBy("_first"))
    return later.select(F.date_from_unix_date("_first").alias("first_day"), "days_after", "users", (F.col("users") / everyone).alias("share"))


def item_view_to_buy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per purchased item: purchases, those that follow a view by the same user, and the mean delay since the latest one.

    Repeated rows count once. A view at the second of the purchase precedes it.
    """
    rows = _log(spark, base_dir).where(F.col("behavior").isin("pv", "buy") & F.col("item_id").isNotNull() & F.col("ts").isNotNull())
    rows = rows.select(*BEHAVIOR_COLUMNS).distinct().withColumn("_buys", F.col("behavior") == "buy")
    day = F.floor(F.col("ts") / F.lit(86_400)).cast("long")
    seen = running_max_before(rows, ["ts", "_buys"], F.when(~F.col("_buys"), F.col("ts")), "_viewed", day, ["user_id", "item_id"])
    return seen.where("_buys").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("buys"), F.count("_viewed").alias("viewed_buys"), F.avg(F.col("ts") - F.col("_viewed")).alias("avg_delay_s"))


def abandoned_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items that a user put in the cart at least a day before the log's end and hasn't bought since.

    ``viewed_again`` tells whether the user has looked at the item after that.
    """
    rows = _log(spark, base_dir).where(F.col("item_id").isNotNull() & F.col("ts").isNotNull())
    latest = [F.max(F.when(F.col("behavior") == kind, F.col("ts"))).alias(f"_{kind}") for kind in ("cart", "buy", "pv")]
    per_item = rows.groupBy("user_id", "item_id").agg(*latest)
    # The log's end is a day away if any day's last row is: one row per day to compare with.
    day_ends = rows.groupBy((F.col("ts") - F.pmod("ts", F.lit(86_400))).alias("_day")).agg(F.max("ts").alias("_end"))
    left = per_item.where(F.col("_buy").isNull() | (F.col("_buy") < F.col("_cart"))).join(
        F.broadcast(day_ends), F.col("_end") >= F.col("_cart") + ABANDONED_AFTER_S, "left_semi")
    return left.select("user_id", "item_id", F.timestamp_seconds("_cart").alias("carted_at"),
                       F.coalesce(F.col("_pv") > F.col("_cart"), F.lit(False)).alias("viewed_again"))


HOT_ITEMS_REPORT_SQL = """
WITH v AS (SELECT item_id, ts FROM behavior_log WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL),
     s AS (SELECT item_id, ts - (ts % 300 + 300) % 300 AS slot FROM v),
     w AS (SELECT item_id, slot - 300 * k AS start FROM s, range(12) t(k)),
     c AS (SELECT item_id, start, count(*) AS views FROM w GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY start ORDER BY views DESC, item_id) AS rank FROM c)
SELECT make_timestamp(start * 1000000) AS window_start, make_timestamp((start + 3600) * 1000000) AS window_end,
       CAST(rank AS INTEGER) AS rank, item_id, views
FROM r WHERE rank <= 3
"""

ITEM_SLIDING_VIEW_COUNTS_SQL = """
WITH v AS (SELECT item_id, ts FROM behavior_log WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL),
     w AS (SELECT item_id, ts - (ts % 300 + 300) % 300 - 300 * k AS start FROM v, range(12) t(k))
SELECT item_id, make_timestamp((start + 3600) * 1000000) AS window_end, count(*) AS views
FROM w GROUP BY 1, 2
"""

HOT_ITEMS_LEADERBOARD_TEXT_SQL = f"""
SELECT window_end, string_agg(printf('No%d: item=%d views=%d', rank, item_id, views), chr(10) ORDER BY rank) AS report
FROM ({HOT_ITEMS_REPORT_SQL}) h GROUP BY window_end
"""

ITEM_BEHAVIOR_FUNNEL_DAILY_SQL = """
SELECT item_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day,
       count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs,
       count(*) FILTER (WHERE behavior = 'buy') AS buys,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS pv_users,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buy_users
FROM behavior_log WHERE item_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_HOURLY_PV_UV_SQL = """
SELECT category_id, strftime(make_timestamp(ts * 1000000), '%Y-%m-%d %H:00') AS dt,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM behavior_log WHERE behavior = 'pv' AND ts IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_ITEM_COUNT_SQL = """
SELECT category_id, count(item_id) AS items, count(*) AS row_count FROM behavior_log GROUP BY 1
"""

BEHAVIOR_DEDUP_STREAM_SQL = """
SELECT user_id, item_id, category_id, behavior, ts, count(*) AS copies
FROM behavior_log GROUP BY ALL
"""

BEHAVIOR_HOURLY_FILES_SQL = """
SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m-%d--%H') AS bucket,
       concat_ws(',', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(item_id AS VARCHAR), ''),
                 coalesce(CAST(category_id AS VARCHAR), ''), coalesce(behavior, ''), CAST(ts AS VARCHAR)) AS line
FROM behavior_log WHERE ts IS NOT NULL
"""

BEHAVIOR_JSON_MESSAGES_SQL = """
SELECT CAST(user_id AS VARCHAR) AS msg_key,
       '{' || concat_ws(',',
           CASE WHEN user_id IS NOT NULL THEN '"user_id":' || user_id END,
           CASE WHEN item_id IS NOT NULL THEN '"item_id":' || item_id END,
           CASE WHEN category_id IS NOT NULL THEN '"category_id":' || category_id END,
           CASE WHEN behavior IS NOT NULL THEN '"behavior":' || to_json(behavior) END,
           CASE WHEN ts IS NOT NULL THEN '"ts":' || ts END) || '}' AS value
FROM behavior_log
"""

PROCESSED_ROW_METRIC_SQL = "SELECT count(*) AS rows_processed FROM behavior_log"

USER_RETENTION_DAILY_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day FROM behavior_log WHERE ts IS NOT NULL),
     f AS (SELECT day, min(day) OVER (PARTITION BY user_id) AS first_day FROM a),
     c AS (SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, count(*) AS users FROM f GROUP BY 1, 2)
SELECT first_day, days_after, users, users / max(users) OVER (PARTITION BY first_day) AS share FROM c
"""

ITEM_VIEW_TO_BUY_SQL = """
WITH d AS (SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM behavior_log
           WHERE item_id IS NOT NULL AND ts IS NOT NULL),
     b AS (SELECT * FROM d WHERE behavior = 'buy'),
     v AS (SELECT DISTINCT user_id, item_id, ts FROM d WHERE behavior = 'pv')
SELECT b.item_id, count(*) AS buys, count(v.ts) AS viewed_buys, avg(b.ts - v.ts) AS avg_delay_s
FROM b ASOF LEFT JOIN v ON b.user_id = v.user_id AND b.item_id = v.item_id AND b.ts >= v.ts
GROUP BY b.item_id
"""

ABANDONED_CARTS_SQL = """
WITH r AS (SELECT * FROM behavior_log WHERE item_id IS NOT NULL AND ts IS NOT NULL),
     c AS (SELECT user_id, item_id, max(ts) AS t FROM r WHERE behavior = 'cart' GROUP BY 1, 2)
SELECT user_id, item_id, make_timestamp(t * 1000000) AS carted_at,
       EXISTS (SELECT 1 FROM r WHERE r.user_id = c.user_id AND r.item_id = c.item_id AND behavior = 'pv' AND ts > t) AS viewed_again
FROM c
WHERE t <= (SELECT max(ts) FROM r) - 86400
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = c.user_id AND r.item_id = c.item_id AND behavior = 'buy' AND ts >= t)
"""
