"""Jobs over page visits (``page_visits``: visit_id, user_name, user_id, url, visit_time text).

``visit_id`` is the arrival number. Grouping by ``visit_time`` compares the text exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.text import ascii_words
from rillet.functions.time import strict_second_ts
from rillet.operators.ordered import arrival_bucket, prefix_count, prefix_sum, previous_row
from rillet.session import ensure_utc
from rillet.sources.tables import read_table

# User name selected by the append-only SQL filter by default.
WATCH_NAME = "Crawler"
# User id watched by the per-visit-time distinct counts by default.
WATCH_USER = 9990000000077
# Period of the hot-page report and the idle time after which a page's count restarts.
HOT_PERIOD_S = 5
HOT_IDLE_S = 1000
# Window of the url word counts, in seconds.
URL_WORD_WINDOW_S = 5
VISIT_BUCKET = 1_000_000
PERIOD_BUCKET = 100_000
# Pause that ends a session, and seconds of visits of one user that meet in one task.
SESSION_GAP_S = 1800
SESSION_BUCKET_S = 86_400


def _visits(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base_dir, "page_visits")


def click_append_filter(spark: SparkSession, base_dir: str, name: str = WATCH_NAME,
                        view: str = "page_visits_view") -> DataFrame:
    """The visits of one user name, selected in SQL over the visit table registered as a view.

    The same statement runs unchanged over a streaming view and yields an append-only stream.
    """
    _visits(spark, base_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT visit_id, user_name, url FROM {view} WHERE user_name = :name",
                     args={"name": name})


def user_click_counts_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits per user name as is (null names form one group): the keyed table's final rows."""
    return _visits(spark, base_dir).groupBy("user_name").agg(F.count(F.lit(1)).alias("clicks"))


def visit_time_pv_uv(spark: SparkSession, base_dir: str, watch: int = WATCH_USER) -> DataFrame:
    """Per visit_time text: visits, distinct users, and whether the watched user appears."""
    return _visits(spark, base_dir).groupBy("visit_time").agg(
        F.count(F.lit(1)).alias("pv"), F.countDistinct("user_id").alias("uv"),
        F.countDistinct(F.when(F.col("user_id") == F.lit(watch), F.col("user_id"))).alias("uv_watch"))


def visit_stats_changelog(spark: SparkSession, base_dir: str, watch: int = WATCH_USER) -> DataFrame:
    """Additions of the retract changelog of ``(uv, uv_watch)`` per visit_time, one per version.

    Both counts only grow, and they change exactly at the first visit of a new user in a group; so
    the versions are the first visits of each ``(visit_time, user_id)`` in visit_id order, the
    version number is the distinct count reached, and ``uv_watch`` flips once the watched user's
    first visit has passed.
    """
    v = _visits(spark, base_dir)
    firsts = v.groupBy("visit_time", "user_id").agg(F.min("visit_id").alias("first_id"))
    numbered = prefix_count(firsts, ["visit_time"], ["first_id"], "uv", arrival_bucket("first_id", VISIT_BUCKET))
    watch_first = firsts.where(F.col("user_id") == F.lit(watch)).select(
        "visit_time", F.col("first_id").alias("watch_id"))
    out = numbered.join(watch_first, "visit_time", "left")
    uv_watch = F.when(F.col("watch_id").isNotNull() & (F.col("first_id") >= F.col("watch_id")), 1).otherwise(0)
    return out.select("visit_time", F.col("uv").cast("int").alias("version"),
                      F.col("uv").cast("bigint").alias("uv"), uv_watch.cast("bigint").alias("uv_watch"))


def visit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per visit_time: the hour of its latest visit, visits with a user id, distinct users."""
    v = _visits(spark, base_dir)
    return v.groupBy("visit_time").agg(
        F.date_format(F.max(strict_second_ts(F.col("visit_time"))), "HH").alias("hour_text"),
        F.count("user_id").alias("visits"), F.countDistinct("user_id").alias("users"))


def hot_words_periodic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every 5 s period, each visited url's running count; a count restarts after 1000 s idle.

    Visits are first counted per url and period; the restart rule only looks at the gap between a
    period's first visit and the previous visited period's last one (gaps inside a period are under
    5 s), so the ordered scans run over periods, not visits.
    """
    v = _visits(spark, base_dir).withColumn("_t", F.unix_seconds(strict_second_ts(F.col("visit_time")))) \
        .where(F.col("_t").isNotNull())
    per = v.groupBy("url", (F.col("_t") - F.pmod(F.col("_t"), F.lit(HOT_PERIOD_S))).alias("period")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    bucket = F.floor(F.col("period") / F.lit(HOT_PERIOD_S * PERIOD_BUCKET)).cast("long")
    d = previous_row(per, ["url"], ["period"], ["_last"], bucket)
    reset = (F.col("prev__last").isNotNull() & ((F.col("_first") - F.col("prev__last")) >= HOT_IDLE_S)).cast("long")
    d = prefix_sum(d.withColumn("_reset", reset), ["url"], ["period"], "_reset", "_session", bucket)
    d = prefix_sum(d, ["url", "_session"], ["period"], "_n", "total", bucket)
    return d.select("url", F.timestamp_seconds(F.col("period") + HOT_PERIOD_S).alias("period_end"),
                    F.col("total").cast("bigint").alias("total"))


def windowed_url_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of visited urls per 5 s window of visit time."""
    v = _visits(spark, base_dir).withColumn("_t", F.unix_seconds(strict_second_ts(F.col("visit_time")))) \
        .where(F.col("_t").isNotNull())
    w = v.select((F.col("_t") - F.pmod(F.col("_t"), F.lit(URL_WORD_WINDOW_S))).alias("_s"),
                 F.explode(ascii_words("url")).alias("word"))
    agg = w.groupBy("_s", "word").agg(F.count(F.lit(1)).alias("count"))
    return agg.select(F.timestamp_seconds("_s").alias("window_start"),
                      F.timestamp_seconds(F.col("_s") + URL_WORD_WINDOW_S).alias("window_end"), "word", "count")


def visit_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's visits cut into sessions at every pause of 30 minutes or more.

    Visits without a readable time are left out; there is no longest session, so sessions are counted per url
    before they are put together, and a crawler's endless one stays spread over many tasks.
    """
    v = _visits(spark, base_dir).select("user_id", "visit_id", "url", F.unix_seconds(strict_second_ts("visit_time")).alias("_t"))
    bucket = F.floor(F.col("_t") / F.lit(SESSION_BUCKET_S)).cast("long")
    v = previous_row(v.where(F.col("_t").isNotNull()), ["user_id"], ["_t", "visit_id"], ["_t"], bucket)
    starts = (F.col("prev__t").isNull() | (F.col("_t") - F.col("prev__t") >= SESSION_GAP_S)).cast("long")
    v = prefix_sum(v.withColumn("_starts", starts), ["user_id"], ["_t", "visit_id", F.desc("_starts")], "_starts", "_session", bucket)
    visit = F.struct("_t", "visit_id", "url")
    urls = v.groupBy("user_id", "_session", "url").agg(
        F.count(F.lit(1)).alias("_n"), F.min(visit).alias("_entry"), F.max(visit).alias("_exit"))
    sessions = urls.groupBy("user_id", "_session").agg(
        F.sum("_n").alias("visits"), F.count("url").alias("pages"), F.min("_entry").alias("_entry"), F.max("_exit").alias("_exit"))
    return sessions.select("user_id", F.timestamp_seconds("_entry._t").alias("session_start"),
                           F.timestamp_seconds("_exit._t").alias("session_end"), "visits", "pages",
                           F.col("_entry.url").alias("entry_url"), F.col("_exit.url").alias("exit_url"))


def page_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which page follows each page within a session, a null one where the session ends, and how often.

    A page is a url without its query. ``share`` is the part of all moves from the page.
    """
    v = _visits(spark, base_dir).select("user_id", "visit_id", F.substring_index("url", "?", 1).alias("page"),
                                        F.unix_seconds(strict_second_ts("visit_time")).alias("_t"))
    # Backwards in time, the previous row is the next visit.
    backwards = [-F.col("_t"), -F.col("visit_id")]
    bucket = -F.floor(F.col("_t") / F.lit(SESSION_BUCKET_S)).cast("long")
    v = previous_row(v.where(F.col("_t").isNotNull()), ["user_id"], backwards, ["_t", "page"], bucket, "next_")
    following = F.when(F.col("next__t") - F.col("_t") < SESSION_GAP_S, F.col("next_page"))
    per_user = v.groupBy("page", following.alias("next_page"), "user_id").agg(F.count(F.lit(1)).alias("_n"))
    moves = per_user.groupBy("page", "next_page").agg(F.sum("_n").alias("moves"), F.count(F.lit(1)).alias("users"))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("page")))


# DuckDB form of the readable visit times.
_VISIT_TS = ("CASE WHEN regexp_full_match(visit_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
             "THEN try_strptime(visit_time, '%Y-%m-%d %H:%M:%S') END")

CLICK_APPEND_FILTER_SQL = "SELECT visit_id, user_name, url FROM page_visits WHERE user_name = 'Crawler'"

USER_CLICK_COUNTS_UPSERT_SQL = "SELECT user_name, count(*) AS clicks FROM page_visits GROUP BY 1"

VISIT_TIME_PV_UV_SQL = """
SELECT visit_time, count(*) AS pv, count(DISTINCT user_id) AS uv,
       count(DISTINCT user_id) FILTER (WHERE user_id = 9990000000077) AS uv_watch
FROM page_visits GROUP BY 1
"""

VISIT_STATS_CHANGELOG_SQL = """
WITH s AS (SELECT visit_id, visit_time, user_id,
                  count(DISTINCT user_id) OVER w AS uv,
                  count(DISTINCT user_id) FILTER (WHERE user_id = 9990000000077) OVER w AS uv_watch
           FROM page_visits WINDOW w AS (PARTITION BY visit_time ORDER BY visit_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
     c AS (SELECT *, lag(uv) OVER p AS puv, lag(uv_watch) OVER p AS pw
           FROM s WINDOW p AS (PARTITION BY visit_time ORDER BY visit_id)),
     e AS (SELECT visit_time, visit_id, uv, uv_watch FROM c
           WHERE puv IS NULL OR puv <> uv OR pw <> uv_watch)
SELECT visit_time, CAST(row_number() OVER (PARTITION BY visit_time ORDER BY visit_id) AS INTEGER) AS version,
       uv, uv_watch
FROM e
"""

VISIT_SUMMARY_SQL = f"""
SELECT visit_time, strftime(max({_VISIT_TS}), '%H') AS hour_text, count(user_id) AS visits,
       count(DISTINCT user_id) AS users
FROM page_visits GROUP BY 1
"""

HOT_WORDS_PERIODIC_SQL = f"""
WITH v AS (SELECT visit_id, url, epoch({_VISIT_TS})::BIGINT AS t FROM page_visits WHERE {_VISIT_TS} IS NOT NULL),
     g AS (SELECT *, lag(t) OVER (PARTITION BY url ORDER BY t, visit_id) AS pt FROM v),
     s AS (SELECT *, sum(CASE WHEN pt IS NOT NULL AND t - pt >= 1000 THEN 1 ELSE 0 END)
                       OVER (PARTITION BY url ORDER BY t, visit_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess
           FROM g),
     c AS (SELECT *, count(*) OVER (PARTITION BY url, sess ORDER BY t, visit_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt FROM s)
SELECT url, make_timestamp((t - t % 5 + 5) * 1000000) AS period_end, arg_max(cnt, (t, visit_id)) AS total
FROM c GROUP BY 1, 2
"""

WINDOWED_URL_WORD_COUNT_SQL = f"""
WITH v AS (SELECT epoch({_VISIT_TS})::BIGINT AS t, regexp_split_to_array(lower(url), '[^a-z0-9_]+') AS ws
           FROM page_visits WHERE {_VISIT_TS} IS NOT NULL),
     w AS (SELECT t - t % 5 AS s, unnest(ws) AS word FROM v)
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 5) * 1000000) AS window_end,
       word, count(*) AS count
FROM w WHERE word <> '' GROUP BY 1, 2, 3
"""

VISIT_SESSIONS_SQL = f"""
WITH v AS (SELECT user_id, visit_id, url, {_VISIT_TS} AS t FROM page_visits WHERE {_VISIT_TS} IS NOT NULL),
     g AS (SELECT *, lag(t) OVER (PARTITION BY user_id ORDER BY t, visit_id) AS pt FROM v),
     s AS (SELECT *, sum(CASE WHEN pt IS NULL OR t - pt >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                       OVER (PARTITION BY user_id ORDER BY t, visit_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
           FROM g)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS visits, count(DISTINCT url) AS pages,
       arg_min(url, (t, visit_id)) AS entry_url, arg_max(url, (t, visit_id)) AS exit_url
FROM s GROUP BY user_id, n
"""

PAGE_FLOW_SQL = f"""
WITH v AS (SELECT user_id, visit_id, split_part(url, '?', 1) AS page, {_VISIT_TS} AS t FROM page_visits WHERE {_VISIT_TS} IS NOT NULL),
     n AS (SELECT user_id, page, CASE WHEN lead(t) OVER w - t < INTERVAL 30 MINUTE THEN lead(page) OVER w END AS next_page
           FROM v WINDOW w AS (PARTITION BY user_id ORDER BY t, visit_id))
SELECT page, next_page, count(*) AS moves, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM n GROUP BY 1, 2
"""
