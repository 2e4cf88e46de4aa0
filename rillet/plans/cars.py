"""Jobs over road checkpoint readings (``car_readings``: seq, point_id, car_id, event_time text, speed).

``seq`` is the arrival number. Per-car logic follows ``seq`` (or event time, then ``seq``);
running values use arrival buckets of ``SEQ_BUCKET`` so a car with a huge share of the readings
still spreads over many tasks. Late-data jobs share one classification of every reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.time import strict_second_ts
from rillet.operators.late import accepted, classify_lateness, too_late
from rillet.operators.ordered import arrival_bucket, prefix_sum, previous_row
from rillet.operators.sequences import (block_averages, jump_alerts, ordered_path, path_prefixes,
                                        sentinel_segments)
from rillet.session import ensure_utc
from rillet.sources.tables import read_table

SEQ_BUCKET = 1_000_000
# Seconds of one car's passes that meet in one task.
TRIP_BUCKET_S = 86_400
# Speed rise over the previous reading that raises an alert.
JUMP_DELTA = 30
# Readings per speed block.
BLOCK_SIZE = 3
# Speed value that closes a segment.
SENTINEL_SPEED = 1
# Windows of the late-data jobs: 3 s tumbling, 10 s watermark delay, 2 s allowed lateness.
LATE_WINDOW_MS = 3000
LATE_DELAY_MS = 10_000
LATE_GRACE_MS = 2000


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base_dir, "car_readings")


def _bucket():
    return arrival_bucket("seq", SEQ_BUCKET)


def typed_readings(readings: DataFrame) -> DataFrame:
    """Readings whose time is exactly ``yyyy-MM-dd HH:mm:ss`` (a real UTC time), typed."""
    ts = strict_second_ts(F.col("event_time"))
    d = readings.withColumn("event_ts", ts).where(F.col("event_ts").isNotNull())
    return d.select("seq", "point_id", "car_id", "event_ts",
                    F.unix_millis("event_ts").alias("event_ms"),
                    F.date_format("event_ts", "yyyy-MM-dd HH").alias("hour_text"), "speed")


def invalid_readings(readings: DataFrame) -> DataFrame:
    """Readings whose time cannot be read, with their seq: the quarantine."""
    return readings.where(strict_second_ts(F.col("event_time")).isNull())


def car_readings_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with a readable time, typed: event timestamp, epoch ms and hour label."""
    return typed_readings(_readings(spark, base_dir))


def car_reading_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine of the validation: readings whose time cannot be read, with their seq."""
    return invalid_readings(_readings(spark, base_dir)).select("seq", "point_id", "car_id", "event_time", "speed")


def point_hourly_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per checkpoint and UTC hour: readings, distinct cars, mean and max speed."""
    rows = car_readings_typed(spark, base_dir)
    return rows.groupBy("point_id", F.date_trunc("hour", "event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("car_id").alias("cars"),
        F.avg("speed").alias("avg_speed"), F.max("speed").alias("max_speed"))


def _with_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    return _readings(spark, base_dir).where(F.col("speed").isNotNull())


def car_speed_running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running speed total per car along arrival order, one row per reading with a speed."""
    rows = _with_speed(spark, base_dir).select("seq", "car_id", "speed")
    out = prefix_sum(rows, ["car_id"], ["seq"], "speed", "running_speed", _bucket())
    return out.select("seq", "car_id", "speed", F.col("running_speed").cast("bigint").alias("running_speed"))


def speed_jump_alert_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _with_speed(spark, base_dir).select("seq", "point_id", "car_id", "speed")
    return jump_alerts(rows, "car_id", ["seq"], "speed", JUMP_DELTA, _bucket())


def speed_jump_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with a speed, its car's previous speed (0 first) and whether it jumped by >30."""
    return speed_jump_alert_rows(spark, base_dir).select(
        "seq", "car_id", "speed", F.col("prev_speed").cast("bigint").alias("prev_speed"), "alert")


def point_speed_alert_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per checkpoint: readings, alerts, distinct cars and the largest alerted jump."""
    rows = speed_jump_alert_rows(spark, base_dir)
    jump = F.when(F.col("alert"), F.col("speed") - F.col("prev_speed"))
    return rows.groupBy("point_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(F.col("alert"), 1)).alias("alerts"),
        F.countDistinct("car_id").alias("cars"), F.max(jump).cast("bigint").alias("max_jump"))


def speed_block_average(spark: SparkSession, base_dir: str, skip_first: bool = False) -> DataFrame:
    """Integer mean of each car's consecutive blocks of three speeds (arrival order)."""
    rows = _with_speed(spark, base_dir).select("seq", "car_id", "speed")
    out = block_averages(rows, "car_id", ["seq"], "speed", BLOCK_SIZE, _bucket(), skip_first)
    return out.withColumnRenamed("avg", "avg_speed")


def speed_stop_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each car's speeds between sentinel readings (speed 1), reported at the closing sentinel."""
    rows = _with_speed(spark, base_dir).select("seq", "car_id", "speed")
    return sentinel_segments(rows, "car_id", "seq", "speed", SENTINEL_SPEED, _bucket())


def car_trajectory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each car's checkpoints in event-time order (ties by seq)."""
    rows = car_readings_typed(spark, base_dir)
    return ordered_path(rows, "car_id", ["event_ts", "seq"], "point_id")


def car_trajectory_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """On every reading, the car's path so far in event-time order."""
    rows = car_readings_typed(spark, base_dir)
    return path_prefixes(rows, "car_id", "seq", ["event_ts", "seq"], "point_id")


def classified_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every readable reading with its watermark, window and lateness class."""
    rows = car_readings_typed(spark, base_dir).select("seq", "car_id", "event_ts")
    return classify_lateness(rows, "seq", "event_ts", LATE_WINDOW_MS, LATE_DELAY_MS, LATE_GRACE_MS)


def late_tolerant_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted readings per car and 3 s window: count, first and last event time."""
    rows = accepted(classified_readings(spark, base_dir))
    return rows.groupBy("car_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_ts").alias("first_time"),
        F.max("event_ts").alias("last_time"))


def too_late_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The side output: readings too late even for the grace period, with the watermark."""
    return too_late(classified_readings(spark, base_dir)).select("seq", "car_id", "event_ts", "wm")


def late_reading_rate_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour of event time: readings, too-late readings and their share."""
    rows = classified_readings(spark, base_dir)
    agg = rows.groupBy(F.date_trunc("hour", "event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("lateness") == "too_late", 1)).alias("too_late"))
    return agg.withColumn("late_share", F.col("too_late") / F.col("readings"))


def window_firing_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every firing of each car's 3 s window.

    Firing 0 is the on-time firing, when the watermark passes the window: it counts the on-time
    readings. Each reading accepted late fires the window again (firing 1, 2, ...), counting every
    reading accepted so far; ``trigger_seq`` is that late reading's seq (null for firing 0).
    """
    rows = accepted(classified_readings(spark, base_dir))
    keys = ["car_id", "window_start", "window_end"]
    on_time = rows.groupBy(*keys).agg(F.count(F.when(F.col("lateness") == "on_time", 1)).alias("_base"))
    main = on_time.where(F.col("_base") > 0).select(
        *keys, F.lit(0).cast("int").alias("firing"), F.lit(None).cast("bigint").alias("trigger_seq"),
        F.col("_base").alias("n"))
    late = rows.where(F.col("lateness") == "late").select(*keys, "seq")
    late = prefix_sum(late.withColumn("_one", F.lit(1).cast("long")), keys, ["seq"], "_one", "_k",
                      arrival_bucket("seq", SEQ_BUCKET))
    refire = late.join(on_time, keys, "left").select(
        *keys, F.col("_k").cast("int").alias("firing"), F.col("seq").alias("trigger_seq"),
        (F.col("_base") + F.col("_k")).alias("n"))
    return main.unionByName(refire)


def checkpoint_travel_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips between checkpoints: how many, by how many cars, and how long they take.

    A car's readings at one point and second are one pass. Each pass but the last begins a trip to the car's next one.
    """
    passes = typed_readings(_readings(spark, base_dir)).select("car_id", "point_id", F.unix_seconds("event_ts").alias("_t")).distinct()
    bucket = F.floor(F.col("_t") / F.lit(TRIP_BUCKET_S)).cast("long")
    trips = previous_row(passes, ["car_id"], ["_t", "point_id"], ["point_id", "_t"], bucket).where(F.col("prev__t").isNotNull())
    seconds = F.col("_t") - F.col("prev__t")
    per_car = trips.groupBy(F.col("prev_point_id").alias("from_point"), F.col("point_id").alias("to_point"), "car_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(seconds).alias("_sum"), F.min(seconds).alias("_min"), F.max(seconds).alias("_max"))
    return per_car.groupBy("from_point", "to_point").agg(
        F.sum("_n").alias("trips"), F.count(F.lit(1)).alias("cars"), (F.sum("_sum") / F.sum("_n")).alias("avg_s"),
        F.min("_min").alias("min_s"), F.max("_max").alias("max_s"))


# DuckDB form of the readable readings.
TYPED_READINGS_SQL = """
SELECT seq, point_id, car_id, strptime(event_time, '%Y-%m-%d %H:%M:%S') AS event_ts, speed
FROM car_readings
WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

CAR_READINGS_TYPED_SQL = f"""
SELECT seq, point_id, car_id, event_ts, epoch_ms(event_ts) AS event_ms,
       strftime(event_ts, '%Y-%m-%d %H') AS hour_text, speed
FROM ({TYPED_READINGS_SQL}) r
"""

CAR_READING_REJECTS_SQL = f"""
SELECT seq, point_id, car_id, event_time, speed FROM car_readings
WHERE seq NOT IN (SELECT seq FROM ({TYPED_READINGS_SQL}) r)
"""

POINT_HOURLY_SPEED_SQL = f"""
SELECT point_id, date_trunc('hour', event_ts) AS hour, count(*) AS readings, count(DISTINCT car_id) AS cars,
       avg(speed) AS avg_speed, max(speed) AS max_speed
FROM ({TYPED_READINGS_SQL}) r GROUP BY 1, 2
"""

CAR_SPEED_RUNNING_SUM_SQL = """
SELECT seq, car_id, speed,
       CAST(sum(speed) OVER (PARTITION BY car_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_speed
FROM car_readings WHERE speed IS NOT NULL
"""

SPEED_JUMP_ALERTS_SQL = """
SELECT seq, car_id, speed, prev_speed, prev_speed <> 0 AND speed - prev_speed > 30 AS alert
FROM (SELECT seq, car_id, speed, coalesce(lag(speed) OVER (PARTITION BY car_id ORDER BY seq), 0) AS prev_speed
      FROM car_readings WHERE speed IS NOT NULL)
"""

POINT_SPEED_ALERT_COUNTS_SQL = """
WITH a AS (SELECT seq, point_id, car_id, speed,
                  coalesce(lag(speed) OVER (PARTITION BY car_id ORDER BY seq), 0) AS prev_speed
           FROM car_readings WHERE speed IS NOT NULL)
SELECT point_id, count(*) AS readings, count(*) FILTER (WHERE prev_speed <> 0 AND speed - prev_speed > 30) AS alerts,
       count(DISTINCT car_id) AS cars,
       CAST(max(speed - prev_speed) FILTER (WHERE prev_speed <> 0 AND speed - prev_speed > 30) AS BIGINT) AS max_jump
FROM a GROUP BY point_id
"""

SPEED_BLOCK_AVERAGE_SQL = """
WITH p AS (SELECT car_id, speed, row_number() OVER (PARTITION BY car_id ORDER BY seq) AS pos
           FROM car_readings WHERE speed IS NOT NULL)
SELECT car_id, CAST((pos - 1) // 3 + 1 AS BIGINT) AS block_no, CAST(floor(sum(speed) / 3) AS BIGINT) AS avg_speed
FROM p GROUP BY 1, 2 HAVING count(*) = 3
"""

SPEED_STOP_SEGMENTS_SQL = """
WITH s AS (SELECT seq, car_id, speed, CAST(speed = 1 AS INTEGER) AS is_s,
                  sum(CAST(speed = 1 AS INTEGER)) OVER (PARTITION BY car_id ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
           FROM car_readings WHERE speed IS NOT NULL),
     v AS (SELECT car_id, seg, count(*) AS n_values, string_agg(CAST(speed AS VARCHAR), ' ' ORDER BY seq) AS values_text
           FROM s WHERE is_s = 0 GROUP BY 1, 2),
     c AS (SELECT car_id, seg - 1 AS seg, seq AS end_seq FROM s WHERE is_s = 1)
SELECT v.car_id, c.end_seq, v.n_values, v.values_text FROM v JOIN c ON v.car_id = c.car_id AND v.seg = c.seg
"""

CAR_TRAJECTORY_SQL = f"""
SELECT car_id, list(point_id ORDER BY event_ts, seq) AS path,
       string_agg(point_id, chr(9) ORDER BY event_ts, seq) AS path_text, count(*) AS points
FROM ({TYPED_READINGS_SQL}) r GROUP BY car_id
"""

CAR_TRAJECTORY_PREFIXES_SQL = f"""
WITH r AS ({TYPED_READINGS_SQL})
SELECT a.seq, a.car_id, string_agg(b.point_id, chr(9) ORDER BY b.event_ts, b.seq) AS path_text, count(*) AS points
FROM r a JOIN r b ON a.car_id = b.car_id AND b.seq <= a.seq
GROUP BY a.seq, a.car_id
"""

# Readings with their watermark (largest earlier event time minus 10 s) and 3 s window.
CLASSIFIED_READINGS_SQL = f"""
WITH r AS (SELECT seq, car_id, event_ts, epoch_ms(event_ts) AS ems FROM ({TYPED_READINGS_SQL}) t),
     m AS (SELECT *, max(ems) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before,
                  ems - ems % 3000 AS ws FROM r)
SELECT seq, car_id, event_ts, max_before - 10000 AS wm_ms, ws,
       CASE WHEN max_before IS NULL OR max_before - 10000 < ws + 2999 THEN 'on_time'
            WHEN max_before - 10000 < ws + 2999 + 2000 THEN 'late' ELSE 'too_late' END AS lateness
FROM m
"""

LATE_TOLERANT_WINDOW_COUNTS_SQL = f"""
SELECT car_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end,
       count(*) AS n, min(event_ts) AS first_time, max(event_ts) AS last_time
FROM ({CLASSIFIED_READINGS_SQL}) c WHERE lateness <> 'too_late' GROUP BY 1, 2, 3
"""

TOO_LATE_READINGS_SQL = f"""
SELECT seq, car_id, event_ts, make_timestamp(wm_ms * 1000) AS wm
FROM ({CLASSIFIED_READINGS_SQL}) c WHERE lateness = 'too_late'
"""

LATE_READING_RATE_HOURLY_SQL = f"""
SELECT date_trunc('hour', event_ts) AS hour, count(*) AS readings,
       count(*) FILTER (WHERE lateness = 'too_late') AS too_late,
       CAST(count(*) FILTER (WHERE lateness = 'too_late') AS DOUBLE) / count(*) AS late_share
FROM ({CLASSIFIED_READINGS_SQL}) c GROUP BY 1
"""

CHECKPOINT_TRAVEL_TIMES_SQL = """
WITH p AS (SELECT DISTINCT car_id, point_id, epoch(try_strptime(event_time, '%Y-%m-%d %H:%M:%S'))::BIGINT AS t FROM car_readings
           WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
     n AS (SELECT car_id, point_id AS from_point, lead(point_id) OVER w AS to_point, lead(t) OVER w - t AS s
           FROM p WINDOW w AS (PARTITION BY car_id ORDER BY t, point_id))
SELECT from_point, to_point, count(*) AS trips, count(DISTINCT car_id) AS cars, avg(s) AS avg_s, min(s) AS min_s, max(s) AS max_s
FROM n WHERE s IS NOT NULL GROUP BY 1, 2
"""
