"""How the speed at road checkpoints changes: within a day at once, within an hour little by little.

Both look at all readings of a checkpoint and period together. Readings of the same second are added up first, so a
group has at most as many rows as the period has seconds, times the speeds for the trend.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans.cars import car_readings_typed, typed_readings
from rillet.session import ensure_utc
from rillet.sources.tables import read_table

SHIFT = {"point_id": pa.string(), "day": pa.date32(), "at": pa.int64(), "n_before": pa.int64(), "n_after": pa.int64(), "avg_before": pa.float64(), "avg_after": pa.float64()}


def best_split(counts: list[int], sums: list[int]) -> int:
    """Where to cut ordered groups of values so that the squared distances from the means of both sides are smallest.

    Those are smallest where the squared sums by the counts are largest. They are compared exactly; of equals, the first.
    """
    n, s = list(accumulate(counts)), list(accumulate(sums))
    some, total = (np.array(x[:-1], float) for x in (n, s))
    rough = total**2 / some + (s[-1] - total) ** 2 / (n[-1] - some)

    def exact(i: int) -> Fraction:
        return Fraction(s[i] ** 2, n[i]) + Fraction((s[-1] - s[i]) ** 2, n[-1] - n[i])
    return max(np.flatnonzero(rough >= rough.max() * (1 - 1e-9)).tolist(), key=lambda i: (exact(i), -i)) + 1


def _shift(seconds: pa.Table) -> pa.Table:
    """The best split of one checkpoint's day, if it has readings at two or more times."""
    seconds = seconds.sort_by("at")
    if len(seconds) < 2:
        return pa.table({name: pa.array([], kind) for name, kind in SHIFT.items()})
    counts, sums = seconds["n"].to_pylist(), seconds["speed"].to_pylist()
    cut = best_split(counts, sums)
    before, after = sum(counts[:cut]), sum(counts[cut:])
    row = (seconds["point_id"][0].as_py(), seconds["day"][0].as_py(), seconds["at"][cut].as_py(), before, after, sum(sums[:cut]) / before, sum(sums[cut:]) / after)
    return pa.table({name: pa.array([value], kind) for (name, kind), value in zip(SHIFT.items(), row)})


def checkpoint_speed_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """The moment of each day at which the speed at a checkpoint changed most clearly, and the mean speeds around it."""
    rows = car_readings_typed(spark, base_dir).where(F.col("speed").isNotNull())
    seconds = rows.groupBy("point_id", F.to_date("event_ts").alias("day"), F.unix_seconds("event_ts").alias("at")).agg(F.count("*").alias("n"), F.sum("speed").alias("speed"))
    shifts = seconds.groupBy("point_id", "day").applyInArrow(_shift, "point_id string, day date, at long, n_before long, n_after long, avg_before double, avg_after double")
    return shifts.select("point_id", "day", F.timestamp_seconds("at").alias("shift_at"), "n_before", "n_after", "avg_before", "avg_after")


def median_slope(at: np.ndarray, value: np.ndarray, count: np.ndarray) -> float | None:
    """The median of the slopes between all pairs of points at different times; ``count`` points are alike.

    Slopes are counted by rise and run, so memory grows with their different values and not with the pairs.
    """
    order = np.argsort(at, kind="stable")
    at, value, count = (np.asarray(x, np.int64)[order] for x in (at, value, count))
    width = 2 * int(np.ptp(value)) + 1 if len(value) else 1
    kinds, pairs = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for i in range(len(at)):
        later = slice(int(np.searchsorted(at, at[i], "right")), None)
        kinds = np.concatenate([kinds, (at[later] - at[i]) * width + value[later] - value[i] + width // 2])
        pairs = np.concatenate([pairs, count[later] * count[i]])
        if len(kinds) > 1 << 20 or i == len(at) - 1:
            kinds, which = np.unique(kinds, return_inverse=True)
            pairs = np.bincount(which, pairs, len(kinds)).astype(np.int64)
    if not len(kinds):
        return None
    slopes = (kinds % width - width // 2) / (kinds // width)
    order = np.argsort(slopes)
    ends = np.cumsum(pairs[order])
    middle = np.searchsorted(ends, [(ends[-1] - 1) // 2, ends[-1] // 2], "right")
    return float(slopes[order][middle].mean())


def jam_speed_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly speed trend at each checkpoint, per minute: the median of the slopes between all pairs of readings."""
    ensure_utc(spark)

    @F.pandas_udf("double")
    def slope(at: pd.Series, speed: pd.Series, count: pd.Series) -> float:
        return median_slope(at.to_numpy(), speed.to_numpy(), count.to_numpy())

    rows = typed_readings(read_table(spark, base_dir, "car_burst_readings")).where(F.col("speed").isNotNull())
    alike = rows.groupBy("point_id", F.date_trunc("hour", "event_ts").alias("hour"), F.unix_seconds("event_ts").alias("at"), "speed").agg(F.count("*").alias("n"))
    several = alike.groupBy("point_id", "hour").agg(slope("at", "speed", "n").alias("trend"))
    readings = alike.groupBy("point_id", "hour").agg(F.sum("n").alias("readings"))
    return readings.join(several, ["point_id", "hour"]).where(F.col("trend").isNotNull()).select("point_id", "hour", "readings", (F.col("trend") * 60).alias("trend"))


CHECKPOINT_SPEED_SHIFT_SQL = """
WITH r AS (SELECT point_id, try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS t, speed FROM car_readings
           WHERE speed IS NOT NULL AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
     g AS (SELECT point_id, CAST(t AS DATE) AS day, t, count(*) AS n, sum(speed) AS s FROM r WHERE t IS NOT NULL GROUP BY ALL),
     c AS (SELECT *, sum(n) OVER b AS n1, sum(s) OVER b AS s1, sum(n) OVER w AS n0, sum(s) OVER w AS s0 FROM g
           WINDOW w AS (PARTITION BY point_id, day), b AS (PARTITION BY point_id, day ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT point_id, day, t AS shift_at, CAST(n1 AS BIGINT) AS n_before, CAST(n0 - n1 AS BIGINT) AS n_after,
       CAST(s1 AS DOUBLE) / n1 AS avg_before, CAST(s0 - s1 AS DOUBLE) / (n0 - n1) AS avg_after
FROM c WHERE n1 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY point_id, day ORDER BY round(CAST(s1 AS DOUBLE) * s1 / n1 + CAST(s0 - s1 AS DOUBLE) * (s0 - s1) / (n0 - n1), 6) DESC, t) = 1
"""

JAM_SPEED_TREND_SQL = """
WITH r AS (SELECT seq, point_id, try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS t, speed FROM car_burst_readings
           WHERE speed IS NOT NULL AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
     h AS (SELECT *, date_trunc('hour', t) AS hour FROM r WHERE t IS NOT NULL),
     n AS (SELECT point_id, hour, count(*) AS readings FROM h GROUP BY ALL),
     s AS (SELECT a.point_id, a.hour, median((b.speed - a.speed) * 60 / (epoch(b.t) - epoch(a.t))) AS trend
           FROM h a JOIN h b ON a.point_id = b.point_id AND a.hour = b.hour AND b.t > a.t GROUP BY ALL)
SELECT point_id, hour, readings, trend FROM n JOIN s USING (point_id, hour)
"""
