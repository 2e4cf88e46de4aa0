"""Custom keyed state on streams with ``transformWithStateInPandas``.

Two processors carry the ordered per-key logic of the batch jobs over micro-batches:

* ``SentinelSegments`` keeps each car's unfinished segment in list state, so a segment that
  spans micro-batches, or a restart, is reported whole at its closing sentinel.
* ``ConsecutiveFailures`` holds a user's login events until the watermark passes them, then
  releases them in event-time order, so a late event within the watermark delay still breaks or
  makes a pair. The last released event stays in value state to pair with the next release.

Work inside a key is vectorized with pandas; Spark partitions keys over tasks and checkpoints
the state in its state store.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SEGMENT_OUTPUT = "car_id string, end_seq long, n_values long, values_text string"
ALERT_OUTPUT = ("user_id long, first_log_id long, second_log_id long, first_time long, second_time long, "
                "first_ip string, second_ip string")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed-state processors need the RocksDB state store; set it before a query starts.

    The processors are also shipped to the Python workers by value, so executors need numpy and
    pandas but not this package.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)
    ship_by_value(sys.modules[__name__])


def ship_by_value(module) -> None:
    """Pickle ``module``'s functions and classes by value when Spark sends them to workers."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(module)


def _concat(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    parts = list(rows)
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()


def segments_of(values: pd.DataFrame, sentinel: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Closed segments ``(end_seq, n_values, values_text)`` of ordered ``seq, speed`` rows, and the
    open tail after the last sentinel."""
    s = values.sort_values("seq", kind="stable").reset_index(drop=True)
    is_s = (s["speed"].to_numpy() == sentinel)
    seg = np.cumsum(is_s) - is_s
    closers = s[is_s].assign(seg=seg[is_s])
    vals = s[~is_s].assign(seg=seg[~is_s])
    if len(vals):
        grouped = vals.groupby("seg", sort=True)["speed"].agg(
            n_values="size", values_text=lambda x: " ".join(str(int(v)) for v in x)).reset_index()
    else:
        grouped = pd.DataFrame({"seg": [], "n_values": [], "values_text": []})
    out = closers[["seg", "seq"]].rename(columns={"seq": "end_seq"}).merge(grouped, on="seg", how="inner")
    last = int(np.sum(is_s))
    tail = vals[vals["seg"] == last][["seq", "speed"]]
    return out[["end_seq", "n_values", "values_text"]], tail


class SentinelSegments(StatefulProcessor):
    """Per car: report the speeds between sentinels; the open segment survives batches and restarts."""

    def __init__(self, sentinel: int = 1):
        self.sentinel = sentinel

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.buffer = handle.getListState("open_segment", "seq long, speed long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = _concat(rows)
        old = pd.DataFrame(list(self.buffer.get()), columns=["seq", "speed"]) if self.buffer.exists() else None
        allrows = new[["seq", "speed"]] if old is None or old.empty else pd.concat([old, new[["seq", "speed"]]])
        closed, tail = segments_of(allrows, self.sentinel)
        self.buffer.clear()
        if len(tail):
            self.buffer.put([(int(a), int(b)) for a, b in zip(tail["seq"], tail["speed"])])
        if len(closed):
            yield closed.assign(car_id=key[0])[["car_id", "end_seq", "n_values", "values_text"]].astype(
                {"end_seq": "int64", "n_values": "int64"})

    def close(self) -> None:
        pass


def stream_speed_segments(readings: DataFrame, sentinel: int = 1) -> DataFrame:
    """Streaming sentinel segments of ``seq, car_id, speed`` readings (null speeds skipped)."""
    use_rocksdb_state(readings.sparkSession)
    rows = readings.where(F.col("speed").isNotNull()).select("car_id", "seq", "speed")
    return rows.groupBy("car_id").transformWithStateInPandas(
        statefulProcessor=SentinelSegments(sentinel), outputStructType=SEGMENT_OUTPUT,
        outputMode="Append", timeMode="None")


def fail_pairs(events: pd.DataFrame, previous: tuple | None, within_s: int) -> pd.DataFrame:
    """Adjacent ``fail`` pairs less than ``within_s`` apart among events in time order, the first
    of them possibly paired with the previously released event."""
    cols = ["log_id", "event_type", "event_time", "ip"]
    e = events[cols]
    if previous is not None:
        e = pd.concat([pd.DataFrame([previous], columns=cols), e], ignore_index=True)
    prev = e.shift(1)
    ok = ((prev["event_type"] == "fail") & (e["event_type"] == "fail")
          & ((e["event_time"] - prev["event_time"]) < within_s))
    m = pd.DataFrame({"first_log_id": prev["log_id"], "second_log_id": e["log_id"],
                      "first_time": prev["event_time"], "second_time": e["event_time"],
                      "first_ip": prev["ip"], "second_ip": e["ip"]})[ok.fillna(False).to_numpy()]
    return m


class ConsecutiveFailures(StatefulProcessor):
    """Per user: pairs of adjacent failures, released once the watermark passes them."""

    def __init__(self, within_s: int = 2):
        self.within_s = within_s

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getListState("pending", "log_id long, event_type string, event_time long, ip string")
        self.last = handle.getValueState("last_released", "log_id long, event_type string, event_time long, ip string")

    def _release(self, key, pending: pd.DataFrame, watermark_ms: int) -> Iterator[pd.DataFrame]:
        pending = pending.drop_duplicates("log_id").sort_values(["event_time", "log_id"], kind="stable")
        due = pending[pending["event_time"] * 1000 <= watermark_ms]
        keep = pending[pending["event_time"] * 1000 > watermark_ms]
        for t in self.handle.listTimers():
            self.handle.deleteTimer(t)
        self.pending.clear()
        if len(keep):
            self.pending.put([tuple(r) for r in keep[["log_id", "event_type", "event_time", "ip"]].itertuples(index=False)])
            self.handle.registerTimer(int(keep["event_time"].min()) * 1000)
        if len(due):
            prev = tuple(self.last.get()) if self.last.exists() else None
            pairs = fail_pairs(due, prev, self.within_s)
            last = due.iloc[-1]
            self.last.update((int(last["log_id"]), last["event_type"], int(last["event_time"]), last["ip"]))
            if len(pairs):
                yield pairs.assign(user_id=key[0])[
                    ["user_id", "first_log_id", "second_log_id", "first_time", "second_time", "first_ip", "second_ip"]
                ].astype({"first_log_id": "int64", "second_log_id": "int64", "first_time": "int64",
                          "second_time": "int64"})

    def _pending(self) -> pd.DataFrame:
        cols = ["log_id", "event_type", "event_time", "ip"]
        return pd.DataFrame(list(self.pending.get()), columns=cols) if self.pending.exists() else pd.DataFrame(columns=cols)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = _concat(rows)
        allrows = pd.concat([self._pending(), new[["log_id", "event_type", "event_time", "ip"]]], ignore_index=True)
        yield from self._release(key, allrows, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._release(key, self._pending(), timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def stream_login_alerts(events: DataFrame, delay: str = "20 seconds", within_s: int = 2) -> DataFrame:
    """Streaming consecutive-failure alerts of ``log_id, user_id, ip, event_type, event_time`` rows.

    Events wait in state until the watermark (largest event time minus ``delay``) passes them.
    """
    use_rocksdb_state(events.sparkSession)
    rows = events.select("user_id", "log_id", "event_type", "event_time", "ip",
                         F.timestamp_seconds("event_time").alias("event_ts")).withWatermark("event_ts", delay)
    return rows.groupBy("user_id").transformWithStateInPandas(
        statefulProcessor=ConsecutiveFailures(within_s), outputStructType=ALERT_OUTPUT,
        outputMode="Append", timeMode="EventTime")


RECONCILE_OUTPUT = "order_id string, status string, order_time long, pay_time long, channel string"


class OrderPayReconciler(StatefulProcessor):
    """Per order id: the earliest order and the earliest payment (ties by channel), decided once
    ``timeout_ms`` of event time has passed the later of the two first sightings. After that only a
    marker is kept of the sides reported: repeats are ignored, and a side that comes later is reported unmatched."""

    def __init__(self, timeout_ms: int = 5000):
        self.timeout = timeout_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.order = handle.getValueState("first_order", "t long")
        self.pay = handle.getValueState("first_pay", "t long, channel string")
        self.reported = handle.getValueState("reported", "order boolean, pay boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        order_done, pay_done = self.reported.get() if self.reported.exists() else (False, False)
        d = _concat(rows)
        orders = d[d["is_order"] & (not order_done)]
        pays = d[~d["is_order"] & (not pay_done)].sort_values(["event_time", "channel"], kind="stable")
        if len(orders):
            t = int(orders["event_time"].min())
            if not self.order.exists() or t < self.order.get()[0]:
                self.order.update((t,))
        if len(pays):
            first = pays.iloc[0]
            cur = self.pay.get() if self.pay.exists() else None
            cand = (int(first["event_time"]), first["channel"])
            if cur is None or (cand[0], cand[1]) < (cur[0], cur[1]):
                self.pay.update(cand)
        seen = [v.get()[0] for v in (self.order, self.pay) if v.exists()]
        if not seen:
            return iter(())
        for t in self.handle.listTimers():
            self.handle.deleteTimer(t)
        self.handle.registerTimer(max(seen) + self.timeout)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        o = self.order.get()[0] if self.order.exists() else None
        p = self.pay.get() if self.pay.exists() else None
        rows = []
        if o is not None and p is not None and abs(o - p[0]) <= self.timeout:
            rows.append((key[0], "matched", o, p[0], p[1]))
        else:
            if o is not None:
                rows.append((key[0], "order_unmatched", o, None, None))
            if p is not None:
                rows.append((key[0], "pay_unmatched", None, p[0], p[1]))
        self.order.clear()
        self.pay.clear()
        order_done, pay_done = self.reported.get() if self.reported.exists() else (False, False)
        self.reported.update((order_done or o is not None, pay_done or p is not None))
        if rows:
            yield pd.DataFrame(rows, columns=["order_id", "status", "order_time", "pay_time", "channel"]).astype(
                {"order_time": "Int64", "pay_time": "Int64"})


def stream_reconcile(orders: DataFrame, pays: DataFrame, delay: str = "10 seconds",
                     timeout_ms: int = 5000) -> DataFrame:
    """Streaming reconciliation of order and payment events (times in epoch ms).

    Both streams are tagged and merged, watermarked on event time, and reconciled per order id;
    matched pairs and unmatched sides are emitted once, after ``timeout_ms`` of event time.
    """
    use_rocksdb_state(orders.sparkSession)
    o = orders.where(F.col("event_time").isNotNull()).select(
        "order_id", "event_time", F.lit(None).cast("string").alias("channel"), F.lit(True).alias("is_order"))
    p = pays.where(F.col("event_time").isNotNull()).select(
        "order_id", "event_time", "channel", F.lit(False).alias("is_order"))
    both = o.unionByName(p).withColumn("event_ts", F.timestamp_millis("event_time")).withWatermark("event_ts", delay)
    return both.groupBy("order_id").transformWithStateInPandas(
        statefulProcessor=OrderPayReconciler(timeout_ms), outputStructType=RECONCILE_OUTPUT,
        outputMode="Append", timeMode="EventTime")


HOT_PAGE_OUTPUT = "url string, period_end timestamp, total long"


def period_totals(visits: pd.DataFrame, count: int, last_s, period_s: int, idle_s: int):
    """Totals after each period of ordered visit times ``t`` (seconds), continuing from ``count``
    and the previous visit time ``last_s``; a visit ``idle_s`` or more after the previous one
    restarts the count. Returns ``(rows of (period_end_s, total), count, last_s)``."""
    t = np.sort(visits["t"].to_numpy())
    prev = np.concatenate([[last_s if last_s is not None else -(1 << 62)], t[:-1]])
    restart = (t - prev) >= idle_s
    if last_s is None:
        restart[0] = True
    seg = np.cumsum(restart)
    within = pd.Series(np.ones(len(t), dtype=np.int64)).groupby(seg).cumsum().to_numpy()
    base = np.where(seg == 0, count, 0)
    totals = within + base
    periods = t - np.mod(t, period_s) + period_s
    df = pd.DataFrame({"p": periods, "total": totals}).groupby("p", sort=True)["total"].last().reset_index()
    return df, int(totals[-1]), int(t[-1])


class HotPages(StatefulProcessor):
    """Per url: hold visits until the watermark passes their period, then report the running
    count after each visited period; the count restarts after ``idle_s`` without visits."""

    def __init__(self, period_s: int = 5, idle_s: int = 1000):
        self.period_s = period_s
        self.idle_s = idle_s

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getListState("pending", "t long")
        self.count = handle.getValueState("count", "n long, last long")

    def _flush(self, key, pending: pd.DataFrame, watermark_ms: int) -> Iterator[pd.DataFrame]:
        ends = pending["t"] - np.mod(pending["t"], self.period_s) + self.period_s
        due = pending[ends * 1000 <= watermark_ms]
        keep = pending[ends * 1000 > watermark_ms]
        for t in self.handle.listTimers():
            self.handle.deleteTimer(t)
        self.pending.clear()
        if len(keep):
            self.pending.put([(int(x),) for x in keep["t"]])
            first = int(keep["t"].min())
            self.handle.registerTimer((first - first % self.period_s + self.period_s) * 1000)
        if len(due):
            n, last = self.count.get() if self.count.exists() else (0, None)
            rows, n, last = period_totals(due, n, last, self.period_s, self.idle_s)
            self.count.update((n, last))
            yield pd.DataFrame({"url": key[0], "period_end": pd.to_datetime(rows["p"], unit="s"),
                                "total": rows["total"].astype("int64")})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = _concat(rows)[["t"]]
        old = pd.DataFrame([r for r in self.pending.get()], columns=["t"]) if self.pending.exists() else None
        allrows = new if old is None else pd.concat([old, new], ignore_index=True)
        yield from self._flush(key, allrows, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        pending = pd.DataFrame([r for r in self.pending.get()], columns=["t"]) if self.pending.exists() \
            else pd.DataFrame({"t": []})
        if len(pending):
            yield from self._flush(key, pending, timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def stream_hot_pages(visits: DataFrame, delay: str = "10 seconds", period_s: int = 5,
                     idle_s: int = 1000) -> DataFrame:
    """Streaming running counts per url and 5 s period of ``url, visit_time`` visits."""
    from rillet.functions.time import strict_second_ts
    use_rocksdb_state(visits.sparkSession)
    v = visits.withColumn("ts", strict_second_ts(F.col("visit_time"))).where(F.col("ts").isNotNull()) \
        .select("url", F.unix_seconds("ts").alias("t"), "ts").withWatermark("ts", delay)
    return v.groupBy("url").transformWithStateInPandas(
        statefulProcessor=HotPages(period_s, idle_s), outputStructType=HOT_PAGE_OUTPUT,
        outputMode="Append", timeMode="EventTime")


class PeriodicHotPages(StatefulProcessor):
    """Processing-time hot pages: each url's running count, reported at the next ``period_ms``
    boundary after it is visited; the count lives in state with a TTL of ``idle_ms``, so a url
    unseen that long starts over."""

    def __init__(self, period_ms: int = 5000, idle_ms: int = 1_000_000):
        self.period_ms = period_ms
        self.idle_ms = idle_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.count = handle.getValueState("count", "n long", ttlDurationMs=self.idle_ms)
        self.fresh = handle.getValueState("fresh", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        seen = sum(len(df) for df in rows)
        n = (self.count.get()[0] if self.count.exists() else 0) + seen
        self.count.update((n,))
        self.fresh.update((1,))
        if not list(self.handle.listTimers()):
            now = timerValues.getCurrentProcessingTimeInMs()
            self.handle.registerTimer(now - now % self.period_ms + self.period_ms)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.fresh.exists():
            self.fresh.clear()
            n = self.count.get()[0] if self.count.exists() else 0
            yield pd.DataFrame({"url": [key[0]], "period_end": [pd.Timestamp(expiredTimerInfo.getExpiryTimeInMs(), unit="ms")],
                                "total": [n]}).astype({"total": "int64"})


def stream_periodic_hot_pages(visits: DataFrame, period_ms: int = 5000, idle_ms: int = 1_000_000) -> DataFrame:
    """Every ``period_ms`` of processing time, the running count of each url just visited."""
    use_rocksdb_state(visits.sparkSession)
    return visits.select("url").groupBy("url").transformWithStateInPandas(
        statefulProcessor=PeriodicHotPages(period_ms, idle_ms), outputStructType=HOT_PAGE_OUTPUT,
        outputMode="Append", timeMode="ProcessingTime")
