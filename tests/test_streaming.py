"""Streaming forms: batches written once, recovery after injected failures, multi-batch
replays equal to the batch jobs, the refreshing dimension and the SQL-script pipeline."""

from __future__ import annotations

import datetime
import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rillet.plans import access, documents, shop, topic
from rillet.sinks.batches import latest_rows, upsert_stream, write_batch
from rillet.streaming.aggregates import exactly_once_domain_totals_stream
from rillet.streaming.enrich import RefreshingDimension, domain_refreshing_enrich
from rillet.streaming.replay import folder_stream, run_available
from rillet.streaming.sql_pipeline import load_script, run_script, script_statements
from tests.conftest import data_root


def small() -> str:
    return os.path.join(data_root(), "sf0.001")


def split_into_files(df, folder: str, n: int, order: str) -> None:
    """Write ``df`` as ``n`` Parquet files of consecutive ``order`` ranges, one after another, so
    a replay reads them in arrival order."""
    ranked = df.withColumn("_chunk", F.ntile(n).over(Window.orderBy(order)))
    for i in range(1, n + 1):
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)


def test_replayed_batches_are_skipped_and_failed_ones_completed(spark, tmp_path):
    folder, schema = str(tmp_path / "t"), "k string, v int"
    assert write_batch(spark.createDataFrame([("a", 1), ("b", 2), (None, 7)], schema), folder, 0)
    assert write_batch(spark.createDataFrame([("a", 3)], schema), folder, 1)
    assert not write_batch(spark.createDataFrame([("a", 99)], schema), folder, 1)
    # What a write leaves that fails before its end: rows, but no mark.
    spark.createDataFrame([("b", 5)], schema).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/batch=2")
    assert write_batch(spark.createDataFrame([("b", 5), ("c", 6)], schema), folder, 2)
    assert sorted(map(str, latest_rows(spark, folder, ["k"]).collect())) == ["Row(k='a', v=3)", "Row(k='b', v=5)", "Row(k='c', v=6)", "Row(k=None, v=7)"]


@pytest.mark.parametrize("fail_after_commit", [False, True])
def test_word_count_survives_failure_and_restart(spark, tmp_path, fail_after_commit):
    docs = spark.read.parquet(os.path.join(small(), "documents.parquet"))
    src = str(tmp_path / "src")
    split_into_files(docs, src, 4, "doc_id")
    ck, target = str(tmp_path / "ck"), str(tmp_path / "target")
    failed = {"done": False}

    def flaky(batch, batch_id):
        if batch_id == 2 and not failed["done"]:
            if fail_after_commit:
                write_batch(batch, target, batch_id)
            failed["done"] = True
            raise RuntimeError("failure injected by the test")
        write_batch(batch, target, batch_id)

    stream = folder_stream(spark, src, docs, max_files_per_trigger=1)
    q = (documents.comma_word_counts(stream).writeStream.outputMode("update").foreachBatch(flaky)
         .option("checkpointLocation", ck).trigger(availableNow=True).start())
    with pytest.raises(Exception):
        q.awaitTermination(300)
        if q.exception() is not None:
            raise q.exception()
    assert failed["done"]
    again = folder_stream(spark, src, docs, max_files_per_trigger=1)
    run_available(upsert_stream(documents.comma_word_counts(again), target, ck))
    got = latest_rows(spark, target, ["word"])
    want = documents.comma_word_counts(docs)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_exactly_once_domain_totals_equal_batch(spark):
    got = exactly_once_domain_totals_stream(spark, small())
    want = access.domain_flow_totals_hash(spark, small())
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_refreshing_dimension_reloads_when_stale(spark):
    now = {"t": 0.0}
    loads = {"n": 0}

    def load():
        loads["n"] += 1
        return spark.createDataFrame([("d", f"owner{loads['n']}")], "domain string, owner_user_id string")

    dim = RefreshingDimension(load, ttl_s=10, clock=lambda: now["t"])
    assert dim.current().first().owner_user_id == "owner1"
    now["t"] = 5
    assert dim.current().first().owner_user_id == "owner1" and dim.version == 1
    now["t"] = 10
    assert dim.current().first().owner_user_id == "owner2" and dim.version == 2


def test_refreshing_enrich_matches_owner_lookup(spark):
    got = domain_refreshing_enrich(spark, small()).select("line_id", "domain", "user_id")
    look = access.domain_lookup_join(spark, small()).select(
        "line_id", "domain", F.coalesce("owner_user_id", F.lit("-99")).alias("user_id"))
    assert got.exceptAll(look).count() == 0 and look.exceptAll(got).count() == 0


def test_script_statements_split_at_line_ends():
    script = "-- comment\nSET a = 1;\nSELECT 'x;y' AS v\nFROM t;\n"
    assert script_statements(script) == ["SET a = 1", "SELECT 'x;y' AS v\nFROM t"]


def test_sql_pipeline_over_many_batches_equals_batch(spark, tmp_path):
    msgs = spark.read.parquet(os.path.join(small(), "user_log_topic.parquet"))
    src = str(tmp_path / "src")
    split_into_files(msgs, src, 3, "msg_time")
    stream = folder_stream(spark, src, msgs, max_files_per_trigger=1)
    query = run_script(spark, load_script("hourly_pv_uv.sql"), {"user_log_topic": stream})
    target = str(tmp_path / "target")
    run_available(upsert_stream(query, target, str(tmp_path / "ck")))
    assert spark.read.parquet(target).select("batch").distinct().count() == 3
    got = latest_rows(spark, target, ["dt"]).select("dt", "pv", "uv")
    want = topic.hourly_pv_uv_upsert(spark, small())
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_bucketed_lines_round_trip(spark, tmp_path):
    from rillet.sinks.files import read_bucketed_lines, write_bucketed_lines
    rows = shop.behavior_hourly_files(spark, small())
    root = str(tmp_path / "hours")
    write_bucketed_lines(rows, root, max_lines_per_file=50)
    back = read_bucketed_lines(spark, root)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_cdc_sync_over_out_of_order_batches(spark, tmp_path):
    from rillet.plans import cdc
    from rillet.streaming.cdc_sync import person_age_updates, synced_rows
    feed = spark.read.parquet(os.path.join(data_root(), "odd", "db_changes.parquet"))
    src = str(tmp_path / "src")
    # Batches cut by a hash of seq, so later batches carry older changes too.
    feed.withColumn("_part", F.pmod(F.hash("seq"), F.lit(3))).repartition(3, "_part").drop("_part").write.parquet(src)
    target = str(tmp_path / "target")
    run_available(upsert_stream(person_age_updates(folder_stream(spark, src, feed, max_files_per_trigger=1)), target, str(tmp_path / "ck")))
    got = sorted(map(tuple, synced_rows(spark, target).select("id", "age", "name").collect()), key=str)
    want = sorted(map(tuple, cdc.cdc_person_age_sync(spark, os.path.join(data_root(), "odd")).collect()), key=str)
    assert got == want


def test_late_split_over_batches_equals_batch_rules(spark, tmp_path):
    from rillet.plans import cars
    from rillet.streaming.late import run_late_split
    readings = spark.read.parquet(os.path.join(small(), "car_readings.parquet"))
    src = str(tmp_path / "src")
    split_into_files(readings, src, 4, "seq")
    out = str(tmp_path / "out")
    run_available(run_late_split(folder_stream(spark, src, readings, max_files_per_trigger=1), out, str(tmp_path / "ck")))
    assert spark.read.parquet(f"{out}/marks").count() == 4
    got = latest_rows(spark, f"{out}/too_late", ["seq"])
    want = cars.too_late_readings(spark, small())
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    n_acc = latest_rows(spark, f"{out}/accepted", ["seq"]).count()
    assert n_acc + got.count() == cars.car_readings_typed(spark, small()).count()


def _memory_run(df, name: str, checkpoint: str):
    q = (df.writeStream.format("memory").queryName(name).outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(q)
    return df.sparkSession.table(name)


def test_stateful_segments_span_batches(spark, tmp_path):
    from rillet.plans import cars
    from rillet.streaming.stateful import stream_speed_segments
    readings = spark.read.parquet(os.path.join(small(), "car_readings.parquet"))
    src = str(tmp_path / "src")
    split_into_files(readings, src, 3, "seq")
    got = _memory_run(stream_speed_segments(folder_stream(spark, src, readings, 1)), "segments_t", str(tmp_path / "ck"))
    want = cars.speed_stop_segments(spark, small())
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stateful_login_alerts_hold_events_until_watermark(spark, tmp_path):
    from rillet.plans import logins
    from rillet.streaming.stateful import stream_login_alerts
    events = spark.read.parquet(os.path.join(small(), "login_log.parquet"))
    last = events.agg(F.max("event_time")).first()[0]
    # A far-future event, made up for the test, moves the watermark past every real event.
    flush = spark.createDataFrame([(10 ** 9, -1, "x", "success", last + 10 ** 6)], events.schema)
    src = str(tmp_path / "src")
    split_into_files(events.unionByName(flush), src, 3, "log_id")
    got = _memory_run(stream_login_alerts(folder_stream(spark, src, events, 1)), "alerts_t", str(tmp_path / "ck"))
    want = logins.consecutive_fail_matches(logins.login_events(spark, small()))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hot_items_stream_ranks_each_closed_window_once(spark, tmp_path):
    from rillet.streaming.hot_items import run_hot_items
    log = spark.read.parquet(os.path.join(small(), "behavior_log.parquet"))
    views = log.where((F.col("behavior") == "pv") & F.col("item_id").isNotNull() & F.col("ts").isNotNull()) \
        .select("item_id", F.timestamp_seconds("ts").alias("ts"))
    last = views.agg(F.max("ts")).first()[0]
    # A far-future view, made up for the test, closes every real window; its own never close.
    flush = spark.createDataFrame([(-1, last)], "item_id long, ts timestamp").select(
        "item_id", (F.col("ts") + F.expr("INTERVAL 30 DAYS")).alias("ts"))
    src = str(tmp_path / "src")
    split_into_files(views.unionByName(flush), src, 3, "ts")
    top, reports = str(tmp_path / "top"), str(tmp_path / "reports")
    run_available(run_hot_items(folder_stream(spark, src, views, 1), top, reports, str(tmp_path / "ck")))
    got = latest_rows(spark, top, ["window_start", "rank"]).select("window_start", "window_end", "rank", "item_id", "views")
    want = shop.hot_items_report(spark, small())
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    text = latest_rows(spark, reports, ["window_end"]).select("window_end", "report")
    want_text = shop.hot_items_leaderboard_text(spark, small())
    assert text.exceptAll(want_text).count() == 0 and want_text.exceptAll(text).count() == 0


def test_validated_load_splits_rows_and_rejects(spark, tmp_path):
    from rillet.sources.access_log import parse_access_lines, rejected_access_lines
    from rillet.streaming.loads import run_validated_load
    lines = spark.read.parquet(os.path.join(data_root(), "odd", "access_lines.parquet"))
    src = str(tmp_path / "src")
    split_into_files(lines, src, 2, "line_id")
    target, quarantine = str(tmp_path / "typed"), str(tmp_path / "q")
    run_available(run_validated_load(folder_stream(spark, src, lines, 1), parse_access_lines, rejected_access_lines,
                                     target, quarantine, str(tmp_path / "ck")))
    typed, rejected = (latest_rows(spark, folder, ["line_id"]) for folder in (target, quarantine))
    assert typed.count() + rejected.count() == lines.count()
    assert typed.exceptAll(parse_access_lines(lines)).count() == 0
    assert rejected.select("line_id", "line").exceptAll(rejected_access_lines(lines)).count() == 0


def test_observed_row_counter_sums_batches(spark, tmp_path):
    from rillet.streaming.loads import RowCounter, observed_rows
    log = spark.read.parquet(os.path.join(small(), "behavior_log.parquet"))
    src = str(tmp_path / "src")
    split_into_files(log, src, 3, "ts")
    counter = RowCounter()
    spark.streams.addListener(counter)
    try:
        # Fewer progress reports are held than there are batches; the counter sums them all.
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1")
        q = (observed_rows(folder_stream(spark, src, log, 1)).writeStream.format("noop")
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
        run_available(q)
        until = time.time() + 30
        while counter.total < log.count() and time.time() < until:
            time.sleep(0.2)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
        spark.streams.removeListener(counter)
    assert counter.total == log.count()


def test_stateful_reconcile_matches_batch(spark, tmp_path):
    from rillet.plans import trades
    from rillet.streaming.stateful import stream_reconcile
    o = spark.read.parquet(os.path.join(small(), "order_events.parquet"))
    p = spark.read.parquet(os.path.join(small(), "pay_events.parquet"))
    last = max(o.agg(F.max("event_time")).first()[0], p.agg(F.max("event_time")).first()[0])
    # A far-future order, made up for the test, moves the watermark past every real event.
    flush = spark.createDataFrame([("flush", "pay", last + 10 ** 9)], o.schema)
    so, sp = str(tmp_path / "o"), str(tmp_path / "p")
    split_into_files(o.unionByName(flush), so, 2, "event_time")
    split_into_files(p, sp, 2, "event_time")
    stream = stream_reconcile(folder_stream(spark, so, o, 1), folder_stream(spark, sp, p, 1), delay="1 days")
    got = _memory_run(stream, "reconcile_t", str(tmp_path / "ck"))
    want = trades.order_pay_reconcile(spark, small())
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_payment_after_the_decision_is_reported(spark, tmp_path):
    from rillet.streaming.stateful import stream_reconcile
    o, p = str(tmp_path / "o"), str(tmp_path / "p")
    order, pay = "order_id string, event_type string, event_time long", "order_id string, channel string, event_time long"
    # Orders and payments made up for the test; only "a" matters, the others move the watermark.
    for rows in [[("a", "pay", 1_000), ("w1", "pay", 60_000)], [("w2", "pay", 70_000)], [("w3", "pay", 400_000)]]:
        orders = spark.createDataFrame(rows, order)
        orders.coalesce(1).write.mode("append").parquet(o)
    for rows in [[("x1", "card", 59_000)], [("x2", "card", 69_000)], [("a", "card", 100_000), ("a", "card", 101_000)]]:
        pays = spark.createDataFrame(rows, pay)
        pays.coalesce(1).write.mode("append").parquet(p)
    stream = stream_reconcile(folder_stream(spark, o, orders, 1), folder_stream(spark, p, pays, 1))
    got = _memory_run(stream, "late_pay_t", str(tmp_path / "ck")).where("order_id = 'a'").collect()
    assert sorted((r.status, r.order_time, r.pay_time) for r in got) == [("order_unmatched", 1_000, None), ("pay_unmatched", None, 100_000)]


def test_click_counts_and_sql_filter_on_streams(spark, tmp_path):
    from rillet.plans import visits
    v = spark.read.parquet(os.path.join(small(), "page_visits.parquet"))
    src = str(tmp_path / "src")
    split_into_files(v, src, 3, "visit_id")
    counts = folder_stream(spark, src, v, 1).groupBy("user_name").agg(F.count(F.lit(1)).alias("clicks"))
    target = str(tmp_path / "clicks")
    run_available(upsert_stream(counts, target, str(tmp_path / "ck1")))
    want = visits.user_click_counts_upsert(spark, small())
    got = latest_rows(spark, target, ["user_name"])
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    folder_stream(spark, src, v, 1).createOrReplaceTempView("visit_stream")
    kept = spark.sql("SELECT visit_id, user_name, url FROM visit_stream WHERE user_name = :n", args={"n": "Crawler"})
    assert kept.isStreaming
    rows = _memory_run(kept, "kept_t", str(tmp_path / "ck2"))
    assert rows.exceptAll(visits.click_append_filter(spark, small())).count() == 0


def test_stateful_hot_pages_match_batch(spark, tmp_path):
    from rillet.plans import visits
    from rillet.streaming.stateful import stream_hot_pages
    v = spark.read.parquet(os.path.join(small(), "page_visits.parquet"))
    # A far-future visit, made up for the test, moves the watermark past every real period.
    flush = spark.createDataFrame([(10 ** 9, "x", -1, "./flush", "2030-01-01 00:00:00")], v.schema)
    src = str(tmp_path / "src")
    split_into_files(v.unionByName(flush), src, 3, "visit_id")
    got = _memory_run(stream_hot_pages(folder_stream(spark, src, v, 1)), "pages_t", str(tmp_path / "ck"))
    want = visits.hot_words_periodic(spark, small())
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hourly_files_stream_keeps_every_line_once(spark, tmp_path):
    from rillet.sinks.files import read_bucketed_lines, stream_bucketed_lines
    log = spark.read.parquet(os.path.join(small(), "behavior_log.parquet"))
    src = str(tmp_path / "src")
    split_into_files(log, src, 3, "ts")
    lines = shop.behavior_lines(folder_stream(spark, src, log, 1))
    run_available(stream_bucketed_lines(lines, str(tmp_path / "out"), str(tmp_path / "ck"), max_lines_per_file=100,
                                        available_now=True))
    back = read_bucketed_lines(spark, str(tmp_path / "out"))
    want = shop.behavior_hourly_files(spark, small())
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_open_segments_survive_a_restart(spark, tmp_path):
    from rillet.streaming.stateful import stream_speed_segments
    schema = "seq bigint, point_id string, car_id string, event_time string, speed bigint"
    first = spark.createDataFrame([(i + 1, "P", "c", "t", v) for i, v in enumerate([1, 2, 3])], schema)
    second = spark.createDataFrame([(i + 4, "P", "c", "t", v) for i, v in enumerate([4, 1, 5])], schema)
    src, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    first.coalesce(1).write.parquet(src)

    def run():
        q = (stream_speed_segments(folder_stream(spark, src, first, 1)).writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", ck).trigger(availableNow=True).start())
        run_available(q)

    run()
    second.coalesce(1).write.mode("append").parquet(src)
    run()
    got = [(r.end_seq, r.values_text) for r in spark.read.parquet(out).collect()]
    assert got == [(5, "2 3 4")]


def _interleaved(df, folder: str, time: str, cuts: list) -> None:
    """Write the rows as files of consecutive time ranges."""
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = df.where((F.lit(low is None) | (F.col(time) >= F.lit(low))) & (F.lit(high is None) | (F.col(time) < F.lit(high))))
        part.coalesce(1).write.mode("append").parquet(folder)


def test_rules_change_while_actions_stream_in(spark, tmp_path):
    from rillet.streaming.rules import match_changing_rules
    from tests.conftest import assert_same_rows, duck
    from rillet.streaming import rules as module
    base = os.path.join(data_root(), "sf0.001")
    acts, rules = (spark.read.parquet(os.path.join(base, f"{t}.parquet")) for t in ("user_actions", "action_rule_updates"))
    # Two days in every file; the query is stopped and started again between the second and the third.
    cuts = [datetime.datetime(2026, 3, day, tzinfo=datetime.timezone.utc) for day in (4, 6, 8)]
    for df, name, at in ((acts, "acts", "ts"), (rules, "rules", "effective_at")):
        _interleaved(df.where(F.col(at) < F.lit(cuts[1])), str(tmp_path / name), at, cuts[:1])

    def run():
        streams = [folder_stream(spark, str(tmp_path / name), df, 1) for name, df in (("acts", acts), ("rules", rules))]
        run_available(match_changing_rules(*streams, delay="0 seconds", slots=3).writeStream.format("parquet").option("path", str(tmp_path / "out"))
                      .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())

    run()
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
    for df, name, at in ((acts, "acts", "ts"), (rules, "rules", "effective_at")):
        _interleaved(df.where(F.col(at) >= F.lit(cuts[1])), str(tmp_path / name), at, cuts[2:])
    run()
    want = duck(base).execute(module.ACTION_RULE_STREAM_UPDATES_SQL).df()
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")).toPandas(), want)


def test_waiting_rows_share_few_state_values(monkeypatch):
    """Each value of a list state is encoded by itself, so a slot packs its rows; odd texts and rows on a block's edge come back whole."""
    import pandas as pd
    from rillet.streaming import rules as module

    class Held:
        values = []

        def exists(self):
            return bool(self.values)

        def get(self):
            return iter(self.values)

        def put(self, values):
            self.values = values

        def clear(self):
            self.values = []

    monkeypatch.setattr(module, "ROWS_PER_VALUE", 4)
    for count in (0, 1, 4, 9):
        rows = pd.DataFrame({"at": range(count, 0, -1), "action_id": range(count), "user_key": ["", None, "u"] * 3 if count == 9 else ["u"] * count, "info": ["x"] * count})
        state = Held()
        module.hold(state, rows)
        assert len(state.values) == -(-count // 4)
        again = module.with_held(state, rows.iloc[:0], ["at", "action_id"])
        assert list(again.itertuples(index=False, name=None)) == sorted(rows.itertuples(index=False, name=None))


def test_interval_join_of_two_streams_drops_old_state(spark, tmp_path):
    from rillet.plans import trades
    from rillet.streaming.joins import stream_interval_join
    orders, pays = (spark.read.parquet(os.path.join(small(), f"{t}.parquet")) for t in ("order_events", "pay_events"))
    bounds = orders.agg(F.min("event_time"), F.max("event_time")).first()
    cuts = [bounds[0] + (bounds[1] - bounds[0]) * i // 4 for i in (1, 2, 3)]
    _interleaved(orders.where("event_time IS NOT NULL"), str(tmp_path / "o"), "event_time", cuts)
    _interleaved(pays.where("event_time IS NOT NULL"), str(tmp_path / "p"), "event_time", cuts)
    o = folder_stream(spark, str(tmp_path / "o"), orders, 1).select("order_id", F.col("event_time").alias("order_time"))
    p = folder_stream(spark, str(tmp_path / "p"), pays, 1).select("order_id", F.col("event_time").alias("pay_time"), "channel")
    q = (stream_interval_join(o, p, "order_id", "order_time", "pay_time", trades.PAY_LOWER_MS, trades.PAY_UPPER_MS).writeStream.format("parquet")
         .option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    run_available(q)
    got, want = spark.read.parquet(str(tmp_path / "out")), trades.order_pay_interval_join(spark, small())
    assert got.exceptAll(want.select(*got.columns)).count() == 0 and want.select(*got.columns).exceptAll(got).count() == 0
    held = [sum(state.numRowsTotal for state in progress.stateOperators) for progress in q.recentProgress]
    assert max(held) > 0 and held[-1] < (orders.count() + pays.count()) / 10


def test_periodic_hot_pages_report_running_counts(spark, tmp_path):
    from rillet.streaming.stateful import stream_periodic_hot_pages
    v = spark.read.parquet(os.path.join(small(), "page_visits.parquet"))
    src = str(tmp_path / "src")
    v.coalesce(1).write.parquet(src)
    q = (stream_periodic_hot_pages(folder_stream(spark, src, v, 1), period_ms=1000).writeStream.format("memory")
         .queryName("periodic_t").outputMode("append").option("checkpointLocation", str(tmp_path / "ck"))
         .trigger(processingTime="500 milliseconds").start())
    try:
        deadline = time.time() + 60
        want = {r.url: r["count"] for r in v.groupBy("url").count().collect()}
        while time.time() < deadline:
            got = {r.url: r.total for r in spark.table("periodic_t").groupBy("url").agg(F.max("total").alias("total")).collect()}
            if got == want:
                break
            time.sleep(1)
    finally:
        q.stop()
    assert got == want
