"""Golden cases on small hand-built tables, including boundary rows.

Every table here is made up for the test; names, ids and times are invented.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rillet.plans import cars, documents, logins, trades, visits
from tests.conftest import write_table

UTC = dt.timezone.utc


def _text(epoch_s: int) -> str:
    return dt.datetime.fromtimestamp(epoch_s, UTC).strftime("%Y-%m-%d %H:%M:%S")


@pytest.fixture
def tables(tmp_path):
    return str(tmp_path)


def test_word_count_golden(spark, tables):
    write_table(spark, tables, "documents",
                [(1, "The tram's late."), (2, "Late again? The rain, the RAIN!"), (3, None)],
                "doc_id bigint, text string")
    got = {r["word"]: r["count"] for r in documents.batch_word_count_file(spark, tables).collect()}
    assert got == {"again": 1, "late": 2, "rain": 2, "s": 1, "the": 3, "tram": 1}


def test_word_count_lines_written_as_tuples(spark, tables, tmp_path):
    from rillet.sinks.files import read_current_lines, replace_text_lines
    write_table(spark, tables, "documents", [(1, "b a b")], "doc_id bigint, text string")
    counts = documents.batch_word_count_file(spark, tables)
    root = str(tmp_path / "out")
    replace_text_lines(documents.word_count_lines(counts), root)
    replace_text_lines(documents.word_count_lines(counts.where("word = 'b'")), root)
    assert sorted(r.value for r in read_current_lines(spark, root).collect()) == ["(b,2)"]


LOGIN_SCHEMA = "log_id bigint, user_id bigint, ip string, event_type string, event_time bigint"


def test_login_failures_golden(spark, tables):
    t0 = 1772409600
    rows = [(1, 1, "a", "fail", t0 + 100), (2, 1, "b", "fail", t0 + 101), (3, 1, "b", "success", t0 + 102),
            (4, 1, "a", "fail", t0 + 240), (5, 1, "a", "fail", t0 + 241), (6, 2, "a", "timeout", t0 + 50),
            # fail, success, fail: no match
            (7, 3, "c", "fail", t0 + 1), (8, 3, "c", "success", t0 + 2), (9, 3, "c", "fail", t0 + 2),
            # a gap of exactly 2 s does not match; equal times do
            (10, 4, "d", "fail", t0 + 5), (11, 4, "d", "fail", t0 + 7),
            (12, 5, "e", "fail", t0 + 9), (13, 5, "e", "fail", t0 + 9),
            # a copy of an event counts once
            (13, 5, "e", "fail", t0 + 9)]
    write_table(spark, tables, "login_log", rows, LOGIN_SCHEMA)
    got = sorted((r.user_id, r.first_time - t0, r.second_time - t0)
                 for r in logins.login_fail_alerts(spark, tables).collect())
    assert got == [(1, 100, 101), (1, 240, 241), (5, 9, 9)]
    daily = {(r.user_id, r.alerts, r.ips) for r in logins.login_alert_users_daily(spark, tables).collect()}
    assert daily == {(1, 2, 2), (5, 1, 1)}


def _trades(spark, tables):
    write_table(spark, tables, "order_events",
                [("early", "pay", 31_000), ("late", "pay", 20_000), ("slow", "pay", 50_000), ("unpaid", "pay", 40_000),
                 ("timeless", "pay", None)],
                "order_id string, event_type string, event_time bigint")
    write_table(spark, tables, "pay_events",
                [("early", "card", 29_000), ("late", "alipay", 22_000), ("slow", "card", 52_001), ("unknown", "card", 33_000),
                 ("timeless", "card", 100)],
                "order_id string, channel string, event_time bigint")


def test_interval_join_bounds_included(spark, tables):
    _trades(spark, tables)
    got = sorted((r.order_id, r.order_time, r.pay_time) for r in trades.order_pay_interval_join(spark, tables).collect())
    assert got == [("early", 31_000, 29_000), ("late", 20_000, 22_000)]


def test_reconcile_golden(spark, tables):
    _trades(spark, tables)
    got = sorted((r.order_id, r.status) for r in trades.order_pay_reconcile(spark, tables).collect())
    assert got == [("early", "matched"), ("late", "matched"), ("slow", "matched"), ("timeless", "pay_unmatched"),
                   ("unknown", "pay_unmatched"), ("unpaid", "order_unmatched")]


def test_window_join_and_cogroup(spark, tables):
    write_table(spark, tables, "order_events", [("both", "pay", 12_000), ("order", "pay", 14_000)],
                "order_id string, event_type string, event_time bigint")
    write_table(spark, tables, "pay_events", [("pay", "x", 11_000), ("both", "y", 14_999), ("both", "z", 15_000)],
                "order_id string, channel string, event_time bigint")
    joined = [(r.order_id, r.channel) for r in trades.order_pay_window_join(spark, tables).collect()]
    assert joined == [("both", "y")]
    groups = {(r.order_id, r.window_start): (list(r.order_times), list(r.pay_times))
              for r in trades.order_pay_window_cogroup(spark, tables).collect()}
    assert groups == {("order", 10_000): ([14_000], []), ("both", 10_000): ([12_000], [14_999]), ("pay", 10_000): ([], [11_000]),
                      ("both", 15_000): ([], [15_000])}


READING_SCHEMA = "seq bigint, point_id string, car_id string, event_time string, speed bigint"


def test_late_data_golden(spark, tables):
    t0 = 1772409600
    # The watermark trails the latest reading by 10 s; the last reading comes just as its window is given up.
    arrivals = [30, 41, 32, 44, 31, 45, 32]
    rows = [(i + 1, "P", "k", _text(t0 + s), 1) for i, s in enumerate(arrivals)]
    write_table(spark, tables, "car_readings", rows, READING_SCHEMA)
    counts = {int(r.window_start.replace(tzinfo=UTC).timestamp()) - t0: r.n
              for r in cars.late_tolerant_window_counts(spark, tables).collect()}
    assert counts == {30: 3, 39: 1, 42: 1, 45: 1}
    late = [(r.seq, int(r.wm.replace(tzinfo=UTC).timestamp()) - t0) for r in cars.too_late_readings(spark, tables).collect()]
    assert late == [(7, 35)]
    firings = sorted((int(r.window_start.replace(tzinfo=UTC).timestamp()) - t0, r.firing, r.n)
                     for r in cars.window_firing_log(spark, tables).collect())
    assert (30, 0, 2) in firings and (30, 1, 3) in firings


def test_block_average_golden(spark, tables):
    rows = [(i + 1, "P", str(k), "2026-03-02 00:00:00", v)
            for i, (k, v) in enumerate([("u", 10), ("v", 7), ("u", 12), ("v", 7), ("u", 15), ("v", 9), ("u", 20)])]
    write_table(spark, tables, "car_readings", rows, READING_SCHEMA)
    got = sorted((r.car_id, r.avg_speed) for r in cars.speed_block_average(spark, tables).collect())
    assert got == [("u", 12), ("v", 7)]
    skipped = sorted((r.car_id, r.avg_speed) for r in cars.speed_block_average(spark, tables, skip_first=True).collect())
    assert skipped == [("u", 15)]


def test_sentinel_segments_golden(spark, tables):
    values = [1, 60, 1, 1, 90, 40, 1, 20, 0, 35, 1, 50]
    rows = [(i + 1, "P", "c", "2026-03-02 00:00:00", v) for i, v in enumerate(values)]
    rows.append((100, "P", "c", "2026-03-02 00:00:00", None))
    write_table(spark, tables, "car_readings", rows, READING_SCHEMA)
    got = sorted((r.end_seq, r.n_values, r.values_text) for r in cars.speed_stop_segments(spark, tables).collect())
    assert got == [(3, 1, "60"), (7, 2, "90 40"), (11, 3, "20 0 35")]


def test_jump_alerts_boundaries(spark, tables):
    speeds = [0, 31, 61, 92, None, 100]
    rows = [(i + 1, "P", "c", "2026-03-02 00:00:00", v) for i, v in enumerate(speeds)]
    write_table(spark, tables, "car_readings", rows, READING_SCHEMA)
    got = [(r.speed, r.prev_speed, r.alert) for r in cars.speed_jump_alerts(spark, tables).orderBy("seq").collect()]
    assert got == [(0, 0, False), (31, 0, False), (61, 31, False), (92, 61, True), (100, 92, False)]


VISIT_SCHEMA = "visit_id bigint, user_name string, user_id bigint, url string, visit_time string"


def test_clicks_golden(spark, tables):
    rows = [(1, "Noor", 1, "./help", "2026-03-02 00:00:01"), (2, "noor", 1, "./x", "2026-03-02 00:00:06"),
            (3, None, 4, "./y", "2026-03-02 00:00:07"), (4, "Noor", 9, "./search?q=tea", "2026-03-02 00:01:00")]
    write_table(spark, tables, "page_visits", rows, VISIT_SCHEMA)
    got = sorted(r.url for r in visits.click_append_filter(spark, tables, name="Noor").collect())
    assert got == ["./help", "./search?q=tea"]
    counts = {r.user_name: r.clicks for r in visits.user_click_counts_upsert(spark, tables).collect()}
    assert counts == {"Noor": 2, "noor": 1, None: 1}


def test_visit_time_counts_and_changelog(spark, tables):
    spec = [("2026-03-03 07:10:00", [21, 21, 22]), ("2026-03-03 07:11:00", [23]), ("2026-03-03 08:00:00", [21, 29, 29])]
    rows, n = [], 0
    for t, users in spec:
        for u in users:
            n += 1
            rows.append((n, "u", u, "./p", t))
    write_table(spark, tables, "page_visits", rows, VISIT_SCHEMA)
    stats = {r.visit_time[11:16]: (r.pv, r.uv, r.uv_watch) for r in visits.visit_time_pv_uv(spark, tables, watch=29).collect()}
    assert stats == {"07:10": (3, 2, 0), "07:11": (1, 1, 0), "08:00": (3, 2, 1)}
    versions = sorted((r.visit_time[11:16], r.version, r.uv, r.uv_watch)
                      for r in visits.visit_stats_changelog(spark, tables, watch=29).collect())
    assert versions == [("07:10", 1, 1, 0), ("07:10", 2, 2, 0), ("07:11", 1, 1, 0), ("08:00", 1, 1, 0), ("08:00", 2, 2, 1)]
    summary = {r.visit_time[11:16]: (r.hour_text, r.visits, r.users) for r in visits.visit_summary(spark, tables).collect()}
    assert summary["08:00"] == ("08", 3, 2)


def test_hot_words_restart_after_idle(spark, tables):
    rows = [(1, "a", 1, "./home", "2026-03-02 00:00:01"), (2, "a", 1, "./home", "2026-03-02 00:00:03"),
            (3, "a", 1, "./home", "2026-03-02 00:00:06"),
            # 1,000 s after the previous visit: the count starts over
            (4, "a", 1, "./home", "2026-03-02 00:16:46"), (5, "a", 1, "./home", "bad time")]
    write_table(spark, tables, "page_visits", rows, VISIT_SCHEMA)
    got = sorted((r.period_end.strftime("%H:%M:%S"), r.total) for r in visits.hot_words_periodic(spark, tables).collect())
    assert got == [("00:00:05", 2), ("00:00:10", 3), ("00:16:50", 1)]


def test_processed_row_metric_published(spark, tables):
    from rillet.plans.shop import count_rows_observed
    df = spark.range(7)
    observed, obs = count_rows_observed(df)
    observed.collect()
    assert obs.get["rows_processed"] == 7


def test_trajectory_sorted_by_event_time(spark, tables):
    rows = [(1, "B", "c", "2026-03-02 00:00:05", 1), (2, "A", "c", "2026-03-02 00:00:01", 1),
            (3, "C", "c", "2026-03-02 00:00:05", 1), (4, "X", "c", "2026-03-02T00:00:09", 1)]
    write_table(spark, tables, "car_readings", rows, READING_SCHEMA)
    (r,) = cars.car_trajectory(spark, tables).collect()
    assert (list(r.path), r.path_text, r.points) == (["A", "B", "C"], "A\tB\tC", 3)
    pre = sorted((p.seq, p.path_text) for p in cars.car_trajectory_prefixes(spark, tables).collect())
    assert pre == [(1, "B"), (2, "A\tB"), (3, "A\tB\tC")]


def test_tables_are_read_from_argument(spark, tables):
    assert os.listdir(tables) == []


def test_retract_changelog_pairs_old_and_new(spark):
    from rillet.operators.changelog import retract_changelog
    versions = spark.createDataFrame([("07:10", 1, 1, 0), ("07:10", 2, 2, 0), ("08:00", 1, 1, 1)],
                                     "visit_time string, version int, uv long, uv_watch long")
    got = [(r.visit_time, r.step, r.is_add, r.uv) for r in
           retract_changelog(versions, ["visit_time"], ["version"], ["uv", "uv_watch"]).orderBy("visit_time", "step").collect()]
    assert got == [("07:10", 2, True, 1), ("07:10", 3, False, 1), ("07:10", 4, True, 2), ("08:00", 2, True, 1)]
