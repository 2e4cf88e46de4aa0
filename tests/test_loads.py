"""Loads and messages with odd content, and archives that are loaded again; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rillet.functions.json import parse_object
from rillet.plans.owners import ownership_periods
from rillet.plans.topic import load_archive
from rillet.sinks.catalog import create_delimited_table, read_catalog_table
from rillet.streaming.sql_pipeline import load_script, run_script

MESSAGE = "topic string, part_no int, msg_offset long, msg_key string, msg_time timestamp, value string"
NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def test_catalog_tables_return_text_unchanged(spark):
    texts = [" a ", "\\N", "", None, 'q"uote', "tab\there", "back\\", "cr\r", "\r\n", "two\nlines", "#", '"', '\\"', "é日", '\\\t"x']
    rows = [(i, text, i if i % 2 else None) for i, text in enumerate(texts)]
    create_delimited_table(spark.createDataFrame(rows, "n long, text string, number int"), "odd_texts")
    assert sorted(tuple(r) for r in read_catalog_table(spark, "odd_texts").collect()) == rows


def test_only_standard_json_is_read(spark):
    texts = ['{"user_id":NaN}', '{"user_id":-Infinity}', "{'user_id':1}", '{"user_id":1} x', '\n\t{"user_id":1}']
    rows = spark.createDataFrame([(t,) for t in texts], "value string").select(parse_object("value", "user_id string")["user_id"]).collect()
    assert [r[0] for r in rows] == [None, None, None, None, "1"]


def test_page_view_script_takes_and_leaves_odd_messages(spark):
    values = ['\n\t{"user_id":"a","ts":"2026-03-02T10:00:00Z"}', '{"user_id":"b","ts":"2026-03-02T10:00:00Z\\n"}', '{"user_id":NaN,"ts":"2026-03-02T10:00:00Z"}']
    rows = [("user_behavior", 0, i, None, NOON, value) for i, value in enumerate(values)]
    out = run_script(spark, load_script("hourly_pv_uv.sql"), {"user_log_topic": spark.createDataFrame(rows, MESSAGE)})
    assert [tuple(r) for r in out.collect()] == [("2026-03-02 10:00", 1, 1)]


def _event(user: str, ts: str, more: str = "") -> str:
    return f'{{"user_id":"{user}","item_id":7,"behavior":"pv","ts":"{ts}"{more}}}'


def test_archive_takes_each_event_once_however_often_it_is_loaded(spark, tmp_path):
    archive, quarantine = str(tmp_path / "events"), str(tmp_path / "rejected")
    first = [("user_behavior", 0, 1, None, NOON, _event("a", "2026-03-02T23:59:59Z")), ("user_behavior_retry", 3, 1, "k", NOON, _event("a", "2026-03-02T23:59:59Z", ',"x":{"y":1}')),
             ("user_behavior", 0, 2, None, NOON, _event("a", "2026-03-02T23:59:59Z", ',"category_id":"5"')), ("user_behavior", 0, 3, None, NOON, "{"), ("ops", 0, 1, None, NOON, "up")]
    second = first[2:] + [("user_behavior", 0, 4, None, NOON, _event("b", "2026-03-03T00:00:00Z")), ("user_behavior", 0, 5, None, NOON, _event("b", "2026-02-30T00:00:00Z")),
                          ("user_behavior", 0, 6, None, NOON, None)]
    load_archive(spark.createDataFrame(first, MESSAGE), archive, quarantine)
    for _ in range(2):
        load_archive(spark.createDataFrame(second, MESSAGE), archive, quarantine)
        rows = spark.read.parquet(archive).select("user_id", "item_id", "category_id", F.col("day").cast("string")).collect()
        assert sorted(map(str, map(tuple, rows))) == ["('a', '7', '5', '2026-03-02')", "('a', '7', None, '2026-03-02')", "('b', '7', None, '2026-03-03')"]
        assert sorted(r.msg_offset for r in spark.read.parquet(quarantine).collect()) == [3, 5, 6]
    assert {p.name for p in (tmp_path / "events").iterdir() if p.is_dir()} == {"day=2026-03-02", "day=2026-03-03"}


def test_periods_of_ownership(spark):
    def at(hour):
        return NOON.replace(hour=hour)
    owners = spark.createDataFrame([("a", "ann"), ("b", "bob")], "domain string, user_id string")
    changes = [(1, at(1), " a", "ann"), (2, at(2), "a", "cem"), (3, at(2), "a", "dan "), (3, at(2), "a", "dan "), (4, at(3), "a", None), (5, at(4), "a", None), (6, at(5), "a", "dan"),
               (7, at(6), "new", None), (8, at(7), "new", "eve")]
    got = ownership_periods(owners, spark.createDataFrame(changes, "change_seq long, changed_at timestamp, domain string, user_id string"))
    hours = got.select("domain", "user_id", F.hour("valid_from"), F.hour("valid_to")).collect()
    assert sorted(map(str, map(tuple, hours))) == ["('a', 'ann', None, 2)", "('a', 'dan', 2, 3)", "('a', 'dan', 5, None)", "('b', 'bob', None, None)", "('new', 'eve', 7, None)"]
