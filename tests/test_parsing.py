"""Texts that are almost right: each row here is made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from rillet.functions.json import parse_object
from rillet.functions.time import iso_ts
from rillet.sources.access_log import flow_fields, parse_access_lines, rejected_access_lines


def test_only_complete_objects_parse(spark):
    texts = ['{"a":"1"}', ' {"a":1} ', '{"a":"1"} more', '{"a":"1"}{"a":"2"}', '{"a":"1"},{"a":"2"}', '{"a":"1"', "{'a':'1'}", "[1]", "1", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i for r in rows.where(parse_object("t", "a int").isNotNull()).collect()}
    assert got == {0, 1}
    assert {r.i for r in rows.where(parse_object("t", "a int", single_quotes=True).isNotNull()).collect()} == {0, 1, 6}


def test_a_mistyped_field_leaves_the_others(spark):
    row = spark.range(1).select(parse_object(F.lit('{"id":7,"is_man":true,"age":"33"}'), "id bigint, is_man int, age int").alias("x")).first().x
    assert (row.id, row.is_man, row.age) == (7, None, 33)


def test_only_whole_iso_times_are_read(spark):
    texts = ["2026-03-02T10:11:12Z", "10:11:12", "2026", "12345", "2026-03-02T10:11:12Z\n", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_ts("t").alias("ts")).collect()
    assert [r.ts is not None for r in rows] == [True, False, False, False, False, False]


def test_a_bad_line_does_not_stop_the_load(spark):
    good = "1772445600000\t1\tT\tip\tc\td.example\t5\t200"
    lines = [good, good + "\r", good + "\r\r", good.replace("1772445600000", "99999999999999999"), good.replace("\t5\t", "\t" + "9" * 23 + "\t")]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    assert {r.line_id for r in parse_access_lines(rows).collect()} == {0, 1}
    assert {r.line_id for r in rejected_access_lines(rows).collect()} == {2, 3, 4}
    assert {r.line_id for r in flow_fields(rows).collect()} == {0, 1, 2, 3}
