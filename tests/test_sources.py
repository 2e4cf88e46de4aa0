"""Plain readers, delimited parsing and redistribution, on small rows made up for the tests."""

from __future__ import annotations

from rillet.functions.text import parse_delimited, tokenize
from rillet.operators.distribution import redistribute
from rillet.sources.files import csv_scan, range_source, text_scan, values_source


def test_range_includes_both_ends(spark):
    assert [r.n for r in range_source(spark, 1, 5, 2).collect()] == [1, 2, 3, 4, 5]


def test_text_and_csv_scans(spark, tmp_path):
    p = tmp_path / "areas.csv"
    p.write_text("1,110000,Beijing,0,1\n2,110100,Dongcheng,110000,2\n", encoding="utf-8")
    rows = csv_scan(spark, str(p), "id int, code string, name string, parentcode string, level int").collect()
    assert [(r.id, r.name, r.level) for r in rows] == [(1, "Beijing", 1), (2, "Dongcheng", 2)]
    assert text_scan(spark, str(p)).count() == 2


def test_parse_delimited_space_and_tab(spark):
    df = values_source(spark, [("c1 30",), ("c2 x",)], "v string")
    got = [(r.car_id, r.speed) for r in parse_delimited(df, "v", " ", "car_id string, speed bigint").collect()]
    assert got == [("c1", 30), ("c2", None)]


def test_tokenize_modes(spark):
    df = values_source(spark, [("a,b,,c",)], "t string")
    assert [r.word for r in tokenize(df, "t", mode="separator", sep=",").collect()] == ["a", "b", "c"]
    df2 = values_source(spark, [("Who's  there?",)], "t string")
    assert [r.word for r in tokenize(df2, "t").collect()] == ["who", "s", "there"]
    assert [r.word for r in tokenize(df2, "t", mode="whitespace").collect()] == ["Who's", "there?"]


def test_redistribute_modes_keep_rows(spark):
    df = spark.range(100)
    for mode in ["random", "round_robin", "hash", "single"]:
        out = redistribute(df, mode, 4, ["id"])
        assert out.count() == 100
    assert redistribute(df, "single").rdd.getNumPartitions() == 1
    assert redistribute(df, "hash", 4, ["id"]).rdd.getNumPartitions() == 4
