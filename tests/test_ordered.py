"""The bucketed ordered scans equal plain per-key windows, whatever the bucket width.

The input is made up for the test: one hot key holding most rows, many small keys, a null key,
null values, and buckets narrow enough that every key spans many of them.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rillet.operators.ordered import arrival_bucket, by_bucket, prefix_count, prefix_sum, previous_row, running_max_before


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for seq in range(1, 3001):
        key = "hot" if rnd.random() < 0.6 else (None if rnd.random() < 0.02 else f"k{rnd.randrange(40)}")
        value = None if rnd.random() < 0.05 else rnd.randrange(-50, 100)
        data.append((seq, key, value))
    rnd.shuffle(data)
    return spark.createDataFrame(data, "seq bigint, key string, value bigint").repartition(7)


@pytest.mark.parametrize("width", [1, 7, 100, 10_000])
def test_prefix_sum_equals_window(rows, width):
    got = prefix_sum(rows, ["key"], ["seq"], "value", "run", arrival_bucket("seq", width))
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = rows.withColumn("run", F.coalesce(F.sum("value").over(w), F.lit(0)))
    assert got.select("seq", "run").exceptAll(want.select("seq", "run")).count() == 0
    assert got.count() == rows.count()


@pytest.mark.parametrize("width", [1, 13, 10_000])
def test_exclusive_prefix_and_count(rows, width):
    got = prefix_sum(rows, ["key"], ["seq"], "value", "run", arrival_bucket("seq", width), exclusive=True)
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = rows.withColumn("run", F.coalesce(F.sum("value").over(w), F.lit(0)))
    assert got.select("seq", "run").exceptAll(want.select("seq", "run")).count() == 0
    pos = prefix_count(rows, ["key"], ["seq"], "pos", arrival_bucket("seq", width))
    want_pos = rows.withColumn("pos", F.row_number().over(Window.partitionBy("key").orderBy("seq")))
    assert pos.select("seq", "pos").exceptAll(want_pos.select("seq", "pos")).count() == 0


@pytest.mark.parametrize("width", [1, 9, 10_000])
def test_previous_row_equals_lag(rows, width):
    got = previous_row(rows, ["key"], ["seq"], ["value", "seq"], arrival_bucket("seq", width))
    w = Window.partitionBy("key").orderBy("seq")
    want = rows.withColumn("prev_value", F.lag("value").over(w)).withColumn("prev_seq", F.lag("seq").over(w))
    cols = ["seq", "prev_value", "prev_seq"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


@pytest.mark.parametrize("width", [1, 11, 10_000])
def test_running_max_before_global(rows, width):
    got = running_max_before(rows, ["seq"], "value", "m", arrival_bucket("seq", width))
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = rows.withColumn("m", F.max("value").over(w))
    assert got.select("seq", "m").exceptAll(want.select("seq", "m")).count() == 0


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_rows_dealt_out_by_bucket_are_numbered_in_place(spark, width):
    # Texts made up for the test: none, empty, only spaces, one word many times, and words shared by far documents.
    texts = [None, "", "  ", "a a a b", "a", "b c a", "A a\tb", "é a"] * 5
    docs = spark.createDataFrame([(i * 3 - 20, text) for i, text in enumerate(texts)] + [(None, "a b")], "doc long, text string")

    def words(df):
        return df.select("*", F.posexplode(F.split("text", r"\s+")).alias("pos", "word")).drop("text").withColumn("word", F.nullif("word", F.lit("c")))

    bucket = arrival_bucket("doc", width)
    got = prefix_count(words(by_bucket(docs, bucket)), ["word"], ["doc", "pos"], "n", bucket)
    want = prefix_count(words(docs), ["word"], ["doc", "pos"], "n", bucket)
    assert got.columns == want.columns and got.schema["n"].dataType == want.schema["n"].dataType
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_word_numbering_moves_documents_not_words(spark, tmp_path):
    from rillet.plans.documents import word_occurrence_numbers
    spark.createDataFrame([(1, "a b a"), (2500, "b a"), (2500, "b a")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    numbered = word_occurrence_numbers(spark, str(tmp_path))
    assert sorted(row.occurrence for row in numbered.where("word = 'a'").collect()) == [1, 2, 3, 4]
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("Generate")[0] and "Join" not in plan
