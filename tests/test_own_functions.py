"""Own formats, table functions and aggregates against brute force; all rows are made up for the tests."""

from __future__ import annotations

import io
import itertools
import random
import statistics
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.plans.lockouts import lockouts
from rillet.plans.trends import best_split, median_slope
from rillet.sources.framed import FramedLines, frame, frames
from rillet.streaming.replay import folder_stream, run_available
from rillet.streaming.retractions import CountChanges, purchase_count_changes, shoppers_by_purchases

LINES = ["", " ", "a\tb", "two\nlines\r\n", "12 3\t", "é日本\u0000", "x" * 3_000_000]


@pytest.fixture(scope="module")
def framed(spark):
    spark.dataSource.register(FramedLines)
    return spark


def test_frames_come_back_whole(framed, tmp_path):
    rows = framed.createDataFrame(list(enumerate(LINES)), "line_id long, line string").repartition(3)
    for _ in range(2):
        rows.write.format("framed_lines").mode("append").save(str(tmp_path))
    back = framed.read.format("framed_lines").load(f"file:{tmp_path}").collect()
    assert sorted(map(tuple, back)) == sorted((i, line, len(f"{i}\t{line}".encode())) for i, line in enumerate(LINES) for _ in range(2))


def test_a_failed_write_leaves_nothing_in_the_archive(framed, tmp_path):
    rows = framed.range(100).select(F.col("id").alias("line_id"), F.when(F.col("id") != 70, F.lit("line")).alias("line")).repartition(4)
    with pytest.raises(Exception, match="needs a line"):
        rows.write.format("framed_lines").mode("append").save(str(tmp_path))
    assert framed.read.format("framed_lines").load(str(tmp_path)).count() == 0


@pytest.mark.parametrize("data", [frame(1, "whole") + frame(2, "cut")[:-1], frame(1, "whole") + b"5", b"x" + frame(1, "a"), b"123456789012345678901234567890"])
def test_files_of_broken_frames_fail(data):
    with pytest.raises(ValueError):
        list(frames(io.BytesIO(data)))


def _replay(attempts: list[tuple]) -> list[tuple]:
    """(user, locks, blocked, blocked logins, first lock in seconds) by following each user's attempts one by one."""
    out = []
    for user, mine in itertools.groupby(sorted(attempts, key=lambda a: (a[1], a[3], a[0])), key=lambda a: a[1]):
        locked, before, locks, blocked = [], None, 0, []
        for _, _, kind, at in mine:
            if locked and at < locked[-1] + 900:
                blocked.append(kind)
                before = None
                continue
            if kind == "fail" and before and before[0] == "fail" and at - before[1] < 2:
                locked.append(at)
            before = (kind, at)
        if locked:
            out.append((user, len(locked), len(blocked), blocked.count("success"), locked[0]))
    return out


def test_lockouts_equal_a_plain_replay(spark):
    rng = random.Random(6)
    attempts, at = [], 0
    for i in range(4000):
        at += rng.choice([0, 0, 1, 1, 2, 5, 100, 899, 900, 901])
        attempts.append((i, rng.choice([1, 1, 1, 2, 3]), rng.choice(["fail", "fail", "fail", "success", "timeout"]), at))
    rng.shuffle(attempts)
    got = lockouts(spark.createDataFrame(attempts, "log_id long, user_id long, event_type string, event_time long"))
    assert sorted(map(tuple, got.withColumn("first_lock", F.unix_seconds("first_lock")).collect())) == _replay(attempts)


def test_best_split_is_the_least_squares_one():
    rng = random.Random(7)
    for _ in range(200):
        groups = [[rng.randrange(4) for _ in range(rng.randrange(1, 4))] for _ in range(rng.randrange(2, 9))]

        def squares(side):
            values = [v for group in side for v in group]
            return sum((v - Fraction(sum(values), len(values))) ** 2 for v in values)
        want = min(range(1, len(groups)), key=lambda i: (squares(groups[:i]) + squares(groups[i:]), i))
        assert best_split([len(g) for g in groups], [sum(g) for g in groups]) == want


def test_median_slope_is_that_of_all_pairs():
    rng = random.Random(8)
    for size in [1, 2, 3, *range(5, 60, 5)]:
        points = [(rng.randrange(20), rng.randrange(-5, 30), rng.randrange(1, 4)) for _ in range(size)]
        single = [(t, v) for t, v, n in points for _ in range(n)]
        slopes = [(b[1] - a[1]) / (b[0] - a[0]) for a in single for b in single if b[0] > a[0]]
        got = median_slope(*map(np.array, zip(*points)))
        assert got == pytest.approx(statistics.median(slopes)) if slopes else got is None


def test_withdrawn_and_added_rows_give_the_table(spark, tmp_path):
    schema = "user_id long, item_id long, behavior string"
    batches = [[(1, 1, "buy"), (1, 1, "buy"), (1, None, "buy"), (2, 1, "buy"), (3, 1, "pv")], [(1, 1, "buy"), (2, 2, "buy")], [(1, 3, "buy"), (4, 4, "buy"), (4, None, "buy"), (4, None, "buy")]]
    for batch in batches:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = folder_stream(spark, str(tmp_path / "in"), spark.createDataFrame(batches[0], schema), 1)
    run_available(purchase_count_changes(stream).writeStream.format("parquet").option("path", str(tmp_path / "out"))
                  .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    changes = spark.read.parquet(str(tmp_path / "out"))
    assert sorted((r.purchases, r.change) for r in changes.where("user_id = 2").collect()) == [(1, -1), (1, 1), (2, 1)]
    assert sorted(map(tuple, shoppers_by_purchases(changes).collect())) == [(2, 2), (3, 1)]


def test_a_count_change_takes_one_read_and_one_write_of_state():
    """Each call on a key's state is a message to another process, which costs more than the counting."""
    calls = []

    class Sent:
        value = None

        def __getattr__(self, name):
            return lambda *new: calls.append(name)

        def get(self):
            calls.append("get")
            return self.value

        def update(self, value):
            calls.append("update")
            self.value = value

    counts = CountChanges()
    counts.sent = Sent()
    first, second = (list(counts.handleInputRows((None,), iter(["row"] * n), None)) for n in (2, 1))
    assert [tuple(row) for row in first + second] == [(None, 2, 1), (None, 2, -1), (None, 3, 1)]
    assert calls == ["get", "update"] * 2


def test_purchases_without_a_shopper_are_counted_together(spark, tmp_path):
    schema = "user_id long, item_id long, behavior string"
    rows = [(None, 1, "buy"), (None, 1, "buy"), (None, None, "buy"), (7, None, "buy"), (7, 1, None), (2**60 + 1, 1, "buy")]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "in"))
    changes = purchase_count_changes(folder_stream(spark, str(tmp_path / "in"), spark.createDataFrame(rows, schema)))
    run_available(changes.writeStream.format("parquet").option("path", str(tmp_path / "out"))
                  .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    assert {tuple(row) for row in spark.read.parquet(str(tmp_path / "out")).collect()} == {(None, 2, 1), (7, 1, 1), (2**60 + 1, 1, 1)}
