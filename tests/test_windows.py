"""Sliding counts against brute force, and what their plans hold; all rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from rillet.operators import windows
from rillet.operators.windows import sliding_counts, top_window_counts
from rillet.plans.shop import hot_items, leaderboard_text


def _rows(seed: int) -> list[tuple]:
    """(item, ts): one very common item, a few rare ones with long gaps, a missing item, times before 1970, repeats."""
    rng = random.Random(seed)
    rows = [(1, rng.randrange(-9000, 9000)) for _ in range(300)]
    rows += [(rng.choice([2, 3, 4, 5, None]), rng.randrange(-40_000, 40_000)) for _ in range(60)]
    return rows + rows[::7] + [(6, 0), (6, 3300), (6, 3600), (6, 7200)]


def _counts(rows: list[tuple], size: int, slide: int) -> Counter:
    return Counter((item, start) for item, ts in rows for start in range(ts - ts % slide - size + slide, ts + 1, slide))


@pytest.mark.parametrize("size,slide", [(3600, 300), (600, 600), (900, 300)])
def test_sliding_counts_equal_brute_force(spark, size, slide):
    rows = _rows(size)
    got = sliding_counts(spark.createDataFrame(rows, "item long, ts long").repartition(5), "item", "ts", size, slide)
    got = got.selectExpr("item", "unix_seconds(window_start)", "unix_seconds(window_end)", "views").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, s, s + size, n)) for (i, s), n in _counts(rows, size, slide).items())


def test_windows_are_not_grouped_or_shuffled_once_they_are_listed(spark):
    counts = sliding_counts(spark.createDataFrame(_rows(0), "item long, ts long"), "item", "ts", 3600, 300)
    above = counts._jdf.queryExecution().executedPlan().toString().split("Generate explode")[0]
    assert "Exchange" not in above and "Aggregate" not in above and "Sort" not in above


def _crowded(seed: int) -> list[tuple]:
    """Five common items among 300 that are seen a few times."""
    rng = random.Random(seed)
    return [(rng.randrange(5), rng.randrange(20_000)) for _ in range(1500)] + [(rng.randrange(10, 310), rng.randrange(20_000)) for _ in range(900)]


@pytest.mark.parametrize("size,slide,n", [(3600, 300, 3), (900, 300, 2), (600, 600, 1), (1200, 300, 20)])
def test_counts_that_cannot_rank_are_dropped_and_no_others(spark, size, slide, n):
    rows = _crowded(n)
    counts = _counts(rows, size, slide)
    by_window: dict[int, list[int]] = {}
    for (_, start), views in counts.items():
        by_window.setdefault(start, []).append(views)
    lowest = {start: sorted(views, reverse=True)[:n][-1] for start, views in by_window.items()}
    left = top_window_counts(spark.createDataFrame(rows, "item long, ts long"), "item", "ts", size, slide, n)
    got = {(i, s): v for i, s, v in left.selectExpr("item", "unix_seconds(window_start)", "views").collect()}
    assert got.items() <= counts.items()
    assert {k for k, views in counts.items() if views >= lowest[k[1]]} <= got.keys()
    if n == 3:
        assert len(got) < len(counts) / 4


def test_leaderboard_text_equals_brute_force(spark):
    rows = _crowded(1)
    by_window: dict[int, list[tuple]] = {}
    for (item, start), views in _counts(rows, 3600, 300).items():
        by_window.setdefault(start + 3600, []).append((-views, item))
    want = {end: "\n".join(f"No{k}: item={item} views={-views}" for k, (views, item) in enumerate(sorted(found)[:3], 1))
            for end, found in by_window.items()}
    text = leaderboard_text(hot_items(spark.createDataFrame(rows, "item_id long, ts long")))
    assert dict(map(tuple, text.selectExpr("unix_seconds(window_end)", "report").collect())) == want


def test_ranking_reads_the_log_once(spark, tmp_path):
    spark.createDataFrame(_crowded(2), "item_id long, ts long").write.parquet(str(tmp_path / "views"))
    top = hot_items(spark.read.parquet(str(tmp_path / "views")))
    top.collect()
    final = top._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final and final.count("FileScan") == 1


def _bursts(seed: int) -> list[tuple]:
    """Busy hours and a quiet one; items that are popular for minutes only, and 400 that are seen now and then."""
    rng = random.Random(seed)
    rows = [(rng.randrange(4), rng.choice([0, 14_400]) + rng.randrange(9000)) for _ in range(3000)]
    for item in range(4, 40):
        start = rng.randrange(-1800, 25_000)
        rows += [(item, start + rng.randrange(1500)) for _ in range(rng.randrange(10, 200))]
    return rows + [(rng.randrange(100, 500), rng.randrange(25_000)) for _ in range(2500)] + [(None, rng.randrange(9000)) for _ in range(600)]


@pytest.mark.parametrize("size,slide,n", [(3600, 300, 3), (1500, 300, 2), (600, 600, 3)])
def test_slots_that_cannot_rank_are_dropped_before_windows_are_counted(spark, monkeypatch, size, slide, n):
    rows = _bursts(size)
    counted = []
    count = windows.window_counts
    monkeypatch.setattr(windows, "window_counts", lambda slots, *rest: counted.append(slots) or count(slots, *rest))
    left = top_window_counts(spark.createDataFrame(rows, "item long, ts long"), "item", "ts", size, slide, n)
    got = {(i, s): v for i, s, v in left.selectExpr("item", "unix_seconds(window_start)", "views").collect()}
    counts = _counts(rows, size, slide)
    by_window: dict[int, list[int]] = {}
    for (_, start), views in counts.items():
        by_window.setdefault(start, []).append(views)
    assert got.items() <= counts.items()
    assert {k for k, views in counts.items() if views >= sorted(by_window[k[1]], reverse=True)[:n][-1]} <= got.keys()
    assert counted[0].count() < 0.7 * len({(item, ts // slide) for item, ts in rows})
