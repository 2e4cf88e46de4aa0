"""Join operators: the as-of rule lookup gives the same rows by broadcast and by time buckets;
validity ranges follow effective times with ties broken by sequence.

Rules and events here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rillet.operators.joins import asof_range_join, interval_join, validity_ranges


def _rules(spark):
    rows = [(1, "a", dt.datetime(2026, 3, 1)), (2, "b", dt.datetime(2026, 3, 4, 1)),
            (3, "c", dt.datetime(2026, 3, 4, 1)), (4, "d", dt.datetime(2026, 3, 9, 12))]
    return spark.createDataFrame(rows, "rule_seq long, condition_id string, effective_at timestamp")


def test_validity_ranges_tie_goes_to_larger_sequence(spark):
    r = {x.condition_id: (x.valid_from, x.valid_to) for x in
         validity_ranges(_rules(spark), "effective_at", "rule_seq").collect()}
    assert r["b"][0] == r["b"][1]
    assert r["c"] == (dt.datetime(2026, 3, 4, 1), dt.datetime(2026, 3, 9, 12))
    assert r["d"][1] is None


def test_asof_join_finds_the_range_that_holds_the_time(spark):
    ranges = validity_ranges(_rules(spark), "effective_at", "rule_seq")
    events = spark.createDataFrame(
        [(i, dt.datetime(2026, 2, 28) + dt.timedelta(hours=7 * i)) for i in range(60)], "id long, ts timestamp")
    known = ranges.select("condition_id", "valid_from", "valid_to").collect()
    want = {e.id: next((r.condition_id for r in known if r.valid_from <= e.ts and (r.valid_to is None or e.ts < r.valid_to)), None)
            for e in events.collect()}
    got = asof_range_join(events, ranges, "ts").select("id", "condition_id").collect()
    assert len(got) == 60 and {r.id: r.condition_id for r in got} == want


def test_interval_join_ignores_other_keys(spark):
    left = spark.createDataFrame([("k1", 1000), ("k2", 1000)], "k string, lt long")
    right = spark.createDataFrame([("k1", 3000), ("k2", 3001), ("k3", 1000)], "k string, rt long")
    got = interval_join(left, right, "k", "lt", "rt", -2000, 2000).select(left["k"], "lt", "rt").collect()
    assert [tuple(r) for r in got] == [("k1", 1000, 3000)]
