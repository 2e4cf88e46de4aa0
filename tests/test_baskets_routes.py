"""Baskets and routes against brute force; all rows are made up for the tests."""

from __future__ import annotations

import itertools
import random

import pytest

from rillet.plans.baskets import companions
from rillet.plans.routes import fastest_routes


@pytest.mark.parametrize("large", [1, 5, 1000])
def test_companions_are_the_same_however_pairs_are_counted(spark, large):
    rng = random.Random(3)
    held = [set(rng.sample(range(40), size)) for size in [1, 1, 2, 2, 3, 3, 3, 4, 4, 4, 9, 20, 20, 33]]
    want = set()
    for item in range(40):
        counts = {other: sum({item, other} <= b for b in held) for other in range(40) if other != item}
        ranked = sorted((-n, other) for other, n in counts.items() if n)[:3]
        want |= {(item, rank, other, -n) for rank, (n, other) in enumerate(ranked, 1)}
    baskets = spark.createDataFrame([(b, i) for b, items in enumerate(held) for i in items], "basket int, item long")
    assert {tuple(r) for r in companions(baskets, large=large).collect()} == want


def test_routes_are_the_fastest_and_lead_to_their_ends(spark):
    rng = random.Random(5)
    points = [f"p{i}" for i in range(14)]
    roads = {(a, b): rng.choice([0.0, 1 / 3, 2.5, 40.0, 3e8]) for a, b in itertools.permutations(points[:10], 2) if rng.random() < 0.25}
    roads |= {("p10", "p11"): 0.0, ("p11", "p10"): 0.0, ("p11", "p12"): 1.0, ("p12", "p13"): 0.1}
    best = dict(roads)
    for over, a, b in itertools.product(points, repeat=3):
        if a != b and (a, over) in best and (over, b) in best:
            best[a, b] = min(best.get((a, b), float("inf")), best[a, over] + best[over, b])
    found = {(r.from_point, r.to_point): r for r in fastest_routes(spark.createDataFrame([(*k, s) for k, s in roads.items()], "from_point string, to_point string, seconds double")).collect()}
    assert {k: r.total_s for k, r in found.items()} == pytest.approx(best, abs=1e-6)
    for (start, end), route in found.items():
        at, seconds = start, 0.0
        for _ in points:
            if at != end:
                step = found[at, end].next_point
                at, seconds = step, seconds + roads[at, step]
        assert at == end and seconds == pytest.approx(route.total_s, abs=1e-6)


def test_no_roads_give_no_routes(spark):
    assert fastest_routes(spark.createDataFrame([], "from_point string, to_point string, seconds double")).isEmpty()
