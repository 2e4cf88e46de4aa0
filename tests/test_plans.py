"""Plan checks: no cross products or row-at-a-time Python in batch jobs, dimensions broadcast,
filters and column pruning reaching the scans, and one-task stages only over small tables."""

from __future__ import annotations

import inspect
import os

import pytest

from rillet.plans import access, actions, cars, cdc, documents, logins, shop, topic, trades, visits
from tests.conftest import data_root

MODULES = [access, actions, cars, cdc, documents, logins, shop, topic, trades, visits]
# Jobs with a one-task stage, and why it stays small: one output row, or a table with one row per
# arrival bucket or per rule.
SINGLE_TASK_OK = {
    "domain_totals_snapshot": "one output row holding a map of domains",
    "processed_row_metric": "one output row",
    "rule_ranges": "one row per order bucket of the rule table",
    "actions_with_rules": "rule ranges", "action_rule_asof": "rule ranges", "action_rule_matches": "rule ranges",
    "classified_readings": "one row per arrival bucket", "late_tolerant_window_counts": "arrival buckets",
    "too_late_readings": "arrival buckets", "late_reading_rate_hourly": "arrival buckets",
    "window_firing_log": "arrival buckets",
}
SKIP = {"catalog_access_table", "owner_table_copy"}


def jobs():
    out = []
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and name not in SKIP \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                out.append((name, fn))
    return out


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", jobs(), ids=[n for n, _ in jobs()])
def test_plan_has_no_cross_products_or_python(spark, name, job):
    plan = physical(job(spark, os.path.join(data_root(), "sf0.001")))
    for node in ["CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]:
        assert node not in plan, f"{name} plans {node}"
    if "SinglePartition" in plan:
        assert name in SINGLE_TASK_OK, f"{name} has a one-task stage"


def test_owner_dimension_is_broadcast(spark):
    plan = physical(access.flagged_domain_owner_enrich(spark, os.path.join(data_root(), "sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = physical(shop.hot_items_report(spark, os.path.join(data_root(), "sf0.001")))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv), IsNotNull(item_id), IsNotNull(ts)]" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in plan
