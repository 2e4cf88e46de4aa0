"""Laws that hold between jobs, and tolerances of the approximate counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rillet.plans import access, cars, cdc, shop, topic, trades
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def base(folder: str) -> str:
    return os.path.join(data_root(), folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_hourly_uv_estimate_within_tolerance(spark, folder):
    rows = spark.read.parquet(os.path.join(base(folder), "behavior_log.parquet")).where(
        (F.col("behavior") == "pv") & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    exact = rows.groupBy(F.timestamp_seconds(F.col("ts") - F.pmod("ts", F.lit(3600))).alias("window_start")) \
        .agg(F.countDistinct("user_id").alias("exact"))
    est = shop.hourly_uv_bloom(spark, base(folder))
    j = est.join(exact, "window_start", "full_outer").collect()
    assert all(r.exact is not None and r.uv_estimate is not None for r in j)
    assert all(abs(r.uv_estimate - r.exact) <= max(0.03 * r.exact, 2) for r in j)


@pytest.mark.parametrize("folder", FOLDERS)
def test_item_daily_uv_estimate_within_tolerance(spark, folder):
    rows = spark.read.parquet(os.path.join(base(folder), "behavior_log.parquet")).where(
        (F.col("behavior") == "pv") & F.col("user_id").isNotNull() & F.col("ts").isNotNull()
        & F.col("item_id").isNotNull())
    exact = rows.groupBy("item_id", F.to_date(F.timestamp_seconds("ts")).alias("day")) \
        .agg(F.countDistinct("user_id").alias("exact"))
    est = shop.item_daily_uv_approx(spark, base(folder))
    j = est.join(exact, ["item_id", "day"], "full_outer")
    bad = j.where(F.col("exact").isNull() | F.col("uv_estimate").isNull()
                  | (F.abs(F.col("uv_estimate") - F.col("exact")) > F.greatest(F.col("exact") * 0.05, F.lit(2))))
    assert bad.count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_join_changelog_ends_in_synced_target(spark, folder):
    log = cdc.cdc_join_changelog(spark, base(folder))
    last = log.groupBy("id").agg(F.max_by(F.struct("change", "age", "name"), "seq").alias("l"))
    final = last.where(F.col("l.change") == "upsert").select("id", F.col("l.age").alias("age"), F.col("l.name").alias("name"))
    sync = cdc.cdc_person_age_sync(spark, base(folder))
    assert sorted(map(tuple, final.collect()), key=str) == sorted(map(tuple, sync.collect()), key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_last_firing_counts_every_accepted_reading(spark, folder):
    keys = ["car_id", "window_start", "window_end"]
    last = cars.window_firing_log(spark, base(folder)).groupBy(*keys).agg(F.max("n").alias("n"))
    counts = cars.late_tolerant_window_counts(spark, base(folder)).select(*keys, "n")
    assert last.exceptAll(counts).count() == 0 and counts.exceptAll(last).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_row_level_laws(spark, folder):
    b = base(folder)
    log = spark.read.parquet(os.path.join(b, "behavior_log.parquet"))
    assert shop.behavior_dedup_stream(spark, b).agg(F.sum("copies")).first()[0] == log.count()
    msgs = shop.behavior_json_messages(spark, b)
    back = msgs.select(F.from_json("value", "user_id bigint, item_id bigint, category_id int, behavior string, ts bigint").alias("j")) \
        .select("j.*")
    assert back.exceptAll(log).count() == 0 and log.exceptAll(back).count() == 0
    snap = access.domain_totals_snapshot(spark, b).first()
    assert sum(snap.totals.values()) == snap.grand_total
    n_orders = spark.read.parquet(os.path.join(b, "order_events.parquet")).count()
    n_pays = spark.read.parquet(os.path.join(b, "pay_events.parquet")).count()
    assert trades.trade_stream_union(spark, b).count() == n_orders + n_pays


@pytest.mark.parametrize("folder", FOLDERS)
def test_rollup_hour_rows_equal_hourly_counts(spark, folder):
    b = base(folder)
    roll = topic.pv_uv_rollup(spark, b).where(F.col("hour").isNotNull()).select(
        F.format_string("%s %02d:00", F.col("day").cast("string"), F.col("hour")).alias("dt"), "pv", "uv")
    hourly = topic.hourly_pv_uv_upsert(spark, b)
    assert roll.exceptAll(hourly).count() == 0 and hourly.exceptAll(roll).count() == 0
