"""Every job with a DuckDB statement of its result is compared with it, on the smallest tables
and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from rillet.plans import access, actions, baskets, cars, cdc, deliveries, documents, logins, owners, shop, topic, trades, trends, visits
from rillet.streaming import retractions, rules
from tests.conftest import assert_same_rows, data_root, duck

JOBS = [
    (access, "access_log_load", "ACCESS_LOG_LOAD_SQL"),
    (access, "access_partition_routing", "ACCESS_PARTITION_ROUTING_SQL"),
    (access, "flagged_domain_owner_enrich", "FLAGGED_DOMAIN_OWNER_ENRICH_SQL"),
    (access, "domain_lookup_join", "DOMAIN_LOOKUP_JOIN_SQL"),
    (access, "domain_flow_totals_hash", "DOMAIN_FLOW_TOTALS_SQL"),
    (access, "exactly_once_domain_totals", "DOMAIN_FLOW_TOTALS_SQL"),
    (access, "domain_keyed_reduce", "DOMAIN_KEYED_REDUCE_SQL"),
    (access, "domain_totals_snapshot", "DOMAIN_TOTALS_SNAPSHOT_SQL"),
    (access, "domain_flow_split_route", "DOMAIN_FLOW_SPLIT_ROUTE_SQL"),
    (access, "owner_hourly_traffic", "OWNER_HOURLY_TRAFFIC_SQL"),
    (access, "top_domains_hourly", "TOP_DOMAINS_HOURLY_SQL"),
    (access, "owner_table_copy", "OWNER_TABLE_COPY_SQL"),
    (access, "catalog_access_table", "CATALOG_ACCESS_TABLE_SQL"),
    (shop, "hot_items_report", "HOT_ITEMS_REPORT_SQL"),
    (shop, "item_sliding_view_counts", "ITEM_SLIDING_VIEW_COUNTS_SQL"),
    (shop, "hot_items_leaderboard_text", "HOT_ITEMS_LEADERBOARD_TEXT_SQL"),
    (shop, "item_behavior_funnel_daily", "ITEM_BEHAVIOR_FUNNEL_DAILY_SQL"),
    (shop, "category_hourly_pv_uv", "CATEGORY_HOURLY_PV_UV_SQL"),
    (shop, "category_item_count", "CATEGORY_ITEM_COUNT_SQL"),
    (shop, "behavior_dedup_stream", "BEHAVIOR_DEDUP_STREAM_SQL"),
    (shop, "behavior_hourly_files", "BEHAVIOR_HOURLY_FILES_SQL"),
    (shop, "behavior_json_messages", "BEHAVIOR_JSON_MESSAGES_SQL"),
    (shop, "processed_row_metric", "PROCESSED_ROW_METRIC_SQL"),
    (topic, "typed_user_log_rows", "TYPED_USER_LOG_SQL"),
    (topic, "hourly_pv_uv_upsert", "HOURLY_PV_UV_UPSERT_SQL"),
    (topic, "hourly_pv_uv_changelog", "HOURLY_PV_UV_CHANGELOG_SQL"),
    (topic, "pv_uv_rollup", "PV_UV_ROLLUP_SQL"),
    (topic, "hot_items_from_topic", "HOT_ITEMS_FROM_TOPIC_SQL"),
    (topic, "topic_relay_keyed", "TOPIC_RELAY_KEYED_SQL"),
    (topic, "topic_replay_from_time", "TOPIC_REPLAY_FROM_TIME_SQL"),
    (cars, "car_readings_typed", "CAR_READINGS_TYPED_SQL"),
    (cars, "point_hourly_speed", "POINT_HOURLY_SPEED_SQL"),
    (cars, "car_speed_running_sum", "CAR_SPEED_RUNNING_SUM_SQL"),
    (cars, "speed_jump_alerts", "SPEED_JUMP_ALERTS_SQL"),
    (cars, "point_speed_alert_counts", "POINT_SPEED_ALERT_COUNTS_SQL"),
    (cars, "speed_block_average", "SPEED_BLOCK_AVERAGE_SQL"),
    (cars, "speed_stop_segments", "SPEED_STOP_SEGMENTS_SQL"),
    (cars, "car_trajectory", "CAR_TRAJECTORY_SQL"),
    (cars, "car_trajectory_prefixes", "CAR_TRAJECTORY_PREFIXES_SQL"),
    (cars, "late_tolerant_window_counts", "LATE_TOLERANT_WINDOW_COUNTS_SQL"),
    (cars, "too_late_readings", "TOO_LATE_READINGS_SQL"),
    (cars, "late_reading_rate_hourly", "LATE_READING_RATE_HOURLY_SQL"),
    (logins, "login_fail_alerts", "LOGIN_FAIL_ALERTS_SQL"),
    (logins, "login_alert_users_daily", "LOGIN_ALERT_USERS_DAILY_SQL"),
    (trades, "order_pay_interval_join", "ORDER_PAY_INTERVAL_JOIN_SQL"),
    (trades, "order_pay_window_join", "ORDER_PAY_WINDOW_JOIN_SQL"),
    (trades, "order_pay_window_cogroup", "ORDER_PAY_WINDOW_COGROUP_SQL"),
    (trades, "order_pay_reconcile", "ORDER_PAY_RECONCILE_SQL"),
    (trades, "reconcile_hourly_summary", "RECONCILE_HOURLY_SUMMARY_SQL"),
    (trades, "trade_stream_union", "TRADE_STREAM_UNION_SQL"),
    (trades, "trade_co_map", "TRADE_CO_MAP_SQL"),
    (visits, "click_append_filter", "CLICK_APPEND_FILTER_SQL"),
    (visits, "user_click_counts_upsert", "USER_CLICK_COUNTS_UPSERT_SQL"),
    (visits, "visit_time_pv_uv", "VISIT_TIME_PV_UV_SQL"),
    (visits, "visit_stats_changelog", "VISIT_STATS_CHANGELOG_SQL"),
    (visits, "visit_summary", "VISIT_SUMMARY_SQL"),
    (visits, "hot_words_periodic", "HOT_WORDS_PERIODIC_SQL"),
    (visits, "windowed_url_word_count", "WINDOWED_URL_WORD_COUNT_SQL"),
    (documents, "batch_word_count_file", "BATCH_WORD_COUNT_FILE_SQL"),
    (documents, "checkpointed_word_count", "CHECKPOINTED_WORD_COUNT_SQL"),
    (documents, "word_occurrence_numbers", "WORD_OCCURRENCE_NUMBERS_SQL"),
    (cdc, "cdc_person_snapshot", "CDC_PERSON_SNAPSHOT_SQL"),
    (cdc, "cdc_age_snapshot", "CDC_AGE_SNAPSHOT_SQL"),
    (cdc, "cdc_person_age_sync", "CDC_PERSON_AGE_SYNC_SQL"),
    (cdc, "cdc_change_counts_hourly", "CDC_CHANGE_COUNTS_HOURLY_SQL"),
    (cdc, "person_wide_cells", "PERSON_WIDE_CELLS_SQL"),
    (cdc, "wide_cells_scan", "WIDE_CELLS_SCAN_SQL"),
    (actions, "action_payload_parse", "ACTION_PAYLOAD_PARSE_SQL"),
    (actions, "action_rule_asof", "ACTION_RULE_ASOF_SQL"),
    (actions, "action_rule_matches", "ACTION_RULE_MATCHES_SQL"),
    (access, "access_log_rejects", "ACCESS_LOG_REJECTS_SQL"),
    (topic, "user_log_rejects", "USER_LOG_REJECTS_SQL"),
    (topic, "hourly_pv_uv_versions", "HOURLY_PV_UV_VERSIONS_SQL"),
    (cars, "car_reading_rejects", "CAR_READING_REJECTS_SQL"),
    (actions, "action_payload_rejects", "ACTION_PAYLOAD_REJECTS_SQL"),
    (visits, "visit_sessions", "VISIT_SESSIONS_SQL"),
    (shop, "user_retention_daily", "USER_RETENTION_DAILY_SQL"),
    (shop, "item_view_to_buy", "ITEM_VIEW_TO_BUY_SQL"),
    (cars, "checkpoint_travel_times", "CHECKPOINT_TRAVEL_TIMES_SQL"),
    (cdc, "cdc_person_history", "CDC_PERSON_HISTORY_SQL"),
    (topic, "behavior_archive_daily", "BEHAVIOR_ARCHIVE_DAILY_SQL"),
    (owners, "domain_ownership_statement", "DOMAIN_OWNERSHIP_STATEMENT_SQL"),
    (access, "access_log_archive", "ACCESS_LOG_ARCHIVE_SQL"),
    (trends, "checkpoint_speed_shift", "CHECKPOINT_SPEED_SHIFT_SQL"),
    (trends, "jam_speed_trend", "JAM_SPEED_TREND_SQL"),
    (retractions, "purchase_count_distribution", "PURCHASE_COUNT_DISTRIBUTION_SQL"),
    (shop, "abandoned_carts", "ABANDONED_CARTS_SQL"),
    (baskets, "bought_together", "BOUGHT_TOGETHER_SQL"),
    (visits, "page_flow", "PAGE_FLOW_SQL"),
    (rules, "action_rule_stream_updates", "ACTION_RULE_STREAM_UPDATES_SQL"),
]

FOLDERS = ["sf0.001", "odd"]


# Jobs that return what their files hold, with the module of the statement.
DELIVERIES = [
    ("word_count_file", documents, "BATCH_WORD_COUNT_FILE_SQL"),
    ("behavior_hour_folders", shop, "BEHAVIOR_HOURLY_FILES_SQL"),
    ("access_partition_folders", access, "ACCESS_PARTITION_ROUTING_SQL"),
    ("domain_flow_folders", access, "DOMAIN_FLOW_SPLIT_ROUTE_SQL"),
    ("action_load", actions, "ACTION_PAYLOAD_PARSE_SQL"),
    ("car_reading_load", cars, "CAR_READINGS_TYPED_SQL"),
    ("user_log_load", topic, "TYPED_USER_LOG_SQL"),
]


@pytest.fixture(scope="module")
def connections():
    return {f: duck(os.path.join(data_root(), f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module,job,sql", JOBS, ids=[j[1] for j in JOBS])
def test_job_matches_sql(spark, connections, folder, module, job, sql):
    base = os.path.join(data_root(), folder)
    actual = getattr(module, job)(spark, base).toPandas()
    expected = connections[folder].execute(getattr(module, sql)).df()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,module,sql", DELIVERIES, ids=[d[0] for d in DELIVERIES])
def test_files_match_sql(spark, connections, folder, job, module, sql):
    actual = getattr(deliveries, job)(spark, os.path.join(data_root(), folder)).toPandas()
    assert_same_rows(actual, connections[folder].execute(getattr(module, sql)).df())


@pytest.mark.parametrize("job,module,sql", [("action_load", actions, "ACTION_PAYLOAD_REJECTS_SQL"), ("car_reading_load", cars, "CAR_READING_REJECTS_SQL")])
def test_quarantines_match_sql(spark, connections, tmp_path, job, module, sql):
    getattr(deliveries, job)(spark, os.path.join(data_root(), "odd"), str(tmp_path))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine").toPandas(), connections["odd"].execute(getattr(module, sql)).df())
