"""Shared fixtures: one local Spark session, the table folders, DuckDB over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["behavior_log", "user_log_topic", "access_lines", "domain_owners", "login_log", "order_events",
          "pay_events", "car_readings", "page_visits", "db_changes", "user_actions", "action_rules", "documents",
          "domain_owner_changes", "action_rule_updates", "car_burst_readings"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="rillet-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch) -> SparkSession:
    s = (SparkSession.builder.master("local[4]").appName("rillet-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
         .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    import datetime
    import decimal

    import numpy as np
    if isinstance(v, np.ndarray):
        return tuple(_cell(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    return v


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({c: pd.Series([_cell(v) for v in df[c].astype(object)], dtype=object) for c in df.columns},
                       columns=list(df.columns))
    key = [out[c].map(lambda v: (v is None, str(v))) for c in out.columns]
    order = sorted(range(len(out)), key=lambda i: tuple(k.iloc[i] for k in key))
    return out.iloc[order].reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for c in a.columns:
        mismatch = [i for i in range(len(a)) if a[c].iloc[i] != e[c].iloc[i]]
        assert not mismatch, f"column {c}: {a.iloc[mismatch[:3]].to_dict('records')} != {e.iloc[mismatch[:3]].to_dict('records')}"


def write_table(spark: SparkSession, base_dir: str, name: str, rows, schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("error").parquet(os.path.join(base_dir, f"{name}.parquet"))
