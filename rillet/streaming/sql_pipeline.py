"""SQL pipelines: apply settings, declare tables and run an insert-select from one script.

A script is a sequence of Spark SQL statements, each ending with ``;`` at the end of a line.
Spark parses every statement: ``SET`` applies settings, ``CREATE TEMPORARY VIEW`` declares
tables over the registered sources, and the last statement is the query whose rows go to the
sink. Over streaming sources the query is a streaming DataFrame, written in ``update`` mode to a
keyed table (``rillet.sinks.batches.upsert_stream``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import ensure_utc
from rillet.sinks.batches import latest_rows, upsert_stream
from rillet.sources.topic import rejected_user_log
from rillet.streaming.replay import run_available, scratch_dir, table_stream

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(__file__)), "plans", "sql")


def script_statements(script: str) -> list[str]:
    """The statements of a script: text between ``;`` line endings, comment lines dropped."""
    body = "\n".join(line for line in script.splitlines() if not line.lstrip().startswith("--"))
    parts = body.replace(";\r\n", ";\n").split(";\n")
    return [p.strip().rstrip(";").strip() for p in parts if p.strip().rstrip(";").strip()]


def run_script(spark: SparkSession, script: str, sources: dict[str, DataFrame]) -> DataFrame:
    """Register ``sources`` as views, run every statement, and return the last one's rows."""
    for name, df in sources.items():
        df.createOrReplaceTempView(name)
    out = None
    for stmt in script_statements(script):
        out = spark.sql(stmt)
    if out is None:
        raise ValueError("empty script")
    return out


def load_script(name: str) -> str:
    with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
        return f.read()


def hourly_pv_uv_upsert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly page views and users of the topic, run from the SQL script as a recoverable stream
    that upserts a table keyed by dt; returns the table's rows. Rejected messages go to a quarantine beside it."""
    ensure_utc(spark)
    run = scratch_dir(spark, "hourly-pv-uv")
    src = table_stream(spark, base_dir, "user_log_topic")
    query = run_script(spark, load_script("hourly_pv_uv.sql"), {"user_log_topic": src})
    run_available(upsert_stream(query, f"{run}/target", f"{run}/checkpoint"))
    run_available(upsert_stream(rejected_user_log(src, need_ts=True), f"{run}/quarantine", f"{run}/quarantine-checkpoint"))
    return latest_rows(spark, f"{run}/target", ["dt"]).select("dt", F.col("pv").cast("bigint").alias("pv"), F.col("uv").cast("bigint").alias("uv"))
