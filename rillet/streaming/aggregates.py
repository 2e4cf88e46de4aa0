"""Recoverable streaming totals, kept in keyed tables.

A streaming ``groupBy`` keeps its running totals in the checkpointed state store; in ``update`` mode each micro-batch
emits the rows whose totals changed, which are written once per batch id. After any number of stops, failures and
restarts from the same checkpoint the table holds the totals of the whole input, neither lost nor counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans.documents import comma_word_counts
from rillet.sinks.batches import latest_rows, upsert_stream
from rillet.sources.access_log import flow_fields
from rillet.streaming.replay import run_available, scratch_dir, table_stream


def domain_totals(lines: DataFrame) -> DataFrame:
    """Running flow totals per domain of access lines."""
    return flow_fields(lines).groupBy("domain").agg(F.sum("flow").cast("bigint").alias("total_flow"))


def _replayed(spark: SparkSession, base_dir: str, table: str, totals: Callable[[DataFrame], DataFrame], key: str) -> DataFrame:
    run = scratch_dir(spark, f"{key}-totals")
    run_available(upsert_stream(totals(table_stream(spark, base_dir, table)), f"{run}/target", f"{run}/checkpoint"))
    return latest_rows(spark, f"{run}/target", [key])


def checkpointed_word_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word totals of the document stream, as the recoverable query's target table holds them."""
    return _replayed(spark, base_dir, "documents", comma_word_counts, "word")


def exactly_once_domain_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-domain flow totals, as the exactly-once target table holds them."""
    return _replayed(spark, base_dir, "access_lines", domain_totals, "domain")
