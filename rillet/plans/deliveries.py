"""Jobs whose results are files: each writes its output and returns what the files then hold.

``folder`` is where the files go, by default a new one beside the session's checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans import access, actions, cars, documents, shop, topic
from rillet.sinks.files import read_bucketed_lines, read_current_lines, replace_text_lines, write_bucketed_lines
from rillet.sinks.routing import write_by_tag
from rillet.streaming.replay import scratch_dir


def word_count_file(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Word counts of all documents, as ``(word,count)`` text lines that take the place of those written before."""
    folder = folder or scratch_dir(spark, "word-counts")
    replace_text_lines(documents.word_count_lines(documents.batch_word_count_file(spark, base_dir)), folder)
    part = [F.regexp_extract("value", r"^\((\w+),(\d+)\)$", i) for i in (1, 2)]
    return read_current_lines(spark, folder).select(part[0].alias("word"), part[1].cast("long").alias("count"))


def behavior_hour_folders(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Behaviour rows as text lines, in one folder per hour."""
    folder = folder or scratch_dir(spark, "behavior-hours")
    write_bucketed_lines(shop.behavior_hourly_files(spark, base_dir), folder)
    return read_bucketed_lines(spark, folder)


def _routed(rows: DataFrame, folder: str, tag: str) -> DataFrame:
    """Deliver each tag's rows to its own folder; all folders together give the rows."""
    write_by_tag(rows, folder, tag)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder).select(rows.columns)


def access_partition_folders(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Access rows in one folder per partition number: two chosen domains in their own, the rest together."""
    return _routed(access.access_partition_routing(spark, base_dir), folder or scratch_dir(spark, "access-partitions"), "partition_no")


def domain_flow_folders(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Running traffic totals per domain, large and ordinary ones in a folder each."""
    return _routed(access.domain_flow_split_route(spark, base_dir), folder or scratch_dir(spark, "domain-flows"), "tag")


def _validated(accepted: DataFrame, rejected: DataFrame, folder: str) -> DataFrame:
    """Write what parses to ``accepted`` and the rest to ``quarantine``, both below ``folder``."""
    rejected.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    accepted.write.mode("errorifexists").parquet(f"{folder}/accepted")
    return accepted.sparkSession.read.schema(accepted.schema).parquet(f"{folder}/accepted")


def action_load(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """User actions as typed columns; payloads that don't parse go to a quarantine."""
    return _validated(actions.action_payload_parse(spark, base_dir), actions.action_payload_rejects(spark, base_dir),
                      folder or scratch_dir(spark, "actions"))


def car_reading_load(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Road readings with typed times; those without a readable time go to a quarantine."""
    return _validated(cars.car_readings_typed(spark, base_dir), cars.car_reading_rejects(spark, base_dir),
                      folder or scratch_dir(spark, "car-readings"))


def user_log_load(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Behaviour messages under their declared schema; malformed ones go to a quarantine with their offsets."""
    return _validated(topic.typed_user_log_rows(spark, base_dir), topic.malformed_user_log(spark, base_dir),
                      folder or scratch_dir(spark, "user-log"))
