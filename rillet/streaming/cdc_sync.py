"""Keep the person-age join target current while both change feeds arrive.

The deciding change of each table is part of one streaming aggregate per id, so Spark's state store holds it, deletes
included: an older change that comes late can't revive a row. Every micro-batch updates the ids it touched, which are
then either rows of the target or gone from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.json import parse_object
from rillet.session import ensure_utc
from rillet.sinks.batches import latest_rows, upsert_stream
from rillet.sources.cdc import PERSON_AGE_DDL, PERSON_DDL
from rillet.streaming.replay import run_available, scratch_dir, table_stream


def _latest(table: str, ddl: str, field: str) -> Column:
    """The deciding change of one table: whether its row is there, and one field of it."""
    image = parse_object("after", ddl)
    row = F.struct(((F.col("op") != "d") & image.isNotNull()).alias("there"), image[field].alias("value"))
    return F.max_by(row, F.when(F.col("tbl") == table, F.col("seq"))).alias(table)


def person_age_updates(changes: DataFrame) -> DataFrame:
    """``id, age, name`` of every id that changed, and whether it is ``current``."""
    rows = changes.groupBy("id").agg(_latest("person", PERSON_DDL, "name"), _latest("person_age", PERSON_AGE_DDL, "age"))
    return rows.select("id", F.when(F.col("person_age.there"), F.col("person_age.value")).alias("age"), F.col("person.value").alias("name"),
                       F.coalesce("person.there", F.lit(False)).alias("current"))


def synced_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The target's rows: the latest version of every id that hasn't left."""
    return latest_rows(spark, folder, ["id"]).where("current").drop("current")


def cdc_person_age_sync_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The synced target after replaying the change feed as a stream."""
    ensure_utc(spark)
    run = scratch_dir(spark, "cdc-sync")
    run_available(upsert_stream(person_age_updates(table_stream(spark, base_dir, "db_changes")), f"{run}/target", f"{run}/checkpoint"))
    return synced_rows(spark, f"{run}/target")
