"""Change feeds: rebuild current tables from snapshot reads, inserts, updates and deletes.

A change row is ``seq, tbl, op, change_ts, id, before, after`` with JSON row images; ``op`` is
``r`` (snapshot read), ``c``, ``u`` or ``d``. Per table and id the change with the largest
``seq`` decides, whatever the arrival order. The *change state* keeps that deciding change for
every id, deletes included (tombstones), so that applying an older change later can never revive
a deleted row. Current rows are the non-delete states whose after image is a JSON object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.json import is_object, parse_object
from rillet.functions.time import strict_second_ts

# Declared schemas of the two captured tables' row images.
PERSON_DDL = ("id bigint, name string, age int, is_man int, salary_amt decimal(10,5), "
              "create_time string, phone string")
PERSON_AGE_DDL = "id bigint, age int"
STATE_COLUMNS = ["tbl", "id", "seq", "op", "after"]


def change_state(changes: DataFrame) -> DataFrame:
    """The deciding change per ``(tbl, id)``: ``tbl, id, seq, op, after``, tombstones included.

    Redelivered copies share a ``seq`` and are identical, so taking the row with the largest
    ``seq`` collapses them. The aggregation combines map-side before the shuffle.
    """
    last = F.max_by(F.struct("seq", "op", "after"), "seq")
    return changes.groupBy("tbl", "id").agg(last.alias("_c")).select(
        "tbl", "id", F.col("_c.seq").alias("seq"), F.col("_c.op").alias("op"), F.col("_c.after").alias("after"))


def apply_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Fold a batch of changes into an existing change state (both with ``STATE_COLUMNS``)."""
    return change_state(state.select(*STATE_COLUMNS).unionByName(changes.select(*STATE_COLUMNS)))


def current_images(state: DataFrame, tbl: str, ddl: str) -> DataFrame:
    """``id`` plus the parsed image ``_img`` of every current row of ``tbl``."""
    s = state.where(F.col("tbl") == tbl).withColumn("_img", parse_object(F.col("after"), ddl))
    alive = (F.col("op") != "d") & F.col("after").isNotNull() & F.coalesce(is_object(F.col("_img")), F.lit(False))
    return s.where(alive).select("id", "seq", "_img")


def person_rows(state: DataFrame) -> DataFrame:
    """Current ``person`` rows, typed."""
    img = F.col("_img")
    return current_images(state, "person", PERSON_DDL).select(
        "id", img["name"].alias("name"), img["age"].alias("age"), img["is_man"].alias("is_man"),
        img["salary_amt"].alias("salary_amt"), strict_second_ts(img["create_time"]).alias("create_time"),
        img["phone"].alias("phone"))


def person_age_rows(state: DataFrame) -> DataFrame:
    """Current ``person_age`` rows: ``id, age``."""
    return current_images(state, "person_age", PERSON_AGE_DDL).select("id", F.col("_img")["age"].alias("age"))


def person_age_join(state: DataFrame) -> DataFrame:
    """``id, age, name``: every current person with the current age row of the same id."""
    p = person_rows(state).select("id", "name")
    a = person_age_rows(state)
    return p.join(a, "id", "left").select("id", "age", "name")
