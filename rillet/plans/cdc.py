"""Jobs over the database change feed (``db_changes`` of tables ``person`` and ``person_age``)
and the wide-column layout of current persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.json import is_object, parse_object
from rillet.functions.time import strict_second_ts
from rillet.operators.dedupe import one_row_per_key
from rillet.operators.ordered import arrival_bucket, prefix_count, previous_row
from rillet.operators.wide_cells import reversed_key, scan_rows, to_cells
from rillet.session import ensure_utc
from rillet.sources.cdc import (PERSON_AGE_DDL, PERSON_DDL, change_state, person_age_join,
                                person_age_rows, person_rows)
from rillet.sources.tables import read_table

# Family and qualifiers of the person cells.
PERSON_FAMILY = "info"
PERSON_QUALIFIERS = ["name", "age", "is_man", "phone"]
# Change numbers of one id that meet in one task.
SEQ_BUCKET = 1_000_000


def changes(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base_dir, "db_changes")


def state(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_state(changes(spark, base_dir))


def cdc_person_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current person table."""
    return person_rows(state(spark, base_dir))


def cdc_age_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current person_age table."""
    return person_age_rows(state(spark, base_dir))


def cdc_person_age_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """The synced target: every current person's id, current age row's age, and name."""
    return person_age_join(state(spark, base_dir))


def cdc_change_counts_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct changes and ids per table, operation and UTC hour of the change."""
    c = changes(spark, base_dir)
    return c.groupBy("tbl", "op", F.date_trunc("hour", "change_ts").alias("hour")).agg(
        F.countDistinct("seq").alias("changes"), F.countDistinct("id").alias("ids"))


def join_changelog(feed: DataFrame) -> DataFrame:
    """Changes of the person-age join result as the feed is replayed in ``seq`` order.

    After every change of an id, the join's row for that id is either ``upsert`` (the person is
    current: its name and the current age, if any) or ``delete`` (no current person). A row is
    emitted when that result differs from the id's previous result; a delete is emitted only if a
    row existed. Returns ``seq, id, change, age, name``; the last change per id that is an upsert
    equals the synced target.
    """
    c = one_row_per_key(feed, ["seq"])
    w = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    person = F.last(F.when(F.col("tbl") == "person", F.struct("op", "after")), ignorenulls=True).over(w)
    age = F.last(F.when(F.col("tbl") == "person_age", F.struct("op", "after")), ignorenulls=True).over(w)
    d = c.select("seq", "id", person.alias("_p"), age.alias("_a"))
    pimg = parse_object(F.col("_p.after"), PERSON_DDL)
    aimg = parse_object(F.col("_a.after"), PERSON_AGE_DDL)
    p_alive = F.col("_p").isNotNull() & (F.col("_p.op") != "d") & F.coalesce(is_object(pimg), F.lit(False))
    a_alive = F.col("_a").isNotNull() & (F.col("_a.op") != "d") & F.coalesce(is_object(aimg), F.lit(False))
    d = d.select("seq", "id",
                 F.when(p_alive, "upsert").otherwise("delete").alias("change"),
                 F.when(p_alive & a_alive, aimg["age"]).alias("age"),
                 F.when(p_alive, pimg["name"]).alias("name"))
    wl = Window.partitionBy("id").orderBy("seq")
    prev = F.lag(F.struct("change", "age", "name"), 1).over(wl)
    d = d.withColumn("_prev", prev)
    changed = F.when(F.col("_prev").isNull(), F.col("change") == "upsert").otherwise(
        ~F.struct("change", "age", "name").eqNullSafe(F.col("_prev")))
    return d.where(changed).drop("_prev")


def cdc_join_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upserts and deletes by id of the person-age join as the change feed is replayed."""
    return join_changelog(changes(spark, base_dir))


def person_cells(persons: DataFrame) -> DataFrame:
    """Cells of current persons under the reversed-phone row key; larger id wins shared keys."""
    return to_cells(persons, reversed_key("phone", "name"), PERSON_FAMILY, PERSON_QUALIFIERS, "id")


def person_wide_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current persons as wide-column cells under reversed-phone row keys."""
    return person_cells(cdc_person_snapshot(spark, base_dir))


def wide_cells_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per row key of the person cells: values in family/qualifier order and the cell count."""
    return scan_rows(person_wide_cells(spark, base_dir))


def person_history(feed: DataFrame) -> DataFrame:
    """Every version of each person with the time in which it was valid, from the changes in ``seq`` order.

    Each change with a row image begins a version, which ends at the id's next change of any kind; deletes and
    changes without a readable image only end one.
    """
    c = one_row_per_key(feed.where(F.col("tbl") == "person").select("seq", "id", "op", "change_ts", "after"), ["seq"])
    c = previous_row(c.withColumn("_back", -F.col("seq")), ["id"], ["_back"], ["change_ts"], arrival_bucket("_back", SEQ_BUCKET), "next_")
    c = c.withColumn("_img", parse_object("after", PERSON_DDL)).where((F.col("op") != "d") & is_object("_img"))
    c = prefix_count(c, ["id"], ["seq"], "version", arrival_bucket("seq", SEQ_BUCKET))
    img = F.col("_img")
    return c.select("id", F.col("version").cast("int").alias("version"), "seq", F.col("change_ts").alias("valid_from"),
                    F.col("next_change_ts").alias("valid_to"), *[img[f].alias(f) for f in ("name", "age", "is_man", "salary_amt")],
                    strict_second_ts(img["create_time"]).alias("create_time"), img["phone"].alias("phone"))


def cdc_person_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each person row, with the time range in which it was valid."""
    return person_history(changes(spark, base_dir))


# DuckDB form of the deciding change per table and id.
CHANGE_STATE_SQL = """
SELECT tbl, id, s.op AS op, s.after AS after
FROM (SELECT tbl, id, arg_max({'op': op, 'after': after}, seq) AS s FROM db_changes GROUP BY tbl, id)
"""

CDC_PERSON_SNAPSHOT_SQL = f"""
SELECT id, after->>'name' AS name, CAST(after->>'age' AS INTEGER) AS age, CAST(after->>'is_man' AS INTEGER) AS is_man,
       CAST(after->>'salary_amt' AS DECIMAL(10,5)) AS salary_amt,
       try_strptime(after->>'create_time', '%Y-%m-%d %H:%M:%S') AS create_time, after->>'phone' AS phone
FROM ({CHANGE_STATE_SQL}) s
WHERE tbl = 'person' AND op <> 'd' AND after IS NOT NULL AND json_valid(after) AND json_type(after) = 'OBJECT'
"""

CDC_AGE_SNAPSHOT_SQL = f"""
SELECT id, CAST(after->>'age' AS INTEGER) AS age
FROM ({CHANGE_STATE_SQL}) s
WHERE tbl = 'person_age' AND op <> 'd' AND after IS NOT NULL AND json_valid(after) AND json_type(after) = 'OBJECT'
"""

CDC_PERSON_AGE_SYNC_SQL = f"""
SELECT p.id, a.age, p.name FROM ({CDC_PERSON_SNAPSHOT_SQL}) p LEFT JOIN ({CDC_AGE_SNAPSHOT_SQL}) a ON p.id = a.id
"""

CDC_CHANGE_COUNTS_HOURLY_SQL = """
SELECT tbl, op, date_trunc('hour', timezone('UTC', change_ts)) AS hour, count(DISTINCT seq) AS changes,
       count(DISTINCT id) AS ids
FROM db_changes GROUP BY 1, 2, 3
"""

PERSON_WIDE_CELLS_SQL = f"""
WITH p AS ({CDC_PERSON_SNAPSHOT_SQL}),
     c AS (SELECT reverse(phone) || '_' || name AS row_key, id, q, v
           FROM p, (VALUES ('name'), ('age'), ('is_man'), ('phone')) t(q),
           LATERAL (SELECT CASE q WHEN 'name' THEN name WHEN 'age' THEN CAST(age AS VARCHAR)
                                  WHEN 'is_man' THEN CAST(is_man AS VARCHAR) ELSE phone END AS v))
SELECT row_key, 'info' AS family, q AS qualifier, arg_max({{'v': v}}, id).v AS value
FROM c WHERE row_key IS NOT NULL GROUP BY row_key, q HAVING arg_max({{'v': v}}, id).v IS NOT NULL
"""

WIDE_CELLS_SCAN_SQL = f"""
SELECT row_key, string_agg(value, ',' ORDER BY family, qualifier) AS values_text, count(*) AS n_cells
FROM ({PERSON_WIDE_CELLS_SQL}) c GROUP BY row_key
"""

CDC_PERSON_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) seq, id, op, change_ts, after FROM db_changes WHERE tbl = 'person'),
     n AS (SELECT *, lead(change_ts) OVER (PARTITION BY id ORDER BY seq) AS next_ts FROM c)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY seq) AS INTEGER) AS version, seq,
       timezone('UTC', change_ts) AS valid_from, timezone('UTC', next_ts) AS valid_to, after->>'name' AS name,
       CAST(after->>'age' AS INTEGER) AS age, CAST(after->>'is_man' AS INTEGER) AS is_man,
       CAST(after->>'salary_amt' AS DECIMAL(10,5)) AS salary_amt,
       try_strptime(after->>'create_time', '%Y-%m-%d %H:%M:%S') AS create_time, after->>'phone' AS phone
FROM n WHERE op <> 'd' AND after IS NOT NULL AND json_valid(after) AND json_type(after) = 'OBJECT'
"""
