"""User actions (single-quoted JSON payloads) against broadcast rules in force over time.

The rules table is small and versioned by ``effective_at``: each rule is in force until the
next. Every action finds the rule in force at its time through a join on time buckets, and the
user's previous action through a bucketed ordered scan, so neither a hot user nor the rule table
concentrates work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.json import is_object, parse_object
from rillet.operators.joins import asof_range_join, validity_ranges
from rillet.operators.sequences import adjacent_pairs
from rillet.session import ensure_utc
from rillet.sources.tables import read_table

# Declared schema of the action payloads: every field is text.
ACTION_DDL = "name string, age string, id string, info string"
# Seconds of event time per order bucket of the per-user scan.
ACTION_BUCKET_S = 3_600


def _actions(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base_dir, "user_actions")


def parse_actions(actions: DataFrame) -> DataFrame:
    """Add ``_j`` (parsed payload) and ``_ok`` (the payload is a complete JSON object)."""
    return (actions.withColumn("_j", parse_object(F.col("payload"), ACTION_DDL, single_quotes=True))
            .withColumn("_ok", F.coalesce(is_object(F.col("_j")), F.lit(False))))


def action_payload_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted actions as typed columns; age is null unless its text is an integer."""
    d = parse_actions(_actions(spark, base_dir)).where("_ok")
    j = F.col("_j")
    age = F.when(j["age"].rlike(r"^-?[0-9]+$"), j["age"].try_cast("int"))
    return d.select("action_id", "ts", j["name"].alias("name"), age.alias("age"),
                    j["id"].alias("user_key"), F.trim(j["info"]).alias("info"))


def action_payload_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads that do not parse, with their action_id: the quarantine."""
    return parse_actions(_actions(spark, base_dir)).where(~F.col("_ok")).select("action_id", "payload")


def keyed_actions_of(actions: DataFrame) -> DataFrame:
    """Actions that parse and carry both id and info: ``action_id, ts, user_key, info``."""
    d = parse_actions(actions).where("_ok")
    d = d.select("action_id", "ts", F.col("_j")["id"].alias("user_key"), F.trim(F.col("_j")["info"]).alias("info"))
    return d.where(F.col("user_key").isNotNull() & F.col("info").isNotNull())


def keyed_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return keyed_actions_of(_actions(spark, base_dir))


def rule_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = read_table(spark, base_dir, "action_rules")
    return validity_ranges(rules, "effective_at", "rule_seq").select(
        "condition_id", "first_action", "second_action", "topic", "valid_from", "valid_to")


def pair_with_previous(acts: DataFrame) -> DataFrame:
    """Each action with the same user's previous action (``prev_action_id``, ``prev_ts``,
    ``prev_info``), in ``ts, action_id`` order."""
    bucket = F.floor(F.unix_seconds("ts") / F.lit(ACTION_BUCKET_S)).cast("long")
    return adjacent_pairs(acts, "user_key", ["ts", "action_id"], ["action_id", "ts", "info"], bucket)


def with_rules(paired: DataFrame, ranges: DataFrame) -> DataFrame:
    """Paired actions with the rule in force at each action and at its previous action."""
    now = asof_range_join(paired, ranges, "ts").select(
        paired["*"], "condition_id", "first_action", "second_action", "topic")
    prev_ranges = ranges.select(*[F.col(c).alias(f"p_{c}") for c in ranges.columns]).withColumnsRenamed(
        {"p_valid_from": "valid_from", "p_valid_to": "valid_to"})
    both = asof_range_join(now, prev_ranges, "prev_ts")
    return both.select(now["*"], F.col("p_condition_id").alias("prev_condition_id"))


def actions_with_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each kept action with its previous action and the rules in force at both."""
    return with_rules(pair_with_previous(keyed_actions(spark, base_dir)), rule_ranges(spark, base_dir))


def rule_matches(d: DataFrame) -> DataFrame:
    m = d.where(F.col("prev_action_id").isNotNull() & (F.col("prev_info") == F.col("first_action"))
                & (F.col("info") == F.col("second_action")))
    return m.select("action_id", "user_key", "prev_action_id", "condition_id", "topic")


def action_rule_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions whose previous and own info equal the first and second action of the rule in force."""
    return rule_matches(actions_with_rules(spark, base_dir))


def action_rule_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kept action with the rule in force, the previous action's info and its rule."""
    d = actions_with_rules(spark, base_dir)
    return d.select("action_id", "user_key", "info", "condition_id", "prev_info", "prev_condition_id")


# DuckDB forms: payloads are normalised to double quotes before parsing.
_PAYLOAD = "replace(payload, '''', '\"')"

ACTION_PAYLOAD_PARSE_SQL = f"""
SELECT action_id, timezone('UTC', ts) AS ts, j->>'name' AS name,
       CASE WHEN regexp_full_match(j->>'age', '-?[0-9]+') THEN try_cast(j->>'age' AS INTEGER) END AS age,
       j->>'id' AS user_key, trim(j->>'info') AS info
FROM (SELECT *, {_PAYLOAD} AS j FROM user_actions) a
WHERE json_valid(j) AND json_type(j) = 'OBJECT'
"""

ACTION_PAYLOAD_REJECTS_SQL = f"""
SELECT action_id, payload FROM user_actions
WHERE action_id NOT IN (SELECT action_id FROM ({ACTION_PAYLOAD_PARSE_SQL}) a)
"""

_RULES = """
SELECT condition_id, first_action, second_action, topic, effective_at AS valid_from,
       lead(effective_at) OVER (ORDER BY effective_at, rule_seq) AS valid_to
FROM action_rules
"""

KEPT_ACTIONS_SQL = f"""
SELECT action_id, ts, user_key, info,
       lag(action_id) OVER w AS prev_action_id, lag(ts) OVER w AS prev_ts, lag(info) OVER w AS prev_info
FROM (SELECT action_id, ts, j->>'id' AS user_key, trim(j->>'info') AS info
      FROM (SELECT *, {_PAYLOAD} AS j FROM user_actions) a
      WHERE json_valid(j) AND json_type(j) = 'OBJECT' AND j->>'id' IS NOT NULL AND j->>'info' IS NOT NULL)
WINDOW w AS (PARTITION BY user_key ORDER BY ts, action_id)
"""

ACTION_RULE_ASOF_SQL = f"""
WITH k AS ({KEPT_ACTIONS_SQL}), r AS ({_RULES})
SELECT k.action_id, k.user_key, k.info, r1.condition_id, k.prev_info, r2.condition_id AS prev_condition_id
FROM k
LEFT JOIN r r1 ON k.ts >= r1.valid_from AND (r1.valid_to IS NULL OR k.ts < r1.valid_to)
LEFT JOIN r r2 ON k.prev_ts >= r2.valid_from AND (r2.valid_to IS NULL OR k.prev_ts < r2.valid_to)
"""

ACTION_RULE_MATCHES_SQL = f"""
WITH k AS ({KEPT_ACTIONS_SQL}), r AS ({_RULES})
SELECT k.action_id, k.user_key, k.prev_action_id, r.condition_id, r.topic
FROM k JOIN r ON k.ts >= r.valid_from AND (r.valid_to IS NULL OR k.ts < r.valid_to)
WHERE k.prev_action_id IS NOT NULL AND k.prev_info = r.first_action AND k.info = r.second_action
"""
