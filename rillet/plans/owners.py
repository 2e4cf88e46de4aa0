"""Owners of domains over time, and the traffic their domains carried while they held them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.joins import asof_range_join
from rillet.plans.access import OWNER_DIM_SQL, VALID_ACCESS_ROWS_SQL, domain_owner_dim, valid_access_rows
from rillet.session import ensure_utc
from rillet.sources.tables import read_table


def ownership_periods(owners: DataFrame, changes: DataFrame) -> DataFrame:
    """``domain, user_id, valid_from, valid_to`` of every time that somebody held a domain without a break.

    ``owners`` (``domain, user_id``) hold from the beginning, so ``valid_from`` is null; ``valid_to`` is null while a
    domain is still held. Of changes at the same time the one with the largest ``change_seq`` counts. A change to the
    owner of that time ends nothing.
    """
    news = changes.select(F.trim("domain").alias("domain"), "changed_at", "change_seq", F.trim("user_id").alias("user_id"))
    news = news.groupBy("domain", "changed_at").agg(F.max_by("user_id", "change_seq").alias("user_id"))
    steps = owners.select("domain", F.lit(None).cast("timestamp").alias("changed_at"), "user_id").unionByName(news)
    in_order = Window.partitionBy("domain").orderBy(F.asc_nulls_first("changed_at"))
    steps = steps.withColumn("_before", F.lag("user_id").over(in_order)).where(~F.col("user_id").eqNullSafe(F.col("_before")))
    periods = steps.select("domain", "user_id", F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(in_order).alias("valid_to"))
    return periods.where(F.col("user_id").isNotNull())


def domain_ownership_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """One statement per period of ownership: the lines and the flow of the domain from ``held_from`` up to ``held_to``.

    Periods without lines are stated as well. Lines count if they are valid; an empty flow adds nothing.
    """
    ensure_utc(spark)
    owners = domain_owner_dim(spark, base_dir).select("domain", F.col("owner_user_id").alias("user_id"))
    periods = ownership_periods(owners, read_table(spark, base_dir, "domain_owner_changes"))
    lines = valid_access_rows(spark, base_dir).groupBy("domain", "ts").agg(F.count("*").alias("lines"), F.sum("flow").alias("flow"))
    held = asof_range_join(lines, periods, "ts", key="domain").where(F.col("user_id").isNotNull())
    traffic = held.groupBy(F.col("domain").alias("_of"), F.col("valid_from").alias("_since")).agg(F.sum("lines").alias("lines"), F.sum("flow").alias("flow"))
    same = (F.col("domain") == F.col("_of")) & F.col("valid_from").eqNullSafe(F.col("_since"))
    return periods.join(traffic, same, "left").select(
        "domain", "user_id", F.col("valid_from").alias("held_from"), F.col("valid_to").alias("held_to"),
        F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("flow", F.lit(0)).alias("total_flow"))


DOMAIN_OWNERSHIP_STATEMENT_SQL = f"""
WITH v AS ({VALID_ACCESS_ROWS_SQL}), d AS ({OWNER_DIM_SQL}),
     n AS (SELECT trim(domain) AS domain, timezone('UTC', changed_at) AS since, arg_max({{'u': trim(user_id)}}, change_seq).u AS user_id
           FROM domain_owner_changes GROUP BY 1, 2),
     s AS (SELECT domain, NULL AS since, owner_user_id AS user_id FROM d UNION ALL SELECT domain, since, user_id FROM n),
     k AS (SELECT *, lag(user_id) OVER (PARTITION BY domain ORDER BY since NULLS FIRST) AS before FROM s),
     p AS (SELECT domain, user_id, since AS held_from, lead(since) OVER (PARTITION BY domain ORDER BY since NULLS FIRST) AS held_to
           FROM k WHERE user_id IS DISTINCT FROM before)
SELECT p.domain, p.user_id, held_from, held_to, count(v.line_id) AS lines, CAST(coalesce(sum(v.flow), 0) AS BIGINT) AS total_flow
FROM p LEFT JOIN v ON v.domain = p.domain AND (held_from IS NULL OR v.ts >= held_from) AND (held_to IS NULL OR v.ts < held_to)
WHERE p.user_id IS NOT NULL GROUP BY ALL
"""
