"""Jobs over the access log and the domain-owner dimension.

Each job is ``(spark, base_dir) -> DataFrame`` over ``access_lines`` (and ``domain_owners``).
The ``*_SQL`` constants state the same results in DuckDB SQL over tables registered under their
own names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.joins import enrich, latest_per_key
from rillet.operators.ordered import arrival_bucket, prefix_sum
from rillet.operators.windows import top_n
from rillet.session import ensure_utc
from rillet.sources.access_log import domain_fields, flow_fields, parse_access_lines, rejected_access_lines
from rillet.sources.framed import FramedLines
from rillet.sources.tables import read_table

# Arrival numbers per order bucket of the running totals; bounds one task's share of a hot domain.
LINE_BUCKET = 1_000_000
# Domains routed to their own partitions by default.
ROUTED_DOMAINS = ("shop0.site000.example.test", "news0.site001.example.test")
# Running total above which a domain's rows are tagged large.
LARGE_FLOW = 6000
# Owner id given to lines whose domain has no owner.
NO_OWNER = "-99"
# Surcharge added for every merged line by the keyed reduce.
MERGE_SURCHARGE = 100


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base_dir, "access_lines")


def valid_access_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_access_lines(_lines(spark, base_dir))


def domain_owner_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owners reduced to one row per trimmed domain: the row with the largest id wins."""
    owners = read_table(spark, base_dir, "domain_owners").select(
        "id", F.trim("user_id").alias("owner_user_id"), F.trim("domain").alias("domain"))
    return latest_per_key(owners, "domain", "id", ["owner_user_id"]).withColumnRenamed("id", "owner_id")


def access_log_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, validated access rows (the load's target rows)."""
    return valid_access_rows(spark, base_dir)


def access_log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines the load quarantines, with their line_id."""
    return rejected_access_lines(_lines(spark, base_dir))


def access_partition_routing(spark: SparkSession, base_dir: str,
                             domains: tuple[str, str] = ROUTED_DOMAINS) -> DataFrame:
    """Caller-chosen partition per row: ``domains[0]`` -> 0, ``domains[1]`` -> 1, others -> 2."""
    rows = valid_access_rows(spark, base_dir)
    part = (F.when(F.col("domain") == domains[0], 0)
            .when(F.col("domain") == domains[1], 1).otherwise(2))
    return rows.select("line_id", "domain", part.cast("int").alias("partition_no"))


def flagged_domain_owner_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged (``T``) lines tagged with their domain owner's user id, ``-99`` without one."""
    lines = domain_fields(_lines(spark, base_dir)).where(F.col("flag") == "T")
    dim = domain_owner_dim(spark, base_dir).select("domain", "owner_user_id")
    out = enrich(lines, dim, "domain")
    return out.select("line_id", "domain",
                      F.coalesce("owner_user_id", F.lit(NO_OWNER)).alias("user_id"))


def domain_lookup_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line with at least 6 fields, with the current owner row of its domain (or nulls)."""
    lines = domain_fields(_lines(spark, base_dir))
    dim = domain_owner_dim(spark, base_dir)
    out = enrich(lines, dim, "domain")
    return out.select("line_id", "domain", "owner_id", "owner_user_id")


def domain_flow_totals_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total flow per domain over counted lines (the key-value hash's content)."""
    flows = flow_fields(_lines(spark, base_dir))
    return flows.groupBy("domain").agg(F.sum("flow").cast("bigint").alias("total_flow"))


def exactly_once_domain_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-domain totals as the exactly-once target table ends up holding them.

    The streaming form, which commits each batch with its id, is
    ``rillet.streaming.exactly_once.run_domain_totals``; its final table equals this result.
    """
    return domain_flow_totals_hash(spark, base_dir)


def _flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_access_rows(spark, base_dir).where(F.col("flow").isNotNull())


def domain_keyed_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per domain: first line's time, line count, and flow total plus 100 per merge."""
    rows = _flows(spark, base_dir)
    agg = rows.groupBy("domain").agg(
        F.min_by("ts", "line_id").alias("first_ts"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("flow").alias("_sum"))
    return agg.select("domain", "first_ts", "lines",
                      (F.col("_sum") + F.lit(MERGE_SURCHARGE) * (F.col("lines") - 1)).cast("bigint").alias("total"))


def domain_totals_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: a map of each domain's flow total (entries in domain order) and the grand total."""
    per = _flows(spark, base_dir).groupBy("domain").agg(F.sum("flow").alias("total"))
    entries = F.array_sort(F.collect_list(F.struct(F.col("domain"), F.col("total").cast("bigint"))))
    return per.agg(F.map_from_entries(entries).alias("totals"),
                   F.sum("total").cast("bigint").alias("grand_total"))


def domain_flow_split_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's domain running flow total (line_id order), tagged ``large`` above 6000."""
    rows = _flows(spark, base_dir).select("line_id", "domain", "flow")
    run = prefix_sum(rows, ["domain"], ["line_id"], "flow", "running_flow",
                     arrival_bucket("line_id", LINE_BUCKET))
    tag = F.when(F.col("running_flow") > LARGE_FLOW, "large").otherwise("ordinary")
    return run.select("line_id", "domain", F.col("running_flow").cast("bigint").alias("running_flow"),
                      tag.alias("tag"))


def route_by_tag(routed: DataFrame, *tags: str) -> DataFrame:
    """The rows of the given tags (one tag, or several delivered together)."""
    return routed.where(F.col("tag").isin(*tags))


def owner_hourly_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, flow and distinct domains per owner and UTC hour; ``-99`` for ownerless domains."""
    rows = _flows(spark, base_dir)
    dim = domain_owner_dim(spark, base_dir).select("domain", "owner_user_id")
    joined = enrich(rows, dim, "domain")
    return (joined.groupBy(F.coalesce("owner_user_id", F.lit(NO_OWNER)).alias("owner_user_id"),
                           F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("flow").cast("bigint").alias("total_flow"),
                 F.countDistinct("domain").alias("domains")))


def top_domains_hourly(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` domains with the largest flow total in each UTC hour."""
    rows = _flows(spark, base_dir)
    per = rows.groupBy(F.date_trunc("hour", "ts").alias("hour"), "domain") \
        .agg(F.sum("flow").cast("bigint").alias("total_flow"))
    ranked = top_n(per, ["hour"], [F.col("total_flow").desc(), F.col("domain").asc()], n)
    return ranked.select("hour", F.col("rank").cast("int").alias("rank"), "domain", "total_flow")


def catalog_access_table(spark: SparkSession, base_dir: str, table: str = "access_typed") -> DataFrame:
    """Store valid rows in a tab-delimited catalog table and read them back by name."""
    from rillet.sinks.catalog import create_delimited_table, read_catalog_table
    rows = valid_access_rows(spark, base_dir)
    create_delimited_table(rows, table, sep="\t")
    return read_catalog_table(spark, table)


def access_log_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all raw lines in length-prefixed files and read the archive back: the lines and the bytes of their records."""
    from rillet.streaming.replay import scratch_dir
    spark.dataSource.register(FramedLines)
    archive = scratch_dir(spark, "access-archive")
    _lines(spark, base_dir).select("line_id", "line").write.format("framed_lines").mode("append").save(archive)
    return spark.read.format("framed_lines").load(archive)


def owner_table_copy(spark: SparkSession, base_dir: str, target: str = "domain_owners_copy") -> DataFrame:
    """Copy the owner table, unchanged, into a new table and read the target back.

    Against a database, ``rillet.sinks.tables.copy_jdbc_table`` does the same with parallel id
    range reads and batched inserts.
    """
    from rillet.sinks.tables import copy_to_catalog_table
    ensure_utc(spark)
    owners = read_table(spark, base_dir, "domain_owners").select("id", "user_id", "domain")
    return copy_to_catalog_table(owners, target).select("id", "user_id", "domain")


OWNER_TABLE_COPY_SQL = "SELECT id, user_id, domain FROM domain_owners"

# DuckDB form of the valid access rows; the other statements build on it.
VALID_ACCESS_ROWS_SQL = r"""
WITH raw AS (
  SELECT line_id,
         string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END,
                      chr(9)) AS f
  FROM access_lines
)
SELECT line_id,
       make_timestamp(CAST(f[1] AS BIGINT) * 1000) AS ts,
       f[2] AS phone, f[3] AS flag, f[4] AS ip, f[5] AS client, f[6] AS domain,
       CASE WHEN f[7] IN ('', '-') THEN NULL ELSE CAST(f[7] AS BIGINT) END AS flow,
       CAST(f[8] AS INTEGER) AS status
FROM raw
WHERE len(f) = 8
  AND regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
  AND f[3] IN ('T', 'F')
  AND (f[7] IN ('', '-') OR (regexp_full_match(f[7], '-?[0-9]+') AND try_cast(f[7] AS BIGINT) IS NOT NULL))
  AND regexp_full_match(f[8], '-?[0-9]+') AND try_cast(f[8] AS INTEGER) IS NOT NULL
"""

ACCESS_LOG_ARCHIVE_SQL = "SELECT line_id, line, octet_length(encode(line_id || chr(9) || line)) AS record_bytes FROM access_lines"

ACCESS_LOG_LOAD_SQL = VALID_ACCESS_ROWS_SQL

CATALOG_ACCESS_TABLE_SQL = VALID_ACCESS_ROWS_SQL

ACCESS_LOG_REJECTS_SQL = f"""
SELECT line_id, line FROM access_lines WHERE line_id NOT IN (SELECT line_id FROM ({VALID_ACCESS_ROWS_SQL}) v)
"""

ACCESS_PARTITION_ROUTING_SQL = f"""
SELECT line_id, domain,
       CAST(CASE WHEN domain = 'shop0.site000.example.test' THEN 0
                 WHEN domain = 'news0.site001.example.test' THEN 1 ELSE 2 END AS INTEGER) AS partition_no
FROM ({VALID_ACCESS_ROWS_SQL}) v
"""

OWNER_DIM_SQL = """
SELECT domain, arg_max(owner_user_id, id) AS owner_user_id, max(id) AS owner_id
FROM (SELECT id, trim(user_id) AS owner_user_id, trim(domain) AS domain FROM domain_owners)
GROUP BY domain
"""

FLAGGED_DOMAIN_OWNER_ENRICH_SQL = f"""
WITH l AS (SELECT line_id, string_split(line, chr(9)) AS f FROM access_lines),
     k AS (SELECT line_id, f[6] AS domain FROM l WHERE len(f) >= 6 AND f[3] = 'T'),
     d AS ({OWNER_DIM_SQL})
SELECT k.line_id, k.domain, coalesce(d.owner_user_id, '-99') AS user_id
FROM k LEFT JOIN d ON k.domain = d.domain
"""

DOMAIN_LOOKUP_JOIN_SQL = f"""
WITH l AS (SELECT line_id, string_split(line, chr(9)) AS f FROM access_lines),
     k AS (SELECT line_id, f[6] AS domain FROM l WHERE len(f) >= 6),
     d AS ({OWNER_DIM_SQL})
SELECT k.line_id, k.domain, d.owner_id, d.owner_user_id
FROM k LEFT JOIN d ON k.domain = d.domain
"""

DOMAIN_FLOW_TOTALS_SQL = """
WITH l AS (SELECT string_split(line, chr(9)) AS f FROM access_lines)
SELECT f[6] AS domain, CAST(sum(CAST(f[7] AS BIGINT)) AS BIGINT) AS total_flow
FROM l WHERE len(f) >= 7 AND regexp_full_match(f[7], '[0-9]+')
GROUP BY 1
"""

DOMAIN_KEYED_REDUCE_SQL = f"""
SELECT domain, arg_min(ts, line_id) AS first_ts, count(*) AS lines,
       CAST(sum(flow) + 100 * (count(*) - 1) AS BIGINT) AS total
FROM ({VALID_ACCESS_ROWS_SQL}) v WHERE flow IS NOT NULL GROUP BY domain
"""

DOMAIN_FLOW_SPLIT_ROUTE_SQL = f"""
SELECT line_id, domain, running_flow,
       CASE WHEN running_flow > 6000 THEN 'large' ELSE 'ordinary' END AS tag
FROM (SELECT line_id, domain,
             CAST(sum(flow) OVER (PARTITION BY domain ORDER BY line_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_flow
      FROM ({VALID_ACCESS_ROWS_SQL}) v WHERE flow IS NOT NULL)
"""

OWNER_HOURLY_TRAFFIC_SQL = f"""
WITH v AS ({VALID_ACCESS_ROWS_SQL}), d AS ({OWNER_DIM_SQL})
SELECT coalesce(d.owner_user_id, '-99') AS owner_user_id, date_trunc('hour', v.ts) AS hour,
       count(*) AS lines, CAST(sum(v.flow) AS BIGINT) AS total_flow, count(DISTINCT v.domain) AS domains
FROM v LEFT JOIN d ON v.domain = d.domain
WHERE v.flow IS NOT NULL
GROUP BY 1, 2
"""

TOP_DOMAINS_HOURLY_SQL = f"""
SELECT hour, CAST(rank AS INTEGER) AS rank, domain, total_flow FROM (
  SELECT hour, domain, total_flow,
         row_number() OVER (PARTITION BY hour ORDER BY total_flow DESC, domain ASC) AS rank
  FROM (SELECT date_trunc('hour', ts) AS hour, domain, CAST(sum(flow) AS BIGINT) AS total_flow
        FROM ({VALID_ACCESS_ROWS_SQL}) v WHERE flow IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""

DOMAIN_TOTALS_SNAPSHOT_SQL = f"""
WITH per AS (SELECT domain, CAST(sum(flow) AS BIGINT) AS total
             FROM ({VALID_ACCESS_ROWS_SQL}) v WHERE flow IS NOT NULL GROUP BY domain)
SELECT map_from_entries(list(struct_pack(k := domain, v := total) ORDER BY domain)) AS totals,
       CAST(sum(total) AS BIGINT) AS grand_total
FROM per
"""
