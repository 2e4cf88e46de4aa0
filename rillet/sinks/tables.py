"""Table writers: batched appends to a database over JDBC, table copies, keyed upserts.

``jdbc_append`` and ``copy_jdbc_table`` use Spark's JDBC source and sink: reads are split into
parallel ranges of a numeric column and writes go out as batched inserts from every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.session import fresh_subdir

DEFAULT_BATCH_ROWS = 100


def jdbc_read(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Bounded read of a database table; with ``partition_column`` the read runs as
    ``num_partitions`` parallel range queries between ``lower`` and ``upper``."""
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if partition_column:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", str(lower))
             .option("upperBound", str(upper)).option("numPartitions", str(num_partitions)))
    return r.load()


def jdbc_append(df: DataFrame, url: str, table: str, batch_rows: int = DEFAULT_BATCH_ROWS,
                properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to a database table with batched inserts from every partition."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_rows))
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.mode("append").save()


def copy_jdbc_table(spark: SparkSession, src_url: str, src_table: str, dst_url: str, dst_table: str,
                    partition_column: str, num_partitions: int = 8, batch_rows: int = DEFAULT_BATCH_ROWS,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Copy a table between databases: parallel range reads, batched appends. The id bounds
    come from one ``min/max`` query so that ranges cover the whole table."""
    bounds = jdbc_read(spark, src_url, f"(SELECT min({partition_column}) AS lo, max({partition_column}) AS hi "
                                      f"FROM {src_table}) b", properties=properties).first()
    src = jdbc_read(spark, src_url, src_table, partition_column, bounds["lo"], bounds["hi"], num_partitions,
                    properties)
    jdbc_append(src, dst_url, dst_table, batch_rows, properties)
    return src


def copy_to_catalog_table(df: DataFrame, name: str, root: str | None = None,
                          max_records_per_file: int = 1_000_000) -> DataFrame:
    """Append ``df`` into a new external catalog table ``name`` at a fresh location and read it
    back through the catalog. Rows go out from every task, at most ``max_records_per_file`` per
    file."""
    spark = df.sparkSession
    location = fresh_subdir(root or spark.conf.get("spark.sql.warehouse.dir"), f"{name}-data")
    if spark.catalog.tableExists(name):
        if not _is_external(spark, name):
            raise ValueError(f"table {name} exists and is managed; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")
    (df.write.mode("append").option("maxRecordsPerFile", str(max_records_per_file))
     .option("path", location).format("parquet").saveAsTable(name))
    return spark.table(name)


def _is_external(spark: SparkSession, name: str) -> bool:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return any(r["col_name"] == "Type" and r["data_type"].upper() == "EXTERNAL" for r in rows)


# Table recording which (query, batch) pairs a database target has applied.
COMMIT_TABLE = "applied_batches"


def _connect(spark: SparkSession, url: str, properties: dict[str, str] | None):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _applied(conn, query_id: str, batch_id: int) -> bool:
    st = conn.prepareStatement(f"SELECT 1 FROM {COMMIT_TABLE} WHERE query_id = ? AND batch_id = ?")
    st.setString(1, query_id)
    st.setLong(2, batch_id)
    rs = st.executeQuery()
    try:
        return bool(rs.next())
    finally:
        rs.close()
        st.close()


def jdbc_upsert_batch(batch: DataFrame, batch_id: int, url: str, table: str, keys: list[str], query_id: str,
                      order: str | None = None, deleted: str | None = None,
                      properties: dict[str, str] | None = None, batch_rows: int = DEFAULT_BATCH_ROWS) -> bool:
    """Apply one micro-batch to a keyed database table exactly once.

    The batch is reduced to its last row per key (by ``order``), written by the executors into a
    staging table made for this call, then merged into ``table`` (rows flagged ``deleted`` are
    deleted) and recorded as ``(query_id, batch_id)`` in one transaction. A batch already recorded
    is skipped, so replays after a failure change nothing. Returns False for a skipped batch.
    The merge is the standard ``MERGE INTO ... USING`` statement; ``COMMIT_TABLE`` must exist with
    columns ``query_id`` (text) and ``batch_id`` (integer).
    """
    import uuid

    from pyspark.sql import functions as F
    spark = batch.sparkSession
    conn = _connect(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        if _applied(conn, query_id, batch_id):
            conn.rollback()
            batch.write.format("noop").mode("overwrite").save()
            return False
        cols = [c for c in batch.columns if c not in keys]
        rows = batch
        if order:
            last = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order))
            rows = batch.groupBy(*keys).agg(last.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
        staging = f"{table}_stage_{uuid.uuid4().hex[:12]}"
        jdbc_append(rows, url, staging, batch_rows, properties)
        values = [c for c in rows.columns if c != deleted]
        on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
        sets = ", ".join(f"{c} = s.{c}" for c in values if c not in keys)
        live = f"(SELECT * FROM {staging} WHERE NOT {deleted})" if deleted else staging
        st = conn.createStatement()
        try:
            if deleted:
                match = " AND ".join(f"{table}.{k} = s.{k}" for k in keys)
                st.executeUpdate(f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {match} AND s.{deleted})")
            st.executeUpdate(
                f"MERGE INTO {table} t USING {live} s ON ({on}) "
                f"WHEN MATCHED THEN UPDATE SET {sets} "
                f"WHEN NOT MATCHED THEN INSERT ({', '.join(values)}) VALUES ({', '.join('s.' + c for c in values)})")
            rec = conn.prepareStatement(f"INSERT INTO {COMMIT_TABLE} (query_id, batch_id) VALUES (?, ?)")
            rec.setString(1, query_id)
            rec.setLong(2, batch_id)
            rec.executeUpdate()
            rec.close()
            conn.commit()
            st.executeUpdate(f"DROP TABLE {staging}")
            conn.commit()
        finally:
            st.close()
        return True
    finally:
        conn.close()
