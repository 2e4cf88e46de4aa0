"""Catalog tables: create a delimited table, list the catalog, read a table back by name.

Tables are created as external tables at a fresh location, so re-creating one never deletes
files: dropping an external table only removes its catalog entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import fresh_subdir

# Rows per file. Fields may hold line feeds, so a file is read by one task.
ROWS_PER_FILE = 1_000_000


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_delimited_table(df: DataFrame, name: str, sep: str = "\t", root: str | None = None) -> str:
    """Create catalog table ``name`` holding ``df`` as ``sep``-delimited text; returns its location.

    Text comes back unchanged, spaces, quotes, line ends and empty texts included. A null is stored as the quoted
    separator alone, so a text must not consist of just that.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Type").collect()
        if kind and kind[0]["data_type"].upper() != "EXTERNAL":
            raise ValueError(f"table {name} exists and is managed; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")
    location = fresh_subdir(root or spark.conf.get("spark.sql.warehouse.dir"), f"{name}-data")
    spark.sql(
        f"CREATE TABLE {name} ({_ddl(df)}) USING csv "
        f"OPTIONS (sep {_sql_text(sep)}, nullValue {_sql_text(sep)}, header 'false', escape '\"', multiLine 'true', lineSep '\\n', "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false', maxRecordsPerFile {ROWS_PER_FILE}) "
        f"LOCATION {_sql_text(location)}")
    df.write.insertInto(name)
    return location


def list_catalog(spark: SparkSession) -> DataFrame:
    """``(database, table, is_temporary)`` for every table in every database of the catalog."""
    rows = []
    for db in spark.catalog.listDatabases():
        for t in spark.catalog.listTables(db.name):
            rows.append((db.name, t.name, bool(t.isTemporary)))
    return spark.createDataFrame(rows, "database string, table string, is_temporary boolean")


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table found by its name in the listing of the catalog."""
    if list_catalog(spark).where(F.col("table") == name.split(".")[-1]).isEmpty():
        raise ValueError(f"the catalog has no table {name}")
    return spark.table(name)
