"""Readers of plain inputs: text lines, typed CSV, literal rows, integer ranges, sockets.

Readers always take a declared schema; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def text_scan(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One ``value`` row per line of the text file(s) under ``path``."""
    return (spark.readStream if streaming else spark.read).text(path)


def csv_scan(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = False,
             streaming: bool = False) -> DataFrame:
    """A typed table from CSV files; malformed fields fail the read unless ``mode`` is changed."""
    r = (spark.readStream if streaming else spark.read).schema(schema).option("sep", sep)
    return r.option("header", str(header).lower()).option("mode", "FAILFAST").csv(path)


def values_source(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table from literal rows."""
    return spark.createDataFrame(rows, schema)


def range_source(spark: SparkSession, lo: int, hi: int, parts: int | None = None) -> DataFrame:
    """Integers ``lo`` to ``hi``, both included, in ``parts`` partitions, as column ``n``."""
    df = spark.range(lo, hi + 1, 1, parts) if parts else spark.range(lo, hi + 1)
    return df.withColumnRenamed("id", "n")


def socket_source(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a socket, as a stream (not replayable: for demos only)."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
