"""Loading the workload's raw tables.

Every table is one Parquet dataset ``<base_dir>/<name>.parquet``. Readers are lazy: Spark prunes
columns and pushes filters into the Parquet scan, so a job that uses two columns reads two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the workload by name."""
    return spark.read.parquet(table_path(base_dir, name))
