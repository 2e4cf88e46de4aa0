"""Session helpers.

All jobs compute in UTC. ``ensure_utc`` pins the session time zone so that ``date_format``,
``date_trunc`` and timestamp parsing agree with the UTC definitions of every job, whatever the
cluster default is.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "rillet",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the library.

    Adaptive execution is on so that shuffle partition counts, skewed joins and join strategies
    are re-planned from runtime statistics.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (a runtime setting; cheap to repeat)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """Shared folder for checkpoints and lineage-cutting tables.

    Reads ``spark.checkpoint.dir`` from the session, which on a cluster names shared storage.
    Only when it is unset (local runs and tests) is ``fallback`` used and set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def fresh_subdir(root: str, prefix: str) -> str:
    """A new, unique folder name under ``root`` for one run's scratch output."""
    path = os.path.join(root, f"{prefix}-{uuid.uuid4().hex[:12]}")
    return path
