"""Stream enrichment from a dimension table reloaded on a timer.

Every micro-batch is joined to the cached dimension; when the cached copy is older than ``ttl``
seconds it is reloaded (and the old copy released) before the join. Each reload replaces the
snapshot as a whole, so a batch sees one consistent version, recorded in ``dim_version``. The
dimension is broadcast only when its size is proven small.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.plans.access import NO_OWNER, domain_owner_dim
from rillet.sinks.batches import latest_rows, start_batches, write_batch
from rillet.sources.access_log import domain_fields
from rillet.streaming.replay import run_available, scratch_dir, table_stream

# Seconds a loaded owner dimension stays fresh.
DIM_TTL_S = 10.0


class RefreshingDimension:
    """A cached dimension DataFrame, reloaded when older than ``ttl_s``."""

    def __init__(self, load: Callable[[], DataFrame], ttl_s: float, clock: Callable[[], float] = time.monotonic):
        self._load = load
        self._ttl = ttl_s
        self._clock = clock
        self._dim: DataFrame | None = None
        self._cached: DataFrame | None = None
        self._at = 0.0
        self.version = 0

    def current(self) -> DataFrame:
        now = self._clock()
        if self._dim is None or now - self._at >= self._ttl:
            fresh = self._load().persist()
            if self._cached is not None:
                self._cached.unpersist()
            self._cached = fresh
            self._dim = fresh
            self._at = now
            self.version += 1
        return self._dim


def enrich_batch(batch: DataFrame, dim: RefreshingDimension, key: str) -> DataFrame:
    """One micro-batch left-joined to the dimension's current version."""
    return batch.join(dim.current(), key, "left").withColumn("dim_version", F.lit(dim.version))


def run_refreshing_enrich(stream: DataFrame, dim: RefreshingDimension, key: str, target: str, checkpoint: str,
                          every: str | None = None) -> StreamingQuery:
    """Start the enrichment query; each batch goes to the folder ``target`` once."""
    return start_batches(stream, lambda batch, i: write_batch(enrich_batch(batch, dim, key), target, i), checkpoint, every=every)


def domain_refreshing_enrich(spark: SparkSession, base_dir: str, ttl_s: float = DIM_TTL_S) -> DataFrame:
    """Access lines streamed from the log and enriched with domain owners, the owner table being
    reloaded every ``ttl_s`` seconds. Returns ``line_id, domain, user_id, dim_version`` as written."""
    run = scratch_dir(spark, "domain-refreshing-enrich")
    lines = domain_fields(table_stream(spark, base_dir, "access_lines"))
    dim = RefreshingDimension(lambda: domain_owner_dim(spark, base_dir).select("domain", "owner_user_id"), ttl_s)
    run_available(run_refreshing_enrich(lines.select("line_id", "domain"), dim, "domain", f"{run}/target", f"{run}/checkpoint"))
    out = latest_rows(spark, f"{run}/target", ["line_id"])
    return out.select("line_id", "domain", F.coalesce("owner_user_id", F.lit(NO_OWNER)).alias("user_id"),
                      "dim_version")
