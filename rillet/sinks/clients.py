"""Sinks that talk to external stores through a caller-supplied client, one per partition.

``client_factory`` is a picklable callable run on the executors; the client it returns needs the
methods used below (``hset`` for key-value hashes, ``put_many`` for wide-column cells) and
``close``. Rows are sent in bounded batches per partition, never collected on the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows per hash write, and bytes of buffered cells per wide-column flush.
HASH_BATCH_FIELDS = 500
CELL_BUFFER_BYTES = 1 << 20


def ship_by_value() -> None:
    """Send this module's functions to the workers by value (they need no package install)."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def latest_per_field(df: DataFrame, field: str, value: str, order: str | None = None) -> DataFrame:
    """One row per ``field``: its value as text (the latest by ``order`` when given)."""
    v = F.col(value).cast("string")
    agg = F.max_by(v, F.col(order)) if order else F.max(v)
    return df.groupBy(field).agg(agg.alias(value))


def _hash_partition(rows, name: str, field: str, value: str, factory: Callable[[], Any], batch: int):
    client = factory()
    try:
        buf = {}
        for r in rows:
            buf[r[field]] = r[value]
            if len(buf) >= batch:
                client.hset(name, mapping=buf)
                buf = {}
        if buf:
            client.hset(name, mapping=buf)
    finally:
        client.close()


def write_hash(df: DataFrame, name: str, field: str, value: str, client_factory: Callable[[], Any],
               order: str | None = None, batch_fields: int = HASH_BATCH_FIELDS) -> None:
    """Write the latest value of every field into hash ``name`` (``HSET``), in batches."""
    ship_by_value()
    rows = latest_per_field(df, field, value, order)
    rows.foreachPartition(lambda it: _hash_partition(it, name, field, value, client_factory, batch_fields))


def _cells_partition(rows, table: str, factory: Callable[[], Any], limit: int):
    client = factory()
    try:
        buf, size = [], 0
        for r in rows:
            cell = (r["row_key"], r["family"], r["qualifier"], r["value"])
            buf.append(cell)
            size += sum(len(x.encode("utf-8")) for x in cell if x is not None)
            if size >= limit:
                client.put_many(table, buf)
                buf, size = [], 0
        if buf:
            client.put_many(table, buf)
    finally:
        client.close()


def put_cells(cells: DataFrame, table: str, client_factory: Callable[[], Any],
              buffer_bytes: int = CELL_BUFFER_BYTES) -> None:
    """Write ``row_key, family, qualifier, value`` cells, flushing every ``buffer_bytes``."""
    ship_by_value()
    cells.select("row_key", "family", "qualifier", "value").foreachPartition(
        lambda it: _cells_partition(it, table, client_factory, buffer_bytes))
