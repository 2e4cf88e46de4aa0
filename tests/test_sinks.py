"""Sinks that write through clients or into routed outputs, checked by reading back.

The client below is made up for the test: it appends what it is sent to JSON-line files.
"""

from __future__ import annotations

import glob
import json
import os
import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import functions as F

from rillet.plans import access, cdc
from rillet.sinks.catalog import list_catalog
from rillet.sinks.clients import put_cells, write_hash
from rillet.sinks.routing import write_by_partition_number, write_by_tag
from tests.conftest import data_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileClient:
    """Records hash fields and cells as JSON lines in a folder."""

    def __init__(self, folder: str):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
        self.out = open(self.path, "a", encoding="utf-8")

    def hset(self, name, mapping):
        for k, v in mapping.items():
            self.out.write(json.dumps({"name": name, "field": k, "value": v}) + "\n")

    def put_many(self, table, cells):
        for c in cells:
            self.out.write(json.dumps({"table": table, "cell": list(c)}) + "\n")

    def close(self):
        self.out.close()


def _records(folder):
    out = []
    for p in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(p, encoding="utf-8") as f:
            out.extend(json.loads(line) for line in f)
    return out


def small():
    return os.path.join(data_root(), "sf0.001")


def test_hash_holds_latest_total_per_domain(spark, tmp_path):
    folder = str(tmp_path)
    totals = access.domain_flow_totals_hash(spark, small())
    write_hash(totals, "domain_flow", "domain", "total_flow", lambda: FileClient(folder))
    got = {r["field"]: r["value"] for r in _records(folder)}
    assert got == {r.domain: str(r.total_flow) for r in totals.collect()}


def test_cells_written_in_buffered_batches(spark, tmp_path):
    folder = str(tmp_path)
    cells = cdc.person_wide_cells(spark, small())
    put_cells(cells, "person", lambda: FileClient(folder), buffer_bytes=256)
    got = sorted(tuple(r["cell"]) for r in _records(folder))
    assert got == sorted(tuple(r) for r in cells.collect())


def test_partition_routing_writes_own_files(spark, tmp_path):
    routed = access.access_partition_routing(spark, small())
    root = str(tmp_path / "routed")
    write_by_partition_number(routed, root, "partition_no", 3)
    back = spark.read.parquet(root).withColumn("_file", F.input_file_name())
    per_file = back.groupBy("_file").agg(F.countDistinct("partition_no").alias("n")).collect()
    assert all(r.n == 1 for r in per_file)
    assert back.drop("_file").exceptAll(routed).count() == 0 and routed.exceptAll(back.drop("_file")).count() == 0


def test_tags_delivered_separately_and_together(spark, tmp_path):
    routed = access.domain_flow_split_route(spark, small())
    root = str(tmp_path / "tags")
    write_by_tag(routed, root, "tag")
    large = spark.read.parquet(f"{root}/tag=large")
    assert large.count() == routed.where("tag = 'large'").count()
    (both,) = write_by_tag(routed, str(tmp_path / "both"), "tag", ["large", "ordinary"])
    assert spark.read.parquet(both).count() == routed.count()


def test_catalog_lists_the_new_table(spark):
    access.catalog_access_table(spark, small(), table="access_typed_listing")
    names = {(r.table) for r in list_catalog(spark).collect()}
    assert "access_typed_listing" in names


def test_message_shaping_for_topics(spark):
    from rillet.plans import shop
    from rillet.sinks.kafka import as_messages
    msgs = shop.behavior_json_messages(spark, small())
    shaped = as_messages(msgs, "value", "msg_key")
    assert shaped.columns == ["key", "value"]
    assert shaped.count() == msgs.count()
    assert shaped.where("key IS NULL").count() == 0


def test_latest_value_per_field(spark):
    from rillet.sinks.clients import latest_per_field
    rows = spark.createDataFrame([("d1", 5, 1), ("d1", 7, 2), ("d2", 3, 1)], "field string, total long, seq long")
    got = {r.field: r.total for r in latest_per_field(rows, "field", "total", order="seq").collect()}
    assert got == {"d1": "7", "d2": "3"}


def test_console_sink_prints_labelled_rows(spark, capsys):
    from rillet.sinks.console import console_sink
    console_sink(spark.createDataFrame([(1, "a")], "n int, s string"), label="demo")
    assert "demo" in capsys.readouterr().out
