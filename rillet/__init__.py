"""rillet: event analytics on Spark SQL and Structured Streaming.

The library is a set of plain functions over DataFrames:

* ``rillet.sources``   readers and parsers that turn raw tables, files and topics into typed rows
* ``rillet.functions`` column expressions (tokenizing, strict time parsing, JSON)
* ``rillet.operators`` reusable DataFrame -> DataFrame operators (windows, joins, ordered scans,
  sequences, changelogs, late-data classification, wide-column cells)
* ``rillet.sinks``     writers: text, hour-bucketed files, keyed upserts, JDBC, key-value hashes
* ``rillet.streaming`` Structured Streaming forms: replay, checkpointed counts, exactly-once upserts
* ``rillet.plans``     the named analytics jobs, each a function ``(spark, base_dir) -> DataFrame``
"""

__version__ = "0.1.0"
