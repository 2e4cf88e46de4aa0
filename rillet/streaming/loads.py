"""Validated loads on streams: every micro-batch is parsed once, valid rows go to the typed
target and rejected rows, with their ids, to a quarantine; both once per batch.

``parse`` and ``reject`` are the batch parsers of ``rillet.sources`` (for example
``parse_access_lines`` and ``rejected_access_lines``); they are plain DataFrame functions, so the
same rules hold for stored tables and streams.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener

from rillet.session import ensure_utc
from rillet.sinks.batches import latest_rows, start_batches, write_batch
from rillet.sources.access_log import parse_access_lines, rejected_access_lines
from rillet.streaming.replay import run_available, scratch_dir, table_stream


def run_validated_load(stream: DataFrame, parse: Callable[[DataFrame], DataFrame],
                       reject: Callable[[DataFrame], DataFrame], target: str, quarantine: str, checkpoint: str,
                       every: str | None = None) -> StreamingQuery:
    """Load a stream into the folder ``target``; rows that don't parse go to the folder ``quarantine``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            write_batch(parse(rows), target, batch_id)
            write_batch(reject(rows), quarantine, batch_id)
        finally:
            rows.unpersist()

    return start_batches(stream, each, checkpoint, every=every)


def observed_rows(stream: DataFrame, name: str = "rows_processed") -> DataFrame:
    """Attach a named row counter to a stream; every progress report carries the batch's count."""
    return stream.observe(name, F.count(F.lit(1)).alias(name))


class RowCounter(StreamingQueryListener):
    """The sum of a named row counter over all batches since the listener was added to ``spark.streams``."""

    def __init__(self, name: str = "rows_processed"):
        self.name, self.total = name, 0

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        counted = event.progress.observedMetrics.get(self.name)
        self.total += counted[self.name] if counted else 0

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def access_log_load_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed access rows after a streamed load of the log; lines that don't parse went to a quarantine beside them."""
    ensure_utc(spark)
    run = scratch_dir(spark, "access-load")
    run_available(run_validated_load(table_stream(spark, base_dir, "access_lines"), parse_access_lines, rejected_access_lines,
                                     f"{run}/typed", f"{run}/quarantine", f"{run}/checkpoint"))
    return latest_rows(spark, f"{run}/typed", ["line_id"])
