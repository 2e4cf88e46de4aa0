"""Printing rows, with an optional label, for batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def console_sink(df: DataFrame, label: str | None = None, rows: int = 20,
                 checkpoint: str | None = None) -> StreamingQuery | None:
    """Show ``rows`` rows (batch) or start a console stream; ``label`` becomes the first column."""
    out = df.select(F.lit(label).alias("label"), "*") if label else df
    if not df.isStreaming:
        out.show(rows, truncate=False)
        return None
    w = out.writeStream.format("console").option("truncate", "false").option("numRows", str(rows))
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w.start()
