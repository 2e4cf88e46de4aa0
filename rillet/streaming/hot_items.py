"""The hot-item leaderboard on a stream: each window ranked once, when the watermark closes it.

Views are counted per item and sliding window under a watermark; in ``append`` mode a window's
counts are emitted once, all in the same micro-batch, when the watermark passes its end. Each
micro-batch then ranks only the windows it closes (a window group limit per window) and writes
the top rows and one text leaderboard per window, once per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.windows import top_n
from rillet.plans.shop import HOT_SLIDE_S, HOT_TOP_N, HOT_WINDOW_S, leaderboard_text
from rillet.sinks.batches import start_batches, write_batch


def windowed_view_counts(views: DataFrame, ts: str = "ts", item: str = "item_id", delay: str = "1 minute",
                         size_s: int = HOT_WINDOW_S, slide_s: int = HOT_SLIDE_S) -> DataFrame:
    """Streaming ``window_start, window_end, item, views`` under a ``delay`` watermark."""
    w = F.window(ts, f"{size_s} seconds", f"{slide_s} seconds")
    counts = views.withWatermark(ts, delay).groupBy(w.alias("w"), item).agg(F.count(F.lit(1)).alias("views"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), item, "views")


def rank_closed_windows(batch: DataFrame, item: str = "item_id", n: int = HOT_TOP_N) -> DataFrame:
    ranked = top_n(batch, ["window_start"], [F.col("views").desc(), F.col(item).asc()], n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int").alias("rank"), item, "views")


def run_hot_items(views: DataFrame, top: str, reports: str, checkpoint: str, item: str = "item_id",
                  delay: str = "1 minute", every: str | None = None) -> StreamingQuery:
    """Start the leaderboard query; folder ``top`` is keyed by ``window_start, rank``, ``reports`` by ``window_end``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        ranked = rank_closed_windows(batch, item).persist()
        write_batch(ranked, top, batch_id)
        write_batch(leaderboard_text(ranked, item), reports, batch_id)
        ranked.unpersist()

    return start_batches(windowed_view_counts(views, item=item, delay=delay), each, checkpoint, every=every)
