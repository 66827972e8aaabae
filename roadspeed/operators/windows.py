"""Event-time windows, grouping and deduplication of readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tumbling window size and allowed lateness of the live job.
WINDOW = "1 minute"
LATENESS = "5 minutes"

# The order that decides which copy of a reading is kept: first published,
# then message id and line number, which make the choice total.
FIRST_PUBLISHED = ["publish_ts", "message_id", "line_no"]

# The reading key inside a window: segment and update time with its tenths.
READING_KEY = ["segment_id", "last_update"]


def assign_windows(df: DataFrame, time_col: str = "publish_ts", size: str = WINDOW) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned tumbling window.

    Windows are half-open, so a time equal to a window's end opens the next.
    """
    w = F.window(F.col(time_col), size)
    return df.withColumn("window_start", w.start).withColumn("window_end", w.end)


def distinct_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each key under a caller-chosen order.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each task ships at most one row per key: duplicates of a hot
    key collapse map-side instead of piling onto one reducer.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_segments(windowed: DataFrame, order: Sequence[Column | str] = FIRST_PUBLISHED) -> DataFrame:
    """One reading per window, segment and update time: the first by ``order``."""
    return distinct_by(windowed, ["window_start", *READING_KEY], order)


def group_segments(windowed: DataFrame) -> DataFrame:
    """Collect the readings of each window and segment, duplicates included.

    A group holds one segment's readings of one window, so its size is bounded
    by the polls within a window, not by the size of the feed.
    """
    reading = F.struct("last_update", "speed", "message_id", "line_no")
    return windowed.groupBy("window_start", "window_end", "segment_id").agg(
        F.count(F.lit(1)).alias("n_readings"), F.collect_list(reading).alias("readings")
    )


def allow_lateness(df: DataFrame, delay: str = LATENESS, time_col: str = "publish_ts") -> DataFrame:
    """Accept rows until the watermark (latest event time seen, minus ``delay``) passes their window."""
    return df.withWatermark(time_col, delay)


def with_panes(windowed: DataFrame, lateness_seconds: int = 300, arrival: str = "arrival_ts") -> DataFrame:
    """Assign each windowed row its pane, using its arrival time in place of a watermark.

    Rows arriving before the window ends share the on-time pane
    (``pane_arrival`` NULL); rows arriving later but within the lateness each
    form the pane of their arrival time; later rows are dropped.
    """
    t = F.unix_micros(arrival)
    end = F.unix_micros("window_end")
    kept = windowed.where(t < end + lateness_seconds * 1_000_000)
    return kept.withColumn("pane_arrival", F.when(t >= end, F.col(arrival)))
