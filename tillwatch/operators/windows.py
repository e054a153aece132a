"""Epoch-aligned event-time windows with a common API for batch and streaming DataFrames.

Batch windows are computed arithmetically from `event_time`. Streams from `streaming.clock` also have `event_ts`, the
same time as a watermarked timestamp. Each streaming window is emitted once, when it closes, and its state is evicted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_millis, window

from tillwatch.functions.columns import ColumnOrName
from tillwatch.functions.times import floor_to


def streaming_window(
    time_col: ColumnOrName, size_ms: int, slide_ms: int | None = None
) -> Column:
    """Build a Spark `window` column over a watermarked timestamp or a narrower window."""
    return window(
        time_col, f"{size_ms} milliseconds", f"{slide_ms or size_ms} milliseconds"
    )


def tumbling_window(events: DataFrame, size_ms: int) -> Column:
    """Return the `window` column for grouping `events` into tumbling windows."""
    if events.isStreaming:
        return streaming_window("event_ts", size_ms)
    return floor_to("event_time", size_ms).alias("window")


def with_window_bounds(grouped: DataFrame, size_ms: int) -> DataFrame:
    """Replace `window` with `window_start` and `window_end` (exclusive), in epoch milliseconds."""
    start = unix_millis("window.start") if grouped.isStreaming else col("window")
    return grouped.withColumns(
        {"window_start": start, "window_end": start + size_ms}
    ).drop("window")
