"""Arrival-time watermarks and late data handling.

A row is late if its arrival time exceeds its event time by more than the allowed lateness. This depends only on the
row, not on micro-batch boundaries. The watermark therefore tracks arrival time: once arrivals pass a window's end
by the allowed lateness, no further on-time row can belong to that window. Unlike with an event-time watermark, a
terminal whose clock runs fast cannot close windows early.

Each partition must be ordered by arrival time across micro-batches; order within a micro-batch does not matter.
`PartitionClock` waits for the slowest partition. Spark's built-in watermark, set by `with_arrival_watermark`,
follows the fastest, so it suits a single ordered log. Dropped rows are counted in both cases.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, timestamp_millis, unix_millis

from tillwatch.functions.columns import ColumnOrName, all_not_null
from tillwatch.functions.times import ALLOWED_LATENESS_MS, SECOND_MS, is_late
from tillwatch.operators.enrichment import EVENT_COLUMNS
from tillwatch.sources.topics import FolderLog
from tillwatch.storage.table import BatchId
from tillwatch.streaming.progress import FOREVER_MS, Progress

# Close to the maximum representable timestamp.
END_OF_TIME_MS = 9 * 10**15


@dataclass(frozen=True)
class PartitionClock:
    """A watermark that trails the slowest partition's latest arrival by `lateness_ms`.

    It waits for all of `partitions` and any other partition seen so far. If `partitions` is None, it assumes another
    partition may appear during the first `max_lag_ms`. A partition's lag behind the fastest is capped at
    `max_lag_ms`, so an idle partition cannot block alerts. Set `max_lag_ms` to None to wait indefinitely.
    """

    partitions: Sequence[int] | None = None
    max_lag_ms: int | None = 30 * SECOND_MS
    lateness_ms: int = ALLOWED_LATENESS_MS

    def __post_init__(self) -> None:
        if self.partitions is None and self.max_lag_ms is None:
            raise ValueError("partitions must be named to be waited for without limit")

    def hearing(
        self, progress: Progress, partition: int, first_ms: int, last_ms: int
    ) -> Progress:
        """Return `progress` updated with a partition's first and last arrival times."""
        earliest_ms = (
            first_ms
            if progress.first_arrival_ms is None
            else min(first_ms, progress.first_arrival_ms)
        )
        arrival_update = {
            str(partition): max(
                last_ms, progress.last_arrivals_ms.get(str(partition), last_ms)
            )
        }
        return replace(
            progress,
            first_arrival_ms=earliest_ms,
            last_arrivals_ms=progress.last_arrivals_ms | arrival_update,
        )

    def settled_ms(self, progress: Progress) -> int:
        """Return the watermark: the event time before which all on-time rows have arrived."""
        if not progress.last_arrivals_ms:
            return progress.settled_ms
        last_arrivals_ms = (
            dict.fromkeys(map(str, self.partitions or ()), -FOREVER_MS)
            | progress.last_arrivals_ms
        )
        stream_time_ms = min(last_arrivals_ms.values())
        if self.max_lag_ms is not None:
            lower_bound_ms = max(last_arrivals_ms.values()) - self.max_lag_ms
            awaiting_partitions = (
                self.partitions is None and lower_bound_ms < progress.first_arrival_ms
            )
            stream_time_ms = (
                lower_bound_ms
                if awaiting_partitions
                else max(stream_time_ms, lower_bound_ms)
            )
        return max(progress.settled_ms, stream_time_ms - self.lateness_ms)


# Watermark for rows without a `partition_id`.
SINGLE_PARTITION_WATERMARK = PartitionClock(partitions=(0,))


class ArrivalLog(FolderLog):
    """A log whose batches are ordered by `received_at`."""

    _END = BatchId("end", 0)

    def publish(self, df: DataFrame, batch: BatchId) -> None:
        if self.holds(self._END) and not self.holds(batch):
            raise RuntimeError(
                f"{self.path} was declared complete; further rows would all be too late"
            )
        super().publish(df, batch)

    def close(self) -> None:
        """Mark the log complete with a sentinel row at `END_OF_TIME_MS`, which closes all downstream windows."""
        empty_df = self.read().filter(lit(False))
        sentinel_df = self.spark.range(1, numPartitions=1).select(
            timestamp_millis(lit(END_OF_TIME_MS)).alias("received_at")
        )
        self.publish(
            empty_df.unionByName(sentinel_df, allowMissingColumns=True), self._END
        )


def with_arrival_watermark(
    arrivals: DataFrame, delay_ms: int = ALLOWED_LATENESS_MS, **conditions: Column
) -> DataFrame:
    """Watermark a stream `delay_ms` behind its latest `received_at`.

    The `received` row count and a count for each of `conditions` are reported as observed metrics in the query
    progress. Filters are not pushed below the observation, so even rows dropped downstream advance the watermark.
    """
    is_data_row = unix_millis("received_at") < END_OF_TIME_MS
    metrics = (
        count_if(is_data_row & condition).alias(name)
        for name, condition in {"received": lit(True), **conditions}.items()
    )
    return arrivals.withWatermark("received_at", f"{delay_ms} milliseconds").observe(
        "arrivals", *metrics
    )


def to_watermarked_timestamp(
    epoch_ms: ColumnOrName, stream_df: DataFrame, watermark_column: str = "event_ts"
) -> Column:
    """Convert `epoch_ms` to an `event_ts` timestamp column that inherits the watermark of `watermark_column`."""
    return timestamp_millis(epoch_ms).alias(
        "event_ts", metadata=stream_df.schema[watermark_column].metadata
    )


def on_time_events(
    arrivals: DataFrame, lateness_ms: int = ALLOWED_LATENESS_MS
) -> DataFrame:
    """Filter a stream to complete, on-time transactions and add `event_ts` for windowing."""
    complete = all_not_null(*EVENT_COLUMNS)
    late = is_late(lateness_ms)
    in_range = col("event_time") < END_OF_TIME_MS // 2
    skip_conditions = {
        "incomplete": ~complete,
        "late": complete & late,
        "out_of_range": complete & ~in_range,
    }
    watermarked_df = with_arrival_watermark(arrivals, lateness_ms, **skip_conditions)
    valid_df = watermarked_df.filter(complete & ~late & in_range)
    return valid_df.select(
        "*", to_watermarked_timestamp("event_time", watermarked_df, "received_at")
    ).drop("received_at")
