"""Event-time windows that close only once every partition's watermark has passed them, accounting for every message.

A partition *passes* a window at its first message with an event time of at least window end plus allowed lateness.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    struct,
    unix_millis,
    when,
)

from tillwatch.functions.columns import all_not_null
from tillwatch.functions.times import ALLOWED_LATENESS_MS, floor_to
from tillwatch.operators.decoding import decode
from tillwatch.operators.joins import lookup
from tillwatch.rules import VelocityRule
from tillwatch.schemas import SCREENED_PAYLOAD, to_ddl
from tillwatch.sources.topics import FolderLog
from tillwatch.storage.scratch import materialize
from tillwatch.streaming.clock import PartitionClock
from tillwatch.streaming.incremental import Feed, IncrementalRunner, Step
from tillwatch.streaming.job import Stage
from tillwatch.streaming.progress import FOREVER_MS

_METRIC_COLUMNS = ("accepted", "dropped", "rescued", "bursts")
_WINDOW_PASS_FIELDS = {
    "partition_id": "int",
    "window_start": "bigint",
    "passed_at": "timestamp",
}
# A pass takes effect only once a later arrival confirms that no messages with the same arrival time are pending.
_WATERMARK = PartitionClock(max_lag_ms=0, lateness_ms=1)


def timed_messages(messages: DataFrame, _settled_ms: int = 0) -> DataFrame:
    """Decode enriched messages into the columns needed for windowing, setting `skipped` if event time is unusable."""
    event_time = col("body.event_time")
    reason = (
        when(~col("valid"), "undecodable")
        .when(event_time.isNull(), "incomplete")
        .when(~event_time.between(-FOREVER_MS // 2, FOREVER_MS // 2), "out_of_range")
    )
    card = when(all_not_null("body.amount", "body.country"), col("body.card_number"))
    decoded = decode(messages, SCREENED_PAYLOAD)
    return decoded.select(
        "partition_id",
        "received_at",
        event_time,
        card.alias("card_number"),
        reason.alias("skipped"),
    )


class PartitionWindows(Feed):
    """Counts messages and the cards that would trigger `rule` in each window, writing the results under `folder`.

    It waits for all `partitions`, with no idle timeout. Messages are buffered and only classified when their window
    closes, so reading a partition ahead of or behind the others does not affect windows it has not yet passed.
    """

    name = "windows"

    def __init__(
        self,
        enriched: DataFrame,
        folder: str,
        partitions: Sequence[int],
        rule: VelocityRule = VelocityRule(),
        lateness_ms: int = ALLOWED_LATENESS_MS,
    ):
        self._partitions = list(partitions)
        self._rule = rule
        self._lateness_ms = lateness_ms
        spark = enriched.sparkSession
        self.figures = FolderLog(
            spark,
            f"{folder}/figures",
            to_ddl(dict.fromkeys(["window_start", *_METRIC_COLUMNS], "bigint")),
        )
        self._passes = FolderLog(spark, f"{folder}/passes", to_ddl(_WINDOW_PASS_FIELDS))
        outputs = {"figures": self.figures.publish, "passes": self._passes.publish}
        self.live = IncrementalRunner(
            enriched, timed_messages, [self], outputs, f"{folder}/state", _WATERMARK
        )

    def tiers(self) -> list[list[Stage]]:
        return [[self.live.stage(self.name)]]

    def report(self) -> DataFrame:
        """Return each published window with its close time, slowest partition (`waited_for`) and metrics."""
        totals = (
            self.figures.read()
            .groupBy("window_start")
            .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
        )
        pass_times = self._passes.read().unionByName(
            self._passes_in(self.live.held(self.name))
        )
        return (
            self._closings(totals, pass_times)
            .drop("first_pass")
            .join(totals, "window_start")
        )

    def is_due(self, step: Step) -> bool:
        """Always return True, since a lagging partition can close windows without advancing the latest arrival time."""
        return True

    def advance(
        self, df: DataFrame, step: Step
    ) -> tuple[Mapping[str, DataFrame], DataFrame]:
        """Emit metrics for newly closed windows, plus a delta row for each earlier window with newly dropped rows."""
        window_start = col("window_start")
        arrival_time = col("received_at")
        windowed = df.withColumn(
            "window_start", floor_to("event_time", self._rule.window_ms)
        )
        previous_cutoff_ms = step.notes.get("open_from", -FOREVER_MS)
        cutoff_ms = step.notes["open_from"] = max(
            previous_cutoff_ms, self._first_open_window(df, step)
        )
        closed_df = windowed.filter(window_start < cutoff_ms)
        close_times = materialize(
            self._closings(closed_df, self._passes_in(df)), "closings"
        )
        with_close_times = lookup(closed_df, close_times, ["window_start"])
        is_accepted = (window_start >= previous_cutoff_ms) & coalesce(
            arrival_time <= col("closed_at"), lit(True)
        )
        card_counts = with_close_times.groupBy("window_start", "card_number").agg(
            count_if(is_accepted).alias("accepted"),
            count_if(~is_accepted).alias("dropped"),
            count_if(is_accepted & (arrival_time > col("first_pass"))).alias("rescued"),
        )
        is_burst = all_not_null("card_number") & (
            col("accepted") > self._rule.threshold
        )
        card_counts = card_counts.withColumn("bursts", is_burst.cast("bigint"))
        metrics = card_counts.groupBy("window_start").agg(
            *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
        )
        return {
            "figures": metrics,
            "passes": self._passes_in(closed_df),
        }, windowed.filter(window_start >= cutoff_ms)

    def _last_window_passed(self) -> Column:
        return (
            floor_to(col("event_time") - self._lateness_ms, self._rule.window_ms)
            - self._rule.window_ms
        )

    def _first_open_window(self, df: DataFrame, step: Step) -> int:
        if step.is_last:
            return FOREVER_MS
        before_watermark = df.filter(unix_millis("received_at") < step.until_ms)
        last_passed = dict(
            before_watermark.groupBy("partition_id")
            .agg(F.max(self._last_window_passed()))
            .collect()
        )
        if not self._partitions or set(self._partitions) - last_passed.keys():
            return -FOREVER_MS
        return (
            min(last_passed[partition] for partition in self._partitions)
            + self._rule.window_ms
        )

    def _passes_in(self, df: DataFrame) -> DataFrame:
        """Return the earliest arrival time by partition and by the last window a message passes (`window_start`)."""
        grouped = df.groupBy(
            "partition_id", self._last_window_passed().alias("window_start")
        )
        return grouped.agg(F.min("received_at").alias("passed_at"))

    def _closings(self, windows: DataFrame, pass_times: DataFrame) -> DataFrame:
        """Return each window's `first_pass` and, once all partitions have passed, its close time and slowest partition.

        Each task sorts only a few rows per window and partition, regardless of message volume.
        """
        partition_ids = explode(lit(self._partitions).cast("array<int>")).alias(
            "partition_id"
        )
        window_partitions = (
            windows.select("window_start")
            .distinct()
            .select("window_start", partition_ids)
        )
        latest_first = Window.partitionBy("partition_id").orderBy(desc("window_start"))
        combined = pass_times.unionByName(window_partitions, allowMissingColumns=True)
        first_passes = combined.withColumn(
            "at", F.min("passed_at").over(latest_first)
        ).filter("passed_at IS NULL")
        all_passed = count("at") == len(self._partitions)
        return first_passes.groupBy("window_start").agg(
            when(all_passed, F.max("at")).alias("closed_at"),
            when(
                all_passed, max_by("partition_id", struct("at", -col("partition_id")))
            ).alias("waited_for"),
            F.min("at").alias("first_pass"),
        )
