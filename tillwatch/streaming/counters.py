"""Per-card transaction counters that expire after a maximum lifetime or an idle timeout.

Transactions are sessionized by idle gap in the JVM, and each session starts a new counter. The start of each later
counter in a session depends on the previous one, which a window cannot express. Only those later timestamps are
processed in Python, as sorted Arrow batches of bounded size, with one binary search per counter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lead,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillwatch.functions.cards import mask_4_4
from tillwatch.functions.columns import all_not_null
from tillwatch.functions.times import MINUTE_MS, floor_to
from tillwatch.operators.joins import lookup
from tillwatch.schemas import to_ddl
from tillwatch.sources.topics import FolderLog
from tillwatch.storage.scratch import materialize
from tillwatch.streaming.clock import SINGLE_PARTITION_WATERMARK
from tillwatch.streaming.incremental import Feed, IncrementalRunner, Step
from tillwatch.streaming.job import Stage

_COUNTER_FIELDS = {
    "first_transaction_id": "string",
    "masked_card": "string",
    "started_at": "timestamp",
    "last_at": "timestamp",
    "transactions": "bigint",
}
_INCOMPLETE = "incomplete"


class CardCounters(Feed):
    """Counts `arrivals` per card and writes each counter under `folder` once it has expired.

    New transactions and counters in state are both represented as partial counts: `rows` transactions between
    `started` and `last`, which are in epoch microseconds.
    """

    name = "counters"

    def __init__(
        self,
        arrivals: DataFrame,
        folder: str,
        lifetime_ms: int = 5 * MINUTE_MS,
        idle_ms: int = 2 * MINUTE_MS,
    ):
        if min(lifetime_ms, idle_ms) <= 0:
            raise ValueError("lifetime_ms and idle_ms must be positive")
        self._lifetime = lifetime_ms * 1000
        self._idle = idle_ms * 1000
        self._expired = FolderLog(
            arrivals.sparkSession, f"{folder}/counters", to_ddl(_COUNTER_FIELDS)
        )
        outputs = {self.name: self._expired.publish}
        self.live = IncrementalRunner(
            arrivals,
            _tallies,
            [self],
            outputs,
            f"{folder}/state",
            SINGLE_PARTITION_WATERMARK,
            [_INCOMPLETE],
        )

    def tiers(self) -> list[list[Stage]]:
        return [[self.live.stage(self.name)]]

    def expired(self) -> DataFrame:
        """Return the expired counters written so far."""
        return self._expired.read()

    def advance(
        self, rows: DataFrame, step: Step
    ) -> tuple[Mapping[str, DataFrame], DataFrame]:
        """Return expired counters and the new state. Slices that form a complete, expired counter skip merging."""
        expiry = least(col("started") + self._lifetime, col("last") + self._idle)
        is_expired = lit(True) if step.is_last else expiry <= step.until_ms * 1000
        bucketed_df = rows.withColumn("slice", floor_to("started", self._idle))
        slices_df = materialize(self._slices(bucketed_df), "slices")
        is_final = col("is_alone") & self._is_in_first() & is_expired
        counters_df = materialize(
            self._counters(
                materialize(slices_df.filter(~is_final), "unfinished"), bucketed_df
            ),
            "counters",
        )

        expired_df = (
            slices_df.filter(is_final)
            .select(*counters_df.columns)
            .unionByName(counters_df.filter(is_expired))
        )
        timestamps = timestamp_micros("started"), timestamp_micros("last")
        output_df = expired_df.select(
            "first_id", mask_4_4("card_number"), *timestamps, "rows"
        ).toDF(*_COUNTER_FIELDS)
        return {self.name: output_df}, counters_df.filter(~is_expired)

    def _slices(self, bucketed_df: DataFrame) -> DataFrame:
        """Aggregate by card and time slice, adding the session start (`opened`) and a single-slice flag (`is_alone`).

        A slice is as long as the idle timeout and cannot contain a session gap, so it is safe to aggregate first.
        """
        card_window = Window.partitionBy("card_number").orderBy("slice")
        previous_end = F.max("last").over(
            card_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        next_start = lead("started").over(card_window)
        starts_session = previous_end.isNull() | (
            col("started") >= previous_end + self._idle
        )
        ends_session = next_start.isNull() | (next_start >= col("last") + self._idle)
        session_columns = {
            "opened": when(starts_session, col("started")),
            "is_alone": starts_session & ends_session,
        }
        return (
            _merge_counters(bucketed_df, "slice")
            .withColumns(session_columns)
            .withColumn("opened", F.max("opened").over(card_window))
        )

    def _is_in_first(self) -> Column:
        """Return whether a slice falls entirely within the first counter of its session."""
        return col("last") < col("opened") + self._lifetime

    def _counters(self, slices_df: DataFrame, bucketed_df: DataFrame) -> DataFrame:
        """Compute each session's counters. Slices that may contain a counter boundary are split by timestamp."""
        overflow_df = slices_df.filter(~self._is_in_first())
        has_one_timestamp = col("started") == col("last")
        # Spark's size estimate ignores filters. Materialize so the join strategy is chosen from the actual size.
        splittable_df = materialize(
            overflow_df.filter(~has_one_timestamp).select(
                "card_number", "slice", "opened"
            ),
            "divisible",
        )
        expanded_df = lookup(
            bucketed_df, splittable_df, ["card_number", "slice"], "inner"
        )
        unassigned_df = expanded_df.unionByName(
            overflow_df.filter(has_one_timestamp), allowMissingColumns=True
        )
        counts_df = _merge_counters(
            unassigned_df.withColumn("slice", col("started")), "opened", "slice"
        )
        counts_df = counts_df.repartition("card_number", "opened").sortWithinPartitions(
            "card_number", "opened", "started"
        )
        assigned_df = counts_df.mapInArrow(
            counter_cutter(self._lifetime), counts_df.schema
        )
        return _merge_counters(
            slices_df.filter(self._is_in_first())
            .drop("is_alone")
            .unionByName(assigned_df),
            "opened",
        ).drop("opened")


def _merge_counters(tallies: DataFrame, *keys: str) -> DataFrame:
    return tallies.groupBy("card_number", *keys).agg(
        F.min(struct("started", "first_id"))["first_id"].alias("first_id"),
        F.min("started").alias("started"),
        F.max("last").alias("last"),
        F.sum("rows").alias("rows"),
    )


def _tallies(transactions: DataFrame, _settled_ms: int) -> DataFrame:
    return transactions.select(
        "card_number",
        "received_at",
        col("transaction_id").alias("first_id"),
        *(unix_micros("received_at").alias(name) for name in ("started", "last")),
        lit(1).cast("bigint").alias("rows"),
        when(~all_not_null("card_number", "received_at"), _INCOMPLETE).alias("skipped"),
    )


def counter_cutter(
    lifetime: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that changes `opened` in sorted rows from session start to counter start.

    The function is a closure, so executors do not need this package installed.
    """

    def assign_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        session_key, counter_start = None, 0
        for batch in batches:
            cards = batch["card_number"].dictionary_encode()
            session_starts = batch["opened"].to_numpy()
            timestamps = batch["started"].to_numpy()
            counter_starts = np.empty(len(batch), np.int64)
            idx = 0
            is_boundary = (np.diff(cards.indices.to_numpy()) != 0) | (
                np.diff(session_starts) != 0
            )
            for end_idx in [*(np.flatnonzero(is_boundary) + 1), len(batch)]:
                if (
                    current_key := (cards[idx].as_py(), session_starts[idx])
                ) != session_key:
                    session_key = current_key
                    counter_start = session_starts[idx]
                while idx < end_idx:
                    if timestamps[idx] >= counter_start + lifetime:
                        counter_start = timestamps[idx]
                    next_idx = idx + np.searchsorted(
                        timestamps[idx:end_idx], counter_start + lifetime
                    )
                    counter_starts[idx:next_idx], idx = counter_start, next_idx
            yield batch.set_column(
                batch.schema.get_field_index("opened"),
                "opened",
                pa.array(counter_starts),
            )

    return assign_counters
