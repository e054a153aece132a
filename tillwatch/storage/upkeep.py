"""Lifecycle management for date-partitioned tables and retention for archived messages.

Both remove rows from the table immediately, but only delete files written in the same run. The remaining
unreferenced folders are listed by `Table.unused_folders`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when

from tillwatch.functions.times import utc_date
from tillwatch.schemas import (
    AGGREGATE_TOPIC,
    ALERT_TOPIC,
    BLOCKED_TOPIC,
    ENRICHED_TOPIC,
    MESSAGE_FIELDS,
    RAW_TOPIC,
    to_ddl,
)
from tillwatch.storage.table import BatchId, Table

RETENTION = {
    RAW_TOPIC: timedelta(hours=24),
    ENRICHED_TOPIC: timedelta(hours=24),
    BLOCKED_TOPIC: timedelta(days=7),
    AGGREGATE_TOPIC: timedelta(days=7),
    ALERT_TOPIC: timedelta(days=30),
}


def get_latest_arrival(df: DataFrame) -> datetime:
    """Return the maximum `received_at`, used as "now" for historical data, or the epoch if `df` is empty."""
    micros = df.agg(unix_micros(F.max("received_at"))).first()[0]
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros or 0)


def _is_on_or_before(day: str, cutoff: date) -> bool:
    """Return whether a partition date is on or before `cutoff`. Years after 9999 are formatted with a leading `+`."""
    return not day.startswith("+") and day <= cutoff.isoformat()


@dataclass(frozen=True)
class Lifecycle:
    """Age-based policy: HOT partitions are untouched, WARM ones are closed and compacted, DELETE ones are dropped."""

    warm_after_days: int = 7
    delete_after_days: int = 30
    max_file_bytes: int = 5 * 10**9

    def phase(self, age_days: Column) -> Column:
        """Return the lifecycle phase for a partition of the given age."""
        aged_phase = when(age_days >= self.delete_after_days, "DELETE").when(
            age_days >= self.warm_after_days, "WARM"
        )
        return aged_phase.otherwise("HOT")

    def apply(self, table: Table, today: date) -> None:
        """Apply the policy to a table partitioned by day. Steps are independent, so interrupted runs can be retried."""
        warm_cutoff, delete_cutoff = (
            today - timedelta(days=age)
            for age in (self.warm_after_days, self.delete_after_days)
        )
        aged_partitions = [
            (day,)
            for (day,) in table.partitions()
            if _is_on_or_before(day, warm_cutoff)
        ]
        table.close(aged_partitions)
        table.drop(
            (day,) for (day,) in aged_partitions if _is_on_or_before(day, delete_cutoff)
        )
        table.compact(aged_partitions, self.max_file_bytes)
        table.purge()


class MessageArchive:
    """A message archive partitioned by topic and UTC arrival date."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, ["topic", "day"], to_ddl({**MESSAGE_FIELDS, "day": "date"})
        )

    def append(self, messages: DataFrame, batch: BatchId | None = None) -> None:
        self.table.append(messages.withColumn("day", utc_date("received_at")), batch)

    def read(self) -> DataFrame:
        # An empty partition value reads back as null.
        return self.table.read().drop("day").fillna("", ["topic"])

    def expire(
        self, now: datetime, retention: Mapping[str, timedelta] = RETENTION
    ) -> None:
        """Delete messages older than their topic's retention period. Topics without one are retained indefinitely.

        Fully expired partitions are dropped without a scan. Only the one containing a topic's cutoff is rewritten.
        """
        cutoffs = {
            topic: (now - period).astimezone(UTC) for topic, period in retention.items()
        }
        partitions = [
            (topic, day) for topic, day in self.table.partitions() if topic in cutoffs
        ]
        partitions = [
            (topic, day)
            for topic, day in partitions
            if _is_on_or_before(day, cutoffs[topic].date())
        ]
        if not partitions:
            return
        boundary_df = self.table.read(
            (topic, cutoff.date().isoformat()) for topic, cutoff in cutoffs.items()
        )
        cutoff = coalesce(
            *(
                when(col("topic") == topic, lit(cutoff))
                for topic, cutoff in cutoffs.items()
            )
        )
        self.table.rewrite(partitions, boundary_df.filter(col("received_at") >= cutoff))
        self.table.purge()
