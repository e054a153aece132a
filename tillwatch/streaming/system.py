"""End-to-end enrichment, detection and indexing pipeline, from raw messages to stored documents."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from tillwatch.functions.money import total
from tillwatch.functions.times import epoch_ms_to_date, utc_date
from tillwatch.operators.documents import rejected_messages
from tillwatch.operators.enrichment import Lookups
from tillwatch.rules import STANDARD_RULES, Rule
from tillwatch.schemas import (
    AGGREGATE_TOPIC,
    BLOCKED_TOPIC,
    ENRICHED_TOPIC,
    PAYLOAD_SCHEMAS,
)
from tillwatch.sources.topics import FolderTopic
from tillwatch.storage.documents import DocumentStore
from tillwatch.storage.table import BatchId
from tillwatch.storage.upkeep import RETENTION
from tillwatch.streaming.clock import PartitionClock
from tillwatch.streaming.detection import DetectionService
from tillwatch.streaming.enrichment import EnrichmentService, open_dead_letter_log
from tillwatch.streaming.job import Stage, build_storage_stage


class FraudSystem:
    """Connects enrichment, detection and indexing via topics under `base_dir`, writing to `base_dir`/store.

    Each run deletes processed messages once their topic's retention period has expired.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        lookups: Callable[[], Lookups],
        base_dir: str,
        rules: Sequence[Rule] = STANDARD_RULES,
        clock: PartitionClock = PartitionClock(),
    ):
        spark = raw_df.sparkSession
        self.topics = [
            FolderTopic(spark, f"{base_dir}/topics/{name}", RETENTION[name])
            for name in PAYLOAD_SCHEMAS
        ]
        enriched, blocked, alerts, aggregates = self.topics
        dead_letter_log = open_dead_letter_log(spark, f"{base_dir}/topics/dead")
        self.enrichment = EnrichmentService(
            raw_df, lookups, enriched, blocked, dead_letter_log
        )
        self.detection = DetectionService(
            enriched.stream(), alerts, aggregates, f"{base_dir}/detection", rules, clock
        )
        self.store = DocumentStore(spark, f"{base_dir}/store", keep_all_alerts=True)

    def tiers(self) -> list[list[Stage]]:
        published_df = reduce(
            DataFrame.union, (topic.stream() for topic in self.topics)
        )
        storage_stages = [
            build_storage_stage("indexing", published_df, self.store.index_micro_batch),
            build_storage_stage(
                "quarantining", self.enrichment.dead.stream(), self._quarantine
            ),
        ]
        return [*self.enrichment.tiers(), *self.detection.tiers(), storage_stages]

    def reconciliation(self) -> DataFrame:
        """Return stored document counts and total amounts by type and UTC day. Each raw message counts exactly once."""
        daily_tables = self.store.daily
        alerts_df = self.store.alerts.read()
        transaction_day = col("day")
        window_day = epoch_ms_to_date("window_start")
        alert_amount = coalesce("total_amount", "transaction_amount", "second_amount")
        entry_dfs = [
            _entries(
                daily_tables[ENRICHED_TOPIC].read(),
                lit("enriched"),
                transaction_day,
                col("amount"),
            ),
            _entries(
                daily_tables[BLOCKED_TOPIC].read(),
                lit("blocked"),
                transaction_day,
                col("amount"),
            ),
            _entries(
                self.store.quarantine.read(),
                lit("rejected"),
                utc_date("received_at"),
                lit(0.0),
            ),
            _entries(alerts_df, col("alert_type"), window_day, alert_amount),
            _entries(
                daily_tables[AGGREGATE_TOPIC].read(),
                col("aggregation_type"),
                window_day,
                col("total_amount"),
            ),
        ]
        grouped = reduce(DataFrame.union, entry_dfs).groupBy("store", "day")
        return grouped.agg(count("*").alias("documents"), total().alias("total_amount"))

    def _quarantine(self, dead_letter_df: DataFrame, batch_id: BatchId) -> None:
        self.store.quarantine.append(
            rejected_messages(dead_letter_df, col("reason")), batch_id
        )


def _entries(
    documents_df: DataFrame, store: Column, day: Column, amount: Column
) -> DataFrame:
    return documents_df.select(
        store.alias("store"), day.alias("day"), amount.alias("amount")
    )
