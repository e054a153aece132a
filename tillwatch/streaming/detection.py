"""Streaming fraud rules and per-country aggregates, and the service that runs them on the enriched topic."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillwatch.functions.columns import to_json_object, all_not_null
from tillwatch.functions.times import ALLOWED_LATENESS_MS, is_late, now_ms
from tillwatch.operators.aggregates import COUNTRY_WINDOW_MS, country_windows
from tillwatch.operators.decoding import decode
from tillwatch.operators.enrichment import EVENT_COLUMNS
from tillwatch.rules import STANDARD_RULES, Rule
from tillwatch.rules.base import MERGED_EVENTS_COLUMN
from tillwatch.schemas import (
    AGGREGATE_TOPIC,
    ALERT_TOPIC,
    ARRIVAL_ORDER_COLUMNS,
    SCREENED_PAYLOAD,
    TABLE_SCHEMAS,
)
from tillwatch.sources.topics import FolderLog, Topic, to_messages
from tillwatch.streaming.clock import SINGLE_PARTITION_WATERMARK, PartitionClock
from tillwatch.streaming.incremental import Feed, IncrementalRunner, Step
from tillwatch.streaming.job import Stage
from tillwatch.streaming.progress import FOREVER_MS

ALERTS, AGGREGATES = "alerts", "aggregates"


def admit_events(
    transactions: DataFrame, settled_ms: int, lateness_ms: int = ALLOWED_LATENESS_MS
) -> DataFrame:
    """Add a `skipped` column with the reason a transaction is excluded from the rules, or null if it is valid.

    `overtaken` means it arrived on time but was read after the watermark had stopped waiting for its partition.
    """
    skip_reason = (
        when(~all_not_null(*EVENT_COLUMNS, "received_at"), "incomplete")
        .when(is_late(lateness_ms), "late")
        .when(col("event_time") > FOREVER_MS // 2, "out_of_range")
        .when(col("event_time") < settled_ms, "overtaken")
    )
    return transactions.withColumns(
        {"skipped": skip_reason, MERGED_EVENTS_COLUMN: lit(None).cast("bigint")}
    )


class RuleFeed(Feed):
    """Emits each of a rule's alerts through `formatter` in the step where the watermark passes its last millisecond."""

    def __init__(
        self, name: str, rule: Rule, formatter: Callable[[DataFrame], DataFrame]
    ):
        self.name = name
        self.period_ms = rule.period_ms
        self._rule = rule
        self._shape = formatter

    def advance(
        self, df: DataFrame, step: Step
    ) -> tuple[Mapping[str, DataFrame], DataFrame]:
        alerts = self._rule.detect(df).filter(step.settles(self._rule.last_ms()))
        return {ALERTS: self._shape(alerts)}, self._rule.still_needed(df, step.until_ms)


class CountryFeed(Feed):
    """Emits each window's per-country totals as a message once the window closes."""

    name = "countries"

    def __init__(self, window_ms: int):
        self.period_ms = window_ms

    def advance(
        self, df: DataFrame, step: Step
    ) -> tuple[Mapping[str, DataFrame], DataFrame]:
        is_open = col("event_time") >= step.until_ms - step.until_ms % self.period_ms
        windows = country_windows(df.filter(~is_open), self.period_ms)
        payloads = windows.select(
            to_json_object("*", now_ms().alias("generated_at")).alias("payload")
        )
        return {AGGREGATES: to_messages(payloads, AGGREGATE_TOPIC)}, df.filter(is_open)


class StreamingRule:
    """Runs one rule on an arrival-ordered stream of typed transactions, writing the selected `columns` to `alerts`."""

    def __init__(
        self,
        transactions: DataFrame,
        rule: Rule,
        folder: str,
        columns: Sequence[str] = ("*",),
    ):
        spark = transactions.sparkSession
        self._name = rule.alert_type
        schema = (
            rule.detect(spark.read.schema(transactions.schema).parquet())
            .select(*columns)
            .schema
        )
        self.alerts = FolderLog(spark, f"{folder}/alerts", schema)
        feed = RuleFeed(self._name, rule, lambda df: df.select(*schema.names))
        outputs = {ALERTS: self.alerts.publish}
        self.live = IncrementalRunner(
            transactions,
            admit_events,
            [feed],
            outputs,
            f"{folder}/state",
            SINGLE_PARTITION_WATERMARK,
        )

    def tiers(self) -> list[list[Stage]]:
        return [[self.live.stage(ALERTS)]]

    def held(self) -> DataFrame:
        """Return the events retained in the rule's state."""
        return self.live.held(self._name)


@dataclass(frozen=True)
class DetectionService:
    """Publishes rule alerts to `alerts` and country windows to `aggregates`, emitting each result once it is final.

    Each result is published only once. The topic is decoded once, and each rule reads only the columns it needs.
    Every alert has `window_start` and `window_end`; for a hop alert these are its two event times. Rules are
    identified by their index in `rules`, so their order must not change across restarts.
    """

    enriched: DataFrame
    alerts: Topic
    aggregates: Topic
    work_folder: str
    rules: Sequence[Rule] = STANDARD_RULES
    clock: PartitionClock = PartitionClock()
    country_window_ms: int = COUNTRY_WINDOW_MS

    @cached_property
    def live(self) -> IncrementalRunner:
        """The runner. Its `counts` track skipped messages by reason: `undecodable` or one from `admit_events`."""
        feeds = [
            RuleFeed(
                f"{index}-{rule.alert_type}", rule, partial(_to_alert_messages, rule)
            )
            for index, rule in enumerate(self.rules)
        ]
        feeds.append(CountryFeed(self.country_window_ms))
        outputs = {ALERTS: self.alerts.publish, AGGREGATES: self.aggregates.publish}
        # Decoding on the stream avoids a repartition, so each batch is written in arrival order. Scans for the
        # latest events, which each feed retains as state, can then skip most of the data.
        transactions = _decode_transactions(self.enriched)
        return IncrementalRunner(
            transactions,
            self._admit,
            feeds,
            outputs,
            f"{self.work_folder}/state",
            self.clock,
        )

    def tiers(self) -> list[list[Stage]]:
        return [[self.live.stage("detection")]]

    def _admit(self, df: DataFrame, settled_ms: int) -> DataFrame:
        skip_reason = when(col("valid"), col("skipped")).otherwise("undecodable")
        return (
            admit_events(df, settled_ms, self.clock.lateness_ms)
            .withColumn("skipped", skip_reason)
            .drop("valid")
        )


def _decode_transactions(messages: DataFrame) -> DataFrame:
    decoded = decode(messages, SCREENED_PAYLOAD).select(
        *ARRIVAL_ORDER_COLUMNS, "valid", "body.*", "body.enrichment.risk_level"
    )
    return decoded.withColumnRenamed("timestamp", "txn_timestamp").select(
        *TABLE_SCHEMAS["card_transactions"],
        "risk_level",
        "partition_id",
        "msg_offset",
        "valid",
    )


def _to_alert_messages(rule: Rule, alerts: DataFrame) -> DataFrame:
    return to_messages(
        alerts.select(rule.payload(["window_start", "window_end"])), ALERT_TOPIC
    )
