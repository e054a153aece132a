"""Detect impossible travel: a card used in two countries within minutes, which can indicate cloning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, struct

from tillwatch.functions.times import MINUTE_MS
from tillwatch.operators.ordering import OrderedGroups
from tillwatch.operators.summaries import last_per_key
from tillwatch.rules.base import Rule

# Sort keys for a card's events. The last two apply only to events decoded from messages.
_ORDER_COLUMNS = ("event_time", "transaction_id", "partition_id", "msg_offset")
_DETAIL_COLUMNS = ("country", "city", "amount", "txn_timestamp")


@dataclass(frozen=True)
class GeoHopRule(Rule):
    """Alerts on consecutive events in different countries less than `within_ms` apart.

    Pairs may overlap. An event with an empty country never matches, but still prevents its neighbours from pairing.
    """

    within_ms: int = 10 * MINUTE_MS

    alert_type = "GEO_HOPPING"
    fields = (
        "second_transaction_id",
        "alert_type",
        "severity",
        "card_number",
        "first_country",
        "first_city",
        "first_amount",
        "first_time",
        "second_country",
        "second_city",
        "second_amount",
        "second_time",
        "time_between_ms",
        "recommended_action",
        "reason",
    )

    def still_needed(self, events: DataFrame, watermark_ms: int) -> DataFrame:
        """Return events at or after the watermark, plus each card's latest earlier event if it can still be paired."""
        event_time = col("event_time")
        recent_events = events.filter(
            event_time.between(watermark_ms - self.within_ms + 1, watermark_ms - 1)
        )
        return events.filter(event_time >= watermark_ms).unionByName(
            last_per_key(recent_events, ["card_number"], _get_order_columns(events))
        )

    def find(self, events: DataFrame) -> DataFrame:
        hops = self._hops(events, _get_order_columns(events))
        reason_template = f"Card used in %s and %s within {self.within_ms / MINUTE_MS:g} minutes — impossible travel"
        return hops.select(
            "card_number",
            *_get_side_columns("first"),
            *_get_side_columns("second"),
            col("first.event_time").alias("window_start"),
            col("second.event_time").alias("window_end"),
            (col("second.event_time") - col("first.event_time")).alias(
                "time_between_ms"
            ),
            format_string(reason_template, "first.country", "second.country").alias(
                "reason"
            ),
            "second.transaction_id",
            "second.amount",
            lit(True).alias("is_critical"),
            lit(True).alias("must_block"),
        )

    def _is_hop(self, first: Column, second: Column) -> Column:
        country_changed = (
            (first.country != second.country)
            & (first.country != "")
            & (second.country != "")
        )
        return country_changed & (second.event_time - first.event_time < self.within_ms)

    def _hops(self, events: DataFrame, order_columns: list[str]) -> DataFrame:
        card_events = events.select("card_number", *order_columns, *_DETAIL_COLUMNS)
        events_with_previous = (
            OrderedGroups.of(card_events, ["card_number"], order_columns)
            .with_previous(*_DETAIL_COLUMNS)
            .rows()
        )
        pairs = events_with_previous.withColumns(
            {
                "first": col("previous"),
                "second": struct(*order_columns, *_DETAIL_COLUMNS),
            }
        )
        return pairs.filter(self._is_hop(col("first"), col("second")))


def _get_order_columns(events: DataFrame) -> list[str]:
    return [name for name in _ORDER_COLUMNS if name in events.columns]


def _get_side_columns(side: str) -> list[Column]:
    """Return the output columns for one event of a hop, prefixed with `side`."""
    field_names = ("transaction_id", "country", "city", "amount")
    prefixed_columns = [
        col(f"{side}.{name}").alias(f"{side}_{name}") for name in field_names
    ]
    return [*prefixed_columns, col(f"{side}.txn_timestamp").alias(f"{side}_time")]
