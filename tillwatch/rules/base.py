"""Base class for fraud rules, and helpers that union their alerts into one feed."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit, when

from tillwatch.functions.cards import mask_4_4
from tillwatch.functions.columns import to_json_object
from tillwatch.functions.times import HOUR_MS, now_ms

BLOCK_CARD = "BLOCK_CARD_IMMEDIATELY"
FLAG_CARD = "FLAG_FOR_REVIEW"

# In streaming state: null for an individual event, or the event count for a pre-aggregated row.
MERGED_EVENTS_COLUMN = "merged_events"

COMMON_COLUMNS = (
    "alert_type",
    "severity",
    "recommended_action",
    "full_card",
    "card_number",
    "window_start",
    "window_end",
    "transaction_id",
    "amount",
)


class Rule(ABC):
    """Detects a pattern in one card's events. To add a rule, subclass this and add it to `STANDARD_RULES`.

    Events are transactions with a non-null card, country, amount and event time. In streaming mode, `find` receives
    each micro-batch as a static DataFrame, together with the state retained by `still_needed`.
    """

    alert_type: ClassVar[str]
    fields: ClassVar[tuple[str, ...]]

    @abstractmethod
    def find(self, events: DataFrame) -> DataFrame:
        """Return one row per pattern match, with the rule's own `fields` and:

        - `card_number`, unmasked;
        - `window_start` and `window_end`: the match's time range in epoch milliseconds; the end is the alert time;
        - `transaction_id`, null unless a single transaction triggered the match, and the `amount` at risk;
        - `is_critical`, and `must_block` if the card must be blocked immediately.
        """

    @property
    def period_ms(self) -> int:
        """The finalisation interval: alerts become final only when event time reaches a multiple of it."""
        return 1

    def last_ms(self) -> Column:
        """Return the latest event time that can affect a match."""
        return col("window_end")

    def still_needed(self, events: DataFrame, watermark_ms: int) -> DataFrame:
        """Return the state `find` needs for matches ending at or after `watermark_ms` (default: one-hour lookback)."""
        return events.filter(col("event_time") >= watermark_ms - HOUR_MS)

    def detect(self, events: DataFrame) -> DataFrame:
        """Return alerts with `COMMON_COLUMNS` and `fields`. `card_number` is masked; `full_card` is not."""
        return self.find(events).withColumns(
            {
                "alert_type": lit(self.alert_type),
                "severity": severity(col("is_critical")),
                "recommended_action": when(col("must_block"), BLOCK_CARD).otherwise(
                    FLAG_CARD
                ),
                "full_card": col("card_number"),
                "card_number": mask_4_4("card_number"),
            }
        )

    def alerts(self, events: DataFrame) -> DataFrame:
        """Return alerts with only the `fields` columns, which are safe to display."""
        return self.detect(events).select(*self.fields)

    def payload(self, extra_columns: Sequence[str] = ()) -> Column:
        """Serialise an alert to JSON with the rule's fields, the common columns in `extra_columns` and `detected_at`."""
        fields = dict.fromkeys([*self.fields, *extra_columns])
        return to_json_object(*fields, now_ms().alias("detected_at")).alias("payload")


def severity(is_critical: Column) -> Column:
    """Return CRITICAL where `is_critical` is true, otherwise HIGH."""
    return when(is_critical, "CRITICAL").otherwise("HIGH")


def max_severity() -> Column:
    """Aggregate to CRITICAL if any alert in the group is critical, otherwise HIGH."""
    return severity(bool_or(col("severity") == "CRITICAL"))


def all_alerts(events: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Union the alerts from all rules, selecting `COMMON_COLUMNS`."""
    return reduce(
        DataFrame.unionByName,
        (rule.detect(events).select(*COMMON_COLUMNS) for rule in rules),
    )


def alert_feed(events: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Union the alerts from all rules, adding a JSON `payload` and dropping unmasked card numbers."""
    rule_alerts = (
        rule.detect(events).select(*COMMON_COLUMNS, rule.payload()) for rule in rules
    )
    return reduce(DataFrame.unionByName, rule_alerts).drop("full_card")
