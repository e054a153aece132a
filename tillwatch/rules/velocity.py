"""Velocity rule: detects too many purchases on one card in a one-minute tumbling window, typical of card testing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.functions.money import total
from tillwatch.functions.times import MINUTE_MS, SECOND_MS
from tillwatch.operators.windows import tumbling_window, with_window_bounds
from tillwatch.rules.base import Rule


@dataclass(frozen=True)
class VelocityRule(Rule):
    """Alerts on more than `threshold` events in a window, and recommends blocking the card above `critical_above`."""

    threshold: int = 5
    critical_above: int = 10
    window_ms: int = MINUTE_MS

    alert_type = "VELOCITY_ATTACK"
    fields = (
        "alert_type",
        "severity",
        "card_number",
        "window_start",
        "window_end",
        "transaction_count",
        "total_amount",
        "unique_merchants",
        "recommended_action",
        "window_seconds",
        "threshold",
    )

    @property
    def period_ms(self) -> int:
        return self.window_ms

    def last_ms(self) -> Column:
        return col("window_end") - 1

    def still_needed(self, events: DataFrame, watermark_ms: int) -> DataFrame:
        return events.filter(
            col("event_time") >= watermark_ms - watermark_ms % self.window_ms
        )

    def find(self, events: DataFrame) -> DataFrame:
        # Pre-aggregate by merchant to get an exact distinct count, including null, without collecting a set.
        per_merchant_df = events.groupBy(
            "card_number", tumbling_window(events, self.window_ms), "merchant_id"
        ).agg(F.count("*").alias("rows"), F.sum("amount").alias("spent"))
        per_card_df = per_merchant_df.groupBy("card_number", "window").agg(
            F.sum("rows").alias("transaction_count"),
            total("spent").alias("total_amount"),
            F.count("*").alias("unique_merchants"),
        )
        count = col("transaction_count")
        return with_window_bounds(
            per_card_df.filter(count > self.threshold), self.window_ms
        ).withColumns(
            {
                "transaction_id": lit(None).cast("string"),
                "amount": col("total_amount"),
                "is_critical": count > self.critical_above,
                "must_block": count > self.critical_above,
                "window_seconds": lit(self.window_ms // SECOND_MS),
                "threshold": lit(self.threshold),
            }
        )
