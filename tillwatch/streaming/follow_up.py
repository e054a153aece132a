"""Streaming aggregation of card spending after a velocity alert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from tillwatch.functions.cards import mask_4_4
from tillwatch.functions.money import total
from tillwatch.functions.times import MINUTE_MS
from tillwatch.operators.windows import streaming_window
from tillwatch.rules import VelocityRule
from tillwatch.streaming.clock import to_watermarked_timestamp


def spending_after_alerts(
    events: DataFrame,
    rule: VelocityRule = VelocityRule(),
    horizon_ms: int = 10 * MINUTE_MS,
) -> DataFrame:
    """Return each alert with the count and total amount of its card's events in the following `horizon_ms`.

    Alerts are joined to per-card window totals rather than individual events, which bounds the join fan-out.
    The alert's own window is included so that the inner join keeps alerts with no subsequent events.
    """
    if horizon_ms % rule.window_ms:
        raise ValueError("horizon_ms must be a multiple of the rule's window")
    window = streaming_window("event_ts", rule.window_ms)
    totals = events.groupBy(col("card_number").alias("full_card"), window).agg(
        count("*").alias("rows"), F.sum("amount").alias("spent")
    )
    alert_columns = ["full_card", "window_end", "severity"]
    window_starts = sequence(
        "window_start", col("window_start") + horizon_ms, lit(rule.window_ms)
    )
    alert_windows = (
        rule.detect(events)
        .select(*alert_columns, explode(window_starts).alias("watched_ms"))
        .select("*", to_watermarked_timestamp("watched_ms", events))
        .select(*alert_columns, "watched_ms", window)
    )
    is_after_alert = col("watched_ms") >= col("window_end")
    horizon_end_ts = to_watermarked_timestamp(
        col("window_end") + horizon_ms - 1, events
    )
    return (
        alert_windows.join(totals, ["full_card", "window"])
        .select(*alert_columns, "watched_ms", "rows", "spent", horizon_end_ts)
        .groupBy(*alert_columns, window)
        .agg(
            F.sum(when(is_after_alert, col("rows")).otherwise(0)).alias(
                "later_transactions"
            ),
            total(when(is_after_alert, col("spent"))).alias("later_amount"),
        )
        .select(
            mask_4_4("full_card").alias("card_number"),
            *alert_columns[1:],
            "later_transactions",
            "later_amount",
        )
    )
