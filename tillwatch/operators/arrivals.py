"""Arrival metrics: trailing activity per card, late data detection and running throughput."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, least, lit, try_divide

from tillwatch.functions.columns import all_not_null
from tillwatch.functions.money import to_cents
from tillwatch.functions.times import (
    ALLOWED_LATENESS_MS,
    MINUTE_MS,
    floor_to,
    seconds_between,
)
from tillwatch.operators.aggregates import COUNTRY_WINDOW_MS
from tillwatch.operators.enrichment import processed
from tillwatch.operators.joins import lookup
from tillwatch.operators.ordering import OrderedGroups
from tillwatch.operators.projections import explode_range
from tillwatch.operators.summaries import global_aggregate
from tillwatch.operators.trailing import trailing_sums
from tillwatch.rules import AmountAnomalyRule, VelocityRule


def with_trailing_activity(
    transactions: DataFrame, span_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Add per-card `trailing_count` and `trailing_amount` over the preceding `span_ms`, with both bounds inclusive."""
    join_keys = ["card_number", "event_time"]
    valid_df = transactions.filter(all_not_null(*join_keys))
    sum_exprs = {"trailing_count": lit(1), "trailing_amount": col("amount")}
    sums_df = trailing_sums(
        valid_df, ["card_number"], "event_time", span_ms + 1, sum_exprs
    )
    # Only rows with the same card and millisecond share a join key. Adaptive query execution handles any skew.
    return valid_df.join(sums_df, join_keys).withColumn(
        "trailing_amount", to_cents("trailing_amount")
    )


def find_late_rows(
    transactions: DataFrame, lateness_ms: int = ALLOWED_LATENESS_MS
) -> DataFrame:
    """Return the rows an event-time watermark would treat as late, and which of their windows had already closed.

    A row's watermark is the maximum event time among rows that arrived strictly earlier, minus `lateness_ms`.
    """
    events_df = transactions.filter(all_not_null("event_time")).select(
        "transaction_id", "event_time", "received_at"
    )
    arrivals_df = events_df.groupBy("received_at").agg(
        F.min("event_time").alias("oldest"), F.max("event_time").alias("newest")
    )
    running_max_df = (
        OrderedGroups.of(arrivals_df, [], ["received_at"])
        .with_running_max(include_own=False, seen="newest")
        .rows()
    )
    watermarks_df = running_max_df.withColumn(
        "watermark_ms", col("seen") - lateness_ms
    ).filter("oldest < watermark_ms")
    candidates_df = lookup(
        events_df,
        watermarks_df.select("received_at", "watermark_ms"),
        ["received_at"],
        "inner",
    )
    velocity_rule = VelocityRule()
    anomaly_rule = AmountAnomalyRule()
    return candidates_df.filter("event_time < watermark_ms").select(
        "transaction_id",
        "event_time",
        "watermark_ms",
        (col("watermark_ms") - col("event_time")).alias("behind_ms"),
        (
            _count_closed_windows(velocity_rule.window_ms, velocity_rule.window_ms) > 0
        ).alias("missed_velocity"),
        (_count_closed_windows(COUNTRY_WINDOW_MS, COUNTRY_WINDOW_MS) > 0).alias(
            "missed_country"
        ),
        _count_closed_windows(anomaly_rule.window_ms, anomaly_rule.slide_ms).alias(
            "missed_anomaly_windows"
        ),
    )


def _count_closed_windows(window_ms: int, slide_ms: int) -> Column:
    """Count the windows of a late row that end at or before its watermark."""
    elapsed_slides = floor(
        (col("watermark_ms") - floor_to("event_time", slide_ms)) / slide_ms
    )
    return least(elapsed_slides, lit(window_ms // slide_ms)).cast("int")


def throughput_log(
    transactions: DataFrame, blocklist: DataFrame, log_interval: int = 50
) -> DataFrame:
    """Report running `processed` and `blocked` counts and the screening rate per second every `log_interval` rows."""
    processed_df = processed(transactions, blocklist)
    counts_df = processed_df.groupBy("received_at", "transaction_id", "blocked").agg(
        count("*").alias("copies")
    )
    ordered_counts = OrderedGroups.of(counts_df, [], ["received_at", "transaction_id"])
    blocked_flag = col("blocked").cast("int")
    cumulative_df = ordered_counts.with_running_sum(
        last_number="copies", blocked_by_last=col("copies") * blocked_flag
    ).rows()
    # Duplicates of a transaction get consecutive row numbers, which may span several multiples of `log_interval`.
    first_log_point = (
        floor_to(col("last_number") - col("copies"), log_interval) + log_interval
    )
    log_ranges_df = cumulative_df.withColumn("first_mark", first_log_point).filter(
        "first_mark <= last_number"
    )
    log_points_df = explode_range(
        log_ranges_df, "processed", "first_mark", "last_number", log_interval
    )
    elapsed_seconds = seconds_between(
        global_aggregate(ordered_counts.rows(), F.min("received_at")), "received_at"
    )
    return log_points_df.select(
        "processed",
        (
            col("blocked_by_last")
            - (col("last_number") - col("processed")) * blocked_flag
        ).alias("blocked"),
        "received_at",
        coalesce(try_divide("processed", elapsed_seconds), lit(0.0)).alias("rate"),
    )
