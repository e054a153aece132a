"""Windowed aggregations by country, segment and status, plus daily rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    try_divide,
)

from tillwatch.functions.columns import all_not_null
from tillwatch.functions.money import to_cents, total
from tillwatch.functions.times import (
    ALLOWED_LATENESS_MS,
    MINUTE_MS,
    epoch_ms_to_date,
    floor_to,
    is_late,
)
from tillwatch.operators.enrichment import UNKNOWN, processed
from tillwatch.operators.joins import lookup
from tillwatch.operators.summaries import last_per_key
from tillwatch.operators.windows import (
    streaming_window,
    tumbling_window,
    with_window_bounds,
)
from tillwatch.schemas import ARRIVAL_ORDER_COLUMNS, BLOCKED_TOPIC

COUNTRY_WINDOW_MS = 5 * MINUTE_MS
SEGMENT_DIMENSIONS = ("country", "merchant_category", "card_type")


def country_windows(events: DataFrame, window_ms: int = COUNTRY_WINDOW_MS) -> DataFrame:
    """Aggregate volume, spending, distinct cards and high-risk share per country and window, in batch or streaming.

    Pre-aggregating by card mitigates skew from a dominant country and gives an exact distinct card count without
    collecting the cards into a set.
    """
    per_card_df = events.groupBy(
        "country", tumbling_window(events, window_ms), "card_number"
    ).agg(
        count("*").alias("rows"),
        F.sum("amount").alias("spent"),
        F.max("amount").alias("largest"),
        count_if(col("risk_level") == "HIGH").alias("high_risk"),
    )
    per_country_df = per_card_df.groupBy("country", "window").agg(
        F.sum("rows").alias("transaction_count"),
        total("spent").alias("total_amount"),
        to_cents(F.max("largest")).alias("max_transaction"),
        count("*").alias("unique_cards"),
        F.sum("high_risk").alias("high_risk_count"),
    )
    transaction_count = col("transaction_count")
    return with_window_bounds(per_country_df, window_ms).select(
        lit(f"COUNTRY_{window_ms / MINUTE_MS:g}MIN").alias("aggregation_type"),
        "country",
        "window_start",
        "window_end",
        "transaction_count",
        "total_amount",
        to_cents(col("total_amount") / transaction_count).alias("average_amount"),
        "max_transaction",
        "unique_cards",
        "high_risk_count",
        (floor(col("high_risk_count") / transaction_count * 10000 + 0.5) / 100).alias(
            "high_risk_percentage"
        ),
    )


def country_totals(
    events: DataFrame,
    window_ms: int = COUNTRY_WINDOW_MS,
    lateness_ms: int = ALLOWED_LATENESS_MS,
) -> DataFrame:
    """Aggregate volume, spending, distinct cards and `late_rows` per country and window, and add a `day` column."""
    totals_df = events.groupBy(
        "country", floor_to("event_time", window_ms).alias("window_start")
    ).agg(
        count("*").alias("transaction_count"),
        total().alias("total_amount"),
        count_distinct("card_number").alias("unique_cards"),
        count_if(is_late(lateness_ms)).alias("late_rows"),
    )
    return totals_df.withColumn("day", epoch_ms_to_date("window_start"))


def recompute_late_country_totals(
    events: DataFrame,
    window_ms: int = COUNTRY_WINDOW_MS,
    lateness_ms: int = ALLOWED_LATENESS_MS,
) -> DataFrame:
    """Recompute `country_totals` for only the windows that contain late rows.

    Distinct counts are not additive, so each affected window is recomputed in full. This also makes writing
    a correction idempotent.
    """
    windowed_df = events.withColumn("window_start", floor_to("event_time", window_ms))
    affected_df = (
        windowed_df.filter(is_late(lateness_ms))
        .select("country", "window_start")
        .distinct()
    )
    return country_totals(
        lookup(windowed_df, affected_df, affected_df.columns, "left_semi"),
        window_ms,
        lateness_ms,
    )


def segment_windows(
    transactions: DataFrame, blocklist: DataFrame, window_ms: int = COUNTRY_WINDOW_MS
) -> DataFrame:
    """Aggregate volume, spending and decline rate per window for each country, merchant category and card type."""
    processed_df = processed(transactions.filter(all_not_null("event_time")), blocklist)
    unpivoted_df = processed_df.withColumn(
        "window_start", floor_to("event_time", window_ms)
    ).unpivot(
        ["window_start", "amount", "blocked"],
        list(SEGMENT_DIMENSIONS),
        "dimension",
        "segment",
    )
    return unpivoted_df.groupBy(
        "window_start", "dimension", coalesce("segment", lit(UNKNOWN)).alias("segment")
    ).agg(
        count("*").alias("transactions"),
        total().alias("total_amount"),
        try_divide(total(), count("amount")).alias("average_amount"),
        count_if("blocked").alias("declined"),
        (count_if("blocked") / count("*")).alias("decline_rate"),
    )


def status_windows(
    published_df: DataFrame, window_ms: int = 5 * MINUTE_MS, slide_ms: int = MINUTE_MS
) -> DataFrame:
    """Return approved, suspicious and blocked counts and mean lookup latency per sliding arrival-time window."""
    is_blocked = col("topic") == BLOCKED_TOPIC
    is_high_risk = col("enrichment.risk_level").eqNullSafe("HIGH")
    counts_df = published_df.groupBy(
        streaming_window("received_at", window_ms, slide_ms)
    ).agg(
        count_if(~is_blocked & ~is_high_risk).alias("approved"),
        count_if(~is_blocked & is_high_risk).alias("suspicious"),
        count_if(is_blocked).alias("blocked"),
        avg("enrichment.block_check_latency_ms").alias("avg_latency_ms"),
    )
    return counts_df.select(
        col("window.end").alias("window_end"), *counts_df.columns[1:]
    )


def roll_up_countries_daily(aggregates: DataFrame) -> DataFrame:
    """Roll up published country windows by UTC day, keeping only the latest version of each republished window."""
    keys = ["country", "window_start"]
    metric_cols = [
        "transaction_count",
        "high_risk_count",
        "total_amount",
        "max_transaction",
        "unique_cards",
    ]
    latest_df = last_per_key(
        aggregates.filter(all_not_null(*keys)).select(
            *keys, *ARRIVAL_ORDER_COLUMNS, *metric_cols
        ),
        keys,
        ARRIVAL_ORDER_COLUMNS,
    )
    transaction_count = _sum_or_zero("transaction_count")
    high_risk_count = _sum_or_zero("high_risk_count")
    return latest_df.groupBy(
        "country", epoch_ms_to_date("window_start").alias("day")
    ).agg(
        count("*").alias("windows"),
        transaction_count.alias("transaction_count"),
        high_risk_count.alias("high_risk_count"),
        total("total_amount").alias("total_amount"),
        F.max("max_transaction").alias("max_transaction"),
        try_divide(total("total_amount"), transaction_count).alias("average_amount"),
        try_divide(high_risk_count * 100.0, transaction_count).alias(
            "high_risk_percentage"
        ),
        F.max("unique_cards").alias("peak_unique_cards"),
    )


def _sum_or_zero(col_name: str) -> Column:
    return coalesce(F.sum(col_name), lit(0))
