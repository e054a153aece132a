"""Additional fraud rules that run on historical data. Every rule counts duplicate transactions once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, try_divide, when

from tillwatch.functions import geo
from tillwatch.functions.cards import mask_4_4
from tillwatch.functions.columns import all_not_null
from tillwatch.functions.times import HOUR_MS
from tillwatch.operators.joins import lookup
from tillwatch.operators.ordering import OrderedGroups, lower_median
from tillwatch.operators.summaries import deduplicate_transactions
from tillwatch.rules.base import severity

IN_PERSON_CHANNELS = ("POS", "ATM")


def _build_card_sequences(transactions: DataFrame, *columns: str) -> OrderedGroups:
    order_columns = ["event_time", "transaction_id"]
    selected_df = transactions.select("card_number", *order_columns, *columns)
    return OrderedGroups.of(selected_df, ["card_number"], order_columns).with_previous(
        *columns
    )


def detect_escalating_runs(
    events: DataFrame,
    min_length: int = 4,
    min_last_amount: float = 500.0,
    max_gap_ms: int = HOUR_MS,
) -> DataFrame:
    """Detect card limit probing: runs of increasing amounts on one card, with every gap under `max_gap_ms`."""
    is_increasing = col("amount") > col("previous.amount")
    is_within_gap = col("event_time") - col("previous.event_time") < max_gap_ms
    is_run_start = ~coalesce(is_increasing & is_within_gap, lit(False))
    run_start = when(is_run_start, struct("event_time", "transaction_id", "amount"))
    sequenced_df = (
        _build_card_sequences(events, "amount")
        .with_running_max(opening=run_start)
        .rows()
    )
    runs_df = (
        sequenced_df.filter(~is_run_start)
        .groupBy("card_number", "opening")
        .agg(
            F.max("event_time").alias("end_ms"),
            (count("*") + 1).alias("transactions"),
            F.max("amount").alias("last_amount"),
        )
    )
    return runs_df.filter(
        (col("transactions") >= min_length) & (col("last_amount") > min_last_amount)
    ).select(
        col("opening.transaction_id").alias("first_transaction_id"),
        mask_4_4("card_number").alias("masked_card"),
        col("opening.event_time").alias("start_ms"),
        "end_ms",
        "transactions",
        col("opening.amount").alias("first_amount"),
        "last_amount",
    )


def detect_impossible_travel(
    transactions: DataFrame, min_km: float = 50.0, max_kmh: float = 900.0
) -> DataFrame:
    """Detect consecutive in-person transactions on a card over `min_km` apart that imply a speed above `max_kmh`."""
    # Terminals with no location data report (0, 0).
    has_location = geo.has_valid_coordinates() & (
        (col("latitude") != 0) | (col("longitude") != 0)
    )
    is_in_person = col("channel").isin(*IN_PERSON_CHANNELS)
    in_person_df = transactions.filter(
        all_not_null("card_number", "event_time") & is_in_person & has_location
    )
    pairs_df = _build_card_sequences(in_person_df, "latitude", "longitude").rows()
    travel_df = pairs_df.select(
        col("transaction_id").alias("second_transaction_id"),
        col("previous.transaction_id").alias("first_transaction_id"),
        mask_4_4("card_number").alias("masked_card"),
        geo.distance_km(
            "previous.latitude", "previous.longitude", "latitude", "longitude"
        ).alias("distance_km"),
        (col("event_time") - col("previous.event_time")).alias("time_between_ms"),
    )
    distance = col("distance_km")
    hours = col("time_between_ms") / HOUR_MS
    is_impossible = (distance > min_km) & (distance > hours * max_kmh)
    return travel_df.filter(is_impossible).withColumn(
        "speed_kmh", try_divide(distance, hours)
    )


def detect_category_outliers(
    transactions: DataFrame,
    factor: float = 3.0,
    critical_factor: float = 5.0,
    min_amount: float = 500.0,
) -> DataFrame:
    """Detect purchases far above the exact median of their merchant category. Requires no per-card history."""
    amount = col("amount")
    median = col("category_median")
    valid_df = transactions.filter((amount > 0) & all_not_null("merchant_category"))
    purchases_df = deduplicate_transactions(valid_df, "merchant_category", "amount")
    medians_df = lower_median(
        purchases_df, ["merchant_category"], "amount", "category_median"
    )
    candidates_df = lookup(
        purchases_df.filter(amount > min_amount),
        medians_df,
        ["merchant_category"],
        "inner",
    )
    return candidates_df.filter(amount > median * factor).select(
        *purchases_df.columns,
        median,
        (amount / median).alias("factor"),
        severity(amount > median * critical_factor).alias("severity"),
    )
