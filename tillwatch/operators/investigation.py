"""Views for investigators: case files, geo-hop corridors, likely points of compromise and post-block spending."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    try_divide,
    unix_millis,
    when,
)

from tillwatch.functions.cards import mask_4_4
from tillwatch.functions.columns import all_non_empty, all_not_null
from tillwatch.functions.geo import distance_km
from tillwatch.functions.money import total
from tillwatch.functions.times import ceil_ms
from tillwatch.operators.joins import lookup
from tillwatch.operators.ordering import lower_median
from tillwatch.operators.summaries import global_aggregate
from tillwatch.rules import AmountAnomalyRule, GeoHopRule, VelocityRule
from tillwatch.rules.base import max_severity
from tillwatch.storage.scratch import materialize


def build_case_files(
    alerts: DataFrame, transactions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one row per alerted card with its alert counts by type, total spending and home country."""
    alert_type = col("alert_type")
    anomalous_transaction_id = when(
        alert_type == AmountAnomalyRule.alert_type, col("transaction_id")
    )
    alert_stats = alerts.groupBy(col("full_card").alias("card_number")).agg(
        count_if(alert_type == VelocityRule.alert_type).alias("velocity_count"),
        count_if(alert_type == GeoHopRule.alert_type).alias("hop_count"),
        count_distinct(anomalous_transaction_id).alias("anomaly_count"),
        F.min("window_end").alias("first_alert_ms"),
        F.max("window_end").alias("last_alert_ms"),
        max_severity().alias("severity"),
    )
    spending = transactions.groupBy("card_number").agg(
        count("*").alias("transactions"), total().alias("total_amount")
    )
    case_files = alert_stats.join(spending, "card_number").join(
        profiles, "card_number", "left"
    )
    masked_card = mask_4_4("card_number").alias("masked_card")
    return case_files.select(
        masked_card, "home_country", *alert_stats.columns[1:], *spending.columns[1:]
    )


def summarize_hop_corridors(hops: DataFrame, centroids: DataFrame) -> DataFrame:
    """Aggregate geo-hop alerts by origin and destination country, with the median time gap and the distance."""
    route_columns = ["first_country", "second_country"]
    hops = materialize(
        hops.select(*route_columns, "full_card", "second_amount", "time_between_ms"),
        "hops",
    )
    totals = hops.groupBy(*route_columns).agg(
        count("*").alias("alerts"),
        count_distinct("full_card").alias("cards"),
        total("second_amount").alias("second_amount_total"),
    )
    corridors = totals.join(
        lower_median(hops, route_columns, "time_between_ms", "median_gap_ms"),
        route_columns,
    )
    for country_column, endpoint in zip(route_columns, ("origin", "goal"), strict=True):
        coordinates = centroids.select(
            col("country").alias(country_column), struct("lat", "lon").alias(endpoint)
        )
        corridors = lookup(corridors, coordinates, [country_column])
    distance = distance_km("origin.lat", "origin.lon", "goal.lat", "goal.lon")
    return corridors.select(
        *totals.columns, "median_gap_ms", distance.alias("distance_km")
    )


def find_compromise_points(
    transactions: DataFrame, blocklist: DataFrame, min_cards: int = 2
) -> DataFrame:
    """Find merchants where at least `min_cards` cards were used before being blocked.

    `lift` is the ratio of a merchant's share of such cards to the share across all merchants.
    """
    valid_transactions = transactions.filter(
        all_not_null("event_time") & all_non_empty("card_number", "merchant_id")
    )
    first_uses = valid_transactions.groupBy("card_number", "merchant_id").agg(
        F.min("event_time").alias("first_use")
    )
    first_blocks = blocklist.groupBy("card_number").agg(
        ceil_ms(F.min("blocked_at")).alias("first_block")
    )
    merchant_stats = (
        lookup(first_uses, first_blocks, ["card_number"])
        .groupBy("merchant_id")
        .agg(
            count("*").alias("cards"),
            count_if(col("first_use") < col("first_block")).alias("later_blocked"),
        )
    )
    blocked_share = col("later_blocked") / col("cards")
    baseline_share = global_aggregate(
        merchant_stats, F.sum("later_blocked") / F.sum("cards")
    )
    candidates = merchant_stats.filter(col("later_blocked") >= min_cards)
    return candidates.withColumns(
        {
            "blocked_share": blocked_share,
            "lift": try_divide(blocked_share, baseline_share),
        }
    )


def with_spending_after_block(
    blocked_cards: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Add `later_transactions` and `later_amount` for spending after `blocked_at`. Expects one row per blocked card."""
    card_transactions = lookup(
        transactions,
        blocked_cards.select("card_number", "blocked_at"),
        ["card_number"],
        "inner",
    )
    post_block_spending = (
        card_transactions.filter(col("event_time") > unix_millis("blocked_at"))
        .groupBy("card_number")
        .agg(count("*").alias("later_transactions"), total().alias("later_amount"))
    )
    return blocked_cards.join(post_block_spending, "card_number", "left").fillna(
        0, post_block_spending.columns[1:]
    )
