"""Metrics for the analyst dashboards."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    lit,
    sequence,
    timestamp_micros,
    timestamp_millis,
    try_divide,
    unix_micros,
    unix_millis,
    when,
)

from tillwatch.functions.cards import mask_6_4
from tillwatch.functions.columns import all_not_null
from tillwatch.functions.geo import is_international, has_valid_coordinates
from tillwatch.functions.money import amount_bucket
from tillwatch.functions.risk import POINTS_PER_UNIT, risk_points
from tillwatch.functions.times import (
    DAY_MS,
    MINUTE_MS,
    floor_to,
    minute_label,
    purchase_time,
    seconds_between,
    utc_date,
    utc_hour,
)
from tillwatch.operators.enrichment import (
    Lookups,
    processed,
    with_blocked,
    with_decision,
)
from tillwatch.operators.summaries import (
    activity_aggregates,
    count_by,
    global_aggregate,
    top_rows,
)
from tillwatch.schemas import BLOCKED_TOPIC
from tillwatch.storage.scratch import materialize

_OVERVIEW_COLUMNS = ("enrichment.risk_level", "country")


def overview(
    published_df: DataFrame, lookback: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count published transactions by minute, risk level and country over the `lookback` up to the latest arrival."""
    documents = published_df.select(
        purchase_time("timestamp").alias("doc_time"), *_OVERVIEW_COLUMNS, "received_at"
    )
    documents = materialize(documents, "overview")
    latest_arrival = documents.agg(unix_micros(F.max("received_at"))).first()[0]
    return _aggregate_panels(
        documents, lookback, timestamp_micros(lit(latest_arrival).cast("bigint"))
    )


def stored_overview(
    documents: DataFrame, now: datetime, lookback: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Compute `overview` as of `now` from the document store, with partition pruning on `day` and no decoding."""
    pruned_df = documents.filter(
        col("day").between(utc_date(lit(now - lookback)), utc_date(lit(now)))
    )
    return _aggregate_panels(
        pruned_df.select("doc_time", *_OVERVIEW_COLUMNS), lookback, lit(now)
    )


def _aggregate_panels(
    documents: DataFrame, lookback: timedelta, end_time: Column
) -> DataFrame:
    recent_df = documents.filter(
        col("doc_time").between(end_time - lit(lookback), end_time)
    )
    panels_df = recent_df.withColumn("volume", minute_label("doc_time")).unpivot(
        [], ["volume", "risk_level", "country"], "panel", "bucket"
    )
    return (
        panels_df.filter(all_not_null("bucket"))
        .groupBy("panel", "bucket")
        .agg(count("*").alias("documents"))
    )


def volume_per_minute(transactions: DataFrame) -> DataFrame:
    """Count transactions per minute for each UTC day with data, filling empty minutes with zero."""
    minute = floor_to(unix_millis(purchase_time()), MINUTE_MS).alias("minute")
    counts_df = materialize(count_by(transactions, minute), "minutes")
    days_df = counts_df.select(floor_to("minute", DAY_MS).alias("day")).distinct()
    minutes_df = days_df.select(
        explode(sequence("day", col("day") + DAY_MS - 1, lit(MINUTE_MS))).alias(
            "minute"
        )
    )
    return minutes_df.join(counts_df, "minute", "left").select(
        timestamp_millis("minute").alias("minute_start"),
        coalesce("transactions", lit(0)).alias("transactions"),
    )


def transaction_shares(df: DataFrame, key: str) -> DataFrame:
    """Return the transaction count and percentage of the total for each value of `key`, excluding null keys."""
    counts_df = count_by(df.filter(all_not_null(key)), key)
    return counts_df.withColumn(
        "share_pct",
        col("transactions")
        * 100.0
        / global_aggregate(counts_df, F.sum("transactions")),
    )


def leaders(df: DataFrame, key: str, top_n: int = 5) -> DataFrame:
    """Return ranked `transaction_shares` for the `top_n` most frequent values, grouping the rest as `Other`."""
    counts_df = count_by(df.filter(all_not_null(key)), key)
    ranked_df = top_rows(counts_df, [desc("transactions"), asc(key)], top_n).select(
        key, "position"
    )
    grouped_df = (
        counts_df.join(broadcast(ranked_df), key, "left")
        .groupBy(
            coalesce("position", lit(top_n + 1)).alias("position"),
            when(all_not_null("position"), col(key)).otherwise("Other").alias(key),
        )
        .agg(F.sum("transactions").alias("transactions"))
    )
    total_transactions = F.sum("transactions").over(Window.partitionBy())
    return grouped_df.withColumn(
        "share_pct", col("transactions") * 100.0 / total_transactions
    )


def score_histogram(scored_df: DataFrame, buckets_per_unit: int = 10) -> DataFrame:
    """Count transactions per risk score bucket. Each bucket includes its lower bound."""
    bucket = floor(risk_points() * buckets_per_unit / POINTS_PER_UNIT).cast("int")
    return scored_df.groupBy(bucket.alias("bucket")).agg(
        count("*").alias("transactions"),
        F.min("risk_score").alias("min_score"),
        F.max("risk_score").alias("max_score"),
    )


def heatmap(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions, cards and spending per one-degree grid cell, keyed by its south-west corner."""
    group_cols = [
        floor("latitude").cast("int").alias("cell_lat"),
        floor("longitude").cast("int").alias("cell_lon"),
    ]
    return (
        transactions.filter(has_valid_coordinates())
        .groupBy(*group_cols)
        .agg(*activity_aggregates())
    )


def hour_amount_profile(transactions: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Count total, international and declined transactions by UTC hour and amount bucket."""
    group_cols = [
        utc_hour(purchase_time()).alias("hour_of_day"),
        amount_bucket().alias("amount_bucket"),
    ]
    return (
        with_blocked(transactions, blocklist)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("transactions"),
            count_if(is_international()).alias("international"),
            count_if("blocked").alias("declined"),
        )
    )


def headline_metrics(
    published_df: DataFrame, alerts: DataFrame, blocklist: DataFrame
) -> DataFrame:
    """Return one row with total and blocked transactions, alerts, blocked cards and the arrival rate per second."""
    elapsed_seconds = seconds_between(F.min("received_at"), F.max("received_at"))
    traffic_df = published_df.agg(
        count("*").alias("transactions"),
        count_if(col("topic") == BLOCKED_TOPIC).alias("blocked"),
        try_divide(count("*"), elapsed_seconds).alias("transactions_per_second"),
    )
    return traffic_df.select(
        "transactions",
        "blocked",
        global_aggregate(alerts, count("*")).alias("alerts"),
        global_aggregate(blocklist, count_distinct("card_number")).alias(
            "blocked_cards"
        ),
        "transactions_per_second",
    )


def alerts_by_type(alerts: DataFrame) -> DataFrame:
    """Return total and critical counts, distinct card numbers as published, and latest detection time by alert type."""
    return alerts.groupBy("alert_type").agg(
        count("*").alias("alerts"),
        count_if(col("severity") == "CRITICAL").alias("critical"),
        count_distinct("card_number").alias("cards"),
        F.max("detected_at").alias("last_detected_at"),
    )


def latest_transactions(
    transactions: DataFrame, lookups: Lookups, limit: int = 50
) -> DataFrame:
    """Return the `limit` most recently received transactions that were not rejected, with their risk and status."""
    display_cols = (
        "transaction_id",
        "received_at",
        "masked_card",
        "amount",
        "merchant_name",
        "country",
        "channel",
    )
    newest_first = [desc("received_at"), asc("transaction_id")]
    latest_df = top_rows(
        processed(transactions, lookups.blocklist), newest_first, limit
    )
    return with_decision(latest_df, lookups.risk).select(
        "position", *display_cols, "risk", "status"
    )


def latest_alerts(alerts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the `limit` most recently detected published alerts."""
    latest_df = top_rows(
        alerts, [desc("detected_at"), asc("partition_id"), asc("msg_offset")], limit
    )
    return latest_df.select(
        "position",
        "alert_type",
        "severity",
        _masked_card_number(),
        "detected_at",
        "recommended_action",
    )


def largest_amounts(
    transactions: DataFrame, threshold: float = 5000.0, limit: int = 5
) -> DataFrame:
    """Return the `limit` largest transactions above `threshold`, with the total match count as `total_hits`."""
    matches_df = transactions.filter(col("amount") > threshold)
    display_df = matches_df.select(
        "transaction_id", _masked_card_number(), "amount", "merchant_name", "country"
    )
    largest_df = top_rows(display_df, [desc("amount"), asc("transaction_id")], limit)
    return largest_df.withColumn("total_hits", global_aggregate(matches_df, count("*")))


def _masked_card_number() -> Column:
    return mask_6_4("card_number").alias("card_number")
