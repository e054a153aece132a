"""Dashboard and search queries for analysts. Transactions and messages are not deduplicated."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import aggregates, dashboards, search
from tillwatch.operators.decoding import (
    published_aggregates,
    published_alerts,
    published_transactions,
)
from tillwatch.operators.enrichment import filter_scorable, with_risk
from tillwatch.sources.dataset import Dataset


def _load_scored_transactions(data: Dataset) -> DataFrame:
    return with_risk(
        filter_scorable(data.transactions(), data.blocklist()), data.risk_tables()
    )


def overview_dashboard(
    spark: SparkSession, data_dir: str, span: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count published transactions in the last `span` by minute, by risk level and by country."""
    return dashboards.overview(
        published_transactions(Dataset(spark, data_dir).topic_messages()), span
    )


def headline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics: total and blocked transactions, alerts, blocked cards and transactions per second."""
    data = Dataset(spark, data_dir)
    messages = data.topic_messages()
    return dashboards.headline_metrics(
        published_transactions(messages), published_alerts(messages), data.blocklist()
    )


def volume_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per minute over the full history, zero-filling empty minutes."""
    return dashboards.volume_per_minute(Dataset(spark, data_dir).transactions())


def risk_level_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk level distribution of transactions that pass screening."""
    return dashboards.transaction_shares(
        _load_scored_transactions(Dataset(spark, data_dir)), "risk_level"
    )


def risk_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a risk score histogram (bin width 0.1) for transactions that pass screening."""
    return dashboards.score_histogram(
        _load_scored_transactions(Dataset(spark, data_dir))
    )


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by transaction count, grouping the rest into an "Other" row."""
    return dashboards.leaders(Dataset(spark, data_dir).transactions(), "country")


def channel_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sales channel's share of transactions."""
    return dashboards.transaction_shares(
        Dataset(spark, data_dir).transactions(), "channel"
    )


def transaction_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count, distinct cards and total amount per one-degree latitude/longitude cell."""
    return dashboards.heatmap(Dataset(spark, data_dir).transactions())


def hour_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, international and declined transactions by hour of day and amount bucket."""
    data = Dataset(spark, data_dir)
    return dashboards.hour_amount_profile(data.transactions(), data.blocklist())


def daily_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the published five-minute aggregates by country and day, without reading transactions."""
    return aggregates.roll_up_countries_daily(
        published_aggregates(Dataset(spark, data_dir).topic_messages())
    )


def alert_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published alerts and distinct cards by alert type."""
    return dashboards.alerts_by_type(
        published_alerts(Dataset(spark, data_dir).topic_messages())
    )


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent transactions with their risk and status."""
    data = Dataset(spark, data_dir)
    return dashboards.latest_transactions(data.transactions(), data.lookups())


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently detected alerts."""
    return dashboards.latest_alerts(
        published_alerts(Dataset(spark, data_dir).topic_messages())
    )


def high_amount_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest transactions above 5,000, with the total match count."""
    return dashboards.largest_amounts(Dataset(spark, data_dir).transactions())


def merchant_city_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = ("market", "port")
) -> DataFrame:
    """Find transactions whose merchant name or city contains any search term as a whole word."""
    text_cols = ["merchant_name", "city"]
    return search.matching_words(
        Dataset(spark, data_dir).transactions().select("transaction_id", *text_cols),
        terms,
        text_cols,
    )


def atm_radius_search(
    spark: SparkSession, data_dir: str, radius_km: float = 50.0
) -> DataFrame:
    """Compute transaction count, distinct cards and total amount within `radius_km` of each ATM."""
    data = Dataset(spark, data_dir)
    atms = data.read("merchant_profiles").filter("category = 'ATM'")
    return search.activity_near(data.transactions(), atms, "merchant_id", radius_km)
