"""Batch fraud detection and windowed aggregations over historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch import rules
from tillwatch.operators import aggregates, arrivals
from tillwatch.operators.enrichment import exclude_blocked, with_risk
from tillwatch.rules import history
from tillwatch.rules.amount_anomaly import deduplicate_by_transaction
from tillwatch.schemas import ALERT_TOPIC
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.topics import to_messages
from tillwatch.storage.scratch import save, create_scratch_path


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cards used more than five times in a one-minute tumbling window."""
    return rules.VelocityRule().alerts(Dataset(spark, data_dir).events())


def geo_hop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a card's consecutive transactions in different countries less than ten minutes apart."""
    return rules.GeoHopRule().alerts(Dataset(spark, data_dir).events())


def amount_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts above both 500 and three times the card's mean, once per matching one-hour sliding window."""
    return rules.AmountAnomalyRule().alerts(Dataset(spark, data_dir).events())


def amount_anomaly_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate anomaly alerts from up to 12 overlapping windows to one per transaction."""
    return deduplicate_by_transaction(amount_anomaly_alerts(spark, data_dir))


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the alerts of all three rules into one feed of JSON messages."""
    feed = rules.alert_feed(
        Dataset(spark, data_dir).shared_events(), rules.STANDARD_RULES
    )
    return save(
        to_messages(feed, ALERT_TOPIC), create_scratch_path(spark, "alert-feed")
    ).select(
        "alert_type",
        "severity",
        "card_number",
        "recommended_action",
        col("window_end").alias("alert_ms"),
        "transaction_id",
        "amount",
        "payload",
    )


def escalating_amount_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of four or more strictly increasing amounts on a card, with gaps under an hour, ending above 500."""
    return history.detect_escalating_runs(Dataset(spark, data_dir).events())


def impossible_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive card-present transactions on a card that imply an impossible travel speed."""
    data = Dataset(spark, data_dir)
    return history.detect_impossible_travel(
        exclude_blocked(data.transactions(), data.blocklist())
    )


def category_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts above both 500 and three times the median for their merchant category."""
    return history.detect_category_outliers(Dataset(spark, data_dir).transactions())


def trailing_card_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its card's trailing five-minute transaction count and total amount."""
    activity = arrivals.with_trailing_activity(Dataset(spark, data_dir).transactions())
    return activity.select(
        "transaction_id", "event_time", "trailing_count", "trailing_amount"
    )


def country_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post-screening volume, total amount, cards and high-risk share per country and five-minute window."""
    data = Dataset(spark, data_dir)
    return aggregates.country_windows(with_risk(data.events(), data.risk_tables()))


def segment_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute volume, average amount and decline rate per country, merchant category and card type."""
    data = Dataset(spark, data_dir)
    return aggregates.segment_windows(data.transactions(), data.blocklist())
