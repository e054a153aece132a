"""Standalone streaming queries, each run to completion over historical data.

Queries with event-time windows drop rows as late if they arrive more than five seconds after their event time.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.cards import mask_4_4
from tillwatch.operators.aggregates import country_windows, status_windows
from tillwatch.operators.decoding import filter_topics, published_transactions
from tillwatch.operators.enrichment import (
    EVENT_COLUMNS,
    LOOKUPS_AT_ARRIVAL,
    lookups_at_arrival,
    exclude_blocked,
    with_risk,
)
from tillwatch.rules import AmountAnomalyRule, GeoHopRule, Rule, VelocityRule
from tillwatch.schemas import ALERT_TOPIC, BLOCKED_TOPIC, ENRICHED_TOPIC, to_ddl
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.topics import get_partition_ids
from tillwatch.storage.scratch import create_scratch_path
from tillwatch.storage.table import BatchId, Table
from tillwatch.streaming.clock import on_time_events, with_arrival_watermark
from tillwatch.streaming.counters import CardCounters
from tillwatch.streaming.dedup import AlertDeduplicator, unique_transactions
from tillwatch.streaming.detection import StreamingRule
from tillwatch.streaming.follow_up import spending_after_alerts
from tillwatch.streaming.job import Stage, StreamJob
from tillwatch.streaming.partition_windows import PartitionWindows, timed_messages
from tillwatch.streaming.replay import Replay, run_replay


def _unblocked_transactions(dataset: Dataset, columns: Sequence[str]) -> DataFrame:
    """Select the rule input columns and exclude transactions on blocked cards, as screening would."""
    return exclude_blocked(
        dataset.transactions().select("received_at", *EVENT_COLUMNS, *columns),
        dataset.blocklist(),
    )


def _replay_events(
    dataset: Dataset, columns: Sequence[str], query: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replay transactions through `query`, excluding late, incomplete and blocked ones."""
    return run_replay(
        _unblocked_transactions(dataset, columns),
        lambda stream: query(on_time_events(stream)),
    )


def _replay_rule(
    dataset: Dataset, rule: Rule, input_cols: Sequence[str], output_cols: Sequence[str]
) -> DataFrame:
    """Replay transactions through `rule` and return the `output_cols` of the resulting alerts."""
    replay = Replay(_unblocked_transactions(dataset, input_cols))
    streaming_rule = StreamingRule(replay.stream(), rule, replay.folder, output_cols)
    replay.play(streaming_rule.tiers())
    return streaming_rule.alerts.read()


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit velocity alerts from the stream as each one-minute window closes."""
    alerts = _replay_events(
        Dataset(spark, data_dir), ["merchant_id"], VelocityRule().alerts
    )
    return alerts.drop("window_seconds", "threshold")


def stream_geo_hop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit geo-hop alerts from the stream after ordering each card's events by event time."""
    id_cols = ("second_transaction_id", "first_transaction_id")
    alert_cols = (
        "alert_type",
        "severity",
        "card_number",
        "first_country",
        "second_country",
        "time_between_ms",
    )
    input_cols = ("transaction_id", "city", "txn_timestamp")
    output_cols = (*id_cols, *alert_cols, "recommended_action")
    return _replay_rule(Dataset(spark, data_dir), GeoHopRule(), input_cols, output_cols)


def stream_amount_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit amount-anomaly alerts from the stream as each one-hour sliding window closes."""
    excluded_cols = ("threshold_factor", "merchant", "country", "recommended_action")
    output_cols = [
        name for name in AmountAnomalyRule.fields if name not in excluded_cols
    ]
    return _replay_rule(
        Dataset(spark, data_dir),
        AmountAnomalyRule(),
        ("transaction_id", "merchant_name"),
        output_cols,
    )


def stream_country_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream by country in five-minute windows, with exact distinct card counts."""
    dataset = Dataset(spark, data_dir)
    risk_input_cols = ["merchant_id", "channel", "txn_timestamp"]
    return _replay_events(
        dataset,
        risk_input_cols,
        lambda events: country_windows(with_risk(events, dataset.risk_tables())),
    )


def stream_post_alert_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's spend in the ten minutes after a streaming velocity alert."""
    return _replay_events(
        Dataset(spark, data_dir), ["merchant_id"], spending_after_alerts
    )


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approved, suspicious and blocked counts and lookup latency in five-minute windows sliding every minute."""
    messages = filter_topics(
        Dataset(spark, data_dir).topic_messages(), ENRICHED_TOPIC, BLOCKED_TOPIC
    )
    return run_replay(
        messages,
        lambda stream: status_windows(
            published_transactions(with_arrival_watermark(stream))
        ),
    )


def stream_partition_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close one-minute windows on the minimum watermark across partitions, and count accepted and dropped messages."""
    messages = filter_topics(Dataset(spark, data_dir).topic_messages(), ENRICHED_TOPIC)
    replay = Replay(messages)
    partitions = get_partition_ids(timed_messages(messages).filter("skipped IS NULL"))
    windows = PartitionWindows(replay.stream(), replay.folder, partitions)
    replay.play(windows.tiers())
    return windows.report()


def stream_card_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per card, using counters with a five-minute TTL and a two-minute idle timeout."""
    replay = Replay(
        Dataset(spark, data_dir)
        .transactions()
        .select("transaction_id", "card_number", "received_at")
    )
    counters = CardCounters(replay.stream(), replay.folder)
    replay.play(counters.tiers())
    return counters.expired()


def stream_transaction_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered transactions in the stream."""
    transactions = Dataset(spark, data_dir).transactions()
    masked_card = mask_4_4("card_number").alias("masked_card")
    return run_replay(
        transactions.select(
            "transaction_id",
            masked_card,
            "amount",
            "merchant_id",
            "event_time",
            "received_at",
        ),
        unique_transactions,
    )


def stream_alert_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered and re-raised alerts. Distinct alerts from the same millisecond are all retained."""
    replay = Replay(
        filter_topics(Dataset(spark, data_dir).topic_messages(), ALERT_TOPIC)
    )
    deduplicator = AlertDeduplicator(
        spark, f"{replay.folder}/alerts", key=secrets.token_hex()
    )
    replay.play([[Stage("alerts", replay.stream(), deduplicator.add)]])
    alert_cols = (
        "alert_type",
        "severity",
        "card_number",
        "window_start",
        "second_time",
        "detected_at",
    )
    return deduplicator.table.read().select("partition_id", "msg_offset", *alert_cols)


def stream_live_lookups(
    spark: SparkSession, data_dir: str, work_folder: str | None = None
) -> DataFrame:
    """Run point-in-time lookups against the changing blocklist and merchant registry, as of each row's arrival time.

    Rerunning with the same `work_folder` resumes from the checkpoint, processing only new files.
    """
    dataset = Dataset(spark, data_dir)
    folder = work_folder or create_scratch_path(spark, "live-lookups")
    output_table = Table(spark, f"{folder}/checked", [], to_ddl(LOOKUPS_AT_ARRIVAL))

    def process_batch(transactions: DataFrame, batch_id: BatchId) -> None:
        output_table.append(
            lookups_at_arrival(
                transactions, dataset.blocklist(), dataset.merchant_registry()
            ),
            batch_id,
        )

    StreamJob(
        f"{folder}/checkpoints",
        [[Stage("lookups", dataset.stream("card_transactions"), process_batch)]],
    ).drain()
    return output_table.read()
