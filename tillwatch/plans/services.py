"""Plans that run the long-running services to completion over stored messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, when

from tillwatch.operators.decoding import (
    decode,
    filter_topics,
    published_aggregates,
    published_alerts,
    value_of,
)
from tillwatch.operators.metrics import RECORD_COUNTERS, find_firing_periods
from tillwatch.operators.screening import BLOCKED, DEAD, ENRICHED
from tillwatch.schemas import (
    BLOCKED_TOPIC,
    ENRICHED_TOPIC,
    ENRICHMENT_FIELDS,
    POSITION_COLUMNS,
)
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.topics import FolderTopic, get_partition_ids
from tillwatch.storage.documents import ALERT_INDEX, DocumentStore
from tillwatch.storage.scratch import materialize, create_scratch_path
from tillwatch.streaming.clock import PartitionClock
from tillwatch.streaming.detection import DetectionService
from tillwatch.streaming.enrichment import EnrichmentService, open_dead_letter_log
from tillwatch.streaming.health import HealthRecorder
from tillwatch.streaming.job import Stage, StreamJob
from tillwatch.streaming.replay import Replay
from tillwatch.streaming.system import FraudSystem
from tillwatch.streaming.timing import (
    CheckTimer,
    ReleaseTimer,
    summarize_publish_latency,
)

log = logging.getLogger(__name__)

# Measure several micro-batches, since the first one includes code compilation overhead.
_TIMED_BATCHES = 4


def _build_enrichment_service(
    dataset: Dataset,
    raw_stream: DataFrame,
    folder: str,
    timer: CheckTimer | None = None,
) -> EnrichmentService:
    enriched_topic, blocked_topic = (
        FolderTopic(dataset.spark, f"{folder}/{name}")
        for name in ("enriched", "blocked")
    )
    return EnrichmentService(
        raw_stream,
        dataset.lookups,
        enriched_topic,
        blocked_topic,
        open_dead_letter_log(dataset.spark, f"{folder}/dead"),
        timer,
    )


def _load_enriched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_topics(Dataset(spark, data_dir).topic_messages(), ENRICHED_TOPIC)


def _build_detection_service(replay: Replay) -> DetectionService:
    """Build a detection service whose watermark waits for every partition in the replay."""
    alerts_topic, aggregates_topic = (
        FolderTopic(replay.log.spark, f"{replay.folder}/{name}")
        for name in ("alerts", "aggregates")
    )
    watermark = PartitionClock(get_partition_ids(replay.log.read()), max_lag_ms=None)
    return DetectionService(
        replay.stream(), alerts_topic, aggregates_topic, replay.folder, clock=watermark
    )


def enrichment_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen and score the raw topic as a stream, and return each message's route and enrichment fields."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_path(spark, "enrichment")
    service = _build_enrichment_service(dataset, dataset.stream("raw_messages"), folder)
    StreamJob(f"{folder}/checkpoints", service.tiers()).drain()

    field_names = (
        "block_reason",
        "block_severity",
        "risk_score",
        "risk_level",
        "country_risk_tier",
    )
    enrichment_schema = {name: ENRICHMENT_FIELDS[name] for name in field_names}
    payload_schema = {
        "transaction_id": "string",
        "masked_card": "string",
        "enrichment": enrichment_schema,
    }
    published_df = decode(
        service.enriched.read().union(service.blocked.read()), payload_schema
    ).select(
        "partition_id",
        "msg_offset",
        when(col("topic") == BLOCKED_TOPIC, BLOCKED).otherwise(ENRICHED).alias("route"),
        value_of("transaction_id", payload_schema).alias("transaction_id"),
        "body.masked_card",
        "body.enrichment.*",
    )
    dead_letters_df = service.dead.read().select(
        "partition_id", "msg_offset", lit(DEAD).alias("route")
    )
    return published_df.unionByName(dead_letters_df, allowMissingColumns=True)


def lookup_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the raw topic as a stream and measure blocklist lookup latency per micro-batch against a 5 ms target."""
    dataset = Dataset(spark, data_dir)
    replay = Replay(dataset.raw_messages(), _TIMED_BATCHES)
    timer = CheckTimer(spark, f"{replay.folder}/timings")
    replay.play(
        _build_enrichment_service(
            dataset, replay.stream(), replay.folder, timer
        ).tiers()
    )
    return timer.report()


def fraud_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three rules and the country aggregation on the enriched stream, and return all published records."""
    replay = Replay(_load_enriched_messages(spark, data_dir))
    service = _build_detection_service(replay)
    replay.play(service.tiers())

    alerts_df = published_alerts(service.alerts.read()).selectExpr(
        "alert_type AS kind",
        "card_number AS subject",
        "window_start AS start_ms",
        "window_end AS end_ms",
        "coalesce(transaction_count, transactions_in_window, 2) AS transactions",
        "coalesce(total_amount, transaction_amount, second_amount) AS amount",
        "severity",
    )
    aggregates_df = published_aggregates(service.aggregates.read()).selectExpr(
        "aggregation_type AS kind",
        "country AS subject",
        "window_start AS start_ms",
        "window_end AS end_ms",
        "transaction_count AS transactions",
        "total_amount AS amount",
        "high_risk_count",
    )
    return alerts_df.unionByName(aggregates_df, allowMissingColumns=True)


def prompt_alert_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection, publishing each alert as soon as it is final across all partitions, and return its latency."""
    enriched_df = _load_enriched_messages(spark, data_dir)
    replay = Replay(enriched_df, _TIMED_BATCHES)
    service = _build_detection_service(replay)
    timer = ReleaseTimer(spark, f"{replay.folder}/timings", service.clock.partitions)
    service.live.listeners.append(timer)
    replay.play(service.tiers())
    latency_df = materialize(timer.waits(service.alerts, enriched_df), "waits")
    for rule_stats in summarize_publish_latency(latency_df).collect():
        log.info(
            "%s was published after %d ms in the median and %d ms at most, %.2f of it in two seconds",
            *rule_stats,
        )
    return latency_df


def job_health_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection with health monitoring, and return each metric's range and the final record counts."""
    replay = Replay(_load_enriched_messages(spark, data_dir))
    recorder = HealthRecorder(spark, f"{replay.folder}/health")
    replay.play(_build_detection_service(replay).tiers(), recorder)
    samples = recorder.samples()
    for rule, firing_count in (
        find_firing_periods(samples).groupBy("rule").count().collect()
    ):
        log.warning("the health rule %s fired %d times", rule, firing_count)
    return samples.groupBy("metric").agg(
        count("*").alias("samples"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
        when(
            col("metric").isin(*RECORD_COUNTERS), max_by("reading", "ts").cast("bigint")
        ).alias("total"),
    )


def index_shipper(
    spark: SparkSession, data_dir: str, work_folder: str | None = None
) -> DataFrame:
    """Stream the four downstream topics into the document store and return each message's indexing status.

    Rerunning with the same `work_folder` resumes from the checkpoint, processing only new files.
    """
    folder = work_folder or create_scratch_path(spark, "shipper")
    store = DocumentStore(spark, f"{folder}/store")
    messages = Dataset(spark, data_dir).stream("topic_messages")
    StreamJob(
        f"{folder}/checkpoints",
        [[Stage("indexing", messages, store.index_micro_batch)]],
    ).drain()

    superseded_df = store.alerts.history().join(
        store.alerts.read(), list(POSITION_COLUMNS), "left_anti"
    )
    output_cols = (
        *POSITION_COLUMNS,
        "status",
        "doc_time",
        "index_name",
        "document_id",
        "card_number",
    )
    stored_df = store.view("*").withColumn("status", lit("STORED")).select(*output_cols)
    overwritten_df = superseded_df.withColumns(
        {"status": lit("OVERWRITTEN"), "index_name": lit(ALERT_INDEX)}
    )
    rejected_df = store.quarantine.read().select(
        *POSITION_COLUMNS, lit("REJECTED").alias("status")
    )
    return stored_df.union(overwritten_df.select(*output_cols)).unionByName(
        rejected_df, allowMissingColumns=True
    )


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run raw messages through screening, detection and indexing, and count stored records by type and day."""
    dataset = Dataset(spark, data_dir)
    replay = Replay(dataset.raw_messages())
    system = FraudSystem(replay.stream(), dataset.lookups, replay.folder)
    replay.play(system.tiers())
    return system.reconciliation()
