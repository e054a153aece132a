"""Batch plans for decoding, screening and scoring historical data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, octet_length

from tillwatch.functions.columns import all_not_null
from tillwatch.functions.geo import country_or_default, is_international
from tillwatch.functions.risk import RISK_COMPONENTS
from tillwatch.operators import enrichment, screening
from tillwatch.operators.decoding import decode, value_of
from tillwatch.schemas import RAW_PAYLOAD
from tillwatch.session import run_concurrently
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.topics import FolderTopic
from tillwatch.storage.quarantine import Quarantine
from tillwatch.storage.scratch import save, create_scratch_path

log = logging.getLogger(__name__)


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON messages into a table of typed transactions, skipping and counting invalid messages."""
    observation = Observation()
    decoded_df = decode(Dataset(spark, data_dir).raw_messages(), RAW_PAYLOAD)
    observed_df = decoded_df.observe(
        observation,
        count("*").alias("messages"),
        count_if(~col("valid")).alias("skipped"),
    )
    saved_df = save(
        screening.typed_transactions(observed_df), create_scratch_path(spark, "decoded")
    )
    log.info("skipped %(skipped)d of %(messages)d messages", observation.get)
    return saved_df.drop("topic", "received_at")


def dead_letter_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw messages that fail validation for screening or detection, recording the first failure reason."""
    dataset = Dataset(spark, data_dir)
    saved_df = save(
        screening.dead_letters(dataset.raw_messages(), dataset.blocklist()),
        create_scratch_path(spark, "dead-letters"),
    )
    payload_bytes = octet_length("payload").cast("bigint").alias("payload_bytes")
    return saved_df.select(
        "partition_id", "msg_offset", "stage", "reason", "received_at", payload_bytes
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined messages using their own data, rescreen them and publish the recovered messages."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_path(spark, "dead-letters")
    quarantine = Quarantine(spark, f"{folder}/quarantine")
    quarantine.add(screening.dead_letters(dataset.raw_messages(), dataset.blocklist()))
    quarantine.replay(
        dataset.lookups(),
        *(FolderTopic(spark, f"{folder}/{name}") for name in ("enriched", "blocked")),
    )

    raw_fields = {
        name: RAW_PAYLOAD[name] for name in ("transaction_id", "amount", "event_time")
    }
    payload_schema = raw_fields | {
        "masked_card": "string",
        "enrichment": {"risk_score": "double"},
    }
    id_col, *numeric_cols = (
        value_of(field, payload_schema).alias(field) for field in raw_fields
    )
    outcomes_df = decode(
        quarantine.table.read().withColumn("payload", col("recovered")), payload_schema
    )
    outcome_cols = (
        "partition_id",
        "msg_offset",
        "reason",
        "remaining_reason",
        "outcome",
    )
    return outcomes_df.select(
        *outcome_cols,
        id_col,
        "body.masked_card",
        "body.enrichment.risk_score",
        *numeric_cols,
    )


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's risk score, risk level and six score components."""
    dataset = Dataset(spark, data_dir)
    scored_df = enrichment.with_risk(
        dataset.transactions().filter(all_not_null("amount")), dataset.risk_tables()
    )
    return scored_df.select(
        "transaction_id", *RISK_COMPONENTS, "risk_score", "risk_level"
    )


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the risk-enriched table of transactions that pass screening, and quarantine incomplete ones."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_path(spark, "backfill")
    transactions = dataset.transactions()
    lookups = dataset.lookups()
    saved_df, _ = run_concurrently(
        spark,
        lambda: save(enrichment.enriched(transactions, lookups), f"{folder}/enriched"),
        lambda: save(
            enrichment.rejected(transactions, lookups.blocklist), f"{folder}/quarantine"
        ),
    )
    return saved_df.select(
        "transaction_id",
        "masked_card",
        "amount",
        "country",
        "enrichment.risk_score",
        "enrichment.risk_level",
        "enrichment.country_risk_tier",
        "enrichment.country_risk_multiplier",
        "enrichment.region",
        "enrichment.merchant_verified",
        "enrichment.merchant_fraud_rate",
        "enrichment.merchant_risk_score",
    )


def blocked_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decline all transactions on blocked cards and save them as an audit trail."""
    dataset = Dataset(spark, data_dir)
    saved_df = save(
        enrichment.declined(dataset.transactions(), dataset.blocklist()),
        create_scratch_path(spark, "blocked"),
    )
    decision_cols = (
        "enrichment.block_reason",
        "enrichment.block_severity",
        "enrichment.decision",
    )
    return saved_df.select(
        "transaction_id",
        "masked_card",
        "amount",
        "merchant_id",
        "country",
        "event_time",
        *decision_cols,
    )


def transaction_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each transaction as approved, flagged (high risk), declined (blocked) or rejected (incomplete)."""
    dataset = Dataset(spark, data_dir)
    screened_df = enrichment.with_blocked(dataset.transactions(), dataset.blocklist())
    decisions_df = enrichment.with_decision(screened_df, dataset.risk_tables())
    return decisions_df.select("transaction_id", "masked_card", "risk", "status")


def international_by_home_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions made outside the card's home country, alongside the default flag that assumes the US."""
    dataset = Dataset(spark, data_dir)
    return enrichment.with_home_country(
        dataset.transactions(), dataset.read("card_profiles")
    ).select(
        "transaction_id",
        country_or_default().alias("country"),
        "home_country",
        "has_profile",
        "is_international",
        is_international().alias("is_international_default"),
    )
