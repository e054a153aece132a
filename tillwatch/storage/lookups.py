"""Persisted blocklist and merchant registry tables, and updates to them from detection results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    timestamp_millis,
    when,
    xxhash64,
)

from tillwatch.rules.base import BLOCK_CARD
from tillwatch.schemas import TABLE_SCHEMAS
from tillwatch.storage.files import HadoopFileSystem
from tillwatch.storage.keyed import KeyedTable

BUCKETS = 8
MIN_LABELLED = 20


def _hash_bucket(spark: SparkSession, path: str, key: str, buckets: int) -> Column:
    """Return the key's hash bucket. The bucket count is fixed at table creation; allow about one per million keys."""
    fs = HadoopFileSystem(spark, path)
    settings_path = f"{path}/settings.json"
    if not fs.exists(settings_path):
        fs.write_json(settings_path, {"buckets": buckets})
    return pmod(xxhash64(key), lit(fs.read_json(settings_path)["buckets"]))


def stored_blocklist(
    spark: SparkSession, path: str, buckets: int = BUCKETS
) -> KeyedTable:
    """Return the blocklist table: the latest entry and `writes` count per blocked card. Entries never expire."""
    return KeyedTable(
        spark,
        path,
        TABLE_SCHEMAS["card_blocklist"],
        key="card_number",
        order=["entry_id"],
        bucket=_hash_bucket(spark, path, "card_number", buckets),
        tallies={"writes": count("*")},
    )


def stored_registry(
    spark: SparkSession, path: str, buckets: int = BUCKETS
) -> KeyedTable:
    """Return the merchant registry table: the latest version and `versions` count per merchant."""
    return KeyedTable(
        spark,
        path,
        TABLE_SCHEMAS["merchant_registry"],
        key="merchant_id",
        order=["version_id"],
        bucket=_hash_bucket(spark, path, "merchant_id", buckets),
        tallies={"versions": count("*")},
    )


def block_alerted_cards(blocklist: KeyedTable, alerts: DataFrame) -> None:
    """Add cards to the blocklist as of their earliest `BLOCK_CARD` alert. Existing entries are unchanged.

    The new entries have a null `entry_id`, which distinguishes them from manually reported ones.
    """
    blocklist_df = blocklist.read()
    cards_to_block_df = (
        alerts.filter(col("recommended_action") == BLOCK_CARD)
        .groupBy(col("full_card").alias("card_number"))
        .agg(timestamp_millis(F.min("window_end")).alias("blocked_at"))
    )
    entry_defaults = {
        "reason": "FRAUD_PATTERN_DETECTED",
        "severity": "HIGH",
        "reported_by": "RULES",
        "writes": 0,
    }
    new_entries_df = cards_to_block_df.join(
        blocklist_df, "card_number", "left_anti"
    ).withColumns({name: lit(value) for name, value in entry_defaults.items()})
    blocklist.amend(
        blocklist_df.filter(lit(False)).unionByName(
            new_entries_df, allowMissingColumns=True
        )
    )


def refresh_fraud_rates(
    registry: KeyedTable, label_counts: DataFrame, min_labelled: int = MIN_LABELLED
) -> DataFrame:
    """Upsert observed fraud rates for merchants with enough labels, and return the outcome for each stored merchant."""
    before_df = registry.read()
    has_enough_labels = col("labelled") >= min_labelled
    rates_df = label_counts.filter(has_enough_labels).selectExpr(
        "merchant_id", "positives / labelled AS fraud_rate"
    )
    registry.amend(rates_df.join(before_df.drop("fraud_rate"), "merchant_id", "left"))

    old_rates_df = before_df.selectExpr(
        "merchant_id", "fraud_rate AS old_fraud_rate", "true AS was_listed"
    )
    after_df = (
        registry.read()
        .join(old_rates_df, "merchant_id", "left")
        .join(label_counts, "merchant_id", "left")
    )
    outcome = (
        when(~has_enough_labels, "KEPT")
        .when(col("was_listed"), "UPDATED")
        .otherwise("INSERTED")
    )
    return after_df.fillna(0, ["labelled", "positives"]).select(
        "merchant_id",
        "labelled",
        "positives",
        "old_fraud_rate",
        "fraud_rate",
        outcome.alias("outcome"),
    )
