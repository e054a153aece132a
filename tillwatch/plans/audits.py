"""Data quality audits for payloads, card masking, lookups and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import arrivals, quality
from tillwatch.sources.dataset import Dataset
from tillwatch.storage.scratch import save, create_scratch_path


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of downstream message fields that violate their topic's schema."""
    return save(
        quality.find_schema_violations(Dataset(spark, data_dir).topic_messages()),
        create_scratch_path(spark, "violations"),
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in each topic to detect schema drift before it breaks a job."""
    data = Dataset(spark, data_dir)
    return quality.profile_fields(data.raw_messages().union(data.topic_messages()))


def unmasked_card_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmasked card numbers in payload fields other than `card_number`, the only field that is masked."""
    return quality.find_unmasked_card_numbers(Dataset(spark, data_dir).topic_messages())


def card_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both masked forms of each card and the number of distinct cards sharing each."""
    return quality.count_mask_collisions(Dataset(spark, data_dir).transactions())


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants and countries that get a default score because they are missing from the lookup tables."""
    data = Dataset(spark, data_dir)
    return quality.find_lookup_misses(data.transactions(), data.risk_tables())


def watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions that are late under a five-second event-time watermark, and the windows they miss."""
    return arrivals.find_late_rows(Dataset(spark, data_dir).transactions())
