"""Load, backfill and retention plans for stored tables. Each reads its table back and returns the rows or counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    octet_length,
    percentile_approx,
    unix_date,
    when,
)

from tillwatch.functions.cards import mask_6_4
from tillwatch.functions.times import (
    ALLOWED_LATENESS_MS,
    is_late,
    purchase_time,
    utc_date,
)
from tillwatch.operators.aggregates import recompute_late_country_totals, country_totals
from tillwatch.operators.decoding import filter_topics
from tillwatch.operators.investigation import with_spending_after_block
from tillwatch.operators.tuning import merchant_label_counts
from tillwatch.rules import GeoHopRule, VelocityRule, all_alerts
from tillwatch.schemas import (
    ALERT_TOPIC,
    BLOCKED_TOPIC,
    ENRICHED_TOPIC,
    POSITION_COLUMNS,
)
from tillwatch.sources.dataset import Dataset
from tillwatch.storage import lookups
from tillwatch.storage.documents import VIEWS, DocumentStore
from tillwatch.storage.profiles import CardProfiles
from tillwatch.storage.scratch import materialize, create_scratch_path
from tillwatch.storage.table import Table
from tillwatch.storage.upkeep import Lifecycle, MessageArchive, get_latest_arrival


def _split_into_loads(df: DataFrame, time_column: str) -> list[DataFrame]:
    """Split `df` into two consecutive batches at a UTC day boundary."""
    day = unix_date(utc_date(time_column))
    in_first_batch = coalesce(
        day <= df.agg(percentile_approx(day, 0.5, 100)).first()[0], lit(True)
    )
    return [df.filter(in_first_batch), df.filter(~in_first_batch)]


def blocklist_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert blocklist entries into a table of blocked cards; each card's latest entry replaces the entire row."""
    table = lookups.stored_blocklist(spark, create_scratch_path(spark, "blocklist"))
    for batch in _split_into_loads(Dataset(spark, data_dir).blocklist(), "blocked_at"):
        table.upsert(batch)
    return table.read()


def merchant_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert merchant updates into the registry; each merchant's latest version replaces the entire row."""
    table = lookups.stored_registry(spark, create_scratch_path(spark, "registry"))
    for batch in _split_into_loads(
        Dataset(spark, data_dir).merchant_registry(), "updated_at"
    ):
        table.upsert(batch)
    return table.read()


def auto_block_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge cards with blocking alerts into a blocklist copy; report the spending each block would have prevented."""
    dataset = Dataset(spark, data_dir)
    table = lookups.stored_blocklist(spark, create_scratch_path(spark, "blocklist"))
    table.upsert(dataset.blocklist())
    lookups.block_alerted_cards(
        table, all_alerts(dataset.events(), [VelocityRule(), GeoHopRule()])
    )
    origin = (
        when(col("entry_id").isNull(), "ADDED").otherwise("EXISTING").alias("origin")
    )
    blocked_cards = table.read().select(
        "card_number", origin, "reason", "severity", "blocked_at"
    )
    return with_spending_after_block(blocked_cards, dataset.transactions())


def merchant_fraud_rate_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute merchant fraud rates from labelled transactions and merge them into a copy of the registry."""
    dataset = Dataset(spark, data_dir)
    table = lookups.stored_registry(spark, create_scratch_path(spark, "registry"))
    table.upsert(dataset.merchant_registry())
    return lookups.refresh_fraud_rates(
        table, materialize(merchant_label_counts(dataset.transactions()), "labels")
    )


def card_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each card's spending baseline and usual country from daily loads, and fill in missing home countries."""
    dataset = Dataset(spark, data_dir)
    profiles = CardProfiles(spark, create_scratch_path(spark, "card-profiles"))
    for batch in _split_into_loads(dataset.transactions(), "received_at"):
        profiles.load_days(batch)
    profiles.load_homes(dataset.read("card_profiles"))
    return profiles.read()


def transaction_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index enriched and blocked messages with a masked card, parsed timestamp, geo point and dashboard fields."""
    store = DocumentStore(spark, create_scratch_path(spark, "documents"))
    store.index(
        filter_topics(
            Dataset(spark, data_dir).topic_messages(), ENRICHED_TOPIC, BLOCKED_TOPIC
        )
    )
    return store.view(VIEWS["transactions"]).select(
        *POSITION_COLUMNS,
        "transaction_id",
        "card_number",
        "amount",
        "enrichment.risk_level",
        "enrichment.blocked",
        "doc_time",
        "hour_of_day",
        col("location.lat").alias("location_lat"),
        col("location.lon").alias("location_lon"),
        "is_international",
        "amount_bucket",
    )


def alert_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert alerts by document ID; `cards` > 1 marks ID collisions where different cards overwrote each other."""
    store = DocumentStore(spark, create_scratch_path(spark, "documents"))
    for batch in _split_into_loads(
        filter_topics(Dataset(spark, data_dir).topic_messages(), ALERT_TOPIC),
        "received_at",
    ):
        store.index(batch)
    alert_columns = (
        "alert_type",
        "detected_at",
        "severity",
        "recommended_action",
        "card_number",
    )
    return store.alerts.read().select(
        "document_id", *alert_columns, "alert_status", "investigated", "writes", "cards"
    )


def index_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the document store, register the analyst views, and count the documents in each view."""
    store = DocumentStore(spark, create_scratch_path(spark, "documents"))
    store.index(Dataset(spark, data_dir).topic_messages())
    store.register_views()
    return store.document_counts()


def late_rows_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five-minute country totals without late events, as the streaming job does, then backfill those events."""
    events = Dataset(spark, data_dir).events()
    table = Table(spark, create_scratch_path(spark, "country-totals"), ["day"])
    table.append(country_totals(events.filter(~is_late(ALLOWED_LATENESS_MS))))
    table.merge(recompute_late_country_totals(events), ["country", "window_start"])
    late_count = col("late_rows")
    outcome = (
        when(late_count == 0, "UNCHANGED")
        .when(late_count == col("transaction_count"), "INSERTED")
        .otherwise("UPDATED")
    )
    return table.read().drop("day").withColumn("outcome", outcome)


def index_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transactions partitioned by day, then compact partitions at 7 days old and delete them at 30."""
    transactions = Dataset(spark, data_dir).transactions()
    lifecycle = Lifecycle()
    table = Table(spark, create_scratch_path(spark, "transactions"), ["day"])
    table.append(
        transactions.withColumns(
            {"card_number": mask_6_4("card_number"), "day": utc_date(purchase_time())}
        )
    )

    def count_rows_by_day(count_column: str) -> DataFrame:
        return table.read().groupBy("day").agg(count("*").alias(count_column))

    counts_before = materialize(count_rows_by_day("rows_before"), "days")
    today = get_latest_arrival(transactions).date()
    lifecycle.apply(table, today)
    age_days = datediff(lit(today.isoformat()), "day")
    daily_counts = counts_before.join(
        count_rows_by_day("rows_after"), "day", "left"
    ).fillna(0)
    return daily_counts.select(
        "day",
        age_days.alias("age_days"),
        lifecycle.phase(age_days).alias("phase"),
        "rows_before",
        "rows_after",
    )


def topic_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all messages, apply each topic's retention period, and report expired and retained messages."""
    dataset = Dataset(spark, data_dir)
    messages = dataset.raw_messages().union(dataset.topic_messages())
    archive = MessageArchive(spark, create_scratch_path(spark, "archive"))
    archive.append(messages)
    archive.expire(get_latest_arrival(messages))

    partition_keys = ["topic", "partition_id"]
    retained_stats = (
        archive.read()
        .groupBy(*partition_keys)
        .agg(
            count("*").alias("kept"),
            F.min("msg_offset").alias("first_kept_offset"),
            F.max("msg_offset").alias("last_kept_offset"),
            F.sum(octet_length("payload")).alias("kept_bytes"),
        )
    )
    partition_stats = (
        messages.groupBy(*partition_keys)
        .count()
        .join(retained_stats, partition_keys, "left")
        .fillna(0, ["kept", "kept_bytes"])
    )
    return partition_stats.select(
        *partition_keys,
        (col("count") - col("kept")).alias("expired"),
        *retained_stats.columns[2:],
    )
