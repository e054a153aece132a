"""Streaming deduplication of transactions and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    sha2,
    unix_millis,
)

from tillwatch.functions.cards import mask_6_4
from tillwatch.functions.columns import to_json_object
from tillwatch.functions.times import day_bucket, parse_time
from tillwatch.operators.decoding import published_alerts
from tillwatch.operators.summaries import first_per_key
from tillwatch.schemas import (
    ALERT_PAYLOAD,
    ARRIVAL_ORDER_COLUMNS,
    MESSAGE_FIELDS,
    to_ddl,
)
from tillwatch.session import cached
from tillwatch.storage.table import BatchId, Table, filter_by_keys
from tillwatch.streaming.clock import with_arrival_watermark

# Alerts that match on these fields are duplicates, regardless of when they were raised.
ALERT_DEDUP_KEYS = (
    "alert_type",
    "card_number",
    "window_start",
    "first_time",
    "second_time",
    "transaction_amount",
)


def unique_transactions(arrivals: DataFrame) -> DataFrame:
    """Deduplicate a stream. Each transaction is emitted and evicted from state once the watermark passes its arrival.

    Duplicates match on all columns, including first arrival time, so none can appear after that. An aggregation
    combines them before the shuffle, whereas streaming `dropDuplicates` would send a burst of duplicates to one task.
    """
    watermarked_df = with_arrival_watermark(arrivals).filter(
        col("transaction_id").isNotNull()
    )
    return watermarked_df.groupBy(*arrivals.columns).count().drop("count")


class AlertDeduplicator:
    """Deduplicates alerts by storing only the first message for each.

    Duplicates can arrive arbitrarily late, so the table itself serves as the deduplication state. It is partitioned
    by the alert's event date, and each micro-batch is checked only against the partitions its alerts fall in. The
    `identity` column is prefixed with the event time, which also enables file skipping within a partition.

    Card numbers are compared as received, so `identity` is a hash keyed with the secret `key`. Never change the key
    for an existing table, and store it separately: anyone who has it could brute-force a card's masked digits.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        if not key:
            raise ValueError(
                "a key is needed to keep card numbers from being recovered"
            )
        self._key = key
        arrival_fields = {name: MESSAGE_FIELDS[name] for name in ARRIVAL_ORDER_COLUMNS}
        fields = {
            **arrival_fields,
            **ALERT_PAYLOAD,
            "identity": "string",
            "period": "bigint",
        }
        self.table = Table(spark, path, ["period"], to_ddl(fields))

    def add(self, messages: DataFrame, batch: BatchId) -> None:
        """Append alerts that are not already stored. Batches must be added in arrival order."""
        event_time_ms = coalesce(
            "window_start", unix_millis(parse_time("second_time")), lit(0)
        )
        dedup_key = concat_ws(
            "-",
            event_time_ms,
            sha2(concat(lit(self._key), to_json_object(*ALERT_DEDUP_KEYS)), 256),
        )
        alerts_df = published_alerts(messages).withColumns(
            {"identity": dedup_key, "period": day_bucket(event_time_ms)}
        )
        with cached(
            first_per_key(alerts_df, ["identity"], ARRIVAL_ORDER_COLUMNS)
        ) as deduped_df:
            partitions = [
                (str(row.period),)
                for row in deduped_df.select("period").distinct().collect()
            ]
            existing_df = filter_by_keys(
                self.table.read(partitions).select("identity"),
                deduped_df.select("identity"),
            )
            new_df = deduped_df.join(existing_df, "identity", "left_anti")
            self.table.append(
                new_df.withColumn("card_number", mask_6_4("card_number")), batch
            )
