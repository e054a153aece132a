"""The pipeline's final sink: a searchable store of transactions, alerts and aggregates, with views across them."""

from __future__ import annotations

import re
from contextlib import ExitStack
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnotnull,
    lit,
    min_by,
    struct,
    translate,
    when,
)

from tillwatch.functions.times import day_bucket, purchase_time, utc_date
from tillwatch.operators import documents
from tillwatch.operators.decoding import decode, has_alert_identity, filter_topics
from tillwatch.schemas import (
    AGGREGATE_TOPIC,
    ALERT_TOPIC,
    BLOCKED_TOPIC,
    ENRICHED_TOPIC,
    PAYLOAD_SCHEMAS,
    POSITION_COLUMNS,
    to_ddl,
)
from tillwatch.session import cached, run_concurrently
from tillwatch.storage.keyed import KeyedTable
from tillwatch.storage.table import BatchId, Table
from tillwatch.storage.upkeep import Lifecycle

# Each partition of a daily table is an index, named with this prefix and the date. All alerts share one index.
INDEX_PREFIXES = {
    ENRICHED_TOPIC: "transactions-",
    BLOCKED_TOPIC: "transactions-blocked-",
    AGGREGATE_TOPIC: "transaction-aggregations-",
}
ALERT_INDEX = "fraud-alerts"

# Maps each analyst-facing view to its index name pattern.
VIEWS = {
    "transactions": "transactions-*",
    "blocked_transactions": "transactions-blocked-*",
    "fraud_alerts": "fraud-alerts*",
    "transaction_aggregations": "transaction-aggregations-*",
}


class DocumentStore:
    """Manages three daily tables, an alert table and a quarantine table under `path`. All card numbers are masked.

    With `keep_all_alerts`, alerts never overwrite each other; see `documents.alert_documents`.
    """

    def __init__(self, spark: SparkSession, path: str, keep_all_alerts: bool = False):
        self.spark = spark
        self._keep_all_alerts = keep_all_alerts
        self.daily = {
            ENRICHED_TOPIC: Table(
                spark,
                f"{path}/enriched",
                ["day"],
                to_ddl(documents.TRANSACTION_DOCUMENT),
            ),
            BLOCKED_TOPIC: Table(
                spark,
                f"{path}/blocked",
                ["day"],
                to_ddl(documents.TRANSACTION_DOCUMENT),
            ),
            AGGREGATE_TOPIC: Table(
                spark,
                f"{path}/aggregates",
                ["day"],
                to_ddl(documents.AGGREGATE_DOCUMENT),
            ),
        }
        self.quarantine = Table(
            spark, f"{path}/quarantine", ["reason"], to_ddl(documents.REJECTED_MESSAGE)
        )
        # IDs start with the detection time, so bucketing by ID range lets streaming upserts skip old alerts.
        self.alerts = KeyedTable(
            spark,
            f"{path}/alerts",
            documents.ALERT_DOCUMENT,
            key="document_id",
            order=["doc_time", "partition_id", "msg_offset"],
            bucket=day_bucket("detected_at"),
            tallies={"writes": count("*"), "cards": count_distinct("card_number")},
        )
        self._shapes = {
            ENRICHED_TOPIC: documents.transaction_documents,
            BLOCKED_TOPIC: documents.transaction_documents,
            AGGREGATE_TOPIC: documents.aggregate_documents,
            ALERT_TOPIC: partial(documents.alert_documents, keep_all=keep_all_alerts),
        }

    def index(self, messages: DataFrame, batch_id: BatchId | None = None) -> None:
        """Write each message to its topic's table or to the quarantine table. Idempotent for a given `batch_id`.

        Each topic is decoded once and reused for both writes.
        """
        unknown_topic_reason = when(
            ~col("topic").isin(*PAYLOAD_SCHEMAS), "UNKNOWN_TOPIC"
        )
        rejected_dfs = [documents.rejected_messages(messages, unknown_topic_reason)]
        write_actions = []
        with ExitStack() as stack:
            for (topic,) in (
                filter_topics(messages, *PAYLOAD_SCHEMAS)
                .select("topic")
                .distinct()
                .collect()
            ):
                validated_df = stack.enter_context(
                    cached(self._judged(filter_topics(messages, topic), topic))
                )
                rejected_dfs.append(
                    documents.rejected_messages(validated_df, col("objection"))
                )
                write_actions.append(
                    partial(
                        self._store,
                        topic,
                        validated_df.filter("objection IS NULL"),
                        batch_id,
                    )
                )
            run_concurrently(self.spark, *write_actions)
            # The writes above populate the caches. Running this concurrently with them would decode the topics again.
            self.quarantine.append(reduce(DataFrame.union, rejected_dfs), batch_id)

    def index_micro_batch(self, messages: DataFrame, batch_id: BatchId) -> None:
        """Run `index` as a streaming sink, caching the micro-batch so it is read once for all tables."""
        with cached(messages):
            self.index(messages, batch_id)

    def view(self, pattern: str) -> DataFrame:
        """Return the documents of every index whose name matches `pattern`, with an `index_name` column.

        `*` is a wildcard. The result has the columns of all matching tables and reads only matching daily partitions.
        """
        matches = re.compile(".*".join(map(re.escape, pattern.split("*")))).fullmatch
        dfs = []
        for topic, table in self.daily.items():
            prefix = INDEX_PREFIXES[topic]
            partitions = [
                (day,)
                for (day,) in table.partitions()
                if matches(prefix + day.replace("-", "."))
            ]
            if partitions or matches(prefix):
                index_name = concat(
                    lit(prefix), translate(col("day").cast("string"), "-", ".")
                )
                dfs.append(table.read(partitions).withColumn("index_name", index_name))
        if matches(ALERT_INDEX) or not dfs:
            alerts_df = self.alerts.read().withColumn("index_name", lit(ALERT_INDEX))
            dfs.append(alerts_df.filter(lit(bool(matches(ALERT_INDEX)))))
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def register_views(self) -> None:
        """Register `VIEWS` as temporary views over a snapshot of the stored documents."""
        for name, pattern in VIEWS.items():
            self.view(pattern).createOrReplaceTempView(name)

    def document_counts(self) -> DataFrame:
        """Return the index count, document count, time range and largest index for each pattern in `VIEWS`."""

        def summarize_pattern(pattern: str) -> DataFrame:
            index_stats_df = (
                self.view(pattern)
                .groupBy("index_name")
                .agg(
                    count("*").alias("size"),
                    F.min("doc_time").alias("first"),
                    F.max("doc_time").alias("last"),
                )
            )
            return index_stats_df.agg(
                lit(pattern).alias("pattern"),
                count("*").alias("indices"),
                coalesce(F.sum("size"), lit(0)).alias("documents"),
                F.min("first").alias("first_time"),
                F.max("last").alias("last_time"),
                min_by("index_name", struct(-col("size"), "index_name")).alias(
                    "largest_index"
                ),
            )

        return reduce(DataFrame.union, map(summarize_pattern, VIEWS.values()))

    def tables(self) -> list[Table]:
        """Return all tables in the store."""
        return [*self.daily.values(), *self.alerts.tables(), self.quarantine]

    def maintain(self, policy: Lifecycle, today: date) -> None:
        """Apply `policy` to the daily tables. Alerts and quarantined messages never expire and are only compacted."""
        for table in self.daily.values():
            policy.apply(table, today)
        for table in (*self.alerts.tables(), self.quarantine):
            table.compact(table.partitions(), policy.max_file_bytes)
            table.purge()

    def _judged(self, messages: DataFrame, topic: str) -> DataFrame:
        """Decode a topic's messages and add a rejection reason (`objection`). Only rejected rows keep their payload."""
        decoded_df = decode(messages, PAYLOAD_SCHEMAS[topic]).withColumn(
            "objection", self._objection(topic)
        )
        payload = when(isnotnull("objection"), col("payload")).alias("payload")
        return decoded_df.select(
            *POSITION_COLUMNS, "received_at", "objection", payload, "body.*"
        )

    def _objection(self, topic: str) -> Column:
        """Return the rejection reason for a decoded message from `topic`, or null if it can be stored."""
        rejection_reason = when(~col("is_object"), "NOT_AN_OBJECT").when(
            ~col("valid"), "BAD_FIELD"
        )
        if topic == ALERT_TOPIC:
            return rejection_reason.when(~has_alert_identity(), "NO_DOCUMENT_ID")
        doc_time = (
            col("received_at")
            if topic == AGGREGATE_TOPIC
            else purchase_time("body.timestamp")
        )
        closed_days = [day for (day,) in self.daily[topic].closed_partitions()]
        return rejection_reason.when(
            utc_date(doc_time).cast("string").isin(closed_days), "DAY_CLOSED"
        )

    def _store(self, topic: str, valid_df: DataFrame, batch_id: BatchId | None) -> None:
        documents_df = self._shapes[topic](valid_df)
        if topic != ALERT_TOPIC:
            self.daily[topic].append(documents_df, batch_id)
        elif self._keep_all_alerts and batch_id:
            self.alerts.insert(documents_df, batch_id)
        else:
            self.alerts.upsert(documents_df)
