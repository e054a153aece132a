"""Kafka and file-backed message topics that share the `schemas.MESSAGE_FIELDS` schema."""

from __future__ import annotations

import time
from collections import deque
from dataclasses import dataclass
from datetime import timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tillwatch.schemas import ARRIVAL_ORDER_COLUMNS, MESSAGE_FIELDS, to_ddl
from tillwatch.sources.dataset import MICRO_BATCH_BYTES
from tillwatch.storage.files import HadoopFileSystem, ManagedFolder
from tillwatch.storage.table import BatchId

KAFKA_SCHEME = "kafka://"
# Maximum number of messages a stream reads from Kafka per micro-batch.
MICRO_BATCH_MESSAGES = 50_000_000

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33


class Topic(Protocol):
    """A message topic that one job publishes to and others consume as a stream."""

    def stream(self) -> DataFrame:
        """Return the messages as a streaming DataFrame."""

    def publish(self, df: DataFrame, batch_id: BatchId) -> None:
        """Publish one micro-batch of messages with `topic`, `msg_key` and `payload` columns."""


class FolderLog:
    """A file-backed log that stores each batch as one Parquet file or, if large, a subdirectory of Parquet files.

    Each batch is written to a hidden staging directory and then renamed, so readers see it in full and exactly once
    on any file system with atomic renames. File modification times follow row order, and streams read files by
    modification time, so sort order is preserved when a backlog is processed in rate-limited micro-batches.

    A stream lists the directory on every trigger. To keep listing fast, empty batches are skipped, and batches
    published by this instance are deleted after `retention`, if set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        retention: timedelta | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._files = HadoopFileSystem(spark, path)
        self._retention = retention
        self._expiring: deque[tuple[float, ManagedFolder]] = deque()
        self._stamp_ms = 0
        if not self._files.exists(self.path):
            self._files.make_folder(self.path)

    def read(self) -> DataFrame:
        """Read all published rows as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self, files: int | None = None) -> DataFrame:
        """Stream the log, limiting each trigger to `files` files if set, or to `MICRO_BATCH_BYTES` otherwise."""
        limit = (
            ("maxFilesPerTrigger", files)
            if files
            else ("maxBytesPerTrigger", MICRO_BATCH_BYTES)
        )
        return (
            self.spark.readStream.schema(self.schema)
            .option(*limit)
            .parquet(self.path, recursiveFileLookup=True)
        )

    def publish(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append a batch unless it has already been published."""
        # A replayed batch must still be evaluated: a stateful stream only commits state when its rows are consumed.
        staging_dir = self._files.new_folder(f"{self.path}/_draft-")
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(
            staging_dir.path
        )
        if observation.get["rows"] and not self.holds(batch_id):
            files = self._dated_files(staging_dir.path)
            self._files.move(
                files[0] if len(files) == 1 else staging_dir.path,
                self._path_of(batch_id),
            )
            self._expire_later(ManagedFolder(self._files, self._path_of(batch_id)))
        staging_dir.remove()

    def holds(self, batch_id: BatchId) -> bool:
        """Return whether the batch exists in the log. Empty batches are never stored."""
        return self._files.exists(self._path_of(batch_id))

    def _path_of(self, batch_id: BatchId) -> str:
        return f"{self.path}/{batch_id.stream}-{batch_id.number:012d}.parquet"

    def _dated_files(self, folder: str) -> list[str]:
        names = sorted(self._files.names_in(folder), key=lambda name: (len(name), name))
        for name in names:
            self._stamp_ms = max(self._stamp_ms + 1, time.time_ns() // 10**6)
            self._files.set_time(f"{folder}/{name}", self._stamp_ms)
        return [f"{folder}/{name}" for name in names]

    def _expire_later(self, published_batch: ManagedFolder) -> None:
        while self._expiring and self._expiring[0][0] < time.monotonic():
            self._expiring.popleft()[1].remove()
        if self._retention is not None:
            self._expiring.append(
                (time.monotonic() + self._retention.total_seconds(), published_batch)
            )


class FolderTopic(FolderLog):
    """A file-backed topic. Messages without an offset are assigned a partition, offset and arrival time on publish."""

    def __init__(
        self, spark: SparkSession, path: str, retention: timedelta | None = None
    ):
        super().__init__(spark, path, to_ddl(MESSAGE_FIELDS), retention)

    def publish(self, df: DataFrame, batch_id: BatchId) -> None:
        if "msg_offset" in df.columns:
            df = partition_by_arrival(df.select(*MESSAGE_FIELDS))
        else:
            df = df.withColumns(
                {
                    "partition_id": spark_partition_id(),
                    "msg_offset": monotonically_increasing_id() % _ROWS_PER_TASK
                    + batch_id.number * _ROWS_PER_TASK,
                    "received_at": current_timestamp(),
                }
            )
        super().publish(df.select(*MESSAGE_FIELDS), batch_id)

    @staticmethod
    def batch_number() -> Column:
        """Return the number of the batch in which a message's offset was assigned."""
        return expr(f"msg_offset div {_ROWS_PER_TASK}")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, or a comma-separated list of topics when reading. Requires the `spark-sql-kafka` package.

    Spark's Kafka sink provides at-least-once delivery, so a retried batch may produce duplicates.
    """

    spark: SparkSession
    servers: str
    name: str
    starting_offsets: str = "latest"

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        reader = reader.option("maxOffsetsPerTrigger", MICRO_BATCH_MESSAGES)
        return from_kafka(
            reader.load(subscribe=self.name, startingOffsets=self.starting_offsets)
        )

    def publish(self, df: DataFrame, batch_id: BatchId) -> None:
        to_kafka(df).write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).save(topic=self.name)


def partition_by_arrival(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Range-partition rows by arrival order. A timestamp with many rows can span several partitions."""
    range_keys = (
        list(ARRIVAL_ORDER_COLUMNS)
        if set(ARRIVAL_ORDER_COLUMNS) <= set(df.columns)
        else ["received_at", "_origin"]
    )
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return tagged_df.repartitionByRange(
        *([num_partitions] if num_partitions else []), *range_keys
    ).drop("_origin")


def get_partition_ids(messages: DataFrame) -> list[int]:
    """Return the sorted, distinct topic partition IDs of the stored messages."""
    return sorted(
        row.partition_id for row in messages.select("partition_id").distinct().collect()
    )


def to_messages(df: DataFrame, topic: str) -> DataFrame:
    """Convert rows with a `payload` column to messages for `topic`, with a null key."""
    return df.withColumns({"topic": lit(topic), "msg_key": lit(None).cast("string")})


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        "topic",
        col("partition").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("received_at"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the key/value schema expected by Spark's Kafka sink."""
    return messages.select(col("msg_key").alias("key"), col("payload").alias("value"))


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Return a `KafkaTopic` for a `kafka://host:port/name` URI, or a `FolderTopic` for any other location."""
    if not location.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, location)
    servers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not (servers and name):
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {location}")
    return KafkaTopic(spark, servers, name)
