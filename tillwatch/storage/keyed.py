"""Tables with one row per key, maintained through batch upserts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, when

from tillwatch.operators.summaries import last_per_key
from tillwatch.schemas import Fields, to_ddl
from tillwatch.storage.table import BatchId, Table, filter_by_keys


class KeyedTable:
    """Stores the latest full record per key by `order`, plus aggregates (`tallies`) over all of the key's records.

    Records are first appended to a history table, from which the affected keys are recomputed. Batches can
    therefore arrive out of order, overlap, repeat, or be retried after a failure. `bucket` must be an integer
    determined by the key alone; an upsert reads only the affected buckets, and only its key range within them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Fields,
        *,
        key: str,
        order: Sequence[str],
        bucket: Column,
        tallies: Mapping[str, Column],
    ):
        self.key = key
        self._order = order
        self._bucket = bucket.cast("bigint")
        self._tallies = tallies
        schema = {key: fields[key], **fields, "bucket": "bigint"}
        self._history = Table(spark, f"{path}/history", ["bucket"], to_ddl(schema))
        self._current = Table(
            spark,
            f"{path}/current",
            ["bucket"],
            to_ddl(schema | dict.fromkeys(tallies, "bigint")),
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current.read().drop("bucket")

    def history(self) -> DataFrame:
        """Return the deduplicated write history."""
        return self._history.read().drop("bucket").distinct()

    def upsert(self, df: DataFrame) -> None:
        """Upsert a batch. If a key's latest record is unchanged, keep its row and update only the aggregates."""
        appended = self._history.append(df.withColumn("bucket", self._bucket))
        if not appended.partitions:
            return
        keys_df = appended.read().select(self.key)
        history_df = filter_by_keys(self._history.read(appended.partitions), keys_df)
        latest_df = last_per_key(
            history_df.distinct(), [self.key], self._order, self._tallies
        )
        if existing_partitions := set(appended.partitions).intersection(
            self._current.partitions()
        ):
            row = struct(*history_df.columns)
            current_df = filter_by_keys(
                self._current.read(existing_partitions), keys_df
            ).select(self.key, row.alias("stored"))
            is_unchanged = expr(
                " AND ".join(
                    [
                        "stored IS NOT NULL",
                        *(f"stored.{col} <=> {col}" for col in self._order),
                    ]
                )
            )
            merged_row = when(is_unchanged, F.col("stored")).otherwise(row)
            latest_df = (
                latest_df.join(current_df, self.key, "left")
                .withColumn("row", merged_row)
                .select("row.*", *self._tallies)
            )
        self.amend(latest_df)

    def insert(self, df: DataFrame, batch_id: BatchId) -> None:
        """Insert a micro-batch whose keys appear in no other batch, without reading stored rows or writing history."""
        latest_df = last_per_key(df.distinct(), [self.key], self._order, self._tallies)
        self._current.append(latest_df.withColumn("bucket", self._bucket), batch_id)

    def amend(self, df: DataFrame) -> None:
        """Merge rows directly into the current table. Each remains until a newer record is written for its key."""
        self._current.merge(df.withColumn("bucket", self._bucket), [self.key])

    def tables(self) -> list[Table]:
        """Return the underlying tables for maintenance."""
        return [self._history, self._current]
