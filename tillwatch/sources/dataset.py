"""Readers for a directory of input tables, each stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.enrichment import (
    EVENT_COLUMNS,
    Lookups,
    RiskTables,
    filter_detectable,
)
from tillwatch.operators.sizing import spread
from tillwatch.schemas import TABLE_SCHEMAS, to_ddl
from tillwatch.storage.scratch import materialize

# Maximum number of bytes a file stream reads per micro-batch.
MICRO_BATCH_BYTES = 32 * 2**30


@dataclass(frozen=True)
class Dataset:
    """Reads the input tables with their declared schemas. The file listing is refreshed on every call."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(
            self.path(table)
        )

    def stream(self, table: str) -> DataFrame:
        """Read a table as a stream with no ordering guarantee. Use `streaming.replay` for arrival order."""
        reader = self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table])).option(
            "maxBytesPerTrigger", MICRO_BATCH_BYTES
        )
        return reader.parquet(self.path(table), recursiveFileLookup=True)

    def transactions(self) -> DataFrame:
        return self.read("card_transactions")

    def events(self) -> DataFrame:
        """Return the input to the fraud rules: complete transactions from cards that are not blocked."""
        return filter_detectable(self.transactions(), self.blocklist())

    def shared_events(self, *extra_columns: str) -> DataFrame:
        """Materialize `events` for reuse across rules, with the standard rules' columns plus `extra_columns`."""
        detail_columns = (
            "transaction_id",
            "merchant_id",
            "merchant_name",
            "city",
            "txn_timestamp",
        )
        return materialize(
            spread(
                self.events().select(*EVENT_COLUMNS, *detail_columns, *extra_columns)
            ),
            "events",
        )

    def raw_messages(self) -> DataFrame:
        return self.read("raw_messages")

    def topic_messages(self) -> DataFrame:
        return self.read("topic_messages")

    def metric_samples(self) -> DataFrame:
        return self.read("metric_samples")

    def blocklist(self) -> DataFrame:
        return self.read("card_blocklist")

    def merchant_registry(self) -> DataFrame:
        return self.read("merchant_registry")

    def risk_tables(self) -> RiskTables:
        return RiskTables(self.merchant_registry(), self.read("country_risk"))

    def lookups(self) -> Lookups:
        return Lookups(self.blocklist(), self.risk_tables())
