"""Builders for test rows and DataFrames. All card numbers, names and payloads are synthetic."""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.enrichment import Lookups, RiskTables
from tillwatch.schemas import RAW_TOPIC, TABLE_SCHEMAS

# Midnight UTC on 2025-03-01, chosen to align with window boundaries for any window size.
T0 = 1_740_787_200_000
CARD = "9900000000000001"
MASKED_CARD = "9900XXXXXXXX0001"
STOLEN_CARD = "9900000000009999"

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_numbers = itertools.count()


def make_timestamp(ms: float) -> datetime:
    """Return the UTC timestamp `ms` milliseconds after `T0`."""
    return datetime.fromtimestamp(T0 // 1000, UTC) + timedelta(milliseconds=ms)


def plain(ms: float) -> datetime:
    """Return `make_timestamp(ms)` as a naive datetime, the form used in result comparisons."""
    return make_timestamp(ms).replace(tzinfo=None)


def txn(ms: int = 0, **changes: object) -> dict:
    """Build a default transaction with event and arrival time `ms` after `T0`. IDs increase with each call."""
    return {
        "transaction_id": f"t{next(_numbers):09d}",
        "card_number": CARD,
        "amount": 10.0,
        "merchant_id": "shop",
        "country": "US",
        "channel": "POS",
        "txn_timestamp": "2025-03-01T12:00:00Z",
        "event_time": T0 + ms,
        "received_at": make_timestamp(ms),
    } | changes


def to_payload(transaction: dict) -> dict:
    """Convert a transaction row to its raw JSON payload fields."""
    return {
        name.removeprefix("txn_"): value
        for name, value in transaction.items()
        if name != "received_at"
    }


def message(
    payload: dict | str | None, ms: float = 0, topic: str = RAW_TOPIC, **changes: object
) -> dict:
    """Build a message received `ms` after `T0`. Offsets increase with each call."""
    return {
        "topic": topic,
        "partition_id": 0,
        "msg_offset": next(_numbers),
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        "received_at": make_timestamp(ms),
    } | changes


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in TABLE_SCHEMAS[table_name].items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the given input table. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def transactions(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, "card_transactions", rows)


def messages(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, "raw_messages", rows)


def block(
    card_number: str, entry_id: int = 1, ms: float = 0, **details: object
) -> dict:
    return {
        "card_number": card_number,
        "entry_id": entry_id,
        "blocked_at": make_timestamp(ms),
    } | details


def merchant(name: str, version_id: int, ms: float = 0, **details: object) -> dict:
    return {
        "merchant_id": name,
        "version_id": version_id,
        "updated_at": make_timestamp(ms),
    } | details


def lookups(
    spark: SparkSession,
    blocklist_rows: Iterable[dict] = (block(STOLEN_CARD, reason="THEFT"),),
) -> Lookups:
    """Build lookup tables: merchants with low, high and null risk, and countries with low, baseline and high risk."""
    registry = [
        merchant("shop", 1, fraud_rate=0.09, verified=False),
        merchant("shop", 2, fraud_rate=0.002, verified=True, risk_score=0.1),
        merchant("shady", 3, fraud_rate=0.03, verified=False, risk_score=0.8),
        merchant("unstated", 4),
        merchant("", 5, fraud_rate=0.5),
    ]
    countries = [
        {"country": "XS", "tier": "LOW", "risk_multiplier": 0.9, "region": "NORTH"},
        {"country": "US", "tier": "LOW", "risk_multiplier": 1.0, "region": "WEST"},
        {"country": "XR", "tier": "HIGH", "risk_multiplier": 2.5, "region": "SOUTH"},
    ]
    risk_tables = RiskTables(
        make_df(spark, "merchant_registry", registry),
        make_df(spark, "country_risk", countries),
    )
    return Lookups(make_df(spark, "card_blocklist", blocklist_rows), risk_tables)
