"""Schemas for all tables and topic payloads."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

# Maps field names to Spark SQL types; a nested mapping represents a struct.
Fields = Mapping[str, "str | Fields"]


def to_ddl(fields: Fields) -> str:
    """Convert `fields` to a Spark DDL schema string."""
    types = {
        name: dtype if isinstance(dtype, str) else f"struct<{to_ddl(dtype)}>"
        for name, dtype in fields.items()
    }
    return ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())


def iter_field_paths(fields: Fields) -> Iterator[tuple[str, str]]:
    """Yield each field's dotted path and type. A struct is yielded as `object`, followed by its nested fields."""
    for name, dtype in fields.items():
        if isinstance(dtype, str):
            yield name, dtype
        else:
            yield name, "object"
            yield from (
                (f"{name}.{path}", nested_dtype)
                for path, nested_dtype in iter_field_paths(dtype)
            )


RAW_TOPIC = "transactions.raw"
ENRICHED_TOPIC = "transactions.enriched"
BLOCKED_TOPIC = "transactions.blocked"
ALERT_TOPIC = "transactions.alerts"
AGGREGATE_TOPIC = "transactions.aggregated"

MESSAGE_FIELDS = {
    "topic": "string",
    "partition_id": "int",
    "msg_offset": "bigint",
    "msg_key": "string",
    "payload": "string",
    "received_at": "timestamp",
}

# Columns that uniquely identify a message, and columns that sort a topic's messages in arrival order.
POSITION_COLUMNS = ("topic", "partition_id", "msg_offset")
ARRIVAL_ORDER_COLUMNS = ("received_at", "partition_id", "msg_offset")

PURCHASE_FIELDS = {
    "transaction_id": "string",
    "card_number": "string",
    "card_holder": "string",
    "card_type": "string",
    "amount": "double",
    "currency": "string",
    "merchant_id": "string",
    "merchant_name": "string",
    "merchant_category": "string",
    "mcc": "string",
    "country": "string",
    "city": "string",
    "latitude": "double",
    "longitude": "double",
    "transaction_type": "string",
    "channel": "string",
    "risk_flag": "string",
}

RAW_PAYLOAD = {**PURCHASE_FIELDS, "timestamp": "string", "event_time": "bigint"}

ENRICHMENT_FIELDS = {
    "blocked": "boolean",
    "risk_score": "double",
    "risk_level": "string",
    "country_risk_tier": "string",
    "country_risk_multiplier": "double",
    "region": "string",
    "merchant_verified": "boolean",
    "merchant_fraud_rate": "double",
    "merchant_risk_score": "double",
    "block_reason": "string",
    "block_severity": "string",
    "decision": "string",
    "block_check_latency_ms": "double",
    "enriched_at": "string",
}

SCREENED_PAYLOAD = {
    **RAW_PAYLOAD,
    "masked_card": "string",
    "enrichment": ENRICHMENT_FIELDS,
}

ALERT_PAYLOAD = {
    "alert_type": "string",
    "severity": "string",
    "card_number": "string",
    "recommended_action": "string",
    "detected_at": "bigint",
    "window_start": "bigint",
    "window_end": "bigint",
    "transaction_count": "bigint",
    "total_amount": "double",
    "unique_merchants": "bigint",
    "window_seconds": "bigint",
    "threshold": "bigint",
    "first_country": "string",
    "first_city": "string",
    "first_amount": "double",
    "first_time": "string",
    "second_country": "string",
    "second_city": "string",
    "second_amount": "double",
    "second_time": "string",
    "time_between_ms": "bigint",
    "reason": "string",
    "transaction_amount": "double",
    "rolling_average": "double",
    "anomaly_factor": "double",
    "threshold_factor": "double",
    "merchant": "string",
    "country": "string",
    "transactions_in_window": "bigint",
}

AGGREGATE_PAYLOAD = {
    "aggregation_type": "string",
    "country": "string",
    "window_start": "bigint",
    "window_end": "bigint",
    "transaction_count": "bigint",
    "total_amount": "double",
    "average_amount": "double",
    "max_transaction": "double",
    "unique_cards": "bigint",
    "high_risk_count": "bigint",
    "high_risk_percentage": "double",
    "generated_at": "bigint",
}

# Payload schema for each topic downstream of screening.
PAYLOAD_SCHEMAS: Mapping[str, Fields] = {
    ENRICHED_TOPIC: SCREENED_PAYLOAD,
    BLOCKED_TOPIC: SCREENED_PAYLOAD,
    ALERT_TOPIC: ALERT_PAYLOAD,
    AGGREGATE_TOPIC: AGGREGATE_PAYLOAD,
}

TABLE_SCHEMAS: Mapping[str, Fields] = {
    "card_transactions": {
        **PURCHASE_FIELDS,
        "txn_timestamp": "string",
        "event_time": "bigint",
        "received_at": "timestamp",
    },
    "raw_messages": MESSAGE_FIELDS,
    "topic_messages": MESSAGE_FIELDS,
    "card_blocklist": {
        "entry_id": "bigint",
        "card_number": "string",
        "reason": "string",
        "blocked_at": "timestamp",
        "reported_by": "string",
        "severity": "string",
    },
    "card_profiles": {
        "card_number": "string",
        "card_holder": "string",
        "home_country": "string",
        "card_type": "string",
    },
    "merchant_registry": {
        "version_id": "bigint",
        "merchant_id": "string",
        "merchant_name": "string",
        "risk_score": "double",
        "fraud_rate": "double",
        "verified": "boolean",
        "updated_at": "timestamp",
    },
    "merchant_profiles": {
        "merchant_id": "string",
        "merchant_name": "string",
        "mcc": "string",
        "category": "string",
        "country": "string",
        "city": "string",
        "latitude": "double",
        "longitude": "double",
    },
    "country_risk": {
        "country": "string",
        "tier": "string",
        "risk_multiplier": "double",
        "region": "string",
        "timezone": "string",
    },
    "country_coords": {"country": "string", "lat": "double", "lon": "double"},
    "metric_samples": {
        "metric": "string",
        "job": "string",
        "host": "string",
        "task": "string",
        "ts": "timestamp",
        "reading": "double",
    },
}
