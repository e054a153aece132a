"""Transform decoded messages into documents for storage and search.

Documents keep the source message's position for traceability. The message key and raw payload are dropped because
either can contain a full card number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from tillwatch.functions.cards import mask_6_4, redact_payload
from tillwatch.functions.geo import geo_point, is_international
from tillwatch.functions.money import amount_bucket
from tillwatch.functions.times import purchase_time, utc_date, utc_hour
from tillwatch.schemas import (
    AGGREGATE_PAYLOAD,
    ALERT_PAYLOAD,
    MESSAGE_FIELDS,
    POSITION_COLUMNS,
    SCREENED_PAYLOAD,
)

_POSITION_FIELDS = {name: MESSAGE_FIELDS[name] for name in POSITION_COLUMNS}

TRANSACTION_DOCUMENT = {
    **_POSITION_FIELDS,
    **SCREENED_PAYLOAD,
    "location": {"lat": "float", "lon": "float"},
    "is_international": "boolean",
    "amount_bucket": "string",
    "hour_of_day": "int",
    "doc_time": "timestamp",
    "day": "date",
}
AGGREGATE_DOCUMENT = {
    **_POSITION_FIELDS,
    **AGGREGATE_PAYLOAD,
    "doc_time": "timestamp",
    "day": "date",
}
ALERT_DOCUMENT = {
    "document_id": "string",
    **_POSITION_FIELDS,
    **ALERT_PAYLOAD,
    "alert_status": "string",
    "investigated": "boolean",
    "doc_time": "timestamp",
}
REJECTED_MESSAGE = {
    **_POSITION_FIELDS,
    "reason": "string",
    "payload": "string",
    "received_at": "timestamp",
}


def transaction_documents(transactions: DataFrame) -> DataFrame:
    """Build transaction documents with a masked card number, parsed timestamp, geo point and dashboard dimensions."""
    documents = transactions.withColumn(
        "doc_time", purchase_time("timestamp")
    ).withColumns(
        {
            "card_number": mask_6_4("card_number"),
            "location": geo_point(),
            "is_international": is_international(),
            "amount_bucket": amount_bucket(),
            "hour_of_day": utc_hour("doc_time"),
            "day": utc_date("doc_time"),
        }
    )
    return documents.select(*TRANSACTION_DOCUMENT)


def aggregate_documents(aggregates: DataFrame) -> DataFrame:
    """Build country aggregate documents, timestamped by arrival time."""
    documents = aggregates.withColumns(
        {"doc_time": col("received_at"), "day": utc_date("received_at")}
    )
    return documents.select(*AGGREGATE_DOCUMENT)


def alert_documents(alerts: DataFrame, keep_all: bool = False) -> DataFrame:
    """Build alert documents with status OPEN, keeping only the masked card number.

    The document id combines the detection time and alert type, so alerts of the same type raised in the same
    millisecond overwrite each other. `keep_all` prevents this by appending the partition and offset to the id.
    """
    id_columns = [
        "detected_at",
        "alert_type",
        *(["partition_id", "msg_offset"] if keep_all else []),
    ]
    documents = alerts.withColumns(
        {
            "document_id": concat_ws("-", *id_columns),
            "card_number": mask_6_4("card_number"),
            "alert_status": lit("OPEN"),
            "investigated": lit(False),
            "doc_time": col("received_at"),
        }
    )
    return documents.select(*ALERT_DOCUMENT)


def rejected_messages(messages: DataFrame, reason: Column) -> DataFrame:
    """Return messages with a non-null rejection `reason`, redacting card numbers in their payloads."""
    rejected = messages.withColumn("reason", reason).filter(col("reason").isNotNull())
    return rejected.withColumn("payload", redact_payload("payload")).select(
        *REJECTED_MESSAGE
    )
