"""Repair raw messages using only the data in each message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    map_filter,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    to_json,
    try_parse_json,
    unix_millis,
    when,
)

from tillwatch.functions.times import parse_time
from tillwatch.operators.decoding import decode, has_field, has_value, value_of
from tillwatch.schemas import RAW_PAYLOAD

_INSPECTED_FIELDS = {
    name: RAW_PAYLOAD[name] for name in ("card_number", "timestamp", "event_time")
} | {"amount": "string"}


def repaired(messages: DataFrame) -> DataFrame:
    """Apply the following repairs to each message's `payload`, leaving everything else unchanged:

    - unwrap an array that contains a single object;
    - replace a missing or non-string card number with the message key, if there is one;
    - convert an amount given as a plain decimal string to a number;
    - derive a missing or non-integer event time from a well-formed `timestamp`;
    - remove a non-string `timestamp`.
    """
    # Unwrapping any other array does not produce an object, so the message remains a dead letter.
    unwrapped = regexp_replace("payload", r"(?s)\A[ \t\r\n]*\[(.*)\][ \t\r\n]*\z", "$1")
    decoded = decode(messages.withColumn("payload", unwrapped), _INSPECTED_FIELDS)

    amount = value_of("amount", _INSPECTED_FIELDS)
    epoch_ms = unix_millis(parse_time(value_of("timestamp", _INSPECTED_FIELDS)))
    key_json = regexp_extract(to_json(array("msg_key")), r"(?s)\[(.*)\]", 1)
    amount_json = regexp_replace(amount, r"\A(-?)0+(?=[0-9])", "$1")
    fields = try_parse_json("payload").try_cast("map<string, variant>")
    # Serializing the variant would turn 7.0 into the integer 7, which would be accepted as a valid event time.
    decimal_time = when(
        col("kinds.event_time") == "DEC",
        fields["event_time"].cast("double").cast("string"),
    )
    new_values = {
        "card_number": when(
            ~has_value("card_number", _INSPECTED_FIELDS) & col("msg_key").isNotNull(),
            key_json,
        ),
        "amount": when(amount.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), amount_json),
        "event_time": when(
            ~has_value("event_time", _INSPECTED_FIELDS),
            coalesce(epoch_ms.cast("string"), decimal_time),
        ),
    }
    fields_to_drop = [
        when(value.isNotNull(), name) for name, value in new_values.items()
    ]
    fields_to_drop.append(
        when(
            has_field("timestamp") & ~has_value("timestamp", _INSPECTED_FIELDS),
            "timestamp",
        )
    )
    new_members = array(
        *(concat(lit(f'"{name}":'), value) for name, value in new_values.items())
    )
    with_repairs = decoded.withColumns(
        {"outdated": array_compact(array(*fields_to_drop)), "members": new_members}
    )

    unchanged_members = _members(
        to_json(map_filter(fields, lambda name, _: ~array_contains("outdated", name)))
    )
    rebuilt = concat(lit("{"), concat_ws(",", unchanged_members, "members"), lit("}"))
    payload = when(col("is_object") & (size("outdated") > 0), rebuilt).otherwise(
        col("payload")
    )
    return with_repairs.withColumn("payload", payload).select(*messages.columns)


def _members(json_object: Column) -> Column:
    return nullif(regexp_extract(json_object, r"(?s)\{(.*)\}", 1), lit(""))
