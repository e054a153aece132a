"""Screening of raw JSON messages: validation, routing and dead-letter reasons."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    map_filter,
    nullif,
    regexp_extract,
    struct,
    substr,
    to_json,
    try_parse_json,
    when,
)

from tillwatch.functions.cards import mask_4_4
from tillwatch.functions.columns import all_not_null
from tillwatch.functions.geo import DEFAULT_COUNTRY
from tillwatch.operators import enrichment
from tillwatch.operators.decoding import (
    decode,
    has_field,
    has_value,
    flatten_valid_payloads,
    value_of,
)
from tillwatch.schemas import MESSAGE_FIELDS, RAW_PAYLOAD

ENRICHED = "ENRICHED"
BLOCKED = "BLOCKED"
DEAD = "DEAD"

# Fields that screening adds to a payload. Any incoming fields with these names are overwritten.
ADDED_FIELDS = ("masked_card", "enrichment")

_MISSING_FIELD_REASONS = {
    "card_number": "NO_CARD",
    "country": "NO_COUNTRY",
    "amount": "NO_AMOUNT",
    "event_time": "NO_EVENT_TIME",
}

# Adds `block_entry` from a blocklist to rows that have a `card_number`.
BlocklistCheck = Callable[[DataFrame, DataFrame], DataFrame]


def typed_transactions(decoded: DataFrame) -> DataFrame:
    """Return the valid decoded raw messages with their position and the transaction table's columns."""
    return flatten_valid_payloads(decoded).withColumnRenamed(
        "timestamp", "txn_timestamp"
    )


def dead_letters(messages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return messages rejected by screening or unusable by the detection rules, with the `stage` and `reason`."""
    classified = _decode_and_check(
        messages, blocklist, enrichment.with_block_entry
    ).select(
        *MESSAGE_FIELDS,
        when(all_not_null("failure"), "enrichment")
        .otherwise("detection")
        .alias("stage"),
        coalesce("failure", _unusable_reason()).alias("reason"),
    )
    return classified.filter(all_not_null("reason"))


def route_messages(
    messages: DataFrame,
    lookups: enrichment.Lookups,
    check_blocklist: BlocklistCheck = enrichment.with_block_entry,
    only_usable: bool = False,
) -> DataFrame:
    """Assign a `route` to every message.

    ENRICHED and BLOCKED payloads gain `masked_card` and `enrichment` and keep their other fields. DEAD messages keep
    their original payload and get a `reason`. With `only_usable`, messages the detection rules cannot use are also DEAD.
    """
    checked = _decode_and_check(messages, lookups.blocklist, check_blocklist).select(
        *MESSAGE_FIELDS,
        "card_number",
        "block_entry",
        (
            coalesce("failure", _unusable_reason()).alias("failure")
            if only_usable
            else "failure"
        ),
        *(
            value_of(name, RAW_PAYLOAD).alias(name)
            for name in ("amount", "merchant_id", "channel")
        ),
        value_of("timestamp", RAW_PAYLOAD).alias("txn_timestamp"),
        # An omitted country means the default country; an explicit null means unknown.
        when(has_field("country"), value_of("country", RAW_PAYLOAD))
        .otherwise(DEFAULT_COUNTRY)
        .alias("country"),
        greatest(*map(has_field, ADDED_FIELDS)).alias("has_added_fields"),
    )
    is_dead_letter = all_not_null("failure")
    is_blocked = all_not_null("block_entry")
    enrichment_struct = when(is_blocked, enrichment.blocked_enrichment()).otherwise(
        enrichment.passed_enrichment()
    )
    added_json = to_json(
        struct(
            mask_4_4("card_number").alias("masked_card"),
            enrichment_struct.alias("enrichment"),
        )
    )
    original_json = when(
        col("has_added_fields"), _drop_added_fields("payload")
    ).otherwise(col("payload"))
    return enrichment.with_risk(checked, lookups.risk, col("country")).select(
        *(name for name in MESSAGE_FIELDS if name != "payload"),
        when(is_dead_letter, col("payload"))
        .otherwise(concat_json_objects(original_json, added_json))
        .alias("payload"),
        when(is_dead_letter, DEAD)
        .when(is_blocked, BLOCKED)
        .otherwise(ENRICHED)
        .alias("route"),
        col("failure").alias("reason"),
    )


def _decode_and_check(
    messages: DataFrame, blocklist: DataFrame, check_blocklist: BlocklistCheck
) -> DataFrame:
    """Decode messages and add `card_number`, `block_entry` and `failure` (the rejection reason, if any).

    The blocklist is checked as soon as the card number is readable, so a blocked card is declined despite other errors.
    """
    decoded = decode(
        messages.select(*MESSAGE_FIELDS),
        {**RAW_PAYLOAD, **dict.fromkeys(ADDED_FIELDS, "variant")},
    )
    with_card_number = decoded.withColumn(
        "card_number", coalesce(value_of("card_number", RAW_PAYLOAD), lit(""))
    )
    failure = (
        when(~col("is_object"), "NOT_AN_OBJECT")
        .when(_is_null_or_mistyped("card_number"), "BAD_CARD")
        .when(all_not_null("block_entry"), None)
        .when(_is_null_or_mistyped("amount"), "BAD_AMOUNT")
        .when(_is_null_or_mistyped("timestamp"), "BAD_TIMESTAMP")
    )
    return check_blocklist(with_card_number, blocklist).withColumn("failure", failure)


def _unusable_reason() -> Column:
    """Return the reason the detection rules cannot use a checked message, or null if it is usable or blocked."""
    missing_reasons = [
        when(~has_value(name, RAW_PAYLOAD), reason)
        for name, reason in _MISSING_FIELD_REASONS.items()
    ]
    return when(
        col("block_entry").isNull(),
        coalesce(when(~col("valid"), "BAD_FIELD"), *missing_reasons),
    )


def _is_null_or_mistyped(name: str) -> Column:
    """Check whether a field is present but is JSON null or of the wrong type. Absent fields get a default instead."""
    return has_field(name) & ~has_value(name, RAW_PAYLOAD)


def _drop_added_fields(payload_col: str) -> Column:
    members = try_parse_json(payload_col).try_cast("map<string, variant>")
    return to_json(map_filter(members, lambda name, _: ~name.isin(*ADDED_FIELDS)))


def concat_json_objects(first: Column, second: Column) -> Column:
    """Merge two JSON objects by string concatenation, preserving the first object's values verbatim."""
    members = regexp_extract(first, r"(?s)\{\s*(.*)\}", 1)
    return concat(
        lit("{"), concat_ws(",", nullif(members, lit("")), substr(second, lit(2)))
    )
