"""Data quality checks: malformed payloads, schema drift, unmasked card numbers and missing lookup entries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    nullif,
    to_json,
    when,
)

from tillwatch.functions.cards import (
    MIN_CARD_LENGTH,
    count_card_numbers,
    mask_4_4,
    mask_6_4,
    redact_card_numbers,
)
from tillwatch.functions.columns import all_not_null
from tillwatch.operators.decoding import (
    decode,
    filter_topics,
    explode_top_level_fields,
    violations,
)
from tillwatch.operators.enrichment import RiskTables
from tillwatch.operators.joins import lookup
from tillwatch.operators.summaries import activity_aggregates, count_by
from tillwatch.schemas import PAYLOAD_SCHEMAS, POSITION_COLUMNS
from tillwatch.storage.scratch import materialize


def find_schema_violations(messages: DataFrame) -> DataFrame:
    """Return one row for each field of a downstream message that violates its topic's schema."""
    checks = [
        (filter_topics(messages, topic), schema)
        for topic, schema in PAYLOAD_SCHEMAS.items()
    ]
    # Payloads on a topic without a schema must still be JSON objects.
    checks.append(
        (messages.filter(~col("topic").isin(*PAYLOAD_SCHEMAS)), {"anything": "variant"})
    )
    reports = (
        decode(df, schema)
        .filter("NOT valid")
        .select(*POSITION_COLUMNS, inline(violations(schema)))
        for df, schema in checks
    )
    return reduce(DataFrame.unionByName, reports)


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count payloads per topic, top-level field and JSON type, along with the payloads missing each field."""
    fields = explode_top_level_fields(messages.select("topic", "payload"))
    # Every payload, even an empty object, has exactly one first row, so payloads can be counted in the same pass.
    is_first = coalesce("field_number", lit(0)) == 0
    counts = fields.groupBy("topic", "field", "json_type").agg(
        count("*").alias("messages"), count_if(is_first).alias("first_rows")
    )
    counts = materialize(counts, "field-counts")
    payload_counts = counts.groupBy("topic").agg(F.sum("first_rows").alias("payloads"))
    absent_count = col("payloads") - F.sum("messages").over(
        Window.partitionBy("topic", "field")
    )
    profile = lookup(
        counts.filter(all_not_null("field")), payload_counts, ["topic"], "inner"
    )
    return profile.select(
        "topic", "field", "json_type", "messages", absent_count.alias("absent")
    )


def find_unmasked_card_numbers(messages: DataFrame) -> DataFrame:
    """Find top-level string fields, other than `card_number`, that appear to contain a full card number."""
    fields = explode_top_level_fields(messages.select(*POSITION_COLUMNS, "payload"))
    # Serializing a variant to JSON is much cheaper than casting it, so only cast values with a long run of digits.
    is_candidate = (col("field") != "card_number") & to_json("value").rlike(
        f"[0-9]{{{MIN_CARD_LENGTH}}}"
    )
    text = when(
        is_candidate & (col("json_type") == "string"), col("value").cast("string")
    )
    with_text = fields.withColumn("text", text)
    matches = with_text.withColumn("hits", count_card_numbers("text")).filter(
        "hits > 0"
    )
    return matches.select(
        *POSITION_COLUMNS,
        "field",
        "hits",
        redact_card_numbers("text").alias("redacted"),
    )


def count_mask_collisions(transactions: DataFrame) -> DataFrame:
    """Return each card's two masks and the number of cards that share each mask."""
    cards = count_by(
        transactions.filter(all_not_null("card_number")), "card_number"
    ).select(
        mask_4_4("card_number").alias("mask_4_4"),
        mask_6_4("card_number").alias("mask_6_4"),
        length("card_number").alias("card_length"),
        "transactions",
    )
    cards = result = materialize(cards, "masks")
    for style in ("4_4", "6_4"):
        cards_per_mask = cards.groupBy(f"mask_{style}").agg(
            count("*").alias(f"cards_sharing_{style}")
        )
        result = lookup(result, cards_per_mask, [f"mask_{style}"], "inner")
    return result.select(*cards.columns, "cards_sharing_4_4", "cards_sharing_6_4")


def find_lookup_misses(transactions: DataFrame, tables: RiskTables) -> DataFrame:
    """Find merchants and countries that get a default score because they are missing from the lookup tables."""
    unpivoted = transactions.withColumn(
        "merchant", nullif("merchant_id", lit(""))
    ).unpivot(
        ["card_number", "amount", "received_at"],
        ["merchant", "country"],
        "lookup",
        "missing_value",
    )
    merchants = tables.registry.select(
        lit("merchant").alias("lookup"), col("merchant_id").alias("missing_value")
    )
    known_keys = merchants.union(tables.countries.select(lit("country"), "country"))
    misses = lookup(
        unpivoted.filter(all_not_null("missing_value")),
        known_keys,
        known_keys.columns,
        "left_anti",
    )
    return misses.groupBy(*known_keys.columns).agg(
        *activity_aggregates(), F.max("received_at").alias("last_seen")
    )
