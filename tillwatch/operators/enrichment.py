"""Screening of typed transactions: blocklist checks, risk lookups and the resulting decision."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillwatch.functions.cards import mask_4_4
from tillwatch.functions.columns import all_not_null
from tillwatch.functions.geo import country_or_default, is_international
from tillwatch.functions.risk import risk_level, risk_components, risk_score
from tillwatch.functions.times import now_iso_string
from tillwatch.operators.joins import lookup
from tillwatch.operators.ordering import as_of_join
from tillwatch.operators.summaries import last_per_key
from tillwatch.schemas import ENRICHMENT_FIELDS

UNKNOWN = "UNKNOWN"
DEFAULT_COUNTRY_MULTIPLIER = 1.5
DEFAULT_BLOCK_SEVERITY = "HIGH"

# Columns that the detection rules require to be non-null.
EVENT_COLUMNS = ("card_number", "country", "amount", "event_time")

LOOKUPS_AT_ARRIVAL = {
    "transaction_id": "string",
    "blocked": "boolean",
    "entry_id": "bigint",
    "block_reason": "string",
    "version_id": "bigint",
    "merchant_fraud_rate": "double",
}


@dataclass(frozen=True)
class RiskTables:
    """Lookup tables for risk scoring: the full merchant registry history and the country risk ratings."""

    registry: DataFrame
    countries: DataFrame


@dataclass(frozen=True)
class Lookups:
    """Lookup tables for screening. `blocklist` holds the full history, so a card may have multiple entries."""

    blocklist: DataFrame
    risk: RiskTables


def current_blocklist(blocklist: DataFrame) -> DataFrame:
    """Return the latest blocklist entry for each card."""
    return last_per_key(blocklist, ["card_number"], ["entry_id"])


def current_registry(registry: DataFrame) -> DataFrame:
    """Return the latest registry version for each merchant."""
    return last_per_key(registry, ["merchant_id"], ["version_id"])


def exclude_blocked(rows: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Drop rows whose card is on the blocklist. Rows with a null card number are kept."""
    return lookup(rows, blocklist.select("card_number"), ["card_number"], "left_anti")


def with_blocked(rows: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Add `blocked`: whether the row's card is on the blocklist."""
    blocked_cards = blocklist.select(
        "card_number", lit(True).alias("blocked")
    ).distinct()
    return lookup(rows, blocked_cards, ["card_number"]).withColumn(
        "blocked", col("blocked").isNotNull()
    )


def with_block_entry(rows: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Add `block_entry`: the reason and severity of the card's latest blocklist entry, or null if it has none."""
    latest = current_blocklist(
        blocklist.select("card_number", "entry_id", "reason", "severity")
    )
    entries = latest.select(
        "card_number", struct("reason", "severity").alias("block_entry")
    )
    return lookup(rows, entries, ["card_number"])


def processed(transactions: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return transactions that are blocked or pass screening, with a `blocked` flag. Rejected rows are dropped."""
    return with_blocked(transactions, blocklist).filter(
        col("blocked") | all_not_null("card_number", "amount")
    )


def filter_scorable(transactions: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return transactions eligible for scoring: not blocked, with a card number and an amount."""
    return exclude_blocked(
        transactions.filter(all_not_null("card_number", "amount")), blocklist
    )


def filter_detectable(transactions: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return the detection rules' input: transactions that pass screening and have a country and an event time."""
    return exclude_blocked(transactions.filter(all_not_null(*EVENT_COLUMNS)), blocklist)


def with_merchant(transactions: DataFrame, registry: DataFrame) -> DataFrame:
    """Add `merchant_record`: the merchant's latest registry version. An empty merchant id never matches."""
    record_columns = ("risk_score", "fraud_rate", "verified")
    latest = current_registry(
        registry.filter("merchant_id <> ''").select(
            "merchant_id", "version_id", *record_columns
        )
    )
    merchants = latest.select(
        "merchant_id", struct(*record_columns).alias("merchant_record")
    )
    return lookup(transactions, merchants, ["merchant_id"])


def with_merchant_at_arrival(transactions: DataFrame, registry: DataFrame) -> DataFrame:
    """Add `merchant_record`: the merchant's registry version as of the transaction's arrival time."""
    merchant_versions = registry.filter("merchant_id <> ''").drop("merchant_name")
    return as_of_join(
        transactions,
        merchant_versions,
        "merchant_id",
        at="received_at",
        since="updated_at",
        version="version_id",
        name="merchant_record",
    )


def with_country_risk(
    transactions: DataFrame, countries: DataFrame, country: Column | None = None
) -> DataFrame:
    """Add `country_risk_tier`, `country_risk_multiplier` and `region`; unrated countries get conservative defaults.

    `country` is the join key. It defaults to the transaction's country, or to the default country if that is null.
    """
    ratings = countries.select(
        col("country").alias("_rated"), "tier", "risk_multiplier", "region"
    )
    keyed = transactions.withColumn(
        "_rated", country_or_default() if country is None else country
    )
    return lookup(keyed, ratings, ["_rated"]).select(
        *transactions.columns,
        coalesce("tier", lit(UNKNOWN)).alias("country_risk_tier"),
        coalesce("risk_multiplier", lit(DEFAULT_COUNTRY_MULTIPLIER)).alias(
            "country_risk_multiplier"
        ),
        coalesce("region", lit(UNKNOWN)).alias("region"),
    )


def with_score(transactions: DataFrame) -> DataFrame:
    """Add the six risk components, `risk_score` and `risk_level`. Requires the merchant and country lookup columns."""
    components = risk_components(col("merchant_record"), col("country_risk_multiplier"))
    return (
        transactions.withColumns(components)
        .withColumn("risk_score", risk_score())
        .withColumn("risk_level", risk_level())
    )


def with_risk(
    transactions: DataFrame, tables: RiskTables, country: Column | None = None
) -> DataFrame:
    """Look up each transaction's merchant and country, then compute its risk score."""
    return with_score(
        with_country_risk(
            with_merchant(transactions, tables.registry), tables.countries, country
        )
    )


def passed_enrichment() -> Column:
    """Build the enrichment struct for a row scored by `with_risk`."""
    merchant = col("merchant_record")
    passthrough_columns = (
        "risk_score",
        "risk_level",
        "country_risk_tier",
        "country_risk_multiplier",
        "region",
    )
    return _enrichment_struct(
        blocked=lit(False),
        **{name: col(name) for name in passthrough_columns},
        merchant_verified=coalesce(merchant.verified, merchant.isNull()),
        merchant_fraud_rate=_merchant_metric("fraud_rate"),
        merchant_risk_score=_merchant_metric("risk_score"),
    )


def blocked_enrichment() -> Column:
    """Build the enrichment struct for a row with a `block_entry`. Blocked cards are declined without scoring."""
    return _enrichment_struct(
        blocked=lit(True),
        block_reason=coalesce("block_entry.reason", lit(UNKNOWN)),
        block_severity=coalesce("block_entry.severity", lit(DEFAULT_BLOCK_SEVERITY)),
        decision=lit("INSTANT_DECLINE"),
    )


def _merchant_metric(name: str) -> Column:
    """Return a registered merchant's metric, defaulting to 0, or null if the merchant is not in the registry."""
    return when(
        col("merchant_record").isNotNull(),
        coalesce(f"merchant_record.{name}", lit(0.0)),
    )


def _enrichment_struct(**values: Column) -> Column:
    values["enriched_at"] = now_iso_string()
    null_value = lit(None)
    return struct(
        *(
            values.get(name, null_value).cast(dtype).alias(name)
            for name, dtype in ENRICHMENT_FIELDS.items()
        )
    )


def enriched(transactions: DataFrame, lookups: Lookups) -> DataFrame:
    """Return transactions that pass screening, with `masked_card` and the `enrichment` struct."""
    scored = with_risk(filter_scorable(transactions, lookups.blocklist), lookups.risk)
    return scored.select(
        *transactions.columns, _masked_card(), passed_enrichment().alias("enrichment")
    )


def declined(transactions: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return transactions on blocked cards, even if incomplete, with `masked_card` and the `enrichment` struct."""
    blocked = with_block_entry(transactions, blocklist).filter(
        all_not_null("block_entry")
    )
    return blocked.select(
        *transactions.columns, _masked_card(), blocked_enrichment().alias("enrichment")
    )


def rejected(transactions: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return non-blocked transactions missing a card number or an amount, with the rejection `reason`."""
    incomplete = exclude_blocked(
        transactions.filter(~all_not_null("card_number", "amount")), blocklist
    )
    reason = when(col("card_number").isNull(), "NO_CARD").otherwise("NO_AMOUNT")
    return incomplete.select(*transactions.columns, reason.alias("reason"))


def _masked_card() -> Column:
    return mask_4_4("card_number").alias("masked_card")


def with_decision(transactions: DataFrame, tables: RiskTables) -> DataFrame:
    """Add `masked_card`, `risk` and `status` to transactions that already have a `blocked` column.

    `risk` is BLOCKED, a risk level or null; `status` is APPROVED, FLAGGED, DECLINED or REJECTED.
    """
    scored = with_risk(transactions, tables)
    is_blocked = col("blocked")
    is_complete = all_not_null("card_number", "amount")
    risk = when(is_blocked, "BLOCKED").when(is_complete, col("risk_level"))
    status = (
        when(is_blocked, "DECLINED")
        .when(~is_complete, "REJECTED")
        .when(col("risk_level") == "HIGH", "FLAGGED")
        .otherwise("APPROVED")
    )
    return scored.select(
        *transactions.columns,
        _masked_card(),
        risk.alias("risk"),
        status.alias("status"),
    )


def with_home_country(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the card's `home_country` and `has_profile`, and `is_international` relative to that home country."""
    home_countries = profiles.select(
        "card_number", "home_country", lit(True).alias("has_profile")
    )
    return lookup(transactions, home_countries, ["card_number"]).withColumns(
        {
            "home_country": country_or_default("home_country"),
            "has_profile": all_not_null("has_profile"),
            "is_international": is_international("country", "home_country"),
        }
    )


def lookups_at_arrival(
    transactions: DataFrame, blocklist: DataFrame, registry: DataFrame
) -> DataFrame:
    """Look up the blocklist and registry as of each transaction's arrival time, ignoring later updates."""
    transactions_with_card = transactions.filter(all_not_null("card_number"))
    screened = as_of_join(
        transactions_with_card.select(
            "transaction_id", "card_number", "merchant_id", "received_at"
        ),
        blocklist.select("card_number", "entry_id", "reason", "blocked_at"),
        "card_number",
        at="received_at",
        since="blocked_at",
        version="entry_id",
        name="block_entry",
    )
    is_blocked = all_not_null("block_entry")
    return with_merchant_at_arrival(screened, registry).select(
        "transaction_id",
        is_blocked.alias("blocked"),
        "block_entry.entry_id",
        when(is_blocked, coalesce("block_entry.reason", lit(UNKNOWN))).alias(
            "block_reason"
        ),
        when(~is_blocked, col("merchant_record.version_id")).alias("version_id"),
        when(~is_blocked, _merchant_metric("fraud_rate")).alias("merchant_fraud_rate"),
    )
