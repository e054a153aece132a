"""Tests for risk scoring, routing and screening decisions. Payloads are synthetic; some are intentionally malformed."""

from __future__ import annotations

import json

from tests.builders import (
    CARD,
    MASKED_CARD,
    STOLEN_CARD,
    block,
    lookups,
    message,
    messages,
    transactions,
    txn,
)
from tests.compare import assert_rows_equal
from tillwatch.operators import enrichment, screening

NIGHT_TIMESTAMP = "2025-03-01T05:59:59Z"


def test_risk_scores_and_levels_at_each_threshold(spark):
    cases = [
        (txn(), 0.02, "LOW"),
        (txn(txn_timestamp=NIGHT_TIMESTAMP), 0.07, "LOW"),
        (txn(txn_timestamp="2025-03-01T03:00:00+09:00"), 0.07, "LOW"),
        (txn(txn_timestamp="2025-03-01T06:00:00+03:00"), 0.02, "LOW"),
        (txn(txn_timestamp="2025-02-30T03:00:00Z"), 0.02, "LOW"),
        (txn(merchant_id="unstated", amount=2000.01), 0.2, "LOW"),
        (txn(merchant_id="unstated", amount=5000.0, channel="ONLINE"), 0.25, "MEDIUM"),
        (txn(merchant_id="shady", amount=1000.0, channel="ONLINE"), 0.5, "MEDIUM"),
        (txn(merchant_id="shady", amount=1000.01, channel="ONLINE"), 0.55, "HIGH"),
        (
            txn(
                merchant_id="shady",
                amount=5000.01,
                channel="ONLINE",
                country="XR",
                txn_timestamp=NIGHT_TIMESTAMP,
            ),
            1.0,
            "HIGH",
        ),
        (txn(merchant_id="", country="??"), 0.1, "LOW"),
        (txn(merchant_id=None, country=None), 0.0, "LOW"),
        (txn(merchant_id="SHOP", country="XS"), -0.02, "LOW"),
    ]
    scored_df = enrichment.with_risk(
        transactions(spark, (row for row, *_ in cases)), lookups(spark).risk
    )
    expected = [(row["transaction_id"], score, level) for row, score, level in cases]
    assert_rows_equal(
        scored_df.select("transaction_id", "risk_score", "risk_level"), expected
    )


def test_every_transaction_is_enriched_declined_or_rejected(spark):
    rows = [
        txn(),
        txn(card_number=STOLEN_CARD, amount=None),
        txn(amount=None),
        txn(card_number=None, amount=None),
    ]
    txns_df = transactions(spark, rows)
    lookup_tables = lookups(spark)
    assert_rows_equal(
        enrichment.enriched(txns_df, lookup_tables).select(
            "masked_card", "enrichment.blocked"
        ),
        [(MASKED_CARD, False)],
    )
    declined_df = enrichment.declined(txns_df, lookup_tables.blocklist)
    assert_rows_equal(
        declined_df.select("enrichment.blocked", "enrichment.block_severity"),
        [(True, "HIGH")],
    )
    assert declined_df.first().enrichment.enriched_at
    assert_rows_equal(
        enrichment.rejected(txns_df, lookup_tables.blocklist).select("reason"),
        [("NO_AMOUNT",), ("NO_CARD",)],
    )


def test_first_failed_check_determines_route(spark):
    cases = [
        ("[]", "DEAD", "NOT_AN_OBJECT"),
        ({"card_number": None, "amount": None}, "DEAD", "BAD_CARD"),
        ({"card_number": STOLEN_CARD, "amount": "x", "timestamp": 1}, "BLOCKED", None),
        ({"card_number": CARD, "amount": None, "timestamp": 1}, "DEAD", "BAD_AMOUNT"),
        ({"card_number": CARD, "timestamp": None}, "DEAD", "BAD_TIMESTAMP"),
        (
            {"card_number": CARD, "timestamp": "unknown", "latitude": "north"},
            "ENRICHED",
            None,
        ),
        ({}, "ENRICHED", None),
    ]
    input_messages = [
        message(payload, msg_offset=offset)
        for offset, (payload, *_) in enumerate(cases)
    ]
    routed_df = screening.route_messages(
        messages(spark, input_messages), lookups(spark)
    )
    assert_rows_equal(
        routed_df.select("msg_offset", "route", "reason"),
        [(n, *case[1:]) for n, case in enumerate(cases)],
    )


def test_missing_card_number_defaults_to_empty_string(spark):
    routed_df = screening.route_messages(
        messages(spark, [message({}), message("{")]), lookups(spark, [block("")])
    )
    assert_rows_equal(routed_df.select("route"), [("BLOCKED",), ("DEAD",)])


def get_published_payloads(spark, *payloads):
    routed_df = screening.route_messages(
        messages(spark, map(message, payloads)), lookups(spark)
    )
    return [row.payload for row in routed_df.orderBy("msg_offset").collect()]


def test_missing_country_uses_default_and_null_country_is_unknown(spark):
    missing, null = (
        json.loads(payload)["enrichment"]
        for payload in get_published_payloads(spark, " { } ", {"country": None})
    )
    assert (missing["country_risk_tier"], missing["risk_score"]) == ("LOW", 0.0)
    assert (null["country_risk_tier"], null["risk_score"]) == ("UNKNOWN", 0.1)


def test_published_payload_preserves_original_json_text(spark):
    original = '{"event_time": 1.0, "amount": 12.50, "note": {"text": "} \\" é", "tries": [1, null]}}'
    (payload,) = get_published_payloads(spark, original + "\n")
    assert payload.startswith(original[:-1])
    assert list(json.loads(payload))[-2:] == ["masked_card", "enrichment"]


def test_producer_supplied_enrichment_is_overwritten(spark):
    (payload,) = get_published_payloads(
        spark,
        {
            "card_number": CARD,
            "merchant_id": "shady",
            "enrichment": {"risk_level": "LOW"},
        },
    )
    assert payload.count('"enrichment"') == 1
    assert json.loads(payload)["enrichment"]["risk_level"] == "MEDIUM"
    assert json.loads(payload)["card_number"] == CARD
