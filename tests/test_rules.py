"""Boundary tests for the three standard rules, in batch and streaming modes."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import MASKED_CARD, T0, make_timestamp, transactions, txn
from tests.compare import assert_rows_equal, run_sql
from tillwatch.operators.aggregates import country_windows
from tillwatch.plans import detection, detection_sql
from tillwatch.rules import (
    STANDARD_RULES,
    AmountAnomalyRule,
    GeoHopRule,
    Rule,
    VelocityRule,
    alert_feed,
)
from tillwatch.sources.dataset import Dataset
from tillwatch.streaming.clock import on_time_events
from tillwatch.streaming.detection import StreamingRule
from tillwatch.streaming.replay import Replay, run_replay


def run(spark, mode, query, rows):
    """Run a query on rows in batch mode, or as a stream of micro-batches using Spark's native windows."""
    if mode == "stored":
        return query(transactions(spark, rows))
    return run_replay(
        transactions(spark, rows), lambda stream_df: query(on_time_events(stream_df)), 3
    )


def detect(spark, mode, rule, rows):
    """Return a rule's alerts, either via `run` or incrementally with events buffered between micro-batches."""
    if mode != "incremental":
        return run(spark, mode, rule.detect, rows)
    replay = Replay(transactions(spark, rows), 4)
    streaming_rule = StreamingRule(replay.stream(), rule, replay.folder)
    replay.play(streaming_rule.tiers())
    return streaming_rule.alerts.read()


@pytest.mark.parametrize("mode", ["stored", "windowed", "incremental"])
def test_velocity(spark, mode):
    rows = [
        txn(second * 1000, card_number=f"{count} uses")
        for count in (5, 6, 10, 11)
        for second in range(count)
    ]
    rows += [txn(ms, card_number="straddles") for ms in [59_999] * 3 + [60_000] * 3]
    rows += [
        txn(card_number="merchants", merchant_id=name)
        for name in ("a", "a", "b", None, None, "")
    ]
    columns = (
        "full_card",
        "severity",
        "recommended_action",
        "unique_merchants",
        "total_amount",
    )
    assert_rows_equal(
        detect(spark, mode, VelocityRule(), rows).select(*columns),
        [
            ("6 uses", "HIGH", "FLAG_FOR_REVIEW", 1, 60.0),
            ("10 uses", "HIGH", "FLAG_FOR_REVIEW", 1, 100.0),
            ("11 uses", "CRITICAL", "BLOCK_CARD_IMMEDIATELY", 1, 110.0),
            ("merchants", "HIGH", "FLAG_FOR_REVIEW", 4, 60.0),
        ],
    )


@pytest.mark.parametrize("mode", ["stored", "incremental"])
def test_geo_hops(spark, mode):
    events_by_card = {
        "just in": [("US", 59_999), ("FR", 659_998)],
        "just out": [("US", 0), ("FR", 600_000)],
        "adjacent": [("US", 0), ("US", 1000), ("JP", 2000)],
        "overlap": [("US", 0), ("BR", 0), ("JP", 1), ("US", 130_000)],
        "broken": [("US", 0), ("", 1000), ("JP", 2000)],
    }
    rows = [
        txn(ms, card_number=card, country=country)
        for card, events in events_by_card.items()
        for country, ms in events
    ]
    rows += [
        txn(
            28_000,
            card_number="overtaken",
            country="BR",
            received_at=make_timestamp(33_000),
        ),
        *[txn(30_000, card_number="overtaken", country="JP")] * 3,
    ]
    alerts_df = detect(spark, mode, GeoHopRule(), rows)
    assert_rows_equal(
        alerts_df.select(
            "full_card", "first_country", "second_country", "time_between_ms"
        ),
        [
            ("just in", "US", "FR", 599_999),
            ("adjacent", "US", "JP", 1000),
            ("overlap", "US", "BR", 0),
            ("overlap", "BR", "JP", 1),
            ("overlap", "JP", "US", 129_999),
            ("overtaken", "BR", "JP", 2000),
        ],
    )


@pytest.mark.parametrize("mode", ["stored", "incremental"])
def test_amount_anomalies(spark, mode):
    amounts_by_card = {
        "three can never alert": [10, 10, 100_000],
        "four": [10] * 3 + [10_000],
        "six": [10] * 5 + [10_000],
        "on the floor": [1] * 3 + [500],
        "over the floor": [1] * 3 + [500.01],
        "refunded": [-600, 600],
    }
    rows = [
        txn(card_number=card, amount=amount)
        for card, amounts in amounts_by_card.items()
        for amount in amounts
    ]
    # The small purchases share just one sliding window with the large one, and that window spans midnight.
    rows += [txn(-3_300_000, card_number="apart")] * 3 + [
        txn(299_999, card_number="apart", amount=10_000)
    ]
    alerts_df = detect(spark, mode, AmountAnomalyRule(), rows)
    assert_rows_equal(
        alerts_df.groupBy(
            "full_card", "severity", "rolling_average", "anomaly_factor"
        ).count(),
        [
            ("four", "HIGH", 2507.5, 3.99, 12),
            ("six", "CRITICAL", 1675.0, 5.97, 12),
            ("over the floor", "HIGH", 125.75, 3.98, 12),
            ("refunded", "CRITICAL", 0.0, None, 12),
            ("apart", "HIGH", 2507.5, 3.99, 1),
        ],
    )


@pytest.mark.parametrize("mode", ["stored", "windowed"])
def test_country_windows(spark, mode):
    rows = [
        txn(0),
        txn(1000, amount=20.0, risk_flag="HIGH"),
        txn(299_999, amount=30.01, card_number="other"),
    ]
    totals_df = run(
        spark,
        mode,
        lambda df: country_windows(df.withColumnRenamed("risk_flag", "risk_level")),
        rows,
    )
    assert_rows_equal(
        totals_df,
        [("COUNTRY_5MIN", "US", T0, T0 + 300_000, 3, 60.01, 20.0, 30.01, 2, 1, 33.33)],
    )


def test_alert_feed_contains_every_alert_with_only_its_rule_fields(spark, awkward):
    statements = (
        detection_sql.VELOCITY_ALERTS,
        detection_sql.GEO_HOP_ALERTS,
        detection_sql.AMOUNT_ANOMALY_ALERTS,
    )
    expected = Counter(
        tuple(alert.items())
        for sql in statements
        for alert in run_sql(awkward, sql).to_pylist()
    )
    txn_rows = run_sql(awkward, "FROM card_transactions").to_pylist()
    event_times = {row["transaction_id"]: row["event_time"] for row in txn_rows}
    published = Counter()
    for row in detection.alert_feed(spark, str(awkward)).collect():
        alert = json.loads(row.payload)
        assert alert.pop("detected_at") > T0
        assert row[:4] == tuple(
            alert[name]
            for name in ("alert_type", "severity", "card_number", "recommended_action")
        )
        assert row.transaction_id == alert.get(
            "transaction_id", alert.get("second_transaction_id")
        )
        assert row.alert_ms == alert.get(
            "window_end", event_times.get(row.transaction_id)
        )
        assert row.amount == alert.get(
            "total_amount", alert.get("second_amount", alert.get("transaction_amount"))
        )
        published[tuple(alert.items())] += 1
    assert published == expected


class CashRule(Rule):
    alert_type = "CASH"
    fields = ("alert_type", "card_number", "city")

    def find(self, events):
        window_bounds = dict.fromkeys(["window_start", "window_end"], col("event_time"))
        severity_flags = dict.fromkeys(["is_critical", "must_block"], lit(False))
        return events.filter("channel = 'ATM'").withColumns(
            window_bounds | severity_flags
        )


def test_alert_feed_includes_custom_rule(spark):
    (alert,) = alert_feed(
        transactions(spark, [txn(), txn(channel="ATM")]), [*STANDARD_RULES, CashRule()]
    ).collect()
    assert alert.payload.startswith(
        f'{{"alert_type":"CASH","card_number":"{MASKED_CARD}","city":null,"detected_at":'
    )


def test_custom_rule_emits_each_alert_once_when_streaming(spark):
    rows = [txn(minute * 60_000, channel="ATM") for minute in range(8)]
    assert detect(spark, "incremental", CashRule(), rows).count() == 8


def test_rules_share_a_single_transactions_scan(spark, awkward):
    feed_df = alert_feed(Dataset(spark, str(awkward)).shared_events(), STANDARD_RULES)
    assert not any(
        "card_transactions" in path or "card_blocklist" in path
        for path in feed_df.inputFiles()
    )


def test_rejects_window_size_not_a_multiple_of_slide():
    with pytest.raises(ValueError, match="multiple of slide_ms"):
        AmountAnomalyRule(slide_ms=7 * 60_000)
