"""Test plans on small edge-case datasets against hand-calculated expected results."""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.awkward import write_tables
from tests.builders import (
    CARD,
    MASKED_CARD,
    STOLEN_CARD,
    T0,
    block,
    make_timestamp,
    merchant,
    message,
    to_payload,
    plain,
    txn,
)
from tests.compare import assert_rows_equal
from tillwatch.plans import (
    audits,
    dashboards,
    detection,
    investigation,
    live,
    monitoring,
    screening,
    services,
    stores,
)
from tillwatch.plans import tuning as tuning_plans
from tillwatch.schemas import (
    AGGREGATE_TOPIC,
    ALERT_TOPIC,
    BLOCKED_TOPIC,
    ENRICHED_TOPIC,
    RAW_TOPIC,
)

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
KM_PER_DEGREE = 6371 * math.pi / 180
MARCH_1 = date(2025, 3, 1)
STORED_MASKED_CARD = "990000XXXXXX0001"
FRAUD_FLAG = "SUSPICIOUS_VELOCITY"
# With these lookups, a transaction's risk score is 10x its merchant's fraud rate (0 for the default merchant).
LOOKUPS = {
    "card_blocklist": [block(STOLEN_CARD, ms=1000)],
    "country_risk": [
        {
            "country": "US",
            "tier": "LOW",
            "risk_multiplier": 1.0,
            "region": "WEST",
            "timezone": "UTC",
        }
    ],
    "merchant_registry": [
        merchant("iffy", 1, fraud_rate=0.03),
        merchant("shady", 2, 500, fraud_rate=0.06),
    ],
}

EXAMPLES = {}


def example(plan, expected, card_transactions=(), **tables):
    EXAMPLES[plan.__name__] = (
        plan,
        LOOKUPS | tables | {"card_transactions": list(card_transactions)},
        expected,
    )


def named(txn_id, ms=0, **overrides):
    return txn(ms, transaction_id=txn_id, **overrides)


def make_alert(ms=0, offset=0, **fields):
    return message(
        {"alert_type": "GEO_HOPPING", "detected_at": 1} | fields,
        ms,
        ALERT_TOPIC,
        msg_offset=offset,
    )


def sample(metric, seconds, reading, task=""):
    return {
        "metric": metric,
        "job": "j",
        "host": "h",
        "task": task,
        "ts": make_timestamp(seconds * 1000),
        "reading": reading,
    }


def make_txn_sequence(card, amounts, interval_ms=1):
    return [
        named(f"{card} {n}", n * interval_ms, card_number=card, amount=amount)
        for n, amount in enumerate(amounts)
    ]


example(
    detection.escalating_amount_rule,
    [("in time 0", "XXXX", T0, T0 + 3 * (HOUR - 1), 4, 1.0, 500.01)],
    make_txn_sequence("in time", [1, 2, 3, 500.01], HOUR - 1) * 2
    + make_txn_sequence("slow", [1, 2, 3, 600], HOUR)
    + make_txn_sequence("low", [1, 2, 3, 500])
    + make_txn_sequence("level", [1, 2, 2, 3, 600]),
)
example(
    detection.impossible_speed,
    [
        ("b", "a", MASKED_CARD, 9 * KM_PER_DEGREE, HOUR, 9 * KM_PER_DEGREE),
        ("e", "d", MASKED_CARD, KM_PER_DEGREE / 2, 0, None),
    ],
    [
        named(txn_id, hours * HOUR, latitude=latitude, longitude=0.0)
        for txn_id, hours, latitude in zip(
            "abxcde", [0, 1, 1, 2, 2, 2], [1, 10, 0, 18, 18.25, 18.75], strict=True
        )
    ],
)
example(
    detection.category_amount_outliers,
    [
        ("x 6", "A", 1000.0, 200.0, 5.0, "HIGH"),
        ("x 7", "A", 1001.0, 200.0, 5.005, "CRITICAL"),
    ],
    [
        row | {"merchant_category": "A"}
        for row in make_txn_sequence("x", [1, 2, 3, 200, 300, 600, 1000, 1001, 0, -5])
    ],
)
example(
    detection.amount_anomaly_dedup,
    [("big", MASKED_CARD, 9970.0, 2, T0 - 5 * MINUTE, T0, 3.99, "HIGH")],
    [txn(), txn(), txn(), named("big", 50 * MINUTE, amount=9970.0)],
)
example(
    detection.segment_window_stats,
    [
        (T0, "country", "US", 3, 30.0, 15.0, 1, 1 / 3),
        (T0, "merchant_category", "UNKNOWN", 3, 30.0, 15.0, 1, 1 / 3),
        (T0, "card_type", "UNKNOWN", 2, 30.0, 15.0, 0, 0.0),
        (T0, "card_type", "DEBIT", 1, 0.0, None, 1, 1.0),
    ],
    [txn(), txn(5 * MINUTE - 1, amount=20.0), txn(amount=None)]
    + [txn(card_number=STOLEN_CARD, amount=None, card_type="DEBIT")],
)
example(
    stores.late_rows_merge,
    [
        ("A", T0, 1, 10.0, 1, 0, "UNCHANGED"),
        ("B", T0, 2, 20.0, 1, 1, "UPDATED"),
        ("C", T0, 1, 10.0, 1, 1, "INSERTED"),
    ],
    [
        txn(country=c, received_at=make_timestamp(ms))
        for c, ms in [("A", 5000), ("B", 0), ("B", 5000.001), ("C", DAY)]
    ],
)
example(
    stores.card_profile_refresh,
    [
        (CARD, 4, 10.0, 0.0, plain(0), plain(DAY), "XA", "XA", "INFERRED"),
        ("stated", 2, 2.0, 1.0, plain(0), plain(1), "US", "XC", "PROFILE"),
        ("unused", 0, None, None, None, None, None, "US", "DEFAULT"),
    ],
    [
        *(txn(country="XB") for _ in range(3)),
        txn(DAY, country="XA"),
        *make_txn_sequence("stated", [1, 3, 0, -9]),
    ],
    card_profiles=[
        {"card_number": "stated", "home_country": "XC"},
        {"card_number": "unused"},
    ],
)
example(
    stores.alert_index_upsert,
    [("1-GEO_HOPPING", "GEO_HOPPING", 1, None, None, None, "OPEN", False, 4, 2)],
    topic_messages=[
        make_alert(offset=offset, card_number=card, severity=card and "HIGH")
        for offset, card in enumerate([CARD, "9900009999990001", STOLEN_CARD, None])
    ],
)
example(
    audits.watermark_audit,
    [("a", T0 + 299_999, T0 + 300_000, 1, True, True, 1)]
    + [("c", T0 - HOUR, T0 + 300_000, HOUR + 300_000, True, True, 12)],
    [
        txn(305_000),
        txn(0, received_at=make_timestamp(305_000)),
        *(
            named(txn_id, ms, received_at=make_timestamp(305_001))
            for txn_id, ms in [("a", 299_999), ("b", 300_000), ("c", -HOUR)]
        ),
    ],
)
example(
    live.stream_post_alert_spend,
    [
        (MASKED_CARD, T0 + MINUTE, "HIGH", 2, 3.0),
        ("XXXX", T0 + MINUTE, "CRITICAL", 0, 0.0),
    ],
    [
        *[txn()] * 6,
        txn(MINUTE, amount=1),
        txn(11 * MINUTE - 1, amount=2),
        txn(11 * MINUTE),
        *make_txn_sequence("x", [1] * 11),
    ],
)
example(
    live.stream_status_counts,
    [
        (plain(MINUTE), 1, 1, 0, 3.0),
        *((plain(n * MINUTE), 1, 1, 1, 3.0) for n in (2, 3, 4, 5)),
    ]
    + [(plain(6 * MINUTE), 0, 0, 1, None)],
    topic_messages=[
        message(
            {"enrichment": {"risk_level": "HIGH", "block_check_latency_ms": 2}},
            0,
            ENRICHED_TOPIC,
        ),
        message(
            {"enrichment": {"risk_level": "high", "block_check_latency_ms": 4}},
            MINUTE - 1,
            ENRICHED_TOPIC,
        ),
        message({}, MINUTE, BLOCKED_TOPIC),
    ],
)
example(
    live.stream_alert_dedup,
    [
        (0, offset, "GEO_HOPPING", None, STORED_MASKED_CARD, None, None, 1)
        for offset in (1, 2)
    ],
    topic_messages=[
        make_alert(0, 1, card_number=CARD),
        make_alert(0, 2, card_number="9900009999990001"),
        make_alert(30 * DAY, 3, card_number=CARD, detected_at=2, window_start=None),
    ],
)
example(
    services.end_to_end_run,
    [
        (store, MARCH_1, doc_count, amount)
        for store, doc_count, amount in [
            *[("enriched", 6, 57.0), ("blocked", 1, 10.0), ("rejected", 2, 0.0)],
            *[
                ("VELOCITY_ATTACK", 1, 57.0),
                ("GEO_HOPPING", 1, 7.0),
                ("COUNTRY_5MIN", 2, 57.0),
            ],
        ]
    ],
    raw_messages=[
        *(
            message(to_payload(row), 9)
            for row in [*map(txn, range(5)), txn(5, country="XA", amount=7)]
        ),
        *map(
            message,
            [to_payload(txn(card_number=STOLEN_CARD)), to_payload(txn(city=7)), "{"],
        ),
    ],
)

_VALID_PAYLOAD = to_payload(named("a"))
_EDGE_CASE_PAYLOADS = [
    _VALID_PAYLOAD,
    json.dumps([_VALID_PAYLOAD], indent=1),
    json.dumps([_VALID_PAYLOAD, _VALID_PAYLOAD]),
    _VALID_PAYLOAD | {"card_number": 5, "amount": True},
    _VALID_PAYLOAD | {"amount": "-007.50"},
    _VALID_PAYLOAD | {"amount": "1e3"},
    _VALID_PAYLOAD | {"event_time": None},
    _VALID_PAYLOAD | {"timestamp": None},
    _VALID_PAYLOAD | {"timestamp": 5, "event_time": 7.0},
    _VALID_PAYLOAD | {"amount": "1", "country": None},
    None,
]
example(
    screening.dead_letter_replay,
    [
        (0, 1, "NOT_AN_OBJECT", None, "ENRICHED", "a", MASKED_CARD, 0.0, 10.0, T0),
        (0, 2, "NOT_AN_OBJECT", "NOT_AN_OBJECT", "DEAD", *[None] * 5),
        (0, 3, "BAD_CARD", None, "BLOCKED", "a", "9900XXXXXXXX9999", None, None, T0),
        (0, 4, "BAD_AMOUNT", None, "ENRICHED", "a", MASKED_CARD, 0.0, -7.5, T0),
        (0, 5, "BAD_AMOUNT", "BAD_AMOUNT", "DEAD", *[None] * 5),
        (
            0,
            6,
            "NO_EVENT_TIME",
            None,
            "ENRICHED",
            "a",
            MASKED_CARD,
            0.0,
            10.0,
            T0 + 12 * HOUR,
        ),
        (0, 7, "BAD_TIMESTAMP", None, "ENRICHED", "a", MASKED_CARD, 0.0, 10.0, T0),
        (0, 8, "BAD_TIMESTAMP", "BAD_FIELD", "DEAD", *[None] * 5),
        (0, 9, "BAD_AMOUNT", "NO_COUNTRY", "DEAD", *[None] * 5),
        (0, 10, "NOT_AN_OBJECT", "NOT_AN_OBJECT", "DEAD", *[None] * 5),
    ],
    raw_messages=[
        message(payload, msg_offset=offset, msg_key=STOLEN_CARD)
        for offset, payload in enumerate(_EDGE_CASE_PAYLOADS)
    ],
)

example(
    monitoring.counter_increase,
    [
        ("records_in", "j", "h", "", plain(seconds * 1000), *stats)
        for seconds, *stats in [
            (0, 1, 0.0, 0),
            (100, 2, 4.0, 0),
            (299, 3, 7.0, 1),
            (300, 3, 5.0, 1),
        ]
    ],
    metric_samples=[
        sample("records_in", *point)
        for point in [(0, 10), (100, 14), (200, math.nan), (299, 3), (300, 5)] * 2
    ],
)
example(
    monitoring.task_throughput,
    [
        ("records_out", plain(0), 0.5, 12.0, 2),
        ("records_out", plain(MINUTE), None, 9.0, 1),
    ],
    metric_samples=[
        sample("records_out", *point)
        for point in [(0, 10), (20, 25), (40, 5), (60, 9), (59, 7, "other")]
    ],
)
example(
    monitoring.throughput_counters,
    [(50, 1, plain(0), 0.0), (100, 1, plain(500), 200.0)],
    [
        txn(card_number=STOLEN_CARD, amount=None),
        txn(amount=None),
        *[txn()] * 49,
        *[txn(500)] * 99,
    ],
)
example(
    monitoring.stage_latency,
    [("GEO_HOPPING", 4, 2, 9000, 2000)],
    topic_messages=[
        make_alert(offset=delay, window_end=T0, detected_at=T0 + delay)
        for delay in (5, 2000, 2001, 9000)
    ],
)
example(
    monitoring.partition_balance,
    [(RAW_TOPIC, 0, 3, 6, 1, 2, 4, 75.0), (RAW_TOPIC, 1, 1, 0, 0, 0, 0, 25.0)],
    raw_messages=[
        *(
            message("é", msg_offset=offset, msg_key=key)
            for offset, key in [(1, "a"), (2, "a"), (7, None)]
        ),
        message(None, partition_id=1),
    ],
)

_BURST_AND_HOP = [
    *make_txn_sequence(CARD, [10] * 6),
    named("hop", 2 * MINUTE, country="XA", risk_flag=FRAUD_FLAG),
]
example(
    investigation.card_case_files,
    [(MASKED_CARD, None, 1, 1, 0, T0 + MINUTE, T0 + 2 * MINUTE, "CRITICAL", 8, 70.0)],
    [*_BURST_AND_HOP, txn(amount=None), txn(card_number="quiet")],
)
_EXPECTED_BURST = T0, T0 + MINUTE - 1, 1, "HIGH"
_EXPECTED_TWO_HOPS = T0 + MINUTE, T0 + MINUTE + 3, 2, "CRITICAL"
_COUNTRY_SEQUENCE = list(enumerate(["US", None, "XA", "US", "US"]))
example(
    investigation.incident_timelines,
    [
        (f"x {n}", "x 0", n + 1, "XXXX", T0 + n, 1.0, "shop", "US", *_EXPECTED_BURST)
        for n in range(6)
    ]
    + [
        (
            f"y {n}",
            "y 0",
            n + 1,
            "XXXX",
            T0 + MINUTE + n,
            10.0,
            "shop",
            country,
            *_EXPECTED_TWO_HOPS,
        )
        for n, country in _COUNTRY_SEQUENCE[:4]
    ],
    make_txn_sequence("x", [1] * 6)
    + [
        named(f"y {n}", MINUTE + n, card_number="x", country=country)
        for n, country in _COUNTRY_SEQUENCE
    ],
)
example(
    investigation.geo_hop_corridors,
    [
        ("US", "XA", 2, 1, 20.0, 100, 10 * KM_PER_DEGREE),
        ("XA", "US", 1, 1, 10.0, 200, 10 * KM_PER_DEGREE),
    ]
    + [("XA", "XB", 1, 1, 10.0, 1, None)],
    [
        txn(ms, country=country)
        for ms, country in [
            (0, "US"),
            (100, "XA"),
            (300, "US"),
            (700, "XA"),
            (701, "XB"),
        ]
    ],
    country_coords=[
        {"country": "US", "lat": 0, "lon": 175},
        {"country": "XA", "lat": 0, "lon": -175},
    ],
)
example(
    investigation.common_compromise_points,
    [("shop", 4, 2, 0.5, 1.25)],
    [
        txn(ms, card_number=card)
        for card, ms in [("a", 999), ("a", 5000), ("b", 0), ("c", 1000), ("d", 0)]
    ]
    + [txn(merchant_id="other")],
    card_blocklist=[block(card, seq, 1000) for seq, card in enumerate("abc")]
    + [block("c", 9, 2000)],
)
example(
    investigation.fraud_rings,
    [
        (node_type, member, "m", 2, 2)
        for node_type, members in [("card", "ab"), ("merchant", "mn")]
        for member in members
    ],
    [
        txn(card_number=card, merchant_id=merchant_id, risk_flag=FRAUD_FLAG)
        for card, merchant_id in ["am", "an", "bn"] * 2
    ]
    + [txn(card_number="c", merchant_id="n", risk_flag=FRAUD_FLAG)] * 2,
)
example(
    investigation.blocklist_risk_spread,
    [
        (
            "card",
            STOLEN_CARD,
            1,
            True,
            0.15 * sum(0.85**n for n in (0, 2, 4, 6, 8)) + 0.85**10,
        ),
        ("merchant", "shop", 1, False, 0.15 * sum(0.85**n for n in (1, 3, 5, 7, 9))),
        *[("card", CARD, 1, False, 0.0), ("merchant", "apart", 1, False, 0.0)],
    ],
    [
        txn(card_number=STOLEN_CARD),
        txn(card_number=STOLEN_CARD),
        txn(merchant_id="apart"),
    ],
)

example(
    tuning_plans.rule_backtest,
    [
        ("VELOCITY_ATTACK", 0, 1, 2, 1, 0.0, 0.0),
        ("GEO_HOPPING", 1, 0, 1, 2, 1.0, 0.5),
        ("AMOUNT_ANOMALY", 0, 0, 2, 2, None, 0.0),
        ("HIGH_RISK", 1, 0, 1, 2, 1.0, 0.5),
        ("ANY", 2, 1, 0, 1, 2 / 3, 1.0),
    ],
    [*_BURST_AND_HOP, *[txn(risk_flag="NORMAL")] * 2]
    + [
        txn(DAY, risk_flag="NORMAL"),
        txn(DAY, merchant_id="shady", risk_flag=FRAUD_FLAG),
    ],
)
example(
    tuning_plans.velocity_threshold_sweep,
    [
        (2, 2, 1, 1, 0),
        (3, 0, 0, 1, 1),
        (4, 0, 0, 1, 1),
        *((threshold, 0, 0, 0, 0) for threshold in range(5, 11)),
    ],
    map(txn, [30_000, 59_999, 59_999, 60_000, 60_000, 90_000]),
)
example(
    tuning_plans.risk_cutoff_curve,
    [
        (6000, 1, 1, 1.0, 0.5, 0.0),
        (3000, 3, 2, 2 / 3, 1.0, 0.5),
        (0, 4, 2, 0.5, 1.0, 1.0),
    ],
    [
        txn(merchant_id=merchant_id, risk_flag=flag)
        for merchant_id, flag in [
            ("shady", FRAUD_FLAG),
            ("iffy", FRAUD_FLAG),
            ("iffy", "NORMAL"),
            ("shop", "NORMAL"),
            ("shop", None),
        ]
    ]
    * 2,
)
example(
    tuning_plans.rescore_history,
    [("LOW", "HIGH", 1, 1, 10.0), ("HIGH", "HIGH", 1, 0, 10.0)],
    [txn(499, merchant_id="shady"), txn(500, merchant_id="shady"), txn(amount=None)],
)

_SCORED = [
    txn(),
    txn(),
    txn(merchant_id="iffy"),
    txn(merchant_id="shady"),
    txn(card_number=STOLEN_CARD),
    txn(amount=None),
]
example(
    dashboards.risk_level_shares,
    [("LOW", 2, 50.0), ("MEDIUM", 1, 25.0), ("HIGH", 1, 25.0)],
    _SCORED,
)
example(
    dashboards.risk_score_histogram,
    [(0, 2, 0.0, 0.0), (3, 1, 0.3, 0.3), (6, 1, 0.6, 0.6)],
    _SCORED,
)
example(
    dashboards.overview_dashboard,
    [
        ("volume", "2025-03-01 00:00", 1),
        ("volume", "2025-03-01 01:00", 1),
        ("country", "", 2),
    ],
    topic_messages=[
        message({"country": ""}, ms, BLOCKED_TOPIC) for ms in (-0.001, 0, HOUR)
    ],
)
example(
    dashboards.headline_totals,
    [(2, 1, 1, 1, 4.0)],
    topic_messages=[
        message({}, 0, ENRICHED_TOPIC),
        message({}, 500, BLOCKED_TOPIC),
        message("[]", 900, BLOCKED_TOPIC),
    ]
    + [make_alert(), make_alert(offset=1, detected_at=None)],
)
example(
    dashboards.volume_per_minute,
    [(plain(minute * MINUTE), {1: 1, 720: 2}.get(minute, 0)) for minute in range(1440)],
    [
        txn(),
        txn(txn_timestamp="2025-03-02T00:00:59+12:00"),
        txn(MINUTE, txn_timestamp="noon"),
    ],
)
example(
    dashboards.top_countries,
    [
        (1, "g", 2, 25.0),
        *((2 + n, country, 1, 12.5) for n, country in enumerate("Zabc")),
        (6, "Other", 2, 25.0),
    ],
    [txn(country=country) for country in [*"ggedcbaZ", None]],
)
example(
    dashboards.channel_shares,
    [("POS", 3, 75.0), ("pos", 1, 25.0)],
    [*[txn()] * 3, txn(channel="pos"), txn(channel=None)],
)
example(
    dashboards.transaction_heatmap,
    [(-1, 0, 2, 1, 20.0), (90, -180, 1, 1, 10.0)],
    [
        txn(latitude=lat, longitude=lon)
        for lat, lon in [(-0.5, 0), (-1, 0.99), (90, -180), (90.1, 0), (None, 0)]
    ],
)
example(
    dashboards.hour_amount_profile,
    [
        (12, "MICRO_<50", 2, 1, 1),
        (12, "SMALL_50-200", 1, 0, 0),
        (0, "XLARGE_>5K", 1, 0, 0),
    ],
    [
        txn(amount=49.99, country="us"),
        txn(amount=None, country=None, card_number=STOLEN_CARD),
    ]
    + [txn(amount=50), txn(amount=5000, txn_timestamp=None)],
)
example(
    dashboards.daily_country_rollup,
    [("US", MARCH_1, 2, 4, 1, 10.0, None, 2.5, 25.0, 3)],
    topic_messages=[
        message({"country": "US", "window_start": T0} | fields, ms, AGGREGATE_TOPIC)
        for ms, fields in [
            (
                2,
                {
                    "transaction_count": 4,
                    "high_risk_count": 1,
                    "total_amount": 10,
                    "unique_cards": 3,
                },
            ),
            (1, {"transaction_count": 99, "max_transaction": 99}),
            (0, {"window_start": T0 + DAY - 1}),
        ]
    ],
)
_ALERTS = [
    make_alert(offset=n, detected_at=n // 2, card_number=CARD, severity=str(n))
    for n in range(21)
]
example(
    dashboards.alert_counts_by_type,
    [("GEO_HOPPING", 21, 0, 1, 10)],
    topic_messages=_ALERTS,
)
example(
    dashboards.latest_alerts,
    [
        (rank, "GEO_HOPPING", str(n), STORED_MASKED_CARD, n // 2, None)
        for rank, n in enumerate(
            [20, 18, 19, 16, 17, 14, 15, 12, 13, 10, 11, 8, 9, 6, 7, 4, 5, 2, 3, 0], 1
        )
    ],
    topic_messages=_ALERTS,
)
example(
    dashboards.latest_transactions,
    [
        (1, "c", plain(1), MASKED_CARD, 10.0, None, "US", "POS", "HIGH", "FLAGGED"),
        (
            2,
            "a",
            plain(0),
            "9900XXXXXXXX9999",
            None,
            None,
            "US",
            "POS",
            "BLOCKED",
            "DECLINED",
        ),
        *(
            (
                rank,
                "b",
                plain(0),
                MASKED_CARD,
                10.0,
                None,
                "US",
                "POS",
                "LOW",
                "APPROVED",
            )
            for rank in range(3, 51)
        ),
    ],
    [*[named("b")] * 60, named("a", card_number=STOLEN_CARD, amount=None)]
    + [named("c", 1, merchant_id="shady"), txn(2, amount=None)],
)
example(
    dashboards.high_amount_search,
    [
        (rank, f"x {7 - rank}", "x", 5007.0 - rank, None, "US", 6)
        for rank in range(1, 6)
    ],
    make_txn_sequence("x", range(5000, 5007)),
)
example(
    dashboards.merchant_city_search,
    [("a", "e-Market market", "PORT", 2), ("c", None, "(port)", 1)],
    [
        named("a", merchant_name="e-Market market", city="PORT"),
        named("c", city="(port)"),
    ]
    + [named("b", merchant_name="Supermarket márket", city="port2")],
)
example(
    dashboards.atm_radius_search,
    [("by the date line", 2, 1, 20.0), ("alone", 0, 0, 0.0)],
    [txn(latitude=0, longitude=longitude) for longitude in (179.9, -179.66, -179.64)],
    merchant_profiles=[
        {
            "merchant_id": merchant_id,
            "category": category,
            "latitude": 0,
            "longitude": longitude,
        }
        for merchant_id, category, longitude in [
            ("by the date line", "ATM", 179.9),
            ("alone", "ATM", 0),
            ("shop", "atm", 180),
        ]
    ],
)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Yield a future per selected example. They run concurrently because one small plan leaves most cores idle."""

    def run_example(name, data_dir):
        plan, tables, expected = EXAMPLES[name]
        assert_rows_equal(
            plan(spark.newSession(), str(write_tables(data_dir, tables))), expected
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_plan_returns_expected_rows(outcomes, name):
    outcomes[name].result()
