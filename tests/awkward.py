"""Small synthetic input tables that cover edge cases. Malformed payloads are intentional.

The data includes boundary values for every threshold, tied timestamps, timestamps on window boundaries, nulls in
every nullable column, skew towards one card and one merchant, and one heavily duplicated transaction.
"""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.builders import (
    T0,
    make_arrow_table,
    block,
    make_timestamp,
    merchant,
    message,
    to_payload,
)
from tillwatch.operators.metrics import COUNTERS, PANEL_METRICS
from tillwatch.schemas import (
    AGGREGATE_TOPIC,
    ALERT_TOPIC,
    BLOCKED_TOPIC,
    ENRICHED_TOPIC,
    RAW_TOPIC,
    TABLE_SCHEMAS,
)

DAY_MS = 86_400_000
CARDS = (
    ["9900770000000001"] * 14
    + [f"9911{n:08d}2222" for n in range(16)]
    + ["", "1234567", "9911 0000 0000 2222"]
)
MERCHANTS = (
    ["M1"] * 6 + [f"M{n}" for n in range(2, 14)] + ["", "m1", "Ünlisted", CARDS[15]]
)
COUNTRIES = ["US"] * 6 + ["XA", "XB", "XC", "", "us", "XA ", "Other"]
AMOUNTS = [
    -700.0,
    0.0,
    0.01,
    49.99,
    50.0,
    199.99,
    200.0,
    500.0,
    500.01,
    1000.0,
    1000.01,
    2000.0,
    5000.0,
    5000.01,
    1e9,
]
NAMES = [
    "e-Market",
    "Supermarket",
    " PORT  market ",
    "Márket",
    "port́",
    'the "Port"',
    "市場 market",
    "market2",
    "",
]
PLACES = [
    (0, 0),
    (0.2, -0.2),
    (10, 179.9),
    (10, -179.9),
    (89.9, 0),
    (89.9, 180),
    (90, 45),
    (91, 0),
    (48, 2),
    (48.4, 2),
]
TIMES = [
    "2025-03-01T03:00:00+09:00",
    "2025-03-02T23:59:59.999999-18:00",
    "2025-03-02T05:59:59.5",
    "2025-03-02T01:00:00+18:01",
    "2025-02-30T02:10:00Z",
    "2025-03-02 02:10:00",
    "2025-03-02T24:00:00Z",
    "2025-03-02T02:10:00Z\n",
    "2025-06-01T06:00:00Z",
    "1500-01-01T02:00:00Z",
    "",
]
GAPS_MS = [0, 0, 1, 50, 999, 1000, 4000, 4000, 9000, 30_000, 60_000]
DELAYS_MS = [
    0,
    0,
    100,
    100,
    1000,
    2500.5,
    4999,
    5000,
    5000,
    -1000,
    5000.001,
    5001,
    400_000,
    2 * DAY_MS,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "timed out",
    '{"amount": 1',
    '{"amount": 1} {}',
    "{}",
    " { } ",
    "7",
]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return data_dir


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    txns = _generate_transactions(rng, 900)
    txns += rng.choices(txns, k=30) + [txns[450]] * 200
    rng.shuffle(txns)
    risk_by_country = {"US": 1.0, "XA": 0.85, "XB": 2.5}
    return {
        "card_transactions": txns,
        "raw_messages": [
            _make_message(rng, to_payload(row), row, RAW_TOPIC)
            for row in _generate_transactions(rng, 500)
        ],
        "topic_messages": [
            _make_downstream_message(rng, row)
            for row in _generate_transactions(rng, 900)
        ],
        "card_blocklist": [_block(rng, entry_id) for entry_id in range(12)],
        "merchant_registry": [_version(rng, version_id) for version_id in range(90)],
        "merchant_profiles": [
            {
                "merchant_id": f"A{i}",
                "category": category,
                "latitude": lat,
                "longitude": lon,
            }
            for i, (category, (lat, lon)) in enumerate(
                [
                    ("atm", (0, 0)),
                    *(("ATM", coords) for coords in [*PLACES, (None, 1), (-40, -40)]),
                ]
            )
        ],
        "card_profiles": [
            {"card_number": card, "home_country": rng.choice([*COUNTRIES, None])}
            for card in sorted(set(CARDS))[::2]
        ],
        "country_risk": [
            {
                "country": code,
                "tier": "LOW",
                "risk_multiplier": risk,
                "region": "WEST",
                "timezone": "UTC",
            }
            for code, risk in risk_by_country.items()
        ],
        "country_coords": [
            {"country": code, "lat": 30 * risk, "lon": -60 * risk}
            for code, risk in risk_by_country.items()
        ],
        "metric_samples": _generate_samples(rng),
    }


def _with_nulls(rng: Random, row: dict, null_rate: float = 0.03) -> dict:
    return {
        name: None if rng.random() < null_rate else value for name, value in row.items()
    }


def _generate_transactions(rng: Random, count: int) -> list[dict]:
    rows, ms = [], 0
    for i in range(count):
        ms += (
            rng.choice(GAPS_MS)
            if rng.random() < 0.96
            else rng.choice([120_000, 599_999, 600_000, 3_600_000])
        )
        if rng.random() < 0.05:
            ms += -ms % 60_000
        if i % (count // 5) == count // 10:
            ms += rng.choice([6, 7, 8]) * DAY_MS
        latitude, longitude = rng.choice(PLACES)
        details = {
            "card_number": rng.choice(CARDS),
            "card_type": rng.choice(["CREDIT", "DEBIT", "UNKNOWN"]),
            "amount": (
                rng.choice(AMOUNTS) if rng.random() < 0.4 else rng.randrange(9000) / 100
            ),
            "merchant_id": rng.choice(MERCHANTS),
            "merchant_name": rng.choice(NAMES),
            "merchant_category": rng.choice(["DINING", "DINING", "GEMS", ""]),
            "country": rng.choice(COUNTRIES),
            "city": rng.choice(NAMES),
            "latitude": latitude,
            "longitude": longitude,
            "channel": rng.choice(["POS", "POS", "ATM", "ONLINE", "online"]),
            "risk_flag": rng.choice(["NORMAL"] * 9 + ["SUSPICIOUS_VELOCITY", "normal"]),
            "txn_timestamp": (
                rng.choice(TIMES)
                if rng.random() < 0.3
                else make_timestamp(ms).isoformat()
            ),
            "event_time": rng.choices(
                [T0 + ms, (T0 + ms) // 1000, T0 + ms + 50 * DAY_MS, -ms], [97, 1, 1, 1]
            )[0],
        }
        # Exclude the longest delay near the end so that the last hour of arrivals still contains transactions.
        delay_ms = rng.choice(DELAYS_MS if i < 0.9 * count else DELAYS_MS[:-1])
        required_fields = {
            "transaction_id": f"{rng.getrandbits(48):x}",
            "received_at": make_timestamp(ms + delay_ms),
        }
        rows.append(_with_nulls(rng, details) | required_fields)
    return rows


def _corrupt_fields(rng: Random, fields: dict) -> dict:
    """Occasionally drop a field, change its type, or add unexpected fields."""
    target_key = rng.choice(list(fields))
    draw = rng.random()
    if draw < 0.15:
        return {key: value for key, value in fields.items() if key != target_key}
    if draw < 0.3:
        return fields | {
            target_key: rng.choice(["12.50", 7, 7.0, True, [1], {"amount": "x"}])
        }
    if draw < 0.35:
        memo = "read out 9911000000012222, 1234567890123 and 12345678901234567890"
        return fields | {"memo": memo, "Amount": "x", "terminal": {"amount": "n/a"}}
    return fields


def _make_message(rng: Random, fields: dict, transaction: dict, topic: str) -> dict:
    json_options = {
        "ensure_ascii": rng.random() < 0.5,
        "indent": rng.choice([None, None, 1]),
    }
    text = json.dumps(_corrupt_fields(rng, fields), **json_options)
    payload = rng.choice(MALFORMED_PAYLOADS) if rng.random() < 0.05 else text
    return message(
        payload,
        topic=topic,
        partition_id=rng.randrange(3),
        received_at=transaction["received_at"],
    )


def _make_downstream_message(rng: Random, row: dict) -> dict:
    weights = {
        ENRICHED_TOPIC: 60,
        BLOCKED_TOPIC: 8,
        ALERT_TOPIC: 20,
        AGGREGATE_TOPIC: 10,
        "a/b": 1,
        "": 1,
    }
    (topic,) = rng.choices(list(weights), list(weights.values()))
    window_start = T0 + rng.randrange(3) * 300_000 + rng.randrange(2) * 9 * DAY_MS
    if topic == ALERT_TOPIC:
        fields = {
            "alert_type": rng.choice(["VELOCITY_ATTACK", "GEO_HOPPING", ""]),
            "severity": rng.choice(["HIGH", "CRITICAL"]),
            "card_number": row["card_number"],
            "detected_at": window_start + rng.randrange(8),
            "window_start": rng.choice([window_start, None]),
            "second_time": rng.choice([TIMES[0], "", None]),
            "transaction_amount": rng.choice([600, 600.0, None]),
        }
    elif topic == AGGREGATE_TOPIC:
        counts = {
            name: rng.randrange(3)
            for name in ("transaction_count", "unique_cards", "high_risk_count")
        }
        fields = {
            "country": row["country"],
            "window_start": window_start,
            "total_amount": row["amount"],
            **counts,
        }
    else:
        risk_level = rng.choice(["LOW", "HIGH", "high", None])
        enrichment = {
            "blocked": topic == BLOCKED_TOPIC,
            "risk_level": risk_level,
            "block_check_latency_ms": rng.random(),
        }
        fields = to_payload(row) | {"enrichment": _corrupt_fields(rng, enrichment)}
    return _make_message(rng, _with_nulls(rng, fields, 0.02), row, topic)


def _block(rng: Random, entry_id: int) -> dict:
    details = _with_nulls(
        rng,
        {"reason": f"R{entry_id}", "severity": "MEDIUM", "reported_by": "desk"},
        0.3,
    )
    return block(
        rng.choice([*CARDS[14:18], "", "unused"]),
        entry_id,
        rng.randrange(5) * 7 * DAY_MS,
        **details,
    )


def _version(rng: Random, version_id: int) -> dict:
    fraud_rate = rng.choice([0, 0.005, 0.03, 0.0999])
    details = {
        "fraud_rate": fraud_rate,
        "verified": rng.random() < 0.6,
        "risk_score": 0.4,
    }
    merchant_id = rng.choice([*MERCHANTS[:14], "", "idle"])
    return merchant(
        merchant_id,
        version_id,
        rng.randrange(1, 40) * DAY_MS,
        **_with_nulls(rng, details, 0.2),
    )


def _generate_samples(rng: Random) -> list[dict]:
    gauge_values = {
        "up": [0, 1],
        "job_uptime_ms": [0, 15],
        "heap_used_bytes": [90, 91, 99],
        "heap_max_bytes": [0, 100, 100],
    }
    rows = []
    for metric in sorted({*PANEL_METRICS, *COUNTERS, "Up"}):
        for host, num_samples in (("", 400), ("b", 40)):
            ms, reading = 0, 0.0
            for step in range(num_samples):
                ms += 15_000 * (40 if step % 97 == 96 else 1)
                if metric in COUNTERS:
                    reading = (
                        0.0
                        if rng.random() < 0.03
                        else reading + rng.choice([0, 0, 0, 0.25, 1])
                    )
                elif rng.random() < 0.06:
                    reading = float(rng.choice(gauge_values.get(metric, [0.1, 0.7])))
                reported_value = rng.choices([reading, None, float("nan")], [94, 3, 3])[
                    0
                ]
                series = {"metric": metric, "job": "j", "host": host, "task": ""}
                rows.append(
                    series | {"ts": make_timestamp(ms), "reading": reported_value}
                )
    return rows + rng.choices(rows, k=200)
