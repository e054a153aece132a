"""Tests for strict JSON decoding. The payloads are synthetic and intentionally malformed."""

from __future__ import annotations

import json
from random import Random

from pyspark.sql.functions import inline

from tests.builders import lookups, message, messages
from tests.compare import assert_rows_equal
from tillwatch.operators.decoding import (
    decode,
    has_field,
    has_value,
    value_of,
    violations,
)
from tillwatch.operators.quality import profile_fields, find_unmasked_card_numbers
from tillwatch.operators.screening import route_messages
from tillwatch.schemas import RAW_PAYLOAD, SCREENED_PAYLOAD


def decoded(spark, payloads, fields=RAW_PAYLOAD):
    return decode(messages(spark, map(message, payloads)), fields)


def test_payload_must_be_a_single_strict_json_object(spark):
    valid_payloads = [
        "{}",
        ' \n{"amount": 1}\t',
        '{"deep": {"amount": "x"}, "AMOUNT": "x"}',
    ]
    invalid_payloads = [
        *(None, "", "null", "[]", "[{}]", "7", '"{}"', "timed out", '{"amount": 1'),
        *("{} x", "{}{}", "{},{}", "{}}", "{}]", "{},0]"),
        *(
            "{'amount': 1}",
            "{amount: 1}",
            '{"amount": 1,}',
            '{"amount": 01}',
            '{"amount": NaN}',
            '{"amount": +1}',
        ),
        *('{"city": "a\tb"}', '{"city": "\\x41"}', '{"amount": 1 /* cents */}'),
    ]
    expected = [
        (payload, payload in valid_payloads, payload in valid_payloads)
        for payload in valid_payloads + invalid_payloads
    ]
    assert_rows_equal(
        decoded(spark, valid_payloads + invalid_payloads).select(
            "payload", "is_object", "valid"
        ),
        expected,
    )


def test_numbers_must_fit_their_declared_type(spark):
    cases = [
        ('{"amount": 12, "event_time": -9223372036854775808}', True, 12.0, -(2**63)),
        ('{"amount": 1e2, "event_time": 1e2}', False, 100.0, None),
        ('{"amount": 100000000000000000000, "event_time": 1.0}', False, 1e20, None),
        ('{"event_time": 9223372036854775808, "amount": 0.1}', False, 0.1, None),
        ('{"amount": "12.50", "event_time": 1}', False, None, 1),
        ('{"amount": "NaN", "event_time": 1}', False, None, 1),
        ('{"amount": {"event_time": 2}, "event_time": 1}', False, None, 1),
        ('{"amount": [1, [2]], "event_time": 1}', False, None, 1),
    ]
    decoded_df = decoded(spark, [payload for payload, *_ in cases])
    value_cols = value_of("amount", RAW_PAYLOAD), value_of("event_time", RAW_PAYLOAD)
    assert_rows_equal(decoded_df.select("payload", "valid", *value_cols), cases)


def test_distinguishes_missing_null_and_mistyped_fields(spark):
    cases = [
        ("{}", False, False, None),
        ('{"city": null}', True, False, None),
        ('{"city": 7}', True, False, None),
        ('{"\\u0063ity": " \\u00c5\\ud83d\\ude00 "}', True, True, " Å😀 "),
    ]
    decoded_df = decoded(spark, [payload for payload, *_ in cases])
    city_cols = (
        has_field("city"),
        has_value("city", RAW_PAYLOAD),
        value_of("city", RAW_PAYLOAD),
    )
    assert_rows_equal(decoded_df.select("payload", *city_cols), cases)


def test_violations_report_nested_fields_only_when_parent_is_an_object(spark):
    payloads = [
        '{"enrichment": {"blocked": "no", "region": []}}',
        '{"enrichment": "pending", "mcc": 5411}',
        "[]",
    ]
    assert_rows_equal(
        decoded(spark, payloads, SCREENED_PAYLOAD).select(
            inline(violations(SCREENED_PAYLOAD))
        ),
        [
            ("enrichment.blocked", "boolean", "string"),
            ("enrichment.region", "string", "array"),
            ("enrichment", "object", "string"),
            ("mcc", "string", "number"),
            ("$", "object", "other"),
        ],
    )


def test_filtering_on_validity_does_not_reparse_json(spark, capsys):
    decoded(spark, ["{}"]).filter("valid").select("body.*").explain()
    plan = capsys.readouterr().out
    assert plan.count("parseJson") == 1
    assert plan.count("from_json(") == 1


def generate_fuzz_payloads(count: int) -> list[str]:
    """Generate JSON objects with extreme values, inserting or replacing one character in about a third of them."""
    rng = Random(3)
    values = [
        *(
            "0",
            "-0",
            "-0.0",
            "12.50",
            "1E+2",
            "1e-400",
            "1e308",
            "0.1" + "3" * 60,
            "9" * 38,
            "9" * 39,
            "9" * 300,
        ),
        *(
            "9223372036854775807",
            "-9223372036854775809",
            "null",
            "true",
            '""',
            '"NaN"',
            '"12"',
            '"\\u0000\\"\\\\"',
        ),
        *(
            '"😀"',
            '"' + "x" * 3000 + '"',
            "[]",
            "{}",
            '{"": {"`": 1}}',
            '[1, "a", {"b": [2.5]}, null]',
        ),
        *(
            f"[{'9' * 38}, 0.{'1' * 37}]",
            "[" * 200 + "]" * 200,
            '[{"a": 1}, {"A": "x"}, {"a": [], "b": 1}]',
        ),
    ]
    field_names = [
        "amount",
        "event_time",
        "city",
        "mcc",
        "latitude",
        "enrichment",
        "Amount",
        "",
        "a.b",
        "😀",
        "￮",
    ]
    payloads = []
    for _ in range(count):
        fields = rng.sample(field_names, rng.randrange(5)) + [
            f"extra {n}" for n in range(rng.choice([0, 0, 40]))
        ]
        text = (
            "{"
            + ", ".join(
                f'"{name}": {"1" if " " in name else rng.choice(values)}'
                for name in fields
            )
            + "}"
        )
        if rng.random() < 0.33:
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice('{}[]",:\\ \n\x00\x0c﻿/')
                + text[index + rng.randrange(2) :]
            )
        payloads.append(text)
    return payloads


def parse_strict_json_object(payload: str) -> dict | None:
    try:
        parsed = json.loads(payload, parse_constant=int)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def matches_declared_type(value: object, declared_type: str) -> bool:
    if declared_type == "bigint":
        return type(value) is int and -(2**63) <= value < 2**63
    return type(value) in ((int, float) if declared_type == "double" else (str,))


def test_decoding_matches_strict_parser_on_fuzzed_payloads(spark):
    payloads = generate_fuzz_payloads(4000)
    checked_fields = ("amount", "event_time", "city")
    decoded_df = decoded(spark, payloads).select(
        "payload",
        "is_object",
        "valid",
        *(value_of(n, RAW_PAYLOAD) for n in checked_fields),
    )
    for payload, is_object, valid, *values in decoded_df.collect():
        parsed = parse_strict_json_object(payload)
        non_null = {
            name: value
            for name, value in (parsed or {}).items()
            if name in RAW_PAYLOAD and value is not None
        }
        well_typed = {
            name: value
            for name, value in non_null.items()
            if matches_declared_type(value, RAW_PAYLOAD[name])
        }
        well_typed |= (
            {"amount": float(well_typed["amount"])} if "amount" in well_typed else {}
        )
        assert (is_object, valid) == (
            parsed is not None,
            parsed is not None and len(well_typed) == len(non_null),
        ), payload
        assert values == [well_typed.get(name) for name in checked_fields], payload


def test_fuzzed_payloads_do_not_crash_screening_or_audits(spark):
    messages_df = messages(spark, map(message, generate_fuzz_payloads(4000)))
    for row in (
        route_messages(messages_df, lookups(spark)).filter("route <> 'DEAD'").collect()
    ):
        assert parse_strict_json_object(row.payload)["enrichment"][
            "risk_level"
        ], row.payload
    assert profile_fields(messages_df).collect()
    assert find_unmasked_card_numbers(messages_df).count() < 10
