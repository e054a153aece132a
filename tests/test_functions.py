"""Boundary tests for column expressions. The card numbers are synthetic."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql.functions import lit

from tests.compare import assert_rows_equal
from tillwatch.functions import cards, geo, money, times


def check(spark, sql_type, column_fn, cases):
    """Assert that `column_fn` maps each key of `cases`, typed as `sql_type`, to its expected value."""
    df = spark.createDataFrame(list(enumerate(cases)), f"number int, value {sql_type}")
    assert_rows_equal(
        df.select("number", column_fn("value")), list(enumerate(cases.values()))
    )


def test_alert_mask_keeps_first_four_and_last_four_characters(spark):
    cases = {
        "9900111122223333": "9900XXXXXXXX3333",
        "9900 1111 2222 3333": "9900XXXXXXXXXXX3333",
        "9900XXXXXXXX3333": "9900XXXXXXXX3333",
        "1234😀6789": "1234X6789",
        "12345678": "12345678",
        "1234567": "XXXX",
        "": "XXXX",
        None: None,
    }
    check(spark, "string", cards.mask_4_4, cases)


def test_storage_mask_keeps_first_six_and_last_four_characters(spark):
    cases = {
        "9900111122223333": "990011XXXXXX3333",
        "9900XXXXXXXX3333": "9900XXXXXXXX3333",
        "12345678901": "123456X8901",
        "123456\n8901": "123456X8901",
        "1234567890": "1234567890",
        "": "",
        None: None,
    }
    check(spark, "string", cards.mask_6_4, cases)


def test_redacts_only_card_length_digit_sequences(spark):
    cases = {
        "a1234567890123,1234567890123456789b": "a123456XXX0123,123456XXXXXXXXX6789b",
        "1" * 12: "1" * 12,
        "1" * 20: "1" * 20,
        "١" * 16: "١" * 16,
    }
    check(spark, "string", cards.redact_card_numbers, cases)
    check(
        spark,
        "string",
        cards.count_card_numbers,
        dict(zip(cases, [2, 0, 0, 0], strict=True)),
    )


def test_redacts_card_numbers_in_malformed_payloads_regardless_of_format(spark):
    cases = {
        '{"card_number": "9900 1111 2222 3333", "amount"': '{"card_number": "XXXX", "amount"',
        '{"card_number":"990011112222': '{"card_number":"XXXX',
        "declined 9900111122223333": "declined 990011XXXXXX3333",
    }
    check(spark, "string", cards.redact_payload, cases)


def test_to_cents_rounds_half_up_on_the_floating_point_value(spark):
    check(
        spark,
        "double",
        money.to_cents,
        {1.005: 1.0, 0.125: 0.13, -0.125: -0.12, 1e30: 1e30, None: None},
    )


def test_amount_bucket_lower_bounds_are_inclusive(spark):
    cases = {
        None: "MICRO_<50",
        -80.0: "MICRO_<50",
        49.99: "MICRO_<50",
        50.0: "SMALL_50-200",
        200.0: "MEDIUM_200-1K",
        1000.0: "LARGE_1K-5K",
        4999.99: "LARGE_1K-5K",
        5000.0: "XLARGE_>5K",
    }
    check(spark, "double", money.amount_bucket, cases)


def test_parses_only_well_formed_timestamps(spark):
    valid_cases = {
        "2024-01-15T03:00:00+09:00": datetime(2024, 1, 14, 18),
        "2024-02-29T03:00:00.5": datetime(2024, 2, 29, 3, 0, 0, 500_000),
        "2024-01-15T03:00:00.000001Z": datetime(2024, 1, 15, 3, 0, 0, 1),
        "2024-01-15T03:00:00-18:00": datetime(2024, 1, 15, 21),
    }
    invalid_inputs = [
        "2025-02-29T03:00:00",
        "2024-01-15T24:00:00",
        "2024-01-15T03:00:60",
        "2024-01-15 03:00:00",
        "2024-01-15T03:00:00.",
        "2024-01-15T03:00:00.1234567",
        "2024-01-15T03:00:00+18:01",
        "2024-01-15T03:00:00+0900",
        "2024-01-15T03:00:00Z\n",
        " 2024-01-15T03:00:00",
        "2024-01-15",
    ]
    check(
        spark, "string", times.parse_time, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_floor_to_aligns_windows_before_and_after_the_epoch(spark):
    check(
        spark,
        "bigint",
        lambda value: times.floor_to(value, 60),
        {59: 0, 60: 60, -1: -60, -60: -60},
    )


def test_distance_uses_shortest_great_circle_arc(spark):
    km_per_degree = math.pi * 6371 / 180
    cases = {
        179.0: 0.0,
        -179.0: 2 * km_per_degree,
        -1.0: 180 * km_per_degree,
        None: None,
    }
    check(
        spark,
        "double",
        lambda lon: geo.distance_km(lit(0.0), lit(179.0), lit(0.0), lon),
        cases,
    )
