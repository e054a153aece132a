"""Heuristic risk scoring, risk levels, and the fraud label used to evaluate the score."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, floor, least, lit, when

from tillwatch.functions.columns import ColumnOrName, to_column
from tillwatch.functions.times import has_local_hour

RISK_COMPONENTS = (
    "merchant_part",
    "unverified_part",
    "country_part",
    "amount_part",
    "channel_part",
    "night_part",
)

# Weights of the six risk score components.
FRAUD_RATE_WEIGHT = 10
DEFAULT_FRAUD_RATE = 0.01
UNVERIFIED_WEIGHT = 0.15
COUNTRY_WEIGHT = 0.2
AMOUNT_THRESHOLD_WEIGHTS = {5000: 0.2, 2000: 0.1, 1000: 0.05}
ONLINE_WEIGHT = 0.05
NIGHT_WEIGHT = 0.05
NIGHT_HOURS = (1, 2, 3, 4, 5)

# Exclusive lower bound on the score for each risk level.
RISK_LEVEL_THRESHOLDS = {"HIGH": 0.5, "MEDIUM": 0.2}

POINTS_PER_UNIT = 10_000


def risk_components(merchant: Column, country_multiplier: Column) -> dict[str, Column]:
    """Return the six components of a transaction's risk score, each 0 where it does not apply.

    `merchant` is the registry struct, or null if the merchant is not in the registry.
    """
    amount = col("amount")
    components = (
        when(
            merchant.isNotNull(),
            coalesce(merchant.fraud_rate, lit(DEFAULT_FRAUD_RATE)) * FRAUD_RATE_WEIGHT,
        ),
        when(~merchant.verified, UNVERIFIED_WEIGHT),
        (country_multiplier - 1.0) * COUNTRY_WEIGHT,
        coalesce(
            *(
                when(amount > threshold, weight)
                for threshold, weight in AMOUNT_THRESHOLD_WEIGHTS.items()
            )
        ),
        when(col("channel") == "ONLINE", ONLINE_WEIGHT),
        when(has_local_hour("txn_timestamp", NIGHT_HOURS), NIGHT_WEIGHT),
    )
    return {
        name: coalesce(component, lit(0.0))
        for name, component in zip(RISK_COMPONENTS, components, strict=True)
    }


def risk_score() -> Column:
    """Sum the component columns, round to four decimals and cap at 1. Low-risk countries can make it negative."""
    raw_score = reduce(operator.add, map(col, RISK_COMPONENTS))
    return least(risk_points(raw_score) / POINTS_PER_UNIT, lit(1.0))


def risk_points(score: ColumnOrName = "risk_score") -> Column:
    """Convert a score to integer basis points for exact grouping and comparison."""
    return floor(to_column(score) * POINTS_PER_UNIT + 0.5)


def risk_level(score: ColumnOrName = "risk_score") -> Column:
    """Classify a risk score as HIGH, MEDIUM or LOW."""
    level_cases = [
        when(to_column(score) > threshold, level)
        for level, threshold in RISK_LEVEL_THRESHOLDS.items()
    ]
    return coalesce(*level_cases, lit("LOW"))


def fraud_label(flag: ColumnOrName = "risk_flag") -> Column:
    """Return 1 for a flag that starts with SUSPICIOUS, 0 for NORMAL, and null otherwise."""
    flag = to_column(flag)
    return when(flag.startswith("SUSPICIOUS"), 1).when(flag == "NORMAL", 0)
