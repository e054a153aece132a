"""Numeric transaction features. Features are never null and are not derived from the transaction ID or label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, greatest, lit, log, log1p, rint

from tillwatch.functions.times import seconds_between
from tillwatch.operators.enrichment import RiskTables, with_risk
from tillwatch.operators.ordering import OrderedGroups

TRANSACTION_FEATURES = (
    "log_amount",
    "log_excess",
    "log_fraud_rate",
    "is_rated_merchant",
    "unverified_part",
    "country_part",
    "channel_part",
    "night_part",
)
HISTORY_FEATURES = (
    "haste",
    "prior_haste",
    "unusual_haste",
    "quick_move",
    "amount_above_habit",
)
HISTORY_INPUTS = (
    "transaction_id",
    "card_number",
    "received_at",
    "country",
    "risk_score",
)

# The default for merchants with no fraud rate, and a lower bound that avoids log(0).
_TYPICAL_FRAUD_RATE = 0.003
_MIN_FRAUD_RATE = 0.0005

_LARGE_AMOUNT = 1000.0
_SHORT_GAP_SECONDS = 600.0


def _double_or_zero(column: Column) -> Column:
    return coalesce(column.cast("double"), lit(0.0))


def _quantize(col_name: str) -> Column:
    """Round to a multiple of 1/1024. These values add exactly as doubles, so sums do not depend on partitioning."""
    return rint(col(col_name) * 1024) / 1024


def with_transaction_features(
    transactions: DataFrame, risk_tables: RiskTables
) -> DataFrame:
    """Add the risk score and `TRANSACTION_FEATURES`, which depend only on the current row and the lookup tables."""
    amount = greatest("amount", lit(0.0))
    fraud_rate = col("merchant_record.fraud_rate")
    return with_risk(transactions, risk_tables).withColumns(
        {
            "log_amount": log1p(amount),
            "log_excess": log(greatest(amount / _LARGE_AMOUNT, lit(1.0))),
            "log_fraud_rate": log(
                greatest(
                    coalesce(fraud_rate, lit(_TYPICAL_FRAUD_RATE)), lit(_MIN_FRAUD_RATE)
                )
            ),
            "is_rated_merchant": _double_or_zero(fraud_rate.isNotNull()),
        }
    )


def with_history_features(features_df: DataFrame) -> DataFrame:
    """Return one row per transaction with `HISTORY_FEATURES`, computed from the card's history up to its arrival.

    `features_df` must contain `HISTORY_INPUTS` and `TRANSACTION_FEATURES`.

    - `haste`: how far the gap since the previous transaction falls below ten minutes, on a log scale;
    - `prior_haste`: the previous transaction's `haste`;
    - `unusual_haste`: `haste` minus the card's running mean, since shared cards always have short gaps;
    - `quick_move`: an indicator for a country change within ten minutes, minus the card's running mean;
    - `amount_above_habit`: the log amount minus the card's running mean.
    """
    # A row with a null card number has no history, so it gets its own group.
    group_key = coalesce(
        concat(lit("card "), "card_number"), concat(lit("row "), "transaction_id")
    )
    order_cols = [
        "received_at",
        "log_amount",
        "country",
        "risk_score",
        "transaction_id",
    ]
    lagged_groups = OrderedGroups.of(
        features_df.withColumn("owner", group_key), ["owner"], order_cols
    ).with_previous()

    gap_seconds = seconds_between("previous.received_at", "received_at")
    lag_features = {
        "haste": greatest(log(_SHORT_GAP_SECONDS / (gap_seconds + 1)), lit(0.0)),
        "moved": _double_or_zero(
            (gap_seconds < _SHORT_GAP_SECONDS)
            & (col("country") != col("previous.country"))
        ),
    }
    running_totals = (
        lagged_groups.with_columns(lag_features)
        .with_previous("haste")
        .with_running_sum(
            seen=lit(1),
            all_haste=_quantize("haste"),
            all_moves="moved",
            all_amounts=_quantize("log_amount"),
        )
    )
    running_count = col("seen")
    return running_totals.rows().select(
        *features_df.columns,
        "haste",
        _double_or_zero(col("previous.haste")).alias("prior_haste"),
        (col("haste") - col("all_haste") / running_count).alias("unusual_haste"),
        (col("moved") - col("all_moves") / running_count).alias("quick_move"),
        (col("log_amount") - col("all_amounts") / running_count).alias(
            "amount_above_habit"
        ),
    )
