"""Rounding, aggregation and bucketing of monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, when

from tillwatch.functions.columns import ColumnOrName, to_column

# Bucket labels mapped to their exclusive upper bounds. All remaining amounts fall into the top bucket.
AMOUNT_BUCKETS = {
    "MICRO_<50": 50,
    "SMALL_50-200": 200,
    "MEDIUM_200-1K": 1000,
    "LARGE_1K-5K": 5000,
}
TOP_AMOUNT_BUCKET = "XLARGE_>5K"

# Doubles of this magnitude or larger are already integers and may overflow the long that `floor` returns.
_MAX_EXACT_INTEGER = 2.0**53


def to_cents(value: ColumnOrName) -> Column:
    """Round to two decimals, with ties toward positive infinity. Uses binary floating point, so 1.005 gives 1.0."""
    shifted = to_column(value) * 100.0 + 0.5
    return (
        when(F.abs(shifted) < _MAX_EXACT_INTEGER, floor(shifted)).otherwise(shifted)
        / 100.0
    )


def total(amount: ColumnOrName = "amount") -> Column:
    """Sum the non-null amounts in a group and round to two decimals, returning 0 if there are none."""
    return to_cents(coalesce(F.sum(amount), lit(0.0)))


def amount_bucket(amount: ColumnOrName = "amount") -> Column:
    """Return the bucket label for an amount, treating null as 0."""
    amount_or_zero = coalesce(amount, lit(0.0))
    bucket_cases = [
        when(amount_or_zero < upper_bound, label)
        for label, upper_bound in AMOUNT_BUCKETS.items()
    ]
    return coalesce(*bucket_cases, lit(TOP_AMOUNT_BUCKET))
