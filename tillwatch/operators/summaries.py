"""Aggregation helpers shared by several reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    count,
    count_distinct,
    max_by,
    min_by,
    row_number,
    struct,
)

from tillwatch.functions.money import total


def deduplicate_transactions(
    transactions: DataFrame, *columns: str | Column
) -> DataFrame:
    """Return one row per transaction with its ID and `columns`. Duplicates are identical and are combined map-side."""
    return transactions.select("transaction_id", *columns).distinct()


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the full last row per key in `order_by` order, with optional `aggregates` over all the key's rows."""
    return _select_row_per_key(max_by, df, keys, order_by, aggregates or {})


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full first row per key in `order_by` order."""
    return _select_row_per_key(min_by, df, keys, order_by, {})


def _select_row_per_key(
    selector,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping,
) -> DataFrame:
    """Select one row per key by aggregating rather than ranking, so hot keys are reduced before the shuffle."""
    record = struct(*(name for name in df.columns if name not in keys))
    selected = df.groupBy(*keys).agg(
        selector(record, struct(*order_by)).alias("picked"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return selected.select(*keys, "picked.*", *aggregates)


def top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top `limit` rows by `order_by` with a 1-based `position`. Each task emits only its local top rows."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery that any other DataFrame can use."""
    return df.agg(aggregate).scalar()


def count_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Count the rows per key as `transactions`."""
    return df.groupBy(*keys).agg(count("*").alias("transactions"))


def activity_aggregates() -> list[Column]:
    """Return aggregate expressions for a group's `transactions` count, exact distinct `cards` and `total_amount`."""
    return [
        count("*").alias("transactions"),
        count_distinct("card_number").alias("cards"),
        total().alias("total_amount"),
    ]
