"""Helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, struct, to_json

ColumnOrName = Column | str


def to_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def all_not_null(*col_names: str) -> Column:
    """Return true where none of the columns is null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in col_names))


def all_non_empty(*col_names: str) -> Column:
    """Return true where none of the string columns is null or empty."""
    return expr(
        " AND ".join(f"{name} IS NOT NULL AND {name} <> ''" for name in col_names)
    )


def to_json_object(*fields: ColumnOrName) -> Column:
    """Serialize the columns to a JSON object, preserving their order and including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
