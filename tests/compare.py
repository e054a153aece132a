"""Helpers for comparing Spark results with DuckDB or plain Python results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.schemas import TABLE_SCHEMAS


def run_sql(data_dir: Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(query))


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.schema.names, types, strict=True)))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot misalign the compared rows."""
    exact_key = repr([None if isinstance(value, float) else [value] for value in row])
    return exact_key, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with naive UTC timestamps."""
    table = _strip_timezones(data.toArrow() if isinstance(data, DataFrame) else data)
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-9)
    return one == other


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | list[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = (
        to_sorted_tuples(expected)
        if isinstance(expected, DataFrame)
        else sorted(expected, key=_sort_key)
    )
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if not all(map(_is_close, *pair))
    ]
    assert (
        len(actual_rows) == len(expected_rows) and not mismatches
    ), f"{len(actual_rows)} rows for {len(expected_rows)}; (got, wanted): {mismatches[:2]}"
    assert {len(row) for row in actual_rows} == {len(row) for row in expected_rows}


def assert_matches_sql(df: DataFrame, data_dir: Path, query: str) -> None:
    """Assert that `df` has the same schema and rows as the result of a DuckDB query."""
    actual = _strip_timezones(df.toArrow())
    expected = _strip_timezones(run_sql(data_dir, query))
    assert (
        actual.schema == expected.schema
    ), f"got\n{actual.schema}\nwanted\n{expected.schema}"
    assert_rows_equal(actual, to_sorted_tuples(expected))
