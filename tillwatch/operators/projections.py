"""Row-level transformations that need more than one column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, least, lit, sequence

_RANGE_CHUNK_SIZE = 10_000


def select_with_pushdown_barrier(
    df: DataFrame, columns: Sequence[str], *expressions: str
) -> DataFrame:
    """Select `columns` and expensive, aliased SQL `expressions` while blocking predicate pushdown.

    Spark pushes a filter below the projection it reads from, duplicating the expression at every reference. It does
    not do so below a generator, so the expressions are wrapped in one.
    """
    return df.selectExpr(*columns, f"inline(array(struct({', '.join(expressions)})))")


def with_insertion_index(
    df: DataFrame, output_col: str, sorted_array: Column, value: Column, max_length: int
) -> DataFrame:
    """Add `output_col`: the number of elements <= `value` in a sorted array of up to `max_length` elements.

    The binary search is unrolled so that it is included in whole-stage code generation.
    """
    search = df.select(
        "*",
        sorted_array.alias("_ordered"),
        value.alias("_value"),
        lit(0).alias("_found"),
    )
    for power in reversed(range(max_length.bit_length())):
        stride = 1 << power
        next_index = (
            f"_found + IF(get(_ordered, _found + {stride - 1}) <= _value, {stride}, 0)"
        )
        search = search.withColumn("_found", expr(next_index))
    return select_with_pushdown_barrier(search, df.columns, f"_found AS {output_col}")


def explode_range(
    df: DataFrame, output_col: str, start_col: str, end_col: str, step: int
) -> DataFrame:
    """Repeat each row with `output_col` ranging from `start_col` to `end_col` inclusive, in increments of `step`.

    Each range is first split into chunks and repartitioned across tasks, so it can exceed the maximum array size.
    """
    chunk_span = step * _RANGE_CHUNK_SIZE
    chunks = df.withColumn(
        output_col, explode(sequence(start_col, end_col, lit(chunk_span)))
    ).repartition(output_col)
    chunk_end = least(col(output_col) + (chunk_span - 1), end_col)
    return chunks.withColumn(
        output_col, explode(sequence(output_col, chunk_end, lit(step)))
    )
