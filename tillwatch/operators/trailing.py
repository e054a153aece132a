"""Rolling sums over trailing time windows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, explode, lit, pmod, when

from tillwatch.functions.times import floor_to


def trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: int,
    values: Mapping[str, Column],
    include_own: bool = True,
) -> DataFrame:
    """Sum each value over `(t - lookback, t]` per key and distinct integer `t` in `time_col`. Empty sums are 0.

    If `include_own` is false, values at `t` itself are excluded.

    Rows are pre-aggregated by time and split into buckets of width `lookback`, so a window partition has at most
    `2 * lookback` rows even for a hot key. Each trailing window is a prefix of the current bucket plus a suffix of the
    previous one. Both are running sums, so the cost is linear and values outside the window cannot affect precision.
    """
    totals = df.groupBy(*keys, time_col).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    bucket_start = floor_to(time_col, lookback)
    bucketed = totals.withColumn(
        "_block", explode(array(bucket_start, bucket_start + lookback))
    )
    in_current_bucket = col("_block") <= col(time_col)
    offset = pmod(time_col, lit(lookback))
    bucket_window = Window.partitionBy(*keys, "_block")
    prefix_window = bucket_window.orderBy(offset).rowsBetween(
        Window.unboundedPreceding, 0 if include_own else -1
    )
    suffix_window = bucket_window.orderBy(offset.desc(), desc(time_col)).rowsBetween(
        Window.unboundedPreceding, 0
    )

    def sum_over_window(name: str) -> Column:
        prefix_sum = F.sum(when(in_current_bucket, col(name))).over(prefix_window)
        suffix_sum = F.sum(when(~in_current_bucket, col(name))).over(suffix_window)
        return (coalesce(prefix_sum, lit(0)) + coalesce(suffix_sum, lit(0))).alias(name)

    return (
        bucketed.select(*keys, time_col, "_block", *map(sum_over_window, values))
        .filter(in_current_bucket)
        .drop("_block")
    )
