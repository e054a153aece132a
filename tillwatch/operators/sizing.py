"""Size and cost heuristics that inspect a DataFrame's query plan without running a job."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Input below this size per core may have too few Parquet row groups to keep every core busy.
_SMALL_BYTES_PER_CORE = 8 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for tables and their aggregates but far too high for joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def needs_shuffle(df: DataFrame) -> bool:
    """Check whether the physical plan of `df` contains a shuffle. Broadcast exchanges do not count."""
    return bool(
        re.search(r"\bExchange\b", df._jdf.queryExecution().executedPlan().toString())
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive work. Large and streaming inputs are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        not df.isStreaming and estimate_size_bytes(df) < cores * _SMALL_BYTES_PER_CORE
    )
    return df.repartition(cores) if is_small else df
