"""Lookup joins that handle skewed join keys and lookup tables too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from tillwatch.operators.sizing import fits_broadcast
from tillwatch.storage.scratch import materialize_if_needed

# At most this many keys are treated as hot; every other key then accounts for about 0.1% of the rows or less.
MAX_HOT_KEYS = 1000
MAX_HOT_LOOKUP_ROWS = 100_000
SALT_BUCKETS = 32
_SKETCH_MERGE_BUCKETS = 1024


def lookup(
    facts: DataFrame,
    lookup_table: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Equi-join `facts` to `lookup_table` on `join_keys`; `how` is left, inner, left_semi or left_anti.

    The lookup table is broadcast if it is small enough. Otherwise, fact rows with hot keys are broadcast-joined to
    just the matching lookup rows, and only the evenly distributed remainder is shuffled. Hot keys cannot be
    detected on a streaming DataFrame, so every key is salted instead.
    """
    join_keys = list(join_keys)
    if not fits_broadcast(lookup_table):
        # Size estimates for derived tables are unreliable. Materialize the table to get its actual size.
        lookup_table = materialize_if_needed(lookup_table, "lookup")
    if fits_broadcast(lookup_table):
        return facts.join(broadcast(lookup_table), join_keys, how)
    if facts.isStreaming:
        return _salted_join(facts, lookup_table, join_keys, how)
    # The facts are read three times. Materialize them unless they are a plain scan, or chained lookups multiply that.
    return _hybrid_broadcast_join(
        materialize_if_needed(facts, "facts"), lookup_table, join_keys, how
    )


def salt(*columns: str) -> Column:
    """Hash `columns` to a salt in `[0, SALT_BUCKETS)`, including the Spark partition id to spread duplicate rows."""
    return pmod(F.hash(*columns, spark_partition_id()), lit(SALT_BUCKETS))


def explode_salts() -> Column:
    """Return a generator column that replicates each row once per `salt` value."""
    return explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))


def with_merge_bucket(df: DataFrame) -> DataFrame:
    """Add `_lane`, a bucket for pre-merging per-task sketches. A large scan produces too many for one task to merge."""
    return df.withColumn("_lane", spark_partition_id() % _SKETCH_MERGE_BUCKETS)


def _salted_join(
    facts: DataFrame, lookup_table: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    salted = facts.withColumn("_salt", salt(*facts.columns))
    return salted.join(
        lookup_table.withColumn("_salt", explode_salts()), [*join_keys, "_salt"], how
    ).drop("_salt")


def _hybrid_broadcast_join(
    facts: DataFrame, lookup_table: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    hot_key_hashes = _find_hot_key_hashes(facts, join_keys)
    if not hot_key_hashes:
        return facts.join(lookup_table, join_keys, how)
    is_hot_key = expr(
        f"xxhash64({', '.join(join_keys)}) IN ({', '.join(f'{value}L' for value in hot_key_hashes)})"
    )
    hot_lookup = lookup_table.filter(is_hot_key)
    if hot_lookup.count() <= MAX_HOT_LOOKUP_ROWS:
        hot_lookup = broadcast(hot_lookup)
    return (
        facts.filter(is_hot_key)
        .join(hot_lookup, join_keys, how)
        .unionByName(facts.filter(~is_hot_key).join(lookup_table, join_keys, how))
    )


def _find_hot_key_hashes(facts: DataFrame, join_keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys in `facts`, estimated in a single pass with fixed-size sketches."""
    top_k = expr(
        f"approx_top_k(xxhash64({', '.join(join_keys)}), {MAX_HOT_KEYS}, {4 * MAX_HOT_KEYS})"
    )
    buckets = with_merge_bucket(facts).groupBy("_lane")
    key_counts = buckets.agg(top_k.alias("top"), count("*").alias("lane_rows")).select(
        "lane_rows", inline("top")
    )
    heavy_hitters = key_counts.filter(col("count") * MAX_HOT_KEYS > col("lane_rows"))
    ranked_keys = (
        heavy_hitters.groupBy("item")
        .agg(F.sum("count").alias("rows"))
        .orderBy(desc("rows"))
    )
    return [row.item for row in ranked_keys.take(MAX_HOT_KEYS)]
