"""Skew-resistant ordered calculations per key that never send an entire hot key to one task.

A plain window partitioned by card sorts all of a card's rows in one task, and one pooled card can hold a third of
the table. `OrderedGroups` splits hot keys into evenly sized chunks, runs the window within each chunk, and combines
the result with an aggregate of the preceding chunks. This matches the plain window for any chunk boundaries.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    greatest,
    lag,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tillwatch.functions.columns import ColumnOrName
from tillwatch.operators.joins import lookup
from tillwatch.operators.projections import with_insertion_index
from tillwatch.operators.sizing import fits_broadcast
from tillwatch.session import get_shuffle_partitions
from tillwatch.storage.scratch import materialize, materialize_if_needed

CHUNKS_PER_TASK = 4
MAX_CHUNKS = 20_000
SAMPLES_PER_CHUNK = 20


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`. Create with `OrderedGroups.of` and get the result with `rows`."""

    pieces: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_cuts: bool
    has_windows: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Group and order `df`. Keys must not be null; without keys, all rows form one group.

        Rows that tie on `keys` and `order_by` must be exact duplicates. `with_previous` deduplicates them.
        """
        key_hash = f"xxhash64({', '.join(['0', *keys])})"
        sort_key = struct(expr(key_hash).alias("key_hash"), *order_by)
        df = materialize_if_needed(df, "sequences")
        bounds = _sample_hot_key_boundaries(df, sort_key)
        if any(bound == next_bound for bound, next_bound in pairwise(bounds)):
            # A boundary cannot split duplicates. If they alone would fill a chunk, deduplicate map-side first.
            df = materialize(df.distinct(), "sequences")
            bounds = _sample_hot_key_boundaries(df, sort_key)
        if bounds:
            hot_key_hashes = ", ".join(
                sorted({f"{bound['key_hash']}L" for bound in bounds})
            )
            bounds_array = from_json(
                lit(json.dumps(bounds)),
                ArrayType(df.select(sort_key).schema[0].dataType),
            )
            flagged = df.withColumn(
                "_is_cut", expr(f"{key_hash} IN ({hot_key_hashes})")
            )
            chunks = with_insertion_index(
                flagged,
                "_piece",
                sort_array(bounds_array),
                when(col("_is_cut"), sort_key),
                len(bounds),
            )
        else:
            chunks = df.withColumns({"_is_cut": lit(False), "_piece": lit(0)})
        return cls(chunks, tuple(keys), tuple(order_by), bool(bounds))

    def rows(self) -> DataFrame:
        """Return the rows with all added columns, dropping the internal chunking columns."""
        return self.pieces.drop("_is_cut", "_piece")

    def with_columns(self, columns: dict[str, Column]) -> OrderedGroups:
        """Add columns computed from the current row only."""
        return replace(self, pieces=self.pieces.withColumns(columns))

    def with_previous(self, *columns: str) -> OrderedGroups:
        """Deduplicate and add `previous`, a struct of the preceding row's order columns and `columns`, or null."""
        record = struct(*self.order, *columns)
        lagged = self._extend(
            {"previous": (lag(record).over(self._in_piece()), record)}, F.max, coalesce
        )
        is_duplicate = " AND ".join(
            [
                "previous IS NOT NULL",
                *(f"previous.{name} <=> {name}" for name in self.order),
            ]
        )
        return replace(lagged, pieces=lagged.pieces.filter(f"NOT ({is_duplicate})"))

    def with_running_sum(self, **values: ColumnOrName) -> OrderedGroups:
        """Add a per-key running sum for each named value, including the current row. Values must not be null."""
        window = self._in_piece().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        column_specs = {
            name: (F.sum(value).over(window), value) for name, value in values.items()
        }
        return self._extend(
            column_specs,
            F.sum,
            lambda chunk_sum, prefix_sum: chunk_sum + coalesce(prefix_sum, lit(0)),
        )

    def with_running_max(
        self, include_own: bool = True, **values: ColumnOrName
    ) -> OrderedGroups:
        """Add a per-key running maximum for each named value, including the current row if `include_own` is set."""
        window = self._in_piece().rowsBetween(
            Window.unboundedPreceding, 0 if include_own else -1
        )
        column_specs = {
            name: (F.max(value).over(window), value) for name, value in values.items()
        }
        return self._extend(column_specs, F.max, greatest)

    def _in_piece(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_is_cut", "_piece").orderBy(*self.order)

    def _extend(
        self,
        column_specs: dict[str, tuple[Column, ColumnOrName]],
        aggregate: Callable[[ColumnOrName], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Add columns, each given as (window expression within a chunk, value to aggregate over preceding chunks)."""
        chunks = self.pieces.withColumns(
            {name: window_expr for name, (window_expr, _) in column_specs.items()}
        )
        if not self.has_cuts:
            return replace(self, pieces=chunks)
        chunk_keys = [*self.keys, "_piece"]
        prefix_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_piece")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_struct = struct(
            *(aggregate(name).over(prefix_window).alias(name) for name in column_specs)
        )
        prefix_aggregates = (
            self.pieces.filter("_is_cut")
            .groupBy(*chunk_keys)
            .agg(
                *(
                    aggregate(value).alias(name)
                    for name, (_, value) in column_specs.items()
                )
            )
            .select(*chunk_keys, prefix_struct.alias("_carry"))
        )
        if self.has_windows:
            # Truncate the lineage, or each chained step would contain two copies of the plan before it.
            prefix_aggregates = materialize(prefix_aggregates, "carried")
        # One row per hot-key chunk, so the broadcast is bounded by MAX_CHUNKS regardless of data size.
        joined = chunks.join(broadcast(prefix_aggregates), chunk_keys, "left")
        combined = {
            name: combine(col(name), col("_carry")[name]) for name in column_specs
        }
        return replace(
            self, pieces=joined.withColumns(combined).drop("_carry"), has_windows=True
        )


def _sample_hot_key_boundaries(df: DataFrame, sort_key: Column) -> list[dict]:
    """Return evenly spaced boundaries in the global sort order, for keys large enough to contain more than one.

    They come from a random sample whose size depends only on the chunk count. They affect load balancing, not results.
    """
    chunk_count = min(
        CHUNKS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_CHUNKS
    )
    fraction = min(1.0, chunk_count * SAMPLES_PER_CHUNK / max(1, df.count()))
    sorted_samples = sort_array(collect_list(sort_key))
    candidates = F.filter(
        sorted_samples, lambda _, index: (index + 1) % SAMPLES_PER_CHUNK == 0
    )
    bounds = json.loads(df.sample(fraction, seed=0).agg(to_json(candidates)).first()[0])
    bounds_per_key = Counter(bound["key_hash"] for bound in bounds)
    return [bound for bound in bounds if bounds_per_key[bound["key_hash"]] > 1]


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Return the exact median of non-null `value_col` per key as `name`. Even counts use the lower middle value."""
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("ties"))
    groups = OrderedGroups.of(counts, keys, [value_col])
    median_ranks = (
        groups.rows().groupBy(*keys).agg(expr("(sum(ties) + 1) div 2").alias("middle"))
    )
    ranked = lookup(
        groups.with_running_sum(last_rank="ties").rows(), median_ranks, keys, "inner"
    )
    return ranked.filter("last_rank - ties < middle AND middle <= last_rank").select(
        *keys, col(value_col).alias(name)
    )


def as_of_join(
    facts: DataFrame,
    updates: DataFrame,
    key: str,
    *,
    at: str,
    since: str,
    version: str,
    name: str,
) -> DataFrame:
    """Add the struct `name`: the key's update with the highest `version` among those where `since` <= `at`.

    It is null if there is no such update. Facts are never fanned out across all the updates for their key.
    """
    record = struct(
        version, *(column for column in updates.columns if column not in (key, version))
    )
    history = updates.select(key, col(since).alias(at), record.alias(name))
    if fits_broadcast(updates):
        return _broadcast_as_of_join(facts, history, key, at, name)
    return _sort_merge_as_of_join(facts, history, key, at, name)


def _broadcast_as_of_join(
    facts: DataFrame, history: DataFrame, key: str, at: str, name: str
) -> DataFrame:
    """Broadcast each key's history as sorted arrays and binary search them for each fact."""
    effective = history.withColumn(
        name, F.max(name).over(Window.partitionBy(key).orderBy(at))
    )
    versions = sort_array(collect_list(struct(at, name)))
    timelines = effective.groupBy(key).agg(
        versions[at].alias("_times"), versions[name].alias("_records")
    )
    max_length = history.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    joined = facts.join(broadcast(timelines), key, "left")
    indexed = with_insertion_index(
        joined, "_writes_seen", col("_times"), col(at), max_length
    )
    return indexed.select(
        *facts.columns, get("_records", col("_writes_seen") - 1).alias(name)
    )


def _sort_merge_as_of_join(
    facts: DataFrame, history: DataFrame, key: str, at: str, name: str
) -> DataFrame:
    """Union the fact timestamps with the history, sort by time and forward-fill the highest version."""
    fact_times = facts.filter(col(key).isNotNull()).select(key, at)
    timeline = (
        history.unionByName(fact_times, allowMissingColumns=True)
        .groupBy(key, at)
        .agg(F.max(name).alias("_written"))
    )
    filled = (
        OrderedGroups.of(timeline, [key], [at])
        .with_running_max(**{name: "_written"})
        .rows()
    )
    return lookup(
        facts, filled.filter(col(name).isNotNull()).drop("_written"), [key, at]
    )
