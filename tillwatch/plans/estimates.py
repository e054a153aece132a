"""Approximate queries backed by bounded-size sketches."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.columns import all_not_null
from tillwatch.operators import sketches
from tillwatch.operators.summaries import count_by
from tillwatch.schemas import to_ddl
from tillwatch.sources.dataset import Dataset
from tillwatch.storage.scratch import materialize, save, create_scratch_path
from tillwatch.storage.table import Table
from tillwatch.streaming.job import Stage, StreamJob

log = logging.getLogger(__name__)


def approx_unique_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards per country and day from stored sketches, merging them for rollup totals."""
    daily_sketches = sketches.daily_card_sketches(
        Dataset(spark, data_dir).transactions()
    )
    return sketches.unique_cards(
        save(daily_sketches, create_scratch_path(spark, "card-sketches"))
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper-percentile amounts per merchant category and country as spending baselines."""
    return sketches.amount_percentiles(Dataset(spark, data_dir).transactions())


def stream_heavy_hitters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track the cards and merchants that account for at least 1% of the stream, using fixed-size state.

    Rerunning with the same `work_dir` resumes from the checkpoint and processes only new files.
    """
    base_dir = work_dir or create_scratch_path(spark, "heavy-hitters")
    heavy_hitters = sketches.heavy_hitters(
        Dataset(spark, data_dir).stream("card_transactions")
    )
    table = Table(spark, f"{base_dir}/board", [], to_ddl(dict(heavy_hitters.dtypes)))
    stage = Stage(
        "leaders",
        heavy_hitters,
        lambda df, _: table.rewrite(table.partitions(), df),
        output_mode="complete",
    )
    StreamJob(f"{base_dir}/checkpoints", [[stage]]).drain()
    return table.read()


def blocklist_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a blocklist Bloom filter (no false negatives) and return its result and actual membership for each card."""
    data = Dataset(spark, data_dir)
    path = create_scratch_path(spark, "card-filter")
    sketches.CardBloomFilter.build(data.blocklist()).save(path)
    bloom_filter = sketches.CardBloomFilter.load(spark, path)
    log.info("the blocklist filter takes at most %d bytes", bloom_filter.size_bytes)
    cards = materialize(
        count_by(
            data.transactions().filter(all_not_null("card_number")), "card_number"
        ),
        "cards",
    )
    return bloom_filter.with_listed(cards, data.blocklist()).select(
        "card_number", "transactions", "listed", "maybe_listed"
    )
