"""Compare the approximate plans with exact results computed in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tillwatch.operators.sketches import (
    PERCENTILES,
    CardBloomFilter,
    amount_percentiles,
    heavy_hitters,
)
from tillwatch.plans import estimates
from tillwatch.sources.topics import FolderLog
from tillwatch.storage.table import BatchId
from tillwatch.streaming.job import Stage, StreamJob


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward):
    return str(data_root / "sf0.1" if request.param == "sample" else awkward)


def stored(data_dir, table="card_transactions"):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def test_approx_distinct_cards_are_within_tolerance_at_every_grouping_level(
    spark, folder
):
    groups = defaultdict(list)
    for row in stored(folder):
        country = row["country"]
        day = row["received_at"].date().isoformat()
        if row["card_number"] is not None and country is not None:
            for key in [
                ("country_day", country, day),
                ("country", country, "*"),
                ("day", "*", day),
                ("all", "*", "*"),
            ]:
                groups[key].append(row["card_number"])
    result = estimates.approx_unique_cards(spark, folder).collect()
    assert sorted(row[:4] for row in result) == sorted(
        (*key, len(cards)) for key, cards in groups.items()
    )
    for row in result:
        assert row.approx_cards == pytest.approx(
            len(set(groups[row[:3]])), rel=0.03, abs=1
        )


def test_percentiles_are_within_rank_error_tolerance(spark, folder):
    groups = defaultdict(list)
    for row in stored(folder):
        if row["amount"] is not None:
            key = tuple(
                "UNKNOWN" if row[name] is None else row[name]
                for name in ("merchant_category", "country")
            )
            groups[key].append(row["amount"])
    result = estimates.approx_amount_percentiles(spark, folder).collect()
    assert sorted(row[:2] for row in result) == sorted(groups)
    for row in result:
        amounts = sorted(groups[row[:2]])
        assert (row.transactions, row.max_amount) == (len(amounts), amounts[-1])
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.002) * len(amounts)), 1)
            max_rank = min(
                math.ceil((quantile + 0.002) * len(amounts)) + 1, len(amounts)
            )
            assert amounts[min_rank - 1] <= estimate <= amounts[max_rank - 1]


def test_large_group_percentiles_stay_accurate_after_merging_many_sketches(spark):
    df = spark.range(3_000_000, numPartitions=40)
    (row,) = amount_percentiles(
        df.selectExpr("'ATM' merchant_category", "'US' country", "1D * id amount")
    ).collect()
    assert (row.transactions, row.max_amount) == (3_000_000, 2_999_999)
    assert {name: row[name] / 3_000_000 for name in PERCENTILES} == pytest.approx(
        PERCENTILES, abs=0.001
    )


def test_heavy_hitters_include_frequent_values_and_exclude_rare_ones(spark, folder):
    rows = stored(folder)
    result = estimates.stream_heavy_hitters(spark, folder).collect()
    for kind, column in (("card", "card_number"), ("merchant", "merchant_id")):
        counts = Counter(row[column] for row in rows if row[column] is not None)
        reported = sorted(
            (row for row in result if row.kind == kind),
            key=lambda row: -row.approx_count,
        )
        assert (
            len(reported)
            >= sum(count >= 0.01 * counts.total() for count in counts.values())
            > 0
        )
        assert reported[0].subject[:6] == counts.most_common(1)[0][0][:6]
        for row, (_, count) in zip(reported, counts.most_common(), strict=False):
            assert row.total == counts.total()
            assert count >= 0.005 * row.total
            assert abs(row.approx_count - count) <= 0.0025 * row.total


def test_heavy_hitters_accumulate_across_restarts_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    log = FolderLog(
        spark, f"{tmp_path}/input", "card_number string, merchant_id string"
    )
    snapshots = []
    heavy_hitters_df = heavy_hitters(log.stream())
    stage = Stage(
        "leaders",
        heavy_hitters_df,
        lambda df, _: snapshots.append(df.collect()),
        output_mode="complete",
    )
    for batch_number in range(3):
        ids_df = spark.range(batch_number * 100_000, (batch_number + 1) * 100_000)
        merchants_df = ids_df.selectExpr(
            "string(NULL) card_number",
            "IF(id % 100 = 0, 'steady', string(id)) merchant_id",
        )
        log.publish(merchants_df, BatchId("test", batch_number))
        StreamJob(f"{tmp_path}/checkpoints", [[stage]]).drain()
    (heavy_hitter,) = snapshots[-1]
    assert (heavy_hitter.subject, heavy_hitter.total) == ("steady", 300_000)
    assert heavy_hitter.approx_count == pytest.approx(3000, abs=300)


def test_blocklist_prefilter_has_no_false_negatives(spark, folder):
    blocklist = {row["card_number"] for row in stored(folder, "card_blocklist")}
    txn_counts = Counter(
        row["card_number"] for row in stored(folder) if row["card_number"] is not None
    )
    result = estimates.blocklist_prefilter(spark, folder).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (card, count, card in blocklist) for card, count in txn_counts.items()
    )
    assert all(row.maybe_listed for row in result if row.listed)
    false_positive_flags = [row.maybe_listed for row in result if not row.listed]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def test_large_bloom_filter_has_bounded_size_and_false_positive_rate(spark):
    def make_cards(start, end):
        return spark.range(start, end).select(
            col("id").cast("string").alias("card_number")
        )

    bloom_filter = CardBloomFilter.build(
        make_cards(0, 50_000).union(make_cards(0, 50_000))
    )
    assert bloom_filter.size_bytes <= 1024 + 4 * 50_000
    assert (
        bloom_filter.with_maybe_listed(make_cards(0, 50_000))
        .filter("NOT maybe_listed")
        .isEmpty()
    )
    assert (
        bloom_filter.with_maybe_listed(make_cards(50_000, 150_000))
        .filter("maybe_listed")
        .count()
        < 1000
    )
