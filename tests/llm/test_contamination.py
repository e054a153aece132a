from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    keeps_clashing_columns,
    prose,
    load_sample_rows,
    with_clashing_columns,
    words,
)
from tillwatch.llm.arrays import TokenizedTexts
from tillwatch.llm.contamination import (
    HammingIndex,
    MatchConfig,
    SimHashes,
    drop_contaminated,
    find_contamination,
)
from tillwatch.llm.plans import contamination_report
from tillwatch.operators.sizing import needs_shuffle


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).toDF("item_id", "text")


@pytest.mark.parametrize("expanded", [True, False])
@pytest.mark.parametrize("radius", [0, 3, 8, 11, 15])
def test_hamming_index_matches_brute_force_search(radius, expanded):
    rng = Random(radius)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(400)], np.uint64)
    queries = fingerprints ^ np.array(
        [sum(1 << bit for bit in rng.sample(range(64), i % 14)) for i in range(400)],
        "u8",
    )
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    actual = HammingIndex(fingerprints, radius, expanded).within_radius(queries)
    assert set(zip(*actual, strict=True)) == set(zip(*expected, strict=True))


@pytest.mark.parametrize("size", [12, 85, 300])
def test_sliding_window_simhashes_match_weighted_bit_majority(size):
    tokens = TokenizedTexts.of(pa.array([prose(1, 2000)]))
    weights = 1 + (tokens.lengths > 3) + (tokens.lengths > 5)
    signs = (
        2 * np.unpackbits(tokens.hashes().view(np.uint8)).reshape(-1, 64).astype(int)
        - 1
    )
    starts = np.arange(0, 1700, 37)
    majority_bits = [
        weights[start : start + size] @ signs[start : start + size] > 0
        for start in starts
    ]
    fingerprints = SimHashes(tokens.hashes(), tokens.lengths, size).of_windows(
        starts, size
    )
    assert (fingerprints == np.packbits(majority_bits).view(np.uint64)).all()


def test_finds_exact_copies_at_every_length_and_alignment(spark):
    items = [prose(length, length) for length in [*range(5, 70), 500]]
    cases = [(item_id, offset) for item_id in range(len(items)) for offset in range(13)]
    texts = [
        f"{prose(1000, offset)} {items[item_id]} {prose(1001, offset % 2)}"
        for item_id, offset in cases
    ]
    rows = collect_sorted_by_id(
        find_contamination(documents(spark, texts), benchmark(spark, items))
    )
    assert [row.leaks for row in rows] == [
        [(offset, offset + len(items[item_id].split()), item_id, 1.0)]
        for item_id, offset in cases
    ]


def test_finds_partial_quotes_at_every_offset(spark):
    items = [words(1, 59), words(2, 500)]
    quotes = [
        (0, 10, 35),
        (1, 100, 300),
        (1, 480, 20),
        *((0, offset, 20) for offset in range(40)),
    ]
    texts = [
        " ".join(
            [
                *words(3, 300 + offset % 7),
                *items[item_id][offset : offset + length],
                *words(4, 300),
            ]
        )
        for item_id, offset, length in quotes
    ]
    rows = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts), benchmark(spark, list(map(" ".join, items)))
        )
    )
    assert [row.leaks[:1] for row in rows] == [
        [(300 + offset % 7, 320 + offset % 7, item_id, 1.0)]
        for item_id, offset, _ in quotes
    ]


def test_large_benchmark_uses_single_scan_without_shuffle(spark):
    items = [prose(seed, 20 + seed % 60) for seed in range(5000)]
    texts = [f"{prose(10_000, i % 17)} {item}" for i, item in enumerate(items[::7])]
    result_df = find_contamination(documents(spark, texts), benchmark(spark, items))
    assert [
        [leak.item_id for leak in row.leaks] for row in collect_sorted_by_id(result_df)
    ] == [[i] for i in range(0, 5000, 7)]
    assert not result_df.inputFiles() and not needs_shuffle(result_df)


def test_finds_near_duplicates_but_not_shuffled_words(spark):
    item = words(1, 45)
    edited_texts = [
        " ".join([*item[:i], *replacement, *item[i + 1 :]])
        for i in range(45)
        for replacement in ([], ["other", "words"])
    ]
    texts = [
        *edited_texts,
        "“" + ",\n".join(item).upper() + "”",
        " ".join(sorted(item)),
        " ".join(item[:12]),
    ]
    texts = [
        f"{prose(2 + i, 40 + i)} {text} {prose(-2 - i)}" for i, text in enumerate(texts)
    ]
    rows = collect_sorted_by_id(
        find_contamination(documents(spark, texts), benchmark(spark, [" ".join(item)]))
    )
    assert np.mean([len(row.leaks) for row in rows[:-3]]) >= 0.97
    assert [len(row.leaks) for row in rows[-3:]] == [1, 0, 0]


def test_report_flags_only_documents_that_quote_benchmark_items(spark, data_root):
    items = {
        item["item_id"]: item["text"].lower()
        for item in load_sample_rows(data_root, "benchmark")
    }
    rows = collect_sorted_by_id(contamination_report(spark, f"{data_root}/sf0.01"))
    for doc, row in zip(load_sample_rows(data_root, "documents"), rows, strict=True):
        text, flagged_ids = doc["text"].lower(), {
            int(item_id) for item_id in row["items"].split(",") if item_id
        }
        assert {
            item_id for item_id, quote in items.items() if quote in text
        } <= flagged_ids
        assert all(
            any(items[item_id][offset : offset + 30] in text for offset in (0, 30, 60))
            for item_id in flagged_ids
        )
    assert 0 < sum(row.contaminated for row in rows) < 0.1 * len(rows)


@pytest.mark.parametrize("index_bytes", [2**26, 60_000, 2_500])
def test_handles_edge_case_inputs(spark, index_bytes):
    config = MatchConfig(index_bytes=index_bytes)
    benchmark_df = benchmark(
        spark,
        [prose(1, 20), prose(1, 20), prose(1, 20), prose(2, 30), None, "x"],
        [7, 7, None, 8, 9, 9],
    )
    contaminated_text = f"{prose(1, 20)} {prose(3, 20_000)} {prose(2, 30)}"
    docs_df = with_clashing_columns(
        documents(
            spark,
            [contaminated_text, contaminated_text, *EDGE_CASE_TEXTS],
            [1, 1, *[None] * len(EDGE_CASE_TEXTS)],
        )
    )
    rows = collect_sorted_by_id(find_contamination(docs_df, benchmark_df, config))
    leaks = [(0, 20, None, 1.0), (0, 20, 7, 1.0), (20_020, 20_050, 8, 1.0)]
    assert [row.leaks for row in rows] == [
        leaks,
        leaks,
        *[[]] * len(EDGE_CASE_TEXTS),
    ] and keeps_clashing_columns(rows)


def test_drops_contaminated_documents_and_handles_empty_inputs(spark):
    docs_df = documents(spark, [prose(1), prose(2), None])
    benchmark_df = benchmark(spark, [prose(1, 20)])
    assert collect_sorted_by_id(drop_contaminated(docs_df, benchmark_df)) == [
        (1, prose(2)),
        (2, None),
    ]
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 3
    assert drop_contaminated(documents(spark, []), benchmark_df).collect() == []
