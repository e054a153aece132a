from __future__ import annotations

from collections import Counter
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
from tillwatch.llm import near_duplicates
from tillwatch.llm.minhash import JaccardSimilarity
from tillwatch.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tillwatch.llm.plans import near_duplicate_report


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    tokenized = [(text or "").lower().encode().split() for text in texts]
    shingle_sets = [
        {
            b" ".join(tokens[i : i + 5])
            for i in range(max(len(tokens) - 4, bool(tokens)))
        }
        for tokens in tokenized
    ]
    degrees = Counter()
    clusters = [{i} for i in range(len(shingle_sets))]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if (
                4 * len(left) <= 5 * len(right)
                and (overlap := len(left & right))
                and 5 * overlap >= 4 * len(left | right)
            ):
                degrees.update([i, j])
                if clusters[i] is not clusters[j]:
                    for member in (merged := clusters[i] | clusters[j]):
                        clusters[member] = merged
    return [
        (i, min(members), len(members), degrees[i])
        for i, members in enumerate(clusters)
    ]


def apply_random_edits(tokens: list[str], rng: Random, num_edits: int) -> str:
    edit_positions = set(rng.sample(range(len(tokens)), num_edits))
    return " ".join(
        f"edit{rng.random()}" if i in edit_positions else token
        for i, token in enumerate(tokens)
    )


def test_report_matches_brute_force_clusters(spark, data_root):
    texts = [doc["text"] for doc in load_sample_rows(data_root, "documents")]
    assert collect_sorted_by_id(
        near_duplicate_report(spark, f"{data_root}/sf0.01")
    ) == brute_force_clusters(texts)


def test_small_tiles_handle_large_clusters_chains_duplicates_and_threshold_boundary(
    spark,
):
    rng = Random(0)
    cluster = [
        apply_random_edits(words(1, 200), rng, rng.randint(0, 4)) for _ in range(120)
    ]
    chain = [
        " ".join(words(2, 400)[start : start + 104])
        for start in rng.sample(range(0, 300, 10), 30)
    ]
    at_threshold = [prose(3, 104), prose(3, 84), prose(4, 104), prose(4, 83)]
    texts = [
        *cluster,
        *chain,
        *at_threshold,
        *EDGE_CASE_TEXTS * 2,
        "A b",
        "a  B",
        prose(5, 30_000),
        prose(5, 29_000),
    ]
    ids = [*range(len(texts)), *range(0, 150, 7)]
    texts = [texts[doc_id] for doc_id in ids]
    expected = sorted((ids[i], *stats) for i, *stats in brute_force_clusters(texts))
    assert (
        collect_sorted_by_id(
            cluster_near_duplicates(documents(spark, texts, ids), block_nodes=16)
        )
        == expected
    )


@pytest.fixture
def tile_counts(monkeypatch) -> list[int]:
    """Record the number of tiles generated for the first LSH band in each join pass."""
    counts, make_tiles = [], near_duplicates._tiles

    def spy_on_tiles(members_df):
        counts.append(make_tiles(members_df.filter("band = 0")).count())
        return make_tiles(members_df)

    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    return counts


def test_counts_dense_cluster_edges_exactly_without_comparing_all_block_pairs(
    spark, tile_counts
):
    rng = Random(2)
    texts = [
        apply_random_edits(words(1, 200), rng, num_edits)
        for num_edits in [1, 2] * 300 + [3, 4, 5, 9] * 3
    ]
    texts += texts[::50]
    assert collect_sorted_by_id(
        cluster_near_duplicates(documents(spark, texts), block_nodes=16)
    ) == brute_force_clusters(texts)
    assert sum(tile_counts) < 3 * len(texts) / 16


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1])
def test_clique_members_are_pairwise_similar(threshold):
    rng = Random(3)
    similarity = JaccardSimilarity(threshold)
    texts = pa.array(
        [apply_random_edits(words(1, 184), rng, rng.randint(0, 9)) for _ in range(200)]
        + [prose(1, 150), ""]
    )
    members = texts.filter(similarity.clique(texts)[1])
    pair_mask = np.triu(np.ones((len(members), len(members)), bool), 1)
    assert (
        1 < len(members) < len(texts)
        and len(similarity.verified_pairs(members, pair_mask)[0]) == pair_mask.sum()
    )
    assert not similarity.clique(pa.array([prose(1), prose(2)]))[1].any()


def test_deduplication_finds_every_cluster_without_comparing_all_block_pairs(
    spark, tile_counts
):
    rng = Random(1)
    outliers = [apply_random_edits(words(1, 200), rng, 6) for _ in range(10)]
    texts = [
        *(apply_random_edits(words(1, 200), rng, 1) for _ in range(400)),
        *outliers,
        *(f"{text} x" for text in outliers),
    ]
    rows = drop_near_duplicates(documents(spark, texts), block_nodes=8).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        {cluster_id for _, cluster_id, _, _ in brute_force_clusters(texts)}
    )
    assert len(rows) > 1 and sum(tile_counts) < 4 * 400 / 8


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    def compute_candidate_rate(shared_words: int) -> float:
        texts = pa.array(
            text
            for seed in range(200)
            for text in (prose(seed, 104), prose(seed, shared_words))
        )
        pairs = np.array(
            JaccardSimilarity().sketch(texts).field("signature").to_pylist()
        ).reshape(200, 2, -1)
        return np.mean(
            [JaccardSimilarity().plausible_pairs(pair, 0, 0)[0, 1] for pair in pairs]
        )

    assert compute_candidate_rate(84) == 1 and compute_candidate_rate(44) == 0


def test_keeps_one_row_per_cluster_for_edge_case_inputs(spark):
    texts = [
        prose(1),
        prose(1),
        prose(1, 99),
        prose(1, 98),
        prose(2),
        prose(3),
        None,
        None,
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts, [1, 1, 2, None, 2, None, 3, 4])
    )
    rows = drop_near_duplicates(docs_df).collect()
    expected = [(1, prose(1)), (2, prose(2)), (None, prose(3)), (3, None), (4, None)]
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert keeps_clashing_columns(rows)


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
