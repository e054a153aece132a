from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.test_tokens import reference_token_ids
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_sample_rows,
    with_clashing_columns,
    words,
)
from tillwatch.llm import packing, retrieval
from tillwatch.llm.frames import map_partitions
from tillwatch.llm.packing import ShardIndex, assemble_sequences, pack_documents
from tillwatch.llm.plans import PACKING_TOKENIZER, packing_report
from tillwatch.llm.vocabulary import resolve_tokenizer_path
from tillwatch.session import get_shuffle_partitions, temporary_settings


def pack(docs_df, **options):
    return pack_documents(docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), **options)


def get_contiguous_lengths(chunks: list, group_col: str, offset_col: str) -> dict:
    """Return the total chunk length per group, asserting that the chunks are contiguous from offset 0."""
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        groups[chunk[group_col]].append(chunk)
    for group in groups.values():
        assert [chunk[offset_col] for chunk in group] == [
            0,
            *accumulate(chunk.length for chunk in group[:-1]),
        ]
    return {key: sum(chunk.length for chunk in group) for key, group in groups.items()}


def bm25(docs: list[list[str]]) -> np.ndarray:
    """Compute brute-force BM25 scores for every document (column), using each seed's terms as the query (row)."""
    doc_freqs = Counter(word for doc in docs for word in set(doc))
    avg_length = np.mean([len(doc) for doc in docs])
    idf = {
        word: math.log(1 + (len(docs) - count + 0.5) / (count + 0.5))
        for word, count in doc_freqs.items()
    }

    def score(query: set[str], doc: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * doc.total() / avg_length)
        return sum(
            idf[word] * doc[word] * 2.2 / (doc[word] + length_norm)
            for word in query & doc.keys()
        )

    return np.array([[score(set(seed), Counter(doc)) for doc in docs] for seed in docs])


def test_packing_report_packs_each_token_once_and_fills_windows(spark, data_root):
    docs = load_sample_rows(data_root, "documents")
    encoded = reference_token_ids(PACKING_TOKENIZER, [doc["text"] for doc in docs])
    ids_by_doc = {
        doc["doc_id"]: np.array([*ids, 1], "<u4")
        for doc, ids in zip(docs, encoded, strict=True)
    }
    chunks = packing_report(spark, f"{data_root}/sf0.01").collect()
    assert get_contiguous_lengths(chunks, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for chunk in chunks:
        ids = ids_by_doc[chunk.doc_id]
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(ids[chunk.start :][: chunk.length]),
            len(ids),
        )
    lengths = list(get_contiguous_lengths(chunks, "sequence_id", "offset").values())
    assert max(lengths) == 2048 and np.mean(lengths) > 0.99 * 2048
    assert set(packing_report(spark, f"{data_root}/sf0.01").collect()) == set(chunks)


def test_edge_case_texts_round_trip_across_small_shards(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        *(prose(seed, seed) for seed in range(40)),
    ]
    chunks = pack(documents(spark, texts), window=50, shard_bytes=300).collect()
    restored = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        restored[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert restored == {
        doc_id: [*ids, 1]
        for doc_id, ids in enumerate(reference_token_ids(PACKING_TOKENIZER, texts))
    }
    lengths = get_contiguous_lengths(chunks, "sequence_id", "offset")
    task_final_sequences = {
        sequence_id for sequence_id in lengths if sequence_id + 1 not in lengths
    }
    assert {
        lengths[sequence_id] for sequence_id in lengths.keys() - task_final_sequences
    } == {50}
    assert len(task_final_sequences) <= get_shuffle_partitions(spark)


def test_tasks_scale_with_input_size_and_stay_balanced_under_topic_skew(spark):
    texts = [prose(seed if seed % 3 else 0) for seed in range(900)]
    tokens_per_task = Counter()
    for chunk in pack(documents(spark, texts), window=32, task_bytes=50_000).collect():
        tokens_per_task[chunk.sequence_id >> 32] += chunk.length
    assert (
        len(tokens_per_task)
        == sum(len(text) + 1 for text in texts) // 50_000 + 1
        > get_shuffle_partitions(spark)
    )
    assert tokens_per_task.total() == sum(
        len(ids) + 1 for ids in reference_token_ids(PACKING_TOKENIZER, texts)
    )
    assert max(tokens_per_task.values()) < 1.2 * tokens_per_task.total() / len(
        tokens_per_task
    )


def test_adjacent_chunks_share_a_topic(spark):
    rng = Random(0)
    texts = [" ".join(rng.sample(words(i % 10, 200), 30)) for i in range(300)]
    chunks = sorted(
        pack(documents(spark, texts), window=400).collect(),
        key=lambda c: (c.sequence_id, c.offset),
    )
    assert (
        np.mean(
            [left.doc_id % 10 == right.doc_id % 10 for left, right in pairwise(chunks)]
        )
        > 0.9
    )


def test_ranks_documents_across_shards_using_corpus_statistics(spark):
    rng = Random(2)
    docs = [
        ["shared", *rng.choices(words(0, 60), k=rng.randint(5, 25))] for _ in range(80)
    ]
    chunks = pack(
        documents(spark, list(map(" ".join, docs))), window=10**5, shard_bytes=500
    ).collect()
    seed, *neighbours = sorted(chunks, key=lambda chunk: chunk.offset)
    expected = bm25(docs)[seed.doc_id]
    scores = [chunk.score for chunk in neighbours]
    assert scores == pytest.approx(
        [expected[chunk.doc_id] for chunk in neighbours], rel=1e-5
    )
    assert len(scores) == 79 and scores == sorted(scores, reverse=True)


def test_competing_seeds_get_best_unused_neighbours_with_small_top_k(
    spark, monkeypatch
):
    rng = Random(3)
    placements = []
    original_place = packing._PackingPlanner._place
    docs = [rng.choices(words(0, 40), k=rng.randint(0, 20)) for _ in range(45)] + [
        words(0, 8)
    ] * 15

    def place_spy(planner, sequence, doc_index, score):
        placements.append((sequence.seed, doc_index, score, planner._left > 0))
        original_place(planner, sequence, doc_index, score)

    monkeypatch.setattr(packing._PackingPlanner, "_place", place_spy)
    monkeypatch.setattr(packing, "spread", lambda df: df)
    monkeypatch.setattr(packing, "_USUAL_HITS", 1)
    monkeypatch.setattr(packing, "_SEEDS_AT_ONCE", 20)
    pack(documents(spark, list(map(" ".join, docs))), window=40, shard_bytes=500)
    expected = bm25(docs)
    scored_placements = [
        placement for placement in placements if not np.isnan(placement[2])
    ]
    assert len(scored_placements) > 40 and {
        placement[1] for placement in placements
    } == set(range(60))
    for seed, doc_index, score, unused in scored_placements:
        assert [
            expected[seed, doc_index],
            expected[seed, unused].max(),
        ] == pytest.approx([score, score], rel=1e-5)


def test_tasks_consume_all_input_before_yielding_results(spark, monkeypatch):
    def checked_map_partitions(df, func, schema):
        def checked_func(batches):
            for result in func(batches):
                if next(batches, None) is not None:
                    raise RuntimeError("a result went out ahead of unread input")
                yield result

        return map_partitions(df.coalesce(2), checked_func, schema)

    monkeypatch.setattr(packing, "map_partitions", checked_map_partitions)
    monkeypatch.setattr(retrieval, "map_partitions", checked_map_partitions)
    monkeypatch.setattr(packing, "_SEEDS_AT_ONCE", 20)
    texts = [" ".join(Random(seed).choices(words(0, 40), k=10)) for seed in range(50)]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    ):
        chunks = pack(documents(spark, texts), window=400, shard_bytes=500).collect()
    token_counts = [
        len(ids) + 1 for ids in reference_token_ids(PACKING_TOKENIZER, texts)
    ]
    assert get_contiguous_lengths(chunks, "doc_id", "start") == dict(
        enumerate(token_counts)
    )


def test_all_terms_of_long_seed_contribute_to_scores():
    docs = [
        words(0, 300),
        *(words(0, 300)[start : start + 5] for start in range(0, 300, 5)),
    ]
    index = ShardIndex(pa.array(map(" ".join, docs)))
    index.use(0)
    assert dict(index.neighbours(0)) == pytest.approx(
        dict(enumerate(bm25(docs)[0, 1:], 1)), rel=1e-5
    )


def test_index_ranks_unused_documents_by_bm25():
    rng = Random(1)
    docs = [rng.choices(words(0, 25), k=rng.randint(0, 12)) for _ in range(60)]
    docs[0], avg_length = words(0, 6), (sum(map(len, docs[1:])) + 6) / 60
    doc_freqs = Counter(word for doc in docs for word in set(doc))

    def score(doc: list[str]) -> float:
        idf = {
            word: math.log(1 + (60 - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5))
            for word in docs[0]
        }
        length_norm = 1.2 * (0.25 + 0.75 * len(doc) / avg_length)
        return sum(
            weight * doc.count(word) * 2.2 / (doc.count(word) + length_norm)
            for word, weight in idf.items()
        )

    index = ShardIndex(pa.array(map(" ".join, docs)))
    for doc_index in range(10):
        index.use(doc_index)
    actual = dict(index.neighbours(0))
    assert actual == pytest.approx(
        {i: score(docs[i]) for i in range(10, 60) if score(docs[i])}, rel=1e-5
    )
    assert list(actual.values()) == sorted(actual.values(), reverse=True)


@pytest.mark.parametrize(
    ("tokens", "last"), [(11, [257, 257, 1, 0, 0, 0, 0, 0]), (12, [257, 257, 257, 1])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(spark, tokens, last):
    sequences_df = assemble_sequences(
        pack(documents(spark, [" a" * (tokens - 1)]), window=8), window=8
    )
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in sorted(sequences_df.collect())
    ] == [[257] * 8, last]


def test_handles_duplicate_ids_nulls_column_clashes_and_empty_input(spark):
    chunks = pack(
        with_clashing_columns(documents(spark, ["a b"] * 3, [1, 1, None]))
    ).collect()
    assert Counter((chunk.doc_id, chunk.length) for chunk in chunks) == {
        (1, 3): 2,
        (None, 3): 1,
    }
    assert [chunk.length for chunk in pack(documents(spark, [None, ""])).collect()] == [
        1,
        1,
    ]
    assert pack(documents(spark, [])).collect() == []
