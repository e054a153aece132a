from __future__ import annotations

import pickle
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm.test_packing import bm25
from tests.llm.texts import words
from tillwatch.llm import retrieval
from tillwatch.llm.retrieval import LARGE_ROW_PARQUET_CONF, CorpusIndex, ShardIndex
from tillwatch.session import temporary_settings
from tillwatch.storage.scratch import save

ZIPF_WEIGHTS = [1 / rank for rank in range(1, 1001)]
DOCS = [
    Random(i).choices(words(0, 1000), ZIPF_WEIGHTS, k=i % 41) if i % 6 else words(1, 9)
    for i in range(300)
]
SCORES = bm25(DOCS)


@pytest.fixture
def index(spark) -> CorpusIndex:
    """Build a corpus index with three documents per shard and more partitions than cores."""
    offsets = dict(enumerate(range(0, len(DOCS), 3)))
    sizes = np.array([*map(len, DOCS)])
    texts = pa.array(map(" ".join, DOCS))
    rows = [
        (shard, pickle.dumps(ShardIndex(texts[start : start + 3])))
        for shard, start in reversed(offsets.items())
    ]
    shards = spark.createDataFrame(rows, "shard long, index binary")
    return CorpusIndex(
        shards.repartition(3 * spark.sparkContext.defaultParallelism),
        offsets,
        int(sizes.sum()),
        sizes,
    )


def assert_matches_brute_force(
    index: CorpusIndex, seeds: np.ndarray, unused: np.ndarray
) -> None:
    top_ks = 1 + seeds % 7
    for seed, top_k, (doc_ids, scores) in zip(
        seeds, top_ks, index.neighbours(seeds, top_ks, unused), strict=True
    ):
        top_scores = sorted(filter(None, SCORES[seed, unused]), reverse=True)[:top_k]
        assert scores.tolist() == pytest.approx(top_scores, rel=1e-5)
        assert SCORES[seed, doc_ids].tolist() == pytest.approx(top_scores, rel=1e-5)
        assert unused[doc_ids].all() and len(set(doc_ids)) == len(doc_ids)


def test_seed_batch_gets_exact_hits_using_one_task_per_core(spark, index, monkeypatch):
    partition_counts = []
    original_map_partitions = retrieval.map_partitions

    def map_partitions_spy(df, func, schema):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_map_partitions(df, func, schema)

    monkeypatch.setattr(retrieval, "map_partitions", map_partitions_spy)
    unused = np.arange(len(DOCS)) % 11 == 0
    assert_matches_brute_force(index, np.flatnonzero(~unused), unused)
    assert max(partition_counts) == spark.sparkContext.defaultParallelism


def test_score_ties_are_broken_by_document_order(index):
    ((doc_ids, _),) = index.neighbours(
        np.array([0]), np.array([4]), np.arange(len(DOCS)) > 6
    )
    assert doc_ids.tolist() == [12, 18, 24, 30]


def test_pruned_index_retains_full_corpus_statistics(index):
    doc_ids = np.arange(len(DOCS))
    for end in (110, 40):
        index.keep(doc_ids < end)
        assert index._shards.count() == -(-end // 3)
        assert_matches_brute_force(
            index, doc_ids[:10], (doc_ids >= 10) & (doc_ids < end)
        )


def test_search_skips_documents_with_unrelated_vocabulary_without_losing_hits(
    monkeypatch,
):
    rng = Random(0)
    vocabularies = [[*words(seed, 999), "shared"][::-1] for seed in range(3)]
    docs = [
        rng.choices(vocabularies[i % 3], ZIPF_WEIGHTS, k=i % 89) for i in range(6000)
    ]
    for i in range(0, len(docs), 500):
        docs[i + 5] = docs[i + 50][:10] + docs[i + 51][:10]
    seeds = np.arange(300)
    texts = pa.array(map(" ".join, docs))
    corpus = ShardIndex(texts)
    top_ks = np.where(seeds % 50, 1 + seeds % 7, len(docs))
    by_term = retrieval._group_queries_by_term(*corpus.terms_of(seeds))
    by_term = by_term.append_column(
        "holders",
        pa.array(corpus.holders[np.searchsorted(corpus.terms, by_term["term"])]),
    )
    queries = retrieval.QueryBlock.of(by_term, top_ks, len(docs), corpus.lengths.sum())
    score_counts = []
    original_offer = retrieval._TopKSearch._offer
    search = retrieval._TopKSearch(queries)

    def offer_spy(*args):
        score_counts.append(args[-1].size)
        original_offer(*args)

    monkeypatch.setattr(retrieval._TopKSearch, "_offer", offer_spy)
    for start in range(len(seeds), len(docs), 1000):
        search.add(ShardIndex(texts[start : start + 1000]), start)
    hits = search.best()
    assert sum(score_counts) < 0.7 * len(seeds) * (len(docs) - len(seeds))

    term_counts = list(map(Counter, docs))
    terms = sorted(set().union(*docs))
    tf = np.array([[doc.get(term, 0) for term in terms] for doc in term_counts])
    doc_freqs = np.count_nonzero(tf, axis=0)
    lengths = tf.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(docs) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    expected = (tf[seeds] > 0) @ (
        idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    ).T
    for seed, seed_hits in zip(queries.numbers, hits, strict=True):
        ids, scores = retrieval._unpack_hits(np.sort(seed_hits.values))
        top_scores = sorted(filter(None, expected[seed, len(seeds) :]), reverse=True)[
            : top_ks[seed]
        ]
        assert scores.tolist() == pytest.approx(top_scores, rel=1e-5)
        assert expected[seed, ids].tolist() == pytest.approx(
            top_scores, rel=1e-5
        ) and len(set(ids)) == len(ids)


def test_shard_supports_term_ids_beyond_16_bits():
    docs = [[f"w{i}" for i in range(0, 140_000, step)] for step in (3, 1, 5, 7000)] + [
        []
    ]
    index = ShardIndex(pa.array(map(" ".join, docs)))
    expected = bm25(docs)[0]
    index.use(0)
    assert dict(index.neighbours(0)) == pytest.approx(
        {i: expected[i] for i in (1, 2, 3)}, rel=1e-3
    )
    terms_before = index.terms_of(np.array([0, 2]))
    index.keep(np.arange(len(docs)) != 1)
    assert all(map(np.array_equal, index.terms_of(np.array([0, 2])), terms_before))


def test_no_task_receives_only_empty_file_splits(spark, tmp_path, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    shard = pickle.dumps(ShardIndex(pa.array(["one two"])))
    rows = [(i, shard, Random(i).randbytes(1_100_000)) for i in range(2 * cores)]
    rows = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, cores),
        "shard long, index binary, ids binary",
    )
    with temporary_settings(spark, LARGE_ROW_PARQUET_CONF):
        shards = save(rows, f"{tmp_path}/shards")
    non_empty_tasks = spark.sparkContext.accumulator(0)
    original_search = retrieval._search

    def search_spy(offsets, query_block, batches):
        batches = list(batches)
        non_empty_tasks.add(int(any(map(len, batches))))
        return original_search(offsets, query_block, iter(batches))

    monkeypatch.setattr(retrieval, "_search", search_spy)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2m"}):
        index = CorpusIndex(
            shards, {i: i for i in range(2 * cores)}, 4 * cores, np.full(2 * cores, 2)
        )
        ((doc_ids, _),) = index.neighbours(
            np.array([0]), np.array([2 * cores]), np.ones(2 * cores, bool)
        )
    assert doc_ids.tolist() == [*range(2 * cores)] and non_empty_tasks.value == cores


def test_shards_are_balanced_across_tasks_despite_skewed_input_partitions(
    spark, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    shard = pickle.dumps(ShardIndex(pa.array(["one two"])))
    ids_df = spark.range(2 * cores, numPartitions=1).union(
        spark.range(2 * cores, 3 * cores)
    )
    with temporary_settings(spark, retrieval._SHARD_PROCESSING_CONF):
        shards = save(
            ids_df.select(col("id").alias("shard"), lit(shard).alias("index")),
            f"{tmp_path}/a b",
        )
    index = CorpusIndex(
        shards, {i: i for i in range(3 * cores)}, 6 * cores, np.full(3 * cores, 2)
    )
    with temporary_settings(spark, index._even_splits()):
        shards_per_task = Counter(index._dealt().select(spark_partition_id()).collect())
    assert list(shards_per_task.values()) == [3] * cores


def test_document_frequencies_of_all_shared_terms_are_shuffled_in_few_rows(
    spark, index
):
    doc_freqs = Counter(word for doc in DOCS for word in set(doc))
    rows = index._holders.collect()
    assert 1 < len(rows) <= 2 * spark.sparkContext.defaultParallelism
    assert sorted(term.holders for row in rows for term in row.terms) == sorted(
        n for n in doc_freqs.values() if n > 1
    )


def test_large_corpus_uses_fewer_terms_in_matrix_product_without_losing_hits(
    index, monkeypatch
):
    matrix_sizes = []
    original_factory = retrieval.QueryBlock.of

    def factory_spy(*args):
        queries = original_factory(*args)
        matrix_sizes.append(sum(group.marks.size for group in queries.groups))
        return queries

    monkeypatch.setattr(retrieval.QueryBlock, "of", factory_spy)
    monkeypatch.setattr(retrieval, "_GROUPS", 1)
    unused = np.arange(len(DOCS)) % 11 == 0
    for threshold in (len(DOCS) + 1, len(DOCS)):
        monkeypatch.setattr(retrieval, "_MANY_DOCUMENTS", threshold)
        assert_matches_brute_force(index, np.flatnonzero(~unused), unused)
    assert matrix_sizes[1] < matrix_sizes[0]


def test_high_term_frequencies_score_exactly_without_widening_dtype():
    repetitive_docs = [
        ["one"] * count + ["two"] * 300 for count in (254, 255, 256, 70_000)
    ]
    docs = [["one", "two"], ["other"] * 400, *repetitive_docs, *DOCS[:60]]
    index = ShardIndex(pa.array(map(" ".join, docs)))
    expected = bm25(docs)[0]
    index.use(np.array([0, 1]))
    index.keep(np.arange(len(docs)) != 1)
    assert dict(index.neighbours(0)) == pytest.approx(
        {i: expected[i] for i in (2, 3, 4, 5)}, rel=1e-6
    )
    assert index._frequencies.itemsize == 1
