"""Exact BM25 search over a sharded corpus index.

A block of queries is broadcast to every task along with its terms and the corpus-wide statistics. Each task scores
the unused documents in its shards and keeps only the top-k candidates. Queries are clustered by vocabulary. Terms
common within a group (dense terms) are scored by matrix multiplication, and the rest (sparse terms) through posting
lists. A query skips the multiplication only if an upper bound shows that no document could reach its top k.

A *hit* is an int64 with the score in the high bits and the document ID in the low bits. Better hits sort first.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, shiftright, sort_array, struct
from pyspark.sql.types import ArrayType, LongType, StructType

from tillwatch.llm.arrays import (
    NOT_PUNCTUATION,
    TokenizedTexts,
    to_binary_array,
    byte_lengths,
    balanced_slices,
    flatten,
    to_list_array,
    narrowed,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    text_slices,
)
from tillwatch.llm.frames import (
    SHUFFLE_CLEANUP_CONF,
    SLICE_BYTES,
    write_checkpoint,
    in_file_order,
    map_partitions,
    release_memory,
    release_session_memory,
    spool_output,
)
from tillwatch.session import temporary_settings
from tillwatch.storage.scratch import save, create_scratch_folder

# Standard BM25 parameters for term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

# Each shard is a single multi-megabyte row, and by default Parquet buffers 100 rows before checking their size.
# One row group per shard also lets Spark assign each shard to any task.
LARGE_ROW_PARQUET_CONF = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size": str(2**20),
}
# One file per shard lets Spark balance bytes across tasks without splitting files.
SHARD_WRITE_CONF = LARGE_ROW_PARQUET_CONF | {"spark.sql.files.maxRecordsPerFile": "1"}
_SHARD_PROCESSING_CONF = (
    SHARD_WRITE_CONF
    | SHUFFLE_CLEANUP_CONF
    | {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
)

# Approximate cost of processing one posting, measured in matrix multiplication cells.
_CELLS_PER_POSTING = 256
# From this corpus size up, pruning skips most of the multiplication. Dense terms loosen the bounds, so scale their cost.
_MANY_DOCUMENTS, _LOOSENING = 2**15, 4
_COMMON_TERMS, _WAITING_WEIGHTS = 2**11, 2**21
_DOCUMENTS_AT_ONCE = 2**8
_WEIGHTS_AT_ONCE = 2**17
_POSTINGS_AT_ONCE = 2**16
# Queries are clustered on the most frequent terms, and clusters merge at this cosine similarity. Neither affects results.
_GROUPS = 32
_GROUPING_TERMS = 512
_GROUPING_STEPS = 5
_ALIKE = 0.7
# Allows for rounding error when summing dense terms, so an upper bound is never below the actual score.
_ROUNDING_MARGIN = 1.001
# Above this fraction of a group's queries, selecting the candidates costs more than scoring them all.
_ROW_SELECTION_THRESHOLD = 0.7
# Query IDs are gathered in rows of this width, which is much faster than one at a time.
_ROW_WIDTH = 8
# Above this many documents per core, the work is split into multiple tasks per core to balance the load.
_TASK_DOCUMENTS, _WAVES = 2**16, 4
# Terms are shuffled as one row per hash range, with at most this many corpus words per range.
_WORDS_PER_RANGE = 2**22
_NO_HIT = np.iinfo(np.int64).max
_FULL_BYTE = np.iinfo(np.uint8).max
# Spark uses a primitive sort only when the array's elements are declared non-nullable.
_HITS_SCHEMA = (
    StructType()
    .add("query", "long")
    .add("depth", "integer")
    .add("hits", ArrayType(LongType(), containsNull=False))
)


@dataclass(frozen=True)
class _QueryGroup:
    """A slice of queries with similar vocabulary. `marks` is the query-by-term mask of the dense terms in `common`."""

    queries: slice
    common: np.ndarray
    marks: np.ndarray


@dataclass(frozen=True)
class QueryBlock:
    """A block of queries ordered by group. Position `q` holds query `numbers[q]`, which requests `depths[q]` hits.

    The rows of `askers` starting at `starts[i]` list the queries containing the `i`th of the sorted `terms`, except
    those whose group treats it as dense. Each term's last row is padded with out-of-range query IDs.
    """

    terms: np.ndarray
    rarity: np.ndarray
    starts: np.ndarray
    askers: np.ndarray
    groups: list[_QueryGroup]
    numbers: np.ndarray
    depths: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls,
        asked: pa.Table | pa.RecordBatch,
        depths: np.ndarray,
        num_docs: int,
        words: int,
    ) -> QueryBlock:
        """Build a block from corpus totals and rows of `term`, `askers` (packed query IDs) and `holders` (document frequency)."""
        asked = pa.table(asked).sort_by("term")
        num_queries = len(depths)
        terms = asked["term"].to_numpy()
        doc_freqs = asked["holders"].to_numpy()
        packed = asked["askers"].combine_chunks()
        idf = np.log1p((num_docs + 0.5 - doc_freqs) / (doc_freqs + 0.5)).astype(
            np.float32
        )
        query_ids = np.frombuffer(flatten(packed)[0], _query_id_dtype(num_queries))
        term_ids = np.repeat(
            np.arange(len(terms), dtype=np.int32),
            byte_lengths(packed) // query_ids.itemsize,
        )
        labels = _cluster_queries(term_ids, query_ids, num_queries)
        query_order = np.argsort(labels, kind="stable")
        query_ids = np.argsort(query_order).astype(query_ids.dtype)[query_ids]
        groups = []
        posting_cost = _CELLS_PER_POSTING // (
            _LOOSENING if num_docs >= _MANY_DOCUMENTS else 1
        )
        is_sparse = np.ones(len(query_ids), bool)
        for start, end in pairwise(lengths_to_offsets(np.bincount(labels)).tolist()):
            group_postings = np.flatnonzero((query_ids >= start) & (query_ids < end))
            counts = np.bincount(term_ids[group_postings], minlength=len(terms))
            dense_terms = _select_dense_terms(
                counts, doc_freqs * (num_queries / num_docs), end - start, posting_cost
            )
            group_postings = group_postings[
                np.isin(term_ids[group_postings], dense_terms, kind="table")
            ]
            term_matrix = _marks(
                term_ids[group_postings],
                query_ids[group_postings] - start,
                dense_terms,
                end - start,
            )
            groups.append(_QueryGroup(slice(start, end), dense_terms, term_matrix))
            is_sparse[group_postings] = False
        counts = np.bincount(term_ids[is_sparse], minlength=len(terms))
        starts = lengths_to_offsets(-(-counts // _ROW_WIDTH)).astype(np.int32)
        rows = np.tile(
            np.arange(num_queries, num_queries + _ROW_WIDTH, dtype=query_ids.dtype),
            (starts[-1], 1),
        )
        row_counts = np.diff(starts)
        remaining = np.repeat(counts, row_counts) - _ROW_WIDTH * concat_ranges(
            0, row_counts
        )
        rows[np.arange(_ROW_WIDTH) < remaining[:, None]] = query_ids[is_sparse]
        return cls(
            terms,
            idf,
            starts,
            rows,
            groups,
            query_order,
            depths[query_order],
            words / num_docs or 1,
        )


class ShardIndex:
    """A BM25 index over one shard of texts. Searches return only unused documents.

    Postings are sorted by document and term. Each stores the low 16 bits of its term ID, and `_counts[d, h]` counts
    those of document `d` with high bits `h`. Term frequencies take one byte; values from 255 up are also stored separately.
    """

    def __init__(self, texts: pa.Array):
        words, lengths = zip(
            *map(_hash_terms, text_slices(texts, SLICE_BYTES)), strict=True
        )
        words = pc.dictionary_encode(pa.chunked_array(words)).combine_chunks()
        self.terms, term_ids = np.unique(
            words.dictionary.to_numpy(), return_inverse=True
        )
        self.lengths = np.concatenate(lengths)
        self.unused = np.ones(len(texts), bool)
        postings = _postings(words.indices.to_numpy(), term_ids, self.lengths)
        self._store(*map(np.concatenate, zip(*postings, strict=True)))

    @property
    def holders(self) -> np.ndarray:
        """The document frequency of each term in `terms`."""
        return np.bincount(self._postings_of(np.arange(len(self.unused)))[1])

    def use(self, doc_ids: int | np.ndarray) -> None:
        self.unused[doc_ids] = False

    def keep(self, keep_mask: np.ndarray) -> None:
        """Drop the postings of documents outside `keep_mask`. Document IDs are unchanged."""
        sizes, terms, frequencies = self._postings_of(
            doc_ids := np.flatnonzero(keep_mask)
        )
        term_mask = np.bincount(terms, minlength=len(self.terms)) > 0
        self.terms = self.terms[term_mask]
        self._store(
            np.repeat(doc_ids, sizes),
            lengths_to_offsets(term_mask).take(terms),
            frequencies,
        )

    def terms_of(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms of the seeds in this shard, each paired with its seed's index in `seeds`."""
        seed_indices = np.flatnonzero((seeds >= 0) & (seeds < len(self.unused)))
        sizes, terms, _ = self._postings_of(seeds[seed_indices])
        return self.terms[terms], np.repeat(
            seed_indices.astype(_query_id_dtype(len(seeds))), sizes
        )

    def neighbours(self, seed: int) -> Iterator[tuple[int, float]]:
        """Return unused documents and their scores, best first, treating this shard as the whole corpus."""
        num_docs = len(self.unused)
        query_terms = _group_queries_by_term(*self.terms_of(np.array([seed])))
        query_terms = query_terms.append_column(
            "holders",
            pa.array(self.holders[np.searchsorted(self.terms, query_terms["term"])]),
        )
        search = _TopKSearch(
            QueryBlock.of(
                query_terms, np.array([num_docs]), num_docs, self.lengths.sum()
            )
        )
        search.add(self, 0)
        doc_ids, scores = _unpack_hits(np.sort(search.best().values))
        return zip(doc_ids.tolist(), scores.tolist(), strict=True)

    def weights(self, queries: QueryBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each unused document's term count, the terms' indices in `queries.terms`, and their BM25 weights.

        Terms that appear in no query get the sentinel index `len(queries.terms)`.
        """
        query_term_ids = np.searchsorted(queries.terms[:-1], self.terms).astype(
            np.int32
        )
        sizes, terms, frequencies = self._postings_of(np.flatnonzero(self.unused))
        length_norm = (
            K1 * (1 - B + B * self.lengths[self.unused] / queries.mean_length)
        ).astype(np.float32)
        frequencies = frequencies.astype(np.float32)
        # An unpickled array has its own copy of the dtype, which would prevent `np.add.at` from using its fast path.
        idf = queries.rarity.view(np.float32).take(query_term_ids).take(terms)
        query_term_ids[queries.terms.take(query_term_ids) != self.terms] = len(
            queries.terms
        )
        return (
            sizes,
            query_term_ids.take(terms),
            idf
            * frequencies
            * (K1 + 1)
            / (frequencies + np.repeat(length_norm, sizes)),
        )

    def _store(
        self, doc_ids: np.ndarray, terms: np.ndarray, frequencies: np.ndarray
    ) -> None:
        width = (len(self.terms) >> 16) + 1
        counts = np.bincount(
            doc_ids * width + (terms >> 16), minlength=len(self.lengths) * width
        )
        self._counts = narrowed(counts).reshape(-1, width)
        self._postings, self._frequencies = terms.astype(np.uint16), narrowed(
            np.minimum(frequencies, _FULL_BYTE)
        )
        self._high_places = np.flatnonzero(frequencies >= _FULL_BYTE)
        self._high_frequencies = frequencies[self._high_places]

    def _postings_of(
        self, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct term counts, term IDs and term frequencies of the given documents."""
        sizes = self._counts.sum(axis=1, dtype=np.int64)
        counts = self._counts[doc_ids]
        positions = concat_ranges(lengths_to_offsets(sizes)[doc_ids], sizes[doc_ids])
        terms = np.repeat(
            np.tile(np.arange(counts.shape[1]) << 16, len(doc_ids)), counts.ravel()
        )
        terms |= self._postings.take(positions)
        frequencies = self._frequencies.take(positions).astype(
            self._high_frequencies.dtype, copy=False
        )
        saturated = np.flatnonzero(frequencies == _FULL_BYTE)
        frequencies[saturated] = self._high_frequencies[
            np.searchsorted(self._high_places, positions[saturated])
        ]
        return sizes[doc_ids], terms, frequencies


class _TopKSearch:
    """Collects the top-k hits for a query block. Memory use does not grow with the number of shards."""

    def __init__(self, queries: QueryBlock):
        self._queries = queries
        self._type = _query_id_dtype(len(queries.depths))
        num_queries = len(queries.depths)
        self._heights = np.diff(queries.starts, append=queries.starts[-1:])
        dense_terms = np.unique(
            np.concatenate([group.common for group in queries.groups])
        )
        # Terms that are not dense in any group map to one extra row, which every group ignores.
        self._rows = np.full(len(queries.terms) + 1, len(dense_terms), np.int32)
        self._rows[dense_terms] = np.arange(len(dense_terms))
        self._groups = [
            (group.queries, self._rows[group.common], group.marks.astype(np.float32))
            for group in queries.groups
        ]
        query_fractions = np.zeros((len(dense_terms) + 1, len(self._groups) + 1))
        for group_id, (_, rows, term_matrix) in enumerate(self._groups, 1):
            query_fractions[rows, group_id] = term_matrix.mean(axis=0)
        self._members = (query_fractions[:, 1:].T > 0).astype(np.float32)
        # Assign each dense term to the group (1-based) with the highest fraction of queries containing it.
        self._homes = narrowed(query_fractions.argmax(axis=1)).take(self._rows)
        self._floors = np.full(num_queries, np.finfo(np.float32).tiny)
        self._worst = np.full(num_queries, _NO_HIT)
        self._room = int(queries.depths.sum())
        self._owners = [np.empty(0, self._type)]
        self._hits = [np.empty(0, np.int64)]
        self._waiting, self._waiting_size = [], 0

    def add(self, index: ShardIndex, first: int) -> None:
        """Buffer a shard's unused documents for scoring. `first` is the global ID of the shard's first document."""
        if not index.unused.any() or not len(self._queries.terms):
            return
        sizes, terms, weights = index.weights(self._queries)
        group_weights = self._home_weights(sizes, terms, weights)
        self._waiting.append(
            (first + np.flatnonzero(index.unused), group_weights, sizes, terms, weights)
        )
        self._waiting_size += len(terms) + group_weights.size
        if self._waiting_size >= _WAITING_WEIGHTS:
            self._score_waiting()

    def best(self) -> pa.ListArray:
        """Return each query's top-k hits, unsorted."""
        self._score_waiting()
        self._trim()
        (query_ids,), (hits,) = self._owners, self._hits
        return to_list_array(
            hits[np.argsort(query_ids, kind="stable")],
            np.bincount(query_ids, minlength=len(self._worst)),
        )

    def _home_weights(
        self, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Sum term weights by document (row) and by the group each term is assigned to (column)."""
        width = len(self._groups) + 1
        flat_indices = np.repeat(
            np.arange(len(sizes)) * width, sizes
        ) + self._homes.take(terms)
        return np.bincount(flat_indices, weights, len(sizes) * width).reshape(
            -1, width
        )[:, 1:]

    def _score_waiting(self) -> None:
        """Score buffered documents in batches of similar vocabulary, highest weight first to raise the thresholds early."""
        if not self._waiting:
            return
        doc_ids, group_weights, sizes, terms, weights = map(
            np.concatenate, zip(*self._waiting, strict=True)
        )
        self._waiting, self._waiting_size = [], 0
        offsets = lengths_to_offsets(sizes)
        order = np.argsort(-group_weights.max(axis=1), kind="stable")
        nearest_group = group_weights.argmax(axis=1)[order]
        docs_by_group = [
            order[nearest_group == group] for group in range(len(self._groups))
        ]
        for start, group_docs in product(
            range(0, len(order), _DOCUMENTS_AT_ONCE), docs_by_group
        ):
            batch = group_docs[start : start + _DOCUMENTS_AT_ONCE]
            for rows in (
                batch[chunk]
                for chunk in balanced_slices(sizes[batch], _WEIGHTS_AT_ONCE)
            ):
                positions = concat_ranges(offsets[rows], sizes[rows])
                self._score(
                    doc_ids[rows],
                    sizes[rows],
                    terms.take(positions).astype(np.intp),
                    weights.take(positions),
                )

    def _score(
        self,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Score documents for queries whose threshold they may reach. Document `d` has the next `sizes[d]` terms and weights."""
        sparse_scores = self._follow_postings(sizes, terms, weights)
        dense_weights = np.zeros((self._rows[-1] + 1, len(sizes)), np.float32)
        dense_weights.put(
            self._rows.take(terms) * len(sizes) + lengths_to_parent_indices(sizes),
            weights,
        )
        max_sparse = sparse_scores.max(axis=0)
        dense_bounds = (self._members @ dense_weights).max(axis=1)
        for (queries, rows, term_matrix), dense_bound in zip(
            self._groups, dense_bounds, strict=True
        ):
            candidates = np.flatnonzero(
                (max_sparse[queries] + dense_bound) * _ROUNDING_MARGIN
                >= self._floors[queries]
            )
            if len(candidates) > _ROW_SELECTION_THRESHOLD * len(term_matrix):
                query_ids = np.arange(queries.start, queries.stop)
                self._offer(
                    doc_ids,
                    query_ids,
                    _totals(
                        dense_weights[rows], term_matrix, sparse_scores[:, queries]
                    ),
                )
            elif len(query_ids := queries.start + candidates):
                self._offer(
                    doc_ids,
                    query_ids,
                    _totals(
                        dense_weights[rows],
                        term_matrix[candidates],
                        sparse_scores.take(query_ids, axis=1),
                    ),
                )

    def _follow_postings(
        self, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the sparse-term score of each document (row) for each query (column)."""
        scores = np.zeros((len(sizes), len(self._worst) + _ROW_WIDTH), np.float32)
        row_counts = self._heights.take(terms)
        sparse = np.flatnonzero(row_counts > 0)
        starts = self._queries.starts.take(terms.take(sparse))
        row_counts = row_counts.take(sparse)
        weights = weights.take(sparse)
        term_offsets = np.searchsorted(sparse, lengths_to_offsets(sizes))
        posting_offsets = _ROW_WIDTH * lengths_to_offsets(row_counts)[term_offsets]
        for batch in balanced_slices(np.diff(posting_offsets), _POSTINGS_AT_ONCE):
            term_slice = slice(term_offsets[batch.start], term_offsets[batch.stop])
            query_ids = (
                self._queries.askers.take(
                    concat_ranges(starts[term_slice], row_counts[term_slice]), axis=0
                )
                .ravel()
                .astype(np.intp)
            )
            contributions = np.repeat(
                weights[term_slice], _ROW_WIDTH * row_counts[term_slice]
            )
            spans = pairwise(
                (
                    posting_offsets[batch.start : batch.stop + 1]
                    - posting_offsets[batch.start]
                ).tolist()
            )
            for row, (start, end) in zip(scores[batch], spans, strict=True):
                np.add.at(row, query_ids[start:end], contributions[start:end])
        return scores

    def _offer(
        self, doc_ids: np.ndarray, query_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Collect hits from a document-by-query score matrix that outrank their query's current k-th hit."""
        candidates = np.flatnonzero(scores >= self._floors.take(query_ids))
        rows, columns = np.divmod(candidates, len(query_ids))
        hits = _pack_hits(doc_ids.take(rows), scores.take(candidates))
        hit_query_ids = query_ids.take(columns)
        is_competitive = hits < self._worst.take(hit_query_ids)
        self._owners.append(hit_query_ids[is_competitive].astype(self._type))
        self._hits.append(hits[is_competitive])
        self._room -= len(self._hits[-1]) + 1
        if self._room < 0:
            self._trim()

    def _trim(self) -> None:
        """Keep each query's top k hits. Once a query has k hits, the k-th score becomes its threshold."""
        query_ids = np.concatenate(self._owners)
        hits = np.concatenate(self._hits)
        depths = self._queries.depths
        counts = np.bincount(query_ids, minlength=len(depths))
        full_queries = np.flatnonzero(counts >= depths)
        kth_positions = (
            lengths_to_offsets(counts)[full_queries] + depths[full_queries] - 1
        )
        score_keys = query_ids.astype(np.int64) << 32 | hits >> 32
        score_keys.sort()
        self._worst[full_queries] = score_keys[kth_positions] << 32
        tied = np.flatnonzero((hits ^ self._worst.take(query_ids)) < 2**32)
        tie_keys = np.sort(
            query_ids[tied].astype(np.int64) << 32 | hits[tied].astype(np.uint32)
        )
        tie_ranks = kth_positions - np.searchsorted(
            score_keys, score_keys[kth_positions]
        )
        self._worst[full_queries] |= tie_keys[
            np.searchsorted(tie_keys, full_queries << 32) + tie_ranks
        ].astype(np.uint32)
        self._floors[full_queries] = _unpack_hits(self._worst[full_queries])[1]
        top_indices = np.flatnonzero(hits <= self._worst.take(query_ids))
        self._owners, self._hits, self._room = (
            [query_ids.take(top_indices)],
            [hits.take(top_indices)],
            int(depths.sum()),
        )


class CorpusIndex:
    """Searches stored rows of `shard` and pickled `index` as a single index.

    `firsts` maps each shard to its first global document ID, and `sizes` holds each document's size in any unit.
    """

    def __init__(
        self, shards: DataFrame, firsts: dict[int, int], words: int, sizes: np.ndarray
    ):
        self._shards = shards.select("shard", "index")
        self._firsts = firsts
        self._words = words
        self._sizes = sizes
        self._spark = shards.sparkSession
        self._stored = sizes.sum()
        self._copy = None
        self._cores = self._spark.sparkContext.defaultParallelism
        self._count = len(sizes)
        self._splits, self._shift = (
            self._even_splits(),
            64 - max(self._cores, words // _WORDS_PER_RANGE).bit_length(),
        )
        shard_freqs_df = map_partitions(
            self._shards,
            spool_output(_count_document_frequencies),
            "term long, holders long",
        )
        doc_freqs_df = shard_freqs_df.groupBy("term").agg(
            F.sum("holders").alias("holders")
        )
        # A term that appears only in the seed cannot contribute to another document's score.
        terms_by_range = doc_freqs_df.filter("holders > 1").groupBy(
            shiftright("term", self._shift).alias("range")
        )
        self._holders = write_checkpoint(
            terms_by_range.agg(collect_list(struct("term", "holders")).alias("terms")),
            "terms",
        )

    def keep(self, keep_mask: np.ndarray) -> None:
        """Compact the index to `keep_mask` if that at least halves it. Later seeds and hits must be within the mask."""
        if 2 * (retained_size := self._sizes.sum(where=keep_mask)) > self._stored:
            return
        folder = create_scratch_folder(self._spark, "index")
        bitmap = np.packbits(keep_mask)
        prune = spool_output(partial(_prune_shard_indexes, self._firsts, bitmap))
        pruned_df = map_partitions(self._dealt(), prune, "shard long, index binary")
        with temporary_settings(self._spark, _SHARD_PROCESSING_CONF | self._splits):
            self._shards = in_file_order(save(pruned_df, folder.path))
        if self._copy:
            self._copy.remove()
        self._stored, self._count, self._copy = (
            retained_size,
            int(keep_mask.sum()),
            folder,
        )
        self._splits = self._even_splits()

    def neighbours(
        self, seeds: np.ndarray, depths: np.ndarray, unused: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """Return each seed's top unused documents and their scores, best first. An unused seed may match itself."""
        release_session_memory(self._spark)
        queries = QueryBlock.of(self._terms_of(seeds), depths, len(unused), self._words)
        block = self._spark.sparkContext.broadcast((queries, np.packbits(unused)))
        try:
            hits_df = map_partitions(
                self._dealt(), partial(_search, self._firsts, block), _HITS_SCHEMA
            )
            top_hits = F.slice(
                sort_array(F.flatten(collect_list("hits"))), 1, col("depth")
            ).alias("hits")
            with temporary_settings(self._spark, _SHARD_PROCESSING_CONF | self._splits):
                merged = (
                    hits_df.repartition(self._cores, "query")
                    .groupBy("query", "depth")
                    .agg(top_hits)
                    .toArrow()
                )
        finally:
            block.destroy()
        hits = merged.sort_by("query")["hits"].combine_chunks()
        doc_ids, scores = _unpack_hits(hits.values.to_numpy())
        return [
            (doc_ids[start:end], scores[start:end])
            for start, end in pairwise(hits.offsets.to_pylist())
        ]

    def _dealt(self) -> DataFrame:
        """Coalesce the shards into a few partitions, since each task sets up and emits results for the whole query block."""
        return self._shards.coalesce(self._tasks())

    def _tasks(self) -> int:
        return self._cores * min(
            _WAVES, self._count // (self._cores * _TASK_DOCUMENTS) + 1
        )

    def _even_splits(self) -> dict[str, str]:
        """Return scan settings that pack whole files into similarly sized partitions, at most one per task."""
        if not (files := list(map(unquote, self._shards.inputFiles()))):
            return {}
        file_stats_df = (
            self._spark.read.format("binaryFile")
            .load(files)
            .agg(F.sum("length"), F.max("length"))
        )
        total_bytes, max_bytes = file_stats_df.first()
        return {
            "spark.sql.files.maxPartitionBytes": str(
                max_bytes + (total_bytes - max_bytes) // self._tasks()
            ),
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": "0",
        }

    def _terms_of(self, seeds: np.ndarray) -> pa.Table:
        """Return one row per seed term that also occurs in another document, with its query IDs and document frequency."""
        extract_terms = partial(_extract_seed_terms, self._firsts, seeds, self._shift)
        seed_terms_df = map_partitions(
            self._dealt(),
            extract_terms,
            "range long, terms array<struct<term: long, askers: binary>>",
        )
        cogrouped = seed_terms_df.groupBy("range").cogroup(
            self._holders.groupBy("range")
        )
        joined_df = cogrouped.applyInArrow(
            _join_document_frequencies, "term long, askers binary, holders long"
        )
        small_batch_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
        with temporary_settings(
            self._spark, SHUFFLE_CLEANUP_CONF | small_batch_conf | self._splits
        ):
            return joined_df.toArrow()


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.of(pc.utf8_lower(texts), NOT_PUNCTUATION)
    return words.hashes().view(np.int64), words.counts


def _postings(
    words: np.ndarray, term_ids: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays of document IDs, term IDs and term frequencies for each batch of documents."""
    offsets = lengths_to_offsets(lengths)
    for rows in balanced_slices(lengths, _POSTINGS_AT_ONCE):
        terms = term_ids.take(words[offsets[rows.start] : offsets[rows.stop]])
        keys, frequencies = np.unique(
            (rows.start + lengths_to_parent_indices(lengths[rows])) << 32 | terms,
            return_counts=True,
        )
        yield (keys >> 32).astype(np.int32), keys.astype(np.int32), narrowed(
            frequencies
        )


def _query_id_dtype(num_queries: int) -> np.dtype:
    return np.min_scalar_type(num_queries + _ROW_WIDTH).newbyteorder("<")


def _group_queries_by_term(terms: np.ndarray, askers: np.ndarray) -> pa.RecordBatch:
    """Group (term, query ID) pairs into one row per `term`, with the query IDs packed into `askers`."""
    unique_terms, counts = np.unique(terms, return_counts=True)
    packed = to_binary_array(
        askers[np.argsort(terms)], askers.itemsize * lengths_to_offsets(counts)
    )
    return pa.record_batch({"term": unique_terms, "askers": packed})


def _marks(
    terms: np.ndarray, askers: np.ndarray, columns: np.ndarray, num_queries: int
) -> np.ndarray:
    """Build a boolean query-by-term matrix from (term, query ID) pairs. `columns` must list all their terms, sorted."""
    term_matrix = np.zeros((num_queries, len(columns)), bool)
    term_matrix[askers, np.searchsorted(columns, terms)] = True
    return term_matrix


def _cluster_queries(
    terms: np.ndarray, askers: np.ndarray, num_queries: int
) -> np.ndarray:
    """Assign each query a cluster from (term, query ID) pairs, using cosine k-means and merging similar centroids."""
    top_terms = np.sort(
        np.argsort(-np.bincount(terms), kind="stable")[:_GROUPING_TERMS]
    )
    is_top_term = np.isin(terms, top_terms, kind="table")
    term_matrix = _marks(
        terms[is_top_term], askers[is_top_term], top_terms, num_queries
    ).astype(np.float32)
    centroids = term_matrix[:: -(-num_queries // _GROUPS)]
    for _ in range(_GROUPING_STEPS):
        centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True).clip(1)
        merged_ids = (centroids @ centroids.T >= _ALIKE).argmax(axis=1)
        cluster_ids, labels = np.unique(
            merged_ids[(term_matrix @ centroids.T).argmax(axis=1)], return_inverse=True
        )
        centroids = (np.arange(len(cluster_ids))[:, None] == labels) @ term_matrix
    return labels


def _select_dense_terms(
    askers: np.ndarray, holders: np.ndarray, num_queries: int, posting_cost: int
) -> np.ndarray:
    """Select a group's terms that are cheaper to score by matrix than by postings costing `posting_cost` cells each.

    `askers` is each term's query count in the group; `holders` is its document frequency scaled to the block's query count.
    """
    pair_counts = askers * np.minimum(askers, holders)
    dense_terms = np.flatnonzero(
        (pair_counts * posting_cost > num_queries**2) & (askers > _ROW_WIDTH)
    )
    return np.sort(
        dense_terms[
            np.argsort(-pair_counts[dense_terms], kind="stable")[:_COMMON_TERMS]
        ]
    )


def _totals(
    dense_weights: np.ndarray, marks: np.ndarray, sparse_scores: np.ndarray
) -> np.ndarray:
    """Return document-by-query scores: the sum of the `dense_weights` selected by `marks`, plus `sparse_scores`."""
    scores = dense_weights.T @ marks.T
    scores += sparse_scores
    return scores


def _pack_hits(doc_ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    # Positive floats sort in the same order as their bit patterns.
    return (scores.view(np.int32) ^ 0x7FFFFFFF).astype(np.int64) << 32 | doc_ids


def _unpack_hits(hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hits.astype(np.uint32), ((hits >> 32).astype(np.int32) ^ 0x7FFFFFFF).view(
        np.float32
    )


def _unpack_bitmap(marks: np.ndarray, first: int, count: int) -> np.ndarray:
    """Unpack `count` bits, starting at bit `first`, into a boolean array."""
    return np.unpackbits(marks[first // 8 :], count=first % 8 + count)[
        first % 8 :
    ].view(bool)


def _load_shard_indexes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, ShardIndex]]:
    for batch in batches:
        for shard, index in zip(batch["shard"], batch["index"], strict=True):
            yield shard.as_py(), pickle.loads(index.as_buffer())


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, index in _load_shard_indexes(batches):
        yield pa.record_batch({"term": index.terms, "holders": index.holders})


def _prune_shard_indexes(
    firsts: dict[int, int], marks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, index in _load_shard_indexes(batches):
        if (keep_mask := _unpack_bitmap(marks, firsts[shard], len(index.unused))).any():
            index.keep(keep_mask)
            yield pa.record_batch({"shard": [shard], "index": [pickle.dumps(index)]})


def _extract_seed_terms(
    firsts: dict[int, int],
    seeds: np.ndarray,
    shift: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the seed `terms` found in a task's shards, one row per hash `range`."""
    if pairs := [
        index.terms_of(seeds - firsts[shard])
        for shard, index in _load_shard_indexes(batches)
    ]:
        query_terms = _group_queries_by_term(
            *map(np.concatenate, zip(*pairs, strict=True))
        )
        range_ids, counts = np.unique(
            query_terms["term"].to_numpy() >> shift, return_counts=True
        )
        yield pa.record_batch(
            {
                "range": range_ids,
                "terms": to_list_array(query_terms.to_struct_array(), counts),
            }
        )


def _join_document_frequencies(asked: pa.Table, known: pa.Table) -> pa.Table:
    """Inner join one hash range's query terms with their document frequencies, merging query IDs from all tasks."""
    asked, known = (
        pc.list_flatten(table["terms"].combine_chunks()) for table in (asked, known)
    )
    asked = asked.take(np.argsort(asked.field("term"), kind="stable"))
    terms, first_indices = np.unique(asked.field("term"), return_index=True)
    packed, offsets = flatten(asked.field("askers"))
    query_ids = to_binary_array(packed, np.append(offsets[first_indices], offsets[-1]))
    doc_freqs = known.field("holders").take(pc.index_in(terms, known.field("term")))
    return pa.table(
        {"term": terms, "askers": query_ids, "holders": doc_freqs}
    ).drop_null()


def _search(
    firsts: dict[int, int], block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query with its top-k hits in a task's shards."""
    release_memory()
    queries, unused = block.value
    search = _TopKSearch(queries)
    for shard, index in _load_shard_indexes(batches):
        index.use(~_unpack_bitmap(unused, firsts[shard], len(index.unused)))
        search.add(index, firsts[shard])
    yield pa.record_batch(
        {
            "query": queries.numbers,
            "depth": queries.depths.astype(np.int32),
            "hits": search.best(),
        }
    )
