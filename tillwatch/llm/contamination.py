"""Detect benchmark contamination in documents, tolerating changes to case, punctuation or a few words.

Sliding windows of roughly the item length cover each document, and each window gets a 64-bit SimHash of its weighted
words (Charikar 2002). Multi-index hashing (Norouzi, Punjani and Fleet 2012) retrieves every item window within the
Hamming radius. Candidates are verified against the full item's weighted shingles. The search never shuffles documents.

Items are bucketed into a few window sizes, each with a stride of a quarter of the size. An item is indexed at every
offset and has at least as many offsets as the stride, so an exact copy always yields a window at distance 0.

Every span of `part_words` words in a longer item is searched the same way, so partial quotes are detected
regardless of the item's total length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    regexp_count,
    sort_array,
    struct,
    xxhash64,
)

from tillwatch.llm.arrays import (
    NOT_PUNCTUATION,
    TokenizedTexts,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from tillwatch.llm.frames import (
    write_checkpoint,
    document_key,
    unique_column_name,
    map_text_batches,
    sanitize_text,
)
from tillwatch.operators.joins import lookup

_MATCHES_SCHEMA = "array<struct<begin long, end long, item_id long, similarity double>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "begin": pa.int64(),
        "end": pa.int64(),
        "item_id": pa.int64(),
        "similarity": pa.float64(),
    }
)
_BLOCKS, _BLOCK_VALUES = 4, 2**16
_WORDS_PER_BATCH = 2**13
_PROBES_PER_BATCH = 2**15
# Index memory per benchmark word, excluding the block hash tables.
_BYTES_PER_WORD = 56
# Down-weight short words: they are the most frequent in every language and the least discriminative.
_WEIGHT_BY_BYTES = (0, 1, 1, 1, 2, 2, 3)
# Non-ASCII punctuation and whitespace, such as curly quotes and dashes.
_UNICODE_SEPARATORS = (
    r"[\x{A0}\x{A1}\x{AB}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3002}]"
)


@dataclass(frozen=True)
class MatchConfig:
    """Match settings. A window matches an item if their shingles' weighted Jaccard similarity reaches `threshold`.

    Only windows within Hamming distance `radius` of the item are verified. Items shorter than `min_words` words are
    too short to indicate a leak and are skipped. Any `part_words` consecutive words of an item are also matched on
    their own. The benchmark is sharded into indexes of at most `index_bytes` (0.8 million words by default). Each
    index is sent to every task and costs one scan of the corpus. A radius of 7 or 3 is much faster on a large
    benchmark and still finds all exact copies.
    """

    threshold: float = 0.5
    shingle_words: int = 2
    radius: int = 11
    min_words: int = 5
    index_bytes: int = 2**26
    part_words: int = 20

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.shingle_words <= self.min_words
            and 0 <= self.radius < 16
        ):
            raise ValueError(
                "threshold must be a share, shingle_words 1 to min_words, and radius 0 to 15"
            )
        if self.part_words < self.shingle_words:
            raise ValueError("part_words must be at least shingle_words")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a `leaks` column of spans in `text` that match `benchmark` (integer `item_id`, `text`), sorted by position.

    Each match has zero-based word offsets `begin` and `end`, an `item_id` and a `similarity`. Overlapping matches for
    an item are deduplicated, preferring full over partial matches, then higher similarity, then earlier position.
    A partial match is scored against that part only. Duplicate items count once, and null texts are ignored.
    """
    items_df = benchmark.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    )
    num_words = (
        items_df.agg(
            F.sum(regexp_count("text", lit(r"[\s\p{Z}\p{P}\p{Punct}]+")) + 1)
        ).first()[0]
        or 0
    )
    num_shards = _estimate_index_bytes(num_words) // config.index_bytes + 1

    def search_shard(shard: int) -> Column:
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).distinct()
        return map_text_batches(
            _ItemIndex(shard_df.toArrow(), config).search,
            sanitize_text(),
            _MATCHES_SCHEMA,
        )

    if num_shards == 1:
        return docs.withColumn("leaks", search_shard(0))
    join_key = unique_column_name(docs, "key")
    leaks_col = unique_column_name(docs, "found")
    matches_df = docs.sparkSession.createDataFrame(
        [], f"key binary, leaks {_MATCHES_SCHEMA}"
    )
    for shard in range(num_shards):
        shard_matches_df = docs.select(
            document_key().alias("key"), search_shard(shard).alias("leaks")
        )
        matches_df = write_checkpoint(
            matches_df.union(shard_matches_df.filter("size(leaks) > 0").distinct()),
            "leaks",
        )
    leaks_df = (
        matches_df.groupBy("key")
        .agg(sort_array(flatten(collect_list("leaks"))))
        .toDF(join_key, leaks_col)
    )
    joined_df = lookup(docs.withColumn(join_key, document_key()), leaks_df, [join_key])
    return joined_df.withColumn(
        "leaks", coalesce(leaks_col, array().cast(_MATCHES_SCHEMA))
    ).drop(join_key, leaks_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that match a benchmark item, leaving the remaining rows unchanged."""
    annotated_df = find_contamination(
        docs.select(struct("*").alias("row"), "doc_id", "text"), benchmark, config
    )
    return annotated_df.filter("size(leaks) = 0").select("row.*")


def _bit_flip_masks(radius: int) -> np.ndarray:
    """Return every XOR mask by which the closest block of two fingerprints within `radius` can differ."""
    return np.flatnonzero(
        np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
    )


def _estimate_index_bytes(num_words: int, entries_per_block: int = 1) -> int:
    """Return an upper bound on index size. Every two words add at most one window, plus two for partial matches."""
    return num_words * (
        _BLOCKS * entries_per_block * np.dtype(np.int32).itemsize * 3 // 2
        + _BYTES_PER_WORD
    )


class HammingIndex:
    """Multi-index for Hamming radius search. Any match differs by at most `radius // 4` bits in some block.

    An `expanded` index stores all such variants of each block, so a query probes one bucket per block.
    Otherwise the query probes every variant, which keeps the index small. Both modes return the same matches.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, expanded: bool = True):
        self._fingerprints = fingerprints
        self._radius = radius
        index_flips, self._query_flips = (
            (_bit_flip_masks(radius), _bit_flip_masks(0))
            if expanded
            else (_bit_flip_masks(0), _bit_flip_masks(radius))
        )
        buckets = self._slots(fingerprints, index_flips)
        self._entries = (np.argsort(buckets) // (_BLOCKS * len(index_flips))).astype(
            np.int32
        )
        self._starts = lengths_to_offsets(
            np.bincount(buckets, minlength=_BLOCKS * _BLOCK_VALUES)
        ).astype(np.int32)

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of pairs within the radius. A pair may appear once per block."""
        probes_per_query = _BLOCKS * len(self._query_flips)
        pairs = [np.empty((2, 0), np.int64)]
        for batch_start in range(
            0, len(queries), batch_size := _PROBES_PER_BATCH // probes_per_query
        ):
            buckets = self._slots(
                queries[batch_start : batch_start + batch_size], self._query_flips
            )
            starts = self._starts.take(buckets)
            sizes = self._starts[1:].take(buckets) - starts
            non_empty = np.flatnonzero(sizes > 0)
            query_idx = np.repeat(
                batch_start + non_empty // probes_per_query, sizes[non_empty]
            )
            entry_idx = self._entries.take(
                concat_ranges(starts[non_empty], sizes[non_empty])
            )
            in_radius = (
                np.bitwise_count(
                    queries.take(query_idx) ^ self._fingerprints.take(entry_idx)
                )
                <= self._radius
            )
            pairs.append([query_idx[in_radius], entry_idx[in_radius]])
        return tuple(np.concatenate(pairs, axis=1))

    @staticmethod
    def _slots(fingerprints: np.ndarray, flip_masks: np.ndarray) -> np.ndarray:
        blocks = fingerprints.view(np.uint16).reshape(
            -1, _BLOCKS
        ) + _BLOCK_VALUES * np.arange(_BLOCKS)
        return (blocks.reshape(-1, 1) ^ flip_masks).ravel()


class SimHashes:
    """Computes the SimHash of any token window as the difference of two prefix sums.

    The 64 counters are packed into a few uint64 values. Carries between counters cancel in the subtraction.
    """

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray, max_window_size: int):
        weights = np.take(_WEIGHT_BY_BYTES, lengths, mode="clip")
        self._counter = np.min_scalar_type(max_window_size * max(_WEIGHT_BY_BYTES))
        bits = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .astype(self._counter, copy=False)
        )
        votes = bits.view(np.uint64) * weights.view(np.uint64)[:, None]
        self._votes = np.zeros((len(votes) + 1, votes.shape[1]), np.uint64)
        np.cumsum(votes, axis=0, out=self._votes[1:])
        self._weights = lengths_to_offsets(weights)

    def of_windows(self, starts: np.ndarray, size: int) -> np.ndarray:
        votes = (
            self._votes.take(starts + size, axis=0) - self._votes.take(starts, axis=0)
        ).view(self._counter)
        half_weights = (
            (self._weights[starts + size] - self._weights[starts]) // 2
        ).astype(self._counter)
        return np.packbits(votes > half_weights[:, None]).view(np.uint64)


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_SEPARATORS, " "),
        NOT_PUNCTUATION,
    )


def _iter_simhash_chunks(
    tokens: TokenizedTexts, max_window_size: int
) -> Iterator[tuple[slice, SimHashes]]:
    """Yield bounded token slices, each with the `SimHashes` for the windows that start in it."""
    hashes = tokens.hashes()
    for start in range(0, len(hashes), _WORDS_PER_BATCH):
        padded = slice(start, start + _WORDS_PER_BATCH + max_window_size)
        yield slice(start, start + _WORDS_PER_BATCH), SimHashes(
            hashes[padded], tokens.lengths[padded], max_window_size
        )


def _step(window_size: int) -> int:
    return max(1, window_size // 4)


def _window_size(item_length: int) -> int:
    """Return the largest size in 1, 2, 3, 4, 6, 8, 12, 16, ... that gives an item at least `_step(size)` windows."""
    sizes = (
        factor << power
        for power in range(item_length.bit_length())
        for factor in (1, 3)
    )
    return max(
        (size for size in sizes if size + _step(size) - 1 <= item_length), default=0
    )


class _ItemIndex:
    """Index of the window fingerprints in one benchmark shard, grouped by window size."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._matching = config
        self._item_ids = items["item_id"].to_pylist()
        self._words = tokens = _words(items["text"].combine_chunks())
        self._firsts = lengths_to_offsets(tokens.counts)
        self._lengths = tokens.counts.tolist()
        sizes = np.array(
            [
                _window_size(length) * (length >= config.min_words)
                for length in self._lengths
            ],
            int,
        )
        item_idx = lengths_to_parent_indices(tokens.counts)
        offsets = concat_ranges(0, tokens.counts)
        self._part_size = _window_size(config.part_words)
        has_parts = tokens.counts > config.part_words
        start_masks = {}
        for size in sorted({*sizes.tolist(), self._part_size} - {0}):
            uses_size = (sizes == size) | (sizes > 0) & has_parts & (
                size == self._part_size
            )
            if (
                is_start := uses_size[item_idx]
                & (offsets + size <= tokens.counts[item_idx])
            ).any():
                start_masks[size] = is_start
        self._longest = max(start_masks, default=1)
        fingerprints_by_size = {size: [] for size in start_masks}
        for chunk, simhashes in _iter_simhash_chunks(tokens, self._longest):
            for size, fingerprints in fingerprints_by_size.items():
                fingerprints.append(
                    simhashes.of_windows(np.flatnonzero(start_masks[size][chunk]), size)
                )
        can_expand = (
            _estimate_index_bytes(len(item_idx), len(_bit_flip_masks(config.radius)))
            <= config.index_bytes
        )
        self._by_size = {}
        for size, fingerprints in fingerprints_by_size.items():
            index = HammingIndex(
                np.concatenate(fingerprints), config.radius, expanded=can_expand
            )
            self._by_size[size] = (
                index,
                item_idx[start_masks[size]],
                offsets[start_masks[size]],
            )

    def search(self, texts: pa.Array) -> pa.ListArray:
        tokens = _words(texts)
        candidate_parts = defaultdict(set)
        part_words = self._matching.part_words
        for doc, item, start, offset, size in set(self._candidates(tokens)):
            part_offsets, max_offset = (
                candidate_parts[doc, item, start],
                self._lengths[item] - part_words,
            )
            if size == self._part_size and max_offset > 0:
                part_offsets.update(
                    range(
                        max(0, offset + size - part_words), min(offset, max_offset) + 1
                    )
                )
        doc_starts = lengths_to_offsets(tokens.counts).tolist()
        verified = []
        for (doc, item, start), part_offsets in candidate_parts.items():
            item_tokens = self._words.spelled(*self._firsts[item : item + 2])
            for item_pos, length in [
                (0, len(item_tokens)),
                *((item_pos, part_words) for item_pos in part_offsets),
            ]:
                begin, end = max(start + item_pos, doc_starts[doc]), min(
                    start + item_pos + length, doc_starts[doc + 1]
                )
                similarity = self._similarity(
                    tokens.spelled(begin, end),
                    item_tokens[item_pos : item_pos + length],
                )
                if similarity >= self._matching.threshold:
                    verified.append((-length, -similarity, begin, end, doc, item))
                    if length == len(item_tokens):
                        break
        leaks = [[] for _ in range(len(texts))]
        covered = set()
        for _, neg_score, begin, end, doc, item in sorted(verified):
            if covered.isdisjoint(
                span := [(item, token_idx) for token_idx in range(begin, end)]
            ):
                covered.update(span)
                leaks[doc].append(
                    (
                        begin - doc_starts[doc],
                        end - doc_starts[doc],
                        self._item_ids[item],
                        -neg_score,
                    )
                )
        sorted_leaks = [
            sorted(row, key=lambda leak: (*leak[:2], leak[2] is not None, leak[2] or 0))
            for row in leaks
        ]
        return pa.array(sorted_leaks, pa.list_(_MATCH_ARROW_TYPE))

    def _candidates(self, tokens: TokenizedTexts) -> Iterator[tuple[int, ...]]:
        """Yield (document, item, aligned item start, offset in item, window size) for each window within the radius."""
        doc_idx = lengths_to_parent_indices(tokens.counts)
        positions = concat_ranges(0, tokens.counts)
        remaining = tokens.counts[doc_idx] - positions
        for chunk, simhashes in _iter_simhash_chunks(tokens, self._longest):
            for size, (index, items, offsets) in self._by_size.items():
                starts = np.flatnonzero(
                    (positions[chunk] % _step(size) == 0) & (remaining[chunk] >= size)
                )
                query_idx, hits = index.within_radius(
                    simhashes.of_windows(starts, size)
                )
                hit_pos = chunk.start + starts[query_idx]
                columns = (
                    doc_idx[hit_pos],
                    items[hits],
                    hit_pos - offsets[hits],
                    offsets[hits],
                    np.full(len(hit_pos), size),
                )
                yield from map(tuple, np.column_stack(columns).tolist())

    def _similarity(self, doc_tokens: list[bytes], item_tokens: list[bytes]) -> float:
        doc_weights = self._weighted(doc_tokens)
        item_weights = self._weighted(item_tokens)
        intersection = sum(
            min(doc_weights[key], item_weights[key])
            for key in doc_weights.keys() & item_weights.keys()
        )
        return intersection / (
            doc_weights.total() + item_weights.total() - intersection
        )

    def _weighted(self, tokens: list[bytes]) -> Counter:
        """Count the shingles in `tokens`, weighting each occurrence by its length in bytes."""
        shingle_size = self._matching.shingle_words
        weights = Counter()
        for shingle in zip(
            *(tokens[offset:] for offset in range(shingle_size)), strict=False
        ):
            weights[shingle] += sum(map(len, shingle))
        return weights
