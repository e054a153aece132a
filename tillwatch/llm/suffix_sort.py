"""Sort one bucket of suffixes with multikey quicksort (Bentley and Sedgewick 1997), vectorized across partitions."""

from __future__ import annotations

import numpy as np

from tillwatch.llm.arrays import ByteReader, lengths_to_parent_indices

# A token is up to seven data bytes followed by a length byte, so tokens sort in the same order as the strings.
_TOKEN_BYTES = 7


class SortedStrings:
    """The byte strings `data[start : start + length]` in lexicographic order.

    `ranks` holds each string's sorted position. `shared[r]` is the longest common prefix (LCP) length of the strings
    at ranks r - 1 and r, and is 0 before the first string and after the last.
    """

    def __init__(
        self, data: bytes | memoryview, starts: np.ndarray, lengths: np.ndarray
    ):
        self._reader = ByteReader(data)
        self._starts = starts
        self._lengths = lengths
        self.order = self._multikey_quicksort()
        self.ranks = np.argsort(self.order)
        self.shared = np.concatenate(
            [[0], self._common_prefixes(self.order[:-1], self.order[1:]), [0]]
        )

    def longest_match(self) -> np.ndarray:
        """Return each string's maximum LCP length with any other string."""
        return np.maximum(self.shared[:-1], self.shared[1:])[self.ranks]

    def match_with_ends(self) -> np.ndarray:
        """Return each string's LCP length with the first (row 0) and last (row 1) string in sorted order."""
        first_length, last_length = self._lengths[self.order[[0, -1]]]
        lcp_with_first = np.minimum.accumulate(
            np.concatenate([[first_length], self.shared[1:-1]])
        )
        lcp_with_last = np.minimum.accumulate(
            np.concatenate([[last_length], self.shared[-2:0:-1]])
        )[::-1]
        return np.stack([lcp_with_first, lcp_with_last])[:, self.ranks]

    def classes(self, prefix_length: int, string_ids: np.ndarray) -> np.ndarray:
        """Return equivalence class IDs that group the given strings by their first `prefix_length` bytes."""
        return np.cumsum(self.shared < prefix_length)[self.ranks[string_ids]]

    def _tokens(self, string_ids: np.ndarray, depths: np.ndarray) -> np.ndarray:
        token_lengths = np.minimum(self._lengths[string_ids] - depths, _TOKEN_BYTES)
        return self._reader.read(
            self._starts[string_ids] + depths, token_lengths
        ).byteswap() | token_lengths.view(np.uint64)

    def _multikey_quicksort(self) -> np.ndarray:
        """Return the sort order by three-way partitioning. Only strings matching the pivot advance to the next token."""
        rng = np.random.default_rng(0)
        order = np.arange(len(self._starts))
        positions = order.copy()
        partitions = np.zeros_like(order)
        depths = np.zeros_like(order)
        while len(positions):
            partition_starts = np.flatnonzero(np.diff(partitions, prepend=-1) != 0)
            sizes = np.diff(partition_starts, append=len(positions))
            string_ids = order[positions]
            tokens = self._tokens(string_ids, depths)
            pivots = np.repeat(tokens[partition_starts + rng.integers(sizes)], sizes)
            partitions = (
                3 * lengths_to_parent_indices(sizes)
                + (tokens >= pivots)
                + (tokens > pivots)
            )
            permutation = np.argsort(partitions, kind="stable")
            order[positions], partitions, tokens = (
                string_ids[permutation],
                partitions[permutation],
                tokens[permutation],
            )
            equals_pivot = tokens == pivots
            unsorted = (np.bincount(partitions)[partitions] > 1) & ~(
                equals_pivot & (tokens & 0xFF < _TOKEN_BYTES)
            )
            positions = positions[unsorted]
            partitions = partitions[unsorted]
            depths = (depths + _TOKEN_BYTES * equals_pivot)[unsorted]
        return order

    def _common_prefixes(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        limits = np.minimum(self._lengths[left_ids], self._lengths[right_ids])
        lcp, active_pairs = np.zeros_like(limits), np.arange(len(limits))
        while len(active_pairs):
            depths, remaining = (
                lcp[active_pairs],
                limits[active_pairs] - lcp[active_pairs],
            )
            left, right = (
                self._reader.read(self._starts[ids[active_pairs]] + depths, remaining)
                for ids in (left_ids, right_ids)
            )
            diff_bits = left ^ right
            equal_bytes = np.minimum(
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8,
                remaining,
            )
            lcp[active_pairs] += equal_bytes
            active_pairs = active_pairs[equal_bytes == 8]
        return lcp
