"""Shingle sets, MinHash signatures, and two-stage filtering of candidate pairs.

The first stage is BayesLSH-Lite (Satuluri and Parthasarathy 2012): compare signatures a few values at a time and prune
a pair as soon as it is unlikely to reach the threshold. The second stage computes the exact Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwatch.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    mix64,
    lengths_to_parent_indices,
    records,
    text_slices,
)
from tillwatch.llm.frames import SLICE_BYTES

SKETCH_SCHEMA = "digest binary, size long, signature array<long>"
# Each band packs four 16-bit MinHash values into one long.
VALUES_PER_BAND = 4

_VALUES_PER_ROUND = 32
_SHINGLES_PER_BATCH = 1024
_ROWS_PER_BATCH = 64


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose sets of lowercase word shingles have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace. A shingle has `shingle_words` words, and a shorter text forms one shingle.
    A pair is pruned without verification once its posterior probability of reaching the threshold is below
    `tolerance`. A pair at the threshold shares no band with probability `(1 - threshold ** 4) ** bands`, 5e-8 by
    default; lower thresholds need more bands.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    tolerance: float = 1e-7

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 <= self.tolerance < 1
            and self.shingle_words > 0 < self.bands <= 250
        ):
            raise ValueError(
                "threshold and tolerance must be shares, shingle_words positive and bands 1 to 250"
            )

    @cached_property
    def looks(self) -> list[tuple[slice, int]]:
        """The signature slice to compare in each pruning round, and the minimum cumulative matches to keep a pair.

        With a uniform prior, P(J >= t | m of n match) equals P(X <= m) for X ~ Binomial(n + 1, t).
        """
        n_hashes = self.bands * VALUES_PER_BAND
        threshold = self.threshold
        rounds = []
        for start in range(0, n_hashes, _VALUES_PER_ROUND):
            n = min(start + _VALUES_PER_ROUND, n_hashes)
            pmf = (
                comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
                for m in range(n)
            )
            rounds.append(
                (
                    slice(start, n),
                    sum(posterior < self.tolerance for posterior in accumulate(pmf)),
                )
            )
        return rounds

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        sets, width = [], self.shingle_words
        multipliers = _hash_multipliers(width)
        for chunk in text_slices(texts, SLICE_BYTES):
            words = TokenizedTexts.of(pc.utf8_lower(chunk))
            # Zero padding keeps shingles from crossing text boundaries and completes the shingles of short texts.
            padded = np.zeros(len(words.starts) + width * len(chunk), np.uint64)
            padded[
                np.arange(len(words.starts))
                + width * lengths_to_parent_indices(words.counts)
            ] = words.hashes()
            n_shingles = len(padded) - width + 1
            shingles = mix64(
                sum(padded[i : i + n_shingles] * multipliers[i] for i in range(width))
            )
            start = 0
            for n_words in words.counts.tolist():
                hashes = np.sort(
                    shingles[start : start + max(n_words - width + 1, min(n_words, 1))]
                )
                sets.append(
                    np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
                )
                start += n_words + width
        return sets

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the digest, size and MinHash signature of each text's shingle set."""
        sets = self.shingle_sets(texts)
        multipliers = _hash_multipliers(self.bands * VALUES_PER_BAND).astype(np.uint32)[
            :, None
        ]
        min_hashes = np.full((len(sets), len(multipliers)), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, sets, strict=True):
            for i in range(0, len(shingles), _SHINGLES_PER_BATCH):
                np.minimum(
                    row,
                    (
                        multipliers
                        * shingles[i : i + _SHINGLES_PER_BATCH].astype(np.uint32)
                    ).min(axis=1),
                    row,
                )
        return records(
            digest=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            size=np.array([len(shingles) for shingles in sets]),
            signature=to_list_array(
                min_hashes.astype(np.uint16).view(np.int64).ravel(),
                np.full(len(sets), self.bands),
            ),
        )

    def plausible_pairs(
        self, signatures: np.ndarray, split: int, band: int
    ) -> np.ndarray:
        """Return the candidate pairs to verify among texts that share `band`, as a strictly upper triangular mask.

        If `split` is nonzero, only pairs across that index are considered. Pairs that also share an earlier band
        are skipped because that band handles them.
        """
        hashes = signatures.view(np.uint16)
        n_texts = len(signatures)
        pair_mask = np.zeros((n_texts, n_texts), bool)
        for start in range(0, split or n_texts, _ROWS_PER_BATCH):
            rows = np.arange(start, min(start + _ROWS_PER_BATCH, split or n_texts))
            column_start = split or start
            shares_earlier_band = (
                signatures[rows, None, :band] == signatures[None, column_start:, :band]
            ).any(axis=2)
            left, right = np.nonzero(
                ~shares_earlier_band
                & (rows[:, None] < np.arange(column_start, n_texts))
            )
            left = left + start
            right = right + column_start
            matches = 0
            for hash_slice, min_matches in self.looks if len(left) else ():
                matches = matches + (
                    hashes[left, hash_slice] == hashes[right, hash_slice]
                ).sum(axis=1)
                is_candidate = matches >= min_matches
                left = left[is_candidate]
                right = right[is_candidate]
                matches = matches[is_candidate]
            pair_mask[left, right] = True
        return pair_mask

    def verified_pairs(
        self, texts: pa.Array, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the pairs in the square `pair_mask` that reach the threshold.

        Intersection sizes are computed by multiplying binary incidence matrices of shared shingles, in bounded batches.
        """
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles)
        is_first = np.concatenate([[True], np.diff(shingles[order]) != 0, [True]])
        shared = ~(is_first[:-1] & is_first[1:])
        text_indices = lengths_to_parent_indices(sizes)[order[shared]]
        shingle_ids = np.cumsum(is_first[:-1][shared]) - 1

        rows = np.flatnonzero(pair_mask.any(axis=1))
        columns = np.flatnonzero(pair_mask.any(axis=0))
        intersections = np.zeros((len(rows), len(columns)), np.int32)
        for start in range(0, shingle_ids.max(initial=-1) + 1, _SHINGLES_PER_BATCH):
            batch = slice(
                *np.searchsorted(shingle_ids, [start, start + _SHINGLES_PER_BATCH])
            )
            incidence = np.zeros((len(sets), _SHINGLES_PER_BATCH), np.float32)
            incidence[text_indices[batch], shingle_ids[batch] - start] = 1
            intersections += (incidence[rows] @ incidence[columns].T).astype(np.int32)
        unions = (
            sizes[rows, None].astype(np.int32)
            + sizes[columns].astype(np.int32)
            - intersections
        )
        left, right = np.nonzero(
            pair_mask[rows][:, columns] & (intersections / unions >= self.threshold)
        )
        return rows[left], columns[right]

    def clique(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        """Return a digest of the *centroid* (shingles in a majority of the texts) and a mask of the texts close to it.

        Any two texts close to the same centroid of c shingles match. If they are missing a and a' of those shingles
        and have b and b' extra ones, their Jaccard similarity is at least (c - a - a') / (c + b + b'), which lies
        between (c - 2a) / (c + 2b) and the corresponding bound for the other text. A text is close if its own bound
        reaches the threshold.
        """
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        shingles, shingle_ids, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        in_centroid = 2 * doc_freqs > len(sets)
        centroid = shingles[in_centroid]
        n_shared = np.bincount(
            lengths_to_parent_indices(sizes), in_centroid[shingle_ids], len(sets)
        )
        n_missing = len(centroid) - n_shared
        n_extra = sizes - n_shared
        lower_bounds = (len(centroid) - 2 * n_missing) / np.maximum(
            len(centroid) + 2 * n_extra, 1
        )
        return xxhash.xxh3_128_digest(centroid), lower_bounds >= self.threshold


def _hash_multipliers(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
