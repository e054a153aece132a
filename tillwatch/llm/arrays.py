"""Vectorized NumPy operations on text batches, so that tasks avoid Python loops over bytes or tokens."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _byte_mask_excluding(separators: str) -> bytes:
    return bytes(chr(value) not in separators for value in range(256))


# Translation tables for `TokenizedTexts.of`: 1 for token bytes, 0 for separators.
NOT_SPACE = _byte_mask_excluding(string.whitespace)
NOT_NEWLINE = _byte_mask_excluding("\n")
NOT_PUNCTUATION = _byte_mask_excluding(string.whitespace + string.punctuation)

_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to Arrow-style offsets: the start of each segment, then the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    shifts = np.repeat(starts + lengths - np.cumsum(lengths), lengths)
    return shifts + np.arange(len(shifts))


def dense_ids(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based IDs, in order of first appearance."""
    return pc.dictionary_encode(pa.array(values)).indices.to_numpy().astype(np.int64)


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def balanced_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into slices of similar total size, each exceeding `target_size` by at most one row."""
    offsets = lengths_to_offsets(sizes)
    num_slices = max(1, -(-offsets[-1] // target_size))
    starts = np.searchsorted(offsets, np.arange(num_slices) * offsets[-1] // num_slices)
    return (
        slice(begin, end)
        for begin, end in pairwise([*starts.tolist(), len(sizes)])
        if begin < end
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def text_slices(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Split `texts` into chunks of roughly `target_bytes` bytes."""
    return (
        texts[rows] for rows in balanced_slices(byte_lengths(texts) + 1, target_bytes)
    )


def flatten(texts: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return a zero-copy view of the data buffer and the row offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        memoryview(data or b"").cast("B")[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(
    data: bytes | memoryview | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build a binary array from a data buffer and row offsets. Inverse of `flatten`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


class ByteReader:
    """Vectorized reader that loads up to eight bytes at each offset as a little-endian uint64."""

    def __init__(self, data: bytes | memoryview):
        padded = np.concatenate([memoryview(data), np.zeros(8, np.uint8)])
        self._numbers = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._numbers[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]


@dataclass(frozen=True)
class TokenizedTexts:
    """Token spans for a batch of texts. `data` holds the newline-terminated texts and `counts` the tokens per text."""

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, token_byte_mask: bytes = NOT_SPACE) -> TokenizedTexts:
        data, offsets = flatten(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        )
        data = bytes(data)
        in_token = np.frombuffer(b"\0" + data.translate(token_byte_mask), bool)
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1])
        starts = boundaries[::2].copy()
        return cls(
            data,
            offsets,
            starts,
            boundaries[1::2] - starts,
            np.diff(np.searchsorted(starts, offsets)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each token. Hashes are stable across batches."""
        reader = ByteReader(self.data)
        hashes = reader.read(self.starts, self.lengths) + self.lengths.view(
            np.uint64
        ) * np.uint64(0x9E3779B97F4A7C15)
        long_token_idx = np.flatnonzero(self.lengths > 8)
        tail_block_counts = (self.lengths[long_token_idx] - 1) // 8
        idx = np.repeat(long_token_idx, tail_block_counts)
        offset = 8 * concat_ranges(1, tail_block_counts)
        tails = mix64(
            reader.read(self.starts[idx] + offset, self.lengths[idx] - offset)
        ) * (offset + 1).view(np.uint64)
        np.add.at(hashes, idx, tails)
        return mix64(hashes)

    def ids(self) -> np.ndarray:
        """Dictionary-encode the tokens. IDs are collision-free but only valid within this batch."""
        boundaries = np.append(
            np.column_stack([self.starts, self.starts + self.lengths]), len(self.data)
        )
        tokens = to_binary_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )
        return pc.dictionary_encode(tokens).indices.to_numpy().astype(np.int64)

    def spelled(self, begin: int, end: int) -> list[bytes]:
        """Return the bytes of each token in the index range `[begin, end)`."""
        spans = zip(
            self.starts[begin:end].tolist(),
            self.lengths[begin:end].tolist(),
            strict=True,
        )
        return [self.data[start : start + length] for start, length in spans]
