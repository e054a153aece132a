"""Tokenizer loading and encoding that tokenizes each distinct word once and matches the tokenizer's IDs exactly.

Texts are split at safe boundaries: before a space or newline that follows a visible character. Tokenizers that split
on whitespace never merge across these boundaries. Each loaded tokenizer is checked for this with a probe text.
"""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from tillwatch.llm.arrays import (
    to_binary_array,
    byte_lengths,
    flatten,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 2**26

# Bytes of text per tokenizer call. The output uses about 100 times as much memory as the input.
_ENCODE_BATCH_BYTES = 2**16
# Edge-case text on which every fast path must match the tokenizer's own output.
_PROBE_TEXT = "It's of the  12345 Größe,\tΟΔΟΣ é ́x;\r\n\n  if (a) {\n}\n'll 日本語 <|endoftext|> </s> a  b. \n"
# UTF-8 encodings, as integers, of non-ASCII whitespace, legacy Unicode whitespace and SentencePiece's space marker.
_MULTIBYTE_SPACES = [
    int.from_bytes(c.encode())
    for c in map(chr, range(0x80, 0x3001))
    if c.isspace() or c in "\u180e\u2581"
]
# Pre-tokenization pattern used by byte-level BPE.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# One separator followed by a short Latin word. These are stable across Unicode versions and safe to concatenate.
_PLAIN_WORD = r"^[ \n][!-~\x{A1}-\x{24F}]{1,64}$"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of `name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    if directory is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def read_tokenizer(path: str) -> bytes:
    """Read a `.json` or `.model` file as bytes to ship with tasks, so executors need no local copy."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return Path(path).read_bytes()


@lru_cache(maxsize=2)
def load_vocabulary(content: bytes) -> Vocabulary:
    """Load a vocabulary from the bytes of a tokenizer file, cached per worker."""
    return (
        _JsonVocabulary(content)
        if content.lstrip().startswith(b"{")
        else _SentencePieceVocabulary(content)
    )


def find_safe_boundaries(data: bytes | memoryview) -> np.ndarray:
    """Return the byte offsets of spaces and newlines that follow a known non-whitespace character."""
    values = np.frombuffer(b"   " + data, np.uint8)
    positions = np.flatnonzero((values[3:] == ord(" ")) | (values[3:] == ord("\n")))
    prev_byte = values[positions + 2]
    is_safe = (prev_byte > 0x20) & (prev_byte < 0x7F)
    multibyte_idx = np.flatnonzero(prev_byte >= 0x80)
    prev_two = (
        values[positions[multibyte_idx] + 1].astype(np.int64) << 8
        | prev_byte[multibyte_idx]
    )
    prev_three = values[positions[multibyte_idx]].astype(np.int64) << 16 | prev_two
    is_safe[multibyte_idx] = ~np.isin(prev_two, _MULTIBYTE_SPACES) & ~np.isin(
        prev_three, _MULTIBYTE_SPACES
    )
    return positions[is_safe]


class Vocabulary(ABC):
    """A tokenizer that does not truncate, pad or insert special tokens such as BOS and EOS."""

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without retaining the token IDs."""
        unique_pieces, slices = self._pieces(texts, self.splits_safely)
        counts = np.fromiter(
            chain.from_iterable(map(self._lengths, _iter_text_batches(unique_pieces))),
            np.int64,
            len(unique_pieces),
        )
        return np.concatenate(
            [
                np.diff(lengths_to_offsets(counts[indices])[offsets])
                for indices, offsets in slices
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        unique_pieces, slices = self._pieces(texts, self.splits_safely)
        ids, starts, counts = self._encode_pieces(unique_pieces)
        ids_per_slice = [
            ids[concat_ranges(starts[indices], counts[indices])]
            for indices, _ in slices
        ]
        lengths = [
            np.diff(lengths_to_offsets(counts[indices])[offsets])
            for indices, offsets in slices
        ]
        return np.concatenate(ids_per_slice), np.concatenate(lengths)

    @cached_property
    def splits_safely(self) -> bool:
        """Whether splitting preserves the probe text's token IDs. If not, texts are encoded whole."""
        unique_pieces, ((indices, _),) = self._pieces(
            pa.array([_PROBE_TEXT]), split=True
        )
        unsplit_texts = self._prepared(pa.array([_PROBE_TEXT])).to_pylist()
        return (
            list(chain(*self._ids(unique_pieces.take(indices).to_pylist())))
            == self._ids(unsplit_texts)[0]
        )

    def _pieces(
        self, texts: pa.Array, split: bool
    ) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
        """Return the unique pieces and, per slice of texts, the dictionary indices and each text's offset into them."""
        piece_arrays, text_offsets = [], []
        for text_slice in text_slices(self._prepared(texts), 4 * _ENCODE_BATCH_BYTES):
            data, offsets = flatten(text_slice)
            boundaries = (
                np.sort(
                    np.concatenate([offsets, find_safe_boundaries(data)]), kind="stable"
                )
                if split
                else offsets
            )
            piece_arrays.append(to_binary_array(data, boundaries))
            text_offsets.append(np.searchsorted(boundaries, offsets))
        encoded = pc.dictionary_encode(pa.chunked_array(piece_arrays)).chunks
        indices = (chunk.indices.to_numpy() for chunk in encoded)
        return encoded[-1].dictionary.cast(pa.string()), list(
            zip(indices, text_offsets, strict=True)
        )

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token IDs, plus each piece's start offset and token count."""
        ids_per_piece = list(
            chain.from_iterable(map(self._ids, _iter_text_batches(pieces)))
        )
        counts = np.fromiter(map(len, ids_per_piece), np.int64, len(ids_per_piece))
        return (
            np.fromiter(chain.from_iterable(ids_per_piece), np.uint32),
            lengths_to_offsets(counts)[:-1],
            counts,
        )

    def _prepared(self, texts: pa.Array) -> pa.Array:
        return texts

    def _lengths(self, pieces: list[str]) -> Iterator[int]:
        return map(len, self._ids(pieces))

    @abstractmethod
    def _ids(self, pieces: list[str]) -> Sequence[list[int]]:
        """Return the token IDs of each piece."""


def _iter_text_batches(pieces: pa.Array) -> Iterator[list[str]]:
    return (batch.to_pylist() for batch in text_slices(pieces, _ENCODE_BATCH_BYTES))


class _SentencePieceVocabulary(Vocabulary):
    """SentencePiece prepends a space to every input, which is correct for a full text but not for its pieces.

    To compensate, the space is added once per text, and a dummy letter on each piece absorbs it and is then dropped.
    """

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        adds_space = self._model.encode(f"a {_PROBE_TEXT}")[1:] == self._model.encode(
            _PROBE_TEXT
        )
        self._letter, self._space = ("a", " ") if adds_space else ("", "")

    def _prepared(self, texts: pa.Array) -> pa.Array:
        return pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, self._space),
        )

    def _ids(self, pieces: list[str]) -> Sequence[list[int]]:
        encoded = self._model.encode(
            [self._letter + piece for piece in pieces], num_threads=1
        )
        return [ids[len(self._letter) :] for ids in encoded]


class _JsonVocabulary(Vocabulary):
    def __init__(self, content: bytes):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _lengths(self, pieces: list[str]) -> Iterator[int]:
        return map(
            len, self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        )

    def _ids(self, pieces: list[str]) -> Sequence[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                pieces, add_special_tokens=False
            )
        ]

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if self._merger is None:
            return super()._encode_pieces(pieces)
        encoder, token_byte_lengths = self._merger
        is_plain = pc.match_substring_regex(pieces, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        words = pieces.filter(is_plain)
        word_ids = encoder.encode_to_numpy(
            str(flatten(words)[0], "utf-8"), allowed_special="all"
        )
        offsets = np.searchsorted(
            lengths_to_offsets(token_byte_lengths[word_ids]),
            lengths_to_offsets(byte_lengths(words)),
        )
        starts, counts = np.empty((2, len(pieces)), np.int64)
        other_ids, starts[~is_plain], counts[~is_plain] = super()._encode_pieces(
            pieces.filter(~is_plain)
        )
        starts[is_plain], counts[is_plain] = len(other_ids) + offsets[:-1], np.diff(
            offsets
        )
        return np.concatenate([other_ids, word_ids]), starts, counts

    @cached_property
    def _merger(self) -> tuple[tiktoken.Encoding, np.ndarray] | None:
        """An equivalent tiktoken encoder (five times as fast) and each token's byte length, or None if unsupported."""
        config = json.loads(self._tokenizer.to_str())
        if not _is_plain_byte_level(config):
            return None
        printable_bytes = [
            value
            for value in range(256)
            if chr(value).isprintable() and value != ord(" ")
        ]
        remapped_bytes = [value for value in range(256) if value not in printable_bytes]
        to_latin1 = dict(enumerate(remapped_bytes, 256))
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        bpe_vocab = {
            token: rank
            for token, rank in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        ranks = {
            token.translate(to_latin1).encode("latin-1"): rank
            for token, rank in bpe_vocab.items()
        }
        encoder = tiktoken.Encoding(
            "words",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        token_byte_lengths = np.zeros(encoder.n_vocab, np.int64)
        token_byte_lengths[[*ranks.values(), *added_tokens.values()]] = [
            *map(len, ranks),
            *(len(token.encode()) for token in added_tokens),
        ]
        ids_match = (
            encoder.encode(_PROBE_TEXT, allowed_special="all")
            == self._ids([_PROBE_TEXT])[0]
        )
        return (encoder, token_byte_lengths) if ids_match else None


def _is_plain_byte_level(config: dict) -> bool:
    """Check for a byte-level BPE tokenizer with only standard pre-tokenization and merges ordered by token ID."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    options = [
        token[option]
        for token in config["added_tokens"]
        for option in ("lstrip", "rstrip", "single_word")
    ]
    merge_ids = [model["vocab"].get("".join(pair), -1) for pair in model["merges"]]
    return (
        pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(options)
        and merge_ids == sorted(set(merge_ids))
    )
