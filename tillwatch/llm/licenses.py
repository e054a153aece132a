"""Detects short licence notices with fuzzy matching that tolerates typos, line wraps and unusual punctuation.

A phrase that allows k edits is split into k + 1 seeds. At least one seed must remain intact, so a single exact
Aho-Corasick search finds every candidate, and the more expensive fuzzy matching runs only at those few positions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tillwatch.llm.frames import map_text_batches, sanitize_text, expand_struct


@dataclass(frozen=True, order=True)
class LicenseNotice:
    """A phrase of lowercase words separated by single spaces, and the maximum edit distance for a match."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self):
        if self.phrase != _normalize_text(self.phrase) or not 0 <= self.max_edits < len(
            self.phrase
        ):
            raise ValueError(
                f"{self.phrase!r} must be lower-case words, with more characters than edits"
            )


# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    value if _WORD_PATTERN.match(chr(value)) else ord(" ") for value in range(256)
).lower()


def _normalize_text(text: str) -> str:
    return b" ".join(text.encode().translate(_NORMALIZATION_TABLE).split()).decode()


COMMON_NOTICES = (
    LicenseNotice("gpl", "gnu general public license", 3),
    LicenseNotice("apache", "apache license", 2),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("mit", "mit license", 1),
)
NOTICES = (
    *COMMON_NOTICES,
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("agpl", "gnu affero general public license", 3),
    LicenseNotice("gfdl", "gnu free documentation license", 3),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("epl", "eclipse public license", 2),
    LicenseNotice("bsd", "bsd license", 1),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
)

_SCAN_RESULT_SCHEMA = """
    n_words long, notices array<struct<label string, phrase string, edits long, word long, begin long, end long>>
"""
_MATCH_FIELDS = dict.fromkeys(["label", "phrase"], pa.string())
_MATCH_FIELDS |= dict.fromkeys(["edits", "word", "begin", "end"], pa.int64())


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Add `n_words` and `notices`, an array of all whole-word notice matches in `text`, ordered by position.

    Each match has the notice's `label` and `phrase`, its edit distance `edits`, the zero-based index of its first
    `word`, and its `begin` and `end` offsets in code points. ASCII case and the choice of word separators do not
    count as edits. Overlapping matches of the same notice are resolved by lowest edit distance, then earliest
    position; exact matches are always kept. Null or empty text produces an empty array.
    """
    if not notices:
        raise ValueError("there must be a notice to look for")
    return expand_struct(
        docs,
        map_text_batches(
            partial(_scan, tuple(notices)), sanitize_text(), _SCAN_RESULT_SCHEMA
        ),
    )


def _scan(notices: tuple[LicenseNotice, ...], texts: pa.Array) -> pa.Array:
    automaton = _build_seed_automaton(notices)
    results = []
    for text in texts.to_pylist():
        words = _normalize_text(text)
        results.append(
            (
                words.count(" ") + bool(words),
                _find_notices(text, f" {words} ", automaton),
            )
        )
    return pa.array(
        results,
        pa.struct(
            {"n_words": pa.int64(), "notices": pa.list_(pa.struct(_MATCH_FIELDS))}
        ),
    )


@cache
def _build_seed_automaton(notices: tuple[LicenseNotice, ...]) -> ahocorasick.Automaton:
    """Build an automaton mapping each seed to its source notices and the offset of its last character in each."""
    automaton = ahocorasick.Automaton()
    for notice in notices:
        n_seeds = notice.max_edits + 1
        for begin, end in pairwise(
            len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)
        ):
            seed = notice.phrase[begin:end]
            automaton.add_word(seed, [*automaton.get(seed, []), (notice, end - 1)])
    automaton.make_automaton()
    return automaton


def _find_notices(
    text: str, normalized: str, automaton: ahocorasick.Automaton
) -> list[tuple]:
    """Find the notices in `text` by searching its `normalized` form, which has a space on both sides of each word."""
    candidates = {
        (notice, pos - offset)
        for pos, sources in automaton.iter(normalized)
        for notice, offset in sources
    }
    matches = {
        match
        for notice, start in candidates
        for match in _iter_fuzzy_matches(normalized, notice, start)
    }
    if not matches:
        return []
    spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    word_index_by_offset = {
        space.start(): i for i, space in enumerate(re.finditer(" ", normalized))
    }
    covered_words, results = set(), []
    for edits, begin, end, notice in sorted(matches):
        words = range(word_index_by_offset[begin], word_index_by_offset[end])
        matched_words = {(notice, word) for word in words}
        if not edits or covered_words.isdisjoint(matched_words):
            covered_words |= matched_words
            results.append(
                (
                    notice.label,
                    notice.phrase,
                    edits,
                    words[0],
                    spans[words[0]][0],
                    spans[words[-1]][1],
                )
            )
    return sorted(results, key=lambda match: (match[3:], match))


def _iter_fuzzy_matches(
    text: str, notice: LicenseNotice, start: int
) -> Iterator[tuple[int, int, int, LicenseNotice]]:
    """Yield the edit distance, enclosing space offsets and notice for each whole-word fuzzy match near `start`."""

    def find_nearby_spaces(offset: int) -> list[int]:
        search_range = range(
            max(0, offset - notice.max_edits),
            min(len(text), offset + notice.max_edits + 1),
        )
        return [pos for pos in search_range if text[pos] == " "]

    for begin in find_nearby_spaces(start - 1):
        for end in find_nearby_spaces(start + len(notice.phrase)):
            if (
                begin < end
                and (edits := _bounded_edit_distance(notice, text[begin + 1 : end]))
                is not None
            ):
                yield edits, begin, end, notice


@lru_cache(maxsize=2**16)
def _bounded_edit_distance(notice: LicenseNotice, words: str) -> int | None:
    """Return the edit distance between `words` and the notice's phrase, or None if it exceeds `max_edits`."""
    return next(
        (
            edits
            for edits, pattern in enumerate(_compile_fuzzy_patterns(notice))
            if pattern.fullmatch(words)
        ),
        None,
    )


@cache
def _compile_fuzzy_patterns(notice: LicenseNotice) -> list[regex.Pattern]:
    phrase = regex.escape(notice.phrase)
    return [
        regex.compile(f"(?:{phrase}){{e<={edits}}}")
        for edits in range(notice.max_edits + 1)
    ]
