"""Filters out low-quality text using two fixed rules and a decision list learned from labelled documents."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, greatest, lit, struct

from tillwatch.llm.arrays import (
    NOT_NEWLINE,
    TokenizedTexts,
    dense_ids,
    lengths_to_parent_indices,
    records,
)
from tillwatch.llm.decision_list import DecisionList, learn_rules
from tillwatch.llm.frames import (
    bounded_sample,
    map_text_batches,
    sanitize_text,
    expand_struct,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Character classes to count, keyed by count name. The classes are disjoint.
_CHARACTER_CLASSES = {
    "n_spaces": string.whitespace.encode(),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": b"!\"'(),-.:;?",
    "n_digits": string.digits.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_continuation_bytes": bytes(range(0x80, 0xC0)),
}
_BYTE_TO_CLASS = {
    value: class_id
    for class_id, members in enumerate(_CHARACTER_CLASSES.values(), 1)
    for value in members
}
_BYTE_CLASS_TABLE = bytes(_BYTE_TO_CLASS.get(value, 0) for value in range(256))

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_short_words",
    "n_doubled_words",
    "n_punctuation",
    "n_digits",
    "n_capitals",
)
# Features for the learned rules. Each is a ratio of two counts, so that no rule depends on text length.
RATIO_COLUMNS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add `COUNT_COLUMNS` and `RATIO_COLUMNS`, computed over the full `text`. All are 0 for a text without words.

    Words are split on ASCII whitespace, and blank lines are ignored. `n_dup_lines` counts lines equal to an earlier
    line. `n_repeat_words` counts words in a trigram that occurs at least twice. Short words have at most three bytes,
    and doubled words equal the preceding word.
    """
    with_counts = expand_struct(
        docs,
        map_text_batches(
            _count, sanitize_text(), ", ".join(f"{name} long" for name in COUNT_COLUMNS)
        ),
    )
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in RATIO_COLUMNS.items()
    }
    return with_counts.withColumns(ratios)


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rejection rules from `labels`, ignoring rows without a `doc_id` or with `quality` other than 0 or 1.

    At most `max_examples` labelled documents are used, and only their statistics are collected. Documents that fail
    the fixed rules are excluded from training. The decision list is empty unless both classes have examples.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", "quality"
    )
    sampled_labels = broadcast(
        bounded_sample(valid_labels, max_examples, "doc_id", "quality")
    )
    examples = evaluate_quality(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id"), DecisionList()
    )
    examples = examples.select("doc_id", "quality", "kept", *RATIO_COLUMNS).distinct()
    train_pdf = (
        examples.orderBy(*examples.columns).limit(max_examples).toArrow().to_pandas()
    )
    train_pdf = train_pdf[train_pdf["kept"]]
    return learn_rules(train_pdf[list(RATIO_COLUMNS)], train_pdf["quality"] == 0)


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the statistics, `base_failed` (too short or too repetitive), `rejected_by` (a learned rule) and `kept`."""
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    evaluated = with_statistics(docs).withColumns(
        {"base_failed": base_failed, "rejected_by": rules.first_match()}
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & col("rejected_by").isNull()
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged."""
    return (
        evaluate_quality(docs.select(struct("*").alias("row"), "text"), rules)
        .where("kept")
        .select("row.*")
    )


def _count(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    counts = (
        _character_counts(words)
        | _word_counts(words)
        | _line_counts(TokenizedTexts.of(texts, NOT_NEWLINE), words)
    )
    return records(**{name: counts[name] for name in COUNT_COLUMNS})


def _character_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    classes = np.frombuffer(words.data.translate(_BYTE_CLASS_TABLE), np.uint8)
    counts = {
        name: np.diff(
            np.searchsorted(np.flatnonzero(classes == class_id), words.text_offsets)
        )
        for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
    }
    return counts | {
        "word_chars": np.diff(words.text_offsets)
        - counts["n_spaces"]
        - counts["n_continuation_bytes"]
    }


def _word_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    word_ids = words.ids()
    text_ids = lengths_to_parent_indices(words.counts)
    n_texts = len(words.counts)
    bigrams = dense_ids(word_ids[:-1] * len(word_ids) + word_ids[1:])
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigrams = dense_ids(
        (bigrams[starts] * len(word_ids) + word_ids[starts + 2]) * n_texts
        + text_ids[starts]
    )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)] = True
    is_doubled = (word_ids[1:] == word_ids[:-1]) & (text_ids[1:] == text_ids[:-1])
    return {
        "n_words": words.counts,
        "n_repeat_words": np.bincount(text_ids[is_repeated], minlength=n_texts),
        "n_short_words": np.bincount(text_ids[words.lengths <= 3], minlength=n_texts),
        "n_doubled_words": np.bincount(text_ids[1:][is_doubled], minlength=n_texts),
    }


def _line_counts(lines: TokenizedTexts, words: TokenizedTexts) -> dict[str, np.ndarray]:
    n_texts = len(lines.counts)
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.starts + lines.lengths
    )
    text_ids = lengths_to_parent_indices(lines.counts)[has_words]
    n_lines = np.bincount(text_ids, minlength=n_texts)
    n_distinct = np.bincount(
        np.unique(lines.ids()[has_words] * n_texts + text_ids) % n_texts,
        minlength=n_texts,
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
