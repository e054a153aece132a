"""Language identification with a small byte-level convolutional network.

The network embeds bytes, convolves filters of several widths over a fixed-length window, max-pools each filter and
predicts the language with a softmax layer (after Kim 2014). Predictions are averaged over all windows of a text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
)

from tillwatch.llm.arrays import (
    flatten,
    lengths_to_parent_indices,
    concat_ranges,
    records,
)
from tillwatch.llm.frames import (
    deterministic_uniform,
    map_text_batches,
    sanitize_text,
    expand_struct,
)

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)
EMBEDDING_SIZE = 8

_WIDEST = max(FILTER_WIDTHS)
_EXCERPT_CHARS = 1024
_WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class LanguageModel:
    """The network weights. Narrower filters are zero-padded on the right to the maximum filter width."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability, weighting windows by unpadded byte count."""
        windows, text_indices, byte_counts = _make_byte_windows(texts)
        pooled = np.empty((len(windows), self.filters.shape[1]), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            pooled[batch] = self._convolve(_extract_ngrams(windows[batch])).max(axis=0)
        scores = np.zeros((len(texts), len(self.languages)))
        np.add.at(scores, text_indices, self._softmax(pooled) * byte_counts[:, None])
        total = scores.sum(axis=1)
        predictions = np.where(
            total > 0, np.array(self.languages)[scores.argmax(axis=1)], UNDETERMINED
        )
        return records(
            lang_pred=predictions,
            score=scores.max(axis=1) / np.where(total > 0, total, 1),
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute weight gradients of the mean cross-entropy. They flow only through the max-pooled positions."""
        ngrams = _extract_ngrams(windows)
        rows = np.arange(len(windows))
        activations = self._convolve(ngrams)
        pooled = activations.max(axis=0)
        top_ngrams = ngrams[activations.argmax(axis=0), rows[:, None]]
        d_logits = self._softmax(pooled)
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_pooled = d_logits @ self.output.T
        d_embedding = np.zeros_like(self.embedding)
        np.add.at(
            d_embedding,
            top_ngrams,
            (d_pooled[:, :, None] * self.filters.T).reshape(*top_ngrams.shape, -1),
        )
        d_filters = np.einsum(
            "wf,wft->tf",
            d_pooled,
            self.embedding[top_ngrams].reshape(*pooled.shape, -1),
        )
        return {
            "embedding": d_embedding,
            "filters": d_filters,
            "output": pooled.T @ d_logits,
            "bias": d_logits.sum(0),
        }

    def _convolve(self, ngrams: np.ndarray) -> np.ndarray:
        embedded = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        return (embedded @ self.filters).reshape(*ngrams.shape[:2], -1)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.output + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 8_000,
    filters_per_width: int = 16,
    steps: int = 500,
) -> LanguageModel | None:
    """Train on `text` and `lang`, ignoring rows with no language or no letters. Return None if no rows remain.

    Training uses one 1,024-character excerpt from each of at most `max_examples` distinct texts, stratified
    equally by language. Increase `filters_per_width` and `steps` to distinguish many languages.
    """
    labelled_df = docs.filter(col("lang").isNotNull())
    lang_counts = dict(
        labelled_df.select("lang").groupBy("lang").count().take(max_examples + 1)
    )
    if len(lang_counts) > max_examples:
        raise ValueError("there are more languages than max_examples")
    if not lang_counts:
        return None
    fractions = (
        (lit(lang), lit(max_examples / len(lang_counts) / count))
        for lang, count in lang_counts.items()
    )
    sample_key = (
        deterministic_uniform("text") / create_map(*chain(*fractions))[col("lang")]
    )
    sampled_df = labelled_df.select("lang", "text", sample_key.alias("ticket")).filter(
        (col("ticket") < 1) & _has_letter()
    )
    start = (
        pmod(F.hash("text"), greatest(length("text") - _EXCERPT_CHARS, lit(0)) + 1) + 1
    )
    excerpts_df = sampled_df.withColumn(
        "text", substring(sanitize_text(), start, _EXCERPT_CHARS)
    )
    sample = (
        excerpts_df.distinct().orderBy("ticket", "lang").limit(max_examples).toArrow()
    )
    if not sample.num_rows:
        return None
    return _train(
        sample["text"].combine_chunks(),
        sample["lang"].to_pylist(),
        filters_per_width,
        steps,
    )


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add `lang_pred` and its `score` from 0 to 1, using the full `text` as the only input.

    If the text has no letters or `model` is None, the values are `und` and 0. Ties are broken by language name.
    """
    if model is None:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    text_col = when(_has_letter(), sanitize_text()).otherwise("")
    return expand_struct(
        docs,
        map_text_batches(model.predict, text_col, "lang_pred string, score double"),
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _make_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return zero-padded byte windows of the lowercased texts, their text indices and their non-overlapping lengths.

    Windows overlap just enough for every filter to be applied at every byte position.
    """
    data, offsets = flatten(pc.utf8_lower(texts))
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    width = WINDOW_BYTES + _WIDEST - 1
    text_indices = lengths_to_parent_indices(window_counts)
    starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(0, window_counts)
    remaining = offsets[text_indices + 1] - starts
    windows = sliding_window_view(
        np.frombuffer(bytes(data) + bytes(width), np.uint8), width
    )[starts]
    partial_indices = np.flatnonzero(remaining < width)
    windows[partial_indices] *= np.arange(width) < remaining[partial_indices, None]
    return windows, text_indices, np.minimum(remaining, WINDOW_BYTES)


def _extract_ngrams(windows: np.ndarray) -> np.ndarray:
    """Return byte n-grams of the maximum filter width, indexed by (position, window, filter offset)."""
    return sliding_window_view(windows.T, _WIDEST, axis=0)


def _train(
    texts: pa.Array, langs: list[str], filters_per_width: int, steps: int
) -> LanguageModel:
    """Train with Adam and linear learning rate decay, sampling each language with equal probability."""
    rng = np.random.default_rng(0)
    languages, labels = np.unique(langs, return_inverse=True)
    windows, text_indices, _ = _make_byte_windows(texts)
    labels = labels[text_indices]
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(windows),
        (steps, 2 * _WINDOWS_PER_BATCH),
        p=sample_weights / sample_weights.sum(),
    )

    filter_offsets = np.arange(_WIDEST * EMBEDDING_SIZE)[:, None] // EMBEDDING_SIZE
    filter_mask = filter_offsets < np.repeat(FILTER_WIDTHS, filters_per_width)
    shapes = {
        "embedding": (256, EMBEDDING_SIZE),
        "filters": filter_mask.shape,
        "output": (filter_mask.shape[1], len(languages)),
        "bias": len(languages),
    }
    weights = {
        name: rng.normal(0, 0.2, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    weights["filters"] *= filter_mask
    model = LanguageModel(tuple(languages.tolist()), **weights)
    first_moments = dict.fromkeys(weights, 0)
    second_moments = dict.fromkeys(weights, 0)
    for step, batch in enumerate(batches, 1):
        learning_rate = (
            0.02 * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in model.gradients(windows[batch], labels[batch]).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            weights[name] -= (
                learning_rate
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-8)
            )
        weights["filters"] *= filter_mask
    return model
