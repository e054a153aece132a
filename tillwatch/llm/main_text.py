"""Extracts the main text of web pages.

Boosted trees predict the log odds that each DOM node's subtree contains main text. Decoding then finds the most likely
consistent selection: no node is selected under a dropped parent, and every selected container has a selected child.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tillwatch.llm.boosting import BoostedTrees, fit_trees
from tillwatch.llm.dom import DomForest
from tillwatch.llm.frames import bounded_sample, map_text_batches, sanitize_text
from tillwatch.llm.layouts import example_page

BLOCK_SEPARATOR = "\n\n"


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add `text` and its `n_chars`: the article in `html` without menus, notices, adverts, comments or markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document
    order with a blank line. Malformed HTML is parsed on a best-effort basis. A null page, or one without main text,
    produces an empty string. `model` defaults to `general_model()`.
    """
    text_col = map_text_batches(
        partial(_extract, model or general_model()),
        sanitize_text("html"),
        "string",
        2**20,
    )
    return pages.withColumn("text", text_col).withColumn(
        "n_chars", length("text").cast("long")
    )


def fit_extractor(pages: DataFrame, max_pages: int = 1000) -> BoostedTrees:
    """Train on at most `max_pages` rows of `html` and ground-truth `text`, ignoring rows where either is null."""
    labelled_df = pages.select("html", "text").dropna()
    examples = bounded_sample(labelled_df, max_pages, "html", "text").collect()
    if not examples:
        raise ValueError("there is no page with its text to learn from")
    return _fit(examples)


@cache
def general_model(pages: int = 1000) -> BoostedTrees:
    """Train a site-independent model on the given number of synthetic pages."""
    return _fit([example_page(seed) for seed in range(pages)])


def decode(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return the consistent node mask that maximizes total log odds, using a bottom-up and a top-down pass."""
    scores = log_odds.copy()
    child_gains = np.zeros(len(log_odds))
    max_child_scores = np.full(len(log_odds), -np.inf)
    for nodes in [*reversed(forest.levels), forest.roots]:
        containers = nodes[forest.chars[nodes] == 0]
        scores[containers] += child_gains[containers] + np.minimum(
            max_child_scores[containers], 0
        )
        children = nodes[forest.depths[nodes] > 0]
        np.add.at(
            child_gains, forest.parents[children], np.maximum(scores[children], 0)
        )
        np.maximum.at(max_child_scores, forest.parents[children], scores[children])
    is_selected = scores > 0
    for nodes in forest.levels:
        parents = forest.parents[nodes]
        is_selected[nodes] = is_selected[parents] & (
            is_selected[nodes] | (scores[nodes] == max_child_scores[parents])
        )
    return is_selected


def _fit(examples: Sequence[tuple[str, str]]) -> BoostedTrees:
    forest = DomForest(html for html, _ in examples)
    blocks = [set(text.split(BLOCK_SEPARATOR)) - {""} for _, text in examples]
    is_main = np.array(
        [
            text in blocks[page]
            for text, page in zip(forest.texts, forest.pages, strict=True)
        ]
    )
    return fit_trees(forest.features(), forest.in_subtree(is_main) > 0)


def _extract(model: BoostedTrees, pages: pa.Array) -> pa.Array:
    forest = DomForest(pages.to_pylist())
    selected_nodes = np.flatnonzero(
        decode(forest, model.log_odds(forest.features())) & (forest.chars > 0)
    )
    blocks = [[] for _ in range(len(pages))]
    for node, page in zip(
        selected_nodes.tolist(), forest.pages[selected_nodes].tolist(), strict=True
    ):
        blocks[page].append(forest.texts[node])
    return pa.array(map(BLOCK_SEPARATOR.join, blocks), pa.string())
