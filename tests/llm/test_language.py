from __future__ import annotations

import zlib

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    keeps_clashing_columns,
    load_sample_rows,
    with_clashing_columns,
)
from tillwatch.llm.language import LanguageModel, fit_language_model, identify_languages
from tillwatch.llm.plans import language_report

# Two synthetic languages that share an alphabet and differ only in character order.
FORWARD = "abc def abcdef "
BACKWARD = "cba fed fedcba "


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (text * count, lang)
        for text, lang in ((FORWARD, "fw"), (BACKWARD, "bw"))
        for count in range(1, 40)
    ]
    rows += [(None, "none"), ("12345", "digits"), ("unlabelled", None)]
    return fit_language_model(
        spark.createDataFrame(rows, "text string, lang string"), steps=60
    )


def test_identifies_language_of_held_out_documents(spark, data_root):
    docs = load_sample_rows(data_root, "documents")
    rows = collect_sorted_by_id(language_report(spark, f"{data_root}/sf0.01"))
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0 for doc in docs
    ]
    assert (
        np.mean(
            [
                row.lang_pred == doc["lang"]
                for row, doc in zip(rows, docs, strict=True)
                if row.held_out
            ]
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_training_uses_only_labelled_texts_with_letters(model):
    assert model.languages == ("bw", "fw")


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    texts = [FORWARD * 8000 + BACKWARD * 24_000, FORWARD.upper() * 3]
    mostly_backward, uppercase = collect_sorted_by_id(
        identify_languages(documents(spark, texts), model)
    )
    assert (mostly_backward.lang_pred, uppercase.lang_pred) == ("bw", "fw")
    assert mostly_backward.score == pytest.approx(0.75, abs=0.03)


def test_handles_edge_case_inputs(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 !?"]
    rows = identify_languages(
        with_clashing_columns(documents(spark, texts, [None] * len(texts))), model
    ).collect()
    assert len(rows) == len(texts) and keeps_clashing_columns(rows)
    assert all(
        (row.lang_pred != "und")
        == (row.score > 0)
        == any(map(str.isalpha, row.text or ""))
        for row in rows
    )
    assert identify_languages(documents(spark, []), model).collect() == []
    untrained_model = fit_language_model(
        documents(spark, []).selectExpr("text", "'en' AS lang")
    )
    assert (
        identify_languages(documents(spark, ["word"]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {"embedding": (256, 2), "filters": (8, 5), "output": (5, 3), "bias": (3,)}
    weights = {name: rng.normal(0, 0.3, shape) for name, shape in shapes.items()}
    windows = rng.integers(6, size=(4, 12)).astype(np.uint8)
    labels = np.array([0, 1, 2, 1])

    def compute_loss() -> float:
        conv_inputs = np.stack(
            [
                weights["embedding"][windows[:, i : i + 4]].reshape(4, -1)
                for i in range(9)
            ]
        )
        logits = (conv_inputs @ weights["filters"]).max(axis=0) @ weights[
            "output"
        ] + weights["bias"]
        return np.mean(
            np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(4), labels]
        )

    for name, gradient in (
        LanguageModel(("a", "b", "c"), **weights).gradients(windows, labels).items()
    ):
        baseline_loss = compute_loss()
        delta = 1e-7 * rng.normal(size=gradient.shape)
        weights[name] += delta
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
