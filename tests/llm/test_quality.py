from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pandas as pd

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    keeps_clashing_columns,
    prose,
    load_sample_rows,
    with_clashing_columns,
)
from tillwatch.llm.decision_list import Condition, DecisionList, learn_rules
from tillwatch.llm.plans import quality_report, read_table
from tillwatch.llm.quality import drop_low_quality, fit_quality_rules, evaluate_quality


def reference_quality_stats(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_quality_report_matches_reference_stats(spark, tmp_path):
    rng = Random(0)
    fuzz_texts = [
        "".join(rng.choices(["a", "é", "#", "!", " ", " ", "\n", "\r", "\x1f"], k=k))
        for k in range(300)
    ]
    half_repeated, mostly_repeated = (
        f"{prose(1, 15)} {prose(2, n_unique)} {prose(1, 15)}" for n_unique in (30, 29)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        prose(3, 60_000),
        prose(4, 49),
        prose(4, 50),
        half_repeated,
        mostly_repeated,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    invalid_labels_df = spark.createDataFrame(
        [(1, None), (None, 0)], "doc_id long, quality int"
    )
    invalid_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    rows = collect_sorted_by_id(quality_report(spark, str(tmp_path)))
    assert [tuple(row[1:7]) for row in rows] == [
        reference_quality_stats(text) for text in texts
    ]
    assert [row.kept for row in rows[-4:]] == [False, True, True, False]


def test_rules_generalize_to_holdout_labels(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, f"{data_root}/sf0.01", name)
        for name in ("documents", "labels")
    )
    rules = fit_quality_rules(
        docs_df, labels_df.where("doc_id % 3 > 0"), max_examples=250
    )
    preds = dict(
        evaluate_quality(docs_df, rules)
        .where("n_words >= 50")
        .select("doc_id", "kept")
        .collect()
    )
    holdout = [
        row
        for row in load_sample_rows(data_root, "labels")
        if row["doc_id"] % 3 == 0 and row["doc_id"] in preds
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    preds[row["doc_id"]] == quality
                    for row in holdout
                    if row["quality"] == quality
                ]
            )
            >= 0.95
        )
    assert 1 <= len(rules.rules) <= 5


def test_sequential_covering_learns_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(1)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    labels = (features.a > 0.6) & (features.b <= 0.4) | (features.c > 0.9)
    model = learn_rules(features, labels ^ (rng.random(len(features)) < 0.03))
    conditions = [
        sorted((c.statistic, c.comparison, round(c.threshold, 1)) for c in rule)
        for rule in model.rules[:2]
    ]
    assert sorted(conditions) == [
        [("a", ">", 0.6), ("b", "<=", 0.4)],
        [("c", ">", 0.9)],
    ]
    assert len(model.rules) <= 4


def test_first_match_returns_description_of_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Condition("id", ">", 0), Condition("id", "<=", 1)),
            (Condition("id", ">", 0.5),),
        )
    )
    assert [row[0] for row in spark.range(3).select(rules.first_match()).collect()] == [
        None,
        "id > 0 AND id <= 1",
        "id > 0.5",
    ]


def test_handles_duplicate_ids_nulls_column_clashes_and_empty_input(spark):
    docs_df = with_clashing_columns(
        documents(spark, [prose(1), prose(1), prose(2), None], [1, 1, None, 2])
    )
    docs_df = docs_df.selectExpr("*", "'mine' AS kept", "'mine' AS n_words")
    rows = collect_sorted_by_id(drop_low_quality(docs_df, DecisionList()))
    assert [(row.doc_id, row.kept, row.n_words) for row in rows] == [
        (n, "mine", "mine") for n in (1, 1, None)
    ]
    assert keeps_clashing_columns(rows)
    empty = documents(spark, [])
    assert (
        evaluate_quality(
            empty, fit_quality_rules(empty, empty.selectExpr("doc_id", "0 AS quality"))
        ).collect()
        == []
    )
