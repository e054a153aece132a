"""Tests for model quality and data leakage. Metrics are computed without Spark."""

from __future__ import annotations

import json
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tests.builders import lookups, transactions, txn
from tests.compare import run_sql
from tillwatch.functions.risk import RISK_COMPONENTS
from tillwatch.models.classifier import FraudClassifier, fit_risk_weights
from tillwatch.operators.enrichment import with_risk
from tillwatch.plans import learning
from tillwatch.plans import shared_sql as sql


@pytest.fixture
def sample(data_root):
    return data_root / "sf0.1"


def area_under_roc(pdf: pd.DataFrame, score_col: str) -> float:
    pdf = pdf.dropna(subset="label")
    fraud_ranks = pdf[score_col].rank()[pdf.label == 1]
    assert len(fraud_ranks) >= 100
    return (fraud_ranks.mean() - (len(fraud_ranks) + 1) / 2) / (
        len(pdf) - len(fraud_ranks)
    )


def labels(data_dir) -> pd.DataFrame:
    statement = f"SELECT DISTINCT transaction_id, {sql.FRAUD_LABEL} AS label, received_at FROM card_transactions"
    return run_sql(data_dir, statement).to_pandas()


def get_scores_by_id(plan, spark, data_dir) -> pd.Series:
    return (
        plan(spark, str(data_dir))
        .toPandas()
        .set_index("transaction_id")
        .iloc[:, -1]
        .sort_index()
    )


def test_classifier_meets_auc_threshold_on_holdout_week(spark, sample):
    scored = learning.fraud_classifier(spark, str(sample)).toPandas()
    ground_truth = labels(sample)
    joined = scored.merge(ground_truth, on=["transaction_id", "label"], validate="1:1")
    assert len(joined) == len(scored) == len(ground_truth)
    assert (
        (joined.split == "test")
        == (joined.received_at > joined.received_at.max() - timedelta(days=7))
    ).all()
    assert joined.fraud_probability.between(0, 1).all()
    assert area_under_roc(joined[joined.split == "test"], "fraud_probability") >= 0.9


def test_classifier_has_no_leakage_from_holdout_labels_or_future_rows(
    spark, awkward, tmp_path
):
    tables = generate_edge_case_tables()
    latest_txn = max(tables["card_transactions"], key=lambda row: row["received_at"])
    for row in tables["card_transactions"]:
        if row["received_at"] > latest_txn["received_at"] - timedelta(days=7):
            row["risk_flag"] = "SUSPICIOUS_VELOCITY"
    latest_txn["amount"] = 123456.0
    before = get_scores_by_id(learning.fraud_classifier, spark, awkward)
    after = get_scores_by_id(
        learning.fraud_classifier, spark, write_tables(tmp_path, tables)
    )
    assert before.between(0, 1).all()
    assert list(before.index[~np.isclose(before, after, rtol=0, atol=1e-12)]) == [
        latest_txn["transaction_id"]
    ]


@pytest.mark.parametrize(
    ("labels", "probability"),
    [([0] * 8, 0.1), ([1] * 8, 0.9), ([], 0.5), ([0, 0, 0, 1], 0.25)],
)
def test_classifier_fits_only_training_rows_and_predicts_constant_when_a_class_is_missing(
    spark, labels, probability
):
    train_df = spark.createDataFrame(
        [(label, 0.0) for label in labels], "label int, feature double"
    )
    scored_df = FraudClassifier.fit(train_df, ["feature"]).score(
        spark.range(1).selectExpr("5.0D AS feature")
    )
    assert scored_df.first().fraud_probability == pytest.approx(probability, abs=1e-4)


def test_stream_model_meets_auc_threshold_on_unseen_messages(spark, sample):
    statement = f"SELECT partition_id, msg_offset, payload, {sql.FRAUD_LABEL} AS label FROM {sql.RAW} WHERE valid"
    ground_truth = run_sql(sample, statement)
    scored = learning.stream_model_scoring(spark, str(sample)).toPandas()
    joined = scored.merge(ground_truth.to_pandas(), validate="1:1")
    assert len(joined) == len(scored) == len(ground_truth)
    assert joined.fraud_probability.between(0, 1).all()
    assert list(joined.transaction_id) == [
        json.loads(payload).get("transaction_id") for payload in joined.payload
    ]
    assert joined.groupby("payload").fraud_probability.nunique().max() == 1
    assert area_under_roc(joined, "fraud_probability") >= 0.85


def test_anomaly_scores_detect_fraud_without_labels(spark, sample):
    scored = learning.unlabelled_anomaly_scores(spark, str(sample)).toPandas()
    assert (
        area_under_roc(scored.merge(labels(sample), validate="1:1"), "anomaly_score")
        >= 0.85
    )


def test_anomaly_scores_are_independent_of_labels(spark, awkward, tmp_path):
    tables = generate_edge_case_tables()
    for row in tables["card_transactions"]:
        row["risk_flag"] = None
    rows = tables["card_transactions"]
    scorable_ids = {
        row["transaction_id"]
        for row in rows
        if None not in (row["card_number"], row["amount"])
    }
    before = get_scores_by_id(learning.unlabelled_anomaly_scores, spark, awkward)
    after = get_scores_by_id(
        learning.unlabelled_anomaly_scores, spark, write_tables(tmp_path, tables)
    )
    assert list(before.index) == sorted(scorable_ids)
    assert np.isfinite(before).all()
    assert np.allclose(before, after, rtol=0, atol=1e-9)


def test_fitted_risk_weights_are_near_optimal(spark, sample):
    statement = f"SELECT DISTINCT transaction_id, {', '.join(RISK_COMPONENTS)}, {sql.FRAUD_LABEL} AS label FROM {sql.SCORED}"
    examples = run_sql(sample, statement).to_pandas().dropna().assign(intercept=1.0)
    features = examples[["intercept", *RISK_COMPONENTS]].to_numpy()
    targets = examples.label.to_numpy()
    l2_penalty = np.array([0] + [1e-6] * len(RISK_COMPONENTS))

    def objective(weights):
        log_odds = features @ weights
        return (
            np.mean(np.logaddexp(0, log_odds) - targets * log_odds)
            + l2_penalty @ weights**2
        )

    optimal_weights = np.zeros(len(l2_penalty))
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ optimal_weights))
        hessian = (features.T * probs * (1 - probs)) @ features / len(
            targets
        ) + np.diag(2 * l2_penalty)
        optimal_weights -= np.linalg.solve(
            hessian,
            features.T @ (probs - targets) / len(targets)
            + 2 * l2_penalty * optimal_weights,
        )

    fitted = learning.risk_weight_fit(spark, str(sample)).toPandas()
    assert list(fitted.term) == ["intercept", *RISK_COMPONENTS]
    assert set(zip(fitted.transactions, fitted.positives, strict=True)) == {
        (len(targets), targets.sum())
    }
    assert objective(fitted.weight.to_numpy()) <= 1.0005 * objective(optimal_weights)


def test_risk_weights_require_both_classes(spark):
    scored_df = with_risk(
        transactions(spark, [txn(risk_flag="NORMAL"), txn(risk_flag="unsure")]),
        lookups(spark).risk,
    )
    assert [row[1:] for row in fit_risk_weights(scored_df).collect()] == [
        (None, 1, 0)
    ] * 7


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_card_segments_have_low_within_cluster_variance(spark, data_root, scale):
    statement = """
        SELECT card_number, count(*) AS transactions, avg(amount) AS mean_amount,
            count(*) FILTER (channel = 'ONLINE') / count(*) AS online_share
        FROM (SELECT DISTINCT * FROM card_transactions) WHERE card_number IS NOT NULL AND amount > 0
        GROUP BY 1 ORDER BY 1
    """
    cards = (
        learning.card_segments(spark, str(data_root / scale))
        .orderBy("card_number")
        .toPandas()
    )
    pd.testing.assert_frame_equal(
        cards.drop(columns="segment"), run_sql(data_root / scale, statement).to_pandas()
    )
    features = np.column_stack(
        [np.log(cards.transactions), np.log(cards.mean_amount), cards.online_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert sorted(set(cards.segment)) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [features[cards.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == cards.segment) >= 0.98
    assert (
        squared_distances[np.arange(len(cards)), cards.segment].sum()
        <= 0.5 * (features**2).sum()
    )
