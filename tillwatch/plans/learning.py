"""Plans for model training, persistence and scoring."""

from __future__ import annotations

import logging
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillwatch.functions.columns import all_not_null
from tillwatch.functions.risk import fraud_label
from tillwatch.models.anomaly import GaussianAnomalyModel
from tillwatch.models.classifier import (
    FraudClassifier,
    area_under_roc,
    fit_risk_weights,
)
from tillwatch.models.features import (
    HISTORY_FEATURES,
    HISTORY_INPUTS,
    TRANSACTION_FEATURES,
    with_history_features,
    with_transaction_features,
)
from tillwatch.models.segments import CardSegments, summarize_card_spending
from tillwatch.operators.decoding import decode
from tillwatch.operators.enrichment import RiskTables, with_risk
from tillwatch.operators.screening import typed_transactions
from tillwatch.operators.tuning import labelled
from tillwatch.schemas import RAW_PAYLOAD
from tillwatch.session import run_concurrently
from tillwatch.sources.dataset import Dataset
from tillwatch.storage.scratch import materialize, create_scratch_path
from tillwatch.storage.upkeep import get_latest_arrival
from tillwatch.streaming.job import Stage, StreamJob

log = logging.getLogger(__name__)

_ALL_FEATURES = (*TRANSACTION_FEATURES, *HISTORY_FEATURES)


def _build_features(
    transactions: DataFrame, risk_tables: RiskTables, *extra_cols: Column
) -> DataFrame:
    """Return one row per transaction with all features and `extra_cols`."""
    features_df = with_transaction_features(transactions, risk_tables).select(
        *HISTORY_INPUTS, *TRANSACTION_FEATURES, *extra_cols
    )
    return materialize(
        with_history_features(materialize(features_df, "features")), "features"
    )


def fraud_classifier(
    spark: SparkSession, data_dir: str, held_out: timedelta = timedelta(days=7)
) -> DataFrame:
    """Train a classifier and score every transaction, reserving the final `held_out` period for evaluation."""
    dataset = Dataset(spark, data_dir)
    features_df = _build_features(
        dataset.transactions(), dataset.risk_tables(), fraud_label().alias("label")
    )
    is_test = col("received_at") > lit(get_latest_arrival(features_df) - held_out)
    model = FraudClassifier.fit(
        features_df.filter(~is_test & all_not_null("label")), _ALL_FEATURES
    )
    model.save(spark, create_scratch_path(spark, "classifier"))
    scored_df = model.score(features_df)
    model_auc, baseline_auc = run_concurrently(
        spark,
        partial(area_under_roc, scored_df.filter(is_test), "fraud_probability"),
        partial(area_under_roc, scored_df.filter(is_test), "risk_score"),
    )
    log.info(
        "held-out area under the ROC curve: model %.4f, fixed risk score %.4f",
        model_auc,
        baseline_auc,
    )
    split = when(is_test, "test").otherwise("train").alias("split")
    return scored_df.select("transaction_id", split, "label", "fraud_probability")


def stream_model_scoring(
    spark: SparkSession, data_dir: str, work_folder: str | None = None
) -> DataFrame:
    """Score the raw message stream with a saved model that uses only transaction-level features.

    Rerunning with the same `work_folder` reuses the model and resumes from the checkpoint, processing only new files.
    """
    dataset = Dataset(spark, data_dir)
    folder = work_folder or create_scratch_path(spark, "scoring")
    if not FraudClassifier.is_saved(spark, f"{folder}/model"):
        train_df = with_transaction_features(
            labelled(dataset.transactions()), dataset.risk_tables()
        ).select("label", *TRANSACTION_FEATURES)
        FraudClassifier.fit(
            materialize(train_df, "examples"), TRANSACTION_FEATURES
        ).save(spark, f"{folder}/model")

    model = FraudClassifier.load(spark, f"{folder}/model")
    transaction_stream = typed_transactions(
        decode(dataset.stream("raw_messages"), RAW_PAYLOAD)
    )
    scored_df = model.score(
        with_transaction_features(transaction_stream, dataset.risk_tables())
    )
    output_df = scored_df.select(
        "partition_id", "msg_offset", "transaction_id", "fraud_probability"
    )
    StreamJob(
        f"{folder}/checkpoints", [[Stage("scoring", output_df, f"{folder}/scores")]]
    ).drain()
    return spark.read.schema(output_df.schema).parquet(f"{folder}/scores")


def risk_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights for the six components of the rule-based risk score using the fraud labels."""
    dataset = Dataset(spark, data_dir)
    return fit_risk_weights(
        with_risk(
            dataset.transactions().filter(all_not_null("amount")), dataset.risk_tables()
        )
    )


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into five segments by spending behaviour, so that thresholds can be set per segment."""
    spending_df = materialize(
        summarize_card_spending(Dataset(spark, data_dir).transactions()), "habits"
    )
    if spending_df.isEmpty():
        return spending_df.withColumn("segment", lit(0))
    model = CardSegments.fit(spending_df)
    model.save(create_scratch_path(spark, "segments"))
    return model.assign(spending_df)


def unlabelled_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unsupervised Gaussian model and return an anomaly score per transaction."""
    dataset = Dataset(spark, data_dir)
    features_df = _build_features(
        dataset.transactions().filter(all_not_null("card_number", "amount")),
        dataset.risk_tables(),
    )
    model = GaussianAnomalyModel.fit(features_df, _ALL_FEATURES)
    model.save(spark, create_scratch_path(spark, "usual-behaviour"))
    return model.score(features_df).select("transaction_id", "anomaly_score")
