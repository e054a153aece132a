"""Supervised fraud models: a classifier and fitted weights for the hand-tuned risk score."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    inline,
    lit,
    struct,
)

from tillwatch.functions.risk import RISK_COMPONENTS
from tillwatch.models.saved import SavedModel
from tillwatch.operators.summaries import deduplicate_transactions
from tillwatch.operators.tuning import labelled
from tillwatch.storage.scratch import materialize

log = logging.getLogger(__name__)

_WEIGHT_DECIMALS = 4


@dataclass(frozen=True)
class FraudClassifier(SavedModel):
    """A logistic regression model. Scoring is a column expression, so it works on batch and streaming DataFrames."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], l2_penalty: float = 1e-4
    ) -> FraudClassifier:
        """Fit on rows with a `label` of 0 or 1.

        Feature weights cannot be learned unless both classes are present. If either is missing, return an
        intercept-only model that predicts the Laplace-smoothed fraud rate.
        """
        row_count, fraud_count = train_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if fraud_count in (0, row_count):
            return cls(
                math.log((fraud_count + 1) / (row_count - fraud_count + 1)),
                dict.fromkeys(features, 0.0),
            )
        assembled_df = _assemble_features(train_df.select("label", *features), features)
        model = LogisticRegression(regParam=l2_penalty, tol=1e-4).fit(assembled_df)
        # Round for reproducibility: the remaining digits depend on task completion order.
        weights = model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
        return cls(
            round(model.intercept, _WEIGHT_DECIMALS),
            dict(zip(features, weights, strict=True)),
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add `fraud_probability`."""
        log_odds = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return rows.withColumn("fraud_probability", 1 / (1 + exp(-log_odds)))


def _assemble_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows
    )


def area_under_roc(rows: DataFrame, score: str) -> float:
    """Return the ROC AUC of the `score` column over rows with a non-null `label`."""
    return BinaryClassificationEvaluator(rawPredictionCol=score).evaluate(
        rows.filter("label IS NOT NULL")
    )


def fit_risk_weights(scored_df: DataFrame, l2_penalty: float = 1e-6) -> DataFrame:
    """Fit an intercept and a weight for each risk score component by logistic regression.

    The objective is the mean log-loss plus `l2_penalty` times the sum of squared component weights. All weights are
    null unless both classes are present. The components have low cardinality, so training uses their distinct
    combinations weighted by frequency, and the transactions are scanned only once.
    """
    train_df = deduplicate_transactions(labelled(scored_df), "label", *RISK_COMPONENTS)
    counts_df = materialize(
        train_df.groupBy("label", *RISK_COMPONENTS).count(), "cases"
    )
    totals_df = counts_df.agg(
        coalesce(F.sum("count"), lit(0)).alias("transactions"),
        coalesce(F.sum(col("count") * col("label")), lit(0)).alias("positives"),
    )
    weights: dict[str, float | None] = dict.fromkeys(["intercept", *RISK_COMPONENTS])
    transaction_count, positive_count = totals_df.first()
    if 0 < positive_count < transaction_count:
        assembled_df = _assemble_features(counts_df, RISK_COMPONENTS)
        # Doubled because Spark's L2 penalty is `regParam` / 2 times the sum of squared weights.
        model = LogisticRegression(
            weightCol="count", regParam=2 * l2_penalty, standardization=False
        ).fit(assembled_df)
        weights = dict(
            zip(
                weights,
                [model.intercept, *model.coefficients.toArray().tolist()],
                strict=True,
            )
        )
        log.info(
            "the fitted risk weights reach an objective of %.6f",
            model.summary.objectiveHistory[-1],
        )
    terms = [
        struct(lit(term).alias("term"), lit(weight).cast("double").alias("weight"))
        for term, weight in weights.items()
    ]
    return totals_df.select(inline(array(*terms)), "transactions", "positives")
