"""Unsupervised anomaly detection for transactions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, posexplode, sqrt

from tillwatch.models.saved import SavedModel

# Added to every variance so that a constant feature cannot make the covariance matrix singular.
_VARIANCE_FLOOR = 1e-6


@dataclass(frozen=True)
class GaussianAnomalyModel(SavedModel):
    """A multivariate Gaussian over feature columns that scores rows by Mahalanobis distance from the mean.

    The `whitening` matrix decorrelates the centred features and scales them to unit variance.
    """

    features: list[str]
    means: list[float]
    whitening: list[list[float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> GaussianAnomalyModel:
        """Fit in a single pass, collecting one row per feature with its mean and mean cross-products."""
        moments_df = (
            df.select(*features, posexplode(array(*features)).alias("number", "value"))
            .groupBy("number")
            .agg(
                avg("value"),
                *(avg(col("value") * col(feature)) for feature in features),
            )
        )
        means = np.zeros(len(features))
        second_moments = np.zeros((len(features), len(features)))
        for i, mean, *mean_products in moments_df.collect():
            means[i], second_moments[i] = mean, mean_products
        covariance = (
            second_moments
            - np.outer(means, means)
            + _VARIANCE_FLOOR * np.eye(len(features))
        )
        return cls(
            list(features),
            means.tolist(),
            np.linalg.inv(np.linalg.cholesky(covariance)).tolist(),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `anomaly_score`, which is 0 when every feature equals its mean and higher for more anomalous rows."""
        centred_exprs = (
            f"coalesce({name} - ({mean!r}D), 0D) AS _offset_{i}"
            for i, (name, mean) in enumerate(
                zip(self.features, self.means, strict=True)
            )
        )
        whitened_exprs = (
            " + ".join(
                f"{weight!r}D * _offset_{i}"
                for i, weight in enumerate(weights)
                if weight
            )
            for weights in self.whitening
        )
        distance = sqrt(
            F.expr(" + ".join(f"({expr}) * ({expr})" for expr in whitened_exprs))
        )
        return df.selectExpr("*", *centred_exprs).select(
            *df.columns, distance.alias("anomaly_score")
        )
