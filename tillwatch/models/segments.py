"""Card segmentation by spending behaviour."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, log

from tillwatch.operators.summaries import deduplicate_transactions


def summarize_card_spending(transactions: DataFrame) -> DataFrame:
    """Return the count, mean amount and online share of each card's deduplicated purchases."""
    purchases_df = transactions.filter("card_number IS NOT NULL AND amount > 0")
    is_online = col("channel").eqNullSafe("ONLINE").cast("int").alias("online")
    return (
        deduplicate_transactions(purchases_df, "card_number", "amount", is_online)
        .groupBy("card_number")
        .agg(
            count("*").alias("transactions"),
            avg("amount").alias("mean_amount"),
            avg("online").alias("online_share"),
        )
    )


@dataclass(frozen=True)
class CardSegments:
    """K-means over the standardised log count, log mean amount and online share from `summarize_card_spending`."""

    model: PipelineModel

    @classmethod
    def fit(
        cls, spending_df: DataFrame, num_segments: int = 5, seed: int = 1
    ) -> CardSegments:
        stages = [
            StandardScaler(
                inputCol="point", outputCol="features", withMean=True, withStd=True
            ),
            KMeans(
                k=num_segments,
                seed=seed,
                predictionCol="segment",
                maxIter=50,
                tol=0.005,
            ),
        ]
        return cls(Pipeline(stages=stages).fit(_with_feature_vector(spending_df)))

    @classmethod
    def load(cls, path: str) -> CardSegments:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the fitted scaler and cluster centroids."""
        self.model.save(path)

    def assign(self, spending_df: DataFrame) -> DataFrame:
        """Add `segment`, the index of the nearest centroid."""
        return self.model.transform(_with_feature_vector(spending_df)).select(
            *spending_df.columns, "segment"
        )


def _with_feature_vector(spending_df: DataFrame) -> DataFrame:
    feature_array = array(log("transactions"), log("mean_amount"), "online_share")
    return spending_df.withColumn("point", array_to_vector(feature_array))
