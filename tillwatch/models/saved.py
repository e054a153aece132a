"""JSON persistence for models with a small number of parameters."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import SparkSession

from tillwatch.storage.files import HadoopFileSystem


@dataclass(frozen=True)
class SavedModel:
    """Base dataclass for models persisted as a single human-readable JSON file in a directory."""

    def save(self, spark: SparkSession, model_dir: str) -> None:
        HadoopFileSystem(spark, model_dir).write_json(
            f"{model_dir}/model.json", asdict(self)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        return cls(
            **HadoopFileSystem(spark, model_dir).read_json(f"{model_dir}/model.json")
        )

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        return HadoopFileSystem(spark, model_dir).exists(f"{model_dir}/model.json")
