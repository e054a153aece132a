"""Analyses for tuning rule thresholds and risk levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.columns import all_not_null
from tillwatch.operators import tuning
from tillwatch.operators.enrichment import with_risk
from tillwatch.sources.dataset import Dataset


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the rules against the fraud labels, individually and combined."""
    dataset = Dataset(spark, data_dir)
    return tuning.backtest(
        dataset.shared_events("channel", "risk_flag"), dataset.risk_tables()
    )


def velocity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts at thresholds 2 to 10, and cards missed because a burst spans two one-minute tumbling windows."""
    return tuning.sweep_velocity_thresholds(Dataset(spark, data_dir).events())


def risk_cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flagged count, precision and recall at every possible risk score cutoff."""
    dataset = Dataset(spark, data_dir)
    return tuning.cutoff_curve(
        with_risk(
            dataset.transactions().filter(all_not_null("amount")), dataset.risk_tables()
        )
    )


def rescore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore historical transactions with the current merchant registry and report risk level transitions."""
    dataset = Dataset(spark, data_dir)
    return tuning.risk_level_transitions(dataset.transactions(), dataset.risk_tables())
