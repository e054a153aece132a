"""Plans for monitoring service health and throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import arrivals, delivery, metrics
from tillwatch.sources.dataset import Dataset


def health_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the firing periods of the five service-health alert rules."""
    return metrics.find_firing_periods(Dataset(spark, data_dir).metric_samples())


def operations_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute time series for the health, uptime, checkpoint, restart, heap and CPU panels."""
    return metrics.gauges_per_minute(Dataset(spark, data_dir).metric_samples())


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's increase over the trailing five minutes at every sample, accounting for resets."""
    return metrics.counter_increase(Dataset(spark, data_dir).metric_samples())


def task_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-second rates and totals of input and output records for each minute, summed across tasks."""
    return metrics.rates_per_minute(Dataset(spark, data_dir).metric_samples())


def throughput_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report screening throughput and cumulative processed and blocked counts every 50 transactions."""
    dataset = Dataset(spark, data_dir)
    return arrivals.throughput_log(dataset.transactions(), dataset.blocklist())


def stage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report publish latency for screening, each rule and aggregation against a two-second target."""
    return delivery.stage_latency_stats(Dataset(spark, data_dir).topic_messages())


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load, hottest key's message count and missing offsets for each topic partition."""
    dataset = Dataset(spark, data_dir)
    return delivery.partition_load_stats(
        dataset.raw_messages().union(dataset.topic_messages())
    )
