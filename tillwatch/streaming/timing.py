"""Latency metrics for the streaming services: blocklist check duration and alert publish latency."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    try_divide,
    unix_millis,
    when,
)

from tillwatch.functions.times import ALLOWED_LATENESS_MS, SECOND_MS, ceil_ms
from tillwatch.operators.decoding import published_alerts
from tillwatch.operators.enrichment import with_block_entry
from tillwatch.operators.joins import lookup
from tillwatch.operators.ordering import as_of_join, lower_median
from tillwatch.sources.topics import FolderTopic
from tillwatch.storage.files import HadoopFileSystem
from tillwatch.storage.scratch import materialize
from tillwatch.storage.table import BatchId
from tillwatch.streaming.detection import ALERTS
from tillwatch.streaming.incremental import StepReport

CHECK_TARGET_MS = 5.0
PUBLISH_TARGET_MS = 2 * SECOND_MS


class _Journal:
    """Metrics log with one small JSON record per micro-batch. A replayed batch keeps its original record."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._files = HadoopFileSystem(spark, path)
        self._files.make_folder(path)

    def _note(self, batch_id: BatchId, **metrics: float | None) -> None:
        path = f"{self._path}/{batch_id.stream}-{batch_id.number:012d}.json"
        if not self._files.exists(path):
            self._files.write_json(path, {"batch": batch_id.number, **metrics})

    def _read(self) -> DataFrame:
        return self._spark.read.schema(f"batch bigint, {self._schema}").json(self._path)


class CheckTimer(_Journal):
    """Times the blocklist check of each micro-batch of an `EnrichmentService`.

    The check's input and output are materialized to exclude decoding and scoring from the measurement. The extra
    I/O slows the service down and is included in the duration, so the measurement is an upper bound.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "messages bigint, hits bigint, check_ms double")

    def check(
        self, batch_id: BatchId, df: DataFrame, blocklist_df: DataFrame
    ) -> DataFrame:
        """Apply `with_block_entry` and record its duration, message count and hit count."""
        decoded_df = materialize(df, "decoded")
        start_time = time.perf_counter()
        checked_df = materialize(with_block_entry(decoded_df, blocklist_df), "checked")
        elapsed_ms = (time.perf_counter() - start_time) * 1000
        message_count, hit_count = checked_df.agg(
            count("*"), count("block_entry")
        ).first()
        self._note(
            batch_id, messages=message_count, hits=hit_count, check_ms=elapsed_ms
        )
        return checked_df

    def report(self, target_ms: float = CHECK_TARGET_MS) -> DataFrame:
        """Return each micro-batch's check latency (`check_ms`) and amortized time per message (`shared_ms`).

        A batch is checked as a whole, so every message waits the full `check_ms` and there is no per-lookup latency.
        """
        metrics_df = self._read().withColumn(
            "shared_ms", try_divide("check_ms", "messages")
        )
        target = lit(target_ms)
        target_flags = {
            "meets_target": col("check_ms") < target,
            "shared_meets_target": col("shared_ms") < target,
        }
        return metrics_df.withColumns({"target_ms": target, **target_flags})


class ReleaseTimer(_Journal):
    """Records when each micro-batch of a `DetectionService` started and when it finished writing its alerts."""

    def __init__(self, spark: SparkSession, path: str, partitions: list[int]):
        super().__init__(
            spark, path, "slowest_ms bigint, started_ms bigint, written_ms bigint"
        )
        self._partitions = partitions

    def __call__(self, step: StepReport) -> None:
        last_arrivals_ms = [
            step.progress.last_arrivals_ms.get(str(partition))
            for partition in self._partitions
        ]
        self._note(
            BatchId(step.progress.stream, step.progress.batch_number),
            slowest_ms=(
                None
                if None in last_arrivals_ms
                else min(last_arrivals_ms, default=None)
            ),
            started_ms=step.started_ms,
            written_ms=step.written_ms.get(ALERTS),
        )

    def waits(
        self,
        alert_topic: FolderTopic,
        enriched_df: DataFrame,
        lateness_ms: int = ALLOWED_LATENESS_MS,
    ) -> DataFrame:
        """Return each published alert with its watermark delay (`wait_ms`) and publish latency (`publish_ms`).

        `settled_at` is the first arrival time at which every partition is more than `lateness_ms` past the window end.
        `batches_late` and `publish_ms` are measured from that arrival's batch. With no such arrival, all four are null.
        """
        alerts_df = published_alerts(alert_topic.read()).select(
            col("alert_type").alias("kind"),
            col("card_number").alias("subject"),
            col("window_start").alias("start_ms"),
            col("window_end").alias("end_ms"),
            alert_topic.batch_number().alias("batch"),
        )
        alerts_df = materialize(alerts_df, "alerts")
        cutoffs_df = (
            alerts_df.select("end_ms")
            .distinct()
            .withColumn("from_ms", col("end_ms") + lateness_ms + 1)
        )
        metrics_df = self._read()

        partition_id = explode(lit(self._partitions).cast("array<int>"))
        arrivals_df = enriched_df.select(
            "partition_id", ceil_ms("received_at"), "received_at"
        ).toDF("key", "ms", "arrival")
        by_end = _join_asof_forward(
            cutoffs_df.withColumn("key", partition_id), arrivals_df, "arrival"
        ).groupBy("end_ms")
        settled_df = by_end.agg(
            when(count("arrival") == len(self._partitions), F.max("arrival")).alias(
                "settled_at"
            )
        )
        batches_df = metrics_df.selectExpr(
            "0 AS key", "slowest_ms AS ms", "struct(batch, started_ms) AS step"
        )
        due_batches_df = _join_asof_forward(
            cutoffs_df.withColumn("key", lit(0)), batches_df, "step"
        ).select("end_ms", "step")

        timings_df = lookup(
            alerts_df, settled_df.join(due_batches_df, "end_ms"), ["end_ms"]
        )
        timings_df = lookup(
            timings_df, metrics_df.select("batch", "written_ms"), ["batch"]
        )
        batch_lag = col("batch") - col("step.batch")
        return timings_df.select(
            *("kind", "subject", "start_ms", "end_ms", "settled_at"),
            (unix_millis("settled_at") - col("end_ms")).alias("wait_ms"),
            when(batch_lag < 0, 0)
            .otherwise(batch_lag)
            .cast("int")
            .alias("batches_late"),
            when(batch_lag < 0, 0)
            .otherwise(col("written_ms") - col("step.started_ms"))
            .alias("publish_ms"),
        )


def summarize_publish_latency(
    latency_df: DataFrame, target_ms: int = PUBLISH_TARGET_MS
) -> DataFrame:
    """Return the lower median and maximum `publish_ms`, and the fraction under `target_ms`, per alert type."""
    measured_df = latency_df.filter("publish_ms IS NOT NULL")
    stats_df = measured_df.groupBy("kind").agg(
        F.max("publish_ms").alias("max_ms"),
        avg((col("publish_ms") < target_ms).cast("int")).alias("share_in_time"),
    )
    return lower_median(measured_df, ["kind"], "publish_ms", "median_ms").join(
        stats_df, "kind"
    )


def _join_asof_forward(
    left_df: DataFrame, right_df: DataFrame, value_col: str
) -> DataFrame:
    """Forward as-of join on `key`: add the right side's minimum `value_col` at the earliest `ms` >= `from_ms`."""
    deduped_df = (
        right_df.filter("ms IS NOT NULL")
        .groupBy("key", "ms")
        .agg(F.min(value_col).alias(value_col))
    )
    # Negate the timestamps so the backward as-of join finds the next row instead of the previous one.
    negated_right_df = materialize(
        deduped_df.selectExpr("key", "-ms AS since", "-ms AS version", value_col),
        "entries",
    )
    negated_left_df = left_df.withColumn("at", -col("from_ms"))
    joined_df = as_of_join(
        negated_left_df,
        negated_right_df,
        "key",
        at="at",
        since="since",
        version="version",
        name="entry",
    )
    return joined_df.select(*left_df.columns, f"entry.{value_col}")
