"""Health metrics for a running job, in the schema that `operators.metrics` reads. No metrics port is exposed."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tillwatch.schemas import TABLE_SCHEMAS, to_ddl
from tillwatch.storage.files import HadoopFileSystem
from tillwatch.streaming.job import Stage, StreamJob

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HealthRecorder:
    """Appends metric samples for each stage of a job to the Parquet folder `path`.

    Progress is saved after every micro-batch, so the checkpoint metrics report the last batch's duration, the size
    of the recovery state, and the number of failed batches. Heap and CPU metrics come from the JVM that runs the
    queries. A stage is `up` unless its last attempt failed and no batch has succeeded since.
    """

    spark: SparkSession
    path: str
    every_seconds: float = 15

    @contextmanager
    def recording(self, job: StreamJob) -> Iterator[None]:
        """Record metrics periodically while the context is active, even if the job is failing, and once on exit."""
        stop_event = threading.Event()

        def record_periodically() -> None:
            while not stop_event.wait(self.every_seconds):
                try:
                    self.record(job)
                except Py4JJavaError:
                    log.exception("health readings could not be stored")

        # CPU load is measured between consecutive samples, so take a baseline first.
        self._machine_readings()
        recorder = threading.Thread(
            target=record_periodically, name="health", daemon=True
        )
        recorder.start()
        try:
            yield
        finally:
            stop_event.set()
            recorder.join()
            self.record(job)

    def record(self, job: StreamJob) -> None:
        """Write one set of metric samples for each stage that has started."""
        host = self.spark.sparkContext.appName
        sampled_at = datetime.now(UTC)
        jvm_metrics = self._machine_readings()
        samples = [
            (metric, stage.name, host, "", sampled_at, float(value))
            for stage in job.stages()
            if job.status[stage.name].query
            for metric, value in (
                jvm_metrics | self._stage_readings(job, stage)
            ).items()
            if value is not None and value >= 0
        ]
        df = self.spark.createDataFrame(
            samples, to_ddl(TABLE_SCHEMAS["metric_samples"])
        )
        df.hint("rebalance").write.mode("append").parquet(self.path)

    def samples(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS["metric_samples"])).parquet(
            self.path
        )

    def _machine_readings(self) -> dict[str, float]:
        jvm = self.spark._jvm
        factory = jvm.java.lang.management.ManagementFactory
        heap = factory.getMemoryMXBean().getHeapMemoryUsage()
        # The MXBean's implementation class is inaccessible, so look up the method on its public interface.
        os_interface = jvm.java.lang.Class.forName(
            "com.sun.management.OperatingSystemMXBean"
        )
        cpu_load = os_interface.getMethod("getProcessCpuLoad", None).invoke(
            factory.getOperatingSystemMXBean(), None
        )
        return {
            "heap_used_bytes": heap.getUsed(),
            "heap_max_bytes": heap.getMax(),
            "cpu_load": cpu_load,
        }

    def _stage_readings(self, job: StreamJob, stage: Stage) -> dict[str, float | None]:
        status = job.status[stage.name]
        status.catch_up()
        records_in, records_out = (
            stage.records()
            if stage.records
            else map(status.totals.get, ("read", "written"))
        )
        folders = filter(None, (f"{job.checkpoint}/{stage.name}", stage.state))
        return {
            "up": not status.is_failing,
            "job_uptime_ms": (
                0 if status.is_failing else (time.monotonic() - status.started) * 1000
            ),
            "job_restarts": status.restarts,
            "failed_checkpoints": status.failures,
            "checkpoint_duration_ms": status.last_batch_ms,
            "checkpoint_size_bytes": sum(
                HadoopFileSystem(self.spark, folder).bytes_in(folder)
                for folder in folders
            ),
            "records_in": records_in,
            "records_out": records_out,
        }
