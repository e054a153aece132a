"""Starts, stops and restarts a group of dependent streaming queries."""

from __future__ import annotations

import json
import logging
import threading
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from time import monotonic, sleep

from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.session import temporary_settings
from tillwatch.storage.scratch import short_lived_scratch
from tillwatch.storage.table import BatchId
from tillwatch.streaming.clock import ArrivalLog
from tillwatch.streaming.progress import Progress, ProgressStore

log = logging.getLogger(__name__)

# Minimum trigger interval for stages that only store documents, so they write fewer, larger files.
STORAGE_INTERVAL_SECONDS = 30

# Keep state in RocksDB on executor disks with changelog checkpointing, unless the session configures a provider.
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
STATE_SETTINGS = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class Stage:
    """One streaming query.

    `sink` is either a path for Spark's built-in Parquet sink or an idempotent function that writes a micro-batch.
    At end of input, open windows are flushed by closing the `clock` log before the last run or by calling `finish`
    after it. A sink that tracks its own input and output counts exposes them through `records`, and one that
    manages its own state sets `state` to that folder.
    """

    name: str
    rows: DataFrame
    sink: str | Callable[[DataFrame, BatchId], object]
    clock: ArrivalLog | None = None
    output_mode: str = "append"
    finish: Callable[[], None] | None = None
    records: Callable[[], tuple[int, int]] | None = None
    state: str | None = None
    least_interval_seconds: float = 0

    def start(self, checkpoint: str, **trigger: object) -> StreamingQuery:
        spark = self.rows.sparkSession
        state_settings = {} if spark.conf.get(STATE_PROVIDER, None) else STATE_SETTINGS
        df = (
            self.rows.observe("output", F.count("*").alias("written"))
            if isinstance(self.sink, str)
            else self.rows
        )
        writer = df.writeStream.outputMode(self.output_mode).trigger(**trigger)
        writer = writer.option("checkpointLocation", f"{checkpoint}/{self.name}")
        # A query snapshots the session config when it starts.
        with temporary_settings(spark, state_settings):
            if isinstance(self.sink, str):
                return writer.format("parquet").start(self.sink)
            return writer.foreachBatch(self._store).start()

    def _store(self, df: DataFrame, batch_number: int) -> None:
        # The query ID is stable across restarts and changes when batch numbering resets to 0.
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_scratch():
            self.sink(df, BatchId(f"{self.name}-{query_id}", batch_number))


def build_storage_stage(
    name: str, df: DataFrame, sink: Callable[[DataFrame, BatchId], object]
) -> Stage:
    """Build a stage with a longer trigger interval, for writes that do not affect alert latency."""
    return Stage(name, df, sink, least_interval_seconds=STORAGE_INTERVAL_SECONDS)


@dataclass
class StageStatus:
    """A stage's runtime status since its job was created, and its totals since its checkpoint was created."""

    query: StreamingQuery | None = None
    started: float = 0
    restarts: int = 0
    failures: int = 0
    is_failing: bool = False
    last_batch_ms: int | None = None
    _saved: ProgressStore | None = None
    _lock: threading.Lock = field(default_factory=threading.Lock)

    @property
    def totals(self) -> Counter[str]:
        """Counts of rows `read` and `written`, observed metrics, and groups dropped by the watermark (`overtaken`).

        They are persisted alongside the checkpoint. If the process is killed, batches from its last few seconds go
        uncounted, but no batch is counted twice.
        """
        return Counter(self._saved.latest.counts if self._saved else {})

    def start(self, stage: Stage, checkpoint: str, **trigger: object) -> None:
        self._saved = self._saved or ProgressStore(
            stage.rows.sparkSession, f"{checkpoint}/{stage.name}-totals"
        )
        query = stage.start(checkpoint, **trigger)
        self.started, self.restarts = monotonic(), self.restarts + self.is_failing
        self.query = query

    def stop(self) -> None:
        self.query.stop()
        self.catch_up()
        self.is_failing = self.query.exception() is not None
        self.failures += self.is_failing

    def catch_up(self) -> None:
        """Update the status and totals from batches completed since the last call."""
        with self._lock:
            progress, query_id = self._saved.latest, self.query.id
            for report in self.query._jsq.recentProgress():
                if not progress.includes(BatchId(query_id, report.batchId())):
                    progress = self._add(progress, json.loads(report.json()))
            if progress is not self._saved.latest:
                self._saved.save(progress)

    def _add(self, progress: Progress, report: dict) -> Progress:
        if "addBatch" not in report["durationMs"]:
            return progress
        self.last_batch_ms, self.is_failing = (
            report["durationMs"]["triggerExecution"],
            False,
        )
        totals = Counter(read=report["numInputRows"])
        for counts in report.get("observedMetrics", {}).values():
            totals.update(
                {
                    name: count
                    for name, count in counts.items()
                    if isinstance(count, int)
                }
            )
        if dropped := sum(
            state["numRowsDroppedByWatermark"] for state in report["stateOperators"]
        ):
            totals["overtaken"] += dropped
            log.warning(
                "batch %d: the watermark had overtaken %d groups of rows",
                report["batchId"],
                dropped,
            )
        return progress.following(BatchId(report["id"], report["batchId"])).counting(
            totals
        )


@dataclass(frozen=True)
class StreamJob:
    """Streaming queries in `tiers`, where each tier reads the output of upstream ones. All resume from `checkpoint`."""

    checkpoint: str
    tiers: Sequence[Sequence[Stage]]
    interval_seconds: float = 1
    retries: int = 10
    retry_pause_seconds: float = 15
    status: dict[str, StageStatus] = field(
        default_factory=lambda: defaultdict(StageStatus), init=False
    )

    def stages(self) -> list[Stage]:
        return [stage for tier in self.tiers for stage in tier]

    def drain(self, final: bool = False) -> None:
        """Process all available input and stop. If `final`, treat the input as complete and close every window."""
        for tier in self.tiers:
            for arrival_log in {stage.clock for stage in tier if final and stage.clock}:
                arrival_log.close()
            self._with_retries(lambda stages=tier: self._run_available(stages))
            for finish in (stage.finish for stage in tier if final and stage.finish):
                self._with_retries(finish)

    def run(self, stop_event: threading.Event) -> None:
        """Poll for input every interval, checkpointing each batch, until `stop_event` is set; then drain the rest."""
        self._with_retries(lambda: self._run_until(stop_event))
        self.drain()

    def _run_available(self, stages: Sequence[Stage]) -> None:
        with self._started(stages, lambda _: {"availableNow": True}) as statuses:
            for status in statuses:
                while not status.query.awaitTermination(5):
                    status.catch_up()

    def _run_until(self, stop_event: threading.Event) -> None:
        def get_trigger(stage: Stage) -> dict[str, str]:
            return {
                "processingTime": f"{max(self.interval_seconds, stage.least_interval_seconds)} seconds"
            }

        with self._started(self.stages(), get_trigger) as statuses:
            while not stop_event.wait(1):
                for status in statuses:
                    status.catch_up()
                    if error := status.query.exception():
                        raise error

    @contextmanager
    def _started(
        self, stages: Sequence[Stage], get_trigger: Callable[[Stage], dict]
    ) -> Iterator[list[StageStatus]]:
        with ExitStack() as stack:
            for stage in stages:
                self.status[stage.name].start(
                    stage, self.checkpoint, **get_trigger(stage)
                )
                stack.callback(self._stop, stage.name)
            yield [self.status[stage.name] for stage in stages]

    def _stop(self, name: str) -> None:
        self.status[name].stop()
        log.info("%s stopped after %s", name, dict(self.status[name].totals))

    def _with_retries(self, operation: Callable[[], None]) -> None:
        for attempt in range(1, self.retries + 1):
            try:
                return operation()
            except (StreamingQueryException, Py4JJavaError, OSError):
                log.exception(
                    "a query failed; retry %d of %d follows", attempt, self.retries
                )
                sleep(self.retry_pause_seconds)
        return operation()
