"""Runs batch operators incrementally, for cases where Spark's streaming windows would duplicate state or emit late.

Each micro-batch is combined with the few earlier rows that can still affect the result. The operator treats them
like any other table, with the same hot-key handling, and finalized results are published in the same batch.
State is stored as Parquet files in a shared folder, so it survives executor loss.
"""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tillwatch.functions.times import ceil_ms
from tillwatch.session import run_concurrently
from tillwatch.storage.files import HadoopFileSystem, ManagedFolder
from tillwatch.storage.table import BatchId
from tillwatch.streaming.clock import PartitionClock
from tillwatch.streaming.job import Stage
from tillwatch.streaming.progress import FOREVER_MS, Progress, ProgressStore

log = logging.getLogger(__name__)

Publisher = Callable[[DataFrame, BatchId], object]


@dataclass(frozen=True)
class Step:
    """One micro-batch, which advances the watermark and finalizes the interval [`since_ms`, `until_ms`).

    Values stored in `notes` carry over to the next step.
    """

    since_ms: int
    until_ms: int
    notes: dict[str, int]

    @property
    def is_last(self) -> bool:
        return self.until_ms == FOREVER_MS

    def settles(self, epoch_ms: Column) -> Column:
        return epoch_ms.between(self.since_ms, self.until_ms - 1)


class Feed(ABC):
    """A stateful computation over the stream."""

    name: str
    period_ms: int = 1

    def is_due(self, step: Step) -> bool:
        """Return whether the watermark crosses a `period_ms` boundary. Until then, new rows are only buffered."""
        return step.since_ms // self.period_ms < step.until_ms // self.period_ms

    @abstractmethod
    def advance(
        self, df: DataFrame, step: Step
    ) -> tuple[Mapping[str, DataFrame], DataFrame]:
        """Process buffered and new rows, returning this step's finalized results by output and the rows to retain."""


@dataclass(frozen=True)
class StepReport:
    """A step's start time and the write time of each output, in wall-clock epoch milliseconds."""

    progress: Progress
    started_ms: int
    written_ms: Mapping[str, int]


class IncrementalRunner:
    """Runs `feeds` over the `source` stream, persisting their state and its own progress in `folder`.

    `preprocess(df, settled_ms)` prepares a micro-batch. It must preserve every row and its `received_at`, which
    advances the watermark, and add `skipped`: null, or the reason under which an excluded row is counted. `outputs`
    must run an action on the DataFrame they receive and be idempotent, since a batch can be retried.

    If `skip_reasons` lists every possible value of `skipped`, rows without a `partition_id` are counted during the
    write. Otherwise counting requires a second scan.
    """

    def __init__(
        self,
        source: DataFrame,
        preprocess: Callable[[DataFrame, int], DataFrame],
        feeds: Sequence[Feed],
        outputs: Mapping[str, Publisher],
        folder: str,
        clock: PartitionClock,
        skip_reasons: Sequence[str] | None = None,
    ):
        if len({feed.name for feed in feeds}) < len(feeds):
            raise ValueError("each feed needs a name of its own")
        self._source = source
        self._admit = preprocess
        self._feeds = feeds
        self._outputs = outputs
        self._spark = source.sparkSession
        self._folder = folder
        self._clock = clock
        self._files = HadoopFileSystem(self._spark, folder)
        self._schema = preprocess(source, 0).schema
        self._reasons = skip_reasons
        self._saved = ProgressStore(self._spark, f"{folder}/progress")
        self._own: dict[str, ManagedFolder] = {}
        self.listeners: list[Callable[[StepReport], None]] = []

    @property
    def counts(self) -> Counter[str]:
        """Row counts across all runs: `received`, skipped per reason, and published per output."""
        return Counter(self._saved.latest.counts)

    def stage(self, name: str) -> Stage:
        return Stage(
            name,
            self._source,
            self._take,
            finish=self._finish,
            records=self._records,
            state=self._folder,
        )

    def held(self, feed_name: str) -> DataFrame:
        """Return the rows currently in a feed's state."""
        return self._read(self._saved.latest.held.get(feed_name, [])).filter(
            "skipped IS NULL"
        )

    def _records(self) -> tuple[int, int]:
        return self.counts["received"], sum(
            self.counts[output] for output in self._outputs
        )

    def _take(self, df: DataFrame, batch: BatchId) -> None:
        previous = self._saved.latest
        started_ms = _now_ms()
        if previous.settled_ms == FOREVER_MS:
            raise RuntimeError(
                f"{self._folder} was declared complete; further rows would all be too late"
            )
        if previous.includes(batch):
            return
        new_folder, batch_stats = self._write_tallied(
            self._admit(df, previous.settled_ms)
        )
        progress = previous.following(batch)
        for partition_id, skip_reason, count, first_ms, last_ms in batch_stats:
            progress = progress.counting(
                {"received": count} | ({skip_reason: count} if skip_reason else {})
            )
            if last_ms is not None:
                progress = self._clock.hearing(
                    progress, partition_id, first_ms, last_ms
                )
        self._step(
            replace(progress, settled_ms=self._clock.settled_ms(progress)),
            [new_folder],
            started_ms,
        )

    def _finish(self) -> None:
        previous = self._saved.latest
        if previous.settled_ms < FOREVER_MS:
            progress = previous.following(
                BatchId(previous.stream or "end", previous.batch_number + 1)
            )
            self._step(replace(progress, settled_ms=FOREVER_MS), [], _now_ms())

    def _step(
        self, progress: Progress, new_folders: list[str], started_ms: int
    ) -> None:
        """Publish outputs, then commit progress. A step that fails in between is retried with the same results."""
        previous = self._saved.latest
        batch = BatchId(progress.stream, progress.batch_number)
        step = Step(previous.settled_ms, progress.settled_ms, progress.notes)
        state_folders = {
            feed.name: previous.held.get(feed.name, []) + new_folders
            for feed in self._feeds
        }
        due_feeds = [feed for feed in self._feeds if feed.is_due(step)]
        output_counts, written_ms = {}, {}

        def advance(feed: Feed) -> tuple[Mapping[str, DataFrame], DataFrame]:
            return feed.advance(
                self._read(state_folders[feed.name]).filter("skipped IS NULL"), step
            )

        def write_state(feed: Feed, df: DataFrame) -> None:
            state_folders[feed.name] = [] if step.is_last else [self._write(df)]

        def publish(output: str) -> None:
            if output_dfs := [
                finalized[output] for finalized, _ in results if output in finalized
            ]:
                df = reduce(DataFrame.unionByName, output_dfs)
                observation = Observation()
                self._outputs[output](
                    df.observe(observation, F.count("*").alias("rows")), batch
                )
                output_counts[output], written_ms[output] = (
                    observation.get["rows"],
                    _now_ms(),
                )

        results = run_concurrently(
            self._spark, *(partial(advance, feed) for feed in due_feeds)
        )
        state_writes = [
            partial(write_state, feed, df)
            for feed, (_, df) in zip(due_feeds, results, strict=True)
        ]
        run_concurrently(
            self._spark,
            *(partial(publish, output) for output in self._outputs),
            *state_writes,
        )
        progress = replace(progress.counting(output_counts), held=state_folders)
        for listener in self.listeners:
            listener(StepReport(progress, started_ms, written_ms))
        self._saved.save(progress)
        for name in self._own.keys() - {
            name for names in state_folders.values() for name in names
        }:
            self._own.pop(name).remove()
        log.info("rows so far: %s", progress.counts)

    def _write_tallied(self, df: DataFrame) -> tuple[str, list[tuple]]:
        """Write new rows and compute the row count and first and last arrival time per partition and skip reason."""
        has_partitions = "partition_id" in self._schema.names
        if has_partitions or self._reasons is None:
            name = self._write(df)
            partition = col("partition_id") if has_partitions else lit(0)
            grouped = self._read([name]).groupBy(
                partition.alias("partition"), "skipped"
            )
            return name, grouped.agg(*_build_count_aggregates(lit(True))).collect()
        observations = {reason: Observation() for reason in (None, *self._reasons)}
        for reason, obs in observations.items():
            df = df.observe(
                obs, *_build_count_aggregates(col("skipped").eqNullSafe(reason))
            )
        name = self._write(df)
        return name, [
            (0, reason, *obs.get.values())
            for reason, obs in observations.items()
            if obs.get["rows"]
        ]

    def _write(self, df: DataFrame) -> str:
        target = self._files.new_folder(f"{self._folder}/rows/")
        name = target.path.rpartition("/")[2]
        self._own[name] = target
        df.write.parquet(target.path)
        return name

    def _read(self, names: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._folder}/rows/{name}" for name in names)
        )


def _build_count_aggregates(condition: Column) -> list[Column]:
    arrival_time = when(condition, col("received_at"))
    first_ms = ceil_ms(F.min(arrival_time))
    last_ms = ceil_ms(F.max(arrival_time))
    return [
        count_if(condition).alias("rows"),
        first_ms.alias("first_ms"),
        last_ms.alias("last_ms"),
    ]


def _now_ms() -> int:
    return time.time_ns() // 10**6
