"""Replays historical data through a streaming job in arrival order, for example for a backfill or a test run."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame

from tillwatch.operators.sizing import estimate_size_bytes
from tillwatch.schemas import to_ddl
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.dataset import MICRO_BATCH_BYTES
from tillwatch.sources.topics import partition_by_arrival
from tillwatch.storage.scratch import create_scratch_folder, create_scratch_path
from tillwatch.storage.table import BatchId
from tillwatch.streaming.clock import ArrivalLog
from tillwatch.streaming.health import HealthRecorder
from tillwatch.streaming.job import Stage, StreamJob

# Micro-batches consist of whole files, so the number of staged files must scale with the input.
_INPUT_FILES_PER_FILE = 8


class Replay:
    """Streams stored rows in roughly `batches` micro-batches, or more if needed to limit the batch size.

    The rows are staged once, sorted by arrival time. The job then processes them in one continuous run, with the
    same settings as a live service.
    """

    def __init__(self, rows: DataFrame, batches: int = 2):
        spark = rows.sparkSession
        self._copy = create_scratch_folder(spark, "replay-input")
        self.folder = create_scratch_path(spark, "replay")
        self.log = ArrivalLog(spark, f"{self._copy.path}/log", rows.schema)
        num_tasks = max(
            get_shuffle_partitions(spark),
            len(rows.inputFiles()) // _INPUT_FILES_PER_FILE,
        )
        # Leave the last batch one file short so that the end-of-stream marker is read together with the final rows.
        num_files = batches * max(2, num_tasks // batches) - 1
        self.log.publish(partition_by_arrival(rows, num_files), BatchId("history", 0))
        staged_df = self.log.read()
        batches = max(
            batches, math.ceil(estimate_size_bytes(staged_df) / MICRO_BATCH_BYTES)
        )
        self._files_per_batch = len(staged_df.inputFiles()) // batches + 1

    def stream(self) -> DataFrame:
        return self.log.stream(self._files_per_batch)

    def play(
        self, tiers: list[list[Stage]], health_recorder: HealthRecorder | None = None
    ) -> None:
        """Run a job over the full history, closing every window, then delete the staged copy."""
        job = StreamJob(f"{self.folder}/checkpoints", tiers)
        with health_recorder.recording(job) if health_recorder else nullcontext():
            job.drain(final=True)
        self._copy.remove()


def run_replay(
    rows: DataFrame, query: Callable[[DataFrame], DataFrame], batches: int = 2
) -> DataFrame:
    """Replay all of `rows` through a streaming `query` and return its complete output."""
    replay = Replay(rows, batches)
    results = query(replay.stream())
    output_path = f"{replay.folder}/results"
    replay.play([[Stage("results", results, output_path, replay.log)]])
    return rows.sparkSession.read.schema(to_ddl(dict(results.dtypes))).parquet(
        output_path
    )
