"""Service progress, checkpointed after each micro-batch so that a restart neither loses nor repeats work."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from tillwatch.storage.files import HadoopFileSystem, ManagedFolder
from tillwatch.storage.table import BatchId

# Subtracting timestamps further from the epoch than this can overflow a 64-bit integer.
FOREVER_MS = 2**62


@dataclass(frozen=True)
class Progress:
    """Cumulative `counts` and, for a windowed service, its watermark and state folders."""

    step: int = 0
    stream: str = ""
    batch_number: int = -1
    counts: dict[str, int] = field(default_factory=dict)
    first_arrival_ms: int | None = None
    last_arrivals_ms: dict[str, int] = field(default_factory=dict)
    settled_ms: int = -FOREVER_MS
    held: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)

    def includes(self, batch: BatchId) -> bool:
        return batch.stream == self.stream and batch.number <= self.batch_number

    def following(self, batch: BatchId) -> Progress:
        return replace(
            self,
            step=self.step + 1,
            stream=batch.stream,
            batch_number=batch.number,
            notes={**self.notes},
        )

    def counting(self, counts: Mapping[str, int]) -> Progress:
        return replace(
            self,
            counts=self.counts
            | {name: self.counts.get(name, 0) + n for name, n in counts.items()},
        )


class ProgressStore:
    """Persists the latest `Progress` in `folder`. Each save replaces the previous snapshot written by this run."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = HadoopFileSystem(spark, folder)
        self._folder = folder
        self._own: ManagedFolder | None = None
        paths = (
            f"{folder}/{name}/progress.json"
            for name in reversed(self._files.names_in(folder))
        )
        latest_path = next(filter(self._files.exists, paths), None)
        self.latest = (
            Progress(**self._files.read_json(latest_path))
            if latest_path
            else Progress()
        )

    def save(self, progress: Progress) -> None:
        target = self._files.new_folder(f"{self._folder}/{progress.step:012d}-")
        self._files.write_json(f"{target.path}/progress.json", asdict(progress))
        previous_folder, self._own, self.latest = self._own, target, progress
        if previous_folder:
            previous_folder.remove()
