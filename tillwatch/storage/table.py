"""A partitioned Parquet table with atomic commits.

Spark writes every change to a new folder, then a small JSON version file records the added and removed folders.
Nothing is overwritten, so an interrupted job cannot leave a change partially applied. Concurrent writers are not
supported.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillwatch.operators.joins import lookup
from tillwatch.storage.files import HadoopFileSystem, ManagedFolder

# Partition column values, as strings.
Partition = tuple[str, ...]

# Write a full snapshot at this interval, so opening a table does not replay the entire version log.
_VERSIONS_PER_SUMMARY = 250


class BatchId(NamedTuple):
    """A micro-batch identifier that is stable across restarts: the stream name and batch number."""

    stream: str
    number: int


class AppendResult(NamedTuple):
    """The partitions written by an append, and a callable that reads only the appended rows."""

    partitions: list[Partition]
    read: Callable[[], DataFrame]


class ClosedPartitionError(RuntimeError):
    """Raised when writing to a closed partition."""


@dataclass
class _Version:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    closed: list[Partition] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    # None if this version is a full snapshot rather than a delta.
    removed: list[str] | None = None

    def followed_by(self, change: _Version) -> _Version:
        if change.removed is None:
            return change
        return _Version(
            number=change.number,
            schema=change.schema,
            folders=sorted(
                set(self.folders).difference(change.removed).union(change.folders)
            ),
            closed=sorted(set(map(tuple, [*self.closed, *change.closed]))),
            last_batches=self.last_batches | change.last_batches,
        )


def _parse_partition(folder: str) -> Partition:
    """Parse partition values from a folder path, e.g. `write=w1f/day=2025-03-01` gives `("2025-03-01",)`."""
    return tuple(
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` with `keys_df`, pushing a range filter on the first key column down to the file scan."""
    first_column = keys_df.columns[0]
    min_key, max_key = keys_df.agg(F.min(first_column), F.max(first_column)).first()
    return lookup(
        df.filter(col(first_column).between(min_key, max_key)),
        keys_df,
        keys_df.columns,
        "left_semi",
    )


class Table:
    """A table at `path`, partitioned by `partition_by`. If `schema` is omitted, the first write sets it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str],
        schema: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._files = HadoopFileSystem(spark, path)
        self._own: dict[str, ManagedFolder] = {}
        self._version = _Version(
            schema=StructType.fromDDL(schema).jsonValue() if schema else None
        )
        if version_files := self._files.names_in(f"{path}/versions"):
            latest_version = int(version_files[-1].removesuffix(".json"))
            self._version.number = max(
                0, latest_version - latest_version % _VERSIONS_PER_SUMMARY - 1
            )

    def partitions(self) -> list[Partition]:
        """Return the non-empty partitions."""
        return sorted({_parse_partition(folder) for folder in self._latest().folders})

    def closed_partitions(self) -> list[Partition]:
        """Return the partitions that are closed to writes."""
        return [tuple(partition) for partition in self._latest().closed]

    def file_sizes(self, partition: Partition) -> list[int]:
        """Return the size in bytes of each data file in a partition."""
        return self._sizes(self._folders([partition]))

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. Supports partition pruning."""
        return self._scan(self._folders(partitions)).drop("write")

    def holds(self, batch: BatchId) -> bool:
        """Return whether `batch`, or a later batch of the same stream, has been committed."""
        return self._latest().last_batches.get(batch.stream, -1) >= batch.number

    def note(self, batch: BatchId) -> None:
        """Mark a batch as committed without writing any rows."""
        self._commit(batches=[batch])

    def append(self, df: DataFrame, batch: BatchId | None = None) -> AppendResult:
        """Append `df` to the table. This is a no-op if `batch` is already committed."""
        added_folders = []
        if batch is None or not self.holds(batch):
            added_folders = self._write_open(df)
            self._commit(add=added_folders, batches=[batch] if batch else [])
        return AppendResult(
            sorted(set(map(_parse_partition, added_folders))),
            lambda: self._scan(added_folders).drop("write"),
        )

    def merge(
        self, df: DataFrame, keys: Sequence[str], batches: Iterable[BatchId] = ()
    ) -> None:
        """Upsert `df` on the `keys` columns, which must determine the partition.

        Files outside the range of the first key are skipped, and only folders containing a matched row are
        rewritten. `batches` are recorded in the same commit.
        """
        added_folders = self._write_open(df)
        stale_folders = self._folders(map(_parse_partition, added_folders))
        if stale_folders:
            new_keys_df = self._scan(added_folders).select(*keys)
            matched_df = filter_by_keys(self._scan(stale_folders), new_keys_df)
            write_folders = {
                f"write={row.write}"
                for row in matched_df.select("write").distinct().collect()
            }
            stale_folders = [
                folder
                for folder in stale_folders
                if folder.partition("/")[0] in write_folders
            ]
        if stale_folders:
            added_folders += self._write(
                self._balanced(
                    lookup(self._scan(stale_folders), new_keys_df, keys, "left_anti")
                )
            )
        self._commit(add=added_folders, remove=stale_folders, batches=batches)

    def rewrite(self, partitions: Iterable[Partition], df: DataFrame) -> None:
        """Atomically replace all rows in `partitions` with `df`."""
        self._commit(
            remove=self._folders(partitions), add=self._write(self._balanced(df))
        )

    def compact(self, partitions: Iterable[Partition], max_file_bytes: int) -> None:
        """Compact each partition into as few files as `max_file_bytes` allows, skipping those already compacted."""
        folders_by_partition: dict[Partition, list[str]] = {}
        for folder in self._folders(partitions):
            folders_by_partition.setdefault(_parse_partition(folder), []).append(folder)
        stale_by_file_count: dict[int, list[str]] = {}
        for folders in folders_by_partition.values():
            sizes = self._sizes(folders)
            target_file_count = math.ceil(sum(sizes) / max_file_bytes)
            if len(sizes) != target_file_count:
                stale_by_file_count.setdefault(target_file_count, []).extend(folders)
        for file_count, stale_folders in stale_by_file_count.items():
            df = self._scan(stale_folders)
            # Hash the file path and row index so that duplicate rows are also spread across output files.
            file_index = pmod(
                xxhash64("_metadata.file_path", "_metadata.row_index"), lit(file_count)
            )
            num_tasks = file_count * len(set(map(_parse_partition, stale_folders)))
            task_id = pmod(
                F.hash(*self.partition_by) + file_index, lit(num_tasks)
            ).cast("int")
            self._commit(
                add=self._write(
                    df.withColumn("task", task_id).repartitionById(num_tasks, "task")
                ),
                remove=stale_folders,
            )

    def close(self, partitions: Iterable[Partition]) -> None:
        """Close the partitions to further writes."""
        self._commit(close=partitions)

    def drop(self, partitions: Iterable[Partition]) -> None:
        """Drop the partitions from the table."""
        self._commit(remove=self._folders(partitions))

    def purge(self) -> None:
        """Delete unreferenced folders written by this instance. This invalidates DataFrames from earlier reads."""
        for folder in self._own.keys() - set(self._latest().folders):
            self._own.pop(folder).remove(folder.partition("/")[2])

    def unused_folders(self) -> list[str]:
        """List unreferenced folders. Those written by earlier runs must be deleted by the table's owner."""
        all_folders = (
            folder
            for write_folder in self._files.names_in(f"{self.path}/data")
            for folder in self._leaves(write_folder)
        )
        return [
            f"{self.path}/data/{folder}"
            for folder in sorted(set(all_folders) - set(self._latest().folders))
        ]

    def _version_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:012d}.json"

    def _latest(self) -> _Version:
        while self._files.exists(
            next_path := self._version_path(self._version.number + 1)
        ):
            self._version = self._version.followed_by(
                _Version(**self._files.read_json(next_path))
            )
        return self._version

    def _commit(
        self,
        add: Iterable[str] = (),
        remove: Iterable[str] = (),
        close: Iterable[Partition] = (),
        batches: Iterable[BatchId] = (),
    ) -> None:
        previous = self._latest()
        change = _Version(
            previous.number + 1,
            previous.schema,
            list(add),
            list(close),
            dict(batches),
            list(remove),
        )
        snapshot = previous.followed_by(change)
        log_entry = change if change.number % _VERSIONS_PER_SUMMARY else snapshot
        self._files.write_json(self._version_path(snapshot.number), asdict(log_entry))
        self._version = snapshot

    def _folders(self, partitions: Iterable[Partition] | None) -> list[str]:
        selected = None if partitions is None else set(partitions)
        return [
            folder
            for folder in self._latest().folders
            if selected is None or _parse_partition(folder) in selected
        ]

    def _sizes(self, folders: Iterable[str]) -> list[int]:
        return [
            size
            for folder in folders
            for size in self._files.data_file_sizes(f"{self.path}/data/{folder}")
        ]

    def _schema(self) -> StructType:
        schema = self._latest().schema
        if schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return StructType.fromJson(schema)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = self._schema().add("write", "string")
        reader = self.spark.read.schema(schema)
        if folders:
            reader = reader.option("basePath", f"{self.path}/data")
        return reader.parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        ).select(*schema.names)

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files. Adaptive query execution splits large partitions."""
        return df.hint("rebalance", *self.partition_by)

    def _write_open(self, df: DataFrame) -> list[str]:
        added_folders = self._write(self._balanced(df))
        rejected_partitions = set(map(_parse_partition, added_folders)).intersection(
            self.closed_partitions()
        )
        if rejected_partitions:
            raise ClosedPartitionError(
                f"{self.path} takes no more writes to {sorted(rejected_partitions)}"
            )
        return added_folders

    def _write(self, df: DataFrame) -> list[str]:
        if self._latest().schema is None:
            self._version.schema = df.schema.toNullable().jsonValue()
        schema = self._schema()
        df = df.select(*schema.names)
        if df.schema.simpleString() != schema.simpleString():
            raise TypeError(
                f"{self.path} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        target = self._files.new_folder(f"{self.path}/data/write=w")
        df.write.partitionBy(*self.partition_by).parquet(target.path)
        folders = self._leaves(target.path.rpartition("/")[2])
        self._own.update(dict.fromkeys(folders, target))
        return folders

    def _leaves(self, write_folder: str) -> list[str]:
        folders = [write_folder]
        for _ in self.partition_by:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in self._files.names_in(f"{self.path}/data/{parent}")
            ]
        return folders
