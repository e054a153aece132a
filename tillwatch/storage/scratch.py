"""Scratch space on shared storage, so intermediate data survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.sizing import needs_shuffle
from tillwatch.storage.files import HadoopFileSystem, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "made_in_block", default=None
)


@cache
def _create_local_folder() -> str:
    return tempfile.mkdtemp(prefix="tillwatch-")


def _get_shared_folder(spark: SparkSession) -> str:
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_path:
        return configured_path.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _create_local_folder()


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create a folder on the cluster's shared storage. It is deleted at application exit unless removed earlier."""
    shared_path = _get_shared_folder(spark)
    fs = HadoopFileSystem(spark, shared_path)
    app_key = (spark.sparkContext.applicationId, shared_path)
    if app_key not in _application_folders:
        folder = fs.new_folder(f"{shared_path}/tillwatch-")
        folder.remove_at_exit()
        _application_folders[app_key] = folder.path
    folder = fs.new_folder(f"{_application_folders[app_key]}/{prefix}-")
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so they do not accumulate across micro-batches."""
    created_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def create_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Create a folder with `create_scratch_folder` and return its path."""
    return create_scratch_folder(spark, prefix).path


def save(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet folder and return a DataFrame that reads from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str = "rows") -> DataFrame:
    """Write `df` to scratch storage to truncate its lineage. The result has a known size and supports pruning."""
    return save(df, create_scratch_path(df.sparkSession, prefix))


def materialize_if_needed(df: DataFrame, prefix: str = "rows") -> DataFrame:
    """Materialize `df` if it needs a shuffle, so repeated reads are cheap. Otherwise return it unchanged."""
    return materialize(df, prefix) if needs_shuffle(df) else df
