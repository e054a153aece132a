"""Shared Spark helpers for the text operators: Arrow UDFs, row keys, sampling and checkpoints."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator
from contextlib import suppress
from pathlib import Path
from tempfile import TemporaryFile
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    md5,
    pmod,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwatch.llm.arrays import text_slices
from tillwatch.session import temporary_settings
from tillwatch.storage.scratch import materialize

# Bytes of text processed at a time within a task. Bounds working memory and keeps the arrays in the CPU cache.
SLICE_BYTES = 2**18
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MAX_BLOOM_FILTER_WORDS = 2**21
_JVM_DIAGNOSTIC_MBEAN = "com.sun.management:type=DiagnosticCommand"


def _add_library_to_worker_path() -> None:
    """Add this library to the workers' PYTHONPATH, in case it is neither installed nor shipped with `--py-files`."""
    environment = SparkSession.active().sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def make_arrow_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a Spark UDF."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return function(*arrays)

    _add_library_to_worker_path()
    return arrow_udf(process_batch, return_type)


def map_partitions(
    rows: DataFrame, function: Callable[[Iterator], Iterator], schema: str | StructType
) -> DataFrame:
    """Transform each partition with a function that takes and returns an iterator of Arrow batches."""
    _add_library_to_worker_path()
    return rows.mapInArrow(lambda batches: function(batches), schema)


def spool_output(
    function: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a `map_partitions` function to spool its output to a local file until all input has been consumed.

    A worker that writes megabytes of output while unread input fills its socket can deadlock.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with TemporaryFile() as spool:
            batch_metadata = [
                (spool.write(batch.serialize()), batch.schema)
                for batch in function(batches)
            ]
            spool.seek(0)
            for size, schema in batch_metadata:
                yield pa.ipc.read_record_batch(pa.py_buffer(spool.read(size)), schema)

    return wrapper


def release_memory() -> None:
    """Return freed memory to the OS. The Arrow and glibc allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(ctypes.c_size_t(0))


def release_session_memory(spark: SparkSession) -> None:
    """Call `release_memory` and trim the JVM's native heap, where memory freed by compilers and threads accumulates.

    The trim is skipped if the JVM does not support the diagnostic command.
    """
    release_memory()
    jvm = spark._jvm
    invoke_args = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    invoke_args[0], invoke_args[1] = (
        jvm.javax.management.ObjectName(_JVM_DIAGNOSTIC_MBEAN),
        "systemTrimNativeHeap",
    )
    # Use reflection: the class implementing this interface is not exported, so Py4J cannot resolve its methods.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )


def sanitize_text(column_name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column_name), lit("")))


def map_text_batches(
    function: Callable[[pa.Array], pa.Array],
    text_col: Column,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a function to a non-null text column, slicing each batch by approximate byte size rather than row count."""

    def process_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(chunk) for chunk in text_slices(batch, slice_bytes)]
        )

    return make_arrow_udf(process_slices, return_type)(text_col)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def expand_struct(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_name = unique_column_name(rows, "record")
    struct_df = rows.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def document_key() -> Column:
    """Return a 16-byte key that distinguishes documents even with duplicate or null IDs. Duplicate rows share a key."""
    hash_input = concat_ws(":", coalesce(col("doc_id").cast("string"), lit("")), "text")
    return coalesce(unhex(md5(hash_input)), lit(b""))


def filter_probable_matches(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose `key` is in `keys_df`, plus some false positives, so a join need not shuffle every text.

    The broadcast Bloom filter is capped at about two million 64-bit words. Its false positive rate is low for up to
    twenty million keys and rises beyond that.
    """
    return _apply_bloom_filter(rows, keys_df, passing=True)


def filter_definite_non_matches(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that `filter_probable_matches` excludes."""
    return _apply_bloom_filter(rows, keys_df, passing=False)


def _apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, *, passing: bool
) -> DataFrame:
    word_index = xxhash64("key").bitwiseAND(_MAX_BLOOM_FILTER_WORDS - 1).alias("word")
    bitmask = expr(
        " | ".join(f"shiftleft(1L, hash(key, {probe}) & 63)" for probe in range(3))
    )
    bloom_df = keys_df.groupBy(word_index).agg(bit_or(bitmask).alias("bits"))
    joined_df = rows.withColumn("word", word_index).join(
        broadcast(bloom_df), "word", "inner" if passing else "left"
    )
    all_bits_set = bitmask.bitwiseAND(bitwise_not("bits")) == 0
    return joined_df.filter(
        all_bits_set if passing else isnull("bits") | ~all_bits_set
    ).select(*rows.columns)


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for binary-key joins whose other side is prefiltered to `rows` or shuffled by key anyway.

    Broadcasting saves little in that case and allocates a full memory page of up to 64 MB regardless of row count.
    """
    return rows.hint("merge")


def write_checkpoint(rows: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint `rows` to the cluster's shared directory and immediately free upstream shuffle files and memory."""
    with temporary_settings(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        checkpoint_df = materialize(rows, purpose)
    release_session_memory(rows.sparkSession)
    return checkpoint_df


def in_file_order(df: DataFrame) -> DataFrame:
    """Reload a freshly read Parquet DataFrame in file name order, since directory listing order is arbitrary."""
    return df.sparkSession.read.schema(df.schema).parquet(
        *sorted(map(unquote, df.inputFiles()))
    )


def deterministic_uniform(*columns: str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the given columns."""
    return pmod(xxhash64(*columns), lit(2**40)) / 2**40


def bounded_sample(rows: DataFrame, max_rows: int, *key_columns: str) -> DataFrame:
    """Sample up to `max_rows` rows by hashing `key_columns`. Tasks emit only about twice that many rows in total."""
    sample_key = deterministic_uniform(*key_columns)
    return (
        rows.filter(sample_key < 2 * max_rows / max(1, rows.count()))
        .orderBy(sample_key)
        .limit(max_rows)
    )
