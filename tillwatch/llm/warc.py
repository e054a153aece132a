"""Read plain or gzipped WARC files (ISO 28500) into a DataFrame with one row per record."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    try_to_timestamp,
)

from tillwatch.llm.frames import map_partitions

DAMAGED = "damaged"

_RAW_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "warc_head": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 2**24
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)
_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC records at `path`. A task loads each file whole, so its size on disk must be under 2 GB.

    Columns: `path`, `record_id`, `warc_type`, `target_uri`, `warc_date`, `profile`, `truncated`, and the HTTP
    `status`, `headers` (`name`, `value`) and undecoded `payload`. Missing fields are null. If a file is truncated
    or corrupt, parsing stops and emits a final row of type `damaged`.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    records_df = map_partitions(
        files_df,
        _parse_warc_files,
        "path string, warc_head string, http_head string, payload binary",
    )

    def extract_warc_field(name: str) -> Column:
        return nullif(
            regexp_extract("warc_head", rf"(?im)^WARC-{name}:[ \t]*(.*?)[ \t]*$", 1),
            lit(""),
        )

    def parse_header(line: Column) -> Column:
        name, value = (trim(split(line, ":", 2)[i]) for i in (0, 1))
        return struct(name.alias("name"), value.alias("value"))

    unfolded_headers = regexp_replace("http_head", r"\r?\n[ \t]+", " ")
    return records_df.select(
        "path",
        extract_warc_field("Record-ID").alias("record_id"),
        lower(extract_warc_field("Type")).alias("warc_type"),
        extract_warc_field("Target-URI").alias("target_uri"),
        try_to_timestamp(extract_warc_field("Date")).alias("warc_date"),
        extract_warc_field("Profile").alias("profile"),
        extract_warc_field("Truncated").alias("truncated"),
        regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        transform(
            regexp_extract_all(unfolded_headers, lit(r"\n([^:\r\n]+:[^\r\n]*)")),
            parse_header,
        ).alias("headers"),
        "payload",
    )


def _parse_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for warc_header, block in _records(content.as_buffer()):
                http_header, payload = (
                    _HEADER_END.split(block, 1)
                    if block.startswith(b"HTTP/")
                    else (None, block)
                )
                headers = warc_header.decode(
                    errors="replace"
                ), http_header and http_header.decode("latin-1")
                rows.append(
                    dict(
                        zip(
                            _RAW_RECORD_SCHEMA.names,
                            (path, *headers, payload),
                            strict=True,
                        )
                    )
                )
                buffered_bytes += len(warc_header) + len(block)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)


def _records(content: pa.Buffer) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header and block. Blocks are read by Content-Length, so they may embed other records."""
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for header in filter(bytes.strip, stream):
            if not header.startswith(b"WARC/"):
                raise EOFError
            while (line := stream.readline()).strip():
                header += line
            length_match = _CONTENT_LENGTH.search(header)
            if not length_match or len(
                block := stream.read(int(length_match[1]))
            ) < int(length_match[1]):
                raise EOFError
            yield header, block
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield f"WARC-Type: {DAMAGED}".encode(), b""
