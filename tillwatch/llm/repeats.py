"""Find all long repeated byte strings in a corpus using a sparse, distributed suffix array.

A *window* is any `min_bytes` consecutive bytes of a document. Its *anchor* is the position of its minimizer: the
*token* (a quarter of a window long) with the smallest hash. Equal windows have their anchors at the same offset, so
only suffixes starting at anchors need sorting, about one per 150 bytes. Each suffix is stored as a *passage* that
covers all of its windows, with `lead` bytes before the anchor.

1. Drop suffixes with a unique leading token, which cannot be in a repeat. Extract the rest from their documents.
2. Range-partition them into balanced buckets using sampled boundaries. This also splits skewed tokens, even one
   shared by a third of the suffixes.
3. Sort each bucket by suffix and by the reversed bytes before it. Two windows are equal when both parts match.
4. A window can only have a match in another bucket if it matches its own bucket's first or last suffix. Reverse
   those windows and repeat steps 2 and 3, so that they are partitioned by their other end.

Hashes are only used to select candidates. Every repeat is verified against the actual bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillwatch.llm.arrays import flatten, to_list_array, records
from tillwatch.llm.frames import (
    filter_definite_non_matches,
    write_checkpoint,
    document_key,
    unique_column_name,
    map_partitions,
    disable_broadcast,
    map_text_batches,
    filter_probable_matches,
)
from tillwatch.llm.suffix_sort import SortedStrings
from tillwatch.operators.joins import lookup
from tillwatch.storage.scratch import save, create_scratch_path, short_lived_scratch

MIN_REPEAT_BYTES = 400
# Minimum length for a repeat to count as a passage rather than a stock phrase. The byte bound assumes one-byte words.
PASSAGE_WORDS = 50
PASSAGE_BYTES = 2 * PASSAGE_WORDS - 1

_SPANS_SCHEMA = "array<struct<begin long, end long>>"
_ANCHORS_SCHEMA = (
    "array<struct<token long, begin long, lead long, end long, repeats_until long>>"
)
# Each result row is either a span (`end` is set) or a passage to compare across bucket boundaries (`passage` is set).
_SEARCH_RESULT_SCHEMA = "doc long, begin long, end long, lead long, passage binary"
# A token with at most this many passages is cheap to process in a single task.
_SMALL_GROUP_THRESHOLD = 200
_BUCKET_ROWS = 50_000
_WINDOWS_PER_BATCH = 2**15
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class _WindowSizes:
    window: int

    @property
    def token(self) -> int:
        return self.window // 4

    @property
    def longest_lead(self) -> int:
        return self.window - self.token


def find_repeats(
    docs_df: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    bucket_rows: int = _BUCKET_ROWS,
) -> DataFrame:
    """Add a `repeats` column with the maximal byte spans covered by duplicate substrings of length `min_bytes`.

    Spans are sorted `begin` and `end` offsets into the UTF-8 bytes of `text`. Occurrences may be in the same document
    and may overlap, but never cross a document boundary. Every occurrence is reported, including those in duplicate
    rows. Each task sorts about `bucket_rows` suffixes, using roughly 2 KB per suffix.
    """
    if min_bytes < 4:
        raise ValueError("min_bytes must be at least 4")
    return _with_runs(
        docs_df,
        repeats=write_checkpoint(_runs(docs_df, min_bytes, bucket_rows), "runs"),
    )


def find_passages(docs_df: DataFrame, bucket_rows: int = _BUCKET_ROWS) -> DataFrame:
    """Add `repeats` (see `find_repeats`) and `passages`, the repeated spans of at least 50 words or 400 bytes.

    Fifty words are often shorter than 400 bytes, so passages need a separate search at their minimum byte length.
    Its spans contain every occurrence of a repeat, so only documents with a long enough span are searched again.
    """
    path = create_scratch_path(docs_df.sparkSession, "runs")
    with short_lived_scratch():
        passage_runs_df = save(_runs(docs_df, PASSAGE_BYTES, bucket_rows), path)
    keyed_df = docs_df.select(struct("*").alias("row"), document_key().alias("key"))
    candidates_df = passage_runs_df.filter(
        exists("runs", lambda run: run["end"] - run["begin"] >= MIN_REPEAT_BYTES)
    )
    repeat_runs_df = write_checkpoint(
        _runs(
            filter_probable_matches(keyed_df, candidates_df).select("row.*"),
            MIN_REPEAT_BYTES,
            bucket_rows,
        ),
        "runs",
    )
    result_df = _with_runs(
        filter_probable_matches(keyed_df, passage_runs_df).select("row.*"),
        repeats=repeat_runs_df,
        passages=passage_runs_df,
    )
    unmatched_df = filter_definite_non_matches(keyed_df, passage_runs_df).select(
        "row.*"
    )
    result_df = result_df.unionByName(
        unmatched_df.withColumns(
            dict.fromkeys(["repeats", "passages"], array().cast(_SPANS_SCHEMA))
        )
    )
    bytes_col = unique_column_name(docs_df, "bytes")

    def is_passage_span(span: Column) -> Column:
        return is_passage(
            _slice_bytes(col(bytes_col), span["begin"], span["end"]).cast("string")
        )

    return (
        result_df.withColumn(bytes_col, text_bytes())
        .withColumn("passages", F.filter("passages", is_passage_span))
        .drop(bytes_col)
    )


def is_passage(repeat: Column) -> Column:
    """Check whether repeated text has at least 50 words or 400 bytes. The byte test covers scripts without spaces."""
    return (octet_length(repeat) >= MIN_REPEAT_BYTES) | (
        regexp_count(repeat, lit(r"\S+")) >= PASSAGE_WORDS
    )


def remove_repeats(
    docs_df: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    predicate: Callable[[Column], Column] = lambda _: lit(True),
) -> DataFrame:
    """Remove the repeated substrings that satisfy `predicate` (all of them by default) from `text`.

    Partially repeated multi-byte characters and null texts are preserved.
    """
    repeats_df = find_repeats(
        docs_df.select(struct("*").alias("row"), "doc_id", "text"), min_bytes
    )

    def align_to_char_boundaries(span: Column) -> Column:
        return struct(
            _nearest_char_boundary(span["begin"], 1).alias("begin"),
            _nearest_char_boundary(span["end"], -1).alias("end"),
        )

    def should_remove(span: Column) -> Column:
        begin, end = span["begin"], span["end"]
        return (begin < end) & predicate(
            _slice_bytes(col("bytes"), begin, end).cast("string")
        )

    spans = F.filter(transform("repeats", align_to_char_boundaries), should_remove)
    text = when(
        col("text").isNotNull(),
        bytes_outside(col("bytes"), col("spans")).cast("string"),
    )
    repeats_df = repeats_df.withColumn("bytes", text_bytes()).withColumn("spans", spans)
    return repeats_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def text_bytes() -> Column:
    """Return `text` as the binary value that span offsets refer to, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def bytes_outside(data: Column, spans: Column) -> Column:
    """Return binary `data` with `spans` removed. The spans must be sorted and disjoint."""
    begins = concat(array(lit(0)), spans["end"])
    ends = concat(spans["begin"], array(length(data)))
    gaps = zip_with(
        begins, ends, lambda begin, end: _slice_bytes(data, begin, end).cast("string")
    )
    return array_join(gaps, "").cast("binary")


def _slice_bytes(data: Column, begin: Column, end: Column) -> Column:
    return substring(data, (begin + 1).cast("int"), (end - begin).cast("int"))


def _nearest_char_boundary(offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in `bytes`, searching from `offset` in the given direction."""
    candidates = [offset + direction * step for step in range(4)]
    boundaries = (
        when(~_slice_bytes(col("bytes"), pos, pos + 1).between(b"\x80", b"\xbf"), pos)
        for pos in candidates
    )
    return coalesce(*boundaries, offset)


def _runs(docs_df: DataFrame, min_bytes: int, bucket_rows: int) -> DataFrame:
    """Return the `key` and `runs` (merged repeated spans) of each document that contains a repeat.

    Keys are random bytes that do not compress in a shuffle, so suffixes and spans use a numeric surrogate key, `doc`.
    Duplicate rows share a key, which maps to their lowest `doc`.
    """
    sizes = _WindowSizes(min_bytes)
    texts_df = docs_df.select(document_key().alias("key"), text_bytes().alias("bytes"))
    anchors_expr = map_text_batches(
        partial(_find_anchors, sizes), col("bytes"), _ANCHORS_SCHEMA
    )
    doc_anchors_df = texts_df.select(
        "key", monotonically_increasing_id().alias("doc"), anchors_expr.alias("anchors")
    )
    doc_anchors_df = write_checkpoint(doc_anchors_df, "anchors")
    keys_df = write_checkpoint(
        doc_anchors_df.groupBy("key").agg(F.min("doc").alias("doc")), "keys"
    )
    anchors_df = doc_anchors_df.select("doc", inline("anchors"))
    periodic_spans_df = anchors_df.filter("repeats_until > end").selectExpr(
        "doc", "begin", "repeats_until AS end"
    )
    span_dfs = _find_matching_spans(
        _find_candidate_passages(texts_df, anchors_df, keys_df), sizes, bucket_rows
    )
    return (
        _merge_spans(reduce(DataFrame.unionByName, span_dfs, periodic_spans_df))
        .join(keys_df, "doc")
        .select("key", "runs")
    )


def _with_runs(docs_df: DataFrame, **columns: DataFrame) -> DataFrame:
    """Left-join each DataFrame of runs as a new column. The document text is shuffled at most once."""
    key_col = unique_column_name(docs_df, "key")
    runs_col = unique_column_name(docs_df, "runs")
    result_df = docs_df.withColumn(key_col, document_key())
    for name, runs_df in columns.items():
        joined_df = result_df.join(runs_df.toDF(key_col, runs_col), key_col, "left")
        result_df = joined_df.withColumn(
            name, coalesce(runs_col, array().cast(_SPANS_SCHEMA))
        ).drop(runs_col)
    return result_df.drop(key_col)


def _find_candidate_passages(
    texts: DataFrame, anchors_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Extract the passage of each suffix whose leading token occurs at more than one anchor."""
    shared_tokens_df = write_checkpoint(
        anchors_df.groupBy("token").count().filter("count > 1").select("token"),
        "tokens",
    )
    candidates_df = lookup(anchors_df, shared_tokens_df, ["token"], "left_semi")
    spans_df = candidates_df.groupBy("doc").agg(
        collect_list(struct("begin", "lead", "end")).alias("places")
    )
    spans_df = write_checkpoint(spans_df.join(keys_df, "doc"), "places")

    def extract_passage(span: Column) -> Column:
        return span.withField(
            "passage", _slice_bytes(col("bytes"), span["begin"], span["end"])
        ).dropFields("end")

    matched_docs_df = filter_probable_matches(texts, spans_df).join(
        disable_broadcast(spans_df), "key"
    )
    return write_checkpoint(
        matched_docs_df.select("doc", inline(transform("places", extract_passage))),
        "suffixes",
    )


def _find_matching_spans(
    passages: DataFrame, sizes: _WindowSizes, bucket_rows: int
) -> Iterator[DataFrame]:
    """Yield matching spans from range-partitioned sort passes in alternating directions.

    A final pass partitions the remaining boundary passages by token. It runs once every token group is small, or
    once a pass in each direction no longer halves the largest group. By then each group holds only the distinct
    passages that match a partition boundary at both ends, regardless of how often they occur.
    """
    parallelism = passages.sparkSession.sparkContext.defaultParallelism
    suffix = expr("substring(passage, int(lead) + 1)")
    token_hash = xxhash64(substring(suffix, 1, sizes.token))
    count = passages.count()
    max_group_sizes = [count]
    while count:
        pass_index = len(max_group_sizes) - 1
        is_final_pass = (
            pass_index > 0
            and max_group_sizes[-1] <= _SMALL_GROUP_THRESHOLD
            or pass_index > 2
            and max_group_sizes[-1] > max_group_sizes[-3] / 2
        )
        num_buckets = max(parallelism, -(-count // bucket_rows))
        if is_final_pass:
            partitioned_df = passages.repartition(num_buckets, token_hash)
        else:
            salted_df = passages.withColumn("origin", spark_partition_id())
            partitioned_df = salted_df.repartitionByRange(
                num_buckets, suffix, "doc", "origin"
            ).drop("origin")
        search = partial(
            _search_bucket,
            sizes,
            backwards=pass_index % 2 == 1,
            has_boundaries=not is_final_pass,
        )
        results_df = write_checkpoint(
            map_partitions(partitioned_df, search, _SEARCH_RESULT_SCHEMA), "findings"
        )
        yield results_df.filter("end IS NOT NULL").select("doc", "begin", "end")
        if is_final_pass:
            return
        passages = results_df.filter("lead IS NOT NULL").drop("end")
        count, max_group_size = (
            passages.groupBy(token_hash)
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        max_group_sizes.append(max_group_size)


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into one sorted array per document."""
    doc_window = Window.partitionBy("doc").orderBy("begin", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "opens", coalesce(col("begin") > prev_max_end, lit(True))
    )
    numbered_df = flagged_df.withColumn("run", count_if("opens").over(doc_window))
    runs_df = numbered_df.groupBy("doc", "run").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end")
    )
    return runs_df.groupBy("doc").agg(
        sort_array(collect_list(struct("begin", "end"))).alias("runs")
    )


def _find_anchors(sizes: _WindowSizes, texts: pa.Array) -> pa.ListArray:
    data, offsets = flatten(texts)
    chunk_results = [
        _find_chunk_anchors(start, data, offsets, sizes)
        for start in range(0, max(1, len(data)), _WINDOWS_PER_BATCH)
    ]
    columns = {
        name: np.concatenate([result[name] for result in chunk_results])
        for name in chunk_results[0]
    }
    counts = np.bincount(columns.pop("text"), minlength=len(texts))
    return to_list_array(records(**columns), counts)


def _find_chunk_anchors(
    first: int, data: memoryview, offsets: np.ndarray, sizes: _WindowSizes
) -> dict[str, np.ndarray]:
    """Find the anchors and passage offsets for a bounded chunk of windows, starting at byte `first` of a batch.

    Periodic text would produce one passage per period. Consecutive identical passages are repeats of each other, so
    only the first is kept, with `repeats_until` set to the end of the last.
    """
    chunk = bytes(data[first : first + _WINDOWS_PER_BATCH + sizes.window - 1]).ljust(
        sizes.window
    )
    offsets = offsets - first
    token_hashes = _rolling_hashes(chunk, sizes)
    window_anchors = _sliding_argmin(token_hashes, sizes.longest_lead + 1)
    group_bounds = np.concatenate(
        [
            [0],
            np.flatnonzero(window_anchors[1:] != window_anchors[:-1]) + 1,
            [len(window_anchors)],
        ]
    )
    anchors = window_anchors[group_bounds[:-1]].astype(np.int64)
    text_ids = np.searchsorted(offsets[1:-1], anchors, side="right")
    begins = np.maximum(group_bounds[:-1], offsets[text_ids])
    ends = np.minimum(group_bounds[1:] - 1 + sizes.window, offsets[text_ids + 1])
    has_full_window = ends - begins >= sizes.window
    anchors = anchors[has_full_window]
    text_ids = text_ids[has_full_window]
    begins = begins[has_full_window]
    ends = ends[has_full_window]
    token_hashes = token_hashes[anchors]
    leads = anchors - begins

    candidates = np.flatnonzero(
        (token_hashes[1:] == token_hashes[:-1])
        & (leads[1:] == leads[:-1])
        & (text_ids[1:] == text_ids[:-1])
    )
    pairs = np.column_stack(
        [
            begins[candidates],
            ends[candidates],
            begins[candidates + 1],
            ends[candidates + 1],
        ]
    ).tolist()
    is_new = np.ones(len(anchors) + 1, bool)
    is_new[candidates + 1] = [
        chunk[begin:end] != chunk[next_begin:next_end]
        for begin, end, next_begin, next_end in pairs
    ]
    first_indices = np.flatnonzero(is_new[:-1])
    last_indices = np.flatnonzero(is_new[1:])
    text_starts = offsets[text_ids[first_indices]]
    return {
        "text": text_ids[first_indices],
        "token": token_hashes[first_indices].view(np.int64),
        "begin": begins[first_indices] - text_starts,
        "lead": leads[first_indices],
        "end": ends[first_indices] - text_starts,
        "repeats_until": ends[last_indices] - text_starts,
    }


@cache
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _rolling_hashes(chunk: bytes, sizes: _WindowSizes) -> np.ndarray:
    """Compute the polynomial rolling hash of the token at each offset using prefix sums."""
    num_powers = _WINDOWS_PER_BATCH + sizes.window
    prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
    np.cumsum(
        np.frombuffer(chunk, np.uint8)
        * _powers(_HASH_BASE, num_powers)[1 : len(chunk) + 1],
        out=prefix_sums[1:],
    )
    scaled_hashes = prefix_sums[sizes.token :] - prefix_sums[: -sizes.token]
    return (
        scaled_hashes
        * _powers(pow(_HASH_BASE, -1, 2**64), num_powers)[: len(scaled_hashes)]
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of `width` hashes, comparing the upper 32 bits."""
    minima = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while step := min(current_width, width - current_width):
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.astype(np.uint32)


def _search_bucket(
    sizes: _WindowSizes,
    batches: Iterator[pa.RecordBatch],
    *,
    backwards: bool,
    has_boundaries: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated span of each passage in a bucket, plus passage segments that could match in other buckets."""
    if not (batches := list(batches)):
        return
    bucket = pa.concat_batches([batch.drop_columns("passage") for batch in batches])
    encoded_passages = pc.dictionary_encode(
        pa.chunked_array([batch["passage"] for batch in batches])
    ).combine_chunks()
    batches.clear()
    passage_keys = (
        encoded_passages.indices.to_numpy().astype(np.int64) * sizes.window
        + bucket["lead"].to_numpy()
    )
    passage_keys, first_indices, inverse_indices, counts = np.unique(
        passage_keys, return_index=True, return_inverse=True, return_counts=True
    )
    data, offsets = flatten(encoded_passages.dictionary)
    dict_indices, leads = np.divmod(passage_keys, sizes.window)
    starts = offsets[dict_indices]
    lengths = np.diff(offsets)[dict_indices]
    suffixes = SortedStrings(data, starts + leads, lengths - leads)
    reversed_prefixes = SortedStrings(data[::-1], len(data) - starts - leads, leads)

    def locate_segments(
        row_indices: np.ndarray, begins: np.ndarray | int, ends: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Map passage segments in the given rows to their document IDs and document-relative start offsets."""
        segment_offsets = (
            lengths[inverse_indices[row_indices]] - ends if backwards else begins
        )
        return (
            bucket["doc"].take(row_indices),
            bucket["begin"].to_numpy()[row_indices] + segment_offsets,
        )

    begins, ends = _find_repeated_ranges(suffixes, reversed_prefixes, leads, sizes)
    begins, ends = (
        np.where(counts > 1, 0, begins)[inverse_indices],
        np.where(counts > 1, lengths, ends)[inverse_indices],
    )
    row_indices = np.flatnonzero(ends)
    doc_ids, doc_offsets = locate_segments(
        row_indices, begins[row_indices], ends[row_indices]
    )
    spans = pa.table(
        {
            "doc": doc_ids,
            "begin": doc_offsets,
            "end": doc_offsets + (ends - begins)[row_indices],
        }
    )
    yield from _to_result_batches(
        spans.group_by(spans.column_names, use_threads=False).aggregate([])
    )

    if has_boundaries:
        segment_lengths = leads + suffixes.match_with_ends().max(axis=0)
        maximal_indices = _find_maximal_passages(
            suffixes, reversed_prefixes, leads, segment_lengths >= sizes.window
        )
        doc_ids, doc_offsets = locate_segments(
            first_indices[maximal_indices], 0, segment_lengths[maximal_indices]
        )
        reversed_leads = (segment_lengths - leads - sizes.token)[maximal_indices]
        reversed_passages = [
            bytes(data[starts[idx] : starts[idx] + segment_lengths[idx]])[::-1]
            for idx in maximal_indices
        ]
        yield from _to_result_batches(
            pa.table(
                {
                    "doc": doc_ids,
                    "begin": doc_offsets,
                    "lead": reversed_leads,
                    "passage": reversed_passages,
                }
            )
        )


def _find_repeated_ranges(
    suffixes: SortedStrings,
    reversed_prefixes: SortedStrings,
    leads: np.ndarray,
    sizes: _WindowSizes,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte range of each passage covered by windows shared with another passage, or (0, 0) if none.

    Every window in a passage contains its anchor, so the shared windows form one contiguous range.
    """
    begins, ends = np.zeros((2, len(leads)), np.int64)
    min_leads = sizes.window - suffixes.longest_match()
    max_leads = reversed_prefixes.longest_match()
    candidates = np.flatnonzero(min_leads <= max_leads)
    min_leads = min_leads[candidates]
    max_leads = max_leads[candidates]
    for window_lead in range(sizes.longest_lead + 1) if len(candidates) else ():
        passage_indices = candidates[
            (min_leads <= window_lead) & (window_lead <= max_leads)
        ]
        window_keys = suffixes.classes(
            sizes.window - window_lead, passage_indices
        ) << 32 | reversed_prefixes.classes(window_lead, passage_indices)
        _, group_ids, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        repeated_indices = passage_indices[counts[group_ids] > 1]
        begins[repeated_indices] = leads[repeated_indices] - window_lead
        ends[repeated_indices] = np.maximum(
            ends[repeated_indices], begins[repeated_indices] + sizes.window
        )
    return begins, ends


def _find_maximal_passages(
    suffixes: SortedStrings,
    reversed_prefixes: SortedStrings,
    leads: np.ndarray,
    is_candidate: np.ndarray,
) -> np.ndarray:
    """Return the indices of candidates not contained in another, once truncated to their bucket boundary match.

    Contained passages have already matched the maximal ones, and anything that matches them in another bucket also
    matches the maximal ones. In `reversed_prefixes`, each prefix sorts just before its extensions, so a reverse scan
    can track the longest suffix match among those extensions with a stack.
    """
    boundary_matches = suffixes.match_with_ends().T.tolist()
    order = reversed_prefixes.order[is_candidate[reversed_prefixes.order]]
    lcp_with_next = np.minimum.reduceat(
        reversed_prefixes.shared, reversed_prefixes.ranks[order] + 1
    )
    maximal_indices, stack = [], []
    for idx, lcp in zip(
        order[::-1].tolist(), lcp_with_next[::-1].tolist(), strict=True
    ):
        longest_matches = [0, 0]
        while stack and stack[-1][0] >= lcp:
            longest_matches = list(map(max, longest_matches, stack.pop()[1]))
        side = int(boundary_matches[idx][1] > boundary_matches[idx][0])
        if lcp < leads[idx] or longest_matches[side] < boundary_matches[idx][side]:
            maximal_indices.append(idx)
        stack += [(lcp, longest_matches), (np.inf, boundary_matches[idx])]
    return np.array(maximal_indices)


def _to_result_batches(columns: pa.Table) -> list[pa.RecordBatch]:
    field_types = {
        "doc": pa.int64(),
        "begin": pa.int64(),
        "end": pa.int64(),
        "lead": pa.int64(),
        "passage": pa.binary(),
    }
    return pa.concat_tables(
        [pa.schema(field_types).empty_table(), columns], promote_options="default"
    ).to_batches()
