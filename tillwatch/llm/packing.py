"""Packs documents into training windows, grouping them by topic.

Each window starts with a seed document and is filled with its top unused BM25 neighbours from the whole corpus. A
document that overflows is split and seeds the next window. Many such chains of windows are built together, so that
one pass over the index serves a batch of seeds. Texts, token ids and the index stay on the executors. The driver
plans the layout using only document sizes and search hits.
"""

from __future__ import annotations

import pickle
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)

from tillwatch.llm.arrays import (
    to_binary_array,
    byte_lengths,
    balanced_slices,
    to_list_array,
    narrowed,
    lengths_to_offsets,
    concat_ranges,
)
from tillwatch.llm.frames import (
    write_checkpoint,
    in_file_order,
    map_partitions,
    release_memory,
    release_session_memory,
    spool_output,
    sanitize_text,
)
from tillwatch.llm.retrieval import SHARD_WRITE_CONF, CorpusIndex, ShardIndex
from tillwatch.llm.vocabulary import load_vocabulary, read_tokenizer
from tillwatch.operators.sizing import spread
from tillwatch.session import temporary_settings

WINDOW = 2048

_PIECE_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "offset")
# These limits bound memory per pass. Seeds that do not fit, or need more hits, are deferred to the next pass.
_SEEDS_AT_ONCE = 2**12
_SEED_TOKENS_AT_ONCE = 2**24
_USUAL_HITS, _FURTHER_HITS = 2**18, 2**20
# Flush planned pieces to Spark when a pass ends with at least this many buffered.
_PIECES_PER_BATCH = 2**18
_SPARE_SEEDS = 128
_WINDOWS_PER_CHAIN = 12


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = WINDOW,
    end_id: int = 1,
    shard_bytes: int = 10 * 2**20,
    task_bytes: int = 2**28,
) -> DataFrame:
    """Return one row per document piece in a window. Every token of every input row is in exactly one piece.

    A document is its tokenized `text` followed by `end_id`, so an empty one still has a piece. Columns: `doc_id`,
    `start` (token offset in the document), `length`, `doc_tokens`, `sequence_id`, `offset` (contiguous from 0),
    `score` (BM25 against the seed that retrieved the document; null if none did) and `ids` (little-endian, 32 bits
    each). Other input columns are dropped. All windows but the last are full: tokens that overflow the end of a chain
    stay unassigned for another seed to retrieve. Score ties go to the document that was read first.

    The index is sharded by `shard_bytes` of text. Every seed queries all shards, so the cost is quadratic in corpus
    size. The upper 32 bits of `sequence_id` split the windows into even partitions, one per `task_bytes` of text.
    """
    if min(window, shard_bytes, task_bytes) < 1:
        raise ValueError("window, shard_bytes and task_bytes must be positive")
    texts = spread(docs.select("doc_id", sanitize_text().alias("text")))
    id_type = dict(texts.dtypes)["doc_id"]
    piece_fields = ", ".join(f"{name} long" for name in _PIECE_COLUMNS)
    schema = f"doc_id {id_type}, {piece_fields}, score double, ids binary"
    shard_schema = f"shard long, bytes long, words long, sizes array<long>, doc_id array<{id_type}>, ids binary, index binary"
    build_shards = spool_output(
        partial(_shards, read_tokenizer(tokenizer_path), end_id, shard_bytes)
    )
    # A task holds about one shard of text at a time. Batches exceed their limit by a row, so set it slightly lower.
    batch_conf = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(
            np.clip(shard_bytes * 31 // 32, 2**20, 2**26)
        )
    }
    with temporary_settings(docs.sparkSession, SHARD_WRITE_CONF | batch_conf):
        # Floating-point rounding of scores depends on which shards share a task, and therefore on file order.
        shards = in_file_order(
            write_checkpoint(
                map_partitions(texts, build_shards, shard_schema), "shards"
            )
        )

    shard_stats = (
        shards.select("shard", "bytes", "words", "sizes").toArrow().sort_by("shard")
    )
    if not len(shard_stats):
        return docs.sparkSession.createDataFrame([], schema)
    offsets = lengths_to_offsets(pc.list_value_length(shard_stats["sizes"]).to_numpy())
    shard_offsets = dict(
        zip(shard_stats["shard"].to_pylist(), offsets[:-1].tolist(), strict=True)
    )
    sizes = pc.list_flatten(shard_stats["sizes"]).to_numpy()
    planner = _PackingPlanner(sizes, window)
    index = CorpusIndex(
        shards, shard_offsets, pc.sum(shard_stats["words"]).as_py(), sizes
    )
    broadcast = docs.sparkSession.sparkContext.broadcast
    plan = [broadcast(batch) for batch in planner.fill(index)]
    sequence_ids = broadcast(
        planner.sequences(pc.sum(shard_stats["bytes"]).as_py() // task_bytes + 1)
    )
    release_session_memory(docs.sparkSession)
    split_documents = spool_output(
        partial(_split_documents, shard_offsets, plan, sequence_ids)
    )
    return map_partitions(
        shards.select("shard", "sizes", "doc_id", "ids"), split_documents, schema
    )


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return `ids` and `n_tokens` per `sequence_id`, padding `ids` to `window` unless the length is a power of two."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))["ids"]
    token_ids = aggregate(
        sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece)
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), token_ids.alias("ids")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(window - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    return sequences.withColumn("ids", concat("ids", padding))


@dataclass
class _WindowChain:
    """A chain of windows starting at window `first`. If its seed runs out of hits, the next query requests `depth`."""

    first: int
    window: int = 0
    offset: int = 0
    room: int = 0
    seed: int | None = None
    depth: int = 0


class _PackingPlanner:
    """Assigns each document's tokens to window positions, using the minimum number of windows."""

    def __init__(self, sizes: np.ndarray, window: int):
        self._sizes = sizes
        self._left = sizes.copy()
        self._window = window
        self._unopened = int(sizes.sum())
        self._dead_ends = 0
        self._line_of = array("q")
        self._pieces = array("I")
        self._scores = array("f")

    def fill(self, index: CorpusIndex) -> Iterator[tuple[np.ndarray, ...]]:
        """Assign all tokens to windows, yielding the pieces in batches without retaining them."""
        chains, max_chains = [], min(
            _SEEDS_AT_ONCE, self._unopened // (self._window * _WINDOWS_PER_CHAIN) + 1
        )
        while len(spare_seeds := np.flatnonzero(self._left)):
            if len(spare_seeds) > _SEEDS_AT_ONCE:
                n_seeds = (
                    _SPARE_SEEDS
                    + 4 * self._dead_ends
                    + (max_chains - len(chains) if self._unopened else 0)
                )
                spare_seeds = spare_seeds[: min(n_seeds, _SEEDS_AT_ONCE)]
            hits, self._dead_ends = self._ask(index, chains, spare_seeds), 0
            unused_seeds = (seed for seed in hits if self._left[seed])
            for chain in chains:
                self._extend(chain, hits, unused_seeds)
            while self._unopened and len(chains) < max_chains:
                chains.append(chain := _WindowChain(len(self._line_of)))
                self._open(chain)
                self._extend(chain, hits, unused_seeds)
            chains = [chain for chain in chains if chain.room]
            if len(self._scores) >= _PIECES_PER_BATCH or not self._left.any():
                yield self._hand_over()

    def sequences(self, n_partitions: int) -> np.ndarray:
        """Return the sequence id of each window."""
        chains = np.asarray(self._line_of)
        # Only the last window opened can be partial, so sort its chain last.
        order = np.lexsort((chains, chains == chains[-1]))
        partition_ids = np.arange(len(chains)) * n_partitions // len(chains)
        sequence_ids = np.empty(len(chains), np.int64)
        sequence_ids[order] = partition_ids << 32 | concat_ranges(
            0, np.bincount(partition_ids)
        )
        return sequence_ids

    def _hand_over(self) -> tuple[np.ndarray, ...]:
        """Flush buffered pieces as document, start, length, window, offset and score columns, sorted by document."""
        documents, *position_columns = np.asarray(self._pieces).reshape(-1, 5).T
        columns = documents, *map(narrowed, position_columns), np.asarray(self._scores)
        self._pieces, self._scores = array("I"), array("f")
        order = np.argsort(documents, kind="stable")
        return tuple(column[order] for column in columns)

    def _ask(
        self, index: CorpusIndex, chains: list[_WindowChain], spare_seeds: np.ndarray
    ) -> dict[int, tuple]:
        """Query pending seeds, then spare ones. Map each to its top unused documents, scores and an exhausted flag."""
        seed_depths = {
            chain.seed: chain.depth for chain in chains if chain.seed is not None
        } | dict.fromkeys(spare_seeds.tolist(), 0)
        seeds, depths = np.array(list(seed_depths.items())).T
        keep_mask = self._left > 0
        keep_mask[seeds] = True
        index.keep(keep_mask)
        within_budget = (
            lengths_to_offsets(self._sizes[seeds])[:-1] < _SEED_TOKENS_AT_ONCE
        )
        seeds = seeds[within_budget]
        depths = depths[within_budget]
        depths = np.minimum(depths, _FURTHER_HITS // max(1, np.count_nonzero(depths)))
        depths = np.maximum(depths, _USUAL_HITS // len(seeds) + 1)
        results = zip(
            seeds.tolist(),
            index.neighbours(seeds, depths, self._left > 0),
            depths,
            strict=True,
        )
        return {
            seed: (documents, scores, len(documents) < depth)
            for seed, (documents, scores), depth in results
        }

    def _extend(
        self, chain: _WindowChain, hits: dict[int, tuple], unused_seeds: Iterator[int]
    ) -> None:
        """Fill windows until the chain ends or another query is needed to find its seed's best unused neighbour."""
        while chain.room:
            if chain.seed is None and (seed := next(unused_seeds, None)) is not None:
                chain.seed = seed
                self._place(chain, seed, np.nan)
                continue
            if (seed := chain.seed) not in hits:
                return
            (documents, scores, is_exhausted), chain.depth = hits[seed], 0
            for rank in np.flatnonzero(self._left[documents]):
                self._place(chain, int(documents[rank]), scores[rank])
                if chain.seed != seed or not chain.room:
                    break
            else:
                if not is_exhausted:
                    chain.depth = 8 * len(documents)
                    return
                chain.seed = None
                self._dead_ends += 1

    def _place(self, chain: _WindowChain, document: int, score: float) -> None:
        while length := min(int(self._left[document]), chain.room):
            start = self._sizes[document] - self._left[document]
            self._pieces.extend((document, start, length, chain.window, chain.offset))
            self._scores.append(score)
            self._left[document] -= length
            chain.offset, chain.room = chain.offset + length, chain.room - length
            if not chain.room and self._unopened:
                chain.seed = document
                self._open(chain)

    def _open(self, chain: _WindowChain) -> None:
        chain.window, chain.offset, chain.room = (
            len(self._line_of),
            0,
            min(self._window, self._unopened),
        )
        self._line_of.append(chain.first)
        self._unopened -= chain.room


def _shards(
    tokenizer: bytes, end_id: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per shard of a partition, with its documents' token ids and search index."""
    shards = (
        batch[rows]
        for batch in batches
        for rows in balanced_slices(byte_lengths(batch["text"]), shard_bytes)
    )
    for shard_id, shard in enumerate(shards, TaskContext.get().partitionId() << 32):
        ids, counts = load_vocabulary(tokenizer).encode(shard["text"])
        ids = pickle.dumps(narrowed(np.insert(ids, np.cumsum(counts), end_id)))
        release_memory()
        index = ShardIndex(shard["text"])
        yield pa.record_batch(
            {
                "shard": [shard_id],
                "bytes": [int(byte_lengths(shard["text"]).sum()) + len(shard)],
                "words": [int(index.lengths.sum())],
                "sizes": to_list_array(counts.astype(np.int64) + 1, [len(shard)]),
                "doc_id": to_list_array(shard["doc_id"], [len(shard)]),
                "ids": [ids],
                "index": [pickle.dumps(index)],
            }
        )


def _gather_planned_pieces(
    plan: list[Broadcast], first: int, end: int
) -> list[np.ndarray]:
    """Gather piece columns for documents in `[first, end)` from all plan batches, sorted by document and start."""
    chunks = []
    for batch in plan:
        rows = slice(*np.searchsorted(batch.value[0], np.uint32([first, end])))
        chunks.append([column[rows] for column in batch.value])
    columns = list(map(np.concatenate, zip(*chunks, strict=True)))
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]


def _split_documents(
    firsts: dict[int, int],
    plan: list[Broadcast],
    sequence_of: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the documents of each shard into their planned pieces."""
    release_memory()
    for shard in (row for batch in batches for row in batch.to_struct_array()):
        shard_offset = firsts[shard["shard"].as_py()]
        sizes = shard["sizes"].values.to_numpy()
        *piece_columns, scores = _gather_planned_pieces(
            plan, shard_offset, shard_offset + len(sizes)
        )
        documents, starts, lengths, windows, offsets = (
            column.astype(np.int64) for column in piece_columns
        )
        documents = documents - shard_offset
        sequence_ids = sequence_of.value[windows]
        ids = pickle.loads(shard["ids"].as_buffer()).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"].values.take(documents),
                **dict(
                    zip(
                        _PIECE_COLUMNS,
                        (starts, lengths, sizes[documents], sequence_ids, offsets),
                        strict=True,
                    )
                ),
                "score": pa.array(scores.astype(np.float64), from_pandas=True),
                "ids": to_binary_array(ids, ids.itemsize * lengths_to_offsets(lengths)),
            }
        )
