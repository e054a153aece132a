"""Tests that card counters avoid redundant reads and merges without changing counts. Cards and IDs are synthetic."""

from __future__ import annotations

from random import Random
from unittest.mock import Mock

from tests.builders import CARD, MASKED_CARD, STOLEN_CARD, plain, transactions, txn
from tests.compare import assert_rows_equal
from tillwatch.schemas import TABLE_SCHEMAS, to_ddl
from tillwatch.storage.table import BatchId
from tillwatch.streaming.clock import ArrivalLog
from tillwatch.streaming.counters import CardCounters
from tillwatch.streaming.job import StreamJob


def make_card_counters(spark, work_dir, *batches):
    log = ArrivalLog(
        spark, f"{work_dir}/input", to_ddl(TABLE_SCHEMAS["card_transactions"])
    )
    for batch_number, rows in enumerate(batches):
        log.publish(
            transactions(spark, rows).coalesce(1), BatchId("test", batch_number)
        )
    return CardCounters(log.stream(files=1), str(work_dir))


def test_batch_metrics_need_no_extra_read_and_isolated_expired_slices_skip_merge(
    spark, tmp_path, monkeypatch
):
    isolated = [txn(i * 200_000) for i in range(10)]
    session = [txn(ms, card_number=STOLEN_CARD) for ms in (0, 100_000, 200_000)]
    counters = make_card_counters(
        spark, tmp_path, [*isolated, *session, txn(10**7, card_number=None)]
    )
    merged = set()
    original_merge = counters._counters
    read_spy = Mock(wraps=counters.live._read)

    def merge_spy(slices_df, *args):
        merged.update(row.card_number for row in slices_df.collect())
        return original_merge(slices_df, *args)

    monkeypatch.setattr(counters, "_counters", merge_spy)
    monkeypatch.setattr(counters.live, "_read", read_spy)
    StreamJob(f"{tmp_path}/checkpoints", counters.tiers(), retries=0).drain()
    assert counters.live.counts == {"received": 14, "incomplete": 1, "counters": 11}
    assert (merged, read_spy.call_count) == ({STOLEN_CARD}, 1)


def test_counters_match_row_by_row_reference_with_duplicates_and_null_cards(
    spark, tmp_path, no_broadcast
):
    rng, ms, events, sessions = Random(3), 0, [], []
    for i in range(300):
        ms += rng.choice(
            [0, 1, 30_000, 60_000, 90_000, 119_999, 119_999, 120_000, 400_000]
        )
        card = rng.choice([CARD] * 9 + [None])
        copies = rng.choice([1, 1, 2])
        txn_id = f"t{i:03d}"
        events += [txn(ms, card_number=card, transaction_id=txn_id)] * copies
        if card is None:
            continue
        if (
            not sessions
            or ms >= sessions[-1]["last"] + 120_000
            or ms >= sessions[-1]["first"] + 300_000
        ):
            sessions.append({"id": txn_id, "first": ms, "rows": 0})
        sessions[-1] |= {"last": ms, "rows": sessions[-1]["rows"] + copies}
    counters = make_card_counters(
        spark, tmp_path, [txn(0, card_number=None)], events[:200], events[200:]
    )
    StreamJob(f"{tmp_path}/checkpoints", counters.tiers(), retries=0).drain(final=True)
    expected = [
        (s["id"], MASKED_CARD, plain(s["first"]), plain(s["last"]), s["rows"])
        for s in sessions
    ]
    assert_rows_equal(counters.expired(), expected)
