"""Tests for late data, batch boundaries, state, failures and restarts. Messages are synthetic, some deliberately malformed."""

from __future__ import annotations

import json
import threading
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    CARD,
    MASKED_CARD,
    STOLEN_CARD,
    T0,
    make_arrow_table,
    block,
    make_timestamp,
    lookups,
    merchant,
    message,
    messages,
    to_payload,
    plain,
    transactions,
    txn,
)
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tillwatch.operators.aggregates import country_windows
from tillwatch.operators.enrichment import exclude_blocked
from tillwatch.operators.metrics import (
    HEALTH_RULES,
    find_firing_periods,
    gauges_per_minute,
    rates_per_minute,
)
from tillwatch.plans import estimates, learning, live, live_sql, services, services_sql
from tillwatch.rules import AmountAnomalyRule, GeoHopRule, VelocityRule
from tillwatch.schemas import (
    AGGREGATE_TOPIC,
    ALERT_TOPIC,
    BLOCKED_TOPIC,
    ENRICHED_TOPIC,
    TABLE_SCHEMAS,
    to_ddl,
)
from tillwatch.session import temporary_settings
from tillwatch.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from tillwatch.storage.files import HadoopFileSystem
from tillwatch.storage.table import BatchId
from tillwatch.streaming import counters as counting
from tillwatch.streaming.clock import ArrivalLog, PartitionClock, on_time_events
from tillwatch.streaming.counters import CardCounters
from tillwatch.streaming.dedup import unique_transactions
from tillwatch.streaming.detection import DetectionService, StreamingRule
from tillwatch.streaming.enrichment import EnrichmentService, open_dead_letter_log
from tillwatch.streaming.follow_up import spending_after_alerts
from tillwatch.streaming.health import HealthRecorder
from tillwatch.streaming.job import Stage, StreamJob
from tillwatch.streaming.partition_windows import PartitionWindows
from tillwatch.streaming.replay import Replay


class TransactionStream:
    """Test harness for feeding a transaction stream one batch at a time."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.sent = 0
        self.log = ArrivalLog(
            spark, f"{base_dir}/input", to_ddl(TABLE_SCHEMAS["card_transactions"])
        )

    def job(self, transform):
        """Build a job that applies `transform` to the stream and writes the output to `results`."""
        stage = Stage(
            "query", transform(self.log.stream()), f"{self.folder}/results", self.log
        )
        return StreamJob(f"{self.folder}/checkpoints", [[stage]])

    def through(self, rule, *rows):
        """Publish the rows, run the rule from its saved state and return the new `StreamingRule`."""
        self.send(*rows)
        streaming_rule = StreamingRule(self.log.stream(), rule, str(self.folder))
        StreamJob(f"{self.folder}/checkpoints", streaming_rule.tiers()).drain()
        return streaming_rule

    def send(self, *rows):
        self.sent += 1
        self.log.publish(transactions(self.spark, rows), BatchId("test", self.sent))

    def results(self):
        return self.spark.read.parquet(f"{self.folder}/results")

    def state_rows(self, operator_id=0, stage_name="query"):
        reader = self.spark.read.format("statestore")
        return reader.load(
            f"{self.folder}/checkpoints/{stage_name}", operatorId=operator_id
        ).count()


class FailOnceTopic(FolderTopic):
    """A topic whose first publish writes the batch and then raises an error."""

    has_failed = False

    def publish(self, df, batch):
        super().publish(df, batch)
        if not self.has_failed:
            self.has_failed = True
            raise ConnectionError("made up for the test")


@pytest.fixture
def feed(spark, tmp_path):
    return TransactionStream(spark, tmp_path)


def test_finalized_window_is_emitted_and_its_state_evicted(feed):
    job = feed.job(lambda stream: VelocityRule().alerts(on_time_events(stream)))
    future_dated_txn = txn(
        10**9, card_number="fast clock", received_at=make_timestamp(60_000)
    )
    feed.send(*[txn(59_000)] * 6, future_dated_txn, txn(64_999, card_number=None))
    job.drain()
    assert feed.results().isEmpty()

    feed.send(
        txn(59_999, received_at=make_timestamp(64_999)),
        txn(59_999, received_at=make_timestamp(64_999.001)),
    )
    feed.send(txn(65_000, card_number=None))
    job.drain()
    assert_rows_equal(
        feed.results().select("card_number", "transaction_count"), [(MASKED_CARD, 7)]
    )
    assert feed.state_rows(0) + feed.state_rows(1) == 1


def test_deduplicates_across_restarts_and_evicts_expired_ids(feed):
    job = feed.job(unique_transactions)
    duplicate_txn = txn(0)
    for batch in (
        [duplicate_txn, duplicate_txn],
        [duplicate_txn, txn(0)],
        [txn(60_000)],
    ):
        feed.send(*batch)
        job.drain()
    assert feed.state_rows() == 1
    job.drain(final=True)
    assert feed.results().count() == 3


def test_geo_hop_alerts_are_independent_of_batch_boundaries(spark, awkward):
    blocklist_df = spark.read.parquet(f"{awkward}/card_blocklist.parquet")
    transactions_df = spark.read.parquet(f"{awkward}/card_transactions.parquet")
    replay = Replay(exclude_blocked(transactions_df, blocklist_df), 7)
    streaming_rule = StreamingRule(replay.stream(), GeoHopRule(), replay.folder)
    replay.play(streaming_rule.tiers())
    alerts_df = streaming_rule.alerts.read()
    id_columns = "first_transaction_id, second_transaction_id"
    reference_sql = f"SELECT {id_columns} FROM ({live_sql.STREAM_GEO_HOP_ALERTS})"
    assert_matches_sql(
        alerts_df.select(*id_columns.split(", ")), awkward, reference_sql
    )


def test_geo_hop_is_emitted_as_soon_as_final_and_card_state_expires(feed):
    rule = GeoHopRule()
    heartbeat_fields = {"card_number": None}
    assert (
        feed.through(
            rule,
            txn(0),
            txn(500),
            txn(1000, country="JP"),
            txn(6000, **heartbeat_fields),
        )
        .alerts.read()
        .isEmpty()
    )
    streaming_rule = feed.through(rule, txn(6001, **heartbeat_fields))
    assert_rows_equal(streaming_rule.alerts.read().select("time_between_ms"), [(500,)])
    assert_rows_equal(streaming_rule.held().select("country"), [("JP",)])
    streaming_rule = feed.through(rule, txn(606_000, **heartbeat_fields))
    assert streaming_rule.alerts.read().count() == 1 and streaming_rule.held().isEmpty()


def test_anomaly_is_emitted_per_closed_window_and_stored_once_in_state(feed):
    rule = AmountAnomalyRule()
    streaming_rule = feed.through(
        rule,
        txn(0),
        txn(1),
        txn(2),
        txn(3, amount=9000.0),
        txn(605_000, card_number=None),
    )
    assert_rows_equal(
        streaming_rule.alerts.read().select("window_end"),
        [(T0 + 300_000,), (T0 + 600_000,)],
    )
    assert_rows_equal(
        streaming_rule.held().select("amount", "merged_events"),
        [(30.0, 3), (9000.0, None)],
    )
    streaming_rule = feed.through(rule, txn(3_605_000, card_number=None))
    assert_rows_equal(
        streaming_rule.alerts.read().select("rolling_average"), [(2257.5,)] * 12
    )
    assert streaming_rule.held().isEmpty()


def test_small_amounts_aggregated_in_state_do_not_trigger_anomaly(feed):
    rule = AmountAnomalyRule()
    feed.through(
        rule,
        *(txn(ms, amount=400.0) for ms in range(9)),
        txn(305_000, card_number=None),
    )
    assert feed.through(rule, txn(3_605_000, card_number=None)).alerts.read().isEmpty()


def test_country_windows_evict_state_on_close_and_count_dropped_rows(feed):
    job = feed.job(
        lambda stream: country_windows(
            on_time_events(stream).withColumnRenamed("risk_flag", "risk_level")
        )
    )
    feed.send(
        txn(0),
        txn(0, received_at=make_timestamp(5001)),
        txn(event_time=2**63 - 1),
        txn(305_000, card_number=None),
    )
    job.drain()
    feed.send(txn(1))
    job.drain()
    assert feed.results().count() == 1 and feed.state_rows(0) + feed.state_rows(1) == 0
    drop_reasons = ("late", "incomplete", "out_of_range", "overtaken")
    assert [
        job.status["query"].totals[name] for name in ("received", *drop_reasons)
    ] == [5, 1, 1, 1, 1]


def test_dropped_row_counts_resume_from_checkpoint(feed):
    for rows in (
        [txn(0), txn(0, received_at=make_timestamp(5001))],
        [txn(1, received_at=make_timestamp(9000))],
        [],
    ):
        job = feed.job(on_time_events)
        feed.send(*rows)
        job.drain()
    assert +job.status["query"].totals == {
        "read": 3,
        "received": 3,
        "late": 2,
        "written": 1,
    }


def test_spending_after_alerts_evicts_state_after_emitting(feed):
    job = feed.job(lambda stream: spending_after_alerts(on_time_events(stream)))
    feed.send(*[txn(0)] * 6, txn(60_000), txn(665_000, card_number=None))
    job.drain()
    assert_rows_equal(feed.results().select("later_transactions"), [(1,)])
    operators_df = feed.spark.read.format("state-metadata").load(
        f"{feed.folder}/checkpoints/query"
    )
    agg_operators = (
        operators_df.where("operatorName = 'stateStoreSave'")
        .select("operatorId")
        .collect()
    )
    assert [feed.state_rows(operator_id) for (operator_id,) in agg_operators] == [0] * 4


def test_topic_retention_deletes_only_batches_it_published(spark, tmp_path):
    FolderTopic(spark, str(tmp_path)).publish(
        messages(spark, [message("earlier run")]), BatchId("test", 0)
    )
    topic = FolderTopic(spark, str(tmp_path), retention=timedelta(0))
    for batch_number, payloads in enumerate(
        [["repeated"], ["expires"], ["latest"], []]
    ):
        topic.publish(
            messages(spark, map(message, payloads)), BatchId("test", batch_number)
        )
    assert_rows_equal(topic.read().select("payload"), [("earlier run",), ("latest",)])
    assert len(HadoopFileSystem(spark, topic.path).names_in(topic.path)) == 2


def test_backlog_is_processed_in_bounded_batches_in_arrival_order(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    batches = []
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        topic.publish(
            messages(spark, [message("", ms * 7 % 100) for ms in range(100)]),
            BatchId("test", 0),
        )
    stage = Stage(
        "limited",
        topic.stream(files=1),
        lambda df, _: batches.append(sorted(df.toPandas().received_at)),
    )
    StreamJob(f"{tmp_path}/checkpoints", [[stage]]).drain()
    arrival_times = [ts for batch in batches for ts in batch]
    assert (
        len(batches) == 4
        and len(arrival_times) == 100
        and arrival_times == sorted(arrival_times)
    )


def test_publishing_to_closed_log_raises_instead_of_dropping_rows(feed):
    feed.log.close()
    feed.log.close()
    with pytest.raises(RuntimeError, match="declared complete"):
        feed.send(txn())


def test_counters_expire_on_max_age_and_idle_timeout(feed):
    counters = CardCounters(feed.log.stream(), str(feed.folder))
    job = StreamJob(f"{feed.folder}/checkpoints", counters.tiers())
    feed.send(txn(0, transaction_id="b"))
    job.drain()
    feed.send(
        txn(0, transaction_id="a"),
        txn(119_999),
        txn(200_000),
        txn(299_999),
        txn(300_000, transaction_id="c"),
    )
    job.drain()
    feed.send(txn(420_000, transaction_id="d"), txn(600_000, card_number=None))
    job.drain()
    assert_rows_equal(
        counters.expired(),
        [
            ("a", MASKED_CARD, plain(0), plain(299_999), 5),
            ("c", MASKED_CARD, plain(300_000), plain(300_000), 1),
            ("d", MASKED_CARD, plain(420_000), plain(420_000), 1),
        ],
    )
    assert counters.live.held(counters.name).isEmpty()


def test_skewed_card_rows_reach_python_in_bounded_batches(spark, monkeypatch):
    original_counter_cutter = counting.counter_cutter

    def make_validating_cutter(lifetime):
        split_counters = original_counter_cutter(lifetime)

        def validate_batch(batch):
            assert len(batch) <= 10_000 and set(batch["card_number"].to_pylist()) == {
                "pooled"
            }
            return batch

        return lambda batches: split_counters(map(validate_batch, batches))

    monkeypatch.setattr(counting, "counter_cutter", make_validating_cutter)
    card_expr = "IF(id % 3 = 0, 'pooled', string(id)) card_number"
    arrival_expr = "timestamp_seconds(id) received_at"
    replay = Replay(
        spark.range(150_000).selectExpr(
            "string(id) transaction_id", card_expr, arrival_expr
        )
    )
    counters = CardCounters(replay.stream(), replay.folder)
    replay.play(counters.tiers())
    assert_rows_equal(
        counters.expired().groupBy("transactions").count(), [(1, 100_000), (100, 500)]
    )


def test_enrichment_recovers_from_failure_and_applies_blocklist_updates(
    spark, tmp_path, retry_pauses, caplog
):
    raw = FolderTopic(spark, f"{tmp_path}/raw")
    enriched = FolderTopic(spark, f"{tmp_path}/enriched")
    blocked = FailOnceTopic(spark, f"{tmp_path}/blocked")
    dead_letters = open_dead_letter_log(spark, f"{tmp_path}/dead")
    blocklist = [block(STOLEN_CARD)]
    caplog.set_level("INFO", "tillwatch")
    for batch_number in range(2):
        service = EnrichmentService(
            raw.stream(),
            lambda: lookups(spark, blocklist),
            enriched,
            blocked,
            dead_letters,
        )
        records = [
            message(to_payload(txn(card_number=card)), msg_key=card)
            for card in (CARD, STOLEN_CARD)
        ]
        raw.publish(
            messages(spark, [*records, message("timed out")]),
            BatchId("test", batch_number),
        )
        StreamJob(f"{tmp_path}/checkpoints", service.tiers()).drain()
        blocklist.append(block(CARD, 2))
    assert retry_pauses == [15]
    assert_rows_equal(
        enriched.read().select("msg_key", "topic"), [(CARD, ENRICHED_TOPIC)]
    )
    assert_rows_equal(
        blocked.read().select("msg_key"), [(STOLEN_CARD,), (STOLEN_CARD,), (CARD,)]
    )
    assert_rows_equal(
        dead_letters.read().select("payload", "reason"),
        [("timed out", "NOT_AN_OBJECT")] * 2,
    )
    assert "processed 4, blocked 3, dead 2" in caplog.text
    assert CARD not in caplog.text


def test_detection_stores_batch_in_order_including_duplicate_and_malformed_messages(
    spark, tmp_path
):
    enriched, *outputs = (
        FolderTopic(spark, f"{tmp_path}/{name}")
        for name in ("enriched", "alerts", "aggregates")
    )
    records = [message(to_payload(txn(ms)), ms) for ms in range(20)]
    records += [
        records[-1],
        message(None, 20),
        message("", 21),
        message(to_payload(txn(22, card_number=None)), 22),
    ]
    pq.write_table(
        make_arrow_table("raw_messages", records), f"{enriched.path}/sent.parquet"
    )
    service = DetectionService(
        enriched.stream(),
        *outputs,
        str(tmp_path),
        [],
        PartitionClock([0, 1], max_lag_ms=None),
    )
    StreamJob(f"{tmp_path}/checkpoints", service.tiers(), retries=0).drain()
    (stored_batch,) = (
        pq.read_table(path).to_pydict()
        for path in tmp_path.glob("state/rows/*/*.parquet")
    )
    assert stored_batch["msg_offset"] == [record["msg_offset"] for record in records]
    assert stored_batch["skipped"] == [
        *[None] * 21,
        "undecodable",
        "undecodable",
        "incomplete",
    ]


def test_detection_recovers_from_failure_and_counts_skipped_messages(
    spark, tmp_path, retry_pauses
):
    enriched = FolderTopic(spark, f"{tmp_path}/enriched")
    alerts = FailOnceTopic(spark, f"{tmp_path}/alerts")
    aggregates = FolderTopic(spark, f"{tmp_path}/aggregates")
    service = DetectionService(
        enriched.stream(),
        alerts,
        aggregates,
        str(tmp_path),
        [VelocityRule(threshold=1)],
    )
    records = [message(to_payload(txn(ms)), ms) for ms in (0, 1, 70_000, 70_001)]
    records += [message("{", 2), message({}, 3), message(to_payload(txn(4)), 9000)]
    enriched.publish(messages(spark, records), BatchId("test", 0))
    StreamJob(f"{tmp_path}/checkpoints", service.tiers()).drain(final=True)
    assert retry_pauses == [15]
    skipped_counts = {"undecodable": 1, "incomplete": 1, "late": 1}
    assert service.live.counts == {
        "received": 7,
        **skipped_counts,
        "alerts": 2,
        "aggregates": 1,
    }
    alert_payloads = [json.loads(row.payload) for row in alerts.read().collect()]
    assert [set(alert) for alert in alert_payloads] == [
        {*VelocityRule.fields, "detected_at"}
    ] * 2
    (totals,) = (json.loads(row.payload) for row in aggregates.read().collect())
    assert totals["transaction_count"] == 4 and totals["generated_at"] > T0


def make_partition_message(partition, ms, **overrides):
    return (
        message(to_payload(txn(ms)), ms, ENRICHED_TOPIC, partition_id=partition)
        | overrides
    )


@pytest.mark.parametrize(
    ("clock", "counts"),
    [
        (PartitionClock(), {"alerts": 1}),
        (PartitionClock([0, 1], max_lag_ms=None), {"alerts": 1}),
        (PartitionClock([0, 1], max_lag_ms=500), {"overtaken": 8}),
    ],
)
def test_lagging_partition_holds_watermark_or_is_counted_as_dropped_across_restarts(
    spark, tmp_path, clock, counts
):
    enriched, *outputs = (
        FolderTopic(spark, f"{tmp_path}/{name}")
        for name in ("enriched", "alerts", "aggregates")
    )
    burst = [make_partition_message(1, 59_000) for _ in range(8)]
    for batch_number, records in enumerate(
        [
            [make_partition_message(0, 66_000)],
            [*burst, make_partition_message(1, 99_000)],
        ]
    ):
        enriched.publish(messages(spark, records), BatchId("test", batch_number))
        service = DetectionService(
            enriched.stream(), *outputs, str(tmp_path), [VelocityRule()], clock
        )
        StreamJob(f"{tmp_path}/checkpoints", service.tiers()).drain()
    assert +service.live.counts == {"received": 10, **counts}


def test_windows_wait_for_lagging_partition(spark, tmp_path):
    enriched = FolderTopic(spark, f"{tmp_path}/enriched")

    def make_delayed_message(partition, arrival_ms):
        return make_partition_message(
            partition, 59_999, received_at=make_timestamp(arrival_ms)
        )

    leading_batch = [
        make_partition_message(0, 65_000),
        make_delayed_message(0, 70_000),
        make_delayed_message(0, 70_000.001),
        message("{", 71_000),
    ]
    lagging_batch = [
        *(make_delayed_message(1, 65_000 + ms) for ms in range(5)),
        make_partition_message(1, 70_000),
    ]
    for batch_number, (records, expected_count) in enumerate(
        [(leading_batch, 0), (lagging_batch, 1), ([make_delayed_message(1, 80_000)], 2)]
    ):
        enriched.publish(messages(spark, records), BatchId("test", batch_number))
        windows = PartitionWindows(enriched.stream(), str(tmp_path), [0, 1])
        StreamJob(f"{tmp_path}/checkpoints", windows.tiers()).drain()
        assert windows.figures.read().count() == expected_count
    assert_rows_equal(windows.report(), [(T0, plain(70_000), 1, 6, 2, 5, 1)])
    assert (
        windows.live.held(windows.name).count() == 2
        and windows.live.counts["undecodable"] == 1
    )


def test_alerts_are_emitted_in_the_batch_that_finalizes_them(spark, awkward):
    latency_df = services.prompt_alert_release(spark, str(awkward))
    assert_matches_sql(
        latency_df.drop("batches_late", "publish_ms"),
        awkward,
        services_sql.ALERT_SETTLING_TIMES,
    )
    outcomes_df = latency_df.selectExpr(
        "settled_at IS NULL", "batches_late", "publish_ms > 0"
    ).distinct()
    assert_rows_equal(outcomes_df, [(False, 0, True), (True, None, None)])


def test_blocklist_lookup_latency_covers_every_message(spark, awkward):
    batches = services.lookup_latency(spark, str(awkward)).collect()
    assert len(batches) > 1 and sum(batch.messages for batch in batches) == 500
    for batch in batches:
        assert batch.check_ms > 0 and batch.shared_ms == batch.check_ms / batch.messages
        assert (batch.meets_target, batch.shared_meets_target) == (
            batch.check_ms < 5,
            batch.shared_ms < 5,
        )


def append_table_file(data_dir, table_name, rows):
    """Append the rows to an input table in `data_dir` as a new Parquet file."""
    (data_dir / f"{table_name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        data_dir / f"{table_name}.parquet" / f"{uuid.uuid4().hex}.parquet",
    )


def test_resumed_lookups_apply_updates_without_changing_earlier_rows(spark, tmp_path):
    append_table_file(tmp_path, "merchant_registry", [merchant("shop", 1)])
    for blocklist_entries, ms in (([], 10), ([block(CARD, 7, ms=20)], 20)):
        append_table_file(tmp_path, "card_blocklist", blocklist_entries)
        append_table_file(tmp_path, "card_transactions", [txn(ms - 1), txn(ms)])
        enriched_df = live.stream_live_lookups(spark, str(tmp_path), f"{tmp_path}/work")
    assert_rows_equal(
        enriched_df.select("entry_id", "version_id"), [(None, 1)] * 3 + [(7, None)]
    )


def test_resumed_index_shipper_stores_overwrites_and_rejects_documents(spark, tmp_path):
    alert = {"alert_type": "GEO_HOPPING", "detected_at": 77, "card_number": CARD}
    first_run = [
        message(
            to_payload(txn(txn_timestamp="2025-03-01T23:30:00-02:00")),
            1,
            ENRICHED_TOPIC,
            msg_offset=1,
        ),
        message(
            to_payload(txn(txn_timestamp="noon", card_number=None)),
            2,
            BLOCKED_TOPIC,
            msg_offset=2,
        ),
        message(alert, 3, ALERT_TOPIC, msg_offset=3),
        message({"country": "US"}, 4, AGGREGATE_TOPIC, msg_offset=4),
    ]
    second_run = [
        message(alert | {"card_number": STOLEN_CARD}, 5, ALERT_TOPIC, msg_offset=5),
        message(alert | {"severity": 1}, 6, ALERT_TOPIC, msg_offset=6),
        message(alert | {"alert_type": None}, 7, ALERT_TOPIC, msg_offset=7),
        message(alert, 8, "elsewhere", msg_offset=8),
    ]
    for records in (first_run, second_run):
        append_table_file(tmp_path, "topic_messages", records)
        outcomes_df = services.index_shipper(spark, str(tmp_path), f"{tmp_path}/work")
    assert_rows_equal(
        outcomes_df.drop("topic", "partition_id"),
        [
            (
                1,
                "STORED",
                plain(25.5 * 3_600_000),
                "transactions-2025.03.02",
                None,
                "990000XXXXXX0001",
            ),
            (2, "STORED", plain(2), "transactions-blocked-2025.03.01", None, None),
            (
                3,
                "OVERWRITTEN",
                plain(3),
                "fraud-alerts",
                "77-GEO_HOPPING",
                "990000XXXXXX0001",
            ),
            (4, "STORED", plain(4), "transaction-aggregations-2025.03.01", None, None),
            (
                5,
                "STORED",
                plain(5),
                "fraud-alerts",
                "77-GEO_HOPPING",
                "990000XXXXXX9999",
            ),
            *((offset, "REJECTED", None, None, None, None) for offset in (6, 7, 8)),
        ],
    )


def test_resumed_heavy_hitters_do_not_double_count(spark, tmp_path):
    for _ in range(2):
        append_table_file(tmp_path, "card_transactions", [txn(card_number=None)] * 5)
        heavy_hitters_df = estimates.stream_heavy_hitters(
            spark, str(tmp_path), f"{tmp_path}/work"
        )
    assert_rows_equal(heavy_hitters_df, [("merchant", "shop", 10, 10)])


def test_resumed_scoring_reuses_trained_model(spark, tmp_path):
    append_table_file(tmp_path, "merchant_registry", [])
    append_table_file(tmp_path, "country_risk", [])
    for flag in ("NORMAL", "SUSPICIOUS_VELOCITY"):
        append_table_file(tmp_path, "card_transactions", [txn(risk_flag=flag)] * 9)
        append_table_file(tmp_path, "raw_messages", [message({"amount": 10})])
        scores_df = learning.stream_model_scoring(
            spark, str(tmp_path), f"{tmp_path}/work"
        )
    first_score, second_score = (row.fraud_probability for row in scores_df.collect())
    assert first_score == second_score


def test_job_fails_after_ten_retries_and_its_metrics_trigger_health_alerts(
    spark, feed, retry_pauses, monkeypatch
):
    def fail_batch(df, batch):
        raise ConnectionError("made up for the test")

    def fake_sleep(seconds):
        retry_pauses.append(seconds)
        if len(retry_pauses) % 5 == 1:
            recorder.record(job)

    feed.send(txn())
    job = StreamJob(
        f"{feed.folder}/checkpoints", [[Stage("doomed", feed.log.stream(), fail_batch)]]
    )
    recorder = HealthRecorder(spark, f"{feed.folder}/health")
    monkeypatch.setattr("tillwatch.streaming.job.sleep", fake_sleep)
    with pytest.raises(StreamingQueryException), recorder.recording(job):
        job.drain()
    assert retry_pauses == [15] * 10
    assert (job.status["doomed"].failures, job.status["doomed"].restarts) == (11, 10)
    firing_df = find_firing_periods(
        recorder.samples(), [replace(rule, hold=timedelta(0)) for rule in HEALTH_RULES]
    )
    assert {"checkpoints_failing", "job_down", "job_restarted", "service_down"} <= {
        row.rule for row in firing_df.collect()
    }


def test_running_job_records_health_metrics_and_drains_input_on_stop(spark, feed):
    stop_event = threading.Event()
    recorder = HealthRecorder(spark, f"{feed.folder}/health", every_seconds=0.2)
    job = feed.job(lambda stream: stream)
    original_conf = spark.conf.getAll
    feed.send(txn(0))
    with recorder.recording(job), ThreadPoolExecutor() as pool:
        future = pool.submit(job.run, stop_event)
        while not (job.status["query"].totals["read"] or future.done()):
            time.sleep(0.1)
        feed.send(txn(1))
        stop_event.set()
        future.result()
    assert feed.results().count() == 2
    assert not spark.streams.active
    assert spark.conf.getAll == original_conf
    gauges_df = gauges_per_minute(recorder.samples(), ["up", "job_restarts"])
    panels_df = gauges_df.groupBy("job", "metric").max("max_reading")
    assert_rows_equal(panels_df, [("query", "up", 1.0), ("query", "job_restarts", 0.0)])
    totals_df = rates_per_minute(recorder.samples()).groupBy("metric").max("total")
    assert_rows_equal(totals_df, [("records_in", 2.0), ("records_out", 2.0)])


def test_detection_records_all_metrics_required_by_health_rules_and_panels(
    spark, awkward
):
    metrics = {
        row.metric: row
        for row in services.job_health_readings(spark, str(awkward)).collect()
    }
    enriched_sql = f"FROM topic_messages WHERE topic = '{ENRICHED_TOPIC}'"
    expected_totals = [
        len(run_sql(awkward, query))
        for query in (enriched_sql, services_sql.FRAUD_DETECTION_JOB)
    ]
    assert [
        metrics.pop(name).total for name in ("records_in", "records_out")
    ] == expected_totals
    assert len(metrics) == 9 and all(
        row.total is None and row.min_reading >= 0 for row in metrics.values()
    )
    assert [
        metrics.pop(name).max_reading
        for name in ("up", "job_restarts", "failed_checkpoints")
    ] == [1, 0, 0]
    assert metrics.pop("cpu_load").max_reading <= 1 and all(
        row.max_reading > 0 for row in metrics.values()
    )
    assert (
        metrics["heap_used_bytes"].max_reading <= metrics["heap_max_bytes"].max_reading
    )


def test_kafka_records_map_to_messages_and_back(spark):
    kafka_df = spark.createDataFrame(
        [(b"key", '{"city": "Å"}'.encode(), "topic", 2, 7, make_timestamp(5))],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    assert_rows_equal(
        from_kafka(kafka_df), [("topic", 2, 7, "key", '{"city": "Å"}', plain(5))]
    )
    assert_rows_equal(to_kafka(from_kafka(kafka_df)), [("key", '{"city": "Å"}')])
    assert open_topic(spark, "kafka://a:9092,b:9092/topic") == KafkaTopic(
        spark, "a:9092,b:9092", "topic"
    )
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(spark, "kafka://a:9092")
