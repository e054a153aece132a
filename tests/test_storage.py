"""Tests for storage idempotency, failure recovery and retention. All payloads are synthetic."""

from __future__ import annotations

import json
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, sha2

from tests import builders
from tests.builders import (
    CARD,
    T0,
    block,
    make_df,
    make_timestamp,
    merchant,
    message,
    messages,
    to_payload,
    transactions,
    txn,
)
from tests.compare import assert_rows_equal, to_sorted_tuples
from tillwatch.operators.dashboards import stored_overview
from tillwatch.rules import GeoHopRule
from tillwatch.schemas import (
    AGGREGATE_TOPIC,
    ALERT_TOPIC,
    BLOCKED_TOPIC,
    ENRICHED_TOPIC,
)
from tillwatch.session import run_concurrently
from tillwatch.sources.topics import FolderTopic
from tillwatch.storage import lookups, scratch
from tillwatch.storage.documents import DocumentStore
from tillwatch.storage.files import HadoopFileSystem
from tillwatch.storage.profiles import CardProfiles
from tillwatch.storage.quarantine import Quarantine
from tillwatch.storage.table import BatchId, ClosedPartitionError, Table
from tillwatch.storage.upkeep import Lifecycle, MessageArchive

TODAY = date(2025, 4, 9)
DAY_MS = 86_400_000


def make_aged_df(spark, *rows):
    """Build a DataFrame from `(key, value, age in days)` tuples, dated relative to `TODAY`."""
    dated_rows = [(key, value, TODAY - timedelta(days=age)) for key, value, age in rows]
    return spark.createDataFrame(dated_rows, "key string, value int, day date")


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), ["day"])


@pytest.fixture
def interrupt(monkeypatch):
    """Fail the next commit whose path contains the given substring, just before it takes effect."""
    original_write_json = HadoopFileSystem.write_json

    def inject_failure(path_substring):
        def fail_once(fs, path, value):
            if path_substring not in path:
                return original_write_json(fs, path, value)
            monkeypatch.setattr(HadoopFileSystem, "write_json", original_write_json)
            raise InterruptedError

        monkeypatch.setattr(HadoopFileSystem, "write_json", fail_once)

    return inject_failure


def test_micro_batch_append_is_idempotent_across_restarts(spark, table):
    table.append(make_aged_df(spark, ("a", 1, 0)), BatchId("stream", 0))
    reopened = Table(spark, table.path, ["day"])
    reopened.append(make_aged_df(spark, ("a", 1, 0)), BatchId("stream", 0))
    reopened.append(make_aged_df(spark, ("b", 2, 0)), BatchId("another", 0))
    assert_rows_equal(table.read().select("key"), [("a",), ("b",)])


def test_commits_are_incremental_and_table_can_be_reopened(spark, table, monkeypatch):
    monkeypatch.setattr("tillwatch.storage.table._VERSIONS_PER_SUMMARY", 3)
    for age in range(4):
        table.append(make_aged_df(spark, ("a", age, age)))
    table.drop(table.partitions()[-1:])
    versions = [
        json.loads(path.read_text())
        for path in sorted(Path(table.path).glob("versions/*.json"))
    ]
    assert [len(version["folders"]) for version in versions] == [1, 1, 3, 1, 0]
    assert_rows_equal(
        Table(spark, table.path, ["day"]).read().select("value"), [(1,), (2,), (3,)]
    )


def test_append_rejects_schema_mismatch(spark, table):
    table.append(make_aged_df(spark, ("a", 1, 0)))
    with pytest.raises(TypeError, match="value:int"):
        table.append(make_aged_df(spark, ("a", 1, 0)).withColumn("value", lit("one")))


def test_partition_column_filter_prunes_partitions(spark, table, capsys):
    table.append(make_aged_df(spark, ("a", 1, 0), ("b", 2, 1)))
    table.read().filter(col("day") == TODAY).explain()
    assert "PartitionFilters: [isnotnull(day" in capsys.readouterr().out


def test_merge_is_idempotent_and_rewrites_only_affected_files(spark, table):
    table.append(make_aged_df(spark, ("other day", 1, 1), ("other write", 1, 0)))
    unaffected_files = set(table.read().inputFiles())
    table.append(make_aged_df(spark, ("a", 1, 0), ("b", 1, 0)))
    for _ in range(2):
        table.merge(make_aged_df(spark, ("a", 2, 0), ("c", 2, 0)), ["key"])
        assert_rows_equal(
            table.read().drop("day"),
            [("other day", 1), ("other write", 1), ("a", 2), ("b", 1), ("c", 2)],
        )
    assert unaffected_files < set(table.read().inputFiles())


def test_lifecycle_policy_compacts_closes_and_drops_partitions(spark, table):
    for value in range(3):
        table.append(
            make_aged_df(spark, *(("a", value, age) for age in (-1, 6, 7, 29, 30)))
        )
    retained_rows = to_sorted_tuples(
        table.read().filter(col("day") > TODAY - timedelta(days=30))
    )
    Lifecycle().apply(table, TODAY)
    assert_rows_equal(table.read(), retained_rows)
    assert [len(table.file_sizes(day)) for day in table.partitions()] == [1, 1, 3, 3]
    assert len(list(Path(table.path).rglob("*.parquet"))) == 8
    with pytest.raises(ClosedPartitionError):
        table.append(make_aged_df(spark, ("late", 0, 7)))

    files_before = table.read().inputFiles()
    Lifecycle().apply(table, TODAY)
    assert sorted(table.read().inputFiles()) == sorted(files_before)


def test_compaction_respects_max_file_size(spark, table):
    df = spark.range(20_000).select(
        sha2(col("id").cast("string"), 512).alias("key"), lit(TODAY).alias("day")
    )
    table.append(df)
    (partition,) = table.partitions()
    max_file_bytes = int(sum(table.file_sizes(partition)) / 2.5)
    table.compact([partition], max_file_bytes)
    assert len(table.file_sizes(partition)) == 3
    assert max(table.file_sizes(partition)) <= max_file_bytes
    assert_rows_equal(table.read(), df)


def test_interrupted_compaction_loses_no_data(spark, table, interrupt):
    for value in range(2):
        table.append(make_aged_df(spark, ("a", value, 10)))
    interrupt("versions")
    with pytest.raises(InterruptedError):
        table.compact(table.partitions(), 10**9)
    table.purge()
    assert_rows_equal(
        Table(spark, table.path, ["day"]).read().select("value"), [(0,), (1,)]
    )


def test_unreferenced_files_from_previous_run_are_listed_but_not_deleted(spark, table):
    table.append(make_aged_df(spark, ("old", 1, 40), ("new", 1, 0)))
    reopened = Table(spark, table.path, ["day"])
    Lifecycle().apply(reopened, TODAY)
    assert_rows_equal(reopened.read().select("key"), [("new",)])
    (unused_folder,) = reopened.unused_folders()
    assert unused_folder.endswith("day=2025-02-28") and Path(unused_folder).is_dir()


def test_retention_keeps_message_exactly_at_cutoff(spark, tmp_path):
    archive = MessageArchive(spark, str(tmp_path))
    records = [
        message("expired", 999.999),
        message("on the limit", 1000),
        message("no limit", -90 * DAY_MS, "other"),
    ]
    archive.append(messages(spark, [*records, message("long expired", -3 * DAY_MS)]))
    for _ in range(2):
        archive.expire(make_timestamp(DAY_MS + 1000))
        assert_rows_equal(
            archive.read().select("payload"), [("on the limit",), ("no limit",)]
        )


def test_upsert_handles_overlapping_out_of_order_and_interrupted_batches(
    spark, tmp_path, interrupt
):
    entries = [
        block("a", 1, reason="LOST"),
        block("a", 2, reason="THEFT"),
        block("a", 3),
        block("A", 4, reason="LOST"),
    ]
    blocklist = lookups.stored_blocklist(spark, str(tmp_path))
    blocklist.upsert(make_df(spark, "card_blocklist", entries[1:]))
    interrupt("current")
    with pytest.raises(InterruptedError):
        blocklist.upsert(make_df(spark, "card_blocklist", entries[:2]))
    columns = ("card_number", "entry_id", "reason", "writes")
    assert_rows_equal(
        blocklist.read().select(*columns), [("a", 3, None, 2), ("A", 4, "LOST", 1)]
    )
    lookups.stored_blocklist(spark, str(tmp_path)).upsert(
        make_df(spark, "card_blocklist", entries[:2])
    )
    assert_rows_equal(
        blocklist.read().select(*columns), [("a", 3, None, 3), ("A", 4, "LOST", 1)]
    )


def test_blocking_alerted_cards_is_idempotent(spark, tmp_path):
    blocklist = lookups.stored_blocklist(spark, str(tmp_path))
    blocklist.upsert(make_df(spark, "card_blocklist", [block("listed", reason="LOST")]))
    rows = [
        txn(card_number=card, country=country)
        for card in ("listed", "new")
        for country in ("US", "XR")
    ]
    alerts_df = GeoHopRule().detect(transactions(spark, rows))
    for _ in range(2):
        lookups.block_alerted_cards(blocklist, alerts_df)
        reasons_df = blocklist.read().select("card_number", "reason")
        assert_rows_equal(
            reasons_df, [("listed", "LOST"), ("new", "FRAUD_PATTERN_DETECTED")]
        )


def test_fraud_rate_refresh_is_idempotent_and_preserves_other_columns(spark, tmp_path):
    registry = lookups.stored_registry(spark, str(tmp_path))
    registry.upsert(
        make_df(
            spark,
            "merchant_registry",
            [merchant("shop", 1, fraud_rate=0.5, verified=True)],
        )
    )
    label_counts = [("shop", 20, 1), ("new", 20, 2), ("rare", 19, 9)]
    counts_df = spark.createDataFrame(
        label_counts, ["merchant_id", "labelled", "positives"]
    )
    for _ in range(2):
        lookups.refresh_fraud_rates(registry, counts_df)
        rates_df = registry.read().select("merchant_id", "fraud_rate", "verified")
        assert_rows_equal(rates_df, [("shop", 0.05, True), ("new", 0.1, None)])


def test_refreshed_fraud_rates_are_overwritten_only_by_newer_versions(spark, tmp_path):
    registry = lookups.stored_registry(spark, str(tmp_path))
    registry.upsert(
        make_df(spark, "merchant_registry", [merchant("shop", 2, fraud_rate=0.5)])
    )
    counts_df = spark.createDataFrame(
        [("shop", 20, 1)], ["merchant_id", "labelled", "positives"]
    )
    lookups.refresh_fraud_rates(registry, counts_df)
    for version, expected in ((2, (0.05, 1)), (1, (0.05, 2)), (3, (0.5, 3))):
        registry.upsert(
            make_df(
                spark, "merchant_registry", [merchant("shop", version, fraud_rate=0.5)]
            )
        )
        assert_rows_equal(registry.read().select("fraud_rate", "versions"), [expected])


def test_small_upsert_scans_only_affected_bucket(spark, tmp_path, monkeypatch):
    initial_df = make_df(
        spark, "card_blocklist", [block(str(i), i) for i in range(500)]
    )
    lookups.stored_blocklist(spark, str(tmp_path), buckets=20).upsert(initial_df)
    scanned_buckets = set()
    original_scan = Table._scan

    def spy_scan(table, folders):
        scanned_buckets.update(folder.rpartition("/")[2] for folder in folders)
        return original_scan(table, folders)

    monkeypatch.setattr(Table, "_scan", spy_scan)
    reopened = lookups.stored_blocklist(spark, str(tmp_path))
    reopened.upsert(make_df(spark, "card_blocklist", [block("7", 999)]))
    assert len(scanned_buckets) == 1
    assert_rows_equal(reopened.read().groupBy("writes").count(), [(1, 499), (2, 1)])
    assert len(scanned_buckets) == 20


def test_profiles_handle_out_of_order_duplicate_and_interrupted_loads(
    spark, tmp_path, interrupt
):
    daily_txns = [
        [txn(0, amount=2.0)] * 2,
        [txn(DAY_MS, amount=4.0, country="XR")],
        [txn(2 * DAY_MS, amount=9.0)],
    ]
    profiles = CardProfiles(spark, str(tmp_path))
    profiles.load_days(transactions(spark, daily_txns[2]))
    interrupt("versions")
    with pytest.raises(InterruptedError):
        profiles.load_days(transactions(spark, daily_txns[0]))
    for batch in (daily_txns[0] + daily_txns[2], daily_txns[1], daily_txns[1]):
        CardProfiles(spark, str(tmp_path)).load_days(transactions(spark, batch))
    profiles_df = profiles.read().drop("first_seen", "last_seen")
    assert_rows_equal(
        profiles_df, [(CARD, 3, 5.0, (26 / 3) ** 0.5, "US", "US", "INFERRED")]
    )


def test_interrupted_or_repeated_replay_publishes_dead_letters_exactly_once(
    spark, tmp_path, interrupt
):
    enriched = FolderTopic(spark, f"{tmp_path}/enriched")
    blocked = FolderTopic(spark, f"{tmp_path}/blocked")
    record = message(to_payload(txn(amount="12.50")), msg_offset=7)
    dead_letters_df = messages(spark, [record]).withColumn("reason", lit("BAD_AMOUNT"))
    quarantine = Quarantine(spark, f"{tmp_path}/quarantine")
    quarantine.add(dead_letters_df)
    interrupt("000000000003.json")
    with pytest.raises(InterruptedError):
        quarantine.replay(builders.lookups(spark), enriched, blocked)
    for _ in range(2):
        quarantine.add(dead_letters_df)
        quarantine.replay(builders.lookups(spark), enriched, blocked)
    (published,) = (json.loads(row.payload) for row in enriched.read().collect())
    assert published["amount"] == 12.5 and published["replayed_from"]["msg_offset"] == 7
    assert_rows_equal(
        quarantine.table.read().select("payload", "outcome"),
        [(record["payload"], "ENRICHED")],
    )


def test_masked_card_digits_do_not_leak_into_alert_tables(spark, tmp_path):
    def index_and_collect(card):
        store = DocumentStore(spark, f"{tmp_path}/{card}")
        alert = {"alert_type": "GEO_HOPPING", "detected_at": T0, "card_number": card}
        store.index(messages(spark, [message(alert, topic=ALERT_TOPIC, msg_offset=1)]))
        return [table.read().collect() for table in store.alerts.tables()]

    assert index_and_collect("9900001111110001") == index_and_collect(
        "9900002222220001"
    )


def test_table_and_quarantine_share_decoded_cache_and_keep_all_alerts_is_append_only(
    spark, tmp_path, monkeypatch
):
    store = DocumentStore(spark, str(tmp_path), keep_all_alerts=True)
    leaves_by_table = {}
    original_append = Table.append

    def spy_append(table, df, batch=None):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        leaves_by_table[Path(table.path).name] = [
            leaves.apply(i).nodeName() for i in range(leaves.size())
        ]
        return original_append(table, df, batch)

    monkeypatch.setattr(Table, "append", spy_append)
    records = [
        message({"alert_type": "GEO_HOPPING", "detected_at": T0}, topic=ALERT_TOPIC)
        for _ in range(2)
    ]
    for _ in range(2):
        store.index(messages(spark, records), BatchId("stream", 0))
    assert {
        name: nodes.count("InMemoryRelation") for name, nodes in leaves_by_table.items()
    } == {"current": 1, "quarantine": 1}
    assert_rows_equal(store.alerts.read().select("writes"), [(1,), (1,)])


def test_quarantine_is_written_after_topics_are_decoded(spark, tmp_path, monkeypatch):
    store = DocumentStore(spark, str(tmp_path))
    batch_id = BatchId("stream", 0)
    commit_flags = []
    original_append = store.quarantine.append

    def spy_append(*args):
        commit_flags.append(store.daily[ENRICHED_TOPIC].holds(batch_id))
        return original_append(*args)

    monkeypatch.setattr(store.quarantine, "append", spy_append)
    records = [
        message(payload, topic=ENRICHED_TOPIC)
        for payload in (to_payload(txn()), None, "")
    ]
    store.index(messages(spark, records * 2), batch_id)
    assert commit_flags == [True]
    assert store.daily[ENRICHED_TOPIC].read().count() == 2
    assert_rows_equal(
        store.quarantine.read().select("reason"), [("NOT_AN_OBJECT",)] * 4
    )


def test_overview_prunes_partitions_outside_its_date_range(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path))
    timestamps = ("2025-03-01T12:00:00Z", "2025-03-02T12:00:00Z")
    store.index(
        messages(
            spark,
            [
                message(to_payload(txn(txn_timestamp=ts)), topic=ENRICHED_TOPIC)
                for ts in timestamps
            ],
        )
    )
    for path in tmp_path.rglob("day=2025-03-01/*.parquet"):
        path.write_text("spoiled on purpose: reading this day would fail")
    panels_df = stored_overview(
        store.view("transactions-*"), now=make_timestamp(1.5 * DAY_MS)
    )
    assert_rows_equal(
        panels_df, [("volume", "2025-03-02 12:00", 1), ("country", "US", 1)]
    )


def test_document_store_indexes_idempotently_and_stores_no_unmasked_cards(
    spark, tmp_path
):
    purchase = to_payload(txn())
    alert = {"alert_type": "GEO_HOPPING", "detected_at": T0, "card_number": CARD}
    records = [
        message(purchase, topic=ENRICHED_TOPIC, msg_key=CARD),
        message(purchase, topic=BLOCKED_TOPIC, msg_key=CARD),
        message(alert, topic=ALERT_TOPIC),
        message({"country": "US"}, topic=AGGREGATE_TOPIC),
        message(
            purchase | {"amount": "n/a", "memo": CARD},
            topic=ENRICHED_TOPIC,
            msg_key=CARD,
        ),
        message(alert | {"detected_at": None}, topic=ALERT_TOPIC),
        message(purchase, topic="elsewhere"),
    ]
    for _ in range(2):
        store = DocumentStore(spark, str(tmp_path))
        store.index(messages(spark, records), BatchId("stream", 0))
    store.register_views()
    views = (
        "transactions",
        "blocked_transactions",
        "fraud_alerts",
        "transaction_aggregations",
    )
    assert [spark.table(view).count() for view in views] == [2, 1, 1, 1]
    assert [
        store.view(pattern).count()
        for pattern in ("*-2025.03.*", "transactions-2024*", "*")
    ] == [3, 0, 4]
    assert_rows_equal(
        store.quarantine.read().select("reason"),
        [("BAD_FIELD",), ("NO_DOCUMENT_ID",), ("UNKNOWN_TOPIC",)],
    )
    assert CARD not in repr([table.read().collect() for table in store.tables()])


def test_document_for_closed_partition_is_quarantined(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path))
    messages_df = messages(spark, [message(to_payload(txn()), topic=ENRICHED_TOPIC)])
    store.index(messages_df)
    store.maintain(Lifecycle(), date(2025, 3, 8))
    store.index(messages_df)
    assert store.view("transactions-*").count() == 1
    assert_rows_equal(store.quarantine.read().select("reason"), [("DAY_CLOSED",)])


def test_short_lived_scratch_deletes_files_from_worker_threads_on_exit(spark):
    unscoped_files = scratch.materialize(spark.range(1)).inputFiles()
    with scratch.short_lived_scratch():
        (scoped_files,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(1)).inputFiles()
        )
    assert [
        Path(files[0].removeprefix("file:")).exists()
        for files in (unscoped_files, scoped_files)
    ] == [True, False]


def test_scratch_path_uses_configured_shared_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "get", {scratch.SHARED_FOLDER_SETTING: str(tmp_path)}.get
    )
    assert scratch.create_scratch_path(spark, "test").startswith(f"{tmp_path}/")


def test_scratch_path_requires_shared_folder_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.create_scratch_path(spark, "test")
