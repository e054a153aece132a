"""End-to-end CLI tests that chain commands as an operator would. All messages are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq

from tests.awkward import write_tables
from tests.builders import (
    MASKED_CARD,
    STOLEN_CARD,
    make_arrow_table,
    block,
    message,
    to_payload,
    txn,
)
from tillwatch.cli import main
from tillwatch.plans import all_plans


def test_list_prints_every_plan_with_description(capsys):
    main(["list"])
    lines = [
        line.strip().partition(": ")
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _, description in lines if description] == list(all_plans())


def test_report_writes_all_rows(spark, data_root, tmp_path):
    main(
        [
            "report",
            "top_countries",
            "--data",
            str(data_root / "sf0.001"),
            "--output",
            f"{tmp_path}/out",
        ],
        spark,
    )
    assert sorted(pq.read_table(tmp_path / "out")["position"].to_pylist()) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_pipeline_runs_end_to_end_from_raw_messages_to_query(spark, tmp_path, capsys):
    purchases = [txn(0), txn(1), txn(2), txn(3, card_number=STOLEN_CARD)]
    purchases.append(txn(4, card_number="other", amount="9.50"))
    write_tables(
        tmp_path, {"raw_messages": [message(to_payload(row), 5) for row in purchases]}
    )
    pq.write_table(
        make_arrow_table("card_blocklist", [block(STOLEN_CARD)]),
        tmp_path / "writes.parquet",
    )

    def run_cli(command, *extra_args):
        main([*command.replace("@", f"{tmp_path}/").split(), *extra_args], spark)

    run_cli("load blocklist --writes @writes.parquet --table @blocklist")
    run_cli(
        "enrich --input @raw_messages.parquet --data @ --blocklist @blocklist --work @enrich --until caught-up"
        " --enriched @enriched --blocked @blocked --dead @dead"
    )
    run_cli(
        "recover --data @ --dead @dead --quarantine @quarantine --enriched @enriched --blocked @blocked"
    )
    run_cli(
        "detect --input @enriched --alerts @alerts --aggregates @totals --work @detect --until end"
        " --velocity-threshold 2"
    )
    run_cli(
        "index --input @enriched @blocked @alerts @totals --store @store --work @index --until caught-up"
    )
    run_cli(
        "archive --input @enriched --archive @archive --work @archiving --until caught-up"
    )
    counts = "(SELECT count(*) FROM transactions) AS seen, (SELECT count(*) FROM blocked_transactions) AS blocked"
    run_cli(
        "query --store @store --output @answer",
        f"SELECT card_number, transaction_count, {counts} FROM fraud_alerts",
    )
    assert pq.read_table(tmp_path / "answer").to_pylist() == [
        {"card_number": MASKED_CARD, "transaction_count": 3, "seen": 5, "blocked": 1}
    ]

    run_cli("overview --store @store --now 2025-03-01T12:30:00Z --output @panels")
    assert sorted(pq.read_table(tmp_path / "panels")["documents"].to_pylist()) == [
        4,
        5,
        5,
    ]

    run_cli("maintain --store @store --archive @archive --today 2025-04-01")
    unused = [
        line.removeprefix(f"{tmp_path}/").partition("/data/")[0]
        for line in capsys.readouterr().out.splitlines()
    ]
    assert unused == ["store/enriched", "store/blocked", "archive"]
