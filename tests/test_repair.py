"""Compare dead-letter replay with a reference that repairs messages in plain Python and screens them in SQL."""

from __future__ import annotations

import json
import re
import shutil

import pytest

from tests.awkward import write_tables
from tests.compare import assert_rows_equal, run_sql
from tillwatch.plans import screening, screening_sql, services_sql
from tillwatch.plans import shared_sql as sql


def parse_json_object(payload: str | None) -> dict | None:
    try:
        value = json.loads(payload or "")
    except ValueError:
        return None
    value = value[0] if isinstance(value, list) and len(value) == 1 else value
    return value if isinstance(value, dict) else None


def reference_repair(
    fields: dict, message_key: str | None, epoch_ms: dict[str, int]
) -> str:
    if not isinstance(fields.get("card_number"), str) and message_key is not None:
        fields["card_number"] = message_key
    if isinstance(fields.get("amount"), str) and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?", fields["amount"]
    ):
        fields["amount"] = float(fields["amount"])
    if not isinstance(fields.get("timestamp"), str):
        fields.pop("timestamp", None)
    if (
        type(fields.get("event_time")) is not int
        and epoch_ms.get(fields.get("timestamp")) is not None
    ):
        fields["event_time"] = epoch_ms[fields["timestamp"]]
    return json.dumps(fields)


def index_by_partition_offset(table) -> dict[tuple, dict]:
    return {(row["partition_id"], row["msg_offset"]): row for row in table.to_pylist()}


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_dead_letter_replay_matches_reference_repair_and_screening(
    spark, data_root, awkward, tmp_path, tables
):
    data_dir = {"sample": data_root / "sf0.1", "awkward": awkward}[tables]
    dead_letters = index_by_partition_offset(
        run_sql(data_dir, screening_sql.DEAD_LETTER_QUEUE)
    )
    raw_messages = index_by_partition_offset(run_sql(data_dir, "FROM raw_messages"))
    timestamps_sql = "SELECT unnest(regexp_extract_all(payload, '\\d{4}-[-+:.0-9TZ]+')) AS text FROM raw_messages"
    timestamps = run_sql(
        data_dir,
        f"SELECT text, epoch_ms({sql.parse_timestamp('text')}) AS ms FROM ({timestamps_sql})",
    )
    epoch_ms = {row["text"]: row["ms"] for row in timestamps.to_pylist()}
    messages = [raw_messages[position] for position in dead_letters]
    for message in messages:
        if (fields := parse_json_object(message["payload"])) is not None:
            message["payload"] = reference_repair(fields, message["msg_key"], epoch_ms)
    write_tables(tmp_path, {"raw_messages": messages})
    for name in ("card_blocklist", "merchant_registry", "country_risk"):
        shutil.copyfile(data_dir / f"{name}.parquet", tmp_path / f"{name}.parquet")

    statements = (
        screening_sql.DEAD_LETTER_QUEUE,
        services_sql.ENRICHMENT_SERVICE,
        f"FROM {sql.RAW}",
    )
    unrecovered, routed, decoded = (
        index_by_partition_offset(run_sql(tmp_path, statement))
        for statement in statements
    )

    def get_expected_outcome(position: tuple) -> list:
        if position in unrecovered:
            return [unrecovered[position]["reason"], "DEAD", *[None] * 5]
        row = decoded[position] | routed[position]
        return [
            None,
            *map(
                row.get,
                (
                    "route",
                    "transaction_id",
                    "masked_card",
                    "risk_score",
                    "amount",
                    "event_time",
                ),
            ),
        ]

    assert 0 < len(unrecovered) < len(dead_letters)
    expected = [
        (*position, record["reason"], *get_expected_outcome(position))
        for position, record in dead_letters.items()
    ]
    assert_rows_equal(screening.dead_letter_replay(spark, str(data_dir)), expected)
