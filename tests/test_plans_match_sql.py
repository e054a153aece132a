"""Compare every plan that has an exact result with its reference SQL statement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward import write_tables
from tests.compare import assert_matches_sql
from tillwatch.plans import AREAS, all_plans, get_sql_statements

STATEMENTS = {
    name: statement
    for area in AREAS
    for name, statement in get_sql_statements(area).items()
}


def check(spark, folder, name):
    assert_matches_sql(all_plans()[name](spark, str(folder)), folder, STATEMENTS[name])


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward):
    """Start the selected comparisons concurrently, ahead of their tests, as one small plan leaves most cores idle."""
    data_dirs = {"sample": data_root / "sf0.01", "awkward": awkward}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["tables"], case["name"]): pool.submit(
            check, spark.newSession(), data_dirs[case["tables"]], case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize(
    "name",
    [
        "enriched_transactions",
        "stream_country_window_stats",
        "stream_live_lookups",
        "atm_radius_search",
        "card_masks",
    ],
)
def test_plan_matches_sql_when_lookups_are_too_large_to_broadcast(
    spark, awkward, no_broadcast, name
):
    check(spark, awkward, name)


@pytest.mark.parametrize(
    "name",
    [
        *(
            "headline_totals",
            "index_document_counts",
            "rule_backtest",
            "velocity_threshold_sweep",
        ),
        *(
            "stream_velocity_alerts",
            "fraud_detection_job",
            "stream_partition_watermarks",
            "card_profile_refresh",
        ),
    ],
)
def test_plan_matches_sql_on_empty_tables(spark, tmp_path, name):
    check(spark, write_tables(tmp_path, {}), name)


def test_every_plan_without_reference_sql_is_covered_by_another_test():
    test_sources = "".join(
        path.read_text() for path in Path(__file__).parent.glob("test_*.py")
    )
    assert [
        name
        for name in all_plans().keys() - STATEMENTS.keys()
        if f".{name}" not in test_sources
    ] == []
