"""Reports for fraud investigations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import graphs, incidents, investigation
from tillwatch.rules import STANDARD_RULES, GeoHopRule, all_alerts
from tillwatch.sources.dataset import Dataset
from tillwatch.storage.scratch import save, create_scratch_path


def card_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per alerted card with its alert counts by type, total spend and home country."""
    data = Dataset(spark, data_dir)
    alerts = all_alerts(data.shared_events(), STANDARD_RULES)
    return investigation.build_case_files(
        alerts, data.transactions(), data.read("card_profiles")
    )


def incident_timelines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each card's overlapping alerts into incidents and list each incident's transactions in time order.

    Writes open cases to `output`/incidents and their transactions to `output`/transactions, with card numbers masked.
    """
    data = Dataset(spark, data_dir)
    output_dir = output or create_scratch_path(spark, "incidents")
    intervals = incidents.incidents(data.shared_events(), STANDARD_RULES)
    timelines = save(
        incidents.build_incident_timelines(intervals, data.transactions()),
        f"{output_dir}/transactions",
    )
    cases = timelines.filter("position = 1").selectExpr(
        *incidents.INCIDENT_COLUMNS, "'OPEN' AS status", "false AS investigated"
    )
    save(cases, f"{output_dir}/incidents")
    return timelines


def geo_hop_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize geo-hop frequency, median time gap and distance by country pair."""
    data = Dataset(spark, data_dir)
    return investigation.summarize_hop_corridors(
        GeoHopRule().detect(data.events()), data.read("country_coords")
    )


def common_compromise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely breach sources: merchants where multiple cards were used before being blocked."""
    data = Dataset(spark, data_dir)
    return investigation.find_compromise_points(data.transactions(), data.blocklist())


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of cards and merchants linked by repeated suspicious transactions."""
    return graphs.find_fraud_rings(Dataset(spark, data_dir).transactions())


def blocklist_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each card and merchant by propagating risk from blocked cards through shared merchants."""
    data = Dataset(spark, data_dir)
    return graphs.propagate_risk(data.transactions(), data.blocklist())
