"""Merge each card's overlapping alerts into incidents and build their transaction timelines."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from tillwatch.functions.cards import mask_4_4
from tillwatch.functions.columns import all_not_null
from tillwatch.operators.ordering import OrderedGroups, as_of_join
from tillwatch.rules.base import Rule, severity
from tillwatch.storage.scratch import materialize

INCIDENT_COLUMNS = (
    "incident_id",
    "masked_card",
    "start_ms",
    "end_ms",
    "alerts",
    "severity",
)
_DETAIL_COLUMNS = ("event_time", "amount", "merchant_id", "country")


def incidents(events: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Merge each card's alert intervals that overlap, directly or transitively. Both bounds are inclusive."""
    alert_intervals = (
        rule.find(events).select(
            "card_number", "window_start", rule.last_ms().alias("end_ms"), "is_critical"
        )
        for rule in rules
    )
    agg_exprs = [
        F.max("end_ms").alias("end_ms"),
        F.max("is_critical").alias("is_critical"),
    ]
    intervals_by_start = (
        reduce(DataFrame.union, alert_intervals)
        .groupBy("card_number", "window_start")
        .agg(count("*").alias("n"), *agg_exprs)
    )
    ordered = OrderedGroups.of(intervals_by_start, ["card_number"], ["window_start"])
    incident_start = when(
        isnull("reached") | (col("reached") < col("window_start")), col("window_start")
    )
    sessionized = (
        ordered.with_running_max(include_own=False, reached="end_ms")
        .with_running_max(start_ms=incident_start)
        .rows()
    )
    merged = sessionized.groupBy("card_number", "start_ms").agg(
        F.sum("n").alias("alerts"), *agg_exprs
    )
    return merged.withColumn("severity", severity(col("is_critical"))).drop(
        "is_critical"
    )


def build_incident_timelines(
    intervals: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each incident's deduplicated transactions, with their `position` in it and a masked card number.

    `intervals` is the output of `incidents`. An incident's id is the id of its first transaction.
    """
    intervals = materialize(intervals, "incidents").withColumn("since", col("start_ms"))
    events = transactions.filter(all_not_null("card_number", "event_time")).select(
        "card_number", "transaction_id", *_DETAIL_COLUMNS
    )
    joined = as_of_join(
        events,
        intervals,
        "card_number",
        at="event_time",
        since="since",
        version="start_ms",
        name="incident",
    )
    incident_events = (
        joined.filter("event_time <= incident.end_ms")
        .select(*events.columns, "incident.*")
        .distinct()
    )
    ordered = OrderedGroups.of(
        incident_events, ["card_number", "start_ms"], ["event_time", "transaction_id"]
    )
    first_transaction_id = when(col("position") == 1, col("transaction_id"))
    numbered = (
        ordered.with_running_sum(position=lit(1))
        .with_running_max(incident_id=first_transaction_id)
        .rows()
    )
    masked = numbered.withColumn("masked_card", mask_4_4("card_number"))
    return masked.select(
        "transaction_id",
        "incident_id",
        "position",
        "masked_card",
        *_DETAIL_COLUMNS,
        *INCIDENT_COLUMNS[2:],
    )
