"""Detect transactions far above the card's mean amount in a one-hour sliding window."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.money import to_cents
from tillwatch.functions.times import HOUR_MS, MINUTE_MS, floor_to
from tillwatch.rules.base import MERGED_EVENTS_COLUMN, Rule, max_severity

_CANDIDATE_COLUMNS = (
    "card_number",
    "transaction_id",
    "amount",
    "merchant_name",
    "country",
)

# Each card's panes are partitioned into blocks of this many window lengths to bound the sort size per task.
_WINDOWS_PER_BLOCK = 48


@dataclass(frozen=True)
class AmountAnomalyRule(Rule):
    """Alerts on an amount above both `min_amount` and `factor` times its card's mean in a sliding window.

    The mean includes the amount being tested. A transaction raises one alert per window in which it is anomalous.
    """

    factor: float = 3.0
    critical_factor: float = 5.0
    min_amount: float = 500.0
    window_ms: int = HOUR_MS
    slide_ms: int = 5 * MINUTE_MS

    alert_type = "AMOUNT_ANOMALY"
    fields = (
        "alert_type",
        "severity",
        "card_number",
        "transaction_id",
        "transaction_amount",
        "rolling_average",
        "anomaly_factor",
        "threshold_factor",
        "merchant",
        "country",
        "window_start",
        "window_end",
        "transactions_in_window",
        "recommended_action",
    )

    def __post_init__(self) -> None:
        if self.slide_ms <= 0 or self.window_ms % self.slide_ms:
            raise ValueError("window_ms must be a multiple of slide_ms")

    @property
    def period_ms(self) -> int:
        return self.slide_ms

    def last_ms(self) -> Column:
        return col("window_end") - 1

    def still_needed(self, events: DataFrame, watermark_ms: int) -> DataFrame:
        """Return the state for open windows: events above `min_amount` as is, the rest aggregated by card and pane."""
        earliest_open_start = (
            watermark_ms - watermark_ms % self.slide_ms + self.slide_ms - self.window_ms
        )
        recent_events = events.filter(col("event_time") >= earliest_open_start)
        pane_groups = recent_events.filter(~self._is_large()).groupBy(
            "card_number", floor_to("event_time", self.slide_ms)
        )
        pane_totals = pane_groups.agg(F.sum("amount"), _event_count()).toDF(
            "card_number", "event_time", "amount", MERGED_EVENTS_COLUMN
        )
        return recent_events.filter(self._is_large()).unionByName(
            pane_totals, allowMissingColumns=True
        )

    def find(self, events: DataFrame) -> DataFrame:
        candidates = self._candidates(
            events
            if MERGED_EVENTS_COLUMN in events.columns
            else events.withColumn(MERGED_EVENTS_COLUMN, lit(None))
        )
        amount, mean = col("amount"), col("mean")
        return candidates.filter(self._stands_out(amount)).withColumns(
            {
                "window_end": col("window_start") + self.window_ms,
                "transaction_amount": amount,
                "rolling_average": to_cents(mean),
                "anomaly_factor": to_cents(try_divide(amount, mean)),
                "threshold_factor": lit(float(self.factor)),
                "merchant": col("merchant_name"),
                "is_critical": amount > mean * self.critical_factor,
                "must_block": lit(False),
            }
        )

    def _is_large(self) -> Column:
        return isnull(MERGED_EVENTS_COLUMN) & (col("amount") > self.min_amount)

    def _stands_out(self, amount: Column) -> Column:
        has_multiple_transactions = col("transactions_in_window") >= 2
        return (
            has_multiple_transactions
            & (amount > self.min_amount)
            & (amount > col("mean") * self.factor)
        )

    def _alerting(self, windows: DataFrame) -> DataFrame:
        """Add each window's `mean` and keep the windows whose maximum amount is anomalous."""
        mean = to_cents("spent") / col("transactions_in_window")
        return windows.withColumn("mean", mean).filter(self._stands_out(col("largest")))

    def _candidates(self, events: DataFrame) -> DataFrame:
        """Join transactions above `min_amount` to the windows in which they may be anomalous.

        Events are pre-aggregated by card and pane (one slide interval). Windows are built only around the few
        panes that contain a candidate, which avoids exploding every event into all of its windows.
        """
        events_with_pane = events.withColumn(
            "pane", floor_to("event_time", self.slide_ms)
        )
        pane_totals = events_with_pane.groupBy("card_number", "pane").agg(
            _event_count().alias("rows"),
            F.sum("amount").alias("spent"),
            F.max(when(self._is_large(), col("amount"))).alias("largest"),
        )
        anomalous_windows = self._alerting(self._windows_around(pane_totals))
        candidates = events_with_pane.filter(self._is_large()).select(
            *_CANDIDATE_COLUMNS, "pane"
        )
        # Each candidate matches only a few windows. Adaptive query execution splits skewed panes with many candidates.
        return candidates.join(anomalous_windows, ["card_number", "pane"])

    def _windows_around(self, pane_totals: DataFrame) -> DataFrame:
        """For each pane with an amount above `min_amount`, compute the totals of every window that contains it."""
        pane = col("pane")
        window_start = col("window_start")
        max_offset_ms = self.window_ms - self.slide_ms
        block_ms = self.window_ms * _WINDOWS_PER_BLOCK
        overlapping_blocks = array_distinct(
            array(
                floor_to(pane - max_offset_ms, block_ms),
                floor_to(pane + max_offset_ms, block_ms),
            )
        )
        range_window = (
            Window.partitionBy("card_number", "block")
            .orderBy("pane")
            .rangeBetween(-max_offset_ms, max_offset_ms)
        )
        window_panes = F.filter(
            "nearby",
            lambda x: x.pane.between(window_start, window_start + max_offset_ms),
        )
        return (
            pane_totals.withColumn("block", explode(overlapping_blocks))
            .withColumn(
                "nearby",
                collect_list(struct("pane", "rows", "spent")).over(range_window),
            )
            .filter(
                (col("block") == floor_to(pane, block_ms))
                & (col("largest") > self.min_amount)
            )
            .withColumn(
                "window_start",
                explode(sequence(pane - max_offset_ms, pane, lit(self.slide_ms))),
            )
            .select(
                "card_number",
                "pane",
                "largest",
                "window_start",
                _array_sum(window_panes["rows"], "bigint").alias(
                    "transactions_in_window"
                ),
                _array_sum(window_panes["spent"], "double").alias("spent"),
            )
        )


def _event_count() -> Column:
    return F.sum(coalesce(MERGED_EVENTS_COLUMN, lit(1)))


def _array_sum(values: Column, data_type: str) -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def deduplicate_by_transaction(alerts: DataFrame) -> DataFrame:
    """Deduplicate alerts from overlapping windows into one row per transaction."""
    return alerts.groupBy("transaction_id", "card_number", "transaction_amount").agg(
        count_distinct("window_start").cast("int").alias("windows"),
        F.min("window_start").alias("first_window_start"),
        F.max("window_start").alias("last_window_start"),
        F.max("anomaly_factor").alias("max_anomaly_factor"),
        max_severity().alias("severity"),
    )
