"""Service health from scraped metric samples: dashboard panels, counter increases and alerting rules."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnan,
    lag,
    lit,
    max_by,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tillwatch.functions.times import minute_start, seconds_between
from tillwatch.operators.ordering import OrderedGroups
from tillwatch.operators.trailing import trailing_sums

LABELS = ("job", "host", "task")
SERIES_KEYS = ("metric", *LABELS)

PANEL_METRICS = (
    "up",
    "job_uptime_ms",
    "job_restarts",
    "checkpoint_duration_ms",
    "checkpoint_size_bytes",
    "heap_used_bytes",
    "heap_max_bytes",
    "cpu_load",
)
RECORD_COUNTERS = ("records_in", "records_out")
COUNTERS = ("failed_checkpoints", "job_restarts", *RECORD_COUNTERS)


def get_valid_readings(samples: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return deduplicated samples of `metrics`, excluding null and NaN readings."""
    is_valid = (
        col("metric").isin(*metrics) & col("reading").isNotNull() & ~isnan("reading")
    )
    return samples.filter(is_valid).select(*SERIES_KEYS, "ts", "reading").distinct()


def gauges_per_minute(
    samples: DataFrame, metrics: Sequence[str] = PANEL_METRICS
) -> DataFrame:
    """Return the last, minimum and maximum reading per series and minute. Uptime is converted to seconds."""
    is_uptime = col("metric") == "job_uptime_ms"
    scaled = get_valid_readings(samples, metrics).withColumns(
        {
            "metric": when(is_uptime, "job_uptime_s").otherwise(col("metric")),
            "reading": when(is_uptime, col("reading") / 1000).otherwise(col("reading")),
        }
    )
    return scaled.groupBy(*SERIES_KEYS, minute_start("ts").alias("minute_start")).agg(
        count("*").alias("samples"),
        max_by("reading", "ts").alias("last_reading"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
    )


def _counter_delta(previous: Column) -> Column:
    """Return a counter's increase since the `previous` reading, treating a decrease as a reset to 0."""
    return when(col("reading") < previous, col("reading")).otherwise(
        col("reading") - previous
    )


def counter_increase(
    samples: DataFrame,
    metrics: Sequence[str] = COUNTERS,
    lookback: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Compute the `samples` count, counter `increase` and `resets` over the `lookback` window ending at each sample."""
    lagged = (
        OrderedGroups.of(get_valid_readings(samples, metrics), SERIES_KEYS, ["ts"])
        .with_previous("reading")
        .rows()
    )
    previous = col("previous.reading")
    # Assign each delta to its earlier sample: it is in a window if and only if that sample is, and is not the last one.
    exploded = lagged.withColumn(
        "moment", explode(array_compact(array("previous.ts", "ts")))
    )
    is_delta = col("moment") < col("ts")
    values = {
        "steps": is_delta.cast("int"),
        "increase": when(is_delta, _counter_delta(previous)),
        "resets": (is_delta & (col("reading") < previous)).cast("int"),
    }
    with_micros = exploded.withColumn("micros", unix_micros("moment"))
    sums = trailing_sums(
        with_micros,
        SERIES_KEYS,
        "micros",
        lookback // timedelta(microseconds=1),
        values,
        include_own=False,
    )
    return sums.select(
        *SERIES_KEYS,
        timestamp_micros("micros").alias("ts"),
        (col("steps") + 1).alias("samples"),
        "increase",
        "resets",
    )


def rates_per_minute(
    samples: DataFrame, metrics: Sequence[str] = RECORD_COUNTERS
) -> DataFrame:
    """Return each counter's per-second rate and last reading for every minute, summed across its series."""
    group_keys = [*SERIES_KEYS, "minute_start"]
    previous = lag("reading").over(Window.partitionBy(*group_keys).orderBy("ts"))
    lagged = (
        get_valid_readings(samples, metrics)
        .withColumn("minute_start", minute_start("ts"))
        .withColumn("earlier", previous)
    )
    per_series = lagged.groupBy(*group_keys).agg(
        try_divide(
            F.sum(_counter_delta(col("earlier"))),
            seconds_between(F.min("ts"), F.max("ts")),
        ).alias("rate"),
        max_by("reading", "ts").alias("last_reading"),
    )
    return per_series.groupBy("metric", "minute_start").agg(
        F.sum("rate").alias("per_second"),
        F.sum("last_reading").alias("total"),
        count("*").alias("series"),
    )


def heap_share(samples: DataFrame) -> DataFrame:
    """Compute heap utilization as `share` wherever both the usage and a positive maximum were sampled."""
    heap_metrics = ["heap_used_bytes", "heap_max_bytes"]
    used, size = (
        F.max(when(col("metric") == metric, col("reading"))) for metric in heap_metrics
    )
    shares = (
        get_valid_readings(samples, heap_metrics)
        .groupBy(*LABELS, "ts")
        .agg(when(size > 0, used / size).alias("share"))
    )
    return shares.filter("share IS NOT NULL")


@dataclass(frozen=True)
class HealthRule:
    """An alerting rule that fires once the SQL `condition` has been continuously true for the `hold` duration.

    `signal` transforms the samples into the rows the condition is evaluated on, one per label set and `ts`.
    """

    name: str
    severity: str
    signal: Callable[[DataFrame], DataFrame]
    condition: str
    hold: timedelta


def _gauge_signal(metric: str) -> Callable[[DataFrame], DataFrame]:
    return lambda samples: get_valid_readings(samples, [metric])


def _increase_signal(metric: str) -> Callable[[DataFrame], DataFrame]:
    return lambda samples: counter_increase(samples, [metric])


HEALTH_RULES = (
    HealthRule(
        "service_down",
        "critical",
        _gauge_signal("up"),
        "reading = 0",
        timedelta(minutes=1),
    ),
    HealthRule(
        "job_down",
        "critical",
        _gauge_signal("job_uptime_ms"),
        "reading = 0",
        timedelta(minutes=2),
    ),
    HealthRule(
        "job_restarted",
        "warning",
        _gauge_signal("job_restarts"),
        "reading > 0",
        timedelta(minutes=1),
    ),
    HealthRule(
        "checkpoints_failing",
        "warning",
        _increase_signal("failed_checkpoints"),
        "increase > 3",
        timedelta(minutes=5),
    ),
    HealthRule("high_heap", "warning", heap_share, "share > 0.9", timedelta(minutes=5)),
)


def find_firing_periods(
    samples: DataFrame, rules: Iterable[HealthRule] = HEALTH_RULES
) -> DataFrame:
    """Return each run of consecutive samples in which a rule's condition was true long enough to fire."""

    def evaluate_rule(rule: HealthRule) -> DataFrame:
        return rule.signal(samples).select(
            lit(rule.name).alias("rule"),
            *LABELS,
            "ts",
            lit(rule.severity).alias("severity"),
            lit(rule.hold.total_seconds()).alias("hold_seconds"),
            expr(rule.condition).alias("holds"),
        )

    groups = OrderedGroups.of(
        reduce(DataFrame.unionByName, map(evaluate_rule, rules)),
        ["rule", *LABELS],
        ["ts"],
    )
    period_start = when(
        col("holds") & ~coalesce("previous.holds", lit(False)), col("ts")
    )
    active = (
        groups.with_previous("holds")
        .with_running_max(started_at=period_start)
        .rows()
        .filter("holds")
    )
    is_firing = seconds_between("started_at", "ts") >= col("hold_seconds")
    periods = active.groupBy("rule", *LABELS, "started_at", "severity").agg(
        F.min(when(is_firing, col("ts"))).alias("fired_at"),
        F.max("ts").alias("last_at"),
    )
    return periods.filter("fired_at IS NOT NULL")
