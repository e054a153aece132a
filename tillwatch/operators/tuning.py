"""Evaluate the rules and risk score against fraud labels, and compare alternative thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
)

from tillwatch.functions.columns import all_non_empty, all_not_null
from tillwatch.functions.money import total
from tillwatch.functions.risk import fraud_label, risk_points
from tillwatch.functions.times import MINUTE_MS, floor_to
from tillwatch.operators.enrichment import (
    RiskTables,
    with_merchant_at_arrival,
    with_risk,
    with_score,
)
from tillwatch.operators.joins import lookup
from tillwatch.operators.summaries import deduplicate_transactions
from tillwatch.operators.trailing import trailing_sums
from tillwatch.rules import AmountAnomalyRule, GeoHopRule, VelocityRule


def labelled(transactions: DataFrame) -> DataFrame:
    """Add the fraud `label` column and drop unlabelled transactions."""
    return transactions.withColumn("label", fraud_label()).filter(all_not_null("label"))


def backtest(
    events: DataFrame,
    tables: RiskTables,
    velocity: VelocityRule = VelocityRule(),
    geo_hop: GeoHopRule = GeoHopRule(),
    anomaly: AmountAnomalyRule = AmountAnomalyRule(),
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each rule, the HIGH risk level, and their union.

    Rules run on all events, including unlabelled ones. Each labelled transaction is then counted once.
    """
    velocity_windows = velocity.find(events).select(
        "card_number", "window_start", lit(True).alias(velocity.alert_type)
    )
    scored = with_risk(labelled(events), tables)
    windowed = scored.withColumn(
        "window_start", floor_to("event_time", velocity.window_ms)
    )
    flags = lookup(windowed, velocity_windows, ["card_number", "window_start"]).select(
        "transaction_id",
        "label",
        velocity.alert_type,
        (col("risk_level") == "HIGH").alias("HIGH_RISK"),
    )
    for rule in (geo_hop, anomaly):
        rule_flags = rule.find(events).select(
            "transaction_id", lit(True).alias(rule.alert_type)
        )
        flags = flags.unionByName(rule_flags, allowMissingColumns=True)

    rule_names = [
        velocity.alert_type,
        geo_hop.alert_type,
        anomaly.alert_type,
        "HIGH_RISK",
    ]
    predictions = (
        flags.groupBy("transaction_id")
        .agg(
            F.max("label").alias("label"),
            *((count_if(rule) > 0).alias(rule) for rule in rule_names),
        )
        .withColumn("ANY", greatest(*rule_names))
    )
    counts = predictions.agg(
        array(*map(_confusion_counts, [*rule_names, "ANY"])).alias("rules")
    ).select(inline("rules"))
    tp = col("true_positives")
    return counts.withColumns(
        {
            "precision": try_divide(tp, tp + col("false_positives")),
            "recall": try_divide(tp, tp + col("false_negatives")),
        }
    )


def _confusion_counts(rule: str) -> Column:
    is_flagged = col(rule)
    is_fraud = col("label") == 1
    return struct(
        lit(rule).alias("rule"),
        count_if(is_flagged & is_fraud).alias("true_positives"),
        count_if(is_flagged & ~is_fraud).alias("false_positives"),
        count_if(~is_flagged & is_fraud).alias("false_negatives"),
        count_if(~is_flagged & ~is_fraud).alias("true_negatives"),
    )


def sweep_velocity_thresholds(
    events: DataFrame,
    thresholds: Sequence[int] = range(2, 11),
    window_ms: int = MINUTE_MS,
) -> DataFrame:
    """For each threshold, count velocity alerts, alerted cards and the cards a rolling window would flag."""
    tumbling = events.groupBy("card_number", floor_to("event_time", window_ms)).agg(
        count("*").alias("on_the_clock")
    )
    rolling = trailing_sums(
        events, ["card_number"], "event_time", window_ms, {"rolling": lit(1)}
    )
    counts = tumbling.select("card_number", "on_the_clock").unionByName(
        rolling, allowMissingColumns=True
    )
    card_stats = (
        counts.filter(greatest("on_the_clock", "rolling") > min(thresholds))
        .groupBy("card_number")
        .agg(
            F.max("rolling").alias("peak"),
            *(
                count_if(col("on_the_clock") > threshold).alias(f"over_{threshold}")
                for threshold in thresholds
            ),
        )
    )

    def build_metrics(threshold: int) -> Column:
        return struct(
            lit(threshold).alias("threshold"),
            coalesce(F.sum(f"over_{threshold}"), lit(0)).alias("alerts"),
            count_if(col(f"over_{threshold}") > 0).alias("cards"),
            count_if(col("peak") > threshold).alias("rolling_cards"),
        )

    metrics = card_stats.agg(
        array(*map(build_metrics, thresholds)).alias("loads")
    ).select(inline("loads"))
    return metrics.withColumn("missed_cards", col("rolling_cards") - col("cards"))


def cutoff_curve(scored: DataFrame) -> DataFrame:
    """Compute precision, recall and false positive rate at each inclusive score cutoff, in ten-thousandths."""
    transactions = deduplicate_transactions(
        labelled(scored), "label", risk_points().cast("int").alias("cutoff")
    )
    per_score = transactions.groupBy("cutoff").agg(
        count("*").alias("rows"), F.sum("label").alias("frauds")
    )
    # Unpartitioned windows are safe here: one row per four-decimal score is at most ~10,000 rows for any input size.
    cumulative_window = Window.orderBy(desc("cutoff"))
    global_window = Window.partitionBy()
    flagged = F.sum("rows").over(cumulative_window)
    true_positives = F.sum("frauds").over(cumulative_window)
    total_rows = F.sum("rows").over(global_window)
    total_frauds = F.sum("frauds").over(global_window)
    return per_score.select(
        "cutoff",
        flagged.alias("flagged"),
        true_positives.alias("true_positives"),
        (true_positives / flagged).alias("precision"),
        try_divide(true_positives, total_frauds).alias("recall"),
        try_divide(flagged - true_positives, total_rows - total_frauds).alias(
            "false_positive_rate"
        ),
    )


def risk_level_transitions(transactions: DataFrame, tables: RiskTables) -> DataFrame:
    """Compare risk levels using the merchant registry as of each transaction's arrival and the current registry."""
    current = with_risk(transactions.filter(all_not_null("amount")), tables).drop(
        "merchant_record"
    )
    current = current.withColumnsRenamed(
        {"risk_score": "score_now", "risk_level": "level_now"}
    )
    comparison = with_score(with_merchant_at_arrival(current, tables.registry))
    return comparison.groupBy(col("risk_level").alias("level_then"), "level_now").agg(
        count("*").alias("transactions"),
        count_if(col("risk_score") != col("score_now")).alias("score_changed"),
        total().alias("total_amount"),
    )


def merchant_label_counts(transactions: DataFrame) -> DataFrame:
    """Count `labelled` transactions and fraud `positives` per merchant after deduplication."""
    deduped = deduplicate_transactions(
        labelled(transactions.filter(all_non_empty("merchant_id"))),
        "merchant_id",
        "label",
    )
    return deduped.groupBy("merchant_id").agg(
        count("*").alias("labelled"), F.sum("label").alias("positives")
    )
