"""Topic delivery metrics: latency per pipeline stage and load per partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    try_subtract,
    unix_millis,
    when,
)

from tillwatch.functions.columns import all_not_null
from tillwatch.functions.times import SECOND_MS, parse_time
from tillwatch.operators.decoding import (
    published_aggregates,
    published_alerts,
    published_transactions,
)
from tillwatch.operators.joins import lookup
from tillwatch.operators.ordering import lower_median
from tillwatch.storage.scratch import materialize


def stage_latency_stats(
    messages: DataFrame, target_ms: int = 2 * SECOND_MS
) -> DataFrame:
    """Compute each stage's median and maximum publish latency, and count the messages published within `target_ms`.

    Latency is measured from the purchase for screening, from the second purchase for geo-hop alerts, and from the
    window end for everything else.
    """

    def compute_delays(
        df: DataFrame, stage: Column, event_ms: Column, published_ms: Column
    ) -> DataFrame:
        return df.select(
            stage.alias("stage"), try_subtract(published_ms, event_ms).alias("delay_ms")
        )

    enriched_ms = unix_millis(parse_time("enrichment.enriched_at"))
    alert_event_ms = coalesce("window_end", unix_millis(parse_time("second_time")))
    delays = (
        compute_delays(
            published_transactions(messages),
            lit("SCREENING"),
            col("event_time"),
            enriched_ms,
        )
        .union(
            compute_delays(
                published_alerts(messages),
                col("alert_type"),
                alert_event_ms,
                col("detected_at"),
            )
        )
        .union(
            compute_delays(
                published_aggregates(messages),
                lit("AGGREGATION"),
                col("window_end"),
                col("generated_at"),
            )
        )
    )
    delays = materialize(delays, "delays").filter(all_not_null("delay_ms"))
    stage_stats = delays.groupBy("stage").agg(
        count("*").alias("messages"),
        count_if(col("delay_ms") <= target_ms).alias("within_target"),
        F.max("delay_ms").alias("max_delay_ms"),
    )
    return stage_stats.join(
        lower_median(delays, ["stage"], "delay_ms", "median_delay_ms"), "stage"
    )


def partition_load_stats(messages: DataFrame) -> DataFrame:
    """Count each topic partition's messages, bytes, distinct keys and missing offsets, with its share of the topic.

    If `busiest_key_messages` accounts for most of a partition, adding partitions will not fix the skew.
    """
    partition_columns = ["topic", "partition_id"]
    key_stats = messages.groupBy(*partition_columns, "msg_key").agg(
        count("*").alias("rows"),
        F.sum(octet_length("payload")).alias("size"),
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
    )
    partition_stats = key_stats.groupBy(*partition_columns).agg(
        F.sum("rows").alias("messages"),
        F.sum("size").alias("payload_bytes"),
        count("msg_key").alias("keys"),
        F.max(when(all_not_null("msg_key"), col("rows"))).alias("busiest_key_messages"),
        (F.max("last") - F.min("first") + 1 - F.sum("rows")).alias("missing_offsets"),
    )
    partition_stats = materialize(partition_stats.fillna(0), "loads")
    topic_totals = partition_stats.groupBy("topic").agg(
        F.sum("messages").alias("in_topic")
    )
    share_pct = (col("messages") * 100.0 / col("in_topic")).alias("share_pct")
    return lookup(partition_stats, topic_totals, ["topic"], "inner").select(
        *partition_stats.columns, share_pct
    )
