"""DuckDB reference SQL for the monitoring plans."""

from tillwatch.plans import shared_sql as sql

_READINGS = f"""(
    SELECT DISTINCT metric, job, host, task, {sql.to_utc("ts")} AS ts, reading FROM metric_samples WHERE NOT isnan(reading)
)"""

OPERATIONS_DASHBOARD = f"""
    SELECT replace(metric, 'job_uptime_ms', 'job_uptime_s') AS metric, job, host, task,
        date_trunc('minute', ts) AS minute_start, count(*) AS samples, arg_max(shown, ts) AS last_reading,
        min(shown) AS min_reading, max(shown) AS max_reading
    FROM (SELECT *, reading / if(metric = 'job_uptime_ms', 1000, 1) AS shown FROM {_READINGS})
    WHERE metric IN ('up', 'job_uptime_ms', 'job_restarts', 'checkpoint_duration_ms', 'checkpoint_size_bytes',
        'heap_used_bytes', 'heap_max_bytes', 'cpu_load')
    GROUP BY 1, 2, 3, 4, 5
"""

COUNTER_INCREASE = f"""
    SELECT metric, job, host, task, ts, len(span) AS samples,
        coalesce(list_sum([if(span[i + 1] < span[i], span[i + 1], span[i + 1] - span[i])
            FOR i IN range(1, len(span))]), 0)
            AS increase,
        len([i FOR i IN range(1, len(span)) IF span[i + 1] < span[i]]) AS resets
    FROM (
        SELECT *, list(reading) OVER (
            PARTITION BY metric, job, host, task ORDER BY epoch_us(ts) RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW
        ) AS span
        FROM {_READINGS} WHERE metric IN ('failed_checkpoints', 'job_restarts', 'records_in', 'records_out')
    )
"""

TASK_THROUGHPUT = f"""
    WITH steps AS (
        SELECT *, date_trunc('minute', ts) AS minute_start,
            lag(reading) OVER (PARTITION BY metric, job, host, task, minute_start ORDER BY ts) AS earlier
        FROM {_READINGS} WHERE metric IN ('records_in', 'records_out')
    ), rates AS (
        SELECT metric, minute_start, arg_max(reading, ts) AS latest,
            sum(if(reading < earlier, reading, reading - earlier))
                / nullif((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6, 0) AS rate
        FROM steps GROUP BY metric, job, host, task, minute_start
    )
    SELECT metric, minute_start, sum(rate) AS per_second, sum(latest) AS total, count(*) AS series
    FROM rates GROUP BY 1, 2
"""

HEALTH_ALERT_RULES = f"""
    WITH readings AS {_READINGS},
    tested AS (
        SELECT 'service_down' AS rule, 'critical' AS severity, 1 AS wait, job, host, task, ts, reading = 0 AS holds
        FROM readings WHERE metric = 'up'
        UNION ALL
        SELECT 'job_down', 'critical', 2, job, host, task, ts, reading = 0 FROM readings WHERE metric = 'job_uptime_ms'
        UNION ALL
        SELECT 'job_restarted', 'warning', 1, job, host, task, ts, reading > 0
        FROM readings WHERE metric = 'job_restarts'
        UNION ALL
        SELECT 'checkpoints_failing', 'warning', 5, job, host, task, ts, increase > 3
        FROM ({COUNTER_INCREASE}) WHERE metric = 'failed_checkpoints'
        UNION ALL
        SELECT 'high_heap', 'warning', 5, job, host, task, ts, used.reading / size.reading > 0.9
        FROM readings used JOIN readings size USING (job, host, task, ts)
        WHERE used.metric = 'heap_used_bytes' AND size.metric = 'heap_max_bytes' AND size.reading > 0
    ), numbered AS (
        SELECT *, sum((NOT holds)::INT) OVER (PARTITION BY rule, job, host, task ORDER BY ts) AS run FROM tested
    ), runs AS (
        SELECT *, min(ts) OVER (PARTITION BY rule, job, host, task, run) AS started_at FROM numbered WHERE holds
    )
    SELECT rule, job, host, task, started_at, severity,
        min(ts) FILTER (ts >= started_at + to_minutes(wait)) AS fired_at, max(ts) AS last_at
    FROM runs GROUP BY 1, 2, 3, 4, 5, 6 HAVING fired_at IS NOT NULL
"""

THROUGHPUT_COUNTERS = f"""
    WITH numbered AS (
        SELECT {sql.IS_BLOCKED} AS listed, epoch_us(received_at) AS micros,
            row_number() OVER (ORDER BY received_at, transaction_id) AS processed
        FROM card_transactions WHERE {sql.IS_BLOCKED} OR (card_number IS NOT NULL AND amount IS NOT NULL)
    )
    SELECT processed, (sum(listed::INT) OVER (ORDER BY processed))::BIGINT AS blocked,
        make_timestamp(micros) AS received_at,
        coalesce(processed / nullif((micros - min(micros) OVER ()) / 1e6, 0), 0) AS rate
    FROM numbered QUALIFY processed % 50 = 0
"""

STAGE_LATENCY = f"""
    SELECT stage, count(*) AS messages, count(*) FILTER (delay <= 2000) AS within_target, max(delay) AS max_delay_ms,
        quantile_disc(delay, 0.5) AS median_delay_ms
    FROM (
        SELECT 'SCREENING' AS stage, {sql.floor_to_step(1000, f"epoch_us({sql.parse_timestamp('enriched_at')})")} // 1000
            - event_time AS delay
        FROM {sql.PUBLISHED}
        UNION ALL
        SELECT alert_type, detected_at
            - coalesce(window_end, {sql.floor_to_step(1000, f"epoch_us({sql.parse_timestamp('second_time')})")} // 1000)
        FROM {sql.ALERTS}
        UNION ALL
        SELECT 'AGGREGATION', generated_at - window_end FROM {sql.AGGREGATES}
    ) WHERE delay IS NOT NULL GROUP BY 1
"""

PARTITION_BALANCE = """
    SELECT topic, partition_id, count(*) AS messages, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
        count(DISTINCT msg_key) AS keys, max(of_key) AS busiest_key_messages,
        max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share_pct
    FROM (
        SELECT *, count(msg_key) OVER (PARTITION BY topic, partition_id, msg_key) AS of_key
        FROM (FROM raw_messages UNION ALL BY NAME FROM topic_messages)
    ) GROUP BY 1, 2
"""
