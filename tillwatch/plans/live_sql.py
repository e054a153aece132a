"""DuckDB reference SQL for the final results of the streaming queries."""

from tillwatch.plans import shared_sql as sql

_ON_TIME_EVENTS = f"(FROM {sql.EVENTS} WHERE NOT {sql.IS_LATE})"
_MASKED_CARD = sql.mask_4_4("card")

STREAM_VELOCITY_ALERTS = f"""
    SELECT alert_type, severity, {_MASKED_CARD} AS card_number, window_start, window_end, transaction_count, total_amount,
        unique_merchants, recommended_action
    FROM {sql.bursts(_ON_TIME_EVENTS)}
"""

STREAM_GEO_HOP_ALERTS = f"""
    SELECT second_transaction_id, first_transaction_id, alert_type, severity, {_MASKED_CARD} AS card_number, first_country,
        second_country, time_between_ms, recommended_action
    FROM {sql.hops(_ON_TIME_EVENTS)}
"""

STREAM_AMOUNT_ANOMALY_ALERTS = f"""
    SELECT alert_type, severity, {_MASKED_CARD} AS card_number, transaction_id, transaction_amount, rolling_average,
        anomaly_factor, window_start, window_end, transactions_in_window
    FROM {sql.anomalies(_ON_TIME_EVENTS)}
"""

STREAM_COUNTRY_WINDOW_STATS = (
    f"FROM {sql.country_windows(sql.with_risk_score(_ON_TIME_EVENTS))}"
)

STREAM_POST_ALERT_SPEND = f"""
    SELECT {_MASKED_CARD} AS card_number, window_end, severity, count(e.amount) AS later_transactions,
        {sql.total("e.amount")} AS later_amount
    FROM {sql.bursts(_ON_TIME_EVENTS)} a LEFT JOIN {_ON_TIME_EVENTS} e
        ON e.card_number = a.card AND e.event_time >= a.window_end AND e.event_time < a.window_end + 600000
    GROUP BY card, window_end, severity
"""

STREAM_STATUS_COUNTS = f"""
    SELECT window_end,
        count(*) FILTER (topic = 'transactions.enriched' AND risk_level IS DISTINCT FROM 'HIGH') AS approved,
        count(*) FILTER (topic = 'transactions.enriched' AND risk_level = 'HIGH') AS suspicious,
        count(*) FILTER (topic = 'transactions.blocked') AS blocked, avg(block_check_latency_ms) AS avg_latency_ms
    FROM (
        SELECT *, date_trunc('minute', {sql.to_utc("received_at")}) + to_minutes(unnest([1, 2, 3, 4, 5])) AS window_end
        FROM {sql.PUBLISHED}
    ) GROUP BY 1
"""

STREAM_CARD_COUNTER = f"""
    WITH RECURSIVE uses AS (
        SELECT card_number, transaction_id, epoch_us(received_at) AS micros FROM card_transactions
        WHERE card_number IS NOT NULL
    ), moments AS (
        SELECT *, sum(wakes) OVER (PARTITION BY card_number ORDER BY micros) AS spell
        FROM (
            SELECT *, if(micros - lag(micros) OVER (PARTITION BY card_number ORDER BY micros) < 120000000, 0, 1)
                AS wakes
            FROM (SELECT DISTINCT card_number, micros FROM uses)
        )
    ), openings AS (
        SELECT card_number, spell, micros FROM moments WHERE wakes = 1
        UNION ALL
        SELECT m.card_number, m.spell, min(m.micros) FROM openings o JOIN moments m USING (card_number, spell)
        WHERE m.micros >= o.micros + 300000000 GROUP BY 1, 2
    )
    SELECT first(transaction_id ORDER BY u.micros, transaction_id) AS first_transaction_id,
        {sql.mask_4_4("o.card_number")} AS masked_card, make_timestamp(o.micros) AS started_at,
        make_timestamp(max(u.micros)) AS last_at, count(*) AS transactions
    FROM uses u ASOF JOIN openings o ON u.card_number = o.card_number AND u.micros >= o.micros
    GROUP BY o.card_number, o.micros
"""

STREAM_TRANSACTION_DEDUP = f"""
    SELECT DISTINCT transaction_id, {sql.mask_4_4()} AS masked_card, amount, merchant_id, event_time,
        {sql.to_utc("received_at")} AS received_at
    FROM card_transactions
"""

STREAM_ALERT_DEDUP = f"""
    SELECT partition_id, msg_offset, alert_type, severity, {sql.mask_6_4()} AS card_number, window_start, second_time,
        detected_at
    FROM {sql.ALERTS} a
    QUALIFY row_number() OVER (
        PARTITION BY alert_type, a.card_number, window_start, first_time, second_time, transaction_amount
        ORDER BY received_at, partition_id, msg_offset
    ) = 1
"""

STREAM_LIVE_LOOKUPS = """
    WITH seen AS (
        SELECT transaction_id,
            (SELECT max(entry_id) FROM card_blocklist b
             WHERE b.card_number = t.card_number AND blocked_at <= t.received_at) AS last_entry,
            (SELECT max(version_id) FROM merchant_registry m
             WHERE m.merchant_id = t.merchant_id AND m.merchant_id <> ''
                 AND updated_at <= t.received_at) AS last_version
        FROM card_transactions t WHERE card_number IS NOT NULL
    )
    SELECT transaction_id, entry_id IS NOT NULL AS blocked, entry_id,
        if(entry_id IS NULL, NULL, coalesce(reason, 'UNKNOWN')) AS block_reason, version_id,
        if(version_id IS NULL, NULL, coalesce(fraud_rate, 0)) AS merchant_fraud_rate
    FROM seen
    LEFT JOIN card_blocklist ON entry_id = last_entry
    LEFT JOIN merchant_registry ON version_id = if(last_entry IS NULL, last_version, NULL)
"""

STREAM_PARTITION_WATERMARKS = f"""
    WITH timed AS (
        SELECT *, {sql.floor_to_step(60000)} AS window_start, {sql.to_utc("received_at")} AS arrival
        FROM {sql.PUBLISHED} WHERE topic = 'transactions.enriched' AND event_time IS NOT NULL
    ),
    passes AS (
        SELECT w.window_start, partition_id, min(arrival) FILTER (event_time >= w.window_start + 65000) AS passed
        FROM (SELECT DISTINCT window_start FROM timed) w, timed GROUP BY 1, 2
    ),
    closings AS (
        SELECT window_start, min(passed) AS first_pass, if(count(passed) = count(*), max(passed), NULL) AS closed_at,
            if(count(passed) = count(*), first(partition_id ORDER BY passed DESC, partition_id), NULL) AS waited_for
        FROM passes GROUP BY 1
    ),
    judged AS (
        SELECT *, coalesce(arrival <= closed_at, true) AS kept,
            count(*) FILTER (kept AND {sql.IS_COMPLETE}) OVER (PARTITION BY window_start, card_number) AS uses
        FROM timed JOIN closings USING (window_start)
    )
    SELECT window_start, closed_at, waited_for, count(*) FILTER (kept) AS accepted,
        count(*) FILTER (NOT kept) AS dropped, count(*) FILTER (kept AND arrival > first_pass) AS rescued,
        count(DISTINCT card_number) FILTER (uses > 5) AS bursts
    FROM judged GROUP BY 1, 2, 3
"""
