"""DuckDB reference SQL for the service plans."""

from tillwatch.plans import shared_sql as sql

_RAW_SCORED = sql.with_risk_score(
    sql.RAW, country="if(json_exists(t.doc, '$.country'), t.country, 'US')"
)

_ROUTED = f"""(
    SELECT r.*, b.reason, b.severity,
        CASE WHEN doc IS NULL OR (json_exists(doc, '$.card_number') AND r.card_number IS NULL) THEN 'DEAD'
             WHEN b.entry_id IS NOT NULL THEN 'BLOCKED'
             WHEN json_exists(doc, '$.amount') AND amount IS NULL THEN 'DEAD'
             WHEN json_exists(doc, '$.timestamp') AND txn_timestamp IS NULL THEN 'DEAD'
             ELSE 'ENRICHED' END AS route
    FROM {_RAW_SCORED} r LEFT JOIN {sql.BLOCKLIST} b ON b.card_number = coalesce(r.card_number, '')
)"""

_LIVE_DETECTION_RESULTS = f"""
    SELECT alert_type AS kind, {sql.mask_4_4("card")} AS subject, window_start AS start_ms, window_end AS end_ms,
        transaction_count AS transactions, total_amount AS amount, severity, NULL::BIGINT AS high_risk_count
    FROM {sql.bursts("live")}
    UNION ALL
    SELECT alert_type, {sql.mask_4_4("card")}, window_start, window_end, 2, second_amount, severity, NULL
    FROM {sql.hops("live", ", partition_id, msg_offset")}
    UNION ALL
    SELECT alert_type, {sql.mask_4_4("card")}, window_start, window_end, transactions_in_window, transaction_amount,
        severity, NULL
    FROM {sql.anomalies("live")}
    UNION ALL
    SELECT aggregation_type, country, window_start, window_end, transaction_count, total_amount, NULL, high_risk_count
    FROM {sql.country_windows("live")}
"""

ENRICHMENT_SERVICE = f"""
    SELECT partition_id, msg_offset, route,
        if(route <> 'DEAD', transaction_id, NULL) AS transaction_id,
        if(route <> 'DEAD', coalesce({sql.mask_4_4()}, 'XXXX'), NULL) AS masked_card,
        if(route = 'BLOCKED', coalesce(reason, 'UNKNOWN'), NULL) AS block_reason,
        if(route = 'BLOCKED', coalesce(severity, 'HIGH'), NULL) AS block_severity,
        if(route = 'ENRICHED', risk_score, NULL) AS risk_score,
        if(route = 'ENRICHED', risk_level, NULL) AS risk_level,
        if(route = 'ENRICHED', country_risk_tier, NULL) AS country_risk_tier
    FROM {_ROUTED}
"""

FRAUD_DETECTION_JOB = f"""
    WITH live AS (FROM {sql.PUBLISHED} WHERE topic = 'transactions.enriched' AND {sql.IS_COMPLETE} AND NOT {sql.IS_LATE})
    {_LIVE_DETECTION_RESULTS}
"""

INDEX_SHIPPER = f"""
    SELECT topic, partition_id, msg_offset, coalesce(status, 'REJECTED') AS status, doc_time, index_name, document_id,
        card_number
    FROM topic_messages LEFT JOIN {sql.DOCUMENTS} USING (topic, partition_id, msg_offset)
"""

# Covers only the deterministic columns of `prompt_alert_release`; measured timings are excluded.
ALERT_SETTLING_TIMES = f"""
    WITH alerts AS (SELECT kind, subject, start_ms, end_ms FROM ({FRAUD_DETECTION_JOB}) WHERE severity IS NOT NULL),
    enriched AS (FROM topic_messages WHERE topic = 'transactions.enriched'),
    passes AS (
        SELECT end_ms, min({sql.to_utc("received_at")}) FILTER (epoch_us(received_at) > (end_ms + 5000) * 1000) AS passed
        FROM (SELECT DISTINCT end_ms FROM alerts), enriched GROUP BY end_ms, partition_id
    ),
    settled AS (SELECT end_ms, if(count(passed) = count(*), max(passed), NULL) AS settled_at FROM passes GROUP BY 1)
    SELECT alerts.*, settled_at, epoch_us(settled_at) // 1000 - end_ms AS wait_ms
    FROM alerts JOIN settled USING (end_ms)
"""

END_TO_END_RUN = f"""
    WITH routed AS {_ROUTED},
    live AS (FROM routed WHERE route = 'ENRICHED' AND valid AND {sql.IS_COMPLETE} AND NOT {sql.IS_LATE}),
    entries AS (
        SELECT lower(route) AS store, {sql.doc_time("txn_timestamp")}::DATE AS day, amount
        FROM routed WHERE route <> 'DEAD' AND valid
        UNION ALL
        SELECT 'rejected', {sql.to_utc("received_at")}::DATE, NULL FROM routed WHERE route = 'DEAD' OR NOT valid
        UNION ALL
        SELECT kind, make_timestamp(start_ms * 1000)::DATE, amount FROM ({_LIVE_DETECTION_RESULTS})
    )
    SELECT store, day, count(*) AS documents, {sql.total()} AS total_amount FROM entries GROUP BY 1, 2
"""
