"""DuckDB reference queries for the plans that maintain stored tables."""

from tillwatch.plans import shared_sql as sql

BLOCKLIST_UPSERT = f"""
    SELECT card_number, entry_id, reason, {sql.to_utc("blocked_at")} AS blocked_at, reported_by, severity,
        count(*) OVER w AS writes
    FROM card_blocklist WINDOW w AS (PARTITION BY card_number) QUALIFY entry_id = max(entry_id) OVER w
"""

MERCHANT_REGISTRY_UPSERT = f"""
    SELECT merchant_id, version_id, merchant_name, risk_score, fraud_rate, verified,
        {sql.to_utc("updated_at")} AS updated_at, count(*) OVER w AS versions
    FROM merchant_registry WINDOW w AS (PARTITION BY merchant_id) QUALIFY version_id = max(version_id) OVER w
"""

AUTO_BLOCK_MERGE = f"""
    WITH blocks AS (
        SELECT card_number, 'EXISTING' AS origin, reason, severity, epoch_us(blocked_at) AS micros FROM {sql.BLOCKLIST}
        UNION ALL
        SELECT card, 'ADDED', 'FRAUD_PATTERN_DETECTED', 'HIGH', min(window_end) * 1000
        FROM (
            SELECT card, window_end FROM {sql.bursts(sql.EVENTS)} WHERE transaction_count > 10
            UNION ALL
            SELECT card, window_end FROM {sql.hops(sql.EVENTS)}
        ) GROUP BY card
    )
    SELECT b.card_number, origin, reason, severity, make_timestamp(micros) AS blocked_at,
        count(t.transaction_id) AS later_transactions, {sql.total()} AS later_amount
    FROM blocks b LEFT JOIN card_transactions t ON t.card_number = b.card_number AND t.event_time * 1000 > micros
    GROUP BY 1, 2, 3, 4, 5
"""

MERCHANT_FRAUD_RATE_REFRESH = f"""
    WITH counts AS (
        SELECT merchant_id, count({sql.FRAUD_LABEL}) AS labels, count(*) FILTER ({sql.FRAUD_LABEL} = 1) AS frauds
        FROM (SELECT DISTINCT * FROM card_transactions) WHERE merchant_id <> '' GROUP BY 1
    )
    SELECT merchant_id, coalesce(labels, 0) AS labelled, coalesce(frauds, 0) AS positives,
        r.fraud_rate AS old_fraud_rate, if(labels >= 20, frauds / labels, r.fraud_rate) AS fraud_rate,
        if(labels >= 20, if(version_id IS NULL, 'INSERTED', 'UPDATED'), 'KEPT') AS outcome
    FROM counts FULL JOIN {sql.REGISTRY} r USING (merchant_id) WHERE labels >= 20 OR version_id IS NOT NULL
"""

TRANSACTION_DOCUMENTS = f"""
    SELECT topic, partition_id, msg_offset, transaction_id, {sql.mask_6_4()} AS card_number, amount,
        risk_level, blocked,
        {sql.doc_time("txn_timestamp")} AS doc_time, hour(doc_time)::INT AS hour_of_day,
        if(longitude IS NULL, NULL, latitude::FLOAT) AS location_lat,
        if(latitude IS NULL, NULL, longitude::FLOAT) AS location_lon,
        coalesce(country <> 'US', false) AS is_international, {sql.AMOUNT_BUCKET} AS amount_bucket
    FROM {sql.PUBLISHED}
"""

ALERT_INDEX_UPSERT = f"""
    SELECT document_id, alert_type, detected_at, severity, recommended_action, {sql.mask_6_4()} AS card_number,
        'OPEN' AS alert_status, false AS investigated, count(*) OVER (PARTITION BY document_id) AS writes,
        count(DISTINCT {sql.mask_6_4("a.card_number")}) OVER (PARTITION BY document_id) AS cards
    FROM {sql.ALERTS} a QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY {sql.LATEST_FIRST}) = 1
"""

INDEX_DOCUMENT_COUNTS = f"""
    WITH sizes AS (
        SELECT index_name, count(*) AS size, min(doc_time) AS earliest, max(doc_time) AS latest
        FROM {sql.DOCUMENTS} WHERE status = 'STORED' GROUP BY 1
    )
    SELECT pattern, count(index_name) AS indices, coalesce(sum(size), 0)::BIGINT AS documents,
        min(earliest) AS first_time, max(latest) AS last_time,
        first(index_name ORDER BY size DESC, index_name) AS largest_index
    FROM (VALUES ('transactions-*'), ('transactions-blocked-*'), ('fraud-alerts*'), ('transaction-aggregations-*'))
        AS patterns (pattern)
    LEFT JOIN sizes ON index_name GLOB pattern GROUP BY 1
"""

LATE_ROWS_MERGE = f"""
    SELECT country, {sql.floor_to_step(300000)} AS window_start, count(*) AS transaction_count, {sql.total()} AS total_amount,
        count(DISTINCT card_number) AS unique_cards, count(*) FILTER ({sql.IS_LATE}) AS late_rows,
        CASE late_rows WHEN 0 THEN 'UNCHANGED' WHEN transaction_count THEN 'INSERTED' ELSE 'UPDATED' END AS outcome
    FROM {sql.EVENTS} GROUP BY 1, 2
"""

INDEX_LIFECYCLE = f"""
    SELECT day, (today - day)::INT AS age_days,
        CASE WHEN age_days >= 30 THEN 'DELETE' WHEN age_days >= 7 THEN 'WARM' ELSE 'HOT' END AS phase,
        count(*) AS rows_before, if(age_days >= 30, 0, count(*)) AS rows_after
    FROM (
        SELECT {sql.doc_time("txn_timestamp")}::DATE AS day, max({sql.to_utc("received_at")}::DATE) OVER () AS today
        FROM card_transactions
    ) GROUP BY day, today
"""

TOPIC_RETENTION = """
    WITH aged AS (
        SELECT *, max(epoch_us(received_at)) OVER () - epoch_us(received_at) AS age,
            CASE WHEN topic IN ('transactions.raw', 'transactions.enriched') THEN 1
                 WHEN topic IN ('transactions.blocked', 'transactions.aggregated') THEN 7
                 WHEN topic = 'transactions.alerts' THEN 30 END AS days_kept,
            coalesce(age <= days_kept * 86400000000, true) AS stays
        FROM (FROM raw_messages UNION ALL BY NAME FROM topic_messages)
    )
    SELECT topic, partition_id, count(*) FILTER (NOT stays) AS expired, count(*) FILTER (stays) AS kept,
        min(msg_offset) FILTER (stays) AS first_kept_offset, max(msg_offset) FILTER (stays) AS last_kept_offset,
        coalesce(sum(strlen(payload)) FILTER (stays), 0)::BIGINT AS kept_bytes
    FROM aged GROUP BY 1, 2
"""

CARD_PROFILE_REFRESH = f"""
    WITH bought AS (
        SELECT DISTINCT transaction_id, card_number, amount, country, {sql.to_utc("received_at")} AS seen
        FROM card_transactions WHERE card_number <> '' AND amount > 0
    ),
    spending AS (
        SELECT card_number, count(*) AS purchases, avg(amount) AS mean_amount,
            if(min(amount) = max(amount), 0, stddev_pop(amount)) AS stddev_amount,
            min(seen) AS first_seen, max(seen) AS last_seen
        FROM bought GROUP BY 1
    ),
    usual AS (
        SELECT card_number, country AS usual_country FROM bought WHERE country <> '' GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY card_number ORDER BY count(DISTINCT seen::DATE) DESC, country) = 1
    )
    SELECT card_number, coalesce(purchases, 0) AS purchases, mean_amount, stddev_amount, first_seen, last_seen,
        usual_country, coalesce(p.home_country, usual_country, 'US') AS home_country,
        CASE WHEN p.home_country IS NOT NULL THEN 'PROFILE' WHEN usual_country IS NOT NULL THEN 'INFERRED'
             ELSE 'DEFAULT' END AS home_source
    FROM spending LEFT JOIN usual USING (card_number) FULL JOIN card_profiles p USING (card_number)
"""
