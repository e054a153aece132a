"""DuckDB reference SQL for the screening plans."""

from tillwatch.plans import shared_sql as sql

DECODE_TRANSACTIONS = f"""
    SELECT partition_id, msg_offset,
        * EXCLUDE (partition_id, msg_offset, topic, msg_key, payload, received_at, doc, valid)
    FROM {sql.RAW} WHERE valid
"""

DEAD_LETTER_QUEUE = f"""
    SELECT partition_id, msg_offset,
        if(reason IN ('NOT_AN_OBJECT', 'BAD_CARD', 'BAD_AMOUNT', 'BAD_TIMESTAMP'), 'enrichment', 'detection') AS stage,
        reason, {sql.to_utc("received_at")} AS received_at, strlen(payload) AS payload_bytes
    FROM (
        SELECT *, CASE
            WHEN doc IS NULL THEN 'NOT_AN_OBJECT'
            WHEN json_exists(doc, '$.card_number') AND card_number IS NULL THEN 'BAD_CARD'
            WHEN coalesce(card_number, '') IN (SELECT card_number FROM card_blocklist) THEN NULL
            WHEN json_exists(doc, '$.amount') AND amount IS NULL THEN 'BAD_AMOUNT'
            WHEN json_exists(doc, '$.timestamp') AND txn_timestamp IS NULL THEN 'BAD_TIMESTAMP'
            WHEN NOT valid THEN 'BAD_FIELD'
            WHEN card_number IS NULL THEN 'NO_CARD'
            WHEN country IS NULL THEN 'NO_COUNTRY'
            WHEN amount IS NULL THEN 'NO_AMOUNT'
            WHEN event_time IS NULL THEN 'NO_EVENT_TIME'
        END AS reason
        FROM {sql.RAW}
    ) WHERE reason IS NOT NULL
"""

RISK_SCORES = f"""
    SELECT transaction_id, merchant_part, unverified_part, country_part, amount_part, channel_part, night_part,
        risk_score, risk_level
    FROM {sql.SCORED}
"""

ENRICHED_TRANSACTIONS = f"""
    SELECT transaction_id, {sql.mask_4_4()} AS masked_card, amount, country, risk_score, risk_level, country_risk_tier,
        country_risk_multiplier, region,
        version_id IS NULL OR coalesce(verified, false) AS merchant_verified,
        if(version_id IS NULL, NULL, coalesce(fraud_rate, 0)) AS merchant_fraud_rate,
        if(version_id IS NULL, NULL, coalesce(registry_score, 0)) AS merchant_risk_score
    FROM {sql.PASSED}
"""

BLOCKED_TRANSACTIONS = f"""
    SELECT transaction_id, {sql.mask_4_4()} AS masked_card, amount, merchant_id, country, event_time,
        coalesce(reason, 'UNKNOWN') AS block_reason, coalesce(severity, 'HIGH') AS block_severity,
        'INSTANT_DECLINE' AS decision
    FROM card_transactions JOIN {sql.BLOCKLIST} USING (card_number)
"""

TRANSACTION_DECISIONS = (
    f"SELECT transaction_id, masked_card, risk, status FROM {sql.DECIDED}"
)

INTERNATIONAL_BY_HOME_COUNTRY = """
    SELECT transaction_id, coalesce(t.country, 'US') AS country, coalesce(p.home_country, 'US') AS home_country,
        p.card_number IS NOT NULL AS has_profile,
        coalesce(t.country, 'US') <> coalesce(p.home_country, 'US') AS is_international,
        coalesce(t.country, 'US') <> 'US' AS is_international_default
    FROM card_transactions t LEFT JOIN card_profiles p ON p.card_number = t.card_number
"""
