"""DuckDB reference queries for the investigation plans."""

from tillwatch.plans import shared_sql as sql

CARD_CASE_FILES = f"""
    WITH alerts AS (
        SELECT card, alert_type, severity, window_end, NULL::VARCHAR AS blamed FROM {sql.bursts(sql.EVENTS)}
        UNION ALL
        SELECT card, alert_type, severity, window_end, NULL FROM {sql.hops(sql.EVENTS)}
        UNION ALL
        SELECT card, alert_type, severity, window_end, transaction_id FROM {sql.anomalies(sql.EVENTS)}
    )
    SELECT {sql.mask_4_4("card")} AS masked_card,
        (SELECT home_country FROM card_profiles WHERE card_number = card) AS home_country,
        count(*) FILTER (alert_type = 'VELOCITY_ATTACK') AS velocity_count,
        count(*) FILTER (alert_type = 'GEO_HOPPING') AS hop_count, count(DISTINCT blamed) AS anomaly_count,
        min(window_end) AS first_alert_ms, max(window_end) AS last_alert_ms, min(severity) AS severity,
        (SELECT count(*) FROM card_transactions WHERE card_number = card) AS transactions,
        (SELECT {sql.total()} FROM card_transactions WHERE card_number = card) AS total_amount
    FROM alerts GROUP BY card
"""

GEO_HOP_CORRIDORS = f"""
    SELECT first_country, second_country, count(*) AS alerts, count(DISTINCT card) AS cards,
        {sql.total("second_amount")} AS second_amount_total, quantile_disc(time_between_ms, 0.5) AS median_gap_ms,
        max({sql.haversine_km("a.lat", "a.lon", "b.lat", "b.lon")}) AS distance_km
    FROM {sql.hops(sql.EVENTS)}
    LEFT JOIN country_coords a ON a.country = first_country
    LEFT JOIN country_coords b ON b.country = second_country
    GROUP BY 1, 2
"""

COMMON_COMPROMISE_POINTS = """
    WITH visits AS (
        SELECT merchant_id, min(event_time) * 1000
            < (SELECT epoch_us(min(blocked_at)) FROM card_blocklist b WHERE b.card_number = t.card_number) AS tainted
        FROM card_transactions t WHERE event_time IS NOT NULL AND card_number <> '' AND merchant_id <> ''
        GROUP BY card_number, merchant_id
    )
    SELECT merchant_id, count(*) AS cards, count(*) FILTER (tainted) AS later_blocked,
        later_blocked / cards AS blocked_share,
        blocked_share / (SELECT count(*) FILTER (tainted) / count(*) FROM visits) AS lift
    FROM visits GROUP BY 1 HAVING later_blocked >= 2
"""

FRAUD_RINGS = """
    WITH RECURSIVE links AS (
        SELECT card_number, merchant_id FROM card_transactions
        WHERE starts_with(risk_flag, 'SUSPICIOUS') AND card_number <> '' AND merchant_id <> ''
        GROUP BY 1, 2 HAVING count(DISTINCT transaction_id) >= 2
    ), reach AS (
        SELECT merchant_id AS origin, merchant_id AS reached FROM links
        UNION
        SELECT origin, onward.merchant_id
        FROM reach JOIN links here ON here.merchant_id = reached JOIN links onward USING (card_number)
    ), named AS (
        SELECT card_number, merchant_id, (SELECT min(reached) FROM reach WHERE origin = merchant_id) AS ring_id
        FROM links
    )
    SELECT *, count(*) FILTER (kind = 'card') OVER (PARTITION BY ring_id) AS ring_cards,
        count(*) FILTER (kind = 'merchant') OVER (PARTITION BY ring_id) AS ring_merchants
    FROM (
        SELECT 'card' AS kind, card_number AS member, ring_id FROM named
        UNION
        SELECT 'merchant', merchant_id, ring_id FROM named
    )
"""

BLOCKLIST_RISK_SPREAD = f"""
    WITH RECURSIVE pairs AS (
        SELECT DISTINCT card_number, merchant_id FROM card_transactions WHERE card_number <> '' AND merchant_id <> ''
    ), edges AS (
        SELECT 'card' AS kind, card_number AS member, {sql.IS_BLOCKED} AS listed, merchant_id AS other FROM pairs
        UNION ALL
        SELECT 'merchant', merchant_id, false, card_number FROM pairs
    ), scores AS (
        SELECT 0 AS step, kind, member, count(*) AS neighbours, listed, listed::DOUBLE AS score
        FROM edges GROUP BY 2, 3, 5
        UNION ALL
        SELECT step + 1, e.kind, e.member, count(*), e.listed, 0.15 * e.listed::DOUBLE + 0.85 * avg(score)
        FROM edges e JOIN scores s ON s.member = e.other AND s.kind <> e.kind
        WHERE step < 10 GROUP BY step, e.kind, e.member, e.listed
    )
    SELECT * EXCLUDE (step) FROM scores WHERE step = 10
"""

INCIDENT_TIMELINES = f"""
    WITH spans AS (
        SELECT card, window_start, window_end - 1 AS last_ms, severity FROM {sql.bursts(sql.EVENTS)}
        UNION ALL
        SELECT card, window_start, window_end, severity FROM {sql.hops(sql.EVENTS)}
        UNION ALL
        SELECT card, window_start, window_end - 1, severity FROM {sql.anomalies(sql.EVENTS)}
    ),
    openings AS (
        SELECT DISTINCT card, window_start AS start_ms FROM spans s
        WHERE NOT EXISTS (
            FROM spans o WHERE o.card = s.card AND o.window_start < s.window_start AND o.last_ms >= s.window_start
        )
    ),
    incidents AS (
        SELECT s.card, start_ms, max(last_ms) AS end_ms, count(*) AS alerts, min(severity) AS severity
        FROM spans s ASOF JOIN openings o ON s.card = o.card AND s.window_start >= o.start_ms GROUP BY 1, 2
    )
    SELECT transaction_id, first(transaction_id) OVER w AS incident_id, row_number() OVER w AS position,
        {sql.mask_4_4()} AS masked_card, event_time, amount, merchant_id, country, start_ms, end_ms, alerts, severity
    FROM (SELECT DISTINCT * FROM card_transactions)
    JOIN incidents ON card = card_number AND event_time BETWEEN start_ms AND end_ms
    WINDOW w AS (PARTITION BY card, start_ms ORDER BY event_time, transaction_id)
"""
