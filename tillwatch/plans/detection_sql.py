"""DuckDB reference queries for the detection plans."""

from tillwatch.plans import shared_sql as sql

_MASKED_CARD = sql.mask_4_4("card")

VELOCITY_ALERTS = f"""
    SELECT alert_type, severity, {_MASKED_CARD} AS card_number, window_start, window_end, transaction_count, total_amount,
        unique_merchants, recommended_action, 60 AS window_seconds, 5 AS threshold
    FROM {sql.bursts(sql.EVENTS)}
"""

GEO_HOP_ALERTS = f"""
    SELECT second_transaction_id, alert_type, severity, {_MASKED_CARD} AS card_number, first_country, first_city,
        first_amount, first_time, second_country, second_city, second_amount, second_time, time_between_ms,
        recommended_action,
        'Card used in ' || first_country || ' and ' || second_country || ' within 10 minutes — impossible travel'
            AS reason
    FROM {sql.hops(sql.EVENTS)}
"""

AMOUNT_ANOMALY_ALERTS = f"""
    SELECT alert_type, severity, {_MASKED_CARD} AS card_number, transaction_id, transaction_amount, rolling_average,
        anomaly_factor, 3::DOUBLE AS threshold_factor, merchant, country, window_start, window_end,
        transactions_in_window, recommended_action
    FROM {sql.anomalies(sql.EVENTS)}
"""

AMOUNT_ANOMALY_DEDUP = f"""
    SELECT transaction_id, card_number, transaction_amount, count(DISTINCT window_start)::INT AS windows,
        min(window_start) AS first_window_start, max(window_start) AS last_window_start,
        max(anomaly_factor) AS max_anomaly_factor, min(severity) AS severity
    FROM ({AMOUNT_ANOMALY_ALERTS}) GROUP BY 1, 2, 3
"""

ESCALATING_AMOUNT_RULE = f"""
    WITH steps AS (
        SELECT *, if(amount > lag(amount) OVER w AND event_time - lag(event_time) OVER w < 3600000, 0, 1) AS opens
        FROM (SELECT DISTINCT * FROM {sql.EVENTS})
        WINDOW w AS (PARTITION BY card_number ORDER BY event_time, transaction_id)
    ), runs AS (
        SELECT *, sum(opens) OVER (PARTITION BY card_number ORDER BY event_time, transaction_id) AS run FROM steps
    )
    SELECT arg_max(transaction_id, opens) AS first_transaction_id, {sql.mask_4_4()} AS masked_card,
        min(event_time) AS start_ms, max(event_time) AS end_ms, count(*) AS transactions,
        min(amount) AS first_amount, max(amount) AS last_amount
    FROM runs GROUP BY card_number, run HAVING count(*) >= 4 AND max(amount) > 500
"""

IMPOSSIBLE_SPEED = f"""
    WITH pairs AS (
        SELECT *, lag(transaction_id) OVER w AS earlier, lag(latitude) OVER w AS lat, lag(longitude) OVER w AS lon,
            event_time - lag(event_time) OVER w AS time_between_ms
        FROM (SELECT DISTINCT * FROM card_transactions)
        WHERE card_number IS NOT NULL AND event_time IS NOT NULL AND channel IN ('POS', 'ATM') AND {sql.HAS_VALID_COORDINATES}
            AND NOT (latitude = 0 AND longitude = 0) AND NOT {sql.IS_BLOCKED}
        WINDOW w AS (PARTITION BY card_number ORDER BY event_time, transaction_id)
    )
    SELECT transaction_id AS second_transaction_id, earlier AS first_transaction_id, {sql.mask_4_4()} AS masked_card,
        {sql.haversine_km("lat", "lon", "latitude", "longitude")} AS distance_km, time_between_ms,
        distance_km / (nullif(time_between_ms, 0) / 3600000) AS speed_kmh
    FROM pairs WHERE distance_km > 50 AND distance_km > 900 * time_between_ms / 3600000
"""

CATEGORY_AMOUNT_OUTLIERS = """
    SELECT transaction_id, merchant_category, amount,
        quantile_disc(amount, 0.5) OVER (PARTITION BY merchant_category) AS category_median,
        amount / category_median AS factor, if(amount > 5 * category_median, 'CRITICAL', 'HIGH') AS severity
    FROM (SELECT DISTINCT * FROM card_transactions) WHERE amount > 0 AND merchant_category IS NOT NULL
    QUALIFY amount > 500 AND amount > 3 * category_median
"""

TRAILING_CARD_COUNT = f"""
    SELECT transaction_id, event_time, count(*) OVER w AS trailing_count,
        {sql.round_to_cents("coalesce(sum(amount) OVER w, 0)")} AS trailing_amount
    FROM card_transactions WHERE card_number IS NOT NULL AND event_time IS NOT NULL
    WINDOW w AS (PARTITION BY card_number ORDER BY event_time RANGE BETWEEN 300000 PRECEDING AND CURRENT ROW)
"""

COUNTRY_WINDOW_STATS = f"FROM {sql.country_windows(sql.with_risk_score(sql.EVENTS))}"

SEGMENT_WINDOW_STATS = f"""
    SELECT {sql.floor_to_step(300000)} AS window_start, dimension, coalesce(part, 'UNKNOWN') AS segment,
        count(*) AS transactions, {sql.total()} AS total_amount,
        total_amount / nullif(count(amount), 0) AS average_amount, count(*) FILTER (blocked) AS declined,
        declined / transactions AS decline_rate
    FROM (
        SELECT event_time, amount, {sql.IS_BLOCKED} AS blocked,
            unnest(['country', 'merchant_category', 'card_type']) AS dimension,
            unnest([country, merchant_category, card_type]) AS part
        FROM card_transactions WHERE card_number IS NOT NULL AND event_time IS NOT NULL
    ) WHERE blocked OR amount IS NOT NULL GROUP BY 1, 2, 3
"""
