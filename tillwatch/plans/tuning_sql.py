"""DuckDB reference queries for the tuning plans."""

from tillwatch.plans import shared_sql as sql

RULE_BACKTEST = f"""
    WITH seen AS {sql.with_risk_score(sql.EVENTS)},
    flags AS (
        SELECT alert_type AS raised, transaction_id FROM seen JOIN {sql.bursts("seen")}
            ON card = card_number AND event_time >= window_start AND event_time < window_end
        UNION SELECT alert_type, second_transaction_id FROM {sql.hops("seen")}
        UNION SELECT alert_type, transaction_id FROM {sql.anomalies("seen")}
        UNION SELECT 'HIGH_RISK', transaction_id FROM seen WHERE risk_level = 'HIGH'
    ), verdicts AS (
        SELECT rule, fraud,
            EXISTS (FROM flags f WHERE f.transaction_id = l.transaction_id AND rule IN (raised, 'ANY')) AS flagged
        FROM (VALUES ('VELOCITY_ATTACK'), ('GEO_HOPPING'), ('AMOUNT_ANOMALY'), ('HIGH_RISK'), ('ANY')) AS rules (rule)
        LEFT JOIN (SELECT DISTINCT transaction_id, {sql.FRAUD_LABEL} = 1 AS fraud FROM seen) l ON true
    )
    SELECT rule, count(*) FILTER (flagged AND fraud) AS true_positives,
        count(*) FILTER (flagged AND NOT fraud) AS false_positives,
        count(*) FILTER (NOT flagged AND fraud) AS false_negatives,
        count(*) FILTER (NOT flagged AND NOT fraud) AS true_negatives,
        true_positives / nullif(true_positives + false_positives, 0) AS "precision",
        true_positives / nullif(true_positives + false_negatives, 0) AS recall
    FROM verdicts GROUP BY 1
"""

VELOCITY_THRESHOLD_SWEEP = f"""
    WITH clock AS (SELECT card_number, count(*) AS uses FROM {sql.EVENTS} GROUP BY card_number, {sql.floor_to_step(60000)}),
    rolling AS (
        SELECT card_number, count(*) OVER (
            PARTITION BY card_number ORDER BY event_time RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING
        ) AS uses
        FROM {sql.EVENTS}
    )
    SELECT *, rolling_cards - cards AS missed_cards
    FROM (
        SELECT bar::INT AS threshold, (SELECT count(*) FROM clock WHERE uses > bar) AS alerts,
            (SELECT count(DISTINCT card_number) FROM clock WHERE uses > bar) AS cards,
            (SELECT count(DISTINCT card_number) FROM rolling WHERE uses > bar) AS rolling_cards
        FROM range(2, 11) AS bars (bar)
    )
"""

RISK_CUTOFF_CURVE = f"""
    WITH cases AS (
        SELECT DISTINCT transaction_id, round(risk_score * 10000)::INT AS cutoff, {sql.FRAUD_LABEL} AS fraud
        FROM {sql.SCORED} WHERE fraud IS NOT NULL
    )
    SELECT DISTINCT cutoff, count(*) OVER w AS flagged, (sum(fraud) OVER w)::BIGINT AS true_positives,
        true_positives / flagged AS "precision", true_positives / nullif(sum(fraud) OVER (), 0) AS recall,
        (flagged - true_positives) / nullif(sum(1 - fraud) OVER (), 0) AS false_positive_rate
    FROM cases WINDOW w AS (ORDER BY cutoff DESC)
"""

RESCORE_HISTORY = f"""
    SELECT past.risk_level AS level_then, today.risk_level AS level_now, count(*) AS transactions,
        count(*) FILTER (past.risk_score <> today.risk_score) AS score_changed,
        {sql.total("today.amount")} AS total_amount
    FROM {sql.SCORED} today
    JOIN {sql.with_risk_score("(SELECT DISTINCT * FROM card_transactions)", version="r.updated_at <= t.received_at")} past
        USING (transaction_id)
    GROUP BY 1, 2
"""
