"""DuckDB reference queries for the dashboard plans."""

from tillwatch.plans import shared_sql as sql

_SHARE_COLUMNS = (
    "count(*) AS transactions, 100 * count(*) / sum(count(*)) OVER () AS share_pct"
)

OVERVIEW_DASHBOARD = f"""
    WITH recent AS (
        SELECT {sql.doc_time("txn_timestamp")} AS doc_time, risk_level, country,
            max({sql.to_utc("received_at")}) OVER () AS latest
        FROM {sql.PUBLISHED} QUALIFY doc_time BETWEEN latest - INTERVAL 1 HOUR AND latest
    )
    SELECT panel, bucket, count(*) AS documents
    FROM (
        SELECT unnest(['volume', 'risk_level', 'country']) AS panel,
            unnest([strftime(doc_time, '%Y-%m-%d %H:%M'), risk_level, country]) AS bucket
        FROM recent
    ) WHERE bucket IS NOT NULL GROUP BY 1, 2
"""

HEADLINE_TOTALS = f"""
    SELECT count(*) AS transactions, count(*) FILTER (topic = 'transactions.blocked') AS blocked,
        (SELECT count(*) FROM {sql.ALERTS}) AS alerts,
        (SELECT count(DISTINCT card_number) FROM card_blocklist) AS blocked_cards,
        count(*) / nullif((epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6, 0) AS transactions_per_second
    FROM {sql.PUBLISHED}
"""

VOLUME_PER_MINUTE = f"""
    WITH filed AS (SELECT date_trunc('minute', {sql.doc_time("txn_timestamp")}) AS filed_in FROM card_transactions),
    clock AS (
        SELECT midnight + to_minutes(unnest(range(1440))) AS minute_start
        FROM (SELECT DISTINCT filed_in::DATE::TIMESTAMP AS midnight FROM filed)
    )
    SELECT minute_start, count(filed_in) AS transactions
    FROM clock LEFT JOIN filed ON filed_in = minute_start GROUP BY 1
"""

RISK_LEVEL_SHARES = f"SELECT risk_level, {_SHARE_COLUMNS} FROM {sql.PASSED} GROUP BY 1"

CHANNEL_SHARES = f"SELECT channel, {_SHARE_COLUMNS} FROM card_transactions WHERE channel IS NOT NULL GROUP BY 1"

RISK_SCORE_HISTOGRAM = f"""
    SELECT floor(risk_score::DECIMAL(12, 4) * 10)::INT AS bucket, count(*) AS transactions,
        min(risk_score) AS min_score, max(risk_score) AS max_score
    FROM {sql.PASSED} GROUP BY 1
"""

TOP_COUNTRIES = f"""
    WITH ranked AS (
        SELECT country AS code, row_number() OVER (ORDER BY count(*) DESC, country) AS place
        FROM card_transactions WHERE country IS NOT NULL GROUP BY 1
    )
    SELECT least(place, 6)::INT AS position, if(place <= 5, code, 'Other') AS country, {_SHARE_COLUMNS}
    FROM card_transactions t JOIN ranked ON code = t.country GROUP BY 1, 2
"""

TRANSACTION_HEATMAP = f"""
    SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, count(*) AS transactions,
        count(DISTINCT card_number) AS cards, {sql.total()} AS total_amount
    FROM card_transactions WHERE {sql.HAS_VALID_COORDINATES} GROUP BY 1, 2
"""

HOUR_AMOUNT_PROFILE = f"""
    SELECT hour({sql.doc_time("txn_timestamp")})::INT AS hour_of_day, {sql.AMOUNT_BUCKET} AS amount_bucket,
        count(*) AS transactions, count(*) FILTER (country <> 'US') AS international,
        count(*) FILTER ({sql.IS_BLOCKED}) AS declined
    FROM card_transactions GROUP BY 1, 2
"""

DAILY_COUNTRY_ROLLUP = f"""
    SELECT country, make_timestamp(window_start * 1000)::DATE AS day, count(*) AS windows,
        coalesce(sum(a.transaction_count), 0)::BIGINT AS transaction_count,
        coalesce(sum(a.high_risk_count), 0)::BIGINT AS high_risk_count,
        {sql.total("a.total_amount")} AS total_amount, max(a.max_transaction) AS max_transaction,
        {sql.total("a.total_amount")} / nullif(sum(a.transaction_count), 0) AS average_amount,
        100 * coalesce(sum(a.high_risk_count), 0) / nullif(sum(a.transaction_count), 0) AS high_risk_percentage,
        max(unique_cards) AS peak_unique_cards
    FROM (
        FROM {sql.AGGREGATES} WHERE country IS NOT NULL AND window_start IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY country, window_start ORDER BY {sql.LATEST_FIRST}) = 1
    ) a GROUP BY 1, 2
"""

ALERT_COUNTS_BY_TYPE = f"""
    SELECT alert_type, count(*) AS alerts, count(*) FILTER (severity = 'CRITICAL') AS critical,
        count(DISTINCT card_number) AS cards, max(detected_at) AS last_detected_at
    FROM {sql.ALERTS} GROUP BY 1
"""

LATEST_TRANSACTIONS = f"""
    SELECT row_number() OVER (ORDER BY d.received_at DESC, transaction_id)::INT AS position, transaction_id,
        {sql.to_utc("received_at")} AS received_at, masked_card, amount, merchant_name, country, channel, risk, status
    FROM {sql.DECIDED} d WHERE status <> 'REJECTED' QUALIFY position <= 50
"""

LATEST_ALERTS = f"""
    SELECT row_number() OVER (ORDER BY detected_at DESC, partition_id, msg_offset)::INT AS position, alert_type,
        severity, {sql.mask_6_4()} AS card_number, detected_at, recommended_action
    FROM {sql.ALERTS} QUALIFY position <= 20
"""

HIGH_AMOUNT_SEARCH = f"""
    SELECT row_number() OVER (ORDER BY amount DESC, transaction_id)::INT AS position, transaction_id,
        {sql.mask_6_4()} AS card_number, amount, merchant_name, country, count(*) OVER () AS total_hits
    FROM card_transactions WHERE amount > 5000 QUALIFY position <= 5
"""

MERCHANT_CITY_SEARCH = r"""
    SELECT transaction_id, merchant_name, city,
        list_contains(words, 'market')::INT + list_contains(words, 'port')::INT AS terms_matched
    FROM (
        SELECT *, regexp_extract_all(lower(concat_ws(' ', merchant_name, city)), '[\p{L}\p{M}\p{Nd}]+') AS words
        FROM card_transactions
    ) WHERE terms_matched > 0
"""

ATM_RADIUS_SEARCH = f"""
    WITH machines AS (
        SELECT merchant_id AS machine, latitude AS lat, longitude AS lon FROM merchant_profiles
        WHERE category = 'ATM' AND {sql.HAS_VALID_COORDINATES}
    )
    SELECT machine AS merchant_id, count(transaction_id) AS transactions, count(DISTINCT card_number) AS cards,
        {sql.total()} AS total_amount
    FROM machines LEFT JOIN (FROM card_transactions WHERE {sql.HAS_VALID_COORDINATES})
        ON {sql.haversine_km("lat", "lon", "latitude", "longitude")} <= 50
    GROUP BY 1
"""
