"""Shared DuckDB SQL fragments for the plans' reference queries.

The queries expect one view per input table, named after the table. They favour readability over performance,
hard-code every threshold, and return times as timezone-naive UTC timestamps.
"""

from __future__ import annotations

from tillwatch.schemas import (
    AGGREGATE_PAYLOAD,
    ALERT_PAYLOAD,
    RAW_PAYLOAD,
    SCREENED_PAYLOAD,
    Fields,
    iter_field_paths,
)

_JSON_TYPES = {
    "string": "'VARCHAR'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "boolean": "'BOOLEAN'",
    "object": "'OBJECT'",
}


def round_to_cents(value: str) -> str:
    return f"(floor(100 * ({value})::DOUBLE + 0.5) / 100)"


def total(value: str = "amount") -> str:
    return round_to_cents(f"coalesce(sum({value}), 0)")


def mask_4_4(card: str = "card_number") -> str:
    masked = f"left({card}, 4) || repeat('X', length({card}) - 8) || right({card}, 4)"
    return f"CASE WHEN length({card}) < 8 THEN 'XXXX' ELSE {masked} END"


def mask_6_4(card: str = "card_number") -> str:
    masked = f"left({card}, 6) || repeat('X', length({card}) - 10) || right({card}, 4)"
    return f"CASE WHEN length({card}) > 10 THEN {masked} ELSE {card} END"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def floor_to_step(step: int, value: str = "event_time") -> str:
    return f"({value} - ({value} % {step} + {step}) % {step})"


def parse_timestamp(text: str) -> str:
    iso_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?"
    local_time = f"try_cast(regexp_extract({text}, '^.{{19}}[.0-9]*') AS TIMESTAMP)"
    offset_sign = f"CASE {text}[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 END"
    offset_minutes = f"coalesce({offset_sign} * (try_cast({text}[-5:-4] AS INT) * 60 + try_cast({text}[-2:] AS INT)), 0)"
    is_well_formed = (
        f"regexp_full_match({text}, '{iso_pattern}') AND {text} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {is_well_formed} THEN {local_time} - to_minutes({offset_minutes}) END"


def doc_time(text: str) -> str:
    return f"coalesce({parse_timestamp(text)}, {to_utc('received_at')})"


def haversine_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return f"(2 * 6371 * asin(sqrt(CASE WHEN {haversine} > 1 THEN 1 ELSE {haversine} END)))"


def parse_json_objects(messages: str) -> str:
    """Build a subquery that adds `doc` to the messages: the payload if it is a JSON object, otherwise null."""
    valid_json = "CASE WHEN json_valid(payload) THEN payload END"
    return f"(SELECT *, CASE WHEN json_type({valid_json}) = 'OBJECT' THEN payload END AS doc FROM {messages})"


def has_type_mismatch(path: str, declared_type: str) -> str:
    return f"coalesce(json_type(doc, '$.{path}'), 'NULL') NOT IN ('NULL', {_JSON_TYPES[declared_type]})"


def decoded(messages: str, fields: Fields) -> str:
    """Build a subquery that adds `doc`, `valid` and one column per field (null on a type mismatch)."""
    field_columns = ", ".join(
        f"CASE WHEN NOT {has_type_mismatch(path, declared_type)} THEN try_cast(json_extract_string(doc, '$.{path}') AS {declared_type}) END"
        f' AS "{path.rpartition(".")[2].replace("timestamp", "txn_timestamp")}"'
        for path, declared_type in iter_field_paths(fields)
        if declared_type != "object"
    )
    any_mismatch = " OR ".join(
        has_type_mismatch(path, declared_type)
        for path, declared_type in iter_field_paths(fields)
    )
    return f"(SELECT *, doc IS NOT NULL AND NOT ({any_mismatch}) AS valid, {field_columns} FROM {parse_json_objects(messages)})"


def with_risk_score(
    transactions: str, country: str = "coalesce(t.country, 'US')", version: str = "true"
) -> str:
    """Add lookup columns, the six score components, `risk_score` and `risk_level`. `version` filters the registry."""
    return f"""(
        SELECT *,
            CASE WHEN risk_score > 0.5 THEN 'HIGH' WHEN risk_score > 0.2 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
        FROM (
            SELECT t.*, m.version_id, m.fraud_rate, m.verified, m.risk_score AS registry_score,
                coalesce(c.tier, 'UNKNOWN') AS country_risk_tier,
                coalesce(c.risk_multiplier, 1.5) AS country_risk_multiplier,
                coalesce(c.region, 'UNKNOWN') AS region,
                if(m.version_id IS NULL, 0, coalesce(m.fraud_rate, 0.01) * 10) AS merchant_part,
                if(NOT m.verified, 0.15, 0)::DOUBLE AS unverified_part,
                (country_risk_multiplier - 1) * 0.2 AS country_part,
                CASE WHEN amount > 5000 THEN 0.2 WHEN amount > 2000 THEN 0.1 WHEN amount > 1000 THEN 0.05 ELSE 0
                    END::DOUBLE AS amount_part,
                if(channel = 'ONLINE', 0.05, 0)::DOUBLE AS channel_part,
                if({parse_timestamp("txn_timestamp")} IS NOT NULL AND txn_timestamp[12:13] BETWEEN '01' AND '05', 0.05, 0)
                    ::DOUBLE AS night_part,
                least(round(merchant_part + unverified_part + country_part + amount_part + channel_part
                    + night_part, 4),
                    1) + 0 AS risk_score
            FROM (
                SELECT *, (SELECT max(version_id) FROM merchant_registry r
                           WHERE r.merchant_id = t.merchant_id AND r.merchant_id <> '' AND {version}) AS in_force
                FROM {transactions} t
            ) t
            LEFT JOIN merchant_registry m ON m.version_id = t.in_force
            LEFT JOIN country_risk c ON c.country = {country}
        )
    )"""


def bursts(events: str) -> str:
    return f"""(
        SELECT card_number AS card, {floor_to_step(60000)} AS window_start, window_start + 60000 AS window_end,
            count(*) AS transaction_count, {total()} AS total_amount,
            count(DISTINCT merchant_id) + max((merchant_id IS NULL)::INT) AS unique_merchants,
            'VELOCITY_ATTACK' AS alert_type, if(count(*) > 10, 'CRITICAL', 'HIGH') AS severity,
            if(count(*) > 10, 'BLOCK_CARD_IMMEDIATELY', 'FLAG_FOR_REVIEW') AS recommended_action
        FROM {events} GROUP BY 1, 2 HAVING count(*) > 5
    )"""


def hops(events: str, tiebreakers: str = "") -> str:
    return f"""(
        SELECT card_number AS card, lag(event_time) OVER w AS window_start, event_time AS window_end,
            lag(transaction_id) OVER w AS first_transaction_id, lag(country) OVER w AS first_country,
            lag(city) OVER w AS first_city, lag(amount) OVER w AS first_amount, lag(txn_timestamp) OVER w AS first_time,
            transaction_id AS second_transaction_id, country AS second_country, city AS second_city,
            amount AS second_amount, txn_timestamp AS second_time, window_end - window_start AS time_between_ms,
            'GEO_HOPPING' AS alert_type, 'CRITICAL' AS severity, 'BLOCK_CARD_IMMEDIATELY' AS recommended_action
        FROM {events}
        WINDOW w AS (PARTITION BY card_number ORDER BY event_time, transaction_id NULLS FIRST {tiebreakers})
        QUALIFY first_country <> second_country AND '' NOT IN (first_country, second_country)
            AND time_between_ms < 600000
    )"""


def anomalies(events: str) -> str:
    return f"""(
        SELECT card_number AS card, transaction_id, amount AS transaction_amount, merchant_name AS merchant, country,
            window_start, window_start + 3600000 AS window_end, count(*) OVER w AS transactions_in_window,
            {round_to_cents("sum(amount) OVER w")} / transactions_in_window AS mean, {round_to_cents("mean")} AS rolling_average,
            {round_to_cents("amount / nullif(mean, 0)")} AS anomaly_factor, 'AMOUNT_ANOMALY' AS alert_type,
            if(amount > 5 * mean, 'CRITICAL', 'HIGH') AS severity, 'FLAG_FOR_REVIEW' AS recommended_action
        FROM (SELECT *, {floor_to_step(300000)} - 300000 * unnest(range(12)) AS window_start FROM {events})
        WINDOW w AS (PARTITION BY card_number, window_start)
        QUALIFY transactions_in_window >= 2 AND amount > 3 * mean AND amount > 500
    )"""


def country_windows(events: str) -> str:
    return f"""(
        SELECT 'COUNTRY_5MIN' AS aggregation_type, country, {floor_to_step(300000)} AS window_start,
            window_start + 300000 AS window_end, count(*) AS transaction_count, {total()} AS total_amount,
            {round_to_cents("total_amount / transaction_count")} AS average_amount, {round_to_cents("max(amount)")} AS max_transaction,
            count(DISTINCT card_number) AS unique_cards, count(*) FILTER (risk_level = 'HIGH') AS high_risk_count,
            floor(high_risk_count / transaction_count * 10000 + 0.5) / 100 AS high_risk_percentage
        FROM {events} GROUP BY 2, 3
    )"""


IS_BLOCKED = "coalesce(card_number IN (SELECT card_number FROM card_blocklist), false)"
IS_COMPLETE = "card_number IS NOT NULL AND amount IS NOT NULL AND country IS NOT NULL AND event_time IS NOT NULL"
IS_LATE = "(epoch_us(received_at) - event_time * 1000 > 5000000)"
HAS_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
FRAUD_LABEL = "CASE WHEN starts_with(risk_flag, 'SUSPICIOUS') THEN 1 WHEN risk_flag = 'NORMAL' THEN 0 END"
LATEST_FIRST = "received_at DESC, partition_id DESC, msg_offset DESC"
AMOUNT_BUCKET = """CASE WHEN coalesce(amount, 0) < 50 THEN 'MICRO_<50' WHEN amount < 200 THEN 'SMALL_50-200'
    WHEN amount < 1000 THEN 'MEDIUM_200-1K' WHEN amount < 5000 THEN 'LARGE_1K-5K' ELSE 'XLARGE_>5K' END"""

EVENTS = f"(FROM card_transactions WHERE {IS_COMPLETE} AND NOT {IS_BLOCKED})"
PASSED = with_risk_score(
    f"(FROM card_transactions WHERE card_number IS NOT NULL AND amount IS NOT NULL AND NOT {IS_BLOCKED})"
)
SCORED = with_risk_score("(FROM card_transactions WHERE amount IS NOT NULL)")
DECIDED = f"""(
    SELECT *, {mask_4_4()} AS masked_card,
        CASE WHEN {IS_BLOCKED} THEN 'BLOCKED'
             WHEN card_number IS NOT NULL AND amount IS NOT NULL THEN risk_level END AS risk,
        CASE WHEN {IS_BLOCKED} THEN 'DECLINED' WHEN card_number IS NULL OR amount IS NULL THEN 'REJECTED'
             WHEN risk_level = 'HIGH' THEN 'FLAGGED' ELSE 'APPROVED' END AS status
    FROM {with_risk_score("card_transactions")}
)"""
BLOCKLIST = "(FROM card_blocklist QUALIFY entry_id = max(entry_id) OVER (PARTITION BY card_number))"
REGISTRY = "(FROM merchant_registry QUALIFY version_id = max(version_id) OVER (PARTITION BY merchant_id))"

_SCREENED_MESSAGES = "(FROM topic_messages WHERE topic IN ('transactions.enriched', 'transactions.blocked'))"
_ALERT_MESSAGES = "(FROM topic_messages WHERE topic = 'transactions.alerts')"
_AGGREGATE_MESSAGES = "(FROM topic_messages WHERE topic = 'transactions.aggregated')"

RAW = decoded("raw_messages", RAW_PAYLOAD)
PUBLISHED = f"(FROM {decoded(_SCREENED_MESSAGES, SCREENED_PAYLOAD)} WHERE valid)"
AGGREGATES = f"(FROM {decoded(_AGGREGATE_MESSAGES, AGGREGATE_PAYLOAD)} WHERE valid)"
ALERTS = f"""(
    SELECT *, detected_at || '-' || alert_type AS document_id FROM {decoded(_ALERT_MESSAGES, ALERT_PAYLOAD)}
    WHERE valid AND detected_at IS NOT NULL AND alert_type IS NOT NULL
)"""
DOCUMENTS = f"""(
    SELECT topic, partition_id, msg_offset, 'STORED' AS status, {doc_time("txn_timestamp")} AS doc_time,
        if(topic = 'transactions.blocked', 'transactions-blocked-', 'transactions-') || strftime(doc_time, '%Y.%m.%d')
            AS index_name,
        NULL::VARCHAR AS document_id, {mask_6_4()} AS card_number
    FROM {PUBLISHED}
    UNION ALL
    SELECT topic, partition_id, msg_offset, 'STORED', {to_utc("received_at")} AS doc_time,
        'transaction-aggregations-' || strftime(doc_time, '%Y.%m.%d'), NULL, NULL
    FROM {AGGREGATES}
    UNION ALL
    SELECT topic, partition_id, msg_offset,
        if(row_number() OVER (PARTITION BY document_id ORDER BY {LATEST_FIRST}) = 1, 'STORED', 'OVERWRITTEN'),
        {to_utc("received_at")}, 'fraud-alerts', document_id, {mask_6_4()}
    FROM {ALERTS}
)"""
