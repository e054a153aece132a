"""DuckDB reference queries for the audit plans."""

from tillwatch.plans import shared_sql as sql
from tillwatch.schemas import PAYLOAD_SCHEMAS, iter_field_paths


def _json_type_sql(type_col: str) -> str:
    is_numeric = f"{type_col} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {type_col} = 'VARCHAR' THEN 'string' WHEN {is_numeric} THEN 'number' ELSE lower({type_col}) END"


def _members(messages: str) -> str:
    return f"""(
        SELECT *, unnest(json_keys(doc)) AS field, unnest(json_type(doc, '$.*')) AS kind,
            unnest(json_extract_string(doc, '$.*')) AS content
        FROM {messages}
    )"""


_FIELD_CHECKS = " UNION ALL ".join(
    f"""SELECT topic, partition_id, msg_offset, '{path}', '{expected_type}', json_type(doc, '$.{path}')
        FROM sent WHERE topic = '{topic}' AND {sql.has_type_mismatch(path, expected_type)}"""
    for topic, fields in PAYLOAD_SCHEMAS.items()
    for path, expected_type in iter_field_paths(fields)
)

SCHEMA_VIOLATIONS = f"""
    WITH sent AS {sql.parse_json_objects("topic_messages")}
    SELECT * EXCLUDE (kind), {_json_type_sql("kind")} AS found
    FROM (
        SELECT topic, partition_id, msg_offset, '$' AS field, 'object' AS expected, 'OTHER' AS kind
        FROM sent WHERE doc IS NULL
        UNION ALL {_FIELD_CHECKS}
    )
"""

PAYLOAD_FIELD_PROFILE = f"""
    WITH sent AS (
        SELECT *, count(doc) OVER (PARTITION BY topic) AS payloads
        FROM {sql.parse_json_objects("(FROM raw_messages UNION ALL BY NAME FROM topic_messages)")}
    )
    SELECT topic, field, {_json_type_sql("kind")} AS json_type, count(*) AS messages,
        (max(payloads) - sum(count(*)) OVER (PARTITION BY topic, field))::BIGINT AS absent
    FROM {_members("sent")} GROUP BY 1, 2, 3
"""

UNMASKED_CARD_AUDIT = f"""
    SELECT topic, partition_id, msg_offset, field,
        len([run FOR run IN runs IF regexp_full_match(run, '[0-9]{{13,19}}')])::INT AS hits,
        array_to_string([if(regexp_full_match(run, '[0-9]{{13,19}}'), {sql.mask_6_4("run")}, run) FOR run IN runs], '')
            AS redacted
    FROM (
        SELECT *, regexp_extract_all(content, '[0-9]+|[^0-9]+') AS runs FROM {_members(sql.parse_json_objects("topic_messages"))}
        WHERE kind = 'VARCHAR' AND field <> 'card_number'
    ) WHERE hits > 0
"""

CARD_MASKS = f"""
    SELECT *, count(*) OVER (PARTITION BY mask_4_4) AS cards_sharing_4_4,
        count(*) OVER (PARTITION BY mask_6_4) AS cards_sharing_6_4
    FROM (
        SELECT {sql.mask_4_4()} AS mask_4_4, {sql.mask_6_4()} AS mask_6_4, length(card_number)::INT AS card_length,
            count(*) AS transactions
        FROM card_transactions WHERE card_number IS NOT NULL GROUP BY card_number
    )
"""

LOOKUP_MISSES = f"""
    SELECT lookup, missing_value, count(*) AS transactions, count(DISTINCT card_number) AS cards,
        {sql.total()} AS total_amount, {sql.to_utc("max(received_at)")} AS last_seen
    FROM (
        SELECT 'merchant' AS lookup, merchant_id AS missing_value, * FROM card_transactions
        WHERE merchant_id <> '' AND merchant_id NOT IN (SELECT merchant_id FROM merchant_registry)
        UNION ALL
        SELECT 'country', country, * FROM card_transactions
        WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM country_risk)
    ) GROUP BY 1, 2
"""

WATERMARK_AUDIT = f"""
    SELECT *, watermark_ms - event_time AS behind_ms,
        {sql.floor_to_step(60000)} + 60000 <= watermark_ms AS missed_velocity,
        {sql.floor_to_step(300000)} + 300000 <= watermark_ms AS missed_country,
        len([slides FOR slides IN range(1, 13) IF {sql.floor_to_step(300000)} + slides * 300000 <= watermark_ms])::INT
            AS missed_anomaly_windows
    FROM (
        SELECT transaction_id, event_time,
            max(event_time) OVER (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - 5000 AS watermark_ms
        FROM card_transactions
    ) WHERE event_time < watermark_ms
"""
