"""Strict decoding of JSON payloads against a declared schema.

`from_json` silently coerces a number into a string field and cannot distinguish a null field from a missing one.
Payloads are therefore validated using Spark's variant type, which preserves the JSON type of every value. The values
still come from `from_json`, because parsing all fields that way is faster than casting even a few from the variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tillwatch.operators.projections import select_with_pushdown_barrier
from tillwatch.operators.sizing import spread
from tillwatch.schemas import (
    AGGREGATE_PAYLOAD,
    AGGREGATE_TOPIC,
    ALERT_PAYLOAD,
    ALERT_TOPIC,
    BLOCKED_TOPIC,
    ENRICHED_TOPIC,
    POSITION_COLUMNS,
    SCREENED_PAYLOAD,
    Fields,
    to_ddl,
    iter_field_paths,
)

# A "kind" is a type code: the first three letters of a value's variant type.
JSON_TYPE_OF_KIND = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "OBJ": "object",
    "ARR": "array",
    "VOI": "null",
}
KINDS_OF_TYPE = {
    "string": ["STR"],
    "bigint": ["BIG"],
    "double": ["DEC", "BIG", "DOU"],
    "boolean": ["BOO"],
    "object": ["OBJ"],
    "variant": list(JSON_TYPE_OF_KIND),
}
_ABSENT, _NULL = "---", "VOI"


def decode(messages: DataFrame, fields: Fields) -> DataFrame:
    """Decode each `payload` against `fields`, which may nest at most one level. Keep every message and add:

    - `is_object`: whether the payload is exactly one JSON object;
    - `valid`: whether it is an object in which each of `fields` is missing, null or of its declared type;
    - `body`: a struct of the parsed fields, reliable only if the payload is valid;
    - `kinds`: the per-field type codes used by `has_field`, `has_value`, `value_of` and `violations`.
    """
    input_columns = messages.columns
    field_paths = list(iter_field_paths(fields))
    nested_fields = {
        name: children
        for name, children in fields.items()
        if not isinstance(children, str)
    }
    unpacked = (
        _with_parsed_payload(messages)
        .selectExpr(*input_columns, f"{_members('_object', fields)} AS _top")
        .selectExpr(
            "*",
            *(
                f"{_members(_variant_sql(name), children)} AS `_in_{name}`"
                for name, children in nested_fields.items()
            ),
        )
    )
    # Concatenate the type codes and validate them with one regex. A separate check per field would make the
    # generated method too large for the JVM to compile.
    signature_sql = ", ".join(
        _field_kind_sql(path, declared_type) for path, declared_type in field_paths
    )
    valid_pattern = "".join(
        f"(?:{'|'.join([*KINDS_OF_TYPE[declared_type], _ABSENT, _NULL])})"
        for _, declared_type in field_paths
    )
    kinds_sql = ", ".join(
        f"'{path}', substr(_kinds, {3 * index + 1}, 3)"
        for index, (path, _) in enumerate(field_paths)
    )
    return select_with_pushdown_barrier(
        unpacked,
        input_columns,
        "_top IS NOT NULL AS is_object",
        f"concat({signature_sql}) AS _kinds",
    ).selectExpr(
        *input_columns,
        "is_object",
        f"is_object AND _kinds RLIKE '^{valid_pattern}' AS valid",
        f"from_json(payload, '{to_ddl(fields)}') AS body",
        f"named_struct({kinds_sql}) AS kinds",
    )


def has_field(name: str) -> Column:
    """Return whether a decoded payload contains the field, even if its value is JSON null."""
    return col("kinds")[name] != _ABSENT


def has_value(name: str, fields: Fields) -> Column:
    """Return whether a payload decoded with `fields` contains the field with a value of its declared type."""
    return col("kinds")[name].isin(KINDS_OF_TYPE[fields[name]])


def value_of(name: str, fields: Fields) -> Column:
    """Return a field from a possibly invalid payload, or null if it is missing, null or of the wrong type."""
    return when(has_value(name, fields), col("body")[name])


def has_alert_identity() -> Column:
    """Return whether a decoded alert has an alert type and a detection time."""
    return has_value("detected_at", ALERT_PAYLOAD) & has_value(
        "alert_type", ALERT_PAYLOAD
    )


def violations(fields: Fields) -> Column:
    """Return a decoded payload's schema violations as an array of `(field, expected, found)` structs."""
    checks = ", ".join(
        f"IF({_type_mismatch_sql(path, declared_type)}, {_violation_struct_sql(path, declared_type, _json_type_sql(f'kinds.`{path}`'))}, NULL)"
        for path, declared_type in iter_field_paths(fields)
    )
    root_violation = _violation_struct_sql("$", "object", "'other'")
    return expr(
        f"IF(is_object, array_compact(array({checks})), array({root_violation}))"
    )


def explode_top_level_fields(messages: DataFrame) -> DataFrame:
    """Explode each object payload into one row per top-level `field`, with its variant `value` and `json_type`.

    `field_number` is the field's zero-based index. An empty object yields one row with all of these columns null.
    """
    passthrough_columns = [name for name in messages.columns if name != "payload"]
    objects = select_with_pushdown_barrier(
        _with_parsed_payload(messages),
        passthrough_columns,
        "try_cast(_object AS map<string, variant>) AS _members",
    )
    exploded = objects.filter("_members IS NOT NULL").selectExpr(
        *passthrough_columns,
        "posexplode_outer(_members) AS (field_number, field, value)",
    )
    return exploded.withColumn("json_type", expr(_json_type_sql(_kind_sql("value"))))


def flatten_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Flatten valid decoded messages into their position columns, arrival time and one column per field."""
    return decoded.filter("valid").select(*POSITION_COLUMNS, "received_at", "body.*")


def published_transactions(messages: DataFrame) -> DataFrame:
    """Return the valid enriched and blocked transactions in `messages`."""
    return flatten_valid_payloads(
        decode(filter_topics(messages, ENRICHED_TOPIC, BLOCKED_TOPIC), SCREENED_PAYLOAD)
    )


def published_alerts(messages: DataFrame) -> DataFrame:
    """Return the valid alerts in `messages` that have a type and a detection time."""
    return flatten_valid_payloads(
        decode(filter_topics(messages, ALERT_TOPIC), ALERT_PAYLOAD).filter(
            has_alert_identity()
        )
    )


def published_aggregates(messages: DataFrame) -> DataFrame:
    """Return the valid country aggregates in `messages`."""
    return flatten_valid_payloads(
        decode(filter_topics(messages, AGGREGATE_TOPIC), AGGREGATE_PAYLOAD)
    )


def filter_topics(messages: DataFrame, *topics: str) -> DataFrame:
    """Filter messages to the given topics."""
    return messages.filter(col("topic").isin(*topics))


def _with_parsed_payload(messages: DataFrame) -> DataFrame:
    """Add `_object`, the payload as a variant if it is exactly one JSON value.

    The parser ignores anything after the first value, so the payload is parsed as `[payload, sentinel]`: trailing
    content either makes the array malformed or displaces the sentinel. The sentinel is the payload's own hash, so a
    payload cannot spoof it.
    """
    parse_sql = "try_cast(try_parse_json(concat('[', payload, ',', xxhash64(payload), ']')) AS array<variant>)"
    sentinel_check = (
        "size(_sealed) = 2 AND try_cast(get(_sealed, 1) AS bigint) = xxhash64(payload)"
    )
    parsed = spread(messages).selectExpr("*", f"{parse_sql} AS _sealed")
    return parsed.selectExpr(
        *messages.columns, f"IF({sentinel_check}, get(_sealed, 0), NULL) AS _object"
    )


def _members(variant_sql: str, fields: Fields) -> str:
    return (
        f"try_cast({variant_sql} AS struct<{to_ddl(dict.fromkeys(fields, 'variant'))}>)"
    )


def _variant_sql(path: str) -> str:
    parent, _, name = path.rpartition(".")
    return f"`_in_{parent}`.`{name}`" if parent else f"_top.`{name}`"


def _kind_sql(variant_sql: str) -> str:
    return f"substr(schema_of_variant({variant_sql}), 1, 3)"


def _json_type_sql(kind_sql: str) -> str:
    return f"CASE {kind_sql} {' '.join(f'WHEN {code!r} THEN {name!r}' for code, name in JSON_TYPE_OF_KIND.items())} END"


def _field_kind_sql(path: str, declared_type: str) -> str:
    kind_sql = f"coalesce({_kind_sql(_variant_sql(path))}, '{_ABSENT}')"
    # Inferring the schema of a whole object is slow, and unnecessary once it has been cast to a struct.
    return (
        f"IF(`_in_{path}` IS NULL, {kind_sql}, 'OBJ')"
        if declared_type == "object"
        else kind_sql
    )


def _type_mismatch_sql(path: str, declared_type: str) -> str:
    return f"kinds.`{path}` NOT IN {(_ABSENT, _NULL, *KINDS_OF_TYPE[declared_type])}"


def _violation_struct_sql(path: str, declared_type: str, actual_type_sql: str) -> str:
    return f"named_struct('field', '{path}', 'expected', '{declared_type}', 'found', {actual_type_sql})"
