"""Resolve "not modified" records in a web archive to their original responses.

A crawler that receives a 304 stores a revisit record with no payload. The payload comes from the latest earlier full
response for the same URL, provided the validators match; the newer headers then update the stored ones (RFC 9111,
3.2 and 4.3.4). The as-of join uses only URLs and timestamps. Payloads are joined afterwards in a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    ceil,
    char,
    coalesce,
    col,
    concat,
    conv,
    count,
    exists,
    explode,
    expr,
    get,
    isnull,
    lit,
    lower,
    md5,
    nullif,
    overlay,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    to_json,
    transform,
    trim,
    unhex,
    unix_micros,
    upper,
    when,
    xxhash64,
)

from tillwatch.llm.frames import write_checkpoint
from tillwatch.operators.joins import lookup
from tillwatch.operators.ordering import as_of_join

# Hop-by-hop headers and headers describing the stored payload, which a 304 must not overwrite.
PROTECTED_HEADERS = (
    "connection",
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
# Query parameters used only for visitor tracking.
_TRACKING_PARAM = r"^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
_DEFAULT_PORT = "^(http:.*):80$|^(https:.*):443$|:$"
_PERCENT_ESCAPE = "%[0-9A-Fa-f]{2}"
# Characters that are equivalent to their percent-encoded form.
_UNRESERVED = "[A-Za-z0-9._~-]"
_URL = r"^\s*<?([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#\s>]+)([^?#>]*?)(?:\?([^#>]*?))?(?:#.*)?>?\s*$"


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is invalid.

    Lowercases the scheme and host, removes credentials, the default port, the fragment and tracking parameters, and
    sorts the remaining parameters. Percent-encoding and dot segments are normalized per RFC 3986, 6.2.2.
    """
    scheme, authority, path, query = (
        regexp_extract(url, _URL, group) for group in range(1, 5)
    )
    origin = regexp_replace(
        lower(concat(scheme, lit("://"), authority)), _DEFAULT_PORT, "$1$2"
    )
    path = _remove_dot_segments(
        _normalize_percent_encoding(regexp_replace(path, "^$", "/"))
    )
    query = _normalize_percent_encoding(query)
    parameters = F.filter(
        split(query, "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM),
    )
    query = regexp_replace(array_join(sort_array(parameters), "&"), "^(?=.)", "?")
    return when(scheme != "", concat(origin, path, query))


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(part: Column) -> Column:
        hex_digits = upper(substring(part, 2, 2))
        character = char(conv(hex_digits, 16, 10).cast("int"))
        replacement = when(character.rlike(_UNRESERVED), character).otherwise(
            concat(lit("%"), hex_digits)
        )
        return when(
            part.rlike(f"^{_PERCENT_ESCAPE}"), overlay(part, replacement, 1, 3)
        ).otherwise(part)

    return array_join(
        transform(split(text, f"(?={_PERCENT_ESCAPE})"), normalize_escape), ""
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve `.` and `..` segments in an absolute path, never going above the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*\z", "")
        return (
            when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(concat(acc, segment))
        )

    segments = split(
        regexp_replace(path, r"/\.\.?\z", "$0/"), r"(?=/\.\.?/)|(?<=/\.|/\.\.)(?=/)"
    )
    return aggregate(segments, lit(""), apply_segment)


def resolve_revisits(records: DataFrame, revisits_per_task: int = 10_000) -> DataFrame:
    """Return one row per not-modified record in `records`, which must have the `warc.read_warc` schema.

    Not-modified records are revisits with the server-not-modified profile, and revisits or responses with status 304.
    Each is matched to the latest strictly earlier full response (status 200, not truncated). Ties go to the highest
    `record_id`, and responses are deduplicated. Output columns: `record_id`, `url` (canonical), `warc_date`,
    `original_id`, `original_date`, `headers`, `payload`, and `outcome`:

    - `resolved`: the ETags match, or Last-Modified does if an ETag is missing. Only these rows have headers and payload.
    - `validator_mismatch`: the validators differ, so the page changed in a capture that is missing.
    - `no_validator`: the two records have no validator header in common.
    - `no_earlier_response`: there is no earlier full response for the URL.
    - `invalid`: the record has no valid URL or no date.

    Responses with more than `revisits_per_task` revisits are salted across tasks. Other input columns are dropped.
    """
    captures_df = records.select(
        *(
            "record_id",
            "warc_type",
            "warc_date",
            "profile",
            "truncated",
            "status",
            "headers",
            "payload",
        ),
        canonicalize_url(col("target_uri")).alias("url"),
        unhex(
            md5(to_json(struct("record_id", "target_uri", unix_micros("warc_date"))))
        ).alias("capture"),
    )
    is_full_response = expr(
        "warc_type = 'response' AND status = 200 AND truncated IS NULL"
    )
    is_revisit = expr(
        "warc_type = 'revisit' AND profile LIKE '%/server-not-modified'"
        " OR warc_type IN ('revisit', 'response') AND status = 304"
    )
    index_df = captures_df.filter(is_full_response | is_revisit).select(
        *("record_id", "url", "warc_date"),
        when(is_full_response, col("capture")).alias("capture"),
        when(is_revisit, col("headers")).alias("headers"),
    )
    matched_df = _with_original_capture(write_checkpoint(index_df, "captures"))
    joined_df = _with_stored_response(
        matched_df, captures_df.filter(is_full_response), revisits_per_task
    )

    revisit_headers = col("headers")
    stored_headers = col("stored_headers")
    outcome = (
        when(isnull("url") | isnull("warc_date"), "invalid")
        .when(isnull("capture"), "no_earlier_response")
        .when(isnull("agree"), "no_validator")
        .when(col("agree"), "resolved")
        .otherwise("validator_mismatch")
    )
    return joined_df.withColumn(
        "agree", _validators_match(revisit_headers, stored_headers)
    ).select(
        *("record_id", "url", "warc_date", "original_id", "original_date"),
        outcome.alias("outcome"),
        when(col("agree"), _merge_headers(revisit_headers, stored_headers)).alias(
            "headers"
        ),
        when(col("agree"), coalesce("payload", lit(b""))).alias("payload"),
    )


def _with_original_capture(index_df: DataFrame) -> DataFrame:
    """Return the revisits, each with the `capture` key, ID and date of the latest earlier full response."""
    timestamp_micros = unix_micros("warc_date")
    revisits_df = (
        index_df.filter("capture IS NULL")
        .drop("capture")
        .withColumn("asked", timestamp_micros)
    )
    responses_df = index_df.filter(
        "capture IS NOT NULL AND url IS NOT NULL AND warc_date IS NOT NULL"
    ).select(
        "url",
        (timestamp_micros + 1).alias("usable"),
        struct("warc_date", "record_id", "capture").alias("version"),
    )
    is_valid = col("url").isNotNull() & col("asked").isNotNull()
    joined_df = as_of_join(
        revisits_df.filter(is_valid),
        responses_df,
        "url",
        at="asked",
        since="usable",
        version="version",
        name="old",
    )
    result_df = joined_df.unionByName(
        revisits_df.filter(~is_valid), allowMissingColumns=True
    ).selectExpr(
        *("record_id", "url", "warc_date", "headers", "old.version.capture"),
        "old.version.record_id AS original_id",
        "old.version.warc_date AS original_date",
    )
    return write_checkpoint(result_df, "revisits")


def _with_stored_response(
    revisits_df: DataFrame, responses_df: DataFrame, revisits_per_task: int
) -> DataFrame:
    """Join each revisit to its capture's `stored_headers` and `payload`, salting hot keys to avoid skew."""
    row_number = F.row_number().over(
        Window.partitionBy("capture").orderBy("stored_headers", "payload")
    )
    payloads_df = responses_df.selectExpr(
        "capture", "headers AS stored_headers", "payload"
    ).withColumn("copy", row_number)
    payloads_df = payloads_df.filter("copy = 1").drop("copy")
    matched_df = revisits_df.filter("capture IS NOT NULL")
    hot_keys_df = (
        matched_df.groupBy("capture")
        .agg(ceil(count("*") / revisits_per_task).alias("salts"))
        .filter("salts > 1")
    )
    hot_keys_df = write_checkpoint(hot_keys_df, "popular")
    matched_df = lookup(matched_df, hot_keys_df, ["capture"])
    unsalted_df = matched_df.filter("salts IS NULL").join(payloads_df, "capture")
    salt = pmod(xxhash64("record_id", "warc_date", spark_partition_id()), col("salts"))
    replicated_df = payloads_df.join(hot_keys_df, "capture").withColumn(
        "salt", explode(expr("sequence(0, salts - 1)"))
    )
    salted_df = (
        matched_df.filter("salts IS NOT NULL")
        .withColumn("salt", salt)
        .join(replicated_df.drop("salts"), ["capture", "salt"])
    )
    joined_df = unsalted_df.unionByName(salted_df.drop("salt")).drop("salts")
    return joined_df.unionByName(
        revisits_df.filter("capture IS NULL"), allowMissingColumns=True
    )


def _header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]


def _validators_match(revisit_headers: Column, stored_headers: Column) -> Column:
    """Compare validators; null if none is in both. A weak revisit ETag also matches its strong form, but not vice versa."""

    def get_header_pair(name: str) -> list[Column]:
        return [
            nullif(trim(get(_header_values(headers, name), 0)), lit(""))
            for headers in (revisit_headers, stored_headers)
        ]

    (revisit_etag, stored_etag), (revisit_date, stored_date) = get_header_pair(
        "etag"
    ), get_header_pair("last-modified")
    return coalesce(
        revisit_etag.isin(stored_etag, concat(lit("W/"), stored_etag)),
        revisit_date == stored_date,
    )


def _merge_headers(revisit_headers: Column, stored_headers: Column) -> Column:
    """Return the stored headers that the revisit does not replace, followed by the headers it is allowed to set."""
    hop_by_hop_names = split(
        lower(trim(array_join(_header_values(revisit_headers, "connection"), ","))),
        r"\s*,\s*",
    )
    protected_names = concat(lit(list(PROTECTED_HEADERS)), hop_by_hop_names)
    updates = F.filter(
        revisit_headers,
        lambda header: ~array_contains(protected_names, lower(header["name"])),
    )

    def apply_updates(allowed_updates: Column) -> Column:
        def is_replaced(old: Column) -> Column:
            return exists(
                allowed_updates, lambda new: lower(new["name"]) == lower(old["name"])
            )

        return concat(
            F.filter(stored_headers, lambda old: ~is_replaced(old)), allowed_updates
        )

    # Bind the updates to a lambda variable so Spark evaluates them once rather than for each stored header.
    return transform(array(updates), apply_updates)[0]
