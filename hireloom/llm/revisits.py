"""Resolve the payloads of "not modified" revisit records in a web archive.

When a server responds with 304, a crawler writes a WARC revisit record with headers but no payload.
The payload is taken from the latest earlier full response for the same resource, provided that
their validators match. The headers are then updated following RFC 9111, section 3.2.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.errors import require_columns
from hireloom.functions.text import evaluate_once
from hireloom.llm.tables import (
    checkpointed,
    deduplicate_by_id,
    pack_rows,
    salted_join,
    unpack_rows,
)
from hireloom.support.skew import range_buckets

RECORD_COLUMNS = (
    "record_id",
    "warc_type",
    "target_uri",
    "warc_date",
    "profile",
    "truncated",
    "http_headers",
    "payload",
)

# Connection-specific headers (RFC 9110, section 7.6.1), which are never stored.
HOP_BY_HOP_HEADERS = (
    "connection",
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
# Headers that describe the stored payload, which a response without a body must not overwrite.
PAYLOAD_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)
# Query parameters used only for referral tracking.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

_URL_PATTERN = (
    r"(?s)^([a-zA-Z][a-zA-Z0-9+.-]*)://([^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)


def _normalise_percent_encoding(text: Column) -> Column:
    """Decode the percent escapes of unreserved characters and upper-case all others."""

    def normalise_part(part: Column) -> Column:
        escape = F.upper(F.left(part, F.lit(3)))
        suffix = F.substr(part, F.lit(4))
        is_unreserved = escape.rlike("^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)")
        decoded = F.unhex(F.substr(escape, F.lit(2))).cast("string")
        return (
            F.when(is_unreserved, F.concat(decoded, suffix))
            .when(escape.rlike("^%[0-9A-F]{2}"), F.concat(escape, suffix))
            .otherwise(part)
        )

    return F.array_join(F.transform(F.split(text, "(?=%)"), normalise_part), "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        appended = F.array_append(acc, segment)
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(appended)
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"/\.\.?$", "$0/"), F.lit(2)), "/"
    )
    resolved_segments = F.aggregate(
        segments, F.array().cast("array<string>"), apply_segment
    )
    return F.concat(F.lit("/"), F.array_join(resolved_segments, "/"))


def canonicalise_url(uri: Column) -> Column:
    """Return the canonical form of a URL (RFC 3986, section 6), or null if it has no host.

    Lower-cases the scheme and host, normalises escapes and sorts query parameters. Removes default
    ports, dot segments, tracking parameters and the fragment. URLs with different schemes or hosts
    remain distinct.
    """
    url = F.btrim(uri, F.lit("<> \t\r\n"))
    scheme, user, host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, n) for n in range(1, 6)
    )
    origin = F.concat(F.lower(scheme), F.lit("://"), user, F.lower(host))
    origin = F.regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$|:$", "$1$2")
    parameters = F.filter(
        F.split(_normalise_percent_encoding(query), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(TRACKING_PARAMETER),
    )
    base_url = F.concat(
        origin, _remove_dot_segments(_normalise_percent_encoding(path)), F.lit("?")
    )
    full_url = F.concat(base_url, F.array_join(F.sort_array(parameters), "&"))
    return F.when(host != "", F.regexp_replace(full_url, r"^([^?]*)\?$", "$1"))


def _split_header_lines(headers: Column) -> Column:
    """Split an HTTP header block into its status line and fields, joining folded lines."""
    unfolded = F.regexp_replace(F.coalesce(headers, F.lit("")), r"\r?\n[ \t]+", " ")
    return F.array_remove(F.split(unfolded, r"\r?\n"), "")


def _header_name(line: Column) -> Column:
    return F.lower(F.trim(F.substring_index(line, ":", 1)))


def _extract_validators(headers: Column) -> Column:
    def get_header(name: str) -> Column:
        value = F.regexp_extract(
            headers, rf"(?im)^{name}[ \t]*:(?:\r?\n(?=[ \t]))?(.*)", 1
        )
        return F.nullif(F.btrim(value, F.lit(" \t")), F.lit(""))

    return F.struct(
        get_header("etag").alias("etag"), get_header("last-modified").alias("modified")
    )


def _validators_match(revisit: Column, stored: Column) -> Column:
    """Compare ETags if both records have one, otherwise Last-Modified dates.

    Returns null if neither can be compared. A weak ETag in the revisit matches a weak or strong
    stored ETag, while a strong ETag matches only a strong one.
    """
    etag_matches = (revisit["etag"] == stored["etag"]) | (
        revisit["etag"] == F.concat(F.lit("W/"), stored["etag"])
    )
    return F.coalesce(etag_matches, revisit["modified"] == stored["modified"])


def _with_merged_headers(df: DataFrame) -> DataFrame:
    """Add ``merged``: the ``stored_headers`` updated with the revisit's eligible header fields."""
    revisit_headers = F.col("row.http_headers")
    connection_options = F.regexp_extract_all(
        F.lower(revisit_headers), F.lit(r"(?m)^connection[ \t]*:(.*)"), 1
    )
    excluded_headers = F.concat(
        F.lit([*HOP_BY_HOP_HEADERS, *PAYLOAD_HEADERS]),
        F.split(F.array_join(connection_options, ","), r"[,\s]+"),
    )

    def select_updates(excluded_names: Column) -> Column:
        return F.filter(
            _split_header_lines(revisit_headers),
            lambda line: line.rlike(r"^[^\s:/]+[ \t]*:")
            & ~F.array_contains(excluded_names, _header_name(line)),
        )

    def merge_headers(updates: Column) -> Column:
        def is_retained(line: Column) -> Column:
            return ~F.exists(
                updates, lambda update: _header_name(update) == _header_name(line)
            )

        retained_lines = F.filter(
            _split_header_lines(F.col("stored_headers")), is_retained
        )
        return F.array_join(F.concat(retained_lines, updates), "\r\n")

    return df.withColumn(
        "merged",
        evaluate_once(evaluate_once(excluded_headers, select_updates), merge_headers),
    )


@checkpointed
def _asof_join_responses(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest earlier ``response`` for the same URL.

    The combined timeline is range-partitioned into buckets of equal size. The latest response is
    forward-filled within each bucket, starting from the latest response of the preceding buckets,
    so a heavily captured URL is spread over many tasks. Response payloads are not shuffled.
    """
    sort_cols = ["url", "date", "response", "tie"]
    timeline = range_buckets(
        revisits.unionByName(responses, allowMissingColumns=True), *sort_cols
    )
    latest_response = F.last("response", ignorenulls=True)
    preceding_frame = (Window.unboundedPreceding, -1)
    bucket_window = (
        Window.partitionBy("url").orderBy("bucket").rowsBetween(*preceding_frame)
    )
    row_window = (
        Window.partitionBy("url", "bucket")
        .orderBy(*sort_cols[1:])
        .rowsBetween(*preceding_frame)
    )
    prior_responses = (
        timeline.groupBy("url", "bucket")
        .agg(F.max("response").alias("response"))
        .select("url", "bucket", latest_response.over(bucket_window).alias("carried"))
        .filter("carried IS NOT NULL")
    )
    return (
        timeline.withColumn("latest", latest_response.over(row_window))
        .filter("response IS NULL")
        .join(prior_responses, ["url", "bucket"], "left")
        .select("row", "url", "date", F.coalesce("latest", "carried").alias("response"))
    )


def resolve_revisits(records: DataFrame, require_validator: bool = True) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, with its payload if resolvable.

    ``records`` must have the ``RECORD_COLUMNS``: the WARC fields of those names, the HTTP header
    block including the status line, and the body. A full response has status 200 and a payload,
    possibly empty, and is not truncated. It must be strictly earlier than the revisit; ties between
    responses with the same date are broken by the largest ``record_id``.

    Adds ``canonical_url``, the ``refers_to`` and ``refers_to_date`` of that response, and an
    ``outcome``. Only ``resolved`` rows get its complete ``payload`` and merged ``http_headers``.
    The other outcomes are ``validator_mismatch``, ``no_validator`` (unless ``require_validator`` is
    false), ``no_earlier_response`` and ``invalid``, for a revisit without a valid URL or date.

    Records are deduplicated by id. Responses without an id, URL or date are never matched, and
    records of other types or profiles are ignored. Empty input produces an empty result.
    """
    require_columns(records, RECORD_COLUMNS, "the WARC records")
    records = deduplicate_by_id(records, "record_id", "warc_date")
    record_type = F.lower(F.trim("warc_type"))
    headers = F.col("http_headers")
    url = F.coalesce(canonicalise_url(F.col("target_uri")), F.lit("")).alias("url")
    date = F.col("warc_date").try_cast("timestamp").alias("date")
    full_responses = records.filter(
        (record_type == "response")
        & headers.rlike(r"^HTTP/\S+ +200\b")
        & (F.coalesce(F.trim("truncated"), F.lit("")) == "")
        & F.col("record_id").isNotNull()
        & date.isNotNull()
        & F.col("payload").isNotNull()
    )
    revisits = records.filter(
        (record_type == "revisit")
        & F.col("profile").contains("/revisit/server-not-modified")
    )
    response_metadata = F.struct(
        date, "record_id", _extract_validators(headers).alias("validators")
    )
    matched_df = _asof_join_responses(
        pack_rows(revisits, url, date, F.xxhash64("record_id").alias("tie")),
        full_responses.select(url, date, response_metadata.alias("response")),
    )

    is_valid = (F.col("url") != "") & F.col("date").isNotNull()
    is_match = _validators_match(
        _extract_validators(F.col("row.http_headers")), F.col("response.validators")
    )
    outcome = (
        F.when(~is_valid, "invalid")
        .when(F.col("response").isNull(), "no_earlier_response")
        .when(is_match, "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("no_validator" if require_validator else "resolved")
    )
    # Unmatched revisits share the empty join key, which is salted like any other hot key.
    join_key = F.coalesce(
        F.when(is_valid, F.col("response.record_id").cast("string")), F.lit("")
    )
    payloads_df = full_responses.select(
        F.col("record_id").cast("string"), "http_headers", "payload"
    )
    joined_df = salted_join(
        matched_df.withColumns({"outcome": outcome, "source": join_key}),
        payloads_df.toDF("source", "stored_headers", "stored_payload"),
        "source",
        ["row.record_id", "date"],
        how="left",
    )
    is_resolved = F.col("outcome") == "resolved"
    return unpack_rows(
        _with_merged_headers(joined_df),
        http_headers=F.when(is_resolved, F.col("merged")).otherwise(
            F.col("row.http_headers")
        ),
        payload=F.when(is_resolved, F.col("stored_payload")),
        canonical_url=F.nullif("url", F.lit("")),
        refers_to=F.when(is_valid, F.col("response.record_id")),
        refers_to_date=F.when(is_valid, F.col("response.date")),
        outcome=F.col("outcome"),
    )
