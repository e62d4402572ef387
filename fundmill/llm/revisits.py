"""Restore the content of WARC revisit records for "304 Not Modified" responses.

A revisit resolves to the latest earlier full response for the same URL if their validators match. The as-of join
runs on a few narrow columns, with range partitions that split frequently polled URLs. Payloads are shuffled once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.llm.frames import deduplicate_by_key
from fundmill.llm.web import canonical_url, header_value, merge_headers
from fundmill.workspace import stage

RECORDS_SCHEMA = (
    "record_id string, warc_type string, target_uri string, warc_date timestamp, profile string, "
    "payload_digest string, http_status int, http_headers string, payload binary"
)


def _is_full_response() -> Column:
    return (F.lower("warc_type") == "response") & (F.col("http_status") == 200)


def _is_not_modified() -> Column:
    """Match not-modified revisits by WARC 1.0 or 1.1 profile, falling back to HTTP status if the profile is missing."""
    matches_profile = F.col("profile").endswith("/revisit/server-not-modified")
    return (F.lower("warc_type") == "revisit") & F.coalesce(
        matches_profile, F.col("http_status") == 304
    )


def _capture_key() -> Column:
    key_fields = F.struct(
        "record_id", "target_uri", F.unix_micros("warc_date").alias("time")
    )
    return F.unhex(F.md5(F.to_json(key_fields)))


def _with_latest_response(events: DataFrame) -> DataFrame:
    """Return the revisits in `events`, each with the `capture` key of the latest earlier response.

    Each range partition is forward-filled independently. Values carried over from earlier partitions come from one
    summary row per URL and partition.
    """
    sort_cols = ("warc_date", "is_response", "record_id", "capture")
    partitioned = events.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange("url", *sort_cols, "origin")
    staged = stage(partitioned.withColumn("range", F.spark_partition_id()))

    earlier_ranges = (
        Window.partitionBy("url")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        staged.groupBy("url", "range")
        .agg(
            F.max(F.when(F.col("is_response"), F.struct(*sort_cols)))["capture"].alias(
                "last"
            )
        )
        .select(
            "url",
            "range",
            F.last("last", ignorenulls=True).over(earlier_ranges).alias("inherited"),
        )
        .dropna()
    )
    earlier_rows = (
        Window.partitionBy("url", "range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = F.coalesce(
        F.last("capture", ignorenulls=True).over(earlier_rows), "inherited"
    )
    return (
        staged.join(carryover, ["url", "range"], "left")
        .withColumn("capture", latest)
        .where("NOT is_response")
    )


def _validators_match(revisit: Column, response: Column) -> Column:
    """Compare the strongest shared validator, using weak comparison for ETags. Return null if none is shared."""

    def get_validators(record: Column) -> tuple[Column, ...]:
        etag, last_modified = (
            header_value(record["http_headers"], name)
            for name in ("ETag", "Last-Modified")
        )
        return (
            F.regexp_replace(etag, "^W/", ""),
            last_modified,
            F.lower(record["payload_digest"]),
        )

    return F.coalesce(
        *(
            left == right
            for left, right in zip(get_validators(revisit), get_validators(response))
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in `records`, which must have the columns in `RECORDS_SCHEMA`.

    Each row has the revisit's `record_id`, canonical `url` and `warc_date`, the `response_id` and `response_date` of
    the latest strictly earlier response with status 200, and an `outcome`:

    - `resolved`: the validators match. Only these rows have a `payload` and merged `http_headers`;
    - `validator_mismatch`: the content changed in between, and the referenced version is not in the archive;
    - `no_validator`: the two share no ETag, Last-Modified or payload digest to compare;
    - `no_earlier_response`;
    - `unusable`: the revisit has no date or no URL.

    Responses without a date or URL are ignored. Timestamp ties go to the greatest `record_id`, and duplicate responses
    are deduplicated by keeping the greatest headers and payload. Duplicate revisits each produce a row. Null headers
    are treated as empty, and payloads pass through unchanged, whether null, empty or large. Empty input produces no
    rows. Other columns are ignored, regardless of their names.
    """
    is_response = F.coalesce(_is_full_response(), F.lit(False))
    metadata = F.struct("http_headers", "payload_digest")
    events = records.where(
        _is_not_modified() | (is_response & F.col("warc_date").isNotNull())
    ).select(
        canonical_url(F.col("target_uri")).alias("url"),
        "warc_date",
        "record_id",
        is_response.alias("is_response"),
        F.when(is_response, _capture_key()).alias("capture"),
        F.when(~is_response, metadata).alias("revisit"),
    )
    revisits = _with_latest_response(
        stage(events).where("url IS NOT NULL OR NOT is_response")
    )

    responses = records.where(is_response).select(
        _capture_key().alias("capture"),
        F.col("record_id").alias("response_id"),
        F.col("warc_date").alias("response_date"),
        metadata.alias("response"),
        "payload",
    )
    responses = deduplicate_by_key(
        responses, "capture", F.struct("response", "payload")
    )
    is_match = F.col("agree")
    outcome = (
        F.when(F.isnull("url") | F.isnull("warc_date"), "unusable")
        .when(F.isnull("capture"), "no_earlier_response")
        .when(is_match, "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("no_validator")
    )
    headers = merge_headers(
        F.col("response.http_headers"), F.col("revisit.http_headers")
    )
    return (
        revisits.join(responses, "capture", "left")
        .withColumn("agree", _validators_match(F.col("revisit"), F.col("response")))
        .select(
            "record_id",
            "url",
            "warc_date",
            "response_id",
            "response_date",
            outcome.alias("outcome"),
            F.when(is_match, headers).alias("http_headers"),
            F.when(is_match, F.col("payload")).alias("payload"),
        )
    )
