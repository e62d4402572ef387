"""All crawl records in these tests are synthetic."""

import random
from datetime import UTC, datetime

from pyspark.sql import functions as F

from fundmill.llm.revisits import RECORDS_SCHEMA, resolve_revisits
from fundmill.llm.web import canonical_url
from tests.comparison import assert_same_rows
from tests.llm.corpus import table, with_conflicting_columns
from tests.plans import assert_scalable

PROFILES = "http://netpreserve.org/warc/1.1/revisit"
URL = "https://example.org/a"
ETAG_HEADER = 'ETag: "x"'


def at(timestamp: int | None) -> datetime | None:
    return None if timestamp is None else datetime.fromtimestamp(timestamp, UTC)


def response(
    record_id,
    timestamp,
    headers=ETAG_HEADER,
    url=URL,
    payload=b"body",
    status=200,
    digest=None,
) -> tuple:
    return (
        record_id,
        "response",
        url,
        at(timestamp),
        None,
        digest,
        status,
        headers,
        payload,
    )


def revisit(
    record_id,
    timestamp,
    headers=ETAG_HEADER,
    url=URL,
    profile=f"{PROFILES}/server-not-modified",
    digest=None,
) -> tuple:
    return record_id, "revisit", url, at(timestamp), profile, digest, 304, headers, None


def resolve(spark, rows):
    return resolve_revisits(
        with_conflicting_columns(table(spark, rows, RECORDS_SCHEMA))
    )


def test_canonical_urls(spark):
    expected_urls = {
        "<HTTP://Ann@Example.ORG:80>": "http://example.org/",
        "https://example.org:443/A/?b=2&utm_source=x&a=1&#top": "https://example.org/A/?a=1&b=2",
        " https://www.example.org:80?gclid=1 ": "https://www.example.org:80/",
        "https://example.org/a@b#?c": "https://example.org/a@b",
        "dns:example.org": None,
        "": None,
        None: None,
    }
    uris_df = table(spark, [(uri,) for uri in expected_urls], "uri string")
    assert (
        dict(uris_df.select("uri", canonical_url(F.col("uri"))).collect())
        == expected_urls
    )


def test_merges_only_allowlisted_headers(spark):
    response_headers = 'Content-Length: 4\r\nETag: "x"\r\nVary: a\r\nVARY: b\r\nExpires: 0\r\nX-Note: one\r\n two'
    revisit_headers = 'Content-Length: 0\netag: W/"x"\nSet-Cookie: s\nvary: c,\n\td\nvary: e\nX-Expires: 1'
    resolved_df = resolve(
        spark,
        [
            response("full", 1, response_headers),
            revisit("again", 2, revisit_headers, f"{URL}#top"),
        ],
    )
    assert_scalable(resolved_df)
    merged_headers = 'Content-Length: 4\r\nExpires: 0\r\nX-Note: one two\r\netag: W/"x"\r\nvary: c, d\r\nvary: e'
    assert_same_rows(
        resolved_df,
        [("again", URL, at(2), "full", at(1), "resolved", merged_headers, b"body")],
    )


def test_handles_validators_ties_duplicates_and_nulls(spark):
    last_modified = "Last-Modified: Wed, 01 Jan 2025 00:00:00 GMT"
    large_payload = b"z" * 3_000_000
    responses = [
        response("a", 10),
        response(
            "b",
            10,
            f"{ETAG_HEADER}\r\n{last_modified}",
            payload=large_payload,
            digest="sha1:AB",
        ),
        response(
            "b", 10, f"{ETAG_HEADER}\r\n{last_modified}", payload=b"", digest="sha1:AB"
        ),
        response("error", 11, status=500),
        response("undated", None),
        response("nowhere", 1, url=None),
        *2 * [response(None, 20, None, payload=None, digest="sha1:CD")],
        (None,) * 9,
        revisit("other profile", 12, profile=f"{PROFILES}/identical-payload-digest"),
    ]
    cases = [
        (revisit("same instant", 10), None, "no_earlier_response", None),
        *2 * [(revisit("by tag", 12), "b", "resolved", large_payload)],
        (
            revisit("tag decides", 12, f'ETag: "y"\r\n{last_modified}'),
            "b",
            "validator_mismatch",
            None,
        ),
        (
            revisit("by date", 12, last_modified, profile=None),
            "b",
            "resolved",
            large_payload,
        ),
        (
            revisit("by digest", 20, None, digest="sha1:ab"),
            "b",
            "resolved",
            large_payload,
        ),
        (revisit("blank", 12, "ETag: "), "b", "no_validator", None),
        (revisit(None, 21, digest="sha1:CD"), None, "resolved", None),
        (revisit("undated", None), None, "unusable", None),
        (revisit("nowhere", 12, url=None), None, "unusable", None),
    ]
    resolved_df = resolve(spark, responses + [case[0] for case in cases])
    expected = [(record[0], *outcome) for record, *outcome in cases]
    assert_same_rows(
        resolved_df.select("record_id", "response_id", "outcome", "payload"), expected
    )


def test_skewed_url_across_range_partitions_matches_brute_force(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 24)
    rng = random.Random(0)
    visits = [
        (f"{URL}{max(rng.randint(-20, 10), 0)}", rng.randrange(300), f"r{i}")
        for i in range(3_000)
    ]
    responses, revisits = visits[:25], visits[25:]
    rows = [
        response(record_id, timestamp, url=url)
        for url, timestamp, record_id in responses
    ]
    rows += [
        revisit(record_id, timestamp, url=url) for url, timestamp, record_id in revisits
    ]
    expected = [
        (
            record_id,
            max(
                (
                    visit
                    for visit in responses
                    if visit[0] == url and visit[1] < timestamp
                ),
                default=[None],
            )[-1],
        )
        for url, timestamp, record_id in revisits
    ]
    assert_same_rows(resolve(spark, rows).select("record_id", "response_id"), expected)


def test_empty_table(spark):
    assert resolve(spark, []).collect() == []
