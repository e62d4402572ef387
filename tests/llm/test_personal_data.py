"""All addresses and numbers in these tests are synthetic or are examples from published standards."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundmill.llm.personal_data import (
    find_personal_data,
    find_pii_spans,
    redact_personal_data,
)
from fundmill.llm.queries import personal_data
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, sample_rows


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn_check(digits: list[int]) -> bool:
    return (
        sum(digits[::-2])
        + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn_check(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [
    *"a_@.-+ (0é",
    "a.b",
    "@c.d",
    "1.2",
    "25",
    "256",
    "+1 555",
    "4111 1111",
    "11111111",
]


@given(st.lists(st.sampled_from(FRAGMENTS)))
@settings(deadline=None, max_examples=1_000)
def test_base_pii_types_match_reference_patterns(fragments):
    text = "version " + "".join(fragments * 2)
    assert [
        span[:3] for span in find_pii_spans(text) if span[0] in REFERENCE_RULES
    ] == reference_spans(text)


def test_sample_matches_reference_patterns(spark, sample_folder):
    expected = []
    for doc_id, text in sample_rows(sample_folder, "documents"):
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(personal_data(spark, sample_folder), expected)


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "to GB82 WEST 1234 5698 7654 32 now",
            [("iban", "GB82 WEST 1234 5698 7654 32", 0.8)],
        ),
        ("IBAN BE68 5390 0754 7034 ONLY", [("iban", "BE68 5390 0754 7034", 1.0)]),
        ("IBAN GB83WEST12345698765432", []),
        ("4111-1111-1111-1111", [("card", "4111-1111-1111-1111", 0.8)]),
        ("Visa 4111111111111111", [("card", "4111111111111111", 1.0)]),
        ("order 4111111111111111", [("card", "4111111111111111", 0.6)]),
        ("Visa 4111111111111112", []),
        ("SSN: 219-09-9999", [("ssn", "219-09-9999", 0.7)]),
        ("part 219-09-9999", []),
        ("SSN: 666-09-9999", []),
        ("routing 123456780", [("routing", "123456780", 0.6)]),
        ("routing 123456789", []),
        ("call (202) 555-0143", [("localphone", "(202) 555-0143", 0.6)]),
        ("call +1 (202) 555-0143", [("phone", "+1 (202) 555-0143", 1.0)]),
        ("lot 202 555 0143", []),
        ("from 2001:db8::8a2e:370 at 12:30:45", [("ipv6", "2001:db8::8a2e:370", 0.6)]),
    ],
)
def test_validates_matches_and_adjusts_scores_by_context(text, expected):
    assert [
        (kind, text[start:end], score)
        for kind, start, end, score in find_pii_spans(text)
    ] == expected


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "@a.", "+1", "AB12", "a:"]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_pii_spans(unit * 100_000 + "@")
    assert time.process_time() - start_time < 5


def test_returns_one_row_per_edge_case_document(spark):
    pii_df = find_personal_data(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (None, "😀 a@b.example")])
    )
    email = {"kind": "email", "start": 2, "end": 13, "score": 0.9}
    assert_same_rows(
        pii_df, [*((doc_id, []) for doc_id, _ in EDGE_CASE_DOCUMENTS), (None, [email])]
    )


def test_redaction_changes_only_pii_spans(spark):
    prefix = "é " * 400_000
    cases = {
        f"{prefix}ann@mail.example, 192.0.2.1": f"{prefix}<EMAIL>, <IP>",
        "root@192.0.2.7!": "<EMAIL>!",
    }
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, *((0, text) for text in cases)]
    ).withColumn("n_chars", F.lit(-1))
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        *((*row, -1) for row in EDGE_CASE_DOCUMENTS),
        *((0, text, len(text)) for text in cases.values()),
    ]
    assert_same_rows(redacted_df.select("doc_id", "text", "n_chars"), expected)
    assert_same_rows(
        redacted_df.drop("text", "n_chars"), docs_df.drop("text", "n_chars")
    )


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert (
        find_personal_data(docs_df).collect()
        == redact_personal_data(docs_df).collect()
        == []
    )


def test_report_lists_additional_pii_types_without_counting_them(spark, tmp_path):
    documents(spark, [(1, "ann@mail.example GB82WEST12345698765432")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    digest = hashlib.sha256(b"email:0:16").hexdigest()
    assert_same_rows(
        personal_data(spark, str(tmp_path)),
        [(1, 1, 0, 0, 0, digest, "email:0:16,iban:17:39")],
    )
