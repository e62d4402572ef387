"""All credentials in these tests are synthetic."""

import hashlib
import math
import re
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from fundmill.llm.queries import secret_ownership
from fundmill.llm.secret_scan import (
    PLACEHOLDER_PATTERN,
    scan_secrets,
    secret_candidates,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    sample_rows,
    table,
    with_conflicting_columns,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, rows) -> list:
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string, project string, account string")
    )
    return scan_secrets(docs_df, "project", "account").collect()


FRAGMENTS = [
    *"=:\"' é",
    "Token",
    "to\u212aen",
    "API_KEY",
    "AKIA",
    "ABCD1234",
    "0123abcdef01",
    "x1",
]


@given(st.lists(st.sampled_from(FRAGMENTS)))
@settings(deadline=None, max_examples=500)
def test_base_secret_types_match_reference_patterns(fragments):
    text = "".join(fragments * 2)
    assert [span[:3] for span in secret_candidates(text)] == reference_spans(text)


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
    assert_same_rows(
        [row[:6] for row in secret_ownership(spark, sample_folder).collect()], expected
    )


def test_verdict_counts_match_in_memory_reference(spark, sample_folder, tmp_path):
    rows = (
        spark.read.parquet(f"{sample_folder}/documents.parquet")
        .select("doc_id", "text", "source")
        .collect()
    )
    injected_secrets = {
        "token=Uc3fJ6gWo5Ai": "ab",
        "token=Zq8xV2mNp4Lw": "abc",
        "token=aaaaaaab": "a",
    }
    rows += [
        (-1 - len(text) - ord(owner), text, owner)
        for text, owners in injected_secrets.items()
        for owner in owners
    ]
    table(spark, rows, "doc_id bigint, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def extract_secrets(text: str) -> list[str]:
        candidates = (
            (match[group], min_length)
            for pattern, group, min_length in REFERENCE_RULES.values()
            for match in re.finditer(pattern, text)
        )
        return [
            secret for secret, min_length in candidates if len(secret) >= min_length
        ]

    occurrences = defaultdict(set)
    for doc_id, text, owner in rows:
        for secret in extract_secrets(text):
            occurrences[secret].add((owner, doc_id))

    def classify_secret(secret: str) -> str:
        n_owners = len(dict(occurrences[secret]))
        if n_owners >= 3 or (n_owners == 2 and len(occurrences[secret]) >= 20):
            return "example"
        if sum(
            math.log2(len(secret) / secret.count(char)) for char in secret
        ) < 24 or PLACEHOLDER_PATTERN.search(secret):
            return "placeholder"
        return "live" if n_owners == 1 else "shared"

    verdicts = ("live", "shared", "example", "placeholder")
    expected = [
        (
            doc_id,
            *(
                Counter(map(classify_secret, extract_secrets(text)))[verdict]
                for verdict in verdicts
            ),
        )
        for doc_id, text, _ in rows
    ]
    assert all(map(any, zip(*expected)))
    report_df = secret_ownership(spark, str(tmp_path))
    assert_same_rows(
        report_df.select("doc_id", *(f"n_{verdict}" for verdict in verdicts)), expected
    )


def test_report_lists_additional_secret_types_except_examples(spark, tmp_path):
    rows = [(i, "ghp_MadeUp0123456789Shared", str(i)) for i in range(3)] + [
        (3, "ghp_MadeUp0123456789MadeUp", "")
    ]
    table(spark, rows, "doc_id bigint, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert dict(
        secret_ownership(spark, str(tmp_path)).select("doc_id", "spans").collect()
    ) == dict(enumerate(["", "", "", "prefixed:0:26"]))


def test_ownership_separates_examples_from_live_credentials(spark):
    cases = {
        "token=Zq8xV2mNp4Lw": (
            [(f"p{i}", f"a{i % 500}") for i in range(3_000)],
            (3_000, 500, "example"),
        ),
        "token=Hd7sK1bYt9Re": (
            [(f"p{i % 40}", "ann") for i in range(80)],
            (40, 1, "live"),
        ),
        "token=Uc3fJ6gWo5Ai": ([("app", "ann"), ("app", "bo")], (2, 2, "shared")),
        "token=Tb4nE8vXs2Oq": (
            [(f"p{i}", f"a{i % 2}") for i in range(20)],
            (20, 2, "example"),
        ),
        "token=your_key_goes_here": ([("app", "ann")], (1, 1, "placeholder")),
        "token=aaaaaaaaaaab": ([("app", "ann")], (1, 1, "placeholder")),
        "token=Mk5yD9hPz1Gc": ([(None, None), (None, None)], (1, 1, "live")),
    }
    rows = [
        (doc_id, text, *repo)
        for doc_id, (text, (repos, _)) in enumerate(cases.items())
        for repo in repos
    ]
    results = scan(spark, rows)
    assert len(results) == len(rows)
    actual = {
        (row.doc_id, span.n_repositories, span.n_owners, span.verdict)
        for row in results
        for span in row.spans
    }
    assert actual == {
        (doc_id, *expected) for doc_id, (_, expected) in enumerate(cases.values())
    }


def test_edge_case_rows_and_additional_secret_types(spark):
    secrets = {
        "prefixed": "ghp_MadeUp0123456789MadeUp",
        "bearer": "Bearer MadeUp.0123456789.MadeUp",
        "login": "://ann:MadeUp12@",
        "pem": "-----BEGIN EC PRIVATE KEY-----\n" + "MadeUp00" * 8,
    }
    text = "😀 " * 300_000 + " ".join(secrets.values())
    results = scan(
        spark,
        [
            (*row, None, "ann")
            for row in [*EDGE_CASE_DOCUMENTS, (None, text), (None, text)]
        ],
    )
    spans = [
        (row.doc_id, [(span.kind, text[span.start : span.end]) for span in row.spans])
        for row in results
    ]
    assert_same_rows(
        spans,
        [(doc_id, []) for doc_id, _ in EDGE_CASE_DOCUMENTS]
        + 2 * [(None, list(secrets.items()))],
    )


def test_empty_table(spark):
    assert scan(spark, []) == []
