"""Detect credentials, and distinguish leaks from copied examples by their ownership across the corpus.

A tutorial key appears under many unrelated owners, while a real key has a single owner, however many of that owner's
repositories contain it. Only a candidate's hash leaves the task that found it.
"""

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.llm.frames import doc_id, aggregate_by_key
from fundmill.llm.spans import search_texts
from fundmill.workspace import stage

EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 20

# Minimum total Shannon entropy of a plausible secret, in bits, based on the value's own character frequencies.
MIN_ENTROPY_BITS = 24
PLACEHOLDER_PATTERN = re.compile(
    r"change_?me|dummy|example|password|placeholder|redacted|sample|xxxx|your[_-]",
    re.IGNORECASE,
)


class Rule(NamedTuple):
    """A secret detection rule whose pattern must be valid in both Python and RE2.

    The full match is the span, and the only capture group is the secret.
    """

    kind: str
    pattern: str
    min_length: int = 0


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Rule("access", r"(AKIA[A-Z0-9]{16,})"),
    Rule("hex", r"([0-9a-f]{24,})"),
    Rule(
        "prefixed",
        r"\b((?:gh[opsur]_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_)[A-Za-z0-9_-]{20,})",
    ),
    Rule("bearer", r"Bearer ([A-Za-z0-9+/_.=-]{20,})"),
    Rule("login", r"://[^\s:/@]+:([^\s:/@]+)@", 6),
    Rule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s+([A-Za-z0-9+/=][A-Za-z0-9+/=\r\n]{40,})",
    ),
)

CANDIDATES_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, secret_hash: binary, looks_real: boolean>>"


def _is_plausible_secret(value: str) -> bool:
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    return entropy_bits >= MIN_ENTROPY_BITS and not PLACEHOLDER_PATTERN.search(value)


def secret_candidates(text: str) -> list[tuple[str, int, int, bytes, bool]]:
    candidates = (
        (
            rule.kind,
            *match.span(),
            hashlib.sha256(match[1].encode()).digest(),
            _is_plausible_secret(match[1]),
        )
        for rule in RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[1]) >= rule.min_length
    )
    return sorted(candidates, key=lambda span: span[1])


def _count_repositories_and_owners(occurrences: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per secret. Each step partially aggregates its rows before shuffling."""
    by_owner = (
        occurrences.select("secret_hash", "owner", "repository")
        .distinct()
        .groupBy("secret_hash", "owner")
    )
    counts = F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    return aggregate_by_key(by_owner.count(), "secret_hash", *counts)


def scan_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Scan each document's full text for secrets, returning `doc_id` and `spans`.

    `repository` and `owner` name the columns that identify a document's repository and its owner.
    A span has `kind`, `start`, `end`, `secret_hash`, the `n_repositories` and `n_owners` of that hash, and a `verdict`:

    - `example`: has at least `example_owners` owners, or multiple owners and at least `example_repositories`
      repositories;
    - `placeholder`: not widely copied, but has low entropy or contains placeholder text;
    - `live`: looks real and has one owner;
    - `shared`: looks real and has a few owners, e.g. after a fork.

    Spans are sorted by start, with ties in `RULES` order. Each input row produces one output row, even if it is a
    duplicate or has a null `doc_id`, so empty input produces no rows. Duplicates do not affect the counts. All null
    owners count as one owner, and an owner's null repositories as one repository. A null or empty text has no spans.
    Other columns are ignored.
    """
    candidates = search_texts(
        secret_candidates,
        CANDIDATES_SCHEMA,
        hint="|".join(rule.pattern for rule in RULES),
    )
    repo_cols = F.col(repository).cast("string").alias("repository"), F.col(owner).cast(
        "string"
    ).alias("owner")
    # Materialize the row IDs so they stay stable across downstream task retries.
    indexed = docs.select(
        doc_id(),
        *repo_cols,
        candidates.alias("found"),
        F.monotonically_increasing_id().alias("row")
    )
    scanned = stage(indexed)

    exploded = scanned.select("*", F.posexplode("found").alias("number", "span"))
    occurrences = exploded.select("row", "repository", "owner", "number", "span.*")
    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    verdict = (
        F.when(
            (n_owners >= example_owners)
            | ((n_owners > 1) & (n_repositories >= example_repositories)),
            "example",
        )
        .when(~F.col("looks_real"), "placeholder")
        .when(n_owners == 1, "live")
        .otherwise("shared")
    )
    span = F.struct(
        "kind",
        "start",
        "end",
        "secret_hash",
        n_repositories,
        n_owners,
        verdict.alias("verdict"),
    )
    classified = (
        occurrences.join(_count_repositories_and_owners(occurrences), "secret_hash")
        .groupBy("row")
        .agg(
            F.array_sort(F.collect_list(F.struct("number", span.alias("span"))))[
                "span"
            ].alias("spans")
        )
    )
    return scanned.join(classified, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )
