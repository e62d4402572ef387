"""Detect and redact PII: match candidate spans by regex, validate them, and adjust their scores using context words."""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from itertools import cycle
from typing import NamedTuple

from pyspark.sql import DataFrame

from fundmill.llm.frames import doc_id, replace_texts
from fundmill.llm.secret_scan import RULES, secret_candidates
from fundmill.llm.spans import replace_spans, search_texts

MIN_SCORE = 0.5

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
PREFILTER_PATTERN = "[0-9@]"

CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24
SUPPORT, DOUBT = 0.3, 0.2

# Context words suggesting that a nearby number is not personal data.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy example invoice isbn order sample serial sku test version".split()
)

EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
WORD_PATTERN = re.compile(r"[^\W\d_]+")

CandidateFinder = Callable[[str], Iterator[tuple[int, int]]]


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * weight for digit, weight in zip(reversed(digits), cycle((1, 2)))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_iban(value: str) -> bool:
    """Validate per ISO 13616: move the first four characters to the end, map letters to 10-35, check mod 97 is 1."""
    compact = value.replace(" ", "")
    digits = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(digits) % 97 == 1


def _is_routing_number(value: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(value, cycle((3, 7, 1)))) % 10
        == 0
    )


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(_extract_digits(value)) >= 4


def _regex_finder(pattern: str) -> CandidateFinder:
    compiled = re.compile(pattern, re.ASCII)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_email_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning outward from the @. Matching left to right would be quadratic on long words."""
    min_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _find_iban_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of candidate IBANs, written without spaces or in groups of four.

    A trailing group may actually be the next word, so every prefix ending at a group boundary is also a candidate.
    """
    for match in re.finditer(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        text,
        re.ASCII,
    ):
        yield from (
            (match.start(), match.start() + group.end())
            for group in re.finditer(r"\S+", match[0])
        )


class Recognizer(NamedTuple):
    kind: str
    propose: CandidateFinder
    confirm: Callable[[str], bool]
    score: float
    supporting_words: str


PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon teléfono telephone téléphone"
)
HOST_CONTEXT_WORDS = "address client host ip login server"

# The first five kinds score above `MIN_SCORE` in any context. The last three need a supporting word to reach it.
RECOGNIZERS = (
    Recognizer(
        "email",
        _find_email_candidates,
        bool,
        0.9,
        "contact correo courriel email mail write",
    ),
    Recognizer(
        "ip",
        _regex_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.75,
        HOST_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        _regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        _is_card,
        0.8,
        "amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
    ),
    Recognizer(
        "phone",
        _regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
        0.75,
        PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        _find_iban_candidates,
        _is_iban,
        0.8,
        "account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        "ipv6",
        _regex_finder(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}\b"),
        _is_ipv6,
        0.6,
        HOST_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        _regex_finder(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
        _is_social_security_number,
        0.4,
        "social ssn taxpayer",
    ),
    Recognizer(
        "routing",
        _regex_finder(r"\b[0-9]{9}\b"),
        _is_routing_number,
        0.3,
        "aba routing",
    ),
    Recognizer(
        "localphone",
        _regex_finder(
            r"(?<![\w+])(?<![0-9)][ .-])\(?[0-9]{2,5}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{3,5}\b"
        ),
        lambda value: 9 <= len(_extract_digits(value)) <= 12
        and value.count("(") == value.count(")"),
        0.3,
        PHONE_CONTEXT_WORDS,
    ),
)


def _score_span(text: str, start: int, end: int, recognizer: Recognizer) -> float:
    context = f"{text[max(start - CONTEXT_BEFORE, 0) : start]} {text[end : end + CONTEXT_AFTER]}"
    words = set(WORD_PATTERN.findall(context.lower()))
    has_positive_context = bool(words.intersection(recognizer.supporting_words.split()))
    has_negative_context = bool(words & NEGATIVE_CONTEXT_WORDS)
    return round(
        min(
            recognizer.score
            + SUPPORT * has_positive_context
            - DOUBT * has_negative_context,
            1.0,
        ),
        2,
    )


def find_pii_spans(
    text: str, min_score: float = MIN_SCORE
) -> list[tuple[str, int, int, float]]:
    valid_spans = (
        (recognizer.kind, start, end, _score_span(text, start, end, recognizer))
        for recognizer in RECOGNIZERS
        for start, end in recognizer.propose(text)
        if recognizer.confirm(text[start:end])
    )
    return sorted(
        (span for span in valid_spans if span[3] >= min_score), key=lambda span: span[1]
    )


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return `doc_id` and the PII `spans` in its full text: `kind`, `start`, `end` and a `score` from `min_score` to 1.

    Spans are sorted by start offset, with ties in `RECOGNIZERS` order. Spans of different kinds may overlap.
    Returns one row per input row, including duplicates and rows with a null `doc_id`, so empty input produces no rows.
    Null or empty text has no spans, and other columns are ignored. Runtime is linear in text length, with no shuffle.
    """
    spans = search_texts(
        lambda text: find_pii_spans(text, min_score), SPANS_SCHEMA, PREFILTER_PATTERN
    )
    return docs.select(doc_id(), spans.alias("spans"))


def redact_personal_data(
    docs: DataFrame, min_score: float = MIN_SCORE, with_secrets: bool = False
) -> DataFrame:
    """Replace each PII span with a placeholder such as `<EMAIL>`, keeping all rows and columns. Null text stays null.

    `with_secrets` also replaces every secret scan candidate with `<SECRET>` in the same pass. This includes copied
    example secrets: distinguishing them from live credentials requires the whole corpus, and a model needs neither.
    """

    def redact_text(text: str) -> str | None:
        spans = [
            (start, end, f"<{kind.upper()}>")
            for kind, start, end, _ in find_pii_spans(text, min_score)
        ]
        secrets = secret_candidates(text) if with_secrets else []
        return replace_spans(
            text, spans + [(start, end, "<SECRET>") for _, start, end, *_ in secrets]
        )

    prefilter = "|".join(
        [PREFILTER_PATTERN, *(rule.pattern for rule in RULES if with_secrets)]
    )
    return replace_texts(docs, search_texts(redact_text, "string", prefilter))
