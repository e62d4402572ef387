"""Language-independent text features based on byte, word and line statistics."""

import string

import numpy as np
import pyarrow as pa

from fundmill.llm.ragged import Ragged
from fundmill.llm.words import WHITE_SPACE, is_in_byte_set, mix64, split_words

BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "white_space_share": WHITE_SPACE,
    "stop_and_comma_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+=@^_`~\\",
    "markup_share": b"<>[]{}|",
    "non_ascii_share": bytes(range(128, 256)),
}

FEATURES = (
    *BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "mean_word_bytes",
    "log_longest_word",
    "letter_ending_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_pair_share",
    "log_words_per_line",
    "repeated_line_share",
    "finished_line_share",
)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _segment_mean(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return _safe_ratio(Ragged(values, bounds).reduce(np.add), np.diff(bounds))


def _byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    text_bytes = Ragged.from_arrow(texts)
    shares = _safe_ratio(
        np.array([np.bincount(text, minlength=256) for text in text_bytes]),
        text_bytes.sizes[:, None],
    )
    entropy = -(
        shares * np.log2(shares, out=np.zeros_like(shares), where=shares > 0)
    ).sum(axis=1)
    return {
        name: shares[:, list(byte_set)].sum(axis=1)
        for name, byte_set in BYTE_CLASSES.items()
    } | {"byte_entropy": entropy}


def _word_and_line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts, WHITE_SPACE)
    lines = split_words(texts, b"\r\n")
    word_hashes = words.hashes()
    line_hashes = lines.hashes()
    data = words.texts.values
    n_words = word_hashes.sizes
    n_lines = line_hashes.sizes
    word_sizes = words.ends - words.starts
    distinct_hashes, counts = word_hashes.tally()
    previous_hashes = np.roll(word_hashes.values, 1)
    previous_hashes[word_hashes.bounds[:-1][n_words > 0]] = 0
    bigram_hashes = Ragged(
        mix64(previous_hashes) + word_hashes.values, word_hashes.bounds
    )
    letters = string.ascii_lowercase.encode() + BYTE_CLASSES["non_ascii_share"]
    return {
        "log_words": np.log1p(n_words),
        "mean_word_bytes": _segment_mean(word_sizes, words.bounds),
        "log_longest_word": np.log1p(
            Ragged(word_sizes, words.bounds).reduce(np.maximum)
        ),
        "letter_ending_share": _segment_mean(
            is_in_byte_set(data[words.ends - 1], letters), words.bounds
        ),
        "distinct_word_share": _safe_ratio(distinct_hashes.sizes, n_words),
        "top_word_share": _safe_ratio(
            Ragged(counts - 1, distinct_hashes.bounds).reduce(np.maximum), n_words
        ),
        "stutter_share": _segment_mean(
            previous_hashes == word_hashes.values, words.bounds
        ),
        "repeated_pair_share": _safe_ratio(
            n_words - bigram_hashes.tally()[0].sizes, n_words
        ),
        "log_words_per_line": np.log1p(_safe_ratio(n_words, n_lines)),
        "repeated_line_share": _safe_ratio(
            n_lines - line_hashes.tally()[0].sizes, n_lines
        ),
        "finished_line_share": _segment_mean(
            is_in_byte_set(data[lines.ends - 1], b".?\"'"), lines.bounds
        ),
    }


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with a row per text and a column per `FEATURES` name. Values are finite, and 0 for empty text."""
    features = _byte_features(texts) | _word_and_line_features(texts)
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float32)
