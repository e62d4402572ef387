"""Byte-level BPE vocabularies in the `tokenizers` file format, and the matching pre-tokenizer."""

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from fundmill.llm.ragged import Ragged

# Bytes that map to their own code point in a vocabulary file. The rest map in order to code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# English contraction suffixes that are split off as separate words.
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

UNKNOWN, LETTER, NUMBER, SYMBOL, WHITE_SPACE = range(5)


def _find_unsupported_settings(settings: dict) -> list[str]:
    model = settings["model"]
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    added = settings.get("added_tokens", [])
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    violations = {
        "model": model.get("type") != "BPE" or any(map(model.get, unsupported_options)),
        "normalizer": settings.get("normalizer"),
        "pre_tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True),
        "decoder": (settings.get("decoder") or {}).get("type") != "ByteLevel",
        "added_tokens": any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        or len({token["normalized"] for token in added}) > 1,
    }
    return [name for name, is_unsupported in violations.items() if is_unsupported]


@dataclass(frozen=True)
class Vocabulary:
    """Token `ids`, BPE `merges` in rank order, and `added` tokens, which are never split."""

    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    added: dict[bytes, int]
    special_ids: frozenset[int]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        if unsupported := _find_unsupported_settings(settings):
            raise ValueError(
                f"{path} is no plain byte-level BPE vocabulary: see its {', '.join(unsupported)}"
            )
        non_printable = sorted(set(range(256)).difference(PRINTABLE_BYTES))
        unicode_to_byte = {
            0x100 + offset: byte for offset, byte in enumerate(non_printable)
        }

        def to_bytes(token: str) -> bytes:
            return token.translate(unicode_to_byte).encode("latin-1")

        model = settings["model"]
        added = settings.get("added_tokens", [])
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {to_bytes(token): token_id for token, token_id in model["vocab"].items()},
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            {token["content"].encode(): token["id"] for token in added},
            frozenset(token["id"] for token in added if token["special"]),
        )


class PreTokenizer:
    """Splits a batch of texts into added tokens, contractions, whitespace, and runs of letters, numbers or symbols.

    Each character's class is obtained from `tokenizers` once and cached, so both use the same Unicode version.
    """

    def __init__(self, added: list[bytes]):
        self._added = re.compile(
            b"|".join(map(re.escape, sorted(added, key=len, reverse=True)))
            or rb"\A(?!)"
        )
        self._kinds = np.zeros(0x110000, np.uint8)
        self._ascii_kinds = self._kinds_of(np.arange(128)).tobytes().ljust(256)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        examples = {LETTER: "a", NUMBER: "1", SYMBOL: "!"}
        for code_point in np.unique(
            code_points[self._kinds[code_points] == UNKNOWN]
        ).tolist():
            matching_kinds = (
                kind
                for kind, example in examples.items()
                if len(split(example + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_kinds, WHITE_SPACE)
        return self._kinds[code_points]

    def _kind_of_each_byte(self, data: np.ndarray) -> np.ndarray:
        kinds = np.frombuffer(bytearray(data).translate(self._ascii_kinds), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        kinds[non_ascii] = self._kinds_of(code_points)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return kinds

    def _added_spans(self, texts: Ragged) -> np.ndarray:
        content = texts.values.tobytes()
        bounds = texts.bounds.tolist()
        spans = [
            match.span()
            for span in zip(bounds, bounds[1:])
            for match in self._added.finditer(content, *span)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def words(self, texts: Ragged) -> Ragged:
        """Split `texts`, which must be valid UTF-8, into words. Every byte belongs to exactly one word."""
        data = texts.values
        kinds = self._kind_of_each_byte(texts.values)
        added_spans = self._added_spans(texts)
        segment_bounds = np.union1d(texts.bounds, added_spans)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = kinds[1:] != kinds[:-1]
        is_boundary[segment_bounds] = False

        # Split off the last whitespace character before a word. If it is a space, it becomes the word's prefix.
        after_space = np.flatnonzero(is_boundary[1:] & (kinds == WHITE_SPACE)) + 1
        last_char_start = after_space - 1
        while (is_continuation := data[last_char_start] & 0xC0 == 0x80).any():
            last_char_start -= is_continuation
        is_boundary[after_space] = data[last_char_start] != ord(" ")
        is_boundary[last_char_start] = is_boundary[segment_bounds] = True

        apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
        remaining_bytes = (
            segment_bounds[np.searchsorted(segment_bounds, apostrophes, side="right")]
            - apostrophes
        )
        for contraction in CONTRACTIONS:
            starts = apostrophes[remaining_bytes >= len(contraction)]
            starts = starts[
                (
                    data[starts[:, None] + np.arange(len(contraction))]
                    == list(contraction)
                ).all(axis=1)
            ]
            is_boundary[starts + 1], is_boundary[starts + len(contraction)] = (
                False,
                True,
            )

        for start, end in added_spans:
            is_boundary[start + 1 : end] = False
        return Ragged(data, np.flatnonzero(is_boundary))
