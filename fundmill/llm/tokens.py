"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fundmill.llm.ragged import Ragged, sizes_to_bounds
from fundmill.llm.words import Words, is_in_byte_set

END_ID = 1

# Token ids are serialized into binary values as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

# Each worker process caches token ids for over a million words, and resets the cache when it is full.
CACHE_SLOTS = 2**23
MAX_CACHE_BYTES = 48 * 2**20

LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION = ".,;:!?#$%&*"
PLAIN_WORD_PATTERN = f"^ ?[{LATIN_LETTERS}]+$"

# Detects tokenizers that look across word boundaries, or that do not split and normalize words character by character.
PROBE_TEXT = (
    f"It's one of the\n\nbest, e.g.  in NewYork.com,\tat 1,000.5 \u00a0 Σ.\nÉ (x)...\nstop ,\r\n {LATIN_LETTERS} "
    + "".join(f"é{mark}and{mark}{mark} " for mark in PUNCTUATION)
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of vocabulary file `name` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _find_word_ends(texts: Ragged) -> np.ndarray:
    """Return offsets of text bounds, spaces or newlines after visible characters, and `PUNCTUATION` after Latin letters.

    A single newline between a visible character and an ASCII letter also becomes its own segment.
    """
    data = texts.values
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - ord("a") < 26
    # Include the trailing UTF-8 bytes of U+00C0 to U+07FF (none is whitespace) and of the letters up to U+00FF.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter[1:] |= (
        (data[:-1] == 0xC3)
        & (data[1:] != "×".encode()[1])
        & (data[1:] != "÷".encode()[1])
    )
    is_newline = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_newline | (data == ord(" ")))[
        1:
    ] | is_letter[:-1] & is_in_byte_set(data[1:], PUNCTUATION.encode())
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_letter[2:]
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


class _WordCache:
    """Direct-mapped cache of token ids by word. Lookups compare the stored word to detect hash collisions."""

    def __init__(self) -> None:
        self.entries = pa.record_batch({"word": [b""], "answer": [b""]})
        self._entry_of_slot = np.zeros(CACHE_SLOTS, np.int32)

    def answers(
        self,
        words: pa.Array,
        hashes: np.ndarray,
        encode_words: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        slots = hashes.view(np.int64) & (CACHE_SLOTS - 1)
        entry_indices = self._entry_of_slot[slots]
        misses = np.flatnonzero(
            pc.not_equal(self.entries["word"].take(entry_indices), words)
        )
        empty_slot_misses = misses[entry_indices[misses] == 0]
        new_words = words.take(misses).dictionary_encode()
        entry_indices[misses] = len(self.entries) + new_words.indices.to_numpy()
        new_entries = pa.record_batch(
            {"word": new_words.dictionary, "answer": encode_words(new_words.dictionary)}
        )
        self.entries = pa.concat_batches([self.entries, new_entries])
        self._entry_of_slot[slots[empty_slot_misses]] = entry_indices[empty_slot_misses]
        return self.entries["answer"].take(entry_indices)


class Encoder:
    """Encodes each text as token ids followed by `end_id`, without adding other special tokens.

    Most tokenizers never merge across word boundaries, so each distinct word is encoded once and cached. Words of Latin
    letters go directly to the tokenizer's model, which is several times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_file: str, end_id: int = END_ID):
        self.tokenizer = Tokenizer.from_str(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = end_id
        self.largest_id = max(end_id, *self.tokenizer.get_vocab().values())
        char_map = {letter: self._spell(letter) for letter in LATIN_LETTERS} | {
            " ": self._spell(" a")[:-1]
        }
        self._spelling = pa.array([char_map.get(chr(code), "") for code in range(256)])
        self._memo: _WordCache | None = None

        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        probe = pa.array([PROBE_TEXT])
        unsplit_pattern = re.compile(rf"[^\w\s{PUNCTUATION}][^\s{PUNCTUATION}]*")
        all_unsplit = all(
            unsplit_pattern.fullmatch(token.content) and not token.rstrip
            for token in added_tokens
        )
        self.by_word = (
            all_unsplit
            and self._by_words(probe, _WordCache()).to_arrow()
            == self._by_texts(probe).to_arrow()
        )

    def _spell(self, text: str) -> str:
        """Return `text` after normalization and pre-tokenization, as the tokenizer's model receives it."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _ids_of(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _spell_plain(self, words: pa.Array) -> np.ndarray:
        """Apply a vectorized `_spell` to words that match `PLAIN_WORD_PATTERN`."""
        latin1_bytes = (
            Ragged.from_arrow(words).values.tobytes().decode().encode("latin-1")
        )
        normalized = Ragged.from_arrow(
            self._spelling.take(np.frombuffer(latin1_bytes, np.uint8))
        )
        bounds = normalized.bounds[sizes_to_bounds(pc.utf8_length(words).to_numpy())]
        return np.asarray(
            Ragged(normalized.values, bounds).to_arrow().view(pa.string())
        )

    def _ask(self, words: pa.Array) -> pa.Array:
        words = words.view(pa.string())
        is_plain = np.asarray(pc.match_substring_regex(words, PLAIN_WORD_PATTERN))
        plain_idx = np.flatnonzero(is_plain)
        other_idx = np.flatnonzero(~is_plain)
        tokenized = map(
            self.tokenizer.model.tokenize, self._spell_plain(words.take(plain_idx))
        )
        ids = [[token.id for token in tokens] for tokens in tokenized]
        ids += map(self._ids_of, np.asarray(words.take(other_idx)))
        return (
            Ragged.from_lists(ids, ID_TYPE)
            .to_arrow()
            .take(np.argsort(np.append(plain_idx, other_idx), kind="stable"))
        )

    def _by_texts(self, texts: pa.Array) -> Ragged:
        return Ragged.from_lists(
            [self._ids_of(text) for text in texts.to_pylist()], ID_TYPE
        )

    def _by_words(self, texts: pa.Array, cache: _WordCache) -> Ragged:
        raw = Ragged.from_arrow(texts)
        offsets = _find_word_ends(raw)
        hashes = Words(
            raw, offsets[:-1], offsets[1:], np.searchsorted(offsets, raw.bounds)
        ).hashes()
        ids = Ragged.from_arrow(
            cache.answers(
                Ragged(raw.values, offsets).to_arrow(), hashes.values, self._ask
            ),
            ID_TYPE,
        )
        return Ragged(ids.values, ids.bounds[hashes.bounds])

    def encode(self, texts: pa.Array) -> Ragged:
        if self._memo is None or self._memo.entries.nbytes > MAX_CACHE_BYTES:
            self._memo = _WordCache()
        ids = (
            self._by_words(texts, self._memo) if self.by_word else self._by_texts(texts)
        )
        return Ragged(
            np.insert(ids.values, ids.bounds[1:], self.end_id),
            ids.bounds + np.arange(len(ids.bounds)),
        )
