"""Vectorized word splitting and hashing on UTF-8 bytes, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundmill.llm.ragged import Ragged, ranges

# Sets of ASCII word separators. All other characters, ASCII or not, are part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Test each byte for membership in `byte_set`. Equivalent to `np.isin`, but several times faster."""
    lookup_table = bytes(code in byte_set for code in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """Word offsets: word `i` is `texts.values[starts[i]:ends[i]]`, and text `j` has words `bounds[j]:bounds[j + 1]`."""

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte chunks."""
        padded = np.concatenate([self.texts.values, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_view[starts] << (64 - 8 * np.minimum(sizes, 8)).view(np.uint64)
            )

        sizes = self.ends - self.starts
        hashes = hash_chunks(self.starts, sizes) + sizes.view(np.uint64)
        long_word_idx = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_word_idx] - 1) // 8
        idx = np.repeat(long_word_idx, n_extra_chunks)
        offsets = 8 * ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            idx,
            mix64(
                hash_chunks(self.starts[idx] + offsets, sizes[idx] - offsets)
                + offsets.view("u8")
            ),
        )
        return Ragged(hashes, self.bounds)

    def to_arrow(self) -> pa.BinaryArray:
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.values)
        )
        words_and_separators = Ragged(self.texts.values, offsets).to_arrow()
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Lowercase ASCII letters and split each text on `separators` into non-empty words. Texts must not be null."""
    lowercased = Ragged.from_arrow(pc.ascii_lower(texts))
    in_word = ~is_in_byte_set(lowercased.values, separators)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[lowercased.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(lowercased, starts, ends, np.searchsorted(starts, lowercased.bounds))
