"""Shingle sets, MinHash signatures (Broder, 1997) and LSH band keys for finding similar sets."""

import hashlib
import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from fundmill.llm.ragged import Ragged, sizes_to_bounds, ranges
from fundmill.llm.words import WHITE_SPACE, mix64, split_words

SHINGLE_TYPE = "<u8"

SKETCH_SCHEMA = (
    "struct<n_shingles: bigint, fingerprint: binary, buckets: array<bigint>>"
)
PROFILE_SCHEMA = "struct<signature: binary, shingles: binary>"


def _hash_constants(count: int, stream: int) -> np.ndarray:
    """Generate odd pseudo-random constants that are deterministic across machines."""
    return mix64(np.arange(count, dtype=np.uint64) + (stream << 32)) | 1


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over shingles of `shingle_words` words, with a Jaccard similarity threshold of `percent`.

    The number of bands and the minimum signature agreement are derived from `miss_probability`, the false negative
    rate allowed at each of those steps for a pair exactly at the threshold. The rate drops steeply for more similar
    pairs. The defaults give 51 bands of 5 rows.
    """

    shingle_words: int = 5
    percent: int = 75
    band_rows: int = 5
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent < 100:
            raise ValueError(
                "The similarity threshold must lie between 0 and 100 percent."
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-((self.percent / 100) ** self.band_rows))
        )

    @property
    def minima(self) -> int:
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        """The required number of matching MinHash values, set as high as the binomial lower tail allows."""
        n, p = self.minima, self.percent / 100
        pmf = (
            math.exp(
                math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log1p(-p)
            )
            for k in range(n + 1)
        )
        return sum(tail <= self.miss_probability for tail in accumulate(pmf))

    def is_link(
        self, intersection_size: np.ndarray, size_sum: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_size >= self.percent * (size_sum - intersection_size)

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return the sorted 64-bit hashes of each text's distinct shingles.

        A text with at least one word but fewer than `shingle_words` produces a single shingle.
        """
        words = split_words(texts, WHITE_SPACE).hashes()
        pad_width = self.shingle_words - 1
        padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_width), 0)
        weighted_sums = sum(
            padded[pos : len(padded) - pad_width + pos] * weight
            for pos, weight in enumerate(_hash_constants(self.shingle_words, stream=1))
        )
        counts = np.maximum(words.sizes - pad_width, np.minimum(words.sizes, 1))
        starts = words.bounds[:-1] + pad_width * np.arange(len(words))
        return Ragged(
            mix64(weighted_sums[ranges(starts, counts)]), sizes_to_bounds(counts)
        ).tally()[0]

    def _minima(self, shingle_sets: Ragged) -> np.ndarray:
        """Compute each set's MinHash values using the universal hash functions `a * x + b` modulo 2**32.

        The values are then mixed so that every bit helps to distinguish them.
        """
        keys = (shingle_sets.values >> 32).astype(np.uint32)
        non_empty = shingle_sets.sizes > 0
        starts = shingle_sets.bounds[:-1][non_empty]
        hashes = np.empty_like(keys)
        factors, addends = (
            _hash_constants(self.minima, stream).astype(np.uint32) for stream in (2, 3)
        )
        min_hashes = np.zeros((len(shingle_sets), self.minima), np.uint64)
        for i, (factor, addend) in enumerate(zip(factors, addends)):
            np.multiply(keys, factor, out=hashes)
            hashes += addend
            min_hashes[non_empty, i] = np.minimum.reduceat(hashes, starts)
        return mix64(min_hashes + _hash_constants(self.minima, stream=4))

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return a `SKETCH_SCHEMA` struct per text for candidate generation. Identical sets share a fingerprint."""
        shingle_sets = self.shingles(texts)
        band_keys = (
            self._minima(shingle_sets)
            .reshape(-1, self.band_rows)
            .sum(axis=1)
            .view(np.int64)
        )
        return pa.record_batch(
            {
                "n_shingles": shingle_sets.sizes,
                "fingerprint": [
                    hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
                ],
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(shingle_sets) + 1) * self.bands, band_keys
                ),
            }
        ).to_struct_array()

    def profile(self, texts: pa.Array) -> pa.StructArray:
        """Return a `PROFILE_SCHEMA` struct per text for candidate verification.

        The signature stores one byte of each MinHash value.
        """
        shingle_sets = self.shingles(texts)
        signatures = Ragged(
            self._minima(shingle_sets).astype(np.uint8).ravel(),
            np.arange(len(shingle_sets) + 1) * self.minima,
        )
        return pa.record_batch(
            {"signature": signatures.to_arrow(), "shingles": shingle_sets.to_arrow()}
        ).to_struct_array()


def intersection_sizes(shingles: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of `shingles`, which must be sorted and non-empty, with each set in `others`."""
    flat = np.concatenate(others)
    is_present = shingles.take(np.searchsorted(shingles, flat), mode="clip") == flat
    return Ragged(is_present, sizes_to_bounds([len(other) for other in others])).reduce(
        np.add
    )
