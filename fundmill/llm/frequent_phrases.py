"""Exact counts of all frequent phrases, using the two-pass SON algorithm (Savasere, Omiecinski and Navathe, 1995).

A globally frequent phrase must reach a proportional share of the minimum support in at least one shard. The first pass
mines each shard at that lower threshold, and the second counts only the union of the shards' candidates.

With one shard per task, the threshold would drop to 1 and every phrase would be a candidate. Instead there are only a
few shards, each mined by many tasks that shuffle four bytes per phrase. Fingerprint collisions only add candidates,
because the second pass counts the actual phrase text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.llm.frames import CachedBroadcast, doc_id, sanitized_text
from fundmill.llm.ragged import Ragged, chunk_by_bytes
from fundmill.llm.words import Words, is_in_byte_set, mix64, split_words
from fundmill.tasks import Batches, iter_sorted_groups
from fundmill.workspace import stage

# Phrases never span punctuation or a line break.
PIECE_ENDS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"

UNKNOWN_LANGUAGE = "und"

SHARDS = 3
MAX_SHARDS = 256

# A task reads BLOCK_BYTES of text at a time, and each fingerprint bucket corresponds to BUCKET_BYTES of text.
BLOCK_BYTES = 2**21
BUCKET_BYTES = 2**24
BUCKETS_PER_TASK = 4

# Candidates are broadcast to the second pass as a bitmap filter of at most 32 MiB. A denser filter lets more rare
# phrases through to be counted, but never produces false negatives.
BITS_PER_CANDIDATE = 32
MAX_FILTER_WORDS = 2**22


@dataclass(frozen=True)
class Fingerprints:
    """Phrase fingerprint layout: a bucket index, then 32 bits with the lowest `shard_bits` reserved for the shard."""

    max_words: int
    buckets: int
    shard_bits: int

    def of_phrases(
        self, words: Words, language_hashes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start word indices, fingerprints) for each phrase length from 2 to `max_words`."""
        hashes = words.hashes()
        is_boundary = np.zeros(len(words.starts) + 1, bool)
        is_boundary[
            np.searchsorted(
                words.starts,
                np.flatnonzero(is_in_byte_set(words.texts.values, PIECE_ENDS)),
            )
        ] = True
        is_boundary[words.bounds] = True
        starts = np.arange(len(words.starts))
        phrase_hashes = mix64(
            hashes.values + np.repeat(language_hashes.view(np.uint64), hashes.sizes)
        )
        for length in range(2, self.max_words + 1):
            extendable = np.flatnonzero(~is_boundary[starts + length - 1])
            starts = starts[extendable]
            phrase_hashes = mix64(
                phrase_hashes[extendable] + hashes.values[starts + length - 1]
            )
            bucket = (phrase_hashes >> 32) * self.buckets >> 32
            yield length, starts, (
                bucket << 32 | phrase_hashes & 2**32 - 2**self.shard_bits
            ).view(np.int64)


def _iter_word_blocks(batches: Batches) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for rows in chunk_by_bytes(batch["text"], BLOCK_BYTES):
            yield batch[rows], split_words(batch["text"][rows], PIECE_ENDS + BLANKS)


def _sort_and_cap_duplicates(values: np.ndarray, limit: int) -> np.ndarray:
    """Sort `values`, keeping at most `limit` copies of each, which is enough to check that support threshold."""
    values = np.sort(values)
    return np.concatenate(
        [values[:limit], values[limit:][values[limit:] != values[:-limit]]]
    )


def find_locally_frequent(
    texts: DataFrame, fingerprints: Fingerprints, min_support: int
) -> DataFrame:
    """Return the distinct `fingerprint` of every phrase that occurs at least `min_support` times within one `shard`."""

    def bucket_fingerprints(batches: Batches) -> Batches:
        for block, words in _iter_word_blocks(batches):
            shards = np.repeat(block["shard"].to_numpy(), np.diff(words.bounds))
            phrases = fingerprints.of_phrases(words, block["language_hash"].to_numpy())
            keys = _sort_and_cap_duplicates(
                np.concatenate(
                    [hashes | shards[starts] for _, starts, hashes in phrases]
                ),
                min_support,
            )
            bounds = np.flatnonzero(
                np.diff(keys >> 32, prepend=-1, append=fingerprints.buckets)
            )
            buckets = (keys[bounds[:-1]] >> 32).astype(np.int32)
            entries = Ragged(keys.astype(np.uint32), bounds)
            yield pa.record_batch({"bucket": buckets, "entries": entries.to_arrow()})

    def mine_buckets(batches: Batches) -> Batches:
        for bucket, group in iter_sorted_groups(batches, "bucket"):
            entries = np.empty(0, np.uint32)
            for batch in group:
                entries = _sort_and_cap_duplicates(
                    np.append(
                        entries, Ragged.from_arrow(batch["entries"], "u4").values
                    ),
                    min_support,
                )
            tail = entries[min_support - 1 :]
            frequent = np.unique(
                tail[tail == entries[: len(tail)]] >> fingerprints.shard_bits
            ).astype(np.int64)
            yield pa.record_batch(
                {"fingerprint": bucket << 32 | frequent << fingerprints.shard_bits}
            )

    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        math.ceil(fingerprints.buckets / BUCKETS_PER_TASK),
        min(fingerprints.buckets, parallelism),
    )
    bucketed = (
        texts.drop("lang")
        .mapInArrow(bucket_fingerprints, "bucket int, entries binary")
        .repartitionById(n_tasks, "bucket")
    )
    return bucketed.sortWithinPartitions("bucket").mapInArrow(
        mine_buckets, "fingerprint bigint"
    )


def _bit_table(candidates: DataFrame, shard_bits: int) -> np.ndarray:
    size = min(candidates.count() * BITS_PER_CANDIDATE // 64 + 1, MAX_FILTER_WORDS)
    bits = candidates.selectExpr(
        f"shiftright(fingerprint, {shard_bits}) % {64 * size} AS bit"
    )
    grouped = bits.groupBy(F.expr("CAST(bit DIV 64 AS INT) AS place"))
    nonzero_words = grouped.agg(
        F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT))) AS word")
    ).toArrow()
    bitmap = np.zeros(size, np.int64)
    bitmap[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    return bitmap


def _count(
    texts: DataFrame, fingerprints: Fingerprints, bitmap: CachedBroadcast
) -> DataFrame:
    """Count every word and every phrase that passes `bitmap`, exactly. The empty phrase holds the total word count."""

    def is_candidate(hashes: np.ndarray) -> np.ndarray:
        bits = (hashes >> fingerprints.shard_bits) % (64 * len(bitmap.value))
        return (bitmap.value[bits >> 6] >> (bits & 63) & 1).astype(bool)

    def count_partition(batches: Batches) -> Batches:
        for block, words in _iter_word_blocks(batches):
            sizes, tokens = np.diff(words.bounds), words.to_arrow().view(pa.string())
            languages = block["lang"].dictionary_encode()
            word_lang_ids, n_langs = np.repeat(
                languages.indices.to_numpy(), sizes
            ), len(languages.dictionary)

            def count_phrases(
                phrases: pa.Array, lang_ids: np.ndarray
            ) -> pa.RecordBatch:
                encoded = phrases.dictionary_encode()
                keys = encoded.indices.to_numpy().astype(np.int64) * n_langs + lang_ids
                keys, counts = np.unique(keys, return_counts=True)
                lang = languages.dictionary.take(keys % n_langs)
                phrase = encoded.dictionary.take(keys // n_langs)
                return pa.record_batch(
                    {"lang": lang, "phrase": phrase, "count": counts}
                )

            yield pa.record_batch(
                {
                    "lang": block["lang"],
                    "phrase": pa.repeat("", len(block)),
                    "count": sizes,
                }
            )
            yield count_phrases(tokens, word_lang_ids)
            for length, starts, hashes in fingerprints.of_phrases(
                words, block["language_hash"].to_numpy()
            ):
                candidate_starts = starts[is_candidate(hashes)]
                parts = (
                    tokens.take(candidate_starts + offset) for offset in range(length)
                )
                yield count_phrases(
                    pc.binary_join_element_wise(*parts, " "),
                    word_lang_ids[candidate_starts],
                )

    partial_counts = texts.drop("shard").mapInArrow(
        count_partition, "lang string, phrase string, count bigint"
    )
    return partial_counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    shards: int = SHARDS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Find all phrases of up to `max_words` words that occur at least `min_count` times in a language.

    Returns `lang`, `phrase` and `count`. A to Z are lowercased, words are joined by a space, and overlapping
    occurrences all count. The empty phrase holds the total word count for its language. `shards` and `bucket_bytes`
    affect performance only.

    A null `lang` becomes `und` and null text is treated as empty. Duplicate rows are each counted, and long texts are
    not truncated. Columns other than `doc_id`, `text` and `lang` are ignored. Empty input produces no rows.
    """
    if min_count < 1 or max_words < 2 or not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"Expected min_count from 1, max_words from 2, and 1 to {MAX_SHARDS} shards"
        )
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    shard = F.pmod(F.xxhash64(doc_id()), shards).alias("shard")
    texts = docs.select(
        sanitized_text(),
        lang.alias("lang"),
        F.xxhash64(lang).alias("language_hash"),
        shard,
    )
    total_bytes = (
        docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 1
    )
    fingerprints = Fingerprints(
        max_words, math.ceil(total_bytes / bucket_bytes), (shards - 1).bit_length()
    )

    candidates = stage(
        find_locally_frequent(texts, fingerprints, math.ceil(min_count / shards))
    )
    bitmap = CachedBroadcast(
        docs.sparkSession, _bit_table(candidates, fingerprints.shard_bits)
    )
    return stage(_count(texts, fingerprints, bitmap).where(F.col("count") >= min_count))
