"""Find all word pairs at edit distance 1 using variable-length grams (Li, Wang and Yang, 2007).

Frequent grams are extended until they are rare, and each word is decomposed into the longest grams in that dictionary.
A single edit affects a contiguous range of grams whose bounds depend only on the word, so a matching word appears in
the posting lists of all grams outside one such range. The lists are intersected by shuffling on a composite key of
those grams. This avoids scanning a single gram's list, which may hold a third of all words. The resulting candidate
pairs are then verified.
"""

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.llm.ragged import chunk_by_bytes
from fundmill.operators.joins import salted_join
from fundmill.tasks import Batches, arrow_schema, ensure_min_partitions
from fundmill.workspace import stage

SHORTEST_GRAM, LONGEST_GRAM = 2, 4

# A gram is frequent if it starts at more than this fraction of positions, which bounds the dictionary at any scale.
FREQUENT_SHARE = 0.004

# Pads both ends of a word so that its first and last characters appear in as many grams as the others.
BOUNDARY_MARKER = " "

BLOCK_BYTES = 2**15

POSTINGS_SCHEMA = "word_id bigint, head bigint, tail bigint, gap string, grows boolean"


@dataclass(frozen=True)
class GramDictionary:
    """A gram trie pruned below rare grams. Holds all grams of length `shortest` and all one-character extensions of
    `frequent` grams. Substrings of a frequent gram are also frequent, so no gram ends before one that starts earlier.
    """

    frequent: frozenset[str]
    shortest: int = SHORTEST_GRAM

    def decompose(self, text: str) -> tuple[list[int], list[int]]:
        """Return start and end offsets of the longest gram at each position, skipping those within an earlier gram."""
        starts, ends, last_end = [], [], 0
        for start in range(len(text) - self.shortest + 1):
            end = start + self.shortest
            while end < len(text) and text[start:end] in self.frequent:
                end += 1
            if end > last_end:
                starts.append(start)
                ends.append(last_end := end)
        return starts, ends


def build_dictionary(
    words: DataFrame,
    min_size: int = SHORTEST_GRAM,
    max_size: int = LONGEST_GRAM,
    frequent_share: float = FREQUENT_SHARE,
) -> GramDictionary:
    """Count the grams in `word` and collect the frequent ones, fewer than `1 / frequent_share` per gram size."""
    texts = words.select(
        F.concat(F.lit(BOUNDARY_MARKER), "word", F.lit(BOUNDARY_MARKER)).alias("text")
    )
    total_chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    # A regex lookahead finds overlapping grams and, unlike `substring`, runs in linear time.
    grams_by_size = (
        F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{size}}}))."))
        for size in range(min_size, max_size)
    )
    grams = texts.select(
        F.explode(F.concat(F.array().cast("array<string>"), *grams_by_size)).alias(
            "gram"
        )
    )
    frequent_grams = (
        grams.groupBy("gram")
        .count()
        .where(F.col("count") > frequent_share * total_chars)
    )
    return GramDictionary(
        frozenset(row.gram for row in frequent_grams.collect()), min_size
    )


def find_affected_ranges(
    starts: list[int], ends: list[int], padded_length: int
) -> set[tuple[int, int, bool]]:
    """Return the half-open range of grams that each possible edit may affect, and whether the edit is an insertion.
    `padded_length` is the text length including boundary markers.

    A gram depends on its own characters and, through the preceding gram, on one additional character.
    """
    return {
        (
            bisect_right(ends, position),
            bisect_right(starts, position + 1 - is_insertion),
            is_insertion,
        )
        for is_insertion in (False, True)
        for position in range(1, padded_length - 1 + is_insertion)
    }


def _prefix_digests(grams: list[bytes]) -> list[int]:
    return list(
        accumulate(grams, lambda digest, gram: zlib.crc32(gram, digest), initial=0)
    )


def _generate_postings(
    word: str, dictionary: GramDictionary
) -> Iterator[tuple[int, int, str, bool]]:
    """Yield the prefix digest, suffix digest, uncovered characters and insertion flag for each affected gram range."""
    text = BOUNDARY_MARKER + word + BOUNDARY_MARKER
    starts, ends = dictionary.decompose(text)
    grams = [f"{text[start:end]}\0".encode() for start, end in zip(starts, ends)]
    prefixes = _prefix_digests(grams)
    suffixes = _prefix_digests(grams[::-1])
    gap_starts = [0, *ends]
    gap_ends = [*starts, len(text)]
    for first, stop, is_insertion in find_affected_ranges(starts, ends, len(text)):
        yield prefixes[first], suffixes[len(grams) - stop], text[
            gap_starts[first] : gap_ends[stop]
        ], is_insertion


def build_posting_lists(words: DataFrame, dictionary: GramDictionary) -> DataFrame:
    """Return the postings of each `word_id`, keyed by `list`, a hash of the `gap` length and the surrounding grams.

    Insertion postings (`grows`) share a key with words that are one character longer.
    """
    schema = arrow_schema(POSTINGS_SCHEMA)

    def emit_postings(batches: Batches) -> Batches:
        for block in (
            batch[rows]
            for batch in batches
            for rows in chunk_by_bytes(batch["word"], BLOCK_BYTES)
        ):
            records = zip(block["word_id"].to_pylist(), block["word"].to_pylist())
            postings = [
                (word_id, *posting)
                for word_id, word in records
                for posting in _generate_postings(word, dictionary)
            ]
            yield pa.record_batch(list(zip(*postings)), schema=schema)

    postings = words.select("word_id", "word").mapInArrow(
        emit_postings, POSTINGS_SCHEMA
    )
    join_key = F.xxhash64("head", "tail", F.length("gap") + F.col("grows").cast("int"))
    return postings.select(join_key.alias("list"), "word_id", "gap", "grows")


def find_single_edit_pairs(
    words: DataFrame, dictionary: GramDictionary | None = None
) -> DataFrame:
    """Return the distinct pairs of materialized `words` that differ by one inserted, deleted or substituted code point.

    Each `word_id` must have a distinct `word`. The result holds both input rows as the structs `one` and `other`.
    """
    partitioned = ensure_min_partitions(words.select("word_id", "word"))
    postings = stage(
        build_posting_lists(partitioned, dictionary or build_dictionary(partitioned)),
        {"compression": "zstd"},
    )
    other_postings = postings.toDF("list", "other_id", "other_gap", "grows")
    joined = salted_join(
        postings.where("NOT grows").drop("grows"), other_postings, ["list"]
    )
    gap_matches = joined.where(
        "(grows OR word_id < other_id) AND levenshtein(gap, other_gap) = 1"
    )
    left, right = (
        words.select(F.col("word_id").alias(key), F.struct("*").alias(name))
        for key, name in (("word_id", "one"), ("other_id", "other"))
    )
    candidates = (
        gap_matches.select("word_id", "other_id")
        .distinct()
        .join(left, "word_id")
        .join(right, "other_id")
    )
    return candidates.where(F.levenshtein("one.word", "other.word", 1) == 1).select(
        "one", "other"
    )
