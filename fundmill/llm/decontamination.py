"""Find and remove corpus passages that also appear in benchmark items.

Both are tokenized into words: runs of characters other than ASCII punctuation, whitespace and control characters, with
A to Z lowercased. The items are compiled into a suffix automaton, and tasks stream the corpus words through it.
The corpus is shuffled only if the benchmark needs several automata and the hits are too numerous to broadcast.
"""

import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.llm.frames import (
    CachedBroadcast,
    doc_id,
    apply_text_udf,
    temp_column_name,
    sanitized_text,
    replace_texts,
)
from fundmill.llm.ragged import Ragged, sizes_to_bounds, ranges
from fundmill.llm.spans import replace_spans
from fundmill.llm.suffix_automaton import ROOT, SuffixAutomaton
from fundmill.llm.words import NON_ALPHANUMERIC, Words, mix64, split_words
from fundmill.workspace import stage

WINDOW_WORDS = 10
ITEM_COVERAGE = 1.0
MAX_HIT_SHARE = 0.5

# Bytes of item text per automaton. The automaton takes about twenty times as much memory in each worker process.
AUTOMATON_TEXT_BYTES = 8 * 2**20

# Bigrams are hashed into a filter with this many flags per item word. Collisions cost time but don't affect results.
FLAGS_PER_WORD = 8

# The ellipsis counts as a word, so the words on either side of a removed span cannot form a new window.
CUT_MARKER = "[…]"

OVERLAP = (
    "struct<n_words: bigint, n_hit: bigint, longest_match: bigint, item_ids: array<string>, "
    "spans: array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>, cleaned: string>"
)


@dataclass
class _Hits:
    """Window matches in one text: their word ranges, their item IDs, and the longest match containing a window."""

    ranges: list[tuple[int, int]] = field(default_factory=list)
    items: set[str] = field(default_factory=set)
    longest: int = 0

    def runs(self) -> list[tuple[int, int]]:
        merged = []
        for start, end in sorted(self.ranges):
            if merged and start <= merged[-1][1]:
                start = merged[-1][0]
                end = max(end, merged.pop()[1])
            merged.append((start, end))
        return merged


def _to_compact_array(values: np.ndarray) -> array:
    """Convert to an int32 `array`, which is as compact as a NumPy array but has faster scalar access."""
    return array("i", values.astype(np.int32).tobytes())


class _Windows:
    """Index of the distinct windows in benchmark items, numbered in state order, with their `sizes` in words."""

    def __init__(
        self, automaton: SuffixAutomaton, items: Ragged, window_sizes: np.ndarray
    ):
        states = array("q")
        for words, size in zip(items, window_sizes.tolist()):
            matches = automaton.longest_matches(words.tolist(), at_most=size)
            states.extend(state for state, length in matches if length == size)
        item_indices = np.repeat(
            np.arange(len(items), dtype=np.int32),
            items.sizes - window_sizes + (items.sizes > 0),
        )
        keys = np.asarray(states) << 32 | window_sizes[item_indices]
        distinct, counts = np.unique(keys, return_counts=True)
        self.sizes = _to_compact_array(distinct & 2**32 - 1)
        self._holders = Ragged(item_indices[np.argsort(keys)], sizes_to_bounds(counts))
        self._firsts = _to_compact_array(
            sizes_to_bounds(np.bincount(distinct >> 32, minlength=len(automaton)))
        )

        # For each state, find the nearest state on its suffix link chain that has a window.
        self._links = automaton.links
        self._nearest = array("i", [ROOT]) * len(automaton)
        for state in _to_compact_array(np.argsort(automaton.lengths)[1:]):
            has_window = self._firsts[state] < self._firsts[state + 1]
            self._nearest[state] = (
                state if has_window else self._nearest[self._links[state]]
            )

    def ending(self, state: int, match_length: int) -> Iterator[int]:
        """Yield the windows that are suffixes of a match of `match_length` words ending in `state`."""
        while (state := self._nearest[state]) != ROOT:
            for window in range(self._firsts[state], self._firsts[state + 1]):
                if self.sizes[window] <= match_length:
                    yield window
            state = self._links[state]

    def items_with(self, windows: set[int]) -> np.ndarray:
        """Return the indices of the items that contain any of `windows`."""
        window_ids = np.fromiter(windows, np.int64)
        starts = self._holders.bounds[window_ids]
        ends = self._holders.bounds[window_ids + 1]
        return np.unique(self._holders.values[ranges(starts, ends - starts)])


class _Matcher:
    """Suffix automaton and window index for a set of benchmark items, stored without per-word Python objects."""

    def __init__(self, items: pa.Table, window_words: int, item_coverage: float):
        words = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
        encoded = words.to_arrow().dictionary_encode()
        sequences = Ragged(encoded.indices.to_numpy().astype(np.int64), words.bounds)
        window_sizes = np.minimum(
            window_words, np.ceil(item_coverage * sequences.sizes).astype(np.int64)
        )
        self.window_words = window_words
        self.vocabulary = encoded.dictionary
        self.item_ids = items["item_id"].combine_chunks()
        self.automaton = SuffixAutomaton(sequences)
        self.windows = _Windows(self.automaton, sequences, window_sizes)

        self.may_follow = np.zeros(FLAGS_PER_WORD * len(sequences.values) + 1, bool)
        self.may_follow[self._pair_flags(sequences.values)] = True

        # Size of the shortest window containing each word. The last entry covers all out-of-vocabulary words.
        self.shortest_window = np.full(len(self.vocabulary) + 1, np.iinfo(np.int64).max)
        np.minimum.at(
            self.shortest_window, sequences.values, window_sizes[sequences.owners]
        )

    def _pair_flags(self, symbols: np.ndarray) -> np.ndarray:
        return mix64((symbols[:-1] << 32 | symbols[1:]).view(np.uint64)) % len(
            self.may_follow
        )

    def _stretches(self, symbols: Ragged) -> Iterator[tuple[int, int, int]]:
        """Return (row, start word, end word) for each segment that is long enough to contain a window.

        Texts are split at bigrams that occur in no item, where the automaton would restart anyway.
        """
        is_boundary = np.ones(len(symbols.values) + 1, bool)
        is_boundary[1:-1] = ~self.may_follow[self._pair_flags(symbols.values)]
        is_boundary[symbols.bounds] = True
        segments = Ragged(
            self.shortest_window[symbols.values], np.flatnonzero(is_boundary)
        )
        candidates = np.flatnonzero(segments.sizes >= segments.reduce(np.minimum))
        starts = segments.bounds[candidates]
        ends = segments.bounds[candidates + 1]
        return zip(
            (np.searchsorted(symbols.bounds, starts, side="right") - 1).tolist(),
            starts.tolist(),
            ends.tolist(),
        )

    def _match(
        self, symbols: np.ndarray, segments: Iterator[tuple], offset: int
    ) -> _Hits:
        """Run the automaton over the `segments` of the text that starts at word `offset`."""
        hits, matched_windows = _Hits(), set()
        for _, start, stop in segments:
            matches = self.automaton.longest_matches(symbols[start:stop].tolist())
            for end, (state, match_length) in enumerate(matches, start - offset + 1):
                for window in self.windows.ending(state, match_length):
                    size = self.windows.sizes[window]
                    matched_windows.add(window)
                    hits.ranges.append((end - size, end))
                    hits.longest = max(
                        hits.longest,
                        match_length if match_length >= self.window_words else size,
                    )
        if matched_windows:
            hits.items = set(
                self.item_ids.take(self.windows.items_with(matched_windows))
                .drop_null()
                .to_pylist()
            )
        return hits

    def hits_by_row(self, words: Words) -> dict[int, _Hits]:
        word_ids = pc.index_in(words.to_arrow(), self.vocabulary).fill_null(
            len(self.vocabulary)
        )
        symbols = Ragged(word_ids.to_numpy().astype(np.int64), words.bounds)
        by_row = groupby(self._stretches(symbols), lambda segment: segment[0])
        row_hits = (
            (row, self._match(symbols.values, segments, int(words.bounds[row])))
            for row, segments in by_row
        )
        return {row: hits for row, hits in row_hits if hits.ranges}


def _locate(
    words: Words, row: int, word_ranges: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Add start and end code point offsets to each word range of the text at `row`."""
    starts = words.starts[words.bounds[row] :]
    ends = words.ends[words.bounds[row] :]
    byte_offsets = [
        offset
        for first, end in word_ranges
        for offset in (starts[first], ends[end - 1])
    ]
    parts = (
        words.texts.values[start:end]
        for start, end in pairwise([words.texts.bounds[row], *byte_offsets])
    )
    char_offsets = accumulate(len(part.tobytes().decode()) for part in parts)
    return [
        (first, end, next(char_offsets), next(char_offsets))
        for first, end in word_ranges
    ]


def _compute_overlaps(
    matcher: CachedBroadcast, cut: bool, texts: pa.Array, earlier: pa.StructArray
) -> pa.StructArray:
    """Compute an `OVERLAP` struct for each text, merging in the hits from `earlier` automata."""
    words = split_words(texts, NON_ALPHANUMERIC)
    row_hits = matcher.value.hits_by_row(words)
    for row in np.flatnonzero(pc.struct_field(earlier, "n_hit").fill_null(0)).tolist():
        hits, previous = row_hits.setdefault(row, _Hits()), earlier[row].as_py()
        hits.ranges += [
            (span["first_word"], span["end_word"]) for span in previous["spans"]
        ]
        hits.items.update(previous["item_ids"])
        hits.longest = max(hits.longest, previous["longest_match"])

    overlaps = [(count, 0, 0, (), (), None) for count in np.diff(words.bounds).tolist()]
    for row, hits in row_hits.items():
        spans = _locate(words, row, hits.runs())
        cleaned = (
            replace_spans(
                texts[row].as_py(), [(*span[2:], CUT_MARKER) for span in spans]
            )
            if cut
            else None
        )
        n_hit = sum(end - first for first, end, _, _ in spans)
        overlaps[row] = (
            overlaps[row][0],
            n_hit,
            hits.longest,
            sorted(hits.items),
            spans,
            cleaned,
        )
    return pa.array(overlaps, earlier.type)


def _merge_overlaps(hits: DataFrame) -> DataFrame:
    """Merge the hits from several automata into one `OVERLAP` per text `digest`. Its spans may still overlap."""
    metrics = (
        F.max(name).alias(name) for name in ("n_words", "n_hit", "longest_match")
    )
    arrays = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("item_ids", "spans")
    )
    return hits.groupBy("digest").agg(
        F.struct(*metrics, *arrays, F.lit(None).cast("string").alias("cleaned"))
    )


def _with_overlap(
    docs: DataFrame,
    name: str,
    benchmark: DataFrame,
    window_words: int,
    item_coverage: float,
    automaton_bytes: int,
    cut: bool,
) -> DataFrame:
    """Add an `OVERLAP` column called `name`.

    A benchmark too large for one automaton is hash-partitioned, with one corpus scan per partition. All scans but the
    last stage only their hits, keyed by text digest. The last scan merges them in.
    """
    if window_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "A window needs at least one word, and item_coverage must be above 0 and at most 1."
        )
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text()
    ).distinct()
    n_partitions = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1) / automaton_bytes
    )

    def scan(partition: int, earlier: Column, cut_spans: bool = False) -> Column:
        partition_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_partitions) == partition
        ).toArrow()
        overlap_fn = partial(
            _compute_overlaps,
            CachedBroadcast(
                docs.sparkSession,
                _Matcher(partition_items, window_words, item_coverage),
            ),
            cut_spans,
        )
        # Without `once`, a filter on the result would be pushed down and every text would be scanned twice.
        return apply_text_udf(overlap_fn, OVERLAP, earlier, once=True)

    null_overlap = F.lit(None).cast(OVERLAP)
    digest = F.sha2(sanitized_text(), 256)
    if n_partitions == 1:
        return docs.withColumn(name, scan(0, null_overlap, cut))
    scans = (
        docs.select("text", scan(partition, null_overlap).alias("found"))
        for partition in range(1, n_partitions)
    )
    hits = (
        stage(df.where("found.n_hit > 0").select(digest.alias("digest"), "found.*"))
        for df in scans
    )
    key = temp_column_name()
    joined = docs.join(
        stage(_merge_overlaps(reduce(DataFrame.union, hits))).toDF(key, name),
        digest == F.col(key),
        "left",
    )
    return joined.withColumn(name, scan(0, F.col(name), cut)).drop(key)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    item_coverage: float = ITEM_COVERAGE,
    automaton_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Report the benchmark overlap of each row in `docs`.

    Returns `doc_id`, `n_words`, `n_hit`, `longest_match`, `item_ids` (sorted, as strings) and `spans`.

    A window is `window_words` consecutive words of an item in `benchmark` (`item_id`, `text`), or fewer if they already
    cover the fraction `item_coverage` of the item. Every word in a matching window counts as a hit. A span is a
    contiguous run of hits, given as both word and code point offsets.

    Duplicate rows and rows with a null `doc_id` each produce a row. Null or empty text has no words, in either table.
    An item with a null ID produces hits but is not listed, and duplicate IDs are listed once. An empty benchmark
    produces no hits, and an empty corpus produces no rows. Other columns are ignored. Runtime is linear in text length.
    """
    rows = docs.select(doc_id(), "text")
    annotated = _with_overlap(
        rows,
        "overlap",
        benchmark,
        window_words,
        item_coverage,
        automaton_bytes,
        cut=False,
    )
    return annotated.select("doc_id", "overlap.*").drop("cleaned")


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    item_coverage: float = ITEM_COVERAGE,
    max_hit_share: float = MAX_HIT_SHARE,
    automaton_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Replace each span that `find_contamination` reports with `CUT_MARKER`. Rows without hits are unchanged.

    A document is dropped if the fraction of its words that are hits exceeds `max_hit_share`.
    """
    name = temp_column_name()
    annotated = _with_overlap(
        docs, name, benchmark, window_words, item_coverage, automaton_bytes, cut=True
    )
    overlap = F.col(name)
    filtered = annotated.where(overlap["n_hit"] <= max_hit_share * overlap["n_words"])
    return replace_texts(filtered, overlap["cleaned"]).drop(name)
