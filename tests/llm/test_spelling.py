"""The misspellings in these tests are synthetic."""

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundmill.llm.spelling import WORD_PATTERN, group_spelling_variants, extract_words
from fundmill.llm.variable_grams import (
    GramDictionary,
    find_affected_ranges,
    build_dictionary,
    build_posting_lists,
    find_single_edit_pairs,
)
from fundmill.workspace import stage
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, sample_rows, table
from tests.llm.variants import find_edit_neighbours, build_variant_groups


def stage_word_table(spark, words):
    return stage(table(spark, enumerate(words), "word_id bigint, word string"))


def extract_letter_runs(rows: list[tuple]) -> list[str]:
    return [
        word.encode().lower().decode()
        for _, text in rows
        for word in re.findall(WORD_PATTERN, text or "")
    ]


def group(spark, rows, **options):
    return group_spelling_variants(extract_words(documents(spark, rows)), **options)


def test_sample_and_edge_case_rows_match_brute_force(spark, data_root):
    rows = [
        *sample_rows(str(data_root / "sf0.001"), "documents"),
        *EDGE_CASE_DOCUMENTS,
        (10, 3 * "ÉCOLE école a×b÷c "),
    ]
    assert_same_rows(
        group(spark, rows), build_variant_groups(extract_letter_runs(rows))
    )


def test_tie_breaking_frequency_ratio_and_transitive_grouping(spark):
    chain_counts = {"z" * (20 - step): 3 * 2**step for step in range(10)}
    counts = {
        "house": 8,
        "mouse": 8,
        "louse": 4,
        "horse": 5,
        "alone": 3,
        "twice": 2,
        "four": 9,
    } | chain_counts
    rows = [
        (doc_id, f"{word} " * count)
        for doc_id, (word, count) in enumerate(counts.items())
    ]
    groups = {row.word: row[1:] for row in group(spark, rows).collect()}
    assert groups.keys() == counts.keys() - {"twice", "four"}
    assert groups["louse"] == ("house", "house", 4, 2, 8)
    assert groups["horse"] == (None, "horse", 5, 1, None)
    assert groups["alone"] == (None, "alone", 3, 0, None)
    assert {groups[word][1] for word in chain_counts} == {"z" * 11}


@pytest.mark.parametrize(
    "shortest, longest, share", [(2, 4, 0.004), (1, 6, 0.001), (3, 3, 0.1), (2, 9, 0.0)]
)
def test_finds_all_single_edit_pairs_with_any_dictionary(
    spark, shortest, longest, share
):
    rng = random.Random(0)
    words = sorted(
        {
            "".join(rng.choices("abé 😀", [9, 5, 2, 1, 1], k=rng.randrange(9)))
            for _ in range(1_500)
        }
    )
    words_df = stage_word_table(spark, words)
    pairs_df = find_single_edit_pairs(
        words_df, build_dictionary(words_df, shortest, longest, share)
    ).select("one.word", "other.word")
    expected = [
        [word, other]
        for word, neighbours in find_edit_neighbours(words).items()
        for other in neighbours
        if word < other
    ]
    assert sorted(map(sorted, pairs_df.collect())) == sorted(expected)


def test_extends_only_frequent_grams(spark):
    words = [f"{first}{second}ing" for first, second in product("abcdefhjkl", repeat=2)]
    dictionary = build_dictionary(stage_word_table(spark, words), frequent_share=0.1)
    assert dictionary.frequent == {"in", "ng", "g ", "ing", "ng "}
    assert [
        " abing "[start:end] for start, end in zip(*dictionary.decompose(" abing "))
    ] == [" a", "ab", "bi", "ing "]


@settings(max_examples=300, deadline=None)
@given(
    st.text("ab", max_size=12),
    st.text("ab ", max_size=12),
    st.integers(0, 12),
    st.sampled_from(["", "a", "b"]),
)
def test_single_edit_preserves_grams_outside_affected_range(
    word, gram_source, position, replacement
):
    dictionary = GramDictionary(
        frozenset(
            gram_source[start : start + size]
            for start in range(12)
            for size in (2, 3, 4)
        )
    )
    original = f" {word} "
    edited = f" {word[:position]}{replacement}{word[position + 1 :]} "
    grams, edited_grams = (
        [text[start:end] for start, end in zip(*dictionary.decompose(text))]
        for text in (original, edited)
    )
    assert any(
        grams[:start] == edited_grams[:start]
        and grams[end:] == edited_grams[len(edited_grams) - len(grams) + end :]
        for start, end, _ in find_affected_ranges(
            *dictionary.decompose(original), len(original)
        )
    )


def test_common_grams_do_not_create_long_posting_lists(spark):
    rng = random.Random(0)
    words_df = stage_word_table(
        spark,
        {
            f"inter{''.join(rng.choices('bcdfghjklmpqs', k=6))}ation"
            for _ in range(5_000)
        },
    )
    list_sizes_df = (
        build_posting_lists(words_df, build_dictionary(words_df))
        .groupBy("list")
        .count()
    )
    assert list_sizes_df.agg({"count": "max"}).first()[0] < 100


def test_very_long_words(spark):
    long_word = "".join(random.Random(0).choices("abcé", k=20_000))
    variant = long_word[:9_000] + long_word[9_001:]
    expected = [
        (long_word, None, long_word, 6, 1, None),
        (variant, long_word, long_word, 3, 1, 6),
    ]
    assert_same_rows(
        group(spark, 3 * [(1, f"{long_word} {long_word} {variant}")]), expected
    )


@pytest.mark.parametrize("words", [[], 3 * [(None,), ("",)]])
def test_table_without_words(spark, words):
    assert group_spelling_variants(table(spark, words, "word string")).collect() == []
