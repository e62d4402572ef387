import random
import re
from collections import Counter

import pytest

from fundmill.llm import frequent_phrases as mining
from fundmill.llm.collocations import mine_collocations, rank_collocations
from fundmill.llm.frequent_phrases import find_frequent_phrases
from fundmill.llm.queries import PHRASE_COLLOCATIONS_SQL, phrase_collocations
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    table,
    with_conflicting_columns,
)


def documents(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string, lang string")
    )


def count_ngrams(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
    return counts


def reference_collocations(
    rows: list[tuple], min_count: int, max_words: int, top_k: int
) -> list[tuple]:
    counts = count_ngrams(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * count >= 50 * counts[lang, words[start:end]]
    }
    scored = []
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        splits = (
            (split, counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        )
        score, _, *part_counts = min(
            (10**6 * count**2 // (left * right), split, left, right)
            for split, left, right in splits
        )
        scored.append(
            (lang, " ".join(words), count, *part_counts, counts[lang, ()], score)
        )
    ranks, ranked = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranked += [(lang, ranks[lang], *rest)] if ranks[lang] <= top_k else []
    return ranked


def mixed_language_rows() -> list[tuple]:
    rng = random.Random(0)
    fragments = [
        *"a B c é É 😀 ～ x y".split(" "),
        "New York City",
        "ad hoc",
        "la la la",
        *",.\t\n\v\r",
        "",
    ]
    languages = ["en", "de", None, "und", ""]
    rows = [
        (i, " ".join(rng.choices(fragments, k=i % 60)), languages[i % 5])
        for i in range(400)
    ]
    return rows + [
        (doc_id, text, rng.choice(languages)) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]


def test_sample_matches_sql(spark, sample_folder):
    assert_matches_sql(
        phrase_collocations(spark, sample_folder),
        PHRASE_COLLOCATIONS_SQL,
        sample_folder,
    )


@pytest.mark.parametrize("min_count, max_words, top", [(10, 3, 2_000), (2, 4, 25)])
def test_edge_case_rows_and_ties_match_brute_force(spark, min_count, max_words, top):
    rows = mixed_language_rows()
    expected = reference_collocations(rows, min_count, max_words, top)
    assert len(expected) >= 100
    assert_same_rows(
        mine_collocations(documents(spark, rows), min_count, max_words, top), expected
    )


@pytest.mark.parametrize(
    "shards, filter_words", [(1, 2**22), (4, 2**22), (7, 2**22), (3, 2)]
)
def test_counts_are_independent_of_shard_count_and_filter_size(
    spark, monkeypatch, shards, filter_words
):
    monkeypatch.setattr(mining, "MAX_FILTER_WORDS", filter_words)
    # Each added phrase has exactly the minimum support, spread across six documents.
    rows = mixed_language_rows() + [
        (1_000 + number, f"rare {number // 6}", "en") for number in range(600)
    ]
    expected = [
        (lang, " ".join(words), count)
        for (lang, words), count in count_ngrams(rows, 3).items()
        if count >= 6
    ]
    assert_same_rows(
        find_frequent_phrases(
            documents(spark, rows), 6, 3, shards, bucket_bytes=100_000
        ),
        expected,
    )


def test_first_pass_prunes_most_candidate_phrases(spark, monkeypatch):
    candidate_dfs = []
    original_bit_table = mining._bit_table
    monkeypatch.setattr(
        mining,
        "_bit_table",
        lambda df, bits: candidate_dfs.append(df) or original_bit_table(df, bits),
    )
    rows = [
        (i, f"{generate_text(i, 100)} all rights reserved", "en") for i in range(300)
    ]
    find_frequent_phrases(documents(spark, rows).repartition(40), 10, 3)
    assert 3 <= candidate_dfs[0].count() < 10


def test_products_beyond_64_bits_are_exact(spark):
    count = 10**15
    left_count = 10**15 + 1
    right_count = 2 * 10**15
    rows = [
        ("en", "", 10**17),
        ("en", "of", left_count),
        ("en", "the", right_count),
        ("en", "of the", count),
    ]
    ranked_df = rank_collocations(
        table(spark, rows, "lang string, phrase string, count bigint")
    )
    assert_same_rows(
        ranked_df,
        [("en", 1, "of the", count, left_count, right_count, 10**17, 499_999)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "en")]])
def test_corpus_without_words(spark, rows):
    assert mine_collocations(documents(spark, rows)).collect() == []
