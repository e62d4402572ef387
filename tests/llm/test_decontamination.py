import hashlib
import math
import re
import tracemalloc
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundmill.llm import decontamination
from fundmill.llm.decontamination import find_contamination, remove_contamination
from fundmill.llm.queries import benchmark_overlap
from fundmill.llm.suffix_automaton import SuffixAutomaton
from fundmill.llm.words import NON_ALPHANUMERIC, split_words
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    sample_rows,
    table,
    with_conflicting_columns,
)
from tests.plans import physical_plan


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_overlap(
    docs: list[tuple], items: list[tuple], window: int = 10, coverage: float = 1.0
) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, words_of(text)) for item_id, text in items if words_of(text)
    ):
        size = min(window, math.ceil(coverage * len(words)))
        for start in range(len(words) - size + 1):
            ngram_index[words[start : start + size]].update(
                [] if item_id is None else [str(item_id)]
            )
    result = []
    sizes = {len(ngram) for ngram in ngram_index}
    for doc_id, words in ((doc_id, words_of(text)) for doc_id, text in docs):
        spans = [
            (pos, pos + size) for size in sizes for pos in range(len(words) - size + 1)
        ]
        hits = [(start, end) for start, end in spans if words[start:end] in ngram_index]
        matched_item_ids = sorted(
            {
                item_id
                for start, end in hits
                for item_id in ngram_index[words[start:end]]
            }
        )
        result.append(
            (
                doc_id,
                len(words),
                len({pos for hit in hits for pos in range(*hit)}),
                matched_item_ids,
            )
        )
    return result


def benchmark(spark, items):
    return with_conflicting_columns(table(spark, items, "item_id bigint, text string"))


@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=20))
@settings(deadline=None, max_examples=300)
def test_automaton_tracks_the_longest_match(items, text):
    automaton = SuffixAutomaton([item.encode() for item in items])
    expected = [
        max(
            (
                end - start
                for start in range(end)
                if any(text[start:end] in item for item in items)
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        length for _, length in automaton.longest_matches(text.encode())
    ] == expected
    assert len(automaton) <= 2 * len("".join(items)) + 1


def build_matcher(
    texts: list[str], window: int = 10, coverage: float = 1.0
) -> decontamination._Matcher:
    columns = {"item_id": [str(i) for i in range(len(texts))], "text": texts}
    return decontamination._Matcher(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.string()))),
        window,
        coverage,
    )


@given(
    st.lists(st.text("abc", max_size=14).map(" ".join), max_size=6),
    st.lists(st.text("abcd", max_size=30).map(" ".join), min_size=1, max_size=4),
    st.integers(1, 6),
    st.sampled_from([0.3, 0.6, 1.0]),
)
@settings(deadline=None, max_examples=400)
def test_hits_for_arbitrary_items_match_ngram_reference(items, texts, window, coverage):
    hits_by_row = build_matcher(items, window, coverage).hits_by_row(
        split_words(pa.array(texts), NON_ALPHANUMERIC)
    )
    reference_rows = reference_overlap(
        list(enumerate(texts)), list(enumerate(items)), window, coverage
    )
    summaries = {
        row: (sum(end - start for start, end in hits.runs()), hits.items)
        for row, hits in hits_by_row.items()
    }
    assert summaries == {
        row: (n_hit, set(item_ids))
        for row, _, n_hit, item_ids in reference_rows
        if n_hit
    }


def test_matcher_memory_per_word_is_bounded():
    texts = [generate_text(i, 50) for i in range(200)]
    build_matcher(texts[:1])
    tracemalloc.start()
    try:
        matcher = build_matcher(texts)
        allocated_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    n_words = sum(len(words_of(text)) for text in texts)
    assert len(matcher.automaton) > n_words and allocated_bytes < 140 * n_words


def test_sample_matches_ngram_reference(spark, sample_folder):
    reference_rows = reference_overlap(
        sample_rows(sample_folder, "documents"), sample_rows(sample_folder, "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        benchmark_overlap(spark, sample_folder).drop("longest_match"), expected
    )


@pytest.mark.parametrize(
    "window, coverage, automaton_bytes",
    [(10, 1.0, 2**20), (5, 1.0, 700), (6, 0.6, 2**20)],
)
def test_edge_case_rows_and_dense_overlaps_match_ngram_reference(
    spark, window, coverage, automaton_bytes
):
    items = [(i % 25, generate_text(i, 3 + i, vocabulary=3)) for i in range(30)]
    items += [
        (40, None),
        (41, "?!"),
        (42, "ONE"),
        (None, generate_text(5, 12)),
        (43, "中文 it"),
        (43, "中文 it"),
    ]
    docs = EDGE_CASE_DOCUMENTS + [
        (100 + i, generate_text(-i - 99, 2 * i, vocabulary=3)) for i in range(60)
    ]
    result_df = find_contamination(
        documents(spark, docs),
        benchmark(spark, items),
        window,
        coverage,
        automaton_bytes,
    )
    expected = reference_overlap(docs, items, window, coverage)
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_redacts_matched_spans_and_drops_heavily_contaminated_documents(spark):
    item = " ".join(f"w{i}" for i in range(14))
    filler = "é😀 " * 40
    head, tail = item.split(" w7 ")
    rows = [
        (20, f"{filler}{head} {item.upper().replace(' ', ', ')}! w7 {tail}"),
        (21, f"so {item}"),
        (22, head),
    ]
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS + rows)
    benchmark_df = benchmark(spark, [(1, item)])
    cleaned_df = remove_contamination(docs_df, benchmark_df)
    assert (
        cleaned_df.dtypes == docs_df.dtypes
        and physical_plan(cleaned_df).count("in_slices(") == 1
    )
    assert_same_rows(
        cleaned_df,
        documents(
            spark,
            [*EDGE_CASE_DOCUMENTS, (20, f"{filler}{head} […]! w7 {tail}"), (22, head)],
        ),
    )
    assert {
        row.longest_match for row in find_contamination(docs_df, benchmark_df).collect()
    } == {0, 14}
    assert {
        row.n_hit for row in find_contamination(cleaned_df, benchmark_df).collect()
    } == {0}


def test_multiple_automata_stage_only_hits_and_match_single_automaton(
    spark, monkeypatch
):
    staged_dfs = []
    original_stage = decontamination.stage
    monkeypatch.setattr(
        decontamination,
        "stage",
        lambda df: staged_dfs.append(original_stage(df)) or staged_dfs[-1],
    )
    items = [(i, generate_text(i, 12)) for i in range(50, 58)]
    contaminated_rows = 2 * [
        (20, f" {generate_text(0, 30)} ".join(text for _, text in items))
    ]
    docs_df = documents(
        spark,
        [
            *contaminated_rows,
            *((100 + i, generate_text(100 + i, 30)) for i in range(500)),
        ],
    )
    cleaned_df = remove_contamination(
        docs_df, benchmark(spark, items), automaton_bytes=300
    )
    assert_same_rows(cleaned_df, remove_contamination(docs_df, benchmark(spark, items)))
    assert len(staged_dfs) > 2 and max(df.count() for df in staged_dfs) == 2


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    assert_same_rows(remove_contamination(docs_df, benchmark(spark, [])), docs_df)
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "some words")])
        ).collect()
        == []
    )
