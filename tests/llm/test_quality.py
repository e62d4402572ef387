import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from fundmill.llm import additive_model, quality
from fundmill.llm.additive_model import fit_additive_model
from fundmill.llm.quality import filter_by_quality, score_quality, train_quality_model
from fundmill.llm.queries import quality_scores
from fundmill.llm.tables import read_table
from fundmill.llm.text_features import FEATURES, extract_text_features
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    sample_rows,
    table,
    with_conflicting_columns,
)
from tests.llm.plain_model import fit_reference_model

# The low-quality documents are synthetic test data.
HIGH_QUALITY_DOCS = [(100 + i, generate_text(i, 20 + i)) for i in range(60)]
LOW_QUALITY_DOCS = [
    (200 + i, generate_text(i, 20 + i).upper().replace(" ", "!! ")) for i in range(40)
]


def labels(spark, rows):
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, quality int"))


def test_held_out_accuracy(spark, large_folder):
    true_labels = dict(sample_rows(large_folder, "labels"))
    scored_rows = quality_scores(spark, large_folder).collect()
    assert len(scored_rows) == len(sample_rows(large_folder, "documents"))
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    held_out = [
        (row.predicted, true_labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean([label for _, label in held_out]) < 0.9
    assert np.mean([predicted == label for predicted, label in held_out]) > 0.95


def test_held_out_labels_do_not_change_the_scores(spark, sample_folder, tmp_path):
    original_labels = sample_rows(sample_folder, "labels")
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2))
        for doc_id, label in original_labels
    ]
    table(spark, flipped_labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, sample_folder, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        quality_scores(spark, str(tmp_path)), quality_scores(spark, sample_folder)
    )


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(0).normal(size=(4_000, 5))
    targets = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)
    main_effects_model, pairwise_model = (
        fit_additive_model(features[:3_000], targets[:3_000], pairs) for pairs in (0, 1)
    )
    assert [term for term in pairwise_model.tables if len(term) == 2] == [(1, 3)]
    assert (
        np.mean((main_effects_model.predict(features[3_000:]) > 0.5) == targets[3_000:])
        < 0.6
    )
    assert (
        np.mean((pairwise_model.predict(features[3_000:]) > 0.5) == targets[3_000:])
        > 0.95
    )


def test_lookup_tables_match_reference_boosted_trees(monkeypatch):
    monkeypatch.setattr(additive_model, "BINS", 16)
    features = np.random.default_rng(1).normal(size=(260, 3))
    targets = (
        ((features[:, 0] > 0) != (features[:, 2] > 0)) | (features[:, 1] > 0.7)
    ).astype(float)
    model = fit_additive_model(features[:200], targets[:200], pairs=1, cycles=4)
    reference_predict = fit_reference_model(
        features[:200].tolist(),
        targets[:200].tolist(),
        [*map(list, model.edges)],
        pairs=1,
        cycles=4,
    )
    assert np.ptp(model.tables[(1,)]) > 0 and np.ptp(model.tables[0, 2]) > 0
    assert model.predict(features) == pytest.approx(
        list(map(reference_predict, features.tolist()))
    )


def test_document_scores_match_reference_boosted_trees(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "fit_additive_model", partial(fit_additive_model, pairs=0, cycles=3)
    )
    rows = HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCUMENTS
    targets = [1] * len(HIGH_QUALITY_DOCS) + [0] * len(LOW_QUALITY_DOCS)
    docs_df = documents(spark, rows)
    model = train_quality_model(
        docs_df,
        labels(spark, [(doc_id, label) for (doc_id, _), label in zip(rows, targets)]),
    )
    features = [
        extract_text_features(pa.array([text or ""]))[0].tolist() for _, text in rows
    ]
    reference_predict = fit_reference_model(
        features[: len(targets)],
        targets,
        [edges.tolist() for edges in model.edges],
        pairs=0,
        cycles=3,
    )
    assert_same_rows(
        score_quality(docs_df, model),
        [
            (doc_id, reference_predict(vector))
            for (doc_id, _), vector in zip(rows, features)
        ],
    )


def test_features_match_expected_values_regardless_of_batching():
    texts = ["", "b", "b B c.\nb B c.\nd|", "\n"]
    batch_features = extract_text_features(pa.array(texts))
    assert batch_features.tolist() == [
        extract_text_features(pa.array([text]))[0].tolist() for text in texts
    ]
    expected = {
        "upper_case_share": 2 / 16,
        "distinct_word_share": 3 / 7,
        "stutter_share": 2 / 7,
    }
    expected |= {"repeated_line_share": 1 / 3, "finished_line_share": 2 / 3}
    assert {
        name: batch_features[2, FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not batch_features[0].any()


def test_edge_case_rows_and_training_row_limit(spark):
    rows = EDGE_CASE_DOCUMENTS + HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS
    label_rows = [(doc_id, 1) for doc_id, _ in HIGH_QUALITY_DOCS] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS
    ]
    label_rows += [
        (None, 1),
        (4, None),
        (3, 7),
        (8, 1),
        (8, 0),
        *((doc_id, 0) for doc_id in range(1_000, 3_000)),
    ]
    docs_df = documents(spark, rows)
    assert train_quality_model(docs_df, labels(spark, label_rows)).training_rows == 101
    model = train_quality_model(
        docs_df, labels(spark, label_rows), max_training_rows=40
    )
    assert model.training_rows == 40

    scores = model.predict(
        extract_text_features(pa.array([text or "" for _, text in rows]))
    )
    assert_same_rows(
        score_quality(docs_df, model),
        [(doc_id, float(score)) for (doc_id, _), score in zip(rows, scores)],
    )
    expected_rows = [row for row, score in zip(rows, scores) if score >= 0.7]
    assert set(HIGH_QUALITY_DOCS) <= set(expected_rows) and not set(
        LOW_QUALITY_DOCS
    ) & set(expected_rows)
    assert_same_rows(filter_by_quality(docs_df, model), documents(spark, expected_rows))


def test_empty_tables(spark):
    docs_df = documents(spark, LOW_QUALITY_DOCS)
    empty_df = documents(spark, [])
    model = train_quality_model(docs_df, labels(spark, []))
    assert {row.score for row in score_quality(docs_df, model).collect()} == {0.5}
    assert filter_by_quality(docs_df, model).count() == len(LOW_QUALITY_DOCS)
    assert (
        score_quality(
            empty_df, train_quality_model(empty_df, labels(spark, [(1, 1)]))
        ).collect()
        == []
    )
