import itertools
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from fundmill.jobs import research
from fundmill.models import categories, clusters, factors
from fundmill.models.vectors import build_return_vectors
from fundmill.queries import models
from fundmill.queries.streams import STREAM_INDEX_RETURNS_SQL
from fundmill.sources.landed import LandedTables
from tests.comparison import assert_same_rows, run_sql
from tests.series import create_quotes_df, generate_random_walks
from tests.tables import write_tables


@pytest.fixture(params=["large", "hostile"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def load_standardised_returns(folder):
    """Load the full matrix of standardised returns as a pandas DataFrame with one row per index."""
    returns = run_sql(STREAM_INDEX_RETURNS_SQL, folder).to_pandas()
    wide = returns.pivot(index="dt", columns="index_code", values="daily_return")
    wide = wide.loc[:, (wide.count() >= 20) & (wide.nunique() > 1)]
    return ((wide - wide.mean()) / wide.std(ddof=0)).fillna(0).T


def assert_leading_factors(actual, matrix):
    singular_vectors, singular_values, _ = np.linalg.svd(
        matrix.to_numpy(), full_matrices=False
    )
    actual = actual.toPandas().pivot(index="index_code", columns="factor")
    assert list(actual.index) == list(matrix.index)
    np.testing.assert_allclose(
        np.abs((actual["loading"] * singular_vectors[:, :3]).sum()), 1, atol=1e-8
    )
    np.testing.assert_allclose(
        actual["variance_share"].iloc[0],
        singular_values[:3] ** 2 / np.sum(singular_values**2),
    )


def test_factors_match_dense_svd(spark, folder):
    assert_leading_factors(
        models.index_return_factors(spark, folder), load_standardised_returns(folder)
    )


def test_small_basis_converges_to_same_factors(spark, sample_folder):
    vectors = build_return_vectors(LandedTables(spark, sample_folder).index_quotes)
    assert_leading_factors(
        factors.compute_return_factors(vectors, 3, basis_width=20),
        load_standardised_returns(sample_folder),
    )


def test_two_distinct_return_series_yield_two_factors_and_two_clusters(spark):
    vectors = build_return_vectors(
        create_quotes_df(
            spark,
            generate_random_walks(families=2, members=6, days=30, noise=0, gaps=0),
        )
    )
    assert_same_rows(
        factors.compute_return_factors(vectors, 3).groupBy("factor").count(),
        [(1, 12), (2, 12)],
    )
    assert_same_rows(
        clusters.index_clusters(vectors, 8).groupBy("cluster_id").count(),
        [("0000", 6), ("0006", 6)],
    )


def test_every_index_is_assigned_to_nearest_centroid(spark, folder):
    matrix = load_standardised_returns(folder)
    assignments = (
        models.index_clusters(spark, folder)
        .toPandas()
        .set_index("index_code")
        .sort_index()
    )
    assert list(assignments.index) == list(matrix.index)
    centroids = matrix.groupby(assignments["cluster_id"]).mean()
    distances = np.square(matrix.to_numpy()[:, None] - centroids.to_numpy()).sum(axis=2)
    assert len(centroids) == 8
    assert all(
        cluster_id == min(members)
        for cluster_id, members in assignments.groupby("cluster_id").groups.items()
    )
    assert list(centroids.index[distances.argmin(axis=1)]) == list(
        assignments["cluster_id"]
    )
    np.testing.assert_allclose(
        assignments["distance"], distances.min(axis=1), atol=1e-8
    )


def test_missing_clusters_are_seeded_from_farthest_indices(spark, monkeypatch):
    vectors = build_return_vectors(
        create_quotes_df(
            spark,
            generate_random_walks(families=3, members=5, days=40, noise=0.1, gaps=0),
        )
    )
    monkeypatch.setattr(
        clusters,
        "_best_centres",
        lambda *_: np.outer([0, 99], np.ones(len(vectors.days))),
    )
    sizes_df = clusters.index_clusters(vectors, 3).groupBy("cluster_id").count()
    assert_same_rows(sizes_df, [("0000", 5), ("0005", 5), ("0010", 5)])


def test_saved_category_model_beats_majority_class_baseline_on_test_set(
    spark, large_folder, outputs
):
    tables = LandedTables(spark, large_folder)
    predictions_df = research.classify_funds(tables, outputs)
    report = outputs.report("category_accuracy").read().first()
    assert report.test_funds >= 50 and report.accuracy > report.baseline + 0.15
    assert predictions_df.where("role = 'unlabelled'").count() > 0
    assert predictions_df.where("predicted_type IS NULL").isEmpty()

    model = RandomForestClassificationModel.load(outputs.path("category_model/v000001"))
    features_df = categories.build_fund_features(tables.vendor_bars, tables.fund_feed)
    assert_same_rows(categories.predict(model, features_df), predictions_df)


def test_category_model_uses_only_training_labels(spark, hostile_folder):
    tables = LandedTables(spark, hostile_folder)
    features_df = categories.build_fund_features(
        tables.vendor_bars, tables.fund_feed
    ).withColumns(
        {
            "role": F.expr("IF(code = 7, 'train', 'test')"),
            "known_type": F.expr("IF(code = 7, 'bond', 'index')"),
        }
    )
    assert {
        row.predicted_type
        for row in categories.predict(
            categories.fit(features_df), features_df
        ).collect()
    } == {"bond"}
    test_df = features_df.where("role = 'test'")
    assert {
        row.predicted_type
        for row in categories.predict(categories.fit(test_df), features_df).collect()
    } == {None}


def test_anomaly_detection_flags_injected_errors_but_not_share_split(spark, tmp_path):
    closes = generate_random_walks(families=4, members=1, days=80, noise=0, gaps=0)
    rng = np.random.default_rng(0)
    closes[3, 40:] /= 2
    primary, vendor = {}, []
    for fund, day in itertools.product(range(4), range(80)):
        close = round(closes[fund, day] * 1e4)
        volume = int(rng.lognormal(12, 0.4))
        dt = date(2024, 1, 1) + timedelta(day)
        primary[fund, day] = {
            "code": fund,
            "dt": dt,
            "close": close,
            "volume": volume,
            "amount": close * volume,
        }
        if fund >= 2:
            vendor.append(
                {
                    "code": f"{fund:06d}.SH",
                    "dt": dt,
                    "close": close / 1e4,
                    "volume": volume,
                }
            )

    # Inject synthetic errors, none of which violates a fixed validation rule.
    injected_errors = {
        (0, 10): (("close", "amount"), 10, "price_spike"),
        (0, 79): (("close", "amount"), 0.1, "price_spike"),
        (1, 20): (("volume", "amount"), 10_000, "unusual_volume"),
        (1, 30): (("amount",), 2, "amount_off_price"),
        (3, 5): (("volume", "amount"), 3, "vendor_volume_differs"),
        (3, 6): (("close", "amount"), 1.003, "vendor_close_differs"),
        **{
            (2, day): (("close", "amount"), 1.5, "vendor_close_differs")
            for day in range(50, 55)
        },
    }
    for key, (fields, factor, _) in injected_errors.items():
        primary[key] |= {name: round(primary[key][name] * factor) for name in fields}

    folder = write_tables(
        tmp_path, primary_bars=list(primary.values()), vendor_bars=vendor
    )
    anomalies_df = (
        models.bar_anomaly_scores(spark, folder)
        .where("suspect")
        .select("code", "dt", "signal")
    )
    assert_same_rows(
        anomalies_df,
        [
            (key[0], primary[key]["dt"], signal)
            for key, (*_, signal) in injected_errors.items()
        ],
    )


def test_anomaly_scores_are_finite_and_anomaly_rate_is_low(
    spark, large_folder, hostile_folder
):
    for folder in (hostile_folder, large_folder):
        scores = models.bar_anomaly_scores(spark, folder).toArrow()
        assert np.isfinite(scores["score"]).all()
    assert 0 < np.mean(scores["suspect"]) < 0.005
