"""Extract the leading factors of index returns using a distributed singular value decomposition (SVD).

The matrix A has one row per index and stays distributed. Only products of the form `A.T @ A @ B` are collected to the
driver. Their size depends on the number of dates, not the number of indices.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.models.vectors import ReturnVectors
from fundmill.operators.tiles import iter_dense_batches
from fundmill.tasks import Batches

MAX_BASIS_WIDTH = 512
MAX_ITERATIONS = 200
TOLERANCE = 1e-9

# Squared singular values below this fraction of the largest are treated as rounding error.
NOISE_FLOOR = 1e-12


def _gram_product(vectors: ReturnVectors, basis: np.ndarray) -> np.ndarray:
    """Compute `A.T @ A @ basis` as per-partition partial sums, then add them element-wise in a shuffle."""
    days = vectors.days

    def compute_partial_sum(batches: Batches) -> Batches:
        total = np.zeros(basis.shape)
        for _, matrix in iter_dense_batches(batches, days, fill=0.0):
            total += matrix.T @ (matrix @ basis)
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = vectors.series.mapInArrow(
        compute_partial_sum, "cell bigint, value double"
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return cells.sort_by("cell")["value"].to_numpy().reshape(basis.shape)


def _compute_top_eigenpairs(
    vectors: ReturnVectors, n_factors: int, basis_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the largest eigenvalues of `A.T @ A` and their eigenvectors by subspace iteration.

    The first iteration is exact if the basis width equals the number of dates.
    """
    n_dates = len(vectors.days)
    product = np.random.default_rng(0).standard_normal(
        (n_dates, min(n_dates, max(basis_width, n_factors)))
    )
    for _ in range(MAX_ITERATIONS):
        basis = np.linalg.qr(product).Q
        product = _gram_product(vectors, basis)
        eigenvalues, rotation = np.linalg.eigh(basis.T @ product)
        eigenvalues = eigenvalues[::-1][:n_factors]
        rotation = rotation[:, ::-1][:, :n_factors]
        eigenvectors = basis @ rotation
        if (
            np.linalg.norm(product @ rotation - eigenvectors * eigenvalues)
            <= TOLERANCE * eigenvalues[0]
        ):
            above_noise_floor = eigenvalues > NOISE_FLOOR * eigenvalues[0]
            return eigenvalues[above_noise_floor], eigenvectors[:, above_noise_floor]
    raise RuntimeError(f"The leading factors did not settle in {MAX_ITERATIONS} passes")


def compute_return_factors(
    vectors: ReturnVectors, n_factors: int, basis_width: int = MAX_BASIS_WIDTH
) -> DataFrame:
    """Return each index's `loading` on the top `n_factors` factors, along with each factor's `variance_share`.

    Each factor's loadings have unit norm. Its sign is chosen so that its largest absolute daily move is positive.
    """
    schema = "index_code string, factor int, loading double, variance_share double"
    days = vectors.days
    if not len(days):
        return vectors.series.sparkSession.createDataFrame([], schema)
    eigenvalues, eigenvectors = _compute_top_eigenpairs(vectors, n_factors, basis_width)
    signs = np.sign(
        np.take_along_axis(
            eigenvectors, np.abs(eigenvectors).argmax(axis=0)[None], axis=0
        )
    )
    weights = eigenvectors * signs / np.sqrt(eigenvalues)
    # Standardised returns have a mean square of 1, so the total sum of squares equals the number of observations.
    variance_shares = eigenvalues / vectors.series.agg(F.sum(F.size("days"))).first()[0]

    def project_batches(batches: Batches) -> Batches:
        for batch, matrix in iter_dense_batches(batches, days, fill=0.0):
            for factor, (loadings, variance_share) in enumerate(
                zip((matrix @ weights).T, variance_shares), start=1
            ):
                yield pa.record_batch(
                    {
                        "index_code": batch["key"],
                        "factor": np.full(len(matrix), factor, np.int32),
                        "loading": loadings,
                        "variance_share": np.full(len(matrix), variance_share),
                    }
                )

    return vectors.series.mapInArrow(project_batches, schema)
