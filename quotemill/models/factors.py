"""Extract common factors from all coins' daily returns with a truncated singular value decomposition (SVD).

The factors are the leading eigenvectors of the coin-by-day matrix's Gram matrix, which is never materialized.
Block Lanczos iteration only needs its product with a few day-indexed vectors at a time. The product is summed
across tasks, so neither the executors nor the driver hold more than a few values per day.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from quotemill.analytics.return_vectors import calendar, to_matrix

RETURN_LIMIT = 0.25
_CLIPPED_RETURN_EXPR = (
    f"greatest(-{RETURN_LIMIT}D, least({RETURN_LIMIT}D, daily_return))"
)

# Extra vectors per block beyond the requested factors, and the number of basis blocks retained between iterations.
_OVERSAMPLING_VECTORS = 29
_RETAINED_BASIS_BLOCKS = 3

# Convergence tolerance for a factor's residual, relative to the largest eigenvalue.
_TOLERANCE = 1e-11


def _to_clipped_matrix(batch: pa.RecordBatch, days: np.ndarray) -> np.ndarray:
    return to_matrix(batch, days).clip(-RETURN_LIMIT, RETURN_LIMIT)


def _multiply_gram_matrix(
    vectors: DataFrame, days: np.ndarray, block: np.ndarray
) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(block)
        for batch in batches:
            matrix = _to_clipped_matrix(batch, days)
            product += matrix.T @ (matrix @ block)
        yield pa.record_batch(
            {"cell": np.arange(product.size), "value": product.ravel()}
        )

    sums = (
        vectors.mapInArrow(compute_partial_sums, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
    )
    return np.asarray(sums.toArrow().sort_by("cell").column(1)).reshape(block.shape)


def _compute_leading_eigenvectors(
    vectors: DataFrame, days: np.ndarray, num_factors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``num_factors`` eigenvalues and eigenvectors. Each iteration extends the basis with the residuals."""
    block_size = num_factors + _OVERSAMPLING_VECTORS
    basis = gram_products = np.empty((len(days), 0))
    eigenvalues = np.empty(0)
    residuals = np.random.default_rng(0).normal(size=(len(days), block_size))
    while basis.shape[1] < len(days):
        block = np.linalg.qr(np.hstack([basis, residuals[:, :block_size]])).Q[
            :, basis.shape[1] :
        ]
        basis, gram_products = np.hstack([basis, block]), np.hstack(
            [gram_products, _multiply_gram_matrix(vectors, days, block)]
        )
        eigenvalues, rotation = (
            part[..., ::-1][..., : _RETAINED_BASIS_BLOCKS * block_size]
            for part in np.linalg.eigh(basis.T @ gram_products)
        )
        basis, gram_products = basis @ rotation, gram_products @ rotation
        residuals = gram_products - basis * eigenvalues
        if np.abs(residuals[:, :num_factors]).max() <= _TOLERANCE * eigenvalues[0]:
            break
    return eigenvalues[:num_factors], basis[:, :num_factors]


def fit_factors(vectors: DataFrame, num_factors: int = 3) -> DataFrame:
    """Fit factors to ``return_vectors`` and return each factor's ``explained_share`` and daily ``value``.

    Each factor is a unit vector, signed so that its largest-magnitude entry is positive.
    """
    days = calendar(vectors)
    eigenvalues, eigenvectors = _compute_leading_eigenvectors(
        vectors, days, num_factors
    )
    returns = vectors.selectExpr("explode(returns) as daily_return")
    sum_of_squares = returns.selectExpr(
        f"coalesce(sum(pow({_CLIPPED_RETURN_EXPR}, 2)), 0)"
    ).first()[0]
    nonzero_indices = np.flatnonzero(
        eigenvalues > sum_of_squares * len(days) * np.finfo(float).eps
    )
    signed_vectors = [
        vector * np.sign(vector[np.abs(vector).argmax()])
        for vector in eigenvectors.T[nonzero_indices]
    ]
    columns = {
        "factor": np.arange(1, len(nonzero_indices) + 1, dtype=np.int32).repeat(
            len(days)
        ),
        "explained_share": (eigenvalues[nonzero_indices] / sum_of_squares).repeat(
            len(days)
        ),
        "extract_date": pa.array(np.tile(days, len(nonzero_indices)), pa.date32()),
        "value": np.ravel(signed_vectors),
    }
    return vectors.sparkSession.createDataFrame(pa.table(columns))


def compute_exposures(vectors: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute each coin's ``exposure`` to each factor. Factors have only a few rows per day, so they are broadcast."""
    returns = vectors.selectExpr(
        "coin_id", "inline(arrays_zip(days, returns)) as (day, daily_return)"
    )
    return (
        returns.join(broadcast(factors), expr("day = unix_date(extract_date)"))
        .groupBy("coin_id", "factor", "explained_share")
        .agg(expr(f"sum({_CLIPPED_RETURN_EXPR} * value) as exposure"))
    )
