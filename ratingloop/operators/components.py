"""Principal component analysis (PCA) of a sparse matrix with any number of features.

The covariance matrix is never materialized. A few dozen basis vectors are stored as a DataFrame with one row per
feature and refined with LOBPCG (Knyazev, 2001) until the requested eigenvectors converge. Only their small matrix
of inner products is collected to the driver. If the basis spans all features, the first iteration is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, desc, expr, lit

from ratingloop.errors import JobError
from ratingloop.execution import materialize, create_scratch_path
from ratingloop.functions.vectors import to_sql_array, weighted_sum
from ratingloop.operators.joins import lookup
from ratingloop.operators.ordering import with_row_number
from ratingloop.sources.parquet import write_parquet

# Use a full basis up to this many features. Above that, iterate on a subspace of at least _SUBSPACE_SIZE vectors.
_MAX_FULL_BASIS_FEATURES = 128
_SUBSPACE_SIZE = 21
_MAX_ITERATIONS = 200

# Residual tolerance, relative to the largest variance. Rounding error alone can reach a tenth of this.
_TOLERANCE = 1e-8

# Unit vectors this close to linear dependence contribute only rounding error.
_LINEAR_DEPENDENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class PcaProjection:
    """Projected rows, the explained variance ratio of each component, and the total variance."""

    rows: DataFrame
    variance_shares: list[float | None]
    total_variance: float


def principal_components(
    rows: DataFrame, entries_df: DataFrame, key: str, column: str, n_components: int
) -> PcaProjection:
    """Add ``column`` to ``rows`` with their centred, unscaled vectors projected onto the leading components.

    ``entries_df`` holds the sparse vectors as ``key``, ``feature``, ``value`` and ``copies`` (the number of rows with
    that key); missing entries are 0. ``n_components`` is capped at the number of features, and each component's sign
    makes its largest-magnitude loading positive. Zero-variance input projects to zeros, with None variance ratios.
    """
    n_rows = rows.count()
    moments = [
        expr(f"sum(copies * {term}) / {n_rows}") for term in ("value", "value * value")
    ]
    stats_df = entries_df.groupBy("feature").agg(
        moments[0].alias("mean"), (moments[1] - moments[0] ** 2).alias("variance")
    )
    ranked_df = with_row_number(stats_df, [desc("variance"), "feature"])
    features = write_parquet(
        ranked_df,
        create_scratch_path(rows.sparkSession, "features"),
        variance=F.sum("variance"),
    )
    n_components, total_variance = (
        min(n_components, features.count),
        features.measures["variance"],
    )
    if not total_variance or total_variance < np.finfo(float).eps:
        return PcaProjection(
            rows.withColumn(column, array_repeat(lit(0.0), n_components)),
            [None] * n_components,
            0.0,
        )

    loadings_df, variances = _compute_eigenvectors(
        entries_df, key, features.rows, features.count, n_rows, n_components
    )
    signs = ", ".join(
        f"sign(max_by(vector[{i}], abs(vector[{i}])))" for i in range(n_components)
    )
    signs, centre = loadings_df.agg(
        expr(f"array({signs})"), weighted_sum("vector", "mean", n_components)
    ).first()
    sums_df = materialize(
        _multiply_by_basis(
            entries_df, key, loadings_df, n_components
        ).withColumnRenamed("vector", "_sums")
    )
    centred_sql = f"transform({to_sql_array(centre)}, (mean, n) -> {to_sql_array(signs)}[n] * (coalesce(_sums[n], 0D) - mean))"
    projected_df = lookup(rows, sums_df, [key]).select(
        *rows.columns, expr(centred_sql).alias(column)
    )
    return PcaProjection(
        projected_df, (variances.clip(0) / total_variance).tolist(), total_variance
    )


def _compute_eigenvectors(
    entries_df: DataFrame,
    key: str,
    features: DataFrame,
    n_features: int,
    n_rows: int,
    wanted: int,
) -> tuple[DataFrame, np.ndarray]:
    """Return each feature's loadings as ``vector``, and the variances of the top ``wanted`` components."""
    block_size = basis_size = (
        n_features
        if n_features <= _MAX_FULL_BASIS_FEATURES
        else min(n_features, max(_SUBSPACE_SIZE, 2 * wanted))
    )
    init_sql = f"if(position <= {block_size}, double(position = n), xxhash64(feature, n) / {2.0**63 * n_features**0.5!r}D)"
    basis_df = features.selectExpr(
        "feature",
        "mean",
        f"transform(sequence(1, {block_size}), n -> {init_sql}) AS vector",
    )
    for _ in range(_MAX_ITERATIONS):
        scores_df = lookup(
            entries_df,
            materialize(_multiply_by_basis(entries_df, key, basis_df, basis_size)),
            [key],
            "inner",
        )
        product = weighted_sum("vector", f"(value * copies / {n_rows})", basis_size)
        products_df = scores_df.groupBy("feature").agg(product.alias("image"))
        concat_sql = "concat(vector, image, array(mean)) AS vector"
        state_df = materialize(
            basis_df.join(products_df, "feature").selectExpr(
                "feature", "mean", concat_sql
            )
        )
        gram, moments, means = np.split(
            _compute_inner_products(state_df, basis_size),
            [basis_size, 2 * basis_size],
            axis=1,
        )
        variances, coeffs = _solve_rayleigh_ritz(
            gram, moments - means @ means.T, block_size
        )
        padding = np.zeros((basis_size + 1, block_size))
        residuals = np.sqrt(gram.diagonal()[block_size : block_size + wanted])
        if (
            block_size == n_features
            or basis_size > block_size
            and residuals.max() <= _TOLERANCE * variances[0]
        ):
            return (
                materialize(
                    _apply_coefficients(
                        state_df, np.vstack([coeffs, padding])[:, :wanted]
                    )
                ),
                variances[:wanted],
            )
        step_coeffs = coeffs * (np.arange(basis_size) >= block_size)[:, None]
        directions = [
            [coeffs, padding],
            [-coeffs * variances, coeffs, -means.T @ coeffs],
            [step_coeffs, padding],
        ]
        basis_df = materialize(
            _apply_coefficients(
                state_df, np.hstack([np.vstack(parts) for parts in directions])
            )
        )
        basis_size = 3 * block_size
    raise JobError(
        f"the principal components did not settle within {_MAX_ITERATIONS} rounds"
    )


def _solve_rayleigh_ritz(
    gram: np.ndarray, covariance: np.ndarray, n_vectors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest Ritz values (variances) in a subspace and the coefficients of their orthonormal vectors."""
    norms = np.sqrt(gram.diagonal())
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)[:, None]
    eigenvalues, eigenvectors = np.linalg.eigh(gram * scale * scale.T)
    orthonormal = (
        scale
        * eigenvectors[:, eigenvalues > _LINEAR_DEPENDENCE_TOLERANCE]
        / np.sqrt(eigenvalues[eigenvalues > _LINEAR_DEPENDENCE_TOLERANCE])
    )
    variances, coeffs = np.linalg.eigh(
        orthonormal.T @ (covariance + covariance.T) @ orthonormal / 2
    )
    return variances[::-1][:n_vectors], orthonormal @ coeffs[:, ::-1][:, :n_vectors]


def _multiply_by_basis(
    entries_df: DataFrame, key: str, basis_df: DataFrame, basis_size: int
) -> DataFrame:
    """Multiply the sparse matrix by the basis, returning one ``vector`` per key."""
    joined_df = lookup(
        entries_df, basis_df.select("feature", "vector"), ["feature"], "inner"
    )
    return joined_df.groupBy(key).agg(
        weighted_sum("vector", "value", basis_size).alias("vector")
    )


def _compute_inner_products(state_df: DataFrame, basis_size: int) -> np.ndarray:
    """Return the inner products of the first ``basis_size`` matrix columns with all ``2 * basis_size + 1``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            yield pa.record_batch(
                {
                    "row": np.arange(basis_size),
                    "products": list(matrix[:, :basis_size].T @ matrix),
                }
            )

    partial_products_df = state_df.mapInArrow(
        multiply, "row LONG, products ARRAY<DOUBLE>"
    )
    sums = (
        partial_products_df.groupBy("row")
        .agg(weighted_sum("products", "1", 2 * basis_size + 1))
        .collect()
    )
    return np.array([products for _, products in sorted(sums)])


def _apply_coefficients(state_df: DataFrame, coeffs: np.ndarray) -> DataFrame:
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            yield batch.drop_columns(["vector"]).append_column(
                "vector", pa.array(list(matrix @ coeffs))
            )

    return state_df.mapInArrow(multiply, state_df.schema)
