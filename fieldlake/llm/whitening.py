"""PCA whitening: transform embeddings into uncorrelated components with unit variance.

The mean and covariance are computed in two passes. Vectors are centred before multiplication, so a
large common offset causes no precision loss. Only partial sums are shuffled, one set per task. The
covariance matrix, whose size depends only on the dimensionality, is decomposed on the driver
(``eigen``), and the projection matrix is broadcast.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.expressions import ColumnOrName, as_column
from fieldlake.llm.batches import Batches, lengths_to_offsets
from fieldlake.llm.eigen import leading_eigenpairs

# Limits the covariance matrix on the driver and the broadcast projection to 128 MB each.
MAX_DIMENSIONS = 4096
# Sums of squares of larger entries could overflow.
_MAX_ABS_VALUE = 1e100
# A variance below this fraction of the largest is rounding error, which whitening would amplify.
_MIN_VARIANCE_RATIO = 1e-11


class Moments(NamedTuple):
    """Mean and population covariance (divisor ``count``) of ``count`` vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted model. ``components`` holds unit column vectors, ordered by descending variance."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()


def _has_valid_entries(vector: ColumnOrName) -> Column:
    return F.forall(vector, lambda entry: F.abs(entry.cast("double")) < _MAX_ABS_VALUE)


def _valid_vector_or_null(vector: ColumnOrName, dimensions: int) -> Column:
    """Cast the vector to doubles, or return null if it has the wrong length or an invalid entry."""
    is_valid = (F.array_size(vector) == dimensions) & _has_valid_entries(vector)
    return F.when(is_valid, as_column(vector).cast("array<double>"))


def _sum_arrays(arrays_df: DataFrame) -> np.ndarray:
    """Compute the element-wise sum of a single column of equal-length arrays."""
    entries_df = arrays_df.select(
        F.posexplode(arrays_df.columns[0]).alias("place", "entry")
    )
    sums = entries_df.groupBy("place").agg(F.sum("entry").alias("total")).toArrow()
    return sums.sort_by("place")["total"].to_numpy()


def _as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert to a matrix with one row per non-null vector."""
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors) - vectors.null_count, dimensions)
    )


def compute_moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all valid vectors (see ``whiten``), or empty moments if none exist."""
    lengths_df = df.filter(_has_valid_entries(column)).select(
        F.array_size(column).alias("length")
    )
    counts_df = lengths_df.filter("length > 0").groupBy("length").count()
    dimensions, count = counts_df.orderBy(
        F.desc("count"), F.desc("length")
    ).first() or (0, 0)
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors of {dimensions} entries are longer than {MAX_DIMENSIONS}"
        )
    if not count:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    vectors_df = df.select(_valid_vector_or_null(column, dimensions).alias("vector"))
    initial_mean = _sum_arrays(vectors_df) / count

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = np.zeros(dimensions)
        products = np.zeros((dimensions, dimensions))
        for batch in batches:
            centred = _as_matrix(batch[0], dimensions) - initial_mean
            sums += centred.sum(0)
            products += centred.T @ centred
        yield pa.record_batch(
            {"sums": [np.append(sums, products[np.triu_indices(dimensions)])]}
        )

    means = (
        _sum_arrays(vectors_df.mapInArrow(compute_partial_sums, "sums array<double>"))
        / count
    )
    # The mean of the centred vectors is the rounding error from the first pass; correct for it.
    error = means[:dimensions]
    upper = np.zeros((dimensions, dimensions))
    upper[np.triu_indices(dimensions)] = means[dimensions:]
    return Moments(
        count,
        initial_mean + error,
        upper + np.triu(upper, 1).T - np.outer(error, error),
    )


def fit(
    df: DataFrame, column: str = "embedding", components: int = 32
) -> WhiteningModel:
    """Fit up to ``components`` principal components on all valid vectors.

    Zero-variance directions cannot be whitened and are dropped, so fewer than two distinct vectors
    give no components. For components with equal variance, the orthonormal basis is arbitrary.
    """
    moments = compute_moments(df, column)
    variances, eigenvectors = leading_eigenpairs(moments.covariance, components)
    has_variance = variances > _MIN_VARIANCE_RATIO * variances.max(initial=0)
    return WhiteningModel(
        moments, variances[has_variance], eigenvectors[:, has_variance]
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: the centred vector projected onto each component, in standard deviations.

    The result is null for an invalid vector: one that is null or empty, has a null or non-finite
    entry or one beyond 1e100, or differs from the most common length (ties go to the longer).
    Invalid vectors are also excluded from the fit. Duplicate rows are each counted and preserved.
    An existing ``whitened`` column is replaced, all other columns pass through, and empty input
    gives empty output.
    """
    dimensions, n_components = model.components.shape
    params_bc = df.sparkSession.sparkContext.broadcast(
        (model.moments.mean, model.components / np.sqrt(model.variances))
    )

    def project(vectors: pa.Array) -> pa.Array:
        mean, projection = params_bc.value
        projected = (_as_matrix(vectors, dimensions) - mean) @ projection
        offsets = lengths_to_offsets(
            vectors.is_valid().to_numpy(zero_copy_only=False) * n_components
        )
        return pa.ListArray.from_arrays(
            offsets, projected.ravel(), mask=vectors.is_null()
        )

    valid_vector = F.when(
        F.array_size(column) > 0, _valid_vector_or_null(column, dimensions)
    )
    whitened = F.arrow_udf(project, "array<double>")(valid_vector)
    return df.drop("whitened").withColumn("whitened", whitened)


def max_identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute deviation of the ``whitened`` covariance from the identity."""
    covariance = compute_moments(whitened_df, "whitened").covariance
    return float(abs(covariance - np.eye(len(covariance))).max(initial=0))
