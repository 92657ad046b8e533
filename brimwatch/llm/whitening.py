"""PCA whitening for embeddings: center them and scale their leading principal components to unit variance.

Spark makes two passes over the vectors, one for the mean and one for the covariance. Each task accumulates partial
sums as it reads, and a second stage reduces them by matrix row. Only one square matrix, with a row and column per
dimension, is therefore collected to the driver. Its leading eigenpairs are computed by `spectrum`.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brimwatch.functions.columns import prevent_pushdown
from brimwatch.llm.arrays import sizes_to_offsets, to_list_array
from brimwatch.llm.spectrum import leading_eigenpairs
from brimwatch.session import materialize, temporary_stages

_MATRIX_ROW_SCHEMA = "number bigint, sums array<double>"
_MODEL_SCHEMA = pa.schema(
    {
        "count": pa.int64(),
        "sums": pa.list_(pa.float64()),
        "components": pa.list_(pa.list_(pa.float64())),
        "variances": pa.list_(pa.float64()),
        "total_variance": pa.float64(),
        "identity_error": pa.float64(),
    }
)


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """A PCA whitening model fitted by `fit_whitening`.

    Attributes:
        count: the number of training vectors.
        sums: the per-dimension sums of the training vectors. Exact for integer values.
        components: unit eigenvectors of the covariance matrix, one per row, in descending eigenvalue order.
        variances: the corresponding eigenvalues. The covariance is normalized by `count`.
        total_variance: the trace of the covariance matrix.
        identity_error: the maximum absolute difference between the whitened training covariance and the identity.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def apply(self, vector: Column | str) -> Column:
        """Whiten a vector column, giving one element per component. Invalid or wrong-length vectors become null."""
        mean = self.sums / max(self.count, 1)
        projection = self.components.T / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            whitened = (_to_matrix(vectors.drop_null(), len(mean)) - mean) @ projection
            lengths = (
                vectors.is_valid().to_numpy(zero_copy_only=False) * projection.shape[1]
            )
            return pa.ListArray.from_arrays(
                sizes_to_offsets(lengths), whitened.ravel(), mask=vectors.is_null()
            )

        doubles = as_doubles(vector)
        return project(
            F.when(is_valid_vector(doubles) & (F.size(doubles) == len(mean)), doubles)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new one-row Parquet table. Later queries must use the same components as the corpus."""
        fields = {
            name: [np.asarray(getattr(self, name)).tolist()]
            for name in _MODEL_SCHEMA.names
        }
        spark.createDataFrame(pa.table(fields, _MODEL_SCHEMA)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a bit-identical copy of the model written by `save`."""
        [fields] = spark.read.parquet(path).toArrow().to_pylist()
        sums = np.array(fields["sums"])
        variances = np.array(fields["variances"])
        components = np.reshape(fields["components"], (len(variances), len(sums)))
        return cls(
            **fields | {"sums": sums, "components": components, "variances": variances}
        )


def as_doubles(vector: Column | str) -> Column:
    return (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-empty and contains only finite numbers. Spark orders NaN above all other values."""
    has_nulls = F.array_contains(vector, np.inf).isNull()
    return (
        ~has_nulls & (F.array_max(vector) < np.inf) & (F.array_min(vector) > -np.inf)
    ).eqNullSafe(True)


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), width)


def _sum_block_matrices(
    vectors: DataFrame, dim: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `block_fn` to each block of `vectors` and sum the `dim`-column results. `vectors` must not be empty."""

    def to_batches(rows: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.record_batch(
                {
                    "number": list(rows),
                    "sums": to_list_array(list(rows.values()), np.float64),
                }
            )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(block_fn(_to_matrix(batch["vector"], dim)) for batch in batches)
        return to_batches(dict(enumerate(total)) if np.ndim(total) else {})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = {}
        for batch in batches:
            for row_index, sums in zip(
                batch["number"].to_pylist(), _to_matrix(batch["sums"], dim)
            ):
                rows[row_index] = rows.get(row_index, 0) + sums
        return to_batches(rows)

    summed = (
        vectors.mapInArrow(sum_partition, _MATRIX_ROW_SCHEMA)
        .repartition("number")
        .mapInArrow(merge_partial_sums, _MATRIX_ROW_SCHEMA)
    )
    return _to_matrix(summed.toArrow().sort_by("number")["sums"].combine_chunks(), dim)


def _compute_covariance(
    vectors: DataFrame, count: int, center: np.ndarray
) -> np.ndarray:
    """Compute the covariance of `count` vectors, subtracting `center` (at or near their mean) before multiplying."""

    def compute_block_moments(block: np.ndarray) -> np.ndarray:
        centered = block - center
        return np.vstack([centered.sum(axis=0), centered.T @ centered])

    moments = _sum_block_matrices(vectors, len(center), compute_block_moments) / count
    return moments[1:] - np.outer(moments[0], moments[0])


def fit_whitening(
    df: DataFrame, vector: Column | str, n_components: int, distinct: bool = True
) -> WhiteningModel:
    """Fit a whitening model with the top `n_components` components on all valid vectors in an array column of `df`.

    If `distinct` is true, vectors are deduplicated so that a heavily duplicated text cannot dominate the components.

    Vectors that are null or empty, or contain a null, NaN or infinity, are excluded. So are vectors whose length is not
    the most common one, with ties going to the longest. Zero-variance directions cannot be scaled, so the model may
    have fewer components than requested, and has none for empty input or a single vector. Repeated eigenvalues get an
    arbitrary orthogonal basis of their eigenspace. Other columns are ignored, regardless of their names.
    """
    if n_components < 1:
        raise ValueError("components must be at least 1")
    valid_vectors = df.select(
        prevent_pushdown(as_doubles(vector)).alias("vector")
    ).filter(is_valid_vector(F.col("vector")))
    with temporary_stages(df.sparkSession):
        vectors = materialize(valid_vectors.distinct()) if distinct else valid_vectors
        length_counts = vectors.groupBy(F.size("vector").alias("size")).count()
        dim, count = length_counts.orderBy(F.desc("count"), F.desc("size")).first() or (
            0,
            0,
        )
        if count == 0:
            return WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
        vectors = vectors.filter(F.size("vector") == dim)
        [sums] = _sum_block_matrices(
            vectors, dim, lambda block: block.sum(axis=0, keepdims=True)
        )
        covariance = _compute_covariance(vectors, count, sums / count)

        eigenpairs = leading_eigenpairs(covariance, n_components)
        components = np.reshape([pair.vector for pair in eigenpairs], (-1, dim))
        variances = [pair.value for pair in eigenpairs]
        model = WhiteningModel(
            count, sums, components, np.array(variances), float(np.trace(covariance))
        )
        if not eigenpairs:
            return model
        whitened_cov = _compute_covariance(
            vectors.select(model.apply("vector").alias("vector")),
            count,
            np.zeros(len(eigenpairs)),
        )
    return replace(
        model,
        identity_error=float(np.abs(whitened_cov - np.eye(len(eigenpairs))).max()),
    )


def whiten(df: DataFrame, column: str, n_components: int) -> DataFrame:
    """Whiten the vectors in `column`, keeping all rows including duplicates. Vectors rejected by the fit become null."""
    return df.withColumn(column, fit_whitening(df, column, n_components).apply(column))
