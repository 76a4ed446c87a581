"""PCA whitening: project embeddings onto their principal axes and scale each to unit variance.

The model is fitted on deduplicated vectors, so a heavily repeated vector cannot bias the axes.
Each task reduces its vectors to one partial matrix, and Spark sums these element-wise. The data
collected and broadcast is dim x dim values, regardless of table size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freightbook.functions.sql import aliased_exprs
from freightbook.llm.feast import leading_eigenpairs
from freightbook.llm.runtime import (
    make_arrow_udf,
    checkpoint_to_storage,
    prepare_session,
)
from freightbook.llm.vectors import (
    to_list_array,
    to_matrix,
    resize_embeddings,
    filter_finite_vectors,
    get_max_dimension,
)

DEFAULT_COMPONENTS = 16
# A component below this explained variance ratio is rounding noise and cannot be scaled.
MIN_VARIANCE = 1e-11


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` distinct vectors with element-wise sum ``sums``.

    Attributes:
        axes: Unit eigenvectors of the covariance matrix (divisor ``count``), as columns.
        variances: The corresponding eigenvalues, in descending order.
        explained: Explained variance ratios: each eigenvalue divided by the covariance's trace.
        identity_error: Maximum absolute difference between the whitened vectors' covariance and
            the identity matrix. It is measured in an extra pass, not derived analytically.
    """

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of each row of a matrix."""
        return (
            (vectors - self.sums / max(self.count, 1))
            @ self.axes
            / np.sqrt(self.variances)
        )


def fit_whitening(
    df: DataFrame, n_components: int = DEFAULT_COMPONENTS
) -> WhiteningModel:
    """Fit a whitening model to the ``embedding`` column. See ``feast`` for the eigensolver.

    Vectors that are null or contain a null or non-finite value are ignored, duplicates count once,
    and shorter vectors are zero-padded to the longest. Axes with negligible variance are dropped,
    so there may be fewer than ``n_components``, and none for empty input or a single vector.
    Axes of equal variance form an arbitrary orthonormal basis of their span.
    """
    prepare_session(df.sparkSession)
    vectors = filter_finite_vectors(df)
    dim = get_max_dimension(vectors)
    distinct_vectors = checkpoint_to_storage(
        resize_embeddings(vectors, dim).select("embedding").distinct(), "fit-list"
    )

    def sum_batches(batch_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return _sum_over_batches(distinct_vectors, dim, batch_fn)

    moments = sum_batches(lambda batch: np.append(batch.sum(0), len(batch)))
    count, sums = int(moments[-1]), moments[:-1]
    covariance = sum_batches(
        lambda batch: _gram_matrix(batch - sums / max(count, 1))
    ) / max(count, 1)
    variances, axes = leading_eigenpairs(df.sparkSession, covariance, n_components)
    explained = variances / np.trace(covariance)
    has_variance = explained > MIN_VARIANCE
    model = WhiteningModel(
        count,
        sums,
        axes[:, has_variance],
        variances[has_variance],
        explained[has_variance],
    )
    if not has_variance.any():
        return model
    whitened_cov = sum_batches(lambda batch: _gram_matrix(model.apply(batch))) / count
    return replace(
        model,
        identity_error=float(np.abs(whitened_cov - np.eye(len(whitened_cov))).max()),
    )


def whiten(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id``, ``embedding`` resized to the model's dimension, and ``whitened``.

    Every row with a finite vector is kept, including duplicates and null ids. Other rows are
    dropped and other columns are ignored. The input need not be the data the model was fitted on.
    """
    spark, dim = df.sparkSession, len(model.sums)
    broadcast_model = spark.sparkContext.broadcast(model)

    def project(vectors: pa.Array) -> pa.Array:
        return to_list_array(broadcast_model.value.apply(to_matrix(vectors, dim)))

    whitened = make_arrow_udf(spark, project, "array<double>")("embedding")
    return resize_embeddings(filter_finite_vectors(df), dim).withColumn(
        "whitened", whitened
    )


def _gram_matrix(centred: np.ndarray) -> np.ndarray:
    return centred.T @ centred


def _sum_over_batches(
    vectors: DataFrame, dim: int, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``batch_fn(matrix)`` over all batches of the vectors."""
    shape = batch_fn(np.zeros((0, dim))).shape

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in batches:
            partial_sum += batch_fn(to_matrix(batch["embedding"], dim))
        yield pa.record_batch(
            {"entry": np.arange(partial_sum.size), "value": partial_sum.ravel()}
        )

    partial_sums = vectors.mapInArrow(sum_partition, "entry bigint, value double")
    entries = (
        partial_sums.groupBy("entry").agg(*aliased_exprs(value="sum(value)")).toArrow()
    )
    result = np.zeros(shape)
    result.flat[entries["entry"].to_numpy()] = entries["value"].to_numpy()
    return result
