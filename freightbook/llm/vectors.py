"""Helpers to read, filter and resize embeddings, and to convert them to and from NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from freightbook.functions.sql import aliased_exprs

_IS_FINITE = "forall(embedding, entry -> coalesce(abs(double(entry)) < double('Infinity'), false))"


def read_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the corpus's embeddings table (``vec_id``, ``embedding``)."""
    return spark.read.parquet(f"{corpus_dir}/embeddings.parquet")


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` where the vector is non-null and all values are finite."""
    return df.select(*aliased_exprs(vec_id="bigint(vec_id)"), "embedding").filter(
        _IS_FINITE
    )


def get_max_dimension(vectors: DataFrame) -> int:
    """Return the length of the longest ``embedding``, or 0 if there are none."""
    return vectors.selectExpr("max(size(embedding))").first()[0] or 0


def resize_embeddings(vectors: DataFrame, dim: int) -> DataFrame:
    """Zero-pad or truncate each ``embedding`` to length ``dim``, preserving the element type."""
    zero_expr = (
        f"CAST(0 AS {vectors.schema['embedding'].dataType.elementType.simpleString()})"
    )
    resized_expr = (
        f"slice(concat(embedding, array_repeat({zero_expr}, {dim})), 1, {dim})"
    )
    return vectors.withColumn(
        "embedding",
        *aliased_exprs(
            embedding=f"if(size(embedding) = {dim}, embedding, {resized_expr})"
        ),
    )


def get_numpy_dtype(vectors: DataFrame) -> str:
    """Return the NumPy float dtype that matches the precision of the ``embedding`` column."""
    return "f4" if dict(vectors.dtypes)["embedding"] == "array<float>" else "f8"


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert Arrow lists of length ``dim`` to a float64 matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), dim)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
