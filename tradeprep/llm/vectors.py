"""Shared helpers for exact and approximate vector search."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_finite_vectors(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (as doubles) for rows with a non-null id and only finite components."""
    vectors = df.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width`` (default: the maximum length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per query, ranked by ``score`` with ties broken by the smaller ``vec_id``.

    Spark applies the limit within each task before the shuffle.
    """
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    other_cols = [name for name in hits.columns if name != "query_id"]
    return hits.select("query_id", rank.alias("rank"), *other_cols).filter(
        F.col("rank") <= k
    )
