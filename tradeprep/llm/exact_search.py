"""Exact top-k inner product search using branch and bound over column-major vectors.

Each task holds a block of candidates with each dimension stored contiguously, and accumulates a
query's scores a few dimensions at a time. By Cauchy-Schwarz, the remaining dimensions contribute at
most the product of the two remaining norms, so candidates that cannot reach the k-th best score are
pruned without being read further (de Vries et al., "Efficient k-NN search on vertically
decomposed data", 2002).

Query blocks are cross joined with candidate blocks, so each row is shuffled once per block on the
other side. For a given memory budget, equal block sizes minimize the shuffle.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tradeprep.llm.vectors import as_matrix, top_k_per_query
from tradeprep.operators.limits import get_shuffle_partitions

_DIMENSION_BLOCKS = 4
_ROUNDING_TOLERANCE = 1e-9
_LONG = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)`` as bigint, saturating on overflow."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_rows: int = 8192,
    candidate_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates by integer inner product, breaking ties by lowest ``vec_id``.

    Candidates with the query's own id are excluded. If fewer than ``k`` remain, all are returned.
    Rows with a null id, vector or component are dropped, and shorter vectors are zero-padded.
    Candidates are not deduplicated; queries are deduplicated by id, keeping the greatest vector.
    Scores saturate at the bigint limits. Other columns are ignored.

    Args:
        queries: DataFrame with ``vec_id`` and ``vector``, an array of integers.
        candidates: DataFrame with the same columns as ``queries``.
        k: Number of hits per query.
        query_rows: Approximate number of queries a task holds in memory at once.
        candidate_rows: Approximate number of candidates a task holds in memory at once.

    Returns:
        A DataFrame with ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    queries = (
        _drop_incomplete_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    candidates = _drop_incomplete_vectors(candidates)
    n_blocks = {
        "query_block": max(1, math.ceil(queries.count() / query_rows)),
        "candidate_block": max(1, math.ceil(candidates.count() / candidate_rows)),
    }
    n_tasks = min(
        math.prod(n_blocks.values()), get_shuffle_partitions(queries.sparkSession)
    )
    cell_id = F.col("query_block").cast("long") * n_blocks["candidate_block"] + F.col(
        "candidate_block"
    )

    def group_by_cell(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        assigned = df.withColumn(
            block_col,
            F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks[block_col])).cast("int"),
        )
        assigned = assigned.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(n_blocks[other_block_col] - 1))),
        )
        # Cells (block pairs) have equal cost, so assign them round-robin; hashing would skew the load.
        assigned = assigned.withColumn("task", (cell_id % n_tasks).cast("int"))
        return assigned.repartitionById(n_tasks, "task").groupBy("task", *n_blocks)

    hits = (
        group_by_cell(queries, "query_block", "candidate_block")
        .cogroup(group_by_cell(candidates, "candidate_block", "query_block"))
        .applyInArrow(
            lambda left, right: _search_cell(left, right, k),
            "query_id long, vec_id long, score long",
        )
    )
    return top_k_per_query(hits, k)


class VerticalBlock:
    """Candidate vectors stored as one array per block of dimensions, largest sum of squares first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        squares = vectors.astype(float) ** 2
        self._dimensions = np.array_split(
            np.argsort(-squares.sum(axis=0)), _DIMENSION_BLOCKS
        )
        self._columns = [
            np.ascontiguousarray(vectors[:, dims].T) for dims in self._dimensions
        ]
        self._norms = self._remaining_norms(squares.T)
        self._largest_norm = self._norms[0].max(initial=0)
        self.products = 0

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores, adding the number of multiplications to ``products``."""
        subvectors = [query[dims] for dims in self._dimensions]
        query_norms = self._remaining_norms(query.astype(float) ** 2)
        tolerance = _ROUNDING_TOLERANCE * query_norms[0] * self._largest_norm
        active = np.flatnonzero(self.ids != query_id)
        scores = self._partial(subvectors, 0, active)
        for step in range(1, _DIMENSION_BLOCKS):
            if len(active) > k:
                # The lowest final score of any k candidates is a lower bound on the k-th best score.
                top_k = np.argpartition(scores, -k)[-k:]
                remaining_scores = sum(
                    self._partial(subvectors, i, active[top_k])
                    for i in range(step, len(subvectors))
                )
                lower_bound = min((scores[top_k] + remaining_scores).min(), _LONG.max)
                if lower_bound > _LONG.min:
                    upper_bounds = (
                        scores + query_norms[step] * self._norms[step][active]
                    )
                    unpruned = np.flatnonzero(upper_bounds >= lower_bound - tolerance)
                    active, scores = active[unpruned], scores[unpruned]
            scores += self._partial(subvectors, step, active)
        scores = np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)
        if len(active) > k:
            meets_cutoff = scores >= np.partition(scores, -k)[-k]
            active, scores = active[meets_cutoff], scores[meets_cutoff]
        ranked = np.lexsort((self.ids[active], ~scores))[:k]
        return self.ids[active[ranked]], scores[ranked]

    def _partial(
        self, subvectors: list[np.ndarray], step: int, row_indices: np.ndarray
    ) -> np.ndarray:
        """Score rows on one block of dimensions. Gathering them first is faster once most are pruned."""
        columns = self._columns[step]
        if 4 * len(row_indices) > len(self.ids):
            self.products += columns.size
            return (subvectors[step] @ columns)[row_indices]
        self.products += len(columns) * len(row_indices)
        return subvectors[step] @ columns.take(row_indices, axis=1)

    def _remaining_norms(self, squares: np.ndarray) -> np.ndarray:
        squared_norms = np.array(
            [squares[dims].sum(axis=0) for dims in self._dimensions]
        )
        return np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])


def _drop_incomplete_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("vector").cast("array<long>").alias("vector"),
    )
    return df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _search_cell(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    vectors = as_matrix(candidate_table["vector"])
    queries = as_matrix(query_table["vector"], vectors.shape[1])
    # Doubles are fast and exact below 2^53; larger sums need Python's arbitrary-precision integers.
    score_bound = math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (queries, vectors)
    )
    exact_dtype = float if score_bound < 2**52 else object
    block = VerticalBlock(
        candidate_table["vec_id"].to_numpy(), vectors.astype(exact_dtype)
    )
    hits = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(
        query_table["vec_id"].to_numpy(), queries.astype(exact_dtype), strict=True
    ):
        ids, scores = block.search(query_id, query, k)
        hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])
