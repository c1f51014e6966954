"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, then every vector is assigned to a leaf. Leaves are
concatenated and split into equal-sized shards, so a leaf with many duplicates spans several shards.
Each query traverses the tree in best-bin-first order and is routed only to the shards of the leaves
it probes. The number of leaves to probe is calibrated against brute-force search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeprep.llm.arrays import Ragged, concat_ranges, find_run_starts
from tradeprep.llm.frames import sample_by_hash, store, use_small_batches
from tradeprep.llm.kmeans_tree import KMeansTree
from tradeprep.llm.vectors import as_matrix, top_k_per_query, filter_finite_vectors
from tradeprep.operators.limits import get_shuffle_partitions
from tradeprep.operators.scratch import materialize_with_size
from tradeprep.operators.skew import skew_join

_QUERIES_PER_TASK = 2048
_QUERY_BATCH_SIZE = 256
_PROBE_GROWTH_FACTOR = 1.1


class Calibration(NamedTuple):
    """The number of leaves to probe per query and the recall measured against brute-force search."""

    leaf_visits: int
    recall: float


@dataclass(frozen=True)
class TreeIndex:
    """An index of valid vectors with their ``leaf`` and ``shard``. Create one with ``TreeIndex.build``.

    Indexed rows and queries are dropped if the id or vector is null, or if the vector is all zeros
    or contains a null or non-finite component. Shorter vectors are zero-padded. Indexed vectors are
    not deduplicated; queries are deduplicated by id, keeping the lexicographically largest vector.
    Other columns are ignored, and an empty index returns no results.
    """

    tree: KMeansTree
    rows: DataFrame
    leaf_offsets: np.ndarray
    shard_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 50_000,
        branching: int = 32,
        leaf_rows: int = 64,
        shard_rows: int = 8192,
    ) -> "TreeIndex":
        """Build an index from a DataFrame with ``vec_id`` and ``vector``.

        Args:
            vectors: Input vectors. All valid rows are indexed, not just the sample.
            sample_rows: Maximum number of vectors used to fit the tree, sampled by hash.
            branching: Maximum number of children per node.
            leaf_rows: Maximum number of sampled vectors per leaf.
            shard_rows: Approximate maximum number of vectors a task searches at once.
        """
        use_small_batches(vectors.sparkSession)
        vectors = _filter_valid_vectors(vectors)
        sample_df = sample_by_hash(
            vectors, F.xxhash64("vec_id"), sample_rows, vectors.count()
        )
        sample = as_matrix(sample_df.toArrow()["vector"])
        tree = KMeansTree.fit(
            sample if sample.size else np.zeros((1, 1)), branching, leaf_rows
        )

        @F.arrow_udf("int")
        def assign_leaf(batch: pa.Array) -> pa.Array:
            return pa.array(tree.leaves_of(as_matrix(batch, tree.centres.shape[1])))

        assigned_df = store(vectors.withColumn("leaf", assign_leaf("vector")))
        # Safe to collect to the driver: the number of leaves is bounded by the sample size.
        leaf_stats = assigned_df.groupBy("leaf").count().toArrow()
        leaf_sizes = np.zeros(len(tree.children), np.int64)
        leaf_sizes[leaf_stats["leaf"].to_numpy()] = leaf_stats["count"].to_numpy()
        offsets = np.append(0, np.cumsum(leaf_sizes))
        leaf_stats = leaf_stats.append_column(
            "offset", pa.array(offsets[leaf_stats["leaf"].to_numpy()])
        )
        n_rows = max(int(offsets[-1]), 1)
        shard_rows = math.ceil(n_rows / math.ceil(n_rows / shard_rows))
        shard = F.expr(f"(offset + pmod(xxhash64(vec_id), count)) div {shard_rows:d}")
        index_df = assigned_df.join(
            F.broadcast(vectors.sparkSession.createDataFrame(leaf_stats)), "leaf"
        )
        return cls(
            tree,
            index_df.select("vec_id", "vector", "leaf", shard.alias("shard")),
            offsets,
            shard_rows,
        )

    def search(self, queries: DataFrame, k: int, leaf_visits: int) -> DataFrame:
        """Return each query's top ``k`` neighbours by inner product within its probed leaves.

        Ties go to the smaller id, and rows with the query's own id are excluded. Extra leaves are
        probed as needed, so a query gets fewer than ``k`` hits only if the index has too few vectors.

        Returns:
            A DataFrame with ``query_id``, one-based ``rank``, ``vec_id``, ``score`` and the hit's ``leaf``.
        """
        route = partial(
            _route_queries,
            self.tree,
            self.leaf_offsets,
            self.shard_rows,
            leaf_visits,
            k + 1,
        )
        schema = "query_id long, query array<double>, shard long, leaves binary"
        # Queries are small but compute-heavy, so set the partition count to prevent coalescing by size.
        queries = _filter_valid_vectors(queries).repartition(
            get_shuffle_partitions(queries.sparkSession), "vec_id"
        )
        probes = store(_deduplicate_queries(queries).mapInArrow(route, schema))
        n_salts = F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("n_parts")
        salt_counts = materialize_with_size(probes.groupBy("shard").agg(n_salts))
        query_salt = F.pmod(F.xxhash64("query_id"), "n_parts")
        all_salts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1))
        salted_probes = (
            skew_join(probes, salt_counts, ["shard"])
            .withColumn("part", query_salt)
            .drop("n_parts")
        )
        replicated_vectors = (
            skew_join(self.rows, salt_counts, ["shard"])
            .withColumn("part", all_salts)
            .drop("n_parts")
        )
        hits = (
            salted_probes.groupBy("shard", "part")
            .cogroup(replicated_vectors.groupBy("shard", "part"))
            .applyInArrow(
                lambda shard_probes, shard: _search_shard(shard_probes, shard, k),
                "query_id long, vec_id long, score double, leaf int",
            )
        )
        return top_k_per_query(hits, k)

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.95, sample_rows: int = 256
    ) -> Calibration:
        """Increase the number of probed leaves until sampled queries reach the target ``recall``.

        Ground truth comes from a brute-force search for at most ``sample_rows`` queries. Search
        within a leaf is exact, so a true neighbour is found if and only if its leaf is probed.
        """
        queries = _deduplicate_queries(_filter_valid_vectors(queries))
        sample_df = store(
            sample_by_hash(
                queries, F.xxhash64("vec_id", F.lit(1)), sample_rows, queries.count()
            )
        )
        ground_truth = self.search(sample_df, k, self.tree.n_leaves).toArrow()
        if not ground_truth.num_rows:
            return Calibration(1, 1.0)
        sample_table = sample_df.toArrow()
        vectors = as_matrix(sample_table["vector"], self.tree.centres.shape[1])
        query_ids = ground_truth["query_id"].to_numpy()
        true_leaves = ground_truth["leaf"].to_numpy()
        required_probes = []
        for query_id, query in zip(
            sample_table["vec_id"].to_numpy(), vectors, strict=True
        ):
            leaf_ranks = {
                leaf: rank for rank, leaf in enumerate(self.tree.best_bins(query), 1)
            }
            required_probes += [
                leaf_ranks[leaf] for leaf in true_leaves[query_ids == query_id]
            ]
        n_probes = 1
        while (
            measured_recall := np.less_equal(required_probes, n_probes).mean()
        ) < recall and n_probes < self.tree.n_leaves:
            n_probes = min(int(n_probes * _PROBE_GROWTH_FACTOR) + 1, self.tree.n_leaves)
        return Calibration(n_probes, float(measured_recall))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return filter_finite_vectors(df, vector_column="vector").filter(
        F.exists("vector", lambda x: x != 0)
    )


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _route_queries(
    tree: KMeansTree,
    offsets: np.ndarray,
    shard_rows: int,
    leaf_visits: int,
    fewest_vectors: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and target shard, listing the leaves to probe in that shard."""
    leaf_sizes = np.diff(offsets)

    def select_leaves(query: np.ndarray) -> np.ndarray:
        ranked_leaves = tree.best_bins(query)
        leaves = np.fromiter(islice(ranked_leaves, leaf_visits), np.int32)
        while (
            leaf_sizes[leaves].sum() < fewest_vectors
            and (leaf := next(ranked_leaves, None)) is not None
        ):
            leaves = np.append(leaves, np.int32(leaf))
        return np.sort(leaves[leaf_sizes[leaves] > 0])

    for batch in batches:
        for start in range(0, batch.num_rows, _QUERY_BATCH_SIZE):
            query_batch = batch.slice(start, _QUERY_BATCH_SIZE)
            probes = [
                select_leaves(query)
                for query in as_matrix(query_batch["vector"], tree.centres.shape[1])
            ]
            leaves, rows = np.concatenate(probes), np.repeat(
                np.arange(len(probes)), list(map(len, probes))
            )
            first_shards = offsets[leaves] // shard_rows
            spans = (offsets[leaves + 1] - 1) // shard_rows - first_shards + 1
            shards, leaves, rows = (
                concat_ranges(first_shards, spans),
                np.repeat(leaves, spans),
                np.repeat(rows, spans),
            )
            group_starts = find_run_starts(rows, shards)
            yield pa.record_batch(
                {
                    "query_id": query_batch["vec_id"].take(rows[group_starts]),
                    "query": query_batch["vector"].take(rows[group_starts]),
                    "shard": shards[group_starts],
                    "leaves": Ragged(
                        leaves, np.append(group_starts, len(leaves))
                    ).to_binary(),
                }
            )


def _search_shard(probes: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("leaf")
    ids = shard["vec_id"].to_numpy()
    leaves = shard["leaf"].to_numpy()
    vectors = as_matrix(shard["vector"])
    max_norm = np.linalg.norm(vectors, axis=1).max(initial=0)
    hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for start in range(0, probes.num_rows, _QUERY_BATCH_SIZE):
        query_batch = probes.slice(start, _QUERY_BATCH_SIZE)
        queries = as_matrix(query_batch["query"], vectors.shape[1])
        scores = _score_leaves(
            queries, Ragged.of_binary(query_batch["leaves"], np.int32), vectors, leaves
        )
        for query_id, query, query_scores in zip(
            query_batch["query_id"].to_numpy(), queries, scores, strict=True
        ):
            rows = np.flatnonzero(~np.isnan(query_scores) & (ids != query_id))
            if len(rows) > k:
                tolerance = 1e-12 * max_norm * np.linalg.norm(query)
                rows = rows[
                    ~(
                        query_scores[rows]
                        < np.partition(query_scores[rows], -k)[-k] - tolerance
                    )
                ]
            # Matrix product rounding varies by position. Sum sequentially so identical vectors tie exactly.
            exact_scores = np.cumsum(vectors[rows] * query, axis=1)[:, -1:].ravel()
            top_k = np.lexsort((ids[rows], -exact_scores))[:k]
            hits.append(
                (np.full(len(top_k), query_id), rows[top_k], exact_scores[top_k])
            )
    query_ids, rows, scores = map(np.concatenate, zip(*hits, strict=True))
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": ids[rows],
            "score": scores,
            "leaf": leaves[rows],
        }
    )


def _score_leaves(
    queries: np.ndarray, probes: Ragged, vectors: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Compute each query's inner products with the vectors in its probed leaves; other entries are NaN."""
    scores = np.full((len(queries), len(vectors)), np.nan)
    order = np.argsort(probes.values, kind="stable")
    probed_leaves = probes.values[order]
    query_rows = probes.owners()[order]
    for start, stop in pairwise([*find_run_starts(probed_leaves), len(probed_leaves)]):
        leaf_slice = slice(
            *np.searchsorted(
                leaves, probed_leaves[start] + np.arange(2, dtype=np.int32)
            )
        )
        scores[query_rows[start:stop], leaf_slice] = (
            queries[query_rows[start:stop]] @ vectors[leaf_slice].T
        )
    return scores
