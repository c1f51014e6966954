"""Test exact and approximate vector search against a brute-force baseline."""

from operator import mul

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    collect_sorted_rows,
    get_sample_dir,
    with_conflicting_columns,
)
from tradeprep.llm.exact_search import VerticalBlock, exact_top_k
from tradeprep.llm.neighbours import TreeIndex
from tradeprep.llm.queries import (
    EXACT_NEIGHBOURS_SQL,
    approximate_neighbours,
    exact_neighbours,
)
from tradeprep.operators.frames import create_local_dataframe

INVALID_VECTOR_ROWS = [
    (20, None),
    (40, [1.0, None]),
    (60, [1.0, float("nan")]),
    (80, [float("inf"), 1.0]),
    (None, [9.0, 9.0]),
]


def brute_force_top_k(queries, candidates, k):
    hits = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(hits, key=repr)


def make_vectors_df(spark, rows, element_type):
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, f"vec_id long, vector array<{element_type}>"
        ).coalesce(3)
    )


def recall(hits, ground_truth):
    return len(
        {(hit[0], hit[2]) for hit in hits} & {(hit[0], hit[2]) for hit in ground_truth}
    ) / len(ground_truth)


@pytest.mark.parametrize(
    "largest", [2, 50, 5 * 10**8], ids=["ties", "usual", "beyond_doubles"]
)
def test_exact_search_matches_brute_force(spark, largest):
    rows = list(
        enumerate(
            np.random.default_rng(4).integers(-largest, largest, (600, 13)).tolist(),
            -100,
        )
    )
    rows += [(1000 + i, rows[0][1]) for i in range(300)] + [
        (2000, [0] * 13),
        (2020, [1, -1]),
        (2040, []),
        rows[7],
    ]
    queries = [row for row in rows if row[0] % 20 == 0]
    invalid_rows = [(3000, None), (3020, [1, None]), (None, [largest] * 13)]
    queries_df = make_vectors_df(spark, queries + queries[:2] + invalid_rows, "long")
    result_df = exact_top_k(
        queries_df,
        make_vectors_df(spark, rows + invalid_rows, "long"),
        7,
        query_rows=20,
        candidate_rows=250,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(queries, rows, 7)


def test_bounds_prune_most_multiplications_when_few_dimensions_dominate():
    matrix = np.round(
        np.random.default_rng(0).normal(size=(5000, 64))
        * 200
        * 0.85 ** np.arange(64)[::-1]
    )
    block = VerticalBlock(np.arange(5000), matrix)
    ids, _ = block.search(-1, matrix[0], 20)
    assert (
        ids.tolist() == np.argsort(-(matrix @ matrix[0]), kind="stable")[:20].tolist()
    )
    assert block.products < 0.3 * matrix.size


def test_exact_neighbours_match_reference_sql_on_sample_data(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{get_sample_dir()}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_same_rows(
            exact_neighbours(spark, get_sample_dir()),
            pa.table(connection.sql(EXACT_NEIGHBOURS_SQL)),
        )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    rows = [
        (0, [0.5, -0.25]),
        (1, [0.0, 0.0]),
        (2, [1 / 128, -1 / 128]),
        (3, [1.0]),
        *INVALID_VECTOR_ROWS,
    ]
    create_local_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert collect_sorted_rows(exact_neighbours(spark, str(tmp_path))) == [
        (0, 1, 3, 2048),
        (0, 2, 2, 16),
        (0, 3, 1, 0),
    ]
    hits = collect_sorted_rows(approximate_neighbours(spark, str(tmp_path)))
    assert [hit[:4] for hit in hits] == [(0, 1, 3, 0.5), (0, 2, 2, 0.75 / 128)]


def test_tree_index_meets_recall_target_with_few_leaves_and_is_exact_with_all(spark):
    rng = np.random.default_rng(7)
    centroids = rng.normal(size=(40, 16))
    matrix = centroids[rng.integers(40, size=2000)] + rng.normal(0, 0.2, (2000, 16))
    matrix *= rng.uniform(1, 2, (2000, 1))
    rows = list(enumerate(np.vstack([matrix, np.tile(matrix[0], (1000, 1))]).tolist()))
    queries = [row for row in rows if row[0] % 50 == 0]
    index = TreeIndex.build(
        make_vectors_df(spark, rows + [rows[1]], "double"),
        1000,
        branching=4,
        leaf_rows=8,
        shard_rows=300,
    )
    shard_sizes = [
        row["count"] for row in index.rows.groupBy("shard").count().collect()
    ]
    assert sum(shard_sizes) == len(rows) + 1 and max(shard_sizes) < 400

    queries_df = make_vectors_df(spark, queries + queries[:1], "double")
    ground_truth = brute_force_top_k(queries, rows + [rows[1]], 10)
    assert collect_sorted_rows(
        index.search(queries_df, 10, index.tree.n_leaves).drop("leaf")
    ) == [pytest.approx(hit) for hit in ground_truth]
    leaf_visits, estimated_recall = index.calibrate(queries_df, 10)
    hits = collect_sorted_rows(index.search(queries_df, 10, leaf_visits))
    assert leaf_visits < index.tree.n_leaves / 2
    assert estimated_recall >= 0.95 and recall(hits, ground_truth) == pytest.approx(
        estimated_recall, abs=0.01
    )
    assert index.search(queries_df, 100, 1).count() == 100 * len(queries)


def test_approximate_search_recall_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.1")
    rows = [
        (row["vec_id"], row["embedding"])
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    ]
    ground_truth = brute_force_top_k(
        [row for row in rows if row[0] % 20 == 0], rows, 20
    )
    hits = collect_sorted_rows(approximate_neighbours(spark, data_dir))
    assert len(hits) == len(ground_truth) and recall(hits, ground_truth) >= 0.9


def test_empty_tables(spark):
    empty_df = make_vectors_df(spark, [], "long")
    single_row_df = make_vectors_df(spark, [(1, [1])], "long")
    assert (
        exact_top_k(empty_df, single_row_df, 3).isEmpty()
        and exact_top_k(single_row_df, empty_df, 3).isEmpty()
    )
    index = TreeIndex.build(empty_df)
    assert index.search(
        single_row_df, 3, index.calibrate(empty_df, 3).leaf_visits
    ).isEmpty()
