"""Connected components by randomized contraction.

In each step every node is assigned a leader, the node of lowest hash among itself and its neighbours,
and edges between nodes with the same leader are dropped. The node count shrinks by a constant
fraction per step whatever the shape of the graph, so long chains take logarithmically many steps
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeprep.operators.limits import get_max_group_rows
from tradeprep.operators.scratch import (
    MeasuredFrame,
    materialize_with_metrics,
    materialize_with_size,
)
from tradeprep.operators.skew import skew_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph given as two non-null bigint columns.

    Returns:
        ``node`` and ``component``, the ID of a representative node shared by the whole component.
    """
    edges = edges.toDF("node", "other")
    leader_maps: list[MeasuredFrame] = []
    while True:
        leader_maps.append(
            materialize_with_size(_choose_leaders(edges, seed=len(leader_maps)))
        )
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, leader_maps[-1]), n_edges=F.count("*")
        )
        if metrics["n_edges"] <= get_max_group_rows(edges.sparkSession):
            break

    labels = edges.coalesce(1).mapInArrow(
        _label_with_union_find, "node long, component long"
    )
    for leaders in reversed(leader_maps):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = skew_join(leaders.rows, leader_labels, ["leader"], "left").select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.xxhash64(column, F.lit(seed))

    min_hash_node = F.when(
        hash_node("node") < hash_node("other"), F.col("node")
    ).otherwise(F.col("other"))
    return (
        edges.select(
            F.explode(F.array("node", "other")).alias("member"),
            min_hash_node.alias("leader"),
        )
        .groupBy(F.col("member").alias("node"))
        .agg(F.min_by("leader", hash_node("leader")).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: MeasuredFrame) -> DataFrame:
    edges_with_leader = skew_join(edges, leaders, ["node"], reread=True)
    return (
        skew_join(
            edges_with_leader.selectExpr("other AS node", "leader AS other"),
            leaders,
            ["node"],
        )
        .filter("leader <> other")
        .selectExpr("least(leader, other) AS node", "greatest(leader, other) AS other")
        .distinct()
    )


def _label_with_union_find(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label components with union-find once the contracted graph is known to fit in one task."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for node, other in zip(
            batch["node"].to_pylist(), batch["other"].to_pylist(), strict=True
        ):
            parents[find_root(node)] = find_root(other)
    if parents:
        nodes = list(parents)
        yield pa.record_batch(
            {"node": nodes, "component": [find_root(node) for node in nodes]}
        )
