"""Test the generic operators against brute-force results, using both small- and large-input plans."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_physical_plan
from tests.tables import collect_records, values
from tradeprep import Warehouse
from tradeprep.functions.numbers import log_ratio, quantile_rank, stable_sum
from tradeprep.operators.components import connected_components
from tradeprep.operators.frames import collect_bounded, create_local_dataframe
from tradeprep.operators.ordering import repeat_rows, with_positions, with_previous
from tradeprep.operators.quantiles import (
    aggregate_with_median,
    approximate_quantiles,
    exact_quantiles,
    running_quantile,
)
from tradeprep.operators.scratch import (
    cleanup_scratch,
    materialize,
    materialize_with_size,
    temporary_scratch,
)
from tradeprep.operators.skew import join_on, skew_join, split_skewed_groups


def discrete_quantile(
    numbers: list[float], fraction: Fraction
) -> tuple[int, float, int]:
    value = sorted(numbers)[max(1, math.ceil(len(numbers) * fraction)) - 1]
    return len(numbers), value, sum(number > value for number in numbers)


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[float]]:
    rng = random.Random(1)
    extremes = [math.inf, -math.inf, 0.0, -0.0, 5e-324, -5e-324, 1.7e308, -1.7e308]
    return {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 5) for _ in range(1500)],
        "tied": [float(rng.randrange(4)) for _ in range(300)],
        "nested": [
            1 + rng.random() * 10.0 ** -rng.choice([1, 8, 8, 14, 14])
            for _ in range(900)
        ],
        "extreme": [rng.choice(extremes) for _ in range(90)],
        "single": [3.0],
        None: [2.0, 1.0],
    }


@pytest.fixture
def grouped(spark, groups):
    rows = [
        (key, i % 5, value) for key in groups for i, value in enumerate(groups[key])
    ]
    return create_local_dataframe(spark, rows, "key string, period int, value double")


def test_exact_quantiles_match_brute_force(either_scale, groups, grouped):
    fractions = [
        Fraction(0),
        Fraction(7, 100),
        Fraction(1, 2),
        Fraction(999, 1000),
        Fraction(1),
    ]
    actual = collect_records(exact_quantiles(grouped, ["key"], "value", fractions))
    assert Counter(tuple(row.values()) for row in actual) == Counter(
        (key, i, *discrete_quantile(groups[key], fraction))
        for key in groups
        for i, fraction in enumerate(fractions)
    )


@pytest.mark.parametrize("fraction", [Fraction(1, 3), Fraction(99, 100)])
def test_running_quantile_matches_brute_force_per_period(
    either_scale, groups, grouped, fraction
):
    actual = collect_records(
        running_quantile(grouped, ["key"], "period", "value", fraction)
    )
    histories = {
        (key, period): [value for i, value in enumerate(groups[key]) if i % 5 <= period]
        for key in groups
        for period in range(min(5, len(groups[key])))
    }
    assert Counter(tuple(row.values()) for row in actual) == Counter(
        (*key_period, *discrete_quantile(history, fraction))
        for key_period, history in histories.items()
    )


def test_aggregate_with_median_includes_other_aggregates(either_scale, groups, grouped):
    result_df = aggregate_with_median(
        grouped,
        ["key"],
        "value",
        "median",
        F.count("*").alias("n"),
        distinct_counts={"d": "period"},
    )
    assert Counter(
        tuple(row.values()) for row in collect_records(result_df)
    ) == Counter(
        (
            key,
            len(numbers),
            min(5, len(numbers)),
            discrete_quantile(numbers, Fraction(1, 2))[1],
        )
        for key, numbers in groups.items()
    )


@pytest.mark.parametrize("size", [1, 100, 999, 1000, 9999, 10_000, 19_999, 400_000])
def test_approximate_quantiles_stay_within_rank_error_bound(spark, size):
    shuffled_df = spark.range(size, numPartitions=50).selectExpr(
        "1 AS key", f"CAST(id * 7919 % {size} + 1 AS DOUBLE) AS rank"
    )
    fractions = [Fraction(step, 1000) for step in range(1001)]
    (row,) = collect_records(
        approximate_quantiles(shuffled_df, ["key"], "rank", fractions)
    )
    assert (row["quantiles"][0], row["quantiles"][-1]) == (1, size)
    for rank, fraction in zip(row["quantiles"], fractions, strict=True):
        assert abs(rank - max(1, math.ceil(size * fraction))) <= size / 10_000


def test_quantile_rank_is_exact_for_large_counts(spark):
    count = 10**15 + 7
    fraction = Fraction(2**31 - 2, 2**31 - 1)
    rank = spark.range(1).select(quantile_rank(f"{count}L", fraction)).first()[0]
    assert rank == math.ceil(count * fraction)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_skew_join_with_large_lookup_matches_regular_join(
    spark, large_scale, how, match_nulls
):
    fact_keys = (
        ["hot"] * 50
        + ["hot but absent"] * 50
        + [None] * 50
        + [f"k{i}" for i in range(40)]
    )
    facts_df = create_local_dataframe(spark, enumerate(fact_keys), "no int, key string")
    lookup_keys = ["hot", "hot", None] + [f"k{i}" for i in range(20, 60)]
    lookup_df = create_local_dataframe(
        spark, enumerate(lookup_keys), "payload int, key string"
    )
    assert not materialize_with_size(lookup_df).fits_broadcast
    assert_same_rows(
        skew_join(facts_df, lookup_df, ["key"], how, match_nulls),
        join_on(facts_df, lookup_df, ["key"], how, match_nulls),
    )


def test_skew_join_keeps_hot_key_spread_across_partitions(spark, large_scale):
    facts_df = spark.range(9000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = skew_join(facts_df, spark.range(9000).toDF("key"), ["key"])
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < 2000
    )


def test_skew_join_broadcasts_by_measured_size_not_row_count(spark, large_scale):
    def make_single_row_df(width: int):
        return spark.range(1).select("id", F.repeat(F.lit("x"), width).alias("text"))

    assert "SortMergeJoin" not in get_physical_plan(
        skew_join(spark.range(5), make_single_row_df(10), ["id"])
    )
    assert "SortMergeJoin" in get_physical_plan(
        skew_join(spark.range(5), make_single_row_df(1000), ["id"])
    )


def test_split_skewed_groups_keeps_groups_intact(large_scale, grouped):
    regular_df, skewed_df = split_skewed_groups(grouped, ["key"])
    assert values(regular_df, "key") == [None, None, "single"]
    assert skewed_df.count() == grouped.count() - 3
    assert split_skewed_groups(regular_df, ["key"])[1] is None


@pytest.mark.parametrize("keys", [["key"], []])
def test_positions_account_for_weights_and_ties(spark, either_scale, keys):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot"] * 30 + [None] * 10 + ["cold"]),
            rng.randrange(300),
            rng.randint(1, 4),
        )
        for _ in range(600)
    ]
    df = create_local_dataframe(spark, rows, "key string, value int, weight int")
    ranked_rows = collect_records(with_positions(df, keys, [F.desc("value")], "weight"))
    assert Counter(
        (row["key"], row["value"], row["weight"]) for row in ranked_rows
    ) == Counter(rows)
    for row in ranked_rows:
        group = [
            (value, weight)
            for key, value, weight in rows
            if not keys or key == row["key"]
        ]
        assert row["position"] == sum(
            weight for value, weight in group if value >= row["value"]
        )
        assert row["n_tied"] == sum(
            weight for value, weight in group if value == row["value"]
        )
        assert row["group_size"] == sum(weight for _, weight in group)


def test_skewed_group_is_sorted_across_multiple_tasks(spark, large_scale):
    df = spark.range(20_000).selectExpr(
        "IF(id < 19000, 'hot', NULL) AS key", "id", "-id AS extra"
    )
    ranked_df = with_positions(df, ["key"], ["id"])
    assert ranked_df.filter("position <> id % 19000 + 1").isEmpty()
    lagged_df = with_previous(df, ["key"], ["id"], ["extra"], crowded=True)
    single_task_df = with_previous(df, ["key"], ["id"], ["extra"], crowded=False)
    assert_same_rows(
        lagged_df.select("id", "previous.extra"),
        single_task_df.select("id", "previous.extra"),
    )
    for result_df in (ranked_df, lagged_df):
        partition_ids = (
            result_df.withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
            .to_pylist()
        )
        assert max(Counter(partition_ids).values()) < 7000


def test_repeat_rows(spark, either_scale):
    df = create_local_dataframe(
        spark, [("a", 0), ("b", 1), ("c", 20), (None, 61)], "key string, times long"
    )
    assert Counter(values(repeat_rows(df, "times"), "key")) == {
        "b": 1,
        "c": 20,
        None: 61,
    }


def test_connected_components_of_long_chain_star_and_cycle(spark, either_scale):
    chain = [(node, node + 1) for node in range(300)]
    star = [(leaf, -1) for leaf in range(1000, 1200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges_df = create_local_dataframe(
        spark, chain + star + cycle + [(3000, 3000)], "a long, b long"
    )
    nodes_by_component = defaultdict(list)
    for node, component in values(connected_components(edges_df), "node", "component"):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        [-1, *range(1000, 1200)],
        [*range(301)],
        [2000, 2001, 2002],
        [3000],
    ]


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_unrelated_data(
    spark, warehouse, tmp_path
):
    unrelated_df = warehouse.store("numbers", spark.range(2))
    spark.range(4).write.parquet(str(tmp_path / "someone_elses"))
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)
    scratch_warehouse = Warehouse.scratch(session)
    scratch_warehouse.adopt("borrowed", str(tmp_path / "someone_elses"))

    cleanup_scratch(session)
    assert [entry.name for entry in tmp_path.iterdir()] == ["someone_elses"]
    assert not spark.catalog.databaseExists(scratch_warehouse.database)
    assert (
        spark.read.parquet(str(tmp_path / "someone_elses")).count(),
        unrelated_df.count(),
    ) == (4, 2)


def test_temporary_scratch_removes_only_files_created_in_context(spark):
    outer_df = materialize(spark.range(2))
    with temporary_scratch(spark):
        files = materialize(spark.range(3)).inputFiles()
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )
    assert outer_df.count() == 2


def test_stable_sum_is_independent_of_row_order(spark):
    rng = random.Random(6)
    amounts = [rng.lognormvariate(5, 2) for _ in range(40)]
    rows = [
        (order, amount)
        for order in range(50)
        for amount in rng.sample(amounts, len(amounts))
    ]
    grouped_by_order = create_local_dataframe(
        spark, rows, "order int, amount double"
    ).groupBy("order")
    assert set(
        values(grouped_by_order.agg(stable_sum("amount").alias("sum")), "sum")
    ) == {math.fsum(amounts)}


def test_log_ratio_avoids_overflow_and_underflow(spark):
    pairs = [(1e-300, 1e300), (3.0, 2.0), (1e300, 1e-300)]
    result_df = create_local_dataframe(spark, pairs, "a double, b double").select(
        log_ratio(F.col("a"), F.col("b"))
    )
    assert values(result_df.toDF("log"), "log") == pytest.approx(
        [math.log(a) - math.log(b) for a, b in pairs]
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(3), 3, "rows").num_rows == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")
