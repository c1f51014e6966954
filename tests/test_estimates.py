"""Test approximations, sampling and sigma clipping against error bounds or brute-force references."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql
from tests.tables import collect_records, values
from tradeprep import Dataset, Study
from tradeprep.functions.dates import TRADE_DAY_SQL
from tradeprep.functions.labels import MARKET_NAME_SQL
from tradeprep.market.marketplaces import distinct_wallets_approx
from tradeprep.market.sampling import stratified_sample, stratified_trade_sample
from tradeprep.operators.frames import create_local_dataframe
from tradeprep.plans.tables import rebuild_prefilter_with_flags, trades_prefilter_approx
from tradeprep.prepare.activity import TRADES_FILTERED_SQL
from tradeprep.prepare.conversion import PRICED_TRADES_SQL
from tradeprep.prepare.outliers import trades_with_cutoffs_sql
from tradeprep.thresholds import summaries
from tradeprep.thresholds.clipping import (
    clip_prices_until_stable,
    compute_sigma_clip_limits,
)
from tradeprep.thresholds.cutoffs import cutoff_estimate_errors, price_quantile_grid

P999 = Fraction(999, 1000)


def rank_error(sorted_values: np.ndarray, value: float, quantile: Fraction) -> int:
    """Return the distance from the quantile's rank to the nearest rank of ``value``, which must be present."""
    min_rank = np.searchsorted(sorted_values, value) + 1
    max_rank = np.searchsorted(sorted_values, value, "right")
    assert min_rank <= max_rank
    target_rank = max(1, math.ceil(len(sorted_values) * quantile))
    return max(0, min_rank - target_rank, target_rank - max_rank)


def reference_sigma_clip(prices: np.ndarray) -> tuple[int, int, int, float, float]:
    inliers, iterations = prices, 0
    while True:
        log_prices = np.log(inliers)
        is_inlier = (
            np.abs(log_prices - log_prices.mean()) <= 3 * log_prices.std() + 1e-9
        )
        if is_inlier.all():
            return len(prices), len(inliers), iterations, inliers.min(), inliers.max()
        inliers = inliers[is_inlier]
        iterations = iterations + 1


def test_approximate_cutoffs_are_exact_for_small_collections(spark, data):
    exact_sql = f"""SELECT trade_id, collection, price_usd, cutoff_usd AS local_p999, kept
                FROM ({trades_with_cutoffs_sql()})"""
    assert_same_rows(
        trades_prefilter_approx(spark, data.files), run_sql(data.files, exact_sql)
    )


def test_stored_prefilter_matches_trades_flagged_as_kept(spark, warehouse):
    prices = spark.range(200_000, numPartitions=9).selectExpr(
        "id AS trade_id",
        "'A' AS collection",
        "CAST(id * 7919 % 200000 + 1 AS DOUBLE) AS price_usd",
    )
    warehouse.replace("trades_usd", prices)
    retained_df = rebuild_prefilter_with_flags(
        warehouse, Study(approximate_cutoffs=True)
    ).where("kept")
    assert abs(retained_df.count() - 199_800) <= 20
    assert_same_rows(
        warehouse.read("trades_prefilter"), retained_df.select(*prices.columns)
    )


def test_disputed_trades_fall_between_exact_and_estimated_cutoffs(spark, warehouse):
    warehouse.replace(
        "rates_raw", spark.sql("SELECT 1609459200L AS unix_time, 1D AS value")
    )
    trades = spark.range(300_000, numPartitions=9).selectExpr(
        "timestamp_seconds(1609459200) AS timestamp",
        "IF(id < 10, 'small', 'large') AS collection",
        "CAST(id * 7919 % 300000 AS DOUBLE) AS price_eth",
        "0D AS fee_eth",
    )
    warehouse.replace("trades", trades)
    large, small = collect_records(
        cutoff_estimate_errors(spark, warehouse.location).orderBy("collection")
    )
    assert large["n_disputed"] == abs(large["exact_usd"] - large["estimated_usd"]) <= 30
    assert (small["n_prices"], small["n_disputed"]) == (10, 0)


def test_quantile_grid_is_within_rank_error_bound(spark, data):
    prices = data.query(
        f"SELECT {MARKET_NAME_SQL} AS name, price_usd FROM ({PRICED_TRADES_SQL})"
    )
    grid = (
        price_quantile_grid(spark, data.built).toPandas().sort_values("quantile_offset")
    )
    assert set(grid.market) == set(prices.name)
    for market, rows in grid.groupby("market"):
        sorted_prices = np.sort(prices.price_usd[prices.name == market])
        assert list(rows.quantile_offset) == list(range(1001))
        assert set(rows.n_prices) == {len(sorted_prices)}
        assert rows.boundary_usd.is_monotonic_increasing
        assert list(rows.boundary_usd.iloc[[0, -1]]) == list(sorted_prices[[0, -1]])
        for offset, boundary in enumerate(rows.boundary_usd):
            assert (
                rank_error(sorted_prices, boundary, Fraction(offset, 1000))
                <= len(sorted_prices) / 10_000
            )


def test_yearly_summary_cutoffs_are_within_rank_error_bound(spark, data):
    prices = data.query(f"""SELECT collection, year({TRADE_DAY_SQL}) AS year, price_usd
            FROM ({PRICED_TRADES_SQL}) WHERE collection IS NOT NULL""")
    actual = collect_records(summaries.cutoffs_from_yearly_summaries(spark, data.built))
    assert len(actual) == len(prices.groupby(["collection", "year"]))
    prices_by_collection = dict(list(prices.groupby("collection")))
    for row in actual:
        collection_prices = prices_by_collection[row["collection"]]
        history = np.sort(
            collection_prices.price_usd[collection_prices.year <= row["through_year"]]
        )
        assert row["n_prices"] == len(history)
        assert rank_error(history, row["cutoff_usd"], P999) <= len(history) / 10_000


def test_yearly_summaries_stay_compact_and_update_incrementally(
    spark, warehouse, either_scale
):
    rng = np.random.default_rng(3)
    prices_by_year = {
        2021: rng.lognormal(5, 1, 150_000),
        2022: rng.lognormal(6, 0.7, 120_000).round(-1),
    }
    for year, prices in prices_by_year.items():
        trades = spark.createDataFrame(pa.table({"price_usd": prices}))
        trades = trades.selectExpr(
            "*", "'A' AS collection", f"TIMESTAMP '{year}-06-01' AS timestamp"
        )
        summaries.store_yearly_summaries(warehouse, trades)
    summaries_df = warehouse.read(summaries.YEARLY_SUMMARIES)
    assert (
        max(values(summaries_df.select(F.size("points").alias("size")), "size")) < 120
    )
    combined = collect_records(summaries.combine_summaries(summaries_df))
    assert len(combined) == 2
    for row in combined:
        history = np.sort(
            np.concatenate(
                [
                    prices_by_year[year]
                    for year in prices_by_year
                    if year <= row["through_year"]
                ]
            )
        )
        assert row["n_prices"] == len(history)
        assert rank_error(history, row["cutoff_usd"], P999) <= len(history) / 10_000


def test_approximate_distinct_wallet_counts_are_within_tolerance(spark, data):
    exact_counts = run_sql(
        data.files,
        f"""SELECT {MARKET_NAME_SQL}, grain,
                   CAST(date_trunc(nullif(grain, 'all'), {TRADE_DAY_SQL}) AS DATE),
                   count(*) // 2, count(DISTINCT wallet)
            FROM trades, unnest(['month', 'year', 'all']) g(grain), unnest([seller_id, buyer_id]) w(wallet)
            WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3""",
    )
    expected = {
        tuple(row.values())[:3]: tuple(row.values())[3:]
        for row in exact_counts.to_pylist()
    }
    actual = collect_records(distinct_wallets_approx(spark, data.built))
    assert len(actual) == len(expected)
    for row in actual:
        n_trades, n_wallets = expected[row["market"], row["grain"], row["period_start"]]
        assert row["n_trades"] == n_trades
        assert abs(row["n_wallets"] - n_wallets) <= 0.03 * n_wallets


def test_stratified_sample_takes_one_percent_of_each_collection(spark, data):
    population = data.query(
        f"SELECT collection, trade_id, price_usd FROM ({TRADES_FILTERED_SQL})"
    )
    samples = dict(
        list(
            stratified_trade_sample(spark, data.built).toPandas().groupby("collection")
        )
    )
    for collection, rows in population.groupby("collection"):
        sample = samples.pop(collection)
        quota = math.ceil(len(rows) / 100)
        assert (len(sample), set(sample.n_rows), set(sample.weight)) == (
            quota,
            {len(rows)},
            {len(rows) / quota},
        )
        assert Counter(sample.trade_id) <= Counter(rows.trade_id)
        median = rows.price_usd.median()
        bias = (sample.price_usd <= median).mean() - (rows.price_usd <= median).mean()
        assert abs(bias) <= 2.5 / math.sqrt(quota)
    assert not samples


def test_stratified_sample_is_independent_of_input_order(spark, awkward):
    trades = Dataset(spark, awkward.built).trades_filtered.select(
        "collection", "trade_id", "price_usd"
    )
    shuffled = trades.repartition(5).sortWithinPartitions(F.rand(1))
    assert_same_rows(
        *(stratified_sample(df, "collection", 10) for df in (trades, shuffled))
    )


def test_duplicate_and_unique_rows_are_sampled_at_same_rate(spark):
    df = spark.range(7 * 4000).selectExpr(
        "id DIV 7 AS group", "least(id % 7, 2) AS kind"
    )
    sample_counts = Counter(values(stratified_sample(df, "group", 5), "kind"))
    assert sample_counts.total() == 2 * 4000
    for kind, n_copies in {0: 1, 1: 1, 2: 5}.items():
        assert abs(sample_counts[kind] / (4000 * n_copies) - 2 / 7) < 0.03


def test_sigma_clipping_matches_brute_force(spark, data):
    prices = data.query(
        f"FROM ({PRICED_TRADES_SQL}) WHERE price_usd > 0 AND isfinite(price_usd)"
    )
    expected = [
        (name, *reference_sigma_clip(rows.price_usd.to_numpy()))
        for name, rows in prices.groupby("collection")
    ]
    limits = clip_prices_until_stable(spark, data.built)
    assert values(limits, *limits.columns) == expected


def test_sigma_clipping_is_exact_when_limits_fall_in_dense_price_ranges(
    spark, large_scale
):
    rng = np.random.default_rng(8)
    low_variance = np.concatenate(
        [rng.normal(5, 1e-7, 5000), rng.normal(5, 1e-4, 300), [0.0, 9.0]]
    )
    log_prices = {
        "heavy tails": rng.standard_t(3, 200_000) / 10,
        "narrow": low_variance,
    }
    collections = np.repeat(
        list(log_prices), [len(sample) for sample in log_prices.values()]
    )
    prices = pa.table(
        {
            "collection": collections,
            "price_usd": np.exp(np.concatenate(list(log_prices.values()))),
        }
    )
    limits = compute_sigma_clip_limits(spark.createDataFrame(prices))
    assert values(limits, *limits.columns) == [
        (name, *reference_sigma_clip(np.exp(log_prices[name]))) for name in log_prices
    ]


def test_sigma_clipping_iterates_until_convergence(spark, either_scale):
    skewed_prices = np.exp([0.0] * 30 + [1.9**exponent for exponent in range(-4, 10)])
    rows = [("ladder", price) for price in skewed_prices] + [("flat", 0.1)] * 50
    limits = compute_sigma_clip_limits(
        create_local_dataframe(spark, rows, "collection string, price_usd double")
    )
    assert reference_sigma_clip(skewed_prices)[2] > 8
    assert values(limits, *limits.columns) == [
        ("flat", 50, 50, 0, 0.1, 0.1),
        ("ladder", *reference_sigma_clip(skewed_prices)),
    ]
