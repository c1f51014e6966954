"""Test the four preparation steps against hand-computed results."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_physical_plan, run_sql
from tests.tables import make_df, make_rate, make_trade, values, week, write_tables
from tradeprep import Dataset, Study
from tradeprep.market.marketplaces import weekly_market_shares
from tradeprep.market.panel import collection_week_panel
from tradeprep.prepare import (
    add_usd_values,
    drop_price_outliers,
    keep_active_collections,
    normalize_rates,
)
from tradeprep.prepare.activity import TRADES_FILTERED_SQL
from tradeprep.prepare.outliers import compute_collection_cutoffs
from tradeprep.sources.schemas import SchemaError

RATES = [
    make_rate("2017-10-18", 306.0),
    make_rate("2017-10-19", 300.0),
    make_rate("2017-10-22", 290.0),
    make_rate("2017-10-23", 280.0),
    make_rate("2017-10-23 01:00", 281.0),
    make_rate("2025-03-31", 2000.0),
    make_rate("2025-04-01", 1900.0),
]
TRADES = [
    make_trade(1, "2017-10-19 23:59:59"),
    make_trade(2, "2017-10-18 12:00"),
    make_trade(3, "2017-10-23 05:00"),
    make_trade(4, "2017-10-19 01:00", collection=None, price_eth=2.0, fee_eth=None),
    make_trade(5, "2017-10-19 01:00", collection="B", price_eth=20_000.0),
    make_trade(6, "2017-10-22 01:00", collection="B", price_eth=None),
    make_trade(7, "2017-10-22 02:00", price_eth=math.nan),
    make_trade(8, "2025-04-01 00:00", collection="C"),
    make_trade(9, "2025-03-31 23:00", collection="D", price_eth=2500.0),
]


@pytest.fixture
def rates(spark):
    return normalize_rates(make_df(spark, "rates_raw", RATES))


@pytest.fixture
def converted(spark, rates):
    return add_usd_values(make_df(spark, "trades", TRADES), rates)


def make_priced_trades_df(spark, trades):
    return make_df(spark, "trades", trades).withColumn("price_usd", F.col("price_eth"))


def test_rates_use_utc_dates_and_monday_weeks_within_half_open_period(rates):
    assert values(rates, "date", "week_start", "usd_eth_rate") == [
        (date(2017, 10, 19), date(2017, 10, 16), 300),
        (date(2017, 10, 22), date(2017, 10, 16), 290),
        (date(2017, 10, 23), date(2017, 10, 23), 280),
        (date(2017, 10, 23), date(2017, 10, 23), 281),
        (date(2025, 3, 31), date(2025, 3, 31), 2000),
    ]


def test_duplicate_rates_fan_out_trades_and_missing_rates_yield_nulls(converted):
    assert values(
        converted.filter("trade_id <> 7"), "trade_id", "price_usd", "fee_usd"
    ) == [
        (1, 300, 30),
        (2, None, None),
        (3, 280, 28),
        (3, 281, 28.1),
        (4, 600, None),
        (5, 6_000_000, 30),
        (6, None, 29),
        (8, None, None),
        (9, 5_000_000, 200),
    ]


def test_cutoffs_include_prices_above_cap_and_exclude_nan(converted):
    cutoffs = values(compute_collection_cutoffs(converted), "collection", "cutoff_usd")
    assert cutoffs == [(None, 600), ("A", 300), ("B", 6_000_000), ("D", 5_000_000)]


@pytest.mark.parametrize("approximate", [False, True])
def test_outlier_and_activity_filters(converted, approximate):
    study = Study(min_active_weeks=2, approximate_cutoffs=approximate)
    without_outliers_df = drop_price_outliers(converted, study)
    assert values(without_outliers_df, "trade_id") == [1, 3, 3, 4, 9]
    assert values(keep_active_collections(without_outliers_df, study), "trade_id") == [
        1,
        3,
        3,
    ]


@pytest.mark.parametrize("approximate", [False, True])
def test_cutoff_trims_only_collections_with_at_least_1000_prices_and_keeps_ties(
    spark, approximate
):
    sizes = {
        "0001": 1,
        "0999": 999,
        "1000": 1000,
        "1001": 1001,
        "2000": 2000,
        None: 2000,
    }
    rows = [
        make_trade(collection=name, price_eth=i + 1.0)
        for name in sizes
        for i in range(sizes[name])
    ]
    rows += [
        make_trade(collection="tied", price_eth=min(i, 998.0)) for i in range(1000)
    ]
    filtered_df = drop_price_outliers(
        make_priced_trades_df(spark, rows), Study(approximate_cutoffs=approximate)
    )
    counts = dict(
        values(filtered_df.groupBy("collection").count(), "collection", "count")
    )
    assert counts == sizes | {"1000": 999, "1001": 1000, "2000": 1998, "tied": 1000}


def test_active_weeks_use_trade_week_start_and_exclude_null(spark):
    rows = [make_trade(i, week_start=week(i)) for i in range(8)] + [
        make_trade(8, week_start=None)
    ]
    rows += [
        make_trade(20, collection="B", week_start=start)
        for start in [None, *map(week, range(7))]
    ]
    assert values(
        keep_active_collections(make_priced_trades_df(spark, rows)), "trade_id"
    ) == list(range(9))


def test_extra_columns_pass_through_in_order(spark, rates):
    trades_df = make_df(spark, "trades", TRADES).selectExpr(
        "array(1) AS `tags.raw`", "*"
    )
    result_df = keep_active_collections(
        drop_price_outliers(add_usd_values(trades_df, rates))
    )
    assert result_df.columns == [
        *trades_df.columns,
        "usd_eth_rate",
        "price_usd",
        "fee_usd",
    ]


def test_converting_twice_raises_schema_error(converted, rates):
    with pytest.raises(SchemaError, match="price_usd"):
        add_usd_values(converted, rates)


@pytest.mark.parametrize(
    "changes",
    [
        {"start_date": date(2025, 4, 1)},
        {"max_price_usd": math.nan},
        {"quantile_resolution": 0, "quantile_offset": 0},
        {"quantile_offset": 1001},
    ],
)
def test_invalid_study_settings_are_rejected(changes):
    with pytest.raises(ValueError):
        Study(**changes)


def test_trades_filtered_from_sources_matches_reference_sql(spark, data):
    actual_df = Dataset(spark, data.files).trades_filtered
    assert_same_rows(actual_df, run_sql(data.files, TRADES_FILTERED_SQL))


@pytest.mark.parametrize(
    "study", [Study(min_active_weeks=0), Study(max_price_usd=900, quantile_offset=100)]
)
def test_trades_filtered_matches_stepwise_filters_with_custom_thresholds(
    spark, awkward, study
):
    dataset = Dataset(spark, awkward.built, study)
    stepwise_df = keep_active_collections(
        drop_price_outliers(dataset.trades_usd, study), study
    )
    assert_same_rows(dataset.trades_filtered, stepwise_df)


def test_trades_filtered_is_empty_for_empty_sources(spark, tmp_path):
    assert Dataset(spark, write_tables(tmp_path)).trades_filtered.isEmpty()


def test_stored_tables_are_reused_only_if_compatible_with_study(spark, sample):
    def reads_table(table: str, study: Study) -> bool:
        files = Dataset(spark, sample.built, study).trades_filtered.inputFiles()
        return any(f"/{table}/" in file for file in files)

    assert reads_table("trades_filtered", Study())
    assert not reads_table("trades_filtered", Study(min_active_weeks=4))
    assert reads_table("trades_usd", Study(min_active_weeks=4))
    assert not reads_table("trades_usd", Study(end_date=date(2024, 1, 1)))


def test_trades_plan_avoids_shuffle_and_prunes_columns(spark, sample):
    plan = get_physical_plan(
        Dataset(spark, sample.files).trades_filtered.select("price_usd")
    )
    assert "Exchange hashpartitioning" not in plan
    assert "struct<timestamp:timestamp,collection:string,price_eth:double>" in plan


def test_large_join_is_materialized_only_when_reused_and_prunes_columns(
    spark, sample, large_scale, written
):
    def get_materialized_trade_columns() -> list[set[str]]:
        return [set(df.columns) for df in written if "price_usd" in df.columns]

    weekly_market_shares(spark, sample.files)
    assert written and get_materialized_trade_columns() == []
    collection_week_panel(spark, sample.files)
    required_columns = {
        "collection",
        "week_start",
        "price_usd",
        "buyer_id",
        "timestamp",
        "trade_id",
        "cutoff_usd",
    }
    assert set.union(*get_materialized_trade_columns()) == required_columns


def test_period_filter_is_pushed_down_to_rates_scan(spark, sample):
    assert "GreaterThanOrEqual(unix_time,1508371200)" in get_physical_plan(
        Dataset(spark, sample.files).rates_base
    )
