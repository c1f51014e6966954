"""Mergeable yearly quantile summaries for estimating cutoffs without rescanning historical trades.

Cutoffs lie in the upper tail of a collection's prices, so summaries have the highest resolution
there. With prices ranked in descending order, a summary keeps a price and its rank each time the
rank grows by 10%. Its size is therefore logarithmic: about 200 prices for a billion trades. When
merged across years, summaries undercount the prices at or above any value by less than 10%, which
at the 99.9th percentile is a rank error of 1 in 10,000.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import Dataset
from tradeprep.functions.dates import utc_year
from tradeprep.functions.numbers import is_number, quantile_rank
from tradeprep.operators.histograms import build_histogram, log_bin, running_count
from tradeprep.operators.ordering import with_positions
from tradeprep.operators.scratch import materialize
from tradeprep.operators.skew import skew_join, split_skewed_groups
from tradeprep.sources.warehouse import Warehouse

YEARLY_SUMMARIES = "yearly_price_summaries"

_GROWTH_FACTOR = 1.1
_KEYS = ["collection", "year"]
_BINS_PER_LOG_UNIT = 1024


def summarize_years(trades_usd: DataFrame) -> DataFrame:
    """Return one row per ``collection`` and ``year``, with ``n_prices`` and the summary ``points``.

    Each point has a ``price`` and a ``weight``, the number of prices from it up to the next higher point.
    Non-skewed groups are collected into arrays map-side, before the shuffle. Skewed groups are
    aggregated into a histogram, and only the few bins containing a point are expanded to individual prices.
    """
    prices = trades_usd.filter(
        F.col("collection").isNotNull() & is_number("price_usd")
    ).select(
        "collection",
        utc_year("timestamp").alias("year"),
        F.col("price_usd").alias("_value"),
    )
    non_skewed, skewed = split_skewed_groups(prices, _KEYS)
    points = _summary_points_from_lists(non_skewed)
    if skewed is not None:
        points = points.unionByName(_summary_points_from_histograms(skewed))

    def to_weighted_point(point: Column, index: Column) -> Column:
        previous_rank = F.zeroifnull(F.get("points", index - 1)["depth"])
        return F.struct(
            point["price"].alias("price"),
            (point["depth"] - previous_rank).alias("weight"),
        )

    total = F.element_at("points", -1)["depth"]
    return points.select(
        *_KEYS,
        total.alias("n_prices"),
        F.transform("points", to_weighted_point).alias("points")
    )


def store_yearly_summaries(warehouse: Warehouse, trades_usd: DataFrame) -> None:
    """Summarize complete years of trades and overwrite only those years' partitions."""
    warehouse.replace_partitions(YEARLY_SUMMARIES, summarize_years(trades_usd), "year")


def combine_summaries(summaries: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Merge summaries into a cumulative ``n_prices`` and estimated ``cutoff_usd`` per collection and year."""
    cumulative_window = Window.partitionBy("collection").orderBy("year")
    rank_from_top = (
        F.col("n_prices") - quantile_rank("n_prices", study.cutoff_fraction) + 1
    )
    initial_state = F.struct(
        rank_from_top.alias("missing"), F.lit(None).cast("double").alias("price")
    )

    def advance_to_cutoff(state: Column, point: Column) -> Column:
        next_state = F.struct(
            (state.missing - point.weight).alias("missing"), point.price.alias("price")
        )
        return F.when(state.missing > 0, next_state).otherwise(state)

    cutoff = F.aggregate(
        F.sort_array("points", asc=False), initial_state, advance_to_cutoff
    )["price"]
    return summaries.select(
        "collection",
        F.col("year").alias("through_year"),
        F.sum("n_prices").over(cumulative_window).alias("n_prices"),
        F.flatten(F.collect_list("points").over(cumulative_window)).alias("points"),
    ).select("collection", "through_year", "n_prices", cutoff.alias("cutoff_usd"))


def cutoffs_from_yearly_summaries(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Store a price summary per collection and year, then estimate cutoffs from the summaries alone.

    Returns one row per collection and year with trades, covering that year and all earlier years.
    """
    warehouse = Warehouse.scratch(spark)
    store_yearly_summaries(warehouse, Dataset(spark, data_dir, study).trades_usd)
    return combine_summaries(warehouse.read(YEARLY_SUMMARIES), study)


def _contains_summary_point(
    end_rank: Column, count: Column | int, total: Column
) -> Column:
    """Check whether the ``count`` ranks ending at ``end_rank`` start a new rank bucket or include the last rank."""

    def get_rank_bucket(rank: Column) -> Column:
        return F.floor(F.log(rank) / math.log(_GROWTH_FACTOR))

    return ~get_rank_bucket(end_rank).eqNullSafe(get_rank_bucket(end_rank - count)) | (
        end_rank == total
    )


def _summary_points_from_lists(prices: DataFrame) -> DataFrame:
    """Build ``points`` per collection and year: the selected prices and their rank (``depth``), highest price first."""
    ranked_prices = F.transform(
        F.sort_array(F.collect_list("_value"), asc=False),
        lambda price, index: F.struct(
            (index + 1).cast("long").alias("depth"), price.alias("price")
        ),
    )
    price_lists = prices.groupBy(*_KEYS).agg(
        ranked_prices.alias("points"), F.count("*").alias("total")
    )
    summary_points = F.filter(
        "points",
        lambda point: _contains_summary_point(point["depth"], 1, F.col("total")),
    )
    return price_lists.select(*_KEYS, summary_points.alias("points"))


def _summary_points_from_histograms(prices: DataFrame) -> DataFrame:
    total = running_count(_KEYS, Window.unboundedFollowing)
    end_rank = total - running_count(_KEYS) + F.col("_inside")
    bins = build_histogram(prices, _KEYS, log_bin(_BINS_PER_LOG_UNIT))
    bins = materialize(
        bins.withColumn(
            "is_open", _contains_summary_point(end_rank, F.col("_inside"), total)
        )
    )
    bins_to_expand = bins.filter("is_open").select(*_KEYS, "_cell")
    candidate_prices = skew_join(
        prices.withColumn("_cell", log_bin(_BINS_PER_LOG_UNIT)),
        bins_to_expand,
        bins_to_expand.columns,
        "left_semi",
    )
    counts = candidate_prices.groupBy(*_KEYS, F.col("_value").alias("price")).count()
    counts = counts.union(bins.filter("NOT is_open").select(*_KEYS, "_low", "_inside"))
    return (
        with_positions(counts, _KEYS, [F.desc("price")], weight="count")
        .withColumnRenamed("position", "depth")
        .filter(
            _contains_summary_point(F.col("depth"), F.col("count"), F.col("group_size"))
        )
        .groupBy(*_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("depth", "price"))).alias("points"))
    )
