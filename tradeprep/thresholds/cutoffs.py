"""Reports on current and candidate price cutoffs."""

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import Dataset
from tradeprep.functions.labels import market_name
from tradeprep.functions.numbers import is_number
from tradeprep.operators.quantiles import approximate_quantiles
from tradeprep.operators.scratch import materialize
from tradeprep.operators.skew import skew_join
from tradeprep.prepare.conversion import PRICED_TRADES_SQL
from tradeprep.prepare.outliers import CUTOFF_SQL, compute_collection_cutoffs


def price_cutoffs(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each collection's 99.9th percentile USD price and the number of prices above it.

    ``local_p999`` is an observed price; for collections with fewer than 1,000 prices it is the maximum.
    Trades with a null collection form their own group here, though the filter applies no cutoff to them.
    """
    cutoffs = compute_collection_cutoffs(
        Dataset(spark, data_dir, study).trades_usd, study
    )
    return cutoffs.withColumnRenamed("cutoff_usd", "local_p999")


def cutoff_estimate_errors(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare each collection's exact and estimated cutoffs and count the trades they classify differently.

    Use this to assess the impact of ``approximate_cutoffs`` before enabling it.
    """
    trades_usd = Dataset(spark, data_dir, study).trades_usd.filter(
        "collection IS NOT NULL"
    )
    exact = compute_collection_cutoffs(
        trades_usd, replace(study, approximate_cutoffs=False)
    )
    estimated = compute_collection_cutoffs(
        trades_usd, replace(study, approximate_cutoffs=True)
    )
    cutoffs = materialize(
        exact.selectExpr("collection", "n_prices", "cutoff_usd AS exact_usd").join(
            estimated.selectExpr("collection", "cutoff_usd AS estimated_usd"),
            "collection",
        )
    )
    mismatch_counts = (
        skew_join(
            trades_usd, cutoffs.filter("exact_usd <> estimated_usd"), ["collection"]
        )
        .filter("(price_usd <= exact_usd) <> (price_usd <= estimated_usd)")
        .filter(F.col("price_usd") <= study.max_price_usd)
        .groupBy("collection")
        .agg(F.count("*").alias("n_disputed"))
    )
    return cutoffs.join(mismatch_counts, "collection", "left").fillna({"n_disputed": 0})


def price_quantile_grid(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate each marketplace's USD price at every quantile offset, to help choose an offset.

    The first and last boundaries are the exact minimum and maximum prices.
    """
    priced_trades = Dataset(spark, data_dir, study).trades_usd.filter(
        is_number("price_usd")
    )
    resolution = study.quantile_resolution
    fractions = [Fraction(offset, resolution) for offset in range(resolution + 1)]
    prices = priced_trades.select(market_name(), "price_usd")
    return (
        approximate_quantiles(prices, ["market"], "price_usd", fractions)
        .select("market", "n_values", F.posexplode("quantiles"))
        .selectExpr(
            "market",
            "pos AS quantile_offset",
            "n_values AS n_prices",
            "col AS boundary_usd",
        )
    )


PRICE_CUTOFFS_SQL = f"""
SELECT collection, len(prices) AS n_prices, local_p999,
       len([price FOR price IN prices IF price > local_p999]) AS n_above
FROM (
    SELECT collection, list(price_usd) AS prices, {CUTOFF_SQL} AS local_p999
    FROM ({PRICED_TRADES_SQL}) GROUP BY collection
)
"""
