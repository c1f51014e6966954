"""Volume, fees and wallet counts by marketplace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import SALES_SQL, Dataset
from tradeprep.functions.dates import TRADE_DAY_SQL, utc_month, weekly_window
from tradeprep.functions.labels import MARKET_NAME_SQL, market_name
from tradeprep.operators.scratch import materialize
from tradeprep.operators.skew import skew_join

_FOUR_WEEK_LOOKBACK_DAYS = 21
# 2**15 registers give a standard error of 0.6%, so estimates are within 5% with very high probability.
_SKETCH_BITS = 15


def weekly_market_shares(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each marketplace's weekly and rolling four-week share of USD volume.

    The four-week total includes marketplaces with no sales in the current week.
    """
    volumes = materialize(
        Dataset(spark, data_dir, study)
        .sales("market")
        .groupBy("week_start", market_name())
        .agg(F.count("*").alias("n_trades"), F.sum("price_usd").alias("volume_usd"))
    )
    four_week_range = (-_FOUR_WEEK_LOOKBACK_DAYS, 0)
    weekly_totals = (
        volumes.groupBy("week_start")
        .agg(F.sum("volume_usd").alias("total"))
        .withColumn(
            "total_4w",
            F.sum("total").over(weekly_window().rangeBetween(*four_week_range)),
        )
    )
    volume_4w = F.sum("volume_usd").over(
        weekly_window("market").rangeBetween(*four_week_range)
    )
    return skew_join(volumes, weekly_totals, ["week_start"]).select(
        *volumes.columns,
        F.expr("volume_usd / total").alias("volume_share"),
        (volume_4w / F.col("total_4w")).alias("share_4w"),
    )


def fees_and_royalties(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the effective fee rate and implied creator royalties per marketplace and month.

    Only fees between zero and the sale price and royalties between 0 and 100 percent are included.
    Sales are pre-aggregated by collection to avoid joining royalties to every sale.
    """
    dataset = Dataset(spark, data_dir, study)
    has_valid_fee = F.expr("fee_usd BETWEEN 0 AND price_usd")
    collection_totals = (
        dataset.sales("market", "timestamp", "fee_usd")
        .groupBy(
            "collection", market_name(), utc_month("timestamp").alias("month_start")
        )
        .agg(
            F.sum("price_usd").alias("volume"),
            F.sum(F.when(has_valid_fee, F.col("fee_usd"))).alias("fees"),
            F.sum(F.when(has_valid_fee, F.col("price_usd"))).alias("volume_with_fee"),
        )
    )
    royalties = (
        dataset.collection_metadata.filter("royalty_percent BETWEEN 0 AND 100")
        .groupBy("collection")
        .agg(F.max("royalty_percent").alias("percent"))
    )
    return (
        collection_totals.join(royalties, "collection", "left")
        .groupBy("market", "month_start")
        .agg(
            F.expr("sum(volume) AS volume_usd"),
            F.expr("coalesce(sum(fees), 0) AS fees_usd"),
            F.expr("sum(fees) / sum(volume_with_fee) AS fee_rate"),
            F.expr("coalesce(sum(volume * percent / 100), 0) AS royalties_usd"),
        )
    )


def distinct_wallets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct wallets trading on each marketplace by month, year and overall.

    Trades are scanned once to build monthly HyperLogLog sketches, which are merged for longer periods.
    """
    seller_sketch, buyer_sketch = (
        F.hll_sketch_agg(wallet_col, _SKETCH_BITS)
        for wallet_col in ("seller_id", "buyer_id")
    )
    periods_expr = "stack(3, 'month', month, 'year', trunc(month, 'year'), 'all', CAST(NULL AS DATE))"
    return (
        Dataset(spark, data_dir)
        .trades.filter("timestamp IS NOT NULL")
        .groupBy(market_name(), utc_month("timestamp").alias("month"))
        .agg(
            F.count("*").alias("n_trades"),
            F.hll_union(seller_sketch, buyer_sketch).alias("wallets"),
        )
        .selectExpr(
            "market", f"{periods_expr} AS (grain, period_start)", "n_trades", "wallets"
        )
        .groupBy("market", "grain", "period_start")
        .agg(
            F.sum("n_trades").alias("n_trades"),
            F.hll_sketch_estimate(F.hll_union_agg("wallets")).alias("n_wallets"),
        )
    )


WEEKLY_MARKET_SHARES_SQL = f"""
WITH volumes AS (
    SELECT week_start, {MARKET_NAME_SQL} AS market, count(*) AS n_trades,
           sum(price_usd) AS volume_usd
    FROM ({SALES_SQL}) GROUP BY 1, 2
)
SELECT *, volume_usd / sum(volume_usd) OVER (PARTITION BY week_start) AS volume_share,
       sum(volume_usd) OVER (PARTITION BY market ORDER BY week_start RANGE INTERVAL 21 DAY PRECEDING)
           / sum(volume_usd) OVER (ORDER BY week_start RANGE INTERVAL 21 DAY PRECEDING) AS share_4w
FROM volumes
"""

FEES_AND_ROYALTIES_SQL = f"""
WITH sales AS (
    SELECT *, fee_usd BETWEEN 0 AND price_usd AS usable,
           (SELECT coalesce(max(royalty_percent), 0) FROM collection_metadata m
            WHERE m.collection = s.collection AND royalty_percent BETWEEN 0 AND 100) AS royalty
    FROM ({SALES_SQL}) s
)
SELECT {MARKET_NAME_SQL} AS market, CAST(date_trunc('month', {TRADE_DAY_SQL}) AS DATE) AS month_start,
       sum(price_usd) AS volume_usd, sum(if(usable, fee_usd, 0)) AS fees_usd,
       fees_usd / sum(price_usd) FILTER (usable) AS fee_rate,
       sum(price_usd * royalty / 100) AS royalties_usd
FROM sales GROUP BY 1, 2
"""
