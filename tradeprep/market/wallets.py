"""Wallet metrics: buyer acquisition and retention, realized gains and ownership gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import SALES_SQL, Dataset
from tradeprep.functions.dates import weekly_window
from tradeprep.market.repeat_sales import (
    CONSECUTIVE_SALES_SQL,
    pair_consecutive_sales,
    select_token_sales,
)

# A buyer with no purchases for longer than this is considered churned.
_INACTIVITY_DAYS = 28


def weekly_buyer_flows(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count each week's new, retained and returning (inactive for over four weeks) buyers.

    Sales are first deduplicated to one row per wallet and week, which limits skew from very active
    wallets.
    """
    sales = Dataset(spark, data_dir, study).sales("buyer_id")
    buyer_weeks = sales.select("buyer_id", "week_start").dropna().distinct()
    days_since_active = F.datediff(
        "week_start", F.lag("week_start").over(weekly_window("buyer_id"))
    )
    return (
        buyer_weeks.withColumn("days_away", days_since_active)
        .groupBy("week_start")
        .agg(
            F.count("*").alias("n_buyers"),
            F.count_if(F.isnull("days_away")).alias("n_new"),
            F.count_if(F.col("days_away") <= _INACTIVITY_DAYS).alias("n_staying"),
            F.count_if(F.col("days_away") > _INACTIVITY_DAYS).alias("n_returning"),
        )
    )


def wallet_realized_gains(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each wallet's cost basis and realized gain, before fees, on unique tokens it bought and resold."""
    resales = _get_resales(Dataset(spark, data_dir, study))
    return (
        resales.filter(
            "seller_id = previous.buyer_id AND seller_id IS DISTINCT FROM buyer_id"
        )
        .groupBy(F.col("seller_id").alias("wallet_id"))
        .agg(
            F.count("*").alias("n_resales"),
            F.count_if(F.expr("price_usd > previous.price_usd")).alias("n_gainful"),
            F.sum("previous.price_usd").alias("cost_usd"),
            F.sum(F.expr("price_usd - previous.price_usd")).alias("gain_usd"),
        )
    )


def ownership_gaps(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each collection's share of resales where the seller is not the previous buyer.

    A gap indicates an off-marketplace transfer or a sale missing from the analysis table. Where
    gaps are common, holding periods and repeat-sale returns span more than one owner.
    """
    resales = _get_resales(Dataset(spark, data_dir, study))
    return (
        resales.filter("seller_id IS NOT NULL AND previous.buyer_id IS NOT NULL")
        .groupBy("collection")
        .agg(
            F.count("*").alias("n_resales"),
            F.count_if(F.expr("seller_id <> previous.buyer_id")).alias("n_gaps"),
        )
        .withColumn("gap_share", F.expr("n_gaps / n_resales"))
    )


def _get_resales(dataset: Dataset) -> DataFrame:
    wallet_columns = ("seller_id", "buyer_id")
    return pair_consecutive_sales(
        select_token_sales(dataset, *wallet_columns), *wallet_columns
    )


WEEKLY_BUYER_FLOWS_SQL = f"""
WITH weeks AS (SELECT DISTINCT buyer_id, week_start FROM ({SALES_SQL}) WHERE buyer_id IS NOT NULL)
SELECT a.week_start, count(*) AS n_buyers, count(*) FILTER (b.week_start IS NULL) AS n_new,
       count(*) FILTER (a.week_start - b.week_start <= 28) AS n_staying,
       count(*) FILTER (a.week_start - b.week_start > 28) AS n_returning
FROM weeks a ASOF LEFT JOIN weeks b ON a.buyer_id = b.buyer_id AND a.week_start > b.week_start
GROUP BY a.week_start
"""

WALLET_REALIZED_GAINS_SQL = f"""
SELECT seller_id AS wallet_id, count(*) AS n_resales,
       count(*) FILTER (price_usd > previous_usd) AS n_gainful, sum(previous_usd) AS cost_usd,
       sum(price_usd - previous_usd) AS gain_usd
FROM ({CONSECUTIVE_SALES_SQL})
WHERE seller_id = previous_buyer AND seller_id IS DISTINCT FROM buyer_id GROUP BY seller_id
"""

OWNERSHIP_GAPS_SQL = f"""
SELECT collection, count(seller_id = previous_buyer) AS n_resales,
       count(*) FILTER (seller_id <> previous_buyer) AS n_gaps, n_gaps / n_resales AS gap_share
FROM ({CONSECUTIVE_SALES_SQL}) GROUP BY collection HAVING n_resales > 0
"""
