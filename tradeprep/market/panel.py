"""Collection-by-week panel of trading activity and USD prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import SALES_SQL, Dataset
from tradeprep.functions.dates import week_start_date, weekly_window, weeks_between
from tradeprep.functions.numbers import stable_sum
from tradeprep.operators.quantiles import aggregate_with_median

PANEL_KEYS = ("collection", "week_start")


def aggregate_weekly_volumes(sales: DataFrame) -> DataFrame:
    """Compute ``n_trades`` and ``volume_usd`` per collection and week."""
    return sales.groupBy(*PANEL_KEYS).agg(
        F.count("*").alias("n_trades"), stable_sum("price_usd").alias("volume_usd")
    )


def aggregate_weekly_prices(sales: DataFrame) -> DataFrame:
    """Compute ``n_trades``, ``volume_usd`` and ``median_usd`` (lower median) per collection and week."""
    return aggregate_with_median(
        sales.select(*PANEL_KEYS, "price_usd"),
        PANEL_KEYS,
        "price_usd",
        "median_usd",
        F.count("*").alias("n_trades"),
        F.sum("price_usd").alias("volume_usd"),
    )


def collection_week_panel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute trade and buyer counts, volume, and median and OHLC prices per collection and week.

    This is the base table for most studies. It has one row for each week in which a collection has
    sales. ``median_usd`` is the lower median, so it is always an observed price.
    """
    order_cols = ["timestamp", "trade_id", "price_usd"]
    panel = aggregate_with_median(
        Dataset(spark, data_dir, study).sales(
            "buyer_id", "timestamp", "trade_id", reread=True
        ),
        PANEL_KEYS,
        "price_usd",
        "median_usd",
        F.count("*").alias("n_trades"),
        F.sum("price_usd").alias("volume_usd"),
        F.min("price_usd").alias("low_usd"),
        F.max("price_usd").alias("high_usd"),
        F.min(F.struct(*order_cols))["price_usd"].alias("open_usd"),
        F.max(F.struct(*order_cols))["price_usd"].alias("close_usd"),
        distinct_counts={"n_buyers": "buyer_id"},
    )
    price_cols = ["low_usd", "median_usd", "high_usd", "open_usd", "close_usd"]
    return panel.select(*PANEL_KEYS, "n_trades", "n_buyers", "volume_usd", *price_cols)


def filled_week_panel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build a gap-free weekly series per collection, forward-filling the price in weeks without sales.

    Each week with sales is exploded into itself and the gap weeks after it, avoiding a calendar join.
    """
    sales = (
        Dataset(spark, data_dir, study)
        .sales(reread=True)
        .withColumn("week_start", week_start_date("week_start"))
    )
    next_active_week = F.lead("week_start").over(weekly_window("collection"))
    idle_weeks = F.zeroifnull(weeks_between(next_active_week, "week_start") - 1).cast(
        "int"
    )
    return (
        aggregate_weekly_prices(sales)
        .withColumn("idle_weeks", idle_weeks)
        .withColumn("weeks_stale", F.explode(F.sequence(F.lit(0), "idle_weeks")))
        .selectExpr(
            "collection",
            "date_add(week_start, 7 * weeks_stale) AS week_start",
            "IF(weeks_stale = 0, n_trades, 0) AS n_trades",
            "IF(weeks_stale = 0, volume_usd, 0) AS volume_usd",
            "median_usd",
            "weeks_stale",
        )
    )


WEEKLY_PRICES_SQL = f"""
SELECT collection, week_start, count(*) AS n_trades, sum(price_usd) AS volume_usd,
       quantile_disc(price_usd, 0.5) AS median_usd
FROM ({SALES_SQL}) GROUP BY collection, week_start
"""

COLLECTION_WEEK_PANEL_SQL = f"""
SELECT collection, week_start, count(*) AS n_trades, count(DISTINCT buyer_id) AS n_buyers,
       sum(price_usd) AS volume_usd, min(price_usd) AS low_usd,
       list_sort(list(price_usd))[(count(*) + 1) // 2] AS median_usd, max(price_usd) AS high_usd,
       first(price_usd ORDER BY timestamp, trade_id, price_usd) AS open_usd,
       last(price_usd ORDER BY timestamp, trade_id, price_usd) AS close_usd
FROM ({SALES_SQL}) GROUP BY collection, week_start
"""

FILLED_WEEK_PANEL_SQL = f"""
WITH traded AS (
    SELECT collection, CAST(date_trunc('week', week_start) AS DATE) AS week, count(*) AS n,
           sum(price_usd) AS volume, quantile_disc(price_usd, 0.5) AS median_usd
    FROM ({SALES_SQL}) GROUP BY 1, 2
), calendar AS (
    SELECT collection,
           CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week
    FROM traded GROUP BY collection
)
SELECT c.collection, c.week AS week_start, if(c.week = t.week, n, 0) AS n_trades,
       if(c.week = t.week, volume, 0) AS volume_usd, median_usd,
       CAST((c.week - t.week) // 7 AS INT) AS weeks_stale
FROM calendar c ASOF JOIN traded t ON c.collection = t.collection AND c.week >= t.week
"""
