"""Weekly collection returns, and the price index, betas and portfolios derived from them.

A return is the log ratio of two median prices exactly one week apart; it never spans missing weeks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import Dataset
from tradeprep.functions.dates import weekly_window, lag_weeks
from tradeprep.functions.numbers import log_ratio, integer_divide
from tradeprep.market.panel import WEEKLY_PRICES_SQL, aggregate_weekly_prices
from tradeprep.market.rates import WEEKLY_RATES_SQL, aggregate_weekly_rates
from tradeprep.operators.ordering import with_positions
from tradeprep.operators.skew import skew_join

_VOLATILITY_WEEKS = 12
_MIN_VOLATILITY_RETURNS = 4
_MIN_BETA_WEEKS = 8
_N_PORTFOLIOS = 5


def compute_weekly_returns(sales: DataFrame) -> DataFrame:
    """Return weekly prices with ``log_return``, which is null if the previous week had no sales."""
    return (
        aggregate_weekly_prices(sales)
        .withColumn("previous_usd", lag_weeks("median_usd", 1, "collection"))
        .withColumn("log_return", log_ratio(F.col("median_usd"), F.col("previous_usd")))
        .drop("previous_usd")
    )


def collection_weekly_returns(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each collection's weekly return, rolling 12-week volatility and drawdown.

    ``volatility`` is the standard deviation of the returns and requires at least four observations.
    ``drawdown`` is the fractional decline of the median price from its running maximum.
    """
    collection_window = weekly_window("collection")
    rolling_window = collection_window.rangeBetween(-7 * (_VOLATILITY_WEEKS - 1), 0)
    has_min_returns = (
        F.count("log_return").over(rolling_window) >= _MIN_VOLATILITY_RETURNS
    )
    return compute_weekly_returns(
        Dataset(spark, data_dir, study).sales(reread=True)
    ).select(
        "collection",
        "week_start",
        "median_usd",
        "log_return",
        F.when(has_min_returns, F.stddev_samp("log_return").over(rolling_window)).alias(
            "volatility"
        ),
        (1 - F.col("median_usd") / F.max("median_usd").over(collection_window)).alias(
            "drawdown"
        ),
    )


def weekly_price_index(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute equal- and volume-weighted weekly market returns and an equal-weighted index (base 100).

    A collection's weight is its total volume over the two weeks its return spans. Weeks with no returns
    are omitted and leave ``index_level`` unchanged.
    """
    weight = F.col("volume_usd") + lag_weeks("volume_usd", 1, "collection")
    return (
        compute_weekly_returns(Dataset(spark, data_dir, study).sales(reread=True))
        .withColumn("weight", weight)
        .filter("log_return IS NOT NULL")
        .groupBy("week_start")
        .agg(
            F.count("*").alias("n_collections"),
            F.avg("log_return").alias("equal_return"),
            F.expr("sum(log_return * weight) / sum(weight)").alias("weighted_return"),
        )
        .withColumn(
            "index_level", 100 * F.exp(F.sum("equal_return").over(weekly_window()))
        )
    )


def collection_eth_betas(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Fit an OLS regression of each collection's weekly return on the exchange rate return.

    A ``beta`` near 1 means the collection is effectively priced in ETH; near 0, in USD.
    Collections with fewer than eight weeks of paired returns are excluded.
    """
    dataset = Dataset(spark, data_dir, study)
    rates = aggregate_weekly_rates(dataset.rates_base).selectExpr(
        "week_start", "log_return AS rate_return"
    )
    returns = compute_weekly_returns(dataset.sales(reread=True)).filter(
        "log_return IS NOT NULL"
    )
    return (
        skew_join(returns, rates.filter("rate_return IS NOT NULL"), ["week_start"])
        .groupBy("collection")
        .agg(
            F.count("*").alias("n_weeks"),
            F.regr_slope("log_return", "rate_return").alias("beta"),
            F.regr_intercept("log_return", "rate_return").alias("alpha"),
            (F.min("rate_return") < F.max("rate_return")).alias("rate_varies"),
        )
        .filter(F.col("rate_varies") & (F.col("n_weeks") >= _MIN_BETA_WEEKS))
        .drop("rate_varies")
    )


def momentum_portfolios(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank collections into quintile portfolios by last week's price change and report this week's change.

    Portfolio 1 is the worst-performing quintile. A ``next_ratio`` that increases with the portfolio
    number indicates momentum; one that decreases indicates mean reversion. Weeks with fewer than five
    collections are skipped.
    """
    previous_price = lag_weeks("median_usd", 1, "collection")
    price_ratios = (
        aggregate_weekly_prices(Dataset(spark, data_dir, study).sales(reread=True))
        .select(
            "collection",
            "week_start",
            (previous_price / lag_weeks("median_usd", 2, "collection")).alias(
                "past_ratio"
            ),
            (F.col("median_usd") / previous_price).alias("next_ratio"),
        )
        .filter("past_ratio IS NOT NULL")
    )
    portfolio = (
        integer_divide(_N_PORTFOLIOS * (F.col("position") - 1), F.col("group_size")) + 1
    )
    return (
        with_positions(price_ratios, ["week_start"], ["past_ratio", "collection"])
        .filter(F.col("group_size") >= _N_PORTFOLIOS)
        .groupBy("week_start", portfolio.cast("int").alias("portfolio"))
        .agg(
            F.count("*").alias("n_collections"),
            F.avg("past_ratio").alias("past_ratio"),
            F.avg("next_ratio").alias("next_ratio"),
        )
    )


WEEKLY_RETURNS_SQL = f"""
WITH prices AS ({WEEKLY_PRICES_SQL})
SELECT a.*, ln(a.median_usd / b.median_usd) AS log_return, a.volume_usd + b.volume_usd AS weight
FROM prices a LEFT JOIN prices b ON a.collection = b.collection AND b.week_start = a.week_start - 7
"""

COLLECTION_WEEKLY_RETURNS_SQL = f"""
SELECT collection, week_start, median_usd, log_return,
       if(count(log_return) OVER recent >= 4, stddev_samp(log_return) OVER recent, NULL)
           AS volatility,
       1 - median_usd / max(median_usd) OVER (PARTITION BY collection ORDER BY week_start)
           AS drawdown
FROM ({WEEKLY_RETURNS_SQL})
WINDOW recent AS (PARTITION BY collection ORDER BY week_start RANGE INTERVAL 77 DAY PRECEDING)
"""

WEEKLY_PRICE_INDEX_SQL = f"""
SELECT week_start, count(*) AS n_collections, avg(log_return) AS equal_return,
       weighted_avg(log_return, weight) AS weighted_return,
       100 * exp(sum(equal_return) OVER (ORDER BY week_start)) AS index_level
FROM ({WEEKLY_RETURNS_SQL}) WHERE log_return IS NOT NULL GROUP BY week_start
"""

COLLECTION_ETH_BETAS_SQL = f"""
SELECT collection, count(*) AS n_weeks, regr_slope(c.log_return, r.log_return) AS beta,
       regr_intercept(c.log_return, r.log_return) AS alpha
FROM ({WEEKLY_RETURNS_SQL}) c JOIN ({WEEKLY_RATES_SQL}) r USING (week_start)
WHERE c.log_return IS NOT NULL AND r.log_return IS NOT NULL
GROUP BY collection HAVING n_weeks >= 8 AND count(DISTINCT r.log_return) > 1
"""

MOMENTUM_PORTFOLIOS_SQL = f"""
WITH prices AS ({WEEKLY_PRICES_SQL}), changes AS (
    SELECT p0.week_start, p1.median_usd / p2.median_usd AS past, p0.median_usd / p1.median_usd AS next,
           count(*) OVER (PARTITION BY p0.week_start) AS m,
           row_number() OVER (PARTITION BY p0.week_start ORDER BY past, p0.collection) - 1 AS i
    FROM prices p0
    JOIN prices p1 ON p1.collection = p0.collection AND p1.week_start = p0.week_start - 7
    JOIN prices p2 ON p2.collection = p0.collection AND p2.week_start = p0.week_start - 14
)
SELECT week_start, CAST(5 * i // m + 1 AS INT) AS portfolio, count(*) AS n_collections,
       avg(past) AS past_ratio, avg(next) AS next_ratio
FROM changes WHERE m >= 5 GROUP BY 1, 2
"""
