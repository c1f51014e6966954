"""Point-in-time cutoffs and active weeks at each month end, for studies that must avoid look-ahead bias."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import Dataset
from tradeprep.functions.dates import TRADE_DAY_SQL, utc_month
from tradeprep.functions.numbers import is_number
from tradeprep.operators.quantiles import running_quantile
from tradeprep.prepare.conversion import PRICED_TRADES_SQL
from tradeprep.prepare.outliers import CUTOFF_SQL


def evaluate_filters_by_month(
    trades_usd: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Evaluate the price cutoff and active-weeks rule for each collection as of each month it traded.

    A cutoff can fall as well as rise, so a week may qualify in one month but not the next. Each
    month therefore rechecks the collection's weekly minimum prices, a list bounded by the date range.
    """
    priced_trades = trades_usd.filter(
        F.col("collection").isNotNull() & is_number("price_usd")
    ).select(
        "collection",
        utc_month("timestamp").alias("month_start"),
        "week_start",
        "price_usd",
    )
    cutoffs = running_quantile(
        priced_trades, ["collection"], "month_start", "price_usd", study.cutoff_fraction
    )
    weekly_lows = (
        priced_trades.dropna(subset="week_start")
        .groupBy("collection", "month_start", "week_start")
        .agg(F.min("price_usd").alias("low_usd"))
        .groupBy("collection")
        .agg(
            F.collect_list(F.struct("month_start", "week_start", "low_usd")).alias(
                "weeks"
            )
        )
    )
    qualifying_weeks = F.filter(
        "weeks",
        lambda week: (week.month_start <= F.col("month_start"))
        & (week.low_usd <= F.col("limit")),
    )
    active_weeks = F.zeroifnull(
        F.array_size(F.array_distinct(qualifying_weeks["week_start"]))
    )
    return (
        cutoffs.withColumn(
            "limit", F.least("quantile", F.lit(float(study.max_price_usd)))
        )
        .join(weekly_lows, "collection", "left")
        .select(
            "collection",
            "month_start",
            F.col("n_values").alias("n_prices"),
            F.col("quantile").alias("cutoff_usd"),
            active_weeks.cast("bigint").alias("active_weeks"),
        )
        .withColumn("is_active", F.col("active_weeks") >= study.min_active_weeks)
    )


def point_in_time_cutoffs(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each collection's cutoff and active weeks as of the end of each month in which it traded.

    The full-period filters introduce look-ahead bias. A backtest can instead join these rows by
    month, since later trades never change an earlier month's row.
    """
    return evaluate_filters_by_month(Dataset(spark, data_dir, study).trades_usd, study)


POINT_IN_TIME_CUTOFFS_SQL = f"""
WITH priced AS (
    SELECT collection, CAST(date_trunc('month', {TRADE_DAY_SQL}) AS DATE) AS sold, week_start,
           price_usd
    FROM ({PRICED_TRADES_SQL}) WHERE collection IS NOT NULL
), history AS (
    SELECT * FROM (SELECT DISTINCT collection, sold AS month_start FROM priced)
    JOIN priced USING (collection) WHERE sold <= month_start
), cutoffs AS (
    SELECT collection, month_start, {CUTOFF_SQL} AS cutoff_usd FROM history GROUP BY 1, 2
)
SELECT collection, month_start, count(*) AS n_prices, cutoff_usd,
       count(DISTINCT week_start) FILTER (price_usd <= least(cutoff_usd, 5000000)) AS active_weeks,
       active_weeks >= 8 AS is_active
FROM history JOIN cutoffs USING (collection, month_start)
GROUP BY collection, month_start, cutoff_usd
"""
