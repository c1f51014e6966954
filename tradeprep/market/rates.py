"""Weekly exchange rate time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import Dataset
from tradeprep.functions.dates import week_start_date, lag_weeks
from tradeprep.functions.numbers import log_ratio
from tradeprep.prepare.rates import DAILY_CLOSES_SQL, get_daily_closes


def aggregate_weekly_rates(rates: DataFrame) -> DataFrame:
    """Aggregate daily closes into weekly OHLC and mean rates, with the close-to-close log return."""
    return (
        get_daily_closes(rates)
        .groupBy(week_start_date("date").alias("week_start"))
        .agg(
            F.count("*").alias("n_days"),
            F.min_by("usd_eth_rate", "date").alias("open_rate"),
            F.max_by("usd_eth_rate", "date").alias("close_rate"),
            F.min("usd_eth_rate").alias("low_rate"),
            F.max("usd_eth_rate").alias("high_rate"),
            F.avg("usd_eth_rate").alias("mean_rate"),
        )
        .withColumn(
            "log_return", log_ratio(F.col("close_rate"), lag_weeks("close_rate", 1))
        )
    )


def weekly_rates(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the weekly exchange rate with its range, mean and log return.

    Only the last valid rate of each day is used. ``log_return`` compares a week's close with that of
    the previous calendar week.
    """
    return aggregate_weekly_rates(Dataset(spark, data_dir, study).rates_base)


WEEKLY_RATES_SQL = f"""
WITH weeks AS (
    SELECT week_start, count(*) AS n_days, first(usd_eth_rate ORDER BY date) AS open_rate,
           last(usd_eth_rate ORDER BY date) AS close_rate, min(usd_eth_rate) AS low_rate,
           max(usd_eth_rate) AS high_rate, avg(usd_eth_rate) AS mean_rate
    FROM ({DAILY_CLOSES_SQL}) GROUP BY week_start
)
SELECT a.*, ln(a.close_rate / b.close_rate) AS log_return
FROM weeks a LEFT JOIN weeks b ON b.week_start = a.week_start - 7
"""
