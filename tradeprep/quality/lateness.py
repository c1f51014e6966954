"""Report the lag between each trade's sale date and its delivery date."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeprep.dataset import Dataset
from tradeprep.functions.dates import TRADE_DAY_SQL, utc_date, utc_month
from tradeprep.functions.numbers import quantile_rank


def delivery_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p50, p95, p99 and maximum days from sale to first delivery for each sale month.

    Use this to decide how long to wait for late data before treating a period as complete. Sales are
    pre-aggregated by month and lag, so exact quantiles run on a table bounded in size by the date range.
    """
    month_window = Window.partitionBy("month_start")

    def lag_percentile(percentile: int) -> Column:
        meets_rank = F.col("arrived") >= quantile_rank(
            "n_sales", Fraction(percentile, 100)
        )
        return F.min(F.when(meets_rank, F.col("lag")))

    return (
        Dataset(spark, data_dir)
        .trades.filter("timestamp IS NOT NULL")
        .groupBy("trade_id", "timestamp")
        .agg(F.datediff(F.min("delivered_on"), utc_date("timestamp")).alias("lag"))
        .groupBy(utc_month("timestamp").alias("month_start"), "lag")
        .count()
        .withColumn("arrived", F.sum("count").over(month_window.orderBy("lag")))
        .withColumn("n_sales", F.sum("count").over(month_window))
        .groupBy("month_start", "n_sales")
        .agg(
            lag_percentile(50).alias("p50_days"),
            lag_percentile(95).alias("p95_days"),
            lag_percentile(99).alias("p99_days"),
            F.max("lag").alias("max_days"),
        )
    )


DELIVERY_LAGS_SQL = f"""
WITH sales AS (
    SELECT {TRADE_DAY_SQL} AS sold, CAST(min(delivered_on) - sold AS INT) AS days FROM trades
    WHERE timestamp IS NOT NULL GROUP BY trade_id, timestamp
)
SELECT CAST(date_trunc('month', sold) AS DATE) AS month_start, count(*) AS n_sales,
       list_sort(list(days))[(50 * n_sales + 99) // 100] AS p50_days,
       list_sort(list(days))[(95 * n_sales + 99) // 100] AS p95_days,
       list_sort(list(days))[(99 * n_sales + 99) // 100] AS p99_days, max(days) AS max_days
FROM sales GROUP BY 1
"""
