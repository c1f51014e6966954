"""Data quality reports for exchange rates, including the number of trades each issue affects.

USD conversion uses the rates as is: duplicate dates duplicate trades, missing dates cause trades to be
dropped and misplaced decimal points misprice them. These reports do not modify any data.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import Dataset
from tradeprep.functions.dates import TRADE_DAY_SQL, utc_date
from tradeprep.functions.numbers import is_number, is_positive_finite, nan_to_null
from tradeprep.operators.quantiles import aggregate_with_median
from tradeprep.prepare.rates import DAILY_CLOSES_SQL, RATES_BASE_SQL

# Spike detection: days on each side of the rolling median window, and the maximum deviation factor.
_NEIGHBOUR_DAYS = 3
_SPIKE_FACTOR = 2


def rate_duplicate_dates(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report dates with multiple rates and the duplicate trade rows they produce during conversion.

    Returns one row per affected date with its minimum and maximum rate. ``extra_rows`` sums to the
    row count difference between trades_usd and trades.
    """
    dataset = Dataset(spark, data_dir, study)
    duplicate_dates = _summarize_daily_rates(dataset.rates_base).filter("n_rates > 1")
    return _with_trade_counts(duplicate_dates, dataset.trades).withColumn(
        "extra_rows", F.expr("n_trades * (n_rates - 1)")
    )


def rate_coverage_by_day(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report rate coverage for each trade date. The outlier filter drops trades without a rate.

    ``status`` is the first match among no_timestamp, outside_period, no_rate, null_rate (all of the
    day's rates are null or NaN) and covered.
    """
    dataset = Dataset(spark, data_dir, study)
    trade_date = F.col("date")
    status = (
        F.when(trade_date.isNull(), "no_timestamp")
        .when(
            (trade_date < study.start_date) | (trade_date >= study.end_date),
            "outside_period",
        )
        .when(F.col("n_rates").isNull(), "no_rate")
        .when(F.col("low_rate").isNull(), "null_rate")
        .otherwise("covered")
    )
    return (
        _count_daily_trades(dataset.trades)
        .join(_summarize_daily_rates(dataset.rates_base), "date", "left")
        .select(
            "date",
            "n_trades",
            F.zeroifnull("n_rates").alias("n_rates"),
            status.alias("status"),
        )
    )


def rate_gaps(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find ranges of consecutive days in the study period with no positive, finite rate.

    Returns one row per gap with its first day, last day and trade count. Use it to identify the
    dates to backfill.
    """
    dataset = Dataset(spark, data_dir, study)
    calendar = spark.range((study.end_date - study.start_date).days).select(
        F.date_add(F.lit(study.start_date), F.col("id").cast("int")).alias("date")
    )
    covered_dates = (
        dataset.rates_base.filter(is_positive_finite("usd_eth_rate"))
        .select("date")
        .distinct()
    )
    missing_dates = _with_trade_counts(
        calendar.join(covered_dates, "date", "left_anti"), dataset.trades
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    # The unpartitioned window is bounded by the length of the study period.
    gap_id = F.unix_date("date") - F.row_number().over(Window.orderBy("date"))
    return (
        missing_dates.withColumn("run", gap_id)
        .groupBy("run")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
            F.sum("n_trades").alias("n_trades"),
        )
        .drop("run")
    )


def rate_spikes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find rates above twice or below half the rolling median over three days on either side.

    Most spikes are misplaced decimal points. Each row includes the median as ``usual_rate`` and the
    number of mispriced trades.
    """
    dataset = Dataset(spark, data_dir, study)
    rates = dataset.rates_base.select("date", "usd_eth_rate").filter(
        is_number("usd_eth_rate")
    )
    window_days = F.sequence(
        F.unix_date("date") - _NEIGHBOUR_DAYS, F.unix_date("date") + _NEIGHBOUR_DAYS
    )
    window_rates = (
        rates.filter(is_positive_finite("usd_eth_rate"))
        .select(F.explode(window_days).alias("day"), "usd_eth_rate")
        .select(F.date_from_unix_date("day").alias("date"), "usd_eth_rate")
    )
    rolling_medians = aggregate_with_median(
        window_rates, ["date"], "usd_eth_rate", "usual_rate"
    )
    in_range = F.col("usd_eth_rate").between(
        F.col("usual_rate") / _SPIKE_FACTOR, F.col("usual_rate") * _SPIKE_FACTOR
    )
    return _with_trade_counts(
        rates.join(rolling_medians, "date").filter(~in_range), dataset.trades
    )


def _summarize_daily_rates(rates: DataFrame) -> DataFrame:
    return rates.groupBy("date").agg(
        F.count("*").alias("n_rates"),
        F.min(nan_to_null("usd_eth_rate")).alias("low_rate"),
        F.max(nan_to_null("usd_eth_rate")).alias("high_rate"),
    )


def _count_daily_trades(trades: DataFrame) -> DataFrame:
    return trades.groupBy(utc_date("timestamp").alias("date")).agg(
        F.count("*").alias("n_trades")
    )


def _with_trade_counts(df: DataFrame, trades: DataFrame) -> DataFrame:
    return df.join(_count_daily_trades(trades), "date", "left").fillna({"n_trades": 0})


TRADES_PER_DAY_SQL = (
    f"SELECT {TRADE_DAY_SQL} AS date, count(*) AS n FROM trades GROUP BY 1"
)

RATES_PER_DAY_SQL = f"""
SELECT date, count(*) AS n_rates, min(nullif(usd_eth_rate, 'NaN')) AS low_rate,
       max(nullif(usd_eth_rate, 'NaN')) AS high_rate
FROM ({RATES_BASE_SQL}) GROUP BY date
"""

RATE_DUPLICATE_DATES_SQL = f"""
SELECT date, n_rates, low_rate, high_rate, coalesce(n, 0) AS n_trades,
       n_trades * (n_rates - 1) AS extra_rows
FROM ({RATES_PER_DAY_SQL}) LEFT JOIN ({TRADES_PER_DAY_SQL}) USING (date) WHERE n_rates > 1
"""

RATE_COVERAGE_SQL = f"""
SELECT date, n AS n_trades, coalesce(r.n_rates, 0) AS n_rates,
       CASE WHEN date IS NULL THEN 'no_timestamp'
            WHEN date NOT BETWEEN '2017-10-19' AND '2025-03-31' THEN 'outside_period'
            WHEN r.n_rates IS NULL THEN 'no_rate'
            WHEN low_rate IS NULL THEN 'null_rate' ELSE 'covered' END AS status
FROM ({TRADES_PER_DAY_SQL}) LEFT JOIN ({RATES_PER_DAY_SQL}) r USING (date)
"""

RATE_GAPS_SQL = f"""
WITH posts AS (
    SELECT date FROM ({DAILY_CLOSES_SQL})
    UNION ALL VALUES (DATE '2017-10-18'), (DATE '2025-04-01')
), gaps AS (
    SELECT lag(date) OVER (ORDER BY date) + 1 AS first_day, date - 1 AS last_day FROM posts
    QUALIFY first_day <= last_day
)
SELECT first_day, last_day, CAST(last_day - first_day + 1 AS INT) AS n_days,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_trades
FROM gaps LEFT JOIN ({TRADES_PER_DAY_SQL}) ON date BETWEEN first_day AND last_day GROUP BY 1, 2
"""

RATE_SPIKES_SQL = f"""
WITH quotes AS (
    SELECT date, usd_eth_rate,
           quantile_disc(usd_eth_rate, 0.5) FILTER (usd_eth_rate > 0 AND isfinite(usd_eth_rate))
               OVER (ORDER BY date - DATE '1970-01-01' RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING)
               AS usual_rate
    FROM ({RATES_BASE_SQL}) WHERE NOT isnan(usd_eth_rate)
)
SELECT date, usd_eth_rate, usual_rate, coalesce(n, 0) AS n_trades
FROM quotes LEFT JOIN ({TRADES_PER_DAY_SQL}) USING (date)
WHERE usd_eth_rate > 2 * usual_rate OR usd_eth_rate < usual_rate / 2
"""
