"""USD conversion that tolerates gaps and duplicate quotes in the rate series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.dataset import Dataset
from tradeprep.functions.dates import epoch_day
from tradeprep.functions.numbers import is_positive_finite
from tradeprep.operators.skew import skew_join
from tradeprep.prepare.conversion import usd_amounts
from tradeprep.prepare.rates import DATED_RATES_SQL


def add_last_known_rate(
    trades: DataFrame, rates_raw: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Add ``rate_date`` and the USD columns using the latest valid rate within ``max_age_days``.

    Each day's last quote is forward-filled for up to ``max_age_days``, turning the as-of join into
    an equi-join on day that neither sorts nor duplicates the trades.
    """
    daily_closes = (
        rates_raw.filter(is_positive_finite("value"))
        .groupBy(epoch_day(F.col("unix_time")).alias("_rate_day"))
        .agg(F.max(F.struct("unix_time", "value"))["value"].alias("usd_eth_rate"))
    )
    effective_day = F.explode(
        F.sequence("_rate_day", F.col("_rate_day") + max_age_days)
    )
    filled_rates = (
        daily_closes.withColumn("_day", effective_day)
        .groupBy("_day")
        .agg(F.max(F.struct("_rate_day", "usd_eth_rate")).alias("latest"))
        .select("_day", "latest.*")
    )
    trades_with_day = trades.withColumn("_day", epoch_day(F.unix_seconds("timestamp")))
    rate_date = F.date_from_unix_date(F.col("_rate_day").cast("int")).alias("rate_date")
    return skew_join(trades_with_day, filled_rates, ["_day"], "left").select(
        *trades.columns, rate_date, "usd_eth_rate", *usd_amounts()
    )


def trades_usd_last_known_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each trade to USD at the latest rate from its day or the previous seven days.

    Unlike trades_usd, short rate gaps do not drop trades, duplicate quotes do not duplicate them
    and no study period filter is applied.
    """
    dataset = Dataset(spark, data_dir)
    return add_last_known_rate(dataset.trades, dataset.rates_raw).select(
        "trade_id", "timestamp", "rate_date", "usd_eth_rate", "price_usd", "fee_usd"
    )


LAST_KNOWN_RATE_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS row_no FROM trades),
usable AS MATERIALIZED (SELECT * FROM ({DATED_RATES_SQL} AND value > 0 AND isfinite(value)))
SELECT trade_id, t.timestamp, r.date AS rate_date, usd_eth_rate,
       price_eth * usd_eth_rate AS price_usd, fee_eth * usd_eth_rate AS fee_usd
FROM numbered t LEFT JOIN usable r
  ON CAST(make_timestamp(epoch_us(t.timestamp)) AS DATE) BETWEEN r.date AND r.date + 7
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY r.timestamp DESC, usd_eth_rate DESC) = 1
"""
