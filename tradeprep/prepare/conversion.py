"""Step 2: convert prices and fees to USD using the exchange rate for each trade's UTC date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeprep.functions.dates import epoch_day
from tradeprep.operators.skew import skew_join
from tradeprep.prepare.rates import RATES_BASE_SQL
from tradeprep.sources.schemas import USD_COLUMNS, SchemaError


def add_usd_values(trades: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``usd_eth_rate``, ``price_usd`` and ``fee_usd`` to a batch or streaming DataFrame of trades.

    This is a left join on date: multiple rates for a day duplicate its trades, and a missing rate
    yields one row per trade with null USD amounts. ``tradeprep.quality.rates`` reports both cases.
    """
    conflicting_columns = [
        column for column in trades.columns if column.lower() in USD_COLUMNS
    ]
    if conflicting_columns:
        raise SchemaError(f"the trades already have the columns {conflicting_columns}")
    # Use an integer join key: Spark's array-index lookup is several times faster than hashing dates.
    keyed_rates = rates.select(
        F.unix_date("date").cast("long").alias("_day"), "usd_eth_rate"
    )
    keyed_trades = trades.withColumn("_day", epoch_day(F.unix_seconds("timestamp")))
    return (
        skew_join(keyed_trades, keyed_rates, ["_day"], "left")
        .drop("_day")
        .select("*", *usd_amounts())
    )


def usd_amounts() -> list[Column]:
    """Return full-precision ``price_usd`` and ``fee_usd`` expressions for trades with ``usd_eth_rate``."""
    return [
        F.expr("price_eth * usd_eth_rate").alias("price_usd"),
        F.expr("fee_eth * usd_eth_rate").alias("fee_usd"),
    ]


def trades_usd_sql(trades: str = "trades", rates: str = RATES_BASE_SQL) -> str:
    """Return the USD conversion SQL for the given trades table and rates query."""
    return f"""
SELECT t.*, r.usd_eth_rate, t.price_eth * r.usd_eth_rate AS price_usd,
       t.fee_eth * r.usd_eth_rate AS fee_usd
FROM {trades} t LEFT JOIN ({rates}) r ON r.date = CAST(make_timestamp(epoch_us(t.timestamp)) AS DATE)
"""


TRADES_USD_SQL = trades_usd_sql()

PRICED_TRADES_SQL = f"SELECT * FROM ({TRADES_USD_SQL}) WHERE NOT isnan(price_usd)"
