"""Row-level validation of raw trades."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.dataset import Dataset
from tradeprep.functions.dates import TRADE_DAY_SQL, week_start_date, utc_date
from tradeprep.functions.labels import is_blank
from tradeprep.functions.numbers import is_positive_finite
from tradeprep.sources.warehouse import Warehouse

VALID_TRADES = "trades_sound"
INVALID_TRADES = "trades_faulty"


def trade_validation_errors() -> Column:
    """Return a trade's comma-separated validation errors, or an empty string if it is valid.

    Zero prices and null fees are valid.
    """

    def is_valid_amount(column: str) -> Column:
        return is_positive_finite(column) | (F.col(column) == 0)

    has_invalid_price = F.col("price_eth").isNull() | ~is_valid_amount("price_eth")
    error_conditions = {
        "no_timestamp": F.col("timestamp").isNull(),
        "no_week": F.col("week_start").isNull(),
        "wrong_week": F.col("week_start") != week_start_date(utc_date("timestamp")),
        "no_collection": F.col("collection").isNull() | is_blank("collection"),
        "bad_price": has_invalid_price,
        "bad_fee": ~is_valid_amount("fee_eth")
        | (~has_invalid_price & F.expr("fee_eth > price_eth")),
    }
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in error_conditions.items()]
    )


def quarantine_invalid_trades(warehouse: Warehouse, trades: DataFrame) -> DataFrame:
    """Write valid and invalid trades separately, reconcile row counts and return the invalid trades."""
    validated_df = trades.withColumn("faults", trade_validation_errors())
    valid_df = warehouse.store(
        VALID_TRADES, validated_df.filter("faults = ''").drop("faults")
    )
    invalid_df = warehouse.store(INVALID_TRADES, validated_df.filter("faults <> ''"))
    n_valid = valid_df.count()
    n_invalid = invalid_df.count()
    n_trades = trades.count()
    if n_valid + n_invalid != n_trades:
        raise RuntimeError(
            f"stored {n_valid} sound and {n_invalid} faulty of {n_trades} trades"
        )
    return invalid_df


def quarantine_bad_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trades that fail validation, each with all of its validation errors."""
    return quarantine_invalid_trades(
        Warehouse.scratch(spark), Dataset(spark, data_dir).trades
    )


INVALID_TRADES_SQL = f"""
SELECT *, concat_ws(',',
    CASE WHEN timestamp IS NULL THEN 'no_timestamp' END,
    CASE WHEN week_start IS NULL THEN 'no_week' END,
    CASE WHEN week_start <> date_trunc('week', {TRADE_DAY_SQL}) THEN 'wrong_week' END,
    CASE WHEN coalesce(trim(collection, ' '), '') = '' THEN 'no_collection' END,
    CASE WHEN price_eth IS NULL OR NOT isfinite(price_eth) OR price_eth < 0 THEN 'bad_price' END,
    CASE WHEN NOT isfinite(fee_eth) OR fee_eth < 0
           OR (isfinite(price_eth) AND price_eth >= 0 AND fee_eth > price_eth) THEN 'bad_fee' END
) AS faults
FROM trades WHERE faults <> ''
"""
