"""Repeat sales of the same non-fungible token, which measure price changes at constant quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import SALES_SQL, Dataset
from tradeprep.functions.dates import TRADE_DAY_SQL, utc_date
from tradeprep.functions.numbers import log_ratio
from tradeprep.operators.ordering import with_previous
from tradeprep.operators.skew import split_skewed_groups

_TOKEN_KEYS = ["collection", "token_id"]


def select_token_sales(dataset: Dataset, *extra_cols: str) -> DataFrame:
    """Return sales with the columns required by ``pair_consecutive_sales``, plus ``extra_cols``."""
    return dataset.sales(
        "token_type", "token_id", "trade_id", "timestamp", *extra_cols, reread=True
    )


def pair_consecutive_sales(sales: DataFrame, *extra_cols: str) -> DataFrame:
    """Pair each ERC721 resale with the token's ``previous`` sale and compute the ``log_return``.

    Sales are deduplicated by token and ``trade_id``, keeping the earliest row and breaking ties by
    lowest price. Both sales in a pair include their timestamp, price, week and ``extra_cols``.
    """
    value_cols = ["price_usd", "week_start", *extra_cols]
    erc721_sales = sales.filter(
        "upper(token_type) = 'ERC721' AND token_id IS NOT NULL"
    ).select(*_TOKEN_KEYS, "trade_id", "timestamp", *value_cols)
    regular_sales, skewed_sales = split_skewed_groups(erc721_sales, _TOKEN_KEYS)
    # Repartition by token so that deduplication and pairing share a single shuffle.
    pairs = _pair_with_previous_sale(
        regular_sales.repartition(*_TOKEN_KEYS), value_cols, crowded=False
    )
    return (
        pairs
        if skewed_sales is None
        else pairs.unionByName(
            _pair_with_previous_sale(skewed_sales, value_cols, crowded=True)
        )
    )


def repeat_sale_pairs(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each ERC721 resale with its holding period and USD log return.

    Each sale is paired with the token's previous sale, regardless of the wallets involved.
    """
    return pair_consecutive_sales(
        select_token_sales(Dataset(spark, data_dir, study))
    ).select(
        *_TOKEN_KEYS,
        "trade_id",
        "price_usd",
        F.col("previous.trade_id").alias("previous_trade_id"),
        F.col("previous.price_usd").alias("previous_usd"),
        F.datediff(utc_date("timestamp"), utc_date("previous.timestamp")).alias(
            "held_days"
        ),
        "log_return",
    )


def _pair_with_previous_sale(
    sales: DataFrame, value_cols: list[str], crowded: bool
) -> DataFrame:
    earliest_record = F.min(F.struct("timestamp", *value_cols)).alias("sale")
    deduped_sales = (
        sales.groupBy(*_TOKEN_KEYS, "trade_id")
        .agg(earliest_record)
        .select(*_TOKEN_KEYS, "trade_id", "sale.*")
    )
    return (
        with_previous(
            deduped_sales, _TOKEN_KEYS, ["timestamp", "trade_id"], value_cols, crowded
        )
        .filter("previous IS NOT NULL")
        .withColumn(
            "log_return", log_ratio(F.col("price_usd"), F.col("previous.price_usd"))
        )
    )


CONSECUTIVE_SALES_SQL = f"""
WITH once AS (
    SELECT *, {TRADE_DAY_SQL} AS sold FROM ({SALES_SQL})
    WHERE upper(token_type) = 'ERC721' AND token_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY collection, token_id, trade_id
        ORDER BY timestamp, price_usd, week_start, seller_id NULLS FIRST, buyer_id NULLS FIRST) = 1
)
SELECT collection, token_id, trade_id, price_usd, lag(trade_id) OVER token AS previous_trade_id,
       lag(price_usd) OVER token AS previous_usd,
       CAST(sold - lag(sold) OVER token AS INT) AS held_days,
       ln(price_usd / previous_usd) AS log_return,
       week_start, lag(week_start) OVER token AS previous_week,
       seller_id, buyer_id, lag(buyer_id) OVER token AS previous_buyer
FROM once WINDOW token AS (PARTITION BY collection, token_id ORDER BY timestamp, trade_id)
QUALIFY previous_usd IS NOT NULL
"""

REPEAT_SALE_PAIRS_SQL = f"""
SELECT collection, token_id, trade_id, price_usd, previous_trade_id, previous_usd, held_days, log_return
FROM ({CONSECUTIVE_SALES_SQL})
"""
