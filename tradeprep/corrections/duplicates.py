"""Deduplication of trades that were delivered more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.dataset import Dataset
from tradeprep.operators.skew import skew_join


def keep_latest_delivery(trades: DataFrame) -> DataFrame:
    """Return the latest delivered row per ``trade_id``, with ``n_copies`` and ``has_conflict``.

    Ties are broken by the remaining columns, descending. Duplicates conflict if they differ in any
    column other than ``delivered_on``. Duplicates are rare, so their IDs are identified first and
    only those rows are compared.
    """
    duplicate_counts = (
        trades.groupBy("trade_id")
        .agg(F.count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    # A null-safe join stops Spark from pushing a filter into one branch, so both can reuse one shuffle.
    with_counts = skew_join(
        trades, duplicate_counts, ["trade_id"], "left", match_nulls=True
    )
    unique_trades = with_counts.filter("n_copies IS NULL").drop("n_copies")

    value_columns = [
        column
        for column in trades.columns
        if column not in ("trade_id", "delivered_on")
    ]
    deduplicated = (
        with_counts.filter("n_copies IS NOT NULL")
        .groupBy("trade_id")
        .agg(
            F.max(F.struct("delivered_on", *value_columns)).alias("latest"),
            F.count("*").alias("n_copies"),
            (F.min(F.struct(*value_columns)) < F.max(F.struct(*value_columns))).alias(
                "has_conflict"
            ),
        )
        .select("trade_id", "latest.*", "n_copies", "has_conflict")
    )
    return unique_trades.selectExpr(
        "*", "1L AS n_copies", "false AS has_conflict"
    ).unionByName(deduplicated)


def dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trades, adding a delivery count and a conflict flag.

    Keeps the latest delivery. The main pipeline retains all duplicates; this report counts them.
    """
    return keep_latest_delivery(Dataset(spark, data_dir).trades)


DEDUPED_TRADES_SQL = """
SELECT *, count(*) OVER copies AS n_copies,
       count(DISTINCT (timestamp, week_start, market, token_type, collection, token_id, seller_id,
                       buyer_id, price_eth, fee_eth)) OVER copies > 1 AS has_conflict
FROM trades
WINDOW copies AS (PARTITION BY trade_id)
QUALIFY row_number() OVER (
    PARTITION BY trade_id
    ORDER BY delivered_on DESC, timestamp DESC, week_start DESC, market DESC, token_type DESC,
             collection DESC, token_id DESC, seller_id DESC, buyer_id DESC, price_eth DESC,
             fee_eth DESC) = 1
"""
