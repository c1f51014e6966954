"""Partitioning and file layout of trade tables, optimized for reads by period or collection.

Derived tables are partitioned by the trades' ``week_start``, which studies filter on. The base table is
partitioned by UTC sale month, matching how rates apply, so a wrong week cannot cause a trade to be pruned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeprep.functions.dates import epoch_day, utc_date
from tradeprep.functions.numbers import ceil_divide
from tradeprep.operators.limits import get_max_group_rows
from tradeprep.operators.skew import skew_join
from tradeprep.prepare.conversion import usd_amounts
from tradeprep.sources.warehouse import Warehouse

WEEK_COLUMN = "week_start"
SALE_MONTH_COLUMN = "_sale_month"

# Writing rows is cheaper than holding them in memory, so a file may hold several times the group row limit.
_GROUPS_PER_FILE = 5


def arrange(trades: DataFrame, partition_column: str | None) -> DataFrame:
    """Repartition and sort trades by ``WEEK_COLUMN`` or ``SALE_MONTH_COLUMN``; None leaves them unchanged.

    Rows are clustered by collection within each file. A small partition becomes one file, and a large
    one is salted across tasks in proportion to its row count. The salt hashes the timestamp and the
    input partition ID, which spreads even exact duplicates. Neither depends on row order, so the
    assignment is deterministic across task retries.
    """
    if partition_column is None:
        return trades
    if partition_column == SALE_MONTH_COLUMN:
        trades = trades.withColumn(
            SALE_MONTH_COLUMN, _year_month(utc_date("timestamp"))
        )
    rows_per_file = _GROUPS_PER_FILE * get_max_group_rows(trades.sparkSession)
    file_counts = trades.groupBy(partition_column).agg(
        ceil_divide(F.count("*"), rows_per_file).alias("_n_files")
    )
    salt = F.xxhash64("timestamp", F.spark_partition_id())
    return (
        skew_join(
            trades.withColumn("_lot", salt),
            file_counts,
            [partition_column],
            match_nulls=True,
        )
        .withColumn("_file", F.pmod("_lot", "_n_files"))
        .drop("_lot", "_n_files")
        .hint("rebalance", partition_column, "_file")
        .drop("_file")
        .sortWithinPartitions(partition_column, "collection")
    )


def arrange_converted(trades_usd: DataFrame, partition_column: str | None) -> DataFrame:
    """Like ``arrange``, for the output of ``add_usd_values``.

    USD amounts compress poorly, so they are dropped before the shuffle and recomputed afterwards.
    """
    return arrange(trades_usd.drop("price_usd", "fee_usd"), partition_column).select(
        "*", *usd_amounts()
    )


def read_trades_for_days(
    warehouse: Warehouse, first_day: int, last_day: int
) -> DataFrame:
    """Read the base trades in an inclusive range of epoch days, pruning month partitions outside it."""
    start, end = (
        _year_month(F.date_from_unix_date(F.lit(day))) for day in (first_day, last_day)
    )
    is_partitioned = warehouse.version("trades").partition_column == SALE_MONTH_COLUMN
    trades = warehouse.read(
        "trades",
        partitions=(
            F.col(SALE_MONTH_COLUMN).between(start, end) if is_partitioned else None
        ),
    )
    return trades.filter(
        epoch_day(F.unix_seconds("timestamp")).between(first_day, last_day)
    )


def _year_month(date_col: Column) -> Column:
    """Convert a date to a YYYYMM integer, e.g. 202103 for March 2021."""
    return F.year(date_col) * 100 + F.month(date_col)
