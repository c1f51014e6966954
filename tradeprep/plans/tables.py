"""Entry points for building individual derived tables from a data directory.

Each function writes the stage's direct input, runs only that stage and returns the stored result.
``study`` sets the period and thresholds, and ``into`` sets the target database and location. They
default to the standard study and a scratch warehouse.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import Dataset
from tradeprep.functions.dates import TRADE_DAY_SQL, utc_date
from tradeprep.functions.numbers import is_number
from tradeprep.plans.layout import SALE_MONTH_COLUMN
from tradeprep.plans.loads import load_source, create_warehouse_from_dir
from tradeprep.plans.stages import (
    RATES_BASE,
    TRADES_FILTERED,
    TRADES_PREFILTER,
    TRADES_USD,
)
from tradeprep.prepare.conversion import TRADES_USD_SQL
from tradeprep.prepare.outliers import (
    compute_collection_cutoffs,
    with_cutoffs,
    within_limits,
)
from tradeprep.sources.release import table_path
from tradeprep.sources.warehouse import Warehouse


def rates_base(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    into: Warehouse | None = None,
) -> DataFrame:
    """Build the study period's exchange rate table with timestamp, date and week columns."""
    warehouse = create_warehouse_from_dir(spark, data_dir, "rates_raw", into=into)
    RATES_BASE.run(warehouse, study)
    return warehouse.read("rates_base")


def trades_usd(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    into: Warehouse | None = None,
) -> DataFrame:
    """Build the table of all trades with prices and fees converted to USD at the daily rate."""
    warehouse = create_warehouse_from_dir(
        spark, data_dir, "trades", "rates_raw", into=into
    )
    RATES_BASE.run(warehouse, study)
    TRADES_USD.run(warehouse, study)
    return warehouse.read("trades_usd")


def trades_prefilter(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    into: Warehouse | None = None,
) -> DataFrame:
    """Build the table of USD trades priced within their collection's cutoff and the global cap."""
    warehouse = into or Warehouse.scratch(spark)
    warehouse.replace("trades_usd", Dataset(spark, data_dir, study).trades_usd)
    TRADES_PREFILTER.run(warehouse, study)
    return warehouse.read("trades_prefilter")


def trades_filtered(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    into: Warehouse | None = None,
) -> DataFrame:
    """Build the analysis table: non-outlier USD trades from collections with enough active weeks."""
    warehouse = into or Warehouse.scratch(spark)
    warehouse.replace(
        "trades_prefilter", Dataset(spark, data_dir, study).trades_prefilter
    )
    TRADES_FILTERED.run(warehouse, study)
    return warehouse.read("trades_filtered")


def trades_prefilter_approx(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    into: Warehouse | None = None,
) -> DataFrame:
    """Prefilter with approximate cutoffs and return every USD trade with its cutoff and ``kept`` flag."""
    warehouse = into or Warehouse.scratch(spark)
    warehouse.replace("trades_usd", Dataset(spark, data_dir, study).trades_usd)
    return rebuild_prefilter_with_flags(
        warehouse, replace(study, approximate_cutoffs=True)
    )


def rebuild_prefilter_with_flags(warehouse: Warehouse, study: Study) -> DataFrame:
    """Rebuild trades_prefilter from the stored trades_usd and return each trade with a ``kept`` flag.

    Approximate cutoffs can vary between runs. They are computed once here, so the stored table
    contains exactly the trades flagged as kept.
    """
    usd_df = warehouse.read("trades_usd")
    trades_with_cutoffs = with_cutoffs(
        usd_df, compute_collection_cutoffs(usd_df, study)
    )
    is_kept = F.coalesce(within_limits(study), F.lit(False))
    recipe = TRADES_PREFILTER.recipe(warehouse, study)
    warehouse.replace(
        "trades_prefilter",
        trades_with_cutoffs.filter(is_kept).drop("cutoff_usd"),
        recipe,
    )
    cutoff = F.col("cutoff_usd").alias("local_p999")
    return trades_with_cutoffs.select(
        "trade_id", "collection", "price_usd", cutoff, is_kept.alias("kept")
    )


def store_trades_by_week(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    into: Warehouse | None = None,
) -> DataFrame:
    """Write USD trades partitioned by week and clustered by collection, and return weekly statistics.

    This layout enables partition pruning by week and skips most pages when reading one collection.
    """
    warehouse = create_warehouse_from_dir(
        spark, data_dir, "trades", "rates_raw", into=into
    )
    RATES_BASE.run(warehouse, study)
    TRADES_USD.run(warehouse, study, by_week=True)
    return (
        warehouse.read("trades_usd")
        .groupBy("week_start")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("collection").alias("n_collections"),
            F.count_if(is_number("price_usd")).alias("n_priced"),
            F.min("timestamp").alias("first_trade"),
            F.max("timestamp").alias("last_trade"),
        )
    )


def partition_base_trades(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Write base trades partitioned by sale month and clustered by collection, and return daily statistics.

    ``first_week`` and ``last_week`` show how far the ``week_start`` values are from the sale date.
    """
    warehouse = into or Warehouse.scratch(spark)
    load_source(
        warehouse,
        "trades",
        table_path(data_dir, "trades"),
        partition_column=SALE_MONTH_COLUMN,
    )
    return (
        warehouse.read("trades")
        .groupBy(utc_date("timestamp").alias("date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("collection").alias("n_collections"),
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.count_if(F.isnull("week_start")).alias("n_no_week"),
        )
    )


SALE_DAYS_SQL = f"""
SELECT {TRADE_DAY_SQL} AS date, count(*) AS n_rows, count(DISTINCT collection) AS n_collections,
       min(week_start) AS first_week, max(week_start) AS last_week,
       count(*) - count(week_start) AS n_no_week
FROM trades GROUP BY 1
"""

WEEK_PARTITIONS_SQL = f"""
SELECT week_start, count(*) AS n_rows, count(DISTINCT collection) AS n_collections,
       count(*) FILTER (NOT isnan(price_usd)) AS n_priced,
       min(timestamp) AS first_trade, max(timestamp) AS last_trade
FROM ({TRADES_USD_SQL}) GROUP BY week_start
"""
