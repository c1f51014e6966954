"""Step 4: keep only collections with enough distinct trading weeks after outlier removal.

Weeks come from the trades' ``week_start`` column and are never recomputed from timestamps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.functions.numbers import is_number
from tradeprep.operators.skew import skew_join
from tradeprep.prepare.conversion import TRADES_USD_SQL
from tradeprep.prepare.outliers import (
    compute_collection_cutoffs,
    trades_with_cutoffs_sql,
    within_limits,
)


def count_active_weeks(trades: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return ``n_rows``, ``active_weeks`` and the ``is_active`` flag for each collection."""
    return (
        trades.groupBy("collection")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("week_start").alias("active_weeks"),
        )
        .withColumn("is_active", _is_active(study))
    )


def get_active_collections(
    trades: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the distinct ``collection`` values that meet the minimum number of active weeks."""
    return count_active_weeks(trades, study).filter("is_active").select("collection")


def keep_active_collections(
    trades: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Keep all trades from active collections, including trades with a null ``week_start``."""
    return skew_join(
        trades, get_active_collections(trades, study), ["collection"], "left_semi"
    )


def evaluate_collection_filters(
    trades_usd: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute ``cutoff_usd`` (step 3) and ``is_active`` (step 4) for each collection with priced trades.

    A week remains after outlier removal if and only if its minimum price passes the filter. Using
    weekly minima evaluates both steps at once, saving a second join on trades and an intermediate table.
    """
    priced_df = trades_usd.filter(
        F.col("collection").isNotNull() & is_number("price_usd")
    )
    weekly_min_df = priced_df.groupBy("collection", "week_start").agg(
        F.min("price_usd").alias("low_usd")
    )
    active_week = F.when(within_limits(study, "low_usd"), F.col("week_start"))
    return (
        weekly_min_df.join(compute_collection_cutoffs(priced_df, study), "collection")
        .groupBy("collection", "cutoff_usd")
        .agg(F.count(active_week).alias("active_weeks"))
        .select("collection", "cutoff_usd", _is_active(study).alias("is_active"))
    )


def _is_active(study: Study) -> Column:
    return F.col("collection").isNotNull() & (
        F.col("active_weeks") >= study.min_active_weeks
    )


def flagged_trades_sql(trades_usd: str = TRADES_USD_SQL) -> str:
    """Return SQL that adds ``cutoff_usd``, ``kept`` and ``is_active`` to the USD trades."""
    return f"""
SELECT *, collection IS NOT NULL AND
          count(DISTINCT week_start) FILTER (kept) OVER (PARTITION BY collection) >= 8 AS is_active
FROM ({trades_with_cutoffs_sql(trades_usd)})
"""


def trades_filtered_sql(trades_usd: str = TRADES_USD_SQL) -> str:
    """Return SQL that builds the analysis table from the given USD trades query."""
    return f"""
SELECT * EXCLUDE (cutoff_usd, kept, is_active) FROM ({flagged_trades_sql(trades_usd)})
WHERE kept AND is_active
"""


TRADES_FILTERED_SQL = trades_filtered_sql()
