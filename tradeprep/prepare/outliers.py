"""Step 3: remove trades priced above their collection's cutoff or the global cap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.functions.numbers import is_number
from tradeprep.operators.quantiles import approximate_quantiles, exact_quantiles
from tradeprep.operators.skew import skew_join
from tradeprep.prepare.conversion import TRADES_USD_SQL


def compute_collection_cutoffs(
    trades_usd: DataFrame,
    study: Study = DEFAULT_STUDY,
    keys: Sequence[str] = ("collection",),
) -> DataFrame:
    """Compute ``n_prices``, ``cutoff_usd`` and ``n_above`` (prices above the cutoff) per collection.

    Prices above the global cap are included. NaN is excluded because it sorts highest, so it would
    become the cutoff and disable the filter. ``n_above`` is null for approximate cutoffs.
    """
    priced_df = trades_usd.filter(is_number("price_usd"))
    if study.approximate_cutoffs:
        quantiles = approximate_quantiles(
            priced_df, keys, "price_usd", [study.cutoff_fraction]
        )
        quantiles = quantiles.selectExpr(
            "*", "quantiles[0] AS quantile", "CAST(NULL AS BIGINT) AS n_above"
        )
    else:
        quantiles = exact_quantiles(
            priced_df, keys, "price_usd", [study.cutoff_fraction]
        )
    return quantiles.selectExpr(
        *keys, "n_values AS n_prices", "quantile AS cutoff_usd", "n_above"
    )


def drop_price_outliers(
    trades_usd: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Keep trades priced at or below both the global cap and their collection's cutoff.

    Null and NaN prices are dropped, which also removes all trades outside the study period. Only the
    cap applies to trades with a null collection. Not idempotent: never reapply it to its own output.
    """
    cutoffs = compute_collection_cutoffs(
        trades_usd.filter("collection IS NOT NULL"), study
    )
    # Most collections are too small to have outliers, so skipping them greatly shrinks the lookup table.
    effective_cutoffs = cutoffs.filter("n_above IS NULL OR n_above > 0")
    return (
        with_cutoffs(trades_usd, effective_cutoffs)
        .filter(within_limits(study))
        .drop("cutoff_usd")
    )


def with_cutoffs(trades_usd: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``cutoff_usd`` to each trade, or null if its collection is null or has no cutoff."""
    return skew_join(
        trades_usd, cutoffs.select("collection", "cutoff_usd"), ["collection"], "left"
    )


def within_limits(study: Study, price_column: str = "price_usd") -> Column:
    """Check that a price is at or below both the global cap and the row's ``cutoff_usd``, if non-null."""
    return F.col(price_column) <= F.least(
        "cutoff_usd", F.lit(float(study.max_price_usd))
    )


CUTOFF_SQL = "list_sort(list(price_usd))[(999 * count(*) + 999) // 1000]"


def trades_with_cutoffs_sql(trades_usd: str = TRADES_USD_SQL) -> str:
    """Return SQL that adds ``cutoff_usd`` and the ``kept`` flag to the USD trades."""
    return f"""
WITH usd AS ({trades_usd}), cutoffs AS (
    SELECT collection, {CUTOFF_SQL} AS cutoff_usd FROM usd WHERE NOT isnan(price_usd) GROUP BY 1
)
SELECT usd.*, cutoff_usd, coalesce(price_usd <= least(cutoff_usd, 5000000), false) AS kept
FROM usd LEFT JOIN cutoffs ON usd.collection = cutoffs.collection
"""


TRADES_PREFILTER_SQL = f"""
SELECT * EXCLUDE (cutoff_usd, kept) FROM ({trades_with_cutoffs_sql()}) WHERE kept
"""
