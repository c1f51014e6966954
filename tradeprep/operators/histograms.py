"""Find the value at a given rank of a group using histograms, without sorting or collecting the group.

Tasks count a group's values into bins (``_cell``) in parallel. Each bin has a count ``_inside``, a
minimum ``_low``, a maximum ``_high``, and a cumulative count ``_through`` of the group's values at
or below ``_high``. A target ``_rank`` is resolved if it is the last in its bin or if all values in
the bin are equal. Otherwise only that bin's values are counted again: into finer bins while there
are too many for one task, and by distinct value once they fit.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeprep.operators.frames import union_all
from tradeprep.operators.limits import get_max_group_rows
from tradeprep.operators.scratch import (
    MeasuredFrame,
    materialize_with_metrics,
    row_bytes,
)

# Counts the values in the given unresolved bins, grouped by the given columns and a finer bin ID.
Recount = Callable[[MeasuredFrame, list[str], Column], DataFrame]

# Adding this offset makes the logarithm of every positive double positive.
_LOG_SHIFT = 746
_REFINEMENT_BINS = 16_384

_CONTAINS_RANK = "_through - _inside < _rank AND _rank <= _through"
_NEEDS_REFINEMENT = "_low < _high AND _rank < _through"


def log_bin(resolution: int) -> Column:
    """Return the initial bin ID of ``_value``, with ``resolution`` bins per unit of its logarithm.

    The ID is non-decreasing in the value, including across zero and at infinity.
    """
    magnitude = f"rint((ln(abs(_value)) + {_LOG_SHIFT}) * {resolution})"
    return F.expr(f"IF(_value = 0, 0, signum(_value) * {magnitude})")


def build_histogram(df: DataFrame, keys: Sequence[str], bin_id: Column) -> DataFrame:
    """Aggregate the ``_value`` column into bins, each with its count, minimum and maximum."""
    return df.groupBy(*keys, bin_id.alias("_cell")).agg(
        F.expr("count(*) AS _inside"),
        F.expr("min(_value) AS _low"),
        F.expr("max(_value) AS _high"),
    )


def merge_histograms(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge several histograms by combining bins with the same ID."""
    return bins.groupBy(*keys, "_cell").agg(
        F.expr("sum(_inside) AS _inside"),
        F.expr("min(_low) AS _low"),
        F.expr("max(_high) AS _high"),
    )


def running_count(keys: Sequence[str], frame_end: int = Window.currentRow) -> Column:
    """Return a histogram's cumulative count through the current bin, or through ``frame_end``."""
    window = Window.partitionBy(*keys).orderBy("_cell")
    return F.sum("_inside").over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def find_values_at_ranks(
    bins: DataFrame, rank_keys: list[str], recount: Recount
) -> DataFrame:
    """Refine histograms until every target rank is resolved.

    Args:
        bins: A histogram for each target ``_rank``, with ``_through`` and the group's ``n_values``.
        rank_keys: The columns that uniquely identify each target rank.
        recount: Rescans the values; it is called once per pass, for all unresolved bins together.

    Returns:
        The rank keys, ``n_values``, the value as ``quantile``, and ``n_above``, the count above it.
    """
    max_rows = get_max_group_rows(bins.sparkSession)
    relative_position = "(_value - _low) / (_high - _low)"
    finer_bin_id = F.expr(
        f"IF(_inside > {max_rows}, rint({relative_position} * {_REFINEMENT_BINS}), _value)"
    )
    group_cols = [*rank_keys, "n_values", "_rank", "_below"]

    resolved = []
    while True:
        target_bins, metrics = materialize_with_metrics(
            bins.filter(_CONTAINS_RANK),
            open_bytes=F.sum(F.when(F.expr(_NEEDS_REFINEMENT), row_bytes(bins))),
            fullest=F.expr(f"max(IF({_NEEDS_REFINEMENT}, _inside, NULL))"),
        )
        resolved.append(target_bins.filter(f"NOT ({_NEEDS_REFINEMENT})"))
        if metrics["fullest"] is None:
            break
        unresolved = target_bins.filter(_NEEDS_REFINEMENT).withColumn(
            "_below", F.expr("_through - _inside")
        )
        bins = recount(
            MeasuredFrame(unresolved, metrics["open_bytes"]), group_cols, finer_bin_id
        )
        bins = bins.withColumn("_through", F.col("_below") + running_count(rank_keys))
        if metrics["fullest"] <= max_rows:
            resolved.append(bins.filter(_CONTAINS_RANK))
            break

    output_cols = [
        *rank_keys,
        "n_values",
        "_high AS quantile",
        "n_values - _through AS n_above",
    ]
    return union_all(df.selectExpr(*output_cols) for df in resolved)
