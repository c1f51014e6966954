"""Discrete quantiles per group: results are always observed values, never interpolated.

Spark's exact percentiles collect an entire group in one task. The exact quantiles here iteratively
refine histograms instead, which usually takes two passes over the data and shuffles mostly counts.

Values may be any double except null and NaN. Null keys form their own group.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeprep.functions.numbers import quantile_rank
from tradeprep.operators.histograms import (
    build_histogram,
    log_bin,
    merge_histograms,
    running_count,
    find_values_at_ranks,
)
from tradeprep.operators.limits import get_shuffle_partitions
from tradeprep.operators.scratch import MeasuredFrame, materialize
from tradeprep.operators.skew import join_on, skew_join, split_skewed_groups

MEDIAN = Fraction(1, 2)

# Initial bins per unit of ln(value). Coarse bins keep histograms compact when there are many small
# groups; fine bins save an extra pass when there are a few large groups.
COARSE, MEDIUM, FINE = 1, 4, 128

# The guaranteed relative rank error is 1/10,000; the higher accuracy leaves margin for rank rounding.
_SKETCH_ACCURACY = 40_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Sequence[Fraction],
    resolution: int = COARSE,
) -> DataFrame:
    """Compute each group's ``max(1, ceil(n * fraction))``-th smallest value for a few fractions.

    Returns:
        One row per group and fraction: the keys, ``fraction_no`` (its index in ``fractions``),
        ``n_values``, ``quantile`` and ``n_above``, the number of values strictly above it.
    """
    values_df = df.select(*keys, F.col(value_col).alias("_value"))
    bins = _with_target_ranks(
        build_histogram(values_df, keys, log_bin(resolution)), keys, fractions
    )

    def refine_bins(
        unresolved_bins: MeasuredFrame, group_cols: list[str], finer_bin: Column
    ) -> DataFrame:
        joined = skew_join(values_df, unresolved_bins, keys, match_nulls=True)
        return build_histogram(
            joined.filter("_value BETWEEN _low AND _high"), group_cols, finer_bin
        )

    return find_values_at_ranks(bins, [*keys, "fraction_no"], refine_bins)


def quantiles_with_totals(
    df: DataFrame,
    expand_groups: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    value_col: str,
    fractions: Sequence[Fraction],
) -> DataFrame:
    """Like ``exact_quantiles``, for a few large overlapping groups, such as totals and subtotals.

    ``expand_groups`` replicates a row for each of its groups and derives their ``keys`` from columns other
    than ``value_col``. It is applied only to histogram counts and to the few values near a quantile.
    """
    values_df = df.withColumnRenamed(value_col, "_value")
    base_histogram = build_histogram(
        values_df, values_df.drop("_value").columns, log_bin(FINE)
    )
    bins = _with_target_ranks(
        merge_histograms(expand_groups(base_histogram), keys), keys, fractions
    )

    def refine_bins(
        unresolved_bins: MeasuredFrame, group_cols: list[str], finer_bin: Column
    ) -> DataFrame:
        target_bins = unresolved_bins.rows.selectExpr("_low AS _value").select(
            log_bin(FINE).alias("_near")
        )
        candidates = skew_join(
            values_df.withColumn("_near", log_bin(FINE)),
            target_bins,
            ["_near"],
            "left_semi",
        )
        joined = skew_join(
            expand_groups(candidates), unresolved_bins, keys, match_nulls=True
        )
        return build_histogram(
            joined.filter("_value BETWEEN _low AND _high"), group_cols, finer_bin
        )

    return find_values_at_ranks(bins, [*keys, "fraction_no"], refine_bins)


def running_quantile(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    fraction: Fraction,
) -> DataFrame:
    """Compute each group's cumulative quantile per period, over that period and all earlier ones.

    The period column must have low cardinality, such as months. Fractions near one are cheapest,
    because the quantile of a short history is then simply its maximum.

    Returns:
        One row per group and period: the keys, the period, ``n_values``, ``quantile`` and ``n_above``.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy(period_col)
    running_stats = materialize(
        df.groupBy(*keys, period_col)
        .agg(
            F.sum(F.count("*")).over(cumulative_window).alias("n_values"),
            F.max(F.max(value_col)).over(cumulative_window).alias("quantile"),
        )
        .withColumn("_rank", quantile_rank("n_values", fraction))
    )
    resolved = (
        running_stats.filter("_rank = n_values")
        .drop("_rank")
        .selectExpr("*", "0L AS n_above")
    )
    unresolved = running_stats.filter("_rank < n_values").drop("quantile")
    values_df = df.select(
        *keys, F.col(period_col).alias("_since"), F.col(value_col).alias("_value")
    )
    return resolved.unionByName(
        _find_cumulative_rank_values(values_df, unresolved, keys, period_col)
    )


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    median_col: str,
    *aggregates: Column,
    distinct_counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``aggregates`` and the exact lower median of ``value_col`` (as ``median_col``) per group.

    Designed for high-cardinality keys: groups that fit in a task are aggregated in one shuffle, and
    only skewed groups use histograms. Pass only the required columns.

    ``distinct_counts`` maps additional output names to the columns whose distinct values they count.
    For groups that fit in a task, this avoids the second shuffle that ``count_distinct`` requires.
    """
    distinct_specs = (distinct_counts or {}).items()
    non_skewed_df, skewed_df = split_skewed_groups(df, keys)
    rank = quantile_rank(f"count({value_col})", MEDIAN).cast("int")
    non_skewed_stats = non_skewed_df.groupBy(*keys).agg(
        *aggregates,
        *[
            F.size(F.collect_set(column)).cast("long").alias(alias)
            for alias, column in distinct_specs
        ],
        F.element_at(F.sort_array(F.collect_list(value_col)), rank).alias(median_col),
    )
    if skewed_df is None:
        return non_skewed_stats

    skewed_df = materialize(skewed_df)
    skewed_stats = exact_quantiles(skewed_df, keys, value_col, [MEDIAN], FINE)
    skewed_stats = skewed_stats.select(*keys, F.col("quantile").alias(median_col))
    distinct_aggs = [
        [F.count_distinct(column).alias(alias)] for alias, column in distinct_specs
    ]
    for agg_exprs in filter(None, [aggregates, *distinct_aggs]):
        skewed_stats = join_on(
            skewed_stats,
            skewed_df.groupBy(*keys).agg(*agg_exprs),
            keys,
            match_nulls=True,
        )
    return non_skewed_stats.unionByName(skewed_stats)


def approximate_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Sequence[Fraction]
) -> DataFrame:
    """Estimate any number of quantiles per group in a single pass, each within ``n / 10,000`` ranks.

    One task merges all partial sketches of a group. The input is therefore coalesced to a few
    partitions per core, so the number of sketches scales with cluster size rather than data size.

    Returns:
        One row per group: the keys, ``n_values`` and ``quantiles``, an array aligned with ``fractions``.
    """
    spark = df.sparkSession
    num_partitions = max(
        4 * spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    # Converting a fraction to a double may round up, which would increase an integer rank by one.
    fractions_sql = ", ".join(
        f"{math.nextafter(fraction, 0)!r}D" for fraction in fractions
    )
    quantiles = F.percentile_approx(
        value_col, F.expr(f"array({fractions_sql})"), _SKETCH_ACCURACY
    )
    return (
        df.coalesce(num_partitions)
        .groupBy(*keys)
        .agg(F.count(value_col).alias("n_values"), quantiles.alias("quantiles"))
    )


def _with_target_ranks(
    bins: DataFrame, keys: Sequence[str], fractions: Sequence[Fraction]
) -> DataFrame:
    ranks = F.array(*[quantile_rank("n_values", fraction) for fraction in fractions])
    return bins.select(
        "*",
        running_count(keys).alias("_through"),
        running_count(keys, Window.unboundedFollowing).alias("n_values"),
    ).select("*", F.posexplode(ranks).alias("fraction_no", "_rank"))


def _find_cumulative_rank_values(
    df: DataFrame, targets: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Find the value at each target ``_rank`` among a group's values up to and including its period.

    Values are counted once, in their own period ``_since``, and only the counts are carried forward to
    later periods. The target ranks of many periods fall in the same bin, so that bin is refined once
    for all of them. ``_parent``, its minimum value, identifies which bin a finer bin was split from.
    """
    in_history = F.col("_since") <= F.col(period_col)
    parent_keys = [*keys, "_parent"]

    def refine_bins(
        unresolved_bins: MeasuredFrame, group_cols: list[str], finer_bin: Column
    ) -> DataFrame:
        bin_window = Window.partitionBy(*parent_keys, "_cell")
        period_bins = unresolved_bins.rows.withColumn(
            "_parent", F.min("_low").over(bin_window)
        )
        parent_bins = period_bins.groupBy(*parent_keys).agg(
            F.min("_low").alias("_low"),
            *[
                F.max(column).alias(column)
                for column in ("_high", "_inside", period_col)
            ],
        )
        joined = skew_join(df, parent_bins, keys, match_nulls=True)
        candidates = joined.filter(in_history).filter("_value BETWEEN _low AND _high")
        counts = build_histogram(candidates, [*parent_keys, "_since"], finer_bin)
        period_counts = skew_join(
            counts,
            period_bins.select(*group_cols, "_parent"),
            parent_keys,
            match_nulls=True,
        )
        return merge_histograms(
            period_counts.filter(in_history), [*group_cols, "_parent"]
        )

    target_groups_df = skew_join(
        df, targets.select(*keys), keys, "left_semi", match_nulls=True
    )
    initial_counts = build_histogram(
        target_groups_df, [*keys, "_since"], log_bin(MEDIUM)
    )
    initial_period_counts = join_on(
        initial_counts, targets, keys, match_nulls=True
    ).filter(in_history)
    bins = merge_histograms(initial_period_counts, targets.columns).withColumns(
        {"_parent": F.lit(-math.inf), "_through": running_count([*keys, period_col])}
    )
    return find_values_at_ranks(bins, [*keys, period_col], refine_bins)
