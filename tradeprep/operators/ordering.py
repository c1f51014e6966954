"""Row positions and lag values within ordered groups of any size.

A window function processes each group in one task. A skewed group is instead range-partitioned
across tasks; the window runs within each partition, and one summary row per partition carries the
result across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeprep.operators.limits import get_max_group_rows, get_shuffle_partitions
from tradeprep.operators.scratch import materialize, materialize_with_metrics
from tradeprep.operators.skew import skew_join, split_skewed_groups


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: str | None = None,
) -> DataFrame:
    """Add each row's position within its group.

    Args:
        df: Rows with few ties on keys and sort order; aggregate duplicates into a weight first.
        keys: The grouping columns; if empty, the whole table is one group.
        order_by: The sort order within a group.
        weight: A column with the number of rows that each row represents.

    Returns:
        The rows with ``position``, the group's cumulative row count through this row and its
        ties; ``n_tied``, the number of tied rows including this one; and ``group_size``.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    if not keys:
        return _with_partitioned_positions(df, keys, order_by, row_weight)

    df, metrics = materialize_with_metrics(df, n_rows=F.count("*"))
    fits_one_task = metrics["n_rows"] <= get_max_group_rows(df.sparkSession)
    regular_df, skewed_df = (
        (df, None) if fits_one_task else split_skewed_groups(df, keys)
    )
    ranked_df = regular_df.withColumns(_position_columns(keys, order_by, row_weight))
    if skewed_df is None:
        return ranked_df
    return ranked_df.unionByName(
        _with_partitioned_positions(skewed_df, keys, order_by, row_weight)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    crowded: bool,
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's ``order_by`` and ``columns``, or null if none.

    Args:
        df: Rows that are unique by ``keys`` and ``order_by``.
        keys: The grouping columns.
        order_by: The columns that sort a group, ascending.
        columns: Additional columns to take from the preceding row.
        crowded: Whether groups may be too large for one task, as determined by ``split_skewed_groups``.
    """
    row_struct = F.struct(*order_by, *columns)
    if not crowded:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn("previous", F.lag(row_struct).over(group_window))

    partitioned_df = _range_partition(df, keys, order_by)
    boundary_window = Window.partitionBy(*keys).orderBy("_slice")
    boundary_rows = partitioned_df.groupBy(*keys, "_slice").agg(
        F.lag(F.max(row_struct)).over(boundary_window).alias("_handed_over")
    )
    local_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    return (
        _join_partition_summaries(partitioned_df, boundary_rows, keys)
        .withColumn(
            "previous", F.coalesce(F.lag(row_struct).over(local_window), "_handed_over")
        )
        .drop("_slice", "_handed_over")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in ``count_col``, distributing large counts across tasks."""
    batch_size = get_max_group_rows(df.sparkSession)
    offsets = F.sequence(
        F.lit(0).cast("long"), F.col(count_col) - 1, F.lit(batch_size).cast("long")
    )
    n_copies = F.least(F.col(count_col) - F.col("_offset"), F.lit(batch_size))
    return (
        df.filter(F.col(count_col) > 0)
        .withColumn("_offset", F.explode(offsets))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_offset")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), n_copies)))
        .drop(count_col, "_offset", "_copy")
    )


def _position_columns(
    keys: Sequence[str], order_by: Sequence[Column | str], row_weight: Column
) -> dict[str, Column]:
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    first = Window.unboundedPreceding
    current = Window.currentRow
    last = Window.unboundedFollowing
    return {
        "position": F.sum(row_weight).over(group_window.rangeBetween(first, current)),
        "n_tied": F.sum(row_weight).over(group_window.rangeBetween(current, current)),
        "group_size": F.sum(row_weight).over(group_window.rangeBetween(first, last)),
    }


def _with_partitioned_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    row_weight: Column,
) -> DataFrame:
    partitioned_df = _range_partition(df, keys, order_by)
    offsets = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(F.sum(row_weight).alias("_size"))
        .withColumns(_position_columns(keys, ["_slice"], F.col("_size")))
        .select(
            *keys,
            "_slice",
            (F.col("position") - F.col("_size")).alias("_before"),
            "group_size"
        )
    )
    local_cols = _position_columns([*keys, "_slice"], order_by, row_weight)
    return (
        _join_partition_summaries(partitioned_df, offsets, keys)
        .withColumns(
            {
                "position": F.col("_before") + local_cols["position"],
                "n_tied": local_cols["n_tied"],
            }
        )
        .drop("_slice", "_before")
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the range partition ID as ``_slice``, materializing so boundaries are stable across reads."""
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))


def _join_partition_summaries(
    partitioned_df: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its partition's summary, then repartition so each ``_slice`` has its own task."""
    joined_df = skew_join(
        partitioned_df, summaries, [*keys, "_slice"], match_nulls=True
    )
    return joined_df.repartitionById(
        get_shuffle_partitions(partitioned_df.sparkSession), "_slice"
    )
