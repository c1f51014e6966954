"""Skew-aware joins and splits that avoid sending all rows of a hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeprep.operators.frames import temp_column_name
from tradeprep.operators.limits import get_max_group_rows
from tradeprep.operators.scratch import (
    MeasuredFrame,
    materialize,
    materialize_with_size,
)

# Maximum number of hot keys to broadcast from a large lookup table. Each remaining key accounts for
# at most 1 / _MAX_HOT_KEYS of the rows and goes through the shuffle join.
_MAX_HOT_KEYS = 100_000


def skew_join(
    facts: DataFrame,
    lookup: DataFrame | MeasuredFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    reread: bool = False,
) -> DataFrame:
    """Join a skewed fact table to a lookup table that has one or a few rows per key.

    The lookup is measured first and broadcast if it is small enough. Otherwise only its hot-key rows
    are broadcast, so the matching facts are not shuffled, and the remaining, evenly distributed facts
    use a shuffle join. That plan scans the facts three times, so materialize expensive inputs first.

    Args:
        facts: The large side; its columns come first and keep their order.
        lookup: The lookup side; its non-key columns are appended.
        keys: Join keys, with the same name and type on both sides.
        how: One of inner, left, left_semi and left_anti.
        match_nulls: Whether to compare keys with null-safe equality.
        reread: Whether the result will be read several times. If so, a shuffle join is materialized.
    """
    lookup = (
        lookup if isinstance(lookup, MeasuredFrame) else materialize_with_size(lookup)
    )
    if lookup.fits_broadcast or facts.isStreaming:
        return join_on(facts, lookup.for_join(), keys, how, match_nulls)

    if facts.select(*keys).dtypes != lookup.rows.select(*keys).dtypes:
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")
    hot_keys = (
        _find_skewed_groups(facts, keys).orderBy(F.desc("count")).limit(_MAX_HOT_KEYS)
    )
    key_hash_col = temp_column_name()
    hot_keys = F.broadcast(
        materialize(hot_keys.select(F.col("_group").alias(key_hash_col)))
    )
    is_hot_key = F.xxhash64(*keys) == F.col(key_hash_col)
    hot_lookup = materialize_with_size(
        lookup.rows.join(hot_keys, is_hot_key, "left_semi")
    ).for_join()
    hot_joined = join_on(
        facts.join(hot_keys, is_hot_key, "left_semi"),
        hot_lookup,
        keys,
        how,
        match_nulls,
    )
    cold_joined = join_on(
        facts.join(hot_keys, is_hot_key, "left_anti"),
        lookup.rows,
        keys,
        how,
        match_nulls,
    )
    joined = hot_joined.unionByName(cold_joined)
    return materialize(joined) if reread else joined


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split a DataFrame into groups that fit in one task and skewed groups (None if there are none).

    Groups are counted by key hash to minimize shuffle size. At worst, a hash collision classifies
    a small group as skewed.
    """
    skewed_groups = materialize_with_size(
        _find_skewed_groups(df, keys).select("_group")
    )
    if skewed_groups.is_empty:
        return df, None
    hashed_df = df.withColumn("_group", F.xxhash64(*keys))
    return (
        skew_join(hashed_df, skewed_groups, ["_group"], "left_anti").drop("_group"),
        skew_join(hashed_df, skewed_groups, ["_group"], "left_semi").drop("_group"),
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join on identically named key columns, preserving the left side's column order."""
    key_aliases = {key: temp_column_name() for key in keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if match_nulls
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    group_counts = df.groupBy(F.xxhash64(*keys).alias("_group")).count()
    return group_counts.filter(F.col("count") > get_max_group_rows(df.sparkSession))
