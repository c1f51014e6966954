"""Deterministic stratified sampling of the analysis trades, covering every collection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import Dataset
from tradeprep.functions.numbers import ceil_divide, integer_divide
from tradeprep.operators.ordering import repeat_rows, with_positions
from tradeprep.operators.scratch import materialize, materialize_with_size
from tradeprep.operators.skew import join_on, skew_join

_HASH_BUCKETS = 1 << 52


def stratified_sample(df: DataFrame, key: str, one_in: int, seed: int = 0) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each group's n rows, with equal probability per row.

    A content hash preselects about four times each group's sample size, and only these candidates are
    shuffled. They are sorted by hash and sampled systematically from a hashed offset, so the result
    is independent of input order. Duplicate rows are collapsed into one row with a count and are
    preselected all together or not at all. If that pushes the candidate count out of tolerance, the
    full group is used instead, so that duplicates are sampled in proportion to their count.

    Returns:
        The sampled rows with their group size, ``n_rows``, and sampling ``weight``.
    """
    stratum_size = F.col("n_rows")
    sample_size = ceil_divide(F.col("n_rows"), one_in)
    # Oversample so that a count four standard deviations below this still exceeds the sample size.
    expected_count = F.least(stratum_size, 4 * sample_size + 25)
    strata = materialize_with_size(df.groupBy(key).agg(F.count("*").alias("n_rows")))
    hashed = df.withColumn(
        "lot", F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(_HASH_BUCKETS))
    )

    def collapse_duplicates(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))

    preselected = skew_join(hashed, strata, [key], match_nulls=True).filter(
        F.col("lot") / _HASH_BUCKETS < expected_count / stratum_size
    )
    candidates = materialize(collapse_duplicates(preselected))
    within_tolerance = F.abs(F.sum("copies") - expected_count) <= 4 * F.sqrt(
        expected_count
    )
    valid_keys = (
        candidates.groupBy(key, "n_rows")
        .agg(within_tolerance.alias("is_fair"))
        .filter("is_fair")
        .select(key)
    )
    fallback_strata = materialize_with_size(
        join_on(strata.rows, valid_keys, [key], "left_anti", match_nulls=True)
    )
    if not fallback_strata.is_empty:
        fallback_rows = collapse_duplicates(
            skew_join(hashed, fallback_strata, [key], match_nulls=True)
        )
        candidates = skew_join(
            candidates,
            fallback_strata.rows.select(key),
            [key],
            "left_anti",
            match_nulls=True,
        ).unionByName(fallback_rows)

    def count_draws_up_to(position: Column) -> Column:
        offset = F.pmod(F.xxhash64(key, F.lit(seed)), "group_size")
        return integer_divide(
            position.cast("decimal(19)") * sample_size + offset, F.col("group_size")
        )

    sort_columns = ["lot", *[column for column in df.columns if column != key]]
    draw_counts = with_positions(
        candidates, [key], sort_columns, weight="copies"
    ).select(
        *df.columns,
        stratum_size,
        (stratum_size / sample_size).alias("weight"),
        (
            count_draws_up_to(F.col("position"))
            - count_draws_up_to(F.expr("position - copies"))
        ).alias("times"),
    )
    return repeat_rows(draw_counts, "times")


def stratified_trade_sample(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Sample 1% of each collection's analysis trades (at least one), with sampling weights.

    The sample is small enough for single-machine tools, and reruns return the same rows.
    """
    trades = Dataset(spark, data_dir, study).trades_filtered
    return stratified_sample(
        trades.select("collection", "trade_id", "timestamp", "price_usd"),
        "collection",
        one_in=100,
    )
