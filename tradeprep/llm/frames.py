"""DataFrame helpers shared by the text operators."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.operators.limits import get_max_group_rows
from tradeprep.operators.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_size,
    new_scratch_path,
    temporary_scratch,
)
from tradeprep.operators.skew import skew_join

_HASH_RANGE = 1 << 52
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def utf8(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` as bigint and ``text`` as binary, to avoid column name collisions."""
    use_small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), utf8("text"))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless a size is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch folder and clean up its shuffle files."""
    with _enable_shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


def store_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame like ``store``, computing aggregate metrics in the same pass."""
    with _enable_shuffle_cleanup(rows.sparkSession):
        return materialize_with_metrics(rows, **metrics)


def keeps_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to materialize its result and delete its intermediate data."""

    @wraps(step)
    def wrapper(docs: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        spark = docs.sparkSession
        path = new_scratch_path(spark)
        with temporary_scratch(spark), _enable_shuffle_cleanup(spark):
            result = step(docs, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def sample_by_hash(
    rows: DataFrame, hash_col: Column, sample_size: int, n_rows: int
) -> DataFrame:
    """Sample up to ``sample_size`` of ``n_rows`` rows by lowest ``hash_col``, regardless of row order.

    With only a limit, every task would send ``sample_size`` rows to a single task. Filtering first
    leaves only slightly more than ``sample_size`` rows in total.
    """
    hash_col = F.pmod(hash_col, F.lit(_HASH_RANGE))
    fraction = (sample_size + 6 * math.sqrt(sample_size)) / max(n_rows, 1)
    return (
        rows.filter(hash_col < fraction * _HASH_RANGE)
        .orderBy(hash_col)
        .limit(sample_size)
    )


def with_canonical_id(texts: DataFrame) -> tuple[DataFrame, int]:
    """Add ``first_id``, the smallest ``doc_id`` with identical text, and estimate the corpus size.

    Only digests are aggregated, so even a huge group of duplicates shuffles one row per task. The
    size estimate is the total bytes of the distinct texts plus a small per-row overhead.
    """
    hashed = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    groups, metrics = store_with_metrics(
        hashed.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("n_rows"),
            F.max(F.octet_length("text")).alias("n_bytes"),
        ),
        n_bytes=F.sum(F.col("n_bytes") + 16 * F.col("n_rows")),
    )
    duplicates = groups.filter("n_rows > 1").select("digest", "first_id")
    joined = skew_join(hashed, duplicates, ["digest"], "left").drop("digest")
    return (
        joined.withColumn("first_id", F.coalesce("first_id", "doc_id")),
        metrics["n_bytes"] or 0,
    )


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], key_counts: DataFrame
) -> DataFrame:
    """Inner join materialized, skewed rows to a large lookup table with one row per join key.

    ``key_counts`` gives the ``count`` of rows per key. Rows with hot keys bypass the shuffle and
    are joined map-side to the few lookup rows that match them.
    """
    hot_keys = materialize_with_size(
        key_counts.filter(
            F.col("count") > get_max_group_rows(rows.sparkSession)
        ).select(*keys)
    )
    if hot_keys.is_empty:
        return rows.join(lookup, list(keys))
    non_skewed = skew_join(rows, hot_keys, keys, "left_anti").join(lookup, list(keys))
    return non_skewed.unionByName(
        skew_join(rows, skew_join(lookup, hot_keys, keys, "left_semi"), keys)
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
