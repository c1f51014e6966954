"""Two-sided price limits from iterative sigma clipping, as a cross-check on the single-pass cutoff.

Each iteration drops log prices more than three standard deviations from their collection's mean,
until nothing more is dropped. Collections that fit in one task are clipped in memory. Skewed
collections are also clipped in memory, using a histogram with each bin's count, mean and variance.
The result is exact unless a limit falls inside a bin in some iteration. Those bins are then
subdivided and clipping is rerun, so prices are scanned a few times rather than once per iteration.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import Dataset
from tradeprep.functions.numbers import is_positive_finite
from tradeprep.operators.frames import union_all
from tradeprep.operators.scratch import (
    MeasuredFrame,
    materialize_with_metrics,
    row_bytes,
)
from tradeprep.operators.skew import skew_join, split_skewed_groups

_CLIP_SIGMAS = 3
# Prevents floating-point error from clipping a collection whose prices are all equal.
_TOLERANCE = 1e-9
_BANDS_PER_LOG_UNIT = 256
_REFINEMENT_BINS = 1024
_LIMITS_SCHEMA = "collection string, n_prices bigint, n_kept bigint, n_rounds int, low_usd double, high_usd double"


class _Bins(NamedTuple):
    """Log-price bins, with each bin's collection index in ``owners``. A bin may hold a single price."""

    owners: np.ndarray
    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def compute_sigma_clip_limits(trades_usd: DataFrame) -> DataFrame:
    """Return each collection's price counts before and after clipping, iteration count and final limits."""
    prices = trades_usd.filter(
        F.col("collection").isNotNull() & is_positive_finite("price_usd")
    )
    non_skewed, skewed = split_skewed_groups(
        prices.select("collection", "price_usd"), ["collection"]
    )
    limits = (
        non_skewed.groupBy("collection")
        .agg(F.collect_list("price_usd").alias("prices"))
        .mapInArrow(_clip_price_lists, _LIMITS_SCHEMA)
    )
    return limits if skewed is None else limits.unionByName(_clip_skewed_groups(skewed))


def clip_prices_until_stable(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each collection's minimum and maximum USD price after sigma clipping of log prices converges.

    ``n_kept`` of its ``n_prices`` positive prices remain after ``n_rounds`` iterations. Unlike the
    cutoff, this also clips low prices and small collections, so it reveals outliers the cutoff misses.
    """
    return compute_sigma_clip_limits(Dataset(spark, data_dir, study).trades_usd)


def _clip_skewed_groups(prices: DataFrame) -> DataFrame:
    prices = prices.withColumn("log_price", F.log("price_usd"))
    prices = prices.withColumn(
        "band", F.floor(F.col("log_price") * _BANDS_PER_LOG_UNIT)
    )
    refined_bin_key = F.expr(
        f"struct(low, floor((price_usd - low) / (high - low) * {_REFINEMENT_BINS}))"
    )

    bins = _summarize_bins(prices, F.lit(0))
    exact_results = []
    schema = f"{bins.schema.toNullable().toDDL()}, kept boolean, cut boolean, exact boolean, steps int"
    while True:
        flagged_bins, metrics = materialize_with_metrics(
            bins.groupBy("collection").applyInArrow(_clip_histogram, schema),
            cut_bytes=F.sum(F.when(F.col("cut"), row_bytes(bins))),
        )
        exact_results.append(flagged_bins.filter("exact"))
        if metrics["cut_bytes"] is None:
            break
        bins_to_refine = MeasuredFrame(
            flagged_bins.filter("cut").select("collection", "band", "low", "high"),
            metrics["cut_bytes"],
        )
        prices_to_rebin = skew_join(
            prices, bins_to_refine, ["collection", "band"]
        ).filter("price_usd BETWEEN low AND high")
        unchanged_bins = flagged_bins.filter("NOT exact AND NOT cut").select(
            *bins.columns
        )
        bins = unchanged_bins.unionByName(
            _summarize_bins(prices_to_rebin, refined_bin_key)
        )

    return (
        union_all(exact_results)
        .groupBy("collection")
        .agg(
            F.expr("sum(n) AS n_prices"),
            F.expr("sum(n) FILTER (WHERE kept) AS n_kept"),
            F.expr("max(steps) AS n_rounds"),
            F.expr("min(low) FILTER (WHERE kept) AS low_usd"),
            F.expr("max(high) FILTER (WHERE kept) AS high_usd"),
        )
    )


def _summarize_bins(prices: DataFrame, bin_key: Column) -> DataFrame:
    return (
        prices.groupBy("collection", "band", bin_key.alias("cell"))
        .agg(
            F.count("*").alias("n"),
            F.avg("log_price").alias("mean"),
            F.var_pop("log_price").alias("variance"),
            F.min("price_usd").alias("low"),
            F.max("price_usd").alias("high"),
        )
        .drop("cell")
    )


def _clip_histogram(table: pa.Table) -> pa.Table:
    """Flag which of one collection's bins are retained (``kept``) and which straddle a limit (``cut``)."""
    n_bins = table.num_rows
    moments = [table[name].to_numpy() for name in ("n", "mean", "variance")]
    edges = [np.log(table[name].to_numpy()) for name in ("low", "high")]
    keep_mask, straddles_limit, n_rounds = _sigma_clip(
        _Bins(np.zeros(n_bins, dtype=int), *moments, *edges)
    )
    result_columns = {
        "kept": keep_mask,
        "cut": straddles_limit,
        "exact": np.full(n_bins, not straddles_limit.any()),
        "steps": n_rounds.repeat(n_bins),
    }
    return pa.table(
        dict(zip(table.column_names, table.columns, strict=True)) | result_columns
    )


def _clip_price_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_prices = batch["prices"].value_lengths().to_numpy().astype(np.int64)
        prices = batch["prices"].flatten().to_numpy()
        group_ids = np.repeat(np.arange(len(n_prices)), n_prices)
        log_prices = np.log(prices)
        keep_mask, _, n_rounds = _sigma_clip(
            _Bins(
                group_ids,
                np.ones_like(log_prices),
                log_prices,
                np.zeros_like(log_prices),
                log_prices,
                log_prices,
            )
        )
        n_kept = np.bincount(group_ids[keep_mask])
        offsets = np.cumsum(n_kept) - n_kept
        yield pa.record_batch(
            {
                "collection": batch["collection"],
                "n_prices": n_prices,
                "n_kept": n_kept,
                "n_rounds": n_rounds,
                "low_usd": np.minimum.reduceat(prices[keep_mask], offsets),
                "high_usd": np.maximum.reduceat(prices[keep_mask], offsets),
            }
        )


def _sigma_clip(bins: _Bins) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sigma-clip multiple collections at once, keeping or dropping each whole bin based on its mean.

    Returns:
        A mask of retained bins, a mask of bins that straddled a limit, and iterations per collection.
    """
    keep_mask = np.ones(len(bins.owners), dtype=bool)
    straddles_limit = np.zeros(len(bins.owners), dtype=bool)
    n_rounds = np.zeros(bins.owners.max() + 1, dtype=np.int32)
    active_indices = np.arange(len(keep_mask))
    while active_indices.size:
        group_ids, counts, means, variances, lows, highs = (
            column[active_indices] for column in bins
        )
        group_sizes = np.maximum(np.bincount(group_ids, counts), 1)
        group_mean = (np.bincount(group_ids, counts * means) / group_sizes)[group_ids]
        group_variance = (
            np.bincount(group_ids, counts * (variances + (means - group_mean) ** 2))
            / group_sizes
        )
        max_deviation = (_CLIP_SIGMAS * np.sqrt(group_variance) + _TOLERANCE)[group_ids]
        lower = group_mean - max_deviation
        upper = group_mean + max_deviation

        straddles_limit[active_indices] |= ((lows < lower) & (lower <= highs)) | (
            (lows <= upper) & (upper < highs)
        )
        is_outlier = (means < lower) | (means > upper)
        keep_mask[active_indices[is_outlier]] = False
        has_outliers = np.bincount(group_ids[is_outlier], minlength=len(n_rounds)) > 0
        n_rounds += has_outliers
        active_indices = active_indices[has_outliers[group_ids] & ~is_outlier]
    return keep_mask, straddles_limit, n_rounds
