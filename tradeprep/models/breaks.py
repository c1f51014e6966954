"""Change point detection for weekly series using exact least-squares segmentation."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import Dataset
from tradeprep.market.panel import aggregate_weekly_prices
from tradeprep.models.weekly import (
    to_epoch_days,
    fetch_weeks,
    pack_series,
    unpack_series,
)
from tradeprep.operators.frames import create_local_dataframe
from tradeprep.operators.limits import get_shuffle_partitions

_MAX_PHASES = 6
_MIN_PHASE_WEEKS = 8
_MIN_LEVEL_WEEKS = 4
# Costs within this tolerance are treated as ties, to allow for floating-point error.
_TIE_TOLERANCE = 1e-10


def volume_change_points(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Split the market's history into up to six segments at change points in log USD volume.

    Each segment has at least eight weeks with sales. The boundaries minimize the sum of squared
    deviations from the segment means.
    """
    sales = Dataset(spark, data_dir, study).sales()
    series = fetch_weeks(
        sales.groupBy("week_start").agg(F.log(F.sum("price_usd")).alias("value"))
    )
    weeks = to_epoch_days(series["week_start"]).tolist()
    log_volumes = series["value"].to_numpy()
    n_segments = min(_MAX_PHASES, max(1, len(log_volumes) // _MIN_PHASE_WEEKS))
    boundaries = (
        segment_by_count(log_volumes, n_segments, _MIN_PHASE_WEEKS) if weeks else []
    )
    segments = [
        (
            segment_no,
            weeks[start],
            weeks[end - 1],
            end - start,
            log_volumes[start:end].mean(),
        )
        for segment_no, (start, end) in enumerate(pairwise(boundaries), start=1)
    ]
    schema = "segment_no int, first_week date, last_week date, n_weeks bigint, mean_log_volume double"
    return create_local_dataframe(spark, segments, schema)


def collection_price_breaks(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Split each collection's median prices into stable segments using penalized change point detection.

    Each segment has at least four traded weeks. Given m traded weeks in total, a split must reduce the
    squared error of log prices by more than ln(m). ``level_usd`` is the segment's geometric mean price.
    """
    prices = aggregate_weekly_prices(Dataset(spark, data_dir, study).sales(reread=True))
    log_prices = prices.select(
        "collection", "week_start", F.log("median_usd").alias("log_price")
    )
    # This stage is small but CPU-bound, so fix the partition count to prevent AQE coalescing.
    repartitioned = log_prices.repartition(get_shuffle_partitions(spark), "collection")
    schema = "collection string, first_week date, last_week date, n_weeks bigint, level_usd double"
    return pack_series(repartitioned, "log_price").mapInArrow(
        _detect_price_levels, schema
    )


def segment_by_count(values: np.ndarray, n_segments: int, min_length: int) -> list[int]:
    """Return optimal boundaries (0 to ``len(values)``) for ``n_segments``; ties prefer earlier splits."""
    if n_segments == 1:
        return [0, len(values)]
    cost_fn = _build_segment_cost_fn(values, min_length)
    suffix_costs = [np.append(np.full(len(values), np.inf), 0)]
    for _ in range(n_segments - 1):
        suffix_costs.append(
            np.array(
                [
                    (cost_fn(start) + suffix_costs[-1]).min()
                    for start in range(len(values) + 1)
                ]
            )
        )
    boundaries = [0]
    for suffix_cost in reversed(suffix_costs[1:]):
        total_costs = cost_fn(boundaries[-1]) + suffix_cost
        boundaries.append(
            int(np.argmax(total_costs <= total_costs.min() + _TIE_TOLERANCE))
        )
    return [*boundaries, len(values)]


def segment_with_penalty(
    values: np.ndarray, penalty: float, min_length: int
) -> list[int]:
    """Return optimal boundaries given a ``penalty`` per split; ties prefer fewer, then earlier, splits."""
    size = len(values)
    if size < 2 * min_length:
        return [0, size]
    cost_fn = _build_segment_cost_fn(values, min_length)
    best_costs = np.full(size + 1, np.inf)
    segment_counts = np.ones(size + 1)
    ends = np.full(size + 1, size)
    best_costs[size] = segment_counts[size] = 0
    for start in range(size - min_length, -1, -1):
        total_costs = cost_fn(start) + penalty + best_costs
        end = np.where(
            total_costs <= total_costs.min() + _TIE_TOLERANCE, segment_counts, np.inf
        ).argmin()
        best_costs[start], segment_counts[start], ends[start] = (
            total_costs[end],
            segment_counts[end] + 1,
            end,
        )
    boundaries = [0]
    while boundaries[-1] < size:
        boundaries.append(int(ends[boundaries[-1]]))
    return boundaries


def _build_segment_cost_fn(
    values: np.ndarray, min_length: int
) -> Callable[[int], np.ndarray]:
    """Build a function giving the squared error of ``values[start:end]`` for every end (inf if too short)."""
    centered = np.concatenate([[0], values - values.mean()])
    prefix_sums = np.cumsum(centered)
    prefix_squares = np.cumsum(centered**2)

    def compute_costs(start: int) -> np.ndarray:
        costs = np.full(len(prefix_sums), np.inf)
        ends = slice(start + min_length, None)
        lengths = np.arange(min_length, len(prefix_sums) - start)
        costs[ends] = (
            prefix_squares[ends]
            - prefix_squares[start]
            - (prefix_sums[ends] - prefix_sums[start]) ** 2 / lengths
        )
        return costs

    return compute_costs


def _detect_price_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        series = unpack_series(batch)
        collection_series = zip(
            series.starts, np.split(series.values, series.starts[1:]), strict=True
        )
        segment_starts = np.array(
            [
                start + boundary
                for start, log_prices in collection_series
                for boundary in segment_with_penalty(
                    log_prices, np.log(len(log_prices)), _MIN_LEVEL_WEEKS
                )[:-1]
            ]
        )
        lengths = np.diff(segment_starts, append=len(series.values))
        yield pa.record_batch(
            {
                "collection": batch["collection"].take(series.owners[segment_starts]),
                "first_week": pa.array(series.days[segment_starts], pa.date32()),
                "last_week": pa.array(
                    series.days[segment_starts + lengths - 1], pa.date32()
                ),
                "n_weeks": lengths,
                "level_usd": np.exp(
                    np.add.reduceat(series.values, segment_starts) / lengths
                ),
            }
        )
