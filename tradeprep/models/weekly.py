"""Handing weekly series to NumPy."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeprep.operators.limits import get_max_broadcast_bytes
from tradeprep.operators.scratch import materialize, materialize_with_metrics

# What a point takes in memory, together with the terms that a fit works out for it.
_POINT_BYTES = 256
_POINT = np.dtype([("day", "<i4"), ("value", "<f8")])
# So many series at a time keep the arrays of a pass within the processor's cache.
_SERIES_AT_ONCE = 2048


class SeriesBatch(NamedTuple):
    """The weekly series of a batch of collections, laid end to end.

    Attributes:
        starts: Where each collection's points begin.
        owners: Each point's collection, as an index into the batch.
        days: Each point's week_start, in days from 1970.
        values: Each point's value.
    """

    starts: np.ndarray
    owners: np.ndarray
    days: np.ndarray
    values: np.ndarray


class Panel:
    """Stored weekly series, over which an iterative fit takes a few sums per week again and again.

    Each pass is one scan of the points as plain bytes, with a task per core that sends back only its
    sums. A panel that is measured to be as small as a broadcast is fetched once instead, which spares
    a job per pass.
    """

    def __init__(self, series: DataFrame) -> None:
        self.rows, seen = materialize_with_metrics(
            series, n_points=F.sum(F.size("series"))
        )
        points = self.rows.select("series")
        self._fetched = []
        self._packed = None
        if (seen["n_points"] or 0) * _POINT_BYTES <= get_max_broadcast_bytes(
            series.sparkSession
        ):
            self._fetched = [
                unpack_series(batch)
                for batch in points.toArrow().to_batches()
                if len(batch)
            ]
        else:
            n_cores = series.sparkSession.sparkContext.defaultParallelism
            packed = points.repartition(n_cores).mapInArrow(
                _serialize_series, "length int, points binary"
            )
            self._packed = materialize(packed).coalesce(n_cores)

    def total(
        self, sums_of: Callable[[SeriesBatch], np.ndarray], size: int
    ) -> np.ndarray:
        """Add up the ``size`` numbers that a function makes of each batch of series."""
        if self._packed is None:
            return sum(map(sums_of, self._fetched), np.zeros(size))

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {
                    "sums": [
                        sum(
                            map(sums_of, _deserialize_series(batches)), np.zeros(size)
                        ).tobytes()
                    ]
                }
            )

        shares = self._packed.mapInArrow(add_up, "sums binary").collect()
        return sum((np.frombuffer(share["sums"]) for share in shares), np.zeros(size))


def fetch_weeks(weekly: DataFrame) -> pa.Table:
    """Fetch a market-wide series in date order. It has a row per ``week_start``, not per trade."""
    return weekly.toArrow().sort_by("week_start")


def pack_series(panel: DataFrame, value: str) -> DataFrame:
    """Turn one row per collection and week into one per collection, with its ``series`` in order."""
    point = F.struct("week_start", F.col(value).alias("value"))
    return panel.groupBy("collection").agg(
        F.sort_array(F.collect_list(point)).alias("series")
    )


def unpack_series(batch: pa.RecordBatch) -> SeriesBatch:
    """View a batch of ``pack_series`` rows as flat arrays."""
    lengths = batch["series"].value_lengths().to_numpy()
    points = batch["series"].flatten()
    return _build_series_batch(
        lengths,
        to_epoch_days(points.field("week_start")),
        points.field("value").to_numpy(),
    )


def to_epoch_days(dates: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Dates as days from 1970."""
    return dates.cast(pa.int32()).to_numpy()


def _build_series_batch(
    lengths: np.ndarray, days: np.ndarray, values: np.ndarray
) -> SeriesBatch:
    return SeriesBatch(
        np.cumsum(lengths) - lengths,
        np.repeat(np.arange(len(lengths)), lengths),
        days,
        values,
    )


def _serialize_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        series = unpack_series(batch)
        points = np.empty(len(series.days), _POINT)
        points["day"], points["value"] = series.days, series.values
        packed = [own.tobytes() for own in np.split(points, series.starts[1:])]
        yield pa.record_batch(
            {"length": batch["series"].value_lengths(), "points": packed}
        )


def _deserialize_series(batches: Iterator[pa.RecordBatch]) -> Iterator[SeriesBatch]:
    for batch in batches:
        for first in range(0, len(batch), _SERIES_AT_ONCE):
            part = batch.slice(first, _SERIES_AT_ONCE)
            points = np.frombuffer(
                b"".join(part["points"].to_numpy(zero_copy_only=False)), _POINT
            )
            yield _build_series_batch(
                part["length"].to_numpy(), points["day"].copy(), points["value"].copy()
            )
