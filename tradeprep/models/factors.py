"""Latent factor model of weekly collection returns.

Most collections have sparse, noisy returns, so standard principal component analysis would overfit.
This module uses variational Bayesian PCA on the observed returns only (Ilin and Raiko,
"Practical approaches to principal component analysis in the presence of missing values", 2010).
The factors have one row per week and are sent to the tasks; the loadings stay on the executors. Each
pass is therefore one scan of the packed series that returns a few sufficient statistics per week.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import Dataset
from tradeprep.functions.numbers import clamp
from tradeprep.market.returns import compute_weekly_returns
from tradeprep.models.convergence import warn_unconverged
from tradeprep.models.weekly import (
    Panel,
    SeriesBatch,
    to_epoch_days,
    fetch_weeks,
    pack_series,
    unpack_series,
)
from tradeprep.operators.frames import create_local_dataframe

_SCHEMA = "kind string, collection string, week_start date, factor_no int, value double, is_supported boolean"
_INITIAL_FACTOR_STDDEV = 0.1
# Non-market factors are initialized to small random values, so they grow only if the data supports them.
_SEED_STDDEV = 0.01
_MIN_VARIANCE = 1e-12
# A factor has collapsed if its root mean square (RMS) is below this fraction of the RMS return.
_COLLAPSE_THRESHOLD = 0.01


@dataclass(frozen=True)
class _Factors:
    """Posterior distribution of the factors, with ``means`` and ``covariances`` per week.

    The loading prior has mean (1, 0, ...) and precision ``loading_precision``, so the first factor is the market.
    """

    days: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    prior_variances: np.ndarray
    loading_precision: np.ndarray
    noise: float

    def loadings(
        self, series: SeriesBatch, week_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the posterior means and covariances of each collection's loadings, given these factors."""

        def sum_by_collection(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, series.starts)

        prior_precision = self.loading_precision
        moments = _map_symmetric_entries(
            lambda entry: sum_by_collection(entry[week_indices]),
            _compute_second_moments(self.means, self.covariances),
        )
        cross_moments = np.column_stack(
            [
                sum_by_collection(factor[week_indices] * series.values)
                for factor in self.means.T
            ]
        )
        return _compute_posterior(
            moments / self.noise + prior_precision,
            cross_moments / self.noise + prior_precision[0],
        )

    def sums(self, series: SeriesBatch) -> np.ndarray:
        """Sum the loadings' second and cross moments per week, then their second moments and means overall."""
        week_indices = self.weeks_of(series)

        def sum_by_week(values: np.ndarray) -> np.ndarray:
            return np.bincount(week_indices, values, len(self.days))

        means, covariances = self.loadings(series, week_indices)
        loading_moments = _compute_second_moments(means, covariances)
        weekly_moments = _map_symmetric_entries(
            lambda entry: sum_by_week(entry[series.owners]), loading_moments
        )
        cross_moments = np.column_stack(
            [sum_by_week(loading[series.owners] * series.values) for loading in means.T]
        )
        weekly_stats = np.concatenate([weekly_moments, cross_moments[:, None]], axis=1)
        return np.concatenate(
            [weekly_stats, loading_moments.sum(axis=0), means.sum(axis=0)], axis=None
        )

    def weeks_of(self, series: SeriesBatch) -> np.ndarray:
        """Return each observation's week as an index into ``days``."""
        return pc.index_in(series.days, pa.array(self.days)).to_numpy().astype(np.intp)

    def updated(
        self, stats: np.ndarray, n_collections: int, n_returns: int, sum_squares: float
    ) -> "_Factors":
        """Return factors, priors and noise variance re-estimated from the loadings' sufficient statistics."""
        stats = stats.reshape(len(self.days) + 1, -1, len(self.prior_variances))
        weekly_moments = stats[:-1, :-1]
        cross_moments = stats[:-1, -1]
        global_stats = stats[-1] / n_collections
        means, covariances = _compute_posterior(
            weekly_moments / self.noise + np.diag(1 / self.prior_variances),
            cross_moments / self.noise,
        )
        factor_moments = _compute_second_moments(means, covariances)
        noise_variance = (
            sum_squares
            - 2 * (means * cross_moments).sum()
            + (factor_moments * weekly_moments).sum()
        ) / n_returns

        loading_cov = (
            global_stats[:-1]
            - np.outer(global_stats[-1], global_stats[-1])
            + _MIN_VARIANCE * np.eye(len(cross_moments[0]))
        )
        rotation = _compute_canonical_rotation(
            global_stats[-1], loading_cov, factor_moments.mean(axis=0)
        )
        rotation[:, 1:] *= np.where(
            (means @ rotation * self.means).sum(axis=0) < 0, -1, 1
        )[1:]
        return _Factors(
            days=self.days,
            means=means @ rotation,
            covariances=rotation.T @ covariances @ rotation,
            prior_variances=np.maximum(
                (rotation.T @ factor_moments.mean(axis=0) @ rotation).diagonal(),
                _MIN_VARIANCE,
            ),
            loading_precision=rotation.T @ np.linalg.solve(loading_cov, rotation),
            noise=max(noise_variance, _MIN_VARIANCE),
        )

    def loading_rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of mean loadings, with one row per collection and factor."""
        for batch in batches:
            series = unpack_series(batch)
            means, _ = self.loadings(series, self.weeks_of(series))
            yield from _to_long_format(
                "collection", batch["collection"], means
            ).to_batches()


def fit_return_factors(
    returns: DataFrame,
    n_factors: int = 3,
    max_return: float | None = 2.0,
    tolerance: float = 1e-4,
    max_passes: int = 2000,
) -> DataFrame:
    """Model each ``log_return`` as the dot product of the collection's loadings and the week's factors.

    Args:
        returns: One row per collection and week.
        n_factors: Number of factors to fit. The first is the market factor.
        max_return: Absolute bound at which log returns are clipped for robustness. The default is about
            a sevenfold move; larger moves are nearly always mispriced sales. None disables clipping.
        tolerance: Convergence threshold on each factor's RMS change, as a fraction of the RMS return.
        max_passes: Iteration limit; reaching it without converging issues a ``ConvergenceWarning``.

    Returns:
        Rows of two kinds, each with ``factor_no`` and ``value``: 'factor' rows are keyed by
        ``week_start`` and 'loading' rows by ``collection``. A factor that the data does not
        support collapses to nearly zero, and ``is_supported`` is false in all of its rows.
    """
    spark = returns.sparkSession
    observed_returns = returns.filter("log_return IS NOT NULL")
    if max_return is not None:
        observed_returns = observed_returns.withColumn(
            "log_return", clamp(F.col("log_return"), max_return)
        )
    panel = Panel(pack_series(observed_returns, "log_return"))
    weekly_stats = fetch_weeks(
        panel.rows.select(F.inline("series"))
        .groupBy("week_start")
        .agg(
            *map(
                F.expr,
                [
                    "count(*) AS n",
                    "sum(value) AS total",
                    "sum(value * value) AS squares",
                ],
            )
        )
    )
    empty_result = create_local_dataframe(spark, [], _SCHEMA)
    if weekly_stats.num_rows == 0:
        return empty_result

    n_collections = panel.rows.count()
    n_returns, sum_squares = (
        weekly_stats[name].to_numpy().sum() for name in ("n", "squares")
    )
    rms_return = np.sqrt(max(sum_squares / n_returns, _MIN_VARIANCE))
    factors = _initialize_factors(weekly_stats, n_factors)
    for _ in range(max_passes):
        loading_stats = panel.total(
            factors.sums, (weekly_stats.num_rows + 1) * (n_factors + 1) * n_factors
        )
        previous_factors = factors
        factors = factors.updated(loading_stats, n_collections, n_returns, sum_squares)
        if (
            _sizes(factors.means - previous_factors.means).max()
            < tolerance * rms_return
        ):
            break
    else:
        warn_unconverged("the factor model", max_passes)

    weekly_factors = spark.createDataFrame(
        _to_long_format("week_start", weekly_stats["week_start"], factors.means)
    )
    loadings = panel.rows.mapInArrow(
        factors.loading_rows, "collection string, factor_no int, value double"
    )
    is_supported = F.lit(
        (_sizes(factors.means) > _COLLAPSE_THRESHOLD * rms_return).tolist()
    )
    return (
        weekly_factors.withColumn("kind", F.lit("factor"))
        .unionByName(
            loadings.withColumn("kind", F.lit("loading")), allowMissingColumns=True
        )
        .withColumn("is_supported", F.element_at(is_supported, F.col("factor_no")))
        .select(*empty_result.columns)
    )


def latent_return_factors(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate three latent factors of weekly USD returns and each collection's loadings on them.

    Rows of ``kind`` 'factor' hold a factor's ``value`` for a week, and rows of kind 'loading' hold a
    collection's sensitivity to it. The first factor is the market. Log returns are clipped to [-2, 2],
    and ``is_supported`` is false for a factor that the data does not support.
    """
    return fit_return_factors(
        compute_weekly_returns(Dataset(spark, data_dir, study).sales(reread=True))
    )


def _initialize_factors(weekly_stats: pa.Table, n_factors: int) -> _Factors:
    counts, totals, sum_squares = (
        weekly_stats[name].to_numpy() for name in ("n", "total", "squares")
    )
    means = np.random.default_rng(0).normal(0, _SEED_STDDEV, (len(counts), n_factors))
    means[:, 0] = totals / (counts + 1)
    return _Factors(
        days=to_epoch_days(weekly_stats["week_start"]),
        means=means,
        covariances=np.zeros((len(counts), n_factors, n_factors)),
        prior_variances=np.full(n_factors, _INITIAL_FACTOR_STDDEV**2),
        loading_precision=np.eye(n_factors),
        noise=max(
            (sum_squares - totals * means[:, 0]).sum() / counts.sum(), _MIN_VARIANCE
        ),
    )


def _compute_canonical_rotation(
    mean_loading: np.ndarray, loading_cov: np.ndarray, factor_moments: np.ndarray
) -> np.ndarray:
    """Compute a canonical factor rotation so the fit does not drift between equivalent solutions.

    The first factor is the average collection's return. The rest are uncorrelated with it and with each
    other, are sorted by decreasing variance, and have unit-variance loadings.
    """
    cholesky_factor = np.linalg.cholesky(loading_cov)
    residual_axes = (
        cholesky_factor
        @ np.linalg.qr(
            np.linalg.solve(cholesky_factor, mean_loading)[:, None], "complete"
        ).Q[:, 1:]
    )
    market_moments = mean_loading @ factor_moments
    residual_axes -= np.outer(
        mean_loading, market_moments @ residual_axes / (market_moments @ mean_loading)
    )
    eigenvectors = np.linalg.eigh(
        residual_axes.T @ factor_moments @ residual_axes
    ).eigenvectors[:, ::-1]
    return np.column_stack([mean_loading, residual_axes @ eigenvectors])


def _to_long_format(
    label_column: str, labels: pa.Array | pa.ChunkedArray, values: np.ndarray
) -> pa.Table:
    row_indices, factor_indices = np.indices(values.shape, dtype=np.int32).reshape(
        2, -1
    )
    return pa.table(
        {
            label_column: labels.take(row_indices),
            "factor_no": factor_indices + 1,
            "value": values.ravel(),
        }
    )


def _sizes(factors: np.ndarray) -> np.ndarray:
    return np.sqrt((factors**2).mean(axis=0))


def _compute_second_moments(means: np.ndarray, covariances: np.ndarray) -> np.ndarray:
    return means[:, :, None] * means[:, None, :] + covariances


def _map_symmetric_entries(
    function: Callable[[np.ndarray], np.ndarray], matrices: np.ndarray
) -> np.ndarray:
    """Apply a function to each upper-triangular entry across a stack of symmetric matrices and mirror the result."""
    rows, columns = np.triu_indices(matrices.shape[1])
    entries = np.column_stack(
        [
            function(matrices[:, row, column])
            for row, column in zip(rows, columns, strict=True)
        ]
    )
    mapped = np.empty((len(entries), *matrices.shape[1:]))
    mapped[:, rows, columns] = mapped[:, columns, rows] = entries
    return mapped


def _compute_posterior(
    precisions: np.ndarray, information_vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    covariances = np.linalg.inv(precisions)
    return np.einsum("nij,nj->ni", covariances, information_vectors), covariances
