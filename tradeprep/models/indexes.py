"""Weekly price indexes that do not depend on which tokens or collections happen to trade.

Both are least-squares fits of a log level per week. Their normal equations have the same form: the
right-hand side is the ``pull`` column, and the matrix is a graph Laplacian defined by groups of
weeks, each week weighted by a count. The equations are solved by matrix-free conjugate gradients,
so the week-by-week matrix is never built.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import Dataset
from tradeprep.market.repeat_sales import pair_consecutive_sales, select_token_sales
from tradeprep.models.convergence import warn_unconverged
from tradeprep.models.weekly import (
    Panel,
    SeriesBatch,
    to_epoch_days,
    fetch_weeks,
    pack_series,
)
from tradeprep.operators.components import connected_components
from tradeprep.operators.scratch import materialize

_TOLERANCE = 1e-13
_ITERATIONS_PER_WEEK = 10


def fit_repeat_sales(sales: DataFrame) -> DataFrame:
    """Fit a weekly index to the price changes between consecutive sales of each token.

    Returns:
        ``week_start``, ``n_pairs`` (sale pairs involving the week), ``base_week`` and ``index_level``.
    """
    pairs = materialize(
        pair_consecutive_sales(sales)
        .selectExpr(
            "previous.week_start AS week_a", "week_start AS week_b", "log_return"
        )
        .filter("week_a <> week_b")
        .groupBy("week_a", "week_b")
        .agg(F.count("*").alias("weight"), F.sum("log_return").alias("rise"))
    )
    weeks = (
        pairs.selectExpr(
            "stack(2, week_a, -rise, week_b, rise) AS (week_start, pull)", "weight"
        )
        .groupBy("week_start")
        .agg(F.sum("weight").alias("n_pairs"), F.sum("pull").alias("pull"))
    )
    endpoints = [
        F.struct(
            F.col(week_col).alias("week_start"), (2.0 * F.col("weight")).alias("value")
        )
        for week_col in ("week_a", "week_b")
    ]
    return _solve_index(weeks, pairs.select(F.array(*endpoints).alias("series")))


def fit_week_effects(sales: DataFrame) -> DataFrame:
    """Fit log price to collection and week fixed effects, and return the week effects as an index.

    The collection effects are eliminated exactly, so the system does not grow with their number:
    each collection becomes a group of its weeks, weighted by their sale counts.

    Returns:
        ``week_start``, ``n_trades``, ``base_week`` and ``index_level``.
    """
    collection_window = Window.partitionBy("collection")
    n_sales = F.sum("n").over(collection_window)
    log_total = F.sum("log_sum").over(collection_window)
    collection_weeks = materialize(
        sales.groupBy("collection", "week_start")
        .agg(F.count("*").alias("n"), F.sum(F.log("price_usd")).alias("log_sum"))
        .withColumn("pull", F.col("log_sum") - F.col("n") * log_total / n_sales)
    )
    weeks = collection_weeks.groupBy("week_start").agg(
        F.sum("n").alias("n_trades"), F.sum("pull").alias("pull")
    )
    return _solve_index(weeks, pack_series(collection_weeks, "n").select("series"))


def repeat_sales_index(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return a weekly dollar price index fitted to repeated sales of the same tokens.

    ``index_level`` is 100 in the ``base_week``, the earliest week connected to a given week through
    resales; levels with different base weeks cannot be compared.
    """
    return fit_repeat_sales(select_token_sales(Dataset(spark, data_dir, study)))


def week_price_effects(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the market-wide weekly price level, controlling for each collection's own level.

    Unlike the repeat-sales index it uses every sale. ``index_level`` is 100 in the ``base_week``, the
    earliest week connected to a given week through shared collections.
    """
    return fit_week_effects(Dataset(spark, data_dir, study).sales())


def _solve_index(weeks: DataFrame, groups: DataFrame) -> DataFrame:
    """Solve the normal equations, replacing ``pull`` with ``base_week`` and ``index_level``.

    Levels are only defined relative to connected weeks, so each connected component starts at 100.
    """
    table, panel = fetch_weeks(weeks), Panel(groups)
    days = to_epoch_days(table["week_start"])
    base_idx = _find_base_weeks(panel.rows)
    levels = _solve_conjugate_gradient(panel, days, base_idx, table["pull"].to_numpy())
    table = table.drop_columns("pull").append_column(
        "base_week", table["week_start"].take(base_idx)
    )
    table = table.append_column(
        "index_level", pa.array(100 * np.exp(levels - levels[base_idx]))
    )
    return weeks.sparkSession.createDataFrame(table)


def _find_base_weeks(groups: DataFrame) -> np.ndarray:
    """Return, for each week, the array index of the earliest week in its connected component."""
    edges = groups.selectExpr(
        "series[0].week_start AS head", "explode(series.week_start) AS member"
    )
    edges = edges.select(
        *[F.unix_date(week_col).cast("long") for week_col in edges.columns]
    ).distinct()
    labels = connected_components(materialize(edges)).toArrow().sort_by("node")
    _, first_idx, inverse = np.unique(
        labels["component"].to_numpy(), return_index=True, return_inverse=True
    )
    return first_idx[inverse]


def _solve_conjugate_gradient(
    panel: Panel, days: np.ndarray, base_idx: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve for log levels by Jacobi-preconditioned conjugate gradients, one panel scan per iteration."""
    n_weeks = len(days)
    diagonal = panel.total(partial(_compute_laplacian_diagonal, days), n_weeks)
    inv_diagonal = np.divide(1, diagonal, out=np.zeros(n_weeks), where=diagonal > 0)
    levels = np.zeros(n_weeks)
    direction = np.zeros(n_weeks)
    residual = rhs
    error = initial_error = rhs @ (inv_diagonal * rhs)
    for _ in range(_ITERATIONS_PER_WEEK * n_weeks + 1):
        # Residuals must sum to zero per component; re-centre so rounding cannot make the system inconsistent.
        residual = (
            residual
            - np.bincount(base_idx, residual)[base_idx]
            / np.bincount(base_idx)[base_idx]
        )
        prev_error = error
        error = residual @ (inv_diagonal * residual)
        if error <= _TOLERANCE**2 * initial_error:
            break
        direction = inv_diagonal * residual + error / prev_error * direction
        matvec = panel.total(partial(_apply_laplacian, days, direction), n_weeks)
        step = error / (direction @ matvec)
        levels = levels + step * direction
        residual = residual - step * matvec
    else:
        warn_unconverged("the price index", _ITERATIONS_PER_WEEK * n_weeks)
    return levels


def _apply_laplacian(
    days: np.ndarray, levels: np.ndarray, groups: SeriesBatch
) -> np.ndarray:
    """Multiply ``levels`` by the Laplacian: sum each week's weighted deviations from its group means."""
    week_idx = np.searchsorted(days, groups.days)
    counts = groups.values
    means = np.add.reduceat(counts * levels[week_idx], groups.starts) / np.add.reduceat(
        counts, groups.starts
    )
    return np.bincount(
        week_idx, counts * (levels[week_idx] - means[groups.owners]), len(days)
    )


def _compute_laplacian_diagonal(days: np.ndarray, groups: SeriesBatch) -> np.ndarray:
    """Return the batch's contribution to the Laplacian diagonal, one entry per week."""
    shares = (
        groups.values / np.add.reduceat(groups.values, groups.starts)[groups.owners]
    )
    return np.bincount(
        np.searchsorted(days, groups.days), groups.values * (1 - shares), len(days)
    )
