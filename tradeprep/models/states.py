"""Recurring market states, learned as a hidden Markov model of three weekly features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import Dataset
from tradeprep.functions.dates import weekly_window
from tradeprep.market.returns import compute_weekly_returns
from tradeprep.models.convergence import warn_unconverged
from tradeprep.models.weekly import fetch_weeks

_N_STATES = 3
_FEATURES = ("mean_return", "volatility", "relative_volume")
# Feature weights for ranking states from slump to boom: return and volume count, volatility does not.
_BOOM_DIRECTION = np.array([1.0, 0.0, 1.0])
# The middle state is labelled turbulent rather than calm if its mean volatility z-score exceeds this.
_TURBULENCE_THRESHOLD = 0.5
_TREND_WEEKS = 4
_BASELINE_VOLUME_WEEKS = 26


def build_weekly_features(sales: DataFrame) -> DataFrame:
    """Compute market-wide features for each week with sales.

    ``mean_return`` and ``volatility`` are the mean and the mean absolute return of the collections
    over the last four weeks, or null if there are no returns. ``relative_volume`` is the median log
    volume of those weeks minus that of the last half year: raw volume would produce states that
    never recur, and a mean would let one mispriced sale be classified as a boom.
    """
    trend_window = weekly_window().rangeBetween(-7 * (_TREND_WEEKS - 1), 0)
    baseline_window = weekly_window().rangeBetween(-7 * (_BASELINE_VOLUME_WEEKS - 1), 0)
    n_returns = F.sum("n_returns").over(trend_window)
    median_log_volume = F.percentile(F.log("volume_usd"), 0.5)
    return (
        compute_weekly_returns(sales)
        .groupBy("week_start")
        .agg(
            F.count("log_return").alias("n_returns"),
            F.sum("log_return").alias("returns"),
            F.sum(F.abs("log_return")).alias("moves"),
            F.sum("volume_usd").alias("volume_usd"),
        )
        .select(
            "week_start",
            "volume_usd",
            F.try_divide(F.sum("returns").over(trend_window), n_returns).alias(
                "mean_return"
            ),
            F.try_divide(F.sum("moves").over(trend_window), n_returns).alias(
                "volatility"
            ),
            (
                median_log_volume.over(trend_window)
                - median_log_volume.over(baseline_window)
            ).alias("relative_volume"),
        )
    )


def assign_states(
    features: DataFrame,
    max_score: float = 3.0,
    tolerance: float = 1e-3,
    max_iterations: int = 1000,
) -> DataFrame:
    """Add each week's most likely ``state`` and its ``probability`` to the weekly features.

    The three states are labelled from their fitted means: slump and boom have the lowest and the
    highest return and volume, and the middle state is calm or, if it is volatile, turbulent.

    Args:
        features: The output of ``build_weekly_features``; its columns are returned unchanged.
        max_score: Features are clipped to this many standard deviations for fitting, so that a few
            outlier weeks do not get a state of their own. Pass infinity to disable clipping.
        tolerance: The fit converges when every state probability changes by less than this.
        max_iterations: The fit stops with a ``ConvergenceWarning`` after this many iterations.
    """
    weeks = fetch_weeks(features)
    values = np.column_stack([weeks[name].to_numpy() for name in _FEATURES])
    posteriors, means = _fit_hmm(
        _standardize(values).clip(-max_score, max_score), tolerance, max_iterations
    )
    is_turbulent = means[1, _FEATURES.index("volatility")] > _TURBULENCE_THRESHOLD
    state_names = pa.array(["slump", "turbulent" if is_turbulent else "calm", "boom"])
    weeks = weeks.append_column("state", state_names.take(posteriors.argmax(axis=1)))
    weeks = weeks.append_column("probability", pa.array(posteriors.max(axis=1)))
    return features.sparkSession.createDataFrame(weeks)


def weekly_hidden_states(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each week's returns, volatility, volume and market state, such as slump, calm or boom.

    States persist and recur, so results can be compared across similar market regimes. They are fitted
    to the whole history, so using them as a point-in-time signal would introduce look-ahead bias.
    """
    return assign_states(
        build_weekly_features(Dataset(spark, data_dir, study).sales(reread=True))
    )


def _standardize(values: np.ndarray) -> np.ma.MaskedArray:
    """Return z-scores, masking missing values and constant features."""
    masked = np.ma.masked_invalid(values)
    return (masked - masked.mean(axis=0)) / masked.std(axis=0)


def _fit_hmm(
    z_scores: np.ma.MaskedArray, tolerance: float, max_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Baum-Welch and return weekly state posteriors and state means, ordered from slump to boom.

    Emissions are Gaussian with diagonal covariance. Estimates are smoothed with one pseudo-observation
    of an average week and one pseudocount per transition, which keeps rare states well defined.
    """
    is_observed = ~np.ma.getmaskarray(z_scores)
    values = z_scores.filled(0)
    n_states = _N_STATES
    ranks = np.argsort(np.argsort(values @ _BOOM_DIRECTION, kind="stable"))
    posteriors = np.eye(n_states)[(2 * ranks + 1) * n_states // (2 * len(values))]
    transition_counts = posteriors[:-1].T @ posteriors[1:]

    for _ in range(max_iterations):
        counts = posteriors.T @ is_observed + 1
        means = posteriors.T @ values / counts
        squared_errors = is_observed[:, None] * (values[:, None] - means) ** 2
        variances = (np.einsum("ws,wsm->sm", posteriors, squared_errors) + 1) / counts
        log_lik = -0.5 * (
            squared_errors / variances + is_observed[:, None] * np.log(variances)
        ).sum(axis=2)
        transitions = (transition_counts + 1) / (transition_counts + 1).sum(
            axis=1, keepdims=True
        )
        prev_posteriors = posteriors
        posteriors, transition_counts = _forward_backward(
            np.exp(log_lik - log_lik.max(axis=1, keepdims=True)), transitions
        )
        if np.abs(posteriors - prev_posteriors).max(initial=0) < tolerance:
            break
    else:
        warn_unconverged("the model of market states", max_iterations)
    order = np.argsort(means @ _BOOM_DIRECTION, kind="stable")
    return posteriors[:, order], means[order]


def _forward_backward(
    likelihoods: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the state posteriors per week and the expected transition counts."""
    forward = likelihoods.copy()
    backward = np.ones_like(likelihoods)
    for week in range(1, len(likelihoods)):
        forward[week] *= forward[week - 1] @ transitions / forward[week - 1].sum()
        weighted_backward = likelihoods[-week] * backward[-week]
        backward[-week - 1] = transitions @ weighted_backward / weighted_backward.sum()
    posteriors = forward * backward
    pair_posteriors = (
        forward[:-1, :, None] * transitions * (likelihoods * backward)[1:, None]
    )
    pair_posteriors /= pair_posteriors.sum(axis=(1, 2), keepdims=True)
    return posteriors / posteriors.sum(axis=1, keepdims=True), pair_posteriors.sum(
        axis=0
    )
