"""Price imputation for trades that lack a price and would otherwise be dropped.

A log price is modelled as its collection's level in that week plus a token premium. Both are
averages that shrink towards a broader average where trades are sparse: the week towards its
neighbouring weeks, then the half year, then the collection, and finally the market.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeprep.dataset import Dataset
from tradeprep.functions.dates import week_start_date, utc_date, weekly_window
from tradeprep.functions.numbers import MAX_LOG, clamp, is_number, is_positive_finite
from tradeprep.operators.scratch import materialize_with_metrics
from tradeprep.operators.skew import skew_join

# (window half-width in days, prior weight in trades), from widest to narrowest. Each window uses the
# broader estimate as its prior.
_SMOOTHING = ((Window.unboundedFollowing, 0.2), (91, 0.5), (21, 1.0), (0, 3.0))
_TOKEN_PRIOR_TRADES = 1.0


def estimate_prices(trades: DataFrame, max_residual: float = 1.0) -> DataFrame:
    """Return the trades without a price, and a 10% holdout of the others, with an ``estimate_eth``.

    ``split`` is 'missing' or 'test'; the test rows measure the estimation error. Log price residuals
    are clipped to ``max_residual`` when computing token premiums, which limits the effect of outliers
    such as a misplaced decimal point; pass infinity to disable clipping.
    """
    is_holdout = F.pmod(F.unix_seconds("timestamp"), F.lit(10)) == 0
    split = F.when(~is_number("price_eth"), "missing").when(
        is_positive_finite("price_eth"), F.when(is_holdout, "test").otherwise("train")
    )
    output_cols = ["trade_id", "timestamp", "collection", "price_eth"]
    split_trades = (
        trades.dropna(subset=["collection", "timestamp"])
        .select(*output_cols, "token_id", split.alias("split"))
        .filter("split IS NOT NULL")
        .withColumn("week_start", week_start_date(utc_date("timestamp")))
        .withColumn("known", F.when(F.col("split") == "train", F.log("price_eth")))
    )

    with_levels = skew_join(
        split_trades,
        _smooth_weekly_levels(split_trades),
        ["collection", "week_start"],
        reread=True,
    )
    residual = clamp(F.col("known") - F.col("level"), max_residual)
    premiums = (
        with_levels.filter("split = 'train' AND token_id IS NOT NULL")
        .groupBy("collection", "token_id")
        .agg((F.sum(residual) / (F.count("*") + _TOKEN_PRIOR_TRADES)).alias("premium"))
    )
    to_estimate = skew_join(
        with_levels.filter("split <> 'train'"),
        premiums,
        ["collection", "token_id"],
        "left",
    )
    estimate = F.exp(clamp(F.col("level") + F.zeroifnull("premium"), MAX_LOG))
    return to_estimate.select(*output_cols, "split", estimate.alias("estimate_eth"))


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an ETH price for each trade that lacks one, and for held-out trades for validation.

    Fees are not used, since they are a percentage of the price being estimated.
    """
    return estimate_prices(Dataset(spark, data_dir).trades)


def _smooth_weekly_levels(trades: DataFrame) -> DataFrame:
    """Compute the smoothed log price ``level`` for each collection and week present in the input."""
    # Trim each week's lowest and highest price to make the mean robust to misplaced decimal points.
    trimmed_mean = F.expr(
        "IF(count(known) > 2, (sum(known) - min(known) - max(known)) / (count(known) - 2), avg(known))"
    )
    weeks, metrics = materialize_with_metrics(
        trades.groupBy("collection", "week_start").agg(
            F.count("known").alias("n"),
            F.zeroifnull(F.count("known") * trimmed_mean).alias("total"),
        ),
        market=F.try_divide(F.sum("total"), F.sum("n")),
    )
    level = F.lit(metrics["market"]).cast("double")
    for days, prior_trades in _SMOOTHING:
        window = weekly_window("collection").rangeBetween(-days, days)
        total = F.sum("total").over(window)
        n = F.sum("n").over(window)
        level = (total + prior_trades * level) / (n + prior_trades)
    return weeks.select("collection", "week_start", level.alias("level"))
