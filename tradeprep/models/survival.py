"""Predict from a collection's first four weeks whether it will reach enough active weeks."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import Dataset
from tradeprep.functions.dates import SECONDS_PER_DAY
from tradeprep.functions.numbers import is_positive_finite, integer_divide
from tradeprep.models.holdout import collection_train_test_split
from tradeprep.operators.scratch import materialize_with_metrics
from tradeprep.operators.skew import skew_join

_EARLY_DAYS = 28
_MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def build_early_features(trades: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return each collection's ``n_early``, ``survived`` label and early-trade features (``signs``)."""
    valid_trades = trades.dropna(subset=["collection", "timestamp"])
    collection_stats = valid_trades.groupBy("collection").agg(
        F.min(F.unix_micros("timestamp")).alias("launched"),
        (F.count_distinct("week_start") >= study.min_active_weeks).alias("survived"),
    )
    age_micros = F.try_subtract(F.unix_micros("timestamp"), F.col("launched"))
    active_days = F.bit_count(F.bit_or(F.expr("shiftleft(1L, CAST(day AS INT))")))
    log_price = F.when(is_positive_finite("price_eth"), F.log("price_eth"))
    features = F.array(
        F.log(F.count("*")),
        F.log(active_days),
        F.log1p(F.count_distinct("week_start")),
        F.log1p(F.count_if(F.col("day") >= _EARLY_DAYS // 2)),
        F.max("day"),
        F.zeroifnull(F.avg(log_price)),
        F.col("launched") / _MICROS_PER_DAY,
    )
    return (
        skew_join(valid_trades, collection_stats, ["collection"])
        .withColumn("day", integer_divide(age_micros, _MICROS_PER_DAY))
        .filter(F.col("day") < _EARLY_DAYS)
        .groupBy("collection", "launched", "survived")
        .agg(F.count("*").alias("n_early"), features.alias("signs"))
        .select("collection", "n_early", "survived", "signs")
    )


def score_survival(features: DataFrame) -> DataFrame:
    """Fit a logistic regression on the train split and replace ``signs`` with ``split`` and ``score``."""
    is_train = F.col("split") == "train"
    features, metrics = materialize_with_metrics(
        features.withColumn("split", collection_train_test_split()),
        lived=F.count_if(is_train & F.col("survived")),
        died=F.count_if(is_train & ~F.col("survived")),
    )
    output_cols = ["collection", "n_early", "survived", "split"]
    if not (metrics["lived"] and metrics["died"]):
        base_rate = (metrics["lived"] + 1) / (metrics["lived"] + metrics["died"] + 2)
        return features.select(*output_cols, F.lit(base_rate).alias("score"))

    train_df = features.filter(is_train).select(
        array_to_vector("signs").alias("features"),
        F.col("survived").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(train_df)
    terms = [
        F.col("signs")[i] * float(coef) for i, coef in enumerate(model.coefficients)
    ]
    log_odds = sum(terms, F.lit(model.intercept))
    return features.select(*output_cols, (1 / (1 + F.exp(-log_odds))).alias("score"))


def predict_collection_survival(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Predict each collection's probability of reaching eight active weeks from its first four weeks.

    This is an early indicator of which new collections will enter the analysis table. Compare
    ``score`` with ``survived`` where ``split`` is 'test' to evaluate the model.
    """
    return score_survival(build_early_features(Dataset(spark, data_dir).trades, study))
