"""Descriptive statistics of USD prices."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import SALES_SQL, Dataset
from tradeprep.functions.dates import TRADE_DAY_SQL, utc_year
from tradeprep.operators.quantiles import quantiles_with_totals
from tradeprep.operators.skew import join_on

_QUARTILES = {
    "p25_usd": Fraction(1, 4),
    "p50_usd": Fraction(1, 2),
    "p75_usd": Fraction(3, 4),
}
_GROUP_KEYS = ["grain", "trade_year", "token_type"]
_GRAIN_STACK_EXPR = """stack(4,
    'year_type', year, type,
    'year', year, NULL,
    'type', NULL, type,
    'all', NULL, NULL
) AS (grain, trade_year, token_type)"""


def price_summary(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute price count, mean, standard deviation and exact quartiles by year and token type, with totals.

    ``grain`` is the aggregation level: year_type, year, type or all. Rolled-up dimensions are null.
    """
    sales = (
        Dataset(spark, data_dir, study)
        .sales("timestamp", "token_type", reread=True)
        .select(
            utc_year("timestamp").alias("year"),
            F.upper("token_type").alias("type"),
            "collection",
            "price_usd",
        )
    )
    quartiles = (
        quantiles_with_totals(
            sales.drop("collection"),
            _expand_grains,
            _GROUP_KEYS,
            "price_usd",
            [*_QUARTILES.values()],
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            *[
                F.max(F.when(F.col("fraction_no") == index, F.col("quantile"))).alias(
                    name
                )
                for index, name in enumerate(_QUARTILES)
            ]
        )
    )
    return join_on(
        _compute_moments(sales), quartiles, _GROUP_KEYS, match_nulls=True
    ).select(
        *_GROUP_KEYS,
        "n_trades",
        "n_collections",
        "mean_usd",
        "stddev_usd",
        *_QUARTILES,
        "max_usd",
    )


def _expand_grains(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", _GRAIN_STACK_EXPR)


def _compute_moments(sales: DataFrame) -> DataFrame:
    """Roll up statistics from the finest grain, combining within-group and between-group variance."""
    year_type_stats = sales.groupBy("year", "type").agg(
        F.count("*").alias("n"),
        F.avg("price_usd").alias("mean"),
        F.var_pop("price_usd").alias("variance"),
        F.max("price_usd").alias("high"),
    )
    group_window = Window.partitionBy(*_GROUP_KEYS)
    price_stats = (
        _expand_grains(year_type_stats)
        .withColumn(
            "mean_usd",
            F.sum(F.expr("n * mean")).over(group_window)
            / F.sum("n").over(group_window),
        )
        .groupBy(*_GROUP_KEYS, "mean_usd")
        .agg(
            F.expr("sum(n) AS n_trades"),
            F.expr(
                "sqrt(try_divide(sum(n * (variance + pow(mean - mean_usd, 2))), sum(n) - 1)) AS stddev_usd"
            ),
            F.expr("max(high) AS max_usd"),
        )
    )
    collection_counts = (
        sales.select("year", "type", "collection")
        .distinct()
        .selectExpr(_GRAIN_STACK_EXPR, "collection")
        .groupBy(*_GROUP_KEYS)
        .agg(F.count_distinct("collection").alias("n_collections"))
    )
    return join_on(price_stats, collection_counts, _GROUP_KEYS, match_nulls=True)


PRICE_SUMMARY_SQL = f"""
SELECT ['year_type', 'year', 'type', 'all'][grouping(trade_year, kind) + 1] AS grain, trade_year,
       kind AS token_type, count(*) AS n_trades, count(DISTINCT collection) AS n_collections,
       avg(price_usd) AS mean_usd, stddev_samp(price_usd) AS stddev_usd,
       list_sort(list(price_usd))[(count(*) + 3) // 4] AS p25_usd,
       list_sort(list(price_usd))[(count(*) + 1) // 2] AS p50_usd,
       list_sort(list(price_usd))[(3 * count(*) + 3) // 4] AS p75_usd, max(price_usd) AS max_usd
FROM (
    SELECT CAST(year({TRADE_DAY_SQL}) AS INT) AS trade_year, upper(token_type) AS kind, collection,
           price_usd
    FROM ({SALES_SQL})
)
GROUP BY CUBE (trade_year, kind) HAVING count(*) > 0
"""
