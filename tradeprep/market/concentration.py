"""Weekly collection rankings and volume concentration metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import Dataset
from tradeprep.functions.dates import lag_weeks
from tradeprep.market.panel import WEEKLY_PRICES_SQL, aggregate_weekly_volumes
from tradeprep.operators.ordering import with_positions
from tradeprep.operators.scratch import materialize
from tradeprep.operators.skew import skew_join

_TOP_N_COLLECTIONS = 10


def weekly_top_collections(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each week's top ten collections by USD volume, with their rank in the previous week.

    Spark applies the limit on ``place`` before the shuffle, so each task emits at most ten rows per week.
    """
    rank_window = Window.partitionBy("week_start").orderBy(
        F.desc("volume_usd"), "collection"
    )
    return (
        aggregate_weekly_volumes(Dataset(spark, data_dir, study).sales())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= _TOP_N_COLLECTIONS)
        .select("week_start", "place", "collection", "volume_usd", "n_trades")
        .withColumn("previous_place", lag_weeks("place", 1, "collection"))
    )


def weekly_concentration(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the weekly Herfindahl index, top-ten share and Gini coefficient of volume by collection.

    All three rise as volume concentrates in a few collections, which then dominate market-wide trends.
    """
    volumes = materialize(
        aggregate_weekly_volumes(Dataset(spark, data_dir, study).sales()).drop(
            "n_trades"
        )
    )
    weekly_totals = volumes.groupBy("week_start").agg(
        F.sum("volume_usd").alias("week_usd")
    )
    volumes = skew_join(volumes, weekly_totals, ["week_start"])
    volume = F.col("volume_usd")
    total_volume = F.sum("volume_usd")
    n_collections = F.count("*")
    # The Gini weight 2i - m - 1 for ascending rank i, rewritten in terms of the descending rank.
    gini_weight = F.expr("group_size + 1 - 2 * position")
    return (
        with_positions(volumes, ["week_start"], [F.desc("volume_usd"), "collection"])
        .groupBy("week_start")
        .agg(
            n_collections.alias("n_collections"),
            F.sum((volume / F.col("week_usd")) ** 2).alias("hhi"),
            (
                F.sum(F.when(F.col("position") <= _TOP_N_COLLECTIONS, volume))
                / total_volume
            ).alias("top10_share"),
            (F.sum(gini_weight * volume) / total_volume / n_collections).alias("gini"),
        )
    )


WEEKLY_TOP_COLLECTIONS_SQL = f"""
WITH leaders AS (
    SELECT week_start, CAST(row_number() OVER (
               PARTITION BY week_start ORDER BY volume_usd DESC, collection) AS INT) AS place,
           collection, volume_usd, n_trades
    FROM ({WEEKLY_PRICES_SQL}) QUALIFY place <= 10
)
SELECT a.*, b.place AS previous_place
FROM leaders a LEFT JOIN leaders b ON a.collection = b.collection AND b.week_start = a.week_start - 7
"""

WEEKLY_CONCENTRATION_SQL = f"""
WITH shares AS (
    SELECT week_start, volume_usd / sum(volume_usd) OVER week AS share, count(*) OVER week AS m,
           row_number() OVER (PARTITION BY week_start ORDER BY volume_usd) AS i
    FROM ({WEEKLY_PRICES_SQL}) WINDOW week AS (PARTITION BY week_start)
)
SELECT week_start, m AS n_collections, sum(share * share) AS hhi,
       sum(share) FILTER (i > m - 10) AS top10_share, sum((2 * i - m - 1) * share / m) AS gini
FROM shares GROUP BY week_start, m
"""
