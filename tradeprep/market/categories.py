"""Enrich and aggregate the analysis trades by collection category."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import SALES_SQL, Dataset
from tradeprep.market.returns import WEEKLY_RETURNS_SQL, compute_weekly_returns
from tradeprep.operators.ordering import with_positions
from tradeprep.operators.quantiles import aggregate_with_median
from tradeprep.operators.scratch import materialize
from tradeprep.operators.skew import skew_join
from tradeprep.prepare.activity import TRADES_FILTERED_SQL
from tradeprep.prepare.metadata import (
    COLLECTION_CATEGORIES_SQL,
    select_best_metadata,
    with_category,
)

_MIN_COMMON_WEEKS = 8


def trades_with_metadata(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return one row per analysis trade, with its collection's category, confidence and royalty.

    Uses the collection's highest-confidence metadata row. If there is none, ``has_metadata`` is false.
    """
    dataset = Dataset(spark, data_dir, study)
    trades = dataset.trades_filtered.select(
        "trade_id", "week_start", "collection", "price_usd"
    )
    metadata = select_best_metadata(dataset.collection_metadata).select(
        F.lit(True).alias("has_metadata"), "*"
    )
    return skew_join(trades, metadata, ["collection"], "left").fillna(
        {"has_metadata": False}
    )


def category_weekly_volume(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute trade and collection counts, volume, median price and volume share per category and week.

    Unlabeled collections are grouped under 'unknown', so each week's shares sum to one.
    """
    dataset = Dataset(spark, data_dir, study)
    sales = dataset.sales(reread=True)
    weekly_total = F.sum("volume_usd").over(Window.partitionBy("week_start"))
    weekly_stats = aggregate_with_median(
        with_category(sales, dataset.collection_metadata, reread=True),
        ["week_start", "category"],
        "price_usd",
        "median_usd",
        F.count("*").alias("n_trades"),
        F.sum("price_usd").alias("volume_usd"),
        distinct_counts={"n_collections": "collection"},
    )
    return weekly_stats.select(
        "week_start",
        "category",
        "n_trades",
        "n_collections",
        "volume_usd",
        "median_usd",
    ).withColumn("volume_share", F.col("volume_usd") / weekly_total)


def category_return_correlations(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the Pearson correlation of mean weekly returns for each pair of categories.

    Returns are aggregated to one row per category and week before the self-join.
    """
    dataset = Dataset(spark, data_dir, study)
    returns = (
        compute_weekly_returns(dataset.sales(reread=True))
        .select("collection", "week_start", "log_return")
        .dropna()
    )
    mean_returns = materialize(
        with_category(materialize(returns), dataset.collection_metadata)
        .groupBy("week_start", "category")
        .agg(F.avg("log_return").alias("mean_return"))
    )
    pairs = mean_returns.toDF("week_start", "category_a", "a").join(
        mean_returns.toDF("week_start", "category_b", "b"), "week_start"
    )
    both_have_variance = F.expr("min(a) < max(a) AND min(b) < max(b)")
    correlation = F.expr("try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))")
    return (
        pairs.filter("category_a < category_b")
        .groupBy("category_a", "category_b")
        .agg(
            F.count("*").alias("n_weeks"),
            F.when(both_have_variance, correlation).alias("correlation"),
        )
        .filter(F.col("n_weeks") >= _MIN_COMMON_WEEKS)
    )


def category_price_rank_test(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Run a Kruskal-Wallis test of whether USD prices differ between categories.

    H is computed as N - 1 times the between-category share of the rank variance, which needs no
    separate tie correction. Equal prices are pre-aggregated and ranked as one weighted row.
    """
    dataset = Dataset(spark, data_dir, study)
    sales = with_category(dataset.sales(reread=True), dataset.collection_metadata)
    price_counts = sales.groupBy("price_usd", "category").agg(F.count("*").alias("n"))
    ranked_prices = with_positions(
        price_counts, [], ["price_usd"], weight="n"
    ).selectExpr(
        "category",
        "n",
        "position - (n_tied - 1) / 2 AS rank",
        "(group_size + 1) / 2 AS middle",
    )
    category_stats = ranked_prices.groupBy("category", "middle").agg(
        F.expr("sum(n) AS n_trades"),
        F.expr("sum(n * rank) / sum(n) AS mean_rank"),
        F.expr("sum(n * pow(rank - middle, 2)) AS squares"),
    )

    def sum_over_categories(expression: str) -> Column:
        return F.sum(F.expr(expression)).over(Window.partitionBy("middle"))

    between_sum_squares = sum_over_categories("n_trades * pow(mean_rank - middle, 2)")
    h_statistic = (sum_over_categories("n_trades") - 1) * F.try_divide(
        between_sum_squares, sum_over_categories("squares")
    )
    return category_stats.select(
        "category",
        "n_trades",
        "mean_rank",
        F.when(sum_over_categories("1") > 1, h_statistic).alias("h_statistic"),
    )


TRADES_WITH_METADATA_SQL = f"""
WITH cleaned AS (
    SELECT collection, nullif(lower(trim(category, ' ')), '') AS category,
           nullif(confidence, 'NaN') AS confidence, nullif(royalty_percent, 'NaN') AS royalty_percent
    FROM collection_metadata
), best AS (
    SELECT * FROM cleaned QUALIFY row_number() OVER (
        PARTITION BY collection ORDER BY confidence DESC, category, royalty_percent) = 1
)
SELECT trade_id, week_start, t.collection, price_usd, best.collection IS NOT NULL AS has_metadata,
       category, confidence, royalty_percent
FROM ({TRADES_FILTERED_SQL}) t LEFT JOIN best ON t.collection = best.collection
"""

CATEGORIZED_SALES_SQL = f"""
SELECT *, coalesce(label, 'unknown') AS category
FROM ({SALES_SQL}) LEFT JOIN ({COLLECTION_CATEGORIES_SQL}) USING (collection)
"""

CATEGORY_WEEKLY_VOLUME_SQL = f"""
SELECT week_start, category, count(*) AS n_trades, count(DISTINCT collection) AS n_collections,
       sum(price_usd) AS volume_usd, quantile_disc(price_usd, 0.5) AS median_usd,
       volume_usd / sum(volume_usd) OVER (PARTITION BY week_start) AS volume_share
FROM ({CATEGORIZED_SALES_SQL}) GROUP BY week_start, category
"""

CATEGORY_RETURN_CORRELATIONS_SQL = f"""
WITH means AS (
    SELECT week_start, coalesce(label, 'unknown') AS category, avg(log_return) AS r
    FROM ({WEEKLY_RETURNS_SQL}) LEFT JOIN ({COLLECTION_CATEGORIES_SQL}) USING (collection)
    WHERE log_return IS NOT NULL GROUP BY 1, 2
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_weeks,
       if(count(DISTINCT a.r) > 1 AND count(DISTINCT b.r) > 1, corr(a.r, b.r), NULL) AS correlation
FROM means a JOIN means b ON a.week_start = b.week_start AND a.category < b.category
GROUP BY 1, 2 HAVING n_weeks >= 8
"""

CATEGORY_PRICE_RANK_TEST_SQL = f"""
WITH ranked AS (
    SELECT category, CAST(count(*) OVER (PARTITION BY price_usd) AS DOUBLE) AS ties,
           rank() OVER (ORDER BY price_usd) + (ties - 1) / 2 AS place,
           CAST(count(*) OVER () AS DOUBLE) AS total
    FROM ({CATEGORIZED_SALES_SQL})
), categories AS (
    SELECT category, total, count(*) AS n_trades, avg(place) AS mean_rank,
           sum(ties * ties - 1) AS tied, max(ties) < total AS varies
    FROM ranked GROUP BY category, total
)
SELECT category, n_trades, mean_rank,
       CASE WHEN varies AND count(*) OVER () > 1 THEN
           12 / (total * (total + 1)) * sum(n_trades * (mean_rank - (total + 1) / 2) ** 2) OVER ()
           / (1 - sum(tied) OVER () / (total ** 3 - total)) END AS h_statistic
FROM categories
"""
