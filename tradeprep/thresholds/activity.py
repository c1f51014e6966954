"""Collection activity reports for evaluating what the active-weeks rule retains and excludes.

Trades are first reduced to distinct weeks or months, so the date range bounds every window partition.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import Dataset
from tradeprep.functions.dates import (
    TRADE_DAY_SQL,
    week_start_date,
    utc_month,
    weekly_window,
    weeks_between,
)
from tradeprep.prepare.activity import count_active_weeks
from tradeprep.prepare.outliers import TRADES_PREFILTER_SQL


def collection_active_weeks(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count each collection's distinct weeks after outlier removal and flag whether it meets the minimum.

    ``is_active`` is true for exactly the collections in the analysis table.
    """
    return count_active_weeks(Dataset(spark, data_dir, study).trades_prefilter, study)


def collection_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collection's first and last week, streaks of active weeks and longest inactivity gap.

    Covers all raw trades and distinguishes consistently active collections from those that reach
    eight weeks only through sporadic activity. Streaks and gaps are measured in weeks.
    """
    active_weeks = (
        Dataset(spark, data_dir)
        .trades.select("collection", week_start_date("week_start").alias("week_start"))
        .dropna()
        .distinct()
    )
    window = weekly_window("collection")
    gap_weeks = weeks_between("week_start", F.lag("week_start").over(window)) - 1
    is_streak_start = ~F.col("pause").eqNullSafe(0)
    streak_start = F.max(F.when(is_streak_start, F.col("week_start"))).over(window)
    return (
        active_weeks.withColumn("pause", gap_weeks)
        .withColumn("streak", weeks_between("week_start", streak_start) + 1)
        .groupBy("collection")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.count("*").alias("active_weeks"),
            F.count_if(is_streak_start).alias("n_streaks"),
            F.max("streak").alias("longest_streak"),
            F.zeroifnull(F.max("pause")).alias("longest_pause"),
        )
    )


def cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active collections in each launch-month cohort by months since launch.

    ``active_share`` falls with ``age_months`` as collections become inactive, which shows the
    survivorship bias of a table limited to long-lived collections.
    """
    active_months = (
        Dataset(spark, data_dir)
        .trades.select("collection", utc_month("timestamp").alias("month"))
        .dropna()
        .distinct()
    )
    age_months = F.expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    # Every collection in a cohort is active at age 0, so the maximum count is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("collection"))
        )
        .groupBy("cohort_month", age_months.alias("age_months"))
        .agg(F.count("*").alias("n_active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("active_share", F.expr("n_active / cohort_size"))
    )


COLLECTION_ACTIVE_WEEKS_SQL = f"""
SELECT collection, count(*) AS n_rows, count(DISTINCT week_start) AS active_weeks,
       collection IS NOT NULL AND active_weeks >= 8 AS is_active
FROM ({TRADES_PREFILTER_SQL}) GROUP BY collection
"""

COLLECTION_LIFECYCLES_SQL = """
WITH weeks AS (
    SELECT DISTINCT collection, CAST(date_trunc('week', week_start) AS DATE) AS week FROM trades
    WHERE collection IS NOT NULL AND week_start IS NOT NULL
), numbered AS (
    SELECT *, week - 7 * CAST(rank() OVER (PARTITION BY collection ORDER BY week) AS INT) AS streak
    FROM weeks
), streaks AS (
    SELECT collection, min(week) AS opens, max(week) AS closes, count(*) AS n,
           (opens - lag(closes) OVER (PARTITION BY collection ORDER BY opens)) // 7 - 1 AS pause
    FROM numbered GROUP BY collection, streak
)
SELECT collection, min(opens) AS first_week, max(closes) AS last_week,
       CAST(sum(n) AS BIGINT) AS active_weeks, count(*) AS n_streaks, max(n) AS longest_streak,
       coalesce(max(pause), 0) AS longest_pause
FROM streaks GROUP BY collection
"""

COHORT_SURVIVAL_SQL = f"""
WITH months AS (
    SELECT DISTINCT collection, CAST(date_trunc('month', {TRADE_DAY_SQL}) AS DATE) AS active_month
    FROM trades WHERE collection IS NOT NULL AND timestamp IS NOT NULL
), cohorts AS (
    SELECT collection, min(active_month) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM months GROUP BY collection
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, active_month) AS INT) AS age_months,
       count(*) AS n_active, cohort_size, n_active / cohort_size AS active_share
FROM months JOIN cohorts USING (collection) GROUP BY cohort_month, age_months, cohort_size
"""
