"""Reports on where trades are duplicated or dropped between the source and the analysis table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import Dataset
from tradeprep.functions.dates import TRADE_DAY_SQL, in_period
from tradeprep.functions.labels import clean_label
from tradeprep.functions.numbers import is_number
from tradeprep.operators.scratch import materialize
from tradeprep.operators.skew import join_on, skew_join
from tradeprep.prepare.activity import evaluate_collection_filters, flagged_trades_sql
from tradeprep.prepare.outliers import within_limits


def trade_drop_reasons(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each USD trade excluded from the analysis table, with the first matching drop reason.

    Together with trades_filtered, these rows account for all of trades_usd.
    """
    price = F.col("price_usd")
    reason = (
        F.when(F.col("timestamp").isNull(), "no_timestamp")
        .when(~in_period("timestamp", study), "outside_period")
        .when(F.col("usd_eth_rate").isNull(), "no_rate")
        .when(~is_number("price_usd"), "no_price")
        .when(price > study.max_price_usd, "above_cap")
        .when(F.col("collection").isNull(), "no_collection")
        .when(price > F.col("cutoff_usd"), "above_cutoff")
        .when(~F.col("is_active"), "few_weeks")
    )
    return (
        _with_filter_results(Dataset(spark, data_dir, study))
        .select("trade_id", "collection", "price_usd", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def weekly_filter_funnel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return weekly row counts at each stage, from raw trades to the analysis table.

    Counts can only increase from ``n_trades`` to ``n_usd``, due to duplicate rates. ``n_priced``,
    ``n_prefilter`` and ``n_filtered`` show which step drops rows in each week.
    """
    dataset = Dataset(spark, data_dir, study)
    raw_counts = dataset.trades.groupBy("week_start").agg(
        F.count("*").alias("n_trades")
    )
    stage_counts = (
        _with_filter_results(dataset)
        .groupBy("week_start")
        .agg(
            F.count("*").alias("n_usd"),
            F.count_if(is_number("price_usd")).alias("n_priced"),
            F.count_if(within_limits(study)).alias("n_prefilter"),
            F.count_if(within_limits(study) & F.col("is_active")).alias("n_filtered"),
        )
    )
    return join_on(raw_counts, stage_counts, ["week_start"], match_nulls=True)


def collection_spelling_variants(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report addresses with multiple spellings, with each variant's trade count before and after filtering.

    The filters match collections exactly, so a rare variant of an active collection is treated as
    a separate collection and usually dropped. ``main_spelling`` is the variant with the most rows.
    """
    passes_filters = within_limits(study) & F.col("is_active")
    spelling_counts = materialize(
        _with_filter_results(Dataset(spark, data_dir, study))
        .groupBy(clean_label("collection").alias("address"), "collection")
        .agg(
            F.count("*").alias("n_usd"), F.count_if(passes_filters).alias("n_filtered")
        )
    )
    main_spelling = F.min_by("collection", F.struct(-F.col("n_usd"), "collection"))
    addresses_with_variants = (
        spelling_counts.groupBy("address")
        .agg(main_spelling.alias("main_spelling"), F.count("*").alias("n_spellings"))
        .filter("n_spellings > 1")
    )
    return skew_join(spelling_counts, addresses_with_variants, ["address"]).drop(
        "address"
    )


def _with_filter_results(dataset: Dataset) -> DataFrame:
    filter_results = evaluate_collection_filters(dataset.trades_usd, dataset.study)
    return skew_join(dataset.trades_usd, filter_results, ["collection"], "left")


DROP_REASONS_SQL = f"""
SELECT trade_id, collection, price_usd,
       CASE WHEN timestamp IS NULL THEN 'no_timestamp'
            WHEN {TRADE_DAY_SQL} NOT BETWEEN '2017-10-19' AND '2025-03-31' THEN 'outside_period'
            WHEN usd_eth_rate IS NULL THEN 'no_rate'
            WHEN price_usd IS NULL OR isnan(price_usd) THEN 'no_price'
            WHEN price_usd > 5000000 THEN 'above_cap'
            WHEN collection IS NULL THEN 'no_collection'
            WHEN NOT kept THEN 'above_cutoff' ELSE 'few_weeks' END AS reason
FROM ({flagged_trades_sql()}) WHERE NOT (kept AND is_active)
"""

WEEKLY_FUNNEL_SQL = f"""
SELECT week_start,
       (SELECT count(*) FROM trades WHERE trades.week_start IS NOT DISTINCT FROM judged.week_start)
           AS n_trades,
       count(*) AS n_usd, count(*) FILTER (NOT isnan(price_usd)) AS n_priced,
       count(*) FILTER (kept) AS n_prefilter, count(*) FILTER (kept AND is_active) AS n_filtered
FROM ({flagged_trades_sql()}) judged GROUP BY week_start
"""

COLLECTION_SPELLING_VARIANTS_SQL = f"""
SELECT collection, count(*) AS n_usd, count(*) FILTER (kept AND is_active) AS n_filtered,
       first(collection) OVER (address ORDER BY n_usd DESC, collection) AS main_spelling,
       count(*) OVER address AS n_spellings
FROM ({flagged_trades_sql()}) WHERE trim(collection, ' ') <> '' GROUP BY collection
WINDOW address AS (PARTITION BY lower(trim(collection, ' '))) QUALIFY n_spellings > 1
"""
