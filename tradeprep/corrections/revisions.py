"""Apply updates, inserts and deletes from a later release of the trades."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import Dataset
from tradeprep.functions.numbers import is_number
from tradeprep.operators.scratch import materialize
from tradeprep.operators.skew import skew_join
from tradeprep.plans.layout import arrange
from tradeprep.prepare.activity import flagged_trades_sql
from tradeprep.prepare.conversion import add_usd_values, trades_usd_sql
from tradeprep.prepare.outliers import compute_collection_cutoffs, within_limits
from tradeprep.sources.warehouse import Warehouse

APPLIED_REVISIONS = "trade_revisions_applied"
REJECTED_REVISIONS = "trade_revisions_rejected"


def is_valid_change_type() -> Column:
    """Check whether ``change_type`` is exactly ``upsert`` or ``delete``; never null."""
    return F.coalesce(F.col("change_type").isin("upsert", "delete"), F.lit(False))


def newest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each trade's valid revision with the highest ``revision_id``, ignoring delivery order."""
    latest = F.max_by(F.struct(*revisions.columns), "revision_id").alias("newest")
    return (
        revisions.filter(is_valid_change_type())
        .groupBy("trade_id")
        .agg(latest)
        .select("newest.*")
    )


def merge_revisions(warehouse: Warehouse, revisions: DataFrame) -> None:
    """Merge revisions into the stored trades, adding invalid change types to trade_revisions_rejected.

    Each trade's latest revision, including deletes, is recorded in trade_revisions_applied, making
    the merge idempotent and order-independent. The trades table is replaced atomically and keeps its
    source fingerprint, so a resumed rebuild preserves the corrections; a full reload discards them.
    """
    version = warehouse.version("trades")

    def union_with_history(table: str) -> DataFrame:
        return (
            revisions.unionByName(warehouse.read(table))
            if version.recipe.get("revised")
            else revisions
        )

    warehouse.replace(
        REJECTED_REVISIONS,
        union_with_history(REJECTED_REVISIONS)
        .filter(~is_valid_change_type())
        .distinct(),
    )
    latest_revisions = warehouse.store(
        APPLIED_REVISIONS, newest_revisions(union_with_history(APPLIED_REVISIONS))
    )
    unrevised = skew_join(
        warehouse.read("trades"),
        latest_revisions.select("trade_id"),
        ["trade_id"],
        "left_anti",
    )
    merged = arrange(
        unrevised.unionByName(_get_upserts(latest_revisions), allowMissingColumns=True),
        version.partition_column,
    )
    warehouse.replace(
        "trades", merged, version.recipe | {"revised": True}, version.partition_column
    )


def apply_trade_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a data directory's revisions into a scratch copy of its trades and return the result."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace("trades", dataset.trades)
    merge_revisions(warehouse, dataset.table("trade_revisions"))
    return warehouse.read("trades")


def revision_impact(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report the collections that revisions would add, remove or change in the analysis table.

    Run this before merging a release. Returns one row per collection whose analysis table row count
    or price cutoff would change, with the before and after values of both.
    """
    dataset = Dataset(spark, data_dir, study)
    prices = _get_prices_before_and_after(
        dataset.trades, dataset.table("trade_revisions"), dataset.rates_base
    )
    keys = ["collection", "side"]
    cutoffs = compute_collection_cutoffs(prices, study, keys).select(
        *keys, "cutoff_usd"
    )
    is_within_limits = within_limits(study)
    is_active = (
        F.count_distinct(F.when(is_within_limits, F.col("week_start")))
        >= study.min_active_weeks
    )
    counts_by_side = (
        skew_join(prices, cutoffs, keys)
        .groupBy(*keys, "cutoff_usd")
        .agg(
            F.when(is_active, F.count_if(is_within_limits)).otherwise(0).alias("n_rows")
        )
    )

    def get_side_value(side: str, column: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(column)))

    outcome = (
        F.when(F.col("rows_before") == 0, "entered")
        .when(F.col("rows_after") == 0, "left")
        .otherwise("changed")
    )
    return (
        counts_by_side.groupBy("collection")
        .agg(
            F.zeroifnull(get_side_value("before", "n_rows")).alias("rows_before"),
            F.zeroifnull(get_side_value("after", "n_rows")).alias("rows_after"),
            get_side_value("before", "cutoff_usd").alias("cutoff_before"),
            get_side_value("after", "cutoff_usd").alias("cutoff_after"),
        )
        .filter("rows_before + rows_after > 0")
        .filter(
            "rows_before <> rows_after OR cutoff_before IS DISTINCT FROM cutoff_after"
        )
        .withColumn("outcome", outcome)
    )


def _get_upserts(latest_revisions: DataFrame) -> DataFrame:
    return latest_revisions.filter("change_type = 'upsert'").drop(
        "revision_id", "change_type"
    )


def _get_prices_before_and_after(
    trades: DataFrame, revisions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return USD prices tagged by ``side`` (before or after), converting unrevised trades only once."""
    latest_revisions = materialize(newest_revisions(revisions))
    columns = ["collection", "week_start", "timestamp", "price_eth", "fee_eth"]
    existing = skew_join(
        trades, latest_revisions.select("trade_id", "revision_id"), ["trade_id"], "left"
    ).selectExpr(
        *columns,
        "IF(revision_id IS NULL, array('before', 'after'), array('before')) AS sides",
    )
    upserts = _get_upserts(latest_revisions).selectExpr(
        *columns, "array('after') AS sides"
    )
    trades_usd = add_usd_values(existing.unionByName(upserts), rates).filter(
        F.col("collection").isNotNull() & is_number("price_usd")
    )
    prices = materialize(
        trades_usd.select("collection", "week_start", "price_usd", "sides")
    )
    return prices.withColumn("side", F.explode("sides")).drop("sides")


NEWEST_REVISIONS_SQL = """
SELECT * FROM trade_revisions WHERE change_type IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY revision_id DESC) = 1
"""

REVISED_TRADES_SQL = f"""
WITH newest AS ({NEWEST_REVISIONS_SQL})
SELECT * FROM trades WHERE trade_id NOT IN (SELECT trade_id FROM newest)
UNION ALL
SELECT * EXCLUDE (revision_id, change_type) FROM newest WHERE change_type = 'upsert'
"""

REVISION_IMPACT_SQL = f"""
WITH old AS (
    SELECT collection, count(*) FILTER (kept AND is_active) AS n, max(cutoff_usd) AS cutoff
    FROM ({flagged_trades_sql()}) WHERE collection IS NOT NULL GROUP BY 1
), new AS (
    SELECT collection, count(*) FILTER (kept AND is_active) AS n, max(cutoff_usd) AS cutoff
    FROM ({flagged_trades_sql(trades_usd_sql(f"({REVISED_TRADES_SQL})"))})
    WHERE collection IS NOT NULL GROUP BY 1
)
SELECT collection, coalesce(old.n, 0) AS rows_before, coalesce(new.n, 0) AS rows_after,
       old.cutoff AS cutoff_before, new.cutoff AS cutoff_after,
       CASE WHEN rows_before = 0 THEN 'entered' WHEN rows_after = 0 THEN 'left' ELSE 'changed' END
           AS outcome
FROM old FULL JOIN new USING (collection)
WHERE rows_before + rows_after > 0
  AND (rows_before <> rows_after OR cutoff_before IS DISTINCT FROM cutoff_after)
"""
