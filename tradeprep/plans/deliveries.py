"""Append new trade deliveries to existing tables and report the changes to the analysis table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.operators.scratch import materialize_with_size, temporary_scratch
from tradeprep.operators.skew import skew_join
from tradeprep.plans.layout import arrange
from tradeprep.plans.stages import TRADES_USD, build_outdated
from tradeprep.prepare.conversion import add_usd_values
from tradeprep.sources.schemas import require_schemas
from tradeprep.sources.warehouse import Lineage, Warehouse

ANALYSIS_CHANGES = "analysis_changes"

_DELIVERY_KEY = "delivery"


def append_delivery(
    warehouse: Warehouse,
    trades: DataFrame,
    study: Study = DEFAULT_STUDY,
    by_week: Sequence[str] = (),
) -> DataFrame:
    """Append a delivery to trades and trades_usd, and refresh both filtered tables.

    Only the delivered rows are converted and appended. The filters rerun over the full history, since
    new prices shift cutoffs and new weeks can make collections active. Deliveries are identified by
    content hash, so the load is idempotent: a rerun is a no-op or completes an interrupted run.

    Returns:
        The rows added to or removed from the analysis table, as stored in analysis_changes. Their
        ``outcome`` is 'added' for a delivered row, and 'entered' or 'left' for an existing one.
    """
    require_schemas({"trades": trades.schema})
    trades = trades.select(*warehouse.read("trades").columns)
    delivery_id = _compute_content_hash(trades)
    build_outdated(warehouse, study, by_week)
    with temporary_scratch(warehouse.spark):
        if delivery_id not in warehouse.version("trades").recipe.get("deliveries", {}):
            _append_trades(warehouse, trades, delivery_id, study)
            build_outdated(warehouse, study, by_week)
        reported = (
            version.recipe["deliveries"]
            if (version := warehouse.find(ANALYSIS_CHANGES))
            else {}
        )
        baseline = warehouse.version("trades").recipe["deliveries"][delivery_id]
        if reported.get(delivery_id) != baseline:
            changes = _compute_analysis_changes(warehouse, trades, baseline).withColumn(
                _DELIVERY_KEY, F.lit(delivery_id)
            )
            lineage = {"deliveries": reported | {delivery_id: baseline}}
            warehouse.replace_partitions(
                ANALYSIS_CHANGES, changes, _DELIVERY_KEY, lineage
            )
    return (
        warehouse.read(ANALYSIS_CHANGES)
        .filter(F.col(_DELIVERY_KEY) == delivery_id)
        .drop(_DELIVERY_KEY)
    )


def _compute_content_hash(trades: DataFrame) -> str:
    """Return a content hash that is independent of row order and file layout."""
    row_hash = F.xxhash64(*trades.columns, *map(F.isnull, trades.columns)).cast(
        "decimal(38)"
    )
    return trades.agg(
        F.concat_ws("_", F.lit("rows"), F.count("*"), F.sum(row_hash))
    ).first()[0]


def _append_trades(
    warehouse: Warehouse, trades: DataFrame, delivery_id: str, study: Study
) -> None:
    """Append the delivery, recording its ID and baseline versions for diffing in the base table's lineage."""

    def append(table: str, df: DataFrame, lineage: Lineage) -> None:
        warehouse.append(
            table, arrange(df, warehouse.version(table).partition_column), lineage
        )

    baseline = {
        table: warehouse.version(table).number
        for table in ("trades_usd", "trades_filtered")
    }
    lineage = warehouse.version("trades").recipe
    append(
        "trades",
        trades,
        lineage
        | {"deliveries": lineage.get("deliveries", {}) | {delivery_id: baseline}},
    )
    append(
        "trades_usd",
        add_usd_values(trades, warehouse.read("rates_base")),
        TRADES_USD.recipe(warehouse, study),
    )


def _compute_analysis_changes(
    warehouse: Warehouse, new_trades: DataFrame, baseline: dict[str, int]
) -> DataFrame:
    """Diff the analysis table against its baseline version using each collection's maximum price.

    The table holds exactly the trades up to that price, so the diff does not need to shuffle the trades.
    """

    def get_max_prices(version: int | None, alias: str) -> DataFrame:
        return (
            warehouse.read("trades_filtered", version)
            .groupBy("collection")
            .agg(F.max("price_usd").alias(alias))
        )

    cutoffs = get_max_prices(baseline["trades_filtered"], "_old").join(
        get_max_prices(None, "_new"), "collection", "full"
    )
    cutoffs = materialize_with_size(cutoffs)
    in_old, in_new = (
        F.coalesce(F.col("price_usd") <= F.col(name), F.lit(False))
        for name in ("_old", "_new")
    )
    old_trades = warehouse.read("trades_usd", baseline["trades_usd"])
    changed = skew_join(
        old_trades, cutoffs.rows.filter("_old IS DISTINCT FROM _new"), ["collection"]
    ).filter(in_old != in_new)
    added = skew_join(
        add_usd_values(new_trades, warehouse.read("rates_base")),
        cutoffs,
        ["collection"],
    ).filter(in_new)
    return (
        changed.withColumn("outcome", F.when(in_new, "entered").otherwise("left"))
        .unionByName(added.withColumn("outcome", F.lit("added")))
        .drop("_old", "_new")
    )
