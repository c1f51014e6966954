"""Emit collections as soon as their delivered trades reach the minimum number of active weeks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.operators.scratch import materialize
from tradeprep.prepare.conversion import add_usd_values
from tradeprep.sources.warehouse import Warehouse
from tradeprep.streaming.deliveries import (
    BATCH_ID_COLUMN,
    append_batch,
    append_to_log,
    create_if_absent,
    start_foreach_batch,
)

ACTIVE_COLLECTIONS = "active_collections_live"
PENDING_WEEKS = "active_collections_pending"

_SCHEMA = f"collection string, first_delivered_on date, activated_on date, {BATCH_ID_COLUMN} bigint"
_PENDING_SCHEMA = "collection string, week_start date, delivered_on date"


def emit_active_collections(
    trades: DataFrame,
    rates: DataFrame,
    warehouse: Warehouse,
    study: Study = DEFAULT_STUDY,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append each collection to active_collections_live once, in the micro-batch where it qualifies.

    Only the global price cap is applied, because per-collection cutoffs require the full history.
    The job's only state is the active_collections_pending table, which stores the first delivery date
    per week for collections that have not yet qualified. Each has fewer than ``min_active_weeks``
    rows, which are removed at the first compaction after it is emitted. Emitted rows are never
    updated, so batches must arrive in ``delivered_on`` order.
    """
    keys = ["collection", "week_start"]
    min_weeks = max(study.min_active_weeks, 1)

    def exclude_active(df: DataFrame) -> DataFrame:
        return df.join(warehouse.read(ACTIVE_COLLECTIONS), "collection", "left_anti")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        pending_weeks = warehouse.read(PENDING_WEEKS)
        batch_weeks = batch.groupBy(*keys).agg(
            F.min("delivered_on").alias("delivered_on")
        )
        new_weeks = materialize(
            exclude_active(batch_weeks).join(pending_weeks, keys, "left_anti")
        )
        activation_date = F.get(
            F.sort_array(F.collect_list("delivered_on")), min_weeks - 1
        )
        newly_active = (
            new_weeks.unionByName(
                pending_weeks.join(new_weeks, "collection", "left_semi")
            )
            .groupBy("collection")
            .agg(
                F.min("delivered_on").alias("first_delivered_on"),
                activation_date.alias("activated_on"),
            )
            .filter("activated_on IS NOT NULL")
        )
        append_batch(warehouse, ACTIVE_COLLECTIONS, newly_active, batch_id)
        append_to_log(
            warehouse, PENDING_WEEKS, exclude_active(new_weeks), exclude_active
        )

    eligible_trades = add_usd_values(trades, rates).filter(
        F.col("price_usd") <= study.max_price_usd
    )
    activity_events = eligible_trades.dropna(subset=keys).select(*keys, "delivered_on")
    create_if_absent(warehouse, ACTIVE_COLLECTIONS, _SCHEMA, BATCH_ID_COLUMN)
    create_if_absent(warehouse, PENDING_WEEKS, _PENDING_SCHEMA)
    return [
        start_foreach_batch(
            activity_events, warehouse, ACTIVE_COLLECTIONS, process_batch, every=every
        )
    ]
