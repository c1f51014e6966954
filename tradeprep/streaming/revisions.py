"""Track the latest revision of each trade from a stream with duplicate and out-of-order revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeprep.corrections.revisions import newest_revisions
from tradeprep.sources.warehouse import Warehouse
from tradeprep.streaming.deliveries import (
    append_to_log,
    create_if_absent,
    start_foreach_batch,
)

REVISION_LOG = "revision_log"


def upsert_latest_revisions(
    revisions: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert each batch into revision_log, from which ``read_latest_revisions`` reads one row per trade.

    Only revisions newer than the trade's stored revision are appended, so replays are idempotent.
    Deletes are retained as tombstones, so an older upsert cannot restore a deleted trade.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        stored = warehouse.read(REVISION_LOG).selectExpr(
            "trade_id AS stored_trade", "revision_id AS stored_id"
        )
        is_stale = F.expr("trade_id = stored_trade AND revision_id <= stored_id")
        new_revisions = newest_revisions(batch_df).join(stored, is_stale, "left_anti")
        append_to_log(warehouse, REVISION_LOG, new_revisions, newest_revisions)

    create_if_absent(warehouse, REVISION_LOG, revisions.schema.toDDL())
    return [
        start_foreach_batch(
            revisions, warehouse, REVISION_LOG, upsert_batch, every=every
        )
    ]


def read_latest_revisions(warehouse: Warehouse) -> DataFrame:
    """Read the latest revision of each trade, skipping those superseded since the last compaction."""
    return newest_revisions(warehouse.read(REVISION_LOG))
