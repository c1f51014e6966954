"""Alerts for incoming trades that the outlier filter would remove."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.functions.numbers import is_number
from tradeprep.operators.scratch import materialize_with_size
from tradeprep.operators.skew import skew_join
from tradeprep.prepare.conversion import add_usd_values
from tradeprep.prepare.outliers import compute_collection_cutoffs
from tradeprep.sources.warehouse import Warehouse
from tradeprep.streaming.deliveries import (
    BATCH_ID_COLUMN,
    append_batch,
    create_if_absent,
    start_foreach_batch,
)

HISTORY_CUTOFFS = "history_cutoffs"
ALERTS = "outlier_alerts"
HISTORY_END = date(2022, 1, 1)

_SCHEMA = (
    "trade_id bigint, timestamp timestamp, collection string, price_usd double, "
    f"cutoff_usd double, reason string, {BATCH_ID_COLUMN} bigint"
)


def store_history_cutoffs(
    warehouse: Warehouse,
    trades_usd: DataFrame,
    study: Study = DEFAULT_STUDY,
    history_end: date = HISTORY_END,
) -> None:
    """Compute and store each collection's cutoff from trades delivered before ``history_end``."""
    history = trades_usd.filter(F.col("delivered_on") < history_end).filter(
        "collection IS NOT NULL"
    )
    cutoffs = compute_collection_cutoffs(history, study).select(
        "collection", "cutoff_usd"
    )
    warehouse.replace(
        HISTORY_CUTOFFS, cutoffs, {"history_end": history_end.isoformat()}
    )


def emit_outlier_alerts(
    trades: DataFrame,
    rates: DataFrame,
    warehouse: Warehouse,
    study: Study = DEFAULT_STUDY,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append trades above the global cap or their stored historical cutoff to outlier_alerts.

    Only trades delivered on or after the stored ``history_end`` are checked.
    """
    history_end = date.fromisoformat(
        warehouse.version(HISTORY_CUTOFFS).recipe["history_end"]
    )
    cutoffs = materialize_with_size(warehouse.read(HISTORY_CUTOFFS))
    trades_usd = (
        add_usd_values(trades.filter(F.col("delivered_on") >= history_end), rates)
        .filter(is_number("price_usd"))
        .select("trade_id", "timestamp", "collection", "price_usd")
    )
    reason = F.when(F.col("price_usd") > study.max_price_usd, "above_cap").when(
        F.col("price_usd") > F.col("cutoff_usd"), "above_cutoff"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        flagged = skew_join(batch, cutoffs, ["collection"], "left").withColumn(
            "reason", reason
        )
        append_batch(warehouse, ALERTS, flagged.filter("reason IS NOT NULL"), batch_id)

    create_if_absent(warehouse, ALERTS, _SCHEMA, BATCH_ID_COLUMN)
    return [
        start_foreach_batch(trades_usd, warehouse, ALERTS, process_batch, every=every)
    ]
