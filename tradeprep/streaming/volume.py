"""Streaming aggregation of weekly USD volume per marketplace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.functions.dates import week_start_date, utc_date
from tradeprep.functions.labels import market_name
from tradeprep.prepare.conversion import add_usd_values
from tradeprep.sources.warehouse import Warehouse
from tradeprep.streaming.deliveries import (
    append_to_table,
    create_if_absent,
    start_foreach_batch,
)

WEEKLY_VOLUME = "weekly_volume_live"
LATE_TRADES = "trades_late"

# A trade is late if it is delivered more than this many days after the Monday of its trade week.
_ALLOWED_LATENESS_DAYS = 14


def track_weekly_volume(
    trades: DataFrame,
    rates: DataFrame,
    warehouse: Warehouse,
    study: Study = DEFAULT_STUDY,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Maintain weekly totals in weekly_volume_live and append late-arriving trades to trades_late.

    Lateness is computed from each row's own dates. A watermark would make it depend on batch
    boundaries and would silently drop late rows. The state holds one row per week and marketplace.
    """
    priced_trades = (
        add_usd_values(trades, rates)
        .filter((F.col("price_usd") > 0) & (F.col("price_usd") <= study.max_price_usd))
        .withColumn("trade_week", week_start_date(utc_date("timestamp")))
    )
    is_late = F.datediff("delivered_on", "trade_week") > _ALLOWED_LATENESS_DAYS
    totals = priced_trades.groupBy("trade_week", market_name()).agg(
        F.count_if(~is_late).alias("n_trades"),
        F.sum(F.when(is_late, 0.0).otherwise(F.col("price_usd"))).alias("volume_usd"),
        F.count_if(is_late).alias("n_late"),
    )

    def overwrite_totals(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.replace(WEEKLY_VOLUME, batch_df)

    create_if_absent(warehouse, WEEKLY_VOLUME, totals.schema.toDDL())
    return [
        append_to_table(priced_trades.filter(is_late), warehouse, LATE_TRADES, every),
        start_foreach_batch(
            totals, warehouse, WEEKLY_VOLUME, overwrite_totals, "complete", every
        ),
    ]
