"""Streaming jobs that convert incoming trades to USD or deduplicate them."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeprep.prepare.conversion import add_usd_values
from tradeprep.sources.warehouse import Warehouse
from tradeprep.streaming.deliveries import append_to_table, state_on_disk

CONVERTED_TRADES = "trades_usd_live"
DISTINCT_TRADES = "trades_distinct"


def convert_trades(
    trades: DataFrame, rates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Append each arriving trade to trades_usd_live with its dollar amounts; none is too late."""
    return [
        append_to_table(
            add_usd_values(trades, rates), warehouse, CONVERTED_TRADES, every
        )
    ]


def deduplicate_trades(
    trades: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Deduplicate trades on all columns except ``delivered_on`` and append them to trades_distinct.

    Duplicates can arrive years later, so the state cannot be expired with a watermark. It stores a
    32-byte digest per distinct row instead of the full row, and is kept on disk.
    """
    payload = trades.drop("delivered_on")
    hashed = payload.withColumn("digest", _row_hash(payload))
    deduplicated = hashed.mapInArrow(
        _deduplicate_within_batches, hashed.schema
    ).dropDuplicates(["digest"])
    with state_on_disk(trades.sparkSession):
        return [
            append_to_table(
                deduplicated.drop("digest"), warehouse, DISTINCT_TRADES, every
            )
        ]


def _row_hash(df: DataFrame) -> Column:
    """Return a SHA-256 row hash that is independent of the time zone and treats 0.0 and -0.0 as equal."""
    normalizers = {"timestamp": F.unix_micros, "double": lambda name: F.col(name) + 0.0}
    values = [
        normalizers.get(dtype, F.col)(name).alias(name) for name, dtype in df.dtypes
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop duplicates within each Arrow batch to reduce skew. Spark's streaming deduplication
    shuffles every row, so all copies of a heavily duplicated row would otherwise go to one task.
    """
    for batch in batches:
        yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))
