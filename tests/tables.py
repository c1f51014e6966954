"""Helpers for building small test tables row by row. All values are synthetic."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Record = dict[str, Any]

_TRADE_FIELDS = {
    "trade_id": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "week_start": pa.date32(),
    "market": pa.string(),
    "token_type": pa.string(),
    "collection": pa.string(),
    "token_id": pa.string(),
    "seller_id": pa.int64(),
    "buyer_id": pa.int64(),
    "price_eth": pa.float64(),
    "fee_eth": pa.float64(),
    "delivered_on": pa.date32(),
}
FIELDS = {
    "trades": _TRADE_FIELDS,
    "trade_revisions": {"revision_id": pa.int64(), "change_type": pa.string()}
    | _TRADE_FIELDS,
    "collection_metadata": {
        "collection": pa.string(),
        "name": pa.string(),
        "description": pa.string(),
        "category": pa.string(),
        "confidence": pa.float64(),
        "is_erc721": pa.bool_(),
        "is_erc1155": pa.bool_(),
        "is_erc2981": pa.bool_(),
        "royalty_percent": pa.float64(),
    },
    "rates_raw": {
        "date_utc": pa.string(),
        "unix_time": pa.int64(),
        "value": pa.float64(),
    },
    "rate_csv_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line": pa.string(),
    },
    "study_settings": {
        "setting_id": pa.int64(),
        "title": pa.string(),
        "start_date": pa.date32(),
        "end_date": pa.date32(),
        "max_price_usd": pa.float64(),
        "min_active_weeks": pa.int32(),
        "quantile_resolution": pa.int32(),
        "quantile_offset": pa.int32(),
    },
}


def parse_utc(timestamp: str | datetime) -> datetime:
    """Parse an ISO timestamp as UTC. Datetime inputs are returned unchanged."""
    return (
        timestamp
        if isinstance(timestamp, datetime)
        else datetime.fromisoformat(timestamp).replace(tzinfo=UTC)
    )


def week(number: int) -> date:
    """Return the date ``number`` weeks after the first Monday of 2021."""
    return date(2021, 1, 4) + timedelta(weeks=number)


def make_trade(
    trade_id: int = 1, sold: str | datetime = "2021-01-04 12:00", **overrides: Any
) -> Record:
    """Build a valid trade delivered the day after its sale, then apply any column overrides."""
    sale_date = parse_utc(sold).date()
    return {
        "trade_id": trade_id,
        "timestamp": parse_utc(sold),
        "week_start": sale_date - timedelta(days=sale_date.weekday()),
        "market": "north",
        "token_type": "ERC721",
        "collection": "A",
        "token_id": "1",
        "seller_id": 1,
        "buyer_id": 2,
        "price_eth": 1.0,
        "fee_eth": 0.1,
        "delivered_on": sale_date + timedelta(days=1),
    } | overrides


def make_rate(quoted_at: str | datetime, value: float | None) -> Record:
    """Build a rates_raw record."""
    return {
        "date_utc": "unread",
        "unix_time": int(parse_utc(quoted_at).timestamp()),
        "value": value,
    }


def make_arrow_table(table_name: str, rows: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), pa.schema(FIELDS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Record]) -> DataFrame:
    """Build a DataFrame with the named table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: Iterable[Record]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in FIELDS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def collect_records(df: DataFrame) -> list[Record]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[Any]:
    """Collect the given columns in ascending order, as scalars for one column or tuples for several."""
    rows = [
        tuple(row.values())
        for row in collect_records(df.select(*columns).orderBy(*columns))
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows
