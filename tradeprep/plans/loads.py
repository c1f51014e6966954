"""Load release files and register catalog tables as warehouse sources.

Every load overwrites the target table.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.functions.dates import epoch_day
from tradeprep.functions.numbers import is_positive_finite
from tradeprep.operators.scratch import materialize_with_metrics
from tradeprep.plans.layout import arrange
from tradeprep.sources.rate_downloads import (
    LINE_STATUSES,
    read_download_lines,
    classify_file_lines,
    parse_valid_lines,
)
from tradeprep.sources.release import (
    compute_fingerprint,
    read_metadata_file,
    read_rates_csv,
    read_trade_files,
    table_path,
)
from tradeprep.sources.schemas import EXPECTED_TYPES, TRADE_COLUMNS, require_schemas
from tradeprep.sources.warehouse import Lineage, Warehouse

log = logging.getLogger(__name__)

DOWNLOADED_RATES = "rates_downloaded"

_READERS = {
    "trades": read_trade_files,
    "collection_metadata": read_metadata_file,
    "rates_raw": read_rates_csv,
}
_PREVIEW_ROWS = 5


def load_source(
    warehouse: Warehouse,
    table: str,
    path: str,
    only_if_changed: bool = False,
    partition_column: str | None = None,
) -> None:
    """Load a source into its table as is. If schema validation fails, the existing table is kept.

    Args:
        warehouse: The target warehouse.
        table: trades (a directory of Parquet files), collection_metadata (a Parquet file) or
            rates_raw (a CSV file).
        path: The source path.
        only_if_changed: Skip the load if the table was already loaded from the same files.
        partition_column: For trades, ``SALE_MONTH_COLUMN`` partitions the table by sale month.
    """
    lineage = _build_source_lineage(warehouse, path)
    if only_if_changed and _is_loaded(warehouse, table, lineage):
        return
    source_df = _READERS[table](warehouse.spark, path)
    require_schemas({table: source_df.schema})
    warehouse.replace(
        table, arrange(source_df, partition_column), lineage, partition_column
    )
    log.info("loaded %s from %s", table, path)
    if table == "rates_raw":
        _log_preview(warehouse, table)


def register_source(warehouse: Warehouse, table: str, catalog_name: str) -> None:
    """Register a catalog table or view as a warehouse table without copying its data.

    This invalidates all downstream tables, because changes to the source cannot be detected.
    Catalog tables list partition columns last, so the documented trade column order is restored.
    """
    warehouse.spark.catalog.refreshTable(catalog_name)
    schema = warehouse.spark.table(catalog_name).schema
    require_schemas({table: schema} if table in EXPECTED_TYPES else {})
    trade_cols = [
        name
        for name in TRADE_COLUMNS
        if name in schema.names and table.startswith("trades")
    ]
    warehouse.link(table, catalog_name, list(dict.fromkeys(trade_cols + schema.names)))


def load_rate_downloads(
    warehouse: Warehouse,
    folder: str,
    table: str = DOWNLOADED_RATES,
    line_separator: str | None = None,
) -> DataFrame:
    """Load downloaded rate files into a typed raw table, and return it.

    Malformed lines are quarantined with their file name in ``<table>_rejected``.
    """
    raw_lines = read_download_lines(warehouse.spark, folder, line_separator)
    classified_lines, status_counts = materialize_with_metrics(
        classify_file_lines(raw_lines),
        **{status: F.count_if(F.col("status") == status) for status in LINE_STATUSES},
    )
    log.info("lines in %s: %s", folder, status_counts)
    if sum(status_counts.values()) != (n_lines := raw_lines.count()):
        raise OSError(
            f"{folder} has {n_lines} lines, but those judged are {status_counts}; is it being written?"
        )
    warehouse.replace(
        f"{table}_rejected",
        classified_lines.filter("status = 'rejected'").drop("status"),
    )
    warehouse.replace(table, parse_valid_lines(classified_lines))
    _log_preview(warehouse, table)
    return warehouse.read(table)


def load_daily_rates(
    warehouse: Warehouse,
    folder: str,
    line_separator: str | None = None,
    only_if_changed: bool = False,
) -> None:
    """Load downloaded rate files and deduplicate them into rates_raw, one positive, finite rate per day.

    This prevents overlapping downloads from duplicating trades. For each day, the greatest file name
    takes precedence, then the latest quote time, then the highest rate.
    """
    lineage = _build_source_lineage(warehouse, folder)
    if only_if_changed and _is_loaded(warehouse, "rates_raw", lineage):
        return
    daily_rates = (
        load_rate_downloads(warehouse, folder, line_separator=line_separator)
        .filter(F.col("unix_time").isNotNull() & is_positive_finite("value"))
        .groupBy(epoch_day(F.col("unix_time")))
        .agg(
            F.max(F.struct("file_name", "unix_time", "value", "date_utc")).alias(
                "quote"
            )
        )
    )
    warehouse.replace(
        "rates_raw",
        daily_rates.select("quote.*").select(*EXPECTED_TYPES["rates_raw"]),
        lineage,
    )


def create_warehouse_from_dir(
    spark: SparkSession, data_dir: str, *tables: str, into: Warehouse | None = None
) -> Warehouse:
    """Return a warehouse (scratch by default) with the given ``data_dir`` tables registered in place."""
    warehouse = into or Warehouse.scratch(spark)
    for table in tables:
        warehouse.adopt(table, table_path(data_dir, table))
    return warehouse


def _build_source_lineage(warehouse: Warehouse, path: str) -> Lineage:
    return {"source": path, "fingerprint": compute_fingerprint(warehouse.spark, path)}


def _is_loaded(warehouse: Warehouse, table: str, lineage: Lineage) -> bool:
    """Check whether the table matches ``lineage``, ignoring entries added by revisions and deliveries."""
    version = warehouse.find(table)
    return version is not None and all(
        version.recipe.get(key) == value for key, value in lineage.items()
    )


def _log_preview(warehouse: Warehouse, table: str) -> None:
    """Log the first rows to help verify that CSV fields were parsed into the right columns."""
    for row in warehouse.read(table).head(_PREVIEW_ROWS):
        log.info("%s: %s", table, row.asDict())
