"""Run the full pipeline from one configuration: load, validate, build derived tables and count rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import BuildConfig
from tradeprep.operators.frames import union_all
from tradeprep.plans.layout import SALE_MONTH_COLUMN
from tradeprep.plans.loads import register_source, load_daily_rates, load_source
from tradeprep.plans.stages import RATE_CORRECTIONS, STAGES, build_outdated
from tradeprep.sources.schemas import require_schemas
from tradeprep.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SOURCE_TABLES = ("trades", "collection_metadata", "rates_raw")
ALL_TABLES = SOURCE_TABLES + tuple(stage.table for stage in STAGES)


def rebuild(
    spark: SparkSession,
    config: BuildConfig,
    resume: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load or register the sources, build the four derived tables in order and return all row counts.

    Args:
        spark: The Spark session.
        config: Locations, study period and thresholds.
        resume: Skip tables already built from the current sources and parameters. An interrupted
            run then continues where it stopped, and a threshold change rebuilds only the
            dependent tables. Otherwise all tables are overwritten, which
            also discards revisions, repricing and appended deliveries.
        warehouse: Overrides the warehouse specified in the configuration.

    Returns:
        ``table_name``, its row count ``n`` and ``built_in_run``, the run that built it.
    """
    warehouse = warehouse or Warehouse(spark, config.location, config.database)
    existing_versions = filter(None, map(warehouse.find, ALL_TABLES))
    warehouse.run = 1 + max(
        (version.run or 0 for version in existing_versions), default=0
    )

    _load_sources(warehouse, config, resume)
    if not resume and warehouse.find(RATE_CORRECTIONS):
        warehouse.replace(RATE_CORRECTIONS, warehouse.read(RATE_CORRECTIONS).limit(0))

    schemas = {
        table: warehouse.read(table).schema
        for table in filter(warehouse.find, SOURCE_TABLES)
    }
    for table, schema in schemas.items():
        log.info("schema of %s: %s", table, schema.simpleString())
    require_schemas(schemas)

    build_outdated(warehouse, config.study, config.by_week)
    return count_tables(warehouse)


def count_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each existing source and derived table, and the run that built it."""
    return union_all(
        warehouse.read(table).select(
            F.lit(table).alias("table_name"),
            F.count("*").alias("n"),
            F.lit(warehouse.version(table).run).cast("int").alias("built_in_run"),
        )
        for table in filter(warehouse.find, ALL_TABLES)
    )


def _load_sources(
    warehouse: Warehouse, config: BuildConfig, only_if_changed: bool
) -> None:
    if config.trades_table:
        register_source(warehouse, "trades", config.trades_table)
    else:
        partition_column = SALE_MONTH_COLUMN if config.trades_by_month else None
        load_source(
            warehouse, "trades", config.trades_folder, only_if_changed, partition_column
        )
    if config.metadata_file:
        load_source(
            warehouse, "collection_metadata", config.metadata_file, only_if_changed
        )
    if config.rates_table:
        register_source(warehouse, "rates_raw", config.rates_table)
    elif config.rate_downloads:
        load_daily_rates(
            warehouse, config.rate_downloads, config.line_separator, only_if_changed
        )
    else:
        load_source(warehouse, "rates_raw", config.rates_csv, only_if_changed)
