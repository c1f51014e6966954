"""Command-line interface: one subcommand per job, plus ``report`` for read-only queries."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tradeprep.config import BuildConfig
from tradeprep.corrections import rates as rate_corrections
from tradeprep.corrections.revisions import merge_revisions
from tradeprep.operators.frames import create_local_dataframe
from tradeprep.operators.scratch import cleanup_scratch
from tradeprep.plans.deliveries import append_delivery
from tradeprep.plans.extension import extend_period
from tradeprep.plans.loads import DOWNLOADED_RATES, register_source, load_rate_downloads
from tradeprep.plans.rebuild import count_tables, rebuild
from tradeprep.plans.stages import STAGES, build_outdated, list_up_to_date_tables
from tradeprep.quality.quarantine import quarantine_invalid_trades
from tradeprep.quality.schemas import list_columns
from tradeprep.reports import REPORTS, SECTIONS
from tradeprep.session import build_session
from tradeprep.sources.release import read_trade_files
from tradeprep.sources.schemas import REVISION_SCHEMA, SchemaError
from tradeprep.sources.warehouse import MissingTableError, Warehouse
from tradeprep.streaming import activity, alerts, revisions, trades, volume
from tradeprep.streaming.deliveries import await_all, read_deliveries

_STAGES = {stage.table: stage for stage in STAGES}
_STREAMS = ("convert", "dedupe", "volume", "activity", "alerts", "revisions")
_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own Spark session, then clean up its scratch files."""
    options = parse_args(argv)
    if options.command == "reports":
        for section, reports in SECTIONS.items():
            print(
                section,
                *[
                    f"  {job.__name__:30}{_get_docstring_summary(job)}"
                    for job in reports
                ],
                sep="\n",
            )
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tradeprep").setLevel(logging.INFO)
    spark = build_session()
    try:
        run(spark, options)
    except (MissingTableError, SchemaError) as error:
        raise SystemExit(f"tradeprep: {error}") from error
    finally:
        cleanup_scratch(spark)
        spark.stop()


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command-line arguments."""
    parser = ArgumentParser(
        prog="tradeprep", description="Prepare token sales for analysis."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, action: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(action),
            description=_get_docstring_summary(action),
        )
        subparser.add_argument(
            "config", help="TOML file with locations, period and thresholds"
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("rebuild", _rebuild).add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that are finished and up to date",
    )
    add_command("stage", _stage).add_argument("table", choices=_STAGES)
    add_command("extend", _extend)
    add_command("append", _append).add_argument(
        "delivery", help="folder of newly delivered trade files"
    )
    add_command("revise", _revise).add_argument(
        "revisions", help="Parquet file or folder of revisions"
    )
    add_command("load-downloads", _load_downloads).add_argument(
        "folder", help="folder of rate CSV files"
    )
    add_command("reprice", _reprice)
    add_command("quarantine", _quarantine)
    adopt_parser = add_command("adopt", _adopt)
    adopt_parser.add_argument("table", help="such as trade_revisions or study_settings")
    adopt_parser.add_argument("path", help="Parquet file or folder")
    link_parser = add_command("link", _link)
    link_parser.add_argument("table", help="such as trades or trades_usd")
    link_parser.add_argument("catalog_name", help="such as sales_db.token_trades")
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "inbox", help="folder into which Parquet files are delivered"
    )
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every '10 minutes', say"
    )
    add_command("status", _status)
    add_command("schemas", _schemas)

    subparsers.add_parser("reports", help="List the reports and models.")
    report_parser = subparsers.add_parser("report", help="Run a report or model.")
    report_parser.add_argument("name", choices=REPORTS, metavar="NAME")
    report_parser.add_argument(
        "data_dir", help="a warehouse's location, or a folder of <table>.parquet"
    )
    report_parser.add_argument(
        "--config", help="TOML file whose [study] replaces the defaults"
    )
    report_parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    return parser.parse_args(argv)


def run(spark: SparkSession, options: Namespace) -> None:
    """Execute a parsed command and write or display its result."""
    config = BuildConfig.from_toml(options.config) if options.config else None
    if options.command == "report":
        report = REPORTS[options.name]
        takes_study = config and "study" in inspect.signature(report).parameters
        result = report(
            spark, options.data_dir, **({"study": config.study} if takes_study else {})
        )
        if options.output:
            result.write.parquet(options.output)
            return
    else:
        warehouse = Warehouse(spark, config.location, config.database)
        warehouse.register_all()
        result = options.action(warehouse, config, options)
    result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _rebuild(
    warehouse: Warehouse, config: BuildConfig, options: Namespace
) -> DataFrame:
    """Load the sources and build all derived tables."""
    return rebuild(warehouse.spark, config, options.resume)


def _stage(warehouse: Warehouse, config: BuildConfig, options: Namespace) -> DataFrame:
    """Build one derived table from its stored upstream tables."""
    _STAGES[options.table].run(warehouse, config.study, options.table in config.by_week)
    return _status(warehouse, config, options)


def _extend(
    warehouse: Warehouse, config: BuildConfig, _options: Namespace
) -> DataFrame:
    """Extend the built tables to the configured end date."""
    extend_period(warehouse, config.study, config.by_week)
    return count_tables(warehouse)


def _append(warehouse: Warehouse, config: BuildConfig, options: Namespace) -> DataFrame:
    """Append new trades to all tables and count the rows added to and removed from the analysis table."""
    delivery = read_trade_files(warehouse.spark, options.delivery)
    return (
        append_delivery(warehouse, delivery, config.study, config.by_week)
        .groupBy("outcome")
        .count()
    )


def _revise(warehouse: Warehouse, config: BuildConfig, options: Namespace) -> DataFrame:
    """Merge revisions into the trades and refresh the derived tables."""
    merge_revisions(warehouse, warehouse.spark.read.parquet(options.revisions))
    build_outdated(warehouse, config.study, config.by_week)
    return count_tables(warehouse)


def _load_downloads(
    warehouse: Warehouse, config: BuildConfig, options: Namespace
) -> DataFrame:
    """Load downloaded rate files and upsert them into the daily rates table."""
    downloads = load_rate_downloads(warehouse, options.folder)
    if not warehouse.find(rate_corrections.DAILY_RATES):
        rate_corrections.store_daily_rates(warehouse, warehouse.read("rates_base"))
    rate_corrections.merge_downloads(warehouse, downloads, config.study)
    return rate_corrections.describe_daily_rates(warehouse).groupBy("outcome").count()


def _reprice(
    warehouse: Warehouse, config: BuildConfig, _options: Namespace
) -> DataFrame:
    """Reprice the days whose rate changed in the loaded downloads and rebuild the filtered tables."""
    rate_corrections.reprice(warehouse, warehouse.read(DOWNLOADED_RATES), config.study)
    build_outdated(warehouse, config.study, config.by_week)
    return count_tables(warehouse)


def _quarantine(
    warehouse: Warehouse, _config: BuildConfig, _options: Namespace
) -> DataFrame:
    """Write valid and invalid trades separately."""
    return (
        quarantine_invalid_trades(warehouse, warehouse.read("trades"))
        .groupBy("faults")
        .count()
    )


def _adopt(warehouse: Warehouse, config: BuildConfig, options: Namespace) -> DataFrame:
    """Register existing Parquet data as a warehouse table without copying it."""
    warehouse.adopt(options.table, options.path)
    return _status(warehouse, config, options)


def _link(warehouse: Warehouse, config: BuildConfig, options: Namespace) -> DataFrame:
    """Register a catalog table or view as a stage input without copying it."""
    register_source(warehouse, options.table, options.catalog_name)
    return _status(warehouse, config, options)


def _stream(warehouse: Warehouse, config: BuildConfig, options: Namespace) -> DataFrame:
    """Ingest the files delivered since the streaming job last ran."""
    spark = warehouse.spark
    trigger_interval = options.every
    if options.job == "revisions":
        revision_stream = read_deliveries(spark, options.inbox, REVISION_SCHEMA)
        await_all(
            revisions.upsert_latest_revisions(
                revision_stream, warehouse, every=trigger_interval
            )
        )
    elif options.job == "dedupe":
        await_all(
            trades.deduplicate_trades(
                read_deliveries(spark, options.inbox), warehouse, trigger_interval
            )
        )
    else:
        inputs = (
            read_deliveries(spark, options.inbox),
            warehouse.read("rates_base"),
            warehouse,
        )
        if options.job == "convert":
            await_all(trades.convert_trades(*inputs, trigger_interval))
        elif options.job == "volume":
            await_all(
                volume.track_weekly_volume(*inputs, config.study, trigger_interval)
            )
        elif options.job == "activity":
            await_all(
                activity.emit_active_collections(
                    *inputs, config.study, trigger_interval
                )
            )
        else:
            if not warehouse.find(alerts.HISTORY_CUTOFFS):
                alerts.store_history_cutoffs(
                    warehouse, warehouse.read("trades_usd"), config.study
                )
            await_all(
                alerts.emit_outlier_alerts(*inputs, config.study, trigger_interval)
            )
    return _status(warehouse, config, options)


def _status(
    warehouse: Warehouse, config: BuildConfig, _options: Namespace
) -> DataFrame:
    """Show the stored tables, whether they are outdated and which of their folders are unused."""
    outdated = _STAGES.keys() - list_up_to_date_tables(warehouse, config.study)
    rows = [
        (
            name,
            warehouse.version(name).number,
            name in outdated,
            warehouse.unused_folders(name),
        )
        for name in warehouse.table_names()
    ]
    schema = (
        "table_name string, version int, outdated boolean, unused_folders array<string>"
    )
    return create_local_dataframe(warehouse.spark, rows, schema)


def _schemas(
    warehouse: Warehouse, _config: BuildConfig, _options: Namespace
) -> DataFrame:
    """List the columns of the stored tables."""
    return list_columns(warehouse, warehouse.table_names())


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
