"""Tests for warehouse rebuilds, resumes, period extensions and corrections, including the CLI."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_physical_plan
from tests.tables import (
    make_arrow_table,
    parse_utc,
    make_df,
    make_rate,
    make_trade,
    values,
    week,
)
from tradeprep import BuildConfig, Warehouse, cli
from tradeprep.corrections import rates as corrections
from tradeprep.corrections.revisions import merge_revisions
from tradeprep.operators.frames import create_local_dataframe
from tradeprep.plans.deliveries import append_delivery
from tradeprep.plans.extension import extend_period
from tradeprep.plans.layout import arrange
from tradeprep.plans.loads import register_source
from tradeprep.plans.rebuild import ALL_TABLES, rebuild
from tradeprep.plans.stages import (
    RATES_BASE,
    STAGES,
    TRADES_PREFILTER,
    TRADES_USD,
    build_outdated,
    list_up_to_date_tables,
)
from tradeprep.quality.quarantine import VALID_TRADES, quarantine_invalid_trades
from tradeprep.reports import REPORTS
from tradeprep.sources.schemas import SchemaError

DAYS = [parse_utc("2021-01-04") + timedelta(days=day) for day in range(0, 84, 2)]
TRADES = [
    make_trade(i, day, collection="AB"[i % 2], price_eth=1.0 + i)
    for i, day in enumerate(DAYS)
] + [
    make_trade(100, DAYS[-1], week_start=None),
    make_trade(101, DAYS[-1], week_start=week(0)),
]
CONFIG = """
trades_folder = "{root}/trades"
metadata_file = "{root}/metadata.parquet"
rates_csv = "{root}/rates.csv"
location = "{root}/warehouse"
database = "{root.name}"
trades_by_month = true
by_week = ["trades_usd", "trades_filtered"]

[study]
end_date = 2021-03-15
min_active_weeks = 3
quantile_resolution = 10
quantile_offset = 9
"""


@pytest.fixture
def config(tmp_path) -> BuildConfig:
    (tmp_path / "trades").mkdir()
    pq.write_table(
        make_arrow_table("trades", TRADES), tmp_path / "trades" / "all.parquet"
    )
    pq.write_table(
        make_arrow_table("collection_metadata", [{"collection": "A"}]),
        tmp_path / "metadata.parquet",
    )
    lines = [
        "Date(UTC),UnixTimeStamp,Value",
        *[f"x,{day.timestamp():.0f},100" for day in DAYS + DAYS[:1]],
    ]
    (tmp_path / "rates.csv").write_text("\n".join(lines))
    (tmp_path / "build.toml").write_text(CONFIG.format(root=tmp_path))
    return BuildConfig.from_toml(str(tmp_path / "build.toml"))


@pytest.fixture
def built(spark, config) -> Warehouse:
    rebuild(spark, config)
    return Warehouse(spark, config.location, config.database)


@pytest.fixture
def stop_while_writing(monkeypatch):
    """Return a function that makes a table's next write fail after writing only some rows."""

    def inject_failure(table: str) -> None:
        original_write = Warehouse._write

        def failing_write(self, name, df, partition_column):
            if name != table:
                return original_write(self, name, df, partition_column)
            original_write(self, name, df.limit(2), partition_column)
            monkeypatch.undo()
            raise InterruptedError

        monkeypatch.setattr(Warehouse, "_write", failing_write)

    return inject_failure


def get_run_counts(counts_df) -> list[int]:
    run_by_table = dict(values(counts_df, "table_name", "built_in_run"))
    return [run_by_table[table] for table in ALL_TABLES]


def get_rewritten_weeks(warehouse, previous_version) -> set[str]:
    new_folders = set(warehouse.version("trades_usd").folders) - set(
        previous_version.folders
    )
    return {folder.rsplit("=", 1)[1] for folder in new_folders}


def make_downloads_df(spark, *quotes):
    rows = [
        (file_name, int(day.timestamp()), value) for file_name, day, value in quotes
    ]
    return create_local_dataframe(
        spark, rows, "file_name string, unix_time long, value double"
    )


def test_second_rebuild_overwrites_all_tables_with_identical_rows(spark, config, built):
    original_dfs = {table: built.read(table) for table in ALL_TABLES}
    counts_df = rebuild(spark, config)
    assert get_run_counts(counts_df) == [2] * 7
    assert dict(values(counts_df, "table_name", "n")) == dict(
        zip(ALL_TABLES, [44, 1, 43, 36, 45, 34, 34], strict=True)
    )
    for table in ALL_TABLES:
        assert_same_rows(built.read(table), original_dfs[table])


def test_resume_builds_only_unfinished_tables(spark, config, built, stop_while_writing):
    expected_df = built.read("trades_filtered")
    stop_while_writing("trades_prefilter")
    with pytest.raises(InterruptedError):
        rebuild(spark, config)
    assert list_up_to_date_tables(built, config.study) == ["rates_base", "trades_usd"]
    assert get_run_counts(rebuild(spark, config, resume=True)) == [2] * 5 + [3] * 2
    assert_same_rows(built.read("trades_filtered"), expected_df)


def test_resume_detects_changed_thresholds_and_sources(spark, config, built):
    assert get_run_counts(rebuild(spark, config, resume=True)) == [1] * 7
    strict_config = replace(config, study=replace(config.study, min_active_weeks=20))
    assert get_run_counts(rebuild(spark, strict_config, resume=True)) == [1] * 6 + [2]
    pq.write_table(
        make_arrow_table("trades", [make_trade(200)]),
        Path(config.trades_folder, "late.parquet"),
    )
    assert get_run_counts(rebuild(spark, strict_config, resume=True)) == [
        3,
        1,
        1,
        1,
        3,
        3,
        3,
    ]


@pytest.mark.parametrize("table", ["trades_prefilter", "trades_filtered"])
def test_resume_repairs_stale_catalog_after_interruption(
    spark, config, built, monkeypatch, table
):
    original_register = Warehouse._register
    strict_config = replace(config, study=replace(config.study, max_price_usd=2000))

    def failing_register(self, name, version):
        if (name, version.number) == (table, 2):
            raise InterruptedError
        original_register(self, name, version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "_register", failing_register)
        rebuild(spark, strict_config, resume=True)
    assert spark.table(built.qualified_name(table)).count() == 34
    rebuild(spark, strict_config, resume=True)
    assert values(spark.table(built.qualified_name(table)), "trade_id") == [
        0,
        *range(20),
    ]


def test_catalog_sources_are_read_in_place(spark, config, built, warehouse):
    spark.sql("CREATE DATABASE own_data")
    built.read("trades").write.saveAsTable(
        "own_data.sales", format="orc", partitionBy="collection"
    )
    spark.sql(
        f"CREATE VIEW own_data.quotes AS SELECT * FROM {built.qualified_name('rates_raw')}"
    )
    sources = {"trades_table": "own_data.sales", "rates_table": "own_data.quotes"}
    catalog_config = BuildConfig(
        warehouse.location, warehouse.database, **sources, study=config.study
    )
    with pytest.raises(SchemaError, match="price_eth: missing"):
        rebuild(spark, replace(catalog_config, trades_table="own_data.quotes"))
    rebuild(spark, catalog_config)
    assert_same_rows(
        spark.table(warehouse.qualified_name("trades_filtered")),
        built.read("trades_filtered"),
    )
    assert warehouse.version("trades").folders == []

    spark.sql("ALTER TABLE own_data.sales DROP PARTITION (collection = 'A')")
    rebuild(spark, catalog_config, resume=True)
    assert set(values(warehouse.read("trades_filtered"), "collection")) == {"B"}

    scratch_warehouse = Warehouse.scratch(spark)
    register_source(scratch_warehouse, "trades_usd", built.qualified_name("trades_usd"))
    TRADES_PREFILTER.run(scratch_warehouse, config.study)
    assert_same_rows(
        scratch_warehouse.read("trades_prefilter"), built.read("trades_prefilter")
    )


def test_dirty_overlapping_downloads_yield_one_rate_per_day(spark, config, tmp_path):
    day1_ts, day2_ts = (int(day.timestamp()) for day in DAYS[:2])
    (tmp_path / "downloads").mkdir()
    (tmp_path / "downloads" / "a.csv").write_text(
        f"header\nx,{day1_ts + 9},1\n<html>\nx,{day2_ts},2\n"
    )
    (tmp_path / "downloads" / "b.csv").write_text(
        f"header\nx,{day1_ts},4\nx,{day1_ts + 1},3\nx,{day2_ts},0\n"
    )
    rebuild(
        spark,
        replace(
            config,
            rates_csv=None,
            metadata_file=None,
            rate_downloads=f"{tmp_path}/downloads",
        ),
    )
    warehouse = Warehouse(spark, config.location, config.database)
    assert values(
        warehouse.read("trades_usd").dropna(subset="price_usd"),
        "trade_id",
        "usd_eth_rate",
    ) == [(0, 3), (1, 2)]
    assert values(warehouse.read("rates_downloaded_rejected"), "file_name", "line") == [
        ("a.csv", "<html>")
    ]


@pytest.mark.parametrize("stopped_at", [None, "trades_usd", "analysis_changes"])
def test_append_delivery_is_idempotent_and_reports_changes(
    spark, config, built, stop_while_writing, stopped_at
):
    cheap_trades = [make_trade(200, collection="B", sold=DAYS[1], price_eth=0.5)] * 22
    expensive_trades = [
        make_trade(300 + i, collection="A", sold=DAYS[2], price_eth=90.0 + i)
        for i in range(2)
    ]
    delivery_df = make_df(spark, "trades", cheap_trades + expensive_trades)
    initial_version = built.version("trades_usd")
    if stopped_at:
        stop_while_writing(stopped_at)
        with pytest.raises(InterruptedError):
            append_delivery(built, delivery_df, config.study)
    changes_df = append_delivery(built, delivery_df, config.study)
    expected = [(29, "left"), (31, "left"), (34, "entered"), *[(200, "added")] * 22]
    assert values(changes_df, "trade_id", "outcome") == expected
    assert [
        built.read(table).count()
        for table in ("trades", "trades_usd", "trades_filtered")
    ] == [68, 69, 55]
    assert stopped_at == "trades_usd" or set(initial_version.folders) < set(
        built.version("trades_usd").folders
    )

    versions = list(map(built.version, built.table_names()))
    assert_same_rows(
        append_delivery(built, delivery_df.repartition(3), config.study), changes_df
    )
    rebuild(spark, config, resume=True)
    assert list(map(built.version, built.table_names())) == versions


def test_restatement_reads_only_affected_month_partitions(spark, config, built):
    # Corrupt January's files so that any attempt to read that partition fails.
    for file in Path(config.location, "trades").glob("*/_sale_month=202101/*.parquet"):
        file.write_bytes(b"spoilt")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        built.read("trades").count()
    restated_df = corrections.reprice(
        built, make_downloads_df(spark, ("a", DAYS[20], 5.0)), config.study
    )
    assert values(restated_df, "trade_id", "price_usd") == [(20, 105)]
    extend_period(built, replace(config.study, end_date=date(2021, 4, 1)))
    assert built.read("trades_usd").filter("price_usd IS NULL").isEmpty()


def test_layout_enables_partition_pruning_and_sorts_within_files(built):
    week_df = built.read("trades_usd").filter(F.col("week_start") == week(1))
    assert "PartitionFilters: [isnotnull(week_start" in get_physical_plan(week_df)
    assert (
        len(set(values(week_df.select(F.input_file_name().alias("file")), "file"))) == 1
    )
    sort_keys = {"rates_base": "timestamp"} | dict.fromkeys(
        ["trades", "trades_usd", "trades_filtered"], "collection"
    )
    for table, sort_key in sort_keys.items():
        for file in built.read(table).inputFiles():
            key_values = (
                pq.ParquetFile(file.removeprefix("file://"))
                .read()[sort_key]
                .to_pylist()
            )
            assert key_values == sorted(key_values)


def test_skewed_week_partition_is_written_by_multiple_tasks(
    spark, warehouse, large_scale
):
    skewed_df = spark.range(40_000, numPartitions=16).selectExpr(
        "TIMESTAMP '2021-01-04' AS timestamp",
        "IF(id % 4000 = 0, NULL, DATE '2021-01-04') AS week_start",
        "'A' AS collection",
    )
    warehouse.replace(
        "copies", arrange(skewed_df, "week_start"), partition_column="week_start"
    )
    rows_per_file_df = (
        warehouse.read("copies").groupBy("week_start", F.input_file_name()).count()
    )
    null_week_file, *skewed_week_files = values(rows_per_file_df, "week_start", "count")
    assert null_week_file == (None, 10)
    assert (
        sum(n for _, n in skewed_week_files) == 39_990
        and max(n for _, n in skewed_week_files) < 20_000
    )


@pytest.mark.parametrize("stopped_at", [None, "trades_usd", "rates_base"])
def test_extend_period_matches_full_rebuild(
    spark, config, built, stop_while_writing, stopped_at
):
    extended_study = replace(config.study, end_date=date(2021, 4, 1))
    initial_version = built.version("trades_usd")
    if stopped_at:
        stop_while_writing(stopped_at)
        with pytest.raises(InterruptedError):
            extend_period(built, extended_study)
    extend_period(built, extended_study)
    if stopped_at != "rates_base":
        mislabelled_weeks = {"2021-01-04", "__HIVE_DEFAULT_PARTITION__"}
        assert (
            get_rewritten_weeks(built, initial_version)
            == {"2021-03-15", "2021-03-22"} | mislabelled_weeks
        )

    versions = [built.version(table) for table in ALL_TABLES]
    extend_period(built, extended_study)
    assert [built.version(table) for table in ALL_TABLES] == versions

    extended_dfs = {stage.table: built.read(stage.table) for stage in STAGES}
    rebuild(spark, replace(config, study=extended_study))
    for table, df in extended_dfs.items():
        assert_same_rows(df, built.read(table))


def test_extend_period_rejects_earlier_end_or_changed_start(config, built):
    with pytest.raises(ValueError, match="shorten"):
        extend_period(built, replace(config.study, end_date=date(2021, 2, 1)))
    with pytest.raises(ValueError, match="start date"):
        extend_period(built, replace(config.study, start_date=date(2021, 2, 1)))


def test_reprice_rewrites_only_affected_week_partitions(spark, config, built):
    downloads_df = make_downloads_df(
        spark,
        ("a", DAYS[0], 100.0),
        ("a", DAYS[8], 100.0),
        ("a", DAYS[20], 7.0),
        ("b", DAYS[20], 5.0),
    )
    initial_version = built.version("trades_usd")
    restated_df = corrections.reprice(built, downloads_df, config.study)
    assert values(restated_df, "trade_id", "price_usd") == [(0, 100), (20, 105)]
    assert get_rewritten_weeks(built, initial_version) == {"2021-01-04", "2021-02-08"}
    assert built.read("trades_usd").count() == len(TRADES)

    repriced_version = built.version("trades_usd")
    assert corrections.reprice(built, downloads_df, config.study).isEmpty()
    rebuild(spark, config, resume=True)
    assert built.version("trades_usd") == repriced_version
    assert values(
        built.read("trades_filtered").filter("trade_id = 20"), "price_usd"
    ) == [105]

    extended_config = replace(
        config, study=replace(config.study, end_date=date(2021, 4, 1))
    )
    for resume, expected_price in ((True, 105), (False, 2100)):
        rebuild(spark, extended_config, resume)
        assert values(
            built.read("trades_filtered").filter("trade_id = 20"), "price_usd"
        ) == [expected_price]


def test_reprice_handles_extreme_week_partition_dates(spark, warehouse):
    trades = [
        make_trade(i, week_start=day)
        for i, day in enumerate([date(1582, 10, 10), date.min, date.max])
    ]
    warehouse.replace("trades", make_df(spark, "trades", trades))
    warehouse.replace("rates_raw", make_df(spark, "rates_raw", []))
    build_outdated(warehouse, by_week=["trades_usd"])
    restated_df = corrections.reprice(
        warehouse, make_downloads_df(spark, ("a", DAYS[0], 5.0))
    )
    assert values(restated_df, "price_usd") == [5, 5, 5]


def test_merge_downloads_is_order_independent_and_idempotent(spark, built, warehouse):
    missing_day = DAYS[0] + timedelta(days=1)
    older_df = make_downloads_df(
        spark, ("a", DAYS[0], 1.0), ("a", DAYS[1], 2.0), ("a", missing_day, 3.0)
    )
    newer_df = make_downloads_df(spark, ("b", DAYS[0], 100.0))
    for batches in (
        [older_df, newer_df],
        [newer_df, older_df, older_df],
        [older_df.union(newer_df)],
    ):
        corrections.store_daily_rates(warehouse, built.read("rates_base"))
        for batch_df in batches:
            corrections.merge_downloads(warehouse, batch_df)
        merged_df = corrections.describe_daily_rates(warehouse).filter(
            "date < '2021-01-09'"
        )
        assert [row[1:] for row in values(merged_df, *merged_df.columns)] == [
            (100, "b", "unchanged"),
            (3, "a", "inserted"),
            (2, "a", "updated"),
            (100, "rates_raw", "unchanged"),
        ]


def test_merge_revisions_is_atomic_and_idempotent(spark, warehouse, stop_while_writing):
    original_df = warehouse.store(
        "trades", make_df(spark, "trades", [make_trade(i) for i in (1, 1, 2, 2, 3, 3)])
    )
    revisions = [
        make_trade(1, revision_id=9, change_type="upsert", price_eth=None),
        make_trade(1, revision_id=8, change_type="delete"),
        make_trade(2, revision_id=7, change_type="delete"),
        make_trade(3, revision_id=6, change_type="DELETE"),
        make_trade(3, revision_id=5, change_type=None),
        make_trade(4, revision_id=4, change_type="upsert", price_eth=4.0),
    ]
    revisions_df = make_df(spark, "trade_revisions", revisions + revisions[:1])
    stop_while_writing("trades")
    with pytest.raises(InterruptedError):
        merge_revisions(warehouse, revisions_df)
    assert_same_rows(warehouse.read("trades"), original_df)
    for _ in range(2):
        merge_revisions(warehouse, revisions_df)
        merged_rows = values(warehouse.read("trades"), "trade_id", "price_eth")
        assert merged_rows == [(1, None), (3, 1), (3, 1), (4, 4)]
    assert values(warehouse.read("trade_revisions_rejected"), "revision_id") == [5, 6]


def test_merge_revisions_is_order_independent(spark, warehouse):
    newer_batch = [
        make_trade(1, revision_id=9, change_type="delete"),
        make_trade(2, revision_id=8, change_type="drop"),
    ]
    older_batch = [
        make_trade(1, revision_id=3, change_type="upsert"),
        make_trade(2, revision_id=2, change_type=""),
    ]
    older_batch.append(
        make_trade(2, revision_id=1, change_type="upsert", price_eth=5.0)
    )
    for batches, expected_trades, expected_rejected_ids in (
        ([newer_batch, older_batch], [(2, 5)], [2, 8]),
        ([older_batch, newer_batch, older_batch], [(2, 5)], [2, 8]),
        ([older_batch], [(1, 1), (2, 5)], [2]),
    ):
        warehouse.replace(
            "trades", make_df(spark, "trades", [make_trade(1), make_trade(2)])
        )
        for batch in batches:
            merge_revisions(warehouse, make_df(spark, "trade_revisions", batch))
        assert (
            values(warehouse.read("trades"), "trade_id", "price_eth") == expected_trades
        )
        assert (
            values(warehouse.read("trade_revisions_rejected"), "revision_id")
            == expected_rejected_ids
        )


def test_quarantine_stores_valid_and_invalid_trades_separately(spark, warehouse):
    rows = [
        make_trade(1, price_eth=0.0, fee_eth=None),
        make_trade(2, price_eth=-1.0, fee_eth=5.0),
        make_trade(3, week_start=week(5), collection="  ", fee_eth=1.5),
    ]
    invalid_df = quarantine_invalid_trades(warehouse, make_df(spark, "trades", rows))
    assert values(invalid_df, "trade_id", "faults") == [
        (2, "bad_price"),
        (3, "wrong_week,no_collection,bad_fee"),
    ]
    assert values(warehouse.read(VALID_TRADES), "trade_id") == [1]


def test_cli_end_to_end(spark, config, tmp_path, capsys):
    config_path = str(tmp_path / "build.toml")

    def run_cli(*args) -> str:
        cli.run(spark, cli.parse_args(list(map(str, args))))
        return capsys.readouterr().out.replace(" ", "")

    assert "|trades_filtered|34|1|" in run_cli("rebuild", config_path)
    assert "|trades_filtered|1|true|" in run_cli(
        "stage", config_path, "trades_prefilter"
    )
    assert "|trades_filtered|34|2|" in run_cli("rebuild", config_path, "--resume")
    assert "|rates_base|4|usd_eth_rate|double|" in run_cli("schemas", config_path)

    delete_revision = make_arrow_table(
        "trade_revisions", [make_trade(3, revision_id=1, change_type="delete")]
    )
    pq.write_table(delete_revision, tmp_path / "revisions.parquet")
    run_cli("adopt", config_path, "trade_revisions", tmp_path / "revisions.parquet")
    assert "|B|16|15|" in run_cli(
        "report", "revision_impact", config.location, "--config", config_path
    )
    assert "|trades_filtered|33|" in run_cli(
        "revise", config_path, tmp_path / "revisions.parquet"
    )

    (tmp_path / "downloads").mkdir()
    (tmp_path / "downloads" / "a.csv").write_text(
        f"header\nx,{DAYS[0].timestamp():.0f},90\n"
    )
    assert "|updated|1|" in run_cli(
        "load-downloads", config_path, tmp_path / "downloads"
    )
    assert "|trades_usd|43|" in run_cli("reprice", config_path)
    assert "|trades_usd|43|" in run_cli("extend", config_path)
    assert "|no_week|1|" in run_cli("quarantine", config_path)
    assert "|trades_usd_live|" in run_cli(
        "stream", config_path, "convert", config.trades_folder
    )

    run_cli(
        "report",
        "price_cutoffs",
        config.location,
        "--config",
        config_path,
        "--output",
        tmp_path / "out",
    )
    assert values(spark.read.parquet(str(tmp_path / "out")), "collection") == ["A", "B"]


def test_every_report_is_listed_and_documented(capsys):
    cli.main(["reports"])
    listing = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in REPORTS if name not in listing or f"`{name}`" not in readme
    ] == []


def test_usd_amounts_are_computed_after_shuffle_by_week(spark, warehouse, monkeypatch):
    warehouse.replace(
        "trades",
        make_df(spark, "trades", [make_trade(1, DAYS[0], price_eth=3.0, fee_eth=0.5)]),
    )
    warehouse.replace(
        "rates_raw", make_df(spark, "rates_raw", [make_rate("2021-01-04", 2.0)])
    )
    RATES_BASE.run(warehouse)
    plans, original_replace = [], warehouse.replace

    def capture_plan_and_replace(name, df, *args):
        plans.append(get_physical_plan(df))
        return original_replace(name, df, *args)

    monkeypatch.setattr(warehouse, "replace", capture_plan_and_replace)
    TRADES_USD.run(warehouse, by_week=True)
    after_shuffle, before_shuffle = plans[0].split("REBALANCE_PARTITIONS_BY_COL")
    assert "price_usd" in after_shuffle and "price_usd" not in before_shuffle
    assert values(warehouse.read("trades_usd"), "price_usd", "fee_usd") == [(6.0, 1.0)]
