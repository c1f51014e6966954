"""Tests for loading release files and validating their schemas. The malformed lines are synthetic."""

import logging
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_same_rows
from tests.tables import (
    make_arrow_table,
    make_df,
    make_rate,
    make_trade,
    values,
    write_tables,
)
from tradeprep.plans.loads import load_rate_downloads, load_source
from tradeprep.plans.stages import RATES_BASE, TRADES_USD
from tradeprep.quality.schemas import check_base_schemas, table_schemas
from tradeprep.sources.rate_downloads import read_download_lines, classify_file_lines
from tradeprep.sources.release import read_rates_csv
from tradeprep.sources.schemas import SchemaError

HEADER = '"Date(UTC)","UnixTimeStamp","Value"'


def test_trades_load_reads_parquet_recursively_and_ignores_other_files(
    warehouse, tmp_path
):
    trades = make_arrow_table("trades", generate_edge_case_tables()["trades"])
    (tmp_path / "more").mkdir()
    pq.write_table(trades[:100], tmp_path / "a.parquet")
    pq.write_table(trades[100:], tmp_path / "more" / "b.parquet")
    (tmp_path / "checksums.txt").write_text("not Parquet")
    for _ in range(2):
        load_source(warehouse, "trades", str(tmp_path))
    assert_same_rows(warehouse.read("trades"), trades)


def test_metadata_loads_unchanged(warehouse, awkward):
    path = f"{awkward.files}/collection_metadata.parquet"
    for _ in range(2):
        load_source(warehouse, "collection_metadata", path)
    assert_same_rows(warehouse.read("collection_metadata"), pq.read_table(path))


def test_date_type_mismatch_fails_load_and_preserves_existing_table(
    spark, warehouse, tmp_path
):
    warehouse.replace("trades", make_df(spark, "trades", [make_trade(5)]))
    trades = make_arrow_table("trades", [make_trade()]).drop_columns("week_start")
    pq.write_table(
        trades.append_column("week_start", [["Monday"]]), tmp_path / "a.parquet"
    )
    with pytest.raises(SchemaError, match="week_start: wrong_type"):
        load_source(warehouse, "trades", str(tmp_path))
    assert values(warehouse.read("trades"), "trade_id") == [5]


def test_rates_csv_is_parsed_into_typed_columns(spark, tmp_path):
    path = tmp_path / "rates.csv"
    path.write_text(
        f'﻿{HEADER}\r\n"1/2/2021, ""UTC""","5000000000","7.5"\r\n"",-1,""\r\n,,1e3\r\n'
    )
    assert values(
        read_rates_csv(spark, str(path)), "date_utc", "unix_time", "value"
    ) == [
        (None, None, 1000),
        ("", -1, None),
        ('1/2/2021, "UTC"', 5_000_000_000, 7.5),
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("Date(UTC),Value,UnixTimeStamp\nx,1,2\n", "header does not conform"),
        (f"{HEADER}\nx,1,n/a\n", "CAST_INVALID_INPUT"),
        (f"{HEADER}\nx,1,2,3\n", "MALFORMED"),
    ],
)
def test_malformed_rates_csv_fails_load(warehouse, tmp_path, text, complaint):
    (tmp_path / "rates.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        load_source(warehouse, "rates_raw", str(tmp_path / "rates.csv"))
    assert warehouse.find("rates_raw") is None


def test_malformed_download_lines_are_quarantined(warehouse, tmp_path, caplog):
    malformed_lines = [" ", '"x","1","1,5"', '"x","1"', "x,1,2,3", "x, 1,2", HEADER]
    lines = [HEADER, '"a, b","1","2.5"', "", '"",,""', *malformed_lines]
    (tmp_path / "rates 1+2.csv").write_text("\r\n".join(lines))
    (tmp_path / "second.csv").write_text(f"first line,1,1\nc,007,{'9' * 400}\n")
    (tmp_path / "notes.txt").write_text("header\nx,1,1\n")
    with caplog.at_level(logging.INFO, "tradeprep"):
        rates = load_rate_downloads(warehouse, str(tmp_path))
    assert values(rates, "file_name", "date_utc", "unix_time", "value") == [
        ("rates 1+2.csv", None, None, None),
        ("rates 1+2.csv", "a, b", 1, 2.5),
        ("second.csv", "c", 7, math.inf),
    ]
    assert values(warehouse.read("rates_downloaded_rejected"), "line") == sorted(
        malformed_lines
    )
    assert "'date_utc': 'a, b'" in caplog.text


def test_loads_downloads_with_hidden_names_or_uppercase_extensions(warehouse, tmp_path):
    file_names = [".dot.csv", "_a=b.csv", "_rates.csv", "rates_2025-08-01.CSV"]
    for file_name in file_names:
        (tmp_path / file_name).write_text("header\nx,1,1\n")
    assert (
        values(load_rate_downloads(warehouse, str(tmp_path)), "file_name") == file_names
    )


def test_download_split_across_partitions_skips_only_header(spark, tmp_path):
    (tmp_path / "long.csv").write_text("".join(f"x,{i},1\n" for i in range(2000)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines = classify_file_lines(read_download_lines(session, str(tmp_path)))
    assert values(lines.filter("status <> 'good'"), "line") == ["x,0,1"]
    assert lines.count() == 2000


def test_schema_check_reports_all_mismatches(spark, tmp_path):
    input_dir = write_tables(tmp_path)
    trades = make_arrow_table("trades", []).drop_columns(
        ["market", "fee_eth", "collection"]
    )
    for name, data_type in {
        "fee_eth": pa.int32(),
        "Price_USD": pa.float64(),
        "COLLECTION": pa.string(),
    }.items():
        trades = trades.append_column(name, pa.array([], data_type))
    pq.write_table(trades, tmp_path / "trades.parquet")
    findings = check_base_schemas(spark, input_dir)
    assert set(values(findings, *findings.columns)) > {
        ("trades", "market", "string", None, "missing"),
        ("trades", "fee_eth", "double", "int", "wrong_type"),
        ("trades", "price_usd", None, "double", "clash"),
        ("trades", "collection", "string", "string", "ok"),
        ("collection_metadata", "collection", None, "string", "extra"),
    }


def test_invalid_schema_blocks_derived_tables(spark, warehouse):
    warehouse.replace(
        "rates_raw", make_df(spark, "rates_raw", [make_rate("2021-01-04", 1.0)])
    )
    warehouse.replace(
        "trades", make_df(spark, "trades", [make_trade()]).drop("market", "token_type")
    )
    RATES_BASE.run(warehouse)
    with pytest.raises(SchemaError, match="market: missing.*token_type: missing"):
        TRADES_USD.run(warehouse)


def test_lists_stored_schemas_for_empty_tables(spark, empty):
    schemas_df = table_schemas(spark, empty.files)
    assert schemas_df.count() == 12 + 9 + 3 + 4
    rates_schema_df = schemas_df.filter("table_name = 'rates_base'")
    assert values(rates_schema_df, "column_position", "column_name", "data_type") == [
        (1, "timestamp", "timestamp"),
        (2, "date", "date"),
        (3, "week_start", "date"),
        (4, "usd_eth_rate", "double"),
    ]
