"""Test that tables are replaced atomically and the SQL catalog stays consistent with the warehouse."""

from contextlib import suppress
from datetime import date
from itertools import count
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.tables import values
from tradeprep import Warehouse
from tradeprep.operators.frames import create_local_dataframe

ANCIENT = date(1, 1, 1)
EARLY = date(2021, 1, 4)
LATE = date(9999, 12, 27)


def make_weekly_df(spark, *rows):
    return create_local_dataframe(spark, rows, "week date, amount int")


def read_catalog_table(warehouse, name):
    return warehouse.spark.table(warehouse.qualified_name(name))


def test_replace_overwrites_rows_without_affecting_existing_readers(spark, warehouse):
    old_df = warehouse.store("numbers", spark.range(3))
    new_df = warehouse.store("numbers", old_df.select((F.col("id") + 10).alias("id")))
    assert (
        values(new_df, "id")
        == values(read_catalog_table(warehouse, "numbers"), "id")
        == [10, 11, 12]
    )
    assert values(old_df, "id") == [0, 1, 2]


def test_replace_allows_schema_changes(spark, warehouse):
    warehouse.replace("things", spark.range(3))
    warehouse.replace("things", make_weekly_df(spark, (EARLY, 1)))
    assert (
        read_catalog_table(warehouse, "things").columns
        == warehouse.read("things").columns
        == ["week", "amount"]
    )


def test_failed_write_preserves_existing_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "IF(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace("numbers", failing_df)
    assert values(warehouse.read("numbers"), "id") == [0, 1, 2]
    assert values(read_catalog_table(warehouse, "numbers"), "id") == [0, 1, 2]


def test_replace_partitions_preserves_other_partitions(spark, warehouse):
    initial_df = make_weekly_df(spark, (None, 1), (ANCIENT, 2), (EARLY, 3), (EARLY, 4))
    warehouse.replace("weeks", initial_df, partition_column="week")
    warehouse.replace_partitions(
        "weeks", make_weekly_df(spark, (EARLY, 5), (LATE, 6)), "week"
    )
    expected = [(None, 1), (ANCIENT, 2), (EARLY, 5), (LATE, 6)]
    assert warehouse.read("weeks").columns == ["week", "amount"]
    assert values(warehouse.read("weeks"), "week", "amount") == expected
    assert values(read_catalog_table(warehouse, "weeks"), "week", "amount") == expected
    assert warehouse.unused_folders("weeks") == []
    with pytest.raises(ValueError, match="columns and partitioning"):
        warehouse.replace_partitions("weeks", initial_df, "amount")


@pytest.mark.parametrize("column", [None, "week"])
def test_append_adds_rows_and_keeps_existing_files(spark, warehouse, column):
    old_version = warehouse.replace(
        "weeks", make_weekly_df(spark, (EARLY, 1)), partition_column=column
    )
    new_version = warehouse.append(
        "weeks", make_weekly_df(spark, (EARLY, 2), (None, 3))
    )
    assert set(old_version.folders) < set(new_version.folders)
    for df in (warehouse.read("weeks"), read_catalog_table(warehouse, "weeks")):
        assert values(df, *df.columns) == [(None, 3), (EARLY, 1), (EARLY, 2)]


@pytest.mark.parametrize("column", [None, "week"])
def test_catalog_update_is_atomic_when_registration_is_interrupted(
    spark, warehouse, monkeypatch, column
):
    warehouse.replace(
        "weeks", make_weekly_df(spark, (EARLY, 0), (LATE, 0)), partition_column=column
    )
    original_sql, statements = spark.sql, []

    def run_sql_or_fail(statement):
        statements.append(statement)
        if len(statements) == fail_at:
            raise InterruptedError
        return original_sql(statement)

    for fail_at in count(1):
        old_amounts = values(warehouse.read("weeks"), "amount")
        statements.clear()
        with monkeypatch.context() as patch, suppress(InterruptedError):
            patch.setattr(spark, "sql", run_sql_or_fail)
            warehouse.replace(
                "weeks",
                make_weekly_df(spark, (EARLY, fail_at), (LATE, fail_at)),
                partition_column=column,
            )
        assert values(read_catalog_table(warehouse, "weeks"), "amount") in (
            old_amounts,
            [fail_at] * 2,
        )
        warehouse.register_all()
        assert values(read_catalog_table(warehouse, "weeks"), "amount") == values(
            warehouse.read("weeks"), "amount"
        )
        if len(statements) < fail_at:
            break
    assert fail_at > 2 and len(spark.catalog.listTables(warehouse.database)) == (
        2 if column else 1
    )


def test_superseded_folders_are_listed_but_not_deleted(spark, warehouse):
    old_version = warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", spark.range(5))
    assert warehouse.unused_folders("numbers") == old_version.folders
    assert spark.read.parquet(*old_version.folders).count() == 3


def test_tables_are_discovered_from_location_alone(spark, tmp_path):
    location = str(tmp_path / "it's a place")
    Warehouse(spark, location, "first_catalog").replace("numbers", spark.range(3))
    reopened = Warehouse(spark, location, "second_catalog")
    assert reopened.table_names() == ["numbers"]
    reopened.register_all()
    assert spark.sql("SELECT sum(id) FROM second_catalog.numbers").first()[0] == 3


def test_unrelated_managed_table_is_not_overwritten(spark, tmp_path):
    spark.sql("CREATE DATABASE occupied")
    spark.range(2).write.saveAsTable("occupied.numbers")
    warehouse = Warehouse(spark, str(tmp_path), "occupied")
    for _ in range(2):
        with pytest.raises(ValueError, match="different table"):
            warehouse.replace("numbers", spark.range(9))
    assert spark.table("occupied.numbers").count() == 2


def test_reading_unknown_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="no finished table absent"):
        warehouse.read("absent")


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, warehouse):
    def write_and_get_codecs():
        stored_df = warehouse.store(
            "amounts", make_weekly_df(spark, (EARLY, 1)).coalesce(1)
        )
        footers = [
            pq.read_metadata(unquote(urlparse(file).path))
            for file in stored_df.inputFiles()
        ]
        return {footer.row_group(0).column(0).compression for footer in footers}

    assert write_and_get_codecs() == {"ZSTD"}
    spark.conf.set("spark.sql.parquet.compression.codec", "snappy")
    try:
        assert write_and_get_codecs() == {"SNAPPY"}
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
