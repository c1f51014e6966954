"""Shared fixtures: the Spark session and the datasets for end-to-end job tests."""

import inspect
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import pandas as pd
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.awkward import generate_edge_case_tables
from tests.comparing import run_sql
from tests.tables import FIELDS, make_rate, values, write_tables
from tradeprep import Study, Warehouse
from tradeprep.operators.limits import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from tradeprep.operators.scratch import cleanup_scratch
from tradeprep.plans.loads import create_warehouse_from_dir
from tradeprep.plans.stages import build_outdated
from tradeprep.session import build_session

# Low thresholds make a few thousand rows trigger the query plans intended for billions.
_LARGE_SCALE_CONF = {
    BROADCAST_BYTES_KEY: "400",
    GROUP_ROWS_KEY: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
}


@dataclass(frozen=True)
class Data:
    """Paths to a dataset's input files (``files``) and its warehouse with all derived tables (``built``)."""

    files: str
    built: str

    def query(self, sql: str) -> pd.DataFrame:
        """Query the input files with DuckDB."""
        return run_sql(self.files, sql).to_pandas()


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session with a large UTC offset, so code that depends on the session time zone fails."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Thousands of tiny jobs gain nothing from the optimizing JIT compiler or from checksum files.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    cleanup_scratch(session)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def large_scale(spark: SparkSession) -> Iterator[None]:
    """Lower the thresholds so almost no table is broadcast and any sizeable group counts as skewed."""
    for key, value in _LARGE_SCALE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in _LARGE_SCALE_CONF:
        spark.conf.unset(key)


@pytest.fixture(params=["small_scale", "large_scale"])
def either_scale(request: pytest.FixtureRequest) -> None:
    if request.param == "large_scale":
        request.getfixturevalue("large_scale")


@pytest.fixture
def written(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Capture every DataFrame written as Parquet during the test, including intermediate results."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def write_and_capture(self, path, *args, **kwargs):
        original_write(self, path, *args, **kwargs)
        written_dfs.append(spark.read.schema(self._df.schema).parquet(path))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture)
    return written_dfs


@pytest.fixture
def report(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., list[tuple]]:
    """Provide a helper that runs a report on small inputs and returns sorted rows to compare with literals.

    By default, the ETH/USD rate is 1.0 on 2021-01-04 and ``min_active_weeks`` is 1.
    """

    def approx_if_float(value: object) -> object:
        return pytest.approx(value, nan_ok=True) if isinstance(value, float) else value

    def run_report(
        job: Callable, *columns: str, study: Study = Study(min_active_weeks=1), **tables
    ) -> list[tuple]:
        data_dir = write_tables(
            tmp_path_factory.mktemp("few"),
            **{"rates_raw": [make_rate("2021-01-04", 1.0)]} | tables
        )
        result_df = job(
            spark,
            data_dir,
            *([study] if "study" in inspect.signature(job).parameters else [])
        )
        return [
            tuple(map(approx_if_float, row))
            for row in values(result_df, *columns or result_df.columns)
        ]

    return run_report


@pytest.fixture(scope="session")
def data_sets(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory):
    @cache
    def build_dataset(name: str) -> Data:
        if name == "sample":
            data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
        else:
            tables = generate_edge_case_tables() if name == "awkward" else {}
            data_dir = write_tables(tmp_path_factory.mktemp(name), **tables)
        dataset_warehouse = create_warehouse_from_dir(spark, data_dir, *FIELDS)
        build_outdated(dataset_warehouse)
        return Data(data_dir, dataset_warehouse.location)

    return build_dataset


@pytest.fixture
def sample(data_sets) -> Data:
    return data_sets("sample")


@pytest.fixture
def awkward(data_sets) -> Data:
    return data_sets("awkward")


@pytest.fixture
def empty(data_sets) -> Data:
    return data_sets("empty")


@pytest.fixture(params=["sample", "awkward_at_large_scale"])
def data(request: pytest.FixtureRequest, data_sets) -> Data:
    """Parametrize over realistic data with default plans and edge-case data with large-scale plans."""
    if request.param == "sample":
        return data_sets("sample")
    dataset = data_sets("awkward")
    request.getfixturevalue("large_scale")
    return dataset
