"""Schema inspection and validation for the source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradeprep.dataset import Dataset
from tradeprep.operators.frames import create_local_dataframe
from tradeprep.plans.rebuild import SOURCE_TABLES
from tradeprep.plans.stages import RATES_BASE
from tradeprep.sources.schemas import compare_schemas
from tradeprep.sources.warehouse import Warehouse


def list_columns(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Return one row per column of the given warehouse tables, with its position and data type."""
    columns = [
        (table, position, name, data_type)
        for table in tables
        for position, (name, data_type) in enumerate(
            warehouse.read(table).dtypes, start=1
        )
    ]
    schema = (
        "table_name string, column_position int, column_name string, data_type string"
    )
    return create_local_dataframe(warehouse.spark, columns, schema)


def table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three source tables and the normalized rates, and return their stored schemas."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for table in SOURCE_TABLES:
        warehouse.replace(table, dataset.table(table))
    RATES_BASE.run(warehouse)
    return list_columns(warehouse, [*SOURCE_TABLES, RATES_BASE.table])


def check_base_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source schemas with the expected schemas and report all differences at once.

    Loads and stages run the same check and fail on a name collision, missing column or type mismatch.
    """
    dataset = Dataset(spark, data_dir)
    results = compare_schemas(
        {table: dataset.table(table).schema for table in SOURCE_TABLES}
    )
    schema = (
        "table_name string, column_name string, expected_type string, found_type string, "
        "status string"
    )
    return create_local_dataframe(spark, results, schema)
