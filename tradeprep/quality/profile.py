"""Column profiling: null, NaN, blank and distinct value counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.dataset import Dataset
from tradeprep.functions.labels import is_blank
from tradeprep.operators.frames import union_all
from tradeprep.sources.schemas import TRADE_SCHEMA


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact profile counts per column.

    Each column is aggregated separately in its native type. On columnar files these reads add up to
    a single scan, whereas one aggregation with multiple distinct counts would replicate every row
    once per column.
    """
    return union_all(
        _profile_column(df, column_name, data_type)
        for column_name, data_type in df.dtypes
    )


def trade_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN, blank and distinct values in each column of the raw trades.

    Returns one row per column. Run it on a new release to find issues that downstream steps must handle.
    """
    return profile_columns(Dataset(spark, data_dir).trades)


def _profile_column(df: DataFrame, column_name: str, data_type: str) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    always_false = F.lit(False)
    return (
        df.groupBy(df[column_name].alias("value"))
        .count()
        .select(
            F.lit(column_name).alias("column_name"),
            F.zeroifnull(F.sum("count")).alias("n_rows"),
            count_rows_where(F.isnull("value")).alias("n_null"),
            count_rows_where(
                F.isnan("value") if data_type == "double" else always_false
            ).alias("n_nan"),
            count_rows_where(
                is_blank("value") if data_type == "string" else always_false
            ).alias("n_blank"),
            F.count("value").alias("n_distinct"),
        )
    )


TRADE_COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
       count(*) FILTER ('{data_type}' = 'double' AND CAST({name} AS TEXT) LIKE '%nan') AS n_nan,
       count(*) FILTER ('{data_type}' = 'string' AND trim(CAST({name} AS TEXT), ' ') = '') AS n_blank,
       count(DISTINCT {name}) AS n_distinct
FROM trades
""" for name, data_type in map(str.split, TRADE_SCHEMA.split(",")))
