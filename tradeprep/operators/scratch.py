"""Intermediate results, written to the shared folder named in ``spark.checkpoint.dir``.

A written result is computed once however often it is read, cuts the lineage of loops and
outlives any executor.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tradeprep.operators.limits import get_max_broadcast_bytes
from tradeprep.sources.files import Folder

_RUN_ID = f"tradeprep_{uuid.uuid4().hex}"
_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 16

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


@dataclass(frozen=True)
class MeasuredFrame:
    """A materialized DataFrame and its uncompressed size in bytes."""

    rows: DataFrame
    n_bytes: int

    @property
    def is_empty(self) -> bool:
        """Whether the DataFrame has no rows."""
        return self.n_bytes == 0

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is within the broadcast size limit."""
        return self.n_bytes <= get_max_broadcast_bytes(self.rows.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_temporary_folder.get() or _get_run_folder(spark)}/{uuid.uuid4().hex}"


def new_scratch_database() -> str:
    """Return a unique name for a catalog database whose tables are stored in the scratch directory."""
    return f"{_RUN_ID}_{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit. Use when the result is written to a table."""
    folder = new_scratch_path(spark)
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        Folder(spark, folder).remove()


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory for the session and drop the databases stored in it."""
    folder = Folder(spark, _get_run_folder(spark))
    for database in spark.catalog.listDatabases(f"{_RUN_ID}_*"):
        if unquote(database.locationUri).startswith(folder.absolute_path()):
            spark.sql(f"DROP DATABASE {database.name} CASCADE")
    folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage as Parquet and return a scan of the result."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_with_size(rows: DataFrame) -> MeasuredFrame:
    """Materialize the DataFrame and estimate its size in bytes."""
    materialized_df, metrics = materialize_with_metrics(
        rows, n_bytes=F.sum(row_bytes(rows))
    )
    return MeasuredFrame(materialized_df, metrics["n_bytes"] or 0)


def row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes. Supports structs and arrays, but not maps."""
    return F.expr(
        " + ".join([f"{_ROW_OVERHEAD_BYTES}L", *_field_sizes(rows.schema, "")])
    )


def _field_sizes(schema: StructType, prefix: str) -> Iterator[str]:
    for field in schema:
        yield from _value_sizes(f"{prefix}`{field.name}`", field.dataType)


def _value_sizes(value_expr: str, data_type: DataType) -> Iterator[str]:
    yield str(_FIELD_BYTES)
    if isinstance(data_type, (StringType, BinaryType)):
        yield f"coalesce(octet_length({value_expr}), 0)"
    elif isinstance(data_type, StructType):
        yield from _field_sizes(data_type, f"{value_expr}.")
    elif isinstance(data_type, ArrayType):
        element_size = " + ".join(_value_sizes("element", data_type.elementType))
        yield f"coalesce(aggregate({value_expr}, 0L, (total, element) -> total + {element_size}), 0)"
    elif isinstance(data_type, MapType):
        raise TypeError(f"cannot measure the column {value_expr}")


def _get_run_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradeprep-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{_RUN_ID}"
