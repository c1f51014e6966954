"""File source and sink helpers shared by the streaming jobs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tradeprep.operators.frames import create_local_dataframe
from tradeprep.operators.scratch import materialize_with_metrics, temporary_scratch
from tradeprep.sources.schemas import TRADE_SCHEMA
from tradeprep.sources.warehouse import Warehouse

BATCH_ID_COLUMN = "batch_id"

_LOGGED_BATCHES = 256
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_deliveries(
    spark: SparkSession,
    input_dir: str,
    schema: str = TRADE_SCHEMA,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream Parquet files as they are moved into a directory tree, oldest first."""
    return spark.readStream.schema(schema).load(
        input_dir,
        format="parquet",
        pathGlobFilter="*.parquet",
        recursiveFileLookup=True,
        maxFilesPerTrigger=max_files_per_trigger,
    )


def append_to_table(
    stream_df: DataFrame, warehouse: Warehouse, table: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream to a table using Spark's file sink, whose metadata log ensures exactly-once output."""
    path = f"{warehouse.path(table)}/stream"
    existing = warehouse.find(table)
    if existing and existing.folders != [path]:
        raise ValueError(
            f"{table} is a table that no stream has written; choose another name"
        )
    query = _start_query(
        stream_df.writeStream.format("parquet").option("path", path),
        warehouse,
        table,
        every,
    )
    if not existing:
        warehouse.adopt(table, path, stream_df.schema)
    return query


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Update a table from each micro-batch. ``batch_handler`` must be idempotent, as batches can be replayed."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(warehouse.spark):
            batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_batch_with_cleanup
    )
    return _start_query(writer, warehouse, table, every)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless the session overrides it.

    Spark's default state store keeps all state on the heap, so unbounded state would exhaust memory.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_if_absent(
    warehouse: Warehouse, table: str, schema: str, partition_column: str | None = None
) -> None:
    """Create an empty table if it does not exist, so it can be read before the first batch arrives."""
    if not warehouse.find(table):
        warehouse.replace(
            table,
            create_local_dataframe(warehouse.spark, [], schema),
            None,
            partition_column,
        )


def append_batch(
    warehouse: Warehouse, table: str, df: DataFrame, batch_id: int
) -> None:
    """Write a micro-batch to its own partition, which is overwritten if the batch is replayed."""
    warehouse.replace_partitions(
        table,
        df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("long")),
        BATCH_ID_COLUMN,
    )


def append_to_log(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    compact: Callable[[DataFrame], DataFrame],
) -> None:
    """Append a batch's rows, if any, to a log table, periodically calling ``compact`` to drop obsolete rows.

    Compaction runs when the table has tripled since the last compaction, which bounds write
    amplification, or when it has accumulated enough batches to slow down reads.
    """
    df, metrics = materialize_with_metrics(df, n_rows=F.count("*"))
    if not metrics["n_rows"]:
        return
    version = warehouse.version(table)
    base_rows = version.recipe.get("base_rows") or metrics["n_rows"]
    total_rows = version.recipe.get("rows", 0) + metrics["n_rows"]
    if total_rows < 3 * base_rows and len(version.folders) < _LOGGED_BATCHES:
        warehouse.append(table, df, {"base_rows": base_rows, "rows": total_rows})
        return
    compacted, metrics = materialize_with_metrics(
        compact(warehouse.read(table).unionByName(df)), n_rows=F.count("*")
    )
    warehouse.replace(
        table, compacted, {"base_rows": metrics["n_rows"], "rows": metrics["n_rows"]}
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def _start_query(
    writer: DataStreamWriter, warehouse: Warehouse, table: str, every: str | None
) -> StreamingQuery:
    configured_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return configured_writer.start(
        checkpointLocation=f"{warehouse.path(table)}/_progress"
    )
