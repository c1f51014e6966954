"""Direct file I/O from Spark tasks, on a shared mount or any filesystem that Arrow supports.

Each task attempt writes to a unique file name and returns that name as a row. Spark commits those
rows as the folder's manifest, so files from failed or duplicate attempts are never read.
"""

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tradeprep.operators.limits import get_shuffle_partitions
from tradeprep.sources.files import Folder

_MANIFEST = "manifest"


def validate_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the output folder's absolute path, or raise if it already contains a manifest."""
    target = Folder(spark, folder)
    if _MANIFEST in target.names():
        raise FileExistsError(f"{folder} already holds an output")
    return target.absolute_path()


def new_file_stem() -> str:
    """Generate a file stem that is unique across task attempts and sorts by partition id."""
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"


def create(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_mapped(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random access, using a memory map locally or range reads on remote storage."""
    filesystem, path = _resolve_filesystem(folder)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(f"{path}/{name}")
    return filesystem.open_input_file(f"{path}/{name}")


def write_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Commit the output by writing its file manifest, and return the manifest."""
    files.write.parquet(f"{folder}/{_MANIFEST}")
    return files.sparkSession.read.schema(files.schema).parquet(f"{folder}/{_MANIFEST}")


def read_manifest(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    """Return the folder's absolute path and its manifest, repartitioned for parallel reads."""
    path = Folder(spark, folder).absolute_path()
    return path, spark.read.parquet(f"{path}/{_MANIFEST}").repartition(
        get_shuffle_partitions(spark)
    )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", folder)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
