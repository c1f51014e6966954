"""Versioned Parquet tables with atomic commits.

An in-place overwrite loses the old table if the job fails midway, and cannot read the table it
replaces. Instead, every write goes to a new directory. A small manifest then commits it as the
table's current version, and the catalog entry is updated to point at it::

    <location>/<table>/write_id=<id>/[<column>=<value>/]part-*.parquet
    <location>/<table>/_versions/0000000007.json

A failure between the commit and the catalog update leaves the catalog stale, so jobs start by calling
``register_all``. This module never deletes data: ``unused_folders`` lists what a retention job may
remove. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeprep.config import DEFAULT_DATABASE
from tradeprep.operators.scratch import new_scratch_database, new_scratch_path
from tradeprep.sources.catalog import CatalogEntry, identifier, get_visible_columns
from tradeprep.sources.files import Folder

Lineage = dict[str, Any]

# Uses Hive-style partition naming so that one scan can read partitions from multiple writes.
_WRITE_PREFIX = "write_id=w"
_CODEC_KEY = "spark.sql.parquet.compression.codec"


class MissingTableError(LookupError):
    """Raised when a required table has not been built yet."""


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one committed version of a table.

    Attributes:
        id: Unique identifier used to reference this version in lineage metadata.
        number: Sequential version number, starting at 1.
        schema: The table schema in Spark's JSON format.
        folders: Data directories, one per partition per write.
        partition_column: The partition column, if any.
        recipe: Lineage metadata: the inputs and parameters that produced this version.
        run: The number of the rebuild that produced this version, if any.
        linked_to: The referenced catalog table or view, if this version has no files of its own.
    """

    id: str
    number: int
    schema: dict[str, Any]
    folders: list[str]
    partition_column: str | None
    recipe: Lineage
    run: int | None
    linked_to: str | None = None


class Warehouse:
    """Versioned tables stored under one location and exposed in SQL as ``<database>.<table>``."""

    def __init__(
        self, spark: SparkSession, location: str, database: str = DEFAULT_DATABASE
    ) -> None:
        self.spark = spark
        self.location = Folder(spark, str(location)).absolute_path()
        self.database = database
        # Set by a rebuild so that its run number is recorded with every version it commits.
        self.run: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory for one-off runs."""
        return cls(spark, new_scratch_path(spark), new_scratch_database())

    def find(self, name: str) -> TableVersion | None:
        """Return the table's current version, or None if no version has been committed."""
        manifests = [
            file_name
            for file_name in self._records(name).names()
            if file_name.endswith(".json")
        ]
        return self._recorded(name, manifests[-1]) if manifests else None

    def version(self, name: str) -> TableVersion:
        """Return the table's current version, or raise ``MissingTableError``."""
        version = self.find(name)
        if version is None:
            raise MissingTableError(
                f"there is no finished table {name} in {self.location}"
            )
        return version

    def read(
        self,
        name: str,
        version_number: int | None = None,
        partitions: Column | None = None,
    ) -> DataFrame:
        """Read a snapshot of a table. The DataFrame remains valid after the table is replaced.

        Args:
            name: The table name.
            version_number: An earlier version to read instead of the current one.
            partitions: A filter on the partition column, which may be hidden.
        """
        version = (
            self._recorded(name, _version_file_name(version_number))
            if version_number
            else self.version(name)
        )
        schema = StructType.fromJson(version.schema)
        if version.linked_to:
            df = self.spark.table(version.linked_to)
        elif version.partition_column:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path(name))
                .parquet(*version.folders)
            )
        else:
            return self.spark.read.schema(schema).parquet(*version.folders)
        df = df if partitions is None else df.filter(partitions)
        return df.select(
            *map(identifier, get_visible_columns(schema, version.partition_column))
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        lineage: Lineage | None = None,
        partition_column: str | None = None,
        version_id: str | None = None,
    ) -> TableVersion:
        """Overwrite a table with ``df``, which may be derived from the table itself."""
        folders = self._write(name, df, partition_column)
        return self._commit(
            name, df.schema, folders, partition_column, lineage, version_id
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.replace(name, df)
        return self.read(name)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_column: str,
        lineage: Lineage | None = None,
    ) -> TableVersion:
        """Overwrite or add only the partitions present in ``df`` (dynamic partition overwrite)."""
        current = self.find(name)
        _require_matching_layout(name, current, df, partition_column)
        new_folders = self._write(name, df, partition_column)
        if current and not new_folders and current.recipe == (lineage or {}):
            return current
        replaced = set(map(posixpath.basename, new_folders))
        retained = [
            path
            for path in (current.folders if current else [])
            if posixpath.basename(path) not in replaced
        ]
        return self._commit(
            name, df.schema, retained + new_folders, partition_column, lineage
        )

    def append(
        self, name: str, df: DataFrame, lineage: Lineage | None = None
    ) -> TableVersion:
        """Append rows to a table without rewriting existing files."""
        current = self.version(name)
        _require_matching_layout(name, current, df, current.partition_column)
        if not all(
            folder.startswith(f"{self.path(name)}/{_WRITE_PREFIX}")
            for folder in current.folders
        ):
            raise ValueError(
                f"{name} lies outside the warehouse; load it before adding to it"
            )
        folders = current.folders + self._write(name, df, current.partition_column)
        return self._commit(name, df.schema, folders, current.partition_column, lineage)

    def link(
        self, name: str, catalog_name: str, columns: Sequence[str]
    ) -> TableVersion:
        """Create a read-only reference to the given columns of a catalog table or view."""
        schema = self.spark.table(catalog_name).select(*map(identifier, columns)).schema
        return self._commit(name, schema, [], linked_to=catalog_name)

    def adopt(
        self, name: str, path: str, schema: StructType | None = None
    ) -> TableVersion:
        """Register existing Parquet data as a table in place. Call again if its files change."""
        schema = schema or self.spark.read.parquet(path).schema
        return self._commit(name, schema, [Folder(self.spark, path).absolute_path()])

    def path(self, name: str) -> str:
        """Return the table's root directory."""
        return f"{self.location}/{name}"

    def qualified_name(self, name: str) -> str:
        """Return the table's qualified SQL name."""
        return self._entry(name).qualified_name

    def table_names(self) -> list[str]:
        """List the tables that have a committed version."""
        return [
            name
            for name in Folder(self.spark, self.location).names()
            if self.find(name)
        ]

    def register_all(self) -> None:
        """Sync the catalog to each table's current version. Needed after a failure or without a metastore."""
        for name in self.table_names():
            if not (version := self.version(name)).linked_to:
                self._entry(name).require_own()
                self._register(name, version)

    def unused_folders(self, name: str) -> list[str]:
        """List superseded and uncommitted write directories that the current version does not reference."""
        version = self.find(name)
        write_dirs = [
            f"{self.path(name)}/{entry}"
            for entry in Folder(self.spark, self.path(name)).names()
            if entry.startswith(_WRITE_PREFIX)
        ]
        referenced = set(version.folders if version else [])
        referenced |= {posixpath.dirname(folder) for folder in referenced}
        return [write_dir for write_dir in write_dirs if write_dir not in referenced]

    def _write(
        self, name: str, df: DataFrame, partition_column: str | None
    ) -> list[str]:
        path = f"{self.path(name)}/{_WRITE_PREFIX}{uuid.uuid4().hex}"
        # Every version stays on disk, and Zstandard compresses addresses and amounts much better than Snappy.
        codec = self.spark.conf.get(_CODEC_KEY, None) or "zstd"
        df.write.parquet(path, partitionBy=partition_column, compression=codec)
        if not partition_column:
            return [path]
        entries = Folder(self.spark, path).names()
        return [
            f"{path}/{entry}"
            for entry in entries
            if entry.startswith(f"{partition_column}=")
        ]

    def _commit(
        self,
        name: str,
        schema: StructType,
        folders: list[str],
        partition_column: str | None = None,
        lineage: Lineage | None = None,
        version_id: str | None = None,
        linked_to: str | None = None,
    ) -> TableVersion:
        if not linked_to:
            self._entry(name).require_own()
        current = self.find(name)
        new_version = TableVersion(
            id=version_id or uuid.uuid4().hex,
            number=current.number + 1 if current else 1,
            schema=_serialize_schema(schema),
            folders=folders,
            partition_column=partition_column,
            recipe=lineage or {},
            run=self.run,
            linked_to=linked_to,
        )
        self._records(name).create_text(
            _version_file_name(new_version.number), json.dumps(asdict(new_version))
        )
        if not linked_to:
            self._register(name, new_version)
        return new_version

    def _register(self, name: str, version: TableVersion) -> None:
        schema = StructType.fromJson(version.schema)
        self._entry(name).point_at(
            self.path(name),
            version.folders,
            schema,
            version.partition_column,
            version.id,
        )

    def _entry(self, name: str) -> CatalogEntry:
        return CatalogEntry(self.spark, self.database, name)

    def _recorded(self, name: str, manifest_name: str) -> TableVersion:
        return TableVersion(**json.loads(self._records(name).read_text(manifest_name)))

    def _records(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path(name)}/_versions")


def _serialize_schema(schema: StructType) -> dict[str, Any]:
    return schema.toNullable().jsonValue()


def _version_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"


def _require_matching_layout(
    name: str, current: TableVersion | None, df: DataFrame, partition_column: str | None
) -> None:
    if current and current.linked_to:
        raise ValueError(f"{name} stands for {current.linked_to}, which is only read")
    if current and (current.partition_column, current.schema) != (
        partition_column,
        _serialize_schema(df.schema),
    ):
        raise ValueError(f"the rows do not have the columns and partitioning of {name}")
