"""Catalog entries that switch to a new set of files in a single statement.

A single directory is registered as an external table and switched with ``SET LOCATION``. Multiple
directories cannot be swapped atomically, so they are registered as a new backing table and a view is
repointed to it. Every step is idempotent, so retrying with the same files repairs a partial update.
"""

import posixpath
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BACKING_PROPERTY = "tradeprep.backing"
_FOLDER_COLUMN = "_folder"


class CatalogEntry:
    """The external table or view that exposes a warehouse table to SQL users."""

    def __init__(self, spark: SparkSession, database: str, name: str) -> None:
        self._spark = spark
        self._database = database
        self._name = name
        self.qualified_name = self._qualified(name)

    def require_own(self) -> None:
        """Raise if the entry is a managed table (its files would be lost) or a view we did not create."""
        table_type = self._kind()
        if table_type not in (None, "EXTERNAL") and not (
            table_type == "VIEW" and self._backing()
        ):
            raise ValueError(
                f"the catalog already has a different table called {self.qualified_name}"
            )

    def point_at(
        self,
        root: str,
        folders: Sequence[str],
        schema: StructType,
        partition_column: str | None,
        version_id: str,
    ) -> None:
        """Point the entry at the given data directories of the table stored under ``root``.

        The entry stays available, except briefly when a single-directory table changes schema or layout.
        """
        sql, table_type = self._spark.sql, self._kind()
        location = _quote_sql_literal(posixpath.dirname(root))
        sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(self._database)} LOCATION {location}"
        )
        if len(folders) == 1 and not partition_column:
            if table_type is None:
                self._create(self.qualified_name, root, folders, schema, None)
                return
            if (
                table_type == "EXTERNAL"
                and self._spark.table(self.qualified_name).schema == schema
            ):
                sql(
                    f"ALTER TABLE {self.qualified_name} SET LOCATION {_quote_sql_literal(folders[0])}"
                )
                return

        old_table = self._backing() if table_type == "VIEW" else None
        new_table = f"{self._name}__{version_id}"
        if old_table == new_table:
            return
        self._create(
            self._qualified(new_table), root, folders, schema, partition_column
        )
        select_list = ", ".join(
            map(identifier, get_visible_columns(schema, partition_column))
        )
        query = f"SELECT {select_list} FROM {self._qualified(new_table)}"
        properties = f"TBLPROPERTIES ({_quote_sql_literal(_BACKING_PROPERTY)} = {_quote_sql_literal(new_table)})"
        if old_table:
            sql(f"ALTER VIEW {self.qualified_name} AS {query}")
            sql(f"DROP TABLE IF EXISTS {self._qualified(old_table)}")
            sql(f"ALTER VIEW {self.qualified_name} SET {properties}")
        else:
            sql(f"DROP TABLE IF EXISTS {self.qualified_name}")
            sql(f"CREATE VIEW {self.qualified_name} {properties} AS {query}")

    def _create(
        self,
        table: str,
        root: str,
        folders: Sequence[str],
        schema: StructType,
        partition_column: str | None,
    ) -> None:
        sql = self._spark.sql
        create_clause = f"CREATE TABLE IF NOT EXISTS {table}"
        if len(folders) == 1 and not partition_column:
            sql(
                f"{create_clause} ({schema.toDDL()}) USING parquet LOCATION {_quote_sql_literal(folders[0])}"
            )
            return
        # Register each directory as its own partition, since appends create several per partition value.
        keys = ", ".join(
            map(identifier, filter(None, [partition_column, _FOLDER_COLUMN]))
        )
        columns = f"{schema.toDDL()}, {identifier(_FOLDER_COLUMN)} INT"
        sql(
            f"{create_clause} ({columns}) USING parquet PARTITIONED BY ({keys}) LOCATION {_quote_sql_literal(root)}"
        )
        clauses = [
            _partition_clause(index, folder, partition_column)
            for index, folder in enumerate(folders)
        ]
        if clauses:
            sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(clauses)}")

    def _kind(self) -> str | None:
        catalog = self._spark.catalog
        return (
            catalog.getTable(self.qualified_name).tableType
            if catalog.tableExists(self.qualified_name)
            else None
        )

    def _backing(self) -> str | None:
        return dict(
            self._spark.sql(f"SHOW TBLPROPERTIES {self.qualified_name}").collect()
        ).get(_BACKING_PROPERTY)

    def _qualified(self, name: str) -> str:
        return f"{identifier(self._database)}.{identifier(name)}"


def get_visible_columns(schema: StructType, partition_column: str | None) -> list[str]:
    """Return the column names, excluding a hidden (underscore-prefixed) partition column."""
    return [
        name
        for name in schema.names
        if name != partition_column or not name.startswith("_")
    ]


def identifier(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _partition_clause(index: int, folder: str, column: str | None) -> str:
    spec = f"{identifier(_FOLDER_COLUMN)} = {index}"
    if column:
        value = posixpath.basename(folder).split("=", 1)[1]
        spec = f"{identifier(column)} = {'null' if value == _NULL_PARTITION else _quote_sql_literal(unquote(value))}, {spec}"
    return f"PARTITION ({spec}) LOCATION {_quote_sql_literal(folder)}"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
