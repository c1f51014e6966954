"""Directory operations on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        """Return the fully qualified path, which resolves identically in every session and catalog."""
        return self._files.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move_in(f"{self.path}/{temp_name}", name)

    def move_in(self, source: str, name: str) -> None:
        """Move a file or directory into this directory, failing if ``name`` already exists."""
        self._files.mkdirs(self._root)
        if self._files.exists(self._entry(name)):
            raise FileExistsError(f"{self.path}/{name}")
        if not self._files.rename(self._hadoop_path(source), self._entry(name)):
            raise OSError(f"could not move {source} to {self.path}/{name}")

    def copy_in(self, source: "Folder", source_name: str, name: str) -> None:
        """Copy a file from ``source`` into this directory."""
        file_util = self._hadoop.FileUtil
        hadoop_conf = self._files.getConf()
        file_util.copy(
            source._files,
            source._entry(source_name),
            self._files,
            self._entry(name),
            False,
            hadoop_conf,
        )

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories that the caller created."""
        self._files.delete(self._root, True)

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
