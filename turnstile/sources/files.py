"""File utilities for any Hadoop-compatible file system (HDFS, object store or local)."""

from uuid import uuid4

from pyspark.sql import SparkSession

# The tables are mostly IDs and timestamps, which Snappy, the Parquet default, compresses poorly.
COMPRESSION = "zstd"


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, path: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self._fs.exists(self._path(path)):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(path))
        )

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{path} was created by another writer")


class ManagedFolder(FileSystem):
    """A uniquely named directory under ``parent``. Only managed directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/{uuid4().hex}"

    def remove(self) -> None:
        self._fs.delete(self._path(self.path), True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path(self.path))
