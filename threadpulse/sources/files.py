"""File utilities that work on any file system Spark supports."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class PathSize(NamedTuple):
    """The file count and total bytes under a path."""

    n_files: int
    n_bytes: int


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` as Parquet to a path that does not exist yet, and read them back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_on_local_disk(self) -> bool:
        """Return whether the path is on the local file system."""
        return self._files.getUri().getScheme() == "file"

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self._files.exists(self._root):
            return []
        # Fetch all paths from the JVM as one string to avoid a Py4J call per entry.
        statuses = self._files.listStatus(self._root)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def size(self) -> PathSize:
        """Return the recursive file count and total bytes. A file path counts as one file."""
        summary = self._files.getContentSummary(self._root)
        return PathSize(summary.getFileCount(), summary.getLength())

    def has(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists in the directory."""
        return self._files.exists(self._entry(name))

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def delete(self, name: str) -> None:
        """Delete an entry recursively. Only use this on data that the caller wrote."""
        if not self._files.delete(self._entry(name), True):
            raise OSError(f"could not delete {name} from {self.path}")

    def move(self, name: str, target: Folder) -> None:
        """Move an entry to another directory on the same file system."""
        if not self._files.rename(self._entry(name), target._entry(name)):
            raise OSError(f"could not move {name} from {self.path} to {target.path}")

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
