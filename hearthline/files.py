"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for use by other libraries."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._system.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a small text file. Fails if the path already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, target: StoragePath) -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def create_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete a directory recursively. Only use on one the caller created during this run."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
