"""Access to small control files on any Spark-supported file system: local, HDFS or an object store."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


class FileSystem:
    """Thin wrapper around the Hadoop FileSystem calls used by the jobs."""

    def __init__(self, spark: SparkSession | SparkContext, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(str(root)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a directory."""
        return self._files.isDirectory(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(directory))
        )

    def create_temporary_folder(self, parent: str) -> str:
        """Create a uniquely named temporary directory that is deleted on application exit."""
        temp_dir = self.qualified(f"{parent}/ledgerspark-{uuid4().hex}")
        self._files.mkdirs(self._path(temp_dir))
        self._files.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a uniquely named temporary directory that is deleted on context exit."""
        temp_dir = self._path(self.qualified(f"{parent}/scope-{uuid4().hex}"))
        self._files.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        parent = path.rpartition("/")[0]
        temp_path = self._path(f"{parent}/.draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was written by another run")
