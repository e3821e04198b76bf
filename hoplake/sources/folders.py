"""Folder and marker file operations on any file system that Spark supports."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system's scheme and authority."""
        return self._file_system.makeQualified(self._location).toString()

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def mark(self, name: str) -> None:
        """Create a marker file. It has no content, so it cannot be partially written."""
        self._file_system.create(self._location.suffix(f"/{name}"), True).close()

    @contextmanager
    def marked(self, name: str) -> Iterator[None]:
        """Create a new marker file and delete it on exit, unless the block raises."""
        marker = self._location.suffix(f"/{name}")
        self._file_system.create(marker, False).close()
        yield
        if not self._file_system.delete(marker, False):
            raise OSError(f"Could not remove the marker {name} in {self.path}")

    @contextmanager
    def temporary_child(self) -> Iterator["Folder"]:
        """Create a temporary subfolder and delete it on exit, unless the block raises."""
        child = self.child(uuid4().hex)
        child.create()
        yield child
        self._file_system.delete(child._location, True)
