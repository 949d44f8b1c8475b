"""File system helpers built on the Hadoop FileSystem API, so any URI Spark can read works."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._path_class(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or [] if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def create_marker(self) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._fs.create(self._path, False).close()

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Return a uniquely named subfolder location."""
        return ManagedFolder(self, prefix)


class ManagedFolder(Location):
    """A uniquely named folder owned by this run, and therefore the only deletable Location."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent._spark, f"{parent.uri}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
