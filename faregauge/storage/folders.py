"""Helpers for small files and directories on the file system Spark is configured to use."""

from uuid import uuid4

from pyspark.sql import SparkSession


def get_modification_time_ms(spark: SparkSession, uri: str) -> int:
    """Return the modification time of the file at a percent-encoded URI, in epoch milliseconds."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.getFileStatus(hadoop_path).getModificationTime()


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def make(self) -> None:
        self._fs.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the directory entries."""
        if not self._fs.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._location)
        )

    def count(self) -> int:
        """Return the number of entries without fetching their names."""
        return (
            len(self._fs.listStatus(self._location))
            if self._fs.exists(self._location)
            else 0
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def write(self, name: str, text: str = "") -> None:
        """Write a file. Empty files are created atomically, so they work as completion markers."""
        stream = self._fs.create(self._entry(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _entry(self, name: str):
        return self._location.suffix(f"/{name}")


class ManagedFolder(Folder):
    """A uniquely named directory, created on initialization. Only these are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")
        self.make()

    def remove(self) -> None:
        self._fs.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._location)
