"""Small-file I/O and folder listings on any Hadoop file system configured in Spark."""

from dataclasses import dataclass
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Each Parquet row group is read by a single task. Answers compress so well that a default-sized
# row group would hold tens of millions of rows.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "250000"}


@dataclass(frozen=True)
class Location:
    """A path on a local disk, HDFS or an object store, accessed with the session's credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self.resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        file_system, path = self.resolve()
        return file_system.makeQualified(path).toString()

    def make_folder(self) -> None:
        """Create this folder and any missing parents, if it doesn't already exist."""
        file_system, path = self.resolve()
        file_system.mkdirs(path)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        file_system, path = self.resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a text file, raising ``FileExistsError`` if the path already exists."""
        file_system, path = self.resolve()
        temp_path = path.getParent().suffix(f"/.{uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(self.path)

    def resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
