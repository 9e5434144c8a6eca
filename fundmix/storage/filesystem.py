"""File operations missing from the DataFrame API, for any Hadoop file system Spark is configured to access."""

import copy
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk. ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path(str(location))
        self._system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._system.makeQualified(root).toString().rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        subfolder = copy.copy(self)
        subfolder.uri = f"{self.uri}/{name}"
        return subfolder

    def _at(self, name: str):
        return self._path(f"{self.uri}/{name}")

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names in this directory or a subdirectory, or an empty list if it does not exist."""
        path = self._at(name)
        if not self._system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(path)
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        path = self._at(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(path) or not self._system.rename(temp_path, path):
            raise FileExistsError(f"{self.uri}/{name}")

    def remove(self, name: str) -> None:
        self._system.delete(self._at(name), True)
