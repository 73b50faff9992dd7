"""File system operations that Spark has no API for, on any Hadoop-compatible store."""

import re
import uuid

from pyspark.sql import SparkSession

TEMP_FILE_PREFIX = "_draft-"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on the Hadoop file system that Spark resolves for the given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(hadoop_path).toString()

    @property
    def uri(self) -> str:
        """The folder's path as a percent-encoded URI."""
        return self._to_path(self.path).toUri().toASCIIString()

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder with the given name."""
        return self._fs.exists(self._child(name))

    def matching(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern, relative to this folder."""
        statuses = (
            self._fs.globStatus(self._to_path(f"{escape_glob(self.path)}/{pattern}"))
            or []
        )
        return [
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses
        ]

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it exists."""
        temp_path = self._child(f"{TEMP_FILE_PREFIX}{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._to_path(self.path), True)

    def count_numbered(self, template: str) -> int:
        """Count files named ``template.format(n)`` using exponential search.

        Assumes the files are numbered consecutively from 1.
        """
        low, high = 0, 1
        while self.has(template.format(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self.has(template.format(mid)):
                low = mid
            else:
                high = mid
        return low
