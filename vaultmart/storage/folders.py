"""Directory listing and small text file I/O on any file system that Spark supports."""

from collections.abc import Callable, Iterator
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.file_system = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.location = self.file_system.makeQualified(self._to_path(path))
        self.path = self.location.toString()

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries matching a glob pattern, in sorted order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names`` without fetching the others, or None if empty."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def entries(
        self, should_recurse: Callable[[str], bool]
    ) -> Iterator[tuple[str, int | None]]:
        """Recursively yield the path and size of each file.

        Subfolders whose name fails ``should_recurse`` are yielded with size None, not traversed.
        """
        stack = [
            root.getPath() for root in self.file_system.globStatus(self.location) or []
        ]
        while stack:
            for status in self._children(stack.pop()):
                location = status.getPath()
                if status.isFile():
                    yield location.toString(), status.getLen()
                elif should_recurse(location.getName()):
                    stack.append(location)
                else:
                    yield location.toString(), None

    def bytes_in(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subfolder."""
        return self.file_system.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self.file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.file_system.exists(target_path) or not self.file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def _children(self, location):
        """List a folder's entries, or return an empty list if it no longer exists."""
        try:
            return self.file_system.listStatus(location)
        except Py4JJavaError:
            if self.file_system.exists(location):
                raise
            return []

    def _matches(self, pattern: str):
        return self.file_system.globStatus(self._child(pattern)) or []
