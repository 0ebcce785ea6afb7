"""Directory listing and small-file I/O on any file system Spark supports: local, HDFS or an object store."""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

# Entries that Spark creates in a table or model directory, including those left by an incomplete write.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|\w+=.*|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc|metadata|stages"
)


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the directory does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries(pattern))

    def count(self, pattern: str) -> int:
        """Count matching entries. Much faster than :meth:`names` on large directories, as entries stay in the JVM."""
        return len(self._entries(pattern))

    def size_bytes(self) -> int:
        return self._file_system.getContentSummary(self._path).getLength()

    def check_replaceable(self) -> None:
        """Raise if the directory contains anything but Spark output, to guard against a mistyped output path."""
        unexpected_names = [
            name for name in self.names() if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
        ]
        if unexpected_names:
            raise FileExistsError(
                f"Not replacing {self._path.toString()}: Spark did not write {unexpected_names[0]!r}."
            )

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._hadoop.Path(self._path, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, contents: bytes) -> None:
        """Create a new file atomically by writing to a temporary path and renaming it."""
        temp_path, target_path = (
            self._hadoop.Path(self._path, filename)
            for filename in (f".{name}.draft", name)
        )
        stream = self._file_system.create(temp_path)
        try:
            stream.write(contents)
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _entries(self, pattern: str) -> Sequence:
        if not self._file_system.exists(self._path):
            return []
        return self._file_system.listStatus(
            self._path, self._hadoop.GlobFilter(pattern)
        )
