"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A base path on any Hadoop-compatible file system. Names passed to methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not use Hadoop's default file system."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._at(name))

    def is_file(self) -> bool:
        """Return whether the base path is a file."""
        return self._fs.isFile(self._at(""))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._at(""))

    def children(self, name: str = "") -> list[str]:
        """Return the names of a directory's direct children, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(
                f"Cannot create {self.path}/{new_name}; is another job writing there?"
            )
