"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, sorted by name."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or []
        ]

    def last_match(self, pattern: str) -> str | None:
        matches = self._fs.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, path: str, target: str) -> None:
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(path), self._path(target)
        ):
            raise FileExistsError(
                f"cannot move {path} to {target}; is another job writing there?"
            )

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        self._fs.deleteOnExit(self._path(path))
