"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import logging
import os
from uuid import uuid4

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)


class Folder:
    """A folder on any Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder, recursively."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_bytes(self, name: str, offset: int, max_bytes: int) -> bytes:
        stream = self._fs.open(self._child(name))
        try:
            stream.seek(offset)
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".{name}.{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        was_created = self._claim(temp_path, self._child(name))
        self._fs.delete(temp_path, False)
        if not was_created:
            raise FileExistsError(f"{self}/{name}")

    def _claim(self, temp_path, target_path) -> bool:
        """Link or rename a temporary file to ``target_path`` if absent. Return True on success.

        Local file systems use a hard link, because a rename would overwrite an existing file.
        """
        if target_path.toUri().getScheme() == "file":
            try:
                os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
                return True
            except FileExistsError:
                return False
            except OSError:
                _log.debug(
                    "%s has no hard links, so only a look precedes the rename", self
                )
        return not self._fs.exists(target_path) and self._fs.rename(
            temp_path, target_path
        )

    def _child(self, name: str):
        return self._new_path(self._path, name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
