"""Directory listing and marker file helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._to_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def child(self, name: str) -> Folder:
        """Return the subdirectory with the given name."""
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Check whether the directory exists, without listing it."""
        return self._files.exists(self._location)

    def has(self, name: str) -> bool:
        """Check whether the directory contains an entry with the given name."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise ``FileExistsError`` if the target exists or the rename fails."""
        if self.has(new_name) or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the caller created in this run."""
        self._files.delete(self._location, True)

    def _entry(self, name: str):
        return self._to_path(self._location, name)
