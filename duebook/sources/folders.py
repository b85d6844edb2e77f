"""Folder and small-file operations on any file system that the Spark session can access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import basename

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_of(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()
        self._own: set[str] = set()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._path_of(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically, or raise ``FileExistsError`` if it already exists."""
        with self.drafted(name) as temp_path:
            self._write(temp_path, text.encode())

    def make(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)

    def move(self, name: str, new_name: str) -> None:
        """Move an entry within the folder. The target must not exist."""
        source, target = (self._path_of(self._path, path) for path in (name, new_name))
        self._files.mkdirs(target.getParent())
        if self._files.exists(target):
            raise FileExistsError(target.toString())
        if not self._files.rename(source, target):
            raise OSError(f"cannot move {source.toString()} to {target.toString()}")

    def new_entry(self, prefix: str) -> str:
        """Return a new unique path inside the folder."""
        self._own.add(name := f"{prefix}-{uuid.uuid4().hex}")
        return f"{self.uri}/{name}"

    def discard(self, name: str) -> None:
        """Delete an entry if this instance created it; otherwise do nothing."""
        if name in self._own:
            self._own.remove(name)
            self._files.delete(self._path_of(self._path, name), True)

    def discard_own(self) -> None:
        """Delete all entries created by this instance."""
        for name in list(self._own):
            self.discard(name)

    @contextmanager
    def temporary_entry(self, prefix: str) -> Iterator[str]:
        """Yield a ``new_entry`` path that is deleted when the context exits."""
        entry = self.new_entry(prefix)
        try:
            yield entry
        finally:
            self.discard(basename(entry))

    @contextmanager
    def drafted(self, name: str) -> Iterator[str]:
        """Yield a temporary path to write to, and rename it to ``name`` only on success."""
        with self.temporary_entry("draft") as temp_path:
            yield temp_path
            self.move(basename(temp_path), name)
            self._own.add(name)

    @contextmanager
    def session_entry(self, prefix: str) -> Iterator[str]:
        """Yield a ``new_entry`` path to write to, which is deleted when the application exits."""
        entry = self.new_entry(prefix)
        try:
            yield entry
        finally:
            self._files.deleteOnExit(self._path_of(entry))

    def session_file(self, name: str, content: bytes) -> str:
        """Write a small file into a ``session_entry``, and return its path."""
        with self.session_entry("file") as entry:
            self._write(f"{entry}/{name}", content)
        return f"{entry}/{name}"

    def _write(self, uri: str, content: bytes) -> None:
        stream = self._files.create(self._path_of(uri), False)
        try:
            stream.write(content)
        finally:
            stream.close()
