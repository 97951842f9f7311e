"""File system utilities for any Hadoop-compatible storage."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path with a minimal wrapper around the Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def file_size(self) -> int | None:
        """Return the size in bytes, or None if the path is not a file."""
        if not self._files.isFile(self._path):
            return None
        return self._files.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or [] if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the current job created."""
        self._files.delete(self._path, True)

    def write_json(self, name: str, content: object) -> None:
        """Write a small JSON file to the directory, failing if the file already exists."""
        stream = self._files.create((self / name)._path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> dict:
        """Read a small JSON file from the directory."""
        stream = self._files.open((self / name)._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    @contextmanager
    def publishing(self, name: str) -> Iterator["Folder"]:
        """Yield a hidden staging directory and rename it to `name` when the block succeeds.

        The commit is atomic on file systems that support atomic directory renames.
        """
        staging = self / f"_pending-{uuid.uuid4().hex}"
        target = self / name
        yield staging
        if target.exists() or not self._files.rename(staging._path, target._path):
            raise FileExistsError(
                f"cannot publish {target.path}; is another job writing there?"
            )
