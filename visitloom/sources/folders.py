"""Folder utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import SparkSession


def check_name(name: str) -> str:
    """Return `name` if it is safe to use as a path segment; otherwise raise `ValueError`."""
    if not re.fullmatch("[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"a name may only hold letters, digits, '_', '.' and '-': {name!r}"
        )
    return name


@dataclass(frozen=True)
class Folder:
    """A path on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, with scheme and authority, so it resolves the same way on every node."""
        fs, path = self._locate()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._locate()
        return fs.isFile(path)

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        fs, path = self._locate()
        return (
            [entry.getPath().getName() for entry in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )

    def partitions(self, column: str) -> dict[str, "Folder"]:
        """Return the partition folders for `column`, keyed by partition value as a string."""
        prefix = f"{column}="
        return {
            name.removeprefix(prefix): self.child(name)
            for name in self.names()
            if name.startswith(prefix)
        }

    def modified(self) -> int:
        fs, path = self._locate()
        return fs.getFileStatus(path).getModificationTime()

    def add_marker(self, name: str, text: str = "") -> None:
        """Atomically create a marker file, failing if it already exists."""
        fs, temp_path = self.child(f"_draft-{uuid.uuid4().hex}")._locate()
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        marker = self.child(name)
        if marker.exists() or not fs.rename(temp_path, marker._locate()[1]):
            raise FileExistsError(marker.path)

    def read_marker(self, name: str) -> str:
        fs, path = self.child(name)._locate()
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def make_temporary_child(self, prefix: str) -> "Folder":
        """Create a uniquely named temporary subfolder. Only that subfolder is deleted on application exit."""
        return ManagedDirectory(self, prefix).remove_at_exit()

    @contextmanager
    def scoped_child(self, prefix: str) -> Iterator["Folder"]:
        """Yield a new, uniquely named temporary subfolder. Only that subfolder is deleted on context exit."""
        temp_dir = ManagedDirectory(self, prefix)
        try:
            yield temp_dir.remove_at_exit()
        finally:
            temp_dir.remove()

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedDirectory:
    """A uniquely named folder created and owned by this object. Only managed folders support deletion."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self._folder = parent.child(self.name)
        fs, path = self._folder._locate()
        fs.mkdirs(path)

    def remove_at_exit(self) -> Folder:
        fs, path = self._folder._locate()
        fs.deleteOnExit(path)
        return self._folder

    def remove(self, *segments: str) -> None:
        """Recursively delete the folder, or only the subfolder at the given relative path `segments`."""
        fs, path = reduce(Folder.child, segments, self._folder)._locate()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)
