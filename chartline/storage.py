"""Folder operations used by jobs, on any file system that Spark can access."""

import copy
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_HADOOP = "org.apache.hadoop.fs"


class Folder:
    """A folder on the cluster's storage. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, f"{_HADOOP}.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        root = self._new_path(path)
        self._files = root.getFileSystem(self._settings)
        self.uri: str = self._files.makeQualified(root).toString().rstrip("/")

    def path(self, name: str = "") -> str:
        return f"{self.uri}/{name}"

    def child(self, name: str) -> "Folder":
        return self._elsewhere(self.path(name))

    def parent(self) -> "Folder":
        """Return the parent folder. The root of a file system is its own parent."""
        parent = self._at("").getParent()
        return self if parent is None else self._elsewhere(parent.toString())

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def contains(self, other: "Folder") -> bool:
        """Return whether `other` is this folder or one of its descendants."""
        return other.path().startswith(self.path())

    def shares_store_with(self, other: "Folder") -> bool:
        return self._files.getUri().equals(other._files.getUri())

    def names(self, pattern: str = "*") -> list[str]:
        """List the entries that match a glob pattern, which may include subfolders."""
        paths = (
            entry.getPath().toString().split("/") for entry in self._matches(pattern)
        )
        return ["/".join(parts[-1 - pattern.count("/") :]) for parts in paths]

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of the files that match a glob pattern."""
        return sum(entry.getLen() for entry in self._matches(pattern))

    def holds_data(self) -> bool:
        """Return whether the folder has any entry that Spark's readers would not skip as hidden."""
        if not self.exists():
            return False
        entries = self._files.listStatusIterator(self._at(""))
        while entries.hasNext():
            if not entries.next().getPath().getName().startswith(("_", ".")):
                return True
        return False

    def create(self) -> None:
        self._files.mkdirs(self._at(""))

    def touch(self, name: str) -> None:
        self._files.create(self._at(name)).close()

    def move_into(self, target: "Folder", pattern: str) -> None:
        """Move the entries that match a glob pattern to `target`, rolling back on error."""
        target.create()
        moved = []
        try:
            for name in self.names(pattern):
                if not self._files.rename(self._at(name), target._at(name)):
                    raise OSError(f"could not move {self.path(name)} to {target.uri}")
                moved.append(name)
        except BaseException:
            for name in moved:
                self._files.rename(target._at(name), self._at(name))
            raise

    def move_over(self, name: str, path: str) -> None:
        """Move a file to `path` in a single rename, overwriting any existing file."""
        target = self._new_path(path)
        jvm = self.spark._jvm
        self._files.mkdirs(target.getParent())
        rename_enum = getattr(jvm, f"{_HADOOP}.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = getattr(jvm, f"{_HADOOP}.FileContext")
        file_context = file_context_cls.getFileContext(target.toUri(), self._settings)
        file_context.rename(self._at(name), target, options)

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a unique, hidden staging subfolder, and delete it on exit."""
        staging_root = self.child(f"_staging_{uuid.uuid4().hex}")
        work_folder = staging_root.child("work")
        work_folder.create()
        try:
            yield work_folder
        finally:
            self._files.delete(staging_root._at(""), True)

    def _at(self, name: str):
        return self._new_path(self.path(name))

    def _elsewhere(self, uri: str) -> "Folder":
        other = copy.copy(self)
        other.uri = uri.rstrip("/")
        return other

    def _matches(self, pattern: str):
        return (
            self._files.globStatus(self._new_path(f"{escape_glob(self.uri)}/{pattern}"))
            or ()
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def sibling_path(location: str, suffix: str) -> str:
    """Return the sibling path `<location>__<suffix>`, such as for a quarantine folder."""
    return f"{location.rstrip('/')}__{suffix}"
