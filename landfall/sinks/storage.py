"""File and directory operations for any Hadoop-compatible file system. No table rows are processed here."""

from __future__ import annotations

import re
import uuid

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``. All Spark readers treat paths as glob patterns."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


class Storage:
    """Wrapper around the Hadoop ``FileSystem`` for ``uri``."""

    def __init__(self, spark: SparkSession, uri: str):
        self._jvm = spark._jvm
        self._path = self._class("org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(uri).getFileSystem(self._settings)

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._files.getFileStatus(self._path(path)).isDirectory()

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """Return sorted glob matches relative to ``folder``, or an empty list if it does not exist."""
        statuses = self._matches(folder, pattern)
        if not statuses:
            return []
        # Join the paths in the JVM to avoid Py4J round trips for each array element.
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            self._class("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
        )

    def count(self, folder: str, pattern: str) -> int:
        """Count glob matches without fetching their paths from the JVM."""
        return len(self._matches(folder, pattern) or ())

    def make_folder(self, path: str) -> None:
        if not self._files.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        destination = self._path(target)
        # Hadoop would silently move the source *into* an existing folder.
        if self._files.exists(destination):
            raise FileExistsError(target)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a small file or folder."""
        file_util = self._class("org.apache.hadoop.fs.FileUtil")
        fs = self._files
        if not file_util.copy(
            fs, self._path(source), fs, self._path(target), False, self._settings
        ):
            raise OSError(f"could not copy {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file, which must not exist yet."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, path: str) -> str | None:
        """Read the first line of a text file without loading the whole file."""
        stream = self._files.open(self._path(path))
        try:
            reader = self._class("java.io.InputStreamReader")(stream, "UTF-8")
            return self._class("java.io.BufferedReader")(reader).readLine()
        finally:
            stream.close()

    def footer_entry(self, path: str, key: str) -> str | None:
        """Read a metadata value from a Parquet footer without starting a Spark job."""
        input_file = self._class(
            "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromPath(self._path(path), self._settings)
        options = (
            self._class("org.apache.parquet.HadoopReadOptions")
            .builder(self._settings)
            .build()
        )
        reader = self._class("org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file, options
        )
        try:
            return reader.getFileMetaData().getKeyValueMetaData().get(key)
        finally:
            reader.close()

    def _matches(self, folder: str, pattern: str) -> JavaArray | None:
        return self._files.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))

    def _class(self, name: str) -> JavaClass:
        return getattr(self._jvm, name)


class TemporaryFolder(Storage):
    """A new, uniquely named folder. This library deletes only these and paths tracked by ``RunOwnedPaths``."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/{uuid.uuid4().hex}"
        self.make_folder(self.path)
        self._made = self._path(self.path)

    def discard(self) -> None:
        self._files.delete(self._made, True)


class RunOwnedPaths(Storage):
    """Tracks the folders and files this instance marked as written by its run, even after they are moved.

    Folders are identified by a marker file, and files by their size and modification time in milliseconds.
    """

    def __init__(self, spark: SparkSession, uri: str):
        super().__init__(spark, uri)
        self._marker = f"_written-by-{uuid.uuid4().hex}"
        self._own_files: set[tuple[int, int]] = set()

    def mark_folder(self, folder: str) -> None:
        self.write_text(f"{folder}/{self._marker}", "")

    def mark_file(self, path: str) -> None:
        self._own_files.add(self._identity(path))

    def discard_folder(self, folder: str) -> bool:
        """Delete ``folder`` if this run owns it, and return whether it was deleted.

        Folders with non-empty subfolders are skipped, since those could belong to another run.
        """
        is_owned = self.exists(f"{folder}/{self._marker}") and not self.count(
            folder, "*/*"
        )
        return is_owned and self._files.delete(self._path(folder), True)

    def discard_file(self, path: str) -> bool:
        """Delete ``path`` if it is a file this run owns, and return whether it was deleted."""
        return self._identity(path) in self._own_files and self._files.delete(
            self._path(path), False
        )

    def _identity(self, path: str) -> tuple[int, int] | None:
        status = self._files.getFileStatus(self._path(path))
        return (
            (status.getLen(), status.getModificationTime()) if status.isFile() else None
        )
