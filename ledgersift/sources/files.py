"""Helpers for small-file operations and file streaming on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default Spark skips files a week older than the newest one it has seen, which could drop a resent export.
_MAX_FILE_AGE = "36500d"
# Temp files older than this are treated as orphans left by an interrupted application.
_TEMP_FILE_TTL_MS = 10 * 60 * 1000

_created_in_this_run: set[str] = set()


def escape_glob(path: str) -> str:
    """Escape the characters that Spark and Hadoop would read as wildcards."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def build_file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Build a recursive reader that processes each file once, about ``batch_bytes`` per micro-batch if given."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


class Folder:
    """A directory on any Hadoop-compatible file system. Entry names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves consistently across machines and libraries."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.root)).toUri().toASCIIString()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether an entry exists. Defaults to the root directory."""
        return self._fs.exists(self._resolve(name))

    def is_file(self, name: str = "") -> bool:
        """Return whether an entry is a regular file."""
        return self._fs.isFile(self._resolve(name))

    def children(self, name: str) -> list[str]:
        """Return the names in a subfolder, sorted; none if it does not exist."""
        return [status.getPath().getName() for status in self._list(name)]

    def last_child(self, name: str) -> str | None:
        """Return the last name in ``children``, avoiding a JVM round trip per entry."""
        statuses = self._list(name)
        return (
            statuses[len(statuses) - 1].getPath().getName() if len(statuses) else None
        )

    def read_text(self, name: str) -> str:
        """Return the content of a small UTF-8 file."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file, failing if it exists or another writer is creating it.

        Each writer creates a temp file, checks for concurrent writers, and then checks for the target. This order
        ensures that at most one writer proceeds, even on file systems where rename overwrites.
        """
        temp_prefix = f"_drafts/{name.replace('/', '-')}-"
        target_path = self._resolve(name)
        temp_path = self._resolve(temp_prefix + uuid.uuid4().hex)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        mtimes = sorted(
            status.getModificationTime()
            for status in self._glob(f"{escape_glob(temp_prefix)}*")
        )
        has_concurrent_writer = (
            len(mtimes) > 1 and mtimes[-1] - mtimes[-2] < _TEMP_FILE_TTL_MS
        )
        self._fs.mkdirs(target_path.getParent())
        if (
            has_concurrent_writer
            or self.exists(name)
            or not self._fs.rename(temp_path, target_path)
        ):
            self._fs.delete(temp_path, False)
            raise FileExistsError(
                f"Could not create {self.path(name)}: another application is writing here."
            )
        _created_in_this_run.add(self.path(name))

    def new_entry(self, prefix: str) -> str:
        """Generate a unique name starting with ``prefix`` and register it so that this run can ``remove`` it."""
        name = prefix + uuid.uuid4().hex
        _created_in_this_run.add(self.path(name))
        return name

    def remove(self, name: str) -> bool:
        """Delete an entry only if this run created it or its direct parent. Return whether it was deleted."""
        path = self.path(name)
        is_owned = not _created_in_this_run.isdisjoint([path, path.rpartition("/")[0]])
        _created_in_this_run.discard(path)
        return is_owned and self._fs.delete(self._resolve(name), True)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        self._fs.mkdirs(self._resolve(new_name).getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._resolve(name), self._resolve(new_name)
        ):
            raise FileExistsError(
                f"Could not create {self.path(new_name)}: another application is writing here."
            )

    def fingerprint(self, name: str) -> tuple[int, ...]:
        """Return a subdirectory's recursive file count, total size and modification time, for change detection."""
        summary = self._fs.getContentSummary(self._resolve(name))
        status = self._fs.getFileStatus(self._resolve(name))
        return summary.getFileCount(), summary.getLength(), status.getModificationTime()

    def find(self, pattern: str) -> list[str]:
        """Search recursively and return the full paths that match a glob pattern."""
        matches, prefix = [], ""
        while len(self._glob(f"{prefix}*")):
            matches += [
                status.getPath().toString() for status in self._glob(prefix + pattern)
            ]
            prefix += "*/"
        return matches

    def _list(self, name: str) -> Sequence[JavaObject]:
        return self._glob(f"{escape_glob(name)}/*")

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        return self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.root)}/{pattern}")
        )

    def _resolve(self, name: str) -> JavaObject:
        return self._hadoop_path(self.path(name))
