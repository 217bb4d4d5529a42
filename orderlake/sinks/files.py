"""Path operations on the cluster's file system, using the Hadoop FileSystem API."""

import random
import time
from uuid import uuid4

from pyspark.sql import SparkSession

# Temporary files are short-lived, so one this old was orphaned by a crashed job.
ABANDONED_AFTER_SECONDS = 300

# The Parquet codec. Snappy, Spark's default, cannot compress the hexadecimal hashes and ids that dominate order lines.
COMPRESSION = "zstd"


class SharedPath:
    """A minimal ``pathlib``-style wrapper for directory listings and marker files. Not intended for data files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches a glob pattern."""
        return bool(self._fs.globStatus((self / pattern)._path))

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the whole listing in one JVM call, since a call per entry would take seconds for a large directory.
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> bool:
        """Atomically create a file in this directory. Return False if it already exists.

        Outside HDFS, a rename overwrites its target, so it cannot resolve a race. Each writer therefore writes a
        temporary file and then checks for others. Of two concurrent writers, at least one sees the other and backs off.
        """
        target = self / name
        while True:
            temp_file = self / f"_draft-{name}-{uuid4()}"
            temp_file._write(text)
            has_conflict = self._has_rival(temp_file, f"_draft-{name}-*")
            if (
                not has_conflict
                and not target.exists()
                and self._fs.rename(temp_file._path, target._path)
            ):
                return True
            self._fs.delete(temp_file._path, False)
            if target.exists():
                return False
            if not has_conflict:
                raise OSError(f"cannot create {target}")
            time.sleep(random.random())

    def _write(self, text: str) -> None:
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _has_rival(self, temp_file: "SharedPath", pattern: str) -> bool:
        cutoff = (
            self._fs.getFileStatus(temp_file._path).getModificationTime()
            - 1000 * ABANDONED_AFTER_SECONDS
        )
        return (
            sum(
                entry.getModificationTime() >= cutoff
                for entry in self._fs.globStatus((self / pattern)._path)
            )
            > 1
        )
