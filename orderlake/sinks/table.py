"""Versioned Parquet tables with atomic commits.

An in-place Parquet overwrite deletes before it renames, so a job that fails midway loses partitions.
Instead, Spark writes each change to a new directory, and a small manifest file then lists the
directories that make up the table::

    data/write=<id>/business_date=<day>/part-*.parquet
    versions/7.txt

A job that fails before committing leaves the table unchanged, a job can read the partitions it is
replacing, and earlier versions stay readable. Files are never deleted: see ``Table.unused_folders``.
"""

from collections import Counter
from collections.abc import Collection, Iterable
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.columns import Schema, conform_to_schema, to_ddl
from orderlake.session import setting
from orderlake.sinks.files import COMPRESSION, SharedPath

Day = date | None
Partition = Day | str

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A task that writes at most this many partitions uses concurrent writers instead of sorting its rows first.
_MAX_OPEN_FILES = 8


class ConcurrentModificationError(RuntimeError):
    """Another job modified the same partitions first. Nothing was committed; rerun the job."""


def collect_distinct_days(df: DataFrame, column: str = "business_date") -> set[Day]:
    """Collect the distinct dates in ``column``. The result size depends on the date range, not the row count."""
    return {day for (day,) in df.select(column).distinct().collect()}


class Table:
    """A table snapshot, by default the latest version, that advances with each commit made through it.

    ``partition_column`` holds dates or simple strings. An unpartitioned table has the single partition ``None``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_column: str | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_column = partition_column
        self._data = SharedPath(spark, f"{path}/data")
        self._versions = SharedPath(spark, f"{path}/versions")
        self.version = self._latest_version() if version is None else version
        self.folders = self._folders_at(self.version)

    def partitions(self) -> set[Partition]:
        return set(self.writes_per_partition())

    def writes_per_partition(self) -> Counter[Partition]:
        return Counter(map(self._partition_of, self.folders))

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or prune the file listing and scan to the given ``partitions``."""
        return self._scan(
            self.folders if partitions is None else self._folders_of(partitions)
        )

    def read_since(self, version: int) -> DataFrame:
        """Read the rows in this snapshot that were written after ``version``."""
        return self._scan(self.folders - self._folders_at(version))

    def read_until(self, version: int) -> DataFrame:
        """Read the rows in this snapshot that were written at or before ``version``."""
        return self._scan(self.folders & self._folders_at(version))

    def append(
        self,
        df: DataFrame,
        based_on: Collection[Partition] | None = (),
        arranged: bool = False,
    ) -> int:
        """Append ``df`` and return the number of rows written.

        The commit fails if another job modified a partition in ``based_on`` (``None`` means any partition).
        Set ``arranged`` if ``df`` is already partitioned for writing, to skip the shuffle.
        """
        df = conform_to_schema(df, self.schema)
        new_folders, row_count = self._write(df if arranged else self._distributed(df))
        self._publish(added=new_folders, removed=set(), based_on=based_on)
        return row_count

    def replace(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        tidied: Collection[Partition] = (),
        carried: DataFrame | None = None,
    ) -> int:
        """Atomically drop ``partitions``, including those with no rows in ``df``, and add ``df``.

        Partitions in ``tidied`` are also replaced, but concurrent appends to them are preserved,
        so a long compaction can run alongside a frequent load.

        Rows in ``carried`` are also written. They come directly from the table's files, so they need no shuffle.
        """
        df = self._distributed(conform_to_schema(df, self.schema))
        new_folders, count = self._write(
            df if carried is None else df.union(conform_to_schema(carried, self.schema))
        )
        self._publish(
            added=new_folders,
            removed=self._folders_of({*partitions, *tidied}),
            based_on=partitions,
        )
        return count

    def overwrite(self, df: DataFrame) -> int:
        return self.replace(self.partitions() | {None}, df)

    def delete(self, partitions: Collection[Partition]) -> None:
        """Drop whole partitions as a metadata-only operation."""
        self._publish(
            added=set(), removed=self._folders_of(partitions), based_on=partitions
        )

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List directories unreferenced by the last ``keep_versions`` versions, for cleanup between runs."""
        referenced = set().union(
            *map(self._folders_at, self.versions()[-max(keep_versions, 1) :])
        )
        existing = set().union(*map(self._folders_in, self._data.names()))
        return [f"{self._data}/{folder}" for folder in sorted(existing - referenced)]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self._data}/{folder}" for folder in sorted(folders)]
        if not paths:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate downstream joins.
            return self.spark.createDataFrame([], to_ddl(self.schema)).limit(0)
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", str(self._data)
        )
        return conform_to_schema(reader.parquet(*paths), self.schema)

    def _write(self, df: DataFrame) -> tuple[set[str], int]:
        write_folder = f"write={uuid4()}"
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("count"))
        with setting(
            df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(_MAX_OPEN_FILES),
        ):
            self._writer(observed_df).parquet(
                f"{self._data}/{write_folder}", partitionBy=self.partition_column
            )
        row_count = observation.get["count"]
        return (self._folders_in(write_folder) if row_count else set()), row_count

    def _distributed(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files while still splitting skewed partitions."""
        return (
            df.hint("rebalance", self.partition_column) if self.partition_column else df
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.option("compression", COMPRESSION)

    def _publish(
        self, added: set[str], removed: set[str], based_on: Collection[Partition] | None
    ) -> None:
        """Commit with optimistic concurrency on top of the latest version, which may be newer than this snapshot."""
        while True:
            version = self._latest_version()
            current = self._folders_at(version)
            changed = map(self._partition_of, current ^ self.folders)
            if removed - current or any(
                based_on is None or partition in based_on for partition in changed
            ):
                raise ConcurrentModificationError(
                    f"{self._data} has changed since version {self.version}"
                )
            folders = (current - removed) | added
            if folders == current:
                break
            version += 1
            if self._versions.add_file(f"{version}.txt", "\n".join(sorted(folders))):
                break
        self.version, self.folders = version, folders

    def _folders_of(self, partitions: Collection[Partition]) -> set[str]:
        return {
            folder
            for folder in self.folders
            if self._partition_of(folder) in partitions
        }

    def _folders_in(self, write_folder: str) -> set[str]:
        if not self.partition_column:
            return {write_folder}
        names = (self._data / write_folder).names()
        return {
            f"{write_folder}/{name}"
            for name in names
            if name.startswith(f"{self.partition_column}=")
        }

    def _folders_at(self, version: int) -> set[str]:
        return (
            set((self._versions / f"{version}.txt").read_text().split())
            if version
            else set()
        )

    def _partition_of(self, folder: str) -> Partition:
        value = folder.partition("/")[2].partition("=")[2]
        if value in ("", _NULL_PARTITION):
            return None
        return (
            date.fromisoformat(value)
            if self.schema[self.partition_column] == "date"
            else value
        )

    def versions(self) -> list[int]:
        """Return the version numbers in ascending order. Expired versions may leave gaps."""
        return sorted(
            int(name.removesuffix(".txt"))
            for name in self._versions.names()
            if name[0].isdigit()
        )

    def _latest_version(self) -> int:
        return max(self.versions(), default=0)
