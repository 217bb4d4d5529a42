"""Tables for frequent small writes, which are appended and periodically compacted."""

from collections.abc import Collection, Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderlake.operators.columns import Schema, conform_to_schema
from orderlake.operators.groups import get_latest_records
from orderlake.sinks.table import ConcurrentModificationError, Partition, Table

COMPACTION_THRESHOLD = 64


class LogTable:
    """An append-only table with a declared schema that supports concurrent writers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        fold_after: int = COMPACTION_THRESHOLD,
    ):
        self._table = Table(spark, path, schema)
        self._fold_after = fold_after

    def is_empty(self) -> bool:
        return not self._table.folders

    def read(self) -> DataFrame:
        return self._table.read()

    def append(self, df: DataFrame) -> None:
        self._table.append(df)
        if len(self._table.folders) > self._fold_after:
            # A conflict only means that another job has just compacted the table.
            with suppress(ConcurrentModificationError):
                self._table.replace((), self.read().hint("rebalance"), tidied=[None])


class KeyedTable:
    """A merge-on-read sink for streaming upserts, with one row per key.

    An upsert appends each changed row to its ``bucket``, and reads return the latest revision per key. A bucket
    is compacted once it has more than ``fold_after`` writes. With time-based buckets, the cost of a micro-batch
    is proportional to the data it changes, and old rows are not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        bucket: Column,
        fold_after: int = COMPACTION_THRESHOLD,
    ):
        self.path = path
        self._table = Table(
            spark, path, {**schema, "revision": "bigint", "bucket": "string"}, "bucket"
        )
        self._schema = schema
        self._key = list(key)
        self._bucket = bucket.cast("string")
        self._fold_after = fold_after

    def read(self, buckets: Collection[Partition] | None = None) -> DataFrame:
        return conform_to_schema(self._last_revisions(buckets), self._schema)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have at most one row per key. Fails if a concurrent writer commits first."""
        versioned = df.withColumns(
            {"revision": lit(self._table.version + 1), "bucket": self._bucket}
        )
        self._table.append(versioned, based_on=None)
        if to_compact := [
            bucket
            for bucket, n in self._table.writes_per_partition().items()
            if n > self._fold_after
        ]:
            self._table.replace(to_compact, self._last_revisions(to_compact))

    def _last_revisions(self, buckets: Collection[Partition] | None) -> DataFrame:
        value_cols = [name for name in self._table.schema if name not in self._key]
        return get_latest_records(
            self._table.read(buckets), self._key, ["revision"], value_cols
        )
