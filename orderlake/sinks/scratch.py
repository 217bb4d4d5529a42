"""Scratch storage for intermediate results that survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import setting
from orderlake.sinks.files import COMPRESSION, SharedPath


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
    return sc.getCheckpointDir()


class Scratch(SharedPath):
    """A new folder of its own under the cluster's ``spark.checkpoint.dir``.

    Used in a ``with`` block it is removed at the end. Otherwise it stays, for results that are
    handed on lazily.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{_get_shared_root(spark).rstrip('/')}/orderlake-{uuid4().hex}"
        )

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._path, True)

    def path(self, name: str) -> str:
        return f"{self}/{name}"

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back.

        This truncates the lineage, enables column pruning downstream, and gives the optimizer the actual
        size, so it only broadcasts results that really are small. Upstream shuffle files are no longer
        needed and are cleaned up immediately rather than at a later garbage collection.
        """
        path = self.path(uuid4().hex)
        with setting(
            df.sparkSession,
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
            "true",
        ):
            df.write.parquet(path, partitionBy=partition_by, compression=COMPRESSION)
        return df.sparkSession.read.schema(df.schema).parquet(path)
