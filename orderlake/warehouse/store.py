"""Warehouse storage: the order-line table, run log and failed-batch log in a single folder."""

import time
import traceback
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderlake.functions.times import time_literal
from orderlake.sinks.journals import LogTable
from orderlake.sinks.scratch import Scratch
from orderlake.sinks.table import Day, Table
from orderlake.warehouse.schema import (
    FAILED_BATCH_SCHEMA,
    LOAD_RUNS,
    LOADED_LINES,
    RUN_SCHEMA,
)

# A run's report name is prefixed with one of these job types. Streams that end without an error add STOPPED_SUFFIX.
LOAD = "Order load"
EXTRACT = "Order extract"
STREAM = "Order stream"
STOPPED_SUFFIX = " stopped"


@dataclass
class Run:
    """The status and metrics of a job run. The first three fields are written to the run log."""

    report: str
    records: int = 0
    error: str | None = None
    counts: dict[str, int] = field(default_factory=dict)
    replaced_days: set[Day] = field(default_factory=set)

    @classmethod
    def named(cls, kind: str, job_name: str, start_time: datetime) -> "Run":
        return cls(f"{kind} {job_name} - {start_time:%H:%M}")

    @property
    def failed(self) -> bool:
        return self.error is not None


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    path: str

    @classmethod
    def trial_copy(cls, spark: SparkSession, folder: str) -> "Warehouse":
        """Create a scratch warehouse for dry runs, seeded with the ``loaded_lines`` in ``folder``."""
        warehouse = cls(spark, Scratch(spark).path("warehouse"))
        warehouse.lines().append(LOADED_LINES.read(spark, folder), arranged=True)
        return warehouse

    def lines(self, version: int | None = None) -> Table:
        return LOADED_LINES.open(self.spark, self.path, version)

    def runs(self) -> LogTable:
        return LogTable(self.spark, f"{self.path}/{LOAD_RUNS.name}", RUN_SCHEMA)

    def failed_batches(self) -> LogTable:
        return LogTable(self.spark, f"{self.path}/failed_batches", FAILED_BATCH_SCHEMA)

    def last_merge(self) -> Table:
        """Return the table of orders that the last merge planned to insert or update."""
        return Table(
            self.spark,
            f"{self.path}/last_merge",
            {"order_key": "string", "action": "string"},
        )

    def record_failed_batches(self, batches: DataFrame, checked_at: datetime) -> None:
        """Append a run's failed batches, skipping any that it already recorded before a restart."""
        log = self.failed_batches()
        entries = batches.withColumn("checked_at", time_literal(checked_at))
        log.append(
            entries.join(
                log.read(), ["batch_start", "batch_end", "checked_at"], "left_anti"
            )
        )

    @contextmanager
    def logged_run(
        self, job_name: str, start_time: datetime, kind: str = LOAD
    ) -> Iterator[Run]:
        """Write one run log entry when the block exits. Exceptions are logged with 0 records and re-raised."""
        run = Run.named(kind, job_name, start_time)
        timer_start = time.monotonic()
        try:
            yield run
        except BaseException:
            run.records, run.error = 0, traceback.format_exc()
            raise
        finally:
            self.log_run(run, start_time, time.monotonic() - timer_start)

    def log_run(self, run: Run, start_time: datetime, duration_seconds: float) -> None:
        values = (
            start_time.isoformat(),
            run.report,
            run.records,
            run.failed,
            run.error,
            duration_seconds,
        )
        columns = [
            lit(value).alias(name)
            for name, value in zip(RUN_SCHEMA, values, strict=True)
        ]
        self.runs().append(self.spark.range(1, numPartitions=1).select(columns))
