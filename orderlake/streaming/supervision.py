"""Record streaming query heartbeats and termination in the run log, for the watchdog to monitor."""

import time
import traceback
from collections.abc import Callable
from concurrent.futures import Future
from datetime import datetime
from threading import Event
from uuid import UUID

from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryIdleEvent,
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from orderlake.warehouse.store import STOPPED_SUFFIX, STREAM, Run, Warehouse

HEARTBEAT_SECONDS = 300

# Spark drops listener events when its queue is full, so the termination event may never arrive.
_LAST_EVENT_TIMEOUT_SECONDS = 120


class RunLogListener(StreamingQueryListener):
    """Logs periodic heartbeats for one streaming query, whether busy or idle, and a final entry on termination.

    Each entry records the number of input rows since the previous one. The final entry contains the error if
    the query failed, and otherwise marks it as stopped. If the process crashes, no final entry is written.
    """

    def __init__(
        self,
        name: str,
        warehouse: Warehouse,
        clock: Callable[[], datetime],
        heartbeat_seconds: float,
    ):
        self.run_id: Future[str | None] = Future()
        self.ended = Event()
        self._name = name
        self._warehouse = warehouse
        self._clock = clock
        self._heartbeat_seconds = heartbeat_seconds
        self._rows = 0
        self._logged = self._due = time.monotonic()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Log nothing until the first trigger, because starting does not prove that a query is healthy."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        self._beat(event.progress.runId, event.progress.numInputRows)

    def onQueryIdle(self, event: QueryIdleEvent) -> None:
        self._beat(event.runId, 0)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if self._follows(event.runId):
            try:
                self.log(event.exception, "" if event.exception else STOPPED_SUFFIX)
            finally:
                self.ended.set()

    def log(self, error: str | None = None, suffix: str = "") -> None:
        timestamp, now = self._clock(), time.monotonic()
        report = Run.named(STREAM, self._name, timestamp).report + suffix
        self._warehouse.log_run(
            Run(report, self._rows, error), timestamp, now - self._logged
        )
        self._rows, self._logged, self._due = 0, now, now + self._heartbeat_seconds

    def _beat(self, run_id: UUID, row_count: int) -> None:
        if self._follows(run_id):
            self._rows += row_count
            if time.monotonic() >= self._due:
                self.log()

    def _follows(self, run_id: UUID) -> bool:
        """Return whether ``run_id`` belongs to the monitored query, blocking until that query's id is known.

        Listeners receive events for every query in the session, possibly before the id has been set.
        """
        return str(run_id) == self.run_id.result()


def run_logged(
    start_query: Callable[[], StreamingQuery],
    name: str,
    warehouse: Warehouse,
    clock: Callable[[], datetime],
    heartbeat_seconds: float = HEARTBEAT_SECONDS,
) -> None:
    """Start a streaming query and await termination. Failures, including at startup, are logged and re-raised."""
    listener = RunLogListener(name, warehouse, clock, heartbeat_seconds)
    warehouse.spark.streams.addListener(listener)
    try:
        query = start_query()
    except BaseException:
        listener.run_id.set_result(None)
        listener.log(traceback.format_exc())
        raise
    else:
        listener.run_id.set_result(query.runId)
        try:
            query.awaitTermination()
        finally:
            query.stop()
            listener.ended.wait(_LAST_EVENT_TIMEOUT_SECONDS)
    finally:
        warehouse.spark.streams.removeListener(listener)
