"""API extraction jobs that are recorded in the run log.

A load alone cannot distinguish a lack of orders from an API outage, since no data lands in either case. The
frequent poll therefore extracts and loads in a single run, so an API failure fails the run and monitoring detects it.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlake.plans.extract import (
    Extraction,
    IncompleteListingError,
    build_partial_day_window,
)
from orderlake.plans.loads import INCREMENTAL_JOB, OrderSource, append_new_orders
from orderlake.sinks.scratch import Scratch
from orderlake.warehouse.store import EXTRACT, Run, Warehouse
from orderlake.warehouse.stored import get_loaded_keys

TODAY_JOB = "Today"
"""Name of the extraction job that feeds the incremental load when the two are scheduled separately."""


def poll(
    extraction: Extraction,
    source: OrderSource,
    warehouse: Warehouse,
    run_time: datetime,
) -> Run:
    """Fetch and append the orders for the date of ``run_time`` that are not loaded yet, in one logged run.

    If the listing is incomplete, the run fails and appends nothing. Orders with an unanswered request are
    deferred so that the next poll retries them; the remaining orders are loaded and the run is marked as failed.
    Error responses and corrupt responses are loaded as placeholders, which the backfill replaces.
    """
    with warehouse.logged_run(INCREMENTAL_JOB, run_time) as run, Scratch(
        warehouse.spark
    ) as scratch:
        loaded_keys = get_loaded_keys(warehouse.lines().read([run_time.date()]))
        try:
            fetched = extraction.unknown_orders(
                build_partial_day_window(warehouse.spark, run_time, source.zone),
                loaded_keys,
                scratch,
            )
        except IncompleteListingError as exc:
            run.error = str(exc)
            return run
        append_new_orders(
            source, warehouse, run_time, run, among=fetched.filter(col("served"))
        )
        run.counts["held_back"] = fetched.filter(~col("served")).count()
        if run.counts["held_back"]:
            run.error = (
                f"The API left requests for {run.counts['held_back']} orders unserved"
            )
    return run


def run_logged_extraction(
    warehouse: Warehouse, job: str, run_time: datetime, extract: Callable[[], DataFrame]
) -> Run:
    """Run an ``Extraction`` job and log its request counts, marking the run as failed if any request is unanswered."""
    with warehouse.logged_run(job, run_time, kind=EXTRACT) as run:
        stats = extract().collect()
        run.counts = {
            name: sum(row[name] for row in stats)
            for name in ("requests", "attempts", "unanswered")
        }
        run.records = run.counts["requests"] - run.counts["unanswered"]
        if unanswered := sorted(
            f"{row.entity} {row.unanswered}" for row in stats if row.unanswered
        ):
            run.error = f"Unanswered requests: {', '.join(unanswered)}"
    return run
