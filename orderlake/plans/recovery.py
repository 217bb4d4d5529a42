"""A backfill that retries failed batches by refetching only the corrupt responses from the API."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlake.functions.times import DayRange
from orderlake.orders.dossier import extract_order_links
from orderlake.plans.corruption import REQUEST
from orderlake.plans.extract import Extraction
from orderlake.plans.loads import (
    BATCH_DAYS,
    OrderSource,
    collect_batches,
    assign_batches,
    restate_batches,
)
from orderlake.sinks.scratch import Scratch
from orderlake.sources.tables import LINK_RESPONSES
from orderlake.warehouse.store import Run, Warehouse

MAX_ATTEMPTS = 3


def backfill_with_retries(
    extraction: Extraction,
    source: OrderSource,
    warehouse: Warehouse,
    run_time: datetime,
    days: DayRange,
    batch_days: int = BATCH_DAYS,
    max_attempts: int = MAX_ATTEMPTS,
    fetch_new_links: bool = True,
) -> tuple[Run, dict[DayRange, int]]:
    """Backfill ``days`` in one logged run, trying each batch up to ``max_attempts`` times.

    Between attempts, each corrupt response that a failing batch depends on is refetched once, regardless of how
    many orders share it, and landed alongside the earlier responses. A corrected response may contain links that
    were never requested; these are also fetched unless ``fetch_new_links`` is False.

    Earlier attempts only check the corrupt-key index. Rows are built once, at the end, and only batches that
    still fail are recorded as failures. Returns the run and the number of attempts per batch.
    """
    if max_attempts < 1:
        raise ValueError("a batch needs at least one attempt")
    attempts_by_batch = dict.fromkeys(days.batches(batch_days), 1)
    with warehouse.logged_run("Recovery", run_time) as run, Scratch(
        warehouse.spark
    ) as scratch:
        source.folded.update()
        orders = pending_orders = scratch.keep(
            assign_batches(source.headers(days), days, batch_days)
        )
        run.counts["repeated_requests"] = 0
        for attempt in range(2, max_attempts + 1):
            corrupt_dependencies = scratch.keep(
                source.corrupt_needs(pending_orders, scratch)
            )
            if not (failed_batches := collect_batches(corrupt_dependencies)):
                break
            responses = extraction.repeat(
                corrupt_dependencies.select(REQUEST).distinct(), scratch
            )
            if fetch_new_links:
                extraction.repeat(
                    _find_unfetched_links(responses, source, scratch), scratch
                )
            landed_count = source.folded.update()
            run.counts["repeated_requests"] += responses.count()
            attempts_by_batch |= dict.fromkeys(failed_batches, attempt)
            pending_orders = orders.filter(
                col("batch_start").isin([batch.first for batch in failed_batches])
            )
            # If only the refetched responses landed, only the orders that depend on them need to be rechecked.
            if (
                attempt < max_attempts
                and landed_count == responses.filter(col("served")).count()
            ):
                pending_orders = scratch.keep(
                    corrupt_dependencies.select(orders.columns).distinct()
                )
        restate_batches(source, warehouse, run_time, run, days, orders)
    return run, attempts_by_batch


def _find_unfetched_links(
    responses: DataFrame, source: OrderSource, scratch: Scratch
) -> DataFrame:
    link_requests = scratch.keep(
        extract_order_links(responses).select(REQUEST).distinct()
    )
    return link_requests.join(
        source.folded.responses(LINK_RESPONSES, link_requests), REQUEST, "left_anti"
    )
