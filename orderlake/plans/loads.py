"""Load jobs that keep the order-line table up to date.

* The *incremental load* runs every few minutes and appends today's orders that are not stored yet. It
  never reprocesses a stored order or an earlier day.
* The *backfill* rebuilds whole days to pick up late-arriving orders and status changes. A corrupt response
  would load as placeholders and overwrite valid data, so affected days keep their existing rows.
* The *merge* is a cheaper alternative that upserts only late-arriving or changed orders.

Functions that take a session and a data folder are sandbox runs: each works on a copy of the folder's
table and returns the result.
"""

import logging
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
    translate,
    when,
)

from orderlake import demo
from orderlake.functions.times import (
    SHOP_TIMEZONE,
    DayRange,
    is_in_days,
    format_timestamp,
)
from orderlake.functions.values import SKU_SEGMENTS, order_key
from orderlake.operators.groups import get_latest_records
from orderlake.operators.narrowing import narrow, split_by_keys
from orderlake.orders.dossier import LookupFn, enrich_orders
from orderlake.orders.fact import build_fact_rows, fact_row_count
from orderlake.orders.headers import get_latest_headers
from orderlake.plans.corruption import CorruptIndex, links_of, needed_by, still_current
from orderlake.plans.fold import FoldedLanding
from orderlake.session import meanwhile
from orderlake.sinks.scratch import Scratch
from orderlake.sinks.table import collect_distinct_days
from orderlake.sources.entities import (
    CONSIGNMENTS,
    ENTRIES,
    PAYMENT_ENTRIES,
    PAYMENT_TRANSACTIONS,
    STATUS,
)
from orderlake.sources.responses import current_records, flatten_entities
from orderlake.sources.tables import (
    LINK_RESPONSES,
    ORDER_RESPONSES,
    PAGES_DDL,
    RESPONSES_DDL,
)
from orderlake.warehouse.schema import LOAD_RUNS, LOADED_LINES
from orderlake.warehouse.store import Run, Warehouse
from orderlake.warehouse.stored import LOAD_ORDER, get_distinct_orders, get_loaded_keys
from orderlake.warehouse.upkeep import (
    ADDED_COLUMNS,
    LINE_KEY,
    remove_duplicates,
    replace_days_and_deduplicate,
)

INCREMENTAL_JOB = "Realtime"
BATCH_DAYS = 3

# Entities needed for a dry run: the status, plus those that determine an order's row count.
DRY_RUN_ENTITIES = {
    "own": [
        STATUS,
        ENTRIES,
        PAYMENT_TRANSACTIONS.only("transaction_code", "payment_at"),
        CONSIGNMENTS.only("consignment_created_at", "shipped_at"),
    ],
    "linked": [PAYMENT_ENTRIES.only("payment_entry_at")],
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OrderSource:
    """A landing folder, with the salt for hashing personal identifiers and the shop's time zone.

    A load first compacts newly landed data into the table at ``folded_path``, then reads only that table.
    See ``extract_entry_sku`` for ``sku_segments`` and ``hash_identifiers`` for ``hash_nulls``.
    """

    spark: SparkSession
    folder: str
    salt: str = field(repr=False)
    zone: str = SHOP_TIMEZONE
    folded_path: str | None = None
    sku_segments: Sequence[int] = SKU_SEGMENTS
    hash_nulls: bool = False

    @property
    def folded(self) -> FoldedLanding:
        return FoldedLanding(self.spark, self.folder, self.folded_path)

    def headers(self, days: DayRange | None = None) -> DataFrame:
        return self.folded.headers(days, self.zone)

    def with_dossiers(self, orders: DataFrame, scratch: Scratch) -> DataFrame:
        return enrich_orders(orders, *self._finders(), scratch)

    def corrupt_needs(self, orders: DataFrame, scratch: Scratch) -> DataFrame:
        """Update the corrupt-response index stored with the compacted data, then return ``CorruptIndex.needs``."""
        index = CorruptIndex(self.spark, self.folder, f"{self.folded.path}/corrupt")
        index.update()
        return index.needs(orders, *self._finders(), scratch)

    def rows(self, enriched_orders: DataFrame, clock: datetime) -> DataFrame:
        options = {"sku_segments": self.sku_segments, "hash_nulls": self.hash_nulls}
        return build_fact_rows(enriched_orders, salt=self.salt, clock=clock, **options)

    def _finders(self) -> list[LookupFn]:
        return [
            partial(self.folded.responses, table)
            for table in (ORDER_RESPONSES, LINK_RESPONSES)
        ]


def create_sandbox(
    spark: SparkSession, folder: str, salt: str
) -> tuple[OrderSource, Warehouse]:
    """Compact the folder's responses and copy its order lines into scratch space. Both steps run concurrently."""
    source = OrderSource(spark, folder, salt, folded_path=Scratch(spark).path("folded"))
    with meanwhile(spark, source.folded.update):
        return source, Warehouse.trial_copy(spark, folder)


def load_new_orders(source: OrderSource, warehouse: Warehouse, clock: datetime) -> Run:
    """Run the incremental load for the day of ``clock`` (local time). A run with no new orders still succeeds."""
    with warehouse.logged_run(INCREMENTAL_JOB, clock) as run:
        append_new_orders(source, warehouse, clock, run)
    return run


def append_new_orders(
    source: OrderSource,
    warehouse: Warehouse,
    clock: datetime,
    run: Run,
    among: DataFrame | None = None,
) -> None:
    """Append today's new orders for an incremental ``run``, optionally limited to the order keys in ``among``."""
    today = clock.date()
    source.folded.update()
    table = warehouse.lines()
    headers = source.headers(DayRange.single(today))
    with Scratch(warehouse.spark) as scratch:
        observation = Observation()
        orders = reconcile_day(headers, table.read([today]), today).observe(
            observation,
            count_if("listed").alias("source_orders"),
            count_if("stored").alias("stored_orders"),
            count_if(~col("stored")).alias("new_orders"),
        )
        to_load = scratch.keep(orders).filter(~col("stored"))
        run.counts |= observation.get
        log.info("orders of %s: %s", today, run.counts)
        if run.counts["new_orders"]:
            to_load = (
                to_load
                if among is None
                else to_load.join(among, "order_key", "left_semi")
            )
            run.records = table.append(
                source.rows(source.with_dossiers(to_load, scratch), clock),
                based_on=[today],
            )


def reconcile_day(headers: DataFrame, lines: DataFrame, day: date) -> DataFrame:
    """Full outer join one day's source and warehouse orders, adding ``listed`` and ``stored`` flags."""
    day_filter = col("business_date") == day
    stored_keys = get_loaded_keys(lines.filter(day_filter)).select(
        "order_key", lit(True).alias("stored")
    )
    joined = headers.filter(day_filter).join(stored_keys, "order_key", "full")
    return joined.withColumns(
        {
            "listed": col("business_date").isNotNull(),
            "stored": col("stored").isNotNull(),
        }
    )


def new_orders(
    spark: SparkSession, folder: str, clock: datetime = demo.DEMO_NOW
) -> DataFrame:
    """Return the orders that the next incremental load would append."""
    pages = spark.read.schema(PAGES_DDL).parquet(f"{folder}/order_pages.parquet")
    lines = LOADED_LINES.read(spark, folder)
    columns = ["business_date", "created_at", "order_total"]
    orders = reconcile_day(get_latest_headers(pages, columns), lines, clock.date())
    return orders.filter(~col("stored")).select("order_key", *columns)


def incremental_load(
    spark: SparkSession,
    folder: str,
    clock: datetime = demo.DEMO_NOW,
    salt: str = demo.SALT,
) -> DataFrame:
    """Append today's new orders and return all of today's rows, both existing and new."""
    source, warehouse = create_sandbox(spark, folder, salt)
    load_new_orders(source, warehouse, clock)
    return warehouse.lines().read([clock.date()])


def backfill(
    source: OrderSource,
    warehouse: Warehouse,
    clock: datetime,
    lookback_days: int,
    batch_days: int = BATCH_DAYS,
) -> Run:
    """Run ``backfill_range`` over the ``lookback_days`` before the day of ``clock``."""
    days = DayRange.lookback(clock.date(), lookback_days)
    return backfill_range(
        source, warehouse, clock, days, batch_days, job=f"D-{lookback_days}"
    )


def backfill_range(
    source: OrderSource,
    warehouse: Warehouse,
    clock: datetime,
    days: DayRange,
    batch_days: int = BATCH_DAYS,
    job: str = "Range",
) -> Run:
    """Rebuild the given ``days`` with ``clock`` as the load timestamp, and deduplicate the whole table.

    Days are grouped into batches. Each batch is replaced in full, or skipped if any of its orders is
    corrupt. Failed batches are recorded and mark the run as failed. Batches only isolate failures:
    all of them are built together in a single pass.
    """
    with warehouse.logged_run(job, clock) as run, Scratch(warehouse.spark) as scratch:
        source.folded.update()
        restate_batches(
            source,
            warehouse,
            clock,
            run,
            days,
            scratch.keep(assign_batches(source.headers(days), days, batch_days)),
        )
    return run


def restate_batches(
    source: OrderSource,
    warehouse: Warehouse,
    clock: datetime,
    run: Run,
    days: DayRange,
    headers: DataFrame,
) -> None:
    """Rebuild the valid batches of a backfill ``run``, given materialized ``headers`` from ``assign_batches``."""
    with Scratch(warehouse.spark) as scratch:
        orders = scratch.keep(source.with_dossiers(headers, scratch))
        corrupt_batches = collect_batches(orders.filter(col("corrupt")))
        valid_days = set(days.days()).difference(
            *(batch.days() for batch in corrupt_batches)
        )

        def record_failures() -> None:
            if corrupt_batches:
                warehouse.record_failed_batches(
                    summarize_failed_batches(orders.filter(~is_in_days(valid_days))),
                    clock,
                )
                run.error = f"Corrupt responses in the batches {', '.join(map(str, corrupt_batches))}"

        with meanwhile(warehouse.spark, record_failures):
            rebuilt_rows = scratch.keep(
                source.rows(orders.filter(is_in_days(valid_days)), clock)
            )
        run.records = rebuilt_rows.count()
        replace_days_and_deduplicate(warehouse.lines(), valid_days, rebuilt_rows)
        run.replaced_days = valid_days


def assign_batches(orders: DataFrame, days: DayRange, batch_days: int) -> DataFrame:
    """Filter orders to ``days`` and add each order's ``batch_start`` and ``batch_end``."""
    start, end = days.batch_bounds(batch_days)
    return orders.filter(days.contains()).withColumns(
        {"batch_start": start, "batch_end": end}
    )


def collect_batches(orders: DataFrame) -> list[DayRange]:
    """Collect the orders' distinct batches. The result size is bounded by the date range, not the data volume."""
    return [
        DayRange(*batch)
        for batch in sorted(
            orders.select("batch_start", "batch_end").distinct().collect()
        )
    ]


def summarize_failed_batches(orders: DataFrame) -> DataFrame:
    """Return one row per batch containing a ``corrupt`` order, with counts and the creation times of all its orders.

    Times are deduplicated to the second, so the list size is bounded by the batch duration regardless of order count.
    """
    created_iso = translate(format_timestamp("created_at"), " ", "T")
    counts_by_second = orders.groupBy(
        "batch_start", "batch_end", created_iso.alias("created")
    ).agg(count("*").alias("orders"), count_if("corrupt").alias("corrupt_orders"))
    batches = counts_by_second.groupBy("batch_start", "batch_end").agg(
        F.sum("orders").alias("orders"),
        F.sum("corrupt_orders").alias("corrupt_orders"),
        array_join(sort_array(collect_list("created")), ",").alias("failed_dates"),
    )
    return batches.filter(col("corrupt_orders") > 0)


def backfill_15_days(
    spark: SparkSession,
    folder: str,
    clock: datetime = demo.DEMO_NOW,
    salt: str = demo.SALT,
) -> DataFrame:
    """Backfill the last 15 days and return the full, deduplicated table."""
    source, warehouse = create_sandbox(spark, folder, salt)
    backfill(source, warehouse, clock, lookback_days=15)
    return warehouse.lines().read()


def nightly_backfill(
    spark: SparkSession,
    folder: str,
    clock: datetime = demo.DEMO_NOW,
    salt: str = demo.SALT,
) -> DataFrame:
    """Return the full table after a typical daily cycle: deduplicate, load today's orders and backfill 15 days."""
    source, warehouse = create_sandbox(spark, folder, salt)
    remove_duplicates(warehouse.lines())
    load_new_orders(source, warehouse, clock)
    backfill(source, warehouse, clock, lookback_days=15)
    return warehouse.lines().read()


def backfill_30_days(
    spark: SparkSession,
    folder: str,
    clock: datetime = demo.DEMO_NOW,
    salt: str = demo.SALT,
) -> DataFrame:
    """Backfill the last 30 days and return row, order and unit counts per day."""
    source, warehouse = create_sandbox(spark, folder, salt)
    run = backfill(source, warehouse, clock, lookback_days=30)
    lines = warehouse.lines().read()
    orders = lines.groupBy("business_date", order_key().alias("order_key")).agg(
        count("*").alias("stored_rows"),
        bool_or(col("order_status") == "COMPLETED").alias("completed"),
        F.sum("quantity").alias("units"),
    )
    return orders.groupBy("business_date").agg(
        F.sum("stored_rows").alias("stored_rows"),
        F.sum(
            when(is_in_days(run.replaced_days), col("stored_rows")).otherwise(0)
        ).alias("rebuilt_rows"),
        count("*").alias("orders"),
        count_if("completed").alias("completed_orders"),
        coalesce(F.sum("units"), lit(0)).alias("units"),
    )


def backfill_date_range(
    spark: SparkSession,
    folder: str,
    days: DayRange = demo.DAYS_TO_RESTATE,
    clock: datetime = demo.DEMO_NOW,
    salt: str = demo.SALT,
) -> DataFrame:
    """Backfill a historical date range and return the main columns of the full table."""
    source, warehouse = create_sandbox(spark, folder, salt)
    backfill_range(source, warehouse, clock, days)
    id_cols = [
        "row_id",
        "shop_code",
        "order_guid",
        "business_date",
        "created_at",
        "loaded_at",
    ]
    restated_cols = [
        "order_status",
        "order_total",
        "tax_id_hash",
        "region_code",
        "consignment_status",
    ]
    return warehouse.lines().read().select(*LINE_KEY, *id_cols, *restated_cols)


def backfill_dry_run(
    spark: SparkSession,
    folder: str,
    lookback_days: int = 30,
    clock: datetime = demo.DEMO_NOW,
) -> DataFrame:
    """Report, per order, what a backfill would add, remove or change, without modifying any table."""
    pages = spark.read.schema(PAGES_DDL).parquet(f"{folder}/order_pages.parquet")
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )
    links = spark.read.schema(RESPONSES_DDL).parquet(f"{folder}/link_responses.parquet")
    lines = LOADED_LINES.read(spark, folder).withColumn("order_key", order_key())

    join_keys = ["business_date", "order_key"]
    in_range = DayRange.lookback(clock.date(), lookback_days).contains()
    stored_lines = lines.filter(in_range).withColumnRenamed(
        "order_status", "old_status"
    )
    old_summary = get_latest_records(
        stored_lines, join_keys, LOAD_ORDER, ["old_status"], old_rows=count("*")
    )
    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .when(
            (col("old_rows") == col("new_rows"))
            & col("old_status").eqNullSafe(col("new_status")),
            "same",
        )
        .otherwise("changed")
    )
    with Scratch(spark) as scratch:
        orders = scratch.keep(
            get_latest_headers(pages, ["business_date"]).filter(in_range)
        )
        # For a one-off query, filtering the landing tables directly is cheaper than compacting them.
        enriched = enrich_orders(
            orders,
            partial(narrow, responses),
            partial(narrow, links),
            scratch,
            **DRY_RUN_ENTITIES,
        )
        new_summary = flatten_entities(enriched, STATUS).select(
            *join_keys,
            col("order_status").alias("new_status"),
            fact_row_count().alias("new_rows"),
        )
        diff = (
            old_summary.join(new_summary, join_keys, "full")
            .fillna({"old_rows": 0, "new_rows": 0})
            .select(
                *join_keys,
                "old_rows",
                "new_rows",
                "old_status",
                "new_status",
                change_type.alias("effect"),
            )
        )
        return Scratch(spark).keep(diff)


def failed_batches(
    spark: SparkSession,
    folder: str,
    lookback_days: int = 30,
    clock: datetime = demo.DEMO_NOW,
) -> DataFrame:
    """Record and return the batches that a backfill could not rebuild because of corrupt responses."""
    pages = spark.read.schema(PAGES_DDL).parquet(f"{folder}/order_pages.parquet")
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )
    links = spark.read.schema(RESPONSES_DDL).parquet(f"{folder}/link_responses.parquet")

    headers = get_latest_headers(pages, ["business_date", "created_at"])
    warehouse = Warehouse(spark, Scratch(spark).path("warehouse"))
    with Scratch(spark) as scratch:
        index = CorruptIndex(spark, folder, scratch.path("corrupt"))
        find_responses = partial(narrow, responses)
        find_links = partial(narrow, links)

        def find_current_corrupt_responses() -> DataFrame:
            index.update()
            return scratch.keep(still_current(index.read(), find_responses, find_links))

        with meanwhile(spark, find_current_corrupt_responses) as future:
            orders = scratch.keep(
                assign_batches(
                    headers, DayRange.lookback(clock.date(), lookback_days), BATCH_DAYS
                )
            )
            requests = scratch.keep(links_of(orders, find_responses))
        corrupt = (
            needed_by(future.result(), requests)
            .select("order_key", lit(True).alias("corrupt"))
            .distinct()
        )
        warehouse.record_failed_batches(
            summarize_failed_batches(orders.join(corrupt, "order_key", "left")), clock
        )
    return warehouse.failed_batches().read().drop("checked_at")


def reload_day(
    source: OrderSource, warehouse: Warehouse, clock: datetime, day: date
) -> Run:
    """Rebuild and overwrite one day, unless any of its orders is corrupt. Does not deduplicate the table."""
    with warehouse.logged_run("Reload", clock) as run, Scratch(
        warehouse.spark
    ) as scratch:
        source.folded.update()
        orders = scratch.keep(
            source.with_dossiers(
                scratch.keep(source.headers(DayRange.single(day))), scratch
            )
        )
        run.counts = {"corrupt_orders": orders.filter(col("corrupt")).count()}
        if run.counts["corrupt_orders"]:
            run.error = (
                f"Corrupt responses for {run.counts['corrupt_orders']} orders of {day}"
            )
        else:
            run.records = warehouse.lines().replace([day], source.rows(orders, clock))
            run.replaced_days = {day}
    return run


def reload_one_day(
    spark: SparkSession,
    folder: str,
    day: date | None = None,
    clock: datetime = demo.DEMO_NOW,
    salt: str = demo.SALT,
) -> DataFrame:
    """Reload one day (today by default) and return its rows in the legacy 42-column schema."""
    day = day or clock.date()
    source, warehouse = create_sandbox(spark, folder, salt)
    reload_day(source, warehouse, clock, day)
    return warehouse.lines().read([day]).drop(*ADDED_COLUMNS)


def merge_changed_orders(
    source: OrderSource, warehouse: Warehouse, clock: datetime
) -> Run:
    """Upsert orders that are not stored yet, or whose source status is known and differs from the stored one.

    All rows of those orders are replaced, and only the affected days are rewritten.
    """
    source_status = col("status.order_status")
    status_changed = (source_status != "na") & ~source_status.eqNullSafe(
        col("order_status")
    )
    action = when(col("stored_days").isNull(), "inserted").when(
        status_changed, "updated"
    )
    # Wrap the date in a struct so that collect_set keeps nulls.
    stored_days = collect_set(struct("business_date"))["business_date"]

    with warehouse.logged_run("Merge", clock) as run, Scratch(
        warehouse.spark
    ) as scratch:
        source.folded.update()
        table = warehouse.lines()
        changed_orders = scratch.keep(
            source.headers()
            .join(
                current_records(
                    source.folded.responses(ORDER_RESPONSES), "order_key", STATUS
                ),
                "order_key",
                "left",
            )
            .join(
                get_distinct_orders(
                    table.read(), ["order_status"], stored_days=stored_days
                ),
                "order_key",
                "left",
            )
            .withColumn("action", action)
            .filter(col("action").isNotNull())
            .drop("status", "order_status")
        )
        warehouse.last_merge().overwrite(changed_orders)

        affected_days = array_append(
            coalesce("stored_days", array()), col("business_date")
        )
        if days := collect_distinct_days(
            changed_orders.select(explode(affected_days).alias("business_date"))
        ):
            rebuilt_rows = scratch.keep(
                source.rows(source.with_dossiers(changed_orders, scratch), clock)
            )
            changed_keys = changed_orders.select("order_key")
            candidates, unaffected = split_by_keys(
                table.read(days).withColumn("order_key", order_key()), changed_keys
            )
            is_changed = col("order_key").eqNullSafe(col("changed_key"))
            unmatched = candidates.join(
                changed_keys.toDF("changed_key"), is_changed, "left_anti"
            ).drop("order_key")
            run.records = rebuilt_rows.count()
            table.replace(days, unmatched.unionByName(rebuilt_rows), carried=unaffected)
            run.replaced_days = days
    return run


def changed_orders_upsert(
    spark: SparkSession,
    folder: str,
    clock: datetime = demo.DEMO_NOW,
    salt: str = demo.SALT,
) -> DataFrame:
    """Upsert late-arriving and changed orders, then return every stored order with its merge action."""
    source, warehouse = create_sandbox(spark, folder, salt)
    merge_changed_orders(source, warehouse, clock)
    columns = ["order_status", "order_total", "loaded_at"]
    orders = get_distinct_orders(
        warehouse.lines().read(), columns, stored_rows=count("*")
    )
    return orders.join(warehouse.last_merge().read(), "order_key", "left").select(
        "order_key",
        coalesce("action", lit("kept")).alias("action"),
        *columns,
        "stored_rows",
    )


def run_log(
    spark: SparkSession,
    folder: str,
    clock: datetime = demo.DEMO_NOW,
    salt: str = demo.SALT,
) -> DataFrame:
    """Exercise the run log with two incremental loads, a backfill, and a load whose source is missing.

    The runs start five minutes apart. Returns the rows they add to the log.
    """
    source, warehouse = create_sandbox(spark, folder, salt)
    warehouse.runs().append(LOAD_RUNS.read(spark, folder))
    earlier_runs = warehouse.runs().read()
    start_times = (clock + timedelta(minutes=minutes) for minutes in (0, 5, 10, 15))
    load_new_orders(source, warehouse, next(start_times))
    load_new_orders(source, warehouse, next(start_times))
    backfill(source, warehouse, next(start_times), lookback_days=15)
    with suppress(AnalysisException):
        load_new_orders(
            OrderSource(spark, Scratch(spark).path("gone"), salt),
            warehouse,
            next(start_times),
        )
    return warehouse.runs().read().exceptAll(earlier_runs)
