"""Run jobs on a data folder containing both the landed responses and the warehouse.

Secrets come from the environment: ORDERLAKE_SALT for the loads, and ORDERLAKE_CLIENT_ID and
ORDERLAKE_CLIENT_SECRET for the API. Pass secret headers with --header-from NAME VARIABLE.
The exit code is 1 if a run, a request or a check failed.
"""

import inspect
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.times import (
    SHOP_TIMEZONE,
    DayRange,
    created_between,
    local_now,
)
from orderlake.functions.values import SKU_SEGMENTS, order_key
from orderlake.monitoring.runs import STALE_SECONDS, check_job_health
from orderlake.plans import extract, loads, polling, recovery
from orderlake.plans.fold import FoldedLanding
from orderlake.plans.loads import OrderSource
from orderlake.plans.lookups import find_orders
from orderlake.queries import discover_queries
from orderlake.session import build_session
from orderlake.sinks.table import Table
from orderlake.sources import json_lines, tables
from orderlake.sources.fetch import Fetcher, HttpApi
from orderlake.sources.live_listings import (
    SETTLE_DELAY,
    read_live_order_stream,
    read_live_orders,
)
from orderlake.sources.routes import ROUTES
from orderlake.streaming import feed, listings, responses
from orderlake.streaming.supervision import run_logged
from orderlake.warehouse import upkeep
from orderlake.warehouse.store import Run, Warehouse
from orderlake.warehouse.stored import get_loaded_keys

Command = Callable[[SparkSession, Namespace], bool | None]
"""A subcommand handler. Returns True on failure."""

_RESPONSE_TABLES = {
    table.name: table
    for table in (
        tables.ORDER_RESPONSES,
        tables.LINK_RESPONSES,
        tables.CATALOG_RESPONSES,
        tables.LOOKUP_RESPONSES,
    )
}
_STREAMS = (
    "load",
    "first_seen",
    "daily_counts",
    "order_status",
    "error_rates",
    "readiness",
)


def extract_orders(spark: SparkSession, args: Namespace) -> bool:
    """Extract orders and all their entities for a date range (default: today)."""
    first_day = args.first or _clock(args).date()
    days = (
        DayRange.lookback(first_day, args.days)
        if args.days
        else DayRange(first_day, args.last or first_day)
    )
    loaded_keys = (
        get_loaded_keys(_get_lines_table(spark, args).read(days.days()))
        if args.only_new
        else None
    )
    job = polling.TODAY_JOB if days == DayRange.single(_clock(args).date()) else "Range"
    return _run_extraction(
        spark,
        args,
        job,
        lambda api: api.orders(
            extract.build_daily_windows(spark, days, args.zone), loaded_keys
        ),
    )


def extract_keys(spark: SparkSession, args: Namespace) -> bool:
    """Extract the given orders with all their entities, and the products for the given SKUs."""
    missing_keys = []

    def fetch(api: extract.Extraction) -> DataFrame:
        request_counts, results = api.by_key(
            _create_keys_df(spark, args.orders), _create_keys_df(spark, args.skus)
        )
        missing_keys.extend(
            results.filter(col("record_key").isNull())
            .select("kind", "request_key")
            .collect()
        )
        return request_counts

    failed = _run_extraction(spark, args, "Keys", fetch)
    for kind, key in missing_keys:
        print(f"not found: {kind} {key}")
    return failed or bool(missing_keys)


def repair_listings(spark: SparkSession, args: Namespace) -> bool:
    """Refetch missing, failed and incomplete listing pages for today and the preceding days."""

    def repair(api: extract.Extraction) -> DataFrame:
        request_counts, pages = api.repair_listings(_recent_day_range(args), args.zone)
        _show(pages.filter(col("state") != "intact"))
        return request_counts

    return _run_extraction(spark, args, "Repair", repair)


def refetch(spark: SparkSession, args: Namespace) -> bool:
    """Repair listings for today and the preceding days, and refetch their orders' missing or corrupt responses."""
    return _run_extraction(
        spark,
        args,
        "Refetch",
        lambda api: api.refetch(_recent_day_range(args), args.zone),
    )


def extract_catalog(spark: SparkSession, args: Namespace) -> bool:
    """Extract all products, stock levels and promotion rules."""
    return _run_extraction(spark, args, "Catalog", lambda api: api.catalog())


def extract_dimensions(spark: SparkSession, args: Namespace) -> bool:
    """Re-extract the details of every known product, and the catalog, category and region lookups."""
    return _run_extraction(spark, args, "Dimensions", lambda api: api.dimensions()[0])


def list_orders(spark: SparkSession, args: Namespace) -> None:
    """Query the API for orders created between two local times, without landing them."""
    api = _build_extraction(spark, args)
    orders = read_live_orders(spark, api.fetcher, api.routes["orders"], api.page_size)
    orders_in_range = orders.filter(
        created_between(args.start, args.end or _clock(args), args.zone)
    )
    _write_or_show(orders_in_range.drop("order_name", "email", "phone"), args.out)


def follow_orders(spark: SparkSession, args: Namespace) -> None:
    """Stream new orders from the API into the order_feed folder, as a logged run that resumes from its checkpoint."""
    api = _build_extraction(spark, args)
    settle_delay = timedelta(seconds=args.settle)

    def start_query() -> StreamingQuery:
        orders = read_live_order_stream(
            spark,
            api.fetcher,
            args.start,
            settle=settle_delay,
            route=api.routes["orders"],
        )
        return feed.start_order_feed(
            orders, f"{args.folder}/order_feed", args.every, args.zone
        )

    run_logged(
        start_query, "order_feed", Warehouse(spark, args.folder), lambda: _clock(args)
    )


def poll(spark: SparkSession, args: Namespace) -> bool:
    """Fetch and append today's new orders as one logged run, then check freshness."""
    failed = _report_run(
        polling.poll(_build_extraction(spark, args), *_build_load_args(spark, args))
    )
    check_freshness(spark, args)
    return failed


def recover(spark: SparkSession, args: Namespace) -> bool:
    """Backfill, retrying each failed batch within the run after refetching its corrupt responses."""
    days = _requested_day_range(args) or DayRange.lookback(
        _clock(args).date(), args.days
    )
    run, attempts = recovery.backfill_with_retries(
        _build_extraction(spark, args),
        *_build_load_args(spark, args),
        days,
        args.batch_days,
        args.batch_attempts,
    )
    for batch in (
        batch for batch, attempt_count in attempts.items() if attempt_count > 1
    ):
        print(
            f"{batch}: {'mended' if batch.first in run.replaced_days else 'failed'} after {attempts[batch]} attempts"
        )
    return _report_run(run)


def lookup(spark: SparkSession, args: Namespace) -> bool:
    """Preview the lines for the given orders, built from the current-records table. Fail if any is not found."""
    source, _, clock = _build_load_args(spark, args)
    order_lines = find_orders(
        source, _create_keys_df(spark, args.orders).toDF("order_key"), clock
    )
    _write_or_show(order_lines, args.out)
    missing_keys = set(args.orders) - {
        key for (key,) in order_lines.select(order_key()).distinct().collect()
    }
    for key in sorted(missing_keys):
        print(f"not found: order {key}")
    return bool(missing_keys)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest responses from JSON Lines files, quarantining malformed lines."""
    _show(
        json_lines.ingest(spark, args.files, _RESPONSE_TABLES[args.table], args.folder)
    )


def fold(spark: SparkSession, args: Namespace) -> None:
    """Merge newly landed files into the table of current headers and responses. Every load does this first."""
    landing = FoldedLanding(spark, args.folder)
    print(f"{landing.update()} new records")
    if args.compact:
        print(f"{landing.compact()} current records")


def load(spark: SparkSession, args: Namespace) -> bool:
    """Append today's orders that have not been loaded yet."""
    return _report_run(loads.load_new_orders(*_build_load_args(spark, args)))


def backfill_days(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild and overwrite recent days or a given date range, and remove duplicates."""
    if days := _requested_day_range(args):
        return _report_run(
            loads.backfill_range(*_build_load_args(spark, args), days, args.batch_days)
        )
    return _report_run(
        loads.backfill(*_build_load_args(spark, args), args.days, args.batch_days)
    )


def reload_day(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild and overwrite one day (default: today)."""
    return _report_run(
        loads.reload_day(
            *_build_load_args(spark, args), args.day or _clock(args).date()
        )
    )


def merge_orders(spark: SparkSession, args: Namespace) -> bool:
    """Upsert orders: insert late arrivals and replace those whose status has changed."""
    return _report_run(loads.merge_changed_orders(*_build_load_args(spark, args)))


def dedup(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the entire order-line table."""
    upkeep.remove_duplicates(_get_lines_table(spark, args), args.key)


def delete_days(spark: SparkSession, args: Namespace) -> None:
    """Delete one day or an inclusive date range."""
    _get_lines_table(spark, args).delete(
        DayRange(args.first, args.last or args.first).days()
    )


def import_lines(spark: SparkSession, args: Namespace) -> None:
    """Append order lines from Parquet, in either the typed schema or the legacy all-string schema."""
    df = spark.read.parquet(args.source)
    print(
        f"{_get_lines_table(spark, args).append(upkeep.convert_legacy_rows(df) if args.legacy else df)} rows appended"
    )


def export_text(spark: SparkSession, args: Namespace) -> None:
    """Export the order-line table to a new Parquet folder, with all columns as strings."""
    convert = upkeep.export_legacy if args.legacy else upkeep.as_text
    convert(_get_lines_table(spark, args).read()).write.parquet(args.target)


def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the order-line folders that the latest table versions no longer reference."""
    for folder in _get_lines_table(spark, args).unused_folders(args.keep_versions):
        print(folder)


def check_freshness(spark: SparkSession, args: Namespace) -> bool:
    """Fail if no incremental run has succeeded recently, or if its extraction or a stream is stale."""
    jobs = (
        check_job_health(
            Warehouse(spark, args.folder).runs().read(), _clock(args), args.limit
        )
        .orderBy("job")
        .collect()
    )
    for row in jobs:
        status = "stale" if row.stale else "failing" if row.failing else "fresh"
        print(f"{status}: {row.job}, last success {row.last_success or 'never'}")
    if not any(loads.INCREMENTAL_JOB in row.job for row in jobs):
        print("no incremental run has been logged")
        return True
    return any(row.stale for row in jobs)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a logged streaming query on the landed responses. Its table is stored in the data folder, under its name."""
    path = f"{args.folder}/{args.name}"
    trigger_interval = args.every

    def read_pages() -> DataFrame:
        return tables.ORDER_PAGES.stream(spark, args.folder)

    def read_responses() -> DataFrame:
        return tables.ORDER_RESPONSES.stream(spark, args.folder)

    def start_query() -> StreamingQuery:
        match args.name:
            case "load":
                source, warehouse, _ = _build_load_args(spark, args)
                return listings.start_incremental_load(
                    read_pages(),
                    source,
                    warehouse,
                    lambda: _clock(args),
                    trigger_interval,
                )
            case "first_seen":
                return listings.start_first_seen(
                    read_pages(), path, trigger_interval, args.zone
                )
            case "daily_counts":
                return listings.start_daily_counts(
                    read_pages(), path, trigger_interval, args.zone
                )
            case "order_status":
                return responses.start_order_status(
                    read_responses(), path, trigger_interval
                )
            case "error_rates":
                return responses.start_error_rates(
                    read_responses(), path, trigger_interval
                )
            case _:
                return responses.start_readiness(
                    read_pages(), read_responses(), path, trigger_interval
                )

    run_logged(
        start_query, args.name, Warehouse(spark, args.folder), lambda: _clock(args)
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query, and show its first rows or write the full result."""
    query_fn = discover_queries()[args.name]
    parameters = inspect.signature(query_fn).parameters
    options = {
        **vars(args),
        "clock": _clock(args),
        "salt": "salt" in parameters and _get_secret("ORDERLAKE_SALT"),
    }
    _write_or_show(
        query_fn(
            spark, **{name: options[name] for name in parameters if options.get(name)}
        ),
        args.out,
    )


def _get_secret(name: str) -> str:
    if not os.environ.get(name):
        raise SystemExit(f"set the environment variable {name}")
    return os.environ[name]


def _clock(args: Namespace) -> datetime:
    return args.clock or local_now(args.zone)


def _recent_day_range(args: Namespace) -> DayRange:
    today = _clock(args).date()
    return DayRange(today - timedelta(args.days), today)


def _requested_day_range(args: Namespace) -> DayRange | None:
    if args.last and not args.first:
        raise SystemExit("--last needs --first")
    return args.first and DayRange(args.first, args.last or args.first)


def _create_keys_df(spark: SparkSession, keys: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(key,) for key in keys], "key string")


def _get_lines_table(spark: SparkSession, args: Namespace) -> Table:
    return Warehouse(spark, args.folder).lines()


def _build_load_args(
    spark: SparkSession, args: Namespace
) -> tuple[OrderSource, Warehouse, datetime]:
    source_options = {"sku_segments": args.sku_segments, "hash_nulls": args.hash_nulls}
    source = OrderSource(
        spark, args.folder, _get_secret("ORDERLAKE_SALT"), args.zone, **source_options
    )
    return source, Warehouse(spark, args.folder), _clock(args)


def _build_extraction(spark: SparkSession, args: Namespace) -> extract.Extraction:
    headers = dict(args.header) | {
        name: _get_secret(env_var) for name, env_var in args.header_from
    }
    credentials = _get_secret("ORDERLAKE_CLIENT_ID"), _get_secret(
        "ORDERLAKE_CLIENT_SECRET"
    )
    api = HttpApi(args.api_url, args.token_url, *credentials, headers)
    fetcher = Fetcher(
        api.connect,
        args.tasks,
        args.threads,
        args.attempts,
        args.listing_attempts,
        args.backoff,
    )
    return extract.Extraction(spark, args.folder, fetcher, ROUTES | dict(args.route))


def _run_extraction(
    spark: SparkSession,
    args: Namespace,
    name: str,
    job: Callable[[extract.Extraction], DataFrame],
) -> bool:
    api = _build_extraction(spark, args)
    return _report_run(
        polling.run_logged_extraction(
            Warehouse(spark, args.folder), name, _clock(args), lambda: job(api)
        )
    )


def _report_run(run: Run) -> bool:
    counts = ", ".join(
        f"{name} {count}"
        for name, count in {"records": run.records, **run.counts}.items()
    )
    print(f"{run.report}: {counts}" + (f"; failed: {run.error}" if run.failed else ""))
    return run.failed


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(50, truncate=40)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="orderlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parse_date = date.fromisoformat
    parse_datetime = datetime.fromisoformat

    common_opts = ArgumentParser(add_help=False)
    common_opts.add_argument(
        "folder", help="the data folder, on any file system that Spark reaches"
    )
    common_opts.add_argument(
        "--clock", type=parse_datetime, help="the local time to run at (default: now)"
    )
    common_opts.add_argument(
        "--zone",
        default=SHOP_TIMEZONE,
        help="the shop's time zone, as in --zone=%(default)s",
    )
    load_opts = ArgumentParser(add_help=False)
    load_opts.add_argument(
        "--sku-segments",
        type=int,
        nargs="+",
        default=SKU_SEGMENTS,
        help="where an entry key has its SKU: 4, 3 or both",
    )
    load_opts.add_argument(
        "--hash-nulls",
        action="store_true",
        help="hash an absent identifier as the text None",
    )
    backfill_opts = ArgumentParser(add_help=False)
    start_group = backfill_opts.add_mutually_exclusive_group()
    start_group.add_argument(
        "--days", type=int, default=15, help="this many days before today"
    )
    start_group.add_argument("--first", type=parse_date)
    backfill_opts.add_argument("--last", type=parse_date)
    backfill_opts.add_argument("--batch-days", type=int, default=loads.BATCH_DAYS)
    freshness_opts = ArgumentParser(add_help=False)
    freshness_opts.add_argument(
        "--limit",
        type=int,
        default=STALE_SECONDS,
        help="seconds without a success that are stale",
    )
    output_opts = ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--out", help="a new folder to write the result to, as Parquet"
    )
    stream_opts = ArgumentParser(add_help=False)
    stream_opts.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    api_opts = ArgumentParser(add_help=False)
    api_opts.add_argument("--api-url", required=True)
    api_opts.add_argument("--token-url", required=True)
    api_opts.add_argument("--tasks", type=int, default=Fetcher.tasks)
    api_opts.add_argument(
        "--threads",
        type=int,
        default=Fetcher.threads,
        help="requests in flight per task",
    )
    api_opts.add_argument(
        "--attempts", type=int, default=Fetcher.attempts, help="for each entity"
    )
    api_opts.add_argument(
        "--listing-attempts",
        type=int,
        default=Fetcher.listing_attempts,
        help="for a count or page",
    )
    api_opts.add_argument(
        "--backoff",
        type=float,
        default=Fetcher.backoff_seconds,
        help="the first pause, in seconds",
    )
    api_opts.add_argument(
        "--header", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    api_opts.add_argument(
        "--header-from",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VARIABLE"),
    )
    api_opts.add_argument(
        "--route", nargs=2, action="append", default=[], metavar=("ENTITY", "PATH")
    )

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=[common_opts, *parents], help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        return subparser

    subparser = add_command("extract-orders", extract_orders, api_opts)
    start_group = subparser.add_mutually_exclusive_group()
    start_group.add_argument(
        "--days", type=int, help="this many days before today, as for a backfill"
    )
    start_group.add_argument("--first", type=parse_date)
    subparser.add_argument("--last", type=parse_date)
    subparser.add_argument(
        "--only-new",
        action="store_true",
        help="skip the entities of orders already loaded",
    )
    subparser = add_command("extract-keys", extract_keys, api_opts)
    subparser.add_argument("--orders", nargs="+", default=[], metavar="NUMBER|SHOP")
    subparser.add_argument("--skus", nargs="+", default=[], metavar="SKU")
    add_command("repair-listings", repair_listings, api_opts).add_argument(
        "--days", type=int, default=30
    )
    add_command("refetch", refetch, api_opts).add_argument(
        "--days", type=int, default=30
    )
    add_command("extract-catalog", extract_catalog, api_opts)
    add_command("extract-dimensions", extract_dimensions, api_opts)
    subparser = add_command("list-orders", list_orders, api_opts, output_opts)
    subparser.add_argument("start", type=parse_datetime)
    subparser.add_argument("end", type=parse_datetime, nargs="?")
    subparser = add_command("follow-orders", follow_orders, api_opts, stream_opts)
    subparser.add_argument(
        "start", type=parse_datetime, help="the UTC time at which a new feed begins"
    )
    subparser.add_argument(
        "--settle",
        type=int,
        default=SETTLE_DELAY.seconds,
        help="seconds to stay behind the clock",
    )
    subparser = add_command("ingest", ingest)
    subparser.add_argument(
        "files", help="a folder of entity=<name>/fetch_date=<day>/ folders"
    )
    subparser.add_argument(
        "--table", choices=_RESPONSE_TABLES, default=tables.ORDER_RESPONSES.name
    )

    add_command("fold", fold).add_argument(
        "--compact", action="store_true", help="then drop all superseded records"
    )
    add_command("poll", poll, api_opts, load_opts, freshness_opts)
    add_command("load", load, load_opts)
    add_command("backfill", backfill_days, load_opts, backfill_opts)
    subparser = add_command("recover", recover, api_opts, load_opts, backfill_opts)
    subparser.add_argument("--batch-attempts", type=int, default=recovery.MAX_ATTEMPTS)
    add_command("reload", reload_day, load_opts).add_argument("--day", type=parse_date)
    add_command("merge", merge_orders, load_opts)
    add_command("lookup", lookup, load_opts, output_opts).add_argument(
        "orders", nargs="+", metavar="NUMBER|SHOP"
    )
    add_command("stream", stream, load_opts, stream_opts).add_argument(
        "name", choices=_STREAMS
    )

    add_command("dedup", dedup).add_argument(
        "--key", nargs="+", default=upkeep.LINE_KEY
    )
    subparser = add_command("delete-days", delete_days)
    subparser.add_argument("first", type=parse_date)
    subparser.add_argument("last", type=parse_date, nargs="?")
    subparser = add_command("import", import_lines)
    subparser.add_argument("source")
    subparser.add_argument("--legacy", action="store_true")
    subparser = add_command("export-text", export_text)
    subparser.add_argument("target")
    subparser.add_argument(
        "--legacy",
        action="store_true",
        help="only the old table's columns, by their old names",
    )
    add_command("unused-folders", unused_folders).add_argument(
        "--keep-versions", type=int, default=1
    )

    add_command("check-freshness", check_freshness, freshness_opts)
    subparser = add_command("query", query, load_opts, output_opts)
    subparser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    subparser.formatter_class = RawDescriptionHelpFormatter
    subparser.epilog = "\n".join(
        f"{name:26}{query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in discover_queries().items()
    )
    subparser.add_argument("--catalog", help="the name of the shop's product catalog")
    subparser.add_argument("--currency")
    subparser.add_argument(
        "--cutoff",
        type=parse_date,
        help="for models: the first day that is not trained on",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    return 1 if args.command(spark or build_session(), args) else 0
