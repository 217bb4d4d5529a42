"""End-to-end tests for extract-and-load runs against a scripted API."""

from datetime import date, datetime
from hashlib import sha256

import pytest

from orderlake import demo
from orderlake.functions.times import DayRange
from orderlake.monitoring.runs import check_freshness, check_job_health
from orderlake.plans.extract import Extraction
from orderlake.plans.loads import OrderSource
from orderlake.plans.polling import poll
from orderlake.plans.recovery import backfill_with_retries
from orderlake.sources.tables import ORDER_RESPONSES
from orderlake.warehouse.store import Warehouse
from tests.comparison import rows_of
from tests.faults import Stopped, crash_on_publish
from tests.scripted_api import make_scripted_fetcher, window
from tests.shop import (
    ERROR,
    HTML_ERROR_BODY,
    ShopBuilder,
    make_order_entry,
    listed,
    many,
    one,
)

NOON = datetime(2024, 7, 1, 12)


def listing(*order_numbers):
    window_filter = window("2024-07-01T03:00:00", "2024-07-01T15:00:00")
    page = many(*map(listed, order_numbers))
    return {
        f"Orders/$count?{window_filter}": str(len(order_numbers)),
        f"Orders?{window_filter}&$top=1000&$skiptoken=0": page,
    }


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def poll_with(spark, tmp_path, warehouse):
    def run_poll(script, run_time=NOON, **source_options):
        extraction = Extraction(
            spark, str(tmp_path), make_scripted_fetcher(script, tmp_path / "asked")
        )
        return poll(
            extraction,
            OrderSource(spark, str(tmp_path), demo.SALT, **source_options),
            warehouse,
            run_time,
        )

    return run_poll


def test_api_outage_fails_runs_and_health_check_but_empty_listing_does_not(
    poll_with, warehouse
):
    assert not poll_with(listing()).failed
    for minute, is_stale in [(15, False), (16, True)]:
        run = poll_with({}, run_time := NOON.replace(minute=minute))
        assert run.records == 0 and "no answer to Orders/$count" in run.error
        assert rows_of(
            check_job_health(warehouse.runs().read(), run_time), "last_success", "stale"
        ) == [(NOON, is_stale)]
    assert rows_of(check_freshness(warehouse.runs().read(), run_time), "blocked") == [
        (False,)
    ]


def test_incomplete_orders_are_deferred_without_refetching_complete_orders(
    poll_with, warehouse, tmp_path
):
    script = listing("whole", "garbled", "no status", "no region") | {
        "Orders('garbled|null')/status": HTML_ERROR_BODY,
        "Orders('no status|null')/status": [(503, ERROR)],
        "Orders('no region|null')/deliveryAddress": one(id="home"),
        "Addresses('home')/region": [None],
    }
    run = poll_with(script)
    assert (run.records, run.counts["held_back"], run.failed) == (2, 2, True)

    script |= {
        "Orders('no status|null')/status": one(code="PAID"),
        "Addresses('home')/region": one(isocodeShort="QA"),
    }
    with crash_on_publish("loaded_lines"), pytest.raises(Stopped):
        poll_with(script)
    poll_with(script)
    assert rows_of(
        warehouse.lines().read(), "order_number", "order_status", "region_code"
    ) == [
        ("garbled", "na", "na"),
        ("no region", "na", "QA"),
        ("no status", "PAID", "na"),
        ("whole", "na", "na"),
    ]
    assert rows_of(warehouse.runs().read(), "records", "failed") == [
        (0, True),
        (2, False),
        (2, True),
    ]
    assert (tmp_path / "asked").read_text().count("Orders('whole|null')/status") == 1


def test_poll_supports_short_entry_keys_and_null_hashing(poll_with, warehouse):
    entries_script = {
        "Orders('1|null')/entries": many(
            make_order_entry("1", "A"), make_order_entry("1|null", "B")
        )
    }
    product_script = {
        "OrderEntries('Online|demoCatalog|1|A')/product": one(
            code="A", commercialName="Phone"
        )
    }
    poll_with(
        listing("1") | entries_script | product_script,
        sku_segments=(4, 3),
        hash_nulls=True,
    )
    null_hash = sha256(f"None{demo.SALT}".encode()).hexdigest()
    actual = rows_of(warehouse.lines().read(), "sku", "commercial_name", "email_hash")
    assert actual == [("A", "Phone", null_hash), ("B", None, null_hash)]


def test_backfill_retries_failed_responses_and_records_only_unrecovered_batches(
    spark, tmp_path
):
    shop = ShopBuilder()
    day_by_order = {
        "good": 1,
        "mended": 2,
        "sharing": 2,
        "in two steps": 3,
        "hopeless": 4,
        "elsewhere": 9,
    }
    for order_number, day in day_by_order.items():
        shop.page(listed(order_number, f"2024-06-0{day}"))
        shop.line(order_number, f"2024-06-0{day}")
    shop.answer("good|null", status=HTML_ERROR_BODY)
    shop.answer("good|null", status=one(code="NEW"), vendor=ERROR)
    shop.answer(
        "mended|null", entries=HTML_ERROR_BODY, deliveryAddress=one(id="shared")
    )
    shop.answer("sharing|null", deliveryAddress=one(id="shared"))
    shop.answer("in two steps|null", deliveryAddress=None)
    for key in ("shared", "hidden", "unused"):
        shop.link(key, region=HTML_ERROR_BODY)
    for key in ("hopeless|null", "elsewhere|null"):
        shop.answer(key, user=HTML_ERROR_BODY)
    script = {
        "Orders('mended|null')/entries": many(make_order_entry("mended|null", "B")),
        "OrderEntries('Online|demoCatalog|mended|null|B')/product": one(
            code="B", commercialName="Phone"
        ),
        "Addresses('shared')/region": one(isocodeShort="QA"),
        "Orders('in two steps|null')/deliveryAddress": one(id="hidden"),
        "Addresses('hidden')/region": one(isocodeShort="QB"),
        "Orders('hopeless|null')/user": HTML_ERROR_BODY,
    }
    source = OrderSource(spark, shop.land(tmp_path), demo.SALT)
    warehouse = Warehouse.trial_copy(spark, source.folder)
    extraction = Extraction(
        spark,
        source.folder,
        make_scripted_fetcher(script, tmp_path / "asked", attempts=1),
    )
    backfill_range = DayRange(date(2024, 6, 1), date(2024, 6, 5))
    run, attempts = backfill_with_retries(
        extraction, source, warehouse, demo.DEMO_NOW, backfill_range, batch_days=1
    )

    assert list(attempts.values()) == [1, 2, 3, 3, 1]
    assert sorted((tmp_path / "asked").read_text().splitlines()) == sorted(
        [*script, "Orders('hopeless|null')/user"]
    )
    assert rows_of(
        warehouse.lines().read(),
        "order_number",
        "order_status",
        "region_code",
        "commercial_name",
    ) == [
        ("elsewhere", "OLD", None, None),
        ("good", "NEW", "na", None),
        ("hopeless", "OLD", None, None),
        ("in two steps", "na", "QB", None),
        ("mended", "na", "QA", "Phone"),
        ("sharing", "na", "QA", None),
    ]
    assert rows_of(warehouse.failed_batches().read(), "batch_start") == [
        (date(2024, 6, 4),)
    ]
    assert (
        rows_of(warehouse.runs().read(), "records", "failed") == [(4, True)]
        and run.counts["repeated_requests"] == 6
    )
    assert (
        ORDER_RESPONSES.read(spark, source.folder).filter("entity = 'entries'").count()
        == 2
    )
