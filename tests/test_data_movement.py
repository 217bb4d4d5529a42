"""Check how much data the jobs decode, shuffle and write. All orders and response bodies are synthetic."""

from contextlib import contextmanager, suppress
from datetime import date
from pathlib import Path
from random import Random
from threading import get_ident
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.errors import ArrayIndexOutOfBoundsException
from pyspark.sql import DataFrameWriter

from orderlake import demo
from orderlake.functions.times import DayRange
from orderlake.operators import groups
from orderlake.plans import extract, loads
from orderlake.plans.recovery import backfill_with_retries
from orderlake.session import setting
from orderlake.sinks.scratch import Scratch
from orderlake.sources import audits, fetch
from orderlake.warehouse.store import Warehouse
from orderlake.warehouse.upkeep import remove_duplicates
from tests.comparison import rows_of
from tests.scripted_api import make_scripted_fetcher
from tests.shop import HTML_ERROR_BODY, ShopBuilder, listed, many, one

DAY = date(2024, 6, 1)
ROWS, ROW_BYTES = 200, 20_000
TOTAL_PAYLOAD_BYTES = ROWS * ROW_BYTES


def make_incompressible_text(seed):
    """Return random hex text that the shuffle codec cannot compress."""
    return Random(seed).randbytes(ROW_BYTES // 2).hex()


def build_large_payload_shop():
    shop = ShopBuilder()
    for i in range(ROWS):
        shop.line(str(i), str(DAY), erp_messages=make_incompressible_text(i))
    return shop


@pytest.fixture
def shuffling_under(spark):
    """Return a context manager asserting that its block shuffles fewer than ``limit_bytes`` bytes."""
    jvm_context = spark.sparkContext._jsc.sc()
    shuffle_statuses = jvm_context.env().mapOutputTracker().shuffleStatuses()

    @contextmanager
    def assert_shuffle_below(limit_bytes):
        first_shuffle_id = jvm_context.newShuffleId()
        shuffle_sizes = {}
        original_write = DataFrameWriter.parquet

        def write_and_measure(*args, **kwargs):
            with setting(
                spark,
                "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
                "false",
            ):
                original_write(*args, **kwargs)
            for shuffle_id in range(first_shuffle_id, jvm_context.newShuffleId()):
                if (
                    shuffle_id not in shuffle_sizes
                    and (shuffle_status := shuffle_statuses.get(shuffle_id)).isDefined()
                ):
                    map_statuses = [
                        map_status
                        for map_status in shuffle_status.get().mapStatuses()
                        if map_status
                    ]
                    shuffle_sizes[shuffle_id] = sum(
                        sum_block_sizes(map_status) for map_status in map_statuses
                    )

        with patch.object(DataFrameWriter, "parquet", write_and_measure):
            yield
        assert sum(shuffle_sizes.values()) < limit_bytes, shuffle_sizes

    def sum_block_sizes(map_status):
        total_bytes = 0
        # A shuffle may have fewer partitions than spark.sql.shuffle.partitions.
        with suppress(ArrayIndexOutOfBoundsException):
            for partition_id in range(
                int(spark.conf.get("spark.sql.shuffle.partitions"))
            ):
                total_bytes += map_status.getSizeForBlock(partition_id)
        return total_bytes

    return assert_shuffle_below


def test_retry_checks_only_previously_corrupt_orders(spark, tmp_path, monkeypatch):
    shop = ShopBuilder()
    checked_counts = []
    original_corrupt_needs = loads.OrderSource.corrupt_needs
    shop.page(*(listed(str(i), str(DAY)) for i in range(20)))
    shop.answer("7|null", user=HTML_ERROR_BODY)

    def spy_corrupt_needs(source, orders, scratch):
        checked_counts.append(orders.count())
        return original_corrupt_needs(source, orders, scratch)

    monkeypatch.setattr(loads.OrderSource, "corrupt_needs", spy_corrupt_needs)
    source = loads.OrderSource(spark, shop.land(tmp_path), demo.SALT)
    extraction = extract.Extraction(
        spark,
        source.folder,
        make_scripted_fetcher({"Orders('7|null')/user": HTML_ERROR_BODY}),
    )
    warehouse = Warehouse(spark, source.folder)
    run, _ = backfill_with_retries(
        extraction, source, warehouse, demo.DEMO_NOW, DayRange.single(DAY)
    )
    assert checked_counts == [20, 1] and run.failed


def test_fetch_by_key_decodes_links_once(spark, tmp_path):
    responses = {
        "Orders('1|null')": one(**listed("1")),
        "Orders('1|null')/deliveryAddress": one(id="home"),
        "Addresses('home')/region": one(),
    }
    keys_df = spark.sql("select '1|null'")
    extraction = extract.Extraction(
        spark, str(tmp_path), make_scripted_fetcher(responses)
    )
    with patch(
        "orderlake.orders.dossier.current_records", wraps=extract.current_records
    ) as decode_spy:
        _, report_df = extraction.by_key(keys_df, keys_df.limit(0))
    assert decode_spy.call_count == 1 and rows_of(report_df, "answers") == [(2,)]


def test_deduplication_shuffles_only_duplicated_rows(spark, tmp_path, shuffling_under):
    shop = build_large_payload_shop()
    shop.line("7", str(DAY), row_id="the greatest")
    table = Warehouse.trial_copy(spark, shop.land(tmp_path)).lines()
    with shuffling_under(TOTAL_PAYLOAD_BYTES / 10):
        remove_duplicates(table)
    deduplicated_rows = rows_of(table.read(), "order_number", "row_id")
    assert (
        len(deduplicated_rows) == ROWS
        and dict(deduplicated_rows)["7"] == "the greatest"
    )


def test_compaction_shuffles_each_body_once(spark, tmp_path, shuffling_under):
    shop = ShopBuilder()
    for i in range(ROWS):
        shop.answer(f"{i}|null", status=make_incompressible_text(i))
    with shuffling_under(1.5 * TOTAL_PAYLOAD_BYTES):
        assert loads.FoldedLanding(spark, shop.land(tmp_path)).update() == ROWS


def test_prune_hot_keys_reduces_skew_and_preserves_latest_records(spark):
    skewed_df = spark.range(100_000).selectExpr(
        "if(id % 50 = 0, id, -1) as key", "hash(id) as at", "id"
    )
    pruned_df = groups.prune_hot_keys(skewed_df, ["key"], ["at"], fraction=0.01)
    before, after = (
        rows_of(groups.get_latest_records(df, ["key"], ["at"], ["id"]))
        for df in (skewed_df, pruned_df)
    )
    assert after == before and pruned_df.filter("key = -1").count() < 2000


def test_merge_does_not_shuffle_unchanged_orders(spark, tmp_path, shuffling_under):
    shop = build_large_payload_shop()
    shop.page(listed("7", str(DAY)))
    shop.answer("7|null", status=one(code="PAID"))
    source, warehouse = loads.create_sandbox(spark, shop.land(tmp_path), demo.SALT)
    with shuffling_under(TOTAL_PAYLOAD_BYTES / 10):
        loads.merge_changed_orders(source, warehouse, demo.DEMO_NOW)
    assert rows_of(warehouse.lines().read(), "order_status") == [("OLD",)] * (
        ROWS - 1
    ) + [("PAID",)]


def test_link_join_does_not_shuffle_order_payloads(
    spark, tmp_path, configure, shuffling_under
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
    shop = ShopBuilder()
    shop.link("home", region=one(isocodeShort="QA"))
    for i in range(ROWS):
        shop.page(listed(str(i)))
        shop.answer(
            f"{i}|null",
            status=one(code=make_incompressible_text(i)),
            deliveryAddress=one(id="home"),
        )
    source = loads.OrderSource(spark, shop.land(tmp_path), demo.SALT)
    source.folded.update()
    with Scratch(spark) as scratch, shuffling_under(2.6 * TOTAL_PAYLOAD_BYTES):
        enriched_df = scratch.keep(source.with_dossiers(source.headers(), scratch))
        assert (
            rows_of(enriched_df, "region['home'].region_code", "corrupt")
            == [("QA", False)] * ROWS
        )


def test_single_threaded_fetcher_sends_requests_on_task_thread(spark):
    def connect():
        task_thread_id = get_ident()
        return lambda request: (
            200,
            request["path"] if get_ident() == task_thread_id else HTML_ERROR_BODY,
        )

    requests_df = spark.sql(
        """select explode(array('"NaN"', 'NaN', '[-Infinity]', '{}')) as path"""
    )
    fetched_df = fetch.Fetcher(connect, tasks=1, threads=1, attempts=1).fetch(
        requests_df
    )
    assert dict(rows_of(fetched_df, "path", "answered")) == {
        '"NaN"': True,
        "NaN": False,
        "[-Infinity]": False,
        "{}": True,
    }


@pytest.mark.parametrize("start", range(4))
def test_arrow_conversion_preserves_request_values(start):
    nested = [
        [{"n": 1, "text": "é"}, None],
        None,
        [],
        [{"n": None, "text": None}, {"n": 2**62 + 1, "text": ""}],
    ]
    batch = pa.record_batch(
        {
            "path": ["a", None, "", "d"],
            "page": [1, None, 3, 4],
            "day": [DAY] * 4,
            "more": nested,
        }
    )
    assert repr(fetch._to_pylist(batch.slice(start, 3).to_struct_array())) == repr(
        batch.slice(start, 3).to_pylist()
    )


def test_hex_text_compresses_to_about_half_size_on_disk(spark, tmp_path):
    lines_df = (
        Warehouse.trial_copy(spark, build_large_payload_shop().land(tmp_path))
        .lines()
        .read()
    )
    for stored_df in (lines_df, Scratch(spark).keep(lines_df)):
        assert (
            sum(
                Path(urlparse(file).path).stat().st_size
                for file in stored_df.inputFiles()
            )
            < 0.7 * TOTAL_PAYLOAD_BYTES
        )


@pytest.mark.parametrize(
    ("listings", "limit"),
    [(3, TOTAL_PAYLOAD_BYTES / 10), (2, 3 * TOTAL_PAYLOAD_BYTES)],
    ids=["few", "too many"],
)
def test_records_are_not_grouped_by_listing(
    spark, tmp_path, configure, monkeypatch, shuffling_under, listings, limit
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(extract, "BROADCAST_LISTINGS", listings, raising=False)
    rules = many(
        *({"code": str(i), "actions": make_incompressible_text(i)} for i in range(ROWS))
    )
    responses = {
        "PromotionRules/$count": str(ROWS),
        "PromotionRules?$top=1000&$skiptoken=0": rules,
    }
    with shuffling_under(limit):
        _, records_df = extract.Extraction(
            spark, str(tmp_path), make_scripted_fetcher(responses)
        ).collections(Scratch(spark))
    assert (
        rows_of(records_df.filter("entity = 'promotions'"), "complete")
        == [(True,)] * ROWS
    )


def test_response_audit_limits_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(audits, "VERDICTS_PER_TASK", 50, raising=False)
    shop = ShopBuilder()
    output_path = str(tmp_path / "verdicts")
    for _ in range(1000):
        shop.link("na", region=one())
    shop.rows["link_responses"] *= 2
    outcomes_df = audits.response_outcomes(spark, shop.land(tmp_path), output_path)
    assert rows_of(outcomes_df) == [("link_responses", "region", "ok", 1000, 1, 1000)]
    assert max(
        rows_of(
            spark.read.parquet(output_path).groupBy("_metadata.file_path").count(),
            "count",
        )
    ) <= (50,)


def test_trial_copy_does_not_shuffle(spark, tmp_path, shuffling_under):
    shop = build_large_payload_shop()
    for day in [None, *(f"2024-05-{day:02}" for day in range(1, 21))] * 2:
        shop.line("other", day)
    with shuffling_under(1):
        table = Warehouse.trial_copy(spark, shop.land(tmp_path)).lines()
    assert (
        table.read().count(),
        table.read([DAY]).count(),
        len(table.partitions()),
    ) == (ROWS + 42, ROWS, 22)
