"""Test extraction against a mock API. No network is used; addresses, credentials and tokens are fake."""

import io
from datetime import date
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark.sql.functions import col

from orderlake.catalog.offers import promotion_discounts
from orderlake.catalog.products import (
    preview_products,
    localized_names,
    product_approval,
    product_master,
)
from orderlake.functions.times import DayRange
from orderlake.orders.dossier import REQUIRED_ENTITIES, refetch_list
from orderlake.orders.fact import order_fact
from orderlake.orders.headers import order_codes, order_countries, order_regions
from orderlake.plans.extract import Extraction, build_daily_windows
from orderlake.sinks.scratch import Scratch
from orderlake.sources import fetch
from orderlake.sources.fetch import Fetcher, HttpApi
from orderlake.sources.listings import build_expected_pages, page_manifest
from orderlake.sources.tables import LINK_RESPONSES, ORDER_PAGES, ORDER_RESPONSES
from orderlake.streaming.responses import stream_order_status
from tests.comparison import rows_of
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

TODAY_WINDOW = window("2024-07-01T03:00:00", "2024-07-02T03:00:00")


def test_order_extraction_paginates_retries_follows_links_and_lands_responses(
    spark, tmp_path
):
    fetcher = make_scripted_fetcher(
        {
            f"Orders/$count?{TODAY_WINDOW}": "3",
            f"Orders?{TODAY_WINDOW}&$top=2&$skiptoken=0": many(
                listed("1"), listed("2", shop="o'shop #2")
            ),
            f"Orders?{TODAY_WINDOW}&$top=2&$skiptoken=2": [
                None,
                (200, HTML_ERROR_BODY),
                (200, many(listed("3"))),
            ],
            "Orders('1|null')/status": [(429, ERROR), (200, one(code="PAID"))],
            "Orders('3|null')/status": [(503, ERROR)],
            "Orders('1|null')/entries": many(make_order_entry("1|null", "A")),
            "OrderEntries('Online|demoCatalog|1|null|A')/product": one(
                code="A", commercialName="Phone"
            ),
            "Orders('1|null')/deliveryAddress": one(id="home"),
            "Orders('2|o''shop #2')/deliveryAddress": one(id="home"),
            "Addresses('home')/region": one(isocodeShort="QA", integrationKey="XA|QA"),
            "Regions('XA|QA')/country": one(isocode="XA"),
        }
    )
    data_dir = str(tmp_path)
    windows_df = build_daily_windows(spark, DayRange.single(date(2024, 7, 1)))
    stats = {
        row[0]: row[1:]
        for row in rows_of(
            Extraction(spark, data_dir, fetcher, page_size=2).orders(windows_df)
        )
    }

    assert (stats["orders"], stats["status"], stats["region"]) == (
        (3, 5, 0),
        (3, 6, 1),
        (1, 1, 0),
    )
    assert rows_of(page_manifest(spark, data_dir, 2), "page", "complete") == [
        (1, True),
        (2, True),
    ]
    assert rows_of(
        order_fact(spark, data_dir), "order_number", "order_status", "commercial_name"
    ) == [
        ("1", "PAID", "Phone"),
        ("2", "na", None),
        ("3", "na", None),
    ]
    assert rows_of(order_countries(spark, data_dir), "country_iso") == [
        ("XA",),
        ("XA",),
    ]
    assert rows_of(refetch_list(spark, data_dir), "order_key", "entity") == [
        ("3|null", "status")
    ]
    assert rows_of(
        stream_order_status(spark, data_dir), "order_key", "order_status"
    ) == [("1|null", "PAID")]
    assert (
        ORDER_RESPONSES.read(spark, data_dir).select("response_id").distinct().count()
        == 3 * 14
    )


def test_poll_fetches_entities_only_for_new_orders(spark, tmp_path):
    page = many(listed("known"), listed("new"))
    fetcher = make_scripted_fetcher(
        {
            f"Orders/$count?{TODAY_WINDOW}": "2",
            f"Orders?{TODAY_WINDOW}&$top=1000&$skiptoken=0": page,
        }
    )
    known_keys_df = spark.sql("select 'known|null' as order_key")
    Extraction(spark, str(tmp_path), fetcher).orders(
        build_daily_windows(spark, DayRange.single(date(2024, 7, 1))), known_keys_df
    )
    assert set(rows_of(ORDER_RESPONSES.read(spark, tmp_path), "parent_key")) == {
        ("new|null",)
    }


def test_refetch_requests_only_missing_entities_and_their_links(spark, tmp_path):
    shop = ShopBuilder()
    shop.page(page=None, body="2")
    shop.page(listed("1"), listed("too old", "2024-05-01"))
    shop.answer("1|null", **{entity.name: ERROR for entity in REQUIRED_ENTITIES})
    shop.answer("1|null", deliveryAddress=HTML_ERROR_BODY)
    flat_dir = shop.land(tmp_path / "flat")
    landing_dir = str(tmp_path / "landing")
    for table in (ORDER_PAGES, ORDER_RESPONSES, LINK_RESPONSES):
        table.append(table.read(spark, flat_dir), landing_dir)
    fetcher = make_scripted_fetcher(
        {
            "Orders('1|null')/deliveryAddress": one(id="7"),
            "Addresses('7')/region": one(isocodeShort="QA"),
        }
    )

    for data_dir in (landing_dir, flat_dir):
        stats_df = Extraction(spark, data_dir, fetcher).refetch(
            DayRange.single(date(2024, 7, 1))
        )
        assert rows_of(stats_df, "entity", "requests") == [
            ("deliveryAddress", 1),
            ("region", 1),
        ]
        assert ("1|null", "QA") in rows_of(
            order_regions(spark, data_dir), "order_key", "region_code"
        )


def test_catalog_is_landed_in_source_order(spark, tmp_path):
    def make_product(sku):
        return {
            "integrationKey": f"Online|demoCatalog|{sku}",
            "code": sku,
            "averageRating": 4.5,
        }

    stock_level = {
        "integrationKey": "A|W1",
        "productCode": "A",
        "available": 5,
        "overSelling": "1",
        "reserved": 2,
    }
    fetcher = make_scripted_fetcher(
        {
            "Products/$count": "3",
            "Products?$top=2&$skiptoken=0": many(make_product("C"), make_product("A")),
            "Products?$top=2&$skiptoken=2": many(make_product("B")),
            "Products('Online|demoCatalog|A')/catalogVersion": one(integrationKey="v1"),
            "Products('Online|demoCatalog|A')/supercategories": many(
                {"name": "Phones", "integrationKey": "c1"}
            ),
            "CatalogVersions('v1')/catalog": one(id="demoCatalog"),
            "Categories('c1')/localizedAttributes": many(
                {"language": "pt", "name": "Celulares"}
            ),
            "StockLevels/$count": "1",
            "StockLevels?$top=2&$skiptoken=0": many(stock_level),
            "PromotionRules/$count": "1",
            "PromotionRules?$top=2&$skiptoken=0": many(
                {"code": "r", "actions": '{"value":10}'}
            ),
        }
    )
    data_dir = str(tmp_path)
    Extraction(spark, data_dir, fetcher, page_size=2).catalog()

    assert rows_of(preview_products(spark, data_dir), "seq", "sku") == [
        (1, "C"),
        (2, "A"),
        (3, "B"),
    ]
    master_rows = rows_of(
        product_master(spark, data_dir), "sku", "catalog_id", "level_1", "sellable"
    )
    assert master_rows[0] == ("A", "demoCatalog", "Phones", 4)
    assert rows_of(localized_names(spark, data_dir)) == [
        ("category", "c1", 0, "pt", "Celulares")
    ]
    assert rows_of(promotion_discounts(spark, data_dir)) == [("r", 10, "Percentil")]


def test_shared_lookups_are_fetched_once_and_failed_request_keeps_previous_response(
    spark, tmp_path
):
    shop = ShopBuilder()
    responses = {
        "Categories('c1')/localizedAttributes": many(
            {"name": "Fones"}, {"name": "Phones"}
        )
    }
    for version in ("Online", "Staged"):
        shop.product("A", version, approvalStatus=one(code="old"))
        shop.link(version, region=one(integrationKey="XA|QA"))
        responses[f"Products('{version}|demoCatalog|A')/supercategories"] = many(
            {"integrationKey": "c1"}
        )
    responses["Products('Online|demoCatalog|A')/approvalStatus"] = [
        (200, HTML_ERROR_BODY),
        None,
        (200, one(code="new")),
    ]
    responses["Products('Staged|demoCatalog|A')/approvalStatus"] = HTML_ERROR_BODY
    data_dir = shop.land(tmp_path)
    stats_df, outcomes_df = Extraction(
        spark, data_dir, make_scripted_fetcher(responses)
    ).dimensions()

    request_counts = dict(rows_of(stats_df, "entity", "requests"))
    assert [
        request_counts[name]
        for name in ("prices", "features", "categoryNames", "country")
    ] == [2, 1, 1, 1]
    assert rows_of(stats_df.filter("unanswered > 0"), "entity") == [("approvalStatus",)]
    assert rows_of(
        outcomes_df.filter("outcome != 'error'"),
        "entity",
        "outcome",
        "received",
        "records",
    ) == [
        ("approvalStatus", "lost", 3, 0),
        ("approvalStatus", "ok", 2, 1),
        ("categoryNames", "ok", 1, 2),
        *[("supercategories", "ok", 1, 1)] * 2,
    ]
    assert rows_of(product_approval(spark, data_dir), "approval_status") == [
        ("new",),
        ("old",),
    ]


def test_requests_keep_full_retry_budget_after_long_outage(spark):
    def send(request):
        return (
            (200, ERROR)
            if int(request["path"]) >= 20 and request["attempt"] == 2
            else (503, ERROR)
        )

    fetcher = Fetcher(lambda: send, tasks=1, threads=1, attempts=4, backoff_seconds=0)
    fetched_df = fetcher.fetch(
        spark.range(100, numPartitions=1).select(col("id").cast("string").alias("path"))
    )
    assert (
        rows_of(fetched_df, "attempts", "answered", "body")
        == [(2, True, ERROR)] * 80 + [(4, False, None)] * 20
    )


@pytest.mark.parametrize(
    ("count", "page"),
    [
        ([(400, ERROR)], many(listed("1"), listed("2"))),
        ("2", [(400, ERROR)]),
        ("2", many(listed("1"))),
    ],
    ids=["error on the count", "error on the page", "short page"],
)
def test_incomplete_listing_fails_and_is_repaired_by_refetch(
    spark, tmp_path, count, page
):
    def make_extraction(count, page):
        responses = {
            f"Orders/$count?{TODAY_WINDOW}": count,
            f"Orders?{TODAY_WINDOW}&$top=1000&$skiptoken=0": page,
        }
        return Extraction(
            spark,
            str(tmp_path),
            make_scripted_fetcher(
                responses | {"Orders('2|null')/status": one(code="PAID")}
            ),
        )

    def get_listing_stats(stats_df):
        return rows_of(
            stats_df.filter(col("entity") == "orders"),
            "attempts - requests",
            "unanswered",
        )

    today = DayRange.single(date(2024, 7, 1))
    assert get_listing_stats(
        make_extraction(count, page).orders(build_daily_windows(spark, today))
    ) == [(29, 1)]
    assert get_listing_stats(
        make_extraction("2", many(listed("1"), listed("2"))).refetch(today)
    ) == [(0, 0)]
    assert rows_of(order_codes(spark, str(tmp_path)), "order_status") == [
        ("PAID",),
        ("na",),
    ]


def test_repair_reports_state_and_recovered_orders_per_page(spark, tmp_path):
    shop = ShopBuilder()
    window_bounds = {
        "window_start": "2024-07-01 03:00:00",
        "window_end": "2024-07-02 03:00:00",
    }
    shop.page(page=None, body="5", **window_bounds)
    shop.page(listed("1"), listed("2"), **window_bounds)
    shop.page(listed("3"), page=2, **window_bounds)
    responses = {
        f"Orders?{TODAY_WINDOW}&$top=2&$skiptoken=2": [
            (200, HTML_ERROR_BODY),
            (200, many(listed("3"), listed("4"))),
        ]
    }
    _, report_df = Extraction(
        spark, shop.land(tmp_path), make_scripted_fetcher(responses), page_size=2
    ).repair_listings()
    assert set(
        rows_of(report_df, "page", "state", "new_responses", "recovered_orders")
    ) == {
        (None, "intact", 0, 0),
        (1, "intact", 0, 0),
        (2, "mended", 2, 1),
        (3, "lost", 30, 0),
    }


def test_fetch_by_key_reports_result_per_key(spark, tmp_path):
    products = (
        {"integrationKey": f"{version}|c|A", "code": "A", "name": version}
        for version in ("Staged", "Online")
    )
    responses = {
        ("order", "1|null"): one(**listed("1")),
        ("status", "1|null"): one(code="PAID"),
        ("deliveryAddress", "1|null"): one(id="home"),
        ("region", "home"): one(),
        ("sku", "A"): many(*products),
    }
    fetcher = Fetcher(
        lambda: lambda request: (
            200,
            responses.get((request["entity"], request["parent_key"]), ERROR),
        )
    )
    order_keys_df, skus_df = (
        spark.createDataFrame(keys, "string")
        for keys in (["1|null", "1|null", "2|null"], ["A", "B"])
    )
    _, report_df = Extraction(spark, str(tmp_path), fetcher).by_key(
        order_keys_df, skus_df
    )
    assert set(
        rows_of(
            report_df,
            "request_key",
            "record_key",
            "product_name",
            "order_status",
            "answers",
        )
    ) == {
        ("1|null", "1|null", None, "PAID", 3),
        ("2|null", None, None, None, None),
        ("A", "Online|c|A", "Online", None, None),
        ("B", None, None, None, None),
    }


def test_collection_with_duplicate_record_is_landed_but_marked_incomplete(
    spark, tmp_path
):
    rules = many({"code": "r"}, {"code": "r"})
    responses = {
        "PromotionRules/$count": "2",
        "PromotionRules?$top=1000&$skiptoken=0": rules,
        "Products/$count": "0",
    }
    stats_df, records_df = Extraction(
        spark, str(tmp_path), make_scripted_fetcher(responses)
    ).collections(Scratch(spark))
    assert rows_of(stats_df, "entity", "unanswered") == [
        ("products", 0),
        ("promotions", 1),
        ("stock", 1),
    ]
    assert rows_of(records_df, "entity", "record_key", "complete") == [
        ("products", None, True),
        *[("promotions", "r", False)] * 2,
        ("stock", None, False),
    ]
    assert promotion_discounts(spark, str(tmp_path)).count() == 1


def test_raises_when_count_is_too_large_to_paginate(spark):
    assert (
        build_expected_pages(spark.sql("select 100001L as announced"), page_size=1)
        .distinct()
        .count()
        == 100_001
    )
    with pytest.raises(Exception, match="announces 9000000000000 records"):
        build_expected_pages(spark.sql("select 9000000000000 as announced")).count()


@pytest.fixture
def api_replying(monkeypatch):
    def connect(*responses):
        pending, requests = list(responses), []

        def fake_urlopen(request, timeout):
            requests.append(request)
            status, body = pending.pop(0)
            if status >= 400:
                raise HTTPError(
                    request.full_url, status, "", {}, io.BytesIO(body.encode())
                )
            return addinfourl(io.BytesIO(body.encode()), {}, request.full_url, status)

        monkeypatch.setattr(fetch, "urlopen", fake_urlopen)
        api = HttpApi(
            "https://shop.example/api",
            "https://shop.example/token",
            "test-client",
            "not-a-secret",
        )
        assert "not-a-secret" not in repr(api)
        return api.connect(), requests

    return connect


def test_token_is_reused_until_rejected(api_replying):
    first_token_response = (200, '{"access_token":"first"}')
    second_token_response = (200, '{"access_token":"second"}')
    send, requests = api_replying(
        first_token_response,
        (200, "é"),
        (401, ERROR),
        second_token_response,
        (404, ERROR),
    )
    assert [send({"path": "Orders"}) for _ in range(3)] == [
        (200, "é"),
        (401, ERROR),
        (404, ERROR),
    ]
    auth_headers = [request.get_header("Authorization") for request in requests]
    assert auth_headers == [None, "Bearer first", "Bearer first", None, "Bearer second"]
    assert (
        b"not-a-secret" in requests[0].data
        and "not-a-secret" not in requests[0].full_url
    )


def test_raises_on_invalid_credentials(api_replying):
    send, _ = api_replying((401, ERROR))
    with pytest.raises(RuntimeError, match="credentials"):
        send({"path": "Orders"})
