"""Tests for order business rules, with hand-computed expected results for the edge-case dataset."""

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from orderlake.orders.fact import (
    consignment_rollup,
    line_products,
    order_fact,
    payment_outcome,
)
from orderlake.orders.headers import (
    coupon_slots,
    order_codes,
    order_customers,
    order_headers,
    order_regions,
)
from orderlake.orders.history import order_status_history
from orderlake.sources.audits import response_outcomes
from orderlake.sources.listings import page_manifest
from tests.comparison import rows_of
from tests.shop import ShopBuilder, make_order_entry, listed, many, one


def compute_salted_hash(text, salt="demo-salt"):
    return hashlib.sha256((text + salt).encode()).hexdigest()


@pytest.fixture
def by_order(spark, awkward):
    def collect_by_order(query, *columns):
        grouped = {}
        for key, *values in rows_of(query(spark, awkward), "order_key", *columns):
            grouped.setdefault(key, []).append(tuple(values))
        return grouped

    return collect_by_order


def test_header_uses_latest_listing_record(by_order):
    headers = by_order(
        order_headers, "order_guid", "business_date", "order_total", "cart_discount"
    )
    assert headers["01|null"] == [("second page", date(2024, 7, 1), 10, 12.5)]
    assert headers["02|null"] == [
        (None, date(2024, 7, 1), Decimal("12345678.90"), None)
    ]
    assert headers["03|null"] == [(None, date(2024, 6, 30), None, 0)]
    assert "cut|null" not in headers


def test_lines_are_deduplicated_but_gift_mask_includes_duplicates(by_order):
    lines = by_order(
        line_products, "pos", "sku", "quantity", "gift_mask", "commercial_name"
    )
    assert lines["01|null"] == [
        (0, "A", 1, "0|1|0", "Phone"),
        (1, "A", 2, "0|1|0", "Phone"),
    ]
    assert lines["01|shop1"] == [(0, "B", 1, "0", None)]
    assert lines["02|null"] == [(None, None, 0, "na", None)]
    assert lines["03|null"] == [(0, None, 1, "0", None)]


def test_placeholders_apply_to_missing_entities_not_null_fields(by_order):
    codes = by_order(order_codes, "order_status", "vendor_login", "delivery_days")
    assert codes["01|null"] == [("PAID", "0", 0)]
    assert codes["01|shop1"] == codes["06|null"] == [("na", "0", 0)]
    assert codes["02|null"] == [(None, "seller", None)]


def test_identifiers_are_hashed_without_normalization(by_order):
    customers = by_order(order_customers, "tax_id_hash", "mobile_hash", "email_hash")
    assert customers["01|null"] == [(compute_salted_hash("123"), None, None)]
    assert customers["01|shop1"] == [
        (
            compute_salted_hash("na"),
            compute_salted_hash("na"),
            compute_salted_hash(" Ann@Example.com "),
        )
    ]


def test_coupon_slots(by_order):
    slots = by_order(coupon_slots, "internal_coupon", "cart_coupon")
    actual = [
        slots[key][0]
        for key in ("01|null", "01|shop1", "02|null", "03|null", "04|null", "05|null")
    ]
    assert actual == [
        ("A", "B"),
        ("A", "na"),
        ("", "na"),
        ("na", "na"),
        ("X", "Y"),
        ("na", "na"),
    ]


def test_placeholder_is_not_used_as_join_key(by_order):
    regions = by_order(order_regions, "address_id", "region_code")
    actual = [regions[key][0] for key in ("01|null", "01|shop1", "02|null", "03|null")]
    assert actual == [("home", "QA"), ("nowhere", None), (None, "na"), ("na", "na")]


def test_tied_transactions_use_entries_of_first_transaction(by_order):
    payments = by_order(
        payment_outcome,
        "transaction_pos",
        "transaction_code",
        "issuer_code",
        "payment_status",
    )
    assert payments["01|null"] == [
        (0, "t2", None, "ACCEPTED"),
        (2, "t3", None, "ACCEPTED"),
    ]
    assert payments["01|shop1"] == [(0, None, None, "na"), (1, "t4", None, "na")]
    assert payments["02|null"] == [(None, "na", "", "na")]


def test_shipment_lists_stay_aligned(by_order):
    shipments = by_order(
        consignment_rollup, "tracking_ids", "erp_messages", "consignment_status"
    )
    assert shipments["01|null"] == [("T1|na", "na|no price;\nitem|10", "DELIVERED|na")]
    assert shipments["01|shop1"] == [("T1|T1", "na|na", "DELIVERED|DELIVERED")] * 2
    assert shipments["02|null"] == [("na", "na", "na")]


def test_corrupt_response_does_not_split_status_period(by_order):
    history = by_order(
        order_status_history, "seq", "order_status", "hour(valid_to)", "fetches"
    )
    assert history["01|null"] == [(1, "NEW", 14, 2), (2, "PAID", None, 1)]


def test_order_fact_has_expected_grain_and_applies_parameters(spark, awkward):
    load_time = datetime(2025, 1, 2, 3, 4, 5)
    rows = order_fact(
        spark, awkward, salt="pepper", clock=load_time, zone="UTC"
    ).collect()

    def get_order_rows(order_number, shop_code=None):
        return [
            row
            for row in rows
            if (row.order_number, row.shop_code) == (order_number, shop_code)
        ]

    assert (
        len(get_order_rows("01")),
        len(get_order_rows("01", "shop1")),
        len(get_order_rows("02")),
    ) == (2 * 2, 2 * 2, 1)
    assert len({row.row_id for row in rows}) == len(rows)
    assert {row.loaded_at for row in rows} == {load_time}
    assert get_order_rows("01")[0].tax_id_hash == compute_salted_hash("123", "pepper")
    assert get_order_rows("03")[0].business_date == date(2024, 7, 1)


def test_page_manifest(spark, awkward):
    assert rows_of(page_manifest(spark, awkward)) == [
        (1, 1, 0, 1000, "ok", 4, False),
        (1, 2, 1000, 1000, "ok", 1, False),
        (1, 3, 2000, 1, "absent", 0, False),
        (2, 1, 0, 1, "ok", 1, True),
        (3, 1, 0, 1000, "corrupt", 0, False),
    ]


def test_corrupt_responses_are_quarantined_with_their_bodies(spark, awkward, tmp_path):
    response_outcomes(spark, awkward, target=str(tmp_path / "verdicts"))
    corrupt_df = spark.read.parquet(str(tmp_path / "verdicts/outcome=corrupt"))
    quarantine_df = corrupt_df.filter(col("source") == "link_responses")
    assert rows_of(quarantine_df, "entity", "parent_key", "body") == [
        ("consignmentStatus", "na", "<html>502</html>"),
        ("paymentEntries", "t3", "<html>502</html>"),
    ]


@pytest.mark.parametrize(
    ("segments", "expected"),
    [
        ((4,), [(0, "A", "Long"), (1, None, None)]),
        ((3,), [(0, "null", None), (1, "B", "Short")]),
        ((4, 3), [(0, "A", "Long"), (1, "B", "Short")]),
    ],
)
def test_sku_is_parsed_from_either_entry_key_format(
    spark, tmp_path, segments, expected
):
    shop = ShopBuilder()
    shop.page(listed("1"))
    shop.answer(
        "1|null",
        entries=many(make_order_entry("1|null", "A"), make_order_entry("1", "B")),
    )
    shop.link("Online|demoCatalog|1|null|A", product=one(code="A", name="Long"))
    shop.link("Online|demoCatalog|1|B", product=one(code="B", name="Short"))
    lines_df = line_products(spark, shop.land(tmp_path), sku_segments=segments)
    assert rows_of(lines_df, "pos", "sku", "product_name") == expected
