"""Check catalog business rules against hand-computed results for the ``awkward`` edge-case dataset."""

from pyspark.sql.functions import col

from orderlake.catalog.offers import (
    promotion_conditions,
    promotion_discounts,
    stock_availability,
    top_priority_prices,
)
from orderlake.catalog.products import (
    preview_products,
    product_datasheet,
    product_master,
)
from orderlake.reports.sales import price_at_order_time
from tests.comparison import rows_of
from tests.shop import ShopBuilder


def test_datasheet_uses_first_value_of_last_qualifier(spark, awkward):
    assert rows_of(product_datasheet(spark, awkward))[:2] == [
        ("Online|demoCatalog|A", "A", "Z", "", None, "first", "case"),
        ("Online|demoCatalog|B", "B", "", "", "", "", "NA"),
    ]


def test_priorities_compare_numerically_and_keep_ties(spark, awkward):
    prices_df = top_priority_prices(spark, awkward)
    assert rows_of(prices_df, "sku", "pos") == [("A", 1), ("A", 2), ("B", 0), ("B", 1)]


def test_price_validity_end_is_inclusive(spark, awkward):
    prices = dict(
        rows_of(price_at_order_time(spark, awkward), "order_key", "list_price")
    )
    assert (prices["07|null"], prices["06|null"], prices["07|shop1"]) == (7, 8, None)


def test_promotion_conditions(spark, awkward):
    assert rows_of(
        promotion_conditions(spark, awkward),
        "rule_code",
        "coupon_flag",
        "coupon_code",
        "sku",
    ) == [
        ("accents", "S", "VERÃO25", None),
        ("blank", "N", None, None),
        ("digits", "S", "SAVE10", None),
        ("letters", "S", None, None),
        ("product", "S", "X1", "P_7"),
        ("spaced", "S", None, None),
        ("underscore", "S", "NEW_USER", None),
    ]


def test_promotion_discounts(spark, awkward):
    assert rows_of(
        promotion_discounts(spark, awkward).filter(col("discount_kind") != "na")
    ) == [
        ("accents", 200, "Percentil"),
        ("digits", 12, "Percentil"),
        ("underscore", 200, "Real"),
    ]


def test_catalog_and_currency_are_configurable(spark, awkward):
    assert ("X1::other",) in rows_of(
        promotion_conditions(spark, awkward, catalog="other"), "product_ref"
    )
    assert ("letters", 5, "Real") in rows_of(
        promotion_discounts(spark, awkward, currency="USD")
    )


def test_sellable_stock_may_be_negative_or_null(spark, awkward):
    stock_df = stock_availability(spark, awkward)
    assert rows_of(stock_df, "sku", "warehouse", "sellable") == [
        ("A", "W1", -2),
        ("B", None, None),
    ]


def test_preview_limit_counts_duplicate_records_once(spark, awkward):
    assert rows_of(preview_products(spark, awkward, limit=2), "seq", "sku") == [
        (1, "A"),
        (2, "B"),
    ]


def test_product_master_overwrites_existing_table(spark, awkward, tmp_path):
    shop = ShopBuilder()
    output_path = str(tmp_path / "products")
    shop.product("N")
    assert product_master(spark, awkward, output_path).count() == 3
    assert rows_of(product_master(spark, shop.land(tmp_path), output_path), "sku") == [
        ("N",)
    ]
