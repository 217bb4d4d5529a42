"""Deduplicated views of the orders and order lines in the warehouse.

A stored line is duplicated for every load, tied payment and shipment date, and order-level amounts are
repeated on every row. Reports use these two views to avoid double counting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orderlake.functions.values import order_key
from orderlake.operators.groups import get_latest_records
from orderlake.warehouse.schema import LOADED_LINES

ORDER_COLUMNS = (
    "order_number",
    "business_date",
    "created_at",
    "loaded_at",
    "order_status",
    "order_total",
    "order_discount",
    "tax_id_hash",
    "mobile_hash",
    "email_hash",
    "installments",
    "card_brand",
    "payment_provider",
    "payment_status",
    "internal_coupon",
    "cart_coupon",
    "delivery_days",
    "vendor_login",
    "sales_application",
    "order_type",
    "region_code",
)

LOAD_ORDER = ("loaded_at", "row_id")

# The two ``payment_status`` values that determine an order's outcome.
ACCEPTED = "ACCEPTED"
REJECTED = "REJECTED"


def stored_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored order from its latest load, so that order amounts are not double counted."""
    lines = LOADED_LINES.read(spark, folder).withColumn("order_key", order_key())
    value_columns = [name for name in ORDER_COLUMNS if name != "loaded_at"]
    loads = get_latest_records(
        lines, ["order_key", "loaded_at"], ["row_id"], value_columns, rows=count("*")
    )
    return get_latest_records(
        loads,
        ["order_key"],
        ["loaded_at"],
        ORDER_COLUMNS,
        loads=count("*"),
        stored_rows=F.sum("rows"),
    )


def stored_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order lines without the duplicates caused by reloads, tied payments and shipments."""
    return get_distinct_lines(LOADED_LINES.read(spark, folder))


def get_loaded_keys(lines: DataFrame) -> DataFrame:
    """Return the distinct ``(business_date, order_key)`` pairs in ``lines``."""
    return lines.select("business_date", order_key().alias("order_key")).distinct()


def get_distinct_orders(
    lines: DataFrame, columns: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Return one row per order, with ``columns`` from its latest row and ``aggregates`` over all its rows."""
    return get_latest_records(
        lines.withColumn("order_key", order_key()),
        ["order_key"],
        LOAD_ORDER,
        columns,
        **aggregates,
    )


def get_distinct_lines(
    lines: DataFrame,
    order_columns: Sequence[str] = ("order_number", "business_date", "created_at"),
) -> DataFrame:
    """Return the distinct lines from each order's latest load, along with ``order_columns``."""
    orders = get_distinct_orders(lines, ["loaded_at", *order_columns]).toDF(
        "order", "newest_load", *order_columns
    )
    # A null-safe join gets its own shuffles, which lets AQE split the skewed partition of a very large order.
    in_latest_load = col("order_key").eqNullSafe(col("order")) & col(
        "loaded_at"
    ).eqNullSafe(col("newest_load"))
    return (
        lines.filter(col("sku").isNotNull())
        .select(
            order_key().alias("order_key"),
            "loaded_at",
            "sku",
            "quantity",
            "line_total",
            "base_price",
        )
        .distinct()
        .join(orders, in_latest_load)
        .drop("loaded_at", "order", "newest_load")
    )
