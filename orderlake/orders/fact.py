"""The order-line fact table and its underlying lines, payments and shipments.

An order usually has one row per line. The exact grain is one row per line, tied latest transaction, tied
final payment entry and distinct pair of shipment dates, so order amounts must not be summed across
rows: ``warehouse.stored`` removes this duplication.

The larger expressions are cached so that a streaming load does not rebuild them for every micro-batch.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode_outer,
    get,
    greatest,
    inline,
    inline_outer,
    lit,
    map_values,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from orderlake import demo
from orderlake.catalog.products import with_category_levels
from orderlake.functions.times import SHOP_TIMEZONE, time_literal
from orderlake.functions.values import SKU_SEGMENTS, filter_by_max, extract_entry_sku
from orderlake.orders.dossier import (
    LINKED_ENTITIES,
    REQUIRED_ENTITIES,
    with_linked_records,
)
from orderlake.orders.headers import (
    coupon_columns,
    get_latest_headers,
    hash_identifiers,
    listed_orders,
)
from orderlake.sources.entities import (
    CODE_ENTITIES,
    CONSIGNMENT_STATUS,
    CONSIGNMENTS,
    ENTRIES,
    LINE_PRODUCT,
    PAYMENT_ENTRIES,
    PAYMENT_INFO,
    PAYMENT_TRANSACTIONS,
    REGION,
    USER,
)
from orderlake.sources.responses import current_records, scan_children, flatten_entities
from orderlake.sources.tables import PAGES_DDL, RESPONSES_DDL
from orderlake.warehouse.schema import LINE_SCHEMA

FACT_HEADER_COLUMNS = (
    "order_number",
    "shop_code",
    "order_guid",
    "email",
    "asb_id",
    "created_at",
    "business_date",
    "order_total",
    "order_discount",
)

LINE_AMOUNTS = ("quantity", "line_total", "base_price")
LINE_DISCOUNTS = ("entry_discount", "internal_discount")
PRODUCT_DETAILS = tuple(name for name in LINE_PRODUCT.fields if name != "sku")


def order_fact(
    spark: SparkSession,
    folder: str,
    salt: str = demo.SALT,
    clock: datetime = demo.DEMO_NOW,
    zone: str = SHOP_TIMEZONE,
    sku_segments: Sequence[int] = SKU_SEGMENTS,
    hash_nulls: bool = False,
) -> DataFrame:
    """Build the 48-column order-line table for all listed orders, with personal identifiers hashed."""
    pages = spark.read.schema(PAGES_DDL).parquet(f"{folder}/order_pages.parquet")
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )
    links = spark.read.schema(RESPONSES_DDL).parquet(f"{folder}/link_responses.parquet")

    headers = get_latest_headers(pages, FACT_HEADER_COLUMNS, zone)
    records = with_linked_records(
        current_records(responses, "order_key", *REQUIRED_ENTITIES),
        links,
        LINKED_ENTITIES,
    )
    orders = headers.join(records, "order_key", "left")
    return build_fact_rows(
        orders, salt=salt, clock=clock, sku_segments=sku_segments, hash_nulls=hash_nulls
    )


def build_fact_rows(
    orders: DataFrame,
    *,
    salt: str,
    clock: datetime,
    sku_segments: Sequence[int] = SKU_SEGMENTS,
    hash_nulls: bool = False,
) -> DataFrame:
    """Build fact rows from enriched order headers, using ``clock`` as the load timestamp.

    Every order yields at least one row. Orders are exploded within their partition, with no further join or shuffle.
    """
    customer = USER.only("tax_id", "mobile")
    with_region = orders.withColumn(
        "region", col("region")[col("deliveryAddress.address_id")]
    )
    flattened = flatten_entities(
        with_region, customer, PAYMENT_INFO, REGION.only("region_code"), *CODE_ENTITIES
    )
    hashed = hash_identifiers(flattened, [*customer.fields, "email"], salt, hash_nulls)
    # Build all arrays in one projection so the generators below compile into a single loop without copying them.
    prepared = hashed.withColumns(
        {
            **coupon_columns(),
            **_order_shipment_lists(),
            "gift_mask": _gift_mask(),
            "loaded_at": time_literal(clock),
            "date_pairs": _shipment_dates(),
            "attempts": _latest_transactions(),
            "finals": _effective_payment_entries(),
            "lines": _lines_with_products(),
        }
    )
    exploded = prepared.select(
        "order_key",
        *(name for name in prepared.columns if name in LINE_SCHEMA),
        explode_outer("date_pairs").alias("dates"),
        explode_outer("attempts").alias("attempt"),
        explode_outer("finals").alias("final"),
        explode_outer("lines").alias("line"),
    )

    # Hash the composite key instead of using a random id: a retried task must produce the same rows.
    positions = [
        coalesce(f"{record}.pos", lit(-1))
        for record in ("line.sent", "attempt", "final")
    ]
    created_at = col("dates.consignment_created_at")
    shipped_at = col("dates.shipped_at")
    dates = [
        coalesce(timestamp.cast("string"), lit(""))
        for timestamp in (created_at, shipped_at)
    ]
    composite_key = concat_ws(
        "|", "order_key", *positions, *dates, "loaded_at", "business_date"
    )
    rows = exploded.withColumns(
        {
            **PAYMENT_TRANSACTIONS.or_placeholders("attempt"),
            **PAYMENT_ENTRIES.or_placeholders("final"),
            **_line_columns(
                "line.sent", col("line.product"), ["commercial_name"], sku_segments
            ),
            "consignment_created_at": created_at,
            "row_id": substring(sha2(composite_key, 256), 1, 32),
        }
    )
    return rows.select(*LINE_SCHEMA)


def fact_row_count() -> Column:
    """Count an order's fact rows: one per combination of its shipment dates, payments and lines."""
    date_count, transaction_count, payment_entry_count, line_count = (
        greatest(array_size(records), lit(1)).cast("bigint")
        for records in (
            _shipment_dates(),
            _latest_transactions(),
            _effective_payment_entries(),
            _distinct_entries(),
        )
    )
    return date_count * transaction_count * payment_entry_count * line_count


# Lines and their products.


def order_lines(
    spark: SparkSession, folder: str, sku_segments: Sequence[int] = SKU_SEGMENTS
) -> DataFrame:
    """Return each order's distinct lines with SKU, amounts, discounts and the order's gift mask."""
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )
    return (
        current_records(responses, "order_key", ENTRIES)
        .withColumn("gift_mask", _gift_mask())
        .select("order_key", "gift_mask", inline(_distinct_entries()))
        .withColumn("sku", extract_entry_sku("entry_key", sku_segments))
        .select(
            "order_key",
            "pos",
            "entry_key",
            "sku",
            *LINE_AMOUNTS,
            *LINE_DISCOUNTS,
            "gift_mask",
        )
    )


def line_products(
    spark: SparkSession,
    folder: str,
    details: Sequence[str] = PRODUCT_DETAILS,
    sku_segments: Sequence[int] = SKU_SEGMENTS,
) -> DataFrame:
    """Return each listed order's lines with product details, or one zero-filled line if it has none."""
    pages = spark.read.schema(PAGES_DDL).parquet(f"{folder}/order_pages.parquet")
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )
    links = spark.read.schema(RESPONSES_DDL).parquet(f"{folder}/link_responses.parquet")

    products = current_records(links, "product_of", LINE_PRODUCT.only("sku", *details))
    columns = _line_columns("sent", col("product"), details, sku_segments)
    return (
        listed_orders(pages)
        .join(current_records(responses, "order_key", ENTRIES), "order_key", "left")
        .select(
            "order_key",
            _gift_mask().alias("gift_mask"),
            _distinct_entries().alias("lines"),
        )
        .select("order_key", "gift_mask", explode_outer("lines").alias("sent"))
        # A null-safe join gets dedicated shuffles, so AQE can handle skew from lines with a null key.
        .join(products, col("sent.entry_key").eqNullSafe(col("product_of")), "left")
        .withColumns(columns)
        .select("order_key", "sent.pos", "sku", *LINE_AMOUNTS, "gift_mask", *details)
    )


def order_category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category levels of every line with a known product."""
    catalog = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/catalog_responses.parquet"
    )
    lines = line_products(spark, folder, ["product_key"]).select(
        "order_key", "pos", "sku", "product_key"
    )
    return with_category_levels(
        lines.filter(col("product_key").isNotNull()), catalog
    ).drop("product_key")


@cache
def _distinct_entries() -> Column:
    """Deduplicate an order's entries by key and amounts, keeping the first occurrence. Nulls compare equal."""
    fields = ("entry_key", *LINE_AMOUNTS, *LINE_DISCOUNTS)
    dedup_keys = transform(
        "entries", lambda entry: struct(*(entry[name] for name in fields))
    )

    def deduplicate(keys: Column) -> Column:
        return F.filter(
            "entries", lambda _, pos: array_position(keys, keys[pos]) == pos + 1
        )

    # Wrap the keys in a single-element array so they are evaluated once rather than for every entry.
    return transform(array(dedup_keys), deduplicate)[0]


@cache
def _lines_with_products() -> Column:
    def with_product(entry: Column) -> Column:
        return struct(
            entry.alias("sent"), col("product")[entry["entry_key"]].alias("product")
        )

    return transform(_distinct_entries(), with_product)


@cache
def _gift_mask() -> Column:
    """Build pipe-delimited 1/0 gift flags for all entries before deduplication, or ``na`` if there are none."""
    flags = transform("entries.gift", lambda gift: when(gift, "1").otherwise("0"))
    return when(array_size("entries") > 0, array_join(flags, "|")).otherwise("na")


def _line_columns(
    entry_col: str, product: Column, details: Sequence[str], sku_segments: Sequence[int]
) -> dict[str, Column]:
    """Build line columns from ``entry_col``, with zeros for a missing line. Product details require a matching SKU."""
    sku = extract_entry_sku(f"{entry_col}.entry_key", sku_segments)
    return {
        "sku": sku,
        **ENTRIES.only(*LINE_AMOUNTS).or_placeholders(entry_col),
        **{name: when(product["sku"] == sku, product[name]) for name in details},
    }


# Payments. An order has transactions (attempts), and each transaction has entries.


def latest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's latest payment transactions, including ties."""
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )
    transactions = current_records(responses, "order_key", PAYMENT_TRANSACTIONS)
    return transactions.select("order_key", inline(_latest_transactions()))


def latest_payment_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment transaction's latest entries, including ties."""
    links = spark.read.schema(RESPONSES_DDL).parquet(f"{folder}/link_responses.parquet")
    entries = current_records(links, "transaction_code", PAYMENT_ENTRIES)
    return entries.select("transaction_code", inline(_latest_payment_entries()))


def payment_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's latest transactions, joined to the latest entries of the first one.

    Without ties, this yields one row per order. Missing transactions or entries are filled with placeholders.
    """
    pages = spark.read.schema(PAGES_DDL).parquet(f"{folder}/order_pages.parquet")
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )
    links = spark.read.schema(RESPONSES_DDL).parquet(f"{folder}/link_responses.parquet")

    transactions = current_records(responses, "order_key", PAYMENT_TRANSACTIONS)
    entries = current_records(links, "entries_of", PAYMENT_ENTRIES)
    # A null-safe join gets dedicated shuffles, so AQE can handle skew from orders without a payment.
    join_condition = get("attempts", 0)["transaction_code"].eqNullSafe(
        col("entries_of")
    )
    positions = {"transaction_pos": col("attempt.pos"), "entry_pos": col("final.pos")}
    columns = (
        positions
        | PAYMENT_TRANSACTIONS.or_placeholders("attempt")
        | PAYMENT_ENTRIES.or_placeholders("final")
    )
    return (
        listed_orders(pages)
        .join(
            transactions.select("order_key", _latest_transactions().alias("attempts")),
            "order_key",
            "left",
        )
        .join(
            entries.select("entries_of", _latest_payment_entries().alias("finals")),
            join_condition,
            "left",
        )
        .select(
            "order_key",
            explode_outer("attempts").alias("attempt"),
            explode_outer("finals").alias("final"),
        )
        .withColumns(columns)
        .drop("attempt", "final")
    )


@cache
def _latest_payment_entries() -> Column:
    return filter_by_max(col("paymentEntries"), "payment_entry_at")


@cache
def _latest_transactions() -> Column:
    return filter_by_max(col("paymentTransactions"), "payment_at")


@cache
def _effective_payment_entries() -> Column:
    """Return the latest entries of the ``deciding_code`` transaction, the only one in the ``paymentEntries`` map."""
    latest = transform(
        map_values("paymentEntries"),
        lambda entries: filter_by_max(entries, "payment_entry_at"),
    )
    return get(latest, 0)


# Consignments: an order's individual shipments.


def consignment_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return every shipment with its status, tracking, invoice and unresolved ERP error."""
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )
    links = spark.read.schema(RESPONSES_DDL).parquet(f"{folder}/link_responses.parquet")

    statuses = current_records(links, "status_of", CONSIGNMENT_STATUS)
    shipments = (
        scan_children(responses, "order_key", CONSIGNMENTS).withColumn(
            "erp_message", _unresolved_erp_error(struct("tracking_id", "erp_message"))
        )
        # A null-safe join gets dedicated shuffles, so AQE can handle skew from a placeholder code.
        .join(statuses, col("consignment_code").eqNullSafe(col("status_of")), "left")
    )
    return flatten_entities(shipments.drop("status_of"), CONSIGNMENT_STATUS)


def consignment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each order's shipments into aligned pipe-delimited lists, with one row per distinct date pair."""
    pages = spark.read.schema(PAGES_DDL).parquet(f"{folder}/order_pages.parquet")

    sorted_shipments = sort_array(
        collect_list(struct("pos", *CONSIGNMENTS.fields, "status"))
    )
    shipments = (
        consignment_status(spark, folder)
        .groupBy("order_key")
        .agg(sorted_shipments.alias("consignments"))
    )
    lists = _shipment_lists(col("consignments.erp_message"), col("consignments.status"))
    return (
        listed_orders(pages)
        .join(shipments, "order_key", "left")
        .withColumns({**lists, "date_pairs": _shipment_dates()})
        .select("order_key", inline_outer("date_pairs"), *lists)
    )


def _unresolved_erp_error(parcel: Column) -> Column:
    """Return the ERP error, or null if the shipment has a tracking id, which marks the error as resolved."""
    return when(parcel["tracking_id"].isNull(), parcel["erp_message"])


@cache
def _shipment_dates() -> Column:
    return array_distinct(
        arrays_zip("consignments.consignment_created_at", "consignments.shipped_at")
    )


@cache
def _order_shipment_lists() -> dict[str, Column]:
    def get_status(parcel: Column) -> Column:
        return col("consignmentStatus")[parcel["consignment_code"]]["status"]

    return _shipment_lists(
        transform("consignments", _unresolved_erp_error),
        transform("consignments", get_status),
    )


def _shipment_lists(unresolved_errors: Column, statuses: Column) -> dict[str, Column]:
    """Build pipe-delimited lists with one value per shipment. Nulls become ``na`` to keep the lists aligned."""
    shipments = col("consignments")
    lists = {
        "consignment_codes": shipments["consignment_code"],
        "erp_codes": shipments["erp_code"],
        "tracking_ids": shipments["tracking_id"],
        "invoice_numbers": shipments["invoice_number"],
        "invoice_series": shipments["invoice_series"],
        "erp_messages": unresolved_errors,
        "consignment_status": statuses,
    }
    has_shipments = array_size(shipments) > 0
    return {
        name: when(has_shipments, array_join(values, "|", "na")).otherwise("na")
        for name, values in lists.items()
    }
