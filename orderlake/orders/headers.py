"""Order headers and order-level attributes: customer, payment plan, status codes, coupons and region.

Listings overlap, so orders are deduplicated to their latest occurrence.

Many orders share an address or a region. Joins on those keys are null-safe, which gives them dedicated
shuffles in which adaptive query execution (AQE) can split a skewed partition.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    forall,
    inline,
    lit,
    sha2,
    when,
)

from orderlake import demo
from orderlake.functions.times import SHOP_TIMEZONE, business_day
from orderlake.functions.values import order_key, segment, normalize_shop_code
from orderlake.operators.groups import get_latest_records
from orderlake.sources.entities import (
    CODE_ENTITIES,
    COUNTRY,
    COUPON_CODES,
    DELIVERY_ADDRESS,
    DISCOUNTS,
    LISTED_ORDER,
    PAYMENT_INFO,
    REGION,
    USER,
)
from orderlake.sources.listings import explode_page_elements
from orderlake.sources.responses import current_records, scan_entities, flatten_entities
from orderlake.sources.tables import PAGES_DDL, RESPONSES_DDL

HEADER_COLUMNS = (
    "order_number",
    "shop_code",
    "order_guid",
    "order_name",
    "email",
    "phone",
    "asb_id",
    "created_utc",
    "created_at",
    "business_date",
    "order_total",
    "order_discount",
    "cart_discount",
)

OCCURRENCE_ORDER = ("fetched_at", "page", "response_id", "pos")


def order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed header per order, from the latest listing page that contains it."""
    pages = spark.read.schema(PAGES_DDL).parquet(f"{folder}/order_pages.parquet")
    return get_latest_headers(pages)


def extract_order_occurrences(
    pages: DataFrame, columns: Sequence[str] = HEADER_COLUMNS, zone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Return the key, ``columns`` and source position of every listing occurrence with a non-null order number."""
    derived = {
        "shop_code": normalize_shop_code("shop_code"),
        "business_date": business_day("created_utc", zone),
    }
    fields = ["created_utc" if name == "business_date" else name for name in columns]
    elements = explode_page_elements(
        pages, LISTED_ORDER.only("order_number", "shop_code", *fields)
    )
    return elements.filter(col("order_number").isNotNull()).select(
        order_key().alias("order_key"),
        *(derived[name].alias(name) if name in derived else name for name in columns),
        *OCCURRENCE_ORDER,
    )


def get_latest_headers(
    pages: DataFrame, columns: Sequence[str] = HEADER_COLUMNS, zone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Return ``columns`` from the latest occurrence of each order key, decoding only the fields needed."""
    return get_latest_records(
        extract_order_occurrences(pages, columns, zone),
        ["order_key"],
        OCCURRENCE_ORDER,
        columns,
    )


def listed_orders(pages: DataFrame) -> DataFrame:
    """Return the distinct keys of all listed orders."""
    return extract_order_occurrences(pages, ()).select("order_key").distinct()


def order_customers(
    spark: SparkSession, folder: str, salt: str = demo.SALT, hash_nulls: bool = False
) -> DataFrame:
    """Return each order's customer, with tax id, mobile, email and phone replaced by salted hashes."""
    pages = spark.read.schema(PAGES_DDL).parquet(f"{folder}/order_pages.parquet")
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )
    users = current_records(responses, "order_key", USER)
    orders = get_latest_headers(pages, ["email", "phone"]).join(
        users, "order_key", "left"
    )
    return hash_identifiers(
        flatten_entities(orders, USER),
        ["tax_id", "mobile", "email", "phone"],
        salt,
        hash_nulls,
    )


def hash_identifiers(
    df: DataFrame, columns: Sequence[str], salt: str, hash_nulls: bool = False
) -> DataFrame:
    """Replace each column ``x`` with ``x_hash``: the hex SHA-256 of its exact value followed by the salt.

    Nulls are preserved unless ``hash_nulls`` is set, which hashes them as the string ``None`` to match tables loaded
    that way. The salt is passed as a row of data because a literal would leak into query plans and Spark's event log.
    """
    salt_col = df.sparkSession.sql("values (?)", args=[salt]).scalar()
    values = {
        name: coalesce(name, lit("None")) if hash_nulls else col(name)
        for name in columns
    }
    hashes = {
        f"{name}_hash": sha2(concat(value, salt_col), 256)
        for name, value in values.items()
    }
    return df.withColumns(hashes).drop(*columns)


def order_payment_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's payment code, instalments and card brand."""
    pages = spark.read.schema(PAGES_DDL).parquet(f"{folder}/order_pages.parquet")
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )
    payment_info = current_records(responses, "order_key", PAYMENT_INFO)
    return flatten_entities(
        listed_orders(pages).join(payment_info, "order_key", "left"), PAYMENT_INFO
    )


def order_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's status, channel, delivery status, type, seller and promised delivery days."""
    pages = spark.read.schema(PAGES_DDL).parquet(f"{folder}/order_pages.parquet")
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )
    codes = current_records(responses, "order_key", *CODE_ENTITIES)
    return flatten_entities(
        listed_orders(pages).join(codes, "order_key", "left"), *CODE_ENTITIES
    )


def coupon_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's internal coupon and cart coupon."""
    pages = spark.read.schema(PAGES_DDL).parquet(f"{folder}/order_pages.parquet")
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )
    orders = listed_orders(pages).join(
        current_records(responses, "order_key", COUPON_CODES), "order_key", "left"
    )
    return orders.withColumns(coupon_columns()).drop("appliedCouponCodes")


@cache
def coupon_columns() -> dict[str, Column]:
    """Split the applied coupon list into two columns: the internal coupon, then the cart coupon.

    An empty list leaves the first column blank. A missing list, or one with a null code, yields ``na``.
    """
    codes = col("appliedCouponCodes.coupon_code")
    joined = when(forall(codes, lambda code: code.isNotNull()), array_join(codes, "|"))
    return {
        "internal_coupon": coalesce(segment(joined, 0), lit("na")),
        "cart_coupon": coalesce(segment(joined, 1), lit("na")),
    }


def order_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per discount applied to an order."""
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )
    return current_records(responses, "order_key", DISCOUNTS).select(
        "order_key", inline("discounts")
    )


def order_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's delivery region. The street is never decoded."""
    pages = spark.read.schema(PAGES_DDL).parquet(f"{folder}/order_pages.parquet")
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )
    links = spark.read.schema(RESPONSES_DDL).parquet(f"{folder}/link_responses.parquet")

    address = DELIVERY_ADDRESS.only("address_id", "address_key")
    region = REGION.only("region_code")
    addresses = current_records(responses, "order_key", address)
    regions = current_records(links, "region_of", region)
    with_region = addresses.join(
        regions, col("deliveryAddress.address_id").eqNullSafe(col("region_of")), "left"
    )
    return flatten_entities(
        listed_orders(pages).join(with_region.drop("region_of"), "order_key", "left"),
        address,
        region,
    )


def order_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each known delivery address in full, with its region and country where available."""
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )
    links = spark.read.schema(RESPONSES_DDL).parquet(f"{folder}/link_responses.parquet")
    lookups = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/lookup_responses.parquet"
    )

    address = DELIVERY_ADDRESS.only(
        "address_id", "street", "street_number", "complement", "postal_code", "town"
    )
    regions = current_records(
        links, "region_of", REGION.only("region_key", "region_iso", "region_name")
    )
    countries = current_records(lookups, "country_of", COUNTRY)
    return (
        scan_entities(responses, "order_key", address)
        .join(regions, col("address_id").eqNullSafe(col("region_of")), "left")
        .join(countries, col("region.region_key").eqNullSafe(col("country_of")), "left")
        .select("order_key", *address.fields, "region.*", "country.*")
    )
