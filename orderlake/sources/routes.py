"""API routes for each collection and entity, relative to the base URL."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    map_from_arrays,
    nullif,
    replace,
    translate,
    url_encode,
    when,
)

from orderlake.functions.times import format_timestamp

_ORDER_ENTITY_NAMES = (
    "status salesApplication deliveryStatus orderType vendor deliveryInfo user paymentInfo deliveryAddress entries "
    "paymentTransactions consignments appliedCouponCodes discounts"
)
_PRODUCT_ENTITY_NAMES = "catalogVersion approvalStatus supercategories classificationClasses barcodes videoList features prices"

# %s is a placeholder for the requested key.
ROUTES = {
    "orders": "Orders",
    "products": "Products",
    "stock": "StockLevels",
    "promotions": "PromotionRules",
    "order": "Orders('%s')",
    "sku": "Products?$filter=code%20eq%20'%s'",
    **{name: f"Orders('%s')/{name}" for name in _ORDER_ENTITY_NAMES.split()},
    **{name: f"Products('%s')/{name}" for name in _PRODUCT_ENTITY_NAMES.split()},
    "product": "OrderEntries('%s')/product",
    "paymentEntries": "PaymentTransactions('%s')/entries",
    "consignmentStatus": "Consignments('%s')/status",
    "region": "Addresses('%s')/region",
    "country": "Regions('%s')/country",
    "regionNames": "Regions('%s')/localizedAttributes",
    "catalog": "CatalogVersions('%s')/catalog",
    "categoryNames": "Categories('%s')/localizedAttributes",
}

CREATION_TIME_FILTER = "creationtime ge datetime'%s' and creationtime lt datetime'%s'"


def entity_path(routes: Mapping[str, str]) -> Column:
    """Build the request path from a row's ``entity`` and ``parent_key``."""
    escaped_key = replace("parent_key", lit("'"), lit("''"))
    return replace(_lookup_route(routes), lit("%s"), _url_encode(escaped_key))


def listing_path(routes: Mapping[str, str], page_size: int) -> Column:
    """Build the count or ``page`` request path for the collection ``entity``, filtered by the row's window, if any."""
    start, end = (
        translate(format_timestamp(bound), " ", "T")
        for bound in ("window_start", "window_end")
    )
    time_filter = format_string(CREATION_TIME_FILTER, start, end)
    filter_param = when(
        col("window_start").isNotNull(),
        concat(lit("$filter="), _url_encode(time_filter)),
    )
    offset = (col("page").cast("bigint") - 1) * page_size
    paging_params = concat(lit(f"$top={page_size}&$skiptoken="), offset.cast("string"))
    resource = concat(
        _lookup_route(routes), when(col("page").isNull(), "/$count").otherwise("")
    )
    return concat_ws(
        "?", resource, nullif(concat_ws("&", filter_param, paging_params), lit(""))
    )


def _lookup_route(routes: Mapping[str, str]) -> Column:
    return map_from_arrays(lit(list(routes)), lit(list(routes.values())))[col("entity")]


def _url_encode(text: Column) -> Column:
    return replace(url_encode(text), lit("+"), lit("%20"))
