"""Schema definitions for all API entities.

Each field has a column name, a JSON field name, a parser, and a placeholder used when the whole
entity is missing. Metadata, links and unknown fields are never decoded.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, struct, transform, when

from orderlake.functions.values import (
    read_first_discount,
    read_flag,
    read_json_money,
    read_number,
    read_time,
    read_whole,
)
from orderlake.sources.bodies import payload


@dataclass(frozen=True)
class Field:
    source: str
    read: Callable[[Column], Column] | None = None
    missing: str | int | None = None
    decoded_as: str = "string"


def money(source: str, missing: int | None = None) -> Field:
    return Field(source, read_json_money, missing, decoded_as="variant")


@dataclass(frozen=True)
class Entity:
    """One record, ``{"d": {...}}``, or with ``many`` a list, ``{"d": {"results": [...]}}``."""

    name: str
    fields: Mapping[str, Field]
    many: bool = False

    def __hash__(self) -> int:
        return hash((self.name, *self.fields))

    def only(self, *columns: str) -> "Entity":
        """Return a copy with only the given fields. Spark cannot prune fields inside a JSON body automatically."""
        return replace(self, fields={column: self.fields[column] for column in columns})

    @property
    def shape(self) -> str:
        """The SQL type of ``d``. Values are decoded without casting, so an invalid one does not affect the others."""
        record_type = f"struct<{', '.join(f'`{field.source}`: {field.decoded_as}' for field in self.fields.values())}>"
        return f"struct<results: array<{record_type}>>" if self.many else record_type

    @cache
    def typed(self, column: str = "body") -> Column:
        """Convert a decoded body's ``d`` to a typed struct, or to an array of structs with their index in ``pos``."""
        payload_col = payload(column)
        if self.many:
            return transform(
                payload_col["results"],
                lambda raw, pos: struct(pos.alias("pos"), *self._columns(raw)),
            )
        return when(payload_col.isNotNull(), struct(*self._columns(payload_col)))

    @cache
    def typed_fields(self, column: str) -> list[Column]:
        """Return the typed fields of one raw record. Outside a higher-order function, the parsers can use codegen."""
        return self._columns(col(column))

    @cache
    def or_placeholders(self, column: str) -> dict[str, Column]:
        """Return each field of the typed record in ``column``, or its placeholder if the record is missing.

        Unlike ``fillna``, this preserves null fields in records that are present.
        """
        record = col(column)
        is_missing = isnull(column)
        return {
            name: (
                record[name]
                if field.missing is None
                else when(is_missing, field.missing).otherwise(record[name])
            )
            for name, field in self.fields.items()
        }

    def _columns(self, raw_record: Column) -> list[Column]:
        return [
            (
                field.read(raw_record[field.source])
                if field.read
                else raw_record[field.source]
            ).alias(name)
            for name, field in self.fields.items()
        ]


LISTED_ORDER = Entity(
    "orders",
    {
        "order_number": Field("code"),
        "shop_code": Field("shopCode"),
        "order_guid": Field("guid"),
        "order_name": Field("name"),
        "email": Field("email"),
        "phone": Field("phone"),
        "asb_id": Field("asbId"),
        "created_utc": Field("creationtime", read_time),
        "created_at": Field("VACreationTime", read_time),
        "order_total": money("totalPrice"),
        "order_discount": money("totalDiscounts"),
        "cart_discount": Field("globalDiscountValuesInternal", read_first_discount),
    },
    many=True,
)

# Requested by order key.

STATUS = Entity("status", {"order_status": Field("code", missing="na")})
SALES_APPLICATION = Entity(
    "salesApplication", {"sales_application": Field("code", missing="na")}
)
DELIVERY_STATUS = Entity(
    "deliveryStatus", {"delivery_status": Field("code", missing="na")}
)
ORDER_TYPE = Entity("orderType", {"order_type": Field("code", missing="na")})
VENDOR = Entity("vendor", {"vendor_login": Field("uid", missing="0")})
DELIVERY_INFO = Entity(
    "deliveryInfo",
    {"delivery_days": Field("deliveryTimeInDays", read_whole, missing=0)},
)
CODE_ENTITIES = (
    STATUS,
    SALES_APPLICATION,
    DELIVERY_STATUS,
    ORDER_TYPE,
    VENDOR,
    DELIVERY_INFO,
)

USER = Entity(
    "user",
    {
        "customer_uid": Field("uid", missing="na"),
        "customer_name": Field("name", missing="na"),
        "tax_id": Field("VACPF", missing="na"),
        "mobile": Field("VAMobile", missing="na"),
    },
)
PAYMENT_INFO = Entity(
    "paymentInfo",
    {
        "payment_code": Field("code", missing="na"),
        "installments": Field("VAInstallment", read_whole),
        "installment_amount": money("VAInstallmentValue"),
        "card_brand": Field("VACardType", missing="na"),
    },
)
DELIVERY_ADDRESS = Entity(
    "deliveryAddress",
    {
        "address_id": Field("id", missing="na"),
        "address_key": Field("integrationKey", missing="na"),
        "street": Field("streetname"),
        "street_number": Field("streetnumber"),
        "complement": Field("complement"),
        "postal_code": Field("postalcode"),
        "town": Field("town"),
    },
)
ENTRIES = Entity(
    "entries",
    {
        "entry_key": Field("integrationKey"),
        "quantity": Field("quantity", read_whole, missing=0),
        "line_total": money("totalPrice", missing=0),
        "base_price": money("basePrice", missing=0),
        "entry_discount": money("VAEntryDiscount"),
        "internal_discount": Field("discountValuesInternal", read_first_discount),
        "gift": Field("giveAway", read_flag),
    },
    many=True,
)
PAYMENT_TRANSACTIONS = Entity(
    "paymentTransactions",
    {
        "transaction_code": Field("code", missing="na"),
        "payment_at": Field("VAPaymentTransactionTime", read_time),
        "issuer_code": Field("VANormalizedFICode", missing=""),
        "authorization_code": Field("VAAuthorizationCode", missing="na"),
        "issuer_status": Field("VANormalizedFIStatus", missing="na"),
        "request_token": Field("requestToken", missing="na"),
        "payment_provider": Field("paymentProvider", missing="na"),
    },
    many=True,
)
CONSIGNMENTS = Entity(
    "consignments",
    {
        "consignment_code": Field("code"),
        "erp_code": Field("erpCode"),
        "tracking_id": Field("trackingID"),
        "invoice_number": Field("invoiceNumber"),
        "invoice_series": Field("invoiceSeriesNumber"),
        "consignment_created_at": Field("VAConsignmentCreationTime", read_time),
        "shipped_at": Field("shippingDate", read_time),
        "erp_message": Field("erpErrorMessage"),
    },
    many=True,
)
COUPON_CODES = Entity("appliedCouponCodes", {"coupon_code": Field("value")}, many=True)
DISCOUNTS = Entity(
    "discounts",
    {"discount_code": Field("code"), "discount_value": money("value")},
    many=True,
)

# Requested by a key found in one of the order's responses.

LINE_PRODUCT = Entity(
    "product",
    {
        "sku": Field("code"),
        "product_key": Field("integrationKey"),
        "ean": Field("ean"),
        "product_name": Field("name"),
        "commercial_name": Field("commercialName"),
        "manufacturer_code": Field("manufacturerAID"),
        "manufacturer_name": Field("manufacturerName"),
    },
)
PAYMENT_ENTRIES = Entity(
    "paymentEntries",
    {
        "payment_status": Field("transactionStatus", missing="na"),
        "payment_amount": money("amount"),
        "payment_entry_at": Field("VAPTTime", read_time),
        "payment_status_detail": Field("transactionStatusDetails", missing="na"),
    },
    many=True,
)
CONSIGNMENT_STATUS = Entity(
    "consignmentStatus", {"status": Field("code", missing="na")}
)
REGION = Entity(
    "region",
    {
        "region_code": Field("isocodeShort", missing="na"),
        "region_key": Field("integrationKey"),
        "region_iso": Field("isocode"),
        "region_name": Field("name"),
    },
)

# Requested by product key.

CATALOG_VERSION = Entity(
    "catalogVersion",
    {"catalog_version": Field("version"), "version_key": Field("integrationKey")},
)
APPROVAL_STATUS = Entity("approvalStatus", {"approval_status": Field("code")})
CATEGORIES = Entity(
    "supercategories",
    {"category_name": Field("name"), "category_key": Field("integrationKey")},
    many=True,
)
CLASSES = Entity(
    "classificationClasses", {"class_name": Field("name", missing="na")}, many=True
)
BARCODES = Entity("barcodes", {"barcode": Field("code")}, many=True)
VIDEOS = Entity("videoList", {"video_code": Field("code")}, many=True)
FEATURES = Entity(
    "features", {"qualifier": Field("qualifier"), "value": Field("value")}, many=True
)
PRICES = Entity(
    "prices",
    {
        "priority": Field("priority", read_whole),
        "price": money("price"),
        "start_price": money("VAPriceStart"),
        "end_price": money("VAPriceEnd"),
        "valid_from": Field("startTime", read_time),
        "valid_to": Field("endTime", read_time),
    },
    many=True,
)

# Requested by region, catalog version or category key.

COUNTRY = Entity(
    "country", {"country_iso": Field("isocode"), "country_name": Field("name")}
)
CATALOG = Entity("catalog", {"catalog_id": Field("id")})
REGION_NAMES = Entity(
    "regionNames",
    {"language_code": Field("language"), "localized_name": Field("name")},
    many=True,
)
CATEGORY_NAMES = replace(REGION_NAMES, name="categoryNames")

# Paginated collections that are landed as typed records.

LISTED_PRODUCT = Entity(
    "products",
    {
        "integration_key": Field("integrationKey"),
        "product_code": Field("code"),
        "product_name": Field("name"),
        "commercial_name": Field("commercialName"),
        "average_rating": Field("averageRating", read_number),
    },
    many=True,
)
LISTED_STOCK_LEVEL = Entity(
    "stock",
    {
        "integration_key": Field("integrationKey"),
        "product_code": Field("productCode"),
        "available": Field("available", read_whole),
        "over_selling": Field("overSelling", read_whole),
        "reserved": Field("reserved", read_whole),
        "creation_time": Field("VAStockCreationTime"),
        "delivery_time": Field("VAStockDeliveryTime"),
    },
    many=True,
)
LISTED_PROMOTION_RULE = Entity(
    "promotions",
    {
        "rule_code": Field("code"),
        "conditions": Field("conditions"),
        "actions": Field("actions"),
    },
    many=True,
)
