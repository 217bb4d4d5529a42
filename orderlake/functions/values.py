"""Strict parsers for the shop's string-encoded values, and helpers for its composite keys.

Spark's casts accept far more than the shop's formats (``" 12"``, ``"1e3"``, a bare year as a timestamp),
so each parser validates the format first. Invalid values become null and never fail the job.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    concat,
    get,
    length,
    lit,
    nullif,
    schema_of_variant,
    split,
    split_part,
    transform,
    when,
)

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

# Wire formats for monetary amounts, integers, floating-point numbers and timestamps.
MONEY_PATTERN = r"-?[0-9]+(\.[0-9]{1,2})?"
INTEGER_PATTERN = r"-?[0-9]+"
NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"

ONLINE_VERSION = "Online"

# An entry key is version|catalog|number|shop|SKU. When the API omits the shop, the SKU is segment 3.
SKU_SEGMENTS = (4,)


def cast_if_matches(text: Column, pattern: str, sql_type: str) -> Column:
    """Cast ``text`` to ``sql_type`` if it fully matches ``pattern``; otherwise return null."""
    return when(text.rlike(rf"^(?:{pattern})\z"), text).try_cast(sql_type)


def read_money(text: Column) -> Column:
    return cast_if_matches(text, MONEY_PATTERN, MONEY_TYPE)


def read_json_money(variant: Column) -> Column:
    """Parse a quoted or unquoted JSON amount from a variant column.

    Decoding an unquoted amount as a string goes through a double and loses precision. A variant
    stores it as a decimal, and uses a double only if the amount was written with an exponent.
    """
    return read_money(
        when(schema_of_variant(variant) != "DOUBLE", variant.try_cast("string"))
    )


def read_number(text: Column) -> Column:
    return cast_if_matches(text, NUMBER_PATTERN, "double")


def read_whole(text: Column) -> Column:
    return cast_if_matches(text, INTEGER_PATTERN, "bigint")


def read_time(text: Column) -> Column:
    return cast_if_matches(text, TIMESTAMP_PATTERN, "timestamp_ntz")


def read_flag(text: Column) -> Column:
    """Return true for JSON ``true`` and false for anything else, including null."""
    return text.eqNullSafe("true")


def read_first_discount(text: Column) -> Column:
    """Parse the first amount in a list like ``[cart#12.50#BRL, ...]``; return 0 for ``[]`` or null."""
    amount = read_money(split_part(text, lit("#"), lit(2)))
    return when(length(text) > 2, amount).otherwise(0)


def filter_by_max(records: Column, field: str) -> Column:
    """Filter an array to the records with the maximum ``field``, preserving ties and order.

    Nulls rank below any value; if all values are null, all records are kept. Each array arrives in a single
    payload, so it is filtered within its row, without a window or a shuffle.
    """

    def filter_matching(max_value: Column) -> Column:
        return F.filter(records, lambda record: record[field].eqNullSafe(max_value))

    # Wrap the maximum in a single-element array so it is evaluated once rather than once per record.
    return transform(array(array_max(records[field])), filter_matching)[0]


def normalize_shop_code(shop_code: Column | str) -> Column:
    """Replace the string ``None``, which some sources send for a missing shop code, with null."""
    return nullif(shop_code, lit("None"))


def order_key(
    order_number: Column | str = "order_number", shop_code: Column | str = "shop_code"
) -> Column:
    """Build the composite key ``number|shop``. Order numbers are only unique within a shop."""
    return concat(
        order_number, lit("|"), coalesce(normalize_shop_code(shop_code), lit("null"))
    )


def online_product_key(sku: Column | str, catalog: str) -> Column:
    """Build the product key for a SKU in the online version of ``catalog``."""
    return concat(lit(f"{ONLINE_VERSION}|{catalog}|"), sku)


def segment(key: Column | str, index: int) -> Column:
    """Return the segment of a ``|``-delimited key at zero-based ``index``, or null if out of range."""
    return get(split(key, "[|]"), index)


def extract_entry_sku(
    entry_key: Column | str, segment_indices: Sequence[int] = SKU_SEGMENTS
) -> Column:
    """Extract the SKU from an order line key, using the first of ``segment_indices`` that exists.

    Pass ``(4, 3)`` to support both key layouts.
    """
    return coalesce(*(segment(entry_key, index) for index in segment_indices))
