"""Product prices, stock levels and promotion rules.

A rule's conditions and actions are JSON whose schema varies by rule type, so they are matched as
raw, compact text. Matching is sensitive to case and whitespace.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    substring_index,
    when,
)

from orderlake import demo
from orderlake.functions.values import filter_by_max, read_time, segment
from orderlake.operators.groups import get_latest_records
from orderlake.sources.entities import PRICES
from orderlake.sources.responses import current_records
from orderlake.sources.tables import (
    PROMOTIONS_DDL,
    RECORD_ORDER,
    RESPONSES_DDL,
    STOCK_DDL,
)

# A Unicode word character: any letter, digit or underscore.
_WORD_CHAR = r"[\p{L}\p{N}_]"

# Patterns for the first value of a list, the prefix of a single value, and a coupon code. A coupon code
# is the start of a word through its last digit, or else a word with an internal underscore.
_FIRST_LIST_VALUE_PATTERN = rf'"value":\["({_WORD_CHAR}+)'
_VALUE_PREFIX = '"value":'
_COUPON_CODE_PATTERN = (
    rf"(?<!{_WORD_CHAR})(?:{_WORD_CHAR}+\p{{Nd}}|{_WORD_CHAR}+_{_WORD_CHAR}+)"
)


def top_priority_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's highest-priority price rows. Validity periods are included but not checked."""
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/catalog_responses.parquet"
    )
    return (
        current_records(responses, "product_key", PRICES)
        .select("product_key", inline(filter_by_max(col("prices"), "priority")))
        .select(
            "product_key", "pos", segment("product_key", 2).alias("sku"), *PRICES.fields
        )
    )


def select_top_priority_price(prices: Column) -> Column:
    """Return the price of the first element with the highest priority."""
    return get(filter_by_max(prices, "priority"), 0)["price"]


def stock_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current stock per SKU and warehouse. ``sellable`` is negative where a SKU is oversold."""
    stock_levels = spark.read.schema(STOCK_DDL).parquet(
        f"{folder}/stock_levels.parquet"
    )
    quantity_columns = ["available", "over_selling", "reserved"]
    columns = ["product_code", *quantity_columns, "creation_time", "delivery_time"]
    return get_latest_records(
        stock_levels, ["integration_key"], RECORD_ORDER, columns
    ).select(
        col("integration_key").alias("stock_key"),
        col("product_code").alias("sku"),
        segment("integration_key", 1).alias("warehouse"),
        *quantity_columns,
        (col("over_selling") + col("available") - col("reserved")).alias("sellable"),
        read_time(col("creation_time")).alias("created_at"),
        "delivery_time",
    )


def promotion_conditions(
    spark: SparkSession, folder: str, catalog: str = demo.CATALOG
) -> DataFrame:
    """Return the coupon and product required by each promotion rule."""
    records = spark.read.schema(PROMOTIONS_DDL).parquet(
        f"{folder}/promotion_rules.parquet"
    )
    rules = get_latest_records(
        records, ["rule_code"], RECORD_ORDER, ["conditions", "actions"]
    )
    return parse_rule_conditions(rules.drop("actions"), catalog)


def parse_rule_conditions(rules: DataFrame, catalog: str) -> DataFrame:
    """Replace ``conditions`` with the coupon and the first ``catalog`` product it references."""
    first_values = array_join(
        regexp_extract_all("conditions", lit(_FIRST_LIST_VALUE_PATTERN), 1), " "
    )
    product_pattern = f"(?<!{_WORD_CHAR}){_WORD_CHAR}++::{re.escape(catalog)}"
    return (
        rules.withColumn(
            "coupon_flag",
            when(col("conditions").contains("coupons"), "S").otherwise("N"),
        )
        .withColumn(
            "coupon_code", regexp_substr(first_values, lit(_COUPON_CODE_PATTERN))
        )
        .withColumn("product_ref", regexp_substr("conditions", lit(product_pattern)))
        .withColumn("sku", substring_index("product_ref", ":", 1))
        .drop("conditions")
    )


def promotion_discounts(
    spark: SparkSession, folder: str, currency: str = demo.CURRENCY
) -> DataFrame:
    """Return the discount amount and type of each promotion rule."""
    records = spark.read.schema(PROMOTIONS_DDL).parquet(
        f"{folder}/promotion_rules.parquet"
    )
    rules = get_latest_records(
        records, ["rule_code"], RECORD_ORDER, ["conditions", "actions"]
    )
    return parse_rule_actions(rules.drop("conditions"), currency)


def parse_rule_actions(rules: DataFrame, currency: str) -> DataFrame:
    """Replace ``actions`` with the integer part of its first amount and the discount type.

    Any plain numeric value indicates a percentage discount; otherwise an amount in ``currency`` indicates a fixed one.
    """
    actions = col("actions")
    currency_prefix = re.escape(f'{{"{currency}":')
    amount = regexp_extract(
        actions, f"{_VALUE_PREFIX}(?:{currency_prefix})?([0-9]+)", 1
    ).try_cast("bigint")
    kind = (
        when(actions.rlike(f"{_VALUE_PREFIX}[0-9]"), "Percentil")
        .when(actions.rlike(f"{_VALUE_PREFIX}{currency_prefix}[0-9]"), "Real")
        .otherwise("na")
    )
    return rules.withColumns({"discount_amount": amount, "discount_kind": kind}).drop(
        "actions"
    )
