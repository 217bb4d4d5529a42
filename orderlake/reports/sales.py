"""Sales reports by product, region, seller and price.

A single SKU may account for a large share of all lines. Joins on such skewed keys are null-safe, which forces
dedicated shuffles where adaptive query execution (AQE) can split skewed partitions.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    greatest,
    grouping_id,
    lit,
    log1p,
    row_number,
    signum,
    struct,
    trunc,
    try_divide,
    when,
)

from orderlake import demo
from orderlake.catalog.offers import (
    parse_rule_actions,
    parse_rule_conditions,
    stock_availability,
    select_top_priority_price,
)
from orderlake.catalog.products import (
    CATEGORY_NAMES_ONLY,
    online_products,
    parse_datasheet,
)
from orderlake.functions.times import DayRange
from orderlake.functions.values import MONEY_TYPE, online_product_key
from orderlake.operators.groups import get_latest_records
from orderlake.sources.entities import FEATURES, PRICES
from orderlake.sources.responses import current_records
from orderlake.sources.tables import PROMOTIONS_DDL, RECORD_ORDER, RESPONSES_DDL
from orderlake.warehouse.schema import LOADED_LINES
from orderlake.warehouse.stored import ACCEPTED, get_distinct_lines, get_distinct_orders


def daily_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up orders and revenue by day, channel and region. ``depth`` is the number of grouping columns in a row."""
    lines = LOADED_LINES.read(spark, folder)
    group_cols = ["business_date", "sales_application", "region_code"]
    is_paid = col("payment_status") == ACCEPTED
    return (
        get_distinct_orders(
            lines, [*group_cols, "payment_status", "order_total", "order_discount"]
        )
        .rollup(*group_cols)
        .agg(
            (len(group_cols) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("orders"),
            count_if(is_paid).alias("paid_orders"),
            coalesce(F.sum("order_total"), lit(0)).alias("revenue"),
            coalesce(F.sum(when(is_paid, col("order_total"))), lit(0)).alias(
                "paid_revenue"
            ),
            coalesce(F.sum("order_discount"), lit(0)).alias("discount"),
        )
        .select(
            "depth",
            *group_cols,
            "orders",
            "paid_orders",
            "revenue",
            "paid_revenue",
            "discount",
        )
    )


def top_skus(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` SKUs by revenue. Spark applies the limit within each task before the shuffle."""
    lines = LOADED_LINES.read(spark, folder)
    rank_window = Window.partitionBy("business_date").orderBy(desc("revenue"), "sku")
    return (
        get_distinct_lines(lines, ["business_date"])
        .filter(col("business_date").isNotNull())
        .groupBy("business_date", "sku")
        .agg(
            coalesce(F.sum("line_total"), lit(0)).alias("revenue"),
            coalesce(F.sum("quantity"), lit(0)).alias("units"),
            count_distinct("order_key").alias("orders"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("business_date", "place", "sku", "revenue", "units", "orders")
    )


def category_revenue(
    spark: SparkSession, folder: str, catalog: str = demo.CATALOG
) -> DataFrame:
    """Aggregate monthly sales by top category and brand, with each group's share of monthly revenue."""
    lines = LOADED_LINES.read(spark, folder)
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/catalog_responses.parquet"
    )

    records = current_records(responses, "product_key", CATEGORY_NAMES_ONLY, FEATURES)
    product_attributes = parse_datasheet(
        online_products(spark, folder).join(records, "product_key", "left")
    ).select(
        "product_key",
        get("supercategories", 0)["category_name"].alias("category"),
        "brand",
    )
    month_revenue = F.sum("revenue").over(Window.partitionBy("month_start"))
    return (
        get_distinct_lines(lines, ["business_date"])
        .filter(col("business_date").isNotNull())
        .join(
            product_attributes,
            online_product_key("sku", catalog).eqNullSafe(col("product_key")),
            "left",
        )
        .replace("", "na", ["category", "brand"])
        .fillna("na", ["category", "brand"])
        .groupBy(
            trunc("business_date", "month").alias("month_start"), "category", "brand"
        )
        .agg(
            coalesce(F.sum("line_total"), lit(0)).alias("revenue"),
            coalesce(F.sum("quantity"), lit(0)).alias("units"),
            count_distinct("order_key").alias("orders"),
        )
        .withColumn(
            "revenue_share",
            try_divide(col("revenue").cast("double"), month_revenue.cast("double")),
        )
    )


def seller_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank assisted-sales sellers by paid revenue within each month. Login ``0`` means "no seller"."""
    lines = LOADED_LINES.read(spark, folder)
    is_paid = col("payment_status") == ACCEPTED
    sellers = (
        get_distinct_orders(
            lines, ["business_date", "vendor_login", "payment_status", "order_total"]
        )
        .filter(col("business_date").isNotNull() & (col("vendor_login") != "0"))
        .groupBy(trunc("business_date", "month").alias("month_start"), "vendor_login")
        .agg(
            count("*").alias("orders"),
            count_if(is_paid).alias("paid_orders"),
            coalesce(F.sum(when(is_paid, col("order_total"))), lit(0)).alias(
                "paid_revenue"
            ),
        )
    )
    return rank_descending(sellers, "month_start", "paid_revenue")


def rank_descending(df: DataFrame, group: str, value: str) -> DataFrame:
    """Add ``place``, the SQL ``RANK`` by descending ``value`` within ``group``. Both columns must be non-null.

    A plain window would sort an entire group in one task. Instead, rows are ranked within buckets of
    similar values, and each rank is offset by the row count of the higher buckets.
    """
    bucketed = df.withColumn(
        "band", (signum(value) * log1p(F.abs(value)) * 16).cast("int")
    )
    local_offset = F.sum("count").over(
        Window.partitionBy(group, "band").orderBy(desc(value))
    ) - col("count")
    bucket_offset = F.sum("count").over(
        Window.partitionBy(group).orderBy(desc("band"))
    ) - col("count")
    by_value = (
        bucketed.groupBy(group, "band", value)
        .count()
        .select(group, "band", value, local_offset.alias("ahead"))
    )
    by_bucket = (
        bucketed.groupBy(group, "band")
        .count()
        .select(group, "band", bucket_offset.alias("above"))
    )
    ranks = by_value.join(by_bucket, [group, "band"], "left").select(
        col(group).alias("ranked_group"),
        col(value).alias("ranked_value"),
        (col("above") + col("ahead") + 1).cast("int").alias("place"),
    )
    join_condition = col(group).eqNullSafe(col("ranked_group")) & col(value).eqNullSafe(
        col("ranked_value")
    )
    return df.join(ranks, join_condition, "left").drop("ranked_group", "ranked_value")


def coupon_performance(
    spark: SparkSession,
    folder: str,
    catalog: str = demo.CATALOG,
    currency: str = demo.CURRENCY,
) -> DataFrame:
    """Aggregate usage, revenue and discount per coupon, joined to the first promotion rule that defines it."""
    lines = LOADED_LINES.read(spark, folder)
    records = spark.read.schema(PROMOTIONS_DDL).parquet(
        f"{folder}/promotion_rules.parquet"
    )

    usage = (
        get_distinct_orders(
            lines,
            [
                "internal_coupon",
                "cart_coupon",
                "tax_id_hash",
                "order_total",
                "order_discount",
            ],
        )
        .withColumn(
            "coupon_code",
            explode(array_distinct(array("internal_coupon", "cart_coupon"))),
        )
        .filter(~col("coupon_code").isin("", "na"))
        .groupBy("coupon_code")
        .agg(
            count("*").alias("orders"),
            count_distinct("tax_id_hash").alias("buyers"),
            coalesce(F.sum("order_total"), lit(0)).alias("revenue"),
            coalesce(F.sum("order_discount"), lit(0)).alias("discount"),
        )
    )
    rules = get_latest_records(
        records, ["rule_code"], RECORD_ORDER, ["conditions", "actions"]
    )
    definitions = (
        parse_rule_actions(parse_rule_conditions(rules, catalog), currency)
        .filter(col("coupon_flag") == "S")
        .groupBy("coupon_code")
        .agg(
            count("*").alias("rules"),
            F.min(struct("rule_code", "discount_amount", "discount_kind")).alias(
                "first_rule"
            ),
        )
    )
    return usage.join(definitions, "coupon_code", "left").select(
        *usage.columns, coalesce("rules", lit(0)).alias("rules"), "first_rule.*"
    )


def stock_cover(
    spark: SparkSession, folder: str, as_of: datetime = demo.DEMO_NOW, days: int = 30
) -> DataFrame:
    """Compute days of stock cover per SKU from the sales rate over the last ``days`` days."""
    lines = LOADED_LINES.read(spark, folder)
    recent_lines = get_distinct_lines(lines, ["business_date"]).filter(
        DayRange.lookback(as_of.date(), days).contains()
    )
    sales_by_sku = recent_lines.groupBy("sku").agg(
        F.sum("quantity").alias("units_sold")
    )
    cover_days = float(days) * greatest("sellable", lit(0)) / col("units_sold")
    return (
        stock_availability(spark, folder)
        .groupBy("sku")
        .agg(lit(True).alias("stocked"), F.sum("sellable").alias("sellable"))
        .join(sales_by_sku, "sku", "full")
        .fillna({"stocked": False, "sellable": 0, "units_sold": 0})
        .withColumn("cover_days", when(col("units_sold") > 0, cover_days))
    )


def price_at_order_time(
    spark: SparkSession, folder: str, catalog: str = demo.CATALOG
) -> DataFrame:
    """Compare each order line's unit price with the catalog price in effect at order time.

    Each product's prices stay in a single array, so the as-of lookup is an equi-join with no fan-out.
    """
    lines = LOADED_LINES.read(spark, folder)
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/catalog_responses.parquet"
    )

    def is_valid_at_order_time(offer: Column) -> Column:
        start = coalesce(offer["valid_from"], "created_at")
        end = coalesce(offer["valid_to"], "created_at")
        return offer["price"].isNotNull() & col("created_at").between(start, end)

    prices = current_records(
        responses,
        "product_key",
        PRICES.only("priority", "price", "valid_from", "valid_to"),
    )
    return (
        get_distinct_lines(lines, ["created_at"])
        .join(
            prices,
            online_product_key("sku", catalog).eqNullSafe(col("product_key")),
            "left",
        )
        .withColumn("prices", F.filter("prices", is_valid_at_order_time))
        .withColumn("list_price", select_top_priority_price(col("prices")))
        .withColumn(
            "price_gap", (col("base_price") - col("list_price")).try_cast(MONEY_TYPE)
        )
        .drop("created_at", "product_key", "prices")
    )
