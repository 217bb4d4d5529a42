"""Products, their related entities, and the denormalised table with one row per product.

Many rows may share a product or a catalog version. Joins on those keys are null-safe, which forces a
separate shuffle in which adaptive query execution can split skewed partitions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_size,
    asc,
    coalesce,
    col,
    desc,
    get,
    inline,
    inline_outer,
    lit,
    row_number,
    size,
    split,
    split_part,
    stack,
    substring_index,
    try_element_at,
    when,
)

from orderlake.catalog.offers import stock_availability, select_top_priority_price
from orderlake.functions.values import MONEY_TYPE, ONLINE_VERSION, segment
from orderlake.operators.groups import get_latest_records
from orderlake.sinks.scratch import Scratch
from orderlake.sinks.table import Table
from orderlake.sources import entities
from orderlake.sources.responses import current_records, scan_children
from orderlake.sources.tables import PRODUCTS_DDL, RECORD_ORDER, RESPONSES_DDL
from orderlake.warehouse.schema import LOADED_LINES

CATEGORY_NAMES_ONLY = entities.CATEGORIES.only("category_name")
NUM_CATEGORY_LEVELS = 6

# Maps each datasheet column to its attribute name in the shop's classification system.
DATASHEET_ATTRIBUTES = {
    "brand": "marca",
    "model": "modelo",
    "manufacturer_code": "codigofabricante",
    "ean": "ean",
}
CLASS_SUFFIX = "Classificacao"

PRODUCT_SCHEMA = {
    "product_key": "string",
    "sku": "string",
    "product_name": "string",
    "approval_status": "string",
    "catalog_id": "string",
    "level_1": "string",
    "level_2": "string",
    "brand": "string",
    "model": "string",
    "product_class": "string",
    "price": MONEY_TYPE,
    "barcodes": "bigint",
    "sellable": "bigint",
}

_COLUMN_RENAMES = {"integration_key": "product_key", "product_code": "sku"}


def online_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each product in the online catalog version, with names and rating."""
    records = spark.read.schema(PRODUCTS_DDL).parquet(
        f"{folder}/product_records.parquet"
    )
    is_online = (col("product_key") == ONLINE_VERSION) | col("product_key").startswith(
        f"{ONLINE_VERSION}|"
    )
    online = records.withColumnsRenamed(_COLUMN_RENAMES).filter(is_online)
    return get_latest_records(
        online,
        ["product_key"],
        RECORD_ORDER,
        ["sku", "product_name", "commercial_name", "average_rating"],
    )


def preview_products(spark: SparkSession, folder: str, limit: int = 1000) -> DataFrame:
    """Return the first ``limit`` distinct product records in source order, latest fetch first."""
    records = spark.read.schema(PRODUCTS_DDL).parquet(
        f"{folder}/product_records.parquet"
    )
    source_order = [desc("fetched_at"), asc("record_id")]
    return (
        records.withColumnsRenamed(_COLUMN_RENAMES)
        .select(*RECORD_ORDER, "product_key", "sku", "product_name")
        .distinct()
        .orderBy(source_order)
        .limit(limit)
        .withColumn("seq", row_number().over(Window.orderBy(source_order)))
        .select("seq", "record_id", "product_key", "sku", "product_name")
    )


def lookup_products(spark: SparkSession, folder: str) -> DataFrame:
    """Join each sold SKU to its online product, flagging whether it was found in the catalog."""
    sold_skus = (
        LOADED_LINES.read(spark, folder)
        .select("sku")
        .filter(col("sku").isNotNull())
        .distinct()
    )
    return sold_skus.join(online_products(spark, folder), "sku", "left").select(
        "sku",
        "product_key",
        "product_name",
        "commercial_name",
        col("product_key").isNotNull().alias("found"),
    )


def product_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per product barcode."""
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/catalog_responses.parquet"
    )
    return scan_children(responses, "product_key", entities.BARCODES)


def product_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per product video."""
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/catalog_responses.parquet"
    )
    videos = scan_children(responses, "product_key", entities.VIDEOS)
    return videos.select(
        "product_key", "pos", segment("product_key", 2).alias("sku"), "video_code"
    )


def product_approval(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approval status of every product it was requested for, and whether the API returned one."""
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/catalog_responses.parquet"
    )
    return current_records(responses, "product_key", entities.APPROVAL_STATUS).select(
        "product_key",
        "approvalStatus.approval_status",
        col("approvalStatus").isNotNull().alias("answered"),
    )


def product_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per classification class of each online product, or one ``na`` row if it has none."""
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/catalog_responses.parquet"
    )
    return (
        online_products(spark, folder)
        .join(
            current_records(responses, "product_key", entities.CLASSES),
            "product_key",
            "left",
        )
        .select("product_key", "sku", inline_outer("classificationClasses"))
        .withColumn(
            "class_name", when(col("pos").isNull(), "na").otherwise(col("class_name"))
        )
        .select("product_key", "pos", "sku", "class_name")
    )


def product_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog version and catalog of every product, online or not."""
    records = spark.read.schema(PRODUCTS_DDL).parquet(
        f"{folder}/product_records.parquet"
    )
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/catalog_responses.parquet"
    )
    lookups = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/lookup_responses.parquet"
    )

    catalogs = current_records(lookups, "catalog_of", entities.CATALOG)
    return (
        records.select(col("integration_key").alias("product_key"))
        .distinct()
        .join(
            current_records(responses, "product_key", entities.CATALOG_VERSION),
            "product_key",
            "left",
        )
        .join(
            catalogs,
            col("catalogVersion.version_key").eqNullSafe(col("catalog_of")),
            "left",
        )
        .select("product_key", "catalogVersion.*", "catalog.catalog_id")
    )


def localized_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return region and category names in each language."""
    lookups = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/lookup_responses.parquet"
    )
    unpivoted_names = stack(
        lit(2), lit("region"), "regionNames", lit("category"), "categoryNames"
    )
    return (
        current_records(
            lookups, "owner_key", entities.REGION_NAMES, entities.CATEGORY_NAMES
        )
        .select("owner_key", unpivoted_names.alias("kind", "names"))
        .select("kind", "owner_key", inline("names"))
    )


def category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each online product's categories, flattened into six level columns."""
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/catalog_responses.parquet"
    )
    return with_category_levels(
        online_products(spark, folder).select("product_key", "sku"), responses
    )


def with_category_levels(
    df: DataFrame, responses: DataFrame, num_levels: int = NUM_CATEGORY_LEVELS
) -> DataFrame:
    """Add the category level columns and ``category_count`` to any DataFrame with a ``product_key``.

    A level is a position in the product's category list, not a depth in the category tree.
    """
    categories = current_records(responses, "categories_of", CATEGORY_NAMES_ONLY)
    return df.join(
        categories, col("product_key").eqNullSafe(col("categories_of")), "left"
    ).select(
        *df.columns,
        *(
            get("supercategories", n)["category_name"].alias(f"level_{n + 1}")
            for n in range(num_levels)
        ),
        coalesce(array_size("supercategories"), lit(0)).alias("category_count"),
    )


def product_datasheet(spark: SparkSession, folder: str) -> DataFrame:
    """Return each online product's brand, model, manufacturer code, EAN and class."""
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/catalog_responses.parquet"
    )
    features = current_records(responses, "product_key", entities.FEATURES)
    products = online_products(spark, folder).select("product_key", "sku")
    return parse_datasheet(products.join(features, "product_key", "left"))


def parse_datasheet(products: DataFrame) -> DataFrame:
    """Replace the ``features`` column with the datasheet columns and ``product_class``.

    A feature's qualifier has the format ``<system>/1.0/<class>Classificacao.<attribute>``. The version
    contains a dot, so the attribute is the third dot-separated segment.

    Malformed qualifiers are ignored, and a duplicate qualifier keeps its first value. If several distinct
    qualifiers match an attribute, the last is used. The class comes from the last distinct qualifier overall.
    """

    def is_well_formed(qualifier: Column) -> Column:
        return (size(split(qualifier, "/")) >= 3) & (size(split(qualifier, "[.]")) >= 3)

    def get_attribute_value(attribute: str) -> Column:
        matching = F.filter(
            "qualifiers", lambda name: split_part(name, lit("."), lit(3)) == attribute
        )
        qualifier = try_element_at(matching, lit(-1))
        feature = get(
            "features", array_position("features.qualifier", qualifier).cast("int") - 1
        )
        return when(qualifier.isNull(), "").otherwise(feature["value"])

    last_class = split_part(try_element_at("qualifiers", lit(-1)), lit("/"), lit(3))
    return (
        products.withColumn(
            "qualifiers", F.filter(array_distinct("features.qualifier"), is_well_formed)
        )
        .withColumns(
            {
                column: get_attribute_value(attribute)
                for column, attribute in DATASHEET_ATTRIBUTES.items()
            }
        )
        .withColumn(
            "product_class",
            coalesce(substring_index(last_class, CLASS_SUFFIX, 1), lit("NA")),
        )
        .drop("features", "qualifiers")
    )


def product_master(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Rebuild, overwrite and return the product table.

    It has one row per online product. The six product entities are read in a single pass over the responses.
    """
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/catalog_responses.parquet"
    )
    lookups = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/lookup_responses.parquet"
    )

    records = current_records(
        responses,
        "product_key",
        entities.APPROVAL_STATUS,
        entities.CATALOG_VERSION,
        CATEGORY_NAMES_ONLY,
        entities.FEATURES,
        entities.PRICES.only("priority", "price"),
        entities.BARCODES,
    )
    catalogs = current_records(lookups, "catalog_of", entities.CATALOG)
    stock_levels = stock_availability(spark, folder).withColumnRenamed(
        "sku", "stock_of"
    )
    stock_by_sku = stock_levels.groupBy("stock_of").agg(
        F.sum("sellable").alias("sellable")
    )
    barcodes = array_distinct(array_compact("barcodes.barcode"))
    products = (
        parse_datasheet(
            online_products(spark, folder).join(records, "product_key", "left")
        )
        .select(
            "product_key",
            "sku",
            "product_name",
            "approvalStatus.approval_status",
            "catalogVersion.version_key",
            get("supercategories", 0)["category_name"].alias("level_1"),
            get("supercategories", 1)["category_name"].alias("level_2"),
            "brand",
            "model",
            "product_class",
            select_top_priority_price(col("prices")).alias("price"),
            coalesce(array_size(barcodes), lit(0)).alias("barcodes"),
        )
        .join(catalogs, col("version_key").eqNullSafe(col("catalog_of")), "left")
        .join(stock_by_sku, col("sku").eqNullSafe(col("stock_of")), "left")
        .withColumns(
            {
                "catalog_id": col("catalog.catalog_id"),
                "sellable": coalesce("sellable", lit(0)),
            }
        )
    )

    table = Table(spark, target or Scratch(spark).path("products"), PRODUCT_SCHEMA)
    table.overwrite(products)
    return table.read()
