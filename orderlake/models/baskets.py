"""Market basket analysis of SKUs that are bought together. A *basket* is the set of SKUs in one order."""

from datetime import date
from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    row_number,
    size,
    sort_array,
    stack,
    struct,
)

from orderlake import demo
from orderlake.sinks.scratch import Scratch
from orderlake.warehouse.schema import LOADED_LINES
from orderlake.warehouse.stored import get_distinct_lines


def frequent_baskets(
    spark: SparkSession,
    folder: str,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 500),
) -> DataFrame:
    """Return the frequent itemsets of two or more SKUs, for bundles and accessory promotions."""
    lines = LOADED_LINES.read(spark, folder)
    with Scratch(spark) as scratch:
        items = scratch.keep(
            get_distinct_lines(lines, ()).select("order_key", "sku").distinct()
        )
        num_baskets = items.select("order_key").distinct().count()
        min_count = max(min_baskets, ceil(num_baskets * min_support))

        # Frequent itemsets contain only frequent SKUs. Pruning the rest keeps collect_list small even for huge orders.
        frequent_skus = (
            items.groupBy(col("sku").alias("frequent_sku"))
            .count()
            .filter(col("count") >= min_count)
        )
        baskets = scratch.keep(
            # A null-safe join gets its own shuffles, which lets AQE split the skewed partition of a best seller.
            items.join(
                frequent_skus, col("sku").eqNullSafe(col("frequent_sku")), "left_semi"
            )
            .groupBy("order_key")
            .agg(collect_list("sku").alias("items"))
            .filter(size("items") > 1)
            .select("items")
        )

        # FPGrowth takes minSupport as a fraction of its input and rounds the count up, hence the 0.5 offset.
        adjusted_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
        model = FPGrowth(
            minSupport=adjusted_support,
            numPartitions=spark.sparkContext.defaultParallelism,
        ).fit(baskets)
        itemsets = model.freqItemsets.filter(
            (size("items") > 1) & (col("freq") >= min_count)
        ).select(
            array_join(sort_array("items"), "|").alias("skus"),
            size("items").alias("set_size"),
            col("freq").alias("baskets"),
            (col("freq") / num_baskets).alias("support"),
        )
        return Scratch(spark).keep(itemsets)


def sku_recommendations(
    spark: SparkSession,
    folder: str,
    cutoff: date = demo.TRAINING_CUTOFF,
    top_k: int = 5,
) -> DataFrame:
    """Return the ``top_k`` recommended products for each SKU, based on orders before ``cutoff``.

    The most expensive SKU in a basket is treated as its main product, and the others as add-ons. Each
    main/add-on pair counts as one vote in both directions, so a basket's weight is linear rather than
    quadratic in its size and bulk orders cannot dominate. Ties are broken by popularity, and best
    sellers are the fallback for SKUs with too few co-purchases.
    """
    lines = LOADED_LINES.read(spark, folder)
    training_lines = get_distinct_lines(lines, ["business_date"]).filter(
        col("business_date") < cutoff
    )
    with Scratch(spark) as scratch:
        items = scratch.keep(
            training_lines.groupBy("order_key", "sku").agg(
                F.max("base_price").alias("price")
            )
        )
        popularity = items.groupBy("sku").agg(count("*").alias("baskets"))
        best_sellers = [
            row.sku
            for row in popularity.orderBy(desc("baskets"), "sku").head(top_k + 1)
        ]
        fallback_sku = explode(lit(best_sellers).cast("array<string>"))
        fallbacks = popularity.select(
            "sku", fallback_sku.alias("suggested_sku"), lit(0).alias("vote")
        )

        most_expensive_sku = F.max(struct("price", "sku"))["sku"]
        main_products = items.groupBy(col("order_key").alias("basket")).agg(
            most_expensive_sku.alias("main")
        )
        co_purchases = items.join(
            main_products, col("order_key").eqNullSafe(col("basket")), "left"
        ).select(
            stack(lit(2), "sku", "main", "main", "sku").alias("sku", "suggested_sku"),
            lit(1).alias("vote"),
        )

        candidate_popularity = popularity.withColumnRenamed("sku", "rated_sku")
        rank_window = Window.partitionBy("sku").orderBy(
            desc("votes"), desc("baskets"), "suggested_sku"
        )
        recommendations = (
            co_purchases.unionByName(fallbacks)
            .filter(col("sku") != col("suggested_sku"))
            .groupBy("sku", "suggested_sku")
            .agg(F.sum("vote").alias("votes"))
            .join(
                candidate_popularity,
                col("suggested_sku").eqNullSafe(col("rated_sku")),
                "left",
            )
            .withColumn("place", row_number().over(rank_window))
            .filter(col("place") <= top_k)
        )
        return Scratch(spark).keep(
            recommendations.select("sku", "place", "suggested_sku")
        )
