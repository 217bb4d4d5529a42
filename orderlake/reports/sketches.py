"""Approximate aggregations using mergeable sketches, whose size does not grow with the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from orderlake.warehouse.schema import LOADED_LINES
from orderlake.warehouse.stored import get_distinct_orders

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# This many counters keep the error of each count below 0.1% of the total row count.
_TRACKED_SKUS = 4096
# Per-task sketches are first merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def approx_distinct_buyers(
    spark: SparkSession, folder: str, trailing_days: int = 30
) -> DataFrame:
    """Estimate distinct buyers per day and over the last ``trailing_days`` days, using one HLL sketch per day."""
    lines = LOADED_LINES.read(spark, folder)
    daily_sketches = (
        lines.filter(
            col("business_date").isNotNull() & col("tax_id_hash").isNotNull()
        ).groupBy(col("business_date").alias("day"))
        # Hash first because the sketch skips empty strings.
        .agg(hll_sketch_agg(xxhash64("tax_id_hash"), _HLL_BITS).alias("sketch"))
    )
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(trailing_days - 1)))
        )
        .groupBy(date_add("day", "age").alias("business_date"))
        .agg(
            F.max(when(col("age") == 0, hll_sketch_estimate("sketch"))).alias("buyers"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(
                f"buyers_{trailing_days}_days"
            ),
        )
        .filter(col("buyers").isNotNull())
    )


def approx_load_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily percentiles of the lag, in seconds, between an order's creation and its first load."""
    lines = LOADED_LINES.read(spark, folder)
    lag = (col("first_loaded_at") - col("created_at")).cast("bigint")
    return (
        get_distinct_orders(
            lines, ["business_date", "created_at"], first_loaded_at=F.min("loaded_at")
        )
        .dropna(subset=["business_date", "created_at"])
        .groupBy("business_date")
        .agg(
            count("*").alias("orders"),
            percentile_approx(lag, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias("lags"),
        )
        .withColumns(
            {
                f"p{percentile}_seconds": col("lags")[i]
                for i, percentile in enumerate((50, 90, 99))
            }
        )
        .drop("lags")
    )


def approx_heavy_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent SKUs (heavy hitters) in the order-line table, with estimated row counts."""
    return find_frequent_skus(LOADED_LINES.read(spark, folder))


def find_frequent_skus(lines: DataFrame) -> DataFrame:
    """Find the SKUs in at least 1% of rows, in a single pass. The threshold is 0.9% to allow for estimation error."""
    max_items_tracked = lit(_TRACKED_SKUS)
    sku_lines = lines.filter(col("sku").isNotNull()).withColumn(
        "merge_group", spark_partition_id() % _MERGE_GROUPS
    )
    partial_sketches = sku_lines.groupBy("merge_group").agg(
        call_function("approx_top_k_accumulate", col("sku"), max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("all_rows"),
    )
    # Group by a constant key so that empty partitions skip the combine, which Spark cannot run on empty input.
    merged_sketch = partial_sketches.groupBy(lit("all").alias("scope")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("all_rows").alias("all_rows"),
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), max_items_tracked)
    return (
        merged_sketch.select(
            "all_rows", inline(estimates).alias("sku", "estimated_rows")
        )
        .filter(1000 * col("estimated_rows") >= 9 * col("all_rows"))
        .drop("all_rows")
    )
