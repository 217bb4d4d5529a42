"""Order status history. The loads keep only the current status; the landed responses retain all of them.

A plain window would sort all fetches of an order in one task. To avoid that skew, fetches are range-partitioned into
buckets that are processed independently, and only one or two rows per bucket reach the per-order window.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    row_number,
    spark_partition_id,
    when,
)

from orderlake.sinks.scratch import Scratch
from orderlake.sources.bodies import decode_bodies
from orderlake.sources.entities import STATUS
from orderlake.sources.responses import FETCH_ORDER, matches_entities
from orderlake.sources.tables import RESPONSES_DDL


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the periods each order spent in each status from repeated fetches."""
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )
    with Scratch(spark) as scratch:
        periods = build_value_history(
            extract_status_events(responses).distinct(),
            "order_key",
            *FETCH_ORDER,
            "order_status",
            scratch,
        )
        return Scratch(spark).keep(periods.withColumnRenamed("length", "fetches"))


def extract_status_events(responses: DataFrame) -> DataFrame:
    """Return one event per response with a non-null status, including duplicates. Supports streaming DataFrames."""
    bodies = responses.filter(matches_entities(STATUS)).select(
        col("parent_key").alias("order_key"), *FETCH_ORDER, "body"
    )
    events = decode_bodies(
        bodies, {"body": STATUS.shape}, order_status=STATUS.typed()["order_status"]
    )
    return events.filter(col("order_status").isNotNull())


def build_value_history(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    value_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Collapse each key's consecutive equal non-null values into runs, ordered by ``time_col``, then ``tiebreak_col``.

    Each run has a sequence number ``seq``, ``valid_from``, ``valid_to`` (the next run's start) and ``length``.
    Buckets are equally sized range partitions, so they stay balanced however a key's rows are distributed in time.
    The returned DataFrame reads from ``scratch``.
    """
    bucket_window = Window.partitionBy(key, "bucket").orderBy(time_col, tiebreak_col)
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucketed = df.repartitionByRange(key, time_col, tiebreak_col).withColumn(
        "bucket", spark_partition_id()
    )
    numbered = bucketed.select(
        "*",
        row_number().over(bucket_window).alias("position"),
        lag(value_col).over(bucket_window).alias("previous"),
        count("*").over(full_bucket_window).alias("bucket_length"),
    )
    next_start = coalesce(
        lead("position").over(bucket_window), col("bucket_length") + 1
    )
    segments = scratch.keep(
        numbered.filter(~col("previous").eqNullSafe(col(value_col))).select(
            key,
            value_col,
            "bucket",
            row_number().over(bucket_window).alias("piece"),
            col(time_col).alias("valid_from"),
            lead(time_col).over(bucket_window).alias("valid_to"),
            (next_start - col("position")).alias("length"),
        )
    )

    # Only the first and last segments of a bucket can belong to a run that crosses a bucket boundary.
    key_window = Window.partitionBy(key).orderBy("bucket", "piece")
    segment_num = col("piece")
    is_boundary = (segment_num == 1) | col("valid_to").isNull()
    new_runs = (
        when(segment_num > 1, segment_num - 1)
        .when(col(value_col) == lag(value_col).over(key_window), 0)
        .otherwise(1)
    )
    boundary_segments = (
        segments.filter(is_boundary)
        .withColumns(
            {
                "valid_to": coalesce("valid_to", lead("valid_from").over(key_window)),
                "begun": new_runs,
            }
        )
        .withColumn("seq", F.sum("begun").over(key_window).cast("int"))
    )
    merged_runs = boundary_segments.groupBy(key, "seq", value_col).agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "bucket").alias("valid_to"),
        F.sum("length").alias("length"),
    )

    offsets = (
        boundary_segments.filter(segment_num == 1)
        .select(key, "bucket", "seq")
        .toDF("first_key", "first_bucket", "first_seq")
    )
    same_bucket = col(key).eqNullSafe(col("first_key")) & (
        col("bucket") == col("first_bucket")
    )
    interior_runs = (
        segments.filter(~is_boundary)
        .join(offsets, same_bucket, "left")
        .withColumn("seq", col("first_seq") + segment_num - 1)
    )
    return merged_runs.unionByName(interior_runs.select(merged_runs.columns))
