"""Compaction and data quality audits across all landed responses."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    is_variant_null,
    lit,
    map_filter,
    map_keys,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)

from orderlake.operators.groups import get_latest_records
from orderlake.session import setting
from orderlake.sinks.scratch import Scratch
from orderlake.sinks.table import Table
from orderlake.sources.bodies import ANY_PAYLOAD, decode_bodies, outcome, payload
from orderlake.sources.responses import FETCH_ORDER, of_current
from orderlake.sources.tables import RESPONSES_DDL

OUTCOMES = ("ok", "empty", "error", "corrupt")

COMPACTED_SCHEMA = {
    "source": "string",
    "entity": "string",
    "parent_key": "string",
    "response_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "body": "string",
    "fetches": "bigint",
}

_REQUEST_KEY = ["parent_key", "entity", "source"]

# Classified responses are over 10x larger in memory than on disk, so Spark's default partition size is too large.
VERDICTS_PER_TASK = 200_000
_TASK_BYTES = "8m"


def current_responses(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the latest response per entity and parent key to a table, and return its contents."""
    source_dfs = [
        spark.read.schema(RESPONSES_DDL)
        .parquet(f"{folder}/{name}.parquet")
        .withColumn("source", lit(name))
        for name in ("order_responses", "link_responses")
    ]
    responses_df = reduce(DataFrame.unionByName, source_dfs)

    latest_df = get_latest_records(
        responses_df, _REQUEST_KEY, FETCH_ORDER, ["response_id", "fetched_at", "body"]
    )
    # Count separately: a distinct count in the same aggregation would shuffle every superseded body.
    fetch_counts_df = responses_df.groupBy(_REQUEST_KEY).agg(
        count_distinct("response_id").alias("fetches")
    )

    table = Table(
        spark, target or Scratch(spark).path("current_responses"), COMPACTED_SCHEMA
    )
    table.overwrite(latest_df.join(fetch_counts_df, _REQUEST_KEY))
    return table.read()


def response_outcomes(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Count all entity responses by outcome, and quarantine the corrupt ones.

    Responses are classified, deduplicated and written to the new directory ``target``. Only corrupt
    responses keep their body, so ``<target>/outcome=corrupt`` is the quarantine.
    """
    source_dfs = [
        spark.read.schema(RESPONSES_DDL)
        .parquet(f"{folder}/{name}.parquet")
        .withColumn("source", lit(name))
        for name in ("order_responses", "link_responses", "catalog_responses")
    ]
    responses_df = (
        reduce(DataFrame.unionByName, source_dfs)
        .drop("fetch_month")
        .withColumn("json", col("body"))
    )

    payload_col = payload("json")
    outcome_col = col("outcome")
    num_records = when(payload_col.isNull(), 0).otherwise(
        coalesce(array_size(payload_col["results"]), lit(1))
    )
    outcomes_df = decode_bodies(
        responses_df,
        {"json": ANY_PAYLOAD},
        outcome=outcome("json"),
        records=num_records,
    )
    outcomes_df = outcomes_df.withColumn(
        "body", when(outcome_col == "corrupt", col("body"))
    )
    tasks = max(
        spark.sparkContext.defaultParallelism,
        responses_df.count() // VERDICTS_PER_TASK + 1,
    )
    target = target or Scratch(spark).path("verdicts")
    # Duplicates are rare, so deduplicating before the shuffle would only make each task buffer its entire input.
    outcomes_df.repartition(
        tasks, "response_id", *_REQUEST_KEY
    ).distinct().write.partitionBy("outcome").parquet(target)

    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", _TASK_BYTES),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", _TASK_BYTES),
        setting(
            spark,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            str(tasks),
        ),
    ):
        return Scratch(spark).keep(
            _count_outcomes(spark.read.schema(outcomes_df.schema).parquet(target))
        )


def _count_outcomes(outcomes_df: DataFrame) -> DataFrame:
    outcome_col = col("outcome")
    outcome_counts = [
        struct(
            lit(name).alias("outcome"), count_if(outcome_col == name).alias("responses")
        )
        for name in OUTCOMES
    ]
    requests_df = outcomes_df.groupBy(_REQUEST_KEY).agg(
        of_current("outcome").alias("current_outcome"),
        F.sum("records").alias("records"),
        array(*outcome_counts).alias("tallies"),
    )
    return (
        requests_df.select(
            "source", "entity", "current_outcome", "records", inline("tallies")
        )
        .filter(col("responses") > 0)
        .groupBy("source", "entity", "outcome")
        .agg(
            F.sum("responses").alias("responses"),
            count_if(outcome_col == col("current_outcome")).alias("current_responses"),
            F.sum(when(outcome_col == "ok", col("records")).otherwise(0)).alias(
                "records"
            ),
        )
    )


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report each entity's fields and when they were first and last seen, to detect API schema drift.

    For each entity and top-level field, count the records where it is present, null or absent.
    """
    responses_df = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )

    def extract_layout(record: Column) -> Column:
        null_entries = map_filter(
            record, lambda _, value: value.isNull() | is_variant_null(value)
        )
        return struct(
            map_keys(record).alias("fields"),
            map_keys(null_entries).alias("null_fields"),
        )

    elements = try_variant_get(payload()["results"], "$", "array<map<string, variant>>")
    records = when(payload().isNotNull(), coalesce(elements, array(payload())))
    # Reduce bodies to their field names before deduplicating responses, so no body is shuffled.
    layouts_df = decode_bodies(
        responses_df.select("response_id", "entity", "fetched_at", "body"),
        {"body": "map<string, variant>"},
        layouts=transform(records, extract_layout),
    )
    # There are few distinct field layouts, so pre-aggregate by layout before exploding the fields.
    layout_counts_df = (
        layouts_df.filter(size("layouts") > 0)
        .distinct()
        .select("entity", "fetched_at", inline("layouts"))
        .groupBy("entity", "fields", "null_fields")
        .agg(
            count("*").alias("records"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )

    # Add a null sentinel field to every layout to get the entity's total record count.
    fields_with_sentinel = array_union(
        coalesce("fields", array()), array(lit(None).cast("string"))
    )
    has_null_value = array_contains("null_fields", col("field"))
    return (
        layout_counts_df.withColumn("field", explode(fields_with_sentinel))
        .groupBy("entity", "field")
        .agg(
            F.sum("records").alias("records"),
            F.sum(when(has_null_value, col("records")).otherwise(0)).alias(
                "null_records"
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "absent_records",
            F.max("records").over(Window.partitionBy("entity")) - col("records"),
        )
        .filter(col("field").isNotNull())
        .select(
            "entity",
            "field",
            "records",
            "null_records",
            "absent_records",
            "first_seen",
            "last_seen",
        )
    )
