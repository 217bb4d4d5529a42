"""Streaming tables derived from the entity responses.

Per-order state is held in streaming aggregations backed by RocksDB, and changed rows are upserted. Error rates
are recomputed from a table of processed responses. There is no watermark, so responses may arrive arbitrarily late.

Given a trigger interval ``every`` (e.g. ``"1 minute"``), a stream keeps running. Otherwise it processes the
available data and stops, which is how the ``stream_*`` functions process a data folder into scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    greatest,
    hour,
    lit,
    make_dt_interval,
    size,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.groups import get_latest_records
from orderlake.orders.dossier import REQUIRED_ENTITIES
from orderlake.orders.headers import extract_order_occurrences
from orderlake.orders.history import extract_status_events
from orderlake.sinks.journals import KeyedTable
from orderlake.sinks.scratch import Scratch
from orderlake.sinks.table import Table, collect_distinct_days
from orderlake.sources.bodies import ANY_PAYLOAD, decode_bodies, mark_corrupt, outcome
from orderlake.sources.responses import FETCH_ORDER, matches_entities
from orderlake.sources.tables import ORDER_PAGES, ORDER_RESPONSES
from orderlake.streaming.runner import start, start_aggregation

_TIMESTAMP_TYPE = "timestamp_ntz"


def stream_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest known status of each order."""
    path = Scratch(spark).path("order_status")
    start_order_status(ORDER_RESPONSES.stream(spark, folder), path).awaitTermination()
    return order_status_table(spark, path).read()


def order_status_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = {
        "order_key": "string",
        "order_status": "string",
        "fetched_at": _TIMESTAMP_TYPE,
        "response_id": "bigint",
    }
    return KeyedTable(
        spark, path, schema, ["order_key"], bucket=col("fetched_at").cast("date")
    )


def start_order_status(
    responses: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest known status of each order. Late-arriving older responses do not overwrite it."""
    statuses = get_latest_records(
        extract_status_events(responses),
        ["order_key"],
        FETCH_ORDER,
        ["order_status", *FETCH_ORDER],
    )
    return start_aggregation(
        statuses, order_status_table(responses.sparkSession, path), every
    )


def stream_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts of error and corrupt API responses per entity and 15-minute window."""
    path = Scratch(spark).path("error_rates")
    start_error_rates(ORDER_RESPONSES.stream(spark, folder), path).awaitTermination()
    return error_rates_table(spark, path).read()


def error_rates_table(spark: SparkSession, path: str) -> KeyedTable:
    count_columns = dict.fromkeys(["responses", "errors", "corrupt"], "bigint")
    schema = {
        "entity": "string",
        "window_start": _TIMESTAMP_TYPE,
        **count_columns,
        "corrupt_rate": "double",
    }
    month = trunc(col("window_start").cast("date"), "month")
    return KeyedTable(spark, path, schema, ["entity", "window_start"], bucket=month)


def start_error_rates(
    responses: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Count deduplicated error and corrupt responses per entity and 15-minute window.

    Processed ids are stored in a table partitioned by fetch day, and each micro-batch recomputes only the affected days.
    """
    schema = {
        "response_id": "bigint",
        "entity": "string",
        "window_start": _TIMESTAMP_TYPE,
        "outcome": "string",
        "day": "date",
    }
    day = col("fetched_at").cast("date")
    minute = F.minute("fetched_at")
    window_start = day.cast(_TIMESTAMP_TYPE) + make_dt_interval(
        hours=hour("fetched_at"), mins=minute - minute % 15
    )

    def update_error_rates(batch_df: DataFrame, batch_id: int) -> None:
        seen_table = Table(
            batch_df.sparkSession, f"{path}/seen_responses", schema, "day"
        )
        with Scratch(batch_df.sparkSession) as scratch:
            incoming = scratch.keep(
                decode_bodies(batch_df, {"body": ANY_PAYLOAD}, outcome=outcome())
                .select(
                    "response_id",
                    "entity",
                    window_start.alias("window_start"),
                    "outcome",
                    day.alias("day"),
                )
                .distinct()
            )
            affected_days = collect_distinct_days(incoming, "day")
            seen_table.append(
                incoming.join(
                    seen_table.read(affected_days), "response_id", "left_anti"
                ),
                based_on=affected_days,
            )
        error_rates = (
            seen_table.read(affected_days)
            .groupBy("entity", "window_start")
            .agg(
                count("*").alias("responses"),
                count_if(col("outcome") == "error").alias("errors"),
                count_if(col("outcome") == "corrupt").alias("corrupt"),
            )
            .withColumn("corrupt_rate", col("corrupt") / col("responses"))
        )
        error_rates_table(batch_df.sparkSession, path).upsert(error_rates)

    return start(
        responses.writeStream.foreachBatch(update_error_rates),
        f"{path}/checkpoint",
        every,
    )


def stream_order_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest time at which each listed order had all the data required for loading."""
    path = Scratch(spark).path("readiness")
    pages = ORDER_PAGES.stream(spark, folder)
    responses = ORDER_RESPONSES.stream(spark, folder)
    start_readiness(pages, responses, path).awaitTermination()
    return readiness_table(spark, path).read()


def readiness_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = {
        "order_key": "string",
        "listed_at": _TIMESTAMP_TYPE,
        "answered": "int",
        "ready_at": _TIMESTAMP_TYPE,
    }
    return KeyedTable(
        spark, path, schema, ["order_key"], bucket=col("listed_at").cast("date")
    )


def start_readiness(
    pages: DataFrame, responses: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Track when each listed order first had a valid response for every required entity.

    Uses a union and an aggregation instead of a stream-stream join, so either side may arrive first
    and unmatched rows do not need to be buffered.
    """
    valid_responses = mark_corrupt(
        responses.filter(matches_entities(*REQUIRED_ENTITIES))
    ).filter(~col("corrupt"))
    listing_events = extract_order_occurrences(pages, ()).select(
        "order_key", lit("listed_at").alias("entity"), "fetched_at"
    )
    events = valid_responses.select(
        col("parent_key").alias("order_key"), "entity", "fetched_at"
    ).unionByName(listing_events)

    required_names = [entity.name for entity in REQUIRED_ENTITIES]
    event_names = ["listed_at", *required_names]
    first_fetch_times = [
        F.min(when(col("entity") == name, col("fetched_at"))).alias(name)
        for name in event_names
    ]
    readiness = (
        events.groupBy("order_key")
        .agg(*first_fetch_times)
        .filter(col("listed_at").isNotNull())
        .withColumn("answered", size(array_compact(array(*required_names))))
        .withColumn(
            "ready_at",
            when(col("answered") == len(required_names), greatest(*event_names)),
        )
    )
    return start_aggregation(
        readiness, readiness_table(pages.sparkSession, path), every
    )
