"""A near-real-time feed of new orders from the API, for dashboards that need fresh data between loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.times import SHOP_TIMEZONE, business_day
from orderlake.functions.values import MONEY_TYPE
from orderlake.operators.columns import conform_to_schema, to_ddl
from orderlake.streaming.runner import start

# Excludes PII: names, email addresses and phone numbers.
FEED_SCHEMA = {
    "order_key": "string",
    "order_guid": "string",
    "created_utc": "timestamp_ntz",
    "created_at": "timestamp_ntz",
    "order_total": MONEY_TYPE,
    "business_date": "date",
}


def start_order_feed(
    orders: DataFrame,
    path: str,
    every: str | None = None,
    timezone: str = SHOP_TIMEZONE,
) -> StreamingQuery:
    """Append orders from ``read_live_order_stream`` to the feed, skipping those without an order number.

    Spark's file sink writes each window exactly once.
    """
    feed_orders = orders.dropna(subset="order_number").withColumn(
        "business_date", business_day("created_utc", timezone)
    )
    writer = (
        conform_to_schema(feed_orders, FEED_SCHEMA)
        .writeStream.format("parquet")
        .partitionBy("business_date")
    )
    return start(writer.option("path", f"{path}/orders"), f"{path}/checkpoint", every)


def read_order_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(to_ddl(FEED_SCHEMA)).parquet(f"{path}/orders")
