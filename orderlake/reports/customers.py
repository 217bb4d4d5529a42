"""Reports on customers and households, identified only by the hashed identifiers on their orders.

All orders without a user share one hash, so every report must handle heavy key skew. Joins on a hash are
null-safe, which forces dedicated shuffles where adaptive query execution (AQE) can split skewed partitions.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    months_between,
    posexplode,
    struct,
    trunc,
    when,
)

from orderlake.functions.values import MONEY_TOTAL_TYPE
from orderlake.operators.components import connected_components
from orderlake.sinks.scratch import Scratch
from orderlake.warehouse.schema import LOADED_LINES
from orderlake.warehouse.stored import get_distinct_orders

IDENTIFIERS = ("tax_id_hash", "mobile_hash", "email_hash")
MAX_EMAILS = 20


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate customers, orders and revenue by cohort (month of first order) and months elapsed since."""
    lines = LOADED_LINES.read(spark, folder)
    # Pre-aggregate to one row per customer and month, so each window partition below has at most one row per month.
    customer_months = (
        get_distinct_orders(lines, ["tax_id_hash", "business_date", "order_total"])
        .dropna(subset=["tax_id_hash", "business_date"])
        .groupBy("tax_id_hash", trunc("business_date", "month").alias("month"))
        .agg(
            count("*").alias("orders"),
            coalesce(F.sum("order_total"), lit(0)).alias("revenue"),
        )
    )
    return (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("tax_id_hash"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            count("*").alias("customers"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        )
        .withColumn(
            "retention",
            col("customers")
            / F.max("customers").over(Window.partitionBy("cohort_month")),
        )
    )


def order_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order with its customer's trailing 24-hour order count and spend, for fraud checks."""
    lines = LOADED_LINES.read(spark, folder)
    orders = get_distinct_orders(lines, ["tax_id_hash", "created_at", "order_total"])
    valid_orders = orders.dropna(subset=["tax_id_hash", "created_at"])
    amounts = {"orders_24h": lit(1), "spend_24h": coalesce("order_total", lit(0))}
    return with_rolling_24h_totals(
        valid_orders, "tax_id_hash", "created_at", amounts
    ).select(
        "order_key",
        "tax_id_hash",
        "created_at",
        "orders_24h",
        col("spend_24h").cast(MONEY_TOTAL_TYPE),
    )


def with_rolling_24h_totals(
    df: DataFrame, key: str, time_col: str, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add rolling sums of ``amounts`` per ``key`` over the interval ``(time_col - 24 hours, time_col]``.

    Each amount is added at its timestamp, carried forward at the next midnight and subtracted 24 hours after
    its timestamp. A running sum partitioned by key and day then gives the totals in linear time. A sliding
    window frame would recompute the sum for every row and put all rows for a key in one task.
    """
    expires_at = col(time_col) + timedelta(hours=24)
    next_midnight = expires_at.cast("date").cast("timestamp_ntz")
    events = [
        struct(event_time.alias("moment"), lit(is_addition).alias("enters"))
        for event_time, is_addition in (
            (col(time_col), True),
            (next_midnight, True),
            (expires_at, False),
        )
    ]
    deltas = {
        name: when(col("enters"), amount).otherwise(-amount)
        for name, amount in amounts.items()
    }
    running_window = (
        Window.partitionBy("owner", col("moment").cast("date"))
        .orderBy("moment")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = (
        df.select("*", inline(array(*events)))
        .groupBy(col(key).alias("owner"), "moment")
        .agg(*(F.sum(delta).alias(name) for name, delta in deltas.items()))
        .withColumns({name: F.sum(name).over(running_window) for name in amounts})
    )
    join_condition = col(key).eqNullSafe(col("owner")) & col(time_col).eqNullSafe(
        col("moment")
    )
    return df.join(totals, join_condition, "left").drop("owner", "moment")


def customer_identity_groups(
    spark: SparkSession, folder: str, max_emails: int = MAX_EMAILS
) -> DataFrame:
    """Group orders into customers or households, linked transitively by tax id, mobile and email hashes.

    Each order gets its group's minimum order key and order count. A tax or mobile hash seen with more
    than ``max_emails`` addresses is treated as a placeholder and creates no edges. Orders with the same
    three hashes are deduplicated into one *profile*, and the profiles are the nodes of the graph.
    """
    lines = LOADED_LINES.read(spark, folder)
    with Scratch(spark) as scratch:
        orders = scratch.keep(get_distinct_orders(lines, IDENTIFIERS))
        profiles = scratch.keep(
            orders.dropna(how="all", subset=IDENTIFIERS)
            .groupBy(*IDENTIFIERS)
            .agg(F.min("order_key").alias("profile"), count("*").alias("orders"))
        )

        # Link each profile to the minimum profile sharing an identifier. This star topology avoids all-pairs edges.
        identifiers = posexplode(array(*IDENTIFIERS)).alias("kind", "identifier")
        exploded = profiles.select("profile", "email_hash", identifiers).filter(
            col("identifier").isNotNull()
        )
        hubs = (
            exploded.groupBy(
                col("kind").alias("hub_kind"), col("identifier").alias("hub_identifier")
            )
            .agg(
                F.min("profile").alias("hub"),
                count_distinct("email_hash").alias("emails"),
            )
            .filter(col("emails") <= max_emails)
        )
        same_id = (col("kind") == col("hub_kind")) & col("identifier").eqNullSafe(
            col("hub_identifier")
        )
        edges = scratch.keep(
            exploded.join(hubs, same_id).select(
                col("profile").alias("a"), col("hub").alias("b")
            )
        )
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", "profile"
        )

        # A profile with no edges has only placeholder identifiers, so even its own orders are not grouped.
        members = scratch.keep(
            profiles.join(edges, col("profile") == col("a"), "left_semi")
            .join(components, "profile", "left")
            .withColumn("component", coalesce("component", "profile"))
        )
        groups = members.groupBy(col("component").alias("group")).agg(
            F.min("profile").alias("group_key"), F.sum("orders").alias("group_orders")
        )
        profile_groups = members.join(
            groups, col("component").eqNullSafe(col("group")), "left"
        )
        same_profile = [
            orders[name].eqNullSafe(col(f"member.{name}")) for name in IDENTIFIERS
        ]
        result = orders.join(
            profile_groups.alias("member"), same_profile, "left"
        ).select(
            "order_key",
            coalesce("group_key", "order_key").alias("group_key"),
            coalesce("group_orders", lit(1)).alias("group_orders"),
        )
        return Scratch(spark).keep(result)
