"""Reports on order progress from payment to delivery, and on the failures that block it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    substring_index,
    when,
)

from orderlake.orders.dossier import deciding_code
from orderlake.orders.fact import consignment_status, latest_payment_entries
from orderlake.orders.headers import get_latest_headers
from orderlake.sources.entities import CONSIGNMENTS, PAYMENT_TRANSACTIONS
from orderlake.sources.responses import current_records, scan_children
from orderlake.sources.tables import PAGES_DDL, RESPONSES_DDL
from orderlake.warehouse.schema import LOADED_LINES
from orderlake.warehouse.stored import ACCEPTED, REJECTED, get_distinct_orders


def payment_approval_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute payment approval rates by provider, card brand and instalments, for orders with a known outcome."""
    lines = LOADED_LINES.read(spark, folder)
    group_cols = ["payment_provider", "card_brand", "installments"]
    status = col("payment_status")
    return (
        get_distinct_orders(lines, [*group_cols, "payment_status", "order_total"])
        .filter(status != "na")
        .groupBy(group_cols)
        .agg(
            count("*").alias("orders"),
            count_if(status == ACCEPTED).alias("accepted"),
            count_if(status == REJECTED).alias("rejected"),
            (count_if(status == ACCEPTED) / count("*")).alias("approval_rate"),
            coalesce(F.sum(when(status == REJECTED, col("order_total"))), lit(0)).alias(
                "rejected_value"
            ),
        )
    )


def payment_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders retried and recovered after a declined first payment, by that payment's provider and issuer code."""
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )
    fields = PAYMENT_TRANSACTIONS.only(
        "payment_at", "issuer_status", "issuer_code", "payment_provider"
    )
    attempts = scan_children(responses, "order_key", fields).filter(
        col("payment_at").isNotNull()
    )
    orders = attempts.groupBy("order_key").agg(
        F.min(
            struct(
                "payment_at", "pos", "issuer_status", "issuer_code", "payment_provider"
            )
        ).alias("opening"),
        count("*").alias("attempts"),
        F.min(when(col("issuer_status") == "APPROVED", col("payment_at"))).alias(
            "approved_at"
        ),
    )
    recovery_seconds = (
        (col("approved_at") - col("payment_at")).cast("decimal(20,6)").cast("double")
    )
    return (
        orders.select("opening.*", "attempts", "approved_at")
        .filter(col("issuer_status") == "DECLINED")
        .groupBy("payment_provider", "issuer_code")
        .agg(
            count("*").alias("declined_orders"),
            count_if(col("attempts") > 1).alias("retried_orders"),
            count("approved_at").alias("recovered_orders"),
            avg(recovery_seconds).alias("mean_recovery_seconds"),
        )
    )


def fulfilment_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count paid, consigned, invoiced and delivered orders per day, evaluating each stage independently."""
    pages = spark.read.schema(PAGES_DDL).parquet(f"{folder}/order_pages.parquet")
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )

    # An order is paid if any of the latest entries of its deciding transaction is accepted.
    accepted_entries = latest_payment_entries(spark, folder).filter(
        col("payment_status") == ACCEPTED
    )
    paid_orders = (
        current_records(
            responses,
            "order_key",
            PAYMENT_TRANSACTIONS.only("transaction_code", "payment_at"),
        )
        .select("order_key", deciding_code().alias("deciding_code"))
        # A null-safe join forces dedicated shuffles, so AQE can split partitions skewed by a placeholder code.
        .join(
            accepted_entries,
            col("deciding_code").eqNullSafe(col("transaction_code")),
            "left_semi",
        )
        .select("order_key", lit(True).alias("paid"))
    )
    consignments = consignment_status(spark, folder)
    shipping_status = consignments.groupBy("order_key").agg(
        bool_or(col("invoice_number").isNotNull()).alias("invoiced"),
        bool_and(col("status").eqNullSafe("DELIVERED")).alias("delivered"),
    )
    return (
        get_latest_headers(pages, ["business_date"])
        .join(paid_orders, "order_key", "left")
        .join(shipping_status, "order_key", "left")
        .groupBy("business_date")
        .agg(
            count("*").alias("orders"),
            count("paid").alias("paid"),
            count("invoiced").alias("consigned"),
            count_if("invoiced").alias("invoiced"),
            count_if("delivered").alias("delivered"),
        )
    )


def erp_error_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate consignments with no tracking id by ERP error, including the order value each error blocks."""
    pages = spark.read.schema(PAGES_DDL).parquet(f"{folder}/order_pages.parquet")
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )

    error_text = coalesce(substring_index("erp_message", ";", 1), lit("na"))
    blocked_orders = (
        scan_children(
            responses,
            "order_key",
            CONSIGNMENTS.only("tracking_id", "consignment_created_at", "erp_message"),
        )
        .filter(col("tracking_id").isNull())
        .groupBy("order_key", error_text.alias("error_text"))
        .agg(
            count("*").alias("consignments"),
            F.min("consignment_created_at").alias("oldest_created_at"),
        )
    )
    return (
        blocked_orders.join(get_latest_headers(pages, ["order_total"]), "order_key")
        .groupBy("error_text")
        .agg(
            F.sum("consignments").alias("consignments"),
            count("*").alias("orders"),
            coalesce(F.sum("order_total"), lit(0)).alias("order_value"),
            F.min("oldest_created_at").alias("oldest_created_at"),
        )
    )
