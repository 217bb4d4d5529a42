"""Schemas of the warehouse's tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions.values import MONEY_TYPE
from orderlake.sinks.table import Table
from orderlake.sources.tables import SourceTable

LINE_SCHEMA = {
    "order_guid": "string",
    "row_id": "string",
    "created_at": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
    "order_number": "string",
    "order_status": "string",
    "tax_id_hash": "string",
    "mobile_hash": "string",
    "email_hash": "string",
    "sku": "string",
    "installments": "bigint",
    "installment_amount": MONEY_TYPE,
    "line_total": MONEY_TYPE,
    "card_brand": "string",
    "order_total": MONEY_TYPE,
    "order_discount": MONEY_TYPE,
    "payment_at": "timestamp_ntz",
    "issuer_code": "string",
    "authorization_code": "string",
    "issuer_status": "string",
    "request_token": "string",
    "payment_provider": "string",
    "payment_status": "string",
    "payment_amount": MONEY_TYPE,
    "payment_entry_at": "timestamp_ntz",
    "payment_status_detail": "string",
    "gift_mask": "string",
    "internal_coupon": "string",
    "cart_coupon": "string",
    "erp_codes": "string",
    "tracking_ids": "string",
    "invoice_series": "string",
    "consignment_created_at": "timestamp_ntz",
    "consignment_codes": "string",
    "delivery_days": "bigint",
    "erp_messages": "string",
    "quantity": "bigint",
    "base_price": MONEY_TYPE,
    "shop_code": "string",
    "vendor_login": "string",
    "invoice_numbers": "string",
    "commercial_name": "string",
    "sales_application": "string",
    "asb_id": "string",
    "delivery_status": "string",
    "order_type": "string",
    "region_code": "string",
    "consignment_status": "string",
    "business_date": "date",
}

LINE_DATA_SCHEMA = {
    name: sql_type for name, sql_type in LINE_SCHEMA.items() if name != "business_date"
}
"""The 48 data columns, excluding the ``business_date`` partition column."""

RUN_SCHEMA = {
    "start_time": "timestamp_ntz",
    "report": "string",
    "records": "bigint",
    "failed": "boolean",
    "error_message": "string",
    "execution_time": "double",
}

FAILED_BATCH_SCHEMA = {
    "batch_start": "date",
    "batch_end": "date",
    "orders": "bigint",
    "corrupt_orders": "bigint",
    "failed_dates": "string",
    "checked_at": "timestamp_ntz",
}


@dataclass(frozen=True)
class WarehouseTable(SourceTable):
    """A table maintained by the load jobs in ``<folder>/<name>``. Reads fall back to a plain Parquet extract."""

    day_column: str | None = None

    def open(
        self, spark: SparkSession, folder: str, version: int | None = None
    ) -> Table:
        return Table(
            spark, f"{folder}/{self.name}", self.schema, self.day_column, version
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        table = self.open(spark, folder)
        return table.read() if table.version else super().read(spark, folder)


LOADED_LINES = WarehouseTable("loaded_lines", LINE_SCHEMA, "business_date")
LOAD_RUNS = WarehouseTable("load_runs", RUN_SCHEMA)
