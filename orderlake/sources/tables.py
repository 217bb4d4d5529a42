"""Source tables in a landing folder, each stored as ``<name>.parquet``. Schemas are never inferred.

Rows are partitioned as ``entity=<name>/fetch_month=<day>/``, so that jobs read only the entities they
need and old months can be archived. Single files and unpartitioned folders can also be read.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from orderlake.operators.columns import Schema, conform_to_schema, to_ddl
from orderlake.sinks.files import SharedPath


@dataclass(frozen=True)
class SourceTable:
    name: str
    schema: Schema

    def path(self, folder: str) -> str:
        return f"{folder}/{self.name}.parquet"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return self._declared(
            spark.read.schema(self.stored_ddl).parquet(self.path(folder))
        )

    def stream(
        self, spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1000
    ) -> DataFrame:
        """Read the table as a file stream, by default limiting the number of files per micro-batch."""
        path = self.path(folder)
        if SharedPath(spark, path).is_file():
            # File streams require a directory or a glob, so match a single file with a glob.
            path = f"{folder}/{{{self.name}.parquet}}"
        # By default Spark ignores new files modified over a week ago, such as those restored from a backup.
        reader = spark.readStream.schema(self.stored_ddl).option("maxFileAge", "36500d")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return self._declared(reader.parquet(path))

    def append(self, df: DataFrame, folder: str) -> None:
        """Append rows. An unpartitioned table stays unpartitioned, because Spark cannot read a mixed layout."""
        path = self.path(folder)
        df = conform_to_schema(df, self.schema)
        partition_columns = (
            []
            if SharedPath(df.sparkSession, path).holds("*.parquet")
            else list(self._partitions)
        )
        if "fetch_month" in partition_columns:
            df = df.withColumn(
                "fetch_month", trunc(col("fetched_at").cast("date"), "month")
            )
        df.write.parquet(path, "append", partition_columns)

    @property
    def _partitions(self) -> Schema:
        entity_partition = {"entity": "string"} if "entity" in self.schema else {}
        return entity_partition | (
            {"fetch_month": "date"} if "fetched_at" in self.schema else {}
        )

    @property
    def stored_ddl(self) -> str:
        """The table's read schema as a DDL string, with partition columns last."""
        data_schema = {
            name: sql_type
            for name, sql_type in self.schema.items()
            if name not in self._partitions
        }
        return to_ddl(data_schema | self._partitions)

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema) if self._partitions else df


RESPONSE_SCHEMA = {
    "response_id": "bigint",
    "entity": "string",
    "parent_key": "string",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}

ORDER_RESPONSES = SourceTable("order_responses", RESPONSE_SCHEMA)
LINK_RESPONSES = SourceTable("link_responses", RESPONSE_SCHEMA)
CATALOG_RESPONSES = SourceTable("catalog_responses", RESPONSE_SCHEMA)
LOOKUP_RESPONSES = SourceTable("lookup_responses", RESPONSE_SCHEMA)

ORDER_PAGES = SourceTable(
    "order_pages",
    {
        "response_id": "bigint",
        "listing_id": "bigint",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "page": "int",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
)

PRODUCT_RECORDS = SourceTable(
    "product_records",
    {
        "record_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "integration_key": "string",
        "product_code": "string",
        "product_name": "string",
        "commercial_name": "string",
        "average_rating": "double",
    },
)

STOCK_LEVELS = SourceTable(
    "stock_levels",
    {
        "record_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "integration_key": "string",
        "product_code": "string",
        "available": "bigint",
        "over_selling": "bigint",
        "reserved": "bigint",
        "creation_time": "string",
        "delivery_time": "string",
    },
)

PROMOTION_RULES = SourceTable(
    "promotion_rules",
    {
        "record_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "rule_code": "string",
        "conditions": "string",
        "actions": "string",
    },
)

RESPONSES_DDL = ORDER_RESPONSES.stored_ddl
PAGES_DDL = ORDER_PAGES.stored_ddl
PRODUCTS_DDL = PRODUCT_RECORDS.stored_ddl
STOCK_DDL = STOCK_LEVELS.stored_ddl
PROMOTIONS_DDL = PROMOTION_RULES.stored_ddl

RECORD_ORDER = ("fetched_at", "record_id")
"""Sort order for a collection's records. The last record for each key is the current one."""
