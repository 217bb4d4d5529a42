"""Ingest responses landed as JSON Lines files under ``entity=<name>/fetch_date=<day>/``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, length, lit, when

from orderlake.sinks.files import SharedPath
from orderlake.sinks.scratch import Scratch
from orderlake.sources.bodies import decode_json
from orderlake.sources.tables import SourceTable

FOLDER_COLUMNS = ("entity", "fetch_date")
FILE_SCHEMA = "value string, entity string, fetch_date string"
LINE_SCHEMA = "struct<response_id: bigint, parent_key: string, fetched_at: timestamp_ntz, body: string>"

QUARANTINE = SourceTable(
    "damaged_lines",
    {
        "entity": "string",
        "fetch_date": "date",
        "problem": "string",
        "line": "string",
        "copies": "bigint",
    },
)


def read_lines(spark: SparkSession, input_path: str) -> DataFrame:
    """Read one row per line. Invalid lines have a reason in ``problem`` and keep their raw text in ``line``.

    A line is ``damaged`` if it is not a JSON object, and ``incomplete`` if it lacks an ID, parent key or timestamp.
    The files are read as text because Spark's JSON source skips blank lines and explodes top-level arrays.
    """
    raw_df = spark.read.schema(FILE_SCHEMA).text(input_path)
    if not SharedPath(spark, input_path).holds("[!_.]*"):
        # With no input files, Spark would treat the partition columns as data columns.
        raw_df = raw_df.limit(0)
    lines_df = raw_df.withColumns(
        {"fetch_date": col("fetch_date").cast("date"), "line": col("value")}
    )
    response = col("response")
    is_incomplete = (
        response["response_id"].isNull()
        | response["parent_key"].isNull()
        | response["fetched_at"].isNull()
    )
    return (
        decode_json(lines_df, {"value": LINE_SCHEMA}, response=col("value.value"))
        .withColumn(
            "problem",
            when(response.isNull(), "damaged").when(is_incomplete, "incomplete"),
        )
        .withColumn("line", when(col("problem").isNotNull(), col("line")))
        .select(*FOLDER_COLUMNS, "response.*", "problem", "line")
    )


def ingest(
    spark: SparkSession, input_path: str, table: SourceTable, folder: str
) -> DataFrame:
    """Append deduplicated responses from ``input_path`` to ``table`` in ``folder``, and quarantine invalid lines.

    Return counts per entity and fetch date. Re-ingesting the same files is safe, because every reader
    deduplicates by response ID.
    """
    lines_df = read_lines(spark, input_path)
    problem = col("problem")
    with Scratch(spark) as scratch:
        # Materialize the input shared by all three outputs, so the files are read and parsed only once.
        deduplicated_df = scratch.keep(
            lines_df.groupBy(lines_df.columns).agg(count("*").alias("copies"))
        )
        table.append(deduplicated_df.filter(problem.isNull()), folder)
        QUARANTINE.append(
            deduplicated_df.filter(problem.isNotNull()).hint("rebalance", "entity"),
            folder,
        )
        counts_df = deduplicated_df.groupBy(*FOLDER_COLUMNS).agg(
            F.sum("copies").alias("lines"),
            F.sum(when(problem == "damaged", col("copies")).otherwise(0)).alias(
                "damaged_lines"
            ),
            count_if(problem.isNull()).alias("responses"),
            coalesce(F.sum(when(problem.isNull(), length("body"))), lit(0)).alias(
                "body_chars"
            ),
        )
        return Scratch(spark).keep(counts_df)
