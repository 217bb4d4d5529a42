"""Paginated order listings: a count request (``page`` is null) followed by the pages of orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    explode,
    format_string,
    least,
    lit,
    posexplode,
    raise_error,
    sequence,
)

from orderlake.functions.values import cast_if_matches
from orderlake.operators.groups import get_latest_records
from orderlake.sources.bodies import ANY_PAYLOAD, decode_bodies, outcome, payload
from orderlake.sources.entities import LISTED_ORDER, Entity
from orderlake.sources.responses import FETCH_ORDER
from orderlake.sources.tables import PAGES_DDL

PAGE_SIZE = 1000


def scan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed orders from every listing page with page metadata, deduplicating pages that landed twice."""
    pages_df = spark.read.schema(PAGES_DDL).parquet(f"{folder}/order_pages.parquet")
    fields = ["order_number", "shop_code", "order_guid", "created_utc", "order_total"]
    orders_df = explode_page_elements(pages_df, LISTED_ORDER.only(*fields))
    return orders_df.select(
        "response_id", "pos", "listing_id", "page", "fetched_at", *fields
    ).distinct()


def page_manifest(
    spark: SparkSession, folder: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Reconcile each listing's expected and fetched pages to find missing, failed or incomplete ones."""
    pages_df = spark.read.schema(PAGES_DDL).parquet(f"{folder}/order_pages.parquet")
    counts = pages_df.filter(col("page").isNull()).withColumn(
        "announced", parse_reported_count()
    )
    expected_df = build_expected_pages(
        get_latest_records(counts, ["listing_id"], FETCH_ORDER, ["announced"]),
        page_size,
    )
    actual_size = coalesce("listed", lit(0)).cast("bigint")
    return expected_df.join(
        summarize_pages(pages_df), ["listing_id", "page"], "left"
    ).select(
        "listing_id",
        "page",
        "page_offset",
        col("expected_size").alias("expected_orders"),
        coalesce("outcome", lit("absent")).alias("outcome"),
        actual_size.alias("listed_orders"),
        (actual_size == col("expected_size")).alias("complete"),
    )


def parse_reported_count() -> Column:
    """Parse the body of a count response as a bigint. Return null unless it contains only digits."""
    return cast_if_matches(col("body"), "[0-9]+", "bigint")


def explode_page_elements(
    pages_df: DataFrame, entity: Entity = LISTED_ORDER
) -> DataFrame:
    """Explode every parseable page into one typed row per element, without deduplicating pages.

    This needs no shuffle, so it also works on streaming DataFrames.
    """
    metadata_columns = ["response_id", "listing_id", "page", "fetched_at"]
    bodies_df = pages_df.filter(col("page").isNotNull()).select(
        *metadata_columns, "body"
    )
    decoded_df = decode_bodies(
        bodies_df, {"body": entity.shape}, elements=payload()["results"]
    )
    elements_df = decoded_df.select("*", posexplode("elements").alias("pos", "sent"))
    return elements_df.select(*metadata_columns, "pos", *entity.typed_fields("sent"))


def build_expected_pages(counts_df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Expand each ``announced`` count into one row per ``page``, with its ``page_offset`` and ``expected_size``.

    The query fails if the number of pages overflows an int.
    """
    reported_count = col("announced")
    first = col("first")
    last = col("last")
    overflow_error = raise_error(
        format_string("a listing announces %d records", reported_count)
    )
    return (
        counts_df.filter(reported_count > 0)
        .withColumn(
            "last",
            coalesce(ceil(reported_count / page_size).try_cast("int"), overflow_error),
        )
        # Generate page numbers in chunks, so a huge reported count cannot create an oversized array.
        .withColumn("first", explode(sequence(lit(1), last, lit(50_000))))
        .withColumn(
            "page", explode(sequence(first, first + least(last - first, lit(49_999))))
        )
        .withColumn("page_offset", (col("page").cast("bigint") - 1) * page_size)
        .withColumn(
            "expected_size", least(lit(page_size), reported_count - col("page_offset"))
        )
        .drop("first", "last")
    )


def summarize_pages(pages_df: DataFrame) -> DataFrame:
    """Return the ``response_id``, ``outcome`` and element count (``listed``) of each page's latest response."""
    summary_df = decode_bodies(
        pages_df.select("listing_id", "page", *FETCH_ORDER, "body").filter(
            col("page").isNotNull()
        ),
        {"body": ANY_PAYLOAD},
        outcome=outcome(),
        listed=coalesce(array_size(payload()["results"]), lit(0)),
    )
    return get_latest_records(
        summary_df,
        ["listing_id", "page"],
        FETCH_ORDER,
        ["response_id", "outcome", "listed"],
    )
