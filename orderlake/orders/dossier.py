"""Enrich orders with their API responses, and find responses that are missing or corrupt.

Keys in an order's own responses lead to follow-up requests, called *links*. An enriched order is one row
with all the inputs for its rows in the order-line table: a column per order entity,
a map per linked entity, and a ``corrupt`` flag that is set if any of their current bodies is corrupt.

Many orders may share one link. Joins on the link key are null-safe, which gives them dedicated
shuffles in which adaptive query execution (AQE) can split a skewed partition.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    get,
    inline,
    inline_outer,
    lit,
    map_from_entries,
    struct,
    transform,
    when,
)

from orderlake.functions.values import filter_by_max
from orderlake.orders.headers import get_latest_headers, listed_orders
from orderlake.sinks.scratch import Scratch
from orderlake.sources import entities
from orderlake.sources.bodies import ANY_PAYLOAD, decode_bodies, mark_corrupt, payload
from orderlake.sources.entities import Entity
from orderlake.sources.responses import (
    current_records,
    decode_current,
    matches_entities,
    of_current,
)
from orderlake.sources.tables import PAGES_DDL, RESPONSES_DDL

# Inputs to the order-line table: an order's own entities and the entities they link to.
REQUIRED_ENTITIES = (
    *entities.CODE_ENTITIES,
    entities.USER.only("tax_id", "mobile"),
    entities.PAYMENT_INFO,
    entities.DELIVERY_ADDRESS.only("address_id", "address_key"),
    entities.ENTRIES,
    entities.PAYMENT_TRANSACTIONS,
    entities.CONSIGNMENTS,
    entities.COUPON_CODES,
)
LINKED_ENTITIES = (
    entities.LINE_PRODUCT.only("sku", "commercial_name"),
    entities.PAYMENT_ENTRIES,
    entities.CONSIGNMENT_STATUS,
    entities.REGION.only("region_code"),
)

# The entities that hold the link keys, projected to the fields needed to derive them.
LINK_PARENT_ENTITIES = (
    entities.ENTRIES.only("entry_key"),
    entities.PAYMENT_TRANSACTIONS.only("transaction_code", "payment_at"),
    entities.CONSIGNMENTS.only("consignment_code"),
    entities.DELIVERY_ADDRESS.only("address_id"),
)

LookupFn = Callable[[DataFrame], DataFrame]
"""Takes a DataFrame of ``parent_key``, optionally preceded by ``entity``, and returns at least all matching responses."""


def deciding_code() -> Column:
    """Return the code of the latest transaction (the first, if tied), which determines the payment outcome."""
    return get(filter_by_max(col("paymentTransactions"), "payment_at"), 0)[
        "transaction_code"
    ]


@cache
def link_requests(*linked: Entity) -> Column:
    """Build an array of the distinct (``entity``, ``parent_key``) pairs referenced by an order's own records."""
    keys = {
        "product": col("entries.entry_key"),
        "paymentEntries": array(deciding_code()),
        "consignmentStatus": col("consignments.consignment_code"),
        "region": array("deliveryAddress.address_id"),
    }

    def build_requests(name: str) -> Column:
        distinct_keys = array_distinct(array_compact(keys[name]))
        return transform(
            distinct_keys,
            lambda key: struct(lit(name).alias("entity"), key.alias("parent_key")),
        )

    return flatten(
        array_compact(array(*(build_requests(entity.name) for entity in linked)))
    )


def extract_order_links(responses: DataFrame) -> DataFrame:
    """Return each order's follow-up requests as ``order_key``, ``entity`` and ``parent_key``."""
    parent_records = current_records(responses, "order_key", *LINK_PARENT_ENTITIES)
    return parent_records.select("order_key", inline(link_requests(*LINKED_ENTITIES)))


def with_linked_records(
    records: DataFrame, links: DataFrame, linked: Sequence[Entity]
) -> DataFrame:
    """Add a key-to-record map per ``linked`` entity to each order, omitting missing records.

    ``corrupt_link`` flags whether any linked response is corrupt. An order's records are carried as an extra row
    alongside its requests, so both sides are read and joined once regardless of the number of entities.
    """
    entity_col = col("entity")
    names = [entity.name for entity in linked]
    order_struct = struct(*(name for name in records.columns if name != "order_key"))
    sentinel = struct(
        lit(None).cast("string").alias("entity"), col("order_key").alias("parent_key")
    )
    requests = (
        records.select(
            "order_key",
            order_struct.alias("own"),
            array_append(link_requests(*linked), sentinel).alias("wanted"),
        )
        .select("order_key", "own", inline_outer("wanted"))
        .withColumn("own", when(entity_col.isNull(), col("own")))
    )
    aggregated = _aggregate_linked_records(
        requests, links, linked, any_value("own", True).alias("own")
    )
    return aggregated.select("order_key", "own.*", *names, "corrupt_link")


def _aggregate_linked_records(
    requests: DataFrame,
    links: DataFrame,
    linked: Sequence[Entity],
    *aggregations: Column,
) -> DataFrame:
    """Return any ``aggregations``, ``corrupt_link`` and a map per linked entity for each ``order_key`` in ``requests``."""
    entity_col = col("entity")
    names = [entity.name for entity in linked]
    decoded_links = decode_current(links, linked, list_corrupt=True).withColumnRenamed(
        "parent_key", "answered_key"
    )
    pairs = {
        name: when(
            (entity_col == name) & col(name).isNotNull(), struct("parent_key", name)
        )
        for name in names
    }
    return (
        requests.join(
            decoded_links, col("parent_key").eqNullSafe(col("answered_key")), "left"
        )
        .groupBy("order_key")
        .agg(
            *aggregations,
            (count_if(array_contains("corrupt", entity_col)) > 0).alias("corrupt_link"),
            *(
                map_from_entries(collect_list(pair)).alias(name)
                for name, pair in pairs.items()
            ),
        )
    )


def enrich_orders(
    orders: DataFrame,
    find_responses: LookupFn,
    find_links: LookupFn,
    scratch: Scratch,
    own: Sequence[Entity] = REQUIRED_ENTITIES,
    linked: Sequence[Entity] = LINKED_ENTITIES,
) -> DataFrame:
    """Enrich materialized ``orders`` with their own and linked entity records.

    Unneeded responses are filtered out before any shuffle or decoding, so cost scales with the size of the load.
    """
    responses = find_responses(orders.select(col("order_key").alias("parent_key")))
    records = scratch.keep(decode_current(responses, own, list_corrupt=True))
    records = records.withColumnRenamed("parent_key", "order_key")
    # The records are materialized, so only their keys need to go through the join with the links.
    requests = scratch.keep(records.select("order_key", inline(link_requests(*linked))))
    linked_records = _aggregate_linked_records(
        requests, find_links(requests.drop("order_key")), linked
    )
    return (
        orders.join(records, "order_key", "left")
        .join(linked_records, "order_key", "left")
        .withColumn(
            "corrupt",
            (array_size("corrupt") > 0) | col("corrupt_link").eqNullSafe(True),
        )
        .drop("corrupt_link")
    )


def refetch_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests to retry because an entity of a listed order is missing or corrupt."""
    pages = spark.read.schema(PAGES_DDL).parquet(f"{folder}/order_pages.parquet")
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )
    return find_missing_entities(
        get_latest_headers(pages, ["business_date"]), responses
    )


def link_refetch_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the follow-up requests to retry because their response is missing or corrupt."""
    pages = spark.read.schema(PAGES_DDL).parquet(f"{folder}/order_pages.parquet")
    responses = spark.read.schema(RESPONSES_DDL).parquet(
        f"{folder}/order_responses.parquet"
    )
    links = spark.read.schema(RESPONSES_DDL).parquet(f"{folder}/link_responses.parquet")
    return find_missing_links(listed_orders(pages), responses, links)


def find_missing_entities(orders: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the required entities of ``orders`` that never landed or whose current body is corrupt."""
    names = lit([entity.name for entity in REQUIRED_ENTITIES])
    expected = orders.select(
        col("order_key").alias("parent_key"),
        explode(names).alias("entity"),
        "business_date",
    )
    required = responses.filter(matches_entities(*REQUIRED_ENTITIES))
    return _find_missing_responses(expected, required).withColumnRenamed(
        "parent_key", "order_key"
    )


def find_missing_links(
    orders: DataFrame, responses: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the missing or corrupt links of ``orders``, each with the number of orders that depend on it."""
    required_links = extract_order_links(responses).join(
        orders, "order_key", "left_semi"
    )
    return _find_missing_responses(
        required_links.groupBy("parent_key", "entity").agg(count("*").alias("orders")),
        links,
    )


def _find_missing_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    flagged = mark_corrupt(responses).distinct()
    fetch_stats = flagged.groupBy("parent_key", "entity").agg(
        count("*").alias("attempts"),
        F.max("fetched_at").alias("last_fetched_at"),
        of_current("corrupt").alias("corrupt"),
    )
    return (
        requests.join(fetch_stats, ["parent_key", "entity"], "left")
        .filter(col("corrupt").isNull() | col("corrupt"))
        .select(
            *requests.columns,
            when(col("corrupt"), "corrupt").otherwise("absent").alias("reason"),
            coalesce("attempts", lit(0)).alias("attempts"),
            "last_fetched_at",
        )
    )


def count_valid_responses(
    responses: DataFrame, required_links: DataFrame, links: DataFrame
) -> DataFrame:
    """Count each order's own requests and ``required_links`` that returned a payload, as ``answers``.

    ``responses`` and ``links`` hold one response per request, so bodies are validated without being shuffled.
    """

    def flag_usable(df: DataFrame) -> DataFrame:
        bodies = df.select("parent_key", "entity", "body")
        return decode_bodies(
            bodies, {"body": ANY_PAYLOAD}, usable=payload().isNotNull()
        )

    order_flags = flag_usable(
        responses.filter(matches_entities(*REQUIRED_ENTITIES))
    ).withColumnRenamed("parent_key", "order_key")
    link_flags = flag_usable(links).withColumnsRenamed(
        {"parent_key": "answered_key", "entity": "answered_entity"}
    )
    join_condition = col("parent_key").eqNullSafe(col("answered_key")) & (
        col("entity") == col("answered_entity")
    )
    order_link_flags = required_links.join(link_flags, join_condition, "left").select(
        order_flags.columns
    )
    return (
        order_flags.unionByName(order_link_flags)
        .groupBy("order_key")
        .agg(count_if("usable").alias("answers"))
    )
