"""Decode landed responses into typed records.

A parent is fetched many times. Its *current* response is the most recently fetched one (ties are broken
by the highest id), regardless of outcome. An entity is *missing* if it has no response or its current
response is an error or corrupt. There is no fallback to an older valid response.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from orderlake.sources.bodies import decode_bodies, is_damaged
from orderlake.sources.entities import Entity

FETCH_ORDER = ("fetched_at", "response_id")


@cache
def of_current(column: str, entity: Entity | None = None) -> Column:
    """Return an aggregate selecting ``column`` from a group's current response, optionally limited to ``entity``."""
    response = struct(*FETCH_ORDER, column)
    return F.max(when(col("entity") == entity.name, response) if entity else response)[
        column
    ]


def matches_entities(*entities: Entity) -> Column:
    return col("entity").isin([entity.name for entity in entities])


def decode_current(
    responses: DataFrame, entities: Sequence[Entity], list_corrupt: bool = False
) -> DataFrame:
    """Decode the current responses into one row per ``parent_key``, with a column named after each entity.

    Each column contains the typed record or list, or null if the entity is missing. If ``list_corrupt``
    is set, a ``corrupt`` column lists the entities whose current body is corrupt.

    This takes one scan and one shuffle regardless of the number of entities. Partial aggregation drops
    most superseded responses before the shuffle, and only current bodies are decoded.
    """
    current_bodies = (
        responses.filter(matches_entities(*entities))
        # Replace null bodies with empty strings (both are corrupt), so that null only means "no response".
        .withColumn("body", coalesce("body", lit("")))
        .groupBy("parent_key")
        .agg(*(of_current("body", entity).alias(entity.name) for entity in entities))
    )
    output_columns = {entity.name: entity.typed(entity.name) for entity in entities}
    if list_corrupt:
        corrupt_names = [
            when(is_damaged(entity.name), entity.name) for entity in entities
        ]
        output_columns["corrupt"] = array_compact(array(*corrupt_names))
    return decode_bodies(
        current_bodies,
        {entity.name: entity.shape for entity in entities},
        **output_columns,
    )


def current_records(responses: DataFrame, key: str, *entities: Entity) -> DataFrame:
    """Return the result of ``decode_current`` with ``parent_key`` renamed to ``key``."""
    return decode_current(responses, entities).withColumnRenamed("parent_key", key)


def scan_entities(responses: DataFrame, key: str, entity: Entity) -> DataFrame:
    """Return the fields of a single-record entity for each parent, excluding missing records."""
    valid_records = current_records(responses, key, entity).filter(
        col(entity.name).isNotNull()
    )
    return valid_records.select(key, f"{entity.name}.*")


def scan_children(responses: DataFrame, key: str, entity: Entity) -> DataFrame:
    """Explode each parent's current list into one row per element, with its position in ``pos``."""
    return current_records(responses, key, entity).select(key, inline(entity.name))


def flatten_entities(df: DataFrame, *entities: Entity) -> DataFrame:
    """Flatten single-record struct columns into their fields, using placeholders for missing entities."""
    columns = {}
    for entity in entities:
        columns |= entity.or_placeholders(entity.name)
    return df.withColumns(columns).drop(*(entity.name for entity in entities))
