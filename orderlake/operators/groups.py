"""Deduplication to one row per key.

These use aggregations rather than window functions: partial aggregation emits one row per key from
each task, so a heavily skewed key costs no more than any other.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, struct

# Maximum number of hot keys to prune. Any other key holds at most about 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000


def get_latest_records(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    /,
    **aggregations: Column,
) -> DataFrame:
    """Return ``columns`` from the latest row per key, sorted by ``order``, plus any ``aggregations``."""
    return _select_record_per_key(F.max, rows, keys, order, columns, aggregations)


def get_earliest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the earliest row per key, sorted by ``order``."""
    return _select_record_per_key(F.min, rows, keys, order, columns, {})


def prune_hot_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], fraction: float = 0.001
) -> DataFrame:
    """Drop most rows of hot keys to reduce shuffle skew, always keeping the latest record per key.

    Rows that sort before a sampled row of the same key are dropped, leaving about ``1 / fraction`` distinct rows per key.
    """
    key, sort_key = struct(*keys), struct(*order)
    sampled = (
        rows.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.max(sort_key).alias("_seen"), count("*").alias("_rows"))
    )
    hot_keys = (
        sampled.filter(col("_rows") > 1).orderBy(desc("_rows"), key).limit(MAX_HOT_KEYS)
    )
    hot_keys = hot_keys.withColumnsRenamed({name: f"_crowded_{name}" for name in keys})
    key_conditions = [col(name) == col(f"_crowded_{name}") for name in keys]
    return rows.join(
        broadcast(hot_keys), [*key_conditions, sort_key < col("_seen")], "left_anti"
    )


def _select_record_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    aggregations: Mapping[str, Column],
) -> DataFrame:
    # A single struct is faster than the two that max_by needs, and it breaks ties deterministically.
    row = agg_func(struct(*dict.fromkeys([*order, *columns])))
    aggregated = rows.groupBy(*keys).agg(
        row.alias("_row"), *(expr.alias(name) for name, expr in aggregations.items())
    )
    return aggregated.select(
        *keys, *(f"_row.{name}" for name in columns), *aggregations
    )
