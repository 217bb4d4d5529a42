"""Helpers for reading text columns and passing them to NumPy in bounded slices."""

import json
import pickle
from collections.abc import Callable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    from_json,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.llm.arrays import runs
from orderlake.operators.columns import Schema, to_ddl

# Small enough that the arrays derived from a slice fit in the CPU cache.
SLICE_BYTES = 1 << 17
MAX_SLICE_ROWS = 512


def sanitise_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes documents with null or duplicate ids and sorts by id, nulls last."""
    return struct(
        isnull(id_column).alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("text_hash"),
    )


def large_literal(value: list, sql_type: str) -> Column:
    """Build a large literal from a single JSON string that is parsed once during query planning."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), sql_type)


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def iter_slices[T: (pa.Array, pa.RecordBatch)](
    values: T, scale: int = 1
) -> Iterator[T]:
    """Yield consecutive slices of at most ``scale * MAX_SLICE_ROWS`` rows and ``scale * SLICE_BYTES`` bytes.

    A single-row slice may exceed the byte limit.
    """
    if len(values) > scale * MAX_SLICE_ROWS or (
        len(values) > 1 and values.nbytes > scale * SLICE_BYTES
    ):
        yield from iter_slices(values[: len(values) // 2], scale)
        yield from iter_slices(values[len(values) // 2 :], scale)
    elif len(values):
        yield values


def add_computed_columns(
    df: DataFrame,
    source: Column,
    computed_schema: Schema,
    compute: Callable[[pa.Array], Sequence],
    scale: int = 1,
) -> DataFrame:
    """Apply ``compute`` to each slice of ``source`` and add the results, replacing columns of the same name.

    Only ``source`` is sent to the Python workers.
    """
    result_type = StructType.fromDDL(to_ddl(computed_schema))
    fields = list(to_arrow_schema(result_type))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch, scale):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(compute(chunk), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # The UDF is deterministic, but marking it nondeterministic stops Spark re-evaluating it for each filter.
    compute_udf = arrow_udf(compute_batches, result_type).asNondeterministic()
    result_column = temp_column_name()
    computed_df = df.withColumn(result_column, compute_udf(source))
    return computed_df.withColumns(
        {name: col(result_column)[name] for name in computed_schema}
    ).drop(result_column)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch],
    key: str,
    cost_fn: Callable[[pa.RecordBatch], np.ndarray],
    budget: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by ``key`` so that no group is split across batches.

    ``cost_fn`` returns each row's cost. An output batch costs at most ``budget`` plus its last group's cost.
    """

    def split_by_budget(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        group_starts, _ = runs(rows[key].to_numpy())
        costs = cost_fn(rows)
        split_points = group_starts[
            runs((np.cumsum(costs) - costs)[group_starts] // budget)[0]
        ]
        return (
            rows[start:stop]
            for start, stop in zip(
                split_points, [*split_points[1:], len(rows)], strict=True
            )
        )

    pending_group = None
    for batch in filter(len, batches):
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        last_group_start = runs(rows[key].to_numpy())[0][-1]
        if last_group_start:
            yield from split_by_budget(rows[:last_group_start])
        pending_group = rows[last_group_start:]
    if pending_group is not None:
        yield pending_group


class _PickleByValue:
    """Serialises a value with cloudpickle to include the class definitions that a plain broadcast omits."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
