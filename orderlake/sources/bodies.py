"""Parse JSON response bodies and classify them by outcome.

A body's *outcome* is

* ``corrupt`` if it is null or not valid JSON as a whole (an HTML page, truncated text),
* ``error`` if it is valid JSON without an object ``d``,
* ``empty`` if ``d.results`` is an empty list, and
* ``ok`` otherwise.

Building a parsing expression takes hundreds of JVM calls, so each is cached and reused by later jobs
and micro-batches.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    from_json,
    inline,
    lit,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

ANY_PAYLOAD = "struct<results: array<struct<>>>"
"""A payload schema with no record fields, for when only the outcome and the result count are needed."""

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}


def is_corrupt(column: str = "body") -> Column:
    return ~col(f"{column}.is_valid").eqNullSafe(True)


@cache
def is_damaged(column: str = "body") -> Column:
    """Check whether the text is malformed JSON. Unlike ``is_corrupt``, this is false for null input."""
    return col(f"{column}.is_valid").eqNullSafe(False)


def payload(column: str = "body") -> Column:
    """Return the response's ``d`` object, or null for an error or a corrupt body."""
    return col(f"{column}.value.d")


@cache
def outcome(column: str = "body") -> Column:
    return (
        when(is_corrupt(column), "corrupt")
        .when(payload(column).isNull(), "error")
        .when(array_size(payload(column)["results"]) == 0, "empty")
        .otherwise("ok")
    )


def decode_json(
    rows: DataFrame, schemas: Mapping[str, str], /, **results: Column
) -> DataFrame:
    """Parse the JSON string columns in ``schemas`` and replace them with the ``results`` expressions.

    In those expressions, each parsed column is a struct of ``is_valid`` and ``value``, which is null if the text
    is not valid JSON or does not match its schema. Helpers such as ``payload`` and ``outcome`` read that struct.
    """
    parsed_df = rows.withColumns(
        {name: _parse_in_envelope(name, schema) for name, schema in schemas.items()}
    )
    validated_df = parsed_df.withColumns(
        {name: _unwrap_envelope(name, schema) for name, schema in schemas.items()}
    )
    outputs = struct(*(expr.alias(name) for name, expr in results.items()))
    # The generator blocks predicate pushdown. With a plain projection, each filter on a result
    # would be pushed down with its own copy of the parsing expression.
    return validated_df.select(
        *(name for name in rows.columns if name not in schemas), inline(array(outputs))
    )


def decode_bodies(
    rows: DataFrame, schemas: Mapping[str, str], /, **results: Column
) -> DataFrame:
    """Apply ``decode_json`` to response bodies, given the schema of each body's ``d`` payload."""
    return decode_json(
        rows,
        {name: f"struct<d: {schema}>" for name, schema in schemas.items()},
        **results,
    )


def mark_corrupt(responses_df: DataFrame) -> DataFrame:
    """Replace the ``body`` column with a boolean ``corrupt`` flag."""
    return decode_json(responses_df, {"body": "struct<>"}, corrupt=is_corrupt())


def _envelope_type(sql_type: str) -> str:
    return f"struct<frame: map<string, array<{sql_type}>>, unread: string>"


@cache
def _parse_in_envelope(column: str, sql_type: str) -> Column:
    """Parse ``{"text":[<text>],"end of text":[]}``, with ``unread`` as the corrupt record column.

    Spark's parsers stop after the first complete value and would read ``502 Bad Gateway`` as a
    number. The whole text is valid JSON if the envelope parses intact and holds exactly one value.
    """
    wrapped_json = concat(
        lit('{"frame":{"text":['), column, lit('],"end of text":[]}}')
    )
    return from_json(wrapped_json, _envelope_type(sql_type), _STRICT_JSON)


@cache
def _unwrap_envelope(column: str, sql_type: str) -> Column:
    """Return a struct of the parsed ``value`` and an ``is_valid`` flag, or null for null input.

    ``from_json`` is the fastest parser, but cannot distinguish a syntax error from a type mismatch. The few
    records it rejects fall back to the variant parser, which can.
    """

    def validate_envelope(envelope: Column) -> Column:
        values = envelope["text"]
        is_intact = (
            (size(envelope) == 2)
            & (size(values) == 1)
            & (size(envelope["end of text"]) == 0)
        )
        return struct(
            when(is_intact, values[0]).alias("value"),
            is_intact.eqNullSafe(True).alias("is_valid"),
        )

    parsed = col(column)
    unparsed = col(f"{column}.unread")
    reparsed = try_variant_get(try_parse_json(unparsed), "$", _envelope_type(sql_type))
    # Transform a single-element array so the text is parsed once, not once per reference to the envelope.
    fallback = transform(array(reparsed["frame"]), validate_envelope)[0]
    return when(unparsed.isNotNull(), fallback).when(
        parsed.isNotNull(), validate_envelope(parsed["frame"])
    )
