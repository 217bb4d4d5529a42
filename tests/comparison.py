"""Helpers for comparing Spark results with DuckDB and pure Python reference results."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.statements import load_statement


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/**/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"create view {table_path.stem} as select * from '{files}'"
            )
        return pa.table(connection.sql(sql))


def get_reference_rows(data_dir: str, query_name: str) -> list[dict]:
    return run_duckdb_query(data_dir, load_statement(query_name)).to_pylist()


def to_multiset(table: pa.Table | DataFrame) -> Counter:
    """Count occurrences of each row. Floats are rounded to ten significant digits because sums are order-dependent."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [column.to_pylist() for column in table.columns]
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in zip(*columns, strict=True)
    )


def rows_of(rows: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Return rows sorted by their string representation, optionally selecting ``columns`` from a DataFrame."""
    if isinstance(rows, DataFrame):
        rows = to_multiset(rows.selectExpr(*columns) if columns else rows).elements()
    return sorted(rows, key=str)


def brute_force_components(edges: Iterable[tuple]) -> list[list]:
    """Return the sorted connected components of a graph."""
    component_by_node = {}
    for a, b in edges:
        smaller, larger = sorted(
            (
                component_by_node.setdefault(a, [a]),
                component_by_node.setdefault(b, [b]),
            ),
            key=len,
        )
        if smaller is not larger:
            larger += smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return sorted(
        sorted(component)
        for node, component in component_by_node.items()
        if node == component[0]
    )


def assert_tables_equal(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names, column order, types and rows match, ignoring row order."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _schema_signature(actual) == _schema_signature(
        expected
    ), f"{_schema_signature(actual)} is not {_schema_signature(expected)}"
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not extra and not missing, (
        f"{extra.total()} unexpected rows, such as {sorted(extra, key=str)[:2]};"
        f" {missing.total()} rows lacking, such as {sorted(missing, key=str)[:2]}"
    )


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]
