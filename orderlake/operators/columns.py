"""Helpers for declaring schemas and validating DataFrames against them before writing."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

Schema = Mapping[str, str]
"""An ordered mapping of column names to SQL types."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise ValueError(f"expected columns are absent: {', '.join(missing_columns)}")


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select exactly the schema's columns, in schema order, and cast them to the declared types."""
    require_columns(df, schema)
    if df.dtypes == list(schema.items()):
        return df
    actual_types = dict(df.dtypes)
    return df.select(
        [
            name if actual_types[name] == sql_type else col(name).cast(sql_type)
            for name, sql_type in schema.items()
        ]
    )
