"""Helpers for building synthetic text and small test DataFrames."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ("ka", "lo", "mi", "ter", "san", "du", "ré", "vo", "ni", "pa", "shu", "gen")


def generate_text(
    seed: object, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def table(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def create_docs_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, plus two with a duplicate name that contains a dot and a space."""
    return df.select(
        "*", *(lit("theirs").alias(name) for name in (*column_names, "a.b c", "a.b c"))
    )


def collect_column(df: DataFrame, column_name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(
            df.select("doc_id", column_name).collect(), key=lambda row: row[0]
        )
    ]
