"""Test helper for running queries on sample shop data and checking against manually calculated results."""

from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from orderlake.queries import discover_queries
from tests.comparison import rows_of
from tests.shop import ShopBuilder


class ShopScenario(ShopBuilder):
    def __init__(self, spark: SparkSession, folder: Path):
        super().__init__()
        self._spark, self._folder = spark, folder

    def expect(
        self, query_name: str, *expected_rows: tuple, where: str = "true"
    ) -> None:
        """Assert that the query returns exactly the expected rows, in any order. Pass dates and timestamps as strings."""
        result_df = discover_queries()[query_name](
            self._spark, self.land(self._folder)
        ).filter(where)
        actual_rows = [
            tuple(str(value) if isinstance(value, date) else value for value in row)
            for row in rows_of(result_df)
        ]
        assert len(actual_rows) == len(expected_rows) and set(actual_rows) == set(
            expected_rows
        ), f"{query_name} gave {actual_rows}"
