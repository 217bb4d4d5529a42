"""Check that sketch estimates stay within their error bounds of the exact values."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, when

from orderlake.reports.sketches import (
    approx_distinct_buyers,
    approx_heavy_skus,
    approx_load_lag,
    find_frequent_skus,
)
from tests.comparison import get_reference_rows


@pytest.fixture(params=["large", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_buyers(spark, folder):
    buyers_by_date = defaultdict(set)
    for line in get_reference_rows(folder, "keyed_lines"):
        if line["business_date"] and line["tax_id_hash"] is not None:
            buyers_by_date[line["business_date"]].add(line["tax_id_hash"])
    estimates = approx_distinct_buyers(spark, folder).collect()
    assert sorted(row.business_date for row in estimates) == sorted(buyers_by_date)
    for day, daily_estimate, trailing_estimate in estimates:
        trailing_buyers = set().union(
            *(
                buyers_by_date.get(day - timedelta(days_ago), ())
                for days_ago in range(30)
            )
        )
        assert daily_estimate == pytest.approx(
            len(buyers_by_date[day]), rel=0.05, abs=2
        )
        assert trailing_estimate == pytest.approx(len(trailing_buyers), rel=0.05, abs=2)


def assert_heavy_hitters(estimates, exact_counts):
    total_rows = exact_counts.total()
    assert {
        sku for sku, count in exact_counts.items() if count >= 0.01 * total_rows
    } <= estimates.keys()
    for sku, estimate in estimates.items():
        assert (
            exact_counts[sku] >= 0.008 * total_rows
            and abs(estimate - exact_counts[sku]) <= 0.002 * total_rows
        )


def test_heavy_hitter_skus(spark, folder):
    exact_counts = Counter(
        line["sku"]
        for line in get_reference_rows(folder, "keyed_lines")
        if line["sku"] is not None
    )
    assert_heavy_hitters(dict(approx_heavy_skus(spark, folder).collect()), exact_counts)


def test_heavy_hitter_skus_when_cardinality_exceeds_sketch_capacity(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "50"}
    )
    row_id = col("id")
    sku = (
        when(row_id % 100 == 0, "heavy")
        .when(row_id % 127 == 1, "light")
        .when(row_id % 3 == 0, "")
    )
    lines_df = spark.range(300_000, numPartitions=12).select(
        sku.otherwise(row_id.cast("string")).alias("sku")
    )
    assert_heavy_hitters(
        dict(find_frequent_skus(lines_df).collect()),
        Counter(lines_df.toArrow()["sku"].to_pylist()),
    )
