"""Test landing-zone compaction and how much compacted data a load or lookup reads."""

import os
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    floor,
    format_string,
    lit,
    md5,
    sha2,
    struct,
    to_json,
)

from orderlake import demo
from orderlake.plans.loads import OrderSource
from orderlake.plans.lookups import find_orders
from orderlake.sources.tables import LINK_RESPONSES, ORDER_PAGES, ORDER_RESPONSES
from tests.comparison import rows_of
from tests.shop import NOON, ShopBuilder, make_order_entry, many


@pytest.fixture
def reading(spark, configure):
    """Return a context manager that appends to a list the number of file bytes Spark reads in its block."""
    # Vectored reads bypass the file system's counters.
    configure({"parquet.hadoop.vectored.io.enabled": "false"})

    def get_total_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    @contextmanager
    def measure_bytes_read(bytes_read):
        before = get_total_bytes_read()
        yield
        bytes_read.append(get_total_bytes_read() - before)

    return measure_bytes_read


def write_order_history(spark, data_dir, order_number_expr, num_orders):
    """Write synthetic 2023 orders with incompressible bodies, numbered by an expression over ``id``."""
    payload = concat(
        *(sha2(concat(order_number_expr, lit(salt)), 512) for salt in "abc")
    )
    history_df = spark.range(num_orders, numPartitions=2).select(
        "id", order_number_expr.alias("code"), payload.alias("guid")
    )
    history_df = history_df.withColumns(
        {"response_id": col("id"), "fetched_at": lit(NOON), "body": col("guid")}
    )
    for table, entity, key in [
        (ORDER_RESPONSES, "status", format_string("%s|null", "code")),
        (
            LINK_RESPONSES,
            "product",
            format_string("Online|demoCatalog|%s|null|A", "code"),
        ),
        (LINK_RESPONSES, "region", format_string("address-%07d", "id")),
    ]:
        table.append(
            history_df.withColumns({"entity": lit(entity), "parent_key": key}), data_dir
        )
    order = struct("code", "guid", lit("2023-01-01T11:00:00").alias("creationtime"))
    body = to_json(struct(struct(collect_list(order).alias("results")).alias("d")))
    pages_df = history_df.groupBy(floor(col("id") / 1000).alias("response_id")).agg(
        body.alias("body")
    )
    timestamps = dict.fromkeys(["window_start", "window_end", "fetched_at"], lit(NOON))
    ORDER_PAGES.append(
        pages_df.withColumns({"listing_id": lit(0), "page": lit(1), **timestamps}),
        data_dir,
    )


def get_stored_bytes(compacted_store):
    return sum(
        file.stat().st_size
        for file in Path(compacted_store.path).glob("sorted/**/*.parquet")
    )


def test_random_key_lookup_does_not_read_landing_files(spark, tmp_path, reading):
    source = OrderSource(spark, ShopBuilder().land(tmp_path), demo.SALT)
    bytes_read = []
    order_number_expr = md5(col("id").cast("string"))
    write_order_history(spark, source.folder, order_number_expr, 60_000)
    source.folded.update()
    for file in tmp_path.glob("*.parquet/*.parquet"):
        file.write_text("made unreadable for the test")
    keys_df = spark.range(59_990, 60_005).select(
        format_string("%s|null", order_number_expr).alias("order_key")
    )
    with reading(bytes_read):
        matched_rows = rows_of(
            find_orders(source, keys_df, demo.DEMO_NOW), "order_number"
        )
    assert matched_rows == rows_of(
        spark.range(59_990, 60_000).select(order_number_expr)
    )
    with reading(bytes_read):
        unknown_keys_df = spark.range(-200, 0).select(
            order_number_expr.alias("parent_key")
        )
        assert source.folded.responses(ORDER_RESPONSES, unknown_keys_df).collect() == []
    # The unknown keys fall within every file's min/max range, so only the Bloom filters can skip the data pages.
    assert (
        bytes_read[0] < get_stored_bytes(source.folded) / 5
        and bytes_read[1] < get_stored_bytes(source.folded) / 20
    ), bytes_read
