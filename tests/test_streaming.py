"""Tests that streaming results are unaffected by out-of-order input, batching, duplicates and restarts."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from orderlake.plans.loads import create_sandbox
from orderlake.sources.tables import ORDER_PAGES, ORDER_RESPONSES
from orderlake.statements import load_statement
from orderlake.streaming import responses
from tests.comparison import assert_tables_equal, run_duckdb_query, rows_of
from tests.faults import crash_on_publish
from tests.shop import ERROR, ShopBuilder

NUM_BATCHES = 3


def write_landing_batch(source_dir, landing_dir, batch_index):
    for table in (ORDER_PAGES, ORDER_RESPONSES):
        rows = pq.read_table(table.path(source_dir))
        shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
        Path(table.path(landing_dir)).mkdir(exist_ok=True)
        pq.write_table(
            rows.take(
                shuffled_indices[batch_index::NUM_BATCHES] + shuffled_indices[:10]
            ),
            f"{table.path(landing_dir)}/{batch_index}.parquet",
        )


def run_batches_with_replay(source_dir, landing_dir, start_query, table_name):
    """Process each batch, forcing a replay of the second by crashing between its write and checkpoint commit."""
    for batch_index in range(NUM_BATCHES):
        write_landing_batch(source_dir, landing_dir, batch_index)
        if batch_index == 1:
            with crash_on_publish(table_name, afterwards=True), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                start_query().awaitTermination()
        start_query().awaitTermination()


@pytest.mark.parametrize(
    ("name", "inputs", "start", "open_table", "stopped_at"),
    [
        (
            "stream_order_status",
            [ORDER_RESPONSES],
            responses.start_order_status,
            responses.order_status_table,
            "out",
        ),
        (
            "stream_error_rates",
            [ORDER_RESPONSES],
            responses.start_error_rates,
            responses.error_rates_table,
            "out",
        ),
        (
            "stream_order_readiness",
            [ORDER_PAGES, ORDER_RESPONSES],
            responses.start_readiness,
            responses.readiness_table,
            "out",
        ),
    ],
)
def test_streaming_aggregations_match_reference_after_replay(
    spark, tiny, tmp_path, name, inputs, start, open_table, stopped_at
):
    path = str(tmp_path / "out")
    run_batches_with_replay(
        tiny,
        tmp_path,
        lambda: start(*(table.stream(spark, tmp_path) for table in inputs), path),
        stopped_at,
    )
    assert_tables_equal(
        open_table(spark, path).read(), run_duckdb_query(tiny, load_statement(name))
    )


@pytest.mark.parametrize(
    ("inputs", "start"),
    [
        ([ORDER_RESPONSES], responses.start_order_status),
        ([ORDER_PAGES, ORDER_RESPONSES], responses.start_readiness),
    ],
)
def test_order_state_is_persisted_in_state_store(spark, tiny, tmp_path, inputs, start):
    query = start(
        *(table.stream(spark, tiny) for table in inputs), str(tmp_path / "out")
    )
    query.awaitTermination()
    assert [state.numRowsTotal > 0 for state in query.lastProgress.stateOperators] == [
        True
    ]
    assert any(tmp_path.glob("out/checkpoint/state/**/*.changelog"))


def test_stream_started_on_empty_source_processes_new_responses(spark, tiny, tmp_path):
    landing_dir = str(tmp_path)
    path = str(tmp_path / "out")
    responses_df = ORDER_RESPONSES.read(spark, tiny)
    ORDER_RESPONSES.append(responses_df.limit(0), landing_dir)
    query = responses.start_order_status(
        ORDER_RESPONSES.stream(spark, landing_dir), path, every="200 milliseconds"
    )
    try:
        ORDER_RESPONSES.append(responses_df, landing_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_tables_equal(
        responses.order_status_table(spark, path).read(),
        run_duckdb_query(tiny, load_statement("stream_order_status")),
    )


def test_late_response_is_counted_once_in_its_event_time_window(spark, tmp_path):
    shop, path = ShopBuilder(), str(tmp_path / "out")

    def process_available():
        query = responses.start_error_rates(
            ORDER_RESPONSES.stream(spark, shop.land(tmp_path)), path
        )
        query.awaitTermination()
        assert not query.lastProgress.stateOperators

    late_response = {
        "response_id": 0,
        "entity": "status",
        "parent_key": "1|null",
        "fetched_at": "2024-03-10 02:44:59",
    }
    shop.answer("1|null", "2024-07-01 00:15:00", status=ERROR)
    process_available()
    shop.add("order_responses", **late_response)
    with crash_on_publish("seen_responses", afterwards=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        process_available()
    shop.add("order_responses", **late_response)
    process_available()
    assert rows_of(responses.error_rates_table(spark, path).read()) == [
        ("status", datetime(2024, 3, 10, 2, 30), 1, 0, 1, 1.0),
        ("status", datetime(2024, 7, 1, 0, 15), 1, 1, 0, 0.0),
    ]
