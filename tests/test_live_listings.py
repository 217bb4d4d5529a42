"""Tests for the order listing data source, using a scripted API that logs its requests."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.datasource import (
    EqualTo,
    GreaterThan,
    IsNotNull,
    LessThan,
    LessThanOrEqual,
    Not,
)

from orderlake.functions.times import created_between
from orderlake.sources.live_listings import (
    ListingFeed,
    ListingReader,
    read_live_order_stream,
    read_live_orders,
)
from orderlake.streaming.feed import read_order_feed, start_order_feed
from orderlake.streaming.runner import run_available_now
from tests.comparison import rows_of
from tests.scripted_api import make_scripted_fetcher, window
from tests.shop import HTML_ERROR_BODY, listed, many

SUNDAY_WINDOW = window("2024-06-30T03:00:00", "2024-07-01T03:00:00")
MORNING_WINDOW = window("2024-07-01T03:00:00", "2024-07-01T12:30:00")
MORNING_WINDOW_END = datetime(2024, 7, 1, 9, 30)


def build_paginated_listing(sunday_count, morning_count):
    """Return an API script with the given order counts, two per page, and each order's ``(key, page, pos)``."""
    script, positions = {}, []
    for window_filter, day, count in [
        (SUNDAY_WINDOW, "2024-06-30", sunday_count),
        (MORNING_WINDOW, "2024-07-01", morning_count),
    ]:
        orders = [listed(f"{day}-{n}", day) for n in range(count)]
        script[f"Orders/$count?{window_filter}"] = str(count)
        script |= {
            f"Orders?{window_filter}&$top=2&$skiptoken={n}": many(*orders[n : n + 2])
            for n in range(0, count, 2)
        }
        positions += [(f"{day}-{n}|null", n // 2 + 1, n % 2) for n in range(count)]
    return script, sorted(positions)


def read_stream_output(orders_df, output_dir):
    """Write all available stream data to Parquet and read it back with all columns."""
    run_available_now(
        orders_df.writeStream.format("parquet").option(
            "path", str(output_dir / "orders")
        ),
        str(output_dir / "checkpoint"),
    )
    return orders_df.sparkSession.read.parquet(str(output_dir / "orders"))


def test_filter_pushdown_requests_only_pages_in_window(spark, tmp_path):
    high_precision_page = many(listed("3", "2024-06-30", totalPrice="TOTAL")).replace(
        '"TOTAL"', "1234567890123456.78"
    )
    script = {
        f"Orders/$count?{SUNDAY_WINDOW}": "3",
        f"Orders?{SUNDAY_WINDOW}&$top=2&$skiptoken=0": many(
            listed("1", "2024-06-30", shop="é"), None
        ),
        f"Orders?{SUNDAY_WINDOW}&$top=2&$skiptoken=2": high_precision_page,
        f"Orders/$count?{MORNING_WINDOW}": "2",
        f"Orders?{MORNING_WINDOW}&$top=2&$skiptoken=0": many(
            listed("4"), listed("sent by mistake", "2024-07-02")
        ),
    }
    orders_df = read_live_orders(
        spark, make_scripted_fetcher(script, tmp_path / "asked"), page_size=2
    )
    filtered_df = orders_df.filter(
        created_between(datetime(2024, 6, 30), MORNING_WINDOW_END)
        & (col("order_total") > 0)
    )
    assert rows_of(
        filtered_df, "order_key", "day(window_start)", "page", "pos", "order_total"
    ) == [
        ("1|é", 30, 1, 0, 10),
        ("3|null", 30, 2, 0, Decimal("1234567890123456.78")),
        ("4|null", 1, 1, 0, 10),
    ]
    assert sorted((tmp_path / "asked").read_text().splitlines()) == sorted(script)


def test_page_is_retried_and_query_fails_if_still_incomplete(spark):
    def count_orders(reported_count, page):
        script = {
            f"Orders/$count?{MORNING_WINDOW}": reported_count,
            f"Orders?{MORNING_WINDOW}&$top=1000&$skiptoken=0": page,
        }
        return (
            read_live_orders(spark, make_scripted_fetcher(script))
            .filter(created_between(datetime(2024, 7, 1), MORNING_WINDOW_END))
            .count()
        )

    assert (
        count_orders("1", [None, (200, HTML_ERROR_BODY), (200, many(listed("1")))]) == 1
    )
    assert count_orders("0", HTML_ERROR_BODY) == 0
    with pytest.raises(Exception, match="no answer to Orders"):
        count_orders("2", many(listed("1")))


@pytest.mark.parametrize(
    ("condition", "microsecond", "seconds"),
    [
        (LessThan, 0, (0, 30)),
        (LessThan, 1, (0, 31)),
        (LessThanOrEqual, 0, (0, 31)),
        (GreaterThan, 5, (30, 59)),
    ]
    + [(EqualTo, 5, (30, 31)), (lambda *args: Not(EqualTo(*args)), 0, (0, 59))],
)
def test_pushdown_rounds_window_outwards_and_returns_all_filters(
    condition, microsecond, seconds
):
    minute = datetime(2024, 7, 1)
    reader = ListingReader(
        make_scripted_fetcher({}), "Orders", 1000, minute, minute.replace(second=59)
    )
    bound = minute.replace(second=30, microsecond=microsecond)
    filters = [IsNotNull(("created_utc",)), condition(("created_utc",), bound)]
    assert list(reader.pushFilters(filters)) == filters
    assert (reader.start.second, reader.end.second) == seconds


def test_feed_reads_incrementally_and_retries_failed_window(spark, tmp_path):
    path, first_end, second_end, third_end = str(tmp_path / "feed"), *(
        f"2024-07-01T{hh_mm}:00" for hh_mm in ("12:30", "12:35", "12:40")
    )
    script = {
        f"Orders/$count?{MORNING_WINDOW}": "2",
        f"Orders?{MORNING_WINDOW}&$top=1000&$skiptoken=0": many(
            listed("1"), listed(None)
        ),
        f"Orders/$count?{window(first_end, second_end)}": "0",
        f"Orders/$count?{window(second_end, third_end)}": "1",
    }
    last_page_url = f"Orders?{window(second_end, third_end)}&$top=1000&$skiptoken=0"

    def run_feed_until(end, request_log=None):
        time_range = datetime(2024, 7, 1, 3), datetime.fromisoformat(end)
        start_order_feed(
            read_live_order_stream(
                spark, make_scripted_fetcher(script, request_log), *time_range
            ),
            path,
        ).awaitTermination()
        return rows_of(
            read_order_feed(spark, path), "order_key", "string(business_date)"
        )

    assert (
        run_feed_until(first_end)
        == run_feed_until(second_end)
        == [("1|null", "2024-07-01")]
    )
    with pytest.raises(StreamingQueryException, match="no answer to Orders"):
        run_feed_until(third_end)
    script[last_page_url] = many(listed("2"))
    assert run_feed_until(third_end, tmp_path / "asked") == [
        ("1|null", "2024-07-01"),
        ("2|null", "2024-07-01"),
    ]
    assert set((tmp_path / "asked").read_text().splitlines()) == {
        f"Orders/$count?{window(second_end, third_end)}",
        last_page_url,
    }


def test_latest_offset_lags_current_time_but_never_precedes_start():
    def get_latest_offset(start):
        stream_reader = ListingFeed(
            ListingReader(make_scripted_fetcher({}), "Orders", 1000, start),
            settle=timedelta(hours=1),
        )
        return datetime.fromisoformat(stream_reader.latestOffset()["until"])

    lag = datetime.now(UTC).replace(tzinfo=None) - get_latest_offset(
        datetime(2024, 7, 1)
    )
    assert (
        abs(lag - timedelta(hours=1)) < timedelta(minutes=1)
        and get_latest_offset(datetime(9000, 1, 1)).year == 9000
    )


def test_small_listing_has_one_partition_per_page():
    fetcher = make_scripted_fetcher(
        {
            f"Orders/$count?{SUNDAY_WINDOW}": "2500",
            f"Orders/$count?{MORNING_WINDOW}": "0",
        }
    )
    reader = ListingReader(
        fetcher, "Orders", 1000, datetime(2024, 6, 30, 3), datetime(2024, 7, 1, 12, 30)
    )
    assert [(page.number, page.size) for page in reader.partitions()] == [
        (1, 1000),
        (2, 1000),
        (3, 500),
    ]


@pytest.mark.parametrize("orders", [1001, 10_001])
def test_large_listing_caps_partitions_and_connections(orders):
    script, expected_positions = build_paginated_listing(orders, 3)
    fetcher = make_scripted_fetcher(script)
    connections = []

    def connect():
        connections.append(fetcher.connect())
        return connections[-1]

    time_range = datetime(2024, 6, 30, 3), datetime(2024, 7, 1, 12, 30)
    reader = ListingReader(replace(fetcher, connect=connect), "Orders", 2, *time_range)
    partitions = reader.partitions()
    pages = [page for partition in partitions for page in reader.read(partition)]
    assert len(partitions) == len(connections) - 1 < 40 and max(map(len, pages)) == 2
    actual_positions = [
        (row["page"], row["pos"]) for page in pages for row in page.to_pylist()
    ]
    assert sorted(actual_positions) == sorted(
        position[1:] for position in expected_positions
    )


def test_large_listing_is_fully_read_with_one_request_per_page(spark, tmp_path):
    script, expected_positions = build_paginated_listing(301, 7)
    orders_df = read_live_orders(
        spark, make_scripted_fetcher(script, tmp_path / "asked"), page_size=2
    )
    filtered_df = orders_df.filter(
        created_between(datetime(2024, 6, 30), MORNING_WINDOW_END)
    )
    assert (
        sorted(rows_of(filtered_df, "order_key", "page", "pos")) == expected_positions
    )
    assert sorted((tmp_path / "asked").read_text().splitlines()) == sorted(script)


def test_large_backlog_groups_pages_into_partitions_and_is_fully_stored(
    spark, tmp_path
):
    script, expected_positions = build_paginated_listing(301, 7)
    fetcher = make_scripted_fetcher(script, tmp_path / "asked")
    path = str(tmp_path / "feed")
    time_range = datetime(2024, 6, 30, 3), datetime(2024, 7, 1, 12, 30)
    stream_reader = ListingFeed(
        ListingReader(make_scripted_fetcher(script), "Orders", 2, *time_range),
        settle=timedelta(),
    )
    assert (
        len(
            stream_reader.partitions(
                stream_reader.initialOffset(), stream_reader.latestOffset()
            )
        )
        < 50
    )
    start_order_feed(
        read_live_order_stream(spark, fetcher, *time_range, page_size=2), path
    ).awaitTermination()
    assert sorted(rows_of(read_order_feed(spark, path), "order_key")) == [
        position[:1] for position in expected_positions
    ]
    assert set((tmp_path / "asked").read_text().splitlines()) == set(script)


def test_backlog_uses_more_decode_tasks_than_fetch_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    script, expected_positions = build_paginated_listing(601, 7)
    fetcher = make_scripted_fetcher(script)
    time_range = (datetime(2024, 6, 30, 3), datetime(2024, 7, 1, 12, 30))
    send = fetcher.connect()
    task_log = tmp_path / "callers"

    def log_task_and_send(request):
        if request["page"]:
            with task_log.open("a") as log_file:
                log_file.write(f"{TaskContext.get().taskAttemptId()}\n")
        return send(request)

    orders_df = read_live_order_stream(
        spark,
        replace(fetcher, connect=lambda: log_task_and_send),
        *time_range,
        page_size=2,
    )
    output_df = read_stream_output(
        orders_df.withColumn("task", spark_partition_id()), tmp_path
    )
    assert sorted(rows_of(output_df, "order_key", "page", "pos")) == expected_positions
    assert (
        max(
            order_count
            for _, order_count in output_df.groupBy("task").count().collect()
        )
        < len(expected_positions) / 3
    )
    fetch_task_ids = task_log.read_text().splitlines()
    assert len(fetch_task_ids) == 305 and len(set(fetch_task_ids)) == fetcher.tasks


def test_stream_and_batch_parse_edge_case_orders_consistently(spark, tmp_path):
    # The malformed orders are synthetic test data.
    edge_cases = (
        listed("1", shop="é", totalPrice="EXACT"),
        listed("2", totalPrice="LONG", creationtime="soon"),
        None,
        "text",
    )
    page = (
        many(*edge_cases)
        .replace('"EXACT"', "1234567890123456.78")
        .replace('"LONG"', "12.340")
    )
    script = {
        f"Orders/$count?{MORNING_WINDOW}": "4",
        f"Orders?{MORNING_WINDOW}&$top=1000&$skiptoken=0": page,
    }
    start = datetime(2024, 7, 1, 3)
    end = datetime(2024, 7, 1, 12, 30)
    streamed_df = read_stream_output(
        read_live_order_stream(spark, make_scripted_fetcher(script), start, end),
        tmp_path,
    )
    assert sorted(
        rows_of(streamed_df, "pos", "order_key", "day(created_utc)", "order_total")
    ) == [
        (0, "1|é", 1, Decimal("1234567890123456.78")),
        (1, "2|null", None, None),
        (2, None, None, None),
        (3, None, None, None),
    ]
    batch_df = read_live_orders(spark, make_scripted_fetcher(script)).filter(
        created_between(datetime(2024, 7, 1), MORNING_WINDOW_END)
    )
    assert (
        streamed_df.dtypes == batch_df.dtypes
        and streamed_df.dropna(subset="created_utc").collect() == batch_df.collect()
    )
