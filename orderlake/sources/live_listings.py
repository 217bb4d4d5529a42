"""A Spark data source over the API's order listing, for ad hoc queries without landing the data first.

::

    read_live_orders(spark, fetcher).where(created_between(start, end)).groupBy("shop_code").count()

Filters on ``created_utc`` are pushed down as the time window of the requests. The order count is fetched at
planning time and used to split the pages into partitions, which executors fetch and Spark retries as usual.

The source also supports streaming, with creation times as offsets. Unlike polling, which lists the whole day
each time, a micro-batch requests only the interval since the previous one. After downtime that can span weeks,
so the few tasks allowed to call the API only fetch pages, and parsing is distributed across the cluster.

The module is pickled by value, so the library does not need to be installed on the executors.
"""

import json
import re
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from orderlake.functions.values import TIMESTAMP_PATTERN, order_key
from orderlake.sources.bodies import decode_bodies
from orderlake.sources.entities import LISTED_ORDER
from orderlake.sources.fetch import Fetcher
from orderlake.sources.listings import PAGE_SIZE
from orderlake.sources.routes import CREATION_TIME_FILTER, ROUTES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum expected delay before a new order appears in the API's listing.
SETTLE_DELAY = timedelta(minutes=2)

# Each partition costs a Python call and a new connection, so long listings are split into page ranges.
# Roughly this many ranges per task keeps the load balanced.
PAGE_RANGES_PER_TASK = 16

# Number of consecutive stream pages parsed in the same task, so that sinks do not write one file per page.
PAGES_PER_BATCH = 20

_PAGE_SCHEMA = pa.schema(
    {"window_start": pa.timestamp("us"), "page": pa.int32(), "body": pa.string()}
)
_SCHEMA = pa.schema(
    {
        "window_start": pa.timestamp("us"),
        "page": pa.int32(),
        "pos": pa.int32(),
        "created_utc": pa.timestamp("us"),
        "body": pa.string(),
    }
)
_SECOND = timedelta(seconds=1)
_DAY = timedelta(days=1)
_EPOCH = datetime(1970, 1, 1)


@dataclass
class Pages(InputPartition):
    """Consecutive pages of one time window, covering ``size`` orders starting at page ``number``."""

    start: datetime
    end: datetime
    number: int
    size: int


@dataclass
class ListingReader(DataSourceReader):
    """Reads orders created in ``[start, end)``. Both bounds are in UTC with second precision."""

    fetcher: Fetcher
    route: str
    page_size: int
    start: datetime = _EPOCH
    end: datetime = datetime.max

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Narrow the time window. Bounds are rounded outwards, so all filters are returned for Spark to apply."""
        for condition in filters:
            if getattr(condition, "attribute", None) == ("created_utc",):
                if isinstance(condition, EqualTo | GreaterThan | GreaterThanOrEqual):
                    self.start = max(self.start, condition.value.replace(microsecond=0))
                if isinstance(condition, EqualTo | LessThan | LessThanOrEqual):
                    inclusive_end = condition.value - timedelta(
                        microseconds=isinstance(condition, LessThan)
                    )
                    self.end = (
                        min(self.end - _SECOND, inclusive_end.replace(microsecond=0))
                        + _SECOND
                    )
            yield condition

    def partitions(self) -> list[Pages]:
        send = self.fetcher.connect()
        windows = self._windows()

        def fetch_count(window: tuple[datetime, datetime]) -> int:
            return int(
                self.fetcher.answer(
                    send,
                    {
                        "path": f"{self.route}/$count?{_build_window_filter(*window)}",
                        "page": None,
                    },
                )
            )

        with ThreadPoolExecutor(self.fetcher.threads) as pool:
            counts = list(pool.map(fetch_count, windows))
        partition_size = self.page_size * max(
            1,
            sum(counts) // (self.page_size * self.fetcher.tasks * PAGE_RANGES_PER_TASK),
        )
        return [
            Pages(
                *window,
                number=offset // self.page_size + 1,
                size=min(partition_size, order_count - offset),
            )
            for window, order_count in zip(windows, counts, strict=True)
            for offset in range(0, order_count, partition_size)
        ]

    def read(self, partition: Pages | None) -> Iterator[pa.RecordBatch]:
        return _unpack(self.fetch(partition))

    def fetch(self, partition: Pages | None) -> Iterator[pa.RecordBatch]:
        """Yield one row per page, containing the raw response body."""
        # Spark substitutes a single None partition when a source returns no partitions.
        if partition is None:
            return
        send = self.fetcher.connect()
        window_filter = _build_window_filter(partition.start, partition.end)
        for page, offset in enumerate(
            range(0, partition.size, self.page_size), partition.number
        ):
            path = f"{self.route}?{window_filter}&$top={self.page_size}&$skiptoken={(page - 1) * self.page_size}"
            request = {
                "path": path,
                "page": page,
                "expected_size": min(self.page_size, partition.size - offset),
            }
            yield pa.record_batch(
                [[partition.start], [page], [self.fetcher.answer(send, request)]],
                schema=_PAGE_SCHEMA,
            )

    def _windows(self) -> list[tuple[datetime, datetime]]:
        """Split the time range into daily windows, because the API is slow at large offsets.

        The range is capped at the current time, or pages could contain more orders than were counted.
        """
        end = min(self.end, _utc_now())
        if self.start == _EPOCH < end:
            return [(self.start, end)]
        starts = (
            self.start + days * _DAY
            for days in range((end - _SECOND - self.start) // _DAY + 1)
        )
        return [(start, min(start + _DAY, end)) for start in starts]


@dataclass
class ListingFeed(DataSourceStreamReader):
    """Streams raw pages from the time window of ``listing``, lagging the current time by ``settle``."""

    listing: ListingReader
    settle: timedelta

    def initialOffset(self) -> dict:
        return {"until": self.listing.start.isoformat()}

    def latestOffset(self) -> dict:
        until = max(self.listing.start, min(self.listing.end, _utc_now() - self.settle))
        return {"until": until.isoformat(timespec="seconds")}

    def partitions(self, start: dict, end: dict) -> list[Pages]:
        start_time, end_time = (
            datetime.fromisoformat(offset["until"]) for offset in (start, end)
        )
        return replace(self.listing, start=start_time, end=end_time).partitions()

    def read(self, partition: Pages | None) -> Iterator[pa.RecordBatch]:
        return self.listing.fetch(partition)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def _build_window_filter(start: datetime, end: datetime) -> str:
    return (
        f"$filter={quote(CREATION_TIME_FILTER % (start.isoformat(), end.isoformat()))}"
    )


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode the fetched pages into one row per order."""
    for batch in batches:
        for window_start, page, body in zip(*batch.columns, strict=True):
            # Quoted amounts are valid, so parse floats as strings to preserve precision.
            orders = json.loads(body.as_py(), parse_float=str)["d"]["results"]
            columns = {
                "window_start": pa.repeat(window_start, len(orders)),
                "page": pa.repeat(page, len(orders)),
                "pos": range(len(orders)),
                "created_utc": [_parse_creation_time(order) for order in orders],
                "body": [json.dumps({"d": order}) for order in orders],
            }
            yield pa.RecordBatch.from_pydict(columns, _SCHEMA)


def _parse_creation_time(order: object) -> datetime | None:
    try:
        return datetime.fromisoformat(
            re.fullmatch(TIMESTAMP_PATTERN, order["creationtime"])[0]
        )
    except (KeyError, TypeError, ValueError):
        return None


def read_live_orders(
    spark: SparkSession,
    fetcher: Fetcher,
    route: str = ROUTES["orders"],
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one typed row per order listed by the API, with its ``window_start``, ``page`` and ``pos``.

    The query fails if a count or page is still missing, failed or incomplete after retries, so results are never
    silently partial. At most ``fetcher.tasks`` pages are fetched concurrently. Every action calls the API again,
    and Spark may reuse the previous pushed-down window, so create a new DataFrame for each query.

    Enables filter pushdown for Python data sources on the session, because Spark rejects this source otherwise.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    source_name = _register_data_source(spark, ListingReader(fetcher, route, page_size))
    return _decode_orders(spark.read.format(source_name).load().coalesce(fetcher.tasks))


def read_live_order_stream(
    spark: SparkSession,
    fetcher: Fetcher,
    start: datetime,
    end: datetime = datetime.max,
    settle: timedelta = SETTLE_DELAY,
    route: str = ROUTES["orders"],
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Stream the orders created in ``[start, end)`` (UTC), with the same schema as ``read_live_orders``.

    Windows never overlap, and a failed window is retried after a restart. Orders that first appear in the API
    more than ``settle`` after their creation are missed, which is why the batch loads list whole days.
    """
    listing = ListingReader(
        fetcher, route, page_size, start.replace(microsecond=0), end
    )
    reader = spark.readStream.format(
        _register_data_source(spark, listing, settle)
    ).schema(_to_spark_schema(_PAGE_SCHEMA))
    # Spark optimizes away a coalesce directly followed by a repartition, which would remove the request
    # concurrency limit. Adding a column between the two prevents this.
    pages = (
        reader.load()
        .coalesce(fetcher.tasks)
        .withColumn("stretch", floor(col("page") / PAGES_PER_BATCH))
    )
    repartitioned = pages.repartition("window_start", "stretch").drop("stretch")
    return _decode_orders(repartitioned.mapInArrow(_unpack, _to_spark_schema(_SCHEMA)))


def _to_spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_schema(schema, prefer_timestamp_ntz=True)


def _register_data_source(
    spark: SparkSession, listing: ListingReader, settle: timedelta = SETTLE_DELAY
) -> str:
    """Register a data source for ``listing`` and return its unique name.

    The fetcher is captured in the class, because passing it as options would expose credentials in query plans.
    """

    class ShopOrders(DataSource):
        def schema(self) -> StructType:
            return _to_spark_schema(_SCHEMA)

        def reader(self, schema: StructType) -> ListingReader:
            return replace(listing)

        def streamReader(self, schema: StructType) -> ListingFeed:
            return ListingFeed(listing, settle)

    ShopOrders.__name__ = f"shop_orders_{uuid4().hex}"
    spark.dataSource.register(ShopOrders)
    return ShopOrders.name()


def _decode_orders(raw_orders: DataFrame) -> DataFrame:
    entity = replace(
        LISTED_ORDER.only(
            *(name for name in LISTED_ORDER.fields if name != "created_utc")
        ),
        many=False,
    )
    decoded = decode_bodies(raw_orders, {"body": entity.shape}, order=entity.typed())
    return (
        decoded.select("*", col("order.*"))
        .drop("order")
        .withColumn("order_key", order_key())
    )
