"""Send a DataFrame of API requests from the executors.

API calls are the only place where order data passes through Python. This module is pickled by value and
shipped with the job, so the library does not need to be installed on the executors.
"""

import json
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime
from http.client import HTTPException
from itertools import islice
from threading import Lock
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ApiResponse(NamedTuple):
    """An API response. A gateway may supply its own response ID and UTC fetch timestamp."""

    status: int
    body: str | None
    response_id: int | None = None
    fetched_at: datetime | None = None


SendFn = Callable[[dict], ApiResponse | tuple[int, str | None]]
"""Sends a request row, which must include a ``path``. Raises ``OSError`` if there is no response."""

_RESPONSE_FIELDS = {
    "response_id": pa.int64(),
    "fetched_at": pa.timestamp("us"),
    "body": pa.string(),
}
FETCH_RESULT_SCHEMA = pa.schema(
    {
        **_RESPONSE_FIELDS,
        "attempts": pa.int32(),
        "replies": pa.int32(),
        "served": pa.bool_(),
        "answered": pa.bool_(),
        "earlier": pa.list_(pa.struct(_RESPONSE_FIELDS)),
    }
)

MAX_TASKS = 1024
MAX_BACKOFF_SECONDS = 60

# Auth failures, timeouts and rate limiting say nothing about the entity itself, so they are retried.
_RETRYABLE_STATUS_CODES = {401, 403, 408, 429}


@dataclass(frozen=True)
class HttpApi:
    """An HTTP API client that authenticates with OAuth client credentials."""

    base_url: str
    token_url: str
    client_id: str
    client_secret: str = field(repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout: float = 300

    def connect(self) -> SendFn:
        """Create a send function for one task. Its threads share an access token, which is refreshed after a 401."""
        lock, token_cache = Lock(), []

        def send(request: dict) -> tuple[int, str]:
            with lock:
                if not token_cache:
                    token_cache.append(self._new_token())
                token = token_cache[0]
            status, body = self._call(
                f"{self.base_url}/{request['path']}",
                {"Authorization": f"Bearer {token}"},
            )
            with lock:
                if status == 401 and token in token_cache:
                    token_cache.clear()
            return status, body

        return send

    def _new_token(self) -> str:
        form = {
            "grant_type": "client_credentials",
            "client_id": self.client_id,
            "client_secret": self.client_secret,
        }
        status, body = self._call(self.token_url, {}, urlencode(form).encode())
        if status in (400, 401, 403):
            raise RuntimeError(
                f"the API refused the client credentials (status {status})"
            )
        if status != 200:
            raise ConnectionError(f"no access token (status {status})")
        return json.loads(body)["access_token"]

    def _call(
        self, url: str, headers: Mapping[str, str], form: bytes | None = None
    ) -> tuple[int, str]:
        request = Request(
            url, form, {"Accept": "application/json", **self.headers, **headers}
        )
        try:
            response = urlopen(request, timeout=self.timeout)
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class Fetcher:
    """Sends API requests with retries and bounded concurrency: at most ``tasks * threads`` are in flight.

    Each request has its own retry budget, regardless of other failures. Count and page requests get more
    attempts than entity requests, because losing one leaves the whole listing incomplete.
    """

    connect: Callable[[], SendFn]
    tasks: int = 4
    threads: int = 5
    attempts: int = 6
    listing_attempts: int = 30
    backoff_seconds: float = 3

    def __post_init__(self) -> None:
        if (
            not 1 <= self.tasks <= MAX_TASKS
            or min(self.threads, self.attempts, self.listing_attempts) < 1
        ):
            raise ValueError(
                f"a fetcher needs 1 to {MAX_TASKS} tasks, a thread and an attempt"
            )

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Send each request and add the ``FETCH_RESULT_SCHEMA`` columns: its last response and retry metadata.

        ``served`` is true if the API processed any attempt, even if the response was unusable.

        Listing requests have the columns ``page`` (null for the count) and ``expected_size`` (null for any size).
        They also keep previous responses in ``earlier``, since even a partial page contains valid records.

        Every evaluation calls the API again, so materialize the result before using it.
        """
        result_schema = from_arrow_schema(
            FETCH_RESULT_SCHEMA, prefer_timestamp_ntz=True
        )
        repartitioned_df = requests_df.repartition(self.tasks, "path")
        return repartitioned_df.mapInArrow(
            self._fetch_all, StructType([*requests_df.schema, *result_schema])
        )

    def answer(self, send: SendFn, request: dict) -> str:
        """Send one request with retries and return the response body, for code already running in a task."""
        result = self._ask(send, request, ApiResponse._asdict)
        if not result["answered"]:
            raise ConnectionError(
                f"no answer to {request['path']} in {result['attempts']} attempts"
            )
        return result["body"]

    def _fetch_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send, partition_id, lock, last_micros = (
            self.connect(),
            TaskContext.get().partitionId(),
            Lock(),
            0,
        )

        def to_record(response: ApiResponse) -> dict:
            nonlocal last_micros
            # A strictly increasing timestamp combined with the partition ID makes IDs unique across runs.
            with lock:
                now = last_micros = max(last_micros + 1, time.time_ns() // 1000)
            response_id = (
                now * MAX_TASKS + partition_id
                if response.response_id is None
                else response.response_id
            )
            return {
                "response_id": response_id,
                "fetched_at": response.fetched_at or now,
                "body": response.body,
            }

        with ThreadPoolExecutor(self.threads) as pool:
            # A single worker thread adds no concurrency, and dispatching to it costs more than a fast request.
            map_fn = pool.map if self.threads > 1 else map
            for batch in batches:
                # Use small chunks to limit memory: a request is a few bytes but a page may be a megabyte.
                chunk_size = (
                    2 * self.threads
                    if "page" in batch.column_names
                    else max(1024, 4 * self.threads)
                )
                for chunk in (
                    batch.slice(start, chunk_size)
                    for start in range(0, len(batch), chunk_size)
                ):
                    requests = _to_pylist(chunk.to_struct_array())
                    result_rows = map_fn(
                        lambda request: self._ask(send, request, to_record), requests
                    )
                    results = pa.RecordBatch.from_pylist(
                        list(result_rows), FETCH_RESULT_SCHEMA
                    )
                    yield pa.record_batch(
                        chunk.columns + results.columns,
                        chunk.column_names + results.column_names,
                    )

    def _ask(
        self, send: SendFn, request: dict, to_record: Callable[[ApiResponse], dict]
    ) -> dict:
        """Send a request, retrying with exponential backoff until the response is valid or attempts run out.

        A request that never gets a valid response lands as corrupt, so it is refetched later instead
        of being mistaken for a missing entity.
        """
        is_listing = "page" in request
        responses = []
        served = False
        succeeded = False
        for attempt in range(
            1, 1 + (self.listing_attempts if is_listing else self.attempts)
        ):
            if attempt > 1:
                time.sleep(
                    min(self.backoff_seconds * 2 ** (attempt - 2), MAX_BACKOFF_SECONDS)
                )
            with suppress(OSError, HTTPException):
                response = ApiResponse(*send({**request, "attempt": attempt}))
                if response.status >= 500 or response.status in _RETRYABLE_STATUS_CODES:
                    response = response._replace(body=None)
                else:
                    served = True
                responses.append(to_record(response))
                if succeeded := _is_valid_response(response, request):
                    break
        *previous_responses, last_response = responses or [
            to_record(ApiResponse(0, None))
        ]
        retry_metadata = {
            "attempts": attempt,
            "replies": len(responses),
            "served": served,
            "answered": succeeded,
        }
        return (
            last_response
            | retry_metadata
            | {"earlier": previous_responses if is_listing else []}
        )


def _to_pylist(column: pa.Array) -> list:
    """Convert to a list column-wise. ``to_pylist`` boxes every value first, which costs more than a fast request."""
    dtype = column.type
    if pa.types.is_string(dtype) or (
        pa.types.is_integer(dtype) and not column.null_count
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_struct(dtype) and (
        names := [struct_field.name for struct_field in dtype]
    ):
        values = [
            dict(zip(names, row, strict=True))
            for row in zip(*map(_to_pylist, column.flatten()), strict=True)
        ]
    elif pa.types.is_list(dtype):
        elements = iter(_to_pylist(column.flatten()))
        values = [
            list(islice(elements, length))
            for length in _to_pylist(column.value_lengths().fill_null(0))
        ]
    else:
        return column.to_pylist()
    for null_index in column.is_null().to_numpy(zero_copy_only=False).nonzero()[0]:
        values[null_index] = None
    return values


def _is_valid_response(response: ApiResponse, request: dict) -> bool:
    """Accept any valid JSON for an entity, even "not found". A listing needs a count or a page of the expected size."""
    body = response.body or ""
    if "page" in request and request["page"] is None:
        return response.status == 200 and body.isascii() and body.isdigit()
    try:
        # int() rejects NaN and Infinity (invalid JSON). Pass it only when needed, as it forces a new decoder per call.
        document = json.loads(
            body, parse_constant=int if "NaN" in body or "Infinity" in body else None
        )
    except ValueError:
        return False
    if "page" not in request:
        return True
    match document:
        case {"d": {"results": list(records)}}:
            return response.status == 200 and request["expected_size"] in (
                None,
                len(records),
            )
    return False
