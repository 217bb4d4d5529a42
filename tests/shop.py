"""Helpers for building small test datasets. All people, numbers and malformed bodies are synthetic."""

import json
from collections import defaultdict
from itertools import count
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from orderlake.sources import tables
from orderlake.warehouse.schema import LOAD_RUNS, LOADED_LINES
from orderlake.warehouse.upkeep import LEGACY_NAMES

ERROR = '{"error":{"code":"not_found"}}'
HTML_ERROR_BODY = "<html>502</html>"
NOON = "2024-07-01 12:00:00"

TABLES = (
    tables.ORDER_PAGES,
    tables.ORDER_RESPONSES,
    tables.LINK_RESPONSES,
    tables.CATALOG_RESPONSES,
    tables.LOOKUP_RESPONSES,
    tables.PRODUCT_RECORDS,
    tables.STOCK_LEVELS,
    tables.PROMOTION_RULES,
    LOADED_LINES,
    LOAD_RUNS,
    tables.SourceTable(
        "collection_pages",
        tables.ORDER_PAGES.schema | {"collection": "string", "http_status": "int"},
    ),
    tables.SourceTable("legacy_lines", dict.fromkeys(LEGACY_NAMES, "string")),
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def one(**fields: object) -> str:
    return json.dumps({"d": {"__metadata": {"type": "Test"}, **fields}})


def many(*records: dict | None) -> str:
    return json.dumps({"d": {"results": records}})


def listed(
    number: str | None,
    day: str = "2024-07-01",
    shop: str | None = None,
    **fields: object,
) -> dict:
    """Build an order record as it appears on a listing page."""
    timestamps = {
        "creationtime": f"{day}T11:00:00",
        "VACreationTime": f"{day}T08:00:00",
    }
    return {
        "code": number,
        "shopCode": shop,
        "totalPrice": "10.00",
        "totalDiscounts": "0",
        **timestamps,
        **fields,
    }


def make_order_entry(order_key: str, sku: str, **fields: object) -> dict:
    """Build an order line as returned by the API."""
    amounts = {"quantity": 1, "totalPrice": "10.00", "basePrice": "10.00"}
    return {
        "integrationKey": f"Online|demoCatalog|{order_key}|{sku}",
        **amounts,
        **fields,
    }


class ShopBuilder:
    """Buffer test rows per table, assigning increasing IDs in insertion order."""

    def __init__(self) -> None:
        self.rows = defaultdict(list)
        self._ids = count(1)

    def add(self, table: str, **values: object) -> dict:
        next_id = next(self._ids)
        row = {
            "response_id": next_id,
            "record_id": next_id,
            "row_id": f"r{next_id:05d}",
            "fetched_at": NOON,
        }
        self.rows[table].append(row | values)
        return self.rows[table][-1]

    def page(self, *orders: dict | None, at: str = NOON, **values: object) -> dict:
        defaults = {
            "listing_id": 1,
            "page": 1,
            "window_start": NOON,
            "window_end": NOON,
            "body": many(*orders),
        }
        return self.add("order_pages", fetched_at=at, **(defaults | values))

    def answer(
        self,
        key: str,
        at: str = NOON,
        table: str = "order_responses",
        **bodies: str | None,
    ) -> None:
        for entity, body in bodies.items():
            self.add(table, entity=entity, parent_key=key, fetched_at=at, body=body)

    def link(self, key: str, at: str = NOON, **bodies: str | None) -> None:
        self.answer(key, at, "link_responses", **bodies)

    def product(self, sku: str, version: str = "Online", **bodies: str | None) -> None:
        key = f"{version}|demoCatalog|{sku}"
        self.add(
            "product_records",
            integration_key=key,
            product_code=sku,
            product_name=f"Product {sku}",
        )
        self.answer(key, NOON, "catalog_responses", **bodies)

    def line(
        self,
        number: str,
        day: str | None = "2024-07-01",
        sku: str | None = "A",
        **values: object,
    ) -> dict:
        """Add a row to the stored order-line table."""
        defaults = {
            "order_number": number,
            "business_date": day,
            "sku": sku,
            "quantity": 1,
            "order_status": "OLD",
        }
        timestamps = {
            "created_at": day and f"{day} 08:00:00",
            "loaded_at": f"{day or '2024-07-01'} 09:00:00",
        }
        return self.add("loaded_lines", **(defaults | timestamps | values))

    def run(self, start_time: str, job: str = "Realtime", **values: object) -> None:
        defaults = {
            "report": f"Order load {job} - {start_time[11:16]}",
            "records": 1,
            "failed": False,
            "execution_time": 1,
        }
        self.add("load_runs", start_time=start_time, **(defaults | values))

    def land(self, data_dir: Path | str) -> str:
        """Append the buffered rows as one new Parquet file per table and clear the buffer."""
        for table in TABLES:
            rows, path = self.rows.pop(table.name, []), Path(table.path(data_dir))
            if rows or not path.exists():
                path.mkdir(parents=True, exist_ok=True)
                columns = {
                    name: _to_arrow_array([row.get(name) for row in rows], sql_type)
                    for name, sql_type in table.schema.items()
                }
                pq.write_table(pa.table(columns), path / f"{uuid4()}.parquet")
        return str(data_dir)


def _to_arrow_array(values: list, sql_type: str) -> pa.Array:
    string_values = [None if value is None else str(value) for value in values]
    return pa.array(string_values, pa.string()).cast(_ARROW_TYPES[sql_type])
