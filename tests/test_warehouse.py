from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from orderlake.functions.times import DayRange
from orderlake.warehouse.schema import LOADED_LINES
from orderlake.warehouse.store import Warehouse
from orderlake.warehouse.stored import stored_orders
from orderlake.warehouse.upkeep import (
    LEGACY_NAMES,
    LINE_KEY,
    delete_days,
    export_legacy,
    export_strings,
    convert_legacy_rows,
    find_duplicate_candidates,
    remove_duplicates,
    replace_days_and_deduplicate,
)
from tests.comparison import assert_tables_equal, rows_of
from tests.shop import ShopBuilder


@pytest.fixture
def warehouse(spark, tmp_path):
    shop = ShopBuilder()
    shop.line("1", "2024-06-01", row_id="b")
    shop.line("1", "2024-06-02", row_id="a", shop_code="shop1")
    shop.line("2", "2024-06-03", row_id="c")
    return Warehouse.trial_copy(spark, shop.land(tmp_path))


def test_partitions_without_duplicates_are_not_rewritten(warehouse):
    original_files = warehouse.lines().read([date(2024, 6, 3)]).inputFiles()
    for _ in range(2):
        remove_duplicates(warehouse.lines())
    assert rows_of(warehouse.lines().read(), "row_id") == [("b",), ("c",)]
    assert warehouse.lines().read([date(2024, 6, 3)]).inputFiles() == original_files
    assert warehouse.lines().version == 2


def test_incremental_deduplication_compares_only_candidate_rows(spark, tmp_path):
    def build_lines(batch_name, rows):
        shop = ShopBuilder()
        for order_number, day, sku in rows:
            shop.line(order_number, day, sku, row_id=batch_name)
        return LOADED_LINES.read(spark, shop.land(tmp_path / batch_name))

    table = Warehouse(spark, str(tmp_path)).lines()
    days_to_replace = {date(2024, 6, 1)}
    table.append(
        build_lines(
            "old",
            [
                (f"{n // 100:03}", f"2024-05-{n % 9 + 1:02}", f"S{n % 100}")
                for n in range(9000)
            ],
        )
    )
    table.append(build_lines("odd", [(None, None, None)]))
    remove_duplicates(table)
    deduplicated_version = table.version
    table.append(
        build_lines("polled", [("007", "2024-07-01", "S1"), (None, "2024-07-01", None)])
    )
    replacement_df = build_lines(
        "anew", [("042", "2024-06-01", "S5"), ("999", "2024-06-01", "S5")]
    )

    assert (
        find_duplicate_candidates(
            table, deduplicated_version, days_to_replace, replacement_df, LINE_KEY
        ).count()
        == 4 + 3
    )
    replace_days_and_deduplicate(table, days_to_replace, replacement_df)
    assert rows_of(table.read().groupBy("row_id").count()) == [
        ("anew", 2),
        ("old", 8998),
        ("polled", 2),
    ]
    assert (
        len(
            table.read_until(deduplicated_version)
            .select("business_date")
            .distinct()
            .collect()
        )
        == 7
    )


def test_concurrent_appends_are_deduplicated_on_next_run(warehouse):
    stale_table = warehouse.lines()
    warehouse.lines().append(warehouse.lines().read([date(2024, 6, 3)]))
    remove_duplicates(stale_table)
    assert rows_of(warehouse.lines().read(), "row_id") == [("b",), ("c",), ("c",)]
    remove_duplicates(warehouse.lines())
    assert rows_of(warehouse.lines().read(), "row_id") == [("b",), ("c",)]


def test_adding_shop_code_to_key_deduplicates_per_shop(warehouse):
    remove_duplicates(warehouse.lines(), [*LINE_KEY, "shop_code"])
    assert warehouse.lines().read().count() == 3
    remove_duplicates(warehouse.lines())
    assert warehouse.lines().read().count() == 2


def test_queries_read_live_warehouse_without_modifying_it(spark, warehouse):
    warehouse.lines().delete([date(2024, 6, 1)])
    assert (
        delete_days(spark, warehouse.path, [DayRange.single(date(2024, 6, 2))]).count()
        == 1
    )
    assert rows_of(stored_orders(spark, warehouse.path), "order_key") == [
        ("1|shop1",),
        ("2|null",),
    ]


def test_export_formats(spark, awkward):
    exported_df = export_strings(spark, awkward).filter(col("order_number") == "spring")
    assert rows_of(
        exported_df, "created_at", "order_total", "quantity", "tax_id_hash", "shop_code"
    ) == [("2024-03-10 02:30:00", "10000000.50", "1", "", "None")]


def test_legacy_export_round_trips(spark, tiny):
    lines_df = LOADED_LINES.read(spark, tiny).replace("None", None)
    imported_df = convert_legacy_rows(
        export_legacy(lines_df).withColumnRenamed("cpf", "CPF")
    )
    shared_columns = list(LEGACY_NAMES.values())
    assert_tables_equal(
        imported_df.select(shared_columns), lines_df.select(shared_columns)
    )


def test_invalid_legacy_value_nulls_only_affected_field(spark, awkward):
    imported_df = convert_legacy_rows(
        spark.read.parquet(f"{awkward}/legacy_lines.parquet")
    )
    parsed_by_sku = {
        row[0]: row[1:]
        for row in rows_of(imported_df, "sku", "quantity", "line_total", "created_at")
    }
    assert parsed_by_sku.pop("2.0") == (2, 2, None)
    assert parsed_by_sku.pop("-1.5") == (None, -1.5, None)
    assert parsed_by_sku.pop("2024-01-05 10:00:00") == (
        None,
        None,
        datetime(2024, 1, 5, 10),
    )
    assert parsed_by_sku == dict.fromkeys(
        [None, "na", "", "1e3", " 1", "2024-02-30T10:00:00"], (None, None, None)
    )


def test_missing_legacy_column_raises_value_error(spark, awkward):
    with pytest.raises(ValueError, match="cpf"):
        convert_legacy_rows(
            spark.read.parquet(f"{awkward}/legacy_lines.parquet").drop("cpf")
        )
