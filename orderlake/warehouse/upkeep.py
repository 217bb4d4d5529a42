"""Maintenance of the order-line table: deduplication, partition deletion, and all-string export and import.
Functions that take a session and a data directory only modify a scratch copy of the table.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when, xxhash64

from orderlake import demo
from orderlake.functions.times import DayRange, is_in_days, format_timestamp
from orderlake.functions.values import (
    MONEY_TYPE,
    MONEY_PATTERN,
    INTEGER_PATTERN,
    order_key,
    cast_if_matches,
)
from orderlake.operators.columns import conform_to_schema, require_columns
from orderlake.operators.narrowing import (
    build_key_predicate,
    apply_bloom_filter,
    split_by_keys,
)
from orderlake.sinks.files import SharedPath
from orderlake.sinks.scratch import Scratch
from orderlake.sinks.table import Day, Table, collect_distinct_days
from orderlake.warehouse.schema import LINE_SCHEMA, LINE_DATA_SCHEMA, LOADED_LINES
from orderlake.warehouse.store import Warehouse

# This key ignores shop and price, so it also drops some distinct lines; ``dedup_loss_audit`` reports them.
LINE_KEY = ("order_number", "sku", "quantity")

TEXT_SCHEMA = dict.fromkeys(LINE_DATA_SCHEMA, "string")

# Maps legacy column names to their current names.
LEGACY_NAMES = {
    "uuid": "row_id",
    "id_sistema": "order_guid",
    "data_criacao_pedido": "created_at",
    "data_request": "loaded_at",
    "numero_pedido": "order_number",
    "status_pedido": "order_status",
    "cpf": "tax_id_hash",
    "celular": "mobile_hash",
    "email_ordem": "email_hash",
    "sku_produto": "sku",
    "qtd_parcelas": "installments",
    "valor_parcela": "installment_amount",
    "valor_total_sku": "line_total",
    "bandeira_cartao": "card_brand",
    "valor_total_pedido": "order_total",
    "total_desconto": "order_discount",
    "data_transacao_pgto": "payment_at",
    "fii_codigo": "issuer_code",
    "fii_autorizacao": "authorization_code",
    "fii_status": "issuer_status",
    "token_requisicao": "request_token",
    "provedor_pagamento": "payment_provider",
    "status_transacao": "payment_status",
    "valor_transacao": "payment_amount",
    "data_transacao_final": "payment_entry_at",
    "status_transacao_detalhada": "payment_status_detail",
    "brinde": "gift_mask",
    "cupom_interno": "internal_coupon",
    "cupom_carrinho": "cart_coupon",
    "codigo_erp": "erp_codes",
    "ov": "tracking_ids",
    "numero_serie_nf": "invoice_series",
    "data_criacao_nf": "consignment_created_at",
    "codigo_rastreio": "consignment_codes",
    "dias_entrega": "delivery_days",
    "erp_msg": "erp_messages",
    "quantidade": "quantity",
    "preco_base": "base_price",
    "shop_code": "shop_code",
    "login": "vendor_login",
    "numero_nf": "invoice_numbers",
    "nome_comercial": "commercial_name",
}

ADDED_COLUMNS = tuple(
    name for name in LINE_DATA_SCHEMA if name not in LEGACY_NAMES.values()
)
"""The six columns missing from the legacy table."""

_LEGACY_TIME_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated order-line table."""
    table = Warehouse.trial_copy(spark, data_dir).lines()
    remove_duplicates(table)
    return table.read()


def remove_duplicates(table: Table, key: Sequence[str] = LINE_KEY) -> None:
    """Deduplicate the table, keeping the row with the highest ``row_id`` for each key."""
    replace_days_and_deduplicate(table, (), table.read(()), key)


def replace_days_and_deduplicate(
    table: Table,
    days: Iterable[Day],
    rebuilt_df: DataFrame,
    key: Sequence[str] = LINE_KEY,
) -> None:
    """Replace the partitions for ``days`` with ``rebuilt_df`` and deduplicate by key in a single commit.

    Rebuilt rows take precedence over existing rows and are ranked by descending order key. Other partitions are
    rewritten only if they contain duplicates. The result is recorded as a *clean version*, so the next run can
    skip comparing its rows with each other. Only potential duplicates are shuffled by key.
    """
    days, checked_version = set(days), table.version
    clean_versions_dir = SharedPath(table.spark, f"{table.path}/clean/{'+'.join(key)}")
    clean_version = max(
        {0, *table.versions()}
        & {0, *map(int, filter(str.isdigit, clean_versions_dir.names()))}
    )
    rebuilt_df, key_hash = conform_to_schema(rebuilt_df, table.schema), xxhash64(
        *key
    ).alias("key_hash")
    with Scratch(table.spark) as scratch:
        # Shuffle only the key hash. At worst, a collision causes an unnecessary partition rewrite.
        duplicate_keys_df = scratch.keep(
            find_duplicate_candidates(table, clean_version, days, rebuilt_df, key)
            .groupBy(key_hash, "business_date")
            .count()
            .withColumn("copies", F.sum("count").over(Window.partitionBy("key_hash")))
            .filter(col("copies") > 1)
            .select("key_hash", "business_date")
        )
        days_with_duplicates = collect_distinct_days(duplicate_keys_df)
        if days or days_with_duplicates:
            (existing_duplicates_df, existing_unique_df), (
                rebuilt_duplicates_df,
                rebuilt_unique_df,
            ) = (
                split_by_keys(
                    df.select("*", key_hash), duplicate_keys_df.select("key_hash")
                )
                for df in (table.read(days_with_duplicates - days), rebuilt_df)
            )
            deduplicated_df = rebuilt_unique_df.union(
                _resolve_duplicates(existing_duplicates_df, rebuilt_duplicates_df, key)
            )
            # Concurrently appended rows were not checked, so in that case only the earlier version is marked clean.
            if (
                table.replace(
                    days,
                    deduplicated_df,
                    tidied=days_with_duplicates,
                    carried=existing_unique_df,
                )
                and table.version == checked_version + 1
            ):
                checked_version = table.version
    clean_versions_dir.add_file(str(checked_version), "")


def _resolve_duplicates(
    existing_df: DataFrame, rebuilt_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    candidates_df = existing_df.unionByName(
        rebuilt_df.withColumn("rebuilt_order", order_key()), allowMissingColumns=True
    )
    # Spark applies the window group limit within each task before the shuffle, so hot keys do not cause skew.
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(desc("rebuilt_order"), desc("row_id"))
    )
    return (
        candidates_df.withColumn("place", row_number)
        .filter(col("place") == 1)
        .select(existing_df.columns)
    )


def find_duplicate_candidates(
    table: Table,
    clean_version: int,
    days: set[Day],
    rebuilt_df: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    """Return the key and business date of each potential duplicate after ``rebuilt_df`` replaces ``days``.

    Candidates are the rows written since ``clean_version``, plus older rows that pass a Bloom filter on those
    keys. Files with only other order numbers are skipped. The shuffle scales with the changes, not the table size.
    """
    is_retained = ~is_in_days(days).eqNullSafe(True)
    columns = list(dict.fromkeys([*key, "business_date"]))
    unchecked_df = (
        table.read_since(clean_version)
        .filter(is_retained)
        .select(columns)
        .union(rebuilt_df.select(columns))
    )
    if not clean_version:
        return unchecked_df
    checked_df = table.read_until(clean_version).filter(is_retained).select(columns)
    if "order_number" in key:
        checked_df = checked_df.filter(
            build_key_predicate(unchecked_df.select("order_number"))[0]
            | col("order_number").isNull()
        )
    return unchecked_df.union(apply_bloom_filter(checked_df, unchecked_df.select(*key)))


def delete_days(
    spark: SparkSession, data_dir: str, ranges: Sequence[DayRange] = demo.DAYS_TO_DELETE
) -> DataFrame:
    """Delete the given date ranges and return the remaining rows."""
    table = Warehouse.trial_copy(spark, data_dir).lines()
    for day_range in ranges:
        table.delete(day_range.days())
    return table.read().select(
        "row_id",
        "order_number",
        "shop_code",
        "sku",
        "line_total",
        "created_at",
        "business_date",
    )


def export_strings(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Overwrite the all-string export, then read it back and return it."""
    export_table = Table(
        spark, output_path or Scratch(spark).path("export"), TEXT_SCHEMA
    )
    export_table.overwrite(as_text(LOADED_LINES.read(spark, data_dir)))
    return export_table.read()


def as_text(lines: DataFrame, null_text: str = "None") -> DataFrame:
    """Cast the 48 columns to strings: money with two decimals, timestamps to the second, nulls as ``null_text``."""
    string_columns = [
        (
            format_timestamp(name).alias(name)
            if sql_type == "timestamp_ntz"
            else col(name).cast("string")
        )
        for name, sql_type in LINE_DATA_SCHEMA.items()
    ]
    return lines.select(string_columns).fillna(null_text)


def export_legacy(lines: DataFrame) -> DataFrame:
    """Return the all-string export with only the legacy columns, under their legacy names."""
    return as_text(lines).select(*LEGACY_NAMES.values()).toDF(*LEGACY_NAMES)


def legacy_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and append the rows of the all-string legacy table, and return the updated order-line table."""
    # Infer the schema from the files: an explicit schema would silently fill a missing column with nulls.
    converted_df = convert_legacy_rows(
        spark.read.parquet(f"{data_dir}/legacy_lines.parquet")
    )
    table = Warehouse.trial_copy(spark, data_dir).lines()
    table.append(converted_df)
    return table.read()


def convert_legacy_rows(legacy_df: DataFrame) -> DataFrame:
    """Convert legacy rows to the current schema. Invalid values become null without affecting the rest of the row."""
    legacy_df = legacy_df.toDF(*(name.lower() for name in legacy_df.columns))
    require_columns(legacy_df, LEGACY_NAMES)
    return (
        legacy_df.select(
            [
                _cast_legacy_value(col(old), LINE_SCHEMA[new]).alias(new)
                for old, new in LEGACY_NAMES.items()
            ]
        )
        .withColumns(
            {name: lit(None).cast(LINE_SCHEMA[name]) for name in ADDED_COLUMNS}
        )
        .withColumn("business_date", col("created_at").cast("date"))
        .select(*LINE_SCHEMA)
    )


def _cast_legacy_value(column: Column, sql_type: str) -> Column:
    if sql_type == "string":
        return when(~column.isin("None", "nan"), column)
    if sql_type == "bigint":
        # Integers were converted to floats upstream, so they may end in ".0".
        return cast_if_matches(
            column, rf"{INTEGER_PATTERN}(\.0)?", "decimal(20,0)"
        ).try_cast("bigint")
    return cast_if_matches(
        column,
        MONEY_PATTERN if sql_type == MONEY_TYPE else _LEGACY_TIME_PATTERN,
        sql_type,
    )
