"""Point lookups of the landed data for a few orders, without a full scan of the archive.

Key filters are pushed down to the sorted, compacted files. No listing pages are parsed, only these orders' responses.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from orderlake import demo
from orderlake.plans.loads import OrderSource
from orderlake.sinks.scratch import Scratch
from orderlake.warehouse.schema import LOADED_LINES
from orderlake.warehouse.stored import get_distinct_orders

FINAL_STATUSES = ("COMPLETED", "CANCELLED")


def find_orders(source: OrderSource, keys: DataFrame, as_of: datetime) -> DataFrame:
    """Return the order lines that a load at ``as_of`` would produce for the given ``order_key`` values.

    The result reflects the last update of the compacted archive. Null keys and keys never listed return no rows.
    """
    with Scratch(source.spark) as scratch:
        keys = scratch.keep(keys.select("order_key"))
        headers = scratch.keep(
            source.folded.headers(zone=source.zone, keys=keys).join(
                keys, "order_key", "left_semi"
            )
        )
        return Scratch(source.spark).keep(
            source.rows(source.with_dossiers(headers, scratch), as_of)
        )


def largest_open_orders(
    spark: SparkSession,
    folder: str,
    top_n: int = 10,
    as_of: datetime = demo.DEMO_NOW,
    salt: str = demo.SALT,
) -> DataFrame:
    """Return the current source data for the ``top_n`` highest-value orders still open in the warehouse."""
    source = OrderSource(spark, folder, salt, folded_path=Scratch(spark).path("folded"))
    source.folded.update()
    loaded_orders = get_distinct_orders(
        LOADED_LINES.read(spark, folder), ["order_status", "order_total"]
    )
    open_orders = loaded_orders.filter(
        ~col("order_status").isin(*FINAL_STATUSES).eqNullSafe(True)
    )
    return find_orders(
        source,
        open_orders.orderBy(desc("order_total"), "order_key").limit(top_n),
        as_of,
    )
