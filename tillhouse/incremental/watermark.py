"""High-watermark incremental model: load only rows dated after the latest stored date.

This is cheap, but misses late-arriving orders and updates to old ones. ``incremental.refresh`` handles both.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.incremental.keyed import KeyedTable
from tillhouse.models.lines import order_date
from tillhouse.models.staging import ORDER_STAGING
from tillhouse.operators.joins import null_safe_semi_join
from tillhouse.sources.schemas import ORDERS
from tillhouse.sources.warehouse import Warehouse

DATED_LINES = KeyedTable("live.dated_lines", ORDERS.key, dated_by="order_date")


def append_newer_lines(warehouse: Warehouse, raw_orders: DataFrame) -> None:
    """Load all staged order lines on the first run, then only those dated after the high watermark."""
    with warehouse.release("append newer lines") as txn:
        if not DATED_LINES.exists(txn):
            DATED_LINES.replace(
                txn,
                _stage_dated_lines(raw_orders, "initial"),
                DATED_LINES.estimate_keys(raw_orders),
            )
            return
        watermark = DATED_LINES.read(txn).agg(F.max("order_date")).first()[0]
        is_newer = order_date() > F.lit(watermark).cast("date")
        # Only keys with a row past the watermark qualify, but deduplication must also see their older-dated rows.
        candidate_keys = txn.workspace.keep(
            raw_orders.where(is_newer).select(*ORDERS.key).distinct()
        )
        if not candidate_keys.isEmpty():
            increment = _stage_dated_lines(
                null_safe_semi_join(raw_orders, candidate_keys, ORDERS.key), "increment"
            )
            DATED_LINES.upsert(txn, increment.where(is_newer))


def _stage_dated_lines(raw_orders: DataFrame, loaded_by: str) -> DataFrame:
    return ORDER_STAGING.stage(raw_orders).select(
        "*", order_date(), F.lit(loaded_by).alias("loaded_by")
    )
