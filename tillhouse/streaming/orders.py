"""Incrementally update the staged order lines and the live marts from streams.

An order line update can arrive weeks late and must still be applied, so no watermark could safely evict
a line from a state store. State is kept in warehouse tables instead, where it can grow to any size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.incremental.refresh import LoadBatch, apply_load
from tillhouse.ingest.typed import get_accepted_rows, get_rejected_lines, type_lines
from tillhouse.operators.joins import union_all
from tillhouse.settings import ModelSettings
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.lines import number_lines, with_positions
from tillhouse.sources.schemas import ORDERS
from tillhouse.sources.tables import STREAM_OPTIONS
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.streaming.sink import write_to_warehouse

REJECTED_LINES = "quarantine.streamed_order_lines"


def start_raw_rows_stream(
    streams: LoadBatch,
    warehouse: Warehouse,
    settings: ModelSettings,
    marts: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Merge streams of raw rows into the live tables. A single query reads them all to avoid race conditions."""
    entity_streams = streams.by_entity()
    tagged_df = union_all(
        df.withColumn("_entity", F.lit(entity)) for entity, df in entity_streams.items()
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        load = LoadBatch(
            **{
                entity: batch_df.where(F.col("_entity") == entity)
                for entity in entity_streams
            }
        )
        apply_load(txn, load, settings, marts)

    return write_to_warehouse(
        tagged_df, warehouse, f"raw_{'_'.join(entity_streams)}", process_batch, every
    )


def start_landed_orders_stream(
    landing_zone: LandingZone,
    warehouse: Warehouse,
    settings: ModelSettings,
    marts: Sequence[str] = (),
    every: str | None = None,
    options: Mapping[str, str] = STREAM_OPTIONS,
) -> StreamingQuery:
    """Parse newly landed order files and merge them into the live tables, quarantining rejected lines."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        typed_df = number_lines(
            type_lines(with_positions(batch_df), ORDERS), txn.workspace
        )
        txn.append(REJECTED_LINES, get_rejected_lines(typed_df).hint("rebalance"))
        apply_load(txn, LoadBatch(orders=get_accepted_rows(typed_df)), settings, marts)

    return write_to_warehouse(
        landing_zone.stream(ORDERS.name, options),
        warehouse,
        "landed_orders",
        process_batch,
        every,
    )
