"""Write a stream to the warehouse with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.warehouse import Transaction, Warehouse


def write_to_warehouse(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` in one transaction per micro-batch.

    The query stops once it has caught up, unless ``every`` sets a trigger interval such as '1 minute'.
    Its checkpoint is stored in the warehouse, so restarting it under the same name resumes it. Spark
    replays interrupted micro-batches; each transaction records its batch ID so that a batch that was
    already committed is skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        offset_key = f"stream {name} {warehouse.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        with warehouse.release(f"{name} micro-batch {batch_id}") as txn:
            if batch_id > txn.marks.get(offset_key, -1):
                process_batch(txn, batch_df)
                txn.marks[offset_key] = batch_id

    checkpoint_path = warehouse.root / "_streams" / name
    writer = stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", str(checkpoint_path)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
