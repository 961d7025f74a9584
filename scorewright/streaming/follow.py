"""The ``foreachBatch`` sink shared by all streaming jobs, which applies each batch to a keyed table exactly once."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from scorewright.sinks import KeyedTable
from scorewright.storage import scratch_scope


def start_upsert_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    after_batch: Callable[[int], None] = lambda batch_id: None,
    interval: timedelta | None = None,
    delete_condition: Column | bool = False,
) -> StreamingQuery:
    """Start a query that upserts each transformed micro-batch into ``table``, using the batch ID as commit number.

    For a streaming aggregation, a batch contains the updated groups. The checkpoint is stored in the table's folder.
    On restart, Spark replays the unfinished batch: its commit is not repeated, but ``after_batch`` is called again
    and must be idempotent. The query triggers every ``interval`` or, if that is ``None``, processes all available
    data and stops. Rows that match ``delete_condition`` delete their key.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            if table.commits()[-1:] == [batch_id]:
                # Consume the replayed batch anyway: Spark updates its state store only for the rows consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(transform(batch_df), batch_id, delete_condition)
            after_batch(batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
        )
    return writer.option("checkpointLocation", f"{table.path}/progress").start()
