"""Write streams to incremental tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.columns import ID
from riskloom.streaming.increments import IncrementalTable


def start(
    stream: DataFrame,
    folder: str,
    handle: Callable[[DataFrame, int], None],
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handle(batch_df, batch_id)`` for each micro-batch, checkpointing to ``<folder>/checkpoint``.

    With an ``interval`` such as ``"1 minute"`` the query keeps running; otherwise it stops once it has caught up.
    On restart, Spark retries an uncommitted batch with the same rows and batch ID. Handlers are idempotent: they build
    increment ``batch_id`` on earlier increments, so a retry overwrites its own output with no data loss or duplicates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.foreachBatch(handle).trigger(**trigger).start()


def start_aggregation(
    aggregated_df: DataFrame, folder: str, table: IncrementalTable, interval: str | None
) -> StreamingQuery:
    """Start a streaming aggregation in update mode, writing the groups changed by each micro-batch to ``table``."""
    return start(
        aggregated_df,
        folder,
        lambda batch_df, batch_id: table.write(batch_id, batch_df),
        interval,
        "update",
    )


def deduplicate_transactions(stream: DataFrame) -> DataFrame:
    """Deduplicate by transaction ID, without a watermark since duplicates can be arbitrarily late. State holds only IDs.

    On a stream, Spark shuffles all duplicates of an ID to one task, so most are first dropped locally to limit skew.
    """
    return stream.mapInArrow(_deduplicate_within_batches, stream.schema).dropDuplicates(
        [ID]
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(
            batch[ID].to_numpy(zero_copy_only=False), return_index=True
        )
        yield batch.take(first_indices)
