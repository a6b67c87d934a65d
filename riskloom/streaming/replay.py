"""Replay stored tables through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.config import DEFAULT_CONFIG
from riskloom.session import map_concurrently
from riskloom.sources import files
from riskloom.sources.scratch import ScratchFolder
from riskloom.sources.tables import repartition_if_small

NUM_DELIVERIES = 3


def replay(
    job: Callable[..., StreamingQuery],
    *tables: DataFrame,
    deliveries: int = NUM_DELIVERIES,
    seed: int = DEFAULT_CONFIG.seed,
) -> None:
    """Run ``job`` with one input stream per table until every row has been processed.

    Rows are randomly partitioned into deliveries, simulating late data, out-of-order data and duplicates across batches.
    The job restarts from its checkpoint for each delivery, as it would under a scheduler. Staged files are deleted
    on success but retained after a failure, because the checkpoint may still reference them.
    """
    spark = tables[0].sparkSession
    scratch = ScratchFolder(spark, "replay")
    folder = scratch.path

    def stage_as_stream(index: int) -> DataFrame:
        table = tables[index]
        staged_df = repartition_if_small(table).withColumn(
            "delivery", F.floor(F.rand(seed + index * 2**32) * deliveries)
        )
        staged_df.write.partitionBy("delivery").parquet(f"{folder}/pending/{index}")
        return spark.readStream.schema(table.schema).parquet(
            f"{folder}/inbox/{index}/*"
        )

    streams = map_concurrently(spark, range(len(tables)), stage_as_stream)
    for delivery in range(deliveries):
        for index, table in enumerate(tables):
            pending_path = f"{folder}/pending/{index}/delivery={delivery}"
            inbox_path = f"{folder}/inbox/{index}/{delivery}"
            if files.exists(spark, pending_path):
                files.move(spark, pending_path, inbox_path)
            else:
                table.filter(F.lit(False)).write.parquet(inbox_path)
        job(*streams.values()).awaitTermination()
    scratch.remove()
