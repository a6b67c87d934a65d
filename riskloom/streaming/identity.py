"""Join a payment stream with device identity records that may arrive early, late or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.columns import ID
from riskloom.operators.cleaning import deduplicate_by_id
from riskloom.operators.merging import merge_unique
from riskloom.sources.scratch import materialize
from riskloom.streaming import runner
from riskloom.streaming.increments import IncrementalTable


class IdentityMerge:
    """Maintains a merged table in which ``has_identity`` flags payments whose identity record has arrived.

    A stream-stream outer join requires a watermark, delays unmatched payments until it passes and drops late records.
    This job instead writes each payment immediately and upserts it when its identity record arrives, however late.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.merged = IncrementalTable(spark, f"{folder}/merged", [ID], order=ID)
        self.records = IncrementalTable(spark, f"{folder}/records", [ID], order=ID)

    def start(
        self, payments: DataFrame, records: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming merge. The join key must be the only column the two streams have in common."""
        if set(payments.columns) & set(records.columns) != {ID}:
            raise ValueError(
                f"payments and device records must share {ID} and no other column"
            )
        combined_stream = payments.select(F.struct("*").alias("payment")).unionByName(
            records.select(F.struct("*").alias("record")), allowMissingColumns=True
        )
        return runner.start(combined_stream, self.folder, self._merge, interval)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        payments, records = (
            batch_df.filter(F.col(side).isNotNull()).select(f"{side}.*")
            for side in ("payment", "record")
        )
        self.records.write(batch_id, deduplicate_by_id(records))
        if self.merged.last_number(before=batch_id) is not None:
            pending_payments = self.merged.read_matching(
                records, before=batch_id
            ).filter("NOT has_identity")
            payments = payments.union(pending_payments.to(payments.schema))
        upserts = materialize(deduplicate_by_id(payments))
        self.merged.write(
            batch_id,
            merge_unique(
                upserts, self.records.read_matching(upserts), marker="has_identity"
            ),
        )
