"""Streaming ingestion of raw payment lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.columns import AMOUNT, LABEL
from riskloom.operators import ingestion
from riskloom.session import run_concurrently
from riskloom.sources.scratch import materialize
from riskloom.streaming import runner
from riskloom.streaming.increments import IncrementalTable


class PaymentIngestion:
    """Appends valid records to a typed table, quarantines invalid lines and counts skipped non-record lines."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self.folder, self.schema = folder, schema
        self.accepted = IncrementalTable(spark, f"{folder}/accepted")
        self.quarantine = IncrementalTable(spark, f"{folder}/quarantine")
        self.skipped = IncrementalTable(spark, f"{folder}/skipped")

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        return runner.start(lines, self.folder, self._take_in, interval)

    def file_report(self) -> DataFrame:
        """Return per-file line counts by outcome, plus the fraud count and total amount of accepted records."""
        outcomes = (
            self.accepted.read()
            .selectExpr(
                "file_name", "'accepted' AS outcome", "1 AS lines", LABEL, AMOUNT
            )
            .unionByName(
                self.quarantine.read().selectExpr(
                    "file_name", "reason AS outcome", "1 AS lines"
                ),
                True,
            )
            .unionByName(
                self.skipped.read().selectExpr(
                    "file_name", "'skipped' AS outcome", "count AS lines"
                ),
                True,
            )
        )
        return outcomes.groupBy("file_name").agg(
            *(
                F.expr(f"sum(if(outcome = '{outcome}', lines, 0)) AS {outcome}_lines")
                for outcome in ("skipped", "bad_shape", "bad_key", "accepted")
            ),
            F.count_if(F.col(LABEL) == 1).alias("fraud_lines"),
            F.zeroifnull(F.sum(AMOUNT)).alias("amount_sum"),
        )

    def _take_in(self, lines: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(ingestion.parse_payments(lines, self.schema))
        skipped_counts = (
            lines.filter(~ingestion.is_payment_record()).groupBy("file_name").count()
        )
        run_concurrently(
            lines.sparkSession,
            lambda: self.accepted.write(batch_id, ingestion.accepted(parsed_df)),
            lambda: self.quarantine.write(batch_id, ingestion.rejected(parsed_df)),
            lambda: self.skipped.write(batch_id, skipped_counts),
        )
