"""Streaming fraud rate aggregations over labelled payments.

Running totals live in Spark's state store, and each micro-batch writes the updated ones. Late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.columns import AMOUNT, ID, LABEL, TIME
from riskloom.config import DEFAULT_CONFIG
from riskloom.functions.temporal import HOUR_SECONDS, seconds_into_period
from riskloom.operators import encoding
from riskloom.operators.cleaning import coerce_inputs
from riskloom.streaming import runner
from riskloom.streaming.increments import IncrementalTable


class CategoryEncodings:
    """Incrementally maintains the smoothed fraud rate of each category."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str] = DEFAULT_CONFIG.encoded_columns,
    ) -> None:
        self.folder, self.columns = folder, columns
        self.counts = IncrementalTable(
            spark, f"{folder}/counts", ["column_name", "category"]
        )

    def start(self, payments: DataFrame, interval: str | None = None) -> StreamingQuery:
        deduplicated_df = runner.deduplicate_transactions(
            payments.select(ID, LABEL, *self.columns)
        )
        counts = encoding.count_categories(deduplicated_df, self.columns)
        return runner.start_aggregation(counts, self.folder, self.counts, interval)

    def read(self, smoothing: float = DEFAULT_CONFIG.smoothing) -> DataFrame:
        """Return the encoding lookup table.

        Every batch changes the global fraud rate, so rates are computed on read to avoid rewriting them all.
        """
        counts = self.counts.read()
        rate = encoding.smoothed_rate(
            counts.agg(encoding.global_fraud_rate()).first()[0], smoothing
        )
        return counts.dropna(subset="category").withColumn("fraud_rate_smooth", rate)


class HourlyFraudRates:
    """Maintains volume and fraud rate per event-time hour. Payments with a null event time are excluded."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.hours = IncrementalTable(spark, f"{folder}/hours", ["hour_start"])

    def start(self, payments: DataFrame, interval: str | None = None) -> StreamingQuery:
        timestamped_df = coerce_inputs(payments.select(ID, LABEL, TIME, AMOUNT)).dropna(
            subset=TIME
        )
        hour_start = (F.col(TIME) - seconds_into_period(HOUR_SECONDS)).alias(
            "hour_start"
        )
        hourly_totals = (
            runner.deduplicate_transactions(timestamped_df)
            .groupBy(hour_start)
            .agg(
                F.count("*").alias("row_count"),
                F.sum(LABEL).alias("fraud_count"),
                F.avg(LABEL).alias("fraud_rate"),
                F.sum(AMOUNT).alias("amount_sum"),
                F.sum(F.when(F.col(LABEL) == 1, F.col(AMOUNT)).otherwise(0.0)).alias(
                    "fraud_amount"
                ),
            )
        )
        return runner.start_aggregation(
            hourly_totals, self.folder, self.hours, interval
        )
