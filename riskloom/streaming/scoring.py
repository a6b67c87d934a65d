"""Enrich streaming payments with pre-fitted risk rates and card profiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.columns import AMOUNT, CARD, EMAIL, ID, LABEL
from riskloom.config import DEFAULT_CONFIG
from riskloom.functions.amounts import outlier_features
from riskloom.functions.interactions import CARD_FAMILY, card_family
from riskloom.operators.card_amounts import compute_amount_stats
from riskloom.operators.cleaning import coerce_inputs, deduplicate_by_id
from riskloom.operators.encoding import RiskTable, fit_email_risk, fit_family_risk
from riskloom.operators.lookups import Lookup, join_lookups
from riskloom.session import run_concurrently
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import read_complete, write_parquet
from riskloom.streaming import runner
from riskloom.streaming.increments import IncrementalTable


@dataclass(frozen=True)
class RiskProfile:
    """Training set statistics for email domains, card families and cards. Each row is scored independently."""

    email_risk: RiskTable
    family_risk: RiskTable
    cards: Lookup

    @classmethod
    def fit(cls, train_df: DataFrame) -> RiskProfile:
        """Fit the profile on the training data, deduplicated by transaction ID."""
        cleaned_df = materialize(
            coerce_inputs(
                deduplicate_by_id(train_df.select(ID, LABEL, AMOUNT, CARD, EMAIL))
            )
        )
        return cls(
            *run_concurrently(
                train_df.sparkSession,
                lambda: fit_email_risk(cleaned_df),
                lambda: fit_family_risk(cleaned_df),
                lambda: Lookup.of(compute_amount_stats(cleaned_df), CARD),
            )
        )

    def score(
        self,
        payments: DataFrame,
        outlier_threshold: float = DEFAULT_CONFIG.outlier_threshold,
    ) -> DataFrame:
        df = coerce_inputs(payments).withColumn(CARD_FAMILY, card_family())
        df = self.family_risk.transform(
            self.email_risk.transform(join_lookups(df, self.cards))
        )
        return df.withColumns(outlier_features(outlier_threshold))

    def save(self, folder: str) -> None:
        self.email_risk.save(f"{folder}/email_risk")
        self.family_risk.save(f"{folder}/family_risk")
        write_parquet(self.cards.table, f"{folder}/cards")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RiskProfile:
        return cls(
            RiskTable.load(spark, f"{folder}/email_risk"),
            RiskTable.load(spark, f"{folder}/family_risk"),
            Lookup.of(read_complete(spark, f"{folder}/cards"), CARD),
        )


class PaymentScoring:
    """Deduplicates, scores and writes incoming payments using the ``RiskProfile`` saved at ``profile_dir``."""

    def __init__(self, spark: SparkSession, folder: str, profile_dir: str) -> None:
        self.folder = folder
        self.profile = RiskProfile.load(spark, profile_dir)
        self.scored = IncrementalTable(spark, f"{folder}/scored")

    def start(self, payments: DataFrame, interval: str | None = None) -> StreamingQuery:
        return runner.start(
            runner.deduplicate_transactions(payments),
            self.folder,
            self._score,
            interval,
        )

    def _score(self, payments: DataFrame, batch_id: int) -> None:
        self.scored.write(batch_id, self.profile.score(materialize(payments)))
