"""Queries that replay stored tables through the streaming jobs in batches and return each job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import AMOUNT, CARD, EMAIL, ID, LABEL, TIME
from riskloom.queries import inputs
from riskloom.sources.tables import read_table
from riskloom.streaming.cards import CardProfiles, CardVelocities
from riskloom.streaming.identity import IdentityMerge
from riskloom.streaming.ingest import PaymentIngestion
from riskloom.streaming.rates import CategoryEncodings, HourlyFraudRates
from riskloom.streaming.replay import replay
from riskloom.streaming.scoring import PaymentScoring, RiskProfile


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest payment CSV lines exactly once and return a per-file ingestion report."""
    schema = inputs.load_transactions(spark, data_dir).schema
    job = PaymentIngestion(
        spark, inputs.resolve_output_dir(spark, output_dir, "intake"), schema
    )
    replay(job.start, read_table(spark, data_dir, "transaction_csv"))
    return job.file_report()


def stream_merge_identity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each test transaction to its identity record, regardless of arrival order."""
    job = IdentityMerge(
        spark, inputs.resolve_output_dir(spark, output_dir, "identity-merge")
    )
    replay(
        job.start,
        inputs.load_transactions(spark, data_dir, "test"),
        inputs.identity(spark, data_dir, "test"),
    )
    return job.merged.read().select(
        ID, TIME, CARD, "has_identity", "devicetype", "id_30", "id_31"
    )


def stream_score_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score streamed test transactions using the fraud rates and card profiles fitted on the train split."""
    job_dir = inputs.resolve_output_dir(spark, output_dir, "scoring")
    RiskProfile.fit(inputs.load_transactions(spark, data_dir)).save(
        f"{job_dir}/profile"
    )
    job = PaymentScoring(spark, job_dir, f"{job_dir}/profile")
    replay(
        job.start,
        inputs.load_transactions(spark, data_dir, "test").select(
            ID, AMOUNT, CARD, EMAIL
        ),
    )
    score_columns = (
        "email_fraud_rate",
        "card_family_fraud_rate",
        "amt_deviation_from_mean",
        "is_amt_outlier",
    )
    return job.scored.read().select(ID, *score_columns)


def stream_card_velocity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute hourly, daily and weekly card velocity for each test transaction, updating it as late data arrives."""
    job = CardVelocities(
        spark, inputs.resolve_output_dir(spark, output_dir, "velocities")
    )
    replay(
        job.start,
        inputs.load_transactions(spark, data_dir, "test").select(ID, CARD, TIME),
    )
    return job.velocities.read().drop(CARD, TIME)


def stream_card_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize card spending profiles from the train split and update them with streamed test transactions."""
    job = CardProfiles(spark, inputs.resolve_output_dir(spark, output_dir, "profiles"))
    job.create(inputs.load_transactions(spark, data_dir))
    replay(
        job.start,
        inputs.load_transactions(spark, data_dir, "test").select(
            ID, CARD, TIME, AMOUNT
        ),
    )
    return job.read()


def stream_category_encodings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally compute smoothed category encodings from streamed train transactions."""
    job = CategoryEncodings(
        spark, inputs.resolve_output_dir(spark, output_dir, "encodings")
    )
    replay(
        job.start,
        inputs.load_transactions(spark, data_dir).select(ID, LABEL, *job.columns),
    )
    return job.read()


def stream_hourly_fraud_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally compute volume and fraud rate per event-time hour from streamed train transactions."""
    job = HourlyFraudRates(spark, inputs.resolve_output_dir(spark, output_dir, "hours"))
    replay(
        job.start,
        inputs.load_transactions(spark, data_dir).select(ID, LABEL, TIME, AMOUNT),
    )
    return job.hours.read()
