"""Fraud pattern queries over the train data. Duplicate rows are included unless a query states otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import AMOUNT
from riskloom.functions import temporal
from riskloom.operators import card_activity, card_amounts, fraud_patterns, histograms
from riskloom.operators.cleaning import coerce_inputs
from riskloom.queries import inputs


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class counts, fraud rate and imbalance ratio."""
    return fraud_patterns.class_balance(inputs.load_transactions(spark, data_dir))


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by time of day, at fractional-hour and whole-hour granularity."""
    return fraud_patterns.rate_by_hour(inputs.payments(spark, data_dir))


def fraud_rate_by_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by card transaction count in the trailing hour."""
    return fraud_patterns.rate_by_velocity(
        card_activity.add_velocity(inputs.payments(spark, data_dir), hours=[1])
    )


def night_fraud_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of the nighttime fraud rate over the daytime rate."""
    flagged_df = inputs.payments(spark, data_dir).withColumn(
        "is_night", temporal.is_night(temporal.hour_of_day())
    )
    return fraud_patterns.night_lift(flagged_df)


def amount_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of the log amount for fraudulent and normal transactions."""
    return histograms.compute_density_by_class(
        inputs.payments(spark, data_dir), F.log1p(AMOUNT)
    )


def fraud_rate_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rates by device type and OS on deduplicated data, including rows with no identity record."""
    merged_df = coerce_inputs(inputs.merged(spark, data_dir, marker="has_identity"))
    return fraud_patterns.rate_by_device(merged_df, has_record="has_identity")


def anomaly_flag_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and fraud metrics for each combination of the per-card and table-wide amount outlier flags."""
    payments_df = inputs.payments(spark, data_dir)
    flagged_df = card_amounts.add_card_outliers(payments_df).withColumns(
        card_amounts.zscore_features(payments_df)
    )
    return fraud_patterns.rate_by_flags(flagged_df, "is_amt_outlier", "is_amt_extreme")
