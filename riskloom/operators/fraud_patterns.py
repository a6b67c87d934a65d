"""Fraud pattern reports. The input must be labelled and already contain the features to group by."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.columns import AMOUNT, CARD, LABEL
from riskloom.functions import devices, temporal
from riskloom.operators import cells, correlation
from riskloom.sources.tables import create_small_table

# Upper limit for the velocity report. Higher velocities have too few rows for a reliable rate.
MAX_VELOCITY = 20

# The night fraud rate is flagged as notable if it exceeds this multiple of the daytime rate.
LIFT_THRESHOLD = 1.2


def class_balance(df: DataFrame) -> DataFrame:
    """Return a single row with the class counts, fraud rate and imbalance ratio."""
    counts = df.selectExpr(
        "count(*) AS row_count", f"count_if({LABEL} = 1) AS fraud_count"
    )
    return counts.selectExpr(
        "*",
        "row_count - fraud_count AS normal_count",
        "try_divide(fraud_count, row_count) AS fraud_rate",
        "try_divide(row_count - fraud_count, fraud_count) AS imbalance_ratio",
    )


def compute_fraud_rates(df: DataFrame, *group_by: Column | str) -> DataFrame:
    """Compute ``row_count``, ``fraud_count`` and ``fraud_rate`` per group."""
    return df.groupBy(*group_by).agg(*_fraud_aggregates())


def rate_by_hour(df: DataFrame) -> DataFrame:
    """Compute the fraud rate per second of day (grain ``fractional``) and per hour (grain ``whole``) in one pass."""
    per_second = compute_fraud_rates(
        df,
        temporal.seconds_into_period(temporal.DAY_SECONDS).cast("int").alias("second"),
    )
    hour_seconds = temporal.HOUR_SECONDS
    stack_sql = f"stack(2, 'fractional', second, 'whole', second - second % {hour_seconds}) AS (grain, start_second)"
    stacked = per_second.selectExpr("*", stack_sql)
    return stacked.groupBy("grain", "start_second").agg(
        (F.col("start_second") / hour_seconds).alias("hour_of_day"),
        F.sum("row_count").alias("row_count"),
        (F.sum("fraud_count") / F.sum("row_count")).alias("fraud_rate"),
    )


def rate_by_velocity(
    df: DataFrame,
    velocity_column: str = "velocity_1h",
    max_velocity: int = MAX_VELOCITY,
) -> DataFrame:
    return compute_fraud_rates(
        df.filter(F.col(velocity_column) <= max_velocity), velocity_column
    ).orderBy(velocity_column)


def rate_by_device(df: DataFrame, has_record: str) -> DataFrame:
    """Compute the fraud rate, distinct card count and fraud amount per device kind and OS family."""
    device_kind = devices.device_kind(F.col(has_record)).alias("device_kind")
    return df.groupBy(device_kind, devices.os_family().alias("os_family")).agg(
        *_fraud_aggregates(),
        F.count_distinct(CARD).alias("card_count"),
        F.sum(F.when(F.col(LABEL) == 1, F.col(AMOUNT)).otherwise(0.0)).alias(
            "fraud_amount"
        ),
    )


def rate_by_flags(df: DataFrame, *flags: str) -> DataFrame:
    """Compute the fraud rate and share of all fraud cases (``fraud_share``) for each combination of flags."""
    total_frauds = F.sum("fraud_count").over(Window.partitionBy())
    return compute_fraud_rates(df, *flags).withColumn(
        "fraud_share", F.try_divide("fraud_count", total_frauds)
    )


def night_lift(df: DataFrame, lift_threshold: float = LIFT_THRESHOLD) -> DataFrame:
    """Return a single row comparing the night and day fraud rates, based on the ``is_night`` flag."""
    is_night = F.col("is_night") == 1
    night_rate = F.avg(F.when(is_night, F.col(LABEL)))
    day_rate = F.avg(F.when(~is_night, F.col(LABEL)))
    return df.agg(
        F.count_if(is_night).alias("night_rows"),
        F.count_if(~is_night).alias("day_rows"),
        night_rate.alias("night_fraud_rate"),
        day_rate.alias("day_fraud_rate"),
        F.try_divide(night_rate, day_rate).alias("lift"),
        F.coalesce(night_rate > day_rate * lift_threshold, F.lit(False)).alias(
            "is_notable"
        ),
    )


def class_contrast(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's per-class means and correlation with the label, ranked in the order of ``features``."""
    shifted = cells.FROM_ORIGIN
    both_vary = f"min({shifted}) < max({shifted}) AND min({LABEL}) < max({LABEL})"
    pearson = f"try_divide(covar_pop({shifted}, {LABEL}), stddev_pop({shifted}) * stddev_pop({LABEL}))"
    fraud_mean, normal_mean = (
        f"avg({shifted}) FILTER (WHERE {LABEL} = {label})" for label in (1, 0)
    )
    feature_stats = cells.aggregate_cells(
        df,
        features,
        [
            F.expr(f"max(origin) + {fraud_mean} AS fraud_mean"),
            F.expr(f"max(origin) + {normal_mean} AS normal_mean"),
            F.expr(f"abs({fraud_mean} - {normal_mean}) AS mean_difference"),
            F.expr(f"if({both_vary}, {pearson}, NULL) AS label_correlation"),
        ],
        carry=[LABEL],
        per_column={"origin": cells.compute_origins(df, features)},
    )
    ranks = create_small_table(
        df.sparkSession,
        enumerate(features, start=1),
        "importance_rank int, column_name string",
    )
    return ranks.join(feature_stats, "column_name", "left").selectExpr(
        "column_name AS feature_name",
        "importance_rank",
        "fraud_mean",
        "normal_mean",
        "mean_difference",
        "label_correlation",
    )


def compute_feature_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the full correlation matrix, ranked in the order of ``features``."""
    return correlation.to_symmetric_matrix(
        correlation.compute_correlations(df, features)
    ).selectExpr(
        "feature1",
        "feature2",
        "int(position1 + 1) AS rank1",
        "int(position2 + 1) AS rank2",
        "correlation",
    )


def _fraud_aggregates() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.sum(LABEL).alias("fraud_count"),
        F.avg(LABEL).alias("fraud_rate"),
    ]
