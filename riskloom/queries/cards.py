"""Card behavior queries. Duplicate rows are included unless a query states otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import AMOUNT, CARD, ID, LABEL, TIME
from riskloom.functions import interactions, temporal
from riskloom.operators import card_activity, card_amounts, card_links
from riskloom.operators.cleaning import deduplicate_by_id
from riskloom.operators.per_card import add_card_features
from riskloom.queries import inputs
from riskloom.sources.scratch import materialize

INPUT_COLUMNS = (LABEL, TIME, AMOUNT, CARD)


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each train row, count its card's transactions in the trailing hour, day and week."""
    return card_activity.add_velocity(inputs.payments(spark, data_dir)).drop(
        *INPUT_COLUMNS
    )


def card_time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each train row, compute the seconds since its card's previous transaction and until the next."""
    return card_activity.add_time_gaps(
        inputs.payments(spark, data_dir).select(ID, CARD, TIME)
    ).drop(*INPUT_COLUMNS)


def velocity_with_train_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test transaction's velocities and time gap, using train as history to avoid a cold start."""
    test_df = inputs.payments(spark, data_dir, "test")
    history_df = inputs.payments(spark, data_dir, "train")
    return card_activity.activity_with_history(test_df, history_df)


def card_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount statistics for each card in train, including exact percentiles."""
    return card_amounts.spending_profiles(inputs.payments(spark, data_dir))


def approx_card_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount percentiles for each card in train, using a single shuffle."""
    return card_amounts.approx_spending_profiles(inputs.payments(spark, data_dir))


def card_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each train row, return its card's amount mean and standard deviation, and a per-card outlier flag."""
    return card_amounts.add_card_outliers(inputs.payments(spark, data_dir)).drop(
        *INPUT_COLUMNS
    )


def card_outliers_from_past(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amount outliers in the deduplicated train data, using only each card's earlier transactions."""
    payments_df = materialize(
        deduplicate_by_id(inputs.payments(spark, data_dir).drop(LABEL))
    )
    return card_amounts.add_past_outliers(payments_df).drop(*INPUT_COLUMNS)


def amount_rank_within_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile rank of each train row's amount within its card."""
    return card_amounts.add_amount_rank(inputs.payments(spark, data_dir)).drop(
        *INPUT_COLUMNS
    )


def amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's amount z-score within its own split and flag extreme values."""

    def score_split(split: str) -> DataFrame:
        payments_df = inputs.payments(spark, data_dir, split)
        return payments_df.withColumns(card_amounts.zscore_features(payments_df)).drop(
            *INPUT_COLUMNS
        )

    return inputs.union_splits(spark, score_split)


def behavior_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each train row, compute its card's consistency scores for time of day, weekend use and amount."""
    time_features = temporal.time_features()
    payments_df = inputs.payments(spark, data_dir).withColumns(time_features)
    return card_amounts.add_consistency(payments_df).drop(
        *INPUT_COLUMNS, *time_features
    )


def behavior_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interaction features for each train row: amount rank times hour, and hourly velocity times log amount."""
    payments_df = inputs.payments(spark, data_dir)
    card_features_df = add_card_features(
        payments_df, card_activity.Activity(hours=[1]), card_amounts.AmountRank()
    )
    features = interactions.behavior_interactions(temporal.hour_of_day())
    return card_features_df.withColumns(features).select(ID, *features)


def linked_card_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's device-linked group with its size and fraud rate, using the deduplicated train data."""
    return card_links.find_linked_card_groups(inputs.merged(spark, data_dir))
