"""Row-level feature queries. Features whose optional input columns are missing are skipped."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from riskloom.columns import ID, existing_columns
from riskloom.config import DEFAULT_CONFIG
from riskloom.functions import amounts, devices, interactions, temporal
from riskloom.queries import inputs


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fractional hour, day and week, time flags and cyclical encodings for each train transaction."""
    return _select_features_with_id(
        inputs.payments(spark, data_dir), temporal.time_features()
    )


def time_features_whole_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time features from whole hours and days, so that weekend and peak flags cover their full periods."""
    return _select_features_with_id(
        inputs.payments(spark, data_dir), temporal.time_features(whole_units=True)
    ).drop("days_since_start")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday, six-hour bucket and cyclical encodings for each train row, using 2024-01-01 as the epoch."""
    return _select_features_with_id(
        inputs.payments(spark, data_dir),
        temporal.calendar_features(DEFAULT_CONFIG.calendar_origin),
    )


def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amount transforms and price pattern features for each train transaction."""
    return _select_features_with_id(
        inputs.payments(spark, data_dir), amounts.amount_features()
    )


def amount_time_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interactions of the amount with time of day, time flags and card family for each train transaction."""
    return _select_features_with_id(
        inputs.payments(spark, data_dir),
        interactions.amount_time_interactions(temporal.time_features()),
    )


def device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive device, browser, screen and operating system features from each train transaction's raw strings."""
    merged_df = inputs.merged(spark, data_dir)
    features_df = _select_features_with_id(
        merged_df, devices.device_features(merged_df.schema)
    )
    return features_df.select(
        existing_columns(
            features_df,
            [
                ID,
                "browser_type",
                "screen_width",
                "os_type",
                "is_mobile",
                "is_desktop",
                "is_common_browser",
                "is_common_resolution",
                "is_windows",
                "is_ios",
                "is_android",
            ],
        )
    )


def device_features_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the browser name and screen width, so that browser version and screen height do not affect matching."""
    merged_df = inputs.merged(spark, data_dir)
    parsed_df = _select_features_with_id(
        merged_df, devices.device_features(merged_df.schema, parse=True)
    )
    output_columns = (
        ID,
        "browser_name",
        "is_common_browser",
        "screen_width",
        "is_common_resolution",
    )
    return parsed_df.select(existing_columns(parsed_df, output_columns))


def categorical_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate pairs of categorical columns into feature crosses for each train transaction."""
    merged_df = inputs.merged(spark, data_dir)
    return _select_features_with_id(
        merged_df, interactions.categorical_combos(merged_df.schema)
    )


def match_and_distance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features comparing the address, email domain and distance column pairs of each train transaction."""
    train_df = inputs.load_transactions(spark, data_dir)
    return _select_features_with_id(
        train_df, interactions.match_and_distance_features(train_df.schema)
    )


def _select_features_with_id(
    df: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    return df.select(ID, *(feature.alias(name) for name, feature in features.items()))
