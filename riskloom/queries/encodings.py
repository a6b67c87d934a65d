"""Encodings, risk rates and anomaly flags fitted on train. Duplicate rows are included unless stated otherwise."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import CARD, EMAIL, ID, LABEL, existing_columns
from riskloom.config import DEFAULT_CONFIG
from riskloom.functions import interactions, temporal
from riskloom.operators import encoding, out_of_fold
from riskloom.operators.cleaning import deduplicate_by_id
from riskloom.operators.encoding import CategoryEncoder
from riskloom.operators.isolation import IsolationForest
from riskloom.queries import inputs
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import repartition_if_small, write_parquet

# Maps each feature cross to its source columns.
FEATURE_CROSSES = {
    "card_product": (CARD, "productcd"),
    "addr": ("addr1", "addr2"),
    "email_domains": (EMAIL, "r_emaildomain"),
}


def fit_category_encodings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the smoothed fraud rate and frequency of each train category, and return the saved lookup table."""
    output_path = inputs.resolve_output_dir(spark, output_dir, "encodings")
    CategoryEncoder.fit(inputs.load_transactions(spark, data_dir)).save(output_path)
    return CategoryEncoder.load(spark, output_path).describe()


def apply_category_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the target and frequency encodings fitted on train to both splits."""
    encoder = CategoryEncoder.fit(inputs.load_transactions(spark, data_dir))

    def encode(df: DataFrame, training: bool) -> DataFrame:
        return encoder.transform(df.select(ID, *encoder.columns), training).drop(
            *encoder.columns
        )

    return _encode_splits(spark, data_dir, encode)


def rare_category_grouping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group categories that are rare in train into one bucket, save both splits, and return the category report."""
    output_path = inputs.resolve_output_dir(spark, output_dir, "grouped")
    encoder = CategoryEncoder.fit(
        inputs.load_transactions(spark, data_dir),
        min_frequency=DEFAULT_CONFIG.min_category_frequency,
    )

    def group_rare_categories(split: str) -> DataFrame:
        df = inputs.load_transactions(spark, data_dir, split)
        write_parquet(
            encoder.replace_rare(repartition_if_small(df)), f"{output_path}/{split}"
        )
        return encoder.grouping_report(df)

    return inputs.union_splits(spark, group_rare_categories)


def email_domain_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the train fraud rate and frequency of each row's purchaser email domain, and a free-provider flag."""
    risk_table = encoding.fit_email_risk(inputs.load_transactions(spark, data_dir))
    risk_table.save(inputs.resolve_output_dir(spark, output_dir, "email-risk"))

    def add_email_risk(df: DataFrame, training: bool) -> DataFrame:
        encoded_df = risk_table.transform(
            df.select(ID, EMAIL, interactions.is_free_email().alias("is_free_email")),
            training,
        )
        return encoded_df.select(
            ID, "email_frequency", "email_fraud_rate", "is_free_email"
        )

    return _encode_splits(spark, data_dir, add_email_risk)


def card_family_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the train fraud rate and transaction count of each row's card family."""
    risk_table = encoding.fit_family_risk(inputs.payments(spark, data_dir))
    risk_table.save(inputs.resolve_output_dir(spark, output_dir, "family-risk"))

    def add_family_risk(df: DataFrame, training: bool) -> DataFrame:
        encoded_df = risk_table.transform(
            df.select(ID, interactions.card_family().alias(interactions.CARD_FAMILY)),
            training,
        )
        return encoded_df.select(
            ID, interactions.CARD_FAMILY, "card_family_count", "card_family_fraud_rate"
        )

    return _encode_splits(spark, data_dir, add_family_risk)


def combo_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each test row's feature crosses with train frequencies and fraud rates. Both splits are deduplicated."""

    def build_feature_crosses(split: str) -> DataFrame:
        df = inputs.load_transactions(spark, data_dir, split)
        crosses = [
            interactions.crossed_key(df.schema, columns).alias(name)
            for name, columns in FEATURE_CROSSES.items()
        ]
        return deduplicate_by_id(
            df.select(*existing_columns(df, [ID, LABEL]), *crosses)
        )

    encoded_df = CategoryEncoder.fit(
        build_feature_crosses("train"), list(FEATURE_CROSSES)
    ).transform(build_feature_crosses("test"))
    renamed_df = encoded_df.withColumnsRenamed(
        {f"{name}_fraud_rate_smooth": f"{name}_rate" for name in FEATURE_CROSSES}
    )
    return renamed_df.select(
        ID,
        *(
            f"{name}_{metric}"
            for name in FEATURE_CROSSES
            for metric in ("frequency", "rate")
        ),
    )


def out_of_fold_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold fraud rates for the card and categorical columns of the deduplicated train data."""
    train_df = inputs.load_transactions(spark, data_dir)
    columns = existing_columns(train_df, [CARD, *DEFAULT_CONFIG.encoded_columns])
    deduplicated_df = materialize(
        deduplicate_by_id(train_df.select(ID, LABEL, *columns))
    )
    return out_of_fold.add_out_of_fold_rates(deduplicated_df, columns).drop(
        LABEL, *columns
    )


def isolation_forest_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an isolation forest on amount, hour and day, and return each train row's anomaly score and flag."""
    train_df = _load_forest_inputs(spark, data_dir, "train")
    forest, scored_df = IsolationForest.grow(train_df).calibrate(train_df)
    forest.save(
        spark, f"{inputs.resolve_output_dir(spark, output_dir, 'forest')}/forest.json"
    )
    return scored_df.select(ID, "anomaly_score", "isolation_anomaly")


def isolation_forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test row's anomaly score and flag, using the forest and threshold fitted on train."""
    forest = IsolationForest.fit(_load_forest_inputs(spark, data_dir, "train"))
    scored_df = forest.transform(_load_forest_inputs(spark, data_dir, "test"))
    threshold = F.lit(forest.threshold).cast("double").alias("threshold")
    return scored_df.select(ID, "anomaly_score", threshold, "isolation_anomaly")


def _encode_splits(
    spark: SparkSession, data_dir: str, encode: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    return inputs.union_splits(
        spark,
        lambda split: encode(
            inputs.load_transactions(spark, data_dir, split), split == "train"
        ),
    )


def _load_forest_inputs(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    time_features = {
        temporal.HOUR: temporal.hour_of_day(),
        temporal.DAY: temporal.day_of_week(),
    }
    return inputs.payments(spark, data_dir, split).withColumns(time_features)
