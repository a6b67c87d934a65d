"""Feature importance and feature selection queries for fraud detection."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import AMOUNT, DEVICE_TYPE, LABEL, REQUIRED_COLUMNS
from riskloom.functions import devices, interactions, temporal
from riskloom.functions.names import feature_category
from riskloom.operators import (
    card_activity,
    card_amounts,
    fraud_patterns,
    importance,
    selection,
)
from riskloom.operators.alignment import align
from riskloom.operators.cleaning import coerce_inputs
from riskloom.operators.encoding import CategoryEncoder
from riskloom.operators.neighbor_information import compute_knn_mutual_information
from riskloom.plans import feature_reports
from riskloom.queries import inputs
from riskloom.session import run_concurrently, map_concurrently
from riskloom.sources import files
from riskloom.sources.reports import write_report
from riskloom.sources.scratch import ScratchFolder, materialize
from riskloom.sources.tables import SPLITS, write_parquet

SHORTLIST_SIZE = 15
TOP_FEATURE_COUNT = 10

# One representative feature per feature group.
REPRESENTATIVE_FEATURES = (
    temporal.HOUR,
    AMOUNT,
    "velocity_1h",
    "is_mobile",
    "productcd_frequency",
    "amt_night_interaction",
    "amt_zscore",
)


def feature_importance_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a ranking of the merged train numeric columns by binned mutual information with the label."""
    target_dir = inputs.resolve_output_dir(spark, output_dir, "reports")
    with ScratchFolder(spark):
        ranking_df = feature_reports.write_importance(
            inputs.materialize_merged(spark, data_dir), target_dir
        )
    return ranking_df.drop("category").withColumn(
        f"in_top_{SHORTLIST_SIZE}", F.col("importance_rank") <= SHORTLIST_SIZE
    )


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric train column's mutual information with the label, using k-NN over all rows."""
    scores_df = compute_knn_mutual_information(
        inputs.load_transactions(spark, data_dir)
    )
    return scores_df.withColumnRenamed("importance_score", "mutual_info")


def top_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the ten most informative train columns to identify redundant features."""
    train_df = inputs.load_transactions(spark, data_dir)
    return fraud_patterns.compute_feature_correlations(
        train_df, _find_top_features(train_df)
    )


def class_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fraudulent and legitimate transactions on the ten most informative train columns."""
    train_df = inputs.load_transactions(spark, data_dir)
    return fraud_patterns.class_contrast(train_df, _find_top_features(train_df))


def feature_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize importance by feature group, using representative features built on the merged train table."""
    merged_df = inputs.merged(spark, data_dir).select(
        *REQUIRED_COLUMNS, LABEL, "productcd", DEVICE_TYPE
    )
    train_df = materialize(coerce_inputs(merged_df))
    encoder, velocity_df, zscore_exprs = run_concurrently(
        spark,
        lambda: CategoryEncoder.fit(train_df, ["productcd"]),
        lambda: card_activity.add_velocity(train_df, hours=[1]),
        lambda: card_amounts.zscore_features(train_df),
    )
    time_exprs = temporal.time_features()
    feature_exprs = (
        time_exprs
        | interactions.amount_time_interactions(time_exprs)
        | devices.device_features(train_df.schema)
        | zscore_exprs
    )
    features_df = encoder.transform(velocity_df, training=True).withColumns(
        feature_exprs
    )
    return importance.group_importance(
        importance.compute_binned_mutual_information(
            features_df, REPRESENTATIVE_FEATURES
        )
    )


def feature_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both merged splits without constant or redundant columns and return the decision for each train column."""
    target_dir = inputs.resolve_output_dir(spark, output_dir, "selected")
    decisions_df = _select_and_save(
        *inputs.load_merged_splits(spark, data_dir), target_dir
    )
    return decisions_df.drop("importance_score", "importance_rank")


def top_k_feature_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Select features as in ``feature_selection``, keeping only the ``k`` most informative remaining numeric columns.

    Also writes the importance scores of the candidate columns in descending order.
    """
    target_dir = inputs.resolve_output_dir(spark, output_dir, "selected")
    train_df = inputs.materialize_merged(spark, data_dir)
    test_df = inputs.merged(spark, data_dir, "test")
    decisions_df = _select_and_save(train_df, test_df, target_dir, k).drop(
        "partner", "correlation"
    )
    ranking_df = decisions_df.dropna().withColumn(
        "category", feature_category(F.col("column_name"))
    )
    write_report(
        ranking_df.orderBy("importance_rank"), f"{target_dir}/feature_importance.csv"
    )
    return decisions_df


def greedy_feature_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select numeric train columns by descending importance, pruning any that are redundant with a selected column."""
    return selection.prune_greedily(inputs.load_transactions(spark, data_dir))


def selection_summary_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timestamp: datetime | None = None,
) -> DataFrame:
    """Select features from the transaction columns common to both splits, write the reports and return the summary."""
    train_df, test_df = align(
        *(inputs.load_transactions(spark, data_dir, split) for split in SPLITS)
    )
    target_dir = inputs.resolve_output_dir(spark, output_dir, "reports")
    selection_result = selection.select_features(train_df)
    return feature_reports.write_selection_reports(
        train_df,
        test_df,
        selection_result,
        target_dir,
        timestamp or datetime.now(timezone.utc),
    )


def _select_and_save(
    train_df: DataFrame, test_df: DataFrame, output_dir: str, k: int | None = None
) -> DataFrame:
    spark = train_df.sparkSession
    split_dfs = {"train": train_df, "test": test_df}
    selection_result = selection.select_features(
        train_df, test_df.columns, max_features=k
    )
    map_concurrently(
        spark,
        SPLITS,
        lambda split: write_parquet(
            selection_result.apply(split_dfs[split]), f"{output_dir}/{split}"
        ),
    )
    files.write_json(
        spark, f"{output_dir}/feature_selection_report.json", selection_result.to_dict()
    )
    return selection_result.to_table(spark)


def _find_top_features(train_df: DataFrame) -> list[str]:
    return importance.get_top_features(
        importance.rank_features(
            importance.compute_binned_mutual_information(train_df)
        ),
        TOP_FEATURE_COUNT,
    )
