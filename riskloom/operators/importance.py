"""Feature importance as mutual information (in nats) between each numeric column and the label.

Missing values are treated as 0. Both the binned estimator here and ``compute_knn_mutual_information`` use every row.
They work on row and fraud counts per distinct value, so a very frequent value costs no more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from riskloom.columns import LABEL, numeric_columns, require_columns
from riskloom.functions.names import feature_groups
from riskloom.functions.values import round_for_comparison
from riskloom.operators import cells
from riskloom.operators.distributions import add_running_totals
from riskloom.sources.tables import create_small_table, union_all

BINS = 10


def resolve_feature_columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    """Return ``columns``, defaulting to all numeric columns except the label.

    Raises ``ValueError`` if the label column is missing.
    """
    require_columns(df, LABEL)
    return numeric_columns(df, [LABEL]) if columns is None else list(columns)


def count_by_value(
    df: DataFrame, features: Sequence[str], counts: DataFrame | None = None
) -> DataFrame:
    """Count rows (``n``) and ``frauds`` per ``feature_name``, ``value`` and ``rest``, reusing ``counts`` if given."""
    if counts is None:
        filled_counts = cells.count_numeric_values(df, features, missing=0.0)
    else:
        grouped = (
            cells.filter_value_counts(counts, features)
            .fillna(0.0, "value")
            .groupBy("column_name", "value", "rest")
        )
        filled_counts = grouped.agg(
            F.sum("n").alias("n"), F.sum("frauds").alias("frauds")
        )
    return filled_counts.withColumnRenamed("column_name", "feature_name")


def group_by_feature(terms: DataFrame, features: Sequence[str]) -> GroupedData:
    """Group score terms by ``feature_name``, ensuring every feature has a group even if the input is empty."""
    feature_names = create_small_table(
        terms.sparkSession, zip(features), "feature_name string"
    )
    return union_all([terms, feature_names]).groupBy("feature_name")


def compute_binned_mutual_information(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    bins: int = BINS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute ``importance_score`` per ``feature_name`` using roughly equal-frequency bins. Ties share a bin."""
    features = resolve_feature_columns(df, columns)
    cumulative_counts = add_running_totals(
        count_by_value(df, features, counts), "feature_name", ["value", "rest"], ["n"]
    )
    bin_counts = cumulative_counts.groupBy(
        "feature_name", F.expr(f"{bins} * n_before div n_total AS bin")
    ).agg(F.sum("n").alias("n"), F.sum("frauds").alias("frauds"))
    entropy_reduction = _weighted_label_entropy(F.sum("n"), F.sum("frauds")) - F.sum(
        _weighted_label_entropy(F.col("n"), F.col("frauds"))
    )
    return group_by_feature(bin_counts, features).agg(
        F.greatest(entropy_reduction / F.sum("n"), F.lit(0.0)).alias("importance_score")
    )


def rank_features(scores: DataFrame) -> DataFrame:
    """Add a 1-based ``importance_rank`` by descending ``importance_score``, breaking ties by name, and sort by it."""
    rank_window = Window.orderBy(
        round_for_comparison("importance_score").desc(), "feature_name"
    )
    return scores.withColumn(
        "importance_rank", F.row_number().over(rank_window)
    ).orderBy("importance_rank")


def get_top_features(ranking: DataFrame, top_n: float = math.inf) -> list[str]:
    """Return the names of the ``top_n`` features in rank order."""
    top_features = ranking.filter(F.col("importance_rank") <= top_n).select(
        "importance_rank", "feature_name"
    )
    return [name for _, name in sorted(top_features.collect())]


def group_importance(scores: DataFrame) -> DataFrame:
    """Compute the feature count and mean score per name-based ``feature_group``, and flag the top-scoring group."""
    exploded = scores.withColumn(
        "feature_group", F.explode(feature_groups(F.col("feature_name")))
    )
    group_stats = exploded.groupBy("feature_group").agg(
        F.count("*").cast("int").alias("feature_count"),
        F.avg("importance_score").alias("mean_score"),
    )
    rank_window = Window.orderBy(
        round_for_comparison("mean_score").desc(), "feature_group"
    )
    return group_stats.withColumn("is_best", F.row_number().over(rank_window) == 1)


def _weighted_label_entropy(row_count: Column, fraud_count: Column) -> Column:
    """Return the label entropy of a group, multiplied by its row count."""
    return -sum(
        F.when(count > 0, count * F.log(count / row_count)).otherwise(0.0)
        for count in (fraud_count, row_count - fraud_count)
    )
