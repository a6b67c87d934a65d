"""Feature importance and fraud pattern analysis for engineered features."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import AMOUNT, CARD, TIME
from riskloom.config import DEFAULT_CONFIG
from riskloom.functions.values import round_for_comparison
from riskloom.operators import fraud_patterns, importance
from riskloom.operators.completeness import CompletenessProfile, compare_splits
from riskloom.operators.histograms import compute_density_by_class
from riskloom.operators.neighbor_information import compute_knn_mutual_information
from riskloom.operators.sampling import sample_exactly
from riskloom.session import run_concurrently
from riskloom.sources.reports import write_report, write_reports
from riskloom.sources.tables import create_small_table

TOP_FEATURES = 10

# Raw columns that are not counted as engineered when they rank among the top features.
RAW_FEATURES = (AMOUNT, TIME, CARD, "card2", "card3")


def analyze(
    train: DataFrame,
    test: DataFrame,
    output_dir: str,
    sample_size: int | None = None,
    seed: int = DEFAULT_CONFIG.seed,
) -> DataFrame:
    """Analyze the feature tables, write CSV reports to ``output_dir`` and return a one-row summary of the findings.

    Features are ranked on the full training set or, for a faster run, on a random sample of ``sample_size`` rows.
    """
    reports = run_concurrently(
        train.sparkSession,
        lambda: _write_importance_reports(train, output_dir, sample_size, seed),
        lambda: _write_completeness_reports(train, test, output_dir),
        lambda: _write_pattern_reports(train, output_dir),
    )
    return write_report(
        _summarize_findings(train.sparkSession, ChainMap(*reports)),
        f"{output_dir}/findings.csv",
    )


def _write_importance_reports(
    train: DataFrame, output_dir: str, sample_size: int | None, seed: int
) -> dict[str, DataFrame]:
    df = train if sample_size is None else sample_exactly(train, sample_size, seed)
    scores = compute_knn_mutual_information(df, seed=seed).withColumn(
        "importance_score", round_for_comparison("importance_score")
    )
    ranking = write_report(
        importance.rank_features(scores), f"{output_dir}/feature_importance.csv"
    )
    top_features = importance.get_top_features(ranking, TOP_FEATURES)
    return {"feature_importance": ranking} | write_reports(
        train.sparkSession,
        output_dir,
        {
            "group_importance": lambda: importance.group_importance(ranking),
            "class_contrast": lambda: fraud_patterns.class_contrast(
                train, top_features
            ),
            "top_feature_correlations": lambda: fraud_patterns.compute_feature_correlations(
                train, top_features
            ),
        },
    )


def _write_completeness_reports(
    train: DataFrame, test: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    completeness = CompletenessProfile.of(train).stored()
    return write_reports(
        train.sparkSession,
        output_dir,
        {
            "splits": lambda: compare_splits(
                completeness, CompletenessProfile.of(test)
            ),
            "column_families": completeness.column_families,
            "missing_values": completeness.missing_values,
        },
    )


def _write_pattern_reports(train: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    velocity_column = next(
        name for name in train.columns if name.startswith("velocity_")
    )
    return write_reports(
        train.sparkSession,
        output_dir,
        {
            "class_balance": lambda: fraud_patterns.class_balance(train),
            "night_lift": lambda: fraud_patterns.night_lift(train),
            "fraud_rate_by_hour": lambda: fraud_patterns.rate_by_hour(train),
            "fraud_rate_by_velocity": lambda: fraud_patterns.rate_by_velocity(
                train, velocity_column
            ),
            "amount_density": lambda: compute_density_by_class(train, F.log1p(AMOUNT)),
        },
    )


def _summarize_findings(
    spark: SparkSession, reports: Mapping[str, DataFrame]
) -> DataFrame:
    splits = {row.split_name: row for row in reports["splits"].collect()}
    night_lift = reports["night_lift"].first()
    density = splits["train"].density
    top_features = (
        reports["feature_importance"].orderBy("importance_rank").take(TOP_FEATURES)
    )
    best_group = reports["group_importance"].filter("is_best").first()
    findings = {
        "train_rows bigint": splits["train"].row_count,
        "test_rows bigint": splits["test"].row_count,
        "fraud_rate double": reports["class_balance"].first().fraud_rate,
        "night_fraud_rate double": night_lift.night_fraud_rate,
        "day_fraud_rate double": night_lift.day_fraud_rate,
        "top_features array<string>": [row.feature_name for row in top_features],
        "top_scores array<double>": [row.importance_score for row in top_features],
        f"engineered_in_top_{TOP_FEATURES} int": sum(
            row.feature_name not in RAW_FEATURES for row in top_features
        ),
        "best_group string": best_group.feature_group if best_group else None,
        "missing_rate double": None if density is None else 1 - density,
    }
    return create_small_table(spark, [findings.values()], ", ".join(findings))
