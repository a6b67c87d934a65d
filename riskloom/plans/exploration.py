"""Exploratory profiling of a raw table: types, missing values, statistics, constant or skewed columns and correlations."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_CONFIG
from riskloom.operators import cells, correlation, profiling
from riskloom.operators.completeness import CompletenessProfile
from riskloom.operators.histograms import histograms
from riskloom.operators.numeric_summary import NumericSummary
from riskloom.session import run_concurrently
from riskloom.sources.reports import write_report, write_reports


def explore(
    df: DataFrame,
    output_dir: str,
    threshold: float = DEFAULT_CONFIG.correlation_threshold,
) -> DataFrame:
    """Profile the table, write CSV reports to ``output_dir`` and return a summary with one row per column.

    All rows are used. For a faster run, pass a sample from ``sampling.sample_exactly``.
    """
    reports = run_concurrently(
        df.sparkSession,
        lambda: {
            "statistics": write_report(
                profiling.describe(df), f"{output_dir}/statistics.csv"
            )
        },
        lambda: _write_correlation_reports(df, output_dir, threshold),
        lambda: _write_numeric_reports(df, output_dir),
        lambda: _write_completeness_reports(df, output_dir),
    )
    return write_report(
        _build_column_summary(df, ChainMap(*reports)), f"{output_dir}/digest.csv"
    )


def _write_completeness_reports(df: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    completeness = CompletenessProfile.of(df).stored()
    return write_reports(
        df.sparkSession,
        output_dir,
        {
            "overview": completeness.overview,
            "missing_values": completeness.missing_values,
        },
    )


def _write_numeric_reports(df: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    summary = NumericSummary.of(df).stored()
    return write_reports(
        df.sparkSession,
        output_dir,
        {
            "narrowest_types": summary.narrowest_types,
            "shapes": summary.shapes,
            "histograms": lambda: histograms(df, summary=summary),
        },
    )


def _write_correlation_reports(
    df: DataFrame, output_dir: str, threshold: float
) -> dict[str, DataFrame]:
    pairs = write_report(
        correlation.compute_correlations(df), f"{output_dir}/correlations.csv"
    )
    return write_reports(
        df.sparkSession,
        output_dir,
        {
            "strong_pairs": lambda: correlation.strong_pairs(pairs, threshold),
            "most_varied_correlations": lambda: correlation.select_top_by_variance(
                pairs
            ),
        },
    )


def _build_column_summary(df: DataFrame, reports: Mapping[str, DataFrame]) -> DataFrame:
    correlated_counts = (
        correlation.to_symmetric_matrix(reports["strong_pairs"])
        .groupBy(F.col("feature1").alias("column_name"))
        .count()
    )
    summary = cells.describe_schema(df)
    for report in (
        reports["missing_values"],
        reports["statistics"],
        reports["shapes"],
        correlated_counts,
    ):
        summary = summary.join(report, "column_name", "left")
    return summary.orderBy("position").selectExpr(
        "column_name",
        "is_numeric",
        "zeroifnull(missing_pct) AS missing_pct",
        "mean_value",
        "std_value",
        "min_value",
        "p50 AS median_value",
        "max_value",
        "is_constant",
        "is_skewed",
        "if(is_numeric, int(zeroifnull(count)), NULL) AS correlated_columns",
    )
