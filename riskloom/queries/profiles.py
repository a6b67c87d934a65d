"""Table profiling and correlation queries. Duplicate rows are included unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import completeness, correlation, histograms, profiling
from riskloom.operators.completeness import CompletenessProfile
from riskloom.operators.numeric_summary import NumericSummary
from riskloom.plans import exploration
from riskloom.queries import inputs
from riskloom.session import map_concurrently
from riskloom.sources.reports import write_report
from riskloom.sources.scratch import ScratchFolder, materialize
from riskloom.sources.tables import RAW_TABLES, SPLITS, read_table, union_with_label


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns with missing values in each raw table, ranked by missing count."""
    return inputs.union_tables(
        spark,
        data_dir,
        RAW_TABLES,
        lambda df: CompletenessProfile.of(df).missing_values(),
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every numeric column in the train tables."""
    return inputs.union_tables(spark, data_dir, inputs.TRAIN_TABLES, profiling.describe)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for every numeric column in the train tables."""
    return inputs.union_tables(
        spark, data_dir, inputs.TRAIN_TABLES, histograms.histograms
    )


def constant_and_skewed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find constant or highly skewed numeric columns in the train tables."""
    shape_stats_df = inputs.union_tables(
        spark, data_dir, inputs.TRAIN_TABLES, lambda df: NumericSummary.of(df).shapes()
    )
    return shape_stats_df.filter("is_constant OR is_skewed").selectExpr(
        "table_name",
        "column_name",
        "if(is_constant, 'constant', 'skewed') AS issue",
        "value_count",
        "skewness",
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every train transaction column, using approximate distinct counts and quartiles for speed."""
    return profiling.estimated_profile(inputs.load_transactions(spark, data_dir))


def split_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution shift from train to test for each numeric transaction column."""
    return histograms.compute_distribution_shift(
        *(inputs.load_transactions(spark, data_dir, split) for split in SPLITS)
    )


def compare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the size, completeness and schema of the merged splits, listing the columns unique to each."""
    profiles = map_concurrently(
        spark,
        SPLITS,
        lambda split: CompletenessProfile.of_merge(
            *inputs.load_raw_tables(spark, data_dir, split)
        ),
    )
    return completeness.compare_splits(profiles["train"], profiles["test"])


def column_family_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize column counts and missing values in each raw table by data type and column name family."""
    return inputs.union_tables(
        spark,
        data_dir,
        RAW_TABLES,
        lambda df: CompletenessProfile.of(df).column_families(),
    )


def feature_metadata_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the type, category, missing rate, distinct count and range of each merged train column.

    Rows are deduplicated first.
    """
    target_dir = inputs.resolve_output_dir(spark, output_dir, "reports")
    with ScratchFolder(spark):
        split_dfs = map_concurrently(
            spark,
            SPLITS,
            lambda split: inputs.materialize_merged(spark, data_dir, split),
        )
        metadata_df = profiling.feature_metadata(split_dfs["train"], split_dfs["test"])
        return write_report(metadata_df, f"{target_dir}/feature_metadata.csv")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of every numeric column pair in each train table, using pairwise complete rows."""
    correlations_df = inputs.union_tables(
        spark, data_dir, inputs.TRAIN_TABLES, correlation.compute_correlations
    )
    return correlations_df.filter("position1 < position2").drop(
        "position1", "position2"
    )


def high_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated column pairs in the merged train table. Rows are deduplicated first."""
    correlated_pairs_df = correlation.strong_pairs(
        correlation.compute_correlations(inputs.merged(spark, data_dir))
    )
    return correlated_pairs_df.select(
        "feature1", "feature2", "correlation", "pair_count"
    )


def correlation_variance_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the 50 train transaction columns with the highest correlation variance."""
    return correlation.select_top_by_variance(
        materialize(
            correlation.compute_correlations(inputs.load_transactions(spark, data_dir))
        )
    )


def raw_exploration_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full profile of both train tables and return a summary with one row per column."""
    target_dir = inputs.resolve_output_dir(spark, output_dir, "exploration")

    def profile_table(table_name: str) -> DataFrame:
        return exploration.explore(
            read_table(spark, data_dir, table_name), f"{target_dir}/{table_name}"
        )

    return union_with_label(
        "table_name", map_concurrently(spark, inputs.TRAIN_TABLES, profile_table)
    )
