"""Queries that clean, merge, align, sample and export the raw tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import BROWSER, CARD, DEVICE_TYPE, ID, LABEL, TIME
from riskloom.operators import alignment, cells, cleaning, merging, ordering, sampling
from riskloom.operators.numeric_summary import NumericSummary
from riskloom.plans.table_cleaning import clean_tables
from riskloom.queries import inputs
from riskloom.session import map_concurrently
from riskloom.sources import files
from riskloom.sources.scratch import materialize, materialize_columnar
from riskloom.sources.tables import (
    RAW_TABLES,
    SPLITS,
    read_table,
    repartition_if_small,
    union_with_label,
    write_parquet,
)

# Number of rows to sample from each table for manual inspection.
SAMPLE_SIZES = {"train_transaction": 10_000, "train_identity": 5_000}

DEVICE_COLUMNS = (BROWSER, DEVICE_TYPE, "deviceinfo")


def clean_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the four raw tables, write them as CSV and return a per-column summary of the changes."""
    readers = {
        table_name: partial(read_table, spark, data_dir, table_name)
        for table_name in RAW_TABLES
    }
    return clean_tables(
        spark, readers, inputs.resolve_output_dir(spark, output_dir, "cleaned")
    )


def impute_missing_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned train transactions with mostly null columns dropped and missing values imputed.

    Returns the imputation outcome for each column.
    """
    cleaned_df = cleaning.clean_values(
        materialize_columnar(
            cleaning.deduplicate_by_id(inputs.load_transactions(spark, data_dir))
        )
    )
    plan_df = materialize(cleaning.plan_imputation(cleaned_df))
    output_df = write_parquet(
        cleaning.impute(cleaned_df, plan_df),
        f"{inputs.resolve_output_dir(spark, output_dir, 'imputed')}/train",
    )
    counts_df = cells.count_non_missing(output_df, nulls_only=True)
    null_counts_df = counts_df.selectExpr(
        "column_name", "row_count - value_count AS missing_after"
    )
    return plan_df.join(null_counts_df, "column_name", "left")


def downcast_numeric_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the train tables downcast to the narrowest safe numeric types and return those types."""
    target_dir = inputs.resolve_output_dir(spark, output_dir, "narrowed")

    def downcast_table(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        types_df = materialize(NumericSummary.of(df).narrowest_types())
        write_parquet(
            cleaning.downcast(repartition_if_small(df), types_df),
            f"{target_dir}/{table_name}",
        )
        return types_df

    return union_with_label(
        "table_name", map_concurrently(spark, inputs.TRAIN_TABLES, downcast_table)
    )


def merge_identity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each split's raw transaction and identity tables, write the result and return key columns.

    The inputs are not deduplicated, so duplicate IDs cause join fan-out.
    """
    target_dir = inputs.resolve_output_dir(spark, output_dir, "merged")

    def merge_split(split: str) -> DataFrame:
        transactions_df, identity_df = inputs.load_raw_tables(spark, data_dir, split)
        merged_df = merging.merge_identity(
            repartition_if_small(transactions_df), identity_df, marker="has_identity"
        )
        output_df = write_parquet(merged_df, f"{target_dir}/{split}")
        missing_columns = {
            name: F.lit(None).cast("string")
            for name in DEVICE_COLUMNS
            if name not in output_df.columns
        }
        return output_df.withColumns(missing_columns).select(
            ID, CARD, "productcd", "has_identity", *DEVICE_COLUMNS
        )

    return inputs.union_splits(spark, merge_split)


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each split's identity join for coverage, orphaned records and fan-out from duplicate IDs."""

    def audit_split(split: str) -> DataFrame:
        return merging.audit_merge(
            inputs.load_transactions(spark, data_dir, split),
            inputs.identity(spark, data_dir, split),
        )

    return inputs.union_splits(spark, audit_split)


def align_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the merged splits with matching feature columns, order and types, and return a per-column report."""
    target_dir = inputs.resolve_output_dir(spark, output_dir, "aligned")
    merged_dfs = inputs.load_merged_splits(spark, data_dir)
    aligned_dfs = dict(zip(SPLITS, alignment.align(*merged_dfs)))
    output_dfs = map_concurrently(
        spark,
        SPLITS,
        lambda split: write_parquet(aligned_dfs[split], f"{target_dir}/{split}"),
    )
    return alignment.alignment_report(*merged_dfs, *output_dfs.values())


def conform_to_train_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the merged test split conformed to the train schema, along with a schema drift report.

    Returns the columns prone to schema drift.
    """
    target_dir = inputs.resolve_output_dir(spark, output_dir, "conformed")
    expected_schema = alignment.ExpectedSchema.fit(
        inputs.materialize_merged(spark, data_dir)
    )
    test_df = inputs.merged(spark, data_dir, "test")
    drift = expected_schema.check(test_df)
    files.write_json(spark, f"{target_dir}/drift.json", vars(drift))
    return write_parquet(expected_schema.conform(test_df), f"{target_dir}/test").select(
        ID,
        "card5",
        "v199",
        "v200",
        "v201",
        "id_18",
        "id_32",
        "devicetype",
        F.lit(len(drift.missing)).alias("missing_count"),
        F.lit(len(drift.extra)).alias("extra_count"),
        F.lit(drift.is_consistent).alias("is_consistent"),
    )


def sample_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a reproducible, exact-size random sample of each train table and return the sampled IDs."""
    target_dir = inputs.resolve_output_dir(spark, output_dir, "samples")

    def sample_table(table_name: str) -> DataFrame:
        sample_df = sampling.sample_exactly(
            read_table(spark, data_dir, table_name), SAMPLE_SIZES[table_name]
        )
        return write_parquet(sample_df, f"{target_dir}/{table_name}").select(ID)

    return union_with_label(
        "table_name", map_concurrently(spark, SAMPLE_SIZES, sample_table)
    )


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fraudulent train transactions and an equally sized random sample of legitimate ones."""
    return sampling.balanced_sample(
        inputs.load_transactions(spark, data_dir).select(ID, LABEL, TIME, CARD)
    )


def export_sorted_by_card_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all train transactions sorted by card, time and ID, with a global row number.

    Returns the row number and sort keys.
    """
    sorted_df = ordering.add_global_row_number(
        inputs.load_transactions(spark, data_dir)
    )
    output_df = write_parquet(
        sorted_df, f"{inputs.resolve_output_dir(spark, output_dir, 'sorted')}/train"
    )
    return output_df.select("row_no", CARD, TIME, ID)
