"""Input loaders and shared helpers for queries over the tables in a data directory."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import LABEL, REQUIRED_COLUMNS, existing_columns
from riskloom.operators.cleaning import clean_values, coerce_inputs
from riskloom.operators.merging import merge_deduplicated
from riskloom.session import map_concurrently
from riskloom.sources.scratch import new_scratch_path, materialize_columnar
from riskloom.sources.tables import SPLITS, has_table, read_table, union_with_label

TRAIN_TABLES = ("train_transaction", "train_identity")


def load_transactions(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Load the raw transaction table for a split."""
    return read_table(spark, data_dir, f"{split}_transaction")


def identity(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Load the raw identity (device) table for a split."""
    return read_table(spark, data_dir, f"{split}_identity")


def load_raw_tables(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> tuple[DataFrame, DataFrame | None]:
    """Load a split's raw transaction and identity tables. The identity table is ``None`` if it does not exist."""
    identity_df = (
        identity(spark, data_dir, split)
        if has_table(spark, data_dir, f"{split}_identity")
        else None
    )
    return load_transactions(spark, data_dir, split), identity_df


def payments(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Load the ID, time, amount, card and label of every raw transaction, filling missing amounts with 0."""
    transactions_df = load_transactions(spark, data_dir, split)
    return coerce_inputs(
        transactions_df.select(
            *existing_columns(transactions_df, [*REQUIRED_COLUMNS, LABEL])
        )
    )


def merged(
    spark: SparkSession, data_dir: str, split: str = "train", marker: str | None = None
) -> DataFrame:
    """Join a split's transaction and identity tables, deduplicated by ID. Values are not cleaned."""
    return merge_deduplicated(*load_raw_tables(spark, data_dir, split), marker)


def materialize_merged(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Materialize ``merged`` so that profiles reading a few columns at a time do not recompute it."""
    return materialize_columnar(merged(spark, data_dir, split))


def load_merged_splits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the ``merged`` train and test splits."""
    return tuple(
        map_concurrently(
            spark, SPLITS, lambda split: merged(spark, data_dir, split)
        ).values()
    )


def load_cleaned_splits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Clean the output of ``load_merged_splits`` to produce the input for the feature jobs."""
    return tuple(map(clean_values, load_merged_splits(spark, data_dir)))


def union_splits(spark: SparkSession, build: Callable[[str], DataFrame]) -> DataFrame:
    """Union ``build(split)`` for train and test, adding a ``split_name`` column."""
    return union_with_label("split_name", map_concurrently(spark, SPLITS, build))


def union_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each named table and union the results, adding a ``table_name`` column."""
    return union_with_label(
        "table_name",
        map_concurrently(
            spark,
            table_names,
            lambda name: transform(read_table(spark, data_dir, name)),
        ),
    )


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, purpose)
