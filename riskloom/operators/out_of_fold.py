"""Out-of-fold target encoding: per-category fraud rates for the training set.

A rate fitted on the full training set includes each row's own label. For rare categories this leaks the target, so a
model overfits to the feature. To avoid that, each row is encoded using only the other folds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.columns import ID, LABEL, existing_columns, require_columns
from riskloom.config import DEFAULT_CONFIG
from riskloom.functions import sql_text
from riskloom.operators import cells
from riskloom.operators.lookups import Lookup, join_lookups, estimate_size_bytes
from riskloom.sources.scratch import materialize

FOLD = "fold_no"
FOLDS = 5


def rate_column_name(column: str) -> str:
    return f"{column}_fraud_rate_oof"


def add_out_of_fold_rates(
    train: DataFrame,
    columns: Sequence[str] = DEFAULT_CONFIG.encoded_columns,
    folds: int = FOLDS,
    fold_key: str = ID,
    smoothing: float = DEFAULT_CONFIG.smoothing,
) -> DataFrame:
    """Add ``fold_no`` and, for each of ``columns`` present in ``train``, ``<column>_fraud_rate_oof``.

    A row's fold is its integer ``fold_key`` modulo ``folds``, or 0 if the key is null. Duplicate rows therefore share a
    fold, as do all of a card's transactions when the card is the key. The rate is the category's fraud rate in the
    other folds, smoothed towards their overall rate (the prior) with a pseudo-count of ``smoothing``. Null categories
    and those unseen in the other folds get the prior, which is null if those folds have no labels. Unlabeled rows are
    encoded but not counted.

    The input is read twice, so it should be materialized. Encode new data with a ``CategoryEncoder`` fitted on the
    full training set.
    """
    require_columns(train, fold_key, LABEL)
    if folds < 2:
        raise ValueError(f"there must be at least 2 folds, not {folds}")
    columns = existing_columns(train, columns)
    df = train.withColumn(
        FOLD,
        F.zeroifnull(F.pmod(sql_text.quote_identifier(fold_key), F.lit(folds))).cast(
            "int"
        ),
    )
    rates = materialize(_compute_fold_rates(df, columns, smoothing))
    lookup_sizes = dict(
        rates.groupBy("column_name").agg(estimate_size_bytes(rates)).collect()
    )

    join_keys, lookups = {}, []
    for name in columns:
        key_column = f"_{name}_key"
        column_rates = (
            rates.filter(F.col("column_name") == name)
            .drop("column_name")
            .toDF(key_column, FOLD, rate_column_name(name))
        )
        join_keys[key_column] = _null_safe_join_key(
            F.expr(f"string({sql_text.value_or_null(df.schema[name])})")
        )
        lookups.append(
            Lookup(column_rates, [key_column, FOLD], lookup_sizes.get(name, 0))
        )
    return join_lookups(df.withColumns(join_keys), *lookups).drop(*join_keys)


def _compute_fold_rates(
    df: DataFrame, columns: Sequence[str], smoothing: float
) -> DataFrame:
    """Compute the ``rate`` per ``column_name``, ``key`` and fold. Each window partition has at most one row per fold."""
    aggregates = [
        F.count(LABEL).alias("n"),
        F.count_if(F.col(LABEL) == 1).alias("frauds"),
    ]
    group_keys = [_null_safe_join_key(F.col("value")).alias("key"), FOLD]
    counts = materialize(
        cells.aggregate_cells(
            df,
            columns,
            aggregates,
            group_keys,
            "string",
            [LABEL, FOLD],
            keep_missing=True,
        )
    )

    def sum_other_folds(count_column: str, *partition_columns: str) -> Column:
        return F.sum(count_column).over(
            Window.partitionBy("column_name", *partition_columns)
        ) - F.col(count_column)

    fold_totals = counts.groupBy("column_name", FOLD).agg(
        F.sum("n").alias("n"), F.sum("frauds").alias("frauds")
    )
    priors = fold_totals.select(
        "column_name",
        FOLD,
        F.try_divide(sum_other_folds("frauds"), sum_other_folds("n")).alias("prior"),
    )
    smoothed_rate = F.try_divide(
        sum_other_folds("frauds", "key") + F.col("prior") * smoothing,
        sum_other_folds("n", "key") + smoothing,
    )
    rate = F.coalesce(F.when(F.col("key") != "", smoothed_rate), "prior")
    return join_lookups(counts, Lookup.of(priors, "column_name", FOLD)).select(
        "column_name", "key", FOLD, rate.alias("rate")
    )


def _null_safe_join_key(category: Column) -> Column:
    """Build a non-null join key that is the empty string only for the null category."""
    return F.coalesce(F.concat(F.lit("="), category), F.lit(""))
