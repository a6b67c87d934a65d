"""Join transactions to their device identity records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import CARD, ID, require_columns
from riskloom.operators.cleaning import deduplicate_in_partitions
from riskloom.operators.lookups import (
    Lookup,
    join_lookups,
    skew_aware_left_join,
    repartition_if_needed,
    estimate_shuffle_partitions,
    salted_partition_hash,
)


def merge_identity(
    transactions: DataFrame, identity: DataFrame | None, marker: str | None = None
) -> DataFrame:
    """Left-join raw transactions to identity on id, transaction columns first. Skip the join if identity is None.

    Duplicate ids fan out, and ids that are skewed on either side are spread across tasks. Shared non-key columns get
    the suffixes ``_x`` and ``_y``. ``marker`` names an optional boolean column that flags matched rows.
    """
    return _merge(
        transactions,
        identity,
        marker,
        lambda left, right: skew_aware_left_join(left, right, ID),
    )


def merge_unique(
    transactions: DataFrame, identity: DataFrame | None, marker: str | None = None
) -> DataFrame:
    """Like ``merge_identity``, for tables with unique ids. The result is partitioned by id, which later joins reuse."""

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        num_partitions = estimate_shuffle_partitions(left)
        return _join_by_id(
            repartition_if_needed(left, num_partitions, ID),
            repartition_if_needed(right, num_partitions, ID),
        )

    return _merge(transactions, identity, marker, join)


def merge_by_card(transactions: DataFrame, identity: DataFrame | None) -> DataFrame:
    """Like ``merge_unique``, for materialized tables, but partitioned by card. Hot cards are salted across all partitions.

    Under ``allow_subset_key_partitioning``, transactions are shuffled once, even if ``join_partitioned_by_card`` follows.
    """
    if CARD not in transactions.columns or (
        identity is not None and CARD in identity.columns
    ):
        return merge_unique(transactions, identity)
    require_columns(transactions, ID)
    partition_hash = salted_partition_hash(transactions, CARD)
    num_partitions = estimate_shuffle_partitions(transactions)
    partitioned_df = (
        transactions.repartition(num_partitions, partition_hash)
        if num_partitions
        else transactions.repartition(partition_hash)
    )

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        cards = transactions.select(ID, CARD).repartition(ID).distinct()
        return join_partitioned_by_card(
            left, cards.join(right.hint("merge"), ID), partition_hash
        )

    return _merge(partitioned_df, identity, None, join)


def join_partitioned_by_card(
    left: DataFrame, right: DataFrame, partition_hash: Column
) -> DataFrame:
    """Left-join on id, where both sides have the card column. Each output partition is sorted by card hash.

    ``partition_hash`` is the ``salted_partition_hash`` of the card column. Like the card, it is determined by the id,
    so adding it to the join key does not change which rows match.
    """
    join_keys = {
        "_join_card": F.xxhash64(CARD),
        "_join_id": F.col(ID),
        "_join_place": partition_hash,
    }
    # Repartition the right side by the same hash, or Spark may reshuffle both sides by id.
    keyed_df = (
        right.withColumns(join_keys)
        .drop(ID, CARD)
        .repartition("_join_place")
        .hint("merge")
    )
    joined_df = left.join(
        keyed_df, [key == keyed_df[name] for name, key in join_keys.items()], "left"
    )
    return joined_df.drop(*join_keys).selectExpr(ID, f"* EXCEPT ({ID})")


def merge_deduplicated(
    transactions: DataFrame, identity: DataFrame | None, marker: str | None = None
) -> DataFrame:
    """Deduplicate both sides, then join them as ``merge_identity`` does. Both steps share one shuffle per side."""
    num_partitions = estimate_shuffle_partitions(transactions)
    deduplicated_identity = (
        None
        if identity is None
        else deduplicate_in_partitions(identity, num_partitions)
    )
    return _merge(
        deduplicate_in_partitions(transactions, num_partitions),
        deduplicated_identity,
        marker,
        _join_by_id,
    )


def add_merge_weights(
    transactions: DataFrame, identity: DataFrame, weight_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of ``merge_identity``, with each row weighted by the number of joined rows it would appear in.

    The weights give post-join counts without running the join. Only duplicate and orphaned ids are looked up.
    """
    left, right = _suffix_shared_columns(transactions, identity)
    weight_lookup = Lookup.of(
        _count_per_id(left, right).filter(
            "_records > 1 OR (_records = 1 AND _payments != 1)"
        ),
        ID,
    )

    def add_weight(df: DataFrame, count_column: str) -> DataFrame:
        return join_lookups(df, weight_lookup).selectExpr(
            "* EXCEPT (_payments, _records)",
            f"nvl({count_column}, 1) AS {weight_column}",
        )

    return add_weight(left, "_records"), add_weight(right, "_payments").drop(ID)


def audit_merge(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    """Return one row of join statistics for ``merge_identity``, computed from per-id counts without running the join."""
    return (
        _count_per_id(transactions, identity)
        .selectExpr(
            "zeroifnull(sum(_payments)) AS transaction_rows",
            "zeroifnull(sum(_records)) AS identity_rows",
            "zeroifnull(sum(_payments * greatest(_records, 1))) AS merged_rows",
            "zeroifnull(sum(_payments) FILTER (WHERE _records > 0)) AS matched_rows",
            "zeroifnull(sum(_records) FILTER (WHERE _payments = 0)) AS orphan_rows",
            "count_if(_payments > 1) AS repeated_transaction_ids",
            "count_if(_records > 1) AS repeated_identity_ids",
        )
        .withColumn("coverage", F.try_divide("matched_rows", "transaction_rows"))
    )


def _merge(
    transactions: DataFrame,
    identity: DataFrame | None,
    marker: str | None,
    join: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    require_columns(transactions, ID)
    if identity is None:
        return transactions.withColumn(marker, F.lit(False)) if marker else transactions
    left, right = _suffix_shared_columns(transactions, identity)
    if marker is None:
        return join(left, right)
    return join(left, right.withColumn(marker, F.lit(True))).withColumn(
        marker, F.col(marker).isNotNull()
    )


def _join_by_id(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.join(right.hint("merge"), ID, "left")


def _suffix_shared_columns(
    transactions: DataFrame, identity: DataFrame
) -> tuple[DataFrame, DataFrame]:
    require_columns(identity, ID)
    shared_columns = sorted(set(transactions.columns) & set(identity.columns) - {ID})
    return (
        transactions.withColumnsRenamed({name: f"{name}_x" for name in shared_columns}),
        identity.withColumnsRenamed({name: f"{name}_y" for name in shared_columns}),
    )


def _count_per_id(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    tagged_ids = transactions.selectExpr(ID, "true AS is_payment").union(
        identity.selectExpr(ID, "false")
    )
    return tagged_ids.groupBy(ID).agg(
        F.count_if("is_payment").alias("_payments"),
        F.count_if(~F.col("is_payment")).alias("_records"),
    )
