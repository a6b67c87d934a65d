"""Lookup joins that handle high key cardinality and data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import ID, existing_columns, numeric_columns
from riskloom.functions.sql_text import quote_identifier
from riskloom.session import run_concurrently
from riskloom.sources.scratch import materialize_with_metrics

# Session config for the maximum in-memory size, in bytes, of a broadcast lookup.
BROADCAST_BYTES_KEY = "spark.riskloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Session config for the maximum number of rows from one group that a single task may process.
MAX_GROUP_ROWS_KEY = "spark.riskloom.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Session config for the target in-memory size, in bytes, of a shuffle partition of wide rows.
PARTITION_BYTES_KEY = "spark.riskloom.partitionBytes"
DEFAULT_PARTITION_BYTES = 128 * 2**20

# Joins salt keys that exceed the group size limit and account for at least this fraction of the rows,
# so at most 1 / HOT_KEY_FRACTION keys are salted.
HOT_KEY_FRACTION = 0.001
# Salts are hash-partitioned, so one salt per partition would leave about a third of the partitions without any.
SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with its join keys and measured size."""

    table: DataFrame
    keys: Sequence[str]
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame, *keys: str) -> Lookup:
        """Materialize the table and measure its size, since Spark's size estimates for aggregates are unreliable."""
        materialized, metrics = materialize_with_metrics(
            table, size_bytes=estimate_size_bytes(table)
        )
        return cls(materialized, keys, metrics.size_bytes)

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= get_broadcast_threshold(self.table.sparkSession)

    @property
    def hinted(self) -> DataFrame:
        """The table with a broadcast or sort-merge join hint, based on size. Sufficient if there are no hot keys."""
        return self.table.hint("broadcast" if self.is_small else "merge")


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def get_max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def estimate_shuffle_partitions(
    df: DataFrame, row_count: int | None = None
) -> int | None:
    """Estimate the shuffle partition count needed to sort in memory, or return ``None`` if one per core is enough.

    Spark sizes partitions by compressed bytes, but even a null field takes eight bytes in memory. Partitions of a
    wide, sparse table would otherwise be several times too large and spill to disk.
    """
    spark = df.sparkSession
    size_bytes = 8 * len(df.columns) * (df.count() if row_count is None else row_count)
    cores = spark.sparkContext.defaultParallelism
    partitions_per_core = math.ceil(
        size_bytes
        / (
            cores
            * int(spark.conf.get(PARTITION_BYTES_KEY, str(DEFAULT_PARTITION_BYTES)))
        )
    )
    return partitions_per_core * cores if partitions_per_core > 1 else None


def repartition_if_needed(
    df: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` using the count from ``estimate_shuffle_partitions``. No-op if it is ``None``."""
    return df if num_partitions is None else df.repartition(num_partitions, *keys)


def estimate_size_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates the table's in-memory size as a hash table.

    Non-numeric values are sized by their string representation.
    """
    numeric = set(numeric_columns(table))
    variable_sizes = [
        f"8 + zeroifnull(octet_length(string({quote_identifier(name)})))"
        for name in table.columns
        if name not in numeric
    ]
    fixed_size = str(32 + 8 * len(table.columns))
    return F.expr(f"zeroifnull(sum({' + '.join([fixed_size, *variable_sizes])}))")


def join_lookups(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left-join the lookups to ``df``. Rows with a null or unmatched key get nulls.

    Lookups within the broadcast threshold are broadcast to avoid a shuffle. Larger ones use a sort-merge join in
    which hot keys, including a hot null key, are salted across all partitions.
    """
    small_lookups = [lookup for lookup in lookups if lookup.is_small]
    large_lookups = [lookup for lookup in lookups if not lookup.is_small]
    value_columns = [
        name
        for lookup in lookups
        for name in lookup.table.columns
        if name not in lookup.keys
    ]
    joined = base_df = df.drop(*value_columns)
    for lookup, is_hot in zip(
        large_lookups,
        _detect_hot_keys(
            df, [_key_hash_sql(lookup.table, lookup.keys) for lookup in large_lookups]
        ),
    ):
        joined = _salted_join(
            joined, lookup.table.hint("merge"), lookup.keys, is_hot, "left"
        )
    for lookup in small_lookups:
        joined = joined.join(lookup.hinted, list(lookup.keys), "left")
    return joined.selectExpr(*map(quote_identifier, base_df.columns + value_columns))


def skew_aware_left_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left-join two materialized tables of any size, handling key skew on either side.

    The tables must share no columns other than the join keys. Hot keys are salted across all partitions, and the
    matching rows on the other side are replicated. Unless ``right`` is small enough to broadcast, a large ``left`` is
    repartitioned so that each partition fits in memory.
    """
    hash_expr = _key_hash_sql(right, keys)
    (is_hot_left,), (is_hot_right,) = run_concurrently(
        left.sparkSession,
        lambda: _detect_hot_keys(left, [hash_expr]),
        lambda: _detect_hot_keys(right, [hash_expr]),
    )
    num_partitions = estimate_shuffle_partitions(left)
    if num_partitions and right.agg(estimate_size_bytes(right)).first()[
        0
    ] <= get_broadcast_threshold(left.sparkSession):
        right_side = right.hint("broadcast")
        num_partitions = None
    else:
        right_side = right
    if is_hot_right is None:
        return _salted_join(left, right_side, keys, is_hot_left, "left", num_partitions)
    main_join = _salted_join(
        left.filter(~is_hot_right),
        right_side.filter(~is_hot_right),
        keys,
        is_hot_left,
        "left",
        num_partitions,
    )
    return main_join.unionByName(
        _salted_join(
            right.filter(is_hot_right),
            left.filter(is_hot_right),
            keys,
            is_hot_right,
            "inner",
        )
    )


def salted_partition_hash(df: DataFrame, key: str) -> Column:
    """Return a partitioning hash for a materialized DataFrame: the key's hash, or the row ID's hash for hot keys."""
    hash_expr = _key_hash_sql(df, [key])
    (is_hot,) = _detect_hot_keys(df, [hash_expr])
    return (
        F.expr(hash_expr)
        if is_hot is None
        else F.when(is_hot, F.xxhash64(ID)).otherwise(F.expr(hash_expr))
    )


def _key_hash_sql(table: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that hashes the join keys, cast to their types in ``table`` so both sides hash consistently."""
    cast_keys = (
        f"try_cast({quote_identifier(key)} AS {table.schema[key].dataType.simpleString()})"
        for key in keys
    )
    return f"xxhash64({', '.join(cast_keys)})"


def _detect_hot_keys(df: DataFrame, hash_exprs: Sequence[str]) -> list[Column | None]:
    """Return a hot-key predicate for each hash expression, or ``None`` where there are no hot keys.

    The first pass finds candidates with ``freqItems`` and the second counts them exactly.
    """
    if not hash_exprs:
        return []
    spark = df.sparkSession
    hashes = df.selectExpr(
        *(f"{hash_expr} AS key{i}" for i, hash_expr in enumerate(hash_exprs))
    )
    # A single task merges the counters from all partitions, so coalesce to one partition per core.
    frequent_keys = (
        hashes.coalesce(spark.sparkContext.defaultParallelism)
        .freqItems(hashes.columns, HOT_KEY_FRACTION)
        .first()
    )
    candidates = (
        F.when(_key_hash_in(name, keys), F.col(name))
        for name, keys in zip(hashes.columns, frequent_keys)
    )
    counts = (
        hashes.select(F.posexplode(F.array(*candidates)))
        .dropna()
        .groupBy("pos", "col")
        .count()
    )
    hot_keys = dict(
        counts.filter(F.col("count") > get_max_group_rows(spark))
        .groupBy("pos")
        .agg(F.array_agg("col"))
        .collect()
    )
    return [
        _key_hash_in(hash_expr, hot_keys[i]) if i in hot_keys else None
        for i, hash_expr in enumerate(hash_exprs)
    ]


def _key_hash_in(hash_expr: str, values: Sequence[int]) -> Column:
    return F.expr(
        f"{hash_expr} IN ({', '.join(f'{value}L' for value in values) or 'NULL'})"
    )


def _salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    how: str,
    num_partitions: int | None = None,
) -> DataFrame:
    if is_hot is None:
        return repartition_if_needed(skewed_df, num_partitions, *keys).join(
            repartition_if_needed(other_df, num_partitions, *keys), list(keys), how
        )
    num_salts = SALTS_PER_PARTITION * int(
        skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Hashing the source partition ID spreads even duplicate rows and, unlike a random salt, is stable on task retry.
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *existing_columns(skewed_df, [ID])),
        F.lit(num_salts),
    )
    salted = skewed_df.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    replicated = other_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    salted, replicated = (
        repartition_if_needed(side, num_partitions, *keys, "_salt")
        for side in (salted, replicated)
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")
