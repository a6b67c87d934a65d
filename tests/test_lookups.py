from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.operators.lookups import BROADCAST_BYTES_KEY, Lookup, join_lookups
from riskloom.operators.merging import merge_identity
from tests.support import assert_same_rows, physical_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows share one card and another third have a null card."""
    return spark.range(30_000, numPartitions=6).selectExpr(
        "id AS transactionid", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS card1"
    )


def test_lookup_is_broadcast_only_within_size_threshold(skewed, setting):
    lookup = Lookup.of(skewed.dropna().groupBy("card1").count(), "card1")
    assert "BroadcastHashJoin" in physical_plan(join_lookups(skewed, lookup))
    setting(BROADCAST_BYTES_KEY, lookup.size_bytes - 1)
    assert "Broadcast" not in physical_plan(join_lookups(skewed, lookup))


def test_lookup_size_includes_string_length(table):
    assert (
        Lookup.of(table([("x" * 100_000, 1)], "key string, n int"), "key").size_bytes
        > 100_000
    )


def test_shuffle_join_distributes_hot_and_null_keys_across_partitions(
    skewed, as_if_large
):
    counts_df = skewed.dropna().groupBy("card1").count()
    joined_df = join_lookups(skewed, Lookup.of(counts_df, "card1"))
    assert_same_rows(
        joined_df, skewed.join(counts_df, "card1", "left").select(joined_df.columns)
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_hot_keys_match_across_integer_types(skewed, as_if_large):
    lookup = Lookup.of(skewed.dropna().groupBy("card1").count(), "card1")
    int_key_df = skewed.withColumn("card1", F.col("card1").cast("int"))
    assert (
        join_lookups(int_key_df, lookup).filter("count IS NOT NULL").count() == 20_000
    )


def test_only_hot_keys_are_salted(skewed, as_if_large):
    df = skewed.dropna()
    plan = physical_plan(
        join_lookups(df, Lookup.of(df.groupBy("card1").count(), "card1"))
    )
    key_hashes = dict(df.select("card1", F.xxhash64("card1")).collect())
    assert [card for card, key_hash in key_hashes.items() if str(key_hash) in plan] == [
        7
    ]


@pytest.mark.parametrize("repeated_payments", [1, 8])
def test_merge_distributes_hot_identity_key_across_partitions(
    spark, as_if_large, repeated_payments
):
    id_expr = f"CASE WHEN id < {repeated_payments} THEN 0 WHEN id < 300 THEN 1 ELSE id END AS transactionid"
    payments_df = spark.range(1_000, numPartitions=4).selectExpr(
        id_expr, "id AS payment"
    )
    identity_df = spark.range(9_000, numPartitions=24).selectExpr(
        "if(id % 20 = 1, id, 0) AS transactionid", "'x' AS note"
    )
    merged_df = merge_identity(payments_df, identity_df)
    assert_same_rows(merged_df, payments_df.join(identity_df, "transactionid", "left"))
    partition_sizes = [
        size for _, size in merged_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)
