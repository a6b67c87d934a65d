"""Tests for the code paths used when a table is too large for one partition per core."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.operators import cells, cleaning, distributions, merging
from riskloom.operators.lookups import (
    DEFAULT_BROADCAST_BYTES,
    BROADCAST_BYTES_KEY,
    MAX_GROUP_ROWS_KEY,
    PARTITION_BYTES_KEY,
)
from riskloom.plans.features import engineer_splits, fit_and_transform
from riskloom.session import (
    SHUFFLE_CLEANUP_SETTING,
    SPLIT_SETTING,
    WIDE_SPLIT_BYTES,
    shuffle_cleanup,
    limit_split_size,
)
from riskloom.sources import files, scratch
from tests.support import INF, NAN, assert_same_rows, physical_plan


@pytest.fixture
def payments(spark):
    """Return 600 payments with unique transaction IDs."""
    return spark.range(600, numPartitions=2).selectExpr(
        "id AS transactionid",
        "int(id % 7 = 0) AS isfraud",
        "id * 900 AS transactiondt",
        "double(id % 11) AS transactionamt",
        "id % 5 AS card1",
        "id * 3 AS v1",
    )


@pytest.fixture
def records(spark):
    return spark.range(0, 900, 3, 2).selectExpr(
        "id AS transactionid", "id + 1 AS id_01"
    )


def max_partition_rows(df) -> int:
    return max(
        size
        for _, size in scratch.materialize(df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )


@pytest.mark.parametrize("broadcast_bytes", [DEFAULT_BROADCAST_BYTES, -1])
def test_cleaning_result_is_independent_of_table_size(table, setting, broadcast_bytes):
    rows = [
        (1, " a", NAN),
        (1, "a ", None),
        (2, "a", 1.0),
        (2, "b", 1.0),
        (3, "", -0.0),
        (None, "x", 2.0),
    ]
    raw_df = table(
        rows + [(None, "y", 2.0)] * 2 + [(4, "hot", -0.0)] * 9,
        "transactionid bigint, `a.b` string, x double",
    )
    expected = sorted(map(repr, cleaning.clean_values(raw_df).distinct().collect()))
    for key, value in {
        PARTITION_BYTES_KEY: 8,
        MAX_GROUP_ROWS_KEY: 5,
        BROADCAST_BYTES_KEY: broadcast_bytes,
    }.items():
        setting(key, value)
    assert sorted(map(repr, cleaning.clean(raw_df).collect())) == expected


def test_cleaning_does_not_shuffle_large_table_with_unique_ids(payments, setting):
    setting(PARTITION_BYTES_KEY, 800)
    assert "Exchange" not in physical_plan(cleaning.clean(payments))


def test_large_merge_sorts_only_small_partitions(payments, records, setting):
    duplicated_df = payments.union(payments.filter("card1 = 0")).union(
        payments.limit(1).crossJoin(records.select())
    )
    expected = merging.merge_unique(payments, records).toArrow()
    setting(PARTITION_BYTES_KEY, 800)
    plan = physical_plan(merging.merge_deduplicated(payments, records))
    assert plan.count("Exchange") == 2 and "Partial" not in plan
    setting(MAX_GROUP_ROWS_KEY, 5)
    for merged_df in (
        merging.merge_unique(payments, records),
        merging.merge_deduplicated(duplicated_df, records.union(records)),
    ):
        assert_same_rows(merged_df, expected)
        assert max_partition_rows(merged_df) < 40


def test_features_reuse_shuffle_from_large_merge(payments, records, setting):
    _, (expected,) = fit_and_transform(merging.merge_deduplicated(payments, records))
    setting(PARTITION_BYTES_KEY, 800)
    _, (features_df,) = fit_and_transform(merging.merge_deduplicated(payments, records))
    assert physical_plan(features_df).count("Exchange hashpartitioning") == 3
    assert_same_rows(features_df, expected)


def test_merge_by_card_matches_merge_unique_rows_and_schema(table, as_if_large):
    rows = [
        (7, 1, "a"),
        (7, 1, "b"),
        (8, 1, "c"),
        (None, 2, "d"),
        (7, None, "e"),
        *((9, n, "f") for n in range(3, 12)),
    ]
    payments_df = table(rows, "card1 bigint, transactionid bigint, productcd string")
    identity_df = table(
        [(1, 10), (2, 20), (2, 21), (5, 50), (None, 60), (99, 70)],
        "transactionid int, _id int",
    )
    input_pairs = [
        (payments_df, identity_df),
        (payments_df, None),
        (payments_df.drop("card1"), identity_df),
        (payments_df, identity_df.withColumnRenamed("_id", "card1")),
    ]
    for pair in input_pairs:
        actual = merging.merge_by_card(*pair)
        expected = merging.merge_unique(*pair)
        assert actual.dtypes == expected.dtypes
        assert sorted(map(repr, actual.collect())) == sorted(
            map(repr, expected.collect())
        )


@pytest.mark.parametrize("group_rows", [100, 1000])
def test_features_by_card_shuffle_wide_rows_once(
    payments, records, setting, tmp_path, monkeypatch, group_rows
):
    skewed_card_expr = (
        "CASE transactionid % 3 WHEN 0 THEN 1000 WHEN 1 THEN transactionid % 50 END"
    )
    train_df = scratch.materialize_columnar(
        payments.withColumn("card1", F.expr(skewed_card_expr))
    )
    _, (expected,) = fit_and_transform(merging.merge_unique(train_df, records))
    wide_shuffle_counts = []
    original_write_parquet = scratch.write_parquet

    def write_parquet_spy(df, path):
        plan_nodes = df._sc._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        ).split("\n\n")
        wide_shuffle_counts.append(
            sum(") Exchange\n" in node and "v1#" in node for node in plan_nodes)
        )
        return original_write_parquet(df, path)

    monkeypatch.setattr("riskloom.plans.features.write_parquet", write_parquet_spy)
    setting(PARTITION_BYTES_KEY, 2400)
    setting(MAX_GROUP_ROWS_KEY, group_rows)
    splits = (
        merging.merge_by_card(df, records)
        for df in (train_df, train_df.drop("isfraud"))
    )
    saved_df = engineer_splits(*splits, str(tmp_path), by_card=True).train
    assert wide_shuffle_counts == [1, 1] and saved_df.dtypes == expected.dtypes
    assert_same_rows(saved_df, expected)
    files_per_card = (
        saved_df.select("card1", F.input_file_name())
        .distinct()
        .groupBy("card1")
        .count()
    )
    multi_file_cards = {
        row.card1 for row in files_per_card.filter("count > 1").collect()
    }
    assert multi_file_cards == ({1000, None} if group_rows < 200 else set())


def test_engineer_splits_cleans_up_intermediate_tables(
    spark, payments, tmp_path, monkeypatch
):
    scratch.shared_folder(spark)
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: f"{tmp_path}/shared")
    result = engineer_splits(payments, payments.drop("isfraud"), f"{tmp_path}/out")
    assert files.list_names(spark, f"{tmp_path}/shared/riskloom") == []
    assert_same_rows(result.builder.transform(payments.drop("isfraud")), result.test)


def test_running_totals_write_intermediate_tables_to_active_scratch_folder(
    spark, payments, as_if_large
):
    expected = payments.selectExpr(
        "*",
        "sum(v1) OVER (PARTITION BY card1 ORDER BY transactionid) - v1 AS v1_before",
        "sum(v1) OVER (PARTITION BY card1) AS v1_total",
    )
    with scratch.ScratchFolder(spark) as folder:
        totals_df = distributions.add_running_totals(
            payments, "card1", ["transactionid"], ["v1"]
        )
        assert len(files.list_names(spark, folder.path)) == 2
        assert_same_rows(totals_df, expected)


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(
    spark, setting
):
    setting(SHUFFLE_CLEANUP_SETTING, "false")
    first_context = shuffle_cleanup(spark)
    first_context.__enter__()
    with pytest.raises(KeyError), shuffle_cleanup(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
        raise KeyError
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_large_raw_merge_broadcasts_or_sorts_small_partitions(
    payments, records, setting
):
    payments = payments.union(payments.filter("card1 = 0"))
    records = records.union(records.filter("id_01 < 30"))
    expected = payments.join(records, "transactionid", "left").toArrow()
    setting(PARTITION_BYTES_KEY, 800)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Exchange hashpartitioning" not in physical_plan(
        merging.merge_identity(payments, records)
    )
    setting(BROADCAST_BYTES_KEY, -1)
    assert max_partition_rows(merging.merge_identity(payments, records)) < 50
    for max_group_rows in (100, 1):
        setting(MAX_GROUP_ROWS_KEY, max_group_rows)
        assert_same_rows(merging.merge_identity(payments, records), expected)


@pytest.mark.parametrize("batch_rows", [2, 10_000])
def test_non_columnar_numeric_value_counts_are_exact_without_explode(
    table, setting, batch_rows
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rows = [
        (1, 0.0, 2**60),
        (0, -0.0, 2**60 + 1),
        (None, NAN, None),
        (1, -INF, 2**60 + 1),
        (1, None, None),
    ]
    numeric_df = table(rows * 3, "isfraud int, `a.b` double, n bigint").withColumn(
        "gap", F.expr("int(NULL)")
    )
    counts_df = cells.count_numeric_values(
        numeric_df.coalesce(2), ["a.b", "n", "gap"], columnar=False
    )
    assert "explode" not in physical_plan(counts_df)
    assert_same_rows(
        counts_df,
        table(
            [
                ("a.b", 0.0, 0, 6, 3),
                ("a.b", None, 0, 9, 6),
                ("gap", None, 0, 15, 9),
                ("n", 2.0**60, 0, 3, 3),
                ("n", 2.0**60, 1, 6, 3),
                ("n", None, 0, 6, 3),
            ],
            "column_name string, value double, rest int, n bigint, frauds bigint",
        ),
    )
    assert cells.count_numeric_values(numeric_df, [], columnar=False).isEmpty()


def test_features_limit_split_size_and_materialize_inputs_once(
    spark, payments, setting, tmp_path, monkeypatch
):
    written_columns = []
    split_sizes = set()
    original_write_parquet = scratch.write_parquet

    def write_parquet_spy(df, path):
        written_columns.extend(df.columns)
        split_sizes.add(spark.conf.get(SPLIT_SETTING))
        return original_write_parquet(df, path)

    monkeypatch.setattr(scratch, "write_parquet", write_parquet_spy)
    setting(SPLIT_SETTING, "1g")
    engineer_splits(payments, payments.drop("isfraud"), str(tmp_path))
    assert [
        written_columns.count(name)
        for name in ("transactionamt", "isfraud", "transactiondt_hour")
    ] == [2, 1, 0]
    assert (
        split_sizes == {str(WIDE_SPLIT_BYTES)} and spark.conf.get(SPLIT_SETTING) == "1g"
    )
    setting(SPLIT_SETTING, "1k")
    with limit_split_size(spark):
        assert spark.conf.get(SPLIT_SETTING) == "1024"
