from __future__ import annotations

import json
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.columns import numeric_columns, standardize_names, string_columns
from riskloom.operators import cleaning, merging, ordering, sampling
from riskloom.operators.completeness import CompletenessProfile
from riskloom.operators.numeric_summary import NumericSummary
from riskloom.queries import preparation
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    collect_by_key,
    collect_column,
    data_dir,
    physical_plan,
)


def test_cleaning_is_idempotent(table):
    raw_df = table(
        [
            (1, " a ", NAN),
            (1, " a ", NAN),
            (2, "  ", INF),
            (3, "\tB c", 1.5),
            (3, "other", None),
        ],
        "transactionid bigint, text string, number double",
    )
    cleaned_df = cleaning.clean(raw_df)
    assert set(cleaned_df.collect()) == {
        (1, "a", None),
        (2, None, None),
        (3, "\tB c", 1.5),
        (3, "other", None),
    }
    assert_same_rows(cleaning.clean(cleaned_df), cleaned_df)
    report = collect_by_key(cleaning.build_cleaning_report(raw_df, cleaned_df))
    assert (report["text"][1:], report["number"][1:]) == (
        (5, 4, 0, 1, 2),
        (5, 4, 1, 3, 2),
    )


def test_duplicates_are_dropped_before_shuffle(spark):
    plan = physical_plan(
        cleaning.deduplicate_by_id(
            spark.range(10).selectExpr("id % 2 AS transactionid")
        )
    )
    assert plan.index("Exchange") < plan.index("Partial")


def test_malformed_inputs_are_coerced(table):
    df = table(
        [
            (1, "12.5", "-0.5", "1000.0"),
            (2, "twelve", "soon", ""),
            (3, "inf", "NaN", None),
        ],
        "transactionid int, transactionamt string, transactiondt string, card1 string",
    )
    coerced_rows = sorted(cleaning.coerce_inputs(df).collect())
    assert coerced_rows == [(1, 12.5, -1, 1000), (2, 0, None, None), (3, 0, None, None)]


def test_selects_columns_by_type(six_payments):
    numeric_cols = numeric_columns(six_payments, exclude=["isfraud"])
    assert numeric_cols == ["transactionid", "transactiondt", "transactionamt", "card1"]
    assert string_columns(six_payments) == ["p_emaildomain"]


def test_imputation_fills_with_medians_and_smallest_modes(table):
    rows = [(1, "b", 7.0, None), (2, "a", None, None), *[(None, None, None, None)] * 8]
    df = table(rows, "count int, text string, sparse double, empty double")
    imputed_df = cleaning.impute(df, cleaning.plan_imputation(df))
    assert set(imputed_df.collect()) == {(1, "b", 7), (2, "a", 7), (1.5, "a", 7)}


def test_downcast_uses_narrowest_safe_types(table):
    df = table(
        [
            (-128, 128, 2**31, 0.1, 123456.785, 1e300, None),
            (127, 0, 0, INF, NAN, 0.0, None),
            (0, 0, 0, 123456.789, 0.0, 0.0, None),
        ],
        "a int, b int, c bigint, d double, e double, f double, g bigint",
    )
    downcast_df = cleaning.downcast(df, NumericSummary.of(df).narrowest_types())
    types = [data_type for _, data_type in downcast_df.dtypes]
    assert types == [
        "tinyint",
        "smallint",
        "bigint",
        "float",
        "double",
        "double",
        "tinyint",
    ]
    assert_same_rows(downcast_df, df, tolerance=1e-7)


def test_merge_fan_out_on_duplicate_keys_matches_audit(table):
    payments_df = table(
        [(1, "p"), (1, "p"), (2, "q")], "transactionid bigint, note string"
    )
    identity_df = table(
        [(1, None), (1, None), (9, "orphan")], "transactionid bigint, note string"
    )
    merged_df = merging.merge_identity(payments_df, identity_df, marker="matched")
    assert merged_df.columns == ["transactionid", "note_x", "note_y", "matched"]
    assert collect_column(merged_df, "matched") == [True] * 4 + [False]
    assert merging.audit_merge(payments_df, identity_df).first() == (
        3,
        3,
        5,
        2,
        1,
        1,
        1,
        2 / 3,
    )
    assert merging.merge_deduplicated(payments_df, identity_df).count() == 2
    assert merging.merge_identity(payments_df, None) is payments_df


def test_merge_distributes_hot_payment_key_across_partitions(spark, as_if_large):
    payments_df = spark.range(30_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 7, id) AS transactionid"
    )
    merged_df = merging.merge_identity(
        payments_df, spark.range(10_000).selectExpr("id AS transactionid", "1 AS score")
    )
    partition_sizes = [
        size for _, size in merged_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 0.25 * sum(
        partition_sizes
    )


def test_deduplication_and_merge_share_shuffles(spark):
    payments_df, identity_df = (
        spark.range(10).selectExpr("id % 5 AS transactionid", f"id AS {name}")
        for name in "ab"
    )
    plan = physical_plan(merging.merge_deduplicated(payments_df, identity_df))
    assert plan.count("Exchange") == 2 and "Broadcast" not in plan


def test_merge_completeness_is_computed_without_materializing_join(spark, table):
    payments_df = table(
        [(1, "p"), (1, "p"), (2, None), (3, "q"), (4, "r"), (4, "r")],
        "transactionid bigint, note string",
    )
    identity_df = table(
        [
            (1, None, 1.0),
            (1, None, 1.0),
            (2, "s", NAN),
            (4, "t", 2.0),
            (9, "orphan", 3.0),
        ],
        "transactionid bigint, note string, score double",
    )
    expected_profile = CompletenessProfile.of(
        merging.merge_identity(payments_df, identity_df)
    )
    assert_same_rows(
        CompletenessProfile.of_merge(payments_df, identity_df).counts,
        expected_profile.counts,
    )
    duplicates_df = spark.range(1_000_000).selectExpr("7L AS transactionid")
    assert CompletenessProfile.of_merge(
        duplicates_df, duplicates_df.withColumn("score", F.lit(1))
    ).overview().first()[:2] == (10**12, 2)


def test_split_without_identity_table_keeps_all_rows(spark, tmp_path):
    for name in ("train_transaction", "train_identity", "test_transaction"):
        shutil.copyfile(
            f"{data_dir('sf0.001')}/{name}.parquet", tmp_path / f"{name}.parquet"
        )
    test_df = preparation.merge_identity(spark, str(tmp_path)).filter(
        "split_name = 'test'"
    )
    num_rows = pq.read_metadata(tmp_path / "test_transaction.parquet").num_rows
    assert test_df.groupBy("has_identity", "devicetype").count().collect() == [
        (False, None, num_rows)
    ]


def test_standardize_names_rejects_column_name_collisions(table):
    with pytest.raises(ValueError, match="id_01"):
        standardize_names(table([], "`id-01` int, id_01 int"))


@pytest.fixture(scope="module")
def population(spark):
    base_df = spark.range(20_000).selectExpr(
        "id * 3 + 4000000000 AS transactionid", "int(id % 20 = 0) AS isfraud"
    )
    return base_df.union(base_df.filter("transactionid % 2 = 0"))


@pytest.mark.parametrize(
    ("size", "expected"),
    [(0, 0), (1, 1), (19_999, 19_999), (20_000, 20_000), (50_000, 20_000)],
)
def test_samples_have_exact_size(population, size, expected):
    sample_df = sampling.sample_exactly(population, size)
    assert sample_df.agg(F.count("*"), F.count_distinct("transactionid")).first() == (
        expected,
        expected,
    )


def test_heavily_duplicated_row_does_not_change_sample(spark, population):
    skewed_df = population.union(spark.range(300_000).selectExpr("4000000000L", "1"))
    assert_same_rows(
        sampling.sample_exactly(skewed_df, 500),
        sampling.sample_exactly(population, 500),
    )


def test_samples_are_uniform_and_depend_only_on_seed(population):
    sampled_ids = collect_column(
        sampling.sample_exactly(population, 5_000), "transactionid"
    )
    assert sampled_ids == collect_column(
        sampling.sample_exactly(population.repartition(3), 5_000), "transactionid"
    )
    assert sampled_ids != collect_column(
        sampling.sample_exactly(population, 5_000, seed=1), "transactionid"
    )
    assert (
        np.abs((np.array(sampled_ids) - 4e9) / 60_000 - np.linspace(0, 1, 5_000)).max()
        < 0.025
    )


def test_balanced_sample_keeps_all_fraud_rows(population):
    def count_sampled_classes(df):
        return dict(sampling.balanced_sample(df).groupBy("isfraud").count().collect())

    assert count_sampled_classes(population) == {0: 1_000, 1: 1_000}
    assert count_sampled_classes(
        population.withColumn("isfraud", 1 - F.col("isfraud"))
    ) == {0: 1_000, 1: 19_000}
    assert count_sampled_classes(population.filter("isfraud = 0")) == {}


def test_saved_samples_preserve_source_rows(spark, tmp_path):
    input_dir = data_dir("sf0.1")
    counts_df = (
        preparation.sample_rows(spark, input_dir, str(tmp_path))
        .distinct()
        .groupBy("table_name")
        .count()
    )
    assert dict(counts_df.collect()) == preparation.SAMPLE_SIZES
    saved_df = spark.read.parquet(f"{tmp_path}/train_identity")
    assert saved_df.subtract(
        spark.read.parquet(f"{input_dir}/train_identity.parquet")
    ).isEmpty()


def test_output_is_globally_sorted_with_duplicates_split_across_files(
    spark, as_if_large, tmp_path
):
    df = spark.range(4_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 5, id) AS transactionid"
    )
    df = df.selectExpr(
        "*", "nullif(transactionid % 7, 0) AS card1", "-transactionid AS transactiondt"
    )
    ordering.add_global_row_number(df).write.parquet(f"{tmp_path}/sorted")
    partitions = [
        pq.read_table(path).to_pylist()
        for path in sorted(tmp_path.glob("sorted/*.parquet"))
    ]
    saved_rows = [row for partition in partitions for row in partition]
    assert [row["row_no"] for row in saved_rows] == list(range(4_000))
    assert saved_rows == sorted(
        saved_rows, key=lambda row: (row["card1"] or INF, row["transactiondt"])
    )
    assert max(map(len, partitions)) < 1_000
