from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.operators import cells, fraud_patterns
from riskloom.operators.completeness import CompletenessProfile
from riskloom.operators.histograms import (
    compute_density_by_class,
    compute_distribution_shift,
    histograms,
)
from riskloom.operators.numeric_summary import NumericSummary
from riskloom.queries import profiles
from riskloom.sources.tables import read_table
from tests.support import (
    INF,
    NAN,
    collect_by_key,
    collect_column,
    data_dir,
    physical_plan,
)


@pytest.fixture(scope="module")
def rows(table):
    return table(
        [
            (1.0, 5, None, "", 2**60),
            (2.0, 5, NAN, None, 2**60 + 1),
            (3.0, 5, INF, " ", 2**60 + 1),
            (10.0, None, -INF, "", None),
        ],
        "skewed double, flat int, empty double, `odd.name` string, huge bigint",
    )


def test_skewness_is_bias_adjusted(rows):
    shape_stats = collect_by_key(NumericSummary.of(rows).shapes(skew_limit=1.5))
    assert shape_stats["skewed"][1:] == (4, False, pytest.approx(1.763633), True)
    assert shape_stats["flat"][1:] == (3, True, 0, False)
    assert shape_stats["empty"][1:] == (0, True, None, False)


def test_empty_string_is_not_counted_as_missing(rows):
    ranked_df = (
        CompletenessProfile.of(rows)
        .missing_values()
        .select("missing_rank", "column_name", "missing_pct")
    )
    assert sorted(ranked_df.collect()) == [
        (1, "empty", 100),
        (2, "flat", 25),
        (3, "huge", 25),
        (4, "odd.name", 25),
    ]


def test_histograms_include_max_in_last_bin_and_widen_constant_range(rows):
    bins_df = histograms(rows)
    assert collect_column(
        bins_df.filter("column_name = 'skewed'"), "value_count", "bin_no"
    ) == [1, 1, 1, 0, 0, 0, 0, 0, 0, 1]
    assert bins_df.filter("column_name = 'flat' AND value_count > 0").first()[
        1:
    ] == pytest.approx((5, 5.0, 5.1, 3))
    assert bins_df.filter("column_name = 'empty'").isEmpty()


def test_distribution_shift_is_0_for_equal_and_1_for_disjoint_splits(table):
    schema = "same double, moved double, new double"
    train_df = table([(1.0, 1.0, None), (2.0, 2.0, None)], schema)
    test_df = table([(1.0, 0.0, 4.0), (2.0, 3.0, None)], schema)
    shifts = {
        name: row[3:]
        for name, row in collect_by_key(
            compute_distribution_shift(train_df, test_df)
        ).items()
    }
    assert shifts == {"same": (0, 0), "moved": (1, 1), "new": (0.5, 0.5)}


def test_class_densities_integrate_to_one(six_payments):
    density_df = compute_density_by_class(
        six_payments.filter("transactionid < 6"), F.col("transactionamt")
    )
    areas_df = density_df.groupBy("isfraud").agg(
        F.expr("sum(density * (bin_high - bin_low))")
    )
    assert dict(areas_df.collect()) == pytest.approx({0: 1, 1: 1})


def test_constant_feature_has_null_label_correlation(spark):
    df = spark.range(1_000, numPartitions=7).selectExpr(
        "int(id % 3 = 0) AS isfraud", "0.1D AS flat"
    )
    assert fraud_patterns.class_contrast(df, ["flat"]).first().label_correlation is None


def test_column_pruning_applies_to_each_slice(spark, setting):
    setting("spark.sql.maxMetadataStringLength", 10_000)
    setting("spark.sql.debug.maxToStringFields", 1_000)
    columns = [f"v{i}" for i in range(1, 202)]
    plan = physical_plan(
        cells.value_counts(
            read_table(spark, data_dir("sf0.001"), "train_transaction"), columns
        )
    )
    assert plan.count("FileScan") == math.ceil(len(columns) / cells.COLUMNS_PER_SLICE)
    assert plan.count(":double") == len(columns)
