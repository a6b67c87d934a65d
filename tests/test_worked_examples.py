"""Query tests on small tables with hand-computed expected results."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from riskloom.queries import fraud, preparation, profiles, relevance, row_features
from tests.support import NAN, collect_by_key

PAYMENT_SCHEMA = "transactionid bigint, isfraud int, transactiondt bigint, transactionamt double, card1 bigint"
DEVICE_SCHEMA = (
    "transactionid bigint, devicetype string, id_30 string, id_31 string, id_33 string"
)


@pytest.fixture
def folder(table, tmp_path):
    """Provide a helper that writes named ``(rows, schema)`` tables as Parquet and returns their directory."""

    def write_tables(**tables: tuple[list, str]) -> str:
        for name, (rows, schema) in tables.items():
            pq.write_table(table(rows, schema).toArrow(), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


def payments(*rows: tuple) -> tuple[list, str]:
    """Build ``(rows, schema)`` from (label, time, amount, card) tuples, assigning transaction IDs from 1."""
    return [
        (transaction_id, *row) for transaction_id, row in enumerate(rows, start=1)
    ], PAYMENT_SCHEMA


def test_fraud_rate_by_hour(spark, folder):
    train = payments(
        (1, 1_800, 1.0, 1), (0, 88_200, 1.0, 1), (0, None, 1.0, 1), (1, -900, 1.0, 1)
    )
    assert sorted(
        fraud.fraud_rate_by_hour(spark, folder(train_transaction=train)).collect()
    ) == [
        ("fractional", 0, 0.0, 1, 0.0),
        ("fractional", 1_800, 0.5, 2, 0.5),
        ("fractional", 85_500, 23.75, 1, 1.0),
        ("whole", 0, 0.0, 3, 1 / 3),
        ("whole", 82_800, 23.0, 1, 1.0),
    ]


def test_night_spans_10pm_to_6am_inclusive(spark, folder):
    night_rows = [
        (1, 21_600, 1.0, 1),
        (1, 79_200, 1.0, 1),
        (0, None, 1.0, 1),
        (1, 86_400, 1.0, 1),
    ]
    day_rows = [(1, 21_601, 1.0, 1), (0, 79_199, 1.0, 1)]
    result_df = fraud.night_fraud_lift(
        spark, folder(train_transaction=payments(*night_rows, *day_rows))
    )
    assert result_df.collect() == [(4, 2, 0.75, 0.5, 1.5, True)]


def test_fraud_rate_by_velocity_excludes_velocities_above_20(spark, folder):
    burst = [(int(second >= 20), second, 1.0, 7) for second in range(1, 22)]
    train = payments(*burst, (1, 5, 1.0, None), (0, 0, 1.0, 8), (0, 3_600, 1.0, 8))
    assert fraud.fraud_rate_by_velocity(
        spark, folder(train_transaction=train)
    ).collect() == [
        (1, 4, 1, 0.25),
        *((velocity, 1, 0, 0.0) for velocity in range(2, 20)),
        (20, 1, 1, 1.0),
    ]


def test_fraud_rate_by_device(spark, folder):
    train = payments((1, 0, 30.0, 7), (0, 0, 5.0, 7), (1, 0, NAN, None), (0, 0, 9.0, 8))
    phone = (1, "mobile", "iOS 17", None, None)
    devices = [
        phone,
        phone,
        (2, "mobile", "iOS", None, None),
        (3, "Mobile", "windows", None, None),
    ]
    result_df = fraud.fraud_rate_by_device(
        spark, folder(train_transaction=train, train_identity=(devices, DEVICE_SCHEMA))
    )
    assert sorted(result_df.collect()) == [
        ("mobile", "iOS", 2, 1, 0.5, 1, 30.0),
        ("no_record", "other", 1, 0, 0.0, 1, 0.0),
        ("other", "other", 1, 1, 1.0, 0, 0.0),
    ]


def test_anomaly_flag_fraud_rates(spark, folder):
    """One outlier among n otherwise equal amounts has z-score (n - 1) / sqrt(n): 2.04 for n=6, 1.79 for n=5."""
    baseline_rows = [
        (0, 0, 1.0, card)
        for card, count in ((1, 5), (2, 5), (3, 4))
        for _ in range(count)
    ]
    train = payments(*baseline_rows, (1, 0, 1_000.0, 1), (0, 0, 2.0, 2), (1, 0, 2.0, 3))
    assert sorted(
        fraud.anomaly_flag_fraud_rates(spark, folder(train_transaction=train)).collect()
    ) == [
        (0, 0, 15, 1, 1 / 15, 0.5),
        (1, 0, 1, 0, 0.0, 0.0),
        (1, 1, 1, 1, 1.0, 0.5),
    ]


@pytest.fixture
def correlated(folder) -> str:
    """Write a table whose ID has correlation 2 / sqrt(5) with the label, -1 with ``down``, 1 / sqrt(5) with ``odd``."""
    rows = [(1, 0, 4.0, 0.0), (2, 0, 3.0, 1.0), (3, 1, 2.0, 0.0), (4, 1, 1.0, 1.0)]
    return folder(
        train_transaction=(
            rows,
            "transactionid bigint, isfraud int, down double, odd double",
        )
    )


def test_top_feature_correlations(spark, correlated):
    rows = (
        relevance.top_feature_correlations(spark, correlated)
        .orderBy("rank1", "rank2")
        .collect()
    )
    assert [row.feature2 for row in rows[:3]] == ["down", "transactionid", "odd"]
    weak_corr = 1 / math.sqrt(5)
    assert [row.correlation for row in rows] == pytest.approx(
        [1, -1, -weak_corr, -1, 1, weak_corr, -weak_corr, weak_corr, 1]
    )


def test_correlation_variance_top(spark, correlated):
    """The ID's correlations sum to 3 / sqrt(5) and their squares to 3, so their variance is (3 - 1.8 / 4) / 3."""
    rows = (
        profiles.correlation_variance_top(spark, correlated)
        .orderBy("rank1", "rank2")
        .collect()
    )
    assert [row[:2] for row in rows[3:]] == [
        ("odd", "transactionid"),
        ("odd", "down"),
        ("odd", "isfraud"),
    ]
    assert [row.variance2 for row in rows[3:]] == pytest.approx([0.85, 0.85, 2.35 / 3])
    assert rows[3].variance1 == pytest.approx(1.15 / 3)
    weak_corr = 1 / math.sqrt(5)
    assert [row.correlation for row in rows] == pytest.approx(
        [-1, 2 * weak_corr, -2 * weak_corr, weak_corr, -weak_corr, 0]
    )


@pytest.fixture
def four_tables(folder) -> str:
    return folder(
        train_transaction=(
            [(1, 0, 1.0), (2, 1, NAN)],
            "transactionid bigint, isfraud int, v1 double",
        ),
        train_identity=(
            [(1, "a"), (1, "a"), (9, "")],
            "transactionid bigint, devicetype string",
        ),
        test_transaction=([(3, None)], "transactionid bigint, v1 double"),
        test_identity=(
            [(3, 1.0, 2.0)],
            "transactionid bigint, id_01 double, id_02 double",
        ),
    )


def test_compare_splits(spark, four_tables):
    assert sorted(profiles.compare_splits(spark, four_tables).collect()) == [
        ("test", 1, 4, 4, 0.75, 1, 4, 4, 0, 2, ["id_01", "id_02"], 1),
        ("train", 3, 4, 12, 10 / 12, 2, 3, 2, 1, 2, ["devicetype"], 1),
    ]


def test_column_family_overview(spark, four_tables):
    rows = (
        profiles.column_family_overview(spark, four_tables)
        .filter("table_name = 'train_transaction'")
        .collect()
    )
    assert sorted(row[1:] for row in rows) == [
        ("category", "identity", 1, 0, 0.0),
        ("category", "original", 2, 1, 0.25),
        ("group", "amount", 1, 0, 0.0),
        ("kind", "Original", 3, 1, 1 / 6),
        ("type", "bigint", 1, 0, 0.0),
        ("type", "double", 1, 1, 0.5),
        ("type", "int", 1, 0, 0.0),
    ]


@pytest.mark.parametrize(
    ("absent", "skipped"),
    [
        ("devicetype", {"is_mobile", "is_desktop"}),
        ("id_30", {"os_type", "is_windows", "is_ios", "is_android"}),
        ("id_31", {"browser_type", "browser_name", "is_common_browser"}),
        ("id_33", {"screen_width", "is_common_resolution"}),
    ],
)
@pytest.mark.parametrize(
    "query", [row_features.device_features, row_features.device_features_parsed]
)
def test_device_queries_skip_features_when_input_column_is_missing(
    spark, folder, query, absent, skipped
):
    devices = [(1, "mobile", "iOS", "safari", "1920x1080")]
    train = payments((0, 0, 1.0, 1))
    full_row = (
        query(
            spark,
            folder(train_transaction=train, train_identity=(devices, DEVICE_SCHEMA)),
        )
        .first()
        .asDict()
    )
    partial_row = (
        query(
            spark,
            folder(train_identity=(devices, DEVICE_SCHEMA.replace(absent, "other"))),
        )
        .first()
        .asDict()
    )
    assert list(partial_row.items()) == [
        (name, value) for name, value in full_row.items() if name not in skipped
    ]


def test_merge_identity_preserves_schema_without_identity_tables(spark, folder):
    transactions = (
        [(1, 7, "W")],
        "transactionid bigint, card1 bigint, productcd string",
    )
    merged_df = preparation.merge_identity(
        spark, folder(train_transaction=transactions, test_transaction=transactions)
    )
    assert merged_df.dtypes[5:] == [
        ("id_31", "string"),
        ("devicetype", "string"),
        ("deviceinfo", "string"),
    ]
    assert collect_by_key(merged_df, "split_name")["test"] == (
        "test",
        1,
        7,
        "W",
        False,
        None,
        None,
        None,
    )
