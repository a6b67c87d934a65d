"""Tests for sampling, estimation and model-fitting queries on small synthetic tables with edge-case rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from riskloom.functions.temporal import DAY_SECONDS
from riskloom.queries import cards, encodings, preparation, profiles, relevance
from tests.brute_force import (
    load_forest_features,
    reference_isolation_forest_scores,
    reference_knn_mutual_information,
)
from tests.support import INF, NAN, collect_by_key, within_rank_error

PAYMENT_SCHEMA = (
    "transactionid bigint, isfraud int, transactiondt bigint, transactionamt double, card1 bigint, card4 string, "
    "p_emaildomain string, v1 double, productcd string"
)
EDGE_CASE_PAYMENTS = [
    (0, None, None, None, None, None, None, None),
    (1, -1, NAN, 7000, "", " ", INF, ""),
    (0, 0, INF, -1, " visa ", "A.EXAMPLE", NAN, "w"),
    (0, 3600, -5.0, 7000, "visa", "a.example", -INF, "C"),
]


def payments(first_id: int, num_rows: int, days: range) -> list[tuple]:
    """Generate synthetic payments where larger amounts are more likely to be fraudulent.

    About a third of the rows share one card, and the last 20 rows are appended again as duplicates.
    """
    rng, rows = np.random.default_rng(first_id), []
    for _ in range(num_rows - len(EDGE_CASE_PAYMENTS)):
        amount = round(rng.lognormal(3, 1), 2)
        label = int(amount * rng.lognormal(0, 0.4) > 60)
        timestamp = rng.integers(days.start * DAY_SECONDS, days.stop * DAY_SECONDS)
        card = 7000 if rng.random() < 1 / 3 else rng.integers(10, 60) * 100
        network = rng.choice(["visa", "other"])
        domain = rng.choice(["a.example", "b.example"])
        rows.append(
            (label, timestamp, amount, card, network, domain, rng.normal(), "W")
        )
    rows_with_ids = [
        (transaction_id, *row)
        for transaction_id, row in enumerate(rows + EDGE_CASE_PAYMENTS, start=first_id)
    ]
    return rows_with_ids + rows_with_ids[-20:]


def reference_mutual_information_scores(pdf: pd.DataFrame) -> pd.Series:
    features = pdf.select_dtypes("number").drop(columns="isfraud")
    labels = pdf.isfraud.to_numpy()
    return features.apply(
        lambda values: reference_knn_mutual_information(
            values.to_numpy(float), labels, noise_seed=1
        )
    )


def to_sorted_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values("transactionid", ignore_index=True)


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("small")
    identity_schema = "transactionid bigint, devicetype string, deviceinfo string"
    tables = {
        "train_transaction": table(payments(0, 600, range(182)), PAYMENT_SCHEMA),
        "test_transaction": table(
            payments(1_000, 200, range(182, 273)), PAYMENT_SCHEMA
        ).drop("isfraud"),
        "train_identity": table(
            [(1, "mobile", "a,\nb"), (1, "mobile", "a,\nb"), (-9, "", None)],
            identity_schema,
        ),
        "test_identity": table([(1_001, " desktop", None)], identity_schema),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def train(folder) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/train_transaction.parquet").replace(
        [INF, -INF], NAN
    )


def test_approx_card_amount_percentiles(spark, folder, train):
    stats_by_card = collect_by_key(
        cards.approx_card_amount_percentiles(spark, folder), "card1"
    )
    assert set(stats_by_card) == set(train.card1.dropna())
    for card, amounts in train.transactionamt.fillna(0).groupby(train.card1):
        _, count, min_amount, *estimates, max_amount = stats_by_card[card]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts.min(),
            amounts.max(),
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), estimates):
            assert within_rank_error(estimate, sorted(amounts), quantile)


def test_approx_column_profile(spark, folder, train):
    stats_by_column = collect_by_key(profiles.approx_column_profile(spark, folder))
    assert {
        name: row.value_count for name, row in stats_by_column.items()
    } == train.count().to_dict()
    for name, distinct_count in train.nunique().items():
        assert stats_by_column[name].approx_distinct == pytest.approx(
            distinct_count, rel=0.02
        )
    for name, values in train.select_dtypes("number").items():
        assert within_rank_error(
            stats_by_column[name].p50, sorted(values.dropna()), 0.5
        )


def test_sampling_small_tables_returns_all_distinct_rows(spark, folder):
    counts_df = preparation.sample_rows(spark, folder).groupBy("table_name").count()
    assert dict(counts_df.collect()) == {"train_transaction": 600, "train_identity": 2}


def test_balanced_sample_contains_each_fraud_row_once(spark, folder, train):
    sample_pdf = to_sorted_pandas(preparation.balanced_sample(spark, folder))
    fraud_pdf = train[train.isfraud == 1]
    assert set(sample_pdf[sample_pdf.isfraud == 1].transactionid) == set(
        fraud_pdf.transactionid
    )
    assert sample_pdf.transactionid.is_unique and sample_pdf.isfraud.mean() == 0.5
    assert len(sample_pdf.merge(train.drop_duplicates())) == len(sample_pdf)


def test_isolation_forest_flags_test_rows_using_train_threshold(spark, folder):
    train_scores_pdf = to_sorted_pandas(encodings.isolation_forest_fit(spark, folder))
    test_scores_pdf = to_sorted_pandas(encodings.isolation_forest_score(spark, folder))
    (threshold,) = set(test_scores_pdf.threshold)
    assert threshold == pytest.approx(
        train_scores_pdf.anomaly_score.quantile(0.9), abs=1e-12
    )
    for split, pdf in (("train", train_scores_pdf), ("test", test_scores_pdf)):
        assert (pdf.isolation_anomaly == (pdf.anomaly_score > threshold)).all()
        expected = pd.Series(
            reference_isolation_forest_scores(
                load_forest_features("train", folder),
                load_forest_features(split, folder),
            )
        )
        assert pdf.anomaly_score.rank().corr(expected.rank()) > 0.9


def test_mutual_information(spark, folder, train):
    scores = dict(relevance.mutual_information(spark, folder).collect())
    assert scores == pytest.approx(
        reference_mutual_information_scores(train).to_dict(),
        abs=1 / math.sqrt(len(train)),
    )
    assert max(scores, key=scores.get) == "transactionamt"
