from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.isolation import IsolationForest
from riskloom.queries import encodings
from tests.brute_force import load_forest_features, reference_isolation_forest_scores
from tests.support import INF, NAN, assert_same_rows, collect_column, data_dir

SCHEMA = "transactionid bigint, x double, y double"


@pytest.fixture(scope="module")
def cluster(table):
    points = [
        *np.random.default_rng(5).normal(size=(997, 2)).tolist(),
        (40, 0),
        (0, -40),
        (30, 30),
    ]
    return table(
        [(transaction_id, *point) for transaction_id, point in enumerate(points)],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def forest(cluster):
    return IsolationForest.fit(cluster, ["x", "y"])


def test_flags_ten_percent_and_scores_outliers_highest(cluster, forest):
    scored_df = forest.transform(cluster)
    assert sum(collect_column(scored_df, "isolation_anomaly")) == 100
    assert set(
        collect_column(scored_df, "transactionid", order="anomaly_score")[-3:]
    ) == {997, 998, 999}


def test_fit_is_independent_of_row_order_and_partitioning(cluster, forest, as_if_large):
    refitted_forest = IsolationForest.fit(
        cluster.orderBy("y").repartition(7), ["x", "y"]
    )
    assert refitted_forest.threshold == forest.threshold
    assert_same_rows(
        refitted_forest.transform(cluster), forest.transform(cluster), tolerance=0
    )


def test_save_load_round_trip_preserves_scores(spark, cluster, forest, tmp_path):
    forest.save(spark, f"{tmp_path}/forest.json")
    loaded_forest = IsolationForest.load(spark, f"{tmp_path}/forest.json")
    assert_same_rows(
        loaded_forest.transform(cluster), forest.transform(cluster), tolerance=0
    )


def test_fit_counts_each_duplicate_row(table, cluster):
    df = cluster.union(table([(999, 30.0, 30.0)] * 500, SCHEMA))
    scored_df = IsolationForest.fit(df, ["x", "y"]).transform(df)
    assert set(
        collect_column(scored_df.where("transactionid = 999"), "isolation_anomaly")
    ) == {0}


@pytest.mark.parametrize(
    "points", [[], [(1, 5.0, 5.0)], [(1, None, NAN), (2, 0.0, INF), (3, 0.0, 0.0)]]
)
def test_flags_no_anomalies_when_fitted_on_empty_or_constant_data(
    table, cluster, points
):
    scored_df = IsolationForest.fit(table(points, SCHEMA), ["x", "y"]).transform(
        cluster
    )
    assert scored_df.select(
        "anomaly_score", "isolation_anomaly"
    ).distinct().collect() == [(pytest.approx(0.5), 0)]


@pytest.mark.parametrize(
    ("query", "split"),
    [
        (encodings.isolation_forest_fit, "train"),
        (encodings.isolation_forest_score, "test"),
    ],
)
def test_scores_match_reference_implementation(spark, query, split):
    input_dir = data_dir("sf0.01")
    scores = pd.Series(collect_column(query(spark, input_dir), "anomaly_score"))
    expected = pd.Series(
        reference_isolation_forest_scores(
            load_forest_features("train", input_dir),
            load_forest_features(split, input_dir),
        )
    )
    assert scores.rank().corr(expected.rank()) > 0.9
    assert (scores - expected).abs().mean() < 0.02
