from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.operators import importance
from riskloom.operators import neighbor_information as estimator
from riskloom.operators.neighbor_information import (
    sample_other_class_rows_before,
    compute_knn_mutual_information,
)
from riskloom.queries import relevance
from tests.brute_force import reference_knn_mutual_information
from tests.support import NAN, data_dir


@pytest.fixture(scope="module")
def planted() -> dict[str, np.ndarray]:
    rng, num_rows = np.random.default_rng(11), 1000
    labels = (rng.random(num_rows) < 0.3).astype(int)
    signal = rng.normal(size=num_rows) + 2.5 * labels
    return {
        "isfraud": labels,
        "noise": rng.normal(size=num_rows),
        "weak_copy": signal + rng.normal(size=num_rows) * 0.9,
        "signal": signal,
        "stepped": np.round(signal * 30),
        "mostly_missing": np.where(signal > 2, np.round(signal * 2), NAN),
        "constant": np.ones(num_rows),
    }


@pytest.fixture(scope="module")
def rows(table, planted):
    return table(
        zip(*planted.values()),
        "isfraud int, " + ", ".join(f"{name} double" for name in list(planted)[1:]),
    )


def test_knn_estimate_without_ties_matches_reference_across_blocks(
    rows, planted, as_if_large
):
    scores = dict(
        compute_knn_mutual_information(
            rows, ["noise", "weak_copy", "signal"], block_points=7
        ).collect()
    )
    expected = {
        name: reference_knn_mutual_information(planted[name], planted["isfraud"])
        for name in scores
    }
    assert scores == pytest.approx(expected, abs=1e-9)


def test_rare_class_neighbors_are_found_across_many_blocks(table, as_if_large):
    values = np.random.default_rng(6).normal(size=600)
    labels = (
        (values > 0) & (np.arange(600) % 25 == 0) | (values == values.min())
    ).astype(int)
    df = table(zip(labels, values), "isfraud int, x double")
    expected = reference_knn_mutual_information(values, labels)
    assert expected > 0
    assert compute_knn_mutual_information(
        df, block_points=4
    ).first().importance_score == pytest.approx(expected, abs=1e-9)


def test_knn_estimate_with_ties_matches_mean_jittered_reference(rows, planted):
    scores = dict(
        compute_knn_mutual_information(
            rows, ["stepped", "mostly_missing", "constant"]
        ).collect()
    )
    assert scores.pop("constant") == 0
    for name, score in scores.items():
        reference_scores = [
            reference_knn_mutual_information(planted[name], planted["isfraud"], seed)
            for seed in range(20)
        ]
        assert score == pytest.approx(np.mean(reference_scores), abs=0.01)


@pytest.mark.parametrize("rivals", [1, 10, 64, 65, 50_000])
def test_ties_of_any_size_are_broken_randomly(rivals):
    """In a random order, the number of other-class rows before the second of nine same-class rows is beta-binomial."""
    keys = np.random.default_rng(rivals).integers(-(2**63), 2**63, 20_000)
    preceding_counts = sample_other_class_rows_before(
        keys, *(np.full(len(keys), value) for value in (2, 9, rivals))
    )
    assert preceding_counts.mean() == pytest.approx(rivals * 0.2, rel=0.04)
    assert preceding_counts.var() == pytest.approx(
        rivals * 0.2 * 0.8 * (10 + rivals) / 11, rel=0.04
    )


def test_knn_estimate_is_independent_of_partitioning_and_block_size(rows, setting):
    baseline = dict(compute_knn_mutual_information(rows).collect())
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert (
        dict(compute_knn_mutual_information(rows.repartition(5)).collect()) == baseline
    )
    assert (
        dict(compute_knn_mutual_information(rows, block_points=11).collect())
        == baseline
    )


def test_knn_estimate_shuffles_far_fewer_rows_than_input_values(table, monkeypatch):
    rng, num_rows = np.random.default_rng(3), 2000
    labels = (rng.random(num_rows) < 0.3).astype(int)
    values = rng.normal(size=num_rows) + labels
    rows_per_block = []
    original_search = estimator._search

    def search_spy(blocks, neighbors):
        rows_per_block.extend(block["count"] for block in blocks.count().collect())
        return original_search(blocks, neighbors)

    monkeypatch.setattr(estimator, "_search", search_spy)
    df = table(zip(labels, values), "isfraud int, x double").repartition(3)
    score = (
        compute_knn_mutual_information(df, block_points=100).first().importance_score
    )
    assert score == pytest.approx(
        reference_knn_mutual_information(values, labels), abs=1e-9
    )
    assert 15 <= len(rows_per_block) <= 25 and max(rows_per_block) == 3


def test_knn_estimate_is_zero_when_a_class_has_too_few_rows(table):
    df = table([(int(i < 2), float(i)) for i in range(20)], "isfraud int, x double")
    assert compute_knn_mutual_information(df).collect() == [("x", 0)]


def test_knn_estimate_matches_reference_for_all_numeric_train_columns(spark):
    train_pdf = (
        pq.read_table(f"{data_dir('sf0.001')}/train_transaction.parquet")
        .to_pandas()
        .select_dtypes("number")
    )
    labels = train_pdf.pop("isfraud").to_numpy()
    expected = {
        name: reference_knn_mutual_information(
            train_pdf[name].to_numpy(float), labels, noise_seed=1
        )
        for name in train_pdf
    }
    scores = dict(relevance.mutual_information(spark, data_dir("sf0.001")).collect())
    assert scores == pytest.approx(expected, abs=1 / math.sqrt(len(labels)))


def test_binned_mutual_information_of_label_copy_equals_label_entropy(table):
    df = table(
        [(label, label * 7.0, None) for label in (0, 0, 0, 1)],
        "isfraud int, copy double, empty double",
    )
    entropy = -(0.75 * math.log(0.75) + 0.25 * math.log(0.25))
    assert dict(
        importance.compute_binned_mutual_information(df).collect()
    ) == pytest.approx({"copy": entropy, "empty": 0})
