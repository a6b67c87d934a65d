"""Single-machine reference implementations of the estimators, used to verify results in tests."""

from __future__ import annotations

import math

import numpy as np

from tests.support import NAN, run_sql


def reference_knn_mutual_information(
    values: np.ndarray, labels: np.ndarray, noise_seed: int | None = None
) -> float:
    """Estimate k-NN mutual information from all pairwise distances, adding random jitter if ``noise_seed`` is set."""
    values = np.where(np.isfinite(values), values, 0)
    if noise_seed is not None:
        noise = 1e-10 * np.random.default_rng(noise_seed).normal(size=len(values))
        values = (values - values.min()) / (values.std() or 1) + noise
    digamma = (
        np.concatenate([[NAN, 0], np.cumsum(1 / np.arange(1, len(values)))])
        - np.euler_gamma
    )
    distances = np.abs(values[:, None] - values)
    same_class = labels[:, None] == labels
    radii = np.partition(np.where(same_class, distances, np.inf), 3, axis=1)[:, 3]
    neighbor_counts = (distances < radii[:, None]).sum(axis=1)
    return max(
        digamma[len(values)]
        + digamma[3]
        - digamma[same_class.sum(axis=1)].mean()
        - digamma[neighbor_counts].mean(),
        0,
    )


def reference_isolation_forest_scores(
    train: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Compute anomaly scores with a recursive implementation of the published Isolation Forest algorithm."""
    rng = np.random.default_rng(0)
    path_lengths = np.zeros(len(points))

    def average_path_length(size: int) -> float:
        return (
            max(size - 1, 0)
            if size <= 2
            else 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size
        )

    def split_node(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        varying_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or not len(varying_features):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(varying_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        split_node(
            sample[sample[:, feature] <= threshold],
            indices[points[indices, feature] <= threshold],
            depth + 1,
        )
        split_node(
            sample[sample[:, feature] > threshold],
            indices[points[indices, feature] > threshold],
            depth + 1,
        )

    for _ in range(100):
        split_node(rng.choice(train, 256, replace=False), np.arange(len(points)), 0)
    return 2 ** (-path_lengths / 100 / average_path_length(256))


def load_forest_features(split: str, folder: str) -> np.ndarray:
    query = f"""
        SELECT if(isfinite(transactionamt), transactionamt, 0), coalesce(transactiondt, 0)
        FROM {split}_transaction ORDER BY transactionid"""
    amounts, times = (column.to_numpy() for column in run_sql(query, folder).columns)
    return np.column_stack([amounts, times / 3600 % 24, times / 86400 % 7])
