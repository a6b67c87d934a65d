"""Shift-invariant statistics must stay accurate for integers beyond the 53-bit precision of a double."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.operators import correlation, importance


@pytest.fixture(scope="module")
def shifted_by(table):
    rng, num_rows = np.random.default_rng(12), 300
    labels = (rng.random(num_rows) < np.linspace(0, 1, num_rows)).astype(int)
    noise = rng.normal(size=num_rows)
    sparse = rng.integers(10**9, size=num_rows) + labels * 10**9 // 2

    def build_shifted_df(shift: int):
        rows = [
            (
                labels[n],
                shift + n,
                shift + n % 2,
                shift,
                None if n % 3 else shift + n * n,
                shift + int(sparse[n]),
                x,
            )
            for n, x in enumerate(noise + np.arange(num_rows) / 100)
        ]
        schema = "isfraud int, id bigint, flag bigint, fixed bigint, gappy bigint, sparse bigint, x double"
        return table(rows, schema).repartition(3)

    return build_shifted_df


def test_statistics_do_not_overflow_at_bigint_limits(table):
    df = table(
        [(0, -(2**63)), (0, 1 - 2**63), (0, 2**63 - 2), (1, 2**63 - 1)],
        "isfraud int, x bigint",
    )
    assert importance.compute_binned_mutual_information(
        df
    ).first().importance_score == pytest.approx(0.5623351446)
    assert correlation.compute_correlations(df).filter(
        "feature1 != feature2"
    ).first().correlation == pytest.approx(3**-0.5)
