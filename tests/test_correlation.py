from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from riskloom.operators import correlation
from tests.support import INF, NAN


def exact_correlation(x: np.ndarray, y: np.ndarray) -> tuple[int, float | None]:
    finite_mask = np.isfinite(x) & np.isfinite(y)
    xs, ys = ([Fraction(value) for value in values[finite_mask]] for values in (x, y))

    def comoment(left: list[Fraction], right: list[Fraction]) -> Fraction:
        return len(left) * sum(a * b for a, b in zip(left, right)) - sum(left) * sum(
            right
        )

    denominator_squared = comoment(xs, xs) * comoment(ys, ys)
    return len(xs), (
        float(comoment(xs, ys)) / math.sqrt(denominator_squared)
        if denominator_squared
        else None
    )


@pytest.fixture(scope="module")
def columns() -> dict[str, np.ndarray]:
    rng, size = np.random.default_rng(2), 400
    base = rng.integers(0, 50, size).astype(float)
    is_first_half = np.arange(size) < size / 2
    return {
        "base": base,
        "shifted": base + 2.0**50,
        "opposite": np.where(
            rng.random(size) < 0.3, NAN, rng.normal(size=size) * 5 - base
        ),
        "early": np.where(is_first_half, rng.normal(size=size), INF),
        "late": np.where(is_first_half, NAN, rng.normal(size=size)),
        "flat_when_late": np.where(is_first_half, rng.normal(size=size) * 1e6, 0.1),
        "far_when_late": np.where(is_first_half, 0, 1e12 + base),
        "constant": np.full(size, 19.99),
        "single": np.where(np.arange(size) == 7, 1.0, NAN),
        "empty": np.full(size, NAN),
    }


@pytest.mark.parametrize(("partitions", "batch_rows"), [(1, 10_000), (1, 37), (6, 20)])
def test_pairwise_correlations_match_exact_arithmetic(
    table, setting, columns, partitions, batch_rows
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    df = table(zip(*columns.values()), ", ".join(f"{name} double" for name in columns))
    pairs = correlation.compute_correlations(
        df.coalesce(1) if partitions == 1 else df.repartition(partitions)
    ).collect()
    assert len(pairs) == len(columns) * (len(columns) + 1) / 2
    for pair in pairs:
        expected = exact_correlation(columns[pair.feature1], columns[pair.feature2])
        assert (pair.pair_count, pair.correlation) == pytest.approx(
            expected, abs=1e-10
        ), pair


def test_strong_pairs_preserve_correlation_sign(table, columns):
    df = table(
        zip(columns["base"], columns["opposite"], columns["early"]),
        "a double, `b.1` double, c double",
    )
    (pair,) = correlation.strong_pairs(correlation.compute_correlations(df)).collect()
    assert (pair.feature1, pair.feature2) == ("a", "b.1") and pair.correlation < -0.9


def test_handles_input_without_rows_or_numeric_columns(table):
    assert {
        pair[-2:]
        for pair in correlation.compute_correlations(
            table([], "a int, b double")
        ).collect()
    } == {(0, None)}
    assert correlation.compute_correlations(table([("x",)], "a string")).count() == 0
