"""Mergeable, numerically stable aggregates for count, mean and variance.

A set of values is summarized as a struct of ``n``, ``mean``, ``m2`` (the sum of squared deviations from the mean),
``low`` and ``high``; null represents the empty set. Merging follows Chan, Golub and LeVeque, "Updating Formulae and a
Pairwise Algorithm for Computing Sample Variances" (1979). Constant input gives an exact mean and exactly zero variance.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def aggregate_moments(value_col: str) -> Column:
    """Aggregate a column with no missing values into a moments struct."""
    count = F.count(value_col)
    return _moments_struct(
        count,
        F.avg(value_col),
        F.var_pop(value_col) * count,
        F.min(value_col),
        F.max(value_col),
    )


def merged(left: Column, right: Column) -> Column:
    """Merge two moments structs."""
    count = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    right_weight = right["n"] / count
    combined = _moments_struct(
        count,
        left["mean"] + delta * right_weight,
        left["m2"] + right["m2"] + delta * delta * left["n"] * right_weight,
        F.least(left["low"], right["low"]),
        F.greatest(left["high"], right["high"]),
    )
    return F.when(left.isNull(), right).when(right.isNull(), left).otherwise(combined)


def cumulative_moments(
    moments: Column, reference_mean: Column, window: WindowSpec
) -> Column:
    """Merge partial moments over an ordered window, up to and including the current row.

    ``reference_mean`` is the first row's mean. Sums are centered on it to avoid catastrophic cancellation.
    """
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    delta = moments["mean"] - reference_mean
    count = F.sum(moments["n"]).over(frame)
    shift = F.sum(moments["n"] * delta).over(frame) / count
    sum_squares = F.sum(moments["m2"] + moments["n"] * delta * delta).over(frame)
    m2 = F.greatest(sum_squares - count * shift * shift, F.lit(0.0))
    return _moments_struct(
        count,
        reference_mean + shift,
        m2,
        F.min(moments["low"]).over(frame),
        F.max(moments["high"]).over(frame),
    )


def sample_std(moments: Column) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    return F.sqrt(F.try_divide(moments["m2"], moments["n"] - 1))


def _moments_struct(
    count: Column, mean: Column, m2: Column, low: Column, high: Column
) -> Column:
    is_constant = low == high
    return F.struct(
        count.alias("n"),
        F.when(is_constant, low).otherwise(mean).alias("mean"),
        F.when(is_constant, 0.0).otherwise(m2).alias("m2"),
        low.alias("low"),
        high.alias("high"),
    )
