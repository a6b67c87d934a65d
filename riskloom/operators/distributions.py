"""Ranks and exact percentiles of groups that may be too large for one task.

A window function, like Spark's ``percentile``, processes an entire group in a single task. Here rows are first
aggregated into value counts. A group that is still too large is range-partitioned evenly; each partition is summed
independently, and only one subtotal per group and partition is exchanged between them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql_text import literal
from riskloom.operators.hot_groups import split_hot_groups
from riskloom.sources.scratch import materialize_intermediate

# Number of histogram buckets in each pass of ``find_values_at_ranks``.
BUCKETS_PER_PASS = 2_048


def add_running_totals(
    rows: DataFrame,
    group_key: str | None,
    order_by: Sequence[str],
    weights: Sequence[str],
) -> DataFrame:
    """Add ``<weight>_before``, the sum over the group's preceding rows, and ``<weight>_total``, the group total.

    If ``group_key`` is None, all rows form one group; otherwise that column must not contain nulls. Ties in
    ``order_by`` are broken arbitrarily.
    """
    materialized = materialize_intermediate(rows)
    if group_key is None:
        return _add_range_partitioned_totals(materialized, [], order_by, weights)
    regular_rows, hot_rows = split_hot_groups(materialized, group_key)
    totals = regular_rows.selectExpr(
        "*", *_window_totals_sql([group_key], order_by, weights)
    )
    return (
        totals
        if hot_rows is None
        else totals.unionByName(
            _add_range_partitioned_totals(hot_rows, [group_key], order_by, weights)
        )
    )


def count_values(rows: DataFrame, group_key: str, value_column: str) -> DataFrame:
    """Return the row count ``n`` for each group and distinct ``value``."""
    return rows.groupBy(group_key, F.col(value_column).alias("value")).agg(
        F.count("*").alias("n")
    )


def rank_values(counts: DataFrame, group_key: str) -> DataFrame:
    """Rank non-null value counts within each group: ``n_before`` of ``n_total`` rows have a smaller value."""
    return add_running_totals(
        counts.selectExpr(group_key, "value", "n", "n * value AS mass"),
        group_key,
        ["value"],
        ["n", "mass"],
    )


def percentile(quantile: float) -> Column:
    """Return an aggregate over ``rank_values`` for the linearly interpolated value at ``quantile * (rows - 1)``."""
    position = f"(n_total - 1) * {literal(quantile)}"
    low, high = (
        f"max(if(n_before <= {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{low} + ({high} - {low}) * max({position} % 1)")


def summarize(
    ranked: DataFrame, group_key: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``count``, ``mean``, sample ``std``, ``min``, ``max`` and ``percentiles`` per group of ``rank_values``.

    For a constant group, the mean is exactly that value and the standard deviation is exactly 0.
    """
    group_stats = (
        ranked.selectExpr("*", "value - mass_total / n_total AS offset")
        .groupBy(group_key)
        .agg(
            F.expr("sum(n) AS count"),
            F.expr("min(value) AS min"),
            F.expr("max(value) AS max"),
            F.expr("max(mass_total) AS mass"),
            F.expr("sum(n * offset) AS offsets"),
            F.expr("sum(n * offset * offset) AS squares"),
            *(
                percentile(quantile).alias(name)
                for name, quantile in percentiles.items()
            ),
        )
    )
    return group_stats.selectExpr(
        group_key,
        "count",
        "if(min = max, min, (mass + offsets) / count) AS mean",
        "sqrt(try_divide(if(min = max, 0, greatest(squares - offsets * offsets / count, 0)), count - 1)) AS std",
        "min",
        "max",
        *percentiles,
    )


def find_values_at_ranks(
    counts: DataFrame, ranks: Sequence[int], low: float, high: float
) -> list[float]:
    """Return the values at ascending, zero-based ``ranks`` among materialized ``counts`` between ``low`` and ``high``.

    Avoids sorting the data: each pass builds a histogram and recurses only into buckets that contain a requested rank.
    """
    # If integer bounds are equal as doubles, width_bucket returns null, so each value becomes its own bucket.
    bucket = F.coalesce(
        F.width_bucket("value", F.lit(low), F.lit(high), BUCKETS_PER_PASS), "value"
    )
    buckets = counts.filter(F.col("value").between(low, high)).groupBy(
        bucket.alias("bucket")
    )
    values, start_rank = [], 0
    for _, min_value, max_value, row_count in sorted(
        buckets.agg(F.min("value"), F.max("value"), F.sum("n")).collect()
    ):
        bucket_ranks = [
            rank - start_rank
            for rank in ranks
            if start_rank <= rank < start_rank + row_count
        ]
        if min_value == max_value or set(bucket_ranks) <= {0, row_count - 1}:
            values += [max_value if rank else min_value for rank in bucket_ranks]
        else:
            values += find_values_at_ranks(counts, bucket_ranks, min_value, max_value)
        start_rank += row_count
    return values


def _preceding_sum_sql(
    weight: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> str:
    return f"coalesce(sum({weight}) {_over_clause(partition_by, order_by, until='1 PRECEDING')}, 0)"


def _window_totals_sql(
    partition_by: Sequence[str], order_by: Sequence[str], weights: Sequence[str]
) -> list[str]:
    unbounded_window = _over_clause(partition_by, order_by, until="UNBOUNDED FOLLOWING")
    return [
        *(
            f"{_preceding_sum_sql(weight, partition_by, order_by)} AS {weight}_before"
            for weight in weights
        ),
        *(f"sum({weight}) {unbounded_window} AS {weight}_total" for weight in weights),
    ]


def _over_clause(
    partition_by: Sequence[str], order_by: Sequence[str], until: str
) -> str:
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"OVER ({partition_clause} ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND {until})"


def _add_range_partitioned_totals(
    rows: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    weights: Sequence[str],
) -> DataFrame:
    partitioned = materialize_intermediate(
        rows.repartitionByRange(*group_keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*group_keys, "_range"]
    subtotals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    range_offsets = subtotals.selectExpr(
        *range_keys, *_window_totals_sql(group_keys, ["_range"], weights)
    )
    running_totals = {
        f"{name}_before": F.expr(
            f"{name}_before + {_preceding_sum_sql(name, range_keys, order_by)}"
        )
        for name in weights
    }
    return (
        partitioned.join(range_offsets.hint("merge"), range_keys)
        .withColumns(running_totals)
        .drop("_range")
    )
