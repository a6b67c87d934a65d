"""Equal-width histograms. Each bin includes its lower edge; the last bin also includes its upper edge."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.columns import LABEL, numeric_columns
from riskloom.operators import cells
from riskloom.operators.lookups import Lookup, join_lookups
from riskloom.operators.numeric_summary import NumericSummary, ValueRange
from riskloom.sources.tables import create_small_table, union_with_label

HISTOGRAM_BINS = 10
DENSITY_BINS = 50

# Padding added to each side of a zero-width range so that it can be split into bins.
MARGIN = 0.5


def histograms(
    table: DataFrame, bins: int = HISTOGRAM_BINS, summary: NumericSummary | None = None
) -> DataFrame:
    """Compute a histogram, including empty bins, for every numeric column with non-missing values.

    Pass a precomputed ``summary`` to skip the scan that finds the column ranges.
    """
    ranges = {
        name: (
            ValueRange(low - MARGIN, high + MARGIN)
            if low == high
            else ValueRange(low, high)
        )
        for name, (low, high) in (summary or NumericSummary.of(table)).ranges().items()
    }
    counts = cells.aggregate_cells(
        table,
        list(ranges),
        [F.count("*").alias("value_count")],
        by=[_bin_index(bins).alias("bin_no")],
        per_column=_get_bounds(ranges),
    )
    range_rows = [(name, *bounds) for name, bounds in ranges.items()]
    ranges_df = create_small_table(
        table.sparkSession, range_rows, "column_name string, low double, high double"
    )
    edges = _add_bin_edges(ranges_df, bins).drop("low", "high")
    return edges.join(counts, ["column_name", "bin_no"], "left").fillna(
        0, "value_count"
    )


def compute_density_by_class(
    df: DataFrame, value: Column, bins: int = DENSITY_BINS
) -> DataFrame:
    """Compute a histogram of non-null values for each class over its own range, normalized to unit area."""
    values = df.select(LABEL, value.alias("value")).dropna()
    margin = f"if(min(value) = max(value), {MARGIN}, 0)"
    class_stats = values.groupBy(LABEL).agg(
        F.expr(f"min(value) - {margin} AS low"),
        F.expr(f"max(value) + {margin} AS high"),
        F.expr("count(*) AS n"),
    )
    ranges = Lookup.of(class_stats, LABEL)
    counts = (
        join_lookups(values, ranges)
        .groupBy(LABEL, _bin_index(bins).alias("bin_no"))
        .count()
    )
    return (
        _add_bin_edges(ranges.table, bins)
        .join(counts, [LABEL, "bin_no"], "left")
        .selectExpr(
            LABEL,
            "bin_no",
            "bin_low",
            "bin_high",
            "zeroifnull(count) AS row_count",
            f"zeroifnull(count) / n / ((high - low) / {bins}) AS density",
        )
    )


def compute_distribution_shift(
    train: DataFrame, test: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Measure the distribution shift between train and test for each shared numeric column.

    Values are binned over the training range, with extra buckets for underflow, overflow and missing values.
    ``shift`` is the total variation distance over these buckets: 0 for identical distributions, 1 for disjoint ones.
    """
    test_columns = set(numeric_columns(test))
    shared_columns = [name for name in numeric_columns(train) if name in test_columns]
    bounds = _get_bounds(NumericSummary.of(train).ranges())
    value = F.col("value")
    missing = -2
    underflow = -1
    overflow = bins
    bucket = (
        F.when(value.isNull(), missing)
        .when(value < F.col("low"), underflow)
        .when(value <= F.col("high"), _bin_index(bins))
        .otherwise(overflow)
    )

    def count_by_bucket(table: DataFrame) -> DataFrame:
        row_count = F.count("*").alias("n")
        return cells.aggregate_cells(
            table,
            shared_columns,
            [row_count],
            [bucket.alias("cell")],
            per_column=bounds,
            keep_missing=True,
        )

    counts = union_with_label(
        "split", {"train": count_by_bucket(train), "test": count_by_bucket(test)}
    )
    shares = counts.withColumn(
        "share",
        F.col("n") / F.sum("n").over(Window.partitionBy("column_name", "split")),
    )
    pivoted = shares.groupBy("column_name", "cell").agg(
        F.expr("sum(if(split = 'train', share, 0)) AS train"),
        F.expr("sum(if(split = 'test', share, 0)) AS test"),
    )
    return pivoted.groupBy("column_name").agg(
        F.expr(f"sum(if(cell = {missing}, train, 0)) AS missing_rate_train"),
        F.expr(f"sum(if(cell = {missing}, test, 0)) AS missing_rate_test"),
        F.expr(
            f"sum(if(cell IN ({underflow}, {overflow}), test, 0)) AS out_of_range_rate"
        ),
        F.expr("least(sum(abs(train - test)) / 2, 1) AS shift"),
    )


def _bin_index(bins: int) -> Column:
    """Return the zero-based bin index of ``value`` within the range from ``low`` to ``high``."""
    return F.expr(
        f"if(value < high, int(least({bins} * (value - low) / (high - low), {bins - 1})), {bins - 1})"
    )


def _add_bin_edges(ranges: DataFrame, bins: int) -> DataFrame:
    """Explode each range into one row per bin, with its lower and upper edges."""
    return ranges.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin_no"
    ).selectExpr(
        "*",
        f"low + bin_no * (high - low) / {bins} AS bin_low",
        f"low + (bin_no + 1) * (high - low) / {bins} AS bin_high",
    )


def _get_bounds(ranges: Mapping[str, ValueRange]) -> dict[str, dict[str, float]]:
    return {
        "low": {name: bounds.low for name, bounds in ranges.items()},
        "high": {name: bounds.high for name, bounds in ranges.items()},
    }
