"""Pearson correlation of all column pairs, using pairwise-complete observations.

Hundreds of columns produce tens of thousands of pairs, too many for one aggregate each, and MLlib does not support
pairwise deletion of missing values. Instead, each partition aggregates its rows with a few matrix products and emits
one row of partial moments per pair, which Spark then merges. The table is scanned once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.columns import numeric_columns
from riskloom.config import DEFAULT_CONFIG
from riskloom.functions.sql_text import array, literal, quote_identifier
from riskloom.functions.values import round_for_comparison
from riskloom.operators.cells import big_integer_columns

PARTIAL_SCHEMA = (
    "position1 bigint, position2 bigint, n double, anchor1 double, offset1 double, squares1 double, "
    "anchor2 double, offset2 double, squares2 double, products double"
)

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation,
# so that pair is recomputed from its own rows.
CANCELLATION_LIMIT = 1e-5

# Any 64-bit integer is exact as a double once these bits are cleared, so they are passed separately.
LOW_BITS_MASK = 2**11 - 1


class PairMoments(NamedTuple):
    """Square matrices whose entry (i, j) describes column i over the rows where both i and j are non-missing.

    The mean is ``anchor + offset``, where the anchor is one of the column's values. Storing them separately avoids
    precision loss when the mean is large, and gives a constant column a variance of exactly 0.
    """

    n: np.ndarray
    anchor: np.ndarray
    offset: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def compute_correlations(
    table: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the correlation of each pair of ``columns`` (all numeric columns by default), including self-pairs.

    Returns the column indices ``position1 <= position2``, ``feature1``, ``feature2``, ``pair_count`` and ``correlation``,
    which is null if either column is constant over the pair's rows. NaN and infinities count as missing.
    """
    columns = numeric_columns(table) if columns is None else list(columns)
    bigint_columns = big_integer_columns(table, columns)
    value_exprs = (
        (
            f"{quote_identifier(name)} & ~{LOW_BITS_MASK}L"
            if name in bigint_columns
            else quote_identifier(name)
        )
        for name in columns
    )
    low_bits_exprs = (
        f"{quote_identifier(name)} & {LOW_BITS_MASK}" for name in bigint_columns
    )
    vectors = table.selectExpr(
        f"{array(value_exprs, 'double')} AS coarse",
        f"{array(low_bits_exprs, 'double')} AS fine",
    )
    bigint_indices = list(map(columns.index, bigint_columns))
    partials = vectors.mapInArrow(
        lambda batches: _compute_partition_moments(batches, bigint_indices),
        PARTIAL_SCHEMA,
    )
    moments = _merge_partition_moments(partials)
    names_sql = array(map(literal, columns), "string")
    pairs = table.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "id AS position1", f"explode(sequence(id, {len(columns) - 1})) AS position2"
    )
    return pairs.join(moments, ["position1", "position2"], "left").selectExpr(
        "position1",
        "position2",
        f"{names_sql}[int(position1)] AS feature1",
        f"{names_sql}[int(position2)] AS feature2",
        "zeroifnull(pair_count) AS pair_count",
        """CASE WHEN squares1 > 0 AND squares2 > 0 THEN
             if(position1 = position2, 1, greatest(-1, least(1, products / (sqrt(squares1) * sqrt(squares2)))))
           END AS correlation""",
    )


def to_symmetric_matrix(pairs: DataFrame) -> DataFrame:
    """Expand the output of ``compute_correlations`` to the full symmetric matrix, with each pair in both orders."""
    mirrored = pairs.withColumn(
        "swap",
        F.expr("explode(if(position1 = position2, array(false), array(false, true)))"),
    )
    return mirrored.selectExpr(
        "if(swap, position2, position1) AS position1",
        "if(swap, position1, position2) AS position2",
        "if(swap, feature2, feature1) AS feature1",
        "if(swap, feature1, feature2) AS feature2",
        "pair_count",
        "correlation",
    )


def strong_pairs(
    pairs: DataFrame, threshold: float = DEFAULT_CONFIG.correlation_threshold
) -> DataFrame:
    """Return the pairs of distinct columns whose absolute correlation exceeds ``threshold``."""
    return pairs.filter(
        (F.col("position1") != F.col("position2"))
        & (F.abs(round_for_comparison("correlation")) > threshold)
    )


def select_top_by_variance(pairs: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the lower triangle of the matrix for the ``top_n`` columns whose correlations have the highest variance.

    ``pairs`` is read several times, so it should be materialized.
    """
    matrix = to_symmetric_matrix(pairs)
    variances = matrix.groupBy(F.col("position1").alias("position")).agg(
        F.var_samp("correlation").alias("variance")
    )
    rank = F.row_number().over(
        Window.orderBy(round_for_comparison("variance").desc_nulls_last(), "position")
    )
    top_features = variances.withColumn("rank", rank).filter(F.col("rank") <= top_n)
    for side in (1, 2):
        matrix = matrix.join(
            top_features.toDF(*(f"{name}{side}" for name in top_features.columns)),
            f"position{side}",
        )
    return matrix.filter("rank1 > rank2").select(
        "feature1",
        "feature2",
        "rank1",
        "rank2",
        "variance1",
        "variance2",
        "correlation",
    )


def _merge_partition_moments(partials: DataFrame) -> DataFrame:
    """Merge each pair's partial moments, expressing partition means as deltas from the largest partition's mean."""
    window_sql = "OVER (PARTITION BY position1, position2 ORDER BY n DESC)"
    with_deltas = partials.selectExpr(
        "*",
        f"(anchor1 - first(anchor1) {window_sql}) + (offset1 - first(offset1) {window_sql}) AS distance1",
        f"(anchor2 - first(anchor2) {window_sql}) + (offset2 - first(offset2) {window_sql}) AS distance2",
    )

    def merge_moment(moment: str, x: str, y: str) -> Column:
        return F.expr(
            f"sum({moment} + n * {x} * {y}) - sum(n * {x}) * sum(n * {y}) / sum(n) AS {moment}"
        )

    return with_deltas.groupBy("position1", "position2").agg(
        F.expr("bigint(sum(n)) AS pair_count"),
        merge_moment("squares1", "distance1", "distance1"),
        merge_moment("squares2", "distance2", "distance2"),
        merge_moment("products", "distance1", "distance2"),
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], bigint_indices: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    batch_moments = (
        _compute_batch_moments(batch, bigint_indices)
        for batch in batches
        if batch.num_rows
    )
    first = next(batch_moments, None)
    if first is None:
        return
    merged = reduce(_merge, batch_moments, first)
    i, j = np.nonzero(np.triu(merged.n))
    column_moments = [
        matrix[index]
        for index in ((i, j), (j, i))
        for matrix in (merged.anchor, merged.offset, merged.squares)
    ]
    names = [field.split()[0] for field in PARTIAL_SCHEMA.split(",")]
    yield pa.record_batch(
        [i, j, merged.n[i, j], *column_moments, merged.products[i, j]], names=names
    )


def _compute_batch_moments(
    batch: pa.RecordBatch, bigint_indices: Sequence[int]
) -> PairMoments:
    """Compute one batch's moments, shifting bigints close to 0 before restoring their low bits to preserve precision."""
    values, low_bits = (
        column.flatten()
        .to_numpy(zero_copy_only=False, writable=True)
        .reshape(len(batch), -1)
        for column in batch
    )
    shifts = np.zeros((values.shape[1], 1))
    shifts[bigint_indices, 0] = np.nan_to_num(
        np.fmin.reduce(values[:, bigint_indices], axis=0)
    )
    values[:, bigint_indices] = (
        values[:, bigint_indices] - shifts[bigint_indices, 0] + low_bits
    )
    moments = _compute_block_moments(values)
    anchor = moments.anchor + shifts
    return moments._replace(
        anchor=anchor, offset=moments.offset + (moments.anchor - (anchor - shifts))
    )


def _compute_block_moments(values: np.ndarray) -> PairMoments:
    """Compute the pairwise moments of a block of rows in which NaN marks missing values."""
    is_valid = np.isfinite(values)
    num_columns = values.shape[1]
    anchors = np.where(
        is_valid.any(axis=0),
        values[is_valid.argmax(axis=0), np.arange(num_columns)],
        0.0,
    )
    centred = np.subtract(values, anchors, out=np.zeros_like(values), where=is_valid)
    masks, mask_indices = _deduplicate_masks(is_valid)
    n = (masks.T @ masks)[np.ix_(mask_indices, mask_indices)]
    sums = (centred.T @ masks)[:, mask_indices]
    raw_products = centred.T @ centred
    raw_squares = (np.square(centred, out=centred).T @ masks)[:, mask_indices]
    offset = sums / np.maximum(n, 1)
    anchor = np.repeat(anchors[:, None], num_columns, axis=1)
    squares = raw_squares - sums * offset
    products = raw_products - sums * offset.T

    has_cancellation = squares < CANCELLATION_LIMIT * raw_squares
    for i, j in zip(*np.nonzero(np.triu(has_cancellation | has_cancellation.T))):
        pair = values[:, [i, j]][is_valid[:, i] & is_valid[:, j]]
        shifted = pair - pair[0]
        mean = shifted.mean(axis=0)
        scatter = (shifted - mean).T @ (shifted - mean)
        index = ([i, j], [j, i])
        anchor[index], offset[index], squares[index], products[index] = (
            pair[0],
            mean,
            scatter.diagonal(),
            scatter[0, 1],
        )
    return PairMoments(n, anchor, offset, squares, products)


def _deduplicate_masks(is_valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct validity masks as floats, and each column's mask index. Columns are often missing together."""
    packed = np.ascontiguousarray(np.packbits(is_valid, axis=0).T)
    patterns = packed.view(f"V{packed.shape[1]}").ravel()
    _, unique_indices, mask_indices = np.unique(
        patterns, return_index=True, return_inverse=True
    )
    return is_valid[:, unique_indices].astype(float), mask_indices


def _merge(first: PairMoments, second: PairMoments) -> PairMoments:
    n = first.n + second.n
    anchor = np.where(first.n > 0, first.anchor, second.anchor)
    delta = (second.anchor - anchor) + (second.offset - first.offset)
    second_fraction = second.n / np.maximum(n, 1)
    weight = first.n * second_fraction
    return PairMoments(
        n,
        anchor,
        first.offset + delta * second_fraction,
        first.squares + second.squares + weight * delta * delta,
        first.products + second.products + weight * delta * delta.T,
    )
