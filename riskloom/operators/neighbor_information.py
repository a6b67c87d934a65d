"""Estimate mutual information between features and the label using k-nearest neighbors, without binning.

The estimator is from Ross, "Mutual Information between Discrete and Continuous Data Sets" (PLoS ONE 2014). A row's
neighborhood radius is the distance to its k-th nearest neighbor of the same class, and ``m`` counts the rows of any
class strictly within that radius, including the row itself. With psi the digamma function, the estimate is

    psi(row count) + psi(k) - mean(psi(class size)) - mean(psi(m)).

Ties are broken by infinitesimal noise, which orders equal values randomly. That order is never materialized:

* If more than k rows of a class share a value, their k-th neighbor has that value too, and the mean of psi(m) over all
  orderings is exactly psi(k) + psi(rows with the value) - psi(same-class rows with the value).
* All other rows need a neighbor search. Only the order of the rows exactly on the neighborhood boundary matters, and
  it is sampled using the seed.

For the search, each feature is range-partitioned into blocks of bounded size. Tasks compute value counts locally and
emit them as serialized block fragments, so Spark shuffles them once and never as one row per value. Each block also
receives the nearest points of each class on either side (its halo), and counts its own rows in the neighborhoods of
both local and halo points. Summing those partial counts gives an exact result, regardless of where the block
boundaries fall or how many blocks a neighborhood spans.

A class with k rows or fewer has no k-th neighbor; in that case, every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from riskloom.columns import LABEL
from riskloom.config import DEFAULT_CONFIG
from riskloom.functions.sql_text import literal, quote_identifier
from riskloom.functions.values import digamma
from riskloom.operators import cells
from riskloom.operators.importance import resolve_feature_columns, group_by_feature
from riskloom.sources.scratch import ScratchFolder, materialize, materialize_columnar
from riskloom.sources.tables import union_all

NEIGHBORS = 3
CLASSES = ("frauds", "normals")

# Approximate maximum number of rows per block, excluding rows tied at its highest value.
BLOCK_POINTS = 200_000

# Number of rows sampled per block to choose the block boundaries.
SAMPLED_PER_BLOCK = 32

# Approximate number of cells a task buffers before computing value counts.
CHUNK_CELLS = 4_000_000

# Same-class and other-class row counts: strictly inside a neighborhood (kin, strangers) and on its boundary (allies, rivals).
TALLIES = ("kin", "strangers", "allies", "rivals")

# Maps ``value`` to a block's distinct values in ascending order, and each of ``CLASSES`` to its row count per value.
Block = dict[str, np.ndarray]

_BLOCK = ("block", "feature_name")
_PACKED_TYPES = {"value": np.float64, **dict.fromkeys(CLASSES, np.int32)}
_PIECE_SCHEMA = "block bigint, feature_name string, " + ", ".join(
    f"{name} binary" for name in _PACKED_TYPES
)
_ENDS_SCHEMA = "block bigint, feature_name string, class string, head array<double>, tail array<double>"
_FOUND_SCHEMA = (
    "feature_name string, class string, value double, m bigint, tied bigint, alike bigint, "
    + ", ".join(f"{name} bigint" for name in ("n", *TALLIES))
)


def compute_knn_mutual_information(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    neighbors: int = NEIGHBORS,
    seed: int = DEFAULT_CONFIG.seed,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Return the ``importance_score`` per ``feature_name``. Defaults to all numeric columns except the label."""
    features = resolve_feature_columns(df, columns)
    points = _to_points(df, features)
    fragments = _build_block_fragments(
        points, features, _compute_block_boundaries(points, block_points, seed)
    )
    with ScratchFolder(df.sparkSession):
        neighbor_counts = materialize_columnar(
            _search(fragments.groupBy(*_BLOCK), neighbors)
        )
        return materialize(_estimate_scores(neighbor_counts, features, neighbors, seed))


def _to_points(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select ``is_fraud`` and each feature as a double. Very large integers become offsets from the column's origin."""
    origins = cells.compute_origins(df, features)

    def build_value_expr(name: str) -> str:
        if not origins[name]:
            return f"double({quote_identifier(name)})"
        integer_expr = f"zeroifnull({quote_identifier(name)})"
        return f"double({integer_expr}) - {literal(origins[name])} + {cells.double_residual(integer_expr)}"

    value_exprs = (
        f"{build_value_expr(name)} AS value{position}"
        for position, name in enumerate(features)
    )
    return df.selectExpr(f"({LABEL} = 1) IS TRUE AS is_fraud", *value_exprs)


def _compute_block_boundaries(
    points: DataFrame, block_points: int, seed: int
) -> dict[str, np.ndarray]:
    """Return the inclusive upper bound of every block but the last, per column. Bounds affect load balance, not scores."""
    step = min(SAMPLED_PER_BLOCK, block_points)
    counts = cells.count_numeric_values(
        points.sample(step / block_points, seed), points.columns[1:], missing=0.0
    )
    cumulative_counts = counts.selectExpr(
        "*", "sum(n) OVER (PARTITION BY column_name ORDER BY value) AS so_far"
    )
    boundaries = cumulative_counts.filter(
        f"so_far div {step} > (so_far - n) div {step}"
    ).groupBy("column_name")
    return {
        name: np.sort(values)
        for name, values in boundaries.agg(F.array_agg("value")).collect()
    }


def _build_block_fragments(
    points: DataFrame, features: Sequence[str], cuts: Mapping[str, np.ndarray]
) -> DataFrame:
    """Return one serialized ``Block`` fragment per input chunk, ``feature_name`` and ``block``."""
    feature_by_column = dict(zip(points.columns[1:], features))

    def serialize_columns(columns: Sequence[str]) -> DataFrame:
        serialize = partial(
            _serialize_fragments,
            [
                (feature_by_column[column], cuts.get(column, np.empty(0)))
                for column in columns
            ],
        )
        return points.select("is_fraud", *columns).mapInArrow(serialize, _PIECE_SCHEMA)

    return union_all(
        map(serialize_columns, cells.batch_columns(points, list(feature_by_column)))
    )


def _serialize_fragments(
    features: Sequence[tuple[str, np.ndarray]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        is_fraud = chunk["is_fraud"].to_numpy()
        for (name, boundaries), column in zip(features, chunk.columns[1:]):
            value_counts = _count(column.to_numpy(), is_fraud)
            offsets = np.r_[
                0,
                value_counts["value"].searchsorted(boundaries, "right"),
                len(value_counts["value"]),
            ]
            block_ids = np.flatnonzero(np.diff(offsets))
            fragments = {
                "block": block_ids,
                "feature_name": pa.repeat(name, len(block_ids)),
            }
            for field, dtype in _PACKED_TYPES.items():
                array = value_counts[field].astype(dtype, copy=False)
                fragments[field] = [
                    array[offsets[block_id] : offsets[block_id + 1]].tobytes()
                    for block_id in block_ids
                ]
            yield pa.record_batch(fragments)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, cell_count = [], 0
    for batch in batches:
        buffer.append(batch)
        cell_count += batch.num_rows * batch.num_columns
        if cell_count >= CHUNK_CELLS:
            yield pa.Table.from_batches(buffer)
            buffer, cell_count = [], 0
    if cell_count:
        yield pa.Table.from_batches(buffer)


def _count(values: np.ndarray, is_fraud: np.ndarray) -> Block:
    """Count rows per distinct value and class, treating missing values, infinities and -0.0 as 0."""
    values = np.where(np.isfinite(values) & (values != 0), values, 0.0)
    distinct_values, counts = np.unique(values, return_counts=True)
    fraud_counts = np.bincount(
        distinct_values.searchsorted(values[is_fraud]), minlength=len(distinct_values)
    )
    return {
        "value": distinct_values,
        "frauds": fraud_counts,
        "normals": counts - fraud_counts,
    }


def _estimate_scores(
    found: DataFrame, features: Sequence[str], neighbors: int, seed: int
) -> DataFrame:
    """Compute mutual information scores from the neighbor counts returned by ``_search``."""
    tied_psi = (
        digamma(F.lit(neighbors)) + digamma(F.col("tied")) - digamma(F.col("alike"))
    )

    # The first three terms of the estimate are what mean(psi(m)) would be if all rows had the same value.
    class_count_exprs = (
        F.expr(f"sum(if(class = '{name}', n, 0)) AS {name}") for name in CLASSES
    )
    totals = found.groupBy("feature_name").agg(*class_count_exprs)
    class_counts = totals.selectExpr(
        "feature_name",
        "frauds + normals AS tied",
        "explode(array(frauds, normals)) AS alike",
    )
    class_size = F.col("alike")

    sum_exprs = [F.sum(name).alias(name) for name in ("n", *TALLIES)]
    merged_counts = (
        found.filter("tied IS NULL")
        .groupBy("feature_name", "class", "value", "m")
        .agg(*sum_exprs)
        .filter("n > 0")
    )
    m_from_counts = (
        neighbors + F.col("strangers") + _other_class_rows_before(neighbors, seed)
    )
    terms = union_all(
        [
            class_counts.withColumns(
                {
                    "n": class_size,
                    "class_rows": class_size,
                    "psi": F.when(class_size > neighbors, tied_psi),
                }
            ),
            found.filter("tied IS NOT NULL").withColumn("psi", -tied_psi),
            merged_counts.withColumn("m", F.coalesce("m", m_from_counts)).withColumn(
                "psi", -digamma(F.col("m"))
            ),
        ]
    )
    # Decimal sums are order-independent, so reruns produce identical scores.
    score_expr = "double(sum(n * CAST(psi AS decimal(15, 12)))) / sum(class_rows)"
    return group_by_feature(terms, features).agg(
        F.expr(
            f"if(min(class_rows) > {neighbors}, greatest({score_expr}, 0), 0) AS importance_score"
        )
    )


def _search(blocks: GroupedData, neighbors: int) -> DataFrame:
    """Run the neighbor search on each block. Each result row represents ``n`` input rows.

    A result holds tie counts from ``_count_tied_values``, ``m`` if one block could resolve it, or partial ``TALLIES``.
    """

    def search_block(fragments: pa.Table, halos: pa.Table) -> pa.Table:
        block = _merge_fragments(fragments)
        neighbor_counts = [
            _count_in_neighborhoods(block, halo["class"], halo["points"], neighbors)
            for halo in halos.to_pylist()
        ]
        tie_counts = [_count_tied_values(block, name, neighbors) for name in CLASSES]
        result = pa.concat_tables(
            neighbor_counts + tie_counts, promote_options="default"
        )
        return _append_constant_column(
            result, "feature_name", fragments["feature_name"][0]
        )

    return blocks.cogroup(
        _find_boundary_neighbors(blocks, neighbors).groupBy(*_BLOCK)
    ).applyInArrow(search_block, _FOUND_SCHEMA)


def _count_tied_values(block: Block, class_name: str, neighbors: int) -> pa.Table:
    """Count, as ``n``, the rows of a class whose value occurs more than k times in that class.

    Rows are grouped by their value's frequency overall (``tied``) and within the class (``alike``).
    """
    exceeds_k = block[class_name] > neighbors
    class_counts = block[class_name][exceeds_k]
    frequencies = pa.table(
        {"tied": sum(block[name][exceeds_k] for name in CLASSES), "alike": class_counts}
    )
    groups = frequencies.group_by(["tied", "alike"], use_threads=False).aggregate(
        [("alike", "sum")]
    )
    return _append_constant_column(
        groups.rename_columns({"alike_sum": "n"}), "class", class_name
    )


def _find_boundary_neighbors(blocks: GroupedData, neighbors: int) -> DataFrame:
    """Return the halo per block and class: the 2k nearest ``points`` on each side of the block.

    The neighborhoods of the first k may overlap the block, and the next k are needed to determine their radii.
    """
    halo_size = 2 * neighbors

    def get_edge_points(fragments: pa.Table) -> pa.Table:
        block = _merge_fragments(fragments)
        points_by_class = [
            _get_class_points(block, name, neighbors) for name in CLASSES
        ]
        return pa.table(
            {
                **{
                    name: pa.repeat(fragments[name][0], len(CLASSES)) for name in _BLOCK
                },
                "class": CLASSES,
                "head": [points[:halo_size] for points in points_by_class],
                "tail": [points[-halo_size:] for points in points_by_class],
            }
        )

    window_clause = (
        "IGNORE NULLS OVER (PARTITION BY feature_name, class ORDER BY block)"
    )
    lag_exprs = [
        f"lag(nullif(tail, array()), {offset}) {window_clause}"
        for offset in range(1, halo_size + 1)
    ]
    lead_exprs = [
        f"lead(nullif(head, array()), {offset}) {window_clause}"
        for offset in range(1, halo_size + 1)
    ]
    candidates = blocks.applyInArrow(get_edge_points, _ENDS_SCHEMA).selectExpr(
        *_BLOCK,
        "class",
        f"sort_array(flatten(array_compact(array({', '.join(lag_exprs)}))), false) AS before",
        f"sort_array(flatten(array_compact(array({', '.join(lead_exprs)}))), true) AS after",
    )
    return candidates.selectExpr(
        *_BLOCK,
        "class",
        f"slice(before, 1, {halo_size}) || slice(after, 1, {halo_size}) AS points",
    )


def _merge_fragments(fragments: pa.Table) -> Block:
    arrays = {
        name: np.frombuffer(b"".join(fragments[name].to_pylist()), dtype)
        for name, dtype in _PACKED_TYPES.items()
    }
    order = arrays["value"].argsort(kind="stable")
    values = arrays["value"][order]
    run_starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    counts = {
        name: np.add.reduceat(arrays[name][order], run_starts, dtype=np.int64)
        for name in CLASSES
    }
    return {"value": values[run_starts], **counts}


def _append_constant_column(
    table: pa.Table, name: str, value: str | pa.Scalar
) -> pa.Table:
    return table.append_column(name, pa.repeat(value, table.num_rows))


def _get_class_points(block: Block, class_name: str, neighbors: int) -> np.ndarray:
    """Expand a class's value counts into points, capped at k + 1 per value because more cannot change any radius."""
    return np.repeat(block["value"], np.minimum(block[class_name], neighbors + 1))


def _compute_neighborhood_bounds(
    points: np.ndarray, neighbors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted point's lower and upper neighborhood bounds, from the tightest window of k + 1 points around it."""
    shifted = sliding_window_view(
        np.pad(points, neighbors, constant_values=(-np.inf, np.inf)), len(points)
    )
    window_starts = shifted[: neighbors + 1]
    window_ends = shifted[neighbors:]
    tightest_index = np.maximum(points - window_starts, window_ends - points).argmin(
        axis=0
    ), np.arange(len(points))
    start = window_starts[tightest_index]
    end = window_ends[tightest_index]
    left_dist = points - start
    right_dist = end - points
    return np.where(left_dist >= right_dist, start, points - right_dist), np.where(
        right_dist >= left_dist, end, points + left_dist
    )


def _count_in_neighborhoods(
    block: Block, class_name: str, halo_points: Sequence[float], neighbors: int
) -> pa.Table:
    """Count a block's rows in the neighborhood of each local or halo value of a class that needs a neighbor search."""
    values, (other_class,) = block["value"], set(CLASSES) - {class_name}
    points = np.sort(
        np.concatenate([_get_class_points(block, class_name, neighbors), halo_points])
    )
    query_values, first_indices, frequencies = np.unique(
        points, return_index=True, return_counts=True
    )
    low, high = (
        bound[first_indices]
        for bound in _compute_neighborhood_bounds(points, neighbors)
    )
    bound_indices = np.stack(
        [
            values.searchsorted(bound, side)
            for bound in (low, high)
            for side in ("left", "right")
        ]
    )

    def count_interior_and_boundary(name: str) -> tuple[np.ndarray, np.ndarray]:
        below_low, through_low, below_high, through_high = np.append(
            0, block[name].cumsum()
        )[bound_indices]
        return below_high - through_low, (through_low - below_low) + (
            through_high - below_high
        )

    same_interior, same_boundary = count_interior_and_boundary(class_name)
    other_interior, other_boundary = count_interior_and_boundary(other_class)
    local_counts = np.where(
        (query_values >= values[0]) & (query_values <= values[-1]), frequencies, 0
    )
    partial_counts = pa.table(
        {
            "value": query_values,
            "n": local_counts,
            **dict(
                zip(
                    TALLIES,
                    (same_interior, other_interior, same_boundary, other_boundary),
                )
            ),
        }
    )

    # Nearly all neighborhoods fit in one block and have no other-class boundary ties. Those rows are only counted per m.
    needs_search = frequencies <= neighbors
    is_resolved = (low >= values[0]) & (high <= values[-1]) & (other_boundary == 0)
    m, n = np.unique(
        np.repeat(
            neighbors + other_interior, local_counts * (needs_search & is_resolved)
        ),
        return_counts=True,
    )
    tables = [
        partial_counts.filter(needs_search & ~is_resolved),
        pa.table({"m": m, "n": n}),
    ]
    return _append_constant_column(
        pa.concat_tables(tables, promote_options="default"), "class", class_name
    )


def _other_class_rows_before(neighbors: int, seed: int) -> Column:
    """Return the number of other-class boundary rows that precede the k-th neighbor after random tie-breaking."""

    @F.arrow_udf("bigint")
    def sample_counts(*columns: pa.Array) -> pa.Array:
        return pa.array(
            sample_other_class_rows_before(
                *(column.fill_null(0).to_numpy() for column in columns)
            )
        )

    key = F.xxhash64(F.lit(seed), "feature_name", "class", "value")
    return sample_counts(key, neighbors + 1 - F.col("kin"), "allies", "rivals")


def sample_other_class_rows_before(
    keys: np.ndarray,
    ranks: np.ndarray,
    same_class_ties: np.ndarray,
    other_class_ties: np.ndarray,
) -> np.ndarray:
    """Sample how many tied other-class rows precede the same-class row of a given rank, deterministically per key.

    That row's position in (0, 1) follows a beta distribution, and the number of other-class rows before it a binomial.
    """
    rng = np.random.Generator(np.random.PCG64(0))
    preceding_counts = np.zeros(len(keys), np.int64)
    initial_state = rng.bit_generator.state
    for i in np.flatnonzero(other_class_ties):
        rng.bit_generator.state = initial_state
        rng.bit_generator.advance(int(keys[i]) % 2**64)
        preceding_counts[i] = rng.binomial(
            other_class_ties[i], rng.beta(ranks[i], same_class_ties[i] + 1 - ranks[i])
        )
    return preceding_counts
