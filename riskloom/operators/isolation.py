"""Isolation forest, based on Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008).

Spark samples each tree's rows from the full table, builds the trees in parallel and scores rows in Arrow batches.
The model has a fixed size, under a megabyte, regardless of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import AMOUNT, require_columns
from riskloom.config import DEFAULT_CONFIG
from riskloom.functions.temporal import DAY, HOUR
from riskloom.functions.values import finite_or_zero, flag
from riskloom.operators.distributions import find_values_at_ranks
from riskloom.sources import files
from riskloom.sources.scratch import materialize

INPUT_COLUMNS = (AMOUNT, HOUR, DAY)
NUM_TREES = 100
ROWS_PER_TREE = 256

# Expected number of candidate rows sampled per tree. The probability of getting too few is below 1e-30.
CANDIDATES_PER_TREE = 2 * ROWS_PER_TREE

# Trees are stored in level order: node i has children 2i + 1 and 2i + 2, and all leaves are on the last level.
# ``features`` and ``cuts`` hold the split feature and split value of each internal node.
TREE_SCHEMA = "tree bigint, features array<bigint>, cuts array<double>, path_lengths array<double>"


@dataclass(frozen=True)
class IsolationForest:
    """A fitted isolation forest and its anomaly score threshold. Each array has one row per tree."""

    inputs: Sequence[str]
    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    rows_per_tree: int
    threshold: float | None = None

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        inputs: Sequence[str] = INPUT_COLUMNS,
        contamination: float = DEFAULT_CONFIG.contamination,
        seed: int = DEFAULT_CONFIG.seed,
        num_trees: int = NUM_TREES,
    ) -> IsolationForest:
        """Run ``grow`` and ``calibrate``, for callers that do not need the training scores."""
        return cls.grow(train, inputs, seed, num_trees).calibrate(
            train.select(*inputs), contamination
        )[0]

    @classmethod
    def grow(
        cls,
        train: DataFrame,
        inputs: Sequence[str] = INPUT_COLUMNS,
        seed: int = DEFAULT_CONFIG.seed,
        num_trees: int = NUM_TREES,
    ) -> IsolationForest:
        """Build a forest that can score rows but has no threshold yet.

        Missing inputs are treated as 0. The result is deterministic for a given dataset and seed, regardless of row
        order or partitioning.
        """
        require_columns(train, *inputs)
        row_count = train.count()
        if not row_count:
            return cls(
                inputs,
                np.zeros((1, 0), int),
                np.zeros((1, 0)),
                np.zeros((1, 1)),
                rows_per_tree=0,
            )
        point_counts = train.groupBy(
            *(finite_or_zero(name).alias(name) for name in inputs)
        ).agg(F.count("*").alias("n"))
        rows_per_tree = min(ROWS_PER_TREE, row_count)

        def fit_tree(candidates: pa.Table) -> pa.Table:
            tree_id = candidates["tree"][0].as_py()
            sample = candidates.sort_by("ticket").slice(0, rows_per_tree)
            values = np.column_stack([sample[name].to_numpy() for name in inputs])
            return pa.Table.from_pylist(
                [
                    {
                        "tree": tree_id,
                        **_build_tree(
                            values, np.random.default_rng([seed, tree_id, 1])
                        ),
                    }
                ]
            )

        num_partitions = min(
            num_trees, train.sparkSession.sparkContext.defaultParallelism
        )
        candidates = _sample_candidates(
            point_counts, inputs, row_count, num_trees, seed
        ).repartition(num_partitions, "tree")
        fitted_trees = sorted(
            candidates.groupBy("tree").applyInArrow(fit_tree, TREE_SCHEMA).collect()
        )
        _, features, cuts, path_lengths = map(np.array, zip(*fitted_trees))
        return cls(inputs, features, cuts, path_lengths, rows_per_tree)

    def calibrate(
        self, train: DataFrame, contamination: float = DEFAULT_CONFIG.contamination
    ) -> tuple[IsolationForest, DataFrame]:
        """Return a forest that flags the top ``contamination`` fraction of rows, and the transformed training set.

        Scores are computed once and materialized. The threshold is their exact, linearly interpolated percentile.
        """
        scored = materialize(train.withColumn("anomaly_score", self.score()))
        forest = self.with_threshold(scored, contamination)
        return forest, forest.flagged(scored)

    def with_threshold(
        self, scored: DataFrame, contamination: float = DEFAULT_CONFIG.contamination
    ) -> IsolationForest:
        """Return a forest calibrated on materialized training data that already has ``anomaly_score``."""
        row_count = scored.count()
        if not row_count:
            return self
        rank = (1 - contamination) * (row_count - 1)
        scores = scored.selectExpr("anomaly_score AS value", "1 AS n")
        low, high = find_values_at_ranks(
            scores, [math.floor(rank), math.ceil(rank)], 0.0, 1.0
        )
        return replace(self, threshold=low + (high - low) * (rank % 1))

    def score(self) -> Column:
        """Return the anomaly score in (0, 1]. Rows isolated in fewer splits score higher."""
        features = self.features
        cuts = self.cuts
        path_lengths = self.path_lengths
        expected_length = _expected_path_length(self.rows_per_tree)

        @F.arrow_udf("double")
        def isolation_score(*columns: pa.Array) -> pa.Array:
            values = np.column_stack([column.to_numpy() for column in columns])
            lengths = _mean_path_lengths(values, features, cuts, path_lengths)
            return pa.array(
                np.exp2(-lengths / expected_length)
                if expected_length
                else np.full(len(values), 0.5)
            )

        return isolation_score(*map(finite_or_zero, self.inputs))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and the ``isolation_anomaly`` flag."""
        return self.flagged(df.withColumn("anomaly_score", self.score()))

    def save(self, spark: SparkSession, path: str) -> None:
        state = {
            name: value.tolist() if isinstance(value, np.ndarray) else value
            for name, value in vars(self).items()
        }
        files.write_json(spark, path, state, indent=None)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IsolationForest:
        state = files.read_json(spark, path)
        return cls(
            **state
            | {
                name: np.array(state[name])
                for name in ("features", "cuts", "path_lengths")
            }
        )

    def flagged(self, scored: DataFrame) -> DataFrame:
        """Add the ``isolation_anomaly`` flag to a DataFrame that already has ``anomaly_score``."""
        return scored.withColumn(
            "isolation_anomaly", flag(F.col("anomaly_score") > F.lit(self.threshold))
        )


def _sample_candidates(
    point_counts: DataFrame,
    inputs: Sequence[str],
    row_count: int,
    num_trees: int,
    seed: int,
) -> DataFrame:
    """Sample about ``CANDIDATES_PER_TREE`` rows per ``tree``, with a random sort key in ``ticket``.

    Each distinct point is sampled in proportion to its count ``n`` and assigned to trees round-robin from a random
    offset, so no tree gets more than ``n`` copies. All randomness comes from hashing the point, which makes the
    sample independent of partitioning.
    """

    def hash_point(*salts: Column) -> Column:
        return F.xxhash64(F.lit(seed), *inputs, *salts)

    samples_per_row = num_trees * min(CANDIDATES_PER_TREE / row_count, 1.0)
    rounding_offset = F.shiftrightunsigned(hash_point(F.lit("rounding")), 12) / 2.0**52
    sampled = point_counts.withColumn(
        "offers", F.floor(F.col("n") * samples_per_row + rounding_offset)
    ).filter("offers > 0")
    return sampled.selectExpr(*inputs, "explode(sequence(1, offers)) AS offer").select(
        (
            (F.pmod(hash_point(F.lit("start")), F.lit(num_trees)) + F.col("offer"))
            % num_trees
        ).alias("tree"),
        hash_point(F.col("offer")).alias("ticket"),
        *inputs,
    )


def _build_tree(values: np.ndarray, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Build a tree by splitting at random until points are isolated or the maximum depth is reached.

    When a branch ends early, all paths continue left down to the last level.
    """
    max_depth = math.ceil(math.log2(len(values)))
    num_internal = 2**max_depth - 1
    features = np.zeros(num_internal, np.int64)
    cuts = np.full(num_internal, np.finfo(float).max)
    path_lengths = np.zeros(num_internal + 1)
    stack = [(0, 0, values)]
    while stack:
        node, depth, points = stack.pop()
        low, high = points.min(axis=0), points.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable_features):
            leftmost_leaf = ((node + 1) << (max_depth - depth)) - 1
            path_lengths[leftmost_leaf - num_internal] = depth + _expected_path_length(
                len(points)
            )
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        fraction = rng.random()
        split_value = low[feature] * (1 - fraction) + high[feature] * fraction
        features[node], cuts[node] = feature, (
            split_value if low[feature] <= split_value < high[feature] else low[feature]
        )
        right_mask = points[:, feature] > cuts[node]
        stack += [
            (2 * node + 1, depth + 1, points[~right_mask]),
            (2 * node + 2, depth + 1, points[right_mask]),
        ]
    return {"features": features, "cuts": cuts, "path_lengths": path_lengths}


def _mean_path_lengths(
    values: np.ndarray, features: np.ndarray, cuts: np.ndarray, path_lengths: np.ndarray
) -> np.ndarray:
    """Compute each row's mean path length using a vectorized, level-by-level traversal of each tree."""
    num_internal = cuts.shape[1]
    flat_values = values.ravel()
    row_offsets = np.arange(len(values)) * values.shape[1]
    total = np.zeros(len(values))
    for tree_features, tree_cuts, tree_lengths in zip(features, cuts, path_lengths):
        nodes = np.zeros(len(values), np.intp)
        for _ in range(num_internal.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    flat_values.take(row_offsets + tree_features.take(nodes))
                    > tree_cuts.take(nodes)
                )
            )
        total += tree_lengths.take(nodes - num_internal)
    return total / len(path_lengths)


def _expected_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_points`` points."""
    if num_points <= 2:
        return max(num_points - 1.0, 0.0)
    return (
        2 * (math.log(num_points - 1) + np.euler_gamma)
        - 2 * (num_points - 1) / num_points
    )
