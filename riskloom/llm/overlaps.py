"""Exact Jaccard similarity join over shingle sets, using a sparse matrix product in tiles of bounded size.

The caller assigns blocking groups such that every candidate pair shares at least one. A tile holds the rows of one or
two slices of a group's incidence matrix, and a task multiplies them by their transpose to count all overlaps at once.
Only matching pairs are materialized as rows, and large groups are distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    RaggedArray,
    distinct,
    build_struct_lists,
    mix64,
    is_run_start,
    split_by_weight,
    ranges,
    run_offsets,
    rebatch_by_key,
)
from riskloom.operators.components import connected_components, contract_to_stars
from riskloom.operators.lookups import Lookup, join_lookups
from riskloom.sources.scratch import materialize

SET_SCHEMA = (
    "item bigint, size bigint, fingerprint binary, shingles binary, "
    "groups array<struct<group: bigint, max_partner: bigint>>"
)
PAIR_SCHEMA = "left_item bigint, right_item bigint, overlap bigint, similarity double"

# Session config for the number of sets per slice of a group. Large sets count as one extra row per SHINGLES_PER_ROW.
SLICE_ROWS_CONF = "spark.riskloom.sliceRows"
SLICE_ROWS = 256
SHINGLES_PER_ROW = 2048

# Columns shared by more than this many rows use dense matrix multiplication; the rest use sparse multiplication.
DENSE_THRESHOLD = 24
DENSE_COLUMNS, SPARSE_PRODUCTS = 4096, 2**20


class Memberships(NamedTuple):
    """Parallel arrays of a set's row index, a group it belongs to, and the largest set size it can match there."""

    rows: np.ndarray
    groups: np.ndarray
    max_partners: np.ndarray


def to_fraction(threshold: float) -> Fraction:
    """Convert the threshold to an integer ratio so that rounding never excludes a similarity exactly equal to it."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold lies above 0 and up to 1, unlike {threshold}"
        )
    return Fraction(threshold).limit_denominator(10**6)


def build_set_table(
    items: np.ndarray,
    sets: RaggedArray,
    is_shared: np.ndarray | bool,
    memberships: Memberships,
) -> pa.Table:
    """Build ``SET_SCHEMA`` rows from sorted sets with ascending item ids, keeping only shingles marked ``is_shared``.

    Among identical sets, only the first stores shingles and groups; the duplicates reference it by fingerprint.
    """
    checksums = np.column_stack([sets.sums(sets.values), sets.sums(mix64(sets.values))])
    fingerprints = RaggedArray(
        checksums.ravel(), 2 * np.arange(len(sets) + 1)
    ).to_binary()
    is_first = np.zeros(len(sets), bool)
    is_first[distinct(fingerprints)[0]] = True

    order = np.lexsort(
        (-memberships.max_partners, memberships.groups, memberships.rows)
    )
    rows, groups, max_partner_sizes = (values[order] for values in memberships)
    keep_mask = is_run_start(rows, groups) & is_first[rows]
    offsets = np.searchsorted(rows[keep_mask], np.arange(len(sets) + 1))
    return pa.table(
        {
            "item": items,
            "size": sets.lengths,
            "fingerprint": fingerprints,
            "shingles": sets.keep(is_first[sets.owners] & is_shared).to_binary(),
            "groups": build_struct_lists(
                offsets,
                group=groups[keep_mask],
                max_partner=max_partner_sizes[keep_mask],
            ),
        }
    )


@dataclass(frozen=True)
class SetSimilarityJoin:
    """Similarity self-join of a materialized ``SET_SCHEMA`` table. The smallest item represents identical sets."""

    sets: DataFrame
    threshold: Fraction
    representatives: DataFrame
    members: DataFrame
    slice_rows: int

    @classmethod
    def of(cls, sets: DataFrame, threshold: Fraction) -> SetSimilarityJoin:
        """Select representatives and prune each from groups whose smallest set is too large to match it."""
        slice_rows = int(sets.sparkSession.conf.get(SLICE_ROWS_CONF, str(SLICE_ROWS)))
        representatives = materialize(
            sets.groupBy("fingerprint").agg(F.min("item").alias("item"))
        )
        weight = F.least(F.expr(f"size DIV {SHINGLES_PER_ROW} + 1"), F.lit(slice_rows))
        members = sets.join(representatives.hint("merge"), "item", "left_semi")
        members = materialize(
            members.select("item", "size", weight.alias("weight"), F.inline("groups"))
        )
        groups = members.groupBy("group").agg(
            F.count("*").alias("sets"),
            F.sum("weight").alias("total"),
            F.min(F.struct("size", "item")).alias("least"),
        )
        groups = groups.filter("sets > 1").selectExpr(
            "group", "total", "least.size AS least", "least.item AS pivot"
        )
        members = join_lookups(members, Lookup.of(groups, "group")).filter(
            "least <= max_partner"
        )
        members = members.selectExpr(
            "item", "group", "weight", "total", "item = pivot AS is_pivot"
        )
        return cls(sets, threshold, representatives, materialize(members), slice_rows)

    def membership(self) -> DataFrame:
        """Return each ``item`` with its ``representative``."""
        return self._per_item(
            self.representatives.withColumnRenamed("item", "representative")
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives, smaller item first, with ``overlap`` and ``similarity``."""
        tiles = self._tiles_across(self.members.withColumn("component", F.col("item")))
        return self._multiply(tiles, lambda links: links, PAIR_SCHEMA).distinct()

    def components(self) -> DataFrame:
        """Return each ``item`` with its ``component``, the smallest item in its connected component.

        A linear-cost first pass connects most sets. A second pass compares the sets that could still merge two
        components, so the result is exact without an all-pairs comparison within large groups of near duplicates.
        """
        initial_components = connected_components(self._forest(self._tiles_within()))
        cross_edges = self._forest(
            self._tiles_across(_add_component_labels(self.members, initial_components))
        )
        final_components = connected_components(initial_components.union(cross_edges))
        return self._per_item(
            _add_component_labels(self.representatives, final_components).drop("item")
        )

    def _per_item(self, fingerprint_labels: DataFrame) -> DataFrame:
        items = self.sets.select("item", "fingerprint")
        return join_lookups(items, Lookup.of(fingerprint_labels, "fingerprint")).drop(
            "fingerprint"
        )

    def _tiles_within(self) -> DataFrame:
        """Hash each set to two slices of its largest group to connect them; copy the smallest set to every slice."""
        n_slices = self._slices(F.col("total"))
        largest_groups = self.members.groupBy("item").agg(
            F.max(F.struct("total", "group")).alias("best")
        )
        slice_ids = F.array_distinct(
            F.array(
                *(F.pmod(F.xxhash64("item", F.lit(seed)), n_slices) for seed in (1, 2))
            )
        )
        assigned = largest_groups.select("item", "best.*").select(
            "item", "group", F.explode(slice_ids).alias("slice")
        )
        pivots = self.members.filter(F.col("is_pivot") & (n_slices > 1))
        replicated_pivots = pivots.select(
            "item", "group", F.explode(F.sequence(F.lit(0), n_slices - 1))
        )
        return assigned.union(replicated_pivots).select(
            "item", F.xxhash64("group", "slice").alias("tile")
        )

    def _tiles_across(self, members: DataFrame) -> DataFrame:
        """Build a tile for each pair of slices in a group, unless both belong to the group's largest component."""
        component_weights = members.groupBy("group", "component").agg(
            F.sum("weight").alias("weight")
        )
        groups = component_weights.groupBy("group").agg(
            F.max(F.struct("weight", "component"))["component"].alias("largest"),
            self._slices(F.max("weight")).alias("settled"),
            self._slices(F.sum("weight") - F.max("weight")).alias("loose"),
        )
        assigned = (
            join_lookups(members, Lookup.of(groups.filter("loose > 0"), "group"))
            .filter("loose > 0")
            .selectExpr(
                "item",
                "group",
                "if(component = largest, loose + pmod(xxhash64(item), settled), pmod(xxhash64(item), loose)) AS own",
                "explode(sequence(0L, if(component = largest, loose, loose + settled) - 1)) AS other",
            )
        )
        tile = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
        return assigned.filter("own != other").select("item", tile.alias("tile"))

    def _slices(self, weight: Column) -> Column:
        return F.ceil(weight / self.slice_rows)

    def _forest(self, tiles: DataFrame) -> DataFrame:
        """Reduce the tiles' matching pairs to spanning edges that preserve their connected components."""
        return self._multiply(tiles, _spanning_edges, "node bigint, other bigint")

    def _multiply(
        self,
        tiles: DataFrame,
        transform: Callable[[pa.RecordBatch], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        threshold = self.threshold
        slice_rows = self.slice_rows

        def multiply_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Small tiles are batched together. Any match found across tiles in a batch is still valid.
            for tile_batch in rebatch_by_key(batches, "tile", _row_weights, slice_rows):
                yield transform(_find_similar_pairs(tile_batch, threshold))

        tile_lookup = Lookup.of(tiles, "item")
        rows = self.sets.select("item", "size", "shingles").join(
            tile_lookup.hinted, "item"
        )
        return (
            rows.repartition("tile")
            .sortWithinPartitions("tile")
            .mapInArrow(multiply_tiles, schema)
        )


def overlap_counts(rows: RaggedArray) -> np.ndarray:
    """Return the strict upper triangle of the incidence matrix times its transpose, summed over column blocks."""
    n_rows = len(rows)
    order = np.argsort(rows.values, kind="stable")
    columns = RaggedArray(rows.owners[order], run_offsets(rows.values[order]))
    counts = np.zeros((n_rows, n_rows), np.int64)

    sparse = columns.take((columns.lengths > 1) & (columns.lengths <= DENSE_THRESHOLD))
    for block_slice in split_by_weight(sparse.lengths**2 // 2, SPARSE_PRODUCTS):
        block = sparse.take(block_slice)
        n_pairs = block.remaining - 1
        cells = (
            np.repeat(block.values * n_rows, n_pairs)
            + block.values[ranges(np.arange(len(n_pairs)) + 1, n_pairs)]
        )
        counts += np.bincount(cells, minlength=n_rows * n_rows).reshape(n_rows, n_rows)

    dense = columns.take(columns.lengths > DENSE_THRESHOLD)
    for start in range(0, len(dense), DENSE_COLUMNS):
        block = dense.take(slice(start, start + DENSE_COLUMNS))
        incidence = np.zeros((n_rows, len(block)), np.float32)
        incidence[block.values, block.owners] = 1
        counts += np.triu(incidence @ incidence.T, 1).astype(np.int64)
    return counts


def _find_similar_pairs(tile_batch: pa.Table, threshold: Fraction) -> pa.RecordBatch:
    items, first_indices = np.unique(tile_batch["item"].to_numpy(), return_index=True)
    sizes = tile_batch["size"].to_numpy()[first_indices]
    counts = overlap_counts(
        RaggedArray.from_arrow(tile_batch["shingles"], np.uint64).take(first_indices)
    )
    left, right = np.nonzero(counts)
    overlap = counts[left, right]
    union = sizes[left] + sizes[right] - overlap
    pairs = {
        "left_item": items[left],
        "right_item": items[right],
        "overlap": overlap,
        "similarity": overlap / union,
    }
    return pa.record_batch(pairs).filter(
        overlap * threshold.denominator >= union * threshold.numerator
    )


def _spanning_edges(links: pa.RecordBatch) -> pa.RecordBatch:
    return contract_to_stars(
        np.column_stack([links["left_item"].to_numpy(), links["right_item"].to_numpy()])
    )


def _row_weights(rows: pa.Table) -> np.ndarray:
    return rows["size"].to_numpy() // SHINGLES_PER_ROW + 1


def _add_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    labels = Lookup.of(components.toDF("item", "component"), "item")
    return rows.join(labels.hinted, "item", "left").withColumn(
        "component", F.coalesce("component", "item")
    )
