"""Bin-pack document pieces into as few training sequences as possible, without splitting them further.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing. Nearly full
bins become sequences. Underfull bins become the items of the next level, which repacks them in fewer groups. This
repeats until one group remains or a level makes no progress.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import DOC_ID, store
from riskloom.llm.tokens import MAX_SEQUENCE_TOKENS
from riskloom.sources.scratch import materialize_with_metrics

ITEMS_PER_GROUP = 50_000
FILL_THRESHOLD = 0.995

PIECE_KEY = [DOC_ID, "piece"]
LEVEL_SCHEMA = "item bigint, part int, bin bigint, offset bigint, fill bigint"


def pack(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_TOKENS,
    items_per_group: int = ITEMS_PER_GROUP,
    fill_threshold: float = FILL_THRESHOLD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps between pieces.

    Each row must have a unique ``(doc_id, piece)`` key and a ``length`` from 1 to ``capacity``; other lengths raise
    ``ValueError``. Extra columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Ties
    in length are broken by key, so the result does not depend on how the input is partitioned.
    """
    pieces = store(pieces.drop("sequence_id", "offset"))
    n_items, n_valid = pieces.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_items:
        raise ValueError(
            f"{n_items - n_valid} pieces do not have a length from 1 to {capacity}"
        )

    items = pieces.selectExpr(
        f"bigint({DOC_ID}) AS item", "int(piece) AS part", "bigint(length)"
    )
    is_underfull = (F.col("offset") == 0) & (F.col("fill") < fill_threshold * capacity)
    levels, first_group = [], 0
    while True:
        n_groups = max(math.ceil(n_items / items_per_group), 1)
        packed = _pack_level(
            items, range(first_group, first_group + n_groups), capacity
        )
        level, metrics = materialize_with_metrics(
            packed, underfull=F.count_if(is_underfull)
        )
        levels.append(level)
        if n_groups == 1 or metrics.underfull in (0, n_items):
            break
        items = level.filter(is_underfull).selectExpr(
            "bin AS item", "0 AS part", "fill AS length"
        )
        n_items = metrics.underfull
        first_group = first_group + n_groups

    placements = reduce(_resolve_placements, reversed(levels)).select(
        "item", "part", "bin", "offset"
    )
    return pieces.join(
        placements.toDF(*PIECE_KEY, "sequence_id", "offset").hint("merge"), PIECE_KEY
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``length``, ``ids`` in the pieces' format, and ``pieces`` boundaries for masking."""
    contents = F.sort_array(
        F.collect_list(F.struct("offset", "length", *PIECE_KEY, "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), contents.alias("contents"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "contents.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("contents", lambda piece: piece.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the bin with the least free space that fits it. Return bin ids and offsets."""
    bins = []
    offsets = []
    bins_by_free_space = defaultdict(list)
    # Bit n of the mask is set while some bin has exactly n units of free space.
    free_space_mask = n_bins = 0
    for length in lengths:
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    return bins, offsets


def _pack_level(items: DataFrame, group_ids: range, capacity: int) -> DataFrame:
    """Pack one level. Bin ids are globally unique because they include the group id, which is unique across levels."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), ("item", "ascending"), ("part", "ascending")]
        )
        bins, offsets = map(np.array, best_fit(group["length"].to_pylist(), capacity))
        return pa.table(
            {
                "item": group["item"],
                "part": group["part"],
                "bin": group["group"].to_numpy() << 32 | bins,
                "offset": offsets,
                "fill": np.bincount(bins, group["length"].to_numpy()).astype(np.int64)[
                    bins
                ],
            }
        )

    group_id = group_ids.start + F.pmod(
        F.xxhash64("item", "part"), F.lit(len(group_ids))
    )
    return (
        items.withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(pack_group, LEVEL_SCHEMA)
    )


def _resolve_placements(upper: DataFrame, level: DataFrame) -> DataFrame:
    """Remap a level's items to their final bins and offsets using the placements from the levels above."""
    bin_mapping = upper.selectExpr("item AS bin", "bin AS target", "offset AS shift")
    return level.join(bin_mapping.hint("merge"), "bin", "left").selectExpr(
        "item",
        "part",
        "coalesce(target, bin) AS bin",
        "offset + coalesce(shift, 0) AS offset",
    )
