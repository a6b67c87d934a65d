"""Hash partitioning of texts into bounded-size blocks, with the two block operations used for deduplication.

``TextBlocks.census`` gives each block the corpus-wide count of each of its keys. ``TextBlocks.cut`` removes byte
ranges from the texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.arrays import (
    RaggedArray,
    build_struct_lists,
    merge_ranges,
    lengths_to_offsets,
    release_memory,
)
from riskloom.llm.census import REQUEST_SCHEMA, DistributedKeyCounter, KeyCounts
from riskloom.llm.documents import DOC_ID, TEXT

# Session config for the bytes of text a task processes at a time. A task needs about 30 times that in memory.
BLOCK_BYTES_CONF = "spark.riskloom.textBlockBytes"
BLOCK_BYTES = 4 * 2**20
# A small corpus gets smaller blocks, down to this size, so that all partitions have work.
MIN_BLOCK_BYTES = 2**17
ROW_BYTES = 32

SPAN_REMOVAL_SCHEMA = f"{DOC_ID} bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


class BlockScan(Protocol):
    """An operator's scan of one block: 64-bit ``keys`` and, in ``holders``, the index of the item containing each."""

    keys: np.ndarray
    holders: np.ndarray

    def resolve(self, key_counts: KeyCounts) -> Iterable[pa.Table]:
        """Return the block's output rows. Columns missing from a table are filled with nulls."""


@dataclass(frozen=True)
class TextBlocks:
    """Rows with a ``text`` column, hash-partitioned by their ID columns so that duplicate texts do not cause skew."""

    rows: DataFrame
    identity: Sequence[str]
    count: int

    @classmethod
    def of(
        cls, df: DataFrame, id_columns: Sequence[str] = (DOC_ID,), weight: float = 1
    ) -> TextBlocks:
        """Derive the block count from text size. ``weight`` > 1 shrinks blocks, for scans with over one key per word."""
        conf = df.sparkSession.conf
        weighted_bytes = weight * (
            df.agg(F.sum(F.octet_length(TEXT) + ROW_BYTES)).first()[0] or 1
        )
        blocks_for_memory = weighted_bytes / int(
            conf.get(BLOCK_BYTES_CONF, str(BLOCK_BYTES))
        )
        blocks_for_parallelism = min(
            weighted_bytes / MIN_BLOCK_BYTES,
            int(conf.get("spark.sql.shuffle.partitions")),
        )
        return cls(
            df, id_columns, math.ceil(max(blocks_for_memory, blocks_for_parallelism))
        )

    def census(
        self, scan_fn: Callable[[pa.Table], BlockScan], schema: str
    ) -> DataFrame:
        """Count keys across all blocks and return the rows that each block's scan resolves from those counts.

        Each block is scanned twice to avoid materializing its keys. Its rows are sorted by the ID columns, so task
        retries see identical input.
        """
        sort_keys = [(name, "ascending") for name in self.identity]
        counter = DistributedKeyCounter.of(self.rows.sparkSession, self.count)
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def build_requests(block: pa.Table) -> pa.Table:
            requests = _build_count_requests(
                counter, block["block"][0].as_py(), scan_fn(block.sort_by(sort_keys))
            )
            release_memory()
            return requests

        def resolve_replies(block: pa.Table, replies: pa.Table) -> pa.Table:
            results = _resolve_count_replies(
                counter, scan_fn(block.sort_by(sort_keys)), replies
            )
            release_memory()
            return pa.concat_tables(
                [arrow_schema.empty_table(), *results], promote_options="default"
            )

        blocks = self._dealt(self.rows)
        replies = counter.answer(blocks.applyInArrow(build_requests, REQUEST_SCHEMA))
        return blocks.cogroup(replies.groupBy("sender")).applyInArrow(
            resolve_replies, schema
        )

    def cut(self, spans: DataFrame) -> DataFrame:
        """Remove the byte ranges ``(doc_id, start, end)``, which may overlap, from whole documents.

        Returns each document's original ``n_bytes``, the removed ``spans`` (merged and sorted), and the ``kept`` bytes.
        """
        spans = spans.select(DOC_ID, "start", "end")
        return (
            self._dealt(self.rows)
            .cogroup(self._dealt(spans))
            .applyInArrow(_remove_spans, SPAN_REMOVAL_SCHEMA)
        )

    def _dealt(self, df: DataFrame) -> GroupedData:
        return df.withColumn(
            "block", F.pmod(F.xxhash64(*self.identity), F.lit(self.count))
        ).groupBy("block")


def _build_count_requests(
    counter: DistributedKeyCounter, block: int, scan: BlockScan
) -> pa.Table:
    return counter.ask(block, scan.keys, scan.holders)


def _resolve_count_replies(
    counter: DistributedKeyCounter, scan: BlockScan, replies: pa.Table
) -> list[pa.Table]:
    return list(scan.resolve(counter.tally(scan.keys, replies)))


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    text = RaggedArray.from_arrow(block[TEXT])
    # Leave a one-position gap between documents so that spans from adjacent documents do not merge.
    doc_offsets = text.offsets + np.arange(len(text) + 1)
    base_offsets = doc_offsets[pc.index_in(spans[DOC_ID], block[DOC_ID]).to_numpy()]
    starts, ends = merge_ranges(
        base_offsets + spans["start"].to_numpy(), base_offsets + spans["end"].to_numpy()
    )
    merged = RaggedArray(ends - starts, np.searchsorted(starts, doc_offsets))
    rows = merged.owners
    segment_lengths = np.diff(
        np.column_stack([starts - rows, ends - rows]).ravel(),
        prepend=0,
        append=len(text.values),
    )
    kept_bytes = text.values[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    return pa.table(
        {
            DOC_ID: block[DOC_ID],
            "n_bytes": text.lengths,
            "spans": build_struct_lists(
                merged.offsets,
                start=starts - doc_offsets[rows],
                end=ends - doc_offsets[rows],
            ),
            "kept": RaggedArray(
                kept_bytes,
                lengths_to_offsets(text.lengths - merged.sums(merged.values)),
            ).to_binary(),
        }
    )
