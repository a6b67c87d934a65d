"""Remove near-duplicate paragraphs and long passages copied from earlier documents.

Paragraphs are deduplicated with MinHash LSH over word shingles. Candidates that collide in a band are verified by exact
Jaccard similarity and grouped into connected components, and only the first paragraph of each component is kept.

Paragraph similarity misses a passage pasted into the middle of another paragraph, so sliding word windows are also
hashed into bands. Windows must match exactly, so one band is enough. Runs of colliding windows are shuffled as excerpts;
windows with a very frequent band key are deduplicated within each block and then shuffled individually.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm import arrays
from riskloom.llm.arrays import RaggedArray
from riskloom.llm.blocks import TextBlocks
from riskloom.llm.census import COUNT_CEILING, KeyCounts
from riskloom.llm.documents import DOC_ID, TEXT, store, select_texts
from riskloom.llm.overlaps import (
    SET_SCHEMA,
    Memberships,
    SetSimilarityJoin,
    to_fraction,
    build_set_table,
)
from riskloom.llm.shingles import SHINGLE_WORDS, find_words, shingle
from riskloom.operators.lookups import Lookup, join_lookups
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import union_all

SPAN = (DOC_ID, "start", "end")
SPAN_SCHEMA = f"{DOC_ID} bigint, start bigint, end bigint"
# Each row is a paragraph (item set), an excerpt (group set), a window (passage hash set) or a confirmed duplicate span.
COLLISION_SCHEMA = (
    f"{SPAN_SCHEMA}, {SET_SCHEMA}, {TEXT} binary, group bigint, passage bigint"
)

# Windows share a group when their band keys first occur in the same region of this many words.
REGION_WORDS = 256
BATCH_BYTES = 2**20


class LshBanding(NamedTuple):
    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding that achieves ``recall`` for pairs exactly at the similarity threshold."""
        for rows in range(max_hashes, 0, -1):
            bands = (
                1
                if threshold == 1
                else math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
            )
            if bands * rows <= max_hashes:
                return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes are too few for a recall of {recall} at a similarity of {threshold}"
        )


@dataclass(frozen=True)
class ParagraphDedupConfig:
    """Thresholds for detecting duplicate paragraphs and passages.

    A paragraph needs at least ``min_words`` words, since shorter text repeats by chance. It is either a single line or
    a maximal run of consecutive shorter lines in a document, including any blank lines between them.
    """

    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    min_words: int = 20
    passage_words: int = 50
    recall: float = 0.999
    max_hashes: int = 96

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= min(self.min_words, self.passage_words):
            raise ValueError(
                "paragraphs and passages must be at least one shingle long"
            )


def remove_repeated_paragraphs(
    docs: DataFrame, rules: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Return each document's ``n_bytes``, maximal removed byte ``spans`` and remaining ``text``.

    Each cluster of near-duplicate paragraphs keeps its first occurrence, ordered by document id and then position. The
    rest are removed with their line breaks, as is any sequence of ``passage_words`` words that appears in a document
    with a smaller id. All comparisons use the original input. Words are split on ASCII whitespace and A-Z is lowercased.

    Null text becomes an empty string, and text without duplicates is unchanged. See ``documents`` for how other edge
    cases are handled.
    """
    threshold = to_fraction(rules.threshold)
    banding = LshBanding.tuned(rules.threshold, rules.recall, rules.max_hashes)
    blocks = TextBlocks.of(select_texts(docs))
    collisions = store(
        blocks.census(
            partial(_BandKeyScan, rules=rules, banding=banding), COLLISION_SCHEMA
        )
    )
    paragraphs = collisions.filter("item IS NOT NULL")
    span_dfs = [
        _find_duplicate_paragraphs(
            paragraphs, SetSimilarityJoin.of(paragraphs, threshold).components()
        ),
        _find_duplicates_in_excerpts(
            collisions.filter("group IS NOT NULL"), rules.passage_words
        ),
        _find_duplicate_windows(collisions.filter("passage IS NOT NULL")),
        collisions.filter("coalesce(item, group, passage) IS NULL"),
    ]
    deduplicated = blocks.cut(store(union_all(df.select(*SPAN) for df in span_dfs)))
    return deduplicated.select(
        DOC_ID, "n_bytes", "spans", F.col("kept").cast("string").alias(TEXT)
    )


def _find_duplicate_paragraphs(
    paragraphs: DataFrame, components: DataFrame
) -> DataFrame:
    clustered = materialize(
        paragraphs.select("item", *SPAN).join(components.hint("merge"), "item")
    )
    first_items = clustered.groupBy("component").agg(
        F.min_by("item", F.struct(DOC_ID, "start")).alias("first")
    )
    return join_lookups(clustered, Lookup.of(first_items, "component")).filter(
        "item != first"
    )


def _find_duplicates_in_excerpts(excerpts: DataFrame, length: int) -> DataFrame:
    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(
            batches, "group", lambda rows: arrays.byte_lengths(rows[TEXT]), BATCH_BYTES
        ):
            batch = batch.sort_by(DOC_ID)
            passages = _Passages(batch, batch["start"].to_numpy(), length)
            _, is_duplicate = passages.compare(passages.windows)
            yield from passages.spans(
                *passages.runs(passages.windows[is_duplicate])[:2]
            ).to_batches()

    grouped = (
        excerpts.select("group", DOC_ID, "start", TEXT)
        .repartition("group")
        .sortWithinPartitions("group")
    )
    return grouped.mapInArrow(verify_candidates, SPAN_SCHEMA)


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return the windows whose passage also appears in an earlier document.

    Each block emits only its first document per passage, so even the most frequent passage has few rows here.
    """
    first_doc_id = F.min(DOC_ID).over(Window.partitionBy("passage"))
    return windows.select(*SPAN, first_doc_id.alias("first")).filter(
        F.col(DOC_ID) > F.col("first")
    )


class _Passages:
    """Sliding word windows over texts sorted by document id.

    Each text starts at a given byte offset in its document. A window is identified by the index of its first word.
    """

    def __init__(
        self, rows: pa.Table, start_offsets: np.ndarray | int, length: int
    ) -> None:
        self.ids = rows[DOC_ID].to_numpy()
        self.text = RaggedArray.from_arrow(rows[TEXT])
        self.length = length
        self.words, self.shifts = (
            find_words(self.text),
            start_offsets - self.text.offsets[:-1],
        )
        self.windows = np.flatnonzero(self.words.hashes.remaining >= length)

    def compare(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's content hash and whether it matches one of ``windows`` in an earlier document."""
        hashes = arrays.sliding_reduce(
            self.words.hashes.values, self.length, arrays.chain
        )[windows]
        (first_indices, codes), doc_ids = (
            arrays.distinct(hashes),
            self.ids[self.words.hashes.owner_of(windows)],
        )
        return hashes.view(np.int64), doc_ids > doc_ids[first_indices][codes]

    def runs(
        self, windows: np.ndarray, labels: np.ndarray | int = 0
    ) -> tuple[np.ndarray, ...]:
        """Merge overlapping windows with the same label and return each run's start byte, end byte and label."""
        labels = np.broadcast_to(labels, len(windows))
        gaps = np.cumsum(np.diff(windows, prepend=0) >= self.length)
        run_offsets = arrays.run_offsets(labels, gaps)
        first_idx = run_offsets[:-1]
        last_idx = run_offsets[1:] - 1
        return (
            self.words.starts[windows[first_idx]],
            self.words.ends[windows[last_idx] + self.length - 1],
            labels[first_idx],
        )

    def spans(
        self, starts: np.ndarray, ends: np.ndarray, **columns: np.ndarray | pa.Array
    ) -> pa.Table:
        """Convert byte ranges in the concatenated text to document-relative spans."""
        rows = self.text.owner_of(starts)
        shifts = self.shifts[rows]
        return pa.table(
            {
                DOC_ID: self.ids[rows],
                "start": starts + shifts,
                "end": ends + shifts,
                **columns,
            }
        )


class _BandKeyScan:
    """LSH band keys for a block: the paragraph keys, followed by one key per run of windows with the same band."""

    def __init__(
        self, block: pa.Table, rules: ParagraphDedupConfig, banding: LshBanding
    ) -> None:
        self.threshold = to_fraction(rules.threshold)
        self.bands = banding.bands
        self.number = block["block"][0].as_py()
        self.block = _Passages(block, 0, rules.passage_words)
        text = self.block.text
        words = self.block.words
        windows = self.block.windows
        self.shingles = shingle(
            RaggedArray(words.hashes.values, words.hashes.offsets[[0, -1]]),
            rules.shingle_words,
        ).values
        hashes32 = self.shingles.astype(np.uint32)
        factors = arrays.hash_multipliers(math.prod(banding)).astype(np.uint32)

        self.starts, self.ends = _find_paragraphs(text, words.starts, rules.min_words)
        self.first_shingles = np.searchsorted(words.starts, self.starts)
        self.shingle_counts = (
            np.searchsorted(words.starts, self.ends)
            - self.first_shingles
            - rules.shingle_words
            + 1
        )
        paragraphs = RaggedArray.cut_from(
            hashes32, self.first_shingles, self.shingle_counts
        )
        paragraph_keys = [
            _band_keys(
                np.minimum.reduceat(paragraphs.values * factor, paragraphs.offsets[:-1])
                for factor in band
            )
            for band in factors.reshape(banding)
        ]

        width = rules.passage_words - rules.shingle_words + 1
        minhashes = [
            arrays.sliding_reduce(hashes32 * factor, width, np.minimum)[windows]
            for factor in factors[: banding.rows]
        ]
        run_offsets = arrays.run_offsets(words.hashes.owners[windows], *minhashes)
        self.run_lengths = np.diff(run_offsets)
        self.keys = np.concatenate(
            [
                *paragraph_keys,
                ~_band_keys(values[run_offsets[:-1]] for values in minhashes),
            ]
        )
        self.holders = np.append(
            np.tile(np.arange(len(paragraphs)), self.bands),
            windows[run_offsets[:-1]] // REGION_WORDS,
        )

    def resolve(self, key_counts: KeyCounts) -> Iterator[pa.Table]:
        n_paragraph_keys = self.bands * len(self.starts)
        block = self.block
        yield self._paragraphs(
            *(
                values[:n_paragraph_keys].reshape(self.bands, -1)
                for values in key_counts
            )
        )

        counts, anchors = (
            np.repeat(values[n_paragraph_keys:], self.run_lengths)
            for values in key_counts
        )
        is_candidate = (counts > 1) & (counts < COUNT_CEILING)
        starts, ends, groups = block.runs(
            block.windows[is_candidate], anchors[is_candidate]
        )
        yield block.spans(
            starts,
            ends,
            text=arrays.excerpts(block.text.values, starts, ends),
            group=groups,
        )

        frequent_windows = block.windows[counts >= COUNT_CEILING]
        hashes, is_duplicate = block.compare(frequent_windows)
        yield block.spans(*block.runs(frequent_windows[is_duplicate])[:2])
        hash_order = np.flatnonzero(~is_duplicate)[
            np.argsort(hashes[~is_duplicate], kind="stable")
        ]
        starts, ends, hashes = block.runs(
            frequent_windows[hash_order], hashes[hash_order]
        )
        yield block.spans(starts, ends, passage=hashes)

    def _paragraphs(self, counts: np.ndarray, anchors: np.ndarray) -> pa.Table:
        candidates = np.flatnonzero((counts > 1).any(axis=0))
        sets = RaggedArray.cut_from(
            self.shingles,
            self.first_shingles[candidates],
            self.shingle_counts[candidates],
        ).as_sets()
        bands, rows = np.nonzero(counts[:, candidates] > 1)
        numerator, denominator = self.threshold.as_integer_ratio()
        memberships = Memberships(
            rows,
            anchors[bands, candidates[rows]],
            sets.lengths[rows] * denominator // numerator,
        )
        table = build_set_table(self.number << 32 | candidates, sets, True, memberships)
        columns = dict(zip(table.column_names, table.columns))
        return self.block.spans(
            self.starts[candidates], self.ends[candidates], **columns
        )


def _find_paragraphs(
    text: RaggedArray, word_starts: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each paragraph.

    Consecutive short lines stay together: if they were chunked by word count, one added line would shift all later chunks.
    """
    line_offsets = np.union1d(
        text.offsets, np.flatnonzero(text.values == ord("\n")) + 1
    )
    word_offsets = np.searchsorted(word_starts, line_offsets)
    n_words = np.diff(word_offsets)
    nonblank = np.flatnonzero(n_words)
    run_offsets = arrays.run_offsets(
        text.owner_of(line_offsets[nonblank]),
        np.where(n_words[nonblank] >= min_words, nonblank, -1),
    )
    start_lines = nonblank[run_offsets[:-1]]
    end_lines = nonblank[run_offsets[1:] - 1] + 1
    has_min_words = word_offsets[end_lines] - word_offsets[start_lines] >= min_words
    return (
        line_offsets[start_lines[has_min_words]],
        line_offsets[end_lines[has_min_words]],
    )


def _band_keys(minhashes: Iterator[np.ndarray]) -> np.ndarray:
    return reduce(
        arrays.chain, (arrays.mix64(values.astype(np.uint64)) for values in minhashes)
    )
