"""Exact substring deduplication using suffix arrays.

A window is a substring of the minimum duplicate length. A single task cannot sort the suffixes of a whole corpus, so
the corpus is partitioned into groups of excerpts such that equal windows always share a group, and each group gets its
own suffix array:

1. Key each window by its minimizer, the smallest hash among its shorter substrings. Equal windows have equal keys and
   adjacent windows usually share one, so counting relatively few keys filters out text with no duplicates.
2. Group the remaining windows by the region where their key first occurs. Adjacent windows are shuffled as one excerpt.
3. A hot key would skew its group, so its windows are first deduplicated within each block. The rest are re-keyed by
   their full content, and windows whose keys are still hot are shuffled individually.

Hashes are used only for partitioning. Duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import arrays
from riskloom.llm.arrays import RaggedArray
from riskloom.llm.blocks import TextBlocks
from riskloom.llm.census import COUNT_CEILING, KeyCounts
from riskloom.llm.documents import DOC_ID, TEXT, store, select_texts
from riskloom.llm.suffix_array import build_lcp_array, build_suffix_array
from riskloom.sources.tables import union_all

MIN_BYTES = 100

# A group holds the windows whose keys first occur in the same region and appear fewer than COUNT_CEILING times each.
REGION_BYTES = 1024
# Number of windows processed at a time when hashing text and splitting it into excerpts.
WINDOWS_PER_SEGMENT = 2**15
# Small groups are batched into one suffix array of about this size.
SORT_BYTES = 2**17

HOT_KEY_MARKER = -1

SPAN_SCHEMA = f"{DOC_ID} bigint, start bigint, end bigint"
# A row is either a confirmed duplicate span or an excerpt with its group.
ROUTED_SCHEMA = f"{SPAN_SCHEMA}, {TEXT} binary, group bigint"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document; occurrences may overlap.
    Substrings never cross documents and are all matched against the original input. Returns each document's
    ``n_bytes``, maximal removed ``spans`` and ``kept`` bytes. A removal can split a multi-byte character, so pass
    ``kept`` through ``make_valid_utf8`` to get text.

    Nothing is removed from text that is null, empty or shorter than ``min_bytes``. Later copies of any other text are
    removed entirely. See ``documents`` for other edge cases.
    """
    if min_bytes < 8:
        raise ValueError(f"repeats are at least 8 bytes long, not {min_bytes}")

    def find_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(
            batches, "group", lambda rows: arrays.byte_lengths(rows[TEXT]), SORT_BYTES
        ):
            excerpts = _Excerpts(
                batch.sort_by([(DOC_ID, "ascending"), ("start", "ascending")]),
                min_bytes,
            )
            unique, duplicate_spans = excerpts.without_copies()
            yield from pa.concat_tables(
                [duplicate_spans, unique.spans(*unique.windows(repeated=True))]
            ).to_batches()

    blocks = TextBlocks.of(
        select_texts(docs).select(
            DOC_ID, F.expr("0L AS start"), F.col(TEXT).cast("binary")
        )
    )
    routed = _route_windows(blocks, min_bytes)
    candidates = (
        routed.filter("group IS NOT NULL")
        .drop("end")
        .repartition("group")
        .sortWithinPartitions("group")
    )
    confirmed_spans = routed.filter("group IS NULL").select(DOC_ID, "start", "end")
    return blocks.cut(
        store(
            confirmed_spans.union(
                candidates.mapInArrow(find_duplicate_spans, SPAN_SCHEMA)
            )
        )
    )


def _route_windows(blocks: TextBlocks, length: int) -> DataFrame:
    """Return ``ROUTED_SCHEMA`` rows covering each potentially duplicated window once, including first occurrences."""
    is_hot_key = F.col("group").eqNullSafe(HOT_KEY_MARKER)
    minimizer_scan = partial(
        _WindowKeyScan, length=length, key_bytes=max(length * 5 // 8, 8)
    )
    first_pass = store(blocks.census(minimizer_scan, ROUTED_SCHEMA))

    hot_blocks = TextBlocks.of(
        first_pass.filter(is_hot_key).select(DOC_ID, "start", TEXT),
        (DOC_ID, "start"),
        weight=8,
    )
    second_pass = store(
        hot_blocks.census(
            partial(_WindowKeyScan, length=length, key_bytes=length), ROUTED_SCHEMA
        )
    )

    windows = f"transform(sequence(1, length({TEXT}) - {length - 1}), place -> substring({TEXT}, place, {length}))"
    exploded = second_pass.filter(is_hot_key).selectExpr(
        DOC_ID, "start", f"posexplode({windows}) AS (place, {TEXT})"
    )
    exploded = exploded.selectExpr(
        DOC_ID, "start + place AS start", TEXT, f"xxhash64({TEXT}) AS group"
    )
    return union_all(
        [first_pass.filter(~is_hot_key), second_pass.filter(~is_hot_key), exploded]
    )


class _Excerpts:
    """Document excerpts in corpus order, with no window occurrence in common. Positions index the concatenated text."""

    def __init__(self, rows: pa.Table, length: int) -> None:
        self.rows = rows
        self.length = length
        self.text = RaggedArray.from_arrow(rows[TEXT])
        self._repeats: np.ndarray | None = None

    def without_copies(self) -> tuple[_Excerpts, pa.Table]:
        """Deduplicate the excerpts, returning the first occurrences and the spans of the duplicates."""
        is_duplicate = np.ones(len(self.text), bool)
        is_duplicate[arrays.distinct(self.rows[TEXT].combine_chunks())[0]] = False
        spans = self.spans(
            self.text.offsets[:-1][is_duplicate],
            self.text.offsets[1:][is_duplicate] - self.length + 1,
        )
        return _Excerpts(self.rows.filter(~is_duplicate), self.length), spans

    def windows(self, repeated: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and stops of runs of duplicate windows, or of first occurrences if not ``repeated``.

        Only occurrences within these excerpts are considered.
        """
        is_window = self.text.remaining >= self.length
        if self._repeats is None:
            suffixes = build_suffix_array(self.text.values, self.length)
            group_starts = np.flatnonzero(
                build_lcp_array(self.text.values, suffixes, self.length) < self.length
            )
            earliest = np.minimum.reduceat(
                np.where(is_window[suffixes], suffixes, len(suffixes)), group_starts
            )
            self._repeats = np.ones(len(suffixes) + 1, bool)
            self._repeats[earliest] = False
        bounds = np.flatnonzero(
            np.diff(
                is_window & (self._repeats[:-1] == repeated),
                prepend=False,
                append=False,
            )
        )
        return bounds[::2], bounds[1::2]

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> pa.Table:
        """Convert runs of windows to byte ranges within their documents."""
        row_indices = self.text.owner_of(starts)
        shift = (
            self.rows["start"].to_numpy()[row_indices] - self.text.offsets[row_indices]
        )
        doc_ids = self.rows[DOC_ID].to_numpy()[row_indices]
        return pa.table(
            {
                DOC_ID: doc_ids,
                "start": starts + shift,
                "end": stops + shift + self.length - 1,
            }
        )

    def excerpts(
        self, starts: np.ndarray, stops: np.ndarray, groups: np.ndarray | int
    ) -> pa.Table:
        """Return the ``spans`` table with text and group columns appended."""
        texts = arrays.excerpts(self.text.values, starts, stops + self.length - 1)
        with_text = self.spans(starts, stops).append_column(TEXT, texts)
        return with_text.append_column(
            "group", pa.array(np.full(len(texts), groups, np.int64))
        )


class _WindowKeyScan:
    """A block's windows, grouped into runs that share the same key occurrence."""

    def __init__(self, block: pa.Table, length: int, key_bytes: int) -> None:
        self.block = _Excerpts(block, length)
        text = self.block.text
        starts, positions, keys = _find_minimizers(text, length, key_bytes)
        stops = np.append(starts, len(text.values))[1:]
        rows = text.owner_of(positions)
        starts = np.maximum(starts, text.offsets[rows])
        stops = np.minimum(stops, text.offsets[rows + 1] - length + 1)
        is_nonempty = starts < stops
        self.firsts = starts[is_nonempty]
        self.stops = stops[is_nonempty]
        self.keys = keys[is_nonempty]
        self.holders = positions[is_nonempty] // REGION_BYTES

    def resolve(self, key_counts: KeyCounts) -> Iterator[pa.Table]:
        is_candidate = key_counts.counts > 1
        starts = self.firsts[is_candidate]
        stops = self.stops[is_candidate]
        groups = np.where(
            key_counts.counts < COUNT_CEILING, key_counts.anchors, HOT_KEY_MARKER
        )[is_candidate]
        gap_counts = np.cumsum(starts != np.roll(stops, 1))
        runs = arrays.run_offsets(groups, gap_counts, starts // WINDOWS_PER_SEGMENT)
        groups = groups[runs[:-1]]
        excerpts = self.block.excerpts(starts[runs[:-1]], stops[runs[1:] - 1], groups)
        yield excerpts.filter(groups != HOT_KEY_MARKER)

        hot, duplicate_spans = _Excerpts(
            excerpts.filter(groups == HOT_KEY_MARKER), self.block.length
        ).without_copies()
        yield duplicate_spans
        for chunk in arrays.split_by_weight(hot.text.lengths, 4 * SORT_BYTES):
            batch = _Excerpts(hot.rows[chunk], hot.length)
            yield batch.spans(*batch.windows(repeated=True))
            yield batch.excerpts(*batch.windows(repeated=False), HOT_KEY_MARKER)


def _find_minimizers(
    text: RaggedArray, length: int, key_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the start, minimizer position and minimizer hash of each run of windows that share a minimizer."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    data = text.values
    position_bits = (WINDOWS_PER_SEGMENT + length).bit_length()
    for offset in range(0, len(data) - length + 1, WINDOWS_PER_SEGMENT):
        words = arrays.eight_bytes(
            data[offset : offset + WINDOWS_PER_SEGMENT + length - 1]
        )[:-7]
        hashes = arrays.sliding_reduce(
            arrays.mix64(words.astype(np.uint64)), key_bytes, arrays.chain, span=8
        )
        packed_keys = hashes >> position_bits << position_bits | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = arrays.sliding_reduce(
            packed_keys, length - key_bytes + 1, np.minimum
        )
        starts = np.flatnonzero(arrays.is_run_start(minimizers))
        positions = (minimizers[starts] & 2**position_bits - 1).astype(np.int64)
        # Periodic text yields the same key repeatedly. Once that makes it a hot key, one run covers the remainder.
        # Runs cannot cross document boundaries, so the count restarts for each document.
        key_runs = arrays.run_offsets(
            hashes[positions], text.owner_of(offset + positions)
        )
        indices = arrays.ranges(
            key_runs[:-1], np.minimum(np.diff(key_runs), COUNT_CEILING)
        )
        results.append(
            (
                offset + starts[indices],
                offset + positions[indices],
                arrays.mix64(hashes[positions[indices]]),
            )
        )
    return tuple(map(np.concatenate, zip(*results)))
