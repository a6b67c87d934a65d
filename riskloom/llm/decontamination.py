"""Detection of documents that contain benchmark items, even when the documents are much longer than the items.

MinHash estimates Jaccard similarity, which for a short item and a long document is close to 0 even if one contains the
other. So, as in Zhu et al., "LSH Ensemble" (VLDB 2016), items are partitioned by size, and for each partition the
containment threshold becomes a Jaccard threshold. Documents are searched in overlapping windows twice the size of a
partition's items, which keeps that threshold high. Candidates are verified against the whole document's shingles.

An item shorter than a shingle is treated as a single word n-gram and matched against document n-grams of that length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import arrays
from riskloom.llm.arrays import RaggedArray
from riskloom.llm.documents import (
    DOC_ID,
    TEXT,
    valid_utf8_text,
    store,
    select_texts,
    exclude_documents,
)
from riskloom.llm.overlaps import to_fraction
from riskloom.llm.shared import BroadcastObject
from riskloom.llm.shingles import (
    LETTERS_AND_DIGITS,
    SHINGLE_WORDS,
    find_words,
    normalize_texts,
    shingle,
)
from riskloom.sources.scratch import materialize_with_metrics
from riskloom.sources.tables import union_all

ITEM_ID = "item_id"

BATCH_BYTES = 2**19

SKETCH_SCHEMA = "shingles binary, signature binary, level int, width int"


@dataclass(frozen=True)
class ContaminationConfig:
    """Matching settings. A document matches an item if it has at least ``threshold`` of the item's distinct shingles.

    Words are case-insensitive runs of letters and digits. A match is detected with probability at least ``recall`` if
    it lies within a span no longer than the item; verbatim matches are almost always detected. The index is broadcast
    in shards of about ``index_bytes``, and the corpus is scanned once per shard.
    """

    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    recall: float = 0.9999
    index_bytes: int = 2**26

    @property
    def hashes(self) -> int:
        """The number of one-row LSH bands. An item is over a quarter of its window, which bounds Jaccard similarity."""
        min_similarity = self.threshold / (5 - self.threshold)
        return math.ceil(math.log1p(-self.recall) / math.log1p(-min_similarity))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each matching ``doc_id`` and ``item_id`` pair with its exact ``containment``. No text is shuffled.

    ``benchmark`` has an ``item_id``, which may be null or duplicated, and a ``text``. A text that is null or has no
    words matches nothing. An item shorter than a shingle matches every document that contains its words consecutively.
    See ``documents`` for how other edge cases are handled.
    """
    id_type = benchmark.schema[ITEM_ID].dataType.simpleString()

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_build_sketches(batch, rules) for batch in batches)

    items = benchmark.select(ITEM_ID, valid_utf8_text().alias(TEXT)).distinct()
    sketches, metrics = materialize_with_metrics(
        items.mapInArrow(sketch_batches, f"{ITEM_ID} {id_type}, {SKETCH_SCHEMA}"),
        size=F.sum(F.length("shingles") + 2 * F.length("signature")),
    )
    num_shards = math.ceil((metrics.size or 1) / rules.index_bytes)
    corpus = select_texts(docs).withColumn(TEXT, valid_utf8_text())

    def search_shard(shard_id: int) -> DataFrame:
        shard_sketches = sketches.filter(
            F.pmod(F.xxhash64(ITEM_ID, "shingles"), F.lit(num_shards)) == shard_id
        )
        index = BroadcastObject(
            docs.sparkSession, _BenchmarkIndex(shard_sketches.toArrow(), rules)
        )

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in arrays.split_by_weight(
                    arrays.byte_lengths(batch[TEXT]), BATCH_BYTES
                ):
                    yield index.value.search(batch[chunk])

        shard_matches = store(
            corpus.mapInArrow(
                search_batches,
                f"{DOC_ID} bigint, {ITEM_ID} {id_type}, containment double",
            )
        )
        index.release()
        return shard_matches

    matches = union_all(map(search_shard, range(num_shards)))
    return matches.groupBy(DOC_ID, ITEM_ID).agg(
        F.max("containment").alias("containment")
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each document's ``contaminated`` flag, match count, maximum containment and matched item IDs."""
    match_stats = (
        find_contamination(docs, benchmark, rules)
        .groupBy(DOC_ID)
        .agg(
            F.count("*").alias("n_items"),
            F.max("containment").alias("containment"),
            F.sort_array(F.collect_list(ITEM_ID)).alias("item_ids"),
        )
    )
    return (
        select_texts(docs)
        .select(DOC_ID)
        .join(match_stats, DOC_ID, "left")
        .select(
            DOC_ID,
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.coalesce("containment", F.lit(0.0)).alias("containment"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the documents that match no benchmark item, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, rules).select(DOC_ID).distinct()
    )


def _word_hashes(texts: pa.Array) -> RaggedArray:
    return find_words(normalize_texts(texts), LETTERS_AND_DIGITS).hashes


def _build_sketches(
    items: pa.RecordBatch, rules: ContaminationConfig
) -> pa.RecordBatch:
    """Build each item's MinHash sketch. Its size partition ``level`` is ``ceil(log2(n))`` for n distinct shingles."""
    words = _word_hashes(items[TEXT])
    shingle_sets = shingle(words, rules.shingle_words).as_sets()
    has_words = shingle_sets.lengths > 0
    shingle_sets = shingle_sets.take(has_words)
    factors = arrays.hash_multipliers(rules.hashes)
    min_hashes = [
        np.minimum.reduceat(shingle_sets.values * factor, shingle_sets.offsets[:-1])
        for factor in factors
    ]
    return pa.record_batch(
        {
            ITEM_ID: items[ITEM_ID].filter(has_words),
            "shingles": shingle_sets.to_binary(),
            "signature": RaggedArray(
                np.column_stack(min_hashes).ravel(),
                rules.hashes * np.arange(len(shingle_sets) + 1),
            ).to_binary(),
            "level": np.ceil(np.log2(shingle_sets.lengths)).astype(np.int32),
            "width": np.minimum(words.lengths[has_words], rules.shingle_words).astype(
                np.int32
            ),
        }
    )


class _SizePartition:
    """The sorted MinHash values for one item size class, with a bitmap prefilter that rejects most probes."""

    def __init__(self, items: np.ndarray, signatures: RaggedArray) -> None:
        order = np.argsort(signatures.values)
        self.minima = signatures.values[order]
        self.items = items[signatures.owners[order]]
        self.occupied = np.zeros(2 ** min(len(order).bit_length() + 6, 23), bool)
        self.occupied[self._slots(self.minima)] = True

    def look_up(self, min_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``min_hashes`` and the item index of every collision."""
        candidates = np.flatnonzero(self.occupied.take(self._slots(min_hashes)))
        probes, entries = arrays.find_matching_indices(
            self.minima, min_hashes[candidates]
        )
        return candidates[probes], self.items[entries]

    def _slots(self, min_hashes: np.ndarray) -> np.ndarray:
        return min_hashes.view(np.int64) & len(self.occupied) - 1


class _BenchmarkIndex:
    def __init__(self, sketches: pa.Table, rules: ContaminationConfig) -> None:
        self.rules = rules
        self.ids = sketches[ITEM_ID].combine_chunks()
        self.sets = RaggedArray.from_arrow(sketches["shingles"], np.uint64)
        signatures = RaggedArray.from_arrow(sketches["signature"], np.uint64)
        levels = sketches["level"].to_numpy()
        widths = sketches["width"].to_numpy()
        is_long = widths == rules.shingle_words

        def build_partition(mask: np.ndarray, values: RaggedArray) -> _SizePartition:
            return _SizePartition(np.flatnonzero(mask), values.take(mask))

        self.partitions = {
            int(level): build_partition(is_long & (levels == level), signatures)
            for level in np.unique(levels[is_long])
        }
        # A short item has one shingle, which is its minimum under any permutation, so it serves as the signature.
        self.short = {
            int(width): build_partition(widths == width, self.sets)
            for width in np.unique(widths[~is_long])
        }

    def search(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        words = _word_hashes(docs[TEXT])
        matches = [
            self._long_leaks(words),
            *(self._short_leaks(words, width) for width in self.short),
        ]
        rows, items, scores = map(np.concatenate, zip(*matches))
        return pa.record_batch(
            {
                DOC_ID: docs[DOC_ID].take(rows),
                ITEM_ID: self.ids.take(items),
                "containment": scores,
            }
        )

    def _long_leaks(self, words: RaggedArray) -> tuple[np.ndarray, ...]:
        """Return the document row, item index and containment of each match for items at least one shingle long."""
        shingles = shingle(words, self.rules.shingle_words)
        rows, items = self._candidates(shingles)
        sizes = self.sets.offsets[items + 1] - self.sets.offsets[items]
        overlaps = np.zeros(len(rows), np.int64)
        for start, stop in pairwise(arrays.run_offsets(rows)):
            item_shingles = self.sets.take(items[start:stop])
            overlaps[start:stop] = item_shingles.sums(
                np.isin(item_shingles.values, shingles[rows[start]])
            )
        numerator, denominator = to_fraction(self.rules.threshold).as_integer_ratio()
        is_match = overlaps * denominator >= sizes * numerator
        return rows[is_match], items[is_match], (overlaps / sizes)[is_match]

    def _short_leaks(self, words: RaggedArray, width: int) -> tuple[np.ndarray, ...]:
        """Return the document row, item index and containment (always 1) of exact matches of ``width``-word items."""
        ngrams = shingle(words, width)
        positions, items = self.short[width].look_up(ngrams.values)
        pairs = np.unique(ngrams.owner_of(positions) << 32 | items)
        return pairs >> 32, pairs & 0xFFFFFFFF, np.ones(len(pairs))

    def _candidates(self, shingles: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (document row, item index) pairs that collide in an LSH band, sorted by row.

        Windows slide over the concatenated shingles of all documents. A collision is attributed to every document that
        contains the window's minimum hash within that window.
        """
        num_levels = max(self.partitions, default=0) + 1
        padded = np.pad(shingles.values, (0, 2**num_levels))
        candidates = [np.zeros(0, np.int64)]
        for factor in arrays.hash_multipliers(self.rules.hashes):
            chunk_minima = hashes = padded * factor
            hashes[len(shingles.values) :] = np.iinfo(np.uint64).max
            for level in range(num_levels):
                # ``chunk_minima`` holds the minimum of each 2 ** level shingles. Two adjacent chunks form a window.
                if level in self.partitions:
                    windows, items = self.partitions[level].look_up(
                        np.minimum(chunk_minima[:-1], chunk_minima[1:])
                    )
                    matched_windows, rows = _find_docs_with_min_hash(
                        shingles, hashes, np.unique(windows), level
                    )
                    collision_indices, match_indices = arrays.find_matching_indices(
                        matched_windows, windows
                    )
                    candidates.append(
                        rows[match_indices] << 32 | items[collision_indices]
                    )
                chunk_minima = np.minimum(chunk_minima[:-1:2], chunk_minima[1::2])
        pairs = np.unique(np.concatenate(candidates))
        return pairs >> 32, pairs & 0xFFFFFFFF


def _find_docs_with_min_hash(
    shingles: RaggedArray, hashes: np.ndarray, windows: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (window, document row) pairs where the document has the window's minimum hash, in window order."""
    window_hashes = hashes[(windows[:, None] << level) + np.arange(2 << level)]
    window_indices, offsets = np.nonzero(
        window_hashes == window_hashes.min(axis=1, keepdims=True)
    )
    rows = shingles.owner_of((windows[window_indices] << level) + offsets)
    is_new = arrays.is_run_start(window_indices, rows)
    return windows[window_indices[is_new]], rows[is_new]
