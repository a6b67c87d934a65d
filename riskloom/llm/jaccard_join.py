"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Pairwise overlap counts are the product of the document-by-shingle incidence matrix and its transpose. Set size bounds
restrict the computation to blocks of that product that can contain a match (Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection", WWW 2008). With each row's shingles sorted by ascending frequency and threshold ``t``:

- Prefix filter: matching rows share a shingle at which each still has at least a fraction ``t`` of its shingles
  remaining. Most rows have only unique shingles in that prefix and are pruned. Common lines and passages sort last and
  generate no candidates.
- Positional filter: a row of size ``n`` with ``r`` shingles remaining can only match rows of size at most
  ``r * (1 + t) / t - n``.

Rows that share a prefix shingle are grouped by the first document containing it, and ``overlaps`` computes the product
within each group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import RaggedArray
from riskloom.llm.blocks import TextBlocks
from riskloom.llm.census import KeyCounts
from riskloom.llm.documents import DOC_ID, TEXT, store, select_texts, exclude_documents
from riskloom.llm.overlaps import (
    SET_SCHEMA,
    Memberships,
    SetSimilarityJoin,
    to_fraction,
    build_set_table,
)
from riskloom.llm.shingles import SHINGLE_WORDS, find_words, shingle

THRESHOLD = 0.75


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity at or above the threshold.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle yields a single
    shingle; a null or blank text yields none and never matches. Shingles are compared by 64-bit hash. See
    ``documents`` for how other edge cases are handled.
    """

    sizes: DataFrame
    sets: SetSimilarityJoin

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        threshold: float = THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
    ) -> JaccardJoin:
        ratio = to_fraction(threshold)
        scan = partial(_IncidenceScan, threshold=ratio, shingle_words=shingle_words)
        rows = store(TextBlocks.of(select_texts(docs)).census(scan, SET_SCHEMA))
        return cls(
            rows.select("item", "size"),
            SetSimilarityJoin.of(rows.filter("fingerprint IS NOT NULL"), ratio),
        )

    def components(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
        return self._per_document(self.sets.components(), "component_id")

    def membership(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``representative_id``, the smallest id with identical shingles."""
        return self._per_document(self.sets.membership(), "representative_id")

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives: ``left_id`` < ``right_id``, ``overlap`` and ``similarity``.

        A cluster of ``n`` near duplicates yields up to ``n * (n - 1) / 2`` pairs. ``components`` avoids that cost.
        """
        return self.sets.pairs().toDF("left_id", "right_id", "overlap", "similarity")

    def _per_document(self, labels: DataFrame, label_col: str) -> DataFrame:
        labelled = self.sizes.join(
            labels.toDF("item", label_col).hint("merge"), "item", "left"
        )
        return labelled.select("item", "size", F.coalesce(label_col, "item")).toDF(
            DOC_ID, "n_shingles", label_col
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Documents without words are all kept."""
    components = JaccardJoin.of(docs, threshold, shingle_words).components()
    return exclude_documents(
        docs, components.filter(F.col("component_id") != F.col(DOC_ID))
    )


class _IncidenceScan:
    """Convert a block of documents to rows of the incidence matrix."""

    def __init__(
        self, block: pa.Table, threshold: Fraction, shingle_words: int
    ) -> None:
        self.ids = block[DOC_ID].to_numpy()
        self.threshold = threshold
        self.sets = shingle(
            find_words(RaggedArray.from_arrow(block[TEXT])).hashes, shingle_words
        ).as_sets()
        self.keys, self.holders = self.sets.values, self.sets.owners

    def resolve(self, key_counts: KeyCounts) -> Iterator[pa.Table]:
        numerator, denominator = self.threshold.as_integer_ratio()
        sizes = self.sets.lengths
        is_candidate = (sizes > 0) & (
            self.sets.sums(key_counts.counts > 1) * denominator >= sizes * numerator
        )
        yield pa.table({"item": self.ids[~is_candidate], "size": sizes[~is_candidate]})

        sets = self.sets.take(is_candidate)
        counts, group_ids = (
            values[is_candidate[self.holders]] for values in key_counts
        )
        rows, remaining = sets.owners, sets.remaining
        set_sizes = sets.lengths[rows]
        # Sets are sorted by hash, so a stable sort breaks ties consistently across all of them.
        frequency_order = np.argsort(rows << 32 | counts, kind="stable")
        is_join_key = (counts[frequency_order] > 1) & (
            remaining * denominator >= set_sizes * numerator
        )
        max_partner_sizes = (
            remaining[is_join_key] * (numerator + denominator) // numerator
            - set_sizes[is_join_key]
        )
        memberships = Memberships(
            rows[is_join_key],
            group_ids[frequency_order[is_join_key]],
            max_partner_sizes,
        )
        yield build_set_table(self.ids[is_candidate], sets, counts > 1, memberships)
