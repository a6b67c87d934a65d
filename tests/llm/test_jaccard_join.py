from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from riskloom.llm.arrays import RaggedArray, lengths_to_offsets
from riskloom.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from riskloom.llm.overlaps import SetSimilarityJoin, overlap_counts
from tests.llm import brute_force
from tests.llm.brute_force import replace_words, generate_text, shingles
from tests.support import collect_column


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return a shuffled test corpus.

    Covers exact duplicates, near duplicates around the threshold, a chain of transitive matches, a shared passage with
    suffixes of varying length, and edge cases.
    """
    base = generate_text("base", 80)
    passage = generate_text("passage", 64)
    chain_words = generate_text("chain", 300).split()
    samples = [
        *[generate_text("copied", 30)] * 40,
        *(replace_words(base, seed, seed % 4) for seed in range(60)),
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 240, 7)),
        *(
            f"{passage} {generate_text(suffix_length, suffix_length)}"
            for suffix_length in range(2, 40)
        ),
        *(
            " ".join(random.Random(seed).choices("ab", k=seed % 40))
            for seed in range(60)
        ),
        None,
        "",
        " \t\n",
        "Two words",
        "two\x0bWORDS ",
        "two words too",
        "É",
        "é",
        "a\0",
        "a",
        "x" * 5_000,
        "x" * 5_001,
    ]
    random.Random(1).shuffle(samples)
    return samples


def assert_components_match_brute_force(
    join: JaccardJoin, texts, threshold=Fraction(3, 4), width=5
) -> None:
    sets = {doc_id: shingles(text, width) for doc_id, text in enumerate(texts)}
    component_ids = brute_force.components(sets, threshold)
    assert sorted(join.components().collect()) == [
        (doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets
    ]


def test_components_pairs_and_membership_match_brute_force(corpus, texts, small_blocks):
    join = JaccardJoin.of(corpus(texts))
    sets = [shingles(text) for text in texts]
    assert_components_match_brute_force(join, texts)

    representatives = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    assert (
        collect_column(join.membership(), "representative_id", "doc_id")
        == representatives
    )
    assert sorted(join.pairs().collect()) == [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in brute_force.find_similar_pairs(
            {doc_id: sets[doc_id] for doc_id in representatives}
        )
    ]


def test_custom_threshold_and_shingle_size_on_large_table_code_paths(
    corpus, texts, small_blocks, as_if_large
):
    join = JaccardJoin.of(corpus(texts[:80]), threshold=0.6, shingle_words=3)
    assert_components_match_brute_force(join, texts[:80], Fraction(3, 5), 3)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(corpus):
    words = generate_text(1, 8).split()
    other_words = generate_text(2, 104).split()
    long_text = generate_text(3, 60_000)
    docs = corpus(
        [
            " ".join(words),
            " ".join(words[:7]),
            " ".join(other_words),
            " ".join(other_words[:78]),
            long_text,
            replace_words(long_text, 1, 500),
            long_text[:200_000] + generate_text(4, 30_000),
        ]
    )
    assert collect_column(drop_near_duplicates(docs), "doc_id", "doc_id") == [
        0,
        2,
        3,
        4,
        6,
    ]


def test_tile_rows_per_document_are_bounded_for_large_near_duplicate_cluster(
    corpus, small_blocks, monkeypatch
):
    tile_sizes = []
    original_multiply = SetSimilarityJoin._multiply

    def multiply_spy(join, tiles, *args):
        tile_sizes.extend(size for _, size in tiles.groupBy("tile").count().collect())
        return original_multiply(join, tiles, *args)

    monkeypatch.setattr(SetSimilarityJoin, "_multiply", multiply_spy)
    docs = corpus(
        replace_words(generate_text("base", 100), seed, 1) for seed in range(600)
    )
    assert set(
        collect_column(JaccardJoin.of(docs).components(), "component_id", "doc_id")
    ) == {0}
    assert sum(tile_sizes) < 4 * 600 and max(tile_sizes) < 40


def test_overlap_counts_sums_dense_and_sparse_columns():
    incidence = np.random.default_rng(3).random((70, 9_000)) < np.linspace(0, 1, 9_000)
    rows = RaggedArray(
        np.nonzero(incidence)[1].astype(np.uint64),
        lengths_to_offsets(incidence.sum(axis=1)),
    )
    assert np.array_equal(
        overlap_counts(rows), np.triu(incidence.astype(int) @ incidence.T, 1)
    )


def test_rejects_out_of_range_threshold(corpus):
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin.of(corpus([]), threshold=0)
