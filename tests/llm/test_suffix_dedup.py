from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm import suffix_dedup
from riskloom.llm.blocks import BLOCK_BYTES_CONF, TextBlocks
from riskloom.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.brute_force import replace_words, generate_text, remove_repeated_spans


def assert_equals_brute_force(corpus, texts, length=100) -> None:
    rows = (
        suffix_dedup.remove_duplicate_substrings(corpus(texts), length)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.spans, row.kept) for row in rows] == remove_repeated_spans(
        texts, length
    )
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 6, b"b" * 11]), max_size=30
    ),
    st.integers(1, 400),
)
def test_suffix_array_is_sorted_and_lcp_array_is_correct(fragments, depth):
    data = b"".join(fragments)
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [data[start : start + depth] for start in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffix_array) == list(range(len(data))) and padded == sorted(padded)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(text, suffix_array, depth).tolist() == expected_lcp


def test_handles_duplicates_overlaps_and_boundaries(corpus, small_blocks):
    base = generate_text("base", 200)
    digits = "".join(map(str, range(1_000, 1_100)))
    texts = [
        None,
        "",
        "short",
        "short",
        base,
        base,
        replace_words(base, 1, 5),
        f"{generate_text(1, 30)} {base[300:700]} {generate_text(2, 30)}",
        digits[:100],
        f"<{digits[:99]}>",
        f"<{digits[:100]}>",
        digits[200:260],
        digits[260:320],
        digits[200:320],
        "a" * 100,
        "b" * 101,
        "ab" * 400,
        "€" * 90,
        generate_text(3, 40) * 3,
        "é" + digits[100:200],
        "è" + digits[100:200],
        "ũ" + digits[100:200],
        "\0" * 150,
        "z" * 100_000,
        generate_text(4, 20_000),
        generate_text(4, 20_000)[7:],
    ]
    assert_equals_brute_force(corpus, texts)


@pytest.mark.parametrize("length", [8, 21])
def test_handles_hot_keys_from_two_letter_alphabet(corpus, small_blocks, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", [9, 1], k=rng.randrange(400))) for _ in range(300)
    ]
    assert_equals_brute_force(corpus, texts, length)


def test_frequent_substrings_are_deduplicated_exactly_without_group_skew(
    corpus, setting
):
    setting(BLOCK_BYTES_CONF, 30_000)
    phrase = generate_text("phrase", 13)[:95]
    passage = generate_text("passage", 40)
    texts = [
        f"{generate_text(n, 15)} {(phrase, passage, replace_words(passage, n, 1))[n % 3]} {generate_text(-n, 15)}"
        for n in range(1_500)
    ]
    assert_equals_brute_force(corpus, texts)

    blocks = TextBlocks.of(
        corpus(texts).selectExpr("doc_id", "0L AS start", "binary(text)")
    )
    group_sizes_df = (
        suffix_dedup._route_windows(blocks, 100)
        .dropna(subset="group")
        .groupBy("group")
        .agg(F.sum(F.length("text")))
    )
    assert max(size for _, size in group_sizes_df.collect()) < 0.1 * sum(
        map(len, texts)
    )


@pytest.mark.parametrize(
    "text", ["=" * 400, "buy now " * 300], ids=["one_byte", "eight_bytes"]
)
def test_handles_periodic_text_across_document_boundaries(corpus, text):
    assert_equals_brute_force(
        corpus,
        [
            text,
            text,
            text,
            text[:160],
            generate_text(1, 30),
            text + text,
            text[:99],
            text,
        ],
    )
