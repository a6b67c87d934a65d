from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from riskloom.llm.census import (
    COUNT_CEILING,
    MAX_DIRECT_BLOCKS,
    MAX_DIRECT_BLOCKS_CONF,
    REQUEST_SCHEMA,
    DistributedKeyCounter,
)
from riskloom.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.brute_force import generate_text, remove_repeated_spans
from tests.support import collect_column

NUM_BLOCKS = 23


@pytest.fixture(scope="module")
def blocks() -> list[np.ndarray]:
    """Return one empty block, plus blocks with unique keys, keys shared by a few blocks and a hot key common to all."""
    rng = np.random.default_rng(5)
    key_pool = np.append(
        np.array([0, 2**64 - 1], np.uint64),
        rng.integers(2**64, size=5_000, dtype=np.uint64),
    )
    nonempty_blocks = [
        np.append(rng.choice(key_pool, 400), np.repeat(key_pool[:2], [1, 300]))
        for _ in range(NUM_BLOCKS - 1)
    ]
    return [key_pool[:0], *nonempty_blocks]


@pytest.mark.parametrize("width", [1, 5])
def test_key_counts_match_brute_force_with_and_without_relays(spark, blocks, width):
    counts, anchors = Counter(), {}
    for block_id, keys in enumerate(blocks):
        counts.update(
            {
                key: min(count, COUNT_CEILING)
                for key, count in Counter(keys.tolist()).items()
            }
        )
        for position, key in enumerate(keys.tolist()):
            anchors.setdefault(key, block_id << 16 | position)

    key_counter = DistributedKeyCounter(NUM_BLOCKS, width)
    requests = [
        key_counter.ask(block_id, keys, np.arange(len(keys)))
        for block_id, keys in enumerate(blocks)
    ]
    assert max(map(len, requests)) == (NUM_BLOCKS if width == 1 else width)
    responses = key_counter.answer(
        spark.createDataFrame(pa.concat_tables(requests), REQUEST_SCHEMA)
    ).toArrow()
    for block_id, keys in enumerate(blocks):
        result = key_counter.tally(
            keys, responses.filter(pc.field("sender") == block_id)
        )
        assert result.counts.tolist() == [counts[key] for key in keys.tolist()]
        assert result.anchors.tolist() == [
            anchors[key] if counts[key] > 1 else -1 for key in keys.tolist()
        ]


def test_relays_are_used_above_max_direct_blocks(spark):
    assert [
        DistributedKeyCounter.of(spark, num_blocks).width
        for num_blocks in (1, MAX_DIRECT_BLOCKS, MAX_DIRECT_BLOCKS + 1, 25_000_000)
    ] == [
        1,
        1,
        129,
        5_000,
    ]


def test_substring_deduplication_with_relays_matches_brute_force(
    corpus, small_blocks, setting
):
    setting(MAX_DIRECT_BLOCKS_CONF, 2)
    texts = [
        None,
        *(
            f"{generate_text(n, 60)} {generate_text(('passage', n % 25), 30)}"
            for n in range(60)
        ),
    ]
    assert collect_column(
        remove_duplicate_substrings(corpus(texts)), "kept", "doc_id"
    ) == [remaining for _, remaining in remove_repeated_spans(texts, 100)]
