"""Suffix array construction by two-stage sorting.

Based on Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (SPIRE 1999), with the S/L
suffix types of Ko and Aluru (CPM 2003). Suffixes are compared on their first ``depth`` bytes, with the text treated as
zero-padded. This is enough to find duplicates of that length and bounds the work on highly repetitive text.
"""

from __future__ import annotations

import numpy as np

from riskloom.llm.arrays import (
    eight_bytes,
    lengths_to_offsets,
    is_run_start,
    ranges,
    run_offsets,
)


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions sorted by their first ``depth`` bytes, with ties in arbitrary order."""
    if not len(text):
        return np.zeros(0, np.int64)
    runs = run_offsets(text)
    symbols = text[runs[:-1]]
    # A suffix is S-type (smaller than its successor) if the run of its first byte is followed by a greater byte.
    is_s_type = np.repeat(np.append(symbols[:-1] < symbols[1:], False), np.diff(runs))
    s_suffixes = _sort_directly(
        _pack_uint64_words(text, depth), np.flatnonzero(is_s_type), depth
    )
    return _induced_sort(
        text, s_suffixes, run_starts=np.repeat(runs[:-1], np.diff(runs))
    )


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and the previous one, capped at ``depth``."""
    words = _pack_uint64_words(text, depth)
    lcp = np.full(len(suffixes), depth)
    lcp[:1] = 0
    byte_limits = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    ranks = np.arange(1, len(suffixes))
    previous = suffixes[:-1]
    current = suffixes[1:]
    for offset in range(0, depth, 8):
        diff_bits = words[offset:][previous] ^ words[offset:][current]
        mismatches = np.flatnonzero(diff_bits)
        matches = np.flatnonzero(diff_bits == 0)
        lcp[ranks[mismatches]] = (
            offset
            + 8
            - np.searchsorted(byte_limits, diff_bits[mismatches], side="right")
        )
        ranks = ranks[matches]
        previous = previous[matches]
        current = current[matches]
    lcp[1:] = np.minimum(lcp[1:], len(text) - np.maximum(suffixes[:-1], suffixes[1:]))
    return np.minimum(lcp, depth)


def _pack_uint64_words(text: np.ndarray, depth: int) -> np.ndarray:
    return eight_bytes(text, padding=depth).astype(np.uint64)


def _sort_directly(words: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes eight bytes at a time, re-sorting only the tied runs whose next eight bytes differ."""
    suffixes = suffixes[np.argsort(words[suffixes])]
    ranks = np.arange(len(suffixes))
    is_boundary = is_run_start(words[suffixes])
    for offset in range(8, depth, 8):
        tied = np.flatnonzero(~is_boundary | ~np.roll(is_boundary, -1))
        ranks = ranks[tied]
        is_boundary = is_boundary[tied]
        keys = words[offset:][suffixes[ranks]]
        run_ids = np.cumsum(is_boundary)
        needs_sort = np.zeros(len(ranks) + 1, bool)
        needs_sort[run_ids[is_run_start(keys) & ~is_boundary]] = True
        to_sort = np.flatnonzero(needs_sort[run_ids])
        order = to_sort[np.lexsort((keys[to_sort], run_ids[to_sort]))]
        suffixes[ranks[to_sort]], keys[to_sort] = suffixes[ranks[order]], keys[order]
        is_boundary |= is_run_start(keys)
    return suffixes


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, run_starts: np.ndarray
) -> np.ndarray:
    """Induce the full suffix order from the sorted S-type suffixes.

    First-byte buckets are scanned in ascending order, and each suffix enqueues its predecessor if that belongs to a
    later bucket. A bucket holds its queued suffixes, then the rest of their equal-byte runs from right to left, and
    then its S-type suffixes.
    """
    queues: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(256)]
    queues[text[-1]].append(np.array([len(text) - 1]))
    s_offsets = lengths_to_offsets(np.bincount(text[s_suffixes], minlength=256))
    buckets = []
    for byte in np.flatnonzero(np.bincount(text)):
        queued = np.concatenate(queues[byte])
        lengths = queued - run_starts[queued] + 1
        steps_back = ranges(np.zeros_like(lengths), lengths)
        l_suffixes = (np.repeat(queued, lengths) - steps_back)[
            np.argsort(steps_back, kind="stable")
        ]
        buckets.append(
            np.concatenate(
                [l_suffixes, s_suffixes[s_offsets[byte] : s_offsets[byte + 1]]]
            )
        )

        predecessors = buckets[-1][buckets[-1] > 0] - 1
        predecessors = predecessors[text[predecessors] > byte]
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        for group in np.split(predecessors, run_offsets(text[predecessors])[1:])[:-1]:
            queues[text[group[0]]].append(group)
    return np.concatenate(buckets)
