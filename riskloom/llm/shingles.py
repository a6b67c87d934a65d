"""Vectorized 64-bit hashing of words and word shingles for batches of texts."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import (
    GOLDEN,
    RaggedArray,
    eight_bytes,
    mix64,
    hash_multipliers,
    lengths_to_offsets,
    split_by_weight,
    ranges,
)

SHINGLE_WORDS = 5

# Hash texts in batches of about this size so that the working arrays fit in the CPU cache.
BATCH_BYTES = 2**18

SPACE = ord(" ")


def _build_translation_table(is_word_byte: Callable[[bytes], bool]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps non-word bytes to spaces."""
    return bytes(
        code if is_word_byte(bytes([code])) else SPACE for code in range(256)
    ).lower()


NON_SPACE = _build_translation_table(lambda byte: not byte.isspace())
# These two tables treat all non-ASCII bytes as letters, so they expect the output of ``normalize_texts``.
LETTERS = _build_translation_table(lambda byte: byte.isalpha() or not byte.isascii())
LETTERS_AND_DIGITS = _build_translation_table(
    lambda byte: byte.isalnum() or not byte.isascii()
)


class Words(NamedTuple):
    """One row of word hashes per text, plus each word's byte offsets in the concatenated texts."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


def normalize_texts(texts: pa.Array) -> RaggedArray:
    """Lowercase texts and replace non-ASCII punctuation and symbols with spaces, preserving character positions."""
    return RaggedArray.from_arrow(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\p{L}\p{M}]", " ")
    )


def find_words(texts: RaggedArray, alphabet: bytes = NON_SPACE) -> Words:
    """Find and hash the words in each text, where a word is a maximal run of bytes in ``alphabet``."""
    results = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for batch in split_by_weight(texts.lengths, BATCH_BYTES):
        offsets = texts.offsets[batch.start : batch.stop + 1]
        data = np.frombuffer(
            texts.values[offsets[0] : offsets[-1]].tobytes().translate(alphabet),
            np.uint8,
        )
        in_word = data != SPACE
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets - offsets[0]] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        results.append(
            (_hash_words(data, starts, ends), starts + offsets[0], ends + offsets[0])
        )
    hashes, starts, ends = map(np.concatenate, zip(*results))
    return Words(
        RaggedArray(hashes, np.searchsorted(starts, texts.offsets)), starts, ends
    )


def shingle(words: RaggedArray, width: int = SHINGLE_WORDS) -> RaggedArray:
    """Hash each row's shingles of ``width`` words, in order. A non-empty row with fewer words yields one shingle."""
    remaining = words.remaining
    sums = np.zeros(len(words.values), np.uint64)
    for offset, factor in enumerate(hash_multipliers(width)):
        shifted = words.values[offset:]
        sums[: len(shifted)] += np.where(
            remaining[: len(shifted)] > offset, shifted * factor, 0
        )
    is_shingle_start = remaining >= width
    is_shingle_start[words.offsets[:-1][words.lengths > 0]] = True
    return RaggedArray(mix64(sums), words.offsets).keep(is_shingle_start)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte chunks, each mixed with its distance from the word's end."""
    chunk_counts = (ends - starts + 7) // 8
    positions = np.repeat(starts, chunk_counts) + 8 * ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    remaining = (np.repeat(ends, chunk_counts) - positions).astype(np.uint64)
    chunks = RaggedArray(
        eight_bytes(data)[positions] >> 8 * (8 - np.minimum(remaining, 8)),
        lengths_to_offsets(chunk_counts),
    )
    return chunks.sums(mix64(chunks.values + remaining * GOLDEN))
