"""Brute-force reference implementations of the corpus operators, and synthetic text generators for testing them."""

from __future__ import annotations

import random
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations, groupby


def generate_text(seed: object, num_words: int) -> str:
    """Generate words made of random letters. Texts from different seeds share no shingles."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def replace_words(text: str, seed: object, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text((seed, index), 1)
    return " ".join(words)


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    )


def find_similar_pairs(
    sets: Mapping, threshold: Fraction = Fraction(3, 4)
) -> list[tuple]:
    pairs = combinations(sorted(key for key in sets if sets[key]), 2)
    return [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def components(sets: Mapping, threshold: Fraction = Fraction(3, 4)) -> dict:
    """Map each key to the smallest key in its connected component of the Jaccard similarity graph."""
    groups = {key: {key} for key in sets}
    for a, b in find_similar_pairs(sets, threshold):
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {key: min(group) for key, group in groups.items()}


def remove_repeated_spans(
    texts: Sequence[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Deduplicate substrings of at least ``length`` bytes, returning each text's removed spans and remaining bytes."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        results.append(
            (
                [match.span() for match in re.finditer(b"\1+", mask)],
                _drop_masked_bytes(data, mask),
            )
        )
    return results


def remove_duplicate_paragraphs(
    texts: Sequence[str | None], min_words: int = 20, passage_words: int = 50
) -> list[str]:
    encoded_texts = [(text or "").encode() for text in texts]
    masks = [bytearray(len(text)) for text in encoded_texts]
    first_doc_by_ngram = {}
    paragraph_shingles = {
        (doc_id, start, end): shingles(text[start:end].decode())
        for doc_id, text in enumerate(encoded_texts)
        for start, end in _paragraph_spans(text, min_words)
    }
    duplicate_spans = [
        span
        for span, first_span in components(paragraph_shingles).items()
        if span != first_span
    ]
    for doc_id, text in enumerate(encoded_texts):
        words = list(re.finditer(rb"\S+", text.lower()))
        for ngram in zip(*(words[offset:] for offset in range(passage_words))):
            if (
                first_doc_by_ngram.setdefault(tuple(word[0] for word in ngram), doc_id)
                < doc_id
            ):
                duplicate_spans.append((doc_id, ngram[0].start(), ngram[-1].end()))
    for doc_id, start, end in duplicate_spans:
        masks[doc_id][start:end] = b"\1" * (end - start)
    return [_drop_masked_bytes(*pair).decode() for pair in zip(encoded_texts, masks)]


def _paragraph_spans(text: bytes, min_words: int) -> list[tuple[int, int]]:
    lines, spans = [
        line for line in re.finditer(b"[^\n]+\n?", text) if line[0].split()
    ], []
    for is_long, group in groupby(
        lines, lambda line: len(line[0].split()) >= min_words
    ):
        line_spans = [line.span() for line in group]
        spans += line_spans if is_long else [(line_spans[0][0], line_spans[-1][1])]
    return [
        (start, end)
        for start, end in spans
        if len(text[start:end].split()) >= min_words
    ]


def _drop_masked_bytes(data: bytes, mask: bytearray) -> bytes:
    return bytes(byte for byte, is_masked in zip(data, mask) if not is_masked)
