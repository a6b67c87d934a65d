from __future__ import annotations

import random

import pytest

from riskloom.llm.decontamination import (
    ContaminationConfig,
    contamination_report,
    drop_contaminated,
    find_contamination,
)
from tests.llm.brute_force import replace_words, generate_text, shingles
from tests.support import collect_column

ITEM_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("index_bytes", [ContaminationConfig.index_bytes, 30_000])
def test_matches_brute_force_across_item_sizes(corpus, table, index_bytes):
    rng = random.Random(7)
    items = [
        generate_text(("item", size), size)
        for size in [*range(5, 40), 68, 69, 150, 600]
    ]
    texts = []
    for n, item in enumerate(items * 8):
        words = item.split()
        leaked_text = rng.choice(
            [
                item,
                replace_words(item, n, 1),
                " ".join(words[: 4 + round((len(words) - 4) * 0.75)]),
            ]
        )
        texts.append(
            f"{generate_text(n, rng.randrange(300))} {leaked_text} {generate_text(-n, rng.choice([0, 200]))}"
        )
    texts += [f"{generate_text('long', 100_000)} {items[9]}", items[0]]
    item_shingles = list(map(shingles, items))
    doc_shingles = list(map(shingles, texts))
    overlaps = [
        (d, i, len(item & doc) / len(item))
        for d, doc in enumerate(doc_shingles)
        for i, item in enumerate(item_shingles)
    ]
    matches_df = find_contamination(
        corpus(texts),
        table(enumerate(items), ITEM_SCHEMA),
        ContaminationConfig(index_bytes=index_bytes),
    )
    assert sorted(matches_df.collect()) == [
        overlap for overlap in overlaps if overlap[2] >= 0.75
    ]


def test_matching_ignores_case_and_punctuation_and_handles_edge_case_items(
    corpus, table
):
    item = "What is the capital of Österreich in 1920?"
    benchmark = table(
        [(1, item), (1, item), (None, item), (2, None), (3, "?!"), (4, "the capital")],
        ITEM_SCHEMA,
    )
    quiz = "Quiz: WHAT is “the capital”\nof österreich, in 1920 — Wien"
    docs = corpus([quiz, "The capital.", "the capital of", None, "the old capital"])
    assert contamination_report(docs, benchmark).orderBy("doc_id").collect() == [
        (0, True, 3, 1.0, [1, 4]),
        (1, True, 1, 1.0, [4]),
        (2, True, 1, 1.0, [4]),
        (3, False, 0, 0.0, []),
        (4, False, 0, 0.0, []),
    ]
    assert collect_column(drop_contaminated(docs, benchmark), "doc_id", "doc_id") == [
        3,
        4,
    ]
    assert drop_contaminated(docs, table([], ITEM_SCHEMA)).count() == 5


def test_detects_same_item_in_consecutive_documents(corpus, table):
    items = [generate_text(("item", n), 37) for n in range(300)]
    texts = [
        text
        for n, item in enumerate(items)
        for text in (
            f"{generate_text(n, n)} {item}",
            f"{item} {generate_text(~n, 150)}",
        )
    ]
    matches_df = find_contamination(
        corpus(texts).coalesce(1), table(enumerate(items), ITEM_SCHEMA)
    )
    assert sorted(matches_df.collect()) == [
        (doc_id, doc_id // 2, 1.0) for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize("longest", [4, 6])
def test_detects_items_shorter_than_a_shingle_in_longer_documents(
    corpus, table, longest
):
    # The question and the surrounding quiz text are synthetic.
    items = [
        *(
            " ".join(f"w{size}x{n}" for n in range(size))
            for size in range(1, longest + 1)
        ),
        "天空是什么颜色？",
    ]
    texts = [
        f"{generate_text(n, 40)} {item} {generate_text(~n, n % 2 * 40)}"
        for n, item in enumerate(items[:-1])
    ]
    texts.append(f"{generate_text('quiz', 10)} 问题：{items[-1]}答案：蓝色。")
    near_misses = [
        "w2x1 w2x0",
        "w3x0 w3x1 and w3x2",
        f"{generate_text(1, 9)} w4x0 w4x1",
        f"w4x2 w4x3 {generate_text(2, 9)}",
        "w3x0",
    ]
    matches_df = find_contamination(
        corpus(texts + near_misses).coalesce(1), table(enumerate(items), ITEM_SCHEMA)
    )
    assert sorted(matches_df.collect()) == [(n, n, 1.0) for n in range(len(items))]
