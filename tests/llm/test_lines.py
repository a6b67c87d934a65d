"""Tests for the line-level operators: per-host quality filtering and cross-site boilerplate removal."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from riskloom.llm.line_dedup import (
    BoilerplateDetector,
    BoilerplateConfig,
    find_boilerplate_lines,
)
from riskloom.llm.lines import hash_lines
from riskloom.llm.quality import QualityFilter, text_statistics
from tests.llm.brute_force import generate_text
from tests.support import collect_by_key, collect_column


@pytest.fixture(scope="module")
def pages(table):
    return lambda rows: table(
        ((n, *row) for n, row in enumerate(rows)),
        "doc_id bigint, source string, text string",
    )


def reference_text_statistics(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_python_reference(corpus):
    rng, fragments = random.Random(4), [
        "a ",
        "a ",
        "b ",
        "A ",
        "ab",
        "\n",
        "\n",
        "\r",
        "\x0b",
        " ",
        "😀",
        "#",
        "<",
    ]
    texts = [None, "a a a", "a a a a", generate_text(1, 20_000) * 2, "x\n" * 50_000]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(500)]
    rows = text_statistics(corpus(texts)).orderBy("doc_id").collect()
    assert [row[1:] for row in rows] == [
        reference_text_statistics(text or "") for text in texts
    ]


def test_removes_template_lines_per_host_and_rejects_depleted_documents(
    pages, as_if_large
):
    footer = generate_text("footer", 60)
    bodies = [generate_text(n, 80) for n in range(40)]
    docs = pages(
        [
            *(("big", f"{bodies[n]}\n {footer}\tPage {n}") for n in range(10)),
            ("big", f"{generate_text(99, 20)}\n{footer} page 10"),
            *(("big", bodies[n]) for n in range(11, 30)),
            ("other", f"{footer} page 1"),
            (None, f"{footer} page 1"),
            ("big", None),
            ("big", generate_text(98, 49)),
            *(("small", f"Home\n\n{bodies[n]}") for n in range(34, 38)),
            ("spam", "\n".join(["buy it now"] * 30)),
        ]
    )
    quality_filter = QualityFilter.of(docs)
    report = collect_by_key(quality_filter.report(), "doc_id")
    assert [doc_id for doc_id in sorted(report) if report[doc_id].n_template_lines] == [
        *range(11),
        *range(34, 38),
    ]
    assert [doc_id for doc_id in sorted(report) if report[doc_id].depleted] == [10]
    assert [doc_id for doc_id in sorted(report) if report[doc_id].base_failed] == [
        32,
        33,
        38,
    ]
    cleaned = collect_by_key(quality_filter.cleaned(), "doc_id")
    assert (
        set(report) - set(cleaned)
        == {doc_id for doc_id in report if not report[doc_id].kept}
        == {10, 32, 33, 38}
    )
    assert (cleaned[0].text, cleaned[30].text, cleaned[34].text) == (
        bodies[0],
        f"{footer} page 1",
        f"\n{bodies[34]}",
    )


def test_boilerplate_counts_sites_rather_than_documents(pages, as_if_large):
    docs = pages(
        [
            ("a", "Accept cookies\nfirst"),
            ("b", "second\n\n accept\tCOOKIES \r"),
            ("c", "accept cookies\n"),
            (None, "accept cookies\nlocal\naccept cookies"),
            *[("a", "local")] * 20,
            ("b", "local"),
            ("c", None),
            ("c", ""),
        ]
    )
    detector = BoilerplateDetector.of(docs, BoilerplateConfig(min_sites=3))
    report = detector.report().orderBy("doc_id").collect()
    assert [row[1:] for row in report[:4]] == [
        (2, 1, "first"),
        (2, 1, "second\n"),
        (1, 1, ""),
        (3, 2, "local"),
    ]
    assert [row[1:] for row in report[4:]] == [
        *[(1, 0, "local")] * 21,
        (0, 0, None),
        (0, 0, ""),
    ]
    assert collect_column(detector.cleaned(), "doc_id", "doc_id") == [
        0,
        1,
        *range(3, 27),
    ]
    keep_first_df = BoilerplateDetector.of(
        docs, BoilerplateConfig(min_sites=3, keep_first=True)
    ).cleaned()
    assert collect_column(keep_first_df, "text", "doc_id")[:2] == [
        "Accept cookies\nfirst",
        "second\n",
    ]


def test_site_counts_near_threshold_are_exact(pages):
    site_counts = [3, *range(990, 1_010), 3_000]
    docs = pages(
        (f"site{site}", "\n".join(f"on {n}" for n in site_counts if site < n))
        for site in range(3_000)
    )
    rows = find_boilerplate_lines(
        hash_lines(docs), BoilerplateConfig(min_sites=1_000, sketch_bits=8)
    ).collect()
    assert sorted(row.n_sites for row in rows if row.is_exact) == list(
        range(1_000, 1_010)
    )
    assert [row.n_sites for row in rows if not row.is_exact] == [
        pytest.approx(3_000, rel=0.25)
    ]


def test_cleans_document_with_many_boilerplate_lines(pages):
    docs = pages([("a", "menu\nown\n" * 100_000), ("b", "menu")])
    assert collect_column(
        BoilerplateDetector.of(docs, BoilerplateConfig(min_sites=2)).cleaned(),
        "text",
        "doc_id",
    ) == ["own\n" * 100_000]
