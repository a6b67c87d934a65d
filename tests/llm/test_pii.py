"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re

from riskloom.llm.pii import BASE_KINDS, detect_pii, redact
from tests.support import collect_column


def found(corpus, *texts) -> list[list[tuple[str, str]]]:
    spans = collect_column(detect_pii(corpus(texts)), "spans", "doc_id")
    return [
        [(span.kind, text[span.start : span.end]) for span in doc_spans]
        for text, doc_spans in zip(texts, spans)
    ]


def reference_base_spans(text: str) -> list[tuple[str, int, int]]:
    def reversed_digits(match: str) -> list[int]:
        return [int(char) for char in reversed(match) if char.isdigit()]

    def passes_luhn(match: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed_digits(match))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(reversed_digits(match)) <= 19
            and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(reversed_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_regex_reference_on_random_text(corpus):
    fragments = [
        *"0123456789",
        *"..  --+@()\n😀a",
        "255",
        "256",
        ".1.",
        "+1",
        "4111111111111111",
        "x@y.z",
        "0000",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(4_000)]
    spans = collect_column(detect_pii(corpus(texts)), "spans", "doc_id")
    base_spans = [
        [span[:3] for span in doc_spans if span.kind in BASE_KINDS]
        for doc_spans in spans
    ]
    assert base_spans == [reference_base_spans(text) for text in texts]
    assert {span[0] for doc_spans in base_spans for span in doc_spans} == set(
        BASE_KINDS
    )


def test_validates_candidates_by_checksum_and_format(corpus):
    assert found(
        corpus,
        "pay 4111 1111 1111 1111, not 4111 1111 1111 1112",
        "to GB82 WEST 1234 5698 7654 32 or BE68 5390 0754 7034 ASAP, not GB83WEST12345698765432",
        "room 12345 4111111111111111",
        "from 2001:db8::1 at 20:15:00, not 1.2.3.256",
    ) == [
        [("card", "4111 1111 1111 1111")],
        [("iban", "GB82 WEST 1234 5698 7654 32"), ("iban", "BE68 5390 0754 7034")],
        [("embedded_card", "4111111111111111")],
        [("ipv6", "2001:db8::1")],
    ]


def test_context_enables_low_confidence_spans_and_never_drops_base_spans(corpus):
    assert found(
        corpus,
        "SSN: 219-09-9999",
        "part 219-09-9999",
        "Call (202) 555-0143",
        "call +1 (202) 555-0143",
    ) == [
        [("ssn", "219-09-9999")],
        [],
        [("local_phone", "(202) 555-0143")],
        [("phone", "+1 (202) 555-0143")],
    ]
    spans = collect_column(
        detect_pii(corpus(["host 10.0.0.1", "10.0.0.1", "version 10.0.0.1"])),
        "spans",
        "doc_id",
    )
    assert [span.score for (span,) in spans] == [0.9, 0.6, 0.3]


def test_long_inputs_are_fully_scanned_in_linear_time(corpus):
    texts = [
        "a" * 500_000 + " @ me@mail.example",
        "7" * 500_000 + ".1.2 10.0.0.1",
        "1.2.3." + "9" * 9_000,
        None,
        "",
    ]
    assert found(corpus, *texts) == [
        [("email", "me@mail.example")],
        [("ip", "10.0.0.1")],
        [],
        [],
        [],
    ]


def test_redaction_merges_overlaps_and_preserves_nulls(corpus):
    docs = corpus(["é me@10.0.0.1, +49 30 5550 1234.", "clean", None])
    assert collect_column(redact(docs), "text", "doc_id") == [
        "é [EMAIL], [PHONE].",
        "clean",
        None,
    ]


def test_redaction_updates_n_chars(table):
    docs = table(
        [(0, "é me@mail.example", 17), (1, "clean", 5), (2, None, 0)],
        "doc_id int, text string, n_chars long",
    )
    redacted_df = redact(docs)
    assert redacted_df.dtypes == docs.dtypes and collect_column(
        redacted_df, "n_chars", "doc_id"
    ) == [9, 5, 0]
