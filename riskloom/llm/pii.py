"""Detect PII: regexes find candidate spans, validators confirm them, and context words adjust their scores."""

from __future__ import annotations

import ipaddress
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskloom.llm.documents import DOC_ID, LENGTH, TEXT, valid_utf8_text

MIN_SCORE = 0.5

CONTEXT_CHARS = 48
SUPPORT, DOUBT = 0.3, 0.3
# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "version build release order invoice serial isbn sku tracking".split()
)

# IBAN (ISO 13616) lengths for the most common countries. Other countries may have any length from 15 to 34.
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "DE": 22,
    "DK": 18,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "IE": 22,
    "IT": 27,
    "LU": 20,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "SE": 24,
}

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"


class Span(NamedTuple):
    """A PII match. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detector for one kind of PII. Matches are leftmost and non-overlapping, and invalid ones are not retried.

    ``clue`` is a cheap RE2 prefilter that any text containing this kind must match; other texts are skipped.
    Spans of a ``base`` kind are always reported. Others need the minimum score and must not lie within a base span.
    """

    kind: str
    clue: str
    pattern: str
    is_valid: Callable[[str], bool]
    score: float
    supporting_words: str
    base: bool = False

    def find(self, text: str) -> Iterator[Span]:
        supporting_words = set(self.supporting_words.split())
        for match in re.finditer(self.pattern, text):
            if self.is_valid(match[0]):
                start, end = match.span()
                context = f"{text[max(start - CONTEXT_CHARS, 0):start]} {text[end:end + CONTEXT_CHARS]}"
                words = set(re.findall(r"\w+", context.lower()))
                adjustment = SUPPORT * bool(words & supporting_words) - DOUBT * bool(
                    words & NEGATIVE_CONTEXT_WORDS
                )
                yield Span(
                    self.kind,
                    start,
                    end,
                    round(min(max(self.score + adjustment, 0.0), 1.0), 6),
                )


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(code: str) -> bool:
    return int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97 == 1


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_ipv6(text: str) -> bool:
    try:
        return ipaddress.IPv6Address(text) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


def _is_card(text: str) -> bool:
    return 12 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_iban(text: str) -> bool:
    return 15 <= len(code := text.replace(" ", "")) <= 34 and passes_mod_97(code)


def _is_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _with_word_boundaries(pattern: str) -> str:
    return rf"(?<![A-Za-z0-9])(?:{pattern})(?![A-Za-z0-9])"


_IBAN_PATTERN = "|".join(
    [
        *(
            rf"{country}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
            for country, length in IBAN_LENGTHS.items()
        ),
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    ]
)
# Matches a card number next to other digits, which the base pattern would read as a single overlong number.
_COMMON_CARD_PATTERN = (
    r"[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{13}"
)
_CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard amex karte kreditkarte carte tarjeta"
)
_PHONE_CONTEXT_WORDS = "phone tel telephone mobile cell call fax telefon handy téléphone portable teléfono móvil"
_IP_CONTEXT_WORDS = "ip ipv4 ipv6 host client server address adresse dirección"

# The email and ip patterns also match their first part alone, which then fails validation. This lets the regex engine
# skip a long run of such characters in one step instead of restarting at every position.
RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda text: "@" in text,
        0.8,
        "email mail mailto contact kontakt courriel correo",
        base=True,
    ),
    Recognizer(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]",
        r"[0-9]+(?:(?:\.[0-9]+){3})?",
        _is_ipv4,
        0.6,
        _IP_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "card",
        "(?:[0-9][ -]?){12}",
        r"[0-9](?:[ -]?[0-9])+",
        _is_card,
        0.7,
        _CARD_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
        0.6,
        _PHONE_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        _with_word_boundaries(_IBAN_PATTERN),
        _is_iban,
        0.9,
        "iban account bank konto compte banque cuenta banco",
    ),
    Recognizer(
        "embedded_card",
        "(?:[0-9][ -]?){15}",
        _with_word_boundaries(_COMMON_CARD_PATTERN),
        _is_card,
        0.5,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        "[0-9]{2}[ ./-][0-9]{2}",
        _with_word_boundaries(
            r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9][0-9]{0,3}(?:[ ./-][0-9]{2,8}){1,4}"
        ),
        lambda text: 9 <= len(_extract_digits(text)) <= 12,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        "-[0-9]{2}-",
        _with_word_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _is_ssn,
        0.3,
        "ssn social security taxpayer",
    ),
    Recognizer(
        "ipv6",
        "[0-9A-Fa-f]{4}:",
        _with_word_boundaries("[23][0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{0,4}){2,7}"),
        _is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.base)


def detect_pii(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Return each row's unchanged ``doc_id`` and the PII ``spans`` in its full text.

    Duplicate rows are kept, and null text has no spans. Spans are sorted by start offset, then by recognizer order, and
    spans of different kinds may overlap. Reads no other columns and does not shuffle.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(SPANS_TYPE))

    @F.arrow_udf(SPANS_TYPE)
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = {
            row: spans for row, _, spans in _search(texts, min_score, recognizers)
        }
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], arrow_type
        )

    return docs.select(DOC_ID, detect_spans(valid_utf8_text()).alias("spans"))


def redact(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each PII span with a tag such as ``[EMAIL]``. Overlapping spans are merged under the first tag.

    Null text stays null. If an ``n_chars`` column is present, it is updated for redacted rows.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            row: _replace_spans_with_tags(text, spans)
            for row, text, spans in _search(texts, min_score, recognizers)
        }
        return pa.array(
            [redacted_by_row.get(row) for row in range(len(texts))], pa.string()
        )

    redacted_text = redact_texts(valid_utf8_text())
    updates = {TEXT: F.coalesce(redacted_text, F.col(TEXT))}
    if LENGTH in docs.columns:
        updates[LENGTH] = F.coalesce(
            F.length(redacted_text).cast(docs.schema[LENGTH].dataType), F.col(LENGTH)
        )
    return docs.withColumns(updates)


def _search(
    texts: pa.Array, min_score: float, recognizers: Sequence[Recognizer]
) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text and spans of each text that contains PII."""
    prefilter_masks = [
        pc.match_substring_regex(texts, recognizer.clue).to_pylist()
        for recognizer in recognizers
    ]
    for row, hits in enumerate(zip(*prefilter_masks)):
        if not any(hits):
            continue
        text = texts[row].as_py()
        candidates = [
            (recognizer.base, span)
            for recognizer, hit in zip(recognizers, hits)
            if hit
            for span in recognizer.find(text)
        ]
        candidates.sort(key=lambda entry: entry[1].start)
        base_spans = [span for is_base, span in candidates if is_base]
        starts, max_ends = [span.start for span in base_spans], [
            0,
            *accumulate((span.end for span in base_spans), max),
        ]
        spans = [
            span
            for is_base, span in candidates
            if is_base
            or span.score >= min_score
            and max_ends[bisect_left(starts, span.start + 1)] < span.end
        ]
        if spans:
            yield row, text, spans


def _replace_spans_with_tags(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts.append(f"{text[cursor:span.start]}[{span.kind.upper()}]")
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
