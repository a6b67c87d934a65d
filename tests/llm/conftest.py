from __future__ import annotations

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.blocks import BLOCK_BYTES_CONF
from riskloom.llm.overlaps import SLICE_ROWS_CONF
from tests.llm.brute_force import generate_text

CLASHING_NAMES = (
    "block chars component_id count depleted doc first found group item kept lang_pred length line line_hash n_lines "
    "n_words piece position positions rank rejected removal row score spans start words a.b"
).split()


@pytest.fixture(scope="session")
def corpus(
    table: Callable[..., DataFrame],
) -> Callable[[Iterable[str | None]], DataFrame]:
    """Return a factory that builds a document DataFrame from texts, with IDs starting at 0."""
    return lambda texts: table(enumerate(texts), "doc_id bigint, text string")


@pytest.fixture
def small_blocks(setting: Callable[[str, object], None]) -> None:
    """Reduce block and slice sizes so that a small corpus spans many blocks and its groups span many tiles."""
    setting(BLOCK_BYTES_CONF, 4_000)
    setting(SLICE_ROWS_CONF, 6)


@pytest.fixture(scope="session")
def awkward_docs(table: Callable[..., DataFrame]) -> DataFrame:
    """Return edge-case documents.

    Covers nulls in every input column, a duplicate row, an ID with two texts, invalid UTF-8 and column name collisions.
    """
    rows = [
        *[(1, generate_text(1, 60), "en", "a")] * 2,
        (2, generate_text(2, 60), "en", "a"),
        (2, generate_text(3, 70), "en", "a"),
        (None, generate_text(4, 60), "en", "a"),
        (3, None, "en", "a"),
        (4, "", None, None),
        (-(2**63), generate_text(5, 60), None, "a"),
        (2**63 - 1, generate_text(6, 60), "en", None),
    ]
    docs = table(rows, "doc_id bigint, text string, lang string, source string")
    docs = docs.union(
        docs.sparkSession.sql("SELECT 5L, string(X'61FF2040C3'), NULL, 'b'")
    )
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))
