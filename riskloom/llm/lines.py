"""Column expressions for line-level processing of text delimited by line feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from riskloom.functions.sql_text import quote_identifier
from riskloom.llm.documents import DOC_ID, LENGTH, SOURCE, TEXT, text_or_empty
from riskloom.operators.lookups import Lookup

NON_SPACE = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), body)[0]


def split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def normalize_line(line: Column) -> Column:
    """Lowercase and trim the line, collapsing each run of whitespace to a single space."""
    return F.lower(F.trim(F.regexp_replace(line, r"[\x09-\x0D]\s*|\x20\s+", " ")))


def hash_lines(
    docs: DataFrame, normalize: Callable[[Column], Column] = normalize_line
) -> DataFrame:
    """Return one row per non-blank line: ``doc_id``, ``source``, zero-based ``position``, ``line_hash``, ``chars``."""
    lines = docs.select(
        DOC_ID,
        SOURCE,
        F.posexplode(split_lines(text_or_empty())).alias("position", "line"),
    )
    return lines.filter(F.col("line").rlike(NON_SPACE)).select(
        DOC_ID,
        F.col(SOURCE).cast("string"),
        "position",
        F.xxhash64(normalize(F.col("line"))).alias("line_hash"),
        F.length("line").alias("chars"),
    )


def remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Apply ``(doc_id, positions, rejected)`` removals to documents with unique ids, preserving all columns.

    Drop rejected documents and remove the lines at ``positions`` from the rest. Update ``n_chars`` if present.
    """
    removals = Lookup.of(
        removals.select(DOC_ID, "positions", "rejected"), DOC_ID
    ).hinted.alias("removal")
    joined = docs.alias("doc").join(
        removals, F.col(f"doc.{DOC_ID}") == F.col(f"removal.{DOC_ID}"), "left"
    )
    text = F.col(f"doc.{TEXT}")
    positions = F.col("removal.positions")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    cleaned_text = let(split_lines(text), join_remaining_lines)
    updates = {TEXT: cleaned_text, LENGTH: F.length(cleaned_text)}

    def update_column(field: StructField) -> Column:
        value = F.col(f"doc.{quote_identifier(field.name)}")
        if field.name.lower() in updates:
            value = F.when(positions.isNull(), value).otherwise(
                updates[field.name.lower()].cast(field.dataType)
            )
        return value.alias(field.name)

    return joined.filter(~F.col("removal.rejected").eqNullSafe(True)).select(
        *map(update_column, docs.schema)
    )
