"""Strict parsing of individual CSV lines.

``from_csv`` silently repairs malformed quoting and accepts ``1,204.50`` or ``12d`` as numbers. Ingestion needs to detect
such corrupt records, so these expressions validate each line against RFC 4180 and require plain numeric notation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, LongType, StringType

from riskloom.functions.values import finite_or_null

# Strings that represent a missing value (case-sensitive).
MISSING_MARKERS = ("", "NA", "NaN", "NULL")

FIELD_KINDS = ("missing", "integer", "decimal", "text")

# Possessive quantifiers avoid backtracking and recursion, regardless of line length.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
RECORD_PATTERN = rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def plain_field_pattern(data_type: DataType) -> str:
    """Return a regex that matches only empty fields and simple values that every CSV reader parses identically."""
    if isinstance(data_type, IntegralType):
        return (
            "(?:-?[0-9]{1,18}+)?+"
            if isinstance(data_type, LongType)
            else "(?:-?[0-9]{1,2}+)?+"
        )
    if isinstance(data_type, DoubleType):
        return r"(?:-?[0-9]{1,18}+(?:\.[0-9]++)?+)?+"
    if isinstance(data_type, StringType):
        return f"(?!{'|'.join(filter(None, MISSING_MARKERS))})[A-Za-z0-9._-]*+"
    return ""


def split_record(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(RECORD_PATTERN), F.transform(raw_fields, _unquote)
    )


def clean_field(field: Column) -> Column:
    """Trim surrounding spaces and convert missing-value markers to null."""
    trimmed = F.trim(field)
    return F.when(~trimmed.isin(*MISSING_MARKERS), trimmed)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer; return null on invalid input or overflow."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent; return null for anything else."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text))


def classify_field(text: Column) -> Column:
    """Classify the output of ``clean_field`` as one of ``FIELD_KINDS``."""
    return (
        F.when(text.isNull(), "missing")
        .when(parse_integer(text).isNotNull(), "integer")
        .when(parse_decimal(text).isNotNull(), "decimal")
        .otherwise("text")
    )


def kind_counts(kind_col: str) -> list[Column]:
    """Build a ``<kind>_count`` aggregate for each of ``FIELD_KINDS``."""
    return [
        F.count_if(F.col(kind_col) == kind).alias(f"{kind}_count")
        for kind in FIELD_KINDS
    ]


def inferred_type() -> Column:
    """Infer a column's type from ``kind_counts``. Any text value gives ``string``; ``bigint`` allows no nulls."""
    return F.expr("""
        CASE WHEN text_count > 0 THEN 'string'
             WHEN integer_count > 0 AND decimal_count + missing_count = 0 THEN 'bigint'
             ELSE 'double' END""")


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
