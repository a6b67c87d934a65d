"""SQL fragments for expressions that repeat over hundreds of columns.

Every ``Column`` operation is a round trip to the JVM, which adds up to seconds on a wide table. SQL strings passed to
``selectExpr`` need only one round trip per column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import DoubleType, FloatType, StructField


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return f"double('{value!r}')"


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def finite_or_null(number_sql: str) -> str:
    """Return SQL that replaces NaN and infinite values in a numeric expression with null."""
    return f"if(abs({number_sql}) < double('inf'), {number_sql}, NULL)"


def value_or_null(field: StructField) -> str:
    """Return SQL that selects a column of any type, replacing NaN and infinite values with null."""
    return (
        finite_or_null(quote_identifier(field.name))
        if is_floating(field)
        else quote_identifier(field.name)
    )


def array(elements: Iterable[str], element_type: str) -> str:
    """Return SQL for an array with the given element type, even when it is empty."""
    elements_sql = ", ".join(
        f"CAST({element} AS {element_type})" for element in elements
    )
    return (
        f"array({elements_sql})"
        if elements_sql
        else f"CAST(array() AS array<{element_type}>)"
    )
