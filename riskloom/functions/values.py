"""Column helpers for missing values, flags and arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from riskloom.functions import sql_text

# Added to denominators to avoid division by zero.
EPSILON = 1e-6

# Scores and correlations are compared at this many decimal places, so that summation order cannot break a tie.
COMPARISON_DECIMALS = 9


def finite_or_null(value: Column | str) -> Column:
    """Cast the value to double, returning null if it is unparseable, NaN or infinite."""
    number = (F.col(value) if isinstance(value, str) else value).try_cast("double")
    return F.when(F.abs(number) < math.inf, number)


def finite_or_zero(value: Column | str) -> Column:
    return F.coalesce(finite_or_null(value), F.lit(0.0))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def round_for_comparison(score: Column | str) -> Column:
    return F.round(score, COMPARISON_DECIMALS)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide an integer. The result is exact even beyond the 53-bit precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("int")


def digamma(count: Column) -> Column:
    """Approximate the digamma function for values >= 1, using six recurrence steps and the asymptotic series."""
    x = count.cast("double")
    shifted = x + 6
    inv_sq = 1 / (shifted * shifted)
    series = (
        F.log(shifted)
        - 0.5 / shifted
        - inv_sq * (1 / 12 - inv_sq * (1 / 120 - inv_sq * (1 / 252 - inv_sq / 240)))
    )
    return series - sum(1 / (x + step) for step in range(6))


def format_decimal(number_sql: str) -> Column:
    """Format a double as its shortest round-trip string, with no exponent and at least one decimal place.

    A plain cast does this between 0.001 and ten million. Outside that range it uses an exponent and, on older JVMs,
    adds an extra digit, so the digits are taken from the shortest scientific notation that round-trips.
    """
    magnitude = f"abs({number_sql})"
    candidates = [
        f"format_string('%.{precision}e', {magnitude})" for precision in (0, 14, 15, 16)
    ]
    when_clauses = " ".join(
        f"WHEN double({candidate}) = {magnitude} THEN {candidate}"
        for candidate in candidates[:-1]
    )
    scientific = f"CASE {when_clauses} ELSE {candidates[-1]} END"
    digits = "trim(TRAILING '0' FROM replace(split_part(form, 'e', 1), '.', ''))"
    point_pos = "(int(split_part(form, 'e', 2)) + 1)"
    fixed_point = f"""
        if({point_pos} <= 0, '0.' || repeat('0', -{point_pos}) || {digits},
           rpad({digits}, {point_pos}, '0') || '.' || if(length({digits}) > {point_pos}, substr({digits}, {point_pos} + 1), '0'))"""
    return F.expr(
        f"""
        CASE WHEN {magnitude} = 0 OR ({magnitude} >= 1e-3 AND {magnitude} < 1e7) THEN string({number_sql})
             WHEN {magnitude} < double('inf')
             THEN if({number_sql} < 0, '-', '') || transform(array({scientific}), form -> {fixed_point})[0] END"""
    )


def format_key_part(field: StructField) -> Column:
    """Format a column's value for a composite key, using ``nan`` for missing values."""
    identifier = sql_text.quote_identifier(field.name)
    text = (
        format_decimal(f"double({identifier})")
        if sql_text.is_floating(field)
        else F.expr(f"string({identifier})")
    )
    return F.coalesce(text, F.lit("nan"))
