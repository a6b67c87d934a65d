"""Column name constants and schema-only helpers."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

ID = "transactionid"
LABEL = "isfraud"
TIME = "transactiondt"
AMOUNT = "transactionamt"
CARD = "card1"
EMAIL = "p_emaildomain"
DEVICE_TYPE = "devicetype"
OPERATING_SYSTEM = "id_30"
BROWSER = "id_31"
SCREEN = "id_33"

REQUIRED_COLUMNS = (ID, TIME, AMOUNT, CARD)

NON_ALPHANUMERIC_PATTERN = "[^a-z0-9]"

# Bit width of each signed integer type, narrowest first.
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` if any of the named columns is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"required columns are absent: {', '.join(missing)}")


def existing_columns(df: DataFrame, names: Collection[str]) -> list[str]:
    """Return the given column names that exist in the DataFrame, without duplicates."""
    available = set(df.columns)
    return [name for name in dict.fromkeys(names) if name in available]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def string_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in exclude
    ]


def standardize_name(name: str) -> str:
    """Standardize a column name: ``id-01``, ``ID 01`` and ``id_01`` all become ``id_01``."""
    return re.sub(NON_ALPHANUMERIC_PATTERN, "_", name.lower())


def standardize_names(df: DataFrame) -> DataFrame:
    """Standardize all column names; raise ``ValueError`` if that would produce duplicates."""
    names = [standardize_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"several columns are spelled as: {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)
