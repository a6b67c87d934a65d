"""Shared test helpers for running DuckDB queries on a data directory and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Sequence
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "train_transaction",
    "train_identity",
    "test_transaction",
    "test_identity",
    "transaction_csv",
    "identity_csv",
)

LINE_SCHEMA = (
    "line_id bigint, file_name string, delivered_at timestamp_ntz, line_text string"
)

NAN, INF = math.nan, math.inf


def data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(query: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            if path.stem in query:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def collect_column(
    df: DataFrame, column: str, order: str = "transactionid"
) -> list[Any]:
    return [row[column] for row in df.orderBy(order).collect()]


def collect_by_key(df: DataFrame, key: str = "column_name") -> dict[Any, Any]:
    return {row[key]: row for row in df.collect()}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def within_rank_error(
    estimate: float,
    sorted_values: Sequence[float],
    quantile: float,
    relative_error: float = 0.001,
) -> bool:
    """Return whether an approximate quantile is within the allowed relative rank error."""
    min_rank = max(math.floor((quantile - relative_error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + relative_error) * len(sorted_values)) + 1,
        len(sorted_values),
    )
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"columns {actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_columns = sorted(
        range(actual.num_columns),
        key=lambda index: pa.types.is_floating(actual.schema.types[index]),
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, sort_columns), _sorted_rows(expected, sort_columns)
    ):
        for name, left, right in zip(actual.column_names, actual_row, expected_row):
            assert _is_close(
                left, right, tolerance
            ), f"{name}: {left!r} != {right!r} in {actual_row[:6]}"


def _sorted_rows(table: pa.Table, order: Sequence[int]) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(row[index]) for index in order])


def _sort_key(value: Any) -> tuple:
    """Return a key that sorts nulls first, then NaN. Floats are rounded so numerical noise does not affect the order."""
    if value is None:
        return (0,)
    if not isinstance(value, float):
        return (2, value)
    return (1,) if math.isnan(value) else (2, float(f"{value + 1e-7:.7g}"))


def _is_close(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float, Decimal)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
