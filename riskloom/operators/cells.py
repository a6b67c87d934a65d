"""Unpivot wide tables to one row per cell, so that a single ``groupBy`` can aggregate hundreds of columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskloom.columns import LABEL, existing_columns
from riskloom.functions import sql_text
from riskloom.sources.tables import create_small_table, union_all

# Spark disables whole-stage codegen above 100 fields, and the JVM does not JIT-compile methods over 8,000 bytes.
# Column slices stay below both limits and run in parallel; on a columnar source each scans only its own columns.
# Each slice also recomputes any upstream join or shuffle, so such inputs should be materialized first.
COLUMNS_PER_SLICE = 48

FROM_ORIGIN = "(value - origin + rest)"


def aggregate_cells(
    table: DataFrame,
    columns: Sequence[str],
    aggregates: Sequence[Column],
    by: Sequence[Column | str] = (),
    as_type: str = "double",
    carry: Sequence[str] = (),
    per_column: Mapping[str, Mapping[str, float]] | None = None,
    keep_missing: bool = False,
    tallied: bool = False,
) -> DataFrame:
    """Unpivot ``columns`` and aggregate their values by ``column_name`` and ``by``.

    Expressions can reference ``value`` (the cell cast to ``as_type``), the row's ``carry`` columns, and each key of
    ``per_column``, which resolves to the constant given for the cell's column. Null, NaN and infinite values are
    dropped, or kept as null with ``keep_missing``. ``rest`` is the residual from casting an integer beyond 2 ** 53 to
    double, otherwise 0, so ``(value, rest)`` identifies and orders all numbers exactly.

    If ``tallied``, ``carry`` is ignored and values are pre-aggregated per Arrow batch into ``n`` and ``frauds`` counts.
    This needs no column slicing, so the table is scanned once, plus once more for its bigint columns.
    """
    bigint_columns = big_integer_columns(table, columns) if as_type == "double" else []
    carry = ("n", "frauds") if tallied else carry

    def aggregate_slice(names: Sequence[str]) -> DataFrame:
        cell_type, residual_sql = as_type, "0"
        if set(names) & set(bigint_columns):
            column_exprs = map(sql_text.quote_identifier, names)
            value_sql = "double(value)"
            cell_type = "bigint"
            residual_sql = double_residual("value")
        elif as_type == "double":
            column_exprs = map(sql_text.quote_identifier, names)
            value_sql = sql_text.finite_or_null("value")
        else:
            column_exprs = (
                sql_text.value_or_null(table.schema[name]) for name in names
            )
            value_sql = "value"
        constants = [
            f"{_at_position(map(values_by_column.get, names), 'double')} AS {alias}"
            for alias, values_by_column in (per_column or {}).items()
        ]
        if tallied:
            cells = _count_values_per_batch(table, column_exprs, cell_type)
        else:
            cells = table.selectExpr(
                *carry,
                f"posexplode({sql_text.array(column_exprs, cell_type)}) AS (position, value)",
            )
        cells = cells.selectExpr(
            *carry,
            *constants,
            "position",
            f"zeroifnull({residual_sql}) AS rest",
            f"{value_sql} AS value",
        )
        if not keep_missing:
            cells = cells.filter("value IS NOT NULL")
        return _with_column_names(
            cells.groupBy("position", *by).agg(*aggregates), names
        )

    column_groups = [
        group
        for group in (
            [name for name in columns if name not in bigint_columns],
            bigint_columns,
        )
        if group
    ] or [[]]
    slices = (
        column_groups
        if tallied
        else [names for group in column_groups for names in batch_columns(table, group)]
    )
    return union_all(map(aggregate_slice, slices))


def batch_columns(table: DataFrame, columns: Sequence[str]) -> list[Sequence[str]]:
    """Split the columns into slices, sorted by data type so that most slices reuse the same generated code."""
    by_type = sorted(columns, key=dict(table.dtypes).get)
    return [
        by_type[start : start + COLUMNS_PER_SLICE]
        for start in range(0, len(by_type) or 1, COLUMNS_PER_SLICE)
    ]


def double_residual(integer_sql: str) -> str:
    """Return SQL for the rounding error of casting an integer to double."""
    return f"int({integer_sql} - coalesce(try_cast(double({integer_sql}) AS bigint), {2**63 - 1}))"


def big_integer_columns(table: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the bigint columns, which may lose precision when cast to double."""
    dtypes = dict(table.dtypes)
    return [name for name in columns if dtypes[name] == "bigint"]


def compute_origins(table: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return an ``origin`` per column that keeps ``FROM_ORIGIN`` precise: 0, or the approximate median of huge integers."""
    bigint_columns = big_integer_columns(table, columns)
    median_exprs = [
        f"approx_percentile(double({sql_text.quote_identifier(name)}), 0.5, 100)"
        for name in bigint_columns
    ]
    medians = (
        zip(bigint_columns, table.selectExpr(*median_exprs).first())
        if bigint_columns
        else ()
    )
    return dict.fromkeys(columns, 0.0) | {
        name: median for name, median in medians if abs(median or 0) > 2**52
    }


def count_numeric_values(
    table: DataFrame,
    columns: Sequence[str],
    missing: float | None = None,
    columnar: bool = True,
) -> DataFrame:
    """Count rows (``n``) and ``frauds`` per ``column_name``, ``value`` and ``rest``; missing values become ``missing``.

    Medians, distinct values and importance all derive from these counts, so a job needing several materializes them.
    An input that is not ``columnar``, such as a join, is not sliced because every slice would recompute it.
    """
    label_columns = existing_columns(table, [LABEL])
    fraud_count = F.count_if(F.col(LABEL) == 1 if label_columns else F.lit(False))
    group_keys = [F.coalesce("value", F.lit(missing)).alias("value"), "rest"]
    if not columnar:
        sum_exprs = [F.sum(name).alias(name) for name in ("n", "frauds")]
        return aggregate_cells(
            table, columns, sum_exprs, group_keys, keep_missing=True, tallied=True
        )
    count_exprs = [F.count("*").alias("n"), fraud_count.alias("frauds")]
    return aggregate_cells(
        table, columns, count_exprs, group_keys, carry=label_columns, keep_missing=True
    )


def filter_value_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter the output of ``count_numeric_values`` to the given columns."""
    return counts.filter(
        f"column_name IN ({', '.join(map(sql_text.literal, columns)) or 'NULL'})"
    )


def value_counts(
    table: DataFrame, columns: Sequence[str], as_type: str = "double"
) -> DataFrame:
    """Return the row count ``n`` for each ``column_name`` and distinct non-missing ``value``."""
    return aggregate_cells(
        table, columns, [F.count("*").alias("n")], ["value"], as_type
    )


def count_non_missing(
    table: DataFrame,
    nulls_only: bool = False,
    columnar: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Return the total ``row_count`` and the non-missing ``value_count`` for each ``column_name``.

    NaN and infinities count as missing unless ``nulls_only``; empty strings never do. A source that is not
    ``columnar``, such as CSV, is counted in a single pass because every slice would need a full scan. ``weight`` names
    a column of frequency weights, the number of rows that each row represents.
    """
    columns = [name for name in table.columns if name != weight]

    def count_sql(expr: str) -> str:
        return (
            f"zeroifnull(sum({weight}) FILTER (WHERE {expr} IS NOT NULL))"
            if weight
            else f"count({expr})"
        )

    def count_slice(names: Sequence[str]) -> DataFrame:
        column_exprs = (
            (
                sql_text.quote_identifier(name)
                if nulls_only
                else sql_text.value_or_null(table.schema[name])
            )
            for name in names
        )
        counts_array = sql_text.array(map(count_sql, column_exprs), "bigint")
        counts = table.selectExpr(
            f"{count_sql('1')} AS row_count", f"{counts_array} AS counts"
        )
        return _with_column_names(
            counts.selectExpr(
                "row_count", "posexplode(counts) AS (position, value_count)"
            ),
            names,
        )

    return union_all(
        map(count_slice, batch_columns(table, columns) if columnar else [columns])
    )


def describe_schema(table: DataFrame) -> DataFrame:
    """Return the schema as a DataFrame of ``position``, ``column_name``, ``data_type`` and ``is_numeric``."""
    fields = [
        (
            position,
            field.name,
            field.dataType.simpleString(),
            isinstance(field.dataType, NumericType),
        )
        for position, field in enumerate(table.schema)
    ]
    schema = "position int, column_name string, data_type string, is_numeric boolean"
    return create_small_table(table.sparkSession, fields, schema)


def join_numeric_stats(table: DataFrame, statistics: DataFrame) -> DataFrame:
    """Left join ``statistics`` to the numeric columns of ``describe_schema``; columns without values get nulls."""
    return (
        describe_schema(table)
        .filter("is_numeric")
        .join(statistics, "column_name", "left")
    )


def _count_values_per_batch(
    table: DataFrame, column_exprs: Iterable[str], cell_type: str
) -> DataFrame:
    """Count rows (``n``) and ``frauds`` by ``position`` and ``value`` within each Arrow batch.

    Most columns have low cardinality, so this pre-aggregation leaves Spark far fewer rows to group than a full unpivot.
    """
    is_fraud = f"({LABEL} = 1) IS TRUE" if existing_columns(table, [LABEL]) else "false"
    cast_exprs = (
        f"CAST({expr} AS {cell_type}) AS value{position}"
        for position, expr in enumerate(column_exprs)
    )
    schema = f"position int, value {cell_type}, n bigint, frauds bigint"
    return table.selectExpr(f"{is_fraud} AS is_fraud", *cast_exprs).mapInArrow(
        _count_arrow_batches, schema
    )


def _count_arrow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_fraud, *columns = batch.columns
        fraud_indices = np.flatnonzero(is_fraud.to_numpy(zero_copy_only=False))
        count_tables = []
        for position, column in enumerate(columns):
            encoded = column.dictionary_encode(null_encoding="encode")
            codes = encoded.indices.to_numpy()
            cardinality = len(encoded.dictionary)
            count_tables.append(
                pa.table(
                    {
                        "position": np.full(cardinality, position, np.int32),
                        "value": encoded.dictionary,
                        "n": np.bincount(codes, minlength=cardinality),
                        "frauds": np.bincount(
                            codes[fraud_indices], minlength=cardinality
                        ),
                    }
                )
            )
        if count_tables:
            yield from pa.concat_tables(count_tables).combine_chunks().to_batches()


def _at_position(values: Iterable[str | float | None], data_type: str) -> str:
    return f"{sql_text.array(map(sql_text.literal, values), data_type)}[position]"


def _with_column_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        f"{_at_position(names, 'string')} AS column_name", "* EXCEPT (position)"
    )
