"""Cleaning, deduplication, imputation and type downcasting for raw tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from riskloom.columns import (
    AMOUNT,
    CARD,
    ID,
    LABEL,
    TIME,
    existing_columns,
    numeric_columns,
    string_columns,
)
from riskloom.functions import sql_text
from riskloom.functions.sql_text import literal, quote_identifier
from riskloom.functions.values import finite_or_zero
from riskloom.operators import cells, distributions
from riskloom.operators.hot_groups import split_hot_groups
from riskloom.operators.lookups import Lookup, estimate_shuffle_partitions
from riskloom.session import run_concurrently
from riskloom.sources.tables import union_all


def deduplicate_by_id(rows: DataFrame, prefer: Sequence[Column] = ()) -> DataFrame:
    """Keep the first row per id, ordered by ``prefer``, which can be omitted for exact duplicates.

    Each task deduplicates locally before the shuffle, so a heavily duplicated row causes no skew. Unlike
    ``distinct``, this still allows column pruning.
    """
    row_number = F.row_number().over(Window.partitionBy(ID).orderBy(*(prefer or [ID])))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def deduplicate_in_partitions(
    rows: DataFrame,
    num_partitions: int | None,
    deduplicate: Callable[[DataFrame], DataFrame] = deduplicate_by_id,
) -> DataFrame:
    """Repartition by id and apply ``deduplicate``, using ``num_partitions`` from ``estimate_shuffle_partitions``.

    Only hot ids are also deduplicated before the shuffle, so no task sorts its whole input split.
    """
    if num_partitions is None:
        return deduplicate(rows)
    regular_rows, hot_rows = split_hot_groups(rows, ID)
    return deduplicate(
        (
            regular_rows
            if hot_rows is None
            else regular_rows.unionByName(deduplicate(hot_rows))
        ).repartition(num_partitions, ID)
    )


def deduplicate_repeated_ids(
    rows: DataFrame, deduplicate: Callable[[DataFrame], DataFrame] = deduplicate_by_id
) -> DataFrame:
    """Return the same rows as ``deduplicate_in_partitions``, without guaranteeing partitioning by id.

    If a large table's duplicate ids can be broadcast, only their rows are shuffled. The input is scanned several
    times, so it should be stored in a columnar format.
    """
    num_partitions = estimate_shuffle_partitions(rows) if ID in rows.columns else None
    if num_partitions is None:
        return deduplicate(rows)
    id_counts = rows.groupBy(F.xxhash64(ID).alias("_repeated")).count()
    duplicate_ids = Lookup.of(id_counts.filter("count > 1").drop("count"), "_repeated")
    if duplicate_ids.is_empty:
        return rows
    if not duplicate_ids.is_small:
        return deduplicate_in_partitions(rows, num_partitions, deduplicate)
    is_duplicate = F.xxhash64(ID) == duplicate_ids.table["_repeated"]
    unique_rows, duplicate_rows = (
        rows.join(duplicate_ids.hinted, is_duplicate, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(deduplicate(duplicate_rows))


def require_unique_ids(rows: DataFrame) -> None:
    """Raise ``ValueError`` if an id has more than one row."""
    duplicate = rows.groupBy(ID).count().filter("count > 1").first()
    if duplicate:
        raise ValueError(
            f"{ID} {duplicate[ID]} has {duplicate['count']} rows; keep one row per id first"
        )


def coerce_inputs(rows: DataFrame) -> DataFrame:
    """Cast the amount, time and card columns, where present, to the types that the features expect.

    Unparseable values become null. Missing amounts are then filled with 0, which counts in every amount statistic.
    Times are floored to whole seconds; ``card_activity.add_exact_activity`` preserves fractional seconds.
    """
    coerced = {name: finite_or_zero(name) for name in existing_columns(rows, [AMOUNT])}
    for name in existing_columns(rows, [TIME, CARD]):
        if not isinstance(rows.schema[name].dataType, IntegralType):
            coerced[name] = F.floor(F.col(name).try_cast("decimal(38, 9)")).try_cast(
                "bigint"
            )
    return rows.withColumns(coerced)


def clean(rows: DataFrame) -> DataFrame:
    """Trim strings, replace empty strings, NaN and infinities with null, and drop duplicate rows."""
    return deduplicate_repeated_ids(
        clean_values(rows), lambda df: df.distinct()
    ).selectExpr(*map(_normalize_zero_sql, rows.schema))


def clean_values(rows: DataFrame) -> DataFrame:
    """Trim strings and replace empty strings, NaN and infinities with null, without deduplicating."""
    return rows.selectExpr(
        *(
            f"{_clean_value_sql(field)} AS {quote_identifier(field.name)}"
            for field in rows.schema
        )
    )


def build_cleaning_report(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Report each column's row and null counts before and after cleaning, and the number of transactions changed."""
    before = cells.count_non_missing(raw, nulls_only=True).selectExpr(
        "column_name",
        "row_count AS rows_before",
        "row_count - value_count AS nulls_before",
    )
    after = cells.count_non_missing(
        cleaned, nulls_only=True, columnar=False
    ).selectExpr(
        "column_name",
        "row_count AS rows_after",
        "row_count - value_count AS nulls_after",
    )
    counts = (
        before.join(after, "column_name")
        .join(_count_changed_values(raw), "column_name", "left")
        .fillna(0, "values_changed")
    )
    return counts.select(
        "column_name",
        "rows_before",
        "rows_after",
        "nulls_before",
        "nulls_after",
        "values_changed",
    )


def compute_medians(
    rows: DataFrame, columns: Sequence[str], counts: DataFrame | None = None
) -> DataFrame:
    """Compute the exact ``median`` and the ``value_count`` for each ``column_name`` with non-missing values.

    Pass materialized ``counts`` from ``cells.count_numeric_values`` to avoid scanning ``rows``.
    """
    counts = (
        cells.value_counts(rows, columns)
        if counts is None
        else cells.filter_value_counts(counts, columns).dropna()
    )
    ranked = distributions.rank_values(counts, "column_name")
    return ranked.groupBy("column_name").agg(
        distributions.percentile(0.5).alias("median"), F.sum("n").alias("value_count")
    )


def compute_modes(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``mode`` and ``value_count`` of each string column that has values; ties go to the smallest value."""
    return (
        cells.value_counts(rows, columns, "string")
        .groupBy("column_name")
        .agg(
            F.min(F.struct(-F.col("n"), "value"))["value"].alias("mode"),
            F.sum("n").alias("value_count"),
        )
    )


def plan_imputation(
    rows: DataFrame,
    exclude: Collection[str] = (ID, LABEL, TIME, CARD),
    max_missing_rate: float = 0.9,
) -> DataFrame:
    """Build an imputation plan that marks each column of a cleaned table as ``dropped``, ``filled`` or ``complete``.

    Numeric columns are imputed with the median and string columns with the mode. Other types are skipped.
    """
    numeric_names = numeric_columns(rows, exclude)
    string_names = string_columns(rows, exclude)
    row_count, medians = run_concurrently(
        rows.sparkSession, rows.count, lambda: compute_medians(rows, numeric_names)
    )
    column_info = cells.describe_schema(
        rows.selectExpr(*map(quote_identifier, numeric_names + string_names))
    )
    column_stats = column_info.join(
        union_all([medians, compute_modes(rows, string_names)]), "column_name", "left"
    )
    missing_count = row_count - F.zeroifnull("value_count")
    is_retained = missing_count / max(row_count, 1) <= max_missing_rate
    return column_stats.select(
        "column_name",
        missing_count.alias("missing_count"),
        F.when(~is_retained, "dropped")
        .when(missing_count > 0, "filled")
        .otherwise("complete")
        .alias("outcome"),
        F.when(is_retained, F.col("median")).alias("fill_number"),
        F.when(is_retained, F.col("mode")).alias("fill_text"),
    )


def impute(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a plan from ``plan_imputation``. An integer column with a fractional median is widened to double."""
    actions = {
        action.column_name: action
        for action in plan.filter("outcome != 'complete'").collect()
    }
    projection = []
    for field in rows.schema:
        name, action = quote_identifier(field.name), actions.get(field.name)
        if action is None:
            projection.append(name)
        elif action.outcome == "filled":
            fill_number = action.fill_number
            fill_sql = literal(action.fill_text if fill_number is None else fill_number)
            if fill_number is None or fill_number.is_integer():
                fill_sql = f"CAST({fill_sql} AS {field.dataType.simpleString()})"
            projection.append(f"coalesce({name}, {fill_sql}) AS {name}")
    return rows.selectExpr(*projection)


def downcast(rows: DataFrame, types: DataFrame) -> DataFrame:
    """Cast the columns to the types returned by ``NumericSummary.narrowest_types``."""
    target_types = dict(types.select("column_name", "narrow_type").collect())
    return rows.selectExpr(
        *(
            (
                f"CAST({quote_identifier(name)} AS {target_types[name]}) AS {quote_identifier(name)}"
                if name in target_types
                else quote_identifier(name)
            )
            for name in rows.columns
        )
    )


def _clean_value_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"if(trim({quote_identifier(field.name)}) = '', NULL, trim({quote_identifier(field.name)}))"
    return sql_text.value_or_null(field)


def _normalize_zero_sql(field: StructField) -> str:
    """Return SQL that normalizes -0.0 to 0.0 as ``distinct`` does, so rows that bypass it stay consistent."""
    name = quote_identifier(field.name)
    return (
        f"{name} + {field.dataType.simpleString()}(0) AS {name}"
        if sql_text.is_floating(field)
        else name
    )


def _needs_cleaning_sql(field: StructField) -> str:
    """Return a predicate for strings or floats that ``_clean_value_sql`` changes. Spark orders NaN above infinity."""
    name = quote_identifier(field.name)
    return (
        f"abs({name}) >= double('inf')"
        if sql_text.is_floating(field)
        else f"{name} = '' OR {name} != trim({name})"
    )


def _count_changed_values(raw: DataFrame) -> DataFrame:
    """Count the distinct ids that cleaning changes in each column, as ``values_changed``. Only those ids are shuffled."""
    cleanable_fields = [
        field
        for field in raw.schema
        if _clean_value_sql(field) != quote_identifier(field.name)
    ]
    changed_ids = raw.selectExpr(
        *(
            f"if({_needs_cleaning_sql(field)}, {ID}, NULL) AS {quote_identifier(field.name)}"
            for field in cleanable_fields
        )
    )
    changed_count = F.count_distinct("value").alias("values_changed")
    return cells.aggregate_cells(
        changed_ids, changed_ids.columns, [changed_count], as_type="bigint"
    )
