"""Target and frequency encoding of categorical columns, fitted on the training set and applied to any dataset.

A training row's own label is included in its category's fraud rate. Strings are compared without normalization, and
the empty string is a valid category.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import EMAIL, LABEL, existing_columns, require_columns
from riskloom.config import DEFAULT_CONFIG
from riskloom.functions import sql_text
from riskloom.functions.interactions import CARD_FAMILY, card_family
from riskloom.operators import cells
from riskloom.operators.lookups import Lookup, join_lookups, estimate_size_bytes
from riskloom.sources import files
from riskloom.sources.scratch import materialize_with_metrics
from riskloom.sources.tables import read_complete, write_parquet

RARE = "__rare__"

# Categories up to this total size are inlined in the query plan as IN lists, avoiding one join per column on wide rows.
INLINE_BYTES = 2**20


def smoothed_rate(global_rate: float | None, smoothing: float) -> Column:
    """Return a category's fraud rate, smoothed towards the global rate with a pseudo-count of ``smoothing``."""
    return (F.col("fraud_count") + _double_literal(global_rate) * smoothing) / (
        F.col("frequency") + smoothing
    )


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``frequency`` and ``fraud_count`` per ``column_name`` and ``category``, including nulls.

    Also supports streaming DataFrames.
    """
    aggregates = [
        F.count(LABEL).alias("frequency"),
        F.sum(LABEL).cast("bigint").alias("fraud_count"),
    ]
    counts = cells.aggregate_cells(
        df, columns, aggregates, ["value"], "string", carry=[LABEL], keep_missing=True
    )
    return counts.withColumnRenamed("value", "category")


def global_fraud_rate() -> Column:
    """Return an aggregate expression for the global fraud rate over the output of ``count_categories``.

    Every column counts each row once, so summing across columns does not change the ratio.
    """
    return F.try_divide(F.sum("fraud_count"), F.sum("frequency"))


@dataclass(frozen=True)
class ColumnEncoding:
    """Lookup size, fallback rate and rare-category statistics for one encoded column."""

    size_bytes: int = 0
    fallback_rate: float | None = None
    rare_rate: float | None = None
    rare_frequency: int | None = None


@dataclass(frozen=True)
class CategoryEncoder:
    """Smoothed target and frequency encoder for multiple columns, fitted in a single pass."""

    categories: DataFrame
    columns: Mapping[str, ColumnEncoding]
    global_rate: float | None
    groups_rare: bool

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        columns: Sequence[str] = DEFAULT_CONFIG.encoded_columns,
        smoothing: float = DEFAULT_CONFIG.smoothing,
        min_frequency: int | None = None,
    ) -> CategoryEncoder:
        """Fit on the ``columns`` present in ``train``, merging categories with fewer than ``min_frequency`` rows."""
        require_columns(train, LABEL)
        columns = existing_columns(train, columns)
        counts = count_categories(train.dropna(subset=LABEL), columns)
        category = F.col("category")
        if min_frequency:
            group = F.when(
                category.isNull() | (F.col("frequency") >= min_frequency), category
            ).otherwise(RARE)
            counts = counts.groupBy("column_name", group.alias("category")).agg(
                F.sum("frequency").alias("frequency"),
                F.sum("fraud_count").alias("fraud_count"),
            )
        counts, (global_rate,) = materialize_with_metrics(
            counts, global_rate=global_fraud_rate()
        )
        rate = F.when(category.isNull(), _double_literal(global_rate)).otherwise(
            smoothed_rate(global_rate, smoothing)
        )
        summaries = counts.groupBy("column_name").agg(
            estimate_size_bytes(counts),
            F.sum(rate * F.col("frequency")) / F.sum("frequency"),
            F.max(F.when(category == RARE, rate)),
            F.max(F.when(category == RARE, F.col("frequency"))),
        )
        fitted_encodings = {
            name: ColumnEncoding(*summary) for name, *summary in summaries.collect()
        }
        categories = counts.filter(category.isNotNull()).withColumn(
            "fraud_rate_smooth", rate
        )
        encodings = {
            name: fitted_encodings.get(name, ColumnEncoding()) for name in columns
        }
        return cls(categories, encodings, global_rate, bool(min_frequency))

    def transform(self, df: DataFrame, training: bool = False) -> DataFrame:
        """Add ``<column>_fraud_rate_smooth``, ``<column>_frequency`` and, with rare grouping, ``<column>_group``.

        Null and unseen categories default to frequency 1. Their rate defaults to the global rate when ``training``
        is true, and to the mean encoded rate of the training rows otherwise.
        """
        features = {}
        for name, encoding in self.columns.items():
            rates = [F.col(f"{name}_fraud_rate_smooth")]
            frequencies = [F.col(f"{name}_frequency")]
            if self.groups_rare:
                features[f"{name}_group"] = _group(name)
                has_value = F.col(_key(name)).isNotNull()
                rates.append(F.when(has_value, _double_literal(encoding.rare_rate)))
                frequencies.append(F.when(has_value, F.lit(encoding.rare_frequency)))
            fallback = self.global_rate if training else encoding.fallback_rate
            features[f"{name}_fraud_rate_smooth"] = F.coalesce(
                *rates, _double_literal(fallback)
            )
            features[f"{name}_frequency"] = F.coalesce(*frequencies, F.lit(1))
        return self._look_up(df).withColumns(features).drop(*map(_key, self.columns))

    def replace_rare(self, df: DataFrame) -> DataFrame:
        """Replace non-null values that are not among the fitted categories with ``__rare__``."""
        if (
            sum(encoding.size_bytes for encoding in self.columns.values())
            > INLINE_BYTES
        ):
            grouped = self._look_up(df).withColumns(
                {name: _group(name) for name in self.columns}
            )
            return grouped.selectExpr(*map(sql_text.quote_identifier, df.columns))
        fitted = self.categories.select("column_name", "category").collect()
        replacements = {}
        for name in self.columns:
            known_categories = [
                RARE,
                *(category for column_name, category in fitted if column_name == name),
            ]
            value = _category_sql(df, name)
            in_list = ", ".join(map(sql_text.literal, known_categories))
            replacements[name] = F.expr(
                f"if({value} NOT IN ({in_list}), '{RARE}', {value})"
            )
        return df.withColumns(replacements)

    def grouping_report(self, df: DataFrame) -> DataFrame:
        """Count the rows and distinct original values per column and category after ``replace_rare``."""
        value_counts = cells.value_counts(df, list(self.columns), "string")
        fitted = self.categories.select(
            "column_name", F.col("category").alias("value"), "category"
        )
        grouped = value_counts.join(
            fitted.hint("merge"), ["column_name", "value"], "left"
        ).fillna(RARE, "category")
        return grouped.groupBy("column_name", "category").agg(
            F.sum("n").alias("row_count"), F.count("*").alias("source_values")
        )

    def describe(self) -> DataFrame:
        """Return the fitted categories with the global rate and each column's fallback rate."""
        fallbacks = [
            F.when(
                F.col("column_name") == name, _double_literal(encoding.fallback_rate)
            )
            for name, encoding in self.columns.items()
        ]
        return self.categories.select(
            "column_name",
            "category",
            "frequency",
            "fraud_count",
            _double_literal(self.global_rate).alias("global_rate"),
            "fraud_rate_smooth",
            F.coalesce(*fallbacks, _double_literal(None)).alias("fallback_rate"),
        )

    def save(self, folder: str) -> None:
        write_parquet(self.describe(), f"{folder}/categories")
        columns = {name: asdict(encoding) for name, encoding in self.columns.items()}
        state = {
            "columns": columns,
            "global_rate": self.global_rate,
            "groups_rare": self.groups_rare,
        }
        files.write_json(self.categories.sparkSession, f"{folder}/encoder.json", state)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CategoryEncoder:
        state = files.read_json(spark, f"{folder}/encoder.json")
        columns = {
            name: ColumnEncoding(**encoding)
            for name, encoding in state["columns"].items()
        }
        return cls(
            read_complete(spark, f"{folder}/categories"),
            columns,
            state["global_rate"],
            state["groups_rare"],
        )

    def _look_up(self, df: DataFrame) -> DataFrame:
        require_columns(df, *self.columns)
        lookups = []
        for name, encoding in self.columns.items():
            lookup_df = self.categories.filter(F.col("column_name") == name).select(
                F.col("category").alias(_key(name)),
                F.col("fraud_rate_smooth").alias(f"{name}_fraud_rate_smooth"),
                F.col("frequency").alias(f"{name}_frequency"),
            )
            lookups.append(Lookup(lookup_df, [_key(name)], encoding.size_bytes))
        join_keys = {
            _key(name): F.expr(_category_sql(df, name)) for name in self.columns
        }
        return join_lookups(df.withColumns(join_keys), *lookups)


@dataclass(frozen=True)
class RiskTable:
    """Lookup table of the unsmoothed fraud rate and row count per key value in the training set."""

    lookup: Lookup
    fallback_rate: float | None

    @classmethod
    def fit(
        cls, train: DataFrame, key: str, rate_column: str, count_column: str
    ) -> RiskTable:
        require_columns(train, key, LABEL)
        grouped = train.dropna(subset=[key, LABEL]).groupBy(key)
        rates = grouped.agg(
            F.avg(LABEL).alias(rate_column), F.count("*").alias(count_column)
        )
        rates, metrics = materialize_with_metrics(
            rates, size_bytes=estimate_size_bytes(rates), mean_rate=F.avg(rate_column)
        )
        return cls(Lookup(rates, [key], metrics.size_bytes), metrics.mean_rate)

    def transform(self, df: DataFrame, training: bool = False) -> DataFrame:
        """Add the fraud rate and count columns.

        When ``training`` is true, both stay null for null keys. Otherwise, null and unseen keys get a count of 1 and
        the unweighted mean of all rates.
        """
        _, rate_column, count_column = self.lookup.table.columns
        joined = join_lookups(df, self.lookup)
        if training:
            return joined
        fallbacks = {
            rate_column: _double_literal(self.fallback_rate),
            count_column: F.lit(1),
        }
        return joined.withColumns(
            {name: F.coalesce(name, fallback) for name, fallback in fallbacks.items()}
        )

    def save(self, folder: str) -> None:
        write_parquet(self.lookup.table, f"{folder}/rates")
        state = {
            "fallback_rate": self.fallback_rate,
            "size_bytes": self.lookup.size_bytes,
        }
        files.write_json(self.lookup.table.sparkSession, f"{folder}/risk.json", state)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RiskTable:
        state = files.read_json(spark, f"{folder}/risk.json")
        rates = read_complete(spark, f"{folder}/rates")
        return cls(
            Lookup(rates, rates.columns[:1], state["size_bytes"]),
            state["fallback_rate"],
        )


def fit_email_risk(train: DataFrame) -> RiskTable:
    return RiskTable.fit(train, EMAIL, "email_fraud_rate", "email_frequency")


def fit_family_risk(train: DataFrame) -> RiskTable:
    """Fit the card family risk table.

    Fitting derives ``card_family`` from the card column, but the input to ``transform`` must already contain it.
    """
    return RiskTable.fit(
        train.withColumn(CARD_FAMILY, card_family()),
        CARD_FAMILY,
        "card_family_fraud_rate",
        "card_family_count",
    )


def _category_sql(df: DataFrame, name: str) -> str:
    """Return SQL that converts a column to the string representation used by ``count_categories``."""
    return f"string({sql_text.value_or_null(df.schema[name])})"


def _key(name: str) -> str:
    return f"_{name}_key"


def _group(name: str) -> Column:
    key = F.col(_key(name))
    return F.when(key.isNull() | F.col(f"{name}_frequency").isNotNull(), key).otherwise(
        RARE
    )


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")
