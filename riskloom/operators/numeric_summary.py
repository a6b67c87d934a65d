"""Profile the range, distribution shape and narrowest type of numeric columns in one pass, without shuffling rows."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import INTEGER_BITS, numeric_columns
from riskloom.operators import cells
from riskloom.sources.scratch import materialize

SKEWNESS_THRESHOLD = 3.0

# Maximum absolute error allowed when downcasting a double column to float.
FLOAT_TOLERANCE = 5e-4


class ValueRange(NamedTuple):
    """The minimum and maximum of a set of values."""

    low: float
    high: float


@dataclass(frozen=True)
class NumericSummary:
    """Summary statistics over finite values. All reports derive from ``facts``, which has one row per numeric column."""

    facts: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> NumericSummary:
        aggregates = [
            F.expr("count(*) AS n"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("min(value) < max(value) OR min(rest) < max(rest) AS varies"),
            F.expr(f"skewness({cells.FROM_ORIGIN}) AS plain_skewness"),
            F.expr("max(abs(double(float(value)) - value)) AS float_error"),
        ]
        columns = numeric_columns(df)
        stats = cells.aggregate_cells(
            df,
            columns,
            aggregates,
            per_column={"origin": cells.compute_origins(df, columns)},
        )
        return cls(cells.join_numeric_stats(df, stats))

    def stored(self) -> NumericSummary:
        """Materialize all statistics so that reports share one pass. Otherwise each report computes only what it uses."""
        return NumericSummary(materialize(self.facts))

    def ranges(self) -> dict[str, ValueRange]:
        """Return the range of each column that has values, in schema order."""
        rows = (
            self.facts.select("position", "column_name", "min_value", "max_value")
            .dropna()
            .collect()
        )
        return {name: ValueRange(low, high) for _, name, low, high in sorted(rows)}

    def shapes(self, skew_limit: float = SKEWNESS_THRESHOLD) -> DataFrame:
        """Return ``value_count``, ``is_constant``, bias-adjusted ``skewness`` and ``is_skewed`` for each column.

        Skewness is null for fewer than three values, and otherwise 0 if all are equal. An empty column is constant.
        """
        adjusted_skewness = "plain_skewness * sqrt(double(n) * (n - 1)) / (n - 2)"
        return self.facts.selectExpr(
            "column_name",
            "zeroifnull(n) AS value_count",
            "varies IS NOT TRUE AS is_constant",
            f"CASE WHEN n > 2 THEN if(varies, {adjusted_skewness}, 0) END AS skewness",
        ).withColumn("is_skewed", F.abs(F.zeroifnull("skewness")) > skew_limit)

    def narrowest_types(self) -> DataFrame:
        """Return each column's source type, the narrowest type it can be downcast to, and its range."""
        source_type = F.col("data_type")
        low = F.zeroifnull("min_value")
        high = F.zeroifnull("max_value")
        candidate_types = [
            F.when(
                source_type.isin(*INTEGER_BITS)
                & (low >= -(2.0 ** (bits - 1)))
                & (high < 2.0 ** (bits - 1)),
                name,
            )
            for name, bits in INTEGER_BITS.items()
        ]
        candidate_types.append(
            F.when(
                (source_type == "double")
                & (F.zeroifnull("float_error") <= FLOAT_TOLERANCE),
                "float",
            )
        )
        narrow_type = F.coalesce(*candidate_types, source_type).alias("narrow_type")
        return self.facts.select(
            "column_name",
            source_type.alias("source_type"),
            narrow_type,
            "min_value",
            "max_value",
        )
