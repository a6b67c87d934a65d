"""Data completeness profiling. Null, NaN and infinite values count as missing; empty strings do not."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.columns import LABEL
from riskloom.functions.names import feature_category, feature_groups, feature_kinds
from riskloom.operators import cells
from riskloom.operators.merging import merge_unique, add_merge_weights
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import union_with_label, union_all

TOP_MISSING_COLUMNS = 10

_COLUMNS_WITH_MISSING_EXPR = (
    "int(count_if(value_count < row_count)) AS columns_with_missing"
)
_OVERVIEW_EXPRS = (
    "max(row_count) AS row_count",
    "int(count(*)) AS column_count",
    "sum(row_count) AS cell_count",
    "try_divide(sum(value_count), sum(row_count)) AS density",
    _COLUMNS_WITH_MISSING_EXPR,
)


@dataclass(frozen=True)
class CompletenessProfile:
    """Per-column ``counts`` of rows and non-missing values, from which all completeness reports are derived."""

    counts: DataFrame

    @classmethod
    def of(cls, table: DataFrame) -> CompletenessProfile:
        return cls(
            cells.describe_schema(table).join(
                cells.count_non_missing(table), "column_name"
            )
        )

    @classmethod
    def of_merge(
        cls, transactions: DataFrame, identity: DataFrame | None
    ) -> CompletenessProfile:
        """Profile the output of ``merge_identity`` without shuffling wide rows or fanning out on duplicate keys."""
        if identity is None:
            return cls.of(transactions)
        weighted_sides = add_merge_weights(transactions, identity, "_weight")
        counts = union_all(
            cells.count_non_missing(side, weight="_weight") for side in weighted_sides
        )
        # The transaction side includes unmatched rows, so its row count equals that of the join.
        counts = counts.withColumn("row_count", F.expr("max(row_count) OVER ()"))
        return cls(
            cells.describe_schema(merge_unique(transactions, identity)).join(
                counts, "column_name"
            )
        )

    def stored(self) -> CompletenessProfile:
        """Materialize the counts so that several reports share one scan of the table."""
        return CompletenessProfile(materialize(self.counts))

    def overview(self) -> DataFrame:
        """Return one row with the table's shape, fraction of non-missing cells and number of incomplete columns."""
        return self.counts.selectExpr(*_OVERVIEW_EXPRS)

    def missing_values(self) -> DataFrame:
        """Return the columns with missing values, ranked by missing count."""
        missing_counts = self.counts.selectExpr(
            "*", "row_count - value_count AS missing_count"
        ).filter("missing_count > 0")
        return missing_counts.selectExpr(
            "column_name",
            "missing_count",
            "100 * missing_count / row_count AS missing_pct",
            "row_number() OVER (ORDER BY missing_count DESC, column_name) AS missing_rank",
        ).withColumn(
            f"in_top_{TOP_MISSING_COLUMNS}",
            F.col("missing_rank") <= TOP_MISSING_COLUMNS,
        )

    def column_families(self) -> DataFrame:
        """Return column counts and missing rates by data type and by name-derived category, group and kind."""
        column_name = F.col("column_name")
        schemes = {
            "type": F.array("data_type"),
            "category": F.array(feature_category(column_name)),
            "group": feature_groups(column_name),
            "kind": feature_kinds(column_name),
        }
        classified = self.counts.withColumns(schemes)
        per_scheme = classified.unpivot(
            ["row_count", "value_count"], list(schemes), "scheme", "families"
        )
        return (
            per_scheme.withColumn("family", F.explode("families"))
            .groupBy("scheme", "family")
            .agg(
                F.expr("int(count(*)) AS column_count"),
                F.expr(_COLUMNS_WITH_MISSING_EXPR),
                F.expr(
                    "try_divide(sum(row_count - value_count), sum(row_count)) AS missing_rate"
                ),
            )
        )


def compare_splits(train: CompletenessProfile, test: CompletenessProfile) -> DataFrame:
    """Return one row per split with its size, completeness, feature counts by type and overlap with the other split."""
    column_stats = union_with_label(
        "split_name", {"train": train.counts, "test": test.counts}
    ).withColumns(
        {
            "is_feature": F.col("column_name") != LABEL,
            "is_shared": F.count("*").over(Window.partitionBy("column_name")) == 2,
        }
    )
    split_stats = column_stats.groupBy("split_name").agg(
        *map(F.expr, _OVERVIEW_EXPRS),
        F.expr("int(count_if(is_feature)) AS feature_count"),
        F.expr("int(count_if(is_feature AND is_numeric)) AS numeric_features"),
        F.expr("int(count_if(is_feature AND data_type = 'string')) AS text_features"),
        F.expr("int(count_if(is_feature AND is_shared)) AS common_features"),
        F.expr(
            "sort_array(array_agg(column_name) FILTER (WHERE is_feature AND NOT is_shared)) AS own_features"
        ),
    )
    return split_stats.selectExpr(
        "*",
        "max(feature_count) OVER () - min(feature_count) OVER () AS feature_difference",
    )
