"""Per-card amount statistics and outlier features.

Amounts must have passed ``cleaning.coerce_inputs``. Rows with a null card get null features and flags of 0. Except in
``add_past_outliers``, the statistics cover all input rows, including later ones, so they are not point-in-time safe.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.columns import AMOUNT, CARD, TIME
from riskloom.config import DEFAULT_CONFIG
from riskloom.functions import moments, sql_text, temporal
from riskloom.functions.amounts import zscore, outlier_features
from riskloom.functions.values import EPSILON, flag, floor_div
from riskloom.operators import distributions
from riskloom.operators.hot_groups import split_hot_groups
from riskloom.operators.lookups import Lookup, join_lookups
from riskloom.operators.per_card import CardFeatures, add_card_features
from riskloom.session import run_concurrently
from riskloom.sources.scratch import materialize

PREFIX = "card_amt_"

# Columns used for the per-card consistency features.
BEHAVIOR_COLUMNS = (temporal.HOUR, "is_weekend", AMOUNT)

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# Both windows use the same ordering so that they share a single sort.
_AMOUNT_WINDOW_SPEC = f"PARTITION BY {CARD} ORDER BY {AMOUNT}"
_CUMULATIVE_WINDOW = f"OVER ({_AMOUNT_WINDOW_SPEC})"
_FULL_CARD_WINDOW = f"OVER ({_AMOUNT_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


def percentile_name(quantile: float) -> str:
    return "median" if quantile == 0.5 else f"p{quantile * 100:g}".replace(".", "_")


def spending_profiles(
    df: DataFrame, percentiles: Sequence[float] = DEFAULT_CONFIG.amount_percentiles
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact percentiles of each card's amounts."""
    regular_df, hot_df = split_hot_groups(
        df.select(CARD, AMOUNT).dropna(subset=CARD), CARD
    )
    aggregated = regular_df.groupBy(CARD).agg(
        *map(F.expr, _profile_aggregates(percentiles))
    )
    profiles = _finalize_profiles(aggregated, percentiles)
    return (
        profiles
        if hot_df is None
        else profiles.unionByName(
            _profiles_from_ranks(rank_amounts(hot_df), percentiles)
        )
    )


def approx_spending_profiles(
    df: DataFrame, percentiles: Sequence[float] = DEFAULT_CONFIG.amount_percentiles
) -> DataFrame:
    """Return each card's exact count, min and max, plus percentiles from a bounded-size sketch, in a single shuffle."""
    estimates = F.percentile_approx(AMOUNT, list(percentiles), PERCENTILE_ACCURACY)
    return (
        df.dropna(subset=CARD)
        .groupBy(CARD)
        .agg(
            F.count("*").alias(f"{PREFIX}count"),
            F.min(AMOUNT).alias(f"{PREFIX}min"),
            *(
                estimates[index].alias(PREFIX + percentile_name(q))
                for index, q in enumerate(percentiles)
            ),
            F.max(AMOUNT).alias(f"{PREFIX}max"),
        )
    )


def compute_amount_stats(df: DataFrame) -> DataFrame:
    """Return only the mean and sample standard deviation of each card's amounts, which require no ranking."""
    summary = moments.aggregate_moments(AMOUNT)
    return (
        df.dropna(subset=CARD)
        .groupBy(CARD)
        .agg(
            summary["mean"].alias(f"{PREFIX}mean"),
            moments.sample_std(summary).alias(f"{PREFIX}std"),
        )
    )


def rank_amounts(df: DataFrame) -> DataFrame:
    """Return each card's distinct amounts with their counts and ranks, at any cardinality."""
    return distributions.rank_values(
        distributions.count_values(df.dropna(subset=CARD), CARD, AMOUNT), CARD
    )


def add_amount_rank(df: DataFrame) -> DataFrame:
    """Add ``amt_rank_within_card``: the amount's percentile rank within its card, in (0, 1], with ties averaged."""
    return add_card_features(df, AmountRank())


def add_card_outliers(
    df: DataFrame, threshold: float = DEFAULT_CONFIG.outlier_threshold
) -> DataFrame:
    """Add the card's mean and standard deviation, ``amt_deviation_from_mean`` and ``is_amt_outlier``."""
    return join_lookups(df, Lookup.of(compute_amount_stats(df), CARD)).withColumns(
        outlier_features(threshold)
    )


def add_consistency(df: DataFrame) -> DataFrame:
    """Add the card's standard deviations of hour, weekend flag and amount, and their inverses.

    The input must already contain the time features.
    """
    return join_lookups(
        df, *BehaviorStddevs().lookups(df.dropna(subset=CARD))
    ).withColumns(consistency_features())


def add_past_outliers(
    df: DataFrame, threshold: float = DEFAULT_CONFIG.outlier_threshold
) -> DataFrame:
    """Score each amount against the card's strictly earlier transactions, so the result is point-in-time safe.

    Adds ``past_count``, ``past_mean``, ``past_std``, ``amt_deviation_from_past`` and ``is_amt_outlier``.
    """
    deviation = zscore("past_mean", "past_std")
    outlier_cols = {
        "amt_deviation_from_past": deviation,
        "is_amt_outlier": flag(deviation > threshold),
    }
    return add_card_features(df, PastAmountStats()).withColumns(outlier_cols)


def consistency_features() -> dict[str, Column]:
    """Return expressions for the inverses of the ``BehaviorStddevs`` columns, which must already be present."""
    return {
        f"{column}_consistency": 1 / (F.col(f"{column}_user_std") + EPSILON)
        for column in BEHAVIOR_COLUMNS
    }


def zscore_features(
    df: DataFrame, threshold: float = DEFAULT_CONFIG.zscore_threshold
) -> dict[str, Column]:
    """Return ``amt_zscore`` and ``is_amt_extreme``, based on the global mean and population standard deviation.

    Both statistics are computed eagerly. The score is null if all amounts are equal.
    """
    stats = df.agg(moments.aggregate_moments(AMOUNT)).first()[0]
    stddev = math.sqrt(stats.m2 / stats.n) if stats.n else 0.0
    score = F.try_divide(F.abs(F.col(AMOUNT) - (stats.mean or 0.0)), F.lit(stddev))
    return {"amt_zscore": score, "is_amt_extreme": flag(score > threshold)}


class AmountRank(CardFeatures):
    """Percentile rank of each amount within its card, as ``amt_rank_within_card``."""

    def by_window(self, df: DataFrame) -> DataFrame:
        mean_rank = f"(rank() {_CUMULATIVE_WINDOW} + count(*) {_CUMULATIVE_WINDOW}) / 2"
        return df.selectExpr(
            "*", f"{mean_rank} / count(*) {_FULL_CARD_WINDOW} AS amt_rank_within_card"
        )

    def lookups(self, df: DataFrame) -> list[Lookup]:
        return [_rank_lookup(rank_amounts(df))]


@dataclass(frozen=True)
class SpendingProfile(CardFeatures):
    """The ``spending_profiles`` columns and ``AmountRank``, computed from the same sort."""

    percentiles: Sequence[float] = DEFAULT_CONFIG.amount_percentiles

    def by_window(self, df: DataFrame) -> DataFrame:
        aggregated = df.selectExpr(
            "*", *_profile_aggregates(self.percentiles, _FULL_CARD_WINDOW)
        )
        return _finalize_profiles(AmountRank().by_window(aggregated), self.percentiles)

    def lookups(self, df: DataFrame) -> list[Lookup]:
        ranked = materialize(rank_amounts(df))
        return run_concurrently(
            df.sparkSession,
            lambda: Lookup.of(_profiles_from_ranks(ranked, self.percentiles), CARD),
            lambda: _rank_lookup(ranked),
        )


class BehaviorStddevs(CardFeatures):
    """Per-card sample standard deviation of each column in ``BEHAVIOR_COLUMNS``, as ``<column>_user_std``."""

    def by_window(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*",
            *(
                f"stddev_samp({column}) {_FULL_CARD_WINDOW} AS {column}_user_std"
                for column in BEHAVIOR_COLUMNS
            ),
        )

    def lookups(self, df: DataFrame) -> list[Lookup]:
        stddevs = [
            moments.sample_std(moments.aggregate_moments(column)).alias(
                f"{column}_user_std"
            )
            for column in BEHAVIOR_COLUMNS
        ]
        return [Lookup.of(df.groupBy(CARD).agg(*stddevs), CARD)]


class PastAmountStats(CardFeatures):
    """``past_count``, ``past_mean`` and ``past_std`` of the amounts in the card's strictly earlier transactions."""

    def by_window(self, df: DataFrame) -> DataFrame:
        window = f"OVER (PARTITION BY {CARD} ORDER BY bigint({TIME}) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return df.selectExpr(
            "*", f"if({TIME} IS NULL, NULL, {AMOUNT}) AS _paid"
        ).selectExpr(
            "* EXCEPT (_paid)",
            f"count(_paid) {window} AS past_count",
            f"least(greatest(avg(_paid) {window}, min(_paid) {window}), max(_paid) {window}) AS past_mean",
            f"stddev_samp(_paid) {window} AS past_std",
        )

    def lookups(self, df: DataFrame) -> list[Lookup]:
        """For each card and second, merge the moments of earlier weeks with those of earlier seconds in that week."""
        per_second = (
            df.dropna(subset=TIME)
            .groupBy(CARD, TIME)
            .agg(moments.aggregate_moments(AMOUNT).alias("own"))
        )
        per_second = per_second.withColumn(
            "week", floor_div(F.col(TIME), temporal.WEEK_SECONDS)
        )
        per_second = materialize(
            _add_cumulative_moments(
                per_second, Window.partitionBy(CARD, "week").orderBy(TIME)
            )
        )
        per_week = per_second.filter("is_last").selectExpr(
            CARD, "week", "so_far AS own"
        )
        per_week = _add_cumulative_moments(
            per_week, Window.partitionBy(CARD).orderBy("week")
        )
        joined = per_second.join(
            per_week.selectExpr(CARD, "week", "before AS earlier").hint("merge"),
            [CARD, "week"],
        )
        past_moments = F.col("past")
        past_stats = joined.withColumn(
            "past", moments.merged(F.col("earlier"), F.col("before"))
        ).select(
            CARD,
            TIME,
            past_moments["n"].alias("past_count"),
            past_moments["mean"].alias("past_mean"),
            moments.sample_std(past_moments).alias("past_std"),
        )
        return [Lookup.of(past_stats, CARD, TIME)]

    def defaults(self) -> dict[str, int]:
        return {"past_count": 0}


def _profile_aggregates(
    percentiles: Sequence[float], over_clause: str = ""
) -> list[str]:
    """Build the profile's SQL aggregates. Unsafe for hot keys, as ``percentile`` holds a group's values in memory."""
    functions = {
        "count": "count",
        "mean": "avg",
        "std": "stddev_samp",
        "min": "min",
        "max": "max",
    }
    basic_aggs = [
        f"{function}({AMOUNT}) {over_clause} AS {PREFIX}{name}"
        for name, function in functions.items()
    ]
    percentiles_sql = sql_text.array(map(sql_text.literal, percentiles), "double")
    return [
        *basic_aggs,
        f"percentile({AMOUNT}, {percentiles_sql}) {over_clause} AS _percentiles",
    ]


def _finalize_profiles(
    aggregated: DataFrame, percentiles: Sequence[float]
) -> DataFrame:
    """Expand percentiles into named columns, and correct rounding error in mean and std when all amounts are equal."""
    mean_col = f"{PREFIX}mean"
    std_col = f"{PREFIX}std"
    is_constant = f"{PREFIX}min = {PREFIX}max"
    return aggregated.withColumns(
        {
            mean_col: F.expr(f"if({is_constant}, {PREFIX}min, {mean_col})"),
            std_col: F.expr(f"if({is_constant} AND {PREFIX}count > 1, 0, {std_col})"),
            **{
                PREFIX + percentile_name(q): F.expr(f"_percentiles[{i}]")
                for i, q in enumerate(percentiles)
            },
        }
    ).drop("_percentiles")


def _profiles_from_ranks(ranked: DataFrame, percentiles: Sequence[float]) -> DataFrame:
    summary = distributions.summarize(
        ranked, CARD, {percentile_name(q): q for q in percentiles}
    )
    return summary.toDF(CARD, *(PREFIX + name for name in summary.columns[1:]))


def _rank_lookup(ranked: DataFrame) -> Lookup:
    ranks = ranked.selectExpr(
        CARD,
        f"value AS {AMOUNT}",
        "(n_before + (n + 1) / 2) / n_total AS amt_rank_within_card",
    )
    return Lookup.of(ranks, CARD, AMOUNT)


def _add_cumulative_moments(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace ``own`` with cumulative moments that include (``so_far``) and exclude (``before``) the current row."""
    return (
        df.withColumn("anchor", F.first("own.mean").over(window))
        .withColumn(
            "so_far", moments.cumulative_moments(F.col("own"), F.col("anchor"), window)
        )
        .withColumns(
            {
                "before": F.lag("so_far").over(window),
                "is_last": F.lead("anchor").over(window).isNull(),
            }
        )
        .drop("own", "anchor")
    )
