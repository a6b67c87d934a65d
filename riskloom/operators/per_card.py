"""Add features that depend on a card's other transactions.

Most cards have few transactions, and one shuffle by card serves all their window functions. The data can be heavily
skewed, though: one card may account for a third of the table. Rows of these hot cards are split off, aggregated per
second or per amount across all tasks, and get their features from lookup joins. Both paths are exact and give the
same values.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import CARD, TIME
from riskloom.operators.hot_groups import split_hot_groups
from riskloom.operators.lookups import Lookup, join_lookups
from riskloom.session import run_concurrently
from riskloom.sources.scratch import materialize

# Surrogate key for hot-card rows, unique even across duplicates.
ROW_ID = "_row"

# A lookback window frame could overflow for timestamps below this, so cards that have them also use the lookup path.
MIN_WINDOW_TIME = -(2**62)


class CardFeatures(ABC):
    """A set of feature columns, implemented with windows for regular cards and with lookups for hot cards."""

    @abstractmethod
    def by_window(self, df: DataFrame) -> DataFrame:
        """Add the features using window functions partitioned by card."""

    @abstractmethod
    def lookups(self, df: DataFrame) -> list[Lookup]:
        """Build the feature lookups without sending all of a card's rows to a single task."""

    def from_lookups(self, df: DataFrame) -> DataFrame:
        """Derive the final features from the joined lookup columns. By default, return the input unchanged."""
        return df

    def defaults(self) -> dict[str, int]:
        """Return the fill values for null features. Rows without a card get only these values."""
        return {}


def add_card_features(df: DataFrame, *features: CardFeatures) -> DataFrame:
    """Add all the features at once. The input is read several times, so it should be materialized and have few columns."""
    may_overflow = F.col(TIME) < MIN_WINDOW_TIME if TIME in df.columns else None
    regular_df, hot_df = split_hot_groups(df, CARD, also=may_overflow)
    result = _add_features_by_window(regular_df, features)
    if hot_df is not None:
        result = result.unionByName(_add_features_by_lookup(hot_df, features))
    defaults = {
        name: value
        for feature in features
        for name, value in feature.defaults().items()
    }
    return result.withColumns(
        {name: F.expr(f"coalesce({name}, {value})") for name, value in defaults.items()}
    )


def _add_features_by_window(
    df: DataFrame, features: Sequence[CardFeatures]
) -> DataFrame:
    result = df
    for feature in features:
        result = feature.by_window(result)
    feature_columns = [name for name in result.columns if name not in df.columns]
    return result.withColumns(
        {name: F.expr(f"if({CARD} IS NULL, NULL, {name})") for name in feature_columns}
    )


def _add_features_by_lookup(
    df: DataFrame, features: Sequence[CardFeatures]
) -> DataFrame:
    indexed_df = materialize(df.withColumn(ROW_ID, F.monotonically_increasing_id()))
    with_card_df = indexed_df.dropna(subset=CARD)
    lookups = run_concurrently(
        df.sparkSession,
        *(partial(feature.lookups, with_card_df) for feature in features),
    )
    result = join_lookups(indexed_df, *chain.from_iterable(lookups))
    for feature in features:
        result = feature.from_lookups(result)
    return result.drop(ROW_ID)
