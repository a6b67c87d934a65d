"""Isolate hot keys whose window partitions would be too large for a single task."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.lookups import Lookup, join_lookups, get_max_group_rows


class HotKeySplit(NamedTuple):
    """Rows split into ordinary and hot groups. ``hot`` is ``None`` if there are no hot keys."""

    ordinary: DataFrame
    hot: DataFrame | None


def split_hot_groups(
    df: DataFrame, key: str, also: Column | None = None
) -> HotKeySplit:
    """Split rows by whether their key's row count exceeds the maximum group size.

    A group with any row matching ``also`` is hot regardless of size. Null keys count as one group and go to the hot
    split whenever there is one. The input is scanned several times, so it should be materialized.
    """
    is_hot = F.count("*") > get_max_group_rows(df.sparkSession)
    if also is not None:
        is_hot |= F.bool_or(also)
    hot_keys = Lookup.of(df.groupBy(key).agg(is_hot.alias("_hot")).filter("_hot"), key)
    if hot_keys.is_empty:
        return HotKeySplit(df, None)
    flagged = join_lookups(df, hot_keys)
    is_ordinary = F.col(key).isNotNull() & F.col("_hot").isNull()
    return HotKeySplit(
        flagged.filter(is_ordinary).drop("_hot"),
        flagged.filter(~is_ordinary).drop("_hot"),
    )
