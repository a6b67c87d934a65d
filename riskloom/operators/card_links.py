"""Connected components of cards linked directly or transitively through shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import CARD, LABEL
from riskloom.functions.values import finite_or_null
from riskloom.operators.components import connected_components
from riskloom.operators.lookups import Lookup, join_lookups
from riskloom.sources.scratch import materialize

# A device is identified by its model and two network codes.
DEVICE_MODEL = "deviceinfo"
NETWORK_CODES = ("id_19", "id_20")


def find_linked_card_groups(df: DataFrame) -> DataFrame:
    """Return the group of each card in the merged transactions, with the group's card count, row count and fraud rate.

    The group id is the smallest card id in the group.
    """
    df = materialize(
        df.select(CARD, LABEL, DEVICE_MODEL, *NETWORK_CODES).dropna(subset=CARD)
    )
    group_lookup = Lookup.of(
        connected_components(_device_links(df)).toDF(CARD, "group_id"), CARD
    )
    card_stats = df.groupBy(CARD).agg(
        F.count("*").alias("n"), F.sum(LABEL).alias("frauds")
    )
    card_stats = materialize(
        join_lookups(card_stats, group_lookup).withColumn(
            "group_id", F.coalesce("group_id", CARD)
        )
    )
    group_stats = card_stats.groupBy("group_id").agg(
        F.count("*").alias("group_cards"),
        F.sum("n").alias("group_rows"),
        (F.sum("frauds") / F.sum("n")).alias("group_fraud_rate"),
    )
    return join_lookups(
        card_stats.select(CARD, "group_id"), Lookup.of(group_stats, "group_id")
    )


def _device_links(df: DataFrame) -> DataFrame:
    """Return edges from each card to its device's smallest card id, connecting them without generating all pairs."""
    device_cols = [DEVICE_MODEL, *NETWORK_CODES]
    usage_df = df.filter(F.trim(DEVICE_MODEL) != "").withColumns(
        {code: finite_or_null(code) for code in NETWORK_CODES}
    )
    usage_df = materialize(usage_df.select(CARD, *device_cols).dropna().distinct())
    min_card_lookup = Lookup.of(
        usage_df.groupBy(*device_cols).agg(F.min(CARD).alias("first_card")),
        *device_cols,
    )
    return (
        join_lookups(usage_df, min_card_lookup)
        .select(CARD, "first_card")
        .filter(F.col(CARD) != F.col("first_card"))
    )
