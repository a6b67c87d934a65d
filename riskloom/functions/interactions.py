"""Interaction features. Features whose optional input column is missing are skipped."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.columns import AMOUNT, BROWSER, CARD, EMAIL
from riskloom.functions import sql_text
from riskloom.functions.temporal import HOUR
from riskloom.functions.values import (
    EPSILON,
    finite_or_null,
    flag,
    floor_div,
    format_key_part,
)

CARD_FAMILY = "card_family"
CARDS_PER_FAMILY = 1000

# Composite keys and their source columns.
COMBOS = {
    "card_product_combo": (CARD, "productcd"),
    "addr_combo": ("addr1", "addr2"),
    "email_domains_combo": (EMAIL, "r_emaildomain"),
    "card_browser_combo": (CARD, BROWSER),
    "productcd_card4_combo": ("productcd", "card4"),
}

# Free email providers, followed by their placeholder domains in anonymised data.
FREE_EMAIL_DOMAINS = (
    "gmail.com",
    "yahoo.com",
    "hotmail.com",
    "outlook.com",
    "postfree.example",
    "mailgratis.example",
)


def card_family(card_col: str = CARD) -> Column:
    return floor_div(F.col(card_col), CARDS_PER_FAMILY)


def is_free_email(
    domain_col: str = EMAIL, providers: Sequence[str] = FREE_EMAIL_DOMAINS
) -> Column:
    return flag(F.col(domain_col).cast("string").isin(*providers))


def amount_time_interactions(time_features: Mapping[str, Column]) -> dict[str, Column]:
    """Build amount interactions with the card family and with the hour and flags from ``temporal.time_features``."""
    amount, hour = F.col(AMOUNT), time_features[HOUR]

    def amount_if(time_flag: str) -> Column:
        return F.when(time_features[time_flag] == 1, amount).otherwise(0.0)

    return {
        "amt_per_hour": amount / (hour + 1),
        "amt_hour_interaction": amount * hour,
        "amt_weekend_ratio": amount_if("is_weekend"),
        "amt_weekend_interaction": amount_if("is_weekend"),
        "amt_night_interaction": amount_if("is_night"),
        "amt_business_interaction": amount_if("is_business_hours"),
        "card_family_amt_interaction": card_family() * amount,
    }


def behavior_interactions(
    hour: Column, velocity_col: str = "velocity_1h"
) -> dict[str, Column]:
    """Multiply amount rank by hour, and velocity by log amount. Requires the rank and velocity columns."""
    return {
        "amt_rank_hour_interaction": F.col("amt_rank_within_card") * hour,
        "velocity_amt_interaction": F.col(velocity_col) * F.log1p(AMOUNT),
    }


def categorical_combos(
    schema: StructType, combos: Mapping[str, Sequence[str]] = COMBOS
) -> dict[str, Column]:
    """Build human-readable, non-null composite keys such as ``315.0_nan``."""
    return {
        name: F.concat_ws(
            "_", *(format_key_part(schema[key_col]) for key_col in key_cols)
        )
        for name, key_cols in combos.items()
        if _has_columns(schema, *key_cols)
    }


def crossed_key(schema: StructType, key_cols: Sequence[str]) -> Column:
    """Build a collision-free composite key that matches only if all key columns are equal (null-safe).

    Unlike ``categorical_combos``, it distinguishes the string ``nan`` from null, and ``(a_b, c)`` from ``(a, b_c)``.
    """
    values = [
        (
            finite_or_null(name) + 0.0
            if sql_text.is_floating(schema[name])
            else F.col(name)
        )
        for name in key_cols
    ]
    key_parts = [value.cast("string") for value in values]
    return F.concat(
        *(
            F.coalesce(F.concat(F.length(part), F.lit(":"), part), F.lit("-"))
            for part in key_parts
        )
    )


def match_and_distance_features(schema: StructType) -> dict[str, Column]:
    """Compare a payment's two addresses, email domains and distances. Missing values never match."""

    def columns_match(left: str, right: str) -> Column:
        return flag(
            F.expr(
                f"{sql_text.value_or_null(schema[left])} = {sql_text.value_or_null(schema[right])}"
            )
        )

    features = {}
    if _has_columns(schema, "addr1", "addr2"):
        features["addr_mismatch"] = 1 - columns_match("addr1", "addr2")
    if _has_columns(schema, EMAIL, "r_emaildomain"):
        features["email_domain_match"] = columns_match(EMAIL, "r_emaildomain")
    if _has_columns(schema, "dist1", "dist2"):
        dist1 = finite_or_null("dist1")
        dist2 = finite_or_null("dist2")
        features["dist_ratio"] = F.try_divide(dist1, dist2 + EPSILON)
        features["dist_sum"] = dist1 + dist2
        features["dist_diff"] = F.abs(dist1 - dist2)
    return features


def _has_columns(schema: StructType, *names: str) -> bool:
    return set(names) <= set(schema.names)
