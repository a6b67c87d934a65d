"""Classification of features by keywords in their names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ORIGINAL = "original"

# Substrings for each metadata report category. The first category that matches the lowercased name is used.
CATEGORY_KEYWORDS = {
    "temporal": "velocity time hour day weekend night business cyclical sin cos",
    "amount": "amt amount decimal round log sqrt cbrt",
    "anomaly": "anomaly outlier zscore extreme isolation",
    "frequency": "frequency fraud_rate _count smooth",
    "interaction": "interaction combo _x_",
    "identity": "card addr email device id",
    "statistical": "mean std median min max percentile rank",
}

# Substrings for each feature importance group. A feature belongs to every group that its lowercased name matches.
GROUP_KEYWORDS = {
    "temporal": "hour day week time velocity sin cos",
    "amount": "amt amount transaction",
    "device": "device browser screen mobile desktop",
    "frequency": "fraud_rate frequency",
    "interaction": "interaction combo",
    "anomaly": "anomaly zscore outlier consistency",
}

# Case-sensitive substrings for each feature kind in the table overview. A feature can match several kinds.
KIND_KEYWORDS = {
    "Temporal": "hour day velocity sin cos",
    "Amount-based": "_log _sqrt amt_",
    "Frequency": "fraud_rate frequency",
    "Interaction": "interaction combo",
}

# A name containing none of these substrings is also assigned the kind "Original".
DERIVED_KEYWORDS = "_log _sqrt _sin _cos velocity fraud_rate interaction"


def feature_category(name: Column) -> Column:
    return F.coalesce(
        *_match_families(F.lower(name), CATEGORY_KEYWORDS), F.lit(ORIGINAL)
    )


def feature_groups(name: Column) -> Column:
    """Return the array of groups that a feature belongs to, which may be empty."""
    return F.array_compact(F.array(*_match_families(F.lower(name), GROUP_KEYWORDS)))


def group_members(names: Sequence[str]) -> dict[str, list[str]]:
    """Map each group to its feature names, listing unmatched names under ``other``."""
    groups = {
        group: [
            name
            for name in names
            if any(keyword in name.lower() for keyword in keywords.split())
        ]
        for group, keywords in GROUP_KEYWORDS.items()
    }
    return groups | {
        "other": [
            name
            for name in names
            if not any(name in members for members in groups.values())
        ]
    }


def feature_kinds(name: Column) -> Column:
    """Return the array of kinds that match a feature name."""
    original = F.when(~_contains_any(name, DERIVED_KEYWORDS), "Original")
    return F.array_compact(F.array(original, *_match_families(name, KIND_KEYWORDS)))


def _match_families(name: Column, family_keywords: Mapping[str, str]) -> list[Column]:
    return [
        F.when(_contains_any(name, keywords), family)
        for family, keywords in family_keywords.items()
    ]


def _contains_any(name: Column, keywords: str) -> Column:
    return name.rlike("|".join(keywords.split()))
