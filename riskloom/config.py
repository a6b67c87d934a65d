"""Configuration for the feature engineering jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any


@dataclass(frozen=True)
class FeatureConfig:
    """Settings that control which features are built and how.

    Attributes:
        velocity_hours: Window lengths, in hours, for per-card transaction counts.
        cyclical_features: Time parts to encode as sine and cosine: ``hour``, ``day`` or both.
        amount_percentiles: Percentiles in each card's spending profile.
        price_endings: Trailing digits of an amount to flag.
        outlier_threshold: Absolute per-card z-score above which an amount is an outlier.
        zscore_threshold: Absolute table-wide z-score above which an amount is extreme.
        encoded_columns: Categorical columns to target-encode (smoothed fraud rate) and frequency-encode.
        smoothing: Weight, in rows, of the global fraud rate in each category's smoothed rate.
        min_category_frequency: Categories with fewer training rows share one encoding; ``None`` disables pooling.
        contamination: Fraction of training rows that the isolation forest flags as anomalies.
        calendar_origin: ISO timestamp of event time 0 (UTC by default); ``None`` disables the calendar features.
        whole_time_units: Floor hours, days and weeks instead of keeping fractional values.
        parse_device_text: Parse browser names and screen widths instead of using the raw strings.
        correlation_threshold: Feature selection drops the later of two columns correlated above this threshold.
        max_features: If set, feature selection keeps only this many of the most informative numeric features.
        seed: Seed for all random operations.
    """

    velocity_hours: tuple[int, ...] = (1, 24, 168)
    cyclical_features: tuple[str, ...] = ("hour", "day")
    amount_percentiles: tuple[float, ...] = (0.25, 0.5, 0.75, 0.95)
    price_endings: tuple[str, ...] = ("99", "95")
    outlier_threshold: float = 2.0
    zscore_threshold: float = 3.0
    encoded_columns: tuple[str, ...] = (
        "productcd",
        "card4",
        "card6",
        "p_emaildomain",
        "r_emaildomain",
        "m1",
        "m2",
        "m3",
    )
    smoothing: float = 10.0
    min_category_frequency: int | None = 5
    contamination: float = 0.1
    calendar_origin: str | None = "2024-01-01T00:00:00"
    whole_time_units: bool = False
    parse_device_text: bool = False
    correlation_threshold: float = 0.7
    max_features: int | None = None
    seed: int = 42

    def __post_init__(self) -> None:
        if not self.velocity_hours or min(self.velocity_hours) < 1:
            raise ValueError(
                "velocity_hours needs at least one window, each of an hour or more"
            )
        if not set(self.cyclical_features) <= {"hour", "day"}:
            raise ValueError("cyclical_features may only name 'hour' and 'day'")
        if not all(
            0 <= fraction <= 1
            for fraction in (*self.amount_percentiles, self.contamination)
        ):
            raise ValueError(
                "amount_percentiles and contamination must lie between 0 and 1"
            )
        if self.smoothing < 0:
            raise ValueError("smoothing must not be negative")

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> FeatureConfig:
        """Build a config from parsed JSON, using defaults for missing keys."""
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in settings.items()
            }
        )


DEFAULT_CONFIG = FeatureConfig()

# Basic feature set: no rare-category pooling and no calendar features.
BASIC_CONFIG = FeatureConfig(min_category_frequency=None, calendar_origin=None)
