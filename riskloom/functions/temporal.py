"""Features derived from event time, measured in seconds from an arbitrary origin."""

from __future__ import annotations

import math
from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.columns import TIME
from riskloom.config import DEFAULT_CONFIG
from riskloom.functions.values import flag, floor_div

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
WEEK_SECONDS = 604_800

HOUR = f"{TIME}_hour"
DAY = f"{TIME}_day"

# Days of the week and hours of the day that define the time flags. Ranges are inclusive.
WEEKEND_DAYS = (5, 6)
NIGHT_HOURS = (22, 6)
BUSINESS_HOURS = (9, 17)
PEAK_HOURS = (12, 13, 18, 19, 20)

# Inclusive bounds of the years 1 to 9999, in Unix epoch seconds.
CALENDAR_RANGE_SECONDS = (-62_135_596_800, 253_402_300_799)


def seconds_into_period(period: int, time_col: str = TIME) -> Column:
    """Return the non-negative seconds since the start of the current period, or 0 if the time is null."""
    return F.pmod(F.coalesce(time_col, F.lit(0)), F.lit(period))


def hour_of_day(time_col: str = TIME, whole_units: bool = False) -> Column:
    hour = seconds_into_period(DAY_SECONDS, time_col).cast("double") / HOUR_SECONDS
    return hour.cast("int") if whole_units else hour


def day_of_week(time_col: str = TIME, whole_units: bool = False) -> Column:
    day = seconds_into_period(WEEK_SECONDS, time_col).cast("double") / DAY_SECONDS
    return day.cast("int") if whole_units else day


def is_night(hour: Column) -> Column:
    start, end = NIGHT_HOURS
    return flag((hour >= start) | (hour <= end))


def is_weekend(day: Column) -> Column:
    return flag(day.isin(*WEEKEND_DAYS))


def encode_cyclical(name: str, value: Column, period: int) -> dict[str, Column]:
    """Encode a periodic value as sine and cosine, so that the end of the period is adjacent to its start."""
    angle = value * (2 * math.pi) / period
    return {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}


def time_features(
    time_col: str = TIME,
    whole_units: bool = False,
    cyclical_parts: Collection[str] = DEFAULT_CONFIG.cyclical_features,
) -> dict[str, Column]:
    """Build hour, day and week features with their flags and cyclical encodings. A null time is treated as 0.

    By default the time parts are fractional, so the weekend and peak flags match only the first second of each day or
    hour. Set ``whole_units`` to floor the parts so that the flags cover whole days and hours.
    """
    hour = hour_of_day(time_col, whole_units)
    day = day_of_week(time_col, whole_units)
    seconds = F.coalesce(time_col, F.lit(0))
    week = floor_div(seconds, WEEK_SECONDS) if whole_units else seconds / WEEK_SECONDS
    features = {
        f"{time_col}_hour": hour,
        f"{time_col}_day": day,
        f"{time_col}_week": week,
        "is_weekend": is_weekend(day),
        "is_night": is_night(hour),
        "is_business_hours": flag(hour.between(*BUSINESS_HOURS)),
        "is_peak_hours": flag(hour.isin(*PEAK_HOURS)),
        "days_since_start": F.col(time_col) / DAY_SECONDS,
        "hour_of_week": day * 24 + hour,
    }
    for name, value, period in (("hour", hour, 24), ("day", day, 7)):
        if name in cyclical_parts:
            features |= encode_cyclical(name, value, period)
    return features


def calendar_features(origin: str, time_col: str = TIME) -> dict[str, Column]:
    """Build weekday (Monday is 0), six-hour bucket and cyclical features, with time 0 at the ISO timestamp ``origin``.

    Uses UTC regardless of the session time zone. All features are null outside the years 1 to 9999.
    """
    offset, (lower, upper) = _to_epoch_seconds(origin), CALENDAR_RANGE_SECONDS
    unix_time = F.when(
        F.col(time_col).between(lower - offset, upper - offset),
        F.col(time_col).cast("bigint") + offset,
    )
    date = F.date_from_unix_date(F.floor(unix_time / DAY_SECONDS).cast("int"))
    hour = (F.pmod(unix_time, F.lit(DAY_SECONDS)) / HOUR_SECONDS).cast("int")
    weekday = F.weekday(date)
    return {
        f"{time_col}_dayofweek": weekday,
        f"{time_col}_is_weekend": weekday.isin(*WEEKEND_DAYS).cast("int"),
        f"{time_col}_time_of_day": (hour / 6).cast("int"),
        **encode_cyclical(f"{time_col}_hour", hour, 24),
        **encode_cyclical(f"{time_col}_dow", weekday, 7),
        f"{time_col}_month_sin": F.sin(F.month(date) * (2 * math.pi) / 12),
    }


def calendar_weekday(origin: str, time_col: str = TIME) -> Column:
    """Return the weekday as in ``calendar_features``, without its year limits. The Unix epoch fell on a Thursday."""
    week_offset = (
        F.pmod(time_col, F.lit(WEEK_SECONDS))
        + (_to_epoch_seconds(origin) + 3 * DAY_SECONDS) % WEEK_SECONDS
    )
    return (week_offset / DAY_SECONDS).cast("int") % 7


def _to_epoch_seconds(iso_timestamp: str) -> int:
    parsed = datetime.fromisoformat(iso_timestamp)
    return math.floor(
        (parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)).timestamp()
    )
