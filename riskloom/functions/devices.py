"""Device features for payments. Features whose input column is missing are skipped."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from riskloom.columns import BROWSER, DEVICE_TYPE, OPERATING_SYSTEM, SCREEN
from riskloom.functions.values import flag

# Device types, browsers, screen widths and operating systems to flag.
DEVICE_TYPES = ("mobile", "desktop")
COMMON_BROWSERS = ("chrome", "safari", "firefox", "edge")
COMMON_WIDTHS = (1920, 1366, 1280, 1024)
OS_FAMILIES = ("Windows", "iOS", "Android")


def device_features(schema: StructType, parse: bool = False) -> dict[str, Column]:
    """Build device, browser, screen and operating system features for the given schema.

    By default the full string is compared, so ``chrome 118.0`` is not a common browser and ``1920x1080`` is not a
    common width. Set ``parse`` to extract the browser name and screen width first.
    """
    features = {}
    if DEVICE_TYPE in schema.names:
        features |= {
            f"is_{device_type}": flag(_string_col(DEVICE_TYPE) == device_type)
            for device_type in DEVICE_TYPES
        }
    if BROWSER in schema.names:
        features |= _browser_features(parse)
    if SCREEN in schema.names:
        features |= _screen_features(schema[SCREEN], parse)
    if OPERATING_SYSTEM in schema.names:
        features["os_type"] = F.col(OPERATING_SYSTEM)
        features |= {
            f"is_{family.lower()}": flag(_string_col(OPERATING_SYSTEM).contains(family))
            for family in OS_FAMILIES
        }
    return features


def device_kind(has_record: Column) -> Column:
    """Classify the device as ``mobile``, ``desktop`` or ``other``, or ``no_record`` if there is no device record."""
    device_type = _string_col(DEVICE_TYPE)
    return (
        F.when(~has_record, "no_record")
        .when(device_type.isin(*DEVICE_TYPES), device_type)
        .otherwise("other")
    )


def os_family() -> Column:
    """Return the first of ``OS_FAMILIES`` found in the operating system string, or ``other``."""
    matches = [
        F.when(_string_col(OPERATING_SYSTEM).contains(family), family)
        for family in OS_FAMILIES
    ]
    return F.coalesce(*matches, F.lit("other"))


def _string_col(name: str) -> Column:
    return F.col(name).cast("string")


def _browser_features(parse: bool) -> dict[str, Column]:
    name = F.lower(_string_col(BROWSER))
    if parse:
        name = F.nullif(F.substring_index(F.trim(name), " ", 1), F.lit(""))
    features = {"browser_name": name} if parse else {"browser_type": F.col(BROWSER)}
    return {**features, "is_common_browser": flag(name.isin(*COMMON_BROWSERS))}


def _screen_features(field: StructField, parse: bool) -> dict[str, Column]:
    width = F.col(SCREEN)
    if parse:
        width = F.regexp_extract(
            _string_col(SCREEN), "^ *([0-9]{1,9})(?![0-9])", 1
        ).try_cast("int")
    is_numeric = parse or isinstance(field.dataType, NumericType)
    return {
        "screen_width": width,
        "is_common_resolution": (
            flag(width.isin(*COMMON_WIDTHS)) if is_numeric else F.lit(0)
        ),
    }
