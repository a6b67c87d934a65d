from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom import FeatureConfig
from riskloom.functions import (
    amounts,
    devices,
    interactions,
    names,
    sql_text,
    temporal,
    values,
)
from tests.support import INF, NAN, collect_column


def test_fractional_time_flags_match_only_exact_boundaries(six_payments):
    df = six_payments.withColumns(temporal.time_features())
    assert collect_column(df, "is_weekend") == [0, 0, 0, 0, 1, 0]
    assert collect_column(df, "hour_of_week") == pytest.approx(
        [0, 1.999444, 2, 2, 120, 144], abs=1e-6
    )


def test_whole_units_flag_full_periods(six_payments):
    df = six_payments.withColumns(
        temporal.time_features(whole_units=True, cyclical_parts=["day"])
    )
    assert collect_column(df, "is_weekend") == [0, 0, 0, 0, 1, 1]
    assert collect_column(df, "hour_of_week") == [0, 0, 1, 1, 120, 132]
    assert "day_sin" in df.columns and "hour_sin" not in df.columns


def test_is_night_includes_boundaries_and_null_timestamps(table):
    df = table(
        enumerate([21_600, 21_601, 79_199, 79_200, -1, None]),
        "transactionid int, transactiondt bigint",
    )
    assert collect_column(df.withColumns(temporal.time_features()), "is_night") == [
        1,
        0,
        0,
        1,
        1,
        1,
    ]


def test_calendar_features_ignore_session_time_zone(table, setting):
    setting("spark.sql.session.timeZone", "Pacific/Kiritimati")
    timestamps = [0, -1, 5 * 86_400 + 23 * 3_600, None, 2**63 - 1, -(2**63)]
    df = table(enumerate(timestamps), "transactionid int, transactiondt bigint")
    df = df.withColumns(temporal.calendar_features("2024-01-01"))
    assert collect_column(df, "transactiondt_dayofweek") == [0, 6, 5, None, None, None]
    assert collect_column(df, "transactiondt_time_of_day") == [
        0,
        3,
        3,
        None,
        None,
        None,
    ]
    assert collect_column(df, "transactiondt_month_sin")[:2] == pytest.approx(
        [0.5, 0], abs=1e-12
    )


def test_price_patterns_use_formatted_amount(six_payments):
    df = six_payments.withColumns(amounts.amount_features())
    assert collect_column(df, "amount_digits") == [4, 4, 4, 5, 5, 5]
    assert collect_column(df, "ends_with_00") == [0, 0, 0, 1, 0, 0]
    assert collect_column(df, "ends_with_99") == [0, 0, 0, 0, 1, 0]


def test_format_decimal_returns_shortest_positional_notation(table):
    rng = np.random.default_rng(1)
    extremes = [2e23, 1e23, 2.82879384806159e17, 5e-324, 1.7976931348623157e308]
    numbers = [0.0, -1.0, 0.0005, 0.001, 1e7, 12_345_678.99, *extremes]
    numbers += (rng.normal(size=2000) * 10.0 ** rng.integers(-12, 15, 2000)).tolist()
    df = table(enumerate([*numbers, NAN, INF, None]), "transactionid int, x double")
    df = df.withColumn("text", values.format_decimal("x"))
    assert (
        collect_column(df, "text")
        == [np.format_float_positional(number, trim="0") for number in numbers]
        + [None] * 3
    )


def test_floor_div_is_exact_at_bigint_limits(table):
    numbers = [0, 999, 1000, -1, -1000, -1001, 2**63 - 1, -(2**63)]
    df = table(enumerate(numbers), "transactionid int, card1 bigint").withColumn(
        "family", interactions.card_family()
    )
    assert collect_column(df, "family") == [number // 1000 for number in numbers]


def test_digamma_matches_harmonic_numbers(table):
    counts = [1, 2, 3, 10, 5000]
    df = table(zip(counts), "transactionid bigint").withColumn(
        "psi", values.digamma(F.col("transactionid"))
    )
    expected = [
        math.fsum(1 / k for k in range(1, count)) - np.euler_gamma for count in counts
    ]
    assert collect_column(df, "psi") == pytest.approx(expected, abs=1e-10)


@pytest.mark.parametrize(
    ("parse", "browsers", "screens"),
    [(False, [1, 0, 0, 0], [0, 0, 0, 0]), (True, [1, 1, 0, 0], [1, 1, 0, 0])],
)
def test_device_strings_are_parsed_only_when_enabled(table, parse, browsers, screens):
    df = table(
        [
            (1, "Safari", "1920x1080"),
            (2, " chrome 63.0", " 1366"),
            (3, "Firefox/118", "1920000000x1"),
            (4, None, None),
        ],
        "transactionid int, id_31 string, id_33 string",
    )
    df = df.withColumns(devices.device_features(df.schema, parse))
    assert collect_column(df, "is_common_browser") == browsers
    assert collect_column(df, "is_common_resolution") == screens


def test_numeric_screen_widths_need_no_parsing(table):
    df = table([(1, 1920.0), (2, 800.0), (3, None)], "transactionid int, id_33 double")
    assert collect_column(
        df.withColumns(devices.device_features(df.schema)), "is_common_resolution"
    ) == [1, 0, 0]


def test_features_with_missing_input_columns_are_skipped(six_payments):
    for build_features in (
        devices.device_features,
        interactions.categorical_combos,
        interactions.match_and_distance_features,
    ):
        assert build_features(six_payments.schema) == {}


def test_missing_values_count_as_mismatches_but_still_form_combos(table):
    df = table(
        [(1, None, None), (2, NAN, NAN), (3, 315.0, 315.0)],
        "transactionid int, addr1 double, addr2 double",
    )
    df = df.withColumns(interactions.match_and_distance_features(df.schema))
    df = df.withColumns(interactions.categorical_combos(df.schema))
    assert collect_column(df, "addr_mismatch") == [1, 1, 0]
    assert collect_column(df, "addr_combo") == ["nan_nan", "nan_nan", "315.0_315.0"]


def test_crossed_keys_never_collide(table):
    pairs = [
        ("a_b", "c"),
        ("a", "b_c"),
        (None, "x"),
        ("x", None),
        ("nan", "x"),
        ("-", "x"),
        ("", "x"),
        ("1:x", ""),
    ]
    df = table(pairs, "a string, b string")
    assert df.select(
        interactions.crossed_key(df.schema, ["a", "b"])
    ).distinct().count() == len(pairs)


def test_features_are_classified_by_name(table):
    expected = {
        "TransactionID": ("identity", ["amount"], ["Original"]),
        "is_amt_outlier": (
            "amount",
            ["amount", "anomaly"],
            ["Original", "Amount-based"],
        ),
        "addr1_addr2_combo": (
            "interaction",
            ["interaction"],
            ["Original", "Interaction"],
        ),
        "velocity_1h": ("temporal", ["temporal"], ["Temporal"]),
        "ends_with_00": ("original", [], ["Original"]),
    }
    name_col = F.col("name")
    df = table(zip(expected), "name string").select(
        name_col,
        F.struct(
            names.feature_category(name_col),
            names.feature_groups(name_col),
            names.feature_kinds(name_col),
        ),
    )
    assert {
        name: tuple(classification) for name, classification in df.collect()
    } == expected


def test_sql_literals_round_trip_special_characters(spark):
    strings = [
        "it's",
        "back\\slash",
        "${spark.master}",
        "line\nbreak",
        "100%\\_",
        "星",
        "",
    ]
    assert (
        list(spark.range(1).selectExpr(*map(sql_text.literal, strings)).first())
        == strings
    )


def test_config_round_trips_and_rejects_invalid_values():
    config = FeatureConfig(velocity_hours=(2, 48), min_category_frequency=None)
    assert (
        FeatureConfig.from_dict(config.to_dict() | {"velocity_hours": [2, 48]})
        == config
    )
    for invalid_kwargs in (
        {"velocity_hours": ()},
        {"amount_percentiles": (25,)},
        {"smoothing": -1},
        {"cyclical_features": ("year",)},
    ):
        with pytest.raises(ValueError):
            FeatureConfig(**invalid_kwargs)
