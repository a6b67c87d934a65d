from __future__ import annotations

import statistics

import numpy as np
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.functions import temporal
from riskloom.operators import card_activity, card_amounts
from riskloom.operators.lookups import MAX_GROUP_ROWS_KEY
from riskloom.operators.per_card import add_card_features
from riskloom.queries import cards
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_column,
    data_dir,
    physical_plan,
    run_sql,
    within_rank_error,
)

SCHEMA = (
    "transactionid bigint, card1 bigint, transactiondt bigint, transactionamt double"
)

ALL_FEATURES = (
    card_activity.Activity([1, 24, 168], gaps=True),
    card_amounts.PastAmountStats(),
    card_amounts.BehaviorStddevs(),
    card_amounts.SpendingProfile(),
)

# Timestamps on or adjacent to window and block boundaries.
boundary_times = st.builds(
    lambda weeks, boundary, offset: weeks * 604_800 + boundary + offset,
    st.integers(-2, 3),
    st.sampled_from([0, 3_600, 86_400]),
    st.integers(-1, 1),
)
sample_amounts = st.sampled_from([0.0, 0.1, 0.1, 19.99, -5.0, 1e9])
payment_lists = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 1, 2, None]), boundary_times | st.none(), sample_amounts
    ),
    min_size=20,
    max_size=80,
).map(lambda rows: [(txn_id, *row) for txn_id, row in enumerate(rows)])
hypothesis_settings = settings(
    max_examples=4,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture(params=["ordinary", "hot"])
def either_size(request, setting):
    """Run a test twice: with default settings, and with every card treated as a hot key."""
    if request.param == "hot":
        request.getfixturevalue("as_if_large")
        setting(MAX_GROUP_ROWS_KEY, 0)


def test_windows_and_gaps_use_subsecond_precision(table, either_size):
    times = [
        "0.25",
        "0.5",
        "0.5",
        "3600.25",
        "3.6004999E3",
        "-0.000000001",
        "unknown",
        "NaN",
    ]
    rows = [
        *((txn_id, 7, time) for txn_id, time in enumerate(times)),
        (8, None, "0.5"),
        (9, 8, str(2**63 - 1)),
    ]
    result_df = card_activity.add_exact_activity(
        table(rows, "transactionid int, card1 int, transactiondt string"), [1]
    )
    features_df = result_df.orderBy("transactionid").select(
        "time_since_last_txn", "time_to_next_txn", "velocity_1h"
    )
    assert list(zip(*features_df.collect())) == [
        (0.250000001, 0.25, 0, 3599.75, 0.2499, 0, 0, 0, 0, 0),
        (0.25, 0, 3599.75, 0.2499, 0, 0.250000001, 0, 0, 0, 0),
        (2, 4, 4, 3, 4, 1, 1, 1, 1, 1),
    ]


def test_velocity_window_is_left_open_and_includes_timestamp_ties(six_payments):
    df = card_activity.add_velocity(six_payments)
    assert collect_column(df, "velocity_1h") == [1, 2, 3, 3, 1, 1]
    assert collect_column(df, "velocity_24h") == [1, 2, 4, 4, 1, 1]


def test_velocity_handles_timestamps_at_int64_limits(table):
    times = [-(2**63), -(2**63) + 1, 2**63 - 2, 2**63 - 1]
    df = table([(txn_id, 1, time, 0.0) for txn_id, time in enumerate(times)], SCHEMA)
    assert collect_column(card_activity.add_velocity(df), "velocity_168h") == [
        1,
        2,
        1,
        2,
    ]


def test_time_gaps_treat_duplicate_rows_as_consecutive(table, either_size):
    df = table(
        [(1, 1, 0, 0.0), (2, 1, 10, 0.0), (2, 1, 10, 0.0), (3, 1, 5_000_000, 0.0)],
        SCHEMA,
    )
    gaps_df = card_activity.add_time_gaps(df).select(
        "transactionid", "time_since_last_txn", "time_to_next_txn"
    )
    assert sorted(gaps_df.collect()) == [
        (1, 0, 10),
        (2, 0, 4_999_990),
        (2, 10, 0),
        (3, 4_999_990, 0),
    ]


def test_new_row_replaces_history_row_with_same_id(table):
    history_df = table([(1, 1, 0, 0.0), (1, 1, 0, 0.0), (2, 1, 5, 0.0)], SCHEMA)
    new_df = table([(2, 9, 5, 0.0), (3, 1, 20, 0.0)], SCHEMA)
    assert sorted(
        card_activity.activity_with_history(new_df, history_df, [1]).collect()
    ) == [(2, 1, 0), (3, 2, 20)]


def test_amount_statistics_match_known_values(six_payments):
    profiles = collect_by_key(card_amounts.spending_profiles(six_payments), "card1")
    assert profiles[1000][1:] == pytest.approx(
        (4, 37.5, 41.932485, 10, 100, 17.5, 20, 40, 88)
    )
    assert profiles[2500].card_amt_std is None
    df = card_amounts.add_card_outliers(card_amounts.add_amount_rank(six_payments))
    df = df.withColumns(card_amounts.zscore_features(six_payments))
    assert collect_column(df, "amt_rank_within_card") == [
        0.25,
        0.625,
        0.625,
        1,
        1,
        None,
    ]
    deviations = [0.655816, 0.417338, 0.417338, 1.490491, None, None]
    assert collect_column(df, "amt_deviation_from_mean") == pytest.approx(
        deviations, abs=1e-6
    )
    zscores = [0.751069, 0.605226, 0.605226, 0.561522, 0.605372, 2.005372]
    assert collect_column(df, "amt_zscore") == pytest.approx(zscores, abs=1e-6)


def test_constant_amounts_have_exactly_zero_variance(table, either_size):
    df = table(
        [(day, 1, day * 86_400 + 777, 1234567.89) for day in range(60)], SCHEMA
    ).repartition(5)
    assert set(
        collect_column(card_amounts.add_card_outliers(df), "amt_deviation_from_mean")
    ) == {0}
    assert set(
        collect_column(card_amounts.add_past_outliers(df), "amt_deviation_from_past")
    ) == {None, 0}
    assert set(
        collect_column(df.withColumns(card_amounts.zscore_features(df)), "amt_zscore")
    ) == {None}
    assert card_amounts.spending_profiles(df).first()[2:4] == (1234567.89, 0)
    consistency_df = card_amounts.add_consistency(
        df.withColumns(temporal.time_features())
    )
    assert consistency_df.first()[-6:] == (0, 0, 0, 1e6, 1e6, 1e6)


@hypothesis_settings
@given(payment_lists)
def test_velocities_match_brute_force(table, either_size, payments):
    rows_by_id = collect_by_key(
        card_activity.add_velocity(table(payments, SCHEMA)), "transactionid"
    )
    for txn_id, card, time, _ in payments:
        times = [
            other[2] for other in payments if other[1] == card and other[2] is not None
        ]
        for hours in (1, 24, 168):
            expected = (
                1
                if None in (card, time)
                else sum(time - hours * 3600 < other <= time for other in times)
            )
            assert rows_by_id[txn_id][f"velocity_{hours}h"] == expected


@hypothesis_settings
@given(payment_lists)
def test_past_statistics_use_all_strictly_earlier_transactions(
    table, either_size, payments
):
    rows_by_id = collect_by_key(
        card_amounts.add_past_outliers(table(payments, SCHEMA)), "transactionid"
    )
    for txn_id, card, time, _ in payments:
        history = [
            txn[3]
            for txn in payments
            if None not in (card, time, txn[2]) and txn[1] == card and txn[2] < time
        ]
        mean = statistics.mean(history) if history else None
        std = statistics.stdev(history) if len(history) > 1 else None
        row = rows_by_id[txn_id]
        assert row.past_count == len(history)
        for actual, expected in ((row.past_mean, mean), (row.past_std, std)):
            assert actual == (
                None
                if expected is None
                else pytest.approx(expected, rel=1e-9, abs=1e-9)
            )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed transactions: a third on one card, a tenth of the rest with a null card, and some null timestamps."""
    return (
        spark.range(6_000, numPartitions=6)
        .selectExpr(
            "id AS transactionid",
            "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 > 0 THEN id % 500 + 100 END AS card1",
            "if(id % 47 = 0, NULL, pmod(xxhash64(id), 3000) * 1200 - 700000) AS transactiondt",
            "double(pmod(xxhash64(-id), 900)) / 7 AS transactionamt",
        )
        .withColumns(temporal.time_features())
    )


def test_hot_key_path_matches_window_path(skewed, setting):
    window_result = add_card_features(skewed, *ALL_FEATURES).toArrow()
    setting(MAX_GROUP_ROWS_KEY, 0)
    assert_same_rows(add_card_features(skewed, *ALL_FEATURES), window_result)


def test_features_share_one_shuffle_without_hot_keys(skewed):
    assert (
        physical_plan(add_card_features(skewed, *ALL_FEATURES)).count("Exchange") == 1
    )


def test_hot_card_rows_are_distributed_across_partitions(skewed, as_if_large, setting):
    setting(MAX_GROUP_ROWS_KEY, 100)
    result_pdf = (
        add_card_features(skewed, *ALL_FEATURES)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
        .to_pandas()
    )
    assert (
        result_pdf[result_pdf.card1 == 7].task.value_counts(normalize=True).max() < 0.25
    )


def test_percentiles_are_exact_when_card_spans_partitions(table, as_if_large):
    amounts = np.round(np.random.default_rng(3).lognormal(4, 1, 3000), 1)
    df = table(
        [(txn_id, 1, 0, amount) for txn_id, amount in enumerate(amounts)], SCHEMA
    )
    ranked_df = card_amounts.rank_amounts(df)
    assert ranked_df.select(F.spark_partition_id()).distinct().count() > 3
    profile = card_amounts.spending_profiles(df, [0, 0.125, 0.5, 1]).first()
    assert profile[-4:] == pytest.approx(np.quantile(amounts, [0, 0.125, 0.5, 1]))
    assert profile.card_amt_std == pytest.approx(amounts.std(ddof=1))


def test_approx_percentiles_are_within_rank_error(spark):
    input_dir = data_dir("sf0.01")
    approx_by_card = collect_by_key(
        cards.approx_card_amount_percentiles(spark, input_dir), "card1"
    )
    reference_rows = run_sql(
        """SELECT card1, list_sort(list(if(isfinite(transactionamt), transactionamt, 0))) AS amounts
           FROM train_transaction WHERE card1 IS NOT NULL GROUP BY card1""",
        input_dir,
    ).to_pylist()
    assert len(approx_by_card) == len(reference_rows)
    for card in reference_rows:
        row = approx_by_card[card["card1"]]
        amounts = card["amounts"]
        assert (row.card_amt_count, row.card_amt_min, row.card_amt_max) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), row[3:7]):
            assert within_rank_error(estimate, amounts, quantile)


def test_empty_input_returns_no_rows(table):
    empty_df = table([], SCHEMA)
    assert (
        card_activity.add_velocity(empty_df).count()
        == card_activity.add_time_gaps(empty_df).count()
        == 0
    )
    assert (
        card_amounts.add_amount_rank(empty_df).count()
        == card_amounts.add_past_outliers(empty_df).count()
        == 0
    )
