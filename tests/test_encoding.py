from __future__ import annotations

import pytest

from riskloom.operators import encoding
from riskloom.operators.encoding import (
    RARE,
    CategoryEncoder,
    fit_email_risk,
    fit_family_risk,
)
from tests.support import assert_same_rows, collect_column

RATE = "p_emaildomain_fraud_rate_smooth"
FREQUENCY = "p_emaildomain_frequency"


@pytest.fixture(scope="module")
def later(table):
    return table(
        [(1, "a"), (2, "b"), (3, "unseen"), (4, None)],
        "transactionid bigint, p_emaildomain string",
    )


def test_smoothed_rate_fallback_differs_between_training_and_inference(
    six_payments, later
):
    encoder = CategoryEncoder.fit(six_payments)
    train_df = encoder.transform(six_payments, training=True)
    assert collect_column(train_df, RATE) == pytest.approx(
        [7 / 13] * 3 + [5 / 12] * 2 + [1 / 2]
    )
    assert collect_column(train_df, FREQUENCY) == [3, 3, 3, 2, 2, 1]
    assert collect_column(encoder.transform(later), RATE) == pytest.approx(
        [7 / 13, 5 / 12, 0.491453, 0.491453], abs=1e-6
    )
    assert collect_column(encoder.transform(later), FREQUENCY) == [3, 2, 1, 1]


def test_risk_rate_fallback_differs_between_training_and_inference(six_payments, later):
    encoder = fit_email_risk(six_payments)
    train_df = encoder.transform(six_payments, training=True)
    assert collect_column(train_df, "email_fraud_rate") == pytest.approx(
        [2 / 3] * 3 + [0, 0, None]
    )
    assert collect_column(
        encoder.transform(later), "email_fraud_rate"
    ) == pytest.approx([2 / 3, 0, 1 / 3, 1 / 3])
    assert collect_column(encoder.transform(later), "email_frequency") == [3, 2, 1, 1]
    assert sorted(fit_family_risk(six_payments).lookup.table.collect()) == [
        (1, 0.5, 4),
        (2, 0.0, 1),
    ]


def test_rare_and_unseen_categories_share_one_encoding(six_payments, later):
    encoded_df = CategoryEncoder.fit(six_payments, min_frequency=3).transform(later)
    assert collect_column(encoded_df, "p_emaildomain") == ["a", "b", "unseen", None]
    assert collect_column(encoded_df, "p_emaildomain_group") == ["a", RARE, RARE, None]
    assert collect_column(encoded_df, FREQUENCY) == [3, 2, 2, 1]
    assert collect_column(encoded_df, RATE)[1:3] == pytest.approx([5 / 12] * 2)


def test_unseen_category_uses_fallback_when_training_has_no_rare_categories(
    six_payments, later
):
    unseen = (
        CategoryEncoder.fit(six_payments, min_frequency=2)
        .transform(later)
        .filter("transactionid = 3")
        .first()
    )
    assert (unseen.p_emaildomain_group, unseen[FREQUENCY], unseen[RATE]) == (
        RARE,
        1,
        pytest.approx(0.491453, abs=1e-6),
    )


@pytest.mark.parametrize("inline_bytes", [encoding.INLINE_BYTES, 0])
def test_rare_values_are_replaced_with_or_without_a_join(
    six_payments, later, monkeypatch, inline_bytes
):
    monkeypatch.setattr(encoding, "INLINE_BYTES", inline_bytes)
    replaced_df = CategoryEncoder.fit(six_payments, min_frequency=3).replace_rare(later)
    assert sorted(replaced_df.collect()) == [(1, "a"), (2, RARE), (3, RARE), (4, None)]


def test_save_load_round_trip_preserves_encoding(spark, six_payments, later, tmp_path):
    for encoder in (
        CategoryEncoder.fit(six_payments, min_frequency=3),
        fit_email_risk(six_payments),
    ):
        encoder.save(str(tmp_path))
        assert_same_rows(
            type(encoder).load(spark, str(tmp_path)).transform(later),
            encoder.transform(later),
            tolerance=0,
        )


def test_empty_training_set_produces_null_rates(six_payments, later):
    empty_df = six_payments.limit(0)
    assert (
        collect_column(CategoryEncoder.fit(empty_df).transform(later), RATE)
        == [None] * 4
    )
    assert (
        collect_column(fit_email_risk(empty_df).transform(later), "email_fraud_rate")
        == [None] * 4
    )


def test_fit_requires_label_column(later):
    with pytest.raises(ValueError, match="isfraud"):
        CategoryEncoder.fit(later)
