from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.operators.out_of_fold import add_out_of_fold_rates
from tests.support import collect_column

RATE_COLUMN = "p_emaildomain_fraud_rate_oof"


def test_rates_match_hand_computed_values(six_payments):
    # Even IDs have two fraud rows and odd IDs have one, so the out-of-fold prior is 2/3 for odd IDs and 1/3 for even.
    encoded_df = add_out_of_fold_rates(six_payments, folds=2, smoothing=3)
    assert encoded_df.columns == [*six_payments.columns, "fold_no", RATE_COLUMN]
    assert collect_column(encoded_df, RATE_COLUMN) == pytest.approx(
        [3 / 4, 2 / 5, 3 / 4, 1 / 4, 2 / 4, 1 / 3]
    )


def test_labels_do_not_leak_into_same_fold_rates(six_payments):
    flipped_df = six_payments.withColumn(
        "isfraud", F.expr("if(transactionid % 2 = 1, 1 - isfraud, isfraud)")
    )
    before, after = (
        collect_column(add_out_of_fold_rates(df, folds=2), RATE_COLUMN)
        for df in (six_payments, flipped_df)
    )
    assert before[::2] == after[::2] and before[1::2] != after[1::2]


def test_empty_string_is_a_category_and_unlabeled_rows_are_encoded_but_not_counted(
    table,
):
    rows = [(0, 1, ""), (1, None, ""), (2, 0, None), (3, None, None), (5, None, "new")]
    train_df = table(rows, "transactionid bigint, isfraud int, p_emaildomain string")
    assert collect_column(
        add_out_of_fold_rates(train_df, folds=2, smoothing=0), RATE_COLUMN
    ) == [None, 1.0, None, 0.5, 0.5]
    assert add_out_of_fold_rates(train_df.limit(0)).collect() == []


def test_rejects_single_fold(six_payments):
    with pytest.raises(ValueError, match="at least 2 folds"):
        add_out_of_fold_rates(six_payments, folds=1)
