from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest

from riskloom import FeatureConfig
from riskloom.operators.cleaning import clean
from riskloom.plans.features import FeatureBuilder
from riskloom.queries import cards, row_features
from riskloom.sources.tables import read_table

CONFIG = FeatureConfig(
    velocity_hours=(2, 48),
    amount_percentiles=(0.1,),
    smoothing=2.0,
    whole_time_units=True,
)

TRAIN_FEATURE_QUERIES = (
    row_features.time_features,
    row_features.amount_features,
    row_features.amount_time_interactions,
    row_features.device_features,
    row_features.categorical_combos,
    row_features.match_and_distance_features,
    cards.card_velocity,
    cards.card_time_gaps,
    cards.card_amount_outliers,
    cards.amount_rank_within_card,
    cards.behavior_consistency,
    cards.behavior_interactions,
)


@pytest.fixture(scope="module")
def train(table):
    """Return synthetic payments where larger amounts are more likely to be fraudulent."""
    rng, num_rows = np.random.default_rng(8), 400
    amounts = np.round(rng.lognormal(3, 1, num_rows), 2)
    labels = (amounts * rng.lognormal(0, 0.5, num_rows) > 60).astype(int)
    columns = {
        "transactionid bigint": range(num_rows),
        "isfraud int": labels,
        "transactiondt bigint": rng.integers(0, 10**6, num_rows),
        "transactionamt double": amounts,
        "card1 bigint": rng.integers(1, 30, num_rows) * 300,
        "productcd string": rng.choice(["a", "b"], num_rows),
        "v1 double": amounts * 2,
    }
    return table(zip(*columns.values()), ", ".join(columns))


@pytest.fixture(scope="module")
def later(train):
    return train.where("transactionid < 50").drop("isfraud")


@pytest.mark.parametrize(
    "name", ["transactionid", "isfraud", "transactiondt", "transactionamt", "card1"]
)
def test_fit_raises_on_missing_required_column(train, name):
    with pytest.raises(ValueError, match=name):
        FeatureBuilder.fit(train.drop(name))
