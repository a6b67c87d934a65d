from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import distributions
from riskloom.operators.hot_groups import split_hot_groups
from riskloom.operators.lookups import MAX_GROUP_ROWS_KEY
from tests.support import collect_column


@pytest.fixture(scope="module")
def groups(spark):
    """Return 600 skewed rows: half in group 0 and five in each remaining group."""
    return spark.range(600, numPartitions=4).selectExpr(
        "id AS value", "if(id % 2 = 0, 0, id div 10 + 1) AS key", "id % 7 + 1 AS n"
    )


def test_small_groups_are_not_split(groups):
    regular_df, hot_df = split_hot_groups(groups, "key")
    assert regular_df is groups and hot_df is None


def test_oversized_flagged_and_null_key_groups_are_treated_as_hot(groups, setting):
    setting(MAX_GROUP_ROWS_KEY, 5)
    df = groups.withColumn("key", F.nullif("key", F.lit(3)))
    regular_df, hot_df = split_hot_groups(df, "key", also=F.col("value") == 11)
    assert dict(hot_df.groupBy("key").count().collect()) == {0: 300, 2: 5, None: 5}
    assert (
        regular_df.count() == 290 and regular_df.columns == hot_df.columns == df.columns
    )


@pytest.mark.parametrize(
    ("group", "limit"), [("key", 1_000), ("key", 5), ("key", 0), (None, 1_000)]
)
def test_running_totals_are_independent_of_partitioning(
    groups, as_if_large, setting, group, limit
):
    setting(MAX_GROUP_ROWS_KEY, limit)
    result_pdf = (
        distributions.add_running_totals(groups, group, ["value"], ["n"])
        .toArrow()
        .to_pandas()
        .sort_values("value")
    )
    grouped_weights = result_pdf.n.groupby(
        result_pdf.key if group else np.zeros(len(result_pdf))
    )
    assert len(result_pdf) == 600
    assert (result_pdf.n_before == grouped_weights.cumsum() - result_pdf.n).all()
    assert (result_pdf.n_total == grouped_weights.transform("sum")).all()


@pytest.mark.parametrize(
    ("values", "data_type"),
    [
        ([0.0, 1e-300, 2e-300, 0.5, np.nextafter(0.5, 1), 1.0], "double"),
        ([-(2**63), -1, 2**62, 2**62 + 1, 2**62 + 2, 2**63 - 1], "bigint"),
    ],
)
def test_rank_lookup_distinguishes_nearly_equal_values(table, values, data_type):
    counts_df = table([(value, 3) for value in values], f"value {data_type}, n bigint")
    ranks = [0, 4, 4, 8, 9, 10, 13, 17]
    sorted_values = collect_column(counts_df, "value", order="value")
    assert distributions.find_values_at_ranks(
        counts_df, ranks, values[0], values[-1]
    ) == [sorted_values[rank // 3] for rank in ranks]
