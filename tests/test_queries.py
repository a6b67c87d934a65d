"""Check that each query with a DuckDB reference statement returns the same rows as that statement."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import shutil
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

import riskloom.queries
from riskloom.operators import cells
from riskloom.queries import preparation, profiles, relevance
from tests.support import (
    INF,
    NAN,
    TABLES,
    assert_same_rows,
    data_dir,
    physical_plan,
    run_sql,
)

# Synthetic edge-case values for each column, all valid under the schema.
EDGE_CASE_VALUES = {
    "transactiondt": [
        None,
        -1,
        -604_800,
        0,
        21_600,
        21_601,
        79_200,
        432_000,
        604_799,
        604_800,
        10**12,
        -(10**12),
    ],
    "transactionamt": [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -1.0,
        -0.5,
        0.0005,
        1e7,
        12_345_678.99,
        100.0,
    ],
    "card1": [None, -1, -1000, 0, 999, 2**40],
    "productcd": [None, "", " ", "__rare__", "nan", "it's", "a_b"],
    "p_emaildomain": [None, "", "gmail.com", " gmail.com", "GMAIL.COM"],
    "addr1": [None, NAN, INF, 1e-5, 93.0],
    "dist2": [None, NAN, -1e-6, 0.0],
}


def build_query_cases() -> list:
    module_names = [
        module.name for module in pkgutil.iter_modules(riskloom.queries.__path__)
    ]
    query_module_names = [name for name in module_names if not name.endswith("_sql")]
    cases = []
    for module_name in query_module_names:
        query_module, sql_module = (
            importlib.import_module(f"riskloom.queries.{name}")
            for name in (module_name, f"{module_name}_sql")
        )
        cases += [
            pytest.param(query, getattr(sql_module, name.upper()), id=name)
            for name, query in inspect.getmembers(query_module, inspect.isfunction)
            if hasattr(sql_module, name.upper())
        ]
    return cases


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    """Copy the smallest dataset and return its path, injecting edge-case values, key skew and duplicates.

    About a third of the rows are assigned to one card, and one row is duplicated hundreds of times.
    """
    output_dir = tmp_path_factory.mktemp("awkward")
    rng = np.random.default_rng(7)
    for name in TABLES:
        shutil.copyfile(
            f"{data_dir('sf0.001')}/{name}.parquet", output_dir / f"{name}.parquet"
        )
    for path in output_dir.glob("*_transaction.parquet"):
        source_table = pq.read_table(path)
        rows = list(
            {row["transactionid"]: row for row in source_table.to_pylist()}.values()
        )
        for row in rows:
            if rng.random() < 1 / 3:
                row["card1"] = 7777
            for name, values in EDGE_CASE_VALUES.items():
                if rng.random() < 0.2:
                    row[name] = values[rng.integers(len(values))]
        rows += [rows[3]] * (len(rows) // 2) + rows[:40]
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema).take(
                rng.permutation(len(rows))
            ),
            path,
        )
    return str(output_dir)


def assert_query_matches_sql(spark, folder, query, statement) -> None:
    assert_same_rows(query(spark, folder), run_sql(statement, folder))


@pytest.mark.parametrize(("query", "statement"), build_query_cases())
def test_query_matches_sql(spark, side_by_side, query, statement):
    side_by_side(partial(assert_query_matches_sql, spark, data_dir("sf0.001")))


@pytest.mark.parametrize(("query", "statement"), build_query_cases())
def test_query_matches_sql_on_skewed_edge_case_data(
    spark, side_by_side, as_if_large, awkward_dir, query, statement
):
    side_by_side(partial(assert_query_matches_sql, spark, awkward_dir))


@pytest.mark.parametrize(
    "query",
    [
        profiles.feature_metadata_report,
        relevance.feature_importance_ranking,
        preparation.impute_missing_values,
        preparation.conform_to_train_schema,
    ],
)
def test_joins_and_deduplication_are_not_recomputed_per_column_slice(
    spark, monkeypatch, query
):
    input_plans = []
    original_aggregate_cells = cells.aggregate_cells

    def aggregate_cells_spy(df: DataFrame, *args, **kwargs) -> DataFrame:
        input_plans.append(physical_plan(df))
        return original_aggregate_cells(df, *args, **kwargs)

    monkeypatch.setattr(cells, "aggregate_cells", aggregate_cells_spy)
    query(spark, data_dir("sf0.001"))
    assert input_plans and not any(
        operator in plan
        for plan in input_plans
        for operator in ("Join", "Window", "Exchange")
    )
