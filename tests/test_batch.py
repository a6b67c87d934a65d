"""Tests for the batch job and its CLI, using synthetic CSV files."""

from __future__ import annotations

import gzip
import json
import shutil
from functools import partial
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from riskloom.plans.table_cleaning import clean_tables
from riskloom.sources.tables import read_table

# Synthetic bytes that simulate a file corrupted by an overwrite.
CORRUPT_BYTES = bytes(range(256)) * 4


def write_inputs(input_dir: Path) -> None:
    input_dir.mkdir()
    payments = [
        f"{n * 5000},{n * 7 % 40}.95,{1000 + n % 4 * 900}, {'WC'[n % 2]} "
        for n in range(60)
    ]
    train_lines = [
        f"{n},{int(n % 5 == 0)},{line}" for n, line in enumerate(payments[:40])
    ]
    test_lines = [f"{n},{line}" for n, line in enumerate(payments[40:], start=40)]
    header = "TransactionDT,TransactionAmt,card1,ProductCD"
    lines_by_table = {
        "train_transaction": [
            f"TransactionID,isFraud,{header}",
            *train_lines,
            train_lines[0],
        ],
        "test_transaction": [f"TransactionID,{header}", *test_lines],
        "train_identity": [
            "TransactionID,id_01,DeviceType,DeviceInfo",
            '1,-5,mobile,"Slate 10"", two\nlines"',
            "2,0,desktop,",
        ],
        "test_identity": [
            "TransactionID,DeviceType,DeviceInfo,id-01",
            "41,mobile,Handset,2.5",
        ],
    }
    for name, lines in lines_by_table.items():
        (input_dir / f"{name}.csv").write_text("\n".join(lines) + "\n")


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("batch")
    write_inputs(root / "in")
    return root


def test_clean_tables_propagates_non_read_errors(spark, six_payments, tmp_path):
    readers = {
        "good": lambda: six_payments,
        "doomed": lambda: six_payments.selectExpr("*", "int(raise_error('lost'))"),
    }
    with pytest.raises(PySparkException, match="lost"):
        clean_tables(spark, readers, str(tmp_path))


def test_clean_tables_skips_unreadable_inputs(spark, six_payments, tmp_path):
    (tmp_path / "damaged.parquet").write_text("not Parquet")
    readers = {
        name: partial(read_table, spark, str(tmp_path), name)
        for name in ("absent", "damaged")
    }
    report_df = clean_tables(
        spark, readers | {"good": lambda: six_payments}, f"{tmp_path}/out"
    )
    assert {row.table_name for row in report_df.collect()} == {"good"}
    assert set(json.loads((tmp_path / "out/skipped_inputs.json").read_text())) == {
        "absent",
        "damaged",
    }
