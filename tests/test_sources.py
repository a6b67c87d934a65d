from __future__ import annotations

import csv
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from riskloom.session import run_concurrently
from riskloom.sources import files, scratch
from riskloom.sources.tables import load_or_build, write_parquet
from tests.support import assert_same_rows

# Synthetic strings that often get corrupted in a CSV round trip.
EDGE_CASE_STRINGS = [
    " padded ",
    " ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\nend\r",
    "\n",
    "\ttab",
    "#hash",
    "null",
    "NaN",
    "星舟 😀",
    "﻿mark",
    "nul\0byte",
    "x" * 50_000,
]


def test_only_complete_stages_are_reused(spark, tmp_path):
    path = f"{tmp_path}/stage"
    spark.range(2).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    first_run = load_or_build(spark, path, lambda: spark.range(5))
    second_run = load_or_build(
        spark, path, lambda: pytest.fail("a complete stage was built again")
    )
    assert (first_run.reused, second_run.reused, second_run.table.count()) == (
        False,
        True,
        5,
    )


@pytest.mark.parametrize(
    "damage",
    [lambda data: b"", lambda data: b"junk" * 99, lambda data: bytes(60) + data[60:]],
)
def test_stage_with_one_corrupt_file_is_rebuilt(spark, tmp_path, damage):
    df = spark.range(1_000, numPartitions=3)
    load_or_build(spark, str(tmp_path), lambda: df)
    last_part_file = max(tmp_path.glob("part-*"))
    files.write_bytes(spark, str(last_part_file), damage(last_part_file.read_bytes()))
    stage = load_or_build(spark, str(tmp_path), lambda: df)
    assert stage.outcome == "rebuilt"
    assert_same_rows(stage.table, df)


def test_scratch_and_checkpoint_paths_use_shared_folder(spark):
    folder = scratch.shared_folder(spark)
    assert scratch.new_scratch_path(spark, "x").startswith(folder)
    assert folder in spark.sparkContext.getCheckpointDir()


def test_scratch_folder_removes_only_its_own_intermediate_tables(spark, six_payments):
    def write_scratch_file() -> str:
        return scratch.materialize_columnar(six_payments).inputFiles()[0]

    existing_file = write_scratch_file()
    with scratch.ScratchFolder(spark) as folder:
        with pytest.raises(KeyError), scratch.ScratchFolder(spark):
            inner_file = write_scratch_file()
            raise KeyError
        outer_file, (concurrent_file,) = write_scratch_file(), run_concurrently(
            spark, write_scratch_file
        )
        materialized_df = scratch.materialize(
            spark.read.parquet(outer_file.rpartition("/")[0])
        )
        output_df = write_parquet(
            six_payments, scratch.new_scratch_path(spark, "output")
        )
        assert [
            files.exists(spark, path)
            for path in (inner_file, outer_file, concurrent_file)
        ] == [False, True, True]
    assert not any(
        files.exists(spark, path) for path in (folder.path, outer_file, concurrent_file)
    )
    assert (
        files.exists(spark, existing_file) and folder.path not in write_scratch_file()
    )
    assert materialized_df.count() == output_df.count() == 6


def test_materialized_data_is_independent_of_source_and_executor_cache(
    spark, six_payments, tmp_path
):
    six_payments.write.parquet(f"{tmp_path}/source")
    cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    materialized_df, metrics = scratch.materialize_with_metrics(
        spark.read.parquet(f"{tmp_path}/source"), frauds=F.sum("isfraud")
    )
    six_payments.limit(0).write.mode("overwrite").parquet(f"{tmp_path}/source")
    assert metrics.frauds == 3
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached_before
    assert_same_rows(materialized_df, six_payments)


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(cluster_session)
