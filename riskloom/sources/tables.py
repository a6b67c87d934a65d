"""Utilities for Parquet I/O, reusable stage outputs and small metadata tables."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any, NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.sources import files

log = logging.getLogger(__name__)

SPLITS = ("train", "test")
RAW_TABLES = (
    "train_transaction",
    "train_identity",
    "test_transaction",
    "test_identity",
)

# Spark error conditions for files that cannot be found, opened or decoded.
READ_ERROR_PATTERN = re.compile(
    r"\[(PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA|FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER).*"
)


class UnreadableTableError(OSError):
    """Raised when a table's files are corrupt or do not contain the expected data."""


class StageResult(NamedTuple):
    """A stage's output table and its outcome: ``built``, ``rebuilt`` (replacing a corrupt table) or ``reused``."""

    table: DataFrame
    outcome: str

    @property
    def reused(self) -> bool:
        return self.outcome == "reused"


@contextmanager
def translate_read_errors(name: str) -> Iterator[None]:
    """Re-raise Spark file read errors as ``UnreadableTableError``. All other errors propagate unchanged."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        error_match = READ_ERROR_PATTERN.search(str(error))
        causes = re.findall("Caused by: (.*)", str(error))
        if error_match is None:
            raise
        raise UnreadableTableError(
            " ".join([f"{name} cannot be read: {error_match[0]}", *causes[-1:]])
        ) from error


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return files.exists(spark, f"{folder}/{name}.parquet")


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a stored table to use all cores for expensive per-row work, but only if it has few partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and return the saved table. Only existing Spark output may be overwritten."""
    files.require_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_complete(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, raising ``FileNotFoundError`` if it is missing or partially written."""
    if not files.is_complete(spark, path):
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.parquet(path)


def read_verified(spark: SparkSession, path: str) -> DataFrame:
    """Read a complete table and verify it with a full scan, raising ``UnreadableTableError`` if a file is corrupt."""
    with translate_read_errors(path):
        df = read_complete(spark, path)
        # Spark silently skips zero-byte files, but a valid Parquet file has a footer even when it has no rows.
        if 0 in files.get_data_file_sizes(spark, path).values():
            raise UnreadableTableError(f"{path} has an empty file")
        df.write.format("noop").mode("overwrite").save()
    return df


def load_or_build(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> StageResult:
    """Reuse the table at ``path`` if it is complete and readable; otherwise overwrite it with ``build()``."""
    try:
        return StageResult(read_verified(spark, path), "reused")
    except FileNotFoundError:
        outcome = "built"
    except UnreadableTableError as error:
        log.warning("rebuilding a damaged table: %s", error)
        outcome = "rebuilt"
    return StageResult(write_parquet(build(), path), outcome)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples via Arrow, so it has a known size and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    label_column: str, dfs_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames by column name, prepending a ``label_column`` that holds each source's name."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )
