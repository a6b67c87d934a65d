"""Store intermediate results in the shared ``spark.checkpoint.dir`` directory so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession

from riskloom.sources import files
from riskloom.sources.tables import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Thread-local Spark property holding the active ScratchFolder's path. Jobs started by ``run_concurrently`` inherit it.
OPEN_FOLDER = "riskloom.scratchFolder"


class ScratchFolder:
    """A unique directory for temporary tables, located under the shared checkpoint directory.

    As a context manager, it holds the intermediate tables written inside the block and is deleted on exit.
    Results needed afterwards must be saved elsewhere or checkpointed with ``materialize``.
    """

    def __init__(self, spark: SparkSession, purpose: str = "work") -> None:
        self._spark = spark
        self._path = new_scratch_path(spark, purpose)
        self._outer: str | None = None

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> ScratchFolder:
        sc = self._spark.sparkContext
        self._outer = sc.getLocalProperty(OPEN_FOLDER)
        sc.setLocalProperty(OPEN_FOLDER, self._path)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._spark.sparkContext.setLocalProperty(OPEN_FOLDER, self._outer)
        self.remove()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/riskloom/{purpose}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that is deleted with the active ``ScratchFolder``, or fall back to ``new_scratch_path``."""
    scratch_dir = spark.sparkContext.getLocalProperty(OPEN_FOLDER)
    return (
        f"{scratch_dir}/{purpose}-{uuid.uuid4().hex}"
        if scratch_dir
        else new_scratch_path(spark, purpose)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame and truncate its lineage. Use for results that are read back in full."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Checkpoint the DataFrame and collect the named numeric or string aggregates in the same pass."""
    observed_df = df.observe(
        "measures", *(expr.alias(name) for name, expr in aggregates.items())
    )
    checkpointed_df = materialize(observed_df)
    # In Spark 4.1, using an Observation object makes the session unserializable, which breaks MLlib predictions.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("measures")
    return checkpointed_df, Row(**{name: metrics.getAs(name) for name in aggregates})


def materialize_columnar(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet. Use for wide results whose readers benefit from column pruning."""
    return write_parquet(df, new_intermediate_path(df.sparkSession, "table"))


def materialize_intermediate(df: DataFrame) -> DataFrame:
    """Materialize as compressed Parquet that is deleted with the active ``ScratchFolder``, or checkpoint if none."""
    scratch_dir = df.sparkSession.sparkContext.getLocalProperty(OPEN_FOLDER)
    return materialize_columnar(df) if scratch_dir else materialize(df)
