"""Utilities for creating and configuring a Spark session and running independent jobs concurrently."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

# These settings do not affect results; the library also runs with Spark's defaults.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Generated code for hundreds of columns is slow to compile and warm up, so reuse it across identical stages.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.methodSplitThreshold": "4096",
    "spark.sql.artifact.isolation.enabled": "false",
    # Fall back from whole-stage codegen to smaller methods when a method is too large to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each sorter and hash table in each task allocates a full memory page up front, up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # Streaming deduplication state holds every ID seen, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
CO_PARTITION_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"

# Wide, sparse rows are about 30 times larger in memory than in Parquet.
WIDE_SPLIT_BYTES = 16 * 2**20

# Reference count of active overrides and the value to restore, keyed by (session, setting).
_active_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str] = {}
_SETTINGS_LOCK = Lock()


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    memory: str | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by ``settings``.

    ``master`` and ``memory`` are intended for local mode. On a cluster, set both through ``spark-submit``.
    """
    builder = SparkSession.builder.appName("riskloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    if memory:
        builder = builder.config("spark.driver.memory", memory)
    return builder.getOrCreate()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup at the end of each job, instead of waiting for garbage collection.

    Use for blocks that save their results. Contexts may nest or overlap; the last to exit restores the setting.
    """
    return _override_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input split size so wide rows shuffle without spilling. A smaller setting is preserved."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    return _override_setting(
        spark,
        SPLIT_SETTING,
        str(min(parse_bytes(spark.conf.get(SPLIT_SETTING)), WIDE_SPLIT_BYTES)),
    )


def allow_subset_key_partitioning(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily allow joins to skip the shuffle when their inputs are partitioned by a subset of the join keys."""
    return _override_setting(spark, CO_PARTITION_KEYS_SETTING, "false")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently to make use of idle executors, and return results in submission order."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, keys: Iterable[Key], job: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Run ``job(key)`` concurrently for all keys and return the results by key."""
    keys = list(keys)
    return dict(
        zip(keys, run_concurrently(spark, *(partial(job, key) for key in keys)))
    )


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    key = (spark, name)
    with _SETTINGS_LOCK:
        if key not in _active_override_counts:
            _original_settings[key] = spark.conf.get(name)
            spark.conf.set(name, value)
        _active_override_counts[key] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            _active_override_counts[key] -= 1
            if not _active_override_counts[key]:
                del _active_override_counts[key]
                spark.conf.set(name, _original_settings.pop(key))
