from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.lookups import BROADCAST_BYTES_KEY, MAX_GROUP_ROWS_KEY
from riskloom.session import build_session
from riskloom.sources.tables import create_small_table
from tests import parallel

# The test tables are too small to benefit from the optimizing JIT compiler or a large heap.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn600m"
)

MAX_CONCURRENT_CASES = 4
CASE_FUTURE_KEY = pytest.StashKey[Future]()


def pytest_configure(config: pytest.Config) -> None:
    config.pluginmanager.register(parallel)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.log.level": "ERROR",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    return build_session("local[*]", spark_conf, memory="4g")


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from tuples and a DDL schema string."""
    return partial(create_small_table, spark)


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(setting: Callable[[str, object], None]) -> None:
    """Force the large-table code paths: disable broadcast joins and treat keys with over five rows as hot keys."""
    setting(MAX_GROUP_ROWS_KEY, 5)
    setting(BROADCAST_BYTES_KEY, -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 50)


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest,
) -> Callable[[Callable[..., None]], None]:
    """Run a test's parametrized cases concurrently, since small tables leave most cores idle.

    The first case runs ``check(**params)`` for all cases, and each case then reports its own result.
    """

    def run_cases(check: Callable[..., None]) -> None:
        if CASE_FUTURE_KEY not in request.node.stash:
            with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        case.stash[CASE_FUTURE_KEY] = pool.submit(
                            check, **case.callspec.params
                        )
        request.node.stash[CASE_FUTURE_KEY].result()

    return run_cases


@pytest.fixture(scope="session")
def six_payments(table: Callable[..., DataFrame]) -> DataFrame:
    """Return a payment dataset small enough to compute every expected feature by hand."""
    return table(
        [
            (1, 0, 0, 10.0, 1000, "a"),
            (2, 1, 3599, 20.0, 1000, "a"),
            (3, 1, 3600, 20.0, 1000, "a"),
            (4, 0, 3600, 100.0, 1000, "b"),
            (5, 0, 432000, 19.99, 2500, "b"),
            (6, 1, 475200, 199.0, None, None),
        ],
        "transactionid bigint, isfraud int, transactiondt bigint, transactionamt double, card1 bigint, "
        "p_emaildomain string",
    )
