"""Exact-size random sampling that is independent of input order and partitioning.

A sample consists of the ids with the smallest seeded hashes. The hash is one-to-one on 64-bit integers, so ids never
collide. Unlike ``orderBy`` with ``limit``, this never moves the sample to a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.columns import ID, LABEL
from riskloom.config import DEFAULT_CONFIG
from riskloom.operators.cleaning import deduplicate_by_id
from riskloom.operators.distributions import find_values_at_ranks
from riskloom.sources.scratch import materialize_with_metrics

LOWEST_TICKET = -(2**63)
HIGHEST_TICKET = 2**63 - 1

# The search for the cutoff hash starts with about this many candidates per requested row.
OVERSAMPLING_FACTOR = 2


def sample_exactly(
    df: DataFrame, size: int, seed: int = DEFAULT_CONFIG.seed
) -> DataFrame:
    """Sample ``size`` transactions uniformly without replacement, or all if there are fewer. Duplicates count once."""
    return deduplicate_by_id(df.filter(_build_sample_filter(df, size, seed)))


def balanced_sample(df: DataFrame, seed: int = DEFAULT_CONFIG.seed) -> DataFrame:
    """Keep all fraudulent transactions and uniformly undersample normal ones to match. Duplicates count once."""
    is_fraud = F.col(LABEL) == 1
    fraud_count = df.filter(is_fraud).select(ID).distinct().count()
    return deduplicate_by_id(
        df.filter(
            is_fraud
            | (
                ~is_fraud
                & _build_sample_filter(df.filter(~is_fraud), fraud_count, seed)
            )
        )
    )


def _build_sample_filter(df: DataFrame, size: int, seed: int) -> Column:
    """Build a predicate that selects the rows with the ``size`` smallest distinct id hashes.

    Only hashes up to a threshold are shuffled. The threshold is raised if duplicates or chance leave too few candidates.
    """
    if size <= 0:
        return F.lit(False)
    id_hash = F.xxhash64(F.lit(seed), F.col(ID).cast("bigint"))
    fraction = OVERSAMPLING_FACTOR * size / max(df.count(), 1)
    while True:
        threshold = min(LOWEST_TICKET + int(fraction * 2**64), HIGHEST_TICKET)
        candidates = (
            df.select(id_hash.alias("value"))
            .filter(F.col("value") <= threshold)
            .distinct()
        )
        hashes, metrics = materialize_with_metrics(
            candidates.withColumn("n", F.lit(1)), found=F.count("*")
        )
        if metrics.found >= size:
            (cutoff_hash,) = find_values_at_ranks(
                hashes, [size - 1], LOWEST_TICKET, threshold
            )
            return id_hash <= cutoff_hash
        if threshold == HIGHEST_TICKET:
            return F.lit(True)
        fraction *= OVERSAMPLING_FACTOR * size / max(metrics.found, 1)
