"""The document schema shared by the corpus operators: an integer ``doc_id``, a ``text`` and any other columns.

Operators that compare documents handle edge cases consistently:

- A null text is treated as empty.
- Rows with a null ID are dropped.
- Rows with the same ID are deduplicated, keeping the row whose text sorts last.
- Other columns are never read, whatever their names, and filters return them unchanged.
- Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql_text import quote_identifier
from riskloom.operators.lookups import Lookup
from riskloom.sources.scratch import new_intermediate_path

DOC_ID = "doc_id"
TEXT = "text"
LANGUAGE = "lang"
SOURCE = "source"
LENGTH = "n_chars"

LOW_FOOTPRINT_CONF = {
    # Delete shuffle files as soon as the result is written instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small, since several off-heap copies of each exist during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ID, following the module's rules. Texts are shuffled only if duplicate IDs exist."""
    docs = docs.filter(F.col(DOC_ID).isNotNull())
    if docs.groupBy(DOC_ID).count().filter("count > 1").count() == 0:
        return docs
    row = F.struct("*")
    ranked = docs.select(
        DOC_ID,
        row.alias("row"),
        F.struct(TEXT, F.xxhash64(F.to_json(row))).alias("rank"),
    )
    return (
        ranked.groupBy(DOC_ID).agg(F.max_by("row", "rank").alias("row")).select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Return the ID and text of each document, deduplicated by ID. Neither column contains nulls."""
    unique_docs = deduplicate_by_id(docs.select(DOC_ID, TEXT))
    return unique_docs.select(F.col(DOC_ID).cast("bigint"), text_or_empty().alias(TEXT))


def text_or_empty() -> Column:
    return F.coalesce(F.col(TEXT).cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 converted to replacement characters, for character-level processing."""
    return F.make_valid_utf8(text_or_empty())


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on the document ID, preserving all columns."""
    excluded_ids = Lookup.of(excluded_docs.select(DOC_ID), DOC_ID)
    return (
        deduplicate_by_id(docs)
        .join(excluded_ids.hinted, DOC_ID, "left_anti")
        .select(*map(quote_identifier, docs.columns))
    )


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a large result as zstd Parquet under ``LOW_FOOTPRINT_CONF``, by default at an intermediate path."""
    spark = df.sparkSession
    path = path or new_intermediate_path(spark, "corpus")
    original_conf = {name: spark.conf.get(name) for name in LOW_FOOTPRINT_CONF}
    try:
        _set_spark_conf(spark, LOW_FOOTPRINT_CONF)
        df.write.parquet(path, compression="zstd")
    finally:
        _set_spark_conf(spark, original_conf)
    return spark.read.schema(df.schema).parquet(path)


def _set_spark_conf(spark: SparkSession, conf: Mapping[str, str]) -> None:
    for name, value in conf.items():
        spark.conf.set(name, value)
