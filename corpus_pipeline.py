"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. Every stage except the last preserves the input columns. The first stage drops documents whose
text is null or has no letters; see ``riskloom.llm.documents`` for how other edge cases are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.documents import store
from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.line_dedup import BoilerplateDetector, BoilerplateConfig
from riskloom.llm.queries import (
    fit_language_model,
    read_documents,
    build_training_sequences,
)
from riskloom.sources.scratch import ScratchFolder
from riskloom.sources.tables import read_table


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents where no language covers half the words."""
    return fit_language_model(docs).keep(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many sites, keeping them in their first document, and drop documents left empty."""
    return BoilerplateDetector.of(docs, BoilerplateConfig(keep_first=True)).cleaned()


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents into one row per training sequence, with token IDs and segment boundaries."""
    return build_training_sequences(docs)


STAGES = [
    ("language_id", filter_known_languages),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_contamination),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in the shared scratch directory.

    After a stage's output is written, its intermediate tables and the previous output are deleted. The directory holds
    at most two versions of the corpus at a time, and only the final output remains.
    """
    docs = read_documents(spark, sf_dir)
    previous_output = None
    for name, stage in STAGES:
        output = ScratchFolder(spark, name)
        with ScratchFolder(spark):
            docs = store(stage(spark, docs, sf_dir), output.path)
        if previous_output:
            previous_output.remove()
        previous_output = output
    return docs
