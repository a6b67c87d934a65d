"""Queries that run the corpus operators with default settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import decontamination, packing, pii, tokens
from riskloom.llm.documents import DOC_ID, TEXT, store
from riskloom.llm.jaccard_join import JaccardJoin
from riskloom.llm.language_id import LanguageModel
from riskloom.llm.line_dedup import BoilerplateDetector
from riskloom.llm.paragraph_dedup import remove_repeated_paragraphs
from riskloom.llm.quality import QualityFilter
from riskloom.llm.suffix_dedup import remove_duplicate_substrings
from riskloom.sources import files
from riskloom.sources.scratch import ScratchFolder, new_intermediate_path
from riskloom.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"

SMALLEST_SPLIT_BYTES = 4 * 2**20


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    predictions = fit_language_model(docs).identify(docs)
    return predictions.select(
        DOC_ID, _is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its connected component of near-duplicates."""
    return JaccardJoin.of(read_documents(spark, data_dir)).components()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest for the base kinds, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return pii.detect_pii(read_documents(spark, data_dir)).select(
        DOC_ID,
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    return build_packing_plan(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, template removal counts and whether it passes the quality filter."""
    return QualityFilter.of(read_documents(spark, data_dir)).report()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(
        read_documents(spark, data_dir), benchmark
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier 100-byte substrings, with a digest of the remainder."""
    deduplicated = remove_duplicate_substrings(read_documents(spark, data_dir))
    return deduplicated.select(
        *_removal_counts(), F.sha2("kept", 256).alias("kept_sha256")
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without cross-site boilerplate lines, along with the number of lines removed."""
    return BoilerplateDetector.of(read_documents(spark, data_dir)).report()


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without duplicate paragraphs and passages, along with the number of bytes removed."""
    return remove_repeated_paragraphs(read_documents(spark, data_dir)).select(
        *_removal_counts(), TEXT
    )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model on the documents that are not held out."""
    return LanguageModel.fit(docs.filter(~_is_held_out()))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``packing.pack`` on all document chunks, replacing each chunk's token ids with their CRC-32."""
    chunks = tokens.tokenize_and_split(
        docs, tokens.resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    )
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack the documents, returning the output of ``packing.assemble_sequences``.

    Token ids are shuffled once for packing and again for assembly. Materializing in between frees the first shuffle.
    """
    path = new_intermediate_path(docs.sparkSession, "pieces")
    with ScratchFolder(docs.sparkSession):
        chunks = tokens.tokenize_and_split(
            docs, tokens.resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
        )
        packed = store(packing.pack(chunks), path)
    return packing.assemble_sequences(packed)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to give every core an input split."""
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        files.total_size(spark, f"{data_dir}/documents.parquet")
        < cores * SMALLEST_SPLIT_BYTES
    )
    return docs.repartition(cores, DOC_ID) if is_small else docs


def _is_held_out() -> Column:
    return (F.crc32(F.col(DOC_ID).cast("string").cast("binary")) % 4).eqNullSafe(2)


def _removal_counts() -> list[Column]:
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    n_spans = F.size("spans").cast("bigint")
    return [
        F.col(DOC_ID),
        F.col("n_bytes"),
        n_removed.alias("n_removed"),
        n_spans.alias("n_spans"),
    ]
